"""Laws of the learned parts: the cell index, approximate search and the towers."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F
from reelrank.operators import vectors as vx
from reelrank.plans import feedback_jobs, import_jobs, model_jobs, retrieval_jobs
from reelrank.plans.prepared import PreparedDataset
from reelrank.sources.tables import ServiceTables


def test_cell_index_assigns_best_centroid_and_beats_start(spark, data_root):
    t = ServiceTables(spark, os.path.join(data_root, "sf0.01"))
    index = vx.build_ivf_index(t.item_embeddings).collect()
    cents = {}
    for r in index:
        cents.setdefault(r["cell"], np.asarray(r["centroid"], dtype=np.float64))
    C = np.vstack([cents[c] for c in sorted(cents)])
    assert np.allclose(np.linalg.norm(C, axis=1), 1.0, atol=1e-5)
    X = np.vstack([np.asarray(r["vec"]) for r in index])
    cells = np.array([r["cell"] for r in index])
    S = np.round(X @ C.T, 6)
    assert np.all(S[np.arange(len(cells)), cells] >= S.max(axis=1) - 1e-6)
    items = vx.usable_vectors(t.item_embeddings, "item_id")
    start = vx.first_centroids(items, vx.num_cells(len(index)))
    assert np.mean(S.max(axis=1)) >= np.mean((X @ start.T).max(axis=1)) - 1e-6


def test_ann_retrieval_recall_and_scores(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    ann = retrieval_jobs.ann_retrieval(spark, root)
    exact = retrieval_jobs.knn_exact(spark, root)
    joined = ann.alias("a").join(exact.alias("e"), ["user_id", "item_id"], "left")
    rows = joined.select("user_id", F.col("a.retrieval_score").alias("s"),
                         F.col("e.retrieval_score").alias("x")).collect()
    users = {r["user_id"] for r in exact.select("user_id").distinct().collect()}
    n_items = vx.usable_vectors(ServiceTables(spark, root).item_embeddings, "item_id").count()
    hits = {}
    for r in rows:
        if r["x"] is not None:
            assert abs(r["s"] - r["x"]) < 1e-6
            hits[r["user_id"]] = hits.get(r["user_id"], 0) + 1
    recall = sum(hits.get(u, 0) for u in users) / (len(users) * min(100, n_items))
    assert recall >= 0.8


def test_reloaded_index_with_empty_cells_finds_every_movie(spark, tmp_path):
    """Repeated vectors leave cells empty; probing all cells of the reloaded index is still exact."""
    items = spark.createDataFrame([(i, [float(i // 20 % 3), 1.0, 0.5]) for i in range(60)], "item_id long, embedding array<float>")
    users = spark.createDataFrame([(1, [1.0, 0.0, 0.0])], "user_id long, embedding array<float>")
    start = vx.first_centroids(vx.usable_vectors(items, "item_id"), 10)
    vx.save_ivf_index(vx.build_ivf_index(items, centroids=start), str(tmp_path))
    centroids, lists = vx.load_ivf_index(spark, str(tmp_path))
    found = vx.ivf_search(users, lists, vx.centroid_matrix(centroids), 60, 10)
    assert found.count() == 60


def test_import_keeps_every_line_somewhere(spark, tmp_path):
    """Lines made up for this test: spaces, carriage returns and blank ratings pass, the rest is set aside."""
    ratings = ["7::12:: 4 ::1704067200", "7::12::::5\r", "7::12::4.5::-5", "7::12::4", "7::x::4::5", "7::12::4.::5",
               "99999999999999999999::1::1::1", "", "7::12::4::5\r\r"]
    lines = [("ratings.dat", r) for r in ratings] + [
        ("users.dat", "1::F::25::3::00501"), ("users.dat", "1::F::3000000000::3::1"),
        ("movies.dat", "5::Café: the film (1999)::Drama|Comedy"), ("movies.dat", "6::::"), ("other.dat", "1::2::3::4")]
    spark.createDataFrame([(i, f, x) for i, (f, x) in enumerate(lines)], "line_id long, file string, line string").write.parquet(
        str(tmp_path / "dump_lines.parquet"))
    got = import_jobs.import_raw_dump(spark, str(tmp_path), str(tmp_path / "out")).orderBy("line_id").collect()
    assert [tuple(r) for r in got] == [(0, 7, 12, 4.0, 1704067200), (1, 7, 12, None, 5), (2, 7, 12, 4.5, -5)]
    read = lambda name: spark.read.parquet(str(tmp_path / "out" / name)).collect()
    assert [r.zip_code for r in read("users")] == ["00501"]
    assert sorted((r.item_id, r.year) for r in read("movies"))[0] == (5, 1999)
    assert len(got) + len(read("users")) + len(read("movies")) + len(read("rejected")) == len(lines)


def test_followed_recommendations(spark):
    served = spark.createDataFrame([(1, 9, 100.0, r, i) for r, i in ((1, 10), (2, 11), (3, 12))] + [(2, 9, 9000.0, 1, 10)],
                                   "request_id long, user_id long, asked_at double, rank int, item_id long")
    events = spark.createDataFrame([(9, 11, 100.0), (9, 11, 101.0), (9, 12, 3700.0), (9, 13, 200.0), (9, 10, 3701.0), (8, 10, 150.0)],
                                   "user_id long, item_id long, timestamp double")
    got = feedback_jobs.followed_recommendations(served, events).orderBy("request_id").collect()
    assert [tuple(r) for r in got] == [(1, 9, 3, 2, 2), (2, 9, 1, 0, None)]


def test_published_lists(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    p = PreparedDataset.shared(spark, root)
    lists = {}
    for r in model_jobs.publish_recommendations(spark, root).orderBy("user_id", "rank").collect():
        lists.setdefault(r.user_id, []).append(r)
    assert set(lists) == {r.user_id for r in p.user_ids.collect()}
    for rows in lists.values():
        assert [r.rank for r in rows] == list(range(1, 11)) and len({r.item_id for r in rows}) == 10
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
    assert {rows[0].source for rows in lists.values()} <= {"retrieval+reranker", "popularity"}


def test_kmeans_takes_empty_partitions(spark):
    items = spark.createDataFrame([(i, [1.0, 0.0] if i % 2 else [0.0, 1.0]) for i in range(8)], "item_id long, vec array<double>")
    assert np.allclose(vx.spherical_kmeans(items.repartition(8, "item_id").where("item_id < 2"), 2), [[0, 1], [1, 0]])
