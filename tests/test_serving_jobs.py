"""Jobs that serve, re-rank and publish, on the smallest tables and on rows made up here."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelrank.operators import vectors as vx
from reelrank.plans import event_jobs, model_jobs, retrieval_jobs
from reelrank.plans.prepared import PreparedDataset
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def test_lookup_gives_stored_vectors_and_sets_unknown_movies_aside(spark):
    asked = spark.createDataFrame([(1,), (1,), (2,), (3,), (9,)], "item_id long")
    movies = spark.createDataFrame([(i, f"m{i}", ["Drama"]) for i in (1, 2, 3, 4)], "item_id long, title string, genres array<string>")
    vectors = spark.createDataFrame([(1, [3.0, 4.0]), (3, None), (9, [1.0])], "item_id long, embedding array<float>")
    found, rejected = vx.lookup_embeddings(asked, movies, vectors)
    assert {r.item_id: (r.title, r.embedding, r.dim) for r in found.collect()} == {1: ("m1", [3.0, 4.0], 2), 2: ("m2", None, None), 3: ("m3", None, None)}
    assert [r.item_id for r in rejected.collect()] == [9]


def test_the_request_stream_answers_as_the_batch_does_also_after_a_restart(spark, root, tmp_path):
    batch = spark_rows(retrieval_jobs.batch_recommend(spark, root))
    for _ in range(2):
        streamed = model_jobs.stream_recommend_requests(spark, root, str(tmp_path / "served"))
        assert spark_rows(streamed) == batch


def test_live_requests_are_reranked_within_their_length(spark, root):
    rows = model_jobs.recommend_with_reranker(spark, root).collect()
    plain = {(r.request_id, r.rank) for r in retrieval_jobs.batch_recommend(spark, root).collect()}
    assert {(r.request_id, r.rank) for r in rows} == plain and {r.retrieval_source for r in rows} == {"retrieval+reranker"}
    scores = {(r.request_id, r.rank): r.score for r in rows}
    assert all(scores.get((request, rank - 1), 1.0) >= score for (request, rank), score in scores.items())


def test_the_demo_bundle_holds_what_its_parts_say(spark, root, tmp_path):
    recs = model_jobs.export_offline_demo(spark, root, str(tmp_path / "demo")).collect()
    users = {r.user_id for r in recs}
    assert len(users) == 20 and all(sorted(r.rank for r in recs if r.user_id == u) == list(range(1, 11)) for u in users)
    metrics = json.loads(spark.read.text(str(tmp_path / "demo/metrics")).first()["value"])
    plain = {r["k"]: r["ndcg"] for r in retrieval_jobs.evaluate_retrieval(spark, root).collect()}
    assert {k: metrics["two_tower"][f"ndcg@{k}"] for k in plain} == plain and "bm25" in metrics
    assert spark.read.json(str(tmp_path / "demo/recommendations")).count() == 20


def test_jobs_notice_a_changed_table(spark, root, tmp_path):
    folder = str(tmp_path)
    for name in ("ratings", "viewers", "movies", "genre_vocab", "event_log"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    before = PreparedDataset.shared(spark, folder)
    users, events = before.user_ids.count(), event_jobs.dedup_events(spark, folder).count()
    assert PreparedDataset.shared(spark, folder) is before
    new = spark.createDataFrame([(987654, "F", 25, 3, "12345")], "user_id long, gender string, age int, occupation int, zip_code string")
    new.write.mode("append").parquet(f"{folder}/viewers.parquet")
    spark.createDataFrame([(987654, i, 4.0, 1_700_000_000 + i) for i in range(5)], "user_id long, item_id long, rating double, timestamp long").write.mode(
        "append").parquet(f"{folder}/ratings.parquet")
    assert PreparedDataset.shared(spark, folder).user_ids.count() == users + 1
    spark.read.parquet(f"{root}/event_log.parquet").limit(0).write.mode("overwrite").parquet(f"{folder}/event_log.parquet")
    assert events > 0 and event_jobs.dedup_events(spark, folder).count() == 0
