"""Hand-checked cases for the operators, built from small inline rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank import session
from reelrank.operators import catalog as cat
from reelrank.operators import dataset as ds
from reelrank.operators import ranking as rk
from reelrank.operators import vectors as vx
from reelrank.operators.ordering import dense_index
from reelrank.plans.event_jobs import summarize_latency
from reelrank.streaming import events as ev

VOCAB18 = ["Action", "Adventure", "Animation", "Children's", "Comedy", "Crime", "Documentary", "Drama",
           "Fantasy", "Film-Noir", "Horror", "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller", "War",
           "Western"]


def test_extract_year_only_the_end_counts(spark):
    rows = [(1, "X (1995) "), (2, "X (1995) II"), (3, "X (1995) (Extended Cut)"), (4, "X (95)"), (5, "X"),
            (6, "Name, The (1987)")]
    df = spark.createDataFrame(rows, "item_id long, title string")
    got = {r["item_id"]: r["year"] for r in cat.extract_year(df).collect()}
    assert got == {1: 1995, 2: 0, 3: 0, 4: 0, 5: 0, 6: 1987}


def test_parse_movies_keeps_genre_text(spark):
    rows = [(1, "A (2000)", "Drama|drama |Space Opera"), (2, "B", "")]
    df = spark.createDataFrame(rows, "item_id long, title string, genres string")
    got = {r["item_id"]: r["genres"] for r in cat.parse_movies(df).collect()}
    assert got == {1: ["Drama", "drama ", "Space Opera"], 2: []}


@pytest.mark.parametrize("n,sizes", [(1, (1, 0, 0)), (2, (1, 1, 0)), (5, (4, 1, 0)), (6, (4, 1, 1)),
                                     (10, (8, 1, 1)), (11, (8, 1, 2)), (20, (16, 2, 2))])
def test_temporal_split_sizes(spark, n, sizes):
    rows = [(1, i, 4.0, 100 * i) for i in range(n)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, timestamp long")
    out = ds.temporal_split(df).collect()
    counts = tuple(sum(1 for r in out if r["split"] == s) for s in ("train", "val", "test"))
    assert counts == sizes
    order = sorted(out, key=lambda r: r["seq"])
    assert [r["timestamp"] for r in order] == sorted(r["timestamp"] for r in out)


def test_temporal_split_hot_user_over_many_days(spark):
    # One user with rows spread over many days, plus repeated identical rows.
    rows = [(17, i % 50, 3.0, 86_400 * (i % 300) + i) for i in range(3000)] + [(17, 1, 3.0, 5)] * 3
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, timestamp long")
    out = ds.temporal_split(df).collect()
    seqs = sorted(r["seq"] for r in out)
    assert seqs == list(range(1, len(rows) + 1))
    by_seq = sorted(out, key=lambda r: r["seq"])
    keys = [(r["timestamp"], r["item_id"]) for r in by_seq]
    assert keys == sorted(keys)


def test_filter_cold_users(spark):
    rows = [(1, i, 4.0, i) for i in range(5)] + [(2, 1, None, 1)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, timestamp long")
    assert {r["user_id"] for r in ds.filter_cold_users(df).collect()} == {1}


def test_dense_index_is_gapless_in_id_order(spark):
    ids = [-5, 3, 10**12, 7, 8, 1 << 40, 0]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = sorted((r["id"], r["idx"]) for r in dense_index(df, "id").collect())
    assert got == [(v, i) for i, v in enumerate(sorted(ids))]


def _lists(spark, items, user=1):
    return spark.createDataFrame([(user, r + 1, it) for r, it in enumerate(items)],
                                 "user_id long, rank int, item_id long")


def _truth(spark, items, user=1):
    return spark.createDataFrame([(user, it) for it in items], "user_id long, item_id long")


def test_larger_tables_are_shuffled_to_more_tasks(spark):
    def tasks():
        shuffled = spark.range(0, 600_000, 1, 4).select(F.xxhash64("id").alias("a"), F.xxhash64("id", "id").alias("b")).groupBy("a").agg(F.max("b").alias("b"))
        return session.materialize(shuffled.withColumn("task", F.spark_partition_id()), "shares").select("task").distinct().count()

    keys = ["spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before, few = [spark.conf.get(key, None) for key in keys], tasks()
    with session.small_shares(spark, 12 * session.ROWS_PER_SHARE):
        assert spark.conf.get(keys[0]) == "12" and tasks() > few
    assert [spark.conf.get(key, None) for key in keys] == before


def test_latency_percentiles(spark):
    rows = [(i, 200, float(i)) for i in range(200)] + [(1000, 500, 1.0), (1001, None, None)]
    log = spark.createDataFrame(rows, "request_id long, status int, latency_ms double")
    r = summarize_latency(log).collect()[0]
    assert (r["median_ms"], r["p90_ms"], r["p95_ms"], r["p99_ms"]) == (100.0, 180.0, 190.0, 198.0)
    assert (r["num_requests"], r["num_errors"], r["min_ms"], r["max_ms"]) == (200, 2, 0.0, 199.0)


def _messages(spark, payloads):
    rows = [(i, None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "log_offset long, arrival_ts timestamp, payload string")


def test_validate_and_decode_rules(spark):
    base = '"event_id": "e{i}", "user_id": 1, "item_id": 10, "timestamp": 1.5'
    payloads = [
        "{" + base.format(i=0) + ', "event_type": "purchase", "rating": null}',
        "{" + base.format(i=1) + ', "event_type": "rate", "rating": null}',
        "{" + base.format(i=2) + ', "event_type": "rate", "rating": 6}',
        "{" + base.format(i=3) + ', "event_type": "view", "rating": null}',
        "{" + base.format(i=4) + ', "event_type": "view", "rating": 4.0, "session_id": null}',
        '{"event_id": "e5", "event_type": "view", "user_id": 1, "it',
        "{" + base.format(i=6) + ', "event_type": "view", "rating": null, "device": "tv"}',
        '{"event_id": "e7", "user_id": "1", "item_id": 10, "timestamp": 1.5, "event_type": "view", "rating": null}',
        "{" + base.format(i=8) + ', "event_type": "VIEW", "rating": null}',
    ]
    out = {r["log_offset"]: r["reject_reason"]
           for r in ev.validate_events(ev.read_events(_messages(spark, payloads))).collect()}
    assert out == {0: "unknown_type", 1: "missing_rating", 2: "rating_range", 3: None, 4: None,
                   5: "malformed", 6: "bad_keys", 7: "bad_type", 8: "unknown_type"}


def test_backfill_round_trip(spark):
    rows = [(1, 10, 4.0, 100), (1, 10, 4.0, 100), (2, 11, None, 200)]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double, timestamp long")
    msgs = ev.backfill_events(ratings)
    messages = msgs.select(F.monotonically_increasing_id().alias("log_offset"),
                           F.col("event_id").alias("row_event_id"), "payload")
    decoded = ev.validate_events(ev.decode_events(messages)).collect()
    assert len({r["event_id"] for r in decoded}) == 3
    assert all(r["event_id"] == r["row_event_id"] for r in decoded)
    assert sorted((r["user_id"], r["item_id"], r["rating"], r["timestamp"], r["reject_reason"]) for r in decoded) == [
        (1, 10, 4.0, 100.0, None), (1, 10, 4.0, 100.0, None), (2, 11, None, 200.0, "missing_rating")]
    again = {r["event_id"] for r in ev.backfill_events(ratings).collect()}
    assert again == {r["event_id"] for r in decoded}


def _events(spark, rows):
    schema = ("log_offset long, arrival_ts timestamp, event_id string, event_type string, user_id long, "
              "item_id long, rating double, timestamp double")
    return spark.createDataFrame(rows, schema)


def _random_vectors(rng, n, dim, start=1):
    out = []
    for i in range(n):
        v = rng.normal(size=dim).astype(np.float32).tolist()
        out.append((start + i, v))
    return out


def _brute_knn(users, items, k):
    res = {}
    iv = {i: np.asarray(v, dtype=np.float64) / np.linalg.norm(v) for i, v in items}
    for u, v in users:
        q = np.asarray(v, dtype=np.float64) / np.linalg.norm(v)
        scores = sorted(((-round(float(q @ w), 9), i) for i, w in iv.items()))
        res[u] = [i for _, i in scores[:k]]
    return res


def test_knn_exact_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    users = _random_vectors(rng, 30, 16)
    items = _random_vectors(rng, 60, 16, start=100)
    odd_items = [(500, None), (501, [0.0] * 16)]  # unusable vectors take no part
    u_df = spark.createDataFrame(users, "user_id long, embedding array<float>")
    i_df = spark.createDataFrame(items + odd_items, "item_id long, embedding array<float>")
    got = {}
    for r in vx.knn_exact(u_df, i_df, 10).collect():
        got.setdefault(r["user_id"], []).append((r["retrieval_rank"], r["item_id"]))
    want = _brute_knn(users, items, 10)
    assert {u: [i for _, i in sorted(v)] for u, v in got.items()} == want


def test_knn_exclusion_removes_before_cut(spark):
    rng = np.random.default_rng(3)
    users = _random_vectors(rng, 5, 8)
    items = _random_vectors(rng, 30, 8, start=100)
    u_df = spark.createDataFrame(users, "user_id long, embedding array<float>")
    i_df = spark.createDataFrame(items, "item_id long, embedding array<float>")
    full = _brute_knn(users, items, 30)
    seen_rows = [(u, lst[j]) for u, lst in full.items() for j in (0, 2, 4)]
    seen = spark.createDataFrame(seen_rows, "user_id long, item_id long")
    got = {}
    for r in vx.knn_exact(u_df, i_df, 5, seen).collect():
        got.setdefault(r["user_id"], []).append((r["retrieval_rank"], r["item_id"]))
    for u, lst in full.items():
        expected = [i for i in lst if (u, i) not in set(seen_rows)][:5]
        assert [i for _, i in sorted(got[u])] == expected


def test_ivf_probing_every_cell_is_exact(spark):
    rng = np.random.default_rng(11)
    users = _random_vectors(rng, 20, 8)
    items = _random_vectors(rng, 80, 8, start=100)
    u_df = spark.createDataFrame(users, "user_id long, embedding array<float>")
    i_df = spark.createDataFrame(items, "item_id long, embedding array<float>")
    index = vx.build_ivf_index(i_df, max_cells=8)
    cents = vx.centroid_matrix(index.select("cell", "centroid").dropDuplicates(["cell"]))
    assert cents.shape[0] == 8
    approx = vx.ivf_search(u_df, index.select("cell", "item_id", "vec"), cents, 10, n_probe=8)
    exact = vx.knn_exact(u_df, i_df, 10)
    key = ["user_id", "item_id", "retrieval_rank"]
    assert sorted(map(tuple, approx.select(*key).collect())) == sorted(map(tuple, exact.select(*key).collect()))


def test_packed_cells_find_the_best_of_the_probed_cells(spark, monkeypatch):
    """Crowded and small cells over several bundles, with seen movies left out, against a plain loop."""
    monkeypatch.setattr(vx, "ITEM_BLOCK", 40)
    monkeypatch.setattr(vx, "USER_BLOCK", 15)
    monkeypatch.setattr(vx, "CELL_SLICE", 7)
    rng = np.random.default_rng(3)
    users = _random_vectors(rng, 50, 6)
    items = [(100 + i, [float(x) for x in np.eye(6)[0] * 4 * (i % 2) + rng.standard_normal(6)]) for i in range(240)]
    items += [(400 + i, vec) for i, (_, vec) in enumerate(items[:20])]
    seen_rows = [(u, 100 + i) for u in range(0, 50, 3) for i in range(u, 240, 2)]
    u_df = spark.createDataFrame(users, "user_id long, embedding array<double>")
    i_df = spark.createDataFrame(items, "item_id long, embedding array<double>")
    centroids = vx.first_centroids(vx.usable_vectors(i_df, "item_id"), 12)
    lists = vx.build_ivf_index(i_df, centroids=centroids).select("cell", "item_id", "vec")
    seen = spark.createDataFrame(seen_rows, "user_id long, item_id long")
    unit = lambda v: np.asarray(v, dtype=np.float64) / np.linalg.norm(v)
    cell = {i: int(np.argmax(np.round(centroids @ unit(v), 9))) for i, v in items}
    for left_out in (None, seen):
        got = {}
        for r in vx.ivf_search(u_df, lists, centroids, 8, n_probe=3, exclude=left_out).collect():
            got.setdefault(r["user_id"], []).append((r["retrieval_rank"], r["item_id"]))
        gone = set(seen_rows) if left_out is not None else set()
        for u, vec in users:
            probed = np.argsort(-np.round(centroids @ unit(vec), 9), kind="stable")[:3]
            scores = sorted((-round(float(unit(v) @ unit(vec)), 9), i) for i, v in items if cell[i] in probed and (u, i) not in gone)
            assert [i for _, i in sorted(got.get(u, []))] == [i for _, i in scores[:8]]


def test_cells_are_dealt_to_bundles_of_like_size():
    movies = {0: 900, 1: 50, 2: 50, 3: 10, 5: 10}
    bundles = vx.deal_cells(movies, 6, 4)
    assert bundles[4] == [] and all(bundles[c] for c in movies) and len(bundles[0]) > 2
    held = [sum(n / len(bundles[c]) * bundles[c].count(b) for c, n in movies.items()) for b in range(4)]
    assert abs(sum(held) - 1020) < 1e-6 and max(held) <= 2 * 1020 / 4


def test_exclude_seen_from_pool_matches_brute_force(spark):
    pool = spark.createDataFrame([(r, 100 + r, float(1000 - r)) for r in range(1, 31)],
                                 "rank int, item_id long, score double")
    seen_rows = [(1, 101), (1, 102), (1, 105), (2, 130), (3, 999)] + [(4, 100 + r) for r in range(1, 28)]
    seen = spark.createDataFrame(seen_rows, "user_id long, item_id long")
    got = {}
    for r in rk.exclude_seen_from_pool(seen.select("user_id"), pool, seen, 5).collect():
        got.setdefault(r["user_id"], []).append((r["rank"], r["item_id"]))
    for u in (1, 2, 3, 4):
        want = [100 + r for r in range(1, 31) if (u, 100 + r) not in set(seen_rows)][:5]
        assert [i for _, i in sorted(got[u])] == want


def test_holdout_split_counts(spark):
    ex = spark.createDataFrame([(u, i) for u in range(7) for i in range(3)], "user_id long, item_id long")
    out = rk.holdout_split(ex).collect()
    assert sum(1 for r in out if r["subset"] == "fit") == math.floor(0.85 * 21)


def test_raw_dump_readers(spark, tmp_path):
    from reelrank.sources.tables import read_interactions, read_items, read_users
    # Made-up rows in the headerless '::' dump format.
    (tmp_path / "ratings.dat").write_text("7::42::4::978300000\n7::43::5::978300060\n")
    (tmp_path / "users.dat").write_text("7::F::25::12::02139-4301\n")
    (tmp_path / "movies.dat").write_bytes("42::Café Nuit (1995)::Comedy|Drama\n".encode("latin-1"))
    r = read_interactions(spark, str(tmp_path / "ratings.dat")).collect()
    assert [tuple(x) for x in r] == [(7, 42, 4.0, 978300000), (7, 43, 5.0, 978300060)]
    u = read_users(spark, str(tmp_path / "users.dat")).collect()[0]
    assert (u["gender"], u["age"], u["zip_code"]) == ("F", 25, "02139-4301")
    m = cat.parse_movies(read_items(spark, str(tmp_path / "movies.dat"))).collect()[0]
    assert (m["title"], m["genres"], m["year"]) == ("Café Nuit (1995)", ["Comedy", "Drama"], 1995)


def test_knn_exact_across_many_blocks(spark, monkeypatch):
    # Small blocks force several user and movie blocks per run.
    monkeypatch.setattr(vx, "USER_BLOCK", 7)
    monkeypatch.setattr(vx, "ITEM_BLOCK", 11)
    rng = np.random.default_rng(5)
    users = _random_vectors(rng, 25, 8)
    items = _random_vectors(rng, 50, 8, start=100)
    items += [(200 + i, items[i][1]) for i in range(5)]  # exact copies tie on score
    u_df = spark.createDataFrame(users, "user_id long, embedding array<float>")
    i_df = spark.createDataFrame(items, "item_id long, embedding array<float>")
    full = _brute_knn(users, items, 55)
    seen_rows = [(u, lst[j]) for u, lst in full.items() for j in (1, 3)]
    seen = spark.createDataFrame(seen_rows, "user_id long, item_id long")
    got = {}
    for r in vx.knn_exact(u_df, i_df, 6, seen).collect():
        got.setdefault(r["user_id"], []).append((r["retrieval_rank"], r["item_id"]))
    for u, lst in full.items():
        expected = [i for i in lst if (u, i) not in set(seen_rows)][:6]
        assert [i for _, i in sorted(got[u])] == expected


@pytest.mark.parametrize("sizes", [(6_000, 4_000, 8), (100, 3, 8), (1, 1, 64), (50_000, 10_000_000, 4_000), (10**8, 10**7, 4_000)])
def test_blocks_occupy_the_cores_and_resend_few_rows(sizes):
    users, items, cores = sizes
    nu, ni = vx.block_counts(users, items, cores)
    assert users <= nu * vx.USER_BLOCK and items <= ni * vx.ITEM_BLOCK
    tasks = max(1, min(cores, users // vx.SCORE_SLICE))
    assert nu * ni >= tasks
    least = max(2 * math.sqrt(users * items * tasks), users * math.ceil(items / vx.ITEM_BLOCK), items * math.ceil(users / vx.USER_BLOCK))
    assert users * ni + items * nu <= 2.5 * least + users + items


def test_search_scores_many_users_against_more_movies_than_pass_at_once(spark):
    """Equal and nearly equal movies among thousands, beside a plain matrix product."""
    rng = np.random.default_rng(8)
    users, movies = rng.standard_normal((600, 12)).astype(np.float32), rng.standard_normal((5000, 12)).astype(np.float32)
    movies[3000:3200] = movies[:200]
    movies[3200:3400] = movies[:200] * np.float32(1 + 1e-6)
    left_out = [(u, (u * 7 + i) % 5000) for u in range(0, 600, 5) for i in range(900)]
    u_df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(users)], "user_id long, embedding array<float>")
    i_df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(movies)], "item_id long, embedding array<float>")
    got = vx.knn_exact(u_df, i_df, 25, spark.createDataFrame(left_out, "user_id long, item_id long")).toPandas()
    unit = [m.astype(np.float64) / np.linalg.norm(m.astype(np.float64), axis=1)[:, None] for m in (users, movies)]
    scores = unit[0] @ unit[1].T
    scores[tuple(np.array(left_out).T)] = -np.inf
    best = np.argsort(-np.round(scores, 9), axis=1, kind="stable")[:, :25]
    got = got.sort_values(["user_id", "retrieval_rank"])
    assert (got["item_id"].to_numpy().reshape(600, 25) == best).all()
    assert np.allclose(got["retrieval_score"].to_numpy().reshape(600, 25), np.take_along_axis(scores, best, axis=1), atol=1e-12)


def test_search_keeps_no_movies_in_memory():
    """A task's lists stay within twice their length however many movies pass."""
    from reelrank.operators.matching import Slice
    rng, none = np.random.default_rng(2), np.zeros(0, np.int64)
    part = Slice(np.arange(50), rng.standard_normal((50, 8)), None, (none, none), 10, np.float32)
    for first in range(0, 100_000, 2000):
        movies = rng.standard_normal((2000, 8))
        part.meet(0, np.arange(first, first + 2000), movies, movies.astype(np.float32), float(np.linalg.norm(movies, axis=1).max()))
        assert part.waiting <= 10 * 50 and sum(len(found[0]) for found in part.found) <= 2 * 10 * 50
    assert len(part.settle()[0]) == 10 * 50


def test_lists_of_a_search_take_little_room():
    """A movie in a list takes 17 bytes, and so does one that waits, even if every movie is better than all before it."""
    from reelrank.operators.matching import Slice
    none = np.zeros(0, np.int64)
    part = Slice(np.arange(50), np.ones((50, 1)), None, (none, none), 10, np.float32)
    for item in range(100):
        movie = np.array([[1.0 + item]])
        part.meet(0, np.array([item]), movie, movie.astype(np.float32), 1.0 + item)
        assert sum(column.nbytes for found in part.found for column in found) <= 17 * 2 * 10 * 50
    user, item, _, _ = part.settle()
    assert user.tolist() == np.repeat(np.arange(50), 10).tolist() and item.tolist() == list(range(99, 89, -1)) * 50
