"""Re-ranking jobs: candidate features, labelled examples, losses, the fitted
re-ranker and the pipelines that use it, plus model comparison, the offline
demo bundle and request serving on a stream."""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.columns import is_usable_vector, unit_vector
from reelrank.operators import metrics as mt
from reelrank.operators import models as md
from reelrank.operators import ranking as rk
from reelrank.operators import reranker as rr
from reelrank.operators import vectors as vx
from reelrank.operators.catalog import popular_items
from reelrank.operators.ordering import top_k_per_group
from reelrank.plans import event_jobs as ej
from reelrank.plans import retrieval_jobs as rj
from reelrank.plans import tower_jobs as tj
from reelrank.plans.dataset_jobs import PROFILE_PARTS, SPLIT_CTE, VOCAB_CTE
from reelrank.plans.retrieval_jobs import VECTOR_PARTS
from reelrank.plans.prepared import PreparedDataset, materialize
from reelrank.session import work_path
from reelrank.sources.tables import SCHEMAS
from reelrank.streaming import profiles as pf

EXAMPLE_POOL = 50
MAX_EXAMPLE_USERS = 2000
SCORING_POOL = 100
EVAL_K = 20
DEMO_USERS = 20
DEMO_POOL = 50
DEMO_K = 10


def _features_for(p: PreparedDataset, cands: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    return md.candidate_features(cands, p.active_catalog, profiles if profiles is not None else p.profiles,
                                 p.vocab)


def candidate_features(spark: SparkSession, root: str) -> DataFrame:
    """The 44 re-ranker features of each user's 100 unseen retrieved movies."""
    p = PreparedDataset.shared(spark, root)
    cands = vx.knn_exact(p.tables.viewer_embeddings, p.tables.item_embeddings, SCORING_POOL, p.seen())
    return _features_for(p, cands)


_EXAMPLES: dict = {}


def examples_for(p: PreparedDataset, max_users: int = MAX_EXAMPLE_USERS, pool: int = EXAMPLE_POOL,
                 seed: int = 42) -> DataFrame:
    """Labelled candidates of sampled users (see ``reranker_examples``), with retrieval scores.

    Written once per application to the checkpoint folder and shared by the
    jobs that read the examples.
    """
    key = (id(p.spark), p.spark.sparkContext.applicationId, p.tables.root, p.version, max_users, pool, seed)
    if key not in _EXAMPLES:
        _EXAMPLES[key] = _build_examples(p, max_users, pool, seed)
    return _EXAMPLES[key]


def _build_examples(p: PreparedDataset, max_users: int, pool: int, seed: int) -> DataFrame:
    val_truth = p.truth("val")
    eligible = p.user_ids.select("user_id").join(val_truth.select("user_id").distinct(), "user_id", "left_semi")
    users = rk.sample_users(eligible, max_users, seed)
    user_emb = p.tables.viewer_embeddings.join(users, "user_id", "left_semi")
    cands = materialize(vx.knn_exact(user_emb, p.tables.item_embeddings, pool, p.seen(("train",))), "cands")
    feats = _features_for(p, cands)
    labelled = (cands.join(feats, ["user_id", "item_id"])
                .join(val_truth.select("user_id", "item_id", F.lit(1).alias("_pos")),
                      ["user_id", "item_id"], "left")
                .select("user_id", "item_id", F.col("retrieval_rank").cast("int"),
                        F.coalesce("_pos", F.lit(0)).cast("int").alias("label"), "features",
                        "retrieval_score"))
    out = materialize(labelled, "reranker-examples")
    if out.limit(1).count() == 0:
        raise ValueError("no re-ranker examples: no sampled user has retrieval candidates")
    return out


def reranker_examples(spark: SparkSession, root: str) -> DataFrame:
    """Labelled candidate examples for re-ranker training."""
    return examples_for(PreparedDataset.shared(spark, root)).drop("retrieval_score")


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Re-ranker examples divided reproducibly into 'fit' and 'val' rows."""
    return rk.holdout_split(examples_for(PreparedDataset.shared(spark, root)))


def log_loss(spark: SparkSession, root: str, batch_size: int | None = None) -> DataFrame:
    """Log loss of the stand-in score (1 + similarity) / 2 on the re-ranker examples, over all or by batches."""
    ex = examples_for(PreparedDataset.shared(spark, root))
    scored = ex.select("user_id", "item_id", "label", ((F.col("retrieval_score") + 1) / 2).alias("p"))
    if batch_size is not None:
        scored = scored.join(rk.holdout_positions(ex), ["user_id", "item_id"])
    return md.log_loss(scored, batch_size=batch_size).select("loss", F.col("num_examples").cast("long"))


def contrastive_loss(spark: SparkSession, root: str) -> DataFrame:
    """In-batch contrastive loss of the published embeddings over validation pairs."""
    p = PreparedDataset.shared(spark, root)
    pairs = p.rows("val").filter(F.col("user_idx").isNotNull() & F.col("item_idx").isNotNull())
    pairs = (pairs.join(p.user_vectors.select("user_id"), "user_id", "left_semi")
             .join(p.item_vectors.select("item_id"), "item_id", "left_semi"))
    u = p.tables.viewer_embeddings.filter(is_usable_vector("embedding")).select(
        "user_id", unit_vector("embedding").alias("u"))
    v = p.tables.item_embeddings.filter(is_usable_vector("embedding")).select(
        "item_id", unit_vector("embedding").alias("v"))
    tasks = md.pair_tasks(p.rows("val"))
    joined = pairs.select("user_id", "item_id").repartition(tasks, "user_id").join(u, "user_id").repartition(tasks, "item_id").join(v, "item_id")
    return md.contrastive_loss(joined)


# --- re-ranker ---------------------------------------------------------------------------------

_RERANKERS: dict = {}


class Reranker(NamedTuple):
    """A fitted re-ranker as read back from ``folder``, and the examples with their subsets."""

    model: rr.Reranker
    examples: DataFrame
    folder: str


def fit_for(p: PreparedDataset, out_dir: str | None = None) -> Reranker:
    """Fit the re-ranker on the 'fit' examples and save it with its loss history.

    The fitted model is kept for the rest of the application, so the jobs
    that score with it reuse one fit.
    """
    key = (id(p.spark), p.spark.sparkContext.applicationId, p.tables.root, p.version, out_dir)
    if key not in _RERANKERS:
        _RERANKERS[key] = _fit_reranker(p, out_dir or work_path(p.spark, "reranker"))
    return _RERANKERS[key]


def _fit_reranker(p: PreparedDataset, out: str) -> Reranker:
    ex = examples_for(p)
    data = materialize(ex.join(rk.holdout_split(ex), ["user_id", "item_id"]), "reranker-data")
    model, history = rr.fit_reranker(data, 2 * len(p.vocab) + md.NUM_PAIR_FEATURES_EXTRA)
    saved = [(bytearray(model.weights.tobytes()), model.width, min(h[2] for h in history))]
    p.spark.createDataFrame(saved, "weights binary, width int, best_val_loss double").write.mode("overwrite").parquet(f"{out}/model")
    p.spark.createDataFrame(history, rr.HISTORY_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{out}/history")
    return Reranker(load_reranker(p.spark, out), data, out)


def load_reranker(spark: SparkSession, folder: str) -> rr.Reranker:
    """The model that ``fit_for`` saved under ``folder``."""
    saved = spark.read.parquet(f"{folder}/model").first()
    return rr.Reranker(np.frombuffer(bytes(saved["weights"]), np.float32), saved["width"])


def train_reranker(spark: SparkSession, root: str) -> DataFrame:
    """Fit the re-ranker and score every example with it."""
    fitted = fit_for(PreparedDataset.shared(spark, root))
    return rr.score_reranker(fitted.model, fitted.examples).select("user_id", "item_id", "label", "subset", "score")


def training_history(spark: SparkSession, root: str) -> DataFrame:
    """Loss curves of the towers and the re-ranker: one row per epoch, with the epoch whose model was kept."""
    p = PreparedDataset.shared(spark, root)
    towers = tj.fit_towers(p)
    rows = [(h.epoch, h.train_loss, h.val_loss, h.epoch == towers.kept) for h in towers.history]
    curves = spark.createDataFrame(rows, rr.HISTORY_SCHEMA).select(F.lit("two_tower").alias("model"), "*")
    return curves.unionByName(spark.read.parquet(f"{fit_for(p).folder}/history").select(F.lit("reranker").alias("model"), "*"))


def publish_recommendations(spark: SparkSession, root: str, out_dir: str | None = None, k: int = DEMO_K) -> DataFrame:
    """Every indexed user's best movies by the saved re-ranker, written as a table sorted by user for lookups.

    Users without retrieved movies get the most-rated ones.
    """
    p = PreparedDataset.shared(spark, root)
    users = p.user_ids.select("user_id")
    user_emb = p.tables.viewer_embeddings.join(users, "user_id", "left_semi")
    cands = materialize(vx.knn_exact(user_emb, p.tables.item_embeddings, SCORING_POOL), "cands")
    lists = materialize(_reranked(load_reranker(spark, fit_for(p).folder), _features_for(p, cands), cands, k), "lists")
    filled = rk.popularity_fallback(users, lists.select("user_id", "rank", "item_id", "score"),
                                    popular_items(p.catalog, k), p.catalog, k)
    source = F.when(F.col("source") == "popularity", F.col("source")).otherwise("retrieval+reranker")
    published = rk.attach_metadata(filled, p.catalog, score_cols=("score",)).select(
        "user_id", "rank", "item_id", "score", source.alias("source"), "title", "genres", "avg_rating")
    out = out_dir or work_path(spark, "published-recommendations")
    published.repartitionByRange("user_id").sortWithinPartitions("user_id", "rank").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _reranked(model, feats: DataFrame, cands: DataFrame, k: int) -> DataFrame:
    scored = rr.score_reranker(model, feats)
    j = cands.join(scored.select("user_id", "item_id", "score"), ["user_id", "item_id"])
    return rk.top_k_per_user(j, F.col("score"), k)


def rerank(spark: SparkSession, root: str, k: int = EVAL_K) -> DataFrame:
    """Each user's 100 unseen retrieved movies re-ordered by the fitted re-ranker, cut to k."""
    p = PreparedDataset.shared(spark, root)
    model = fit_for(p).model
    cands = materialize(vx.knn_exact(p.tables.viewer_embeddings, p.tables.item_embeddings, SCORING_POOL, p.seen()), "cands")
    return _reranked(model, _features_for(p, cands), cands, k)


def evaluate_reranked(spark: SparkSession, root: str) -> DataFrame:
    """Retrieval followed by re-ranking, scored on the test split (users without candidates skipped)."""
    p = PreparedDataset.shared(spark, root)
    return evaluate_reranked_on(p, fit_for(p).model)


def evaluate_reranked_on(p: PreparedDataset, model) -> DataFrame:
    truth = materialize(p.truth("test").join(p.user_ids.select("user_id"), "user_id", "left_semi"), "truth")
    users = truth.select("user_id").distinct()
    user_emb = p.tables.viewer_embeddings.join(users, "user_id", "left_semi")
    cands = materialize(vx.knn_exact(user_emb, p.tables.item_embeddings, SCORING_POOL, p.seen()), "cands")
    ranked = _reranked(model, _features_for(p, cands), cands, EVAL_K)
    return mt.ranking_metrics(ranked.select("user_id", "rank", "item_id"), truth, on_empty="skip")


def recommend_with_reranker(spark: SparkSession, root: str) -> DataFrame:
    """Serve logged requests: retrieval, live profiles over offline ones, re-ranking, cut to k."""
    p = PreparedDataset.shared(spark, root)
    model = fit_for(p).model
    t = p.tables
    reqs = materialize(rj.request_status(t.request_log.select("request_id", "user_id", "k"), p.user_ids),
                       "requests")
    served = reqs.filter(F.col("reject_status").isNull())
    users = served.select("user_id").distinct()
    user_emb = t.viewer_embeddings.join(users, "user_id", "left_semi")
    cands = materialize(vx.knn_exact(user_emb, t.item_embeddings, SCORING_POOL), "cands")
    online = pf.online_profiles(ej._valid(t), p.movies)
    profiles = pf.overlay_profiles(p.profiles, online)
    scored = rr.score_reranker(model, _features_for(p, cands, profiles))
    ranked = rk.top_k_per_user(cands.join(scored.select("user_id", "item_id", "score"), ["user_id", "item_id"]),
                               F.col("score"), SCORING_POOL)
    ordered = ranked.select("user_id", "item_id", F.col("score").alias("score_out"), "retrieval_score",
                            (F.col("rank") - 1).alias("rerank_pos"))
    return rj.serve_requests(served, ordered, p.catalog, order_col="rerank_pos", source="retrieval+reranker")


# --- model comparison and the demo bundle ---------------------------------------------------------

def _timed(evaluate: Callable[[], DataFrame], model: str) -> tuple[DataFrame, float]:
    """The metrics of a model, and the milliseconds per user that retrieval, ranking and scoring took."""
    start = time.time()
    metrics = evaluate()
    rows = metrics.collect()
    elapsed = time.time() - start
    users = rows[0]["num_users_evaluated"] if rows else 0
    df = metrics.sparkSession.createDataFrame(rows, metrics.schema) if rows else metrics
    return df.withColumn("model", F.lit(model)), (elapsed * 1000.0 / users if users else 0.0)


def evaluate_models(spark: SparkSession, root: str, out_dir: str | None = None, reranker=None) -> DataFrame:
    """BM25 and embedding retrieval (and a re-ranker when given) under one protocol.

    Writes the metrics as JSON keyed by model, then by metric@k, with the
    mean time per evaluated user of each model.
    """
    p = PreparedDataset.shared(spark, root)
    parts = [_timed(lambda: rj.evaluate_bm25_on(p, EVAL_K), "bm25"), _timed(lambda: rj.evaluate_retrieval_on(p, EVAL_K), "two_tower")]
    if reranker is not None:
        parts.append(_timed(lambda: evaluate_reranked_on(p, reranker), "two_tower_reranked"))
    table = parts[0][0]
    for df, _ in parts[1:]:
        table = table.unionByName(df)
    table = table.select("model", "k", "precision", "recall", "ndcg", "num_users_evaluated")
    doc = {}
    for df, ms in parts:
        for r in df.collect():
            entry = doc.setdefault(r["model"], {"num_users_evaluated": r["num_users_evaluated"],
                                                "ms_per_user": round(ms, 3)})
            for metric in ("precision", "recall", "ndcg"):
                entry[f"{metric}@{r['k']}"] = r[metric]
    out = out_dir or work_path(spark, "evaluation")
    spark.createDataFrame([(json.dumps(doc, sort_keys=True),)], "value string").write.mode("overwrite").text(out)
    return table


def evaluate_models_reranked(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The model comparison with the fitted re-ranker included as 'two_tower_reranked'."""
    p = PreparedDataset.shared(spark, root)
    return evaluate_models(spark, root, out_dir, reranker=fit_for(p).model)


def read_evaluation(spark: SparkSession, path: str) -> DataFrame:
    """Read an evaluation written by ``evaluate_models`` back as (model, metric, value) rows."""
    raw = spark.read.text(path)
    parsed = raw.select(F.from_json("value", "map<string,map<string,double>>").alias("m"))
    return (parsed.select(F.explode("m").alias("model", "metrics"))
            .select("model", F.explode("metrics").alias("metric", "value")))


def demo_recommendations(p: PreparedDataset) -> DataFrame:
    """Sample recommendations of the demo: 20 sampled users, retrieval or popularity fallback."""
    users = rk.sample_users(p.user_ids.select("user_id"), DEMO_USERS, 42)
    user_emb = p.tables.viewer_embeddings.join(users, "user_id", "left_semi")
    cands = vx.knn_exact(user_emb, p.tables.item_embeddings, DEMO_POOL)
    known = cands.join(p.catalog.select("item_id"), "item_id", "left_semi")
    kept = top_k_per_group(known, ["user_id"], [F.col("retrieval_rank").asc()], DEMO_K, "rank")
    recs = kept.select("user_id", "rank", "item_id", F.round("retrieval_score", 6).alias("score"))
    popular = popular_items(p.catalog, DEMO_K)
    filled = rk.popularity_fallback(users, recs, popular, p.catalog, DEMO_K)
    return rk.attach_metadata(filled, p.catalog, score_cols=()).select(
        "user_id", "rank", "item_id", "score", "title", "genres", "avg_rating", "source")


def export_offline_demo(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish metrics, latency, stats, the 500 most-rated movies and sample recommendations."""
    p = PreparedDataset.shared(spark, root)
    out = (out_dir or work_path(spark, "demo")).rstrip("/")
    evaluate_models(spark, root, f"{out}/metrics")
    ej.latency_summary(spark, root, f"{out}/latency")
    p.stats().coalesce(1).write.mode("overwrite").json(f"{out}/dataset_stats")
    popular_items(p.catalog, 500).write.mode("overwrite").json(f"{out}/catalog")
    recs = materialize(demo_recommendations(p), "demo-recs")
    (recs.groupBy("user_id")
     .agg(F.sort_array(F.collect_list(F.struct("rank", "item_id", "score", "title", "genres",
                                               "avg_rating", "source"))).alias("recommendations"))
     .write.mode("overwrite").json(f"{out}/recommendations"))
    return recs


# --- serving requests on a stream ---------------------------------------------------------------------

def serve_request_batch(p: PreparedDataset, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(answers, rejects) for one batch of requests, as ``batch_recommend`` answers them."""
    reqs = rj.request_status(batch.select("request_id", "user_id", "k"), p.user_ids)
    rejects = reqs.filter(F.col("reject_status").isNotNull()).select(
        "request_id", "user_id", "k", F.col("reject_status").alias("status"))
    served = reqs.filter(F.col("reject_status").isNull())
    user_emb = p.tables.viewer_embeddings.join(served.select("user_id").distinct(), "user_id", "left_semi")
    cands = vx.knn_exact(user_emb, p.tables.item_embeddings, SCORING_POOL)
    return rj.serve_requests(served, cands, p.catalog), rejects


def stream_recommend_requests(spark: SparkSession, root: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer requests arriving on a stream, each once across restarts; returns all answers.

    Each micro-batch writes its answers and rejects under its own batch id,
    overwriting on replay, so a restarted query neither skips nor repeats.
    """
    p = PreparedDataset.shared(spark, root)
    out = (out_dir or work_path(spark, "served")).rstrip("/")
    reader = spark.readStream.schema(SCHEMAS["request_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    src = reader.parquet(ej.stream_path(p.tables.root, "request_log"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        answers, rejects = serve_request_batch(p, batch)
        answers.write.mode("overwrite").parquet(f"{out}/answers/batch_id={int(batch_id)}")
        rejects.write.mode("overwrite").parquet(f"{out}/rejects/batch_id={int(batch_id)}")

    q = (src.writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())
    ej.finish_stream(q)
    cols = ["request_id", "user_id", "rank", "item_id", "score", "retrieval_score", "title", "genres",
            "avg_rating", "retrieval_source"]
    return spark.read.parquet(f"{out}/answers").select(*cols)


# --- DuckDB statements of the same results, over the tables as views ---------------------------


def _features_sql(cands: str) -> str:
    """The 44 pair features of the rows of CTE ``cands`` (user_id, item_id, retrieval_score, retrieval_rank)."""
    return f"""
feats AS (
  SELECT c.user_id, c.item_id,
         CASE WHEN a.item_id IS NULL THEN [0.0 FOR i IN range(44)] ELSE list_concat(
           [c.retrieval_score,
            CASE WHEN len(COALESCE(p.e, [])) > 0
                 THEN len(list_filter(p.e, lambda x: list_contains(a.genres, x.genre))) / len(p.e) ELSE 0.0 END,
            ln(1 + a.num_ratings) / ln(1 + 3428),
            a.avg_rating / 5.0,
            (CASE WHEN a.year > 0 THEN a.year ELSE 1960 END - 1919) / 81.0],
           list_transform(v, lambda g: CASE WHEN list_contains(a.genres, g) THEN 1.0 ELSE 0.0 END),
           [COALESCE(p.avg_rating, 0.0) / 5.0, ln(1 + COALESCE(p.num_ratings, 0)) / ln(1 + 2314)],
           [COALESCE(list_sum([CASE WHEN x.genre = g THEN x.cnt ELSE 0 END FOR x IN COALESCE(p.e, [])]), 0)
            / greatest(COALESCE(list_sum([x.cnt FOR x IN COALESCE(p.e, [])]), 0), 1) FOR g IN v],
           [c.retrieval_rank / 100.0]) END AS features
  FROM {cands} c CROSS JOIN vocab
  LEFT JOIN active_items a ON a.item_id = c.item_id
  LEFT JOIN profiles p ON p.user_id = c.user_id)"""


MODEL_CTE = SPLIT_CTE + PROFILE_PARTS + VECTOR_PARTS + "," + VOCAB_CTE

CANDIDATE_FEATURES_SQL = "WITH " + MODEL_CTE + """,
cands AS (
  SELECT user_id, item_id, retrieval_score,
         row_number() OVER (PARTITION BY user_id ORDER BY round(retrieval_score, 9) DESC, item_id) - 1
           AS retrieval_rank
  FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = p.user_id AND s.item_id = p.item_id)
  QUALIFY retrieval_rank < 100),""" + _features_sql("cands") + """
SELECT user_id, item_id, features FROM feats"""

EXAMPLES_CTE = MODEL_CTE + """,
val_truth AS (SELECT DISTINCT user_id, item_id FROM prepared WHERE split = 'val' AND rating >= 4.0),
sampled AS (
  SELECT id AS user_id FROM ids
  WHERE entity = 'user' AND id IN (SELECT user_id FROM val_truth)
  ORDER BY md5('42:' || CAST(id AS VARCHAR)), id LIMIT 2000),
train_seen AS (SELECT DISTINCT user_id, item_id FROM prepared WHERE split = 'train'),
cands AS (
  SELECT user_id, item_id, retrieval_score,
         row_number() OVER (PARTITION BY user_id ORDER BY round(retrieval_score, 9) DESC, item_id) - 1
           AS retrieval_rank
  FROM pairs p
  WHERE p.user_id IN (SELECT user_id FROM sampled)
    AND NOT EXISTS (SELECT 1 FROM train_seen s WHERE s.user_id = p.user_id AND s.item_id = p.item_id)
  QUALIFY retrieval_rank < 50),""" + _features_sql("cands") + """,
examples AS (
  SELECT c.user_id, c.item_id, CAST(c.retrieval_rank AS INTEGER) AS retrieval_rank,
         CASE WHEN t.item_id IS NULL THEN 0 ELSE 1 END AS label, f.features, c.retrieval_score
  FROM cands c JOIN feats f USING (user_id, item_id)
  LEFT JOIN val_truth t ON t.user_id = c.user_id AND t.item_id = c.item_id)"""

RERANKER_EXAMPLES_SQL = "WITH " + EXAMPLES_CTE + """
SELECT user_id, item_id, retrieval_rank, label, features FROM examples"""

HOLDOUT_SPLIT_SQL = "WITH " + EXAMPLES_CTE + """
SELECT user_id, item_id,
       CASE WHEN row_number() OVER (ORDER BY md5('42:' || CAST(user_id AS VARCHAR) || ':' || CAST(item_id AS VARCHAR)),
                                       user_id, item_id) - 1 < floor((SELECT count(*) FROM examples) * 85 / 100)
            THEN 'fit' ELSE 'val' END AS subset
FROM examples"""

LOG_LOSS_SQL = "WITH " + EXAMPLES_CTE + """
SELECT avg(-(label * greatest(CASE WHEN p > 0 THEN ln(p) ELSE -100 END, -100)
             + (1 - label) * greatest(CASE WHEN p < 1 THEN ln(1 - p) ELSE -100 END, -100))) AS loss,
       count(*) AS num_examples
FROM (SELECT label, (1 + retrieval_score) / 2 AS p FROM examples)"""

CONTRASTIVE_LOSS_SQL = "WITH " + MODEL_CTE + """,
val_pairs AS (
  SELECT p.user_id, p.item_id FROM prepared p
  WHERE p.split = 'val' AND p.user_idx IS NOT NULL AND p.item_idx IS NOT NULL
    AND p.user_id IN (SELECT id FROM ids WHERE entity = 'user')),
usable AS (
  SELECT v.user_id, v.item_id, u.vec AS u, i.vec AS w FROM val_pairs v
  JOIN uvec u USING (user_id) JOIN ivec i USING (item_id)),
batched AS (SELECT *, (row_number() OVER (ORDER BY user_id, item_id) - 1) // 512 AS batch FROM usable),
in_batch AS (SELECT *, row_number() OVER (PARTITION BY batch ORDER BY user_id, item_id) AS pos FROM batched),
logits AS (
  SELECT a.batch, a.pos, b.pos AS other,
         list_sum(list_transform(list_zip(a.u, b.w), lambda q: q[1] * q[2])) / 0.07 AS logit
  FROM in_batch a JOIN in_batch b ON a.batch = b.batch),
row_max AS (
  SELECT batch, pos, max(logit) AS mx, max(CASE WHEN other = pos THEN logit END) AS own
  FROM logits GROUP BY batch, pos),
row_loss AS (
  SELECT r.batch, r.pos, r.mx + ln(sum(exp(l.logit - r.mx))) - r.own AS loss
  FROM row_max r JOIN logits l ON l.batch = r.batch AND l.pos = r.pos
  GROUP BY r.batch, r.pos, r.mx, r.own),
per_batch AS (SELECT batch, avg(loss) AS loss, count(*) AS n FROM row_loss GROUP BY batch)
SELECT avg(loss) AS loss, count(*) AS num_batches, COALESCE(sum(n), 0) AS num_pairs FROM per_batch"""
