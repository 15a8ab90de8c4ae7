"""Per-user ranked lists: exclusion, cutting, fallback, sampling and decoration.

Top-k cuts use ``row_number() <= k`` with a literal k, which Spark plans as
a ``WindowGroupLimit``: each map task keeps at most k rows per user before
the shuffle, so a hot user costs k rows per task instead of all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.columns import seeded_digest
from reelrank.operators.ordering import global_positions, top_k_per_group

# Hex digits of an MD5 digest used as the coarse sort bucket (16**3 buckets).
DIGEST_BUCKET_DIGITS = 3


def exclude_seen_from_pool(users: DataFrame, pool: DataFrame, seen: DataFrame, k: int = 10) -> DataFrame:
    """For each user, the first k pool items (by pool rank) the user has not seen.

    ``pool`` holds (rank 1-based, item_id, score) and is small by construction
    (a literal top-n); it is broadcast.  Instead of pairing every user with
    the whole pool, each user is paired with only the first
    ``k + (number of pool items the user has seen)`` pool ranks, which is
    exactly enough to fill k unseen slots.
    """
    pool_b = F.broadcast(pool.select(F.col("rank").alias("pool_rank"), "item_id", "score"))
    seen_in_pool = seen.join(pool_b, "item_id").select("user_id", "item_id", "pool_rank")
    n_seen = seen_in_pool.groupBy("user_id").agg(F.count(F.lit(1)).alias("_ns"))
    reach = (users.select("user_id").distinct()
             .join(n_seen, "user_id", "left")
             .select("user_id", (F.lit(k) + F.coalesce("_ns", F.lit(0))).alias("_reach")))
    wanted = reach.select("user_id", F.explode(F.sequence(F.lit(1), F.col("_reach"))).alias("pool_rank"))
    cands = wanted.join(pool_b, "pool_rank")
    unseen = cands.join(seen_in_pool, ["user_id", "item_id", "pool_rank"], "left_anti")
    ranked = top_k_per_group(unseen, ["user_id"], [F.col("pool_rank").asc()], k, "rank")
    return ranked.select("user_id", "rank", "item_id", F.col("score").cast("double").alias("score"))


def exclude_seen(scored: DataFrame, seen: DataFrame, k: int, score_col: str = "score",
                 rank_col: str = "rank", zero_based: bool = False) -> DataFrame:
    """Drop seen (user, item) pairs, then keep the k best per user and renumber.

    Order is score descending (rounded to 9 decimals so engines agree on
    ties), then item_id ascending.
    """
    unseen = scored.join(seen.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    order = [F.round(F.col(score_col), 9).desc(), F.col("item_id").asc()]
    return top_k_per_group(unseen, ["user_id"], order, k, rank_col, zero_based)


def top_k_per_user(candidates: DataFrame, second_score: Column, k: int = 10) -> DataFrame:
    """Reorder retrieval candidates by ``second_score``; ties keep retrieval order.

    Input columns: user_id, item_id, retrieval_score, retrieval_rank.
    Output: user_id, rank (1-based), item_id, score, retrieval_score.
    """
    scored = candidates.withColumn("score", second_score.cast("double"))
    ranked = top_k_per_group(scored, ["user_id"],
                             [F.col("score").desc(), F.col("retrieval_rank").asc()], k, "rank")
    return ranked.select("user_id", "rank", "item_id", "score", "retrieval_score")


def attach_metadata(ranked: DataFrame, catalog: DataFrame, score_cols=("score", "retrieval_score")) -> DataFrame:
    """Add title, genres and avg_rating ('' / [] / 0.0 for unknown movies); round scores to 6."""
    meta = catalog.select("item_id", "title", "genres", "avg_rating")
    joined = ranked.join(meta, "item_id", "left")
    rounded = {c: F.round(F.col(c), 6).alias(c) for c in score_cols if c in ranked.columns}
    out = [rounded.get(c, F.col(c)) for c in ranked.columns]
    return joined.select(
        *out,
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        F.coalesce("avg_rating", F.lit(0.0)).alias("avg_rating"),
    )


def popularity_list(popular: DataFrame, catalog: DataFrame, k: int) -> DataFrame:
    """The first k popular movies with score n / (largest n of the catalog), 0.0 when that is 0."""
    m = catalog.agg(F.max("num_ratings").alias("_m"))
    top = popular.filter(F.col("rank") <= k).crossJoin(F.broadcast(m))
    score = F.when(F.col("_m") > 0, F.col("num_ratings").cast("double") / F.col("_m")).otherwise(F.lit(0.0))
    return top.select("rank", "item_id", score.alias("score"))


def popularity_fallback(users: DataFrame, recs: DataFrame, popular: DataFrame, catalog: DataFrame,
                        k: int = 10) -> DataFrame:
    """Keep each user's recommendations; users without any get the k most popular movies.

    ``recs`` holds (user_id, rank 1-based, item_id, score).  The popular list
    is a literal top-k, so pairing it with the users lacking results is a
    broadcast of k rows.
    """
    kept = recs.select("user_id", "rank", "item_id", F.col("score").cast("double"),
                       F.lit("retrieval").alias("source"))
    lacking = users.select("user_id").distinct().join(recs.select("user_id").distinct(), "user_id", "left_anti")
    fill = (lacking.crossJoin(F.broadcast(popularity_list(popular, catalog, k)))
            .select("user_id", F.col("rank").cast("int"), "item_id", "score",
                    F.lit("popularity").alias("source")))
    return kept.unionByName(fill)


def sample_users(users: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """user_id and sample_rank of the first n users by md5('seed:id'), ties by id.

    A global top-n (``TakeOrderedAndProject``): each task keeps n rows, so
    only n rows per task reach the final ordering.
    """
    digest = seeded_digest(seed, "user_id")
    top = users.select("user_id", digest.alias("_d")).orderBy("_d", "user_id").limit(n)
    ranked = top_k_per_group(top.withColumn("_all", F.lit(0)), ["_all"],
                             [F.col("_d").asc(), F.col("user_id").asc()], n, "sample_rank")
    return ranked.select("user_id", "sample_rank")


def holdout_positions(examples: DataFrame, seed: int = 42) -> DataFrame:
    """user_id, item_id and the 0-based ``pos`` of each example in md5('seed:user:item') order.

    Positions are numbered without a single-task window: rows are bucketed by
    the leading hex digits of the digest (monotone in the digest), and each
    bucket's offset comes from a broadcast prefix-sum of bucket counts.
    """
    d = examples.select("user_id", "item_id", seeded_digest(seed, "user_id", "item_id").alias("_d"))
    bucket = F.conv(F.substring("_d", 1, DIGEST_BUCKET_DIGITS), 16, 10).cast("int")
    return global_positions(d, [F.col("_d"), F.col("user_id"), F.col("item_id")], bucket, "pos").drop("_d")


def holdout_split(examples: DataFrame, share: float = 0.85, seed: int = 42) -> DataFrame:
    """Mark the first floor(share*N) rows in ``holdout_positions`` order as 'fit', the rest 'val'."""
    total = examples.agg(F.count(F.lit(1)).alias("_n"))
    cut = F.floor(F.col("_n").cast("double") * share) if share != 0.85 else F.floor(F.col("_n") * 85 / 100)
    return (holdout_positions(examples, seed).crossJoin(F.broadcast(total))
            .select("user_id", "item_id",
                    F.when(F.col("pos") < cut, "fit").otherwise("val").alias("subset")))


__all__ = [
    "attach_metadata",
    "exclude_seen",
    "exclude_seen_from_pool",
    "holdout_positions",
    "holdout_split",
    "popularity_fallback",
    "popularity_list",
    "sample_users",
    "top_k_per_user",
]
