"""Preparing the rating history: cold-user filter, temporal split and dense ids.

These operators turn raw ratings into the split, indexed dataset that every
later job reads.  They are written so that one very active user (a shared
house account holding a large share of all rows) never lands in one task:
counts are partial aggregates, and per-user positions are numbered in
(user, day) pieces whose offsets come from a small prefix-sum table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ordering import dense_index, positions_in_group

RATING_COLUMNS = ["user_id", "item_id", "rating", "timestamp"]
SPLITS = ("train", "val", "test")
SECONDS_PER_DAY = 86_400


def rows_per_user(ratings: DataFrame) -> DataFrame:
    """user_id and n, the number of rating rows (repeats and null ratings count)."""
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


def filter_cold_users(ratings: DataFrame, min_interactions: int = 5, also: Sequence[str] = ()) -> DataFrame:
    """Every rating row of users with at least ``min_interactions`` rows, unchanged, with the further columns ``also``.

    The per-user count is a partial aggregate; the kept-user list then
    filters the ratings through a left-semi join, which AQE turns into a
    broadcast when the list is small and splits when one user is hot.
    """
    keep = rows_per_user(ratings).filter(F.col("n") >= min_interactions).select("user_id")
    return ratings.join(keep, "user_id", "left_semi").select(*RATING_COLUMNS, *also)


def active_entities(kept: DataFrame, viewers: DataFrame, movies: DataFrame) -> DataFrame:
    """entity ('user'/'item') and id of viewers and movies that occur in ``kept`` ratings."""
    users = (viewers.select(F.col("user_id").alias("id"))
             .join(kept.select(F.col("user_id").alias("id")).distinct(), "id", "left_semi")
             .select(F.lit("user").alias("entity"), "id"))
    items = (movies.select(F.col("item_id").alias("id"))
             .join(kept.select(F.col("item_id").alias("id")).distinct(), "id", "left_semi")
             .select(F.lit("item").alias("entity"), "id"))
    return users.unionByName(items)


def temporal_split(kept: DataFrame, train: float = 0.8, val: float = 0.1, tie_breaks: Sequence[str] = ()) -> DataFrame:
    """Per user, number rows in time order and cut them into train, val and test.

    Order: timestamp, item_id, rating with nulls first, then the columns
    ``tie_breaks``, which stay in the result.  With n rows,
    a = max(1, floor(n*train)) and b = max(a+1, floor(n*(train+val)));
    positions 1..a are train, a+1..b val, the rest test.  The default
    fractions are computed in integer arithmetic (8n div 10, 9n div 10) so
    they agree exactly with other engines.
    """
    order = [F.col("timestamp").asc(), F.col("item_id").asc(), F.col("rating").asc_nulls_first(), *tie_breaks]
    day = F.floor(F.col("timestamp") / SECONDS_PER_DAY)
    numbered = positions_in_group(kept, ["user_id"], order, day, "seq", "n")
    n = F.col("n")
    if (train, val) == (0.8, 0.1):
        a_raw = F.floor(n * 8 / 10)
        b_raw = F.floor(n * 9 / 10)
    else:
        a_raw = F.floor(n.cast("double") * train)
        b_raw = F.floor(n.cast("double") * (train + val))
    a = F.greatest(F.lit(1), a_raw.cast("long"))
    b = F.greatest(a + 1, b_raw.cast("long"))
    split = (F.when(F.col("seq") <= a, "train")
             .when(F.col("seq") <= b, "val")
             .otherwise("test"))
    return numbered.select(*RATING_COLUMNS, *tie_breaks, F.col("seq").cast("int").alias("seq"), split.alias("split"))


def dense_ids(active: DataFrame) -> DataFrame:
    """entity, id and idx: ids of each entity numbered 0..N-1 in ascending order."""
    return dense_index(active.select("entity", "id"), "id", "idx", keys=["entity"]).select("entity", "id", "idx")


def id_map(ids: DataFrame, entity: str, key: str, idx_col: str) -> DataFrame:
    """One entity's rows of ``dense_ids`` renamed to (key, idx_col)."""
    return ids.filter(F.col("entity") == entity).select(F.col("id").alias(key), F.col("idx").alias(idx_col))


def index_ratings(split: DataFrame, ids: DataFrame) -> DataFrame:
    """Attach user_idx and item_idx; a rating whose entity has no index keeps nulls."""
    return (split
            .join(id_map(ids, "user", "user_id", "user_idx"), "user_id", "left")
            .join(id_map(ids, "item", "item_id", "item_idx"), "item_id", "left")
            .select(*RATING_COLUMNS, "split", "user_idx", "item_idx"))


def seen_items(prepared: DataFrame, splits: Sequence[str] = ("train", "val")) -> DataFrame:
    """Distinct (user_id, item_id) rated in any of ``splits``, null ratings included."""
    return (prepared.filter(F.col("split").isin(list(splits)))
            .select("user_id", "item_id").distinct())


def ground_truth(prepared: DataFrame, split: str = "test", min_rating: float = 4.0) -> DataFrame:
    """Distinct (user_id, item_id) rated at least ``min_rating`` in ``split``."""
    return (prepared.filter((F.col("split") == split) & (F.col("rating") >= min_rating))
            .select("user_id", "item_id").distinct())


def dataset_stats(prepared: DataFrame, ids: DataFrame, item_dim: int, user_dim: int) -> DataFrame:
    """One row of headline counts: indexed users and items, rows per split, widths."""
    split_counts = prepared.agg(
        F.count_if(F.col("split") == "train").alias("num_train"),
        F.count_if(F.col("split") == "val").alias("num_val"),
        F.count_if(F.col("split") == "test").alias("num_test"),
        F.count(F.lit(1)).alias("total_interactions"),
    )
    id_counts = ids.agg(
        F.count_if(F.col("entity") == "user").alias("num_users"),
        F.count_if(F.col("entity") == "item").alias("num_items"),
    )
    return (id_counts.crossJoin(split_counts)
            .select(F.col("num_users").cast("long"), F.col("num_items").cast("long"),
                    F.col("num_train").cast("long"), F.col("num_val").cast("long"),
                    F.col("num_test").cast("long"), F.col("total_interactions").cast("long"),
                    F.lit(item_dim).cast("int").alias("item_feature_dim"),
                    F.lit(user_dim).cast("int").alias("user_feature_dim")))


def training_pairs(prepared: DataFrame, user_vecs: DataFrame, item_vecs: DataFrame,
                   split: str = "train") -> DataFrame:
    """Rows of ``split`` with both indices, joined to both side vectors; all are positives."""
    rows = prepared.filter((F.col("split") == split) & F.col("user_idx").isNotNull()
                           & F.col("item_idx").isNotNull())
    return (rows
            .join(user_vecs.select("user_id", F.col("features").alias("user_features")), "user_id")
            .join(item_vecs.select("item_id", F.col("features").alias("item_features")), "item_id")
            .select("user_id", "item_id", "user_idx", "item_idx", "user_features", "item_features"))


__all__ = [
    "RATING_COLUMNS",
    "SPLITS",
    "active_entities",
    "dataset_stats",
    "dense_ids",
    "filter_cold_users",
    "ground_truth",
    "id_map",
    "index_ratings",
    "rows_per_user",
    "seen_items",
    "temporal_split",
    "training_pairs",
]
