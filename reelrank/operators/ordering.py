"""Ordered positions and top-k cuts that hold up under skew.

A plain ``row_number()`` over ``Window.partitionBy(user)`` sends all of one
user's rows to one task.  When one key holds a large share of the table (a
shared house account, say), that task holds that share.  The helpers here
number rows in two levels instead: rows are grouped by (key, coarse bucket),
where the bucket is monotone in the sort order (a day of the timestamp, a
prefix of a hash).  Per-bucket counts are tiny, so their prefix sums are
cheap; each row's position is its bucket's offset plus its row number inside
the bucket.  Hot keys are thereby spread over many buckets and tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import materialize

# Largest number of coarse buckets for global (un-keyed) numbering.  The
# per-bucket count table is broadcast, so this bounds its size.
MAX_GLOBAL_BUCKETS = 1 << 16


def positions_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                       coarse: Column, seq_col: str = "seq",
                       size_col: str | None = None) -> DataFrame:
    """Add the 1-based position of each row within its key group.

    ``coarse`` must be non-decreasing along ``order`` within a group (for
    example the day of a timestamp that leads the order).  With ``size_col``
    the group's row count is added as well.
    """
    keys = list(keys)
    d = df.withColumn("_coarse", coarse)
    counts = d.groupBy(*keys, "_coarse").agg(F.count(F.lit(1)).alias("_n"))
    by_key = Window.partitionBy(*keys)
    offsets = counts.select(
        *keys, "_coarse",
        F.coalesce(F.sum("_n").over(by_key.orderBy("_coarse").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.sum("_n").over(by_key).alias("_total"),
    )
    joined = d.join(offsets, on=[*keys, "_coarse"], how="inner")
    within = Window.partitionBy(*keys, "_coarse").orderBy(*order)
    out = joined.withColumn(seq_col, (F.row_number().over(within) + F.col("_off")).cast("int"))
    if size_col:
        out = out.withColumn(size_col, F.col("_total").cast("long"))
    return out.drop("_coarse", "_off", "_total")


def global_positions(df: DataFrame, order: Sequence[Column], coarse: Column,
                     pos_col: str = "pos") -> DataFrame:
    """Add a 0-based position over the whole table without a single-task window.

    ``coarse`` must be non-decreasing along ``order`` and take at most
    MAX_GLOBAL_BUCKETS distinct values; the count table per bucket is then
    small enough to broadcast.
    """
    d = df.withColumn("_coarse", coarse)
    counts = d.groupBy("_coarse").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_coarse",
        F.coalesce(F.sum("_n").over(Window.orderBy("_coarse").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
    )
    joined = d.join(F.broadcast(offsets), on="_coarse", how="inner")
    within = Window.partitionBy("_coarse").orderBy(*order)
    return (joined.withColumn(pos_col, (F.row_number().over(within) - 1 + F.col("_off")).cast("long"))
            .drop("_coarse", "_off"))


def dense_index(df: DataFrame, id_col: str, idx_col: str = "idx", keys: Sequence[str] = (),
                num_ranges: int | None = None) -> DataFrame:
    """Number distinct ids 0..N-1 in ascending id order, separately per ``keys`` group.

    Rows are range-partitioned on (keys, id), so each partition holds a
    contiguous id range and its partition number is monotone in the id
    within a group.  That number is the coarse bucket of
    ``positions_in_group``: per-bucket counts give offsets, and rows are
    numbered inside their own bucket.  No task ever sees more than one
    range, whatever the number or spread of the ids.
    """
    keys = list(keys)
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The range a row lands in depends on sampled bounds, so it is written
    # once and read back: the count and the numbering then see the same ranges.
    ranged = materialize(df.repartitionByRange(max(1, n), *[F.col(k) for k in keys], F.col(id_col))
                         .withColumn("_range", F.spark_partition_id()), "id-ranges")
    if not keys:
        ranged = ranged.withColumn("_all", F.lit(0))
    group = keys or ["_all"]
    out = positions_in_group(ranged, group, [F.col(id_col)], F.col("_range"), "_pos")
    out = out.withColumn(idx_col, (F.col("_pos") - 1).cast("long")).drop("_pos", "_range")
    return out.drop("_all") if not keys else out


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", zero_based: bool = False) -> DataFrame:
    """Keep the first k rows of each group under ``order`` and number them.

    Written as ``row_number() <= k`` with a literal k so that Spark plans a
    ``WindowGroupLimit``: a partial limit runs before the shuffle, so each
    map task sends at most k rows per group even for a hot key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
    rank = (F.col("_rn") - 1) if zero_based else F.col("_rn")
    return ranked.withColumn(rank_col, rank.cast("int")).drop("_rn")
