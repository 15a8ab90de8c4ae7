"""Mixing the sources of a corpus to target weights.

Every document gets a hash-random key.  Within a source, documents are taken in
key order until the source's word budget is used up, starting over where the
budget exceeds the source.  The place of the cut is found with distributed
prefix sums: first over the sums of 65,536 key ranges per source, then over the
rows of the one range that holds the cut.  A source of any size is therefore
spread over many tasks, and the result is a single small row per source.

Defined results: a null text has no words; a null source is a source of its own
and comes last; rows that share an id share one key, and a cut through them
takes the same share of each; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words: runs of anything but ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[int], most_repeats: int) -> DataFrame:
    """Add ``target`` to rows of (source, source_size).

    Sources in code-point order get the weights in turn and share the sum of all
    sizes by them.  A target stops at ``most_repeats`` times its source's size;
    what that leaves over goes to the others by weight.  Going through the
    sources by the share at which they fill up, the level at which all words are
    given out is the highest one met.
    """
    by_name = Window.orderBy(F.col("source").isNotNull().desc(), "source")
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    cycle = F.array(*[F.lit(int(w)) for w in weights])
    return (
        sources.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(cycle, F.col("place") % len(weights)))
        .withColumn("most", F.col("source_size") * most_repeats)
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
        .withColumn("level", F.max(F.col("left") / F.sum("weight").over(onward)).over(everything))
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")))
        .drop("place", "weight", "most", "left", "level")
    )


def _key(doc_id: Column) -> Column:
    return F.xxhash64(F.lit("mix"), doc_id)


def _key_range(key: Column) -> Column:
    return F.shiftrightunsigned(key, 48)


def mix_cuts(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """One row per source ``of`` the ``sizes`` (source, key, size): how much of it the mix takes.

    ``passes`` whole passes, then everything before (``cut_range``, ``cut_key``),
    and ``cut_left`` of the ``cut_size`` words at that key.
    """
    ranges = (
        sizes.groupBy("source", _key_range(F.col("key")).alias("range"))
        .agg(F.sum("size").alias("range_size"))
    )
    sources = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, most_repeats)
    sources = (
        sources.withColumn("passes", F.coalesce(F.expr("try_divide(round(target), source_size)").cast("long"), F.lit(0)))
        .withColumn("left", F.round("target").cast("long") - F.col("passes") * F.col("source_size"))
        .withColumnRenamed("source", "of")
    )
    same_source = F.col("source").eqNullSafe(F.col("of"))
    before = lambda size, order: F.coalesce(F.sum(size).over(
        Window.partitionBy("source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Tables with a row per source are written in one file, whose size then decides on a broadcast.
    crossed = materialize((
        ranges.withColumn("range_before", before("range_size", "range"))
        .join(sources, same_source)
        .where("range_before <= left and left < range_before + range_size")
        .select("of", F.col("range").alias("cut_range"), (F.col("left") - F.col("range_before")).alias("range_left"))
    ).repartition(1), "mix-ranges")
    found = (
        sizes.join(crossed, same_source & (_key_range(F.col("key")) == F.col("cut_range")))
        .groupBy("source", "cut_range", "range_left", "key").agg(F.sum("size").alias("cut_size"))
        .withColumn("key_before", before("cut_size", "key"))
        .where("key_before <= range_left and range_left < key_before + cut_size")
        .select(F.col("source").alias("cut_source"), "cut_range", F.col("key").alias("cut_key"),
                "cut_size", (F.col("range_left") - F.col("key_before")).alias("cut_left"))
    )
    return materialize((
        sources.join(found, F.col("of").eqNullSafe(F.col("cut_source")), "left")
        .select("of", "source_size", "target", "passes", "cut_range", "cut_key", "cut_size", "cut_left")
    ).repartition(1), "mix-cuts")


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, key, size) of every document, written once and read back."""
    slim = docs.select("doc_id", "source", _key(F.col("doc_id")).alias("key"), word_count(F.col("text")).alias("size"))
    return materialize(slim, "mix-sizes")


def mix_plan(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """Per document (doc_id, source, text): its size, its source's size and target, and the words taken of it.

    The words taken of a source add up to its rounded target, up to one word
    for each row that shares the id at the cut.
    """
    sizes = document_sizes(docs)
    cuts = mix_cuts(sizes, weights, most_repeats)
    at = _key_range(F.col("key"))
    extra = (
        F.when((at < F.col("cut_range")) | ((at == F.col("cut_range")) & (F.col("key") < F.col("cut_key"))), F.col("size"))
        .when(F.col("key") == F.col("cut_key"), F.expr("size * cut_left div cut_size"))
        .otherwise(F.lit(0))
    )
    return (
        sizes.join(cuts, F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size") + extra).cast("long").alias("taken"))
    )


def mix_documents(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` as often as the mix takes it, all columns kept.

    Documents stay whole here: the one at a source's cut is taken once more.
    """
    cuts = mix_cuts(document_sizes(docs), weights, most_repeats).select(
        F.col("of").alias("_of"), F.struct("passes", "cut_range", "cut_key", "cut_left").alias("_cut"))
    key = _key(F.col("doc_id"))
    at = _key_range(key)
    again = ((at < F.col("_cut.cut_range")) | ((at == F.col("_cut.cut_range")) & (key < F.col("_cut.cut_key")))
             | ((key == F.col("_cut.cut_key")) & (F.col("_cut.cut_left") > 0)))
    copies = (F.col("_cut.passes") + F.coalesce(again, F.lit(False)).cast("int")).cast("int")
    return (
        docs.join(cuts, docs["source"].eqNullSafe(F.col("_of")))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies)))
        .select(*[docs[c] for c in docs.columns])
    )
