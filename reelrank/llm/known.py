"""A filter of fixed size that goes before joins with much text on one side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The table of known hashes has 2^WORD_BITS rows of 64 bits.
WORD_BITS = 18


def with_known_hash(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Rows whose ``hash`` may be in ``known`` (hash): all that are, and few others.

    The hashes are reduced to a table of 64-bit words of fixed length, so it can
    be broadcast whatever the number of hashes.
    """
    word, bit = F.shiftrightunsigned("hash", 64 - WORD_BITS), F.expr("shiftleft(1L, cast(hash & 63 as int))")
    table = known.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return rows.join(F.broadcast(table), word == F.col("word")).where(F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits")
