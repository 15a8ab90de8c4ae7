"""Near-duplicate documents by SimHash, found through Golay-coded keys.

A document's fingerprint has a bit set where more than half of its shingles'
64-bit hashes have it.  Fingerprints that differ in at most two bits are linked.
Equal fingerprints are merged first; the rest is a search over distinct ones.

A fingerprint falls into segments of 23, 23 and 18 bits.  With two errors among
them, one of four cases holds: one long segment is free of errors and the other
has one at most (either way round), the short segment is free of errors and the
first has one at most, or the second and the short one are free of errors.  A
segment "with one error at most" is matched through the binary Golay code of
length 23.  Its words lie within three bits of exactly one codeword, so of two
segments one bit apart, the first one's codeword is within four bits of the
second.  One side of the join therefore has a single key for each case, and the
other side one key for every codeword within four bits: one or six.

Defined results: null and empty texts have the fingerprint zero and are linked
like others; repeated rows share their component; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelrank.llm.components import connected_components
from reelrank.llm.texts import strings
from reelrank.session import materialize

MOST_BITS = 2
#: The generator polynomial x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the binary Golay code.
GENERATOR = 0b101011100011
PIECE = 1 << 17


def fingerprint(text: str, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, as an unsigned number."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    plain = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle, len(words))
    starts, ends = starts[:len(words) - width + 1].tolist(), (ends[width - 1:] - 1).tolist()
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), PIECE):
        hashes = np.array([xxh64_intdigest(plain[a:b], 42) for a, b in zip(starts[at:at + PIECE], ends[at:at + PIECE], strict=True)], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<u8")[0])


@cache
def codewords() -> np.ndarray:
    """All 4,096 codewords: the sums of shifted copies of the generator."""
    words = np.zeros(1, dtype=np.int64)
    for shift in range(12):
        words = np.concatenate([words, words ^ (GENERATOR << shift)])
    return words


@cache
def _errors() -> np.ndarray:
    """The pattern of up to three errors that leaves each remainder modulo the generator."""
    bits = [0, *(1 << i for i in range(23))]
    patterns = np.unique([a | b | c for a in bits for b in bits for c in bits])
    table = np.zeros(1 << 11, dtype=np.int64)
    table[_remainder(patterns)] = patterns
    return table


def _remainder(words: np.ndarray) -> np.ndarray:
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


def nearest_codeword(segments: np.ndarray) -> np.ndarray:
    """The one codeword within three bits of each 23-bit segment."""
    return segments ^ _errors()[_remainder(segments)]


def near_codewords(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, codeword) for every codeword within four bits of each 23-bit segment.

    Those are the nearest one and, where that is three bits away, the codewords
    of weight seven around it that hold all three errors.
    """
    light = codewords()[np.bitwise_count(codewords()) == 7]
    centres = nearest_codeword(segments)
    errors = segments ^ centres
    rows, found = [np.arange(len(segments))], [centres]
    far = np.flatnonzero(np.bitwise_count(errors) == 3)
    for start in range(0, len(far), 4096):
        at = far[start:start + 4096]
        row, word = np.nonzero((errors[at, None] & ~light) == 0)
        rows.append(at[row])
        found.append(centres[at[row]] ^ light[word])
    return np.concatenate(rows), np.concatenate(found)


def _segments(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    mask = np.uint64((1 << 23) - 1)
    return tuple(x.astype(np.int64) for x in (values & mask, values >> np.uint64(23) & mask, values >> np.uint64(46)))


def _keys(kind: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return kind << 46 | one << 23 | other


def single_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key): one key of each fingerprint for each case."""
    a, b, c = _segments(values)
    keys = [_keys(0, a, nearest_codeword(b)), _keys(1, nearest_codeword(a), b), _keys(2, nearest_codeword(a), c), _keys(3, b, c)]
    return np.tile(np.arange(len(values)), 4), np.concatenate(keys)


def all_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key): every key under which a fingerprint can be met by one up to two bits away."""
    a, b, c = _segments(values)
    (i, near_a), (j, near_b) = near_codewords(a), near_codewords(b)
    keys = [_keys(0, a[j], near_b), _keys(1, near_a, b[i]), _keys(2, near_a, c[i]), _keys(3, b, c)]
    return np.concatenate([j, i, i, np.arange(len(values))]), np.concatenate(keys)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, bits) of every document; ``bits`` is the fingerprint as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle) for t in strings(batch.column(1))], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, bits long")


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Pairs (a, b) of the fingerprints ``bits`` that differ in one or two bits."""

    def keyed(keys):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bits = batch.column(0).to_numpy(zero_copy_only=False)
                rows, own = keys(bits.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(bits[rows])], ["key", "bits"])
        return run

    one = distinct.mapInArrow(keyed(single_keys), "key long, bits long").withColumnRenamed("bits", "a")
    every = distinct.mapInArrow(keyed(all_keys), "key long, bits long").withColumnRenamed("bits", "b")
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS)
    return one.join(every, (one["key"] == every["key"]) & near).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked directly or through others share their smallest id.

    A document without an id takes part in linking, but never names a component
    that has other ids.
    """
    marked = materialize(fingerprints(docs, shingle), "simhash")
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("least_id"))
    groups = connected_components(fingerprint_links(distinct.select("bits")))
    grouped = (
        distinct.join(groups, distinct["bits"] == groups["node"], "left")
        .select("bits", "least_id", F.coalesce("component", "bits").alias("component"))
    )
    named = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    ids = grouped.join(named, "component").select(F.col("bits").alias("of"), "component_id")
    return (
        marked.join(ids, marked["bits"] == ids["of"])
        .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
    )
