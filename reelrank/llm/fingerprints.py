"""Short digests of documents whose difference tells how much their text differs.

Byte triplets within windows of five bytes are hashed into 256 buckets.  The
digest holds the logarithm of the text's length and, for each bucket, the
quartile that its count falls in.  Two digests are compared bucket by bucket;
the difference is bounded, so that likeness goes from 0 to 1.

Defined results: a null text is an empty one; texts under three bytes have no
triplets and differ from each other by length only; repeated rows are separate
neighbours in the order of (doc_id, text); a single document is its own next
one; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.texts import mixed, strings
from reelrank.session import materialize

BUCKETS = 256
#: A difference of this many quartile steps, or more, counts as unlike altogether.
MOST_DIFFERENCE = 320
PIECE = 1 << 20
#: Places of a window that make up its triplets; the first byte is always one of them.
TRIPLETS = ((1, 2), (1, 3), (2, 3), (2, 4))
_FIRST, _SECOND, _THIRD = (mixed(np.arange(256) + 256 * k).astype(np.uint8) for k in range(3))


def bucket_counts(data: np.ndarray) -> np.ndarray:
    """How many triplets of ``data`` fall into each bucket."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(data), PIECE):
        part = data[start:start + PIECE + 4]
        a, b, c = _FIRST[part], _SECOND[part], _THIRD[part]
        for kind, (i, j) in enumerate(TRIPLETS):
            n = min(PIECE, len(part) - j)
            if n > 0:
                counts += np.bincount(a[:n] ^ b[i:i + n] ^ c[j:j + n] ^ np.uint8(37 * kind), minlength=BUCKETS)
    return counts


def digest(text: bytes) -> str:
    """Two hexadecimal digits for the length and two bits for each bucket."""
    counts = bucket_counts(np.frombuffer(text, dtype=np.uint8))
    steps = np.partition(counts, (64, 128, 192))[[64, 128, 192]]
    codes = (counts[:, None] > steps).sum(axis=1).astype(np.uint8)
    packed = codes.reshape(-1, 4) @ np.array([64, 16, 4, 1], dtype=np.uint8)
    return f"{min(255, int(8 * np.log2(len(text) + 1))):02x}" + packed.astype(np.uint8).tobytes().hex()


def _codes(value: str) -> np.ndarray:
    packed = np.frombuffer(bytes.fromhex(value[2:]), dtype=np.uint8)
    return (packed[:, None] >> np.array([6, 4, 2, 0], dtype=np.uint8) & 3).astype(np.int16)


def likeness(one: str, other: str) -> float:
    """1 for equal digests, down to 0 for a difference of ``MOST_DIFFERENCE`` or more."""
    apart = np.abs(_codes(one) - _codes(other))
    difference = int(apart.sum()) + abs(int(one[:2], 16) - int(other[:2], 16))
    return 1 - min(difference, MOST_DIFFERENCE) / MOST_DIFFERENCE


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of ``following``."""
    tail = len(text) // 4
    return text[:len(text) - tail] + following[:tail]


SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compared(doc_id, text: str, own: str, following: str, following_digest: str) -> tuple:
    changed = edited(text, following).encode("utf-8", "replace")
    changed_digest = digest(changed)
    return (doc_id, len(text), hashlib.sha256(changed).hexdigest(), own, changed_digest,
            likeness(own, changed_digest), likeness(own, following_digest))


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)


NAMES = [x.split()[0] for x in SCHEMA.split(", ")]
TYPES = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
EDGE_NAMES, EDGE_TYPES = ["task", "edge", "edge_id", "edge_text"], [pa.int32(), pa.int32(), pa.int64(), pa.string()]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Digest every document, and compare it with an edited copy of itself and with the next document.

    Texts are sorted by id across the cluster once.  The first and last text of
    each task are written beside its rows, and a last step pairs each task's
    last document with the first one of the task that follows.
    """

    def in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, before = TaskContext.get().partitionId(), None
        out = lambda rows, edges: pa.RecordBatch.from_arrays(
            [*_batch(rows + [(None,) * len(NAMES)] * len(edges), NAMES, TYPES).columns,
             *_batch([(None,) * 4] * len(rows) + edges, EDGE_NAMES, EDGE_TYPES).columns], NAMES + EDGE_NAMES)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), strings(batch.column(1)), strict=True):
                own = digest(text.encode("utf-8", "replace"))
                if before is None:
                    yield out([], [(task, 0, doc_id, text)])
                else:
                    rows.append(_compared(*before, text, own))
                before = doc_id, text, own
            yield out(rows, [])
        if before:
            yield out([], [(task, 1, *before[:2])])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = waiting = None
        for batch in batches:
            rows = []
            for edge, doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strings(batch.column(2)), strict=True):
                if edge:
                    waiting = doc_id, text, digest(text.encode("utf-8", "replace"))
                else:
                    first = first or (text,)
                    if waiting:
                        rows.append(_compared(*waiting, text, digest(text.encode("utf-8", "replace"))))
            yield _batch(rows, NAMES, TYPES)
        if waiting:
            yield _batch([_compared(*waiting, first[0], digest(first[0].encode("utf-8", "replace")))], NAMES, TYPES)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = materialize(ordered.mapInArrow(in_order, f"{SCHEMA}, task int, edge int, edge_id long, edge_text string"), "fingerprints")
    edges = rows.where("task is not null").select("task", "edge", "edge_id", "edge_text")
    last = edges.repartition(1).sortWithinPartitions("task", "edge").select("edge", "edge_id", "edge_text").mapInArrow(across, SCHEMA)
    return rows.where(F.col("task").isNull()).select(*NAMES).unionByName(last)
