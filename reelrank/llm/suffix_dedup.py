"""Removing long byte strings that stand earlier in the corpus, with suffix arrays.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier (in
a document with a smaller id, or earlier in the same one) is removed.  Strings
are judged on the corpus as it was, and never cross documents.

Suffix arrays are built shard by shard.  What belongs together is found first:
of the short grams within a string, the one with the smallest hash is its
anchor, so equal strings have equal anchors.  Neighbouring strings mostly share
theirs and travel as one passage, and only anchors that occur twice go on.
Passages that are the same byte for byte count as one from then on, standing at
its earliest place.  A shard holds all different passages of its anchors; in its
suffix array equal strings lie side by side, and the common prefixes of
neighbours, compared in text order, tell where one string ends and another
begins.  Where a common text stands beside ever different ones, an anchor can
have more passages than one task should hold.  Their strings are dealt out by
their own hashes instead, and the earliest place of each is found by grouping.

Defined results: a null text is an empty one; rows alike in id and text are one
document; rows that share only their id are told apart by a hash of the text;
texts shorter than the length keep all bytes; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.known import with_known_hash
from reelrank.llm.suffix_array import suffix_array
from reelrank.llm.texts import BASE, BYTE_VALUES, mixed, pieces
from reelrank.llm.writing import write_and_release

LENGTH = 100
GRAM = 48
SECTION = 1 << 20
#: A shard's suffix array is built when this many bytes of passages have come together.
SHARD_BYTES = 1 << 20
#: Different passages of one anchor that a task holds; building their suffix array takes some 60 times as much memory.
ANCHOR_BYTES = 4 << 20


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, start, count, anchor) of runs of neighbouring strings with one anchor, in some texts laid end to end."""
    parts = []
    for begin in range(0, len(data) - LENGTH + 1, SECTION):
        part = data[begin:begin + SECTION + LENGTH - 1]
        n = len(part)
        with np.errstate(over="ignore"):
            powers = np.cumprod(np.full(n, BASE, dtype=np.uint64))
            inverse = np.cumprod(np.full(n, np.uint64(pow(int(BASE), -1, 1 << 64)), dtype=np.uint64))
            sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[part] * powers))
            grams = mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[:n - GRAM + 1])
        place_bits = np.uint64((1 << 21) - 1)
        least = grams & ~place_bits | np.arange(len(grams), dtype=np.uint64)
        width, reach = LENGTH - GRAM + 1, 1
        while reach * 2 <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < width:
            least = np.minimum(least[:len(least) - width + reach], least[width - reach:])
        anchors = (least & place_bits).astype(np.int64)
        starts = np.arange(begin, begin + len(anchors))
        row = np.searchsorted(offsets, starts, side="right") - 1
        whole = starts + LENGTH <= offsets[row + 1]
        new = np.append(True, (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1]))
        first = np.flatnonzero(new)
        count = np.add.reduceat(whole.astype(np.int64), first)
        first, count = first[count > 0], count[count > 0]
        parts.append((row[first], starts[first] - offsets[row[first]], count, grams[anchors[first]].view(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True)) if parts else tuple(np.zeros(0, np.int64) for _ in range(4))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(anchor, doc_id, start, count) of all runs whose anchor occurs more than once."""
    schema, names = "anchor long, doc_id long, start int, count int", ["anchor", "doc_id", "start", "count"]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in pieces(batch.column(1)):
                row, start, count, anchor = anchored_runs(data, offsets)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), batch.column(0).take(pa.array(row + first)),
                                                  pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))], names)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row waits for the one that follows
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([held[0], batch] if held else [batch]).combine_chunks()
            anchor = table["anchor"].to_numpy()
            same = anchor[1:] == anchor[:-1]
            twice = np.append(bool(held and held[1]), same)
            twice[:-1] |= same
            held = table.slice(table.num_rows - 1).to_batches()[0], bool(twice[-1])
            yield from table.slice(0, table.num_rows - 1).filter(pa.array(twice[:-1])).to_batches()
        if held and held[1]:
            yield held[0]

    return (docs.select("doc_id", "text").mapInArrow(found, schema)
            .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(repeated, schema))


def passages(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """(key, doc_id, row_id, start, count, passage) with the bytes that the strings of each run cover.

    The key is the run's anchor.  Of equal passages met together only the
    earliest keeps its bytes; the others get a key of their own, so that copies
    of a frequent passage don't meet in one task.  Where rows share an id, each
    is cut at the runs of all; strings are judged by their bytes later on, so
    that only adds passages to look at.
    """
    each = runs.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list("anchor").alias("anchors"), F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))
    near = with_known_hash(docs.withColumn("hash", F.xxhash64("doc_id")), each.select(F.xxhash64("of").alias("hash")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, end, data, offsets in pieces(batch.column(2), limit=4 * SECTION):
                out, earliest = [], {}
                text = data.tobytes()
                for i in range(first, end):
                    begin, stop = offsets[i - first:i - first + 2].tolist()
                    for anchor, start, count in zip(*(batch.column(c)[i].values.to_pylist() for c in (3, 4, 5)), strict=True):
                        count = min(count, stop - begin - start - LENGTH + 1)
                        if count > 0:
                            passage = text[begin + start:begin + start + count + LENGTH - 1]
                            place = (ids[i] is not None, ids[i], rows[i], start)
                            earliest[passage] = min(place, earliest.get(passage, place))
                            out.append((anchor, *place[1:], count, passage, place))
                out = [(*x[:5], x[5]) if earliest[x[5]] == x[6] else (hash(x[6]), *x[1:5], None) for x in out]
                yield _batch(out, [*PASSAGE_TYPES])

    return (
        near.join(each, F.col("doc_id").eqNullSafe(F.col("of")))
        .select("doc_id", "row_id", F.col("text").cast("binary"), "anchors", "starts", "counts")
        .mapInArrow(cut, "key long, doc_id long, row_id long, start long, count long, passage binary")
    )


PASSAGE_TYPES = {"key": pa.int64(), "doc_id": pa.int64(), "row_id": pa.int64(), "start": pa.int64(), "count": pa.int64(), "passage": pa.binary()}
RANGE_TYPES = {"doc_id": pa.int64(), "row_id": pa.int64(), "start": pa.int64(), "end": pa.int64(), "passage": pa.binary()}


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = PASSAGE_TYPES | RANGE_TYPES
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, types[n]) for c, n in zip(columns, names, strict=True)], names)


def later_strings(text: np.ndarray, starts: np.ndarray, counts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Marks every string of some passages that also stands at an earlier place.

    Passage i begins at ``starts[i]`` of ``text`` and holds ``counts[i]`` strings;
    the first of them has place ``places[i]``, the others follow.
    """
    place = np.full(len(text), -1, dtype=np.int64)
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    strings = np.repeat(starts, counts) + inside
    place[strings] = np.repeat(places, counts) + inside
    order = suffix_array(text, LENGTH)
    order = order[place[order] >= 0]
    before = np.full(len(text), -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    # Common prefixes in text order, eight bytes at a time and up to the length asked for.
    words = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(8, np.uint8)), 8)[:len(text)]
    words = np.ascontiguousarray(words).view(np.uint64).ravel()
    going = strings[before[strings] >= 0]
    for step in [*range(0, LENGTH - 7, 8), LENGTH - 8]:
        going = going[words[going + step] == words[before[going] + step]]
    repeats = np.zeros(len(text), dtype=bool)
    repeats[going] = True
    new = np.flatnonzero(~repeats[order])
    earliest = np.repeat(np.minimum.reduceat(place[order], new), np.diff(np.append(new, len(order)))) if len(order) else order
    later = np.zeros(len(text), dtype=bool)
    later[order] = place[order] > earliest
    return later[strings]


def shard_ranges(batches: Iterator[pa.RecordBatch], anchor_bytes: int = ANCHOR_BYTES) -> Iterator[pa.RecordBatch]:
    """Byte ranges to remove, from passages (key, doc_id, row_id, start, count, passage) sorted by key.

    Copies of a passage go as they come.  Different passages gather until they
    fill a shard and the key changes; then their suffix array is built.  If those
    of one key reach ``anchor_bytes``, all of that key are handed on: they come
    out with their bytes in ``passage``, which is null for ranges to remove.
    """
    gathered: dict[bytes, tuple] = {}  # passage: its earliest place, count and key
    size, last = 0, None
    own, crowded = 0, False  # bytes gathered for the last key, and whether its passages are handed on

    def handed_on() -> list[tuple]:
        passages = [(passage, place) for passage, (place, _, key) in gathered.items() if key == last]
        for passage, _ in passages:
            del gathered[passage]
        return [(*place[1:], place[3] + len(passage), passage) for passage, place in passages]

    def solved() -> list[tuple]:
        keys = Counter(key for *_, key in gathered.values())
        shared = [(passage, *x) for passage, x in gathered.items() if keys[x[-1]] > 1]
        if not shared:
            return []
        passage, place, count, _ = zip(*shared, strict=True)
        rank = {doc: i for i, doc in enumerate(sorted({p[:3] for p in place}))}
        lengths = np.array([len(p) for p in passage])
        count = np.array(count)
        later = later_strings(np.frombuffer(b"".join(passage), dtype=np.uint8), np.cumsum(lengths) - lengths, count,
                              np.array([(rank[p[:3]] << 36) + p[3] for p in place]))
        owner = np.repeat(np.arange(len(count)), count)
        inside = np.arange(len(later)) - np.repeat(np.cumsum(count) - count, count)
        follows = np.append(False, owner[1:] == owner[:-1])
        begins = np.flatnonzero(later & ~(np.append(False, later[:-1]) & follows))
        ends = np.flatnonzero(later & ~(np.append(later[1:], False) & np.append(follows[1:], False)))
        return [(*place[i][1:3], place[i][3] + a, place[i][3] + b + LENGTH, None)
                for i, a, b in zip(owner[begins].tolist(), inside[begins].tolist(), inside[ends].tolist(), strict=True)]

    for batch in batches:
        out = []
        for key, doc_id, row_id, start, count, passage in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            place = doc_id is not None, doc_id, row_id, start
            if passage is None:
                out.append((doc_id, row_id, start, start + count + LENGTH - 1, None))
                continue
            if key != last:
                if crowded:
                    out += handed_on()
                    size -= own
                own, crowded = 0, False
            if key != last and size >= SHARD_BYTES:
                out += solved()
                gathered.clear()
                size = 0
            last = key
            known = gathered.get(passage)
            if known is None:
                gathered[passage] = place, count, key
                size += len(passage)
                own += len(passage)
            elif place != known[0]:
                first, copy = sorted((place, known[0]))
                gathered[passage] = first, count, key
                out.append((*copy[1:], copy[3] + count + LENGTH - 1, None))
            if own >= anchor_bytes:
                out += handed_on()
                size, own, crowded = size - own, 0, True
        yield _batch(out, [*RANGE_TYPES])
    if crowded:
        yield _batch(handed_on(), [*RANGE_TYPES])
    yield _batch(solved(), [*RANGE_TYPES])


def later_places(passages: DataFrame) -> DataFrame:
    """(doc_id, row_id, start, end) of every string in ``passages`` (doc_id, row_id, start, passage) that also stands at an earlier place."""
    strings = passages.select("doc_id", "row_id", "start", "passage", F.explode(F.sequence(F.lit(0), F.octet_length("passage") - LENGTH)).alias("inside"))
    string = F.substring("passage", F.col("inside") + 1, F.lit(LENGTH))
    strings = strings.select(F.xxhash64(F.lit("one"), string).alias("one"), F.xxhash64(F.lit("other"), string).alias("other"),
                             F.struct("doc_id", "row_id", (F.col("start") + F.col("inside")).alias("start")).alias("place"))
    earliest = strings.groupBy("one", "other").agg(F.min("place").alias("earliest"))
    return strings.join(earliest, ["one", "other"]).where("place != earliest").select("place.*", (F.col("place.start") + LENGTH).alias("end"))


def repeated_ranges(docs: DataFrame, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """(doc_id, row_id, start, end): ranges of bytes to remove from ``docs`` (doc_id, row_id, text); they may overlap."""
    found = passages(docs, write_and_release(repeated_runs(docs), "repeated-runs"))
    found = (found.repartition("key").sortWithinPartitions("key")
             .mapInArrow(lambda batches: shard_ranges(batches, anchor_bytes), "doc_id long, row_id long, start long, end long, passage binary"))
    found = write_and_release(found, "found-ranges")
    return found.where("passage is null").drop("passage").union(later_places(found.where("passage is not null")))


def kept_ranges(size: int, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of what overlapping removed ranges leave of ``size`` bytes, empty ranges included."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1]) if len(starts) else np.zeros(0, bool)
    last = np.append(new[1:], True) if len(starts) else new
    return np.append(0, reach[last]), np.append(starts[new], size)


def remove_repeated_strings(docs: DataFrame, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its bytes, how many go in how many runs, the SHA-256 of what is left, and that.

    What is left, the column ``kept``, may have incomplete characters at its ends.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("doc_id", F.xxhash64("text").alias("row_id"), "text")
    ranges = repeated_ranges(texts, anchor_bytes).groupBy(F.col("doc_id").alias("of"), F.col("row_id").alias("of_row"))
    ranges = write_and_release(ranges.agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")), "repeated-ranges")
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("row_id") == F.col("of_row"))
    hit = with_known_hash(texts.withColumn("hash", F.xxhash64("doc_id", "row_id")), ranges.select(F.xxhash64("of", "of_row").alias("hash")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts, ends in zip(*batch.columns[2:], strict=True):
                text = memoryview(text.as_buffer())
                begins, stops = kept_ranges(len(text), starts.values.to_numpy(), ends.values.to_numpy())
                left = b"".join(text[a:b] for a, b in zip(begins.tolist(), stops.tolist(), strict=True))
                out.append((len(text) - len(left), len(begins) - 1, hashlib.sha256(left).hexdigest(), left))
            columns = [list(c) for c in zip(*out, strict=True)] or [[]] * 4
            types = pa.int64(), pa.int64(), pa.string(), pa.binary()
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                                             ["of", "of_row", "removed", "spans", "left_sha256", "left"])

    shortened = (
        hit.join(ranges, same).dropDuplicates(["doc_id", "row_id"]).select("doc_id", "row_id", F.col("text").cast("binary"), "starts", "ends")
        .mapInArrow(cut, "of long, of_row long, removed long, spans long, left_sha256 string, left binary")
    )
    whole = texts.select("doc_id", "row_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("sha256"),
                         F.col("text").cast("binary").alias("bytes"))
    return whole.join(shortened, same, "left").select(
        "doc_id", "n_bytes", F.coalesce("removed", F.lit(0)).alias("n_removed"), F.coalesce("spans", F.lit(0)).alias("n_spans"),
        F.coalesce("left_sha256", "sha256").alias("kept_sha256"), F.coalesce("left", "bytes").alias("kept"))
