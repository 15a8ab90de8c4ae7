"""Turning documents into fill-in-the-middle training texts.

A document is cut at two places between its words into prefix, middle and
suffix, and written with marks so that the middle comes last: either prefix,
suffix, middle (psm) or suffix, prefix, middle (spm).  A share of the documents
stays plain.  The places follow from a hash of the document's id.

A unit is a word with the white space before it, or white space at the end of a
text.  To find the places in texts of any length, the units and characters of
fixed blocks of bytes are counted in a Fenwick tree; descending it gives the
block of a cut, and only that block is searched.

Defined results: a null text is an empty one and stays plain, as does a text that
already holds a mark; rows alike in id are cut by the same hash; a null id
counts as an empty one; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.texts import pieces

PREFIX, SUFFIX, MIDDLE = MARKS = b"<P>", b"<S>", b"<M>"
BLOCK = 4096

#: 1 for white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, dtype=bool)
SPACES[[32, *range(9, 14)]] = True

SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
TYPES = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]


class BlockCounts:
    """Units and characters of a text's blocks, as a Fenwick tree."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.size = -(-len(data) // BLOCK)
        self.tree = np.zeros((self.size + 1, 2), dtype=np.int64)
        for i in range(1, self.size + 1):
            ends, characters = self._block(i - 1)
            self.tree[i] += np.count_nonzero(ends), np.count_nonzero(characters)
            above = i + (i & -i)
            if above <= self.size:
                self.tree[above] += self.tree[i]

    def _block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """For each byte of a block, whether it ends a unit and whether it begins a character."""
        start = number * BLOCK
        part = self.data[start:start + BLOCK + 1]
        spaces = SPACES[part]
        ends = np.append(~spaces[:-1] & spaces[1:], True) if start + BLOCK >= len(self.data) else ~spaces[:-1] & spaces[1:]
        return ends, part[:BLOCK] & 0xC0 != 0x80

    def total(self) -> int:
        """The number of units."""
        at, units = self.size, 0
        while at:
            units += int(self.tree[at, 0])
            at -= at & -at
        return units

    def end_of(self, unit: int) -> tuple[int, int]:
        """(bytes, characters) up to the end of the ``unit``-th unit; nothing for 0."""
        if not unit:
            return 0, 0
        block = units = characters = 0
        for power in reversed(range(self.size.bit_length())):
            further = block + (1 << power)
            if further <= self.size and units + self.tree[further, 0] < unit:
                block = further
                units += int(self.tree[further, 0])
                characters += int(self.tree[further, 1])
        ends, begins = self._block(block)
        place = int(np.flatnonzero(ends)[unit - units - 1]) + 1
        return block * BLOCK + place, characters + int(np.count_nonzero(begins[:place]))


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers of 32 bits that follow from the id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4)]


def rearranged(doc_id: int | None, data: np.ndarray, seed: int, percent: int, spm_percent: int) -> tuple:
    """(units, form, prefix characters, middle characters, output) of a text given as UTF-8 bytes."""
    counts, text = BlockCounts(data), data.tobytes()
    units = counts.total()
    one, other, transform, order = draws(doc_id, seed)
    if not text or transform % 100 >= percent or any(mark in text for mark in MARKS):
        return units, "plain", None, None, text
    (a, before), (b, until) = sorted(counts.end_of(h % (units + 1)) for h in (one, other))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    spm = order % 100 < spm_percent
    first = SUFFIX + suffix + PREFIX + prefix if spm else PREFIX + prefix + SUFFIX + suffix
    return units, "spm" if spm else "psm", before, until - before, first + MIDDLE + middle


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every row of ``docs`` (doc_id, text).

    ``percent`` of the documents are rearranged, and ``spm_percent`` of those
    have the suffix first; ``n`` is the number of units.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, end, data, offsets in pieces(batch.column(1)):
                rows = [(ids[first + i], *rearranged(ids[first + i], data[offsets[i]:offsets[i + 1]], seed, percent, spm_percent))
                        for i in range(end - first)]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows, strict=True), TYPES, strict=True)], names)

    return docs.select("doc_id", "text").mapInArrow(rearrange, SCHEMA)


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "|".join(mark.decode() for mark in MARKS), -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
