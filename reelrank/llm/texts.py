"""Helpers for text columns: reading them out of Arrow batches, hashing their words with numpy, and column expressions.

Batches are cut into pieces of about a megabyte of text, so that the numpy
arrays of a task stay small whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 20

#: ASCII capitals to small letters; every other byte stays as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Kinds of bytes, by which words end: 1 for ASCII letters, digits and every byte of a character beyond ASCII.
LETTERS = np.zeros(256, dtype=np.uint8)
LETTERS[ord("0"):ord("9") + 1] = LETTERS[ord("a"):ord("z") + 1] = LETTERS[ord("A"):ord("Z") + 1] = LETTERS[128:] = 1

#: The same, with 2 for visible signs, so that runs of signs are words of their own.
LETTERS_AND_SIGNS = LETTERS.copy()
LETTERS_AND_SIGNS[33:127] += 2 * (LETTERS[33:127] == 0).astype(np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over 64 bits (the splitmix finaliser)."""
    with np.errstate(over="ignore"):
        x = np.asarray(x, dtype=np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(256))
BASE = np.uint64(0x100000001B3)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used, inner functions included."""
    return F.transform(F.array(value), use)[0]


def strings(column: pa.Array) -> list[str]:
    """The column as Python strings: null gives '', broken UTF-8 gives replacement characters."""
    try:
        return [x or "" for x in column.to_pylist()]
    except UnicodeDecodeError:
        return [(x or b"").decode("utf-8", "replace") for x in column.cast(pa.binary()).to_pylist()]


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of rows holding about ``limit`` bytes; null counts as ''.

    ``offsets`` has one entry more than the run has rows and starts at 0.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
        yield first, end, data[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = LETTERS) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word in lower case, and the row that each belongs to.

    A word is a run of bytes of one kind, 0 excepted; no word crosses two rows.
    """
    kind = kinds[data]
    begins = kind > 0
    begins[1:] &= kind[1:] != kind[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = kind[heads] > 0
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(int(lengths.max()), BASE, dtype=np.uint64))
        values = BYTE_VALUES[LOWER[data[starts[0]:]]] * powers[place]
        values[kind[starts[0]:] == 0] = 0
        hashes = np.add.reduceat(values, starts - starts[0])
    return mixed(hashes), np.searchsorted(offsets, starts, side="right") - 1
