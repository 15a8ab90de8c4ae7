"""Exact best movies per user by inner product, in tasks that hold users and let the movies pass.

A task holds a block of users with their best movies so far.  The movies reach
it in id order and are never kept: a matrix product scores some of them for a
slice of users, and only scores that may still enter a user's list are worked
out in double precision.  So a task's memory depends on its number of users and
not on the catalog, and no list has to be merged with those of other tasks.

Product scores may be in single precision.  ``Slice.slack`` is more than their
error, so that no movie is lost by it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Users and movies that one matrix product scores.
USERS = 128
MOVIES = 2048
#: Pairs whose exact scores are worked out at a time.
PAIRS = 1 << 16
TIE_DECIMALS = 9
LOWEST = np.finfo(np.float32).min
FOUND_SCHEMA = "user_id long, item_id long, score double, rank int"


def _matrix(values: pa.Array, unit: bool) -> np.ndarray:
    """Lists of one length as rows in double precision, scaled to unit length if asked for."""
    rows = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None] if unit else rows


class Slice:
    """Some users and their best movies so far.

    ``hidden`` are (row, item id) pairs to leave out.  Rows of one user id share a list.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, cells: list | None, hidden: tuple[np.ndarray, np.ndarray], k: int, kind: type):
        self.users, owner = np.unique(ids, return_inverse=True)
        # Short integers take less room in the lists and are sorted in linear time.
        self.owner = owner.astype(np.min_scalar_type(len(self.users)))
        self.vectors, self.fast, self.k = vectors, vectors.astype(kind), k
        self.length = float(np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max(initial=0)))
        self.floor = np.full(len(self.users), LOWEST, np.float64)
        order = np.argsort(hidden[1], kind="stable")
        self.hidden = hidden[0][order], hidden[1][order]
        self.probing = None
        if cells is not None:
            rows, probed = np.repeat(np.arange(len(cells)), [len(c) for c in cells]), np.concatenate([*cells, np.zeros(0, np.int32)])
            order = np.argsort(probed, kind="stable")
            self.probing = rows[order], probed[order]
        self.found, self.waiting = [(self.owner[:0], np.zeros(0, np.int64), np.zeros(0))], 0

    def rows_of(self, cell: int) -> np.ndarray:
        """The rows that search ``cell``."""
        if self.probing is None:
            return np.arange(len(self.owner))
        rows, cells = self.probing
        return rows[np.searchsorted(cells, cell):np.searchsorted(cells, cell, "right")]

    def slack(self, width: int, longest: float) -> float:
        """How far below a user's last kept score a movie's fast score may be for the movie to enter the list.

        ``longest`` is the length of the longest of the movies' vectors.  Double
        precision tells ties apart, and of equal movies the first one stays.
        """
        if self.fast.dtype == np.float64 and self.probing is None:
            return -0.4 * 10.0 ** -TIE_DECIMALS
        return (width + 8) * float(np.finfo(self.fast.dtype).eps) * self.length * longest + 10.0 ** -TIE_DECIMALS

    def bounds(self, who: np.ndarray, slack: float) -> np.ndarray:
        """The fast scores that a movie has to exceed for the lists of some rows."""
        return np.maximum(self.floor[self.owner[who]] - slack, LOWEST).astype(self.fast.dtype)

    def meet(self, cell: int, ids: np.ndarray, movies: np.ndarray, fast: np.ndarray, longest: float) -> None:
        """Take what belongs in the lists from some movies of one cell, which are in id order."""
        who = self.rows_of(cell)
        if not len(who):
            return
        fast_users = self.fast if self.probing is None else self.fast[who]
        scores, slack = fast_users @ fast.T, self.slack(movies.shape[1], longest)
        first, last = np.searchsorted(self.hidden[1], ids[0]), np.searchsorted(self.hidden[1], ids[-1], "right")
        if first < last:
            place = np.full(len(self.owner), -1)
            place[who] = np.arange(len(who))
            rows, items = place[self.hidden[0][first:last]], self.hidden[1][first:last]
            columns = np.searchsorted(ids, items)
            left_out = (rows >= 0) & (ids[columns] == items)
            scores[rows[left_out], columns[left_out]] = -np.inf
        near = np.flatnonzero(scores.max(axis=1) > self.bounds(who, slack))
        if not len(near):
            return
        who, scores = who[near], scores[near]
        new = np.flatnonzero(self.floor[self.owner[who]] == LOWEST)
        if len(new) and len(ids) > self.k:
            least = np.partition(scores[new], len(ids) - self.k, axis=1)[:, len(ids) - self.k]
            self.floor[self.owner[who[new]]] = np.maximum(least - 2 * abs(slack), LOWEST)
        rows, columns = np.divmod(np.flatnonzero(scores > self.bounds(who, slack)[:, None]), len(ids))
        rows = who[rows]
        exact = [np.einsum("ij,ij->i", self.vectors[rows[i:i + PAIRS]], movies[columns[i:i + PAIRS]]) for i in range(0, len(rows), PAIRS)]
        if exact:
            self.found.append((self.owner[rows], ids[columns], np.concatenate(exact)))
            self.waiting += len(rows)
        if self.waiting > self.k * len(self.users):
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Cut the lists to their best ``k``; returns users, movies, scores and ranks in order."""
        owner, item, score = (np.concatenate(part) for part in zip(*self.found, strict=True))
        order = np.argsort(item, kind="stable")
        order = order[np.argsort(-np.round(score[order], TIE_DECIMALS), kind="stable")]
        order = order[np.argsort(owner[order], kind="stable")]
        owner = owner[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        kept = rank < self.k
        owner, rank, order = owner[kept], rank[kept], order[kept]
        item, score = item[order], score[order]
        full = rank == self.k - 1
        self.floor[owner[full]] = np.round(score[full], TIE_DECIMALS)
        self.found, self.waiting = [(owner, item, score)], 0
        return self.users[owner], item, score, rank


def _slices(held: list[pa.RecordBatch], k: int, unit: bool, kind: type, at_once: int) -> list[Slice]:
    """The users of a block, in id order, cut into slices; rows of one user stay together."""
    table = pa.Table.from_batches(held).combine_chunks()
    ids, result, start = table["id"].to_numpy(), [], 0
    while start < len(ids):
        end = int(np.searchsorted(ids, ids[min(start + at_once, len(ids)) - 1], "right"))
        part = table.slice(start, end - start).combine_chunks()
        cells, hidden = part["cells"].combine_chunks(), part["hidden"].combine_chunks()
        counts = hidden.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        pairs = np.repeat(np.arange(len(counts)), counts), hidden.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        result.append(Slice(ids[start:end], _matrix(part["vec"].combine_chunks(), unit),
                            None if cells.null_count else cells.to_numpy(zero_copy_only=False).tolist(), pairs, k, kind))
        start = end
    return result


def _search(k: int, unit: bool, kind: type, at_once: int):
    """Rows of a task, sorted by block, users before movies, cell and id, to the lists of its users."""

    def lists(slices: list[Slice]) -> Iterator[pa.RecordBatch]:
        while slices:
            user, item, score, rank = slices.pop().settle()
            yield pa.RecordBatch.from_arrays([pa.array(user), pa.array(item), pa.array(score), pa.array(rank.astype(np.int32))],
                                             ["user_id", "item_id", "score", "rank"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, slices = None, [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("block", "is_movie", "cell")])
            starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
            for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
                now, is_movie, cell = keys[:, start]
                if now != block:
                    yield from lists(slices)
                    block, held = now, []
                if not is_movie:
                    held.append(batch.slice(start, end - start))
                    continue
                if held:
                    slices, held = _slices(held, k, unit, kind, at_once), []
                for at in range(start, end if slices else start, MOVIES):
                    some = batch.slice(at, min(MOVIES, end - at))
                    ids, movies = some.column("id").to_numpy(), _matrix(some.column("vec"), unit)
                    fast, longest = movies.astype(kind), float(np.sqrt(np.einsum("ij,ij->i", movies, movies).max()))
                    for part in slices:
                        part.meet(cell, ids, movies, fast, longest)
        yield from lists(slices)

    return search


def best_matches(users: DataFrame, movies: DataFrame, blocks: int, k: int, unit: bool = False, single: bool = True,
                 at_once: int = USERS) -> DataFrame:
    """user_id, item_id, score and rank (0-based) of the ``k`` best movies of each user among those of its block.

    ``users`` holds (block, id, vec), and if wanted ``cells`` that a user searches and ``hidden``
    item ids; ``movies`` holds (block, id, vec) and if wanted the ``cell``.  Vectors are scaled
    to unit length with ``unit``; ``single`` lets single precision choose what to score exactly.
    ``at_once`` users are scored together.
    """
    def column(df: DataFrame, name: str, kind: str, missing):
        return (F.col(name) if name in df.columns else F.lit(missing)).cast(kind).alias(name)

    sides = [df.select(F.col("block").cast("int"), F.lit(is_movie).alias("is_movie"), column(df, "cell", "int", 0), F.col("id").cast("long"), "vec",
                       column(df, "cells", "array<int>", None), column(df, "hidden", "array<long>", None))
             for df, is_movie in ((users, 0), (movies, 1))]
    return (sides[0].unionByName(sides[1]).repartitionById(blocks, "block").sortWithinPartitions("block", "is_movie", "cell", "id")
            .mapInArrow(_search(k, unit, np.float32 if single else np.float64, at_once), FOUND_SCHEMA))


__all__ = ["best_matches"]
