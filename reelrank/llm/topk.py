"""Exact top-k search by inner product, pruning whole blocks of vectors.

Each component is a term with a signed weight.  A block of vectors keeps the
largest and smallest weight of every term, which bounds the score of all its
vectors.  For each query the blocks are scored from the highest bound down,
until the next bound falls below the query's k-th best score.

Vectors and queries are dealt into parts of bounded size, and every pair of
parts is one task that returns k rows per query at most.  Defined results:
vectors that are null or hold null or non-finite components take no part; of
rows that share an id the smallest vector counts; missing components of shorter
vectors are zero; equal scores go to the smaller id; a query never meets its own
id; empty tables give no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 10_000
BLOCK_ROWS = 128
QUERY_PIECE = 256


def scaled_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, terms): each component of ``embedding`` times ``scale``, rounded down."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).groupBy("vec_id").agg(F.min(terms).alias("terms"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out


class Blocks:
    """Vectors in blocks, with the range of every term in each block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        strongest = np.abs(vectors).argmax(axis=1) if vectors.shape[1] else np.zeros(len(ids), int)
        order = np.lexsort((vectors[np.arange(len(ids)), strongest] if vectors.shape[1] else ids, strongest))
        spare = -len(ids) % BLOCK_ROWS
        order = np.append(order, np.repeat(order[-1:], spare))
        self.real = (np.arange(len(order)) < len(ids)).reshape(-1, BLOCK_ROWS)
        self.ids = ids[order].reshape(-1, BLOCK_ROWS)
        self.vectors = vectors[order].reshape(-1, BLOCK_ROWS, vectors.shape[1])
        self.most, self.least = self.vectors.max(axis=1), self.vectors.min(axis=1)

    def best(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the k best vectors of each query; the lowest score marks places left empty."""
        nothing = np.iinfo(np.int64).min
        bounds = np.maximum(queries, 0) @ self.most.T + np.minimum(queries, 0) @ self.least.T
        order = np.argsort(-bounds, axis=1, kind="stable")
        found, scores = np.zeros((len(ids), k), np.int64), np.full((len(ids), k), nothing)
        active = np.arange(len(ids))
        for turn in range(order.shape[1]):
            block = order[active, turn]
            going = bounds[active, block] >= scores[active, -1]
            active, block = active[going], block[going]
            if not len(active):
                break
            new = np.einsum("qrd,qd->qr", self.vectors[block], queries[active]).astype(np.int64)
            new[~self.real[block] | (self.ids[block] == ids[active, None])] = nothing
            every, own = np.hstack([scores[active], new]), np.hstack([found[active], self.ids[block]])
            top = np.lexsort((own, -np.maximum(every, nothing + 1)), axis=-1)[:, :k]
            scores[active], found[active] = np.take_along_axis(every, top, 1), np.take_along_axis(own, top, 1)
        return found, scores


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best vectors for each vector that ``is_query`` holds for."""
    every = scaled_vectors(vectors, scale)
    queries = every.where(is_query)
    parts, chunks = max(1, -(-every.count() // PART_ROWS)), max(1, -(-queries.count() // PART_ROWS))
    dealt = lambda n: F.pmod(F.xxhash64(F.lit("part"), "vec_id"), F.lit(n)).cast("int")
    others = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not (vectors.num_rows and queries.num_rows):
            return pa.table([pa.array([], pa.int64())] * 3, names)
        width = max(int(np.diff(t["terms"].combine_chunks().offsets.to_numpy()).max()) for t in (vectors, queries))
        v, q = _matrix(vectors["terms"], width), _matrix(queries["terms"], width)
        if float(np.abs(v).max(initial=0)) * float(np.abs(q).max(initial=0)) * width < 2.0 ** 53:
            v, q = v.astype(float), q.astype(float)  # whole numbers of this size stay exact
        blocks, ids = Blocks(vectors["vec_id"].to_numpy(), v), queries["vec_id"].to_numpy()
        out = []
        for start in range(0, len(ids), QUERY_PIECE):
            own = ids[start:start + QUERY_PIECE]
            found, scores = blocks.best(own, q[start:start + QUERY_PIECE], k)
            held = scores > np.iinfo(np.int64).min
            out.append((np.repeat(own, held.sum(axis=1)), found[held], scores[held]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], names)

    left = every.select("vec_id", "terms", dealt(parts).alias("part"), others(chunks).alias("chunk"))
    right = queries.select("vec_id", "terms", others(parts).alias("part"), dealt(chunks).alias("chunk"))
    found = left.groupBy("part", "chunk").cogroup(right.groupBy("part", "chunk")).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
