"""Similarity search over embeddings: exact top-k and a cell (IVF) index.

Exact search never materialises users x items.  Users are hashed into blocks,
each held by one task, and all movies pass by every block (see ``matching``).
The size of a block bounds the memory of a task, so the catalog never has to
fit in a broadcast or in a task.

The cell index clusters unit vectors with spherical k-means written as
Spark rounds: in each round every task assigns its vectors to the nearest of
the shipped centroids and adds them up per cell; the per-task partial sums
(cells x dim values per task) are added on the Spark driver, which holds at
most 256 x 64 centroid values.

Ordering everywhere: score rounded to 9 decimals descending, then id
ascending, so ties fall the same way in every engine and every block.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions.columns import is_usable_vector, unit_vector
from reelrank.operators.matching import best_matches
from reelrank.operators.ordering import top_k_per_group

# Rows per block on each side of a search.  A task holds the users of one block
# with their lists (100 movies of 17 bytes each, and as many waiting ones).
USER_BLOCK = 100_000
ITEM_BLOCK = 200_000
SCORE_SLICE = 64
# Users that a task of the cell search handles at a time.
CELL_SLICE = 256
TIE_DECIMALS = 9
MAX_CELLS = 256
DEFAULT_PROBES = 32


def usable_vectors(emb: DataFrame, key: str) -> DataFrame:
    """(key, vec): rows with a usable embedding, scaled to unit length in double precision."""
    return emb.filter(is_usable_vector("embedding")).select(key, unit_vector("embedding").alias("vec"))


def count_rows(df: DataFrame) -> int:
    """The number of rows, as one aggregate brought to the Spark driver."""
    return int(df.agg(F.count(F.lit(1)).alias("n")).first()["n"])


def num_blocks(n: int, block: int) -> int:
    return max(1, math.ceil(n / block))


def _stack(vectors: pd.Series) -> np.ndarray:
    if len(vectors) == 0:
        return np.zeros((0, 0))
    return np.vstack([np.asarray(v, dtype=np.float64) for v in vectors])


def block_counts(n_users: int, n_items: int, cores: int) -> tuple[int, int]:
    """(user blocks, movie blocks) that keep blocks within their sizes, occupy the cores and resend the fewest rows.

    Every user goes to each movie block and every movie to each user block.
    Small tables use no more tasks than they have slices of users.
    """
    least_users, least_items = num_blocks(n_users, USER_BLOCK), num_blocks(n_items, ITEM_BLOCK)
    tasks = min(max(1, cores), num_blocks(n_users, SCORE_SLICE))
    choices = ((max(least_users, math.ceil(tasks / ni)), ni) for ni in range(least_items, max(least_items, tasks) + 1))
    return min(choices, key=lambda c: n_users * c[1] + n_items * c[0])


def top_rows(scores: np.ndarray, item_ids: np.ndarray, limits: np.ndarray):
    """Per row, the first ``limit`` columns by rounded score desc, item id asc.

    ``item_ids`` must be sorted ascending, so column order is id order.  Each
    row costs linear time: a partition finds the limit-th best rounded score,
    every column above it is kept and columns equal to it are taken in id
    order until the limit is met; only the kept columns are sorted.
    """
    rounded = np.round(scores, TIE_DECIMALS)
    n_cols = scores.shape[1]
    rows, cols = [], []
    for r in range(scores.shape[0]):
        m = int(min(limits[r], n_cols))
        if m <= 0:
            continue
        s = rounded[r]
        if m < n_cols:
            threshold = np.partition(s, n_cols - m)[n_cols - m]
            above = np.nonzero(s > threshold)[0]
            equal = np.nonzero(s == threshold)[0][: m - len(above)]
            take = np.concatenate([above, equal])
        else:
            take = np.arange(n_cols)
        take = take[np.lexsort((take, -s[take]))]
        rows.append(np.full(len(take), r))
        cols.append(take)
    if not rows:
        return np.zeros(0, dtype=int), np.zeros(0, dtype=int)
    return np.concatenate(rows), np.concatenate(cols)


def user_blocks(n_users: int, cores: int) -> int:
    """Blocks of at most about ``USER_BLOCK`` users that keep all cores busy to the end; small tables use few."""
    tasks = min(max(1, cores), num_blocks(n_users, SCORE_SLICE))
    return tasks * num_blocks(num_blocks(n_users, USER_BLOCK), tasks)


def with_hidden(users: DataFrame, exclude: DataFrame | None) -> DataFrame:
    """``users`` (with user_id) and the list ``hidden`` of the movies that ``exclude`` (user_id, item_id) names for them."""
    if exclude is None:
        return users
    return users.join(exclude.groupBy("user_id").agg(F.collect_set("item_id").alias("hidden")), "user_id", "left")


def search_all(users: DataFrame, items: DataFrame, n_users: int, k: int, exclude: DataFrame | None = None, **options) -> DataFrame:
    """user_id, item_id, score and rank (0-based) of the best ``k`` of all ``items`` (item_id, vec) for each of ``users`` (user_id, vec)."""
    blocks = user_blocks(n_users, users.sparkSession.sparkContext.defaultParallelism)
    held = with_hidden(users, exclude).withColumn("block", F.pmod(F.xxhash64("user_id"), F.lit(blocks))).withColumnRenamed("user_id", "id")
    passing = items.select(F.col("item_id").alias("id"), "vec", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    return best_matches(held, passing, blocks, k, **options)


def knn_exact(user_emb: DataFrame, item_emb: DataFrame, k: int = 100,
              exclude: DataFrame | None = None) -> DataFrame:
    """Exact top k movies per user by cosine similarity.

    ``user_emb`` (user_id, embedding) and ``item_emb`` (item_id, embedding)
    are raw tables; unusable vectors (null, all zero) take no part.  With
    ``exclude`` (user_id, item_id) those pairs are removed before the cut.
    Output: user_id, item_id, retrieval_score, retrieval_rank (0-based).
    """
    users, items = (emb.filter(is_usable_vector("embedding")).select(key, F.col("embedding").alias("vec"))
                    for emb, key in ((user_emb, "user_id"), (item_emb, "item_id")))
    found = search_all(users, items, count_rows(user_emb), k, exclude, unit=True)
    return found.withColumnsRenamed({"score": "retrieval_score", "rank": "retrieval_rank"})


def rank_candidates(cands: DataFrame, k: int) -> DataFrame:
    """Keep each user's k best candidates and number them 0-based."""
    order = [F.round("retrieval_score", TIE_DECIMALS).desc(), F.col("item_id").asc()]
    ranked = top_k_per_group(cands, ["user_id"], order, k, "retrieval_rank", zero_based=True)
    return ranked.select("user_id", "item_id", "retrieval_score", "retrieval_rank")


# --- cell (IVF) index ----------------------------------------------------------------

def num_cells(n_usable: int, max_cells: int = MAX_CELLS) -> int:
    """min(max_cells, floor(N / 4)); 0 means one cell and exact search."""
    return min(max_cells, n_usable // 4)


def first_centroids(items: DataFrame, n_cells: int) -> np.ndarray:
    """Unit vectors of the first ``n_cells`` usable movies by item_id (a bounded top-n)."""
    if n_cells <= 0:
        return np.zeros((0, 0))
    rows = items.orderBy("item_id").limit(n_cells).select("vec").collect()
    return np.array([r["vec"] for r in rows], dtype=np.float64).reshape(len(rows), -1)


def _nearest_cell_udf(centroids: np.ndarray):
    C = centroids

    @F.pandas_udf(T.IntegerType())
    def nearest(vecs: pd.Series) -> pd.Series:
        if len(vecs) == 0:
            return pd.Series([], dtype="int32")
        X = _stack(vecs)
        S = np.round(X @ C.T, TIE_DECIMALS)
        return pd.Series(np.argmax(S, axis=1).astype("int32"))

    return nearest


def _probe_cells_udf(centroids: np.ndarray, n_probe: int):
    C = centroids
    m = min(n_probe, C.shape[0])

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def probe(vecs: pd.Series) -> pd.Series:
        if len(vecs) == 0:
            return pd.Series([], dtype=object)
        X = _stack(vecs)
        S = np.round(X @ C.T, TIE_DECIMALS)
        order = np.argsort(-S, axis=1, kind="stable")[:, :m]
        return pd.Series([row.astype("int32").tolist() for row in order])

    return probe


def assign_cells(items: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(item_id, vec, cell): each vector's highest inner-product centroid, ties to the lower cell."""
    if centroids.shape[0] == 0:
        return items.withColumn("cell", F.lit(0))
    return items.withColumn("cell", _nearest_cell_udf(centroids)(F.col("vec")))


def _cell_sums_fn(centroids: np.ndarray):
    C = centroids

    def partial_sums(batches):
        sums = np.zeros_like(C)
        counts = np.zeros(C.shape[0], dtype=np.int64)
        for pdf in batches:
            if pdf.empty:
                continue
            X = _stack(pdf["vec"])
            cells = np.argmax(np.round(X @ C.T, TIE_DECIMALS), axis=1)
            np.add.at(sums, cells, X)
            np.add.at(counts, cells, 1)
        nz = np.nonzero(counts)[0]
        if len(nz):
            yield pd.DataFrame({"cell": nz.astype("int32"), "n": counts[nz],
                                "s": [sums[c].tolist() for c in nz]})

    return partial_sums


def spherical_kmeans(items: DataFrame, n_cells: int, max_iter: int = 10, tol: float = 1e-4) -> np.ndarray:
    """Centroids of unit length from Lloyd rounds on the unit sphere.

    Starts from the first ``n_cells`` movies by id; each round assigns every
    vector to its best centroid and replaces each centroid by the normalised
    sum of its members (a cell left empty keeps its centroid).  Neither step
    lowers the total inner product, so the result is never worse than the
    starting centroids.  Each round is one pass: every task adds up its own
    vectors per cell, these sums are added per cell, and one sum per cell
    reaches the Spark driver.
    """
    C = first_centroids(items, n_cells)
    prev = -np.inf
    for _ in range(max_iter):
        sums = (items.select("vec").mapInPandas(_cell_sums_fn(C), "cell int, n long, s array<double>")
                .groupBy("cell").agg(Summarizer.sum(array_to_vector("s")).alias("s")))
        S = np.zeros_like(C)
        for r in sums.collect():
            S[r["cell"]] = r["s"].toArray()
        objective = float(np.sum(S * C))
        norms = np.linalg.norm(S, axis=1)
        nz = norms > 0
        C = C.copy()
        C[nz] = S[nz] / norms[nz][:, None]
        if objective - prev <= tol * max(1.0, abs(objective)):
            break
        prev = objective
    return C


def build_ivf_index(item_emb: DataFrame, max_cells: int = MAX_CELLS, max_iter: int = 10,
                    centroids: np.ndarray | None = None) -> DataFrame:
    """item_id, cell, centroid (unit, float) and vec for every usable movie.

    With fewer than 4 usable movies per cell requested, every movie lands in
    cell 0 with a null centroid (exact search).  ``centroids`` may be given
    instead of trained.
    """
    items = usable_vectors(item_emb, "item_id")
    if centroids is None:
        n = num_cells(count_rows(items), max_cells)
        if n == 0:
            return items.select("item_id", F.lit(0).alias("cell"),
                                F.lit(None).cast("array<float>").alias("centroid"), "vec")
        unit = items.persist()
        try:
            centroids = spherical_kmeans(unit, n, max_iter)
        finally:
            unit.unpersist()
    spark = item_emb.sparkSession
    cent_df = spark.createDataFrame(
        [(i, [float(x) for x in row]) for i, row in enumerate(centroids)],
        "cell int, centroid array<float>")
    return (assign_cells(items, centroids)
            .join(F.broadcast(cent_df), "cell")
            .select("item_id", "cell", "centroid", "vec"))


def save_ivf_index(index: DataFrame, out_dir: str) -> None:
    """Write the centroid table and the cell lists (raw ids and unit vectors), sorted by cell.

    Each file covers a range of cells, so reading one cell skips the other files.
    """
    out = out_dir.rstrip("/")
    index = index.persist()
    index.select("cell", "centroid").dropDuplicates(["cell"]).write.mode("overwrite").parquet(f"{out}/centroids")
    (index.select("cell", "item_id", "vec").repartitionByRange("cell", "item_id").sortWithinPartitions("cell", "item_id")
     .write.mode("overwrite").parquet(f"{out}/lists"))
    index.unpersist()


def load_ivf_index(spark, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """(centroids, lists) tables written by ``save_ivf_index``."""
    out = out_dir.rstrip("/")
    return spark.read.parquet(f"{out}/centroids"), spark.read.parquet(f"{out}/lists")


def centroid_matrix(centroids: DataFrame, max_cells: int = 4096) -> np.ndarray:
    """Gather a centroid table (bounded by construction) as a matrix with a row for each cell number.

    Cells without movies have no centroid in the table; their rows are not-a-number and are probed last.
    """
    rows = centroids.filter(F.col("centroid").isNotNull()).orderBy("cell").limit(max_cells + 1).collect()
    if len(rows) > max_cells:
        raise ValueError(f"more than {max_cells} centroids")
    if not rows:
        return np.zeros((0, 0))
    matrix = np.full((rows[-1]["cell"] + 1, len(rows[0]["centroid"])), np.nan)
    matrix[[r["cell"] for r in rows]] = [r["centroid"] for r in rows]
    return matrix


def deal_cells(movies: dict[int, int], n_cells: int, n_bundles: int) -> list[list[int]]:
    """For each cell the bundles that hold its movies, so that bundles have near-equal numbers of movies.

    Small cells share a bundle.  A cell with more than one bundle's share is cut
    into parts, so no bundle holds more than about twice the mean.  Cells
    without movies have no bundle.
    """
    share = max(1.0, sum(movies.values()) / n_bundles)
    pieces = []
    for cell, n in movies.items():
        parts = math.ceil(n / share)
        pieces += [(n / parts, cell)] * parts
    loads = [(0.0, b) for b in range(n_bundles)]
    bundles = [[] for _ in range(n_cells)]
    for n, cell in sorted(pieces, reverse=True):
        load, bundle = heapq.heappop(loads)
        bundles[cell].append(bundle)
        heapq.heappush(loads, (load + n, bundle))
    return bundles


def ivf_search(user_emb: DataFrame, lists: DataFrame, centroids: np.ndarray, k: int = 100,
               n_probe: int = DEFAULT_PROBES, exclude: DataFrame | None = None) -> DataFrame:
    """Top k movies per user within the ``n_probe`` cells nearest the user.

    ``lists`` holds (cell, item_id, vec) with unit vectors.  Cells are packed
    into bundles of near-equal size (see ``deal_cells``); a user goes once to
    each bundle with one of its cells and leaves with its best movies of all
    of them, so a task never does more than one of exact search.  Only the
    number of movies per cell reaches the Spark driver.  Scores equal exact
    ones; unfilled slots are dropped.
    """
    n_cells = max(1, centroids.shape[0])
    probed = F.array(F.lit(0)) if centroids.shape[0] == 0 else _probe_cells_udf(centroids, n_probe)(F.col("vec"))
    users = usable_vectors(user_emb, "user_id").withColumn("cells", probed)
    movies = {r["cell"]: r["count"] for r in lists.groupBy("cell").count().collect()}
    nu, nb = block_counts(count_rows(user_emb), sum(movies.values()), user_emb.sparkSession.sparkContext.defaultParallelism)
    dealt = (f"array({', '.join(map(str, b))})" if b else "cast(array() as array<int>)" for b in deal_cells(movies, n_cells, nb))
    bundles = F.expr(f"array({', '.join(dealt)})")

    parts = F.get(bundles, F.col("cell"))
    part = F.pmod(F.xxhash64("item_id"), F.size(parts)).cast("int")
    met = F.array_distinct(F.flatten(F.transform("cells", lambda c: F.get(bundles, c))))
    held = (with_hidden(users, exclude).withColumn("bundle", F.explode(met))
            .withColumn("block", F.col("bundle") * nu + F.pmod(F.xxhash64("user_id"), F.lit(nu))).withColumnRenamed("user_id", "id"))
    passing = (lists.select(F.col("item_id").alias("id"), "vec", "cell", F.get(parts, part).alias("bundle"))
               .withColumn("block", F.explode(F.sequence(F.col("bundle") * nu, F.col("bundle") * nu + (nu - 1)))))
    cands = best_matches(held, passing, nu * nb, k, at_once=CELL_SLICE)
    return rank_candidates(cands.select("user_id", "item_id", F.col("score").alias("retrieval_score")), k)


def lookup_embeddings(requested: DataFrame, movies: DataFrame, item_emb: DataFrame):
    """(found, rejected) for distinct requested item ids.

    found: item_id, title, genres, embedding as stored and dim (null when
    there is no vector); rejected: item_id of ids the catalog does not know.
    """
    ids = requested.select("item_id").distinct()
    found = (ids.join(movies.select("item_id", "title", "genres"), "item_id")
             .join(item_emb.select("item_id", "embedding"), "item_id", "left")
             .select("item_id", "title", "genres", "embedding",
                     F.when(F.col("embedding").isNotNull(), F.size("embedding")).cast("int").alias("dim")))
    rejected = ids.join(movies.select("item_id"), "item_id", "left_anti")
    return found, rejected


__all__ = [
    "assign_cells",
    "build_ivf_index",
    "centroid_matrix",
    "deal_cells",
    "first_centroids",
    "ivf_search",
    "knn_exact",
    "load_ivf_index",
    "lookup_embeddings",
    "num_cells",
    "rank_candidates",
    "save_ivf_index",
    "spherical_kmeans",
    "usable_vectors",
]
