"""Retrieval jobs: exact and cell-index search over the published embeddings,
re-ordering, decoration, fallback and the batch answer to logged requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.columns import is_usable_vector
from reelrank.operators import bm25
from reelrank.operators import metrics as mt
from reelrank.operators import ranking as rk
from reelrank.operators import vectors as vx
from reelrank.operators.catalog import item_catalog, parse_movies, popular_items
from reelrank.plans.dataset_jobs import SPLIT_CTE
from reelrank.plans.prepared import PreparedDataset
from reelrank.session import materialize
from reelrank.session import work_path
from reelrank.sources.tables import ServiceTables

RETRIEVAL_POOL = 100
MAX_K = 100


def knn_exact(spark: SparkSession, root: str, k: int = RETRIEVAL_POOL) -> DataFrame:
    """Exact top k movies per viewer by cosine similarity of the published embeddings."""
    t = ServiceTables(spark, root)
    return vx.knn_exact(t.viewer_embeddings, t.item_embeddings, k)


def top_k_per_user(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The 100 retrieved movies per viewer re-ordered by mean rating; ties keep retrieval order."""
    t = ServiceTables(spark, root)
    cands = vx.knn_exact(t.viewer_embeddings, t.item_embeddings, RETRIEVAL_POOL)
    catalog = item_catalog(parse_movies(t.movies), t.ratings)
    scored = cands.join(catalog.select("item_id", "avg_rating"), "item_id", "left")
    return rk.top_k_per_user(scored, F.coalesce(F.col("avg_rating"), F.lit(0.0)), k)


def attach_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Re-ordered lists decorated with title, genres and mean rating; scores rounded."""
    t = ServiceTables(spark, root)
    catalog = item_catalog(parse_movies(t.movies), t.ratings)
    return rk.attach_metadata(top_k_per_user(spark, root), catalog)


def popularity_fallback(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Retrieval lists for indexed users; users without any get the most-rated movies."""
    p = PreparedDataset.shared(spark, root)
    t = p.tables
    users = p.user_ids.select("user_id")
    user_emb = t.viewer_embeddings.join(users, "user_id", "left_semi")
    recs = (vx.knn_exact(user_emb, t.item_embeddings, k)
            .select("user_id", (F.col("retrieval_rank") + 1).cast("int").alias("rank"), "item_id",
                    F.col("retrieval_score").alias("score")))
    popular = popular_items(p.catalog, k)
    recs = materialize(recs, "lists")
    return rk.popularity_fallback(users, recs, popular, p.catalog, k)


def lookup_embeddings(spark: SparkSession, root: str, rejects_dir: str | None = None) -> DataFrame:
    """Metadata and stored embedding of each rated movie id; unknown ids go to a side output."""
    t = ServiceTables(spark, root)
    found, rejected = vx.lookup_embeddings(t.ratings, parse_movies(t.movies), t.item_embeddings)
    rejected.withColumn("reason", F.lit("unknown_item")).write.mode("overwrite").parquet(
        rejects_dir or work_path(spark, "rejected-item-ids"))
    return found


def ivf_search(spark: SparkSession, root: str, k: int = RETRIEVAL_POOL,
               n_probe: int = vx.DEFAULT_PROBES) -> DataFrame:
    """Cell-index search with the first movies by id as fixed centroids.

    With fewer than four usable movies per requested cell there are no
    centroids: every movie sits in one cell and the search is exact.
    """
    t = ServiceTables(spark, root)
    items = vx.usable_vectors(t.item_embeddings, "item_id")
    centroids = vx.first_centroids(items, vx.num_cells(vx.count_rows(items)))
    if centroids.shape[0]:
        index = vx.build_ivf_index(t.item_embeddings, centroids=centroids)
    else:
        index = vx.build_ivf_index(t.item_embeddings)
    return vx.ivf_search(t.viewer_embeddings, index.select("cell", "item_id", "vec"), centroids, k, n_probe)


def build_ivf_index(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Train the cell index on the movie embeddings, save it, and return its cell assignment."""
    t = ServiceTables(spark, root)
    out = out_dir or work_path(spark, "ivf-index")
    index = vx.build_ivf_index(t.item_embeddings)
    vx.save_ivf_index(index, out)
    _, lists = vx.load_ivf_index(spark, out)
    cents, _ = vx.load_ivf_index(spark, out)
    return lists.join(cents, "cell").select("item_id", F.col("cell").cast("int"), "centroid")


def ann_retrieval(spark: SparkSession, root: str, k: int = RETRIEVAL_POOL,
                  n_probe: int = vx.DEFAULT_PROBES) -> DataFrame:
    """Approximate top k per viewer through the trained, saved and reloaded cell index."""
    t = ServiceTables(spark, root)
    out = work_path(spark, "ivf-index")
    vx.save_ivf_index(vx.build_ivf_index(t.item_embeddings), out)
    cents, lists = vx.load_ivf_index(spark, out)
    return vx.ivf_search(t.viewer_embeddings, lists, vx.centroid_matrix(cents), k, n_probe)


def evaluate_retrieval(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Embedding retrieval scored on the test split, seen movies excluded."""
    p = PreparedDataset.shared(spark, root)
    return evaluate_retrieval_on(p, k)


def retrieval_lists(p: PreparedDataset, users: DataFrame, k: int, exclude: DataFrame | None,
                    embeddings: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """knn_exact lists (rank 1-based) for ``users`` only, by the given user and movie embeddings or the published ones."""
    of_users, of_items = embeddings or (p.tables.viewer_embeddings, p.tables.item_embeddings)
    cands = vx.knn_exact(of_users.join(users.select("user_id"), "user_id", "left_semi"), of_items, k, exclude)
    return cands.select("user_id", (F.col("retrieval_rank") + 1).cast("int").alias("rank"), "item_id",
                        "retrieval_score", "retrieval_rank")


def evaluate_retrieval_on(p: PreparedDataset, k: int = 20, embeddings: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    truth = p.truth("test").join(p.user_ids.select("user_id"), "user_id", "left_semi")
    truth = materialize(truth, "truth")
    evaluated = truth.select("user_id").distinct()
    lists = retrieval_lists(p, evaluated, k, p.seen(("train", "val")), embeddings)
    return mt.ranking_metrics(lists, truth)


def request_status(requests: DataFrame, indexed_users: DataFrame) -> DataFrame:
    """requests with status: 422 when k is outside 1..100, else 404 for unknown users, else null."""
    known = indexed_users.select("user_id", F.lit(True).alias("_known"))
    j = requests.join(known, "user_id", "left")
    status = (F.when((F.col("k") < 1) | (F.col("k") > MAX_K), F.lit(422))
              .when(F.col("_known").isNull(), F.lit(404)))
    return j.withColumn("reject_status", status).drop("_known")


def serve_requests(requests: DataFrame, cands: DataFrame, catalog: DataFrame,
                   order_col: str = "retrieval_rank", source: str = "retrieval") -> DataFrame:
    """Cut each served request's candidate list to its k and decorate it.

    ``cands`` holds (user_id, item_id, retrieval_score, <order_col>) with
    order_col 0-based; requests carry (request_id, user_id, k).
    """
    joined = requests.select("request_id", "user_id", "k").join(cands, "user_id")
    cut = joined.filter(F.col(order_col) < F.col("k"))
    ranked = cut.select("request_id", "user_id", (F.col(order_col) + 1).cast("int").alias("rank"), "item_id",
                        F.col("score_out").alias("score") if "score_out" in cands.columns
                        else F.col("retrieval_score").alias("score"),
                        "retrieval_score")
    decorated = rk.attach_metadata(ranked, catalog)
    return decorated.select("request_id", "user_id", "rank", "item_id", "score", "retrieval_score",
                            "title", "genres", "avg_rating", F.lit(source).alias("retrieval_source"))


def batch_recommend(spark: SparkSession, root: str, rejects_dir: str | None = None) -> DataFrame:
    """Answer every logged request: 100 retrieved movies in retrieval order, cut to k, decorated."""
    p = PreparedDataset.shared(spark, root)
    t = p.tables
    reqs = request_status(t.request_log.select("request_id", "user_id", "k"), p.user_ids)
    reqs = materialize(reqs, "requests")
    (reqs.filter(F.col("reject_status").isNotNull())
     .select("request_id", "user_id", "k", F.col("reject_status").alias("status"))
     .write.mode("overwrite").parquet(rejects_dir or work_path(spark, "rejected-requests")))
    served = reqs.filter(F.col("reject_status").isNull())
    users = served.select("user_id").distinct()
    user_emb = t.viewer_embeddings.join(users, "user_id", "left_semi")
    cands = vx.knn_exact(user_emb, t.item_embeddings, RETRIEVAL_POOL)
    return serve_requests(served, cands, p.catalog)


# --- BM25 baseline ------------------------------------------------------------------

def _liked_rows(p: PreparedDataset, min_rating: float = 4.0) -> DataFrame:
    return (p.rows("train").filter(F.col("rating") >= min_rating)
            .select("user_id", "item_id", "seq"))


def bm25_queries(p: PreparedDataset) -> DataFrame:
    users = p.rows("train").select("user_id").distinct()
    return bm25.user_queries(_liked_rows(p), users, p.active_catalog)


def user_queries(spark: SparkSession, root: str) -> DataFrame:
    """Each user's BM25 query: lower-cased genres of liked training movies, oldest first."""
    return bm25_queries(PreparedDataset.shared(spark, root))


def bm25_index(spark: SparkSession, root: str) -> DataFrame:
    """BM25 postings with term weights for every active catalog movie."""
    return bm25.bm25_index(PreparedDataset.shared(spark, root).active_catalog)


def bm25_search(spark: SparkSession, root: str, k: int = RETRIEVAL_POOL) -> DataFrame:
    """Top k movies per user by BM25 score of the user's genre query, no exclusion."""
    p = PreparedDataset.shared(spark, root)
    docs = p.active_catalog
    index = materialize(bm25.bm25_index(docs), "bm25-index")
    return bm25.bm25_search(index, bm25_queries(p), docs, k)


def evaluate_bm25_on(p: PreparedDataset, k: int = 20) -> DataFrame:
    truth = materialize(p.truth("test"), "truth")
    evaluated = truth.select("user_id").distinct()
    docs = p.active_catalog
    index = materialize(bm25.bm25_index(docs), "bm25-index")
    queries = bm25_queries(p).join(evaluated, "user_id", "left_semi")
    lists = bm25.bm25_search(index, queries, docs, k, p.seen(("train", "val")),
                             max_users=vx.count_rows(evaluated))
    lists = lists.select("user_id", (F.col("rank") + 1).cast("int").alias("rank"), "item_id")
    return mt.ranking_metrics(lists, truth)


def evaluate_bm25(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """BM25 genre-query baseline scored on the test split, seen movies excluded."""
    return evaluate_bm25_on(PreparedDataset.shared(spark, root), k)


def related_movies(spark: SparkSession, root: str, k: int = 10, index_dir: str | None = None) -> DataFrame:
    """The k most similar other movies of every active one, for "more like this" lists.

    Movies with a usable embedding are compared by it.  The others are compared by
    title words and genres through the text index, which is written to
    ``index_dir`` and answers from there alone.
    """
    p = PreparedDataset.shared(spark, root)
    movies = p.active_catalog
    vectors = p.tables.item_embeddings.where(is_usable_vector("embedding")).join(movies.select("item_id"), "item_id", "left_semi")
    twins = vectors.select(F.col("item_id").alias("user_id"), "item_id")
    by_vector = vx.knn_exact(vectors.select(F.col("item_id").alias("user_id"), "embedding"), vectors, k, exclude=twins)
    folder = index_dir or work_path(spark, "text-index")
    bm25.save_index(movies, folder)
    postings, indexed, _ = bm25.load_index(spark, folder)
    by_text = bm25.similar_movies(postings, indexed, indexed.join(vectors, "item_id", "left_anti"), k)
    return (
        by_vector.select(F.col("user_id").alias("item_id"), (F.col("retrieval_rank") + 1).alias("rank"),
                         F.col("item_id").alias("related_item_id"), F.col("retrieval_score").alias("score"), F.lit("embedding").alias("source"))
        .unionByName(by_text.select("item_id", (F.col("rank") + 1).alias("rank"), "related_item_id", "score", F.lit("text").alias("source")))
    )


# --- DuckDB statements of the same results, over the tables as views ---------------------------

VECTOR_PARTS = """,
uvec AS (
  SELECT user_id, [x / sqrt(list_sum([y * y FOR y IN CAST(embedding AS DOUBLE[])]))
                   FOR x IN CAST(embedding AS DOUBLE[])] AS vec
  FROM viewer_embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0
    AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
    AND list_sum([y * y FOR y IN CAST(embedding AS DOUBLE[])]) > 0),
ivec AS (
  SELECT item_id, [x / sqrt(list_sum([y * y FOR y IN CAST(embedding AS DOUBLE[])]))
                   FOR x IN CAST(embedding AS DOUBLE[])] AS vec
  FROM item_embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0
    AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
    AND list_sum([y * y FOR y IN CAST(embedding AS DOUBLE[])]) > 0),
pairs AS (
  SELECT u.user_id, i.item_id, list_sum(list_transform(list_zip(u.vec, i.vec), lambda p: p[1] * p[2])) AS retrieval_score
  FROM uvec u CROSS JOIN ivec i),
knn AS (
  SELECT user_id, item_id, retrieval_score,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(retrieval_score, 9) DESC, item_id) - 1
              AS INTEGER) AS retrieval_rank
  FROM pairs QUALIFY retrieval_rank < 100)"""

VECTOR_CTE = SPLIT_CTE + VECTOR_PARTS

KNN_EXACT_SQL = "WITH " + VECTOR_CTE + "\nSELECT user_id, item_id, retrieval_score, retrieval_rank FROM knn"

TOP_K_PER_USER_CTE = VECTOR_CTE + """,
reordered AS (
  SELECT k.user_id, k.item_id, COALESCE(c.avg_rating, 0.0) AS score, k.retrieval_score, k.retrieval_rank
  FROM knn k LEFT JOIN catalog c USING (item_id)),
topk AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, retrieval_rank) AS INTEGER) AS rank,
         item_id, score, retrieval_score
  FROM reordered QUALIFY rank <= 10)"""

TOP_K_PER_USER_SQL = "WITH " + TOP_K_PER_USER_CTE + "\nSELECT user_id, rank, item_id, score, retrieval_score FROM topk"

ATTACH_METADATA_SQL = "WITH " + TOP_K_PER_USER_CTE + """
SELECT t.user_id, t.rank, t.item_id, round(t.score, 6) AS score, round(t.retrieval_score, 6) AS retrieval_score,
       COALESCE(c.title, '') AS title, COALESCE(c.genres, []::VARCHAR[]) AS genres,
       COALESCE(c.avg_rating, 0.0) AS avg_rating
FROM topk t LEFT JOIN catalog c USING (item_id)"""

POPULARITY_FALLBACK_SQL = "WITH " + VECTOR_CTE + """,
indexed AS (SELECT id AS user_id FROM ids WHERE entity = 'user'),
recs AS (
  SELECT k.user_id, CAST(k.retrieval_rank + 1 AS INTEGER) AS rank, k.item_id, k.retrieval_score AS score,
         'retrieval' AS source
  FROM knn k WHERE k.retrieval_rank < 10 AND k.user_id IN (SELECT user_id FROM indexed)),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY num_ratings DESC, item_id) AS INTEGER) AS rank, item_id,
         CASE WHEN (SELECT max(num_ratings) FROM catalog) > 0
              THEN num_ratings / (SELECT max(num_ratings) FROM catalog) ELSE 0.0 END AS score
  FROM catalog ORDER BY num_ratings DESC, item_id LIMIT 10)
SELECT user_id, rank, item_id, score, source FROM recs
UNION ALL
SELECT i.user_id, t.rank, t.item_id, t.score, 'popularity' AS source
FROM indexed i CROSS JOIN top t WHERE i.user_id NOT IN (SELECT user_id FROM recs)"""

RANKING_TAIL = """,
ks AS (SELECT unnest([5, 10, 20]) AS k),
marked AS (
  SELECT l.user_id, l.rank, t.item_id IS NOT NULL AS hit
  FROM lists l LEFT JOIN ev_truth t ON l.user_id = t.user_id AND l.item_id = t.item_id),
per AS (
  SELECT m.user_id, ks.k,
         count(*) FILTER (WHERE hit AND rank <= ks.k) AS hits,
         COALESCE(sum(1.0 / log2(rank + 1)) FILTER (WHERE hit AND rank <= ks.k), 0.0) AS dcg
  FROM marked m CROSS JOIN ks GROUP BY m.user_id, ks.k),
rel AS (SELECT user_id, count(*) AS relevant FROM ev_truth GROUP BY user_id),
metrics AS (
  SELECT per.user_id, per.k, per.hits / per.k AS precision,
         CASE WHEN rel.relevant > 0 THEN per.hits / rel.relevant ELSE 0.0 END AS recall,
         CASE WHEN idcg > 0 THEN per.dcg / idcg ELSE 0.0 END AS ndcg
  FROM per JOIN rel USING (user_id),
       LATERAL (SELECT COALESCE(list_sum([1.0 / log2(i + 1) FOR i IN range(1, least(rel.relevant, per.k) + 1)]), 0.0)
                AS idcg)),
evaluated AS (SELECT DISTINCT user_id FROM ev_truth)
SELECT CAST(ks.k AS INTEGER) AS k,
       round(avg(COALESCE(m.precision, 0.0)), 6) AS precision,
       round(avg(COALESCE(m.recall, 0.0)), 6) AS recall,
       round(avg(COALESCE(m.ndcg, 0.0)), 6) AS ndcg,
       count(*) AS num_users_evaluated
FROM evaluated e CROSS JOIN ks LEFT JOIN metrics m ON m.user_id = e.user_id AND m.k = ks.k
GROUP BY ks.k"""

EVALUATE_RETRIEVAL_SQL = "WITH " + VECTOR_CTE + """,
ev_truth AS (SELECT * FROM truth WHERE user_id IN (SELECT id FROM ids WHERE entity = 'user')),
unseen AS (
  SELECT p.* FROM pairs p
  WHERE p.user_id IN (SELECT user_id FROM ev_truth)
    AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = p.user_id AND s.item_id = p.item_id)),
lists AS (
  SELECT user_id, item_id,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(retrieval_score, 9) DESC, item_id) AS INTEGER)
           AS rank
  FROM unseen QUALIFY rank <= 20)""" + RANKING_TAIL

BM25_CTE = SPLIT_CTE + """,
active_catalog AS (SELECT * FROM catalog WHERE item_id IN (SELECT id FROM ids WHERE entity = 'item')),
docs AS (
  SELECT item_id, list_concat(list_filter(regexp_split_to_array(lower(title), '\\s+'), lambda w: w <> ''),
                              [lower(g) FOR g IN genres]) AS tokens
  FROM active_catalog),
tok AS (SELECT item_id, len(tokens) AS dl, unnest(tokens) AS term FROM docs),
tfc AS (SELECT term, item_id, dl, count(*) AS tf FROM tok GROUP BY term, item_id, dl),
corpus AS (SELECT count(*) AS n_docs, avg(len(tokens)) AS avgdl FROM docs),
dfc AS (SELECT term, count(*) AS df FROM tfc GROUP BY term),
raw AS (SELECT term, ln(n_docs - df + 0.5) - ln(df + 0.5) AS raw_idf FROM dfc, corpus),
idf AS (SELECT term, CASE WHEN raw_idf < 0 THEN 0.25 * (SELECT avg(raw_idf) FROM raw) ELSE raw_idf END AS idf
        FROM raw),
bm AS (
  SELECT t.term, t.item_id, CAST(t.tf AS INTEGER) AS tf, CAST(t.dl AS INTEGER) AS dl, i.idf,
         i.idf * t.tf * 2.5 / (t.tf + 1.5 * (1 - 0.75 + 0.75 * t.dl / c.avgdl)) AS weight
  FROM tfc t JOIN idf i USING (term), corpus c),
liked AS (
  SELECT p.user_id, p.seq, c.genres FROM prepared p JOIN active_catalog c USING (item_id)
  WHERE p.split = 'train' AND p.rating >= 4.0 AND len(c.genres) > 0),
walk AS (
  SELECT user_id, genres,
         COALESCE(sum(len(genres)) OVER (PARTITION BY user_id ORDER BY seq
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM liked),
counted AS (
  SELECT user_id, term, count(*) AS qtf
  FROM (SELECT user_id, lower(unnest(genres)) AS term FROM walk WHERE before < 50)
  GROUP BY user_id, term),
queries AS (
  SELECT user_id, term, qtf FROM counted
  UNION ALL
  SELECT DISTINCT user_id, 'movie' AS term, 1 AS qtf FROM prepared
  WHERE split = 'train' AND user_id NOT IN (SELECT user_id FROM counted)),
matched AS (
  SELECT q.user_id, b.item_id, sum(q.qtf * b.weight) AS score FROM queries q JOIN bm b USING (term)
  GROUP BY q.user_id, b.item_id),
bm_scores AS (
  SELECT u.user_id, d.item_id, COALESCE(m.score, 0.0) AS score
  FROM (SELECT DISTINCT user_id FROM queries) u CROSS JOIN docs d
  LEFT JOIN matched m ON m.user_id = u.user_id AND m.item_id = d.item_id)"""

BM25_INDEX_SQL = "WITH " + BM25_CTE + "\nSELECT term, item_id, tf, dl, idf, weight FROM bm"

USER_QUERIES_SQL = "WITH " + BM25_CTE + "\nSELECT user_id, term, qtf FROM queries"

BM25_SEARCH_SQL = "WITH " + BM25_CTE + """
SELECT user_id, item_id, score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) - 1 AS INTEGER) AS rank
FROM bm_scores QUALIFY rank < 100"""

EVALUATE_BM25_SQL = "WITH " + BM25_CTE + """,
ev_truth AS (SELECT * FROM truth),
lists AS (
  SELECT user_id, item_id,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS INTEGER) AS rank
  FROM bm_scores s
  WHERE user_id IN (SELECT user_id FROM ev_truth)
    AND NOT EXISTS (SELECT 1 FROM seen x WHERE x.user_id = s.user_id AND x.item_id = s.item_id)
  QUALIFY rank <= 20)""" + RANKING_TAIL

RELATED_MOVIES_SQL = "WITH " + BM25_CTE + VECTOR_PARTS + """,
own AS (SELECT * FROM ivec WHERE item_id IN (SELECT item_id FROM docs)),
close AS (
  SELECT a.item_id, b.item_id AS related_item_id, 'embedding' AS source,
         list_sum(list_transform(list_zip(a.vec, b.vec), lambda p: p[1] * p[2])) AS score
  FROM own a JOIN own b ON a.item_id <> b.item_id
  UNION ALL
  SELECT a.item_id, b.item_id, 'text',
         COALESCE((SELECT sum(q.tf * w.weight) FROM bm q JOIN bm w USING (term) WHERE q.item_id = a.item_id AND w.item_id = b.item_id), 0.0)
  FROM docs a JOIN docs b ON a.item_id <> b.item_id WHERE a.item_id NOT IN (SELECT item_id FROM own))
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, related_item_id) AS INTEGER) AS rank,
       related_item_id, score, source
FROM close QUALIFY rank <= 10"""

BATCH_RECOMMEND_SQL = "WITH " + VECTOR_CTE + """,
served AS (
  SELECT r.request_id, r.user_id, r.k FROM request_log r
  WHERE r.k BETWEEN 1 AND 100 AND r.user_id IN (SELECT id FROM ids WHERE entity = 'user'))
SELECT s.request_id, s.user_id, CAST(k.retrieval_rank + 1 AS INTEGER) AS rank, k.item_id,
       round(k.retrieval_score, 6) AS score, round(k.retrieval_score, 6) AS retrieval_score,
       COALESCE(c.title, '') AS title, COALESCE(c.genres, []::VARCHAR[]) AS genres,
       COALESCE(c.avg_rating, 0.0) AS avg_rating, 'retrieval' AS retrieval_source
FROM served s JOIN knn k ON k.user_id = s.user_id AND k.retrieval_rank < s.k
LEFT JOIN catalog c ON c.item_id = k.item_id"""
