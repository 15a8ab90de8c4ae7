"""Jobs over a folder of service tables: catalog, dataset preparation, features,
the popularity baseline and its evaluation.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
service tables as ``<name>.parquet``, and returns a DataFrame.  Jobs only
declare plans; the caller decides when to run them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import catalog as cat
from reelrank.operators import dataset as ds
from reelrank.operators import features as ft
from reelrank.operators import metrics as mt
from reelrank.operators import ranking as rk
from reelrank.plans.prepared import PreparedDataset, load_prepared
from reelrank.session import work_path
from reelrank.sources.tables import ServiceTables

POPULAR_POOL = 200
DEMO_CATALOG_SIZE = 500


# --- catalog -------------------------------------------------------------------

def parse_movies(spark: SparkSession, root: str) -> DataFrame:
    """Typed catalog: item_id, title, genres list and release year."""
    return cat.parse_movies(ServiceTables(spark, root).movies)


def extract_year(spark: SparkSession, root: str) -> DataFrame:
    """Release year from the bracketed four digits ending each title (0 when absent)."""
    return cat.extract_year(ServiceTables(spark, root).movies)


def multi_hot_genres(spark: SparkSession, root: str) -> DataFrame:
    """0/1 genre vector of each movie over the genre vocabulary."""
    t = ServiceTables(spark, root)
    return cat.multi_hot_genres(cat.parse_movies(t.movies), t.genre_vocab)


def normalize_year(spark: SparkSession, root: str) -> DataFrame:
    """Release year scaled to [1919, 2000] -> [0, 1], missing years imputed."""
    return cat.normalize_year(cat.parse_movies(ServiceTables(spark, root).movies))


def item_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog movie with its mean rating and rating count over all ratings."""
    t = ServiceTables(spark, root)
    return cat.item_catalog(cat.parse_movies(t.movies), t.ratings)


def normalize_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Log-scaled rating count relative to the most-rated movie."""
    return cat.normalize_popularity(item_catalog(spark, root))


def popular_items(spark: SparkSession, root: str, n: int = DEMO_CATALOG_SIZE) -> DataFrame:
    """The n most-rated catalog movies with metadata and a 1-based rank."""
    return cat.popular_items(item_catalog(spark, root), n)


# --- viewers -------------------------------------------------------------------

def encode_users(spark: SparkSession, root: str) -> DataFrame:
    """Integer codes of each viewer's gender, age bucket, occupation and zip prefix."""
    return ft.encode_users(ServiceTables(spark, root).viewers)


# --- dataset preparation -------------------------------------------------------

def filter_cold_users(spark: SparkSession, root: str, min_interactions: int = 5) -> DataFrame:
    """All ratings of users with at least ``min_interactions`` rating rows."""
    return ds.filter_cold_users(ServiceTables(spark, root).ratings, min_interactions)


def active_entities(spark: SparkSession, root: str) -> DataFrame:
    """Viewers and movies that still occur in ratings after the cold-user filter."""
    p = PreparedDataset(spark, root, persist=False)
    return p.active


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """Each kept user's ratings in time order, numbered and split 80/10/10."""
    return PreparedDataset(spark, root, persist=False).split


def dense_ids(spark: SparkSession, root: str) -> DataFrame:
    """Active user and movie ids mapped to 0-based indices in id order."""
    return PreparedDataset(spark, root, persist=False).ids


def prepare_dataset(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Prepare, publish and reload the dataset; returns the reloaded rating rows.

    Writes ratings partitioned by split, id maps, encoded users, the active
    catalog, both vector tables and the stats to ``out_dir`` (a fresh folder
    under the checkpoint folder by default).
    """
    p = PreparedDataset.shared(spark, root)
    out = out_dir or work_path(spark, "dataset")
    p.save(out)
    return load_prepared(spark, out)["ratings"].select(
        *ds.RATING_COLUMNS, "split", "user_idx", "item_idx")


def item_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Side-feature vector (21 values) of each active movie."""
    return PreparedDataset.shared(spark, root).item_vectors


def user_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Side-feature vector (30 values) of each active viewer."""
    return PreparedDataset.shared(spark, root).user_vectors


def dataset_stats(spark: SparkSession, root: str) -> DataFrame:
    """Headline counts of the prepared dataset."""
    return PreparedDataset.shared(spark, root).stats()


def training_pairs(spark: SparkSession, root: str, split: str = "train") -> DataFrame:
    """Ratings of ``split`` with dense indices and both side vectors."""
    p = PreparedDataset.shared(spark, root)
    return ds.training_pairs(p.ratings, p.user_vectors, p.item_vectors, split)


def ground_truth(spark: SparkSession, root: str, split: str = "test", min_rating: float = 4.0) -> DataFrame:
    """Movies each user rated at least ``min_rating`` in ``split``."""
    return PreparedDataset.shared(spark, root).truth(split, min_rating)


def seen_items(spark: SparkSession, root: str, splits=("train", "val")) -> DataFrame:
    """Movies each user already rated in ``splits``."""
    return PreparedDataset.shared(spark, root).seen(splits)


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Offline per-user rating summary and genre counts over training ratings."""
    return PreparedDataset.shared(spark, root).profiles


def genre_preferences(spark: SparkSession, root: str) -> DataFrame:
    """Share of each vocabulary genre in each user's offline genre counts."""
    p = PreparedDataset.shared(spark, root)
    return ft.genre_preferences(p.profiles, p.vocab)


def sample_users(spark: SparkSession, root: str, n: int = 20, seed: int = 42) -> DataFrame:
    """A reproducible seeded sample of n indexed users."""
    return rk.sample_users(PreparedDataset.shared(spark, root).user_ids, n, seed)


# --- popularity baseline ---------------------------------------------------------

def popularity_lists(p: PreparedDataset, k: int = 10, pool_size: int = POPULAR_POOL) -> DataFrame:
    """Top k unseen movies per user from the pool of the most-rated movies."""
    pool = cat.popular_items(p.catalog, pool_size).select(
        "rank", "item_id", F.col("num_ratings").cast("double").alias("score"))
    seen = p.seen(("train", "val"))
    return rk.exclude_seen_from_pool(seen.select("user_id"), pool, seen, k)


def evaluate_popularity_train_stats(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The popularity baseline with its pool counted on training ratings only.

    The standard catalog counts every rating, test ratings included, so the
    pool leans towards the very movies the test split holds.  Counting train
    rows only removes that leak; comparing the two results measures it.
    """
    p = PreparedDataset.shared(spark, root)
    train_catalog = cat.item_catalog(p.movies, p.rows("train").select(*ds.RATING_COLUMNS))
    pool = cat.popular_items(train_catalog, POPULAR_POOL).select(
        "rank", "item_id", F.col("num_ratings").cast("double").alias("score"))
    seen = p.seen(("train", "val"))
    lists = rk.exclude_seen_from_pool(seen.select("user_id"), pool, seen, k)
    return mt.ranking_metrics(lists, p.truth("test"))


def exclude_seen(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Popularity lists with each user's seen movies removed before the cut to k."""
    return popularity_lists(PreparedDataset.shared(spark, root), k)


def precision_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Per-user precision at 5, 10 and 20 of the popularity lists on the test split."""
    p = PreparedDataset.shared(spark, root)
    return mt.precision_at_k(popularity_lists(p), p.truth("test"))


def recall_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Per-user recall at 5, 10 and 20 of the popularity lists on the test split."""
    p = PreparedDataset.shared(spark, root)
    return mt.recall_at_k(popularity_lists(p), p.truth("test"))


def ndcg_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Per-user DCG and NDCG at 5, 10 and 20 of the popularity lists on the test split."""
    p = PreparedDataset.shared(spark, root)
    return mt.ndcg_at_k(popularity_lists(p), p.truth("test"))


def ranking_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Mean precision, recall and NDCG of the popularity lists over evaluated users."""
    p = PreparedDataset.shared(spark, root)
    return mt.ranking_metrics(popularity_lists(p), p.truth("test"))


def evaluate_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Which 10 unseen movies should each viewer see, and how good is that list."""
    return ranking_metrics(spark, root)


# --- DuckDB statements of the same results, over the tables as views ---------------------------
# Each one states independently what its job returns, for tests that compare
# the Spark plan with a single-node engine.

PARSED_MOVIES_CTE = """
parsed AS (
  SELECT item_id, title,
         CASE WHEN genres = '' THEN []::VARCHAR[] ELSE string_split(genres, '|') END AS genres,
         COALESCE(TRY_CAST(regexp_extract(title, '\\(([0-9]{4})\\)\\s*$', 1) AS INTEGER), 0) AS year
  FROM movies)"""

CATALOG_CTE = PARSED_MOVIES_CTE + """,
stats AS (
  SELECT item_id, round(avg(rating), 4) AS avg_rating, count(*) AS num_ratings
  FROM ratings WHERE rating IS NOT NULL GROUP BY item_id),
catalog AS (
  SELECT p.item_id, p.title, p.genres, p.year,
         COALESCE(s.avg_rating, 0.0) AS avg_rating, COALESCE(s.num_ratings, 0) AS num_ratings
  FROM parsed p LEFT JOIN stats s USING (item_id))"""

SPLIT_CTE = CATALOG_CTE + """,
kept AS (
  SELECT * FROM ratings
  WHERE user_id IN (SELECT user_id FROM ratings GROUP BY user_id HAVING count(*) >= 5)),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp, item_id, rating NULLS FIRST) AS seq,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM kept),
split AS (
  SELECT user_id, item_id, rating, timestamp, CAST(seq AS INTEGER) AS seq,
         CASE WHEN seq <= greatest(1, (8 * n) // 10) THEN 'train'
              WHEN seq <= greatest(greatest(1, (8 * n) // 10) + 1, (9 * n) // 10) THEN 'val'
              ELSE 'test' END AS split
  FROM numbered),
active AS (
  SELECT 'user' AS entity, user_id AS id FROM viewers WHERE user_id IN (SELECT user_id FROM kept)
  UNION ALL
  SELECT 'item' AS entity, item_id AS id FROM movies WHERE item_id IN (SELECT item_id FROM kept)),
ids AS (
  SELECT entity, id, row_number() OVER (PARTITION BY entity ORDER BY id) - 1 AS idx FROM active),
prepared AS (
  SELECT s.user_id, s.item_id, s.rating, s.timestamp, s.split, s.seq, u.idx AS user_idx, i.idx AS item_idx
  FROM split s
  LEFT JOIN ids u ON u.entity = 'user' AND u.id = s.user_id
  LEFT JOIN ids i ON i.entity = 'item' AND i.id = s.item_id),
seen AS (SELECT DISTINCT user_id, item_id FROM prepared WHERE split IN ('train', 'val')),
truth AS (SELECT DISTINCT user_id, item_id FROM prepared WHERE split = 'test' AND rating >= 4.0)"""

ALL_RATINGS_COUNTS = """
pool_counts AS (SELECT item_id, num_ratings FROM catalog)"""

TRAIN_RATINGS_COUNTS = """
pool_counts AS (
  SELECT p.item_id, COALESCE(s.num_ratings, 0) AS num_ratings
  FROM parsed p
  LEFT JOIN (SELECT item_id, count(*) AS num_ratings FROM prepared
             WHERE split = 'train' AND rating IS NOT NULL GROUP BY item_id) s USING (item_id))"""


def _popularity_lists_cte(counts: str) -> str:
    """Split tables, then the top-10 unseen lists from the 200 movies most counted in ``counts``."""
    return SPLIT_CTE + "," + counts + """,
pool AS (
  SELECT item_id, CAST(num_ratings AS DOUBLE) AS score,
         row_number() OVER (ORDER BY num_ratings DESC, item_id) AS pool_rank
  FROM pool_counts ORDER BY num_ratings DESC, item_id LIMIT 200),
lists AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY pool_rank) AS INTEGER) AS rank,
         item_id, score
  FROM (SELECT u.user_id, p.item_id, p.score, p.pool_rank
        FROM (SELECT DISTINCT user_id FROM seen) u CROSS JOIN pool p
        WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = u.user_id AND s.item_id = p.item_id))
  QUALIFY rank <= 10)"""


def _per_user_metrics_cte(counts: str) -> str:
    return _popularity_lists_cte(counts) + """,
ks AS (SELECT unnest([5, 10, 20]) AS k),
marked AS (
  SELECT l.user_id, l.rank, t.item_id IS NOT NULL AS hit
  FROM lists l LEFT JOIN truth t ON l.user_id = t.user_id AND l.item_id = t.item_id),
per AS (
  SELECT m.user_id, ks.k,
         count(*) FILTER (WHERE hit AND rank <= ks.k) AS hits,
         COALESCE(sum(1.0 / log2(rank + 1)) FILTER (WHERE hit AND rank <= ks.k), 0.0) AS dcg
  FROM marked m CROSS JOIN ks GROUP BY m.user_id, ks.k),
rel AS (SELECT user_id, count(*) AS relevant FROM truth GROUP BY user_id),
metrics AS (
  SELECT per.user_id, CAST(per.k AS INTEGER) AS k, per.hits, COALESCE(rel.relevant, 0) AS relevant,
         per.hits / per.k AS precision,
         CASE WHEN COALESCE(rel.relevant, 0) > 0 THEN per.hits / rel.relevant ELSE 0.0 END AS recall,
         per.dcg,
         COALESCE(list_sum([1.0 / log2(i + 1) FOR i IN range(1, least(COALESCE(rel.relevant, 0), per.k) + 1)]),
                  0.0) AS idcg
  FROM per LEFT JOIN rel USING (user_id))"""


POPULARITY_LISTS_CTE = _popularity_lists_cte(ALL_RATINGS_COUNTS)
PER_USER_METRICS_CTE = _per_user_metrics_cte(ALL_RATINGS_COUNTS)

EXTRACT_YEAR_SQL = "WITH " + PARSED_MOVIES_CTE + "\nSELECT item_id, title, year FROM parsed"

PARSE_MOVIES_SQL = "WITH " + PARSED_MOVIES_CTE + "\nSELECT item_id, title, genres, year FROM parsed"

FILTER_COLD_USERS_SQL = """
SELECT user_id, item_id, rating, timestamp FROM ratings
WHERE user_id IN (SELECT user_id FROM ratings GROUP BY user_id HAVING count(*) >= 5)"""

ENCODE_USERS_SQL = """
SELECT user_id,
       CASE WHEN gender = 'M' THEN 0 ELSE 1 END AS gender,
       CASE age WHEN 1 THEN 0 WHEN 18 THEN 1 WHEN 25 THEN 2 WHEN 35 THEN 3
                WHEN 45 THEN 4 WHEN 50 THEN 5 WHEN 56 THEN 6 ELSE 0 END AS age_bucket,
       COALESCE(occupation, 0) AS occupation,
       CASE WHEN regexp_matches(substr(replace(zip_code, '-', ''), 1, 1), '^[0-9]$')
            THEN CAST(substr(replace(zip_code, '-', ''), 1, 1) AS INTEGER) ELSE 0 END AS zip_prefix
FROM viewers"""

NORMALIZE_YEAR_SQL = "WITH " + PARSED_MOVIES_CTE + """
SELECT item_id, year, (CASE WHEN year > 0 THEN year ELSE 1919 END - 1919) / 81.0 AS year_norm FROM parsed"""

ITEM_CATALOG_SQL = "WITH " + CATALOG_CTE + "\nSELECT * FROM catalog"

NORMALIZE_POPULARITY_SQL = "WITH " + CATALOG_CTE + """
SELECT item_id, num_ratings,
       CASE WHEN m > 0 THEN ln(1 + num_ratings) / ln(1 + m) ELSE 0.0 END AS pop_norm
FROM catalog, (SELECT max(num_ratings) AS m FROM catalog)"""

POPULAR_ITEMS_SQL = "WITH " + CATALOG_CTE + """
SELECT CAST(row_number() OVER (ORDER BY num_ratings DESC, item_id) AS INTEGER) AS rank,
       item_id, title, genres, year, avg_rating, num_ratings
FROM catalog ORDER BY num_ratings DESC, item_id LIMIT 500"""

ACTIVE_ENTITIES_SQL = "WITH " + SPLIT_CTE + "\nSELECT entity, id FROM active"

DENSE_IDS_SQL = "WITH " + SPLIT_CTE + "\nSELECT entity, id, idx FROM ids"

TEMPORAL_SPLIT_SQL = "WITH " + SPLIT_CTE + "\nSELECT user_id, item_id, rating, timestamp, seq, split FROM split"

PREPARE_DATASET_SQL = "WITH " + SPLIT_CTE + """
SELECT user_id, item_id, rating, timestamp, split, user_idx, item_idx FROM prepared"""

GROUND_TRUTH_SQL = "WITH " + SPLIT_CTE + "\nSELECT user_id, item_id FROM truth"

SEEN_ITEMS_SQL = "WITH " + SPLIT_CTE + "\nSELECT user_id, item_id FROM seen"

DATASET_STATS_SQL = "WITH " + SPLIT_CTE + """
SELECT (SELECT count(*) FROM ids WHERE entity = 'user') AS num_users,
       (SELECT count(*) FROM ids WHERE entity = 'item') AS num_items,
       count(*) FILTER (WHERE split = 'train') AS num_train,
       count(*) FILTER (WHERE split = 'val') AS num_val,
       count(*) FILTER (WHERE split = 'test') AS num_test,
       count(*) AS total_interactions,
       CAST((SELECT count(*) FROM genre_vocab) + 3 AS INTEGER) AS item_feature_dim,
       CAST(30 AS INTEGER) AS user_feature_dim
FROM prepared"""

SAMPLE_USERS_SQL = "WITH " + SPLIT_CTE + """
SELECT id AS user_id,
       CAST(row_number() OVER (ORDER BY md5('42:' || CAST(id AS VARCHAR)), id) AS INTEGER) AS sample_rank
FROM ids WHERE entity = 'user'
ORDER BY md5('42:' || CAST(id AS VARCHAR)), id LIMIT 20"""

EXCLUDE_SEEN_SQL = "WITH " + POPULARITY_LISTS_CTE + "\nSELECT user_id, rank, item_id, score FROM lists"

PRECISION_AT_K_SQL = "WITH " + PER_USER_METRICS_CTE + "\nSELECT user_id, k, hits, precision FROM metrics"

RECALL_AT_K_SQL = "WITH " + PER_USER_METRICS_CTE + "\nSELECT user_id, k, relevant, recall FROM metrics"

NDCG_AT_K_SQL = "WITH " + PER_USER_METRICS_CTE + """
SELECT user_id, k, dcg, CASE WHEN idcg > 0 THEN dcg / idcg ELSE 0.0 END AS ndcg FROM metrics"""

def _ranking_metrics_sql(counts: str) -> str:
    return "WITH " + _per_user_metrics_cte(counts) + """,
evaluated AS (SELECT DISTINCT user_id FROM truth)
SELECT CAST(ks.k AS INTEGER) AS k,
       round(avg(COALESCE(m.precision, 0.0)), 6) AS precision,
       round(avg(COALESCE(m.recall, 0.0)), 6) AS recall,
       round(avg(COALESCE(CASE WHEN m.idcg > 0 THEN m.dcg / m.idcg ELSE 0.0 END, 0.0)), 6) AS ndcg,
       count(*) AS num_users_evaluated
FROM evaluated e CROSS JOIN ks LEFT JOIN metrics m ON m.user_id = e.user_id AND m.k = ks.k
GROUP BY ks.k"""


RANKING_METRICS_SQL = _ranking_metrics_sql(ALL_RATINGS_COUNTS)

EVALUATE_POPULARITY_SQL = RANKING_METRICS_SQL

EVALUATE_POPULARITY_TRAIN_STATS_SQL = _ranking_metrics_sql(TRAIN_RATINGS_COUNTS)

VOCAB_CTE = """
vocab AS (SELECT list(genre ORDER BY slot) AS v FROM genre_vocab)"""

MULTI_HOT_GENRES_SQL = "WITH " + PARSED_MOVIES_CTE + "," + VOCAB_CTE + """
SELECT item_id, genres, list_transform(v, lambda g: CASE WHEN list_contains(genres, g) THEN 1 ELSE 0 END)
       AS genre_vector
FROM parsed, vocab"""

VECTORS_CTE = SPLIT_CTE + "," + VOCAB_CTE + """,
active_items AS (SELECT * FROM catalog WHERE item_id IN (SELECT id FROM ids WHERE entity = 'item')),
max_count AS (SELECT max(num_ratings) AS m FROM active_items),
item_vectors AS (
  SELECT item_id,
         list_concat(list_transform(v, lambda g: CASE WHEN list_contains(genres, g) THEN 1.0 ELSE 0.0 END),
                     [(CASE WHEN year > 0 THEN year ELSE 1919 END - 1919) / 81.0,
                      CASE WHEN m > 0 THEN ln(1 + num_ratings) / ln(1 + m) ELSE 0.0 END,
                      avg_rating / 5.0]) AS features
  FROM active_items, vocab, max_count),
encoded AS (""" + ENCODE_USERS_SQL + """),
user_vectors AS (
  SELECT user_id,
         list_concat([CAST(gender AS DOUBLE)],
                     [CASE WHEN age_bucket = i THEN 1.0 ELSE 0.0 END FOR i IN range(7)],
                     [CASE WHEN least(greatest(occupation, 0), 20) = i THEN 1.0 ELSE 0.0 END FOR i IN range(21)],
                     [zip_prefix / 9.0]) AS features
  FROM encoded WHERE user_id IN (SELECT id FROM ids WHERE entity = 'user'))"""

ITEM_VECTORS_SQL = "WITH " + VECTORS_CTE + "\nSELECT item_id, features FROM item_vectors"

USER_VECTORS_SQL = "WITH " + VECTORS_CTE + "\nSELECT user_id, features FROM user_vectors"

TRAINING_PAIRS_SQL = "WITH " + VECTORS_CTE + """
SELECT p.user_id, p.item_id, p.user_idx, p.item_idx, u.features AS user_features, i.features AS item_features
FROM prepared p JOIN user_vectors u USING (user_id) JOIN item_vectors i USING (item_id)
WHERE p.split = 'train' AND p.user_idx IS NOT NULL AND p.item_idx IS NOT NULL"""

PROFILE_PARTS = """,
active_items AS (SELECT * FROM catalog WHERE item_id IN (SELECT id FROM ids WHERE entity = 'item')),
train_rows AS (SELECT * FROM prepared WHERE split = 'train'),
summary AS (
  SELECT user_id, count(*) AS num_ratings, COALESCE(avg(rating), 0.0) AS avg_rating
  FROM train_rows GROUP BY user_id),
user_genres AS (
  SELECT user_id, genre, count(*) AS cnt
  FROM (SELECT t.user_id, unnest(c.genres) AS genre FROM train_rows t JOIN active_items c USING (item_id))
  GROUP BY user_id, genre),
entries AS (SELECT user_id, list({'genre': genre, 'cnt': cnt}) AS e FROM user_genres GROUP BY user_id),
profiles AS (
  SELECT s.user_id, s.num_ratings, s.avg_rating, COALESCE(e.e, []) AS e
  FROM summary s LEFT JOIN entries e USING (user_id))"""

PROFILES_CTE = SPLIT_CTE + PROFILE_PARTS

USER_PROFILES_SQL = "WITH " + PROFILES_CTE + """
SELECT user_id, num_ratings, avg_rating,
       map_from_entries([{'key': x.genre, 'value': x.cnt} FOR x IN e]) AS genre_counts
FROM profiles"""

GENRE_PREFERENCES_SQL = "WITH " + PROFILES_CTE + "," + VOCAB_CTE + """
SELECT user_id,
       [COALESCE(list_sum([CASE WHEN x.genre = g THEN x.cnt ELSE 0 END FOR x IN e]), 0)
        / greatest(COALESCE(list_sum([x.cnt FOR x IN e]), 0), 1) FOR g IN v] AS prefs
FROM profiles, vocab"""

