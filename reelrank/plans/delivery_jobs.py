"""What follows the arrival of a raw delivery: a refreshed dataset, and viewers for the new movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import bm25
from reelrank.operators.catalog import parse_movies
from reelrank.operators.dataset import RATING_COLUMNS
from reelrank.plans import event_jobs
from reelrank.plans.event_jobs import DECODED_EVENTS_CTE
from reelrank.plans.import_jobs import FILES, IMPORT_RAW_DUMP_SQL, import_raw_dump, parse_lines
from reelrank.plans.prepared import PreparedDataset
from reelrank.plans.retrieval_jobs import BM25_CTE, bm25_queries
from reelrank.session import materialize, work_path
from reelrank.sources.tables import ServiceTables

AUDIENCE = 100
#: Where a rating came from.  Of ratings that are equal otherwise, earlier sources count as older.
SOURCES = ("history", "delivery", "live")


def latest_lines(lines: DataFrame, file: str, key: str) -> DataFrame:
    """Accepted lines of ``file``; of those with one ``key`` only the last line."""
    accepted = parse_lines(lines, file).where("reason is null")
    columns = list(FILES[file])
    last = accepted.groupBy(key).agg(F.max_by(F.struct(*columns), "line_id").alias("_last"))
    return last.select("_last.*")


def audience_for_new_movies(spark: SparkSession, root: str, k: int = AUDIENCE) -> DataFrame:
    """The k viewers whose taste fits each newly delivered movie best, who haven't rated it yet.

    New movies have no embedding, so they are compared with the viewers' genre
    queries by text.  This is the text search with its sides exchanged: a movie
    looks for viewers, with its term weights as the query.
    """
    p = PreparedDataset.shared(spark, root)
    lines = p.tables.table("dump_lines")
    columns = ["item_id", "title", "genres"]
    new = materialize(parse_movies(latest_lines(lines, "movies.dat", "item_id"))
                      .join(p.movies.select("item_id"), "item_id", "left_anti").select(*columns), "new-movies")
    weights = bm25.bm25_index(p.active_catalog.select(*columns).unionByName(new))
    wishes = materialize(bm25_queries(p).join(p.user_ids.select("user_id"), "user_id", "left_semi"), "genre-queries")
    wanted = (weights.join(new.select("item_id"), "item_id", "left_semi").join(wishes.select("term").distinct(), "term", "left_semi")
              .select(F.col("item_id").alias("user_id"), "term", F.col("weight").alias("qtf")))
    viewers = wishes.select(F.col("user_id").alias("item_id"), "term", F.col("qtf").alias("weight"))
    rated = (parse_lines(lines, "ratings.dat").where("reason is null")
             .select(F.col("item_id").alias("user_id"), F.col("user_id").alias("item_id")).distinct())
    found = bm25.bm25_search(viewers, wanted, viewers.select("item_id").distinct(), k, exclude=rated).where("score > 0")
    return (found.select(F.col("user_id").alias("movie"), (F.col("rank") + 1).alias("rank"), F.col("item_id").alias("user_id"), "score")
            .join(new.select(F.col("item_id").alias("movie"), "title"), "movie")
            .select(F.col("movie").alias("item_id"), "title", "rank", "user_id", "score"))


def extended_ratings(history: DataFrame, delivered: DataFrame, events: DataFrame) -> DataFrame:
    """All ratings with ``source_no``, the place of their source in SOURCES; repeated rows stay.

    The time of an event is rounded down to seconds.  Times beyond 64 bits are left out.
    """
    seconds = F.col("timestamp").cast("double")
    live = (events.where(F.col("event_type") == "rate").where((seconds >= -2.0 ** 63) & (seconds < 2.0 ** 63))
            .withColumn("timestamp", F.floor("timestamp").cast("long")))
    parts = [part.select(*RATING_COLUMNS, F.lit(i).alias("source_no")) for i, part in enumerate((history, delivered, live))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def refresh_dataset(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The split, indexed dataset rebuilt from the rating history, a raw delivery and the topic's rate events.

    Under ``out_dir`` are the extended tables (``tables``), the dataset
    (``dataset``), the delivery with its rejected lines (``delivery``) and the
    rejected messages (``rejected-messages``).  The given tables stay as they are.
    """
    t = ServiceTables(spark, root)
    out = (out_dir or work_path(spark, "refreshed")).rstrip("/")
    lines = t.table("dump_lines")
    delivered = import_raw_dump(spark, root, f"{out}/delivery")
    event_jobs.validate_events(spark, root, f"{out}/rejected-messages")
    tables = {"ratings": extended_ratings(t.ratings, delivered, event_jobs.dedup_events(spark, root)), "genre_vocab": t.table("genre_vocab")}
    for name, file, key in (("viewers", "users.dat", "user_id"), ("movies", "movies.dat", "item_id")):
        new, old = latest_lines(lines, file, key), t.table(name)
        tables[name] = old.join(new.select(key), key, "left_anti").select(*old.columns).unionByName(new.select(*old.columns))
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out}/tables/{name}.parquet")
    p = PreparedDataset(spark, f"{out}/tables", tie_breaks=("source_no",))
    p.save(f"{out}/dataset")
    source = F.get(F.array(*map(F.lit, SOURCES)), F.col("source_no"))
    return p.ratings.select(*RATING_COLUMNS, source.alias("source"), "split", "user_idx", "item_idx")


# --- DuckDB statements of the same results, over the tables as views ---------------------------

DELIVERED_IDS_CTE = r"""
lines AS (SELECT line_id, file, string_split(regexp_replace(line, '\r$', ''), '::') AS f FROM dump_lines),
new_viewers AS (
  SELECT TRY_CAST(trim(f[1], ' ') AS BIGINT) AS user_id FROM lines
  WHERE file = 'users.dat' AND len(f) = 5
    AND regexp_full_match(trim(f[1], ' '), '-?[0-9]+') AND TRY_CAST(trim(f[1], ' ') AS BIGINT) IS NOT NULL
    AND regexp_full_match(trim(f[3], ' '), '-?[0-9]+') AND TRY_CAST(trim(f[3], ' ') AS INTEGER) IS NOT NULL
    AND regexp_full_match(trim(f[4], ' '), '-?[0-9]+') AND TRY_CAST(trim(f[4], ' ') AS INTEGER) IS NOT NULL),
new_movies AS (
  SELECT TRY_CAST(trim(f[1], ' ') AS BIGINT) AS item_id, f[2] AS title,
         CASE WHEN f[3] = '' THEN []::VARCHAR[] ELSE string_split(f[3], '|') END AS genres
  FROM lines
  WHERE file = 'movies.dat' AND len(f) = 3 AND regexp_full_match(trim(f[1], ' '), '-?[0-9]+')
    AND TRY_CAST(trim(f[1], ' ') AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(f[1], ' ') AS BIGINT) ORDER BY line_id DESC) = 1)"""

REFRESH_DATASET_SQL = "WITH " + DECODED_EVENTS_CTE + "," + DELIVERED_IDS_CTE + f""",
delivered AS ({IMPORT_RAW_DUMP_SQL}),
live AS (SELECT * FROM validated WHERE reject_reason IS NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY log_offset) = 1),
everything AS (
  SELECT user_id, item_id, rating, timestamp, 0 AS source_no FROM ratings
  UNION ALL SELECT user_id, item_id, rating, timestamp, 1 FROM delivered
  UNION ALL SELECT user_id, item_id, rating, TRY_CAST(floor(timestamp) AS BIGINT), 2 FROM live
            WHERE event_type = 'rate' AND TRY_CAST(floor(timestamp) AS BIGINT) IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp, item_id, rating NULLS FIRST, source_no) AS seq,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM everything QUALIFY n >= 5),
viewer_ids AS (
  SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx
  FROM (SELECT user_id FROM viewers UNION SELECT user_id FROM new_viewers) WHERE user_id IN (SELECT user_id FROM numbered)),
movie_ids AS (
  SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS item_idx
  FROM (SELECT item_id FROM movies UNION SELECT item_id FROM new_movies) WHERE item_id IN (SELECT item_id FROM numbered))
SELECT user_id, item_id, rating, timestamp, ['history', 'delivery', 'live'][source_no + 1] AS source,
       CASE WHEN seq <= greatest(1, (8 * n) // 10) THEN 'train'
            WHEN seq <= greatest(greatest(1, (8 * n) // 10) + 1, (9 * n) // 10) THEN 'val' ELSE 'test' END AS split,
       user_idx, item_idx
FROM numbered LEFT JOIN viewer_ids USING (user_id) LEFT JOIN movie_ids USING (item_id)"""

AUDIENCE_FOR_NEW_MOVIES_SQL = "WITH " + BM25_CTE + "," + DELIVERED_IDS_CTE + f""",
delivered AS ({IMPORT_RAW_DUMP_SQL}),
fresh AS (SELECT * FROM new_movies WHERE item_id NOT IN (SELECT item_id FROM movies)),
texts AS (
  SELECT item_id, list_concat(list_filter(regexp_split_to_array(lower(title), '\\s+'), lambda w: w <> ''), [lower(g) FOR g IN genres]) AS tokens
  FROM (SELECT item_id, title, genres FROM active_catalog UNION ALL SELECT * FROM fresh)),
words AS (
  SELECT item_id, dl, term, count(*) AS tf
  FROM (SELECT item_id, len(tokens) AS dl, unnest(tokens) AS term FROM texts) GROUP BY item_id, dl, term),
rarity AS (
  SELECT term, ln((SELECT count(*) FROM texts) - count(*) + 0.5) - ln(count(*) + 0.5) AS raw_idf FROM words GROUP BY term),
fits AS (
  SELECT w.item_id, q.user_id,
         sum(q.qtf * CASE WHEN raw_idf < 0 THEN 0.25 * (SELECT avg(raw_idf) FROM rarity) ELSE raw_idf END * w.tf * 2.5
             / (w.tf + 1.5 * (0.25 + 0.75 * w.dl / (SELECT avg(len(tokens)) FROM texts)))) AS score
  FROM words w JOIN rarity USING (term) JOIN queries q USING (term)
  WHERE w.item_id IN (SELECT item_id FROM fresh) AND q.user_id IN (SELECT id FROM ids WHERE entity = 'user')
    AND (w.item_id, q.user_id) NOT IN (SELECT (item_id, user_id) FROM delivered)
  GROUP BY w.item_id, q.user_id)
SELECT item_id, title, CAST(row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, user_id) AS INTEGER) AS rank, user_id, score
FROM fits JOIN fresh USING (item_id) WHERE score > 0 QUALIFY rank <= 100"""


__all__ = ["audience_for_new_movies", "extended_ratings", "latest_lines", "refresh_dataset"]
