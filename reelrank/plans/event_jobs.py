"""Event and request-log jobs: decoding, validation, profiles (batch and stream),
backfill of rating history as events, and the request latency summary."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators.catalog import parse_movies
from reelrank.plans.prepared import materialize
from reelrank.session import work_path
from reelrank.sources.tables import SCHEMAS, ServiceTables
from reelrank.streaming import events as ev
from reelrank.streaming import profiles as pf
from reelrank.streaming.archive import utc_date
from reelrank.streaming.feature_table import ProfileTable

#: The batch number of replayed ratings; the stream's own batches count from 0.
HISTORY = -1

PERCENTILES = (("median_ms", 0.5), ("p90_ms", 0.9), ("p95_ms", 0.95), ("p99_ms", 0.99))


_VALIDATED: dict = {}


def _validated(t: ServiceTables) -> DataFrame:
    """The event log decoded and validated once for all jobs, until it changes, written to the checkpoint folder.

    Every batch job over events reads this table instead of parsing each
    payload again for every branch of its plan.
    """
    spark = t.spark
    key = (id(spark), spark.sparkContext.applicationId, t.root, t.version("event_log"))
    if key not in _VALIDATED:
        _VALIDATED[key] = materialize(ev.validate_events(ev.read_events(t.event_log)), "validated-events")
    return _VALIDATED[key]


def _valid(t: ServiceTables) -> DataFrame:
    return ev.valid_events(_validated(t))


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """Each topic message decoded strictly into a typed event, or a decode error."""
    return ev.read_events(ServiceTables(spark, root).event_log)


def validate_events(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Decoded messages with a reject reason; rejects are also written to a quarantine table."""
    t = ServiceTables(spark, root)
    validated = _validated(t)
    ev.quarantine(validated, t.event_log).write.mode("overwrite").parquet(
        quarantine_dir or work_path(spark, "quarantine"))
    return validated


def dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid events with redelivered copies removed (lowest log offset kept)."""
    return ev.dedup_events(_valid(ServiceTables(spark, root)))


def online_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per-user rolling profiles folded from all valid events (redeliveries counted)."""
    t = ServiceTables(spark, root)
    return pf.online_profiles(_valid(t), parse_movies(t.movies))


def recent_items(spark: SparkSession, root: str, n: int = pf.RECENT_ITEMS) -> DataFrame:
    """The last n movies each user interacted with, oldest first."""
    return pf.recent_items(_valid(ServiceTables(spark, root)), n)


def expiring_profiles(spark: SparkSession, root: str, ttl: int = pf.DEFAULT_TTL,
                      as_of: float | None = None) -> DataFrame:
    """Each user's current-session profile at event time as_of (default: the last event)."""
    t = ServiceTables(spark, root)
    return pf.expiring_profiles(_valid(t), parse_movies(t.movies), ttl, as_of)


def backfill_events(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every rating as a 'rate' event message, written to an event folder keyed by user id."""
    msgs = ev.backfill_events(ServiceTables(spark, root).ratings)
    (msgs.select(F.col("user_id").cast("string").alias("key"), F.col("payload").alias("value"))
     .write.mode("overwrite").parquet(out_dir or work_path(spark, "backfill-events")))
    return msgs


def summarize_latency(log: DataFrame) -> DataFrame:
    """Request outcome counts and latency percentiles of successful requests.

    A request succeeds when its status is 200; any other status, null
    included, is an error.  A percentile p is the value at 0-based position
    floor(n*p) of the sorted success latencies.  Latencies are first counted
    per distinct value, and positions come from a running sum over those
    counts, so no step sorts the raw request rows.
    """
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    counts = log.agg(F.count_if(ok).alias("num_requests"), F.count_if(~ok).alias("num_errors"))
    lat = log.filter(ok & F.col("latency_ms").isNotNull()).select("latency_ms")
    stats = lat.agg(F.count(F.lit(1)).alias("_n"), F.avg("latency_ms").alias("_mean"),
                    F.min("latency_ms").alias("_min"), F.max("latency_ms").alias("_max"))
    per_value = lat.groupBy("latency_ms").agg(F.count(F.lit(1)).alias("_c"))
    # Positions of distinct values without one global window: values fall in
    # log-scale buckets (monotone, at most a few thousand), bucket offsets come
    # from a small broadcast prefix sum, and values are numbered inside their
    # own bucket.
    bucket = F.floor(F.log2(F.greatest(F.col("latency_ms"), F.lit(0.0)) + 1.0) * 64).cast("long")
    per_value = per_value.withColumn("_bk", F.when(F.col("latency_ms") < 0, F.lit(-1)).otherwise(bucket))
    per_bucket = per_value.groupBy("_bk").agg(F.sum("_c").alias("_bc"))
    offsets = per_bucket.select(
        "_bk", F.coalesce(F.sum("_bc").over(Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)),
                          F.lit(0)).alias("_off"))
    within = Window.partitionBy("_bk").orderBy("latency_ms").rowsBetween(Window.unboundedPreceding, -1)
    ranged = (per_value.join(F.broadcast(offsets), "_bk")
              .select("latency_ms", "_c", (F.col("_off") + F.coalesce(F.sum("_c").over(within), F.lit(0)))
                      .alias("_before")))
    j = ranged.crossJoin(F.broadcast(stats))
    picks = []
    for name, p in PERCENTILES:
        target = F.floor(F.col("_n").cast("double") * F.lit(p))
        inside = (F.col("_before") <= target) & (target < F.col("_before") + F.col("_c"))
        picks.append(F.max(F.when(inside, F.col("latency_ms"))).alias(name))
    pct = j.agg(*picks)
    return (counts.crossJoin(stats).crossJoin(pct)
            .select(F.col("num_requests").cast("long"), F.col("num_errors").cast("long"),
                    F.round("_mean", 2).alias("mean_ms"),
                    *[F.round(name, 2).alias(name) for name, _ in PERCENTILES],
                    F.round("_min", 2).alias("min_ms"), F.round("_max", 2).alias("max_ms")))


def latency_summary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Summarise request outcomes and latency percentiles, and write the summary as JSON."""
    out = summarize_latency(ServiceTables(spark, root).request_log)
    out.coalesce(1).write.mode("overwrite").json(out_dir or work_path(spark, "latency-summary"))
    return out


def latency_groups() -> dict[str, Column]:
    """How requests are grouped, besides all together; days and hours are in UTC."""
    at = F.unix_seconds("requested_at")
    return {"all": F.lit(""), "day": utc_date(F.col("requested_at")).cast("string"), "hour": F.lpad((F.floor(at / 3600) % 24).cast("string"), 2, "0"),
            "k": F.col("k").cast("string"), "user": F.col("user_id").cast("string")}


def latency_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes and exact latency percentiles of the requests of each day, hour, list length and user, and of all.

    Each group's latencies are counted by value.  The counts of narrow ranges of
    values tell which range holds a percentile, and only the values of those
    ranges are put in order, so no task sorts a whole group.
    """
    log, group = ServiceTables(spark, root).request_log, ["grouping", "value"]
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    kinds = F.array(*[F.struct(F.lit(name).alias("grouping"), value.alias("value")) for name, value in latency_groups().items()])
    rows = log.select(ok.alias("ok"), F.when(ok, F.col("latency_ms")).alias("latency"), F.explode(kinds).alias("g")).select("g.*", "ok", "latency")
    totals = rows.groupBy(*group).agg(
        F.count_if("ok").alias("num_requests"), F.count_if(~F.col("ok")).alias("num_errors"), F.avg("latency").alias("mean_ms"),
        F.min("latency").alias("min_ms"), F.max("latency").alias("max_ms"))
    size = F.floor(F.log2(F.greatest("latency", F.lit(0.0)) + 1) * 64)
    values = materialize(rows.where("latency is not null").groupBy(*group, "latency").agg(F.count("*").alias("n"))
                         .withColumn("range", F.when(F.col("latency") < 0, -1).otherwise(size)), "latency-values")

    def before(*keys: str, order: str) -> Column:
        return F.coalesce(F.sum("n").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    wanted = F.array(*[F.struct(F.lit(name).alias("name"), F.floor(F.col("total") * F.lit(round(p * 100)) / 100).alias("place")) for name, p in PERCENTILES])
    ranges = (
        values.groupBy(*group, "range").agg(F.sum("n").alias("n"))
        .select("*", before(*group, order="range").alias("before"), F.sum("n").over(Window.partitionBy(*group)).alias("total"))
        .select(*group, "range", "n", "before", F.explode(wanted).alias("w")).where("w.place >= before and w.place < before + n")
        .groupBy(*group, "range").agg(F.collect_list(F.struct("w.name", (F.col("w.place") - F.col("before")).alias("place"))).alias("wanted"))
    )
    found = (
        values.join(ranges, [*group, "range"]).withColumn("before", before(*group, "range", order="latency"))
        .select(*group, "latency", "n", "before", F.explode("wanted").alias("w")).where("w.place >= before and w.place < before + n")
        .groupBy(*group).agg(*[F.max(F.when(F.col("w.name") == name, F.col("latency"))).alias(name) for name, _ in PERCENTILES])
    )
    return totals.join(found, group, "left").select(*group, "num_requests", "num_errors", "mean_ms", *[name for name, _ in PERCENTILES], "min_ms", "max_ms")


# --- profile streams -------------------------------------------------------------------

def stream_path(root: str, table: str) -> str:
    """The path that streams read ``table`` from, whether it is one file or a folder of part files.

    A stream takes single files only through a pattern; this one matches the table's own name alone.
    """
    return f"{root.rstrip('/')}/{table}.parque[t]"


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Event log files at ``path`` (a folder or a pattern) read as a stream from the start."""
    reader = spark.readStream.schema(SCHEMAS["event_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def finish_stream(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait until a query has read all there is; ``timeout_s`` bounds the wait if the caller wants that."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream did not finish within {timeout_s}s")
    if query.exception():
        raise query.exception()


def run_batches(messages: DataFrame, apply_batch: Callable[[DataFrame, int], None], checkpoint_dir: str,
                 timeout_s: int | None = None) -> None:
    """Hand each micro-batch of all messages available now to ``apply_batch``, after the last one committed."""
    query = (messages.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    finish_stream(query, timeout_s)


def run_profile_stream(spark: SparkSession, events_path: str, movies: DataFrame, table_dir: str,
                       checkpoint_dir: str, dedup: bool = False, quarantine_dir: str | None = None,
                       max_files_per_trigger: int | None = None, timeout_s: int | None = None,
                       history: DataFrame | None = None) -> ProfileTable:
    """Fold everything available now into the profile table at ``table_dir``, then stop.

    Each micro-batch is decoded once.  Its rejected messages go to
    ``quarantine_dir`` and what it adds to each user's profile to the table,
    both under the batch's number, so a batch that runs again after a failure
    counts once.  Running again resumes after the last committed batch.  With
    ``dedup``, an event id counts once, at its lowest offset among the messages
    of its batch.  Ratings given as ``history`` are replayed once, before the
    first message.
    """
    table = ProfileTable(spark, table_dir, pf.merge_profiles)
    if history is not None and table.merged_through() is None:
        rated = ev.rating_events(history).withColumn("reject_reason", ev.reject_reason())
        if quarantine_dir:
            rated.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(f"{quarantine_dir}-history")
        replayed = table.first_seen(ev.valid_events(rated), HISTORY)
        table.add_batch(pf.profile_additions(pf.past_ratings(replayed), movies), HISTORY)
        table.merge_through(HISTORY)

    def apply_batch(messages: DataFrame, batch_id: int) -> None:
        decoded = ev.validate_events(ev.decode_events(messages.select("log_offset", "arrival_ts", "payload"))).persist()
        if quarantine_dir:
            (decoded.where(F.col("reject_reason").isNotNull())
             .select("log_offset", "arrival_ts", "payload", "reject_reason")
             .write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}"))
        valid = ev.valid_events(decoded).drop("payload")
        if dedup:
            valid = table.first_seen(ev.dedup_events(valid), batch_id)
        table.add_batch(pf.profile_additions(pf.live_events(valid), movies), batch_id)
        decoded.unpersist()

    run_batches(event_stream(spark, events_path, max_files_per_trigger), apply_batch, checkpoint_dir, timeout_s)
    return table


def _profile_job(spark: SparkSession, root: str, dedup: bool, out_dir: str | None,
                 users: DataFrame | None = None) -> DataFrame:
    t = ServiceTables(spark, root)
    base = out_dir or work_path(spark, "profiles-dedup" if dedup else "profiles")
    table = run_profile_stream(spark, stream_path(t.root, "event_log"), parse_movies(t.movies),
                               f"{base}/table", f"{base}/checkpoint", dedup=dedup,
                               quarantine_dir=f"{base}/quarantine")
    merged = table.snapshot(users)
    if merged is None:
        return pf.online_profiles(_valid(t), parse_movies(t.movies)).limit(0)
    return pf.as_profiles(merged)


def run_session_stream(spark: SparkSession, events_path: str, movies: DataFrame, out_dir: str,
                       ttl: int = pf.DEFAULT_TTL, lateness: float = 4 * 86_400.0,
                       max_files_per_trigger: int | None = None) -> DataFrame | None:
    """Fold everything available now into the session table under ``out_dir``; returns the sessions still open."""
    table = ProfileTable(spark, f"{out_dir}/table", pf.merge_sessions(ttl, lateness))

    def apply_batch(messages: DataFrame, batch_id: int) -> None:
        valid = ev.valid_events(ev.validate_events(ev.read_events(messages))).persist()
        table.add_batch(pf.session_pieces(valid, movies, ttl), batch_id)
        valid.unpersist()

    run_batches(event_stream(spark, events_path, max_files_per_trigger), apply_batch, f"{out_dir}/checkpoint")
    sessions = table.snapshot()
    return None if sessions is None else pf.as_profiles(pf.merge_sessions(ttl)(sessions), ["session_start"])


def session_profiles_stream(spark: SparkSession, root: str, ttl: int = pf.DEFAULT_TTL,
                            lateness: float = 4 * 86_400.0, out_dir: str | None = None) -> DataFrame:
    """Current-session profiles kept by the event stream: the sessions whose last event is at most ttl old.

    Events may arrive up to ``lateness`` seconds of event time late: until
    then a session is kept, and a late event extends it or joins it to its
    neighbour.  With ``out_dir``, a later call resumes there.
    """
    t = ServiceTables(spark, root)
    movies = parse_movies(t.movies)
    sessions = run_session_stream(spark, stream_path(t.root, "event_log"), movies, out_dir or work_path(spark, "sessions"),
                                  ttl, lateness)
    return pf.expiring_profiles(_valid(t), movies, ttl).limit(0) if sessions is None else sessions


def stream_user_profiles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Profiles kept current by the event stream and read back from the feature table.

    With ``out_dir``, a later call resumes there after the last message read.
    """
    return _profile_job(spark, root, dedup=False, out_dir=out_dir)


def stream_profiles_dedup(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The profile stream with redelivered events counted once.

    With ``out_dir``, a later call resumes there after the last message read.
    """
    return _profile_job(spark, root, dedup=True, out_dir=out_dir)


def profile_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current live profiles of the users who requested recommendations."""
    return _profile_job(spark, root, dedup=False, out_dir=None, users=ServiceTables(spark, root).request_log)


def bootstrap_profiles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Live profiles started from the whole rating history, then kept current by the event stream.

    Every rating comes before every message of the log, and an event id counts
    once.  ``num_replayed`` is how many events of a user came from the history.
    With ``out_dir``, a later call resumes there after the last message read.
    """
    t = ServiceTables(spark, root)
    base = out_dir or work_path(spark, "bootstrapped-profiles")
    table = run_profile_stream(spark, stream_path(t.root, "event_log"), parse_movies(t.movies), f"{base}/table",
                               f"{base}/checkpoint", dedup=True, quarantine_dir=f"{base}/quarantine", history=t.ratings)
    replayed = spark.read.parquet(f"{table.path}/additions/batch_id={HISTORY}").select(
        "user_id", F.col("num_events").alias("num_replayed"))
    return (pf.as_profiles(table.snapshot()).drop("last_updated").join(replayed, "user_id", "left")
            .withColumn("num_replayed", F.coalesce("num_replayed", F.lit(0).cast("long"))))


def overlay_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Offline training profiles, replaced whole by live profiles where those exist."""
    from reelrank.plans.prepared import PreparedDataset
    p = PreparedDataset.shared(spark, root)
    online = pf.online_profiles(_valid(p.tables), p.movies)
    return pf.overlay_profiles(p.profiles, online)


# --- DuckDB statements of the same results, over the tables as views ---------------------------

DECODED_EVENTS_CTE = """
checked AS (
  SELECT log_offset, arrival_ts, payload,
         CASE WHEN NOT COALESCE(json_valid(payload), false) OR json_type(payload) <> 'OBJECT' THEN 'malformed'
              WHEN len(list_filter(json_keys(payload), lambda k: NOT list_contains(
                     ['event_id', 'event_type', 'user_id', 'item_id', 'rating', 'timestamp', 'session_id'], k))) > 0
                OR len(list_filter(['event_id', 'event_type', 'user_id', 'item_id', 'rating', 'timestamp'],
                                   lambda k: NOT list_contains(json_keys(payload), k))) > 0 THEN 'bad_keys'
              WHEN json_type(payload, '$.event_id') <> 'VARCHAR'
                OR json_type(payload, '$.event_type') <> 'VARCHAR'
                OR json_type(payload, '$.user_id') NOT IN ('BIGINT', 'UBIGINT')
                OR json_type(payload, '$.item_id') NOT IN ('BIGINT', 'UBIGINT')
                OR json_type(payload, '$.rating') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
                OR json_type(payload, '$.timestamp') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR COALESCE(json_type(payload, '$.session_id') NOT IN ('VARCHAR', 'NULL'), false) THEN 'bad_type'
         END AS decode_error
  FROM event_log),
decoded AS (
  SELECT log_offset, arrival_ts,
         CASE WHEN decode_error IS NULL THEN payload ->> '$.event_id' END AS event_id,
         CASE WHEN decode_error IS NULL THEN payload ->> '$.event_type' END AS event_type,
         CASE WHEN decode_error IS NULL THEN CAST(payload ->> '$.user_id' AS BIGINT) END AS user_id,
         CASE WHEN decode_error IS NULL THEN CAST(payload ->> '$.item_id' AS BIGINT) END AS item_id,
         CASE WHEN decode_error IS NULL THEN CAST(payload ->> '$.rating' AS DOUBLE) END AS rating,
         CASE WHEN decode_error IS NULL THEN CAST(payload ->> '$.timestamp' AS DOUBLE) END AS timestamp,
         CASE WHEN decode_error IS NULL THEN payload ->> '$.session_id' END AS session_id,
         decode_error
  FROM checked),
validated AS (
  SELECT log_offset, arrival_ts, event_id, event_type, user_id, item_id, rating, timestamp, session_id,
         CASE WHEN decode_error IS NOT NULL THEN decode_error
              WHEN event_type IS NULL OR event_type NOT IN ('view', 'click', 'rate', 'skip') THEN 'unknown_type'
              WHEN event_type = 'rate' AND rating IS NULL THEN 'missing_rating'
              WHEN rating IS NOT NULL AND (rating < 1.0 OR rating > 5.0) THEN 'rating_range'
         END AS reject_reason
  FROM decoded)"""

READ_EVENTS_SQL = "WITH " + DECODED_EVENTS_CTE + "\nSELECT * FROM decoded"

VALIDATE_EVENTS_SQL = "WITH " + DECODED_EVENTS_CTE + "\nSELECT * FROM validated"

DEDUP_EVENTS_SQL = "WITH " + DECODED_EVENTS_CTE + """
SELECT log_offset, arrival_ts, event_id, event_type, user_id, item_id, rating, timestamp, session_id
FROM validated WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY log_offset) = 1"""

LATENCY_SUMMARY_SQL = """
WITH ok AS (SELECT latency_ms FROM request_log WHERE status = 200 AND latency_ms IS NOT NULL),
n AS (SELECT count(*) AS n FROM ok),
pos AS (SELECT latency_ms, row_number() OVER (ORDER BY latency_ms) - 1 AS i FROM ok)
SELECT (SELECT count(*) FROM request_log WHERE status = 200) AS num_requests,
       (SELECT count(*) FROM request_log WHERE status IS NULL OR status <> 200) AS num_errors,
       round((SELECT avg(latency_ms) FROM ok), 2) AS mean_ms,
       round((SELECT latency_ms FROM pos, n WHERE i = floor(n.n * CAST(0.5 AS DOUBLE))), 2) AS median_ms,
       round((SELECT latency_ms FROM pos, n WHERE i = floor(n.n * CAST(0.9 AS DOUBLE))), 2) AS p90_ms,
       round((SELECT latency_ms FROM pos, n WHERE i = floor(n.n * CAST(0.95 AS DOUBLE))), 2) AS p95_ms,
       round((SELECT latency_ms FROM pos, n WHERE i = floor(n.n * CAST(0.99 AS DOUBLE))), 2) AS p99_ms,
       round((SELECT min(latency_ms) FROM ok), 2) AS min_ms,
       round((SELECT max(latency_ms) FROM ok), 2) AS max_ms"""

LATENCY_BY_GROUP_SQL = """
WITH rows AS (
  SELECT unnest([{'grouping': 'all', 'value': ''}, {'grouping': 'day', 'value': strftime(requested_at, '%Y-%m-%d')},
                 {'grouping': 'hour', 'value': strftime(requested_at, '%H')}, {'grouping': 'k', 'value': CAST(k AS VARCHAR)},
                 {'grouping': 'user', 'value': CAST(user_id AS VARCHAR)}], recursive := true),
         COALESCE(status = 200, false) AS ok, CASE WHEN status = 200 THEN latency_ms END AS latency
  FROM request_log),
sorted AS (
  SELECT grouping, value, count(*) FILTER (WHERE ok) AS num_requests, count(*) FILTER (WHERE NOT ok) AS num_errors, avg(latency) AS mean_ms,
         list(latency ORDER BY latency) FILTER (WHERE latency IS NOT NULL) AS l
  FROM rows GROUP BY grouping, value)
SELECT grouping, value, num_requests, num_errors, mean_ms, l[len(l) * 50 // 100 + 1] AS median_ms, l[len(l) * 90 // 100 + 1] AS p90_ms,
       l[len(l) * 95 // 100 + 1] AS p95_ms, l[len(l) * 99 // 100 + 1] AS p99_ms, l[1] AS min_ms, l[-1] AS max_ms
FROM sorted"""

ONLINE_PROFILES_CTE = DECODED_EVENTS_CTE + """,
valid AS (SELECT * FROM validated WHERE reject_reason IS NULL),
movie_genres AS (
  SELECT item_id, CASE WHEN genres = '' THEN []::VARCHAR[] ELSE string_split(genres, '|') END AS genres
  FROM movies),
last20 AS (
  SELECT user_id, list(item_id ORDER BY log_offset) AS last_item_ids
  FROM (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY log_offset DESC) <= 20)
  GROUP BY user_id),
event_genres AS (
  SELECT user_id, genre, count(*) AS cnt
  FROM (SELECT v.user_id, unnest(m.genres) AS genre FROM valid v JOIN movie_genres m USING (item_id))
  GROUP BY user_id, genre),
genre_maps AS (
  SELECT user_id, map_from_entries(list({'key': genre, 'value': cnt})) AS genre_counts
  FROM event_genres GROUP BY user_id),
online AS (
  SELECT v.user_id, count(*) AS num_events, count(*) FILTER (WHERE event_type = 'rate') AS num_ratings,
         COALESCE(avg(rating) FILTER (WHERE event_type = 'rate'), 0.0) AS avg_rating,
         epoch_us(arg_max(arrival_ts, log_offset)) / 1e6 AS last_updated
  FROM valid v GROUP BY v.user_id),
online_profiles AS (
  SELECT o.user_id, o.num_events, o.num_ratings, o.avg_rating, l.last_item_ids,
         COALESCE(g.genre_counts, MAP {}) AS genre_counts, o.last_updated
  FROM online o JOIN last20 l USING (user_id) LEFT JOIN genre_maps g USING (user_id))"""

ONLINE_PROFILES_SQL = "WITH " + ONLINE_PROFILES_CTE + "\nSELECT * FROM online_profiles"

STREAM_USER_PROFILES_SQL = ONLINE_PROFILES_SQL

RECENT_ITEMS_SQL = "WITH " + ONLINE_PROFILES_CTE + "\nSELECT user_id, last_item_ids FROM last20"

PROFILE_SNAPSHOT_SQL = "WITH " + ONLINE_PROFILES_CTE + """
SELECT * FROM online_profiles WHERE user_id IN (SELECT user_id FROM request_log)"""

EXPIRING_PROFILES_SQL = "WITH " + ONLINE_PROFILES_CTE + """,
bound AS (SELECT max(timestamp) AS as_of FROM valid),
upto AS (SELECT v.* FROM valid v, bound WHERE v.timestamp <= bound.as_of),
flagged AS (
  SELECT *, lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp, log_offset) AS prev FROM upto),
starts AS (
  SELECT user_id, max(timestamp) FILTER (WHERE prev IS NULL OR timestamp - prev > 3600) AS session_start,
         max(timestamp) AS last_ts
  FROM flagged GROUP BY user_id),
current AS (SELECT s.* FROM starts s, bound WHERE s.last_ts >= bound.as_of - 3600),
sess AS (SELECT u.*, c.session_start FROM upto u JOIN current c USING (user_id) WHERE u.timestamp >= c.session_start),
sess_last AS (
  SELECT user_id, list(item_id ORDER BY timestamp, log_offset) AS last_item_ids
  FROM (SELECT * FROM sess QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, log_offset DESC) <= 20)
  GROUP BY user_id),
sess_genres AS (
  SELECT user_id, map_from_entries(list({'key': genre, 'value': cnt})) AS genre_counts
  FROM (SELECT user_id, genre, count(*) AS cnt
        FROM (SELECT s.user_id, unnest(m.genres) AS genre FROM sess s JOIN movie_genres m USING (item_id))
        GROUP BY user_id, genre)
  GROUP BY user_id)
SELECT s.user_id, any_value(s.session_start) AS session_start, count(*) AS num_events,
       count(*) FILTER (WHERE event_type = 'rate') AS num_ratings,
       COALESCE(avg(rating) FILTER (WHERE event_type = 'rate'), 0.0) AS avg_rating,
       any_value(l.last_item_ids) AS last_item_ids, COALESCE(any_value(g.genre_counts), MAP {}) AS genre_counts,
       max(s.timestamp) AS last_updated
FROM sess s JOIN sess_last l USING (user_id) LEFT JOIN sess_genres g USING (user_id)
GROUP BY s.user_id"""
