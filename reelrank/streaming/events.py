"""Interaction events: strict decoding, validation, de-duplication and backfill.

Decoding parses each message once into a VARIANT and checks the key set and
the JSON type of every value with built-in expressions, so a bad message
becomes a row with a reason instead of a failed task, and the same code
serves batch tables and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENT_TYPES = ["view", "click", "rate", "skip"]
REQUIRED_KEYS = ["event_id", "event_type", "user_id", "item_id", "rating", "timestamp"]
OPTIONAL_KEYS = ["session_id"]
MIN_RATING = 1.0
MAX_RATING = 5.0

EVENT_COLUMNS = ["event_id", "event_type", "user_id", "item_id", "rating", "timestamp", "session_id"]
INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _is_string(t: Column) -> Column:
    return t == "STRING"


END_MARK = "end-of-message"


def _is_integer(t: Column) -> Column:
    return t.isin(INTEGER_TYPES)


def _is_number(t: Column) -> Column:
    return t.isin(INTEGER_TYPES + ["DOUBLE", "FLOAT"]) | t.startswith("DECIMAL")


def decode_events(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add the decoded event columns and decode_error to each message row.

    A payload decodes when it is one JSON object whose keys are exactly the
    required ones plus, optionally, session_id; ids and types are strings,
    user_id and item_id integers, rating a number or null, timestamp a
    number, session_id a string or null.  Otherwise decode_error is
    'malformed', 'bad_keys' or 'bad_type' (the first that applies) and the
    event columns are null.  White space around the object doesn't matter.

    The payload is parsed as the first element of a list that an end mark
    closes, so text after the object shows as a missing or misplaced mark, or as
    a third element.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(payload_col), F.lit(f',"{END_MARK}"]')))
    parsed = messages.select(*messages.columns, listed.alias("_list"),
                             F.json_object_keys(F.col(payload_col)).alias("_keys"))
    parsed = parsed.select(*messages.columns, "_keys",
                           F.try_variant_get("_list", "$[0]", "variant").alias("_v"),
                           F.try_variant_get("_list", "$[1]", "string").alias("_end"),
                           F.try_variant_get("_list", "$[2]", "variant").isNotNull().alias("_more"))
    v = F.col("_v")
    keys = F.col("_keys")

    def jtype(key: str) -> Column:
        return F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant"))

    typed = parsed.select(
        *messages.columns, "_v", "_keys",
        (v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT<")
         & (F.col("_end") == END_MARK) & ~F.col("_more") & keys.isNotNull()).alias("_obj"),
        *[jtype(k).alias(f"_t_{k}") for k in REQUIRED_KEYS + OPTIONAL_KEYS])
    allowed = F.array(*[F.lit(k) for k in REQUIRED_KEYS + OPTIONAL_KEYS])
    required = F.array(*[F.lit(k) for k in REQUIRED_KEYS])
    keys_ok = (F.size(F.array_except(keys, allowed)) == 0) & (F.size(F.array_except(required, keys)) == 0)
    t = {k: F.col(f"_t_{k}") for k in REQUIRED_KEYS + OPTIONAL_KEYS}
    types_ok = (_is_string(t["event_id"]) & _is_string(t["event_type"])
                & _is_integer(t["user_id"]) & _is_integer(t["item_id"])
                & (_is_number(t["rating"]) | (t["rating"] == "VOID"))
                & _is_number(t["timestamp"])
                & (t["session_id"].isNull() | _is_string(t["session_id"]) | (t["session_id"] == "VOID")))
    error = (F.when(~F.coalesce(F.col("_obj"), F.lit(False)), F.lit("malformed"))
             .when(~keys_ok, F.lit("bad_keys"))
             .when(~F.coalesce(types_ok, F.lit(False)), F.lit("bad_type")))
    fields = {
        "event_id": F.try_variant_get(v, "$.event_id", "string"),
        "event_type": F.try_variant_get(v, "$.event_type", "string"),
        "user_id": F.try_variant_get(v, "$.user_id", "bigint"),
        "item_id": F.try_variant_get(v, "$.item_id", "bigint"),
        "rating": F.try_variant_get(v, "$.rating", "double"),
        "timestamp": F.try_variant_get(v, "$.timestamp", "double"),
        "session_id": F.try_variant_get(v, "$.session_id", "string"),
    }
    with_err = typed.select(*messages.columns, "_v", error.alias("decode_error"))
    return with_err.select(
        *messages.columns,
        *[F.when(F.col("decode_error").isNull(), fields[c]).alias(c) for c in EVENT_COLUMNS],
        "decode_error")


def read_events(event_log: DataFrame) -> DataFrame:
    """log_offset, arrival_ts, the decoded event columns and decode_error of each message."""
    decoded = decode_events(event_log.select("log_offset", "arrival_ts", "payload"))
    return decoded.select("log_offset", "arrival_ts", *EVENT_COLUMNS, "decode_error")


def reject_reason(decode_error: Column | None = None) -> Column:
    """The first failing rule: decode error, unknown type, missing rating, rating range."""
    etype = F.col("event_type")
    rating = F.col("rating")
    chain = F.when(F.lit(False), F.lit(None))
    if decode_error is not None:
        chain = F.when(decode_error.isNotNull(), decode_error)
    return (chain
            .when(~F.coalesce(etype.isin(EVENT_TYPES), F.lit(False)), F.lit("unknown_type"))
            .when((etype == "rate") & rating.isNull(), F.lit("missing_rating"))
            .when(rating.isNotNull() & ((rating < MIN_RATING) | (rating > MAX_RATING)), F.lit("rating_range")))


def validate_events(decoded: DataFrame) -> DataFrame:
    """Decoded rows with reject_reason (null for valid events) instead of decode_error."""
    cols = [c for c in decoded.columns if c != "decode_error"]
    return decoded.select(*cols, reject_reason(F.col("decode_error")).alias("reject_reason"))


def valid_events(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def quarantine(validated: DataFrame, raw: DataFrame) -> DataFrame:
    """Rejected messages with reason and raw payload."""
    bad = validated.filter(F.col("reject_reason").isNotNull()).select("log_offset", "reject_reason")
    return bad.join(raw.select("log_offset", "arrival_ts", "payload"), "log_offset")


def dedup_events(valid: DataFrame) -> DataFrame:
    """One row per event_id: the copy with the lowest log_offset.

    ``min_by`` over a struct aggregates partially before the shuffle, so a
    widely redelivered id costs one row per map task.
    """
    cols = [c for c in valid.columns if c != "event_id"]
    picked = valid.groupBy("event_id").agg(F.min_by(F.struct(*cols), F.col("log_offset")).alias("_e"))
    return picked.select(*[F.col(f"_e.{c}").alias(c) if c != "event_id" else F.col("event_id")
                           for c in valid.columns])


def rating_events(ratings: DataFrame) -> DataFrame:
    """Each rating as a 'rate' event with the columns of a decoded message.

    The event id is a SHA-256 of the row's values and its occurrence number
    among identical rows, so reruns give the same ids and repeated rows
    still get distinct ones.  Occurrences are numbered within groups of
    identical rows, which are small even for a hot user.
    """
    key = ["user_id", "item_id", "rating", "timestamp"]
    w = Window.partitionBy(*key).orderBy(*key)
    numbered = ratings.select(*key, F.row_number().over(w).alias("_occ"))
    event_id = F.sha2(F.concat_ws(":", F.lit("rating"), *[F.coalesce(F.col(c).cast("string"), F.lit("null"))
                                                             for c in key], F.col("_occ").cast("string")), 256)
    return numbered.select(event_id.alias("event_id"), F.lit("rate").alias("event_type"), *key,
                           F.concat(F.lit("sim-"), F.col("user_id").cast("string")).alias("session_id"))


def backfill_events(ratings: DataFrame) -> DataFrame:
    """user_id, item_id, event_id and payload: each rating as a 'rate' event message."""
    payload = F.to_json(F.struct(*EVENT_COLUMNS), {"ignoreNullFields": "false"})
    return rating_events(ratings).select("user_id", "item_id", "event_id", payload.alias("payload"))


__all__ = [
    "EVENT_COLUMNS",
    "EVENT_TYPES",
    "backfill_events",
    "decode_events",
    "dedup_events",
    "quarantine",
    "rating_events",
    "read_events",
    "reject_reason",
    "valid_events",
    "validate_events",
]
