"""Declared schemas and readers for the service's tables.

Every table is read with its schema spelled out, never inferred, so a
misshapen file fails at the scan instead of silently changing column types.
Readers only declare the scan; Catalyst prunes columns and pushes filters
into the Parquet reader for whatever the caller selects afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GENRE_VOCAB_SCHEMA = T.StructType([
    T.StructField("slot", T.IntegerType()),
    T.StructField("genre", T.StringType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

VIEWERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("occupation", T.IntegerType()),
    T.StructField("zip_code", T.StringType()),
])

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

EVENT_LOG_SCHEMA = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

REQUEST_LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("latency_ms", T.DoubleType()),
])

ITEM_EMBEDDINGS_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

VIEWER_EMBEDDINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

DUMP_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "genre_vocab": GENRE_VOCAB_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "viewers": VIEWERS_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "event_log": EVENT_LOG_SCHEMA,
    "request_log": REQUEST_LOG_SCHEMA,
    "item_embeddings": ITEM_EMBEDDINGS_SCHEMA,
    "viewer_embeddings": VIEWER_EMBEDDINGS_SCHEMA,
    "dump_lines": DUMP_LINES_SCHEMA,
}

# The largest vocabulary that may be gathered on the Spark driver and inlined into
# expressions as literals.  Vocabularies are configuration, not data.
MAX_VOCAB_SIZE = 10_000


def read_table(spark: SparkSession, root: str, name: str, numbers: Sequence[str] = ()) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's declared schema and the further integer columns ``numbers``."""
    schema = T.StructType([*SCHEMAS[name].fields, *(T.StructField(c, T.IntegerType()) for c in numbers)])
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


class ServiceTables:
    """The service's tables under one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str, numbers: Sequence[str] = ()) -> DataFrame:
        return read_table(self.spark, self.root, name, numbers)

    def version(self, *names: str) -> str:
        """A text that changes when a file of the named tables (default: all) is added, replaced or removed.

        Only the files' names, sizes and times are read.
        """
        names = names or tuple(SCHEMAS)
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(f"{self.root}/{{{','.join(names)}}}.parquet"))
        seen = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("files")).first()
        return f"{seen['n']}:{seen['files']}"

    @cached_property
    def movies(self) -> DataFrame:
        return self.table("movies")

    @cached_property
    def viewers(self) -> DataFrame:
        return self.table("viewers")

    @cached_property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @cached_property
    def event_log(self) -> DataFrame:
        return self.table("event_log")

    @cached_property
    def request_log(self) -> DataFrame:
        return self.table("request_log")

    @cached_property
    def item_embeddings(self) -> DataFrame:
        return self.table("item_embeddings")

    @cached_property
    def viewer_embeddings(self) -> DataFrame:
        return self.table("viewer_embeddings")

    @cached_property
    def genre_vocab(self) -> list[str]:
        """The genre vocabulary in slot order (a small, fixed parameter table)."""
        return read_vocab(self.table("genre_vocab"))


def read_vocab(vocab: DataFrame) -> list[str]:
    """Gather a (slot, genre) vocabulary table as a list in slot order.

    The table is configuration of bounded size; its size is checked before it
    is brought to the Spark driver.
    """
    rows = vocab.select("slot", "genre").orderBy("slot").limit(MAX_VOCAB_SIZE + 1).collect()
    if len(rows) > MAX_VOCAB_SIZE:
        raise ValueError(f"genre vocabulary exceeds {MAX_VOCAB_SIZE} entries")
    return [r["genre"] for r in rows]


# --- Raw rating-dump files: headerless text with '::' between fields. ---

RAW_RATINGS_SCHEMA = "user_id LONG, item_id LONG, rating DOUBLE, timestamp LONG"
RAW_USERS_SCHEMA = "user_id LONG, gender STRING, age INT, occupation INT, zip_code STRING"
RAW_MOVIES_SCHEMA = "item_id LONG, title STRING, genres STRING"


def _read_dat(spark: SparkSession, path: str, schema: str, encoding: str = "UTF-8") -> DataFrame:
    return (spark.read
            .option("sep", "::")
            .option("header", "false")
            .option("quote", "")
            .option("encoding", encoding)
            .option("mode", "FAILFAST")
            .schema(schema)
            .csv(path))


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Ratings dump: ``user::item::rating::timestamp`` per line."""
    return _read_dat(spark, path, RAW_RATINGS_SCHEMA)


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Users dump: ``user::gender::age::occupation::zip``; zip stays text for leading zeros."""
    return _read_dat(spark, path, RAW_USERS_SCHEMA)


def read_items(spark: SparkSession, path: str) -> DataFrame:
    """Movies dump in Latin-1: ``item::title::genre|genre``; genres stay raw text."""
    return _read_dat(spark, path, RAW_MOVIES_SCHEMA, encoding="ISO-8859-1")
