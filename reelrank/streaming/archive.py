"""A clean event table by arrival day, fed by the stream of messages.

Events lie under ``arrival_date=D/batch_id=N``.  The archived ids are themselves
the memory of what was seen: a batch is compared with the days around its own
arrivals only, so ids older than the horizon cost nothing and are forgotten.  A
batch that runs again after a failure rewrites its own files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.streaming import events as ev

SCHEMA = ("log_offset long, arrival_ts timestamp, event_id string, event_type string, user_id long, item_id long, rating double, "
          "timestamp double, session_id string, arrival_date date, batch_id int")


def utc_date(moment: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))


class EventArchive:
    """Events under ``path``/events and rejected messages under ``path``/rejects."""

    def __init__(self, spark: SparkSession, path: str, horizon_days: int = 1):
        self.spark, self.path, self.horizon = spark, path.rstrip("/"), horizon_days
        # The folder exists from the first run on, so that it can be read before the first batch.
        spark.createDataFrame([], SCHEMA).write.mode("append").parquet(f"{self.path}/events")

    def events(self) -> DataFrame:
        return self.spark.read.schema(SCHEMA).parquet(f"{self.path}/events")

    def add_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Archive the valid events of a batch that no earlier batch within the horizon held."""
        decoded = ev.validate_events(ev.decode_events(messages.select("log_offset", "arrival_ts", "payload"))).persist()
        try:
            (decoded.where("reject_reason is not null").select("log_offset", "arrival_ts", "payload", "reject_reason")
             .write.mode("overwrite").parquet(f"{self.path}/rejects/batch_id={batch_id}"))
            new = ev.dedup_events(ev.valid_events(decoded).drop("payload")).withColumn("arrival_date", utc_date(F.col("arrival_ts")))
            around = F.explode(F.sequence(F.date_sub("arrival_date", self.horizon), F.date_add("arrival_date", self.horizon)))
            days = [r[0] for r in new.select(around.alias("day")).distinct().collect()]
            earlier = self.events().where(F.col("arrival_date").isin(days) & (F.col("batch_id") < batch_id)) if days else self.events().limit(0)
            kept = new.join(earlier.select("event_id"), "event_id", "left_anti").withColumn("batch_id", F.lit(batch_id))
            (kept.repartition("arrival_date", F.pmod(F.xxhash64("event_id"), F.lit(8))).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("arrival_date", "batch_id").parquet(f"{self.path}/events"))
        finally:
            decoded.unpersist()
