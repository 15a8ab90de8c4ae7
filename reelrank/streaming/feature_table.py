"""A Parquet feature table that a stream adds to and lookups merge.

Each micro-batch writes what it adds under its own ``batch_id=N`` folder, so
replaying a batch after a failure rewrites the same rows.  A lookup merges all
additions of a user.  Every ``merge_every`` batches the additions are merged
into one row per key, and later lookups read that and what came after.  A
deletion names the last batch it covers: what later batches add starts afresh.

Each merge is recorded in one step, with the deletions that it knew of.  For users
deleted since, or during the merge, lookups go back to the additions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ProfileTable:
    """Additions per user under ``path``; ``merge`` makes one row out of the additions of each key."""

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame], merge_every: int = 50):
        self.spark = spark
        self.path = path.rstrip("/")
        self.merge = merge
        self.merge_every = merge_every

    def _read(self, name: str) -> DataFrame | None:
        """The Parquet folder ``name``, or None before its first write."""
        try:
            return self.spark.read.parquet(f"{self.path}/{name}")
        except AnalysisException as missing:
            if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def first_seen(self, new: DataFrame, batch_id: int) -> DataFrame:
        """The events of a batch whose event_id no earlier batch held; within ``new`` each id stands once.

        They are written, so that later batches know their ids; only the id column is read for that.
        """
        earlier = self._read("events")
        if earlier is not None:
            new = new.join(earlier.where(F.col("batch_id") < batch_id).select("event_id"), "event_id", "left_anti")
        folder = f"{self.path}/events/batch_id={batch_id}"
        new.write.mode("overwrite").parquet(folder)
        return self.spark.read.schema(new.schema).parquet(folder)

    def add_batch(self, additions: DataFrame, batch_id: int) -> None:
        """Write what a batch adds, once however often the batch is replayed."""
        additions.write.mode("overwrite").parquet(f"{self.path}/additions/batch_id={batch_id}")
        if (batch_id + 1) % self.merge_every == 0:
            self.merge_through(batch_id)

    def merged_through(self) -> int | None:
        """The last batch whose additions are merged; None before the first merge."""
        return self._last_merge()[0]

    def _last_merge(self) -> tuple[int | None, list[str]]:
        """The last merged batch, and the deletions known to that merge."""
        merges = self._read("merges")
        last = None if merges is None else merges.orderBy(F.desc("through")).first()
        return (None, []) if last is None else (last["through"], last["deletions"])

    def merge_through(self, batch_id: int) -> None:
        """Merge all additions up to ``batch_id``, the newest batch."""
        done = self.merged_through()
        if done is not None and done >= batch_id:
            return
        deletes = self._read("deletes")
        known = [] if deletes is None else [r["call"] for r in deletes.select("call").distinct().collect()]
        self.merge(self._additions().drop("batch_id")).write.mode("overwrite").parquet(f"{self.path}/merged/{batch_id}")
        # The merge counts from here on; a write that broke off before is ignored.
        self.spark.createDataFrame([(batch_id, known)], "through int, deletions array<string>").coalesce(1).write.mode("append").parquet(f"{self.path}/merges")

    def _additions(self) -> DataFrame | None:
        rows, (through, known), deletes = self._read("additions"), self._last_merge(), self._read("deletes")
        if rows is None:
            return None
        if through is not None:
            merged = self._read(f"merged/{through}").withColumn("batch_id", F.lit(through))
            recent = rows.where(F.col("batch_id") > through)
            if deletes is not None:
                since = deletes.where(~F.col("call").isin(known)).select("user_id").distinct()
                earlier = rows.where(F.col("batch_id") <= through).join(since, "user_id", "left_semi")
                recent, merged = recent.unionByName(earlier), merged.join(since, "user_id", "left_anti")
            rows = recent.unionByName(merged)
        if deletes is not None:
            last = deletes.groupBy("user_id").agg(F.max("through").alias("_deleted"))
            rows = (rows.join(last, "user_id", "left")
                    .where(F.col("_deleted").isNull() | (F.col("batch_id") > F.col("_deleted"))).drop("_deleted"))
        return rows

    def snapshot(self, users: DataFrame | None = None) -> DataFrame | None:
        """The merged rows of all users, or of those in ``users``; None before the first batch."""
        rows = self._additions()
        if rows is None:
            return None
        if users is not None:
            rows = rows.join(users.select("user_id").distinct(), "user_id", "left_semi")
        return self.merge(rows.drop("batch_id"))

    def delete(self, users: DataFrame) -> None:
        """Forget all that the batches so far added for ``users``."""
        rows = self._read("additions")
        if rows is not None:
            (users.select("user_id").distinct().crossJoin(F.broadcast(rows.agg(F.max("batch_id").alias("through"))))
             .withColumn("call", F.lit(uuid.uuid4().hex)).write.mode("append").parquet(f"{self.path}/deletes"))


__all__ = ["ProfileTable"]
