"""Writing intermediate tables without keeping the shuffle files that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelrank.session import materialize

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_and_release(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back; its shuffle files go once it is written."""
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        return materialize(df, name)
    finally:
        conf.set(CLEANUP, before)
