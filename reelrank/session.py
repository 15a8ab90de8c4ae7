"""Session helpers: building a local session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: What a task gets from a shuffle within ``small_shares``: rows on average at most, and bytes at which small shares are no longer put together.
ROWS_PER_SHARE = 1 << 19
SHARE_BYTES = "16m"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "reelrank", extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, ANSI, AQE, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach and is
    used as given; a cluster session without it is an error, since a folder
    on one machine would not survive the loss of that machine.  Only a local
    session (a test or a laptop run) gets a fresh folder when it is unset.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder on storage shared by all executors")
        root = tempfile.mkdtemp(prefix="reelrank-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: tasks that need the rows later read the files
    instead of recomputing the plan that produced them.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def small_shares(spark: SparkSession, rows: int) -> Iterator[None]:
    """While it lasts, queries over ``rows`` rows are shuffled to so many tasks that none has to sort more of them as tables grow."""
    conf = spark.conf
    tasks = max(int(conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_SHARE))
    wanted = {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(tasks), "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHARE_BYTES}
    before = {key: conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
