"""Streams equal their batch form, whatever the micro-batch cuts and across a restart."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from reelrank.operators.catalog import parse_movies
from reelrank.plans.event_jobs import (bootstrap_profiles, stream_path,
                                       stream_user_profiles)
from reelrank.streaming import events as ev
from reelrank.streaming.feature_table import ProfileTable


def _write_part(log, folder, i, lo, hi):
    (log.filter((F.col("log_offset") >= lo) & (F.col("log_offset") < hi)).coalesce(1)
     .write.mode("errorifexists").parquet(os.path.join(folder, f"part{i}")))


EVENT = "user_id long, event_id string, event_type string, rating double, item_id long, timestamp double, log_offset long, arrival_ts timestamp"


def _events(spark, rows):
    """Made-up valid events from (user, event id, rating or None, movie, second, offset)."""
    return spark.createDataFrame(
        [(u, e, "view" if r is None else "rate", r, i, float(t), o, datetime.fromtimestamp(t, timezone.utc))
         for u, e, r, i, t, o in rows], EVENT)


def test_exactly_one_object_decodes(spark):
    """Payloads made up for this test: white space around an object is fine, any other text is not."""
    event = '{"event_id":"e","event_type":"view","user_id":1,"item_id":2,"rating":null,"timestamp":1.5}'
    good = [event, f" {event}\n", f"\t{event}\r\n"]
    bad = [event + event, f"{event} x}}", f"{event},{event}", f"{event}] [{event}", f'{event},"end-of-message"', "[]", "", "null", f"[{event}]"]
    rows = [(i, p) for i, p in enumerate(good + bad)]
    decoded = ev.decode_events(spark.createDataFrame(rows, "n int, payload string")).orderBy("n").collect()
    assert [r.decode_error for r in decoded] == [None] * len(good) + ["malformed"] * len(bad)


def test_a_deletion_during_a_merge_holds(spark, tmp_path):
    """A deletion that covers the first batch only, and is written after a merge that didn't know of it."""
    def merge(rows):
        return rows.groupBy("user_id").agg(F.sum("n").alias("n"))

    table = ProfileTable(spark, str(tmp_path / "t"), merge)
    for batch in range(2):
        table.add_batch(spark.createDataFrame([(1, 10 ** batch), (2, 10 ** batch)], "user_id long, n long"), batch)
    table.merge_through(1)
    spark.createDataFrame([(1, 0, "late")], "user_id long, through int, call string").write.mode("append").parquet(str(tmp_path / "t/deletes"))
    assert {r.user_id: r.n for r in table.snapshot().collect()} == {1: 10, 2: 11}
    table.add_batch(spark.createDataFrame([(1, 100)], "user_id long, n long"), 2)
    table.merge_through(2)
    assert {r.user_id: r.n for r in table.snapshot().collect()} == {1: 110, 2: 11}


def test_the_archive_keeps_each_event_once_across_batches_and_restarts(spark, tmp_path):
    """Events made up for this test: copies within a day of arrivals go, whichever batch brings them."""
    from reelrank.plans.archive_jobs import archive_events

    def message(offset, name, hours):
        payload = f'{{"event_id":"{name}","event_type":"view","user_id":1,"item_id":2,"rating":null,"timestamp":1.5}}'
        return offset, 0, datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours), payload if name else "no event"

    parts = [[message(0, "a", 1), message(1, "b", 23), message(2, "a", 2)], [message(3, "b", 25), message(4, "c", 26), message(5, "", 26)],
             [message(6, "a", 80), message(7, "c", 81), message(8, "d", 20)]]
    kept = []
    for part in parts:
        rows = spark.createDataFrame(part, "log_offset long, log_partition int, arrival_ts timestamp, payload string")
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "event_log.parquet"))
        for _ in range(2):
            found = archive_events(spark, str(tmp_path), str(tmp_path / "out")).collect()
        kept.append(sorted(r.log_offset for r in found))
    assert kept[:2] == [[0, 1], [0, 1, 4]] and {0, 1, 4, 8} <= set(kept[2]) <= {0, 1, 4, 6, 7, 8}
    assert {str(r.arrival_date) for r in found if r.log_offset in (1, 4)} == {"2024-03-01", "2024-03-02"}
