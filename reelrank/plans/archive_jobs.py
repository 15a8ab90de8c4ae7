"""Landing the interaction topic as a clean event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans import event_jobs as ej
from reelrank.session import work_path
from reelrank.streaming.archive import EventArchive
from reelrank.streaming.events import EVENT_COLUMNS


def archive_events(spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive all messages available now by arrival day, each event once; returns the archived events.

    Event ids are remembered for a day of arrivals.  With ``out_dir``, a later
    call resumes there.
    """
    out = (out_dir or work_path(spark, "event-archive")).rstrip("/")
    archive = EventArchive(spark, out)
    messages = ej.event_stream(spark, ej.stream_path(root, "event_log"), max_files_per_trigger)
    ej.run_batches(messages, archive.add_batch, f"{out}/checkpoint")
    return archive.events().select("arrival_date", "log_offset", "arrival_ts", *EVENT_COLUMNS)


ARCHIVE_EVENTS_SQL = "WITH " + ej.DECODED_EVENTS_CTE + """
SELECT CAST(arrival_ts AS DATE) AS arrival_date, log_offset, arrival_ts, event_id, event_type, user_id, item_id, rating, timestamp, session_id
FROM validated WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY log_offset) = 1"""
