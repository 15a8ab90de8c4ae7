"""What viewers did with the movies that were recommended to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.plans.event_jobs import DEDUP_EVENTS_SQL, dedup_events
from reelrank.plans.retrieval_jobs import BATCH_RECOMMEND_SQL, batch_recommend
from reelrank.session import materialize
from reelrank.sources.tables import ServiceTables
from reelrank.streaming.profiles import epoch_seconds

FOLLOW_SECONDS = 3600


def followed_recommendations(served: DataFrame, events: DataFrame, within: int = FOLLOW_SECONDS) -> DataFrame:
    """Per request, how many listed movies the user turned to at most ``within`` seconds later.

    ``served`` has request_id, user_id, asked_at (epoch seconds), rank and
    item_id; ``events`` has user_id, item_id and timestamp.  Requests and
    events meet in time slots as long as the window, so a busy user's rows
    are not all compared with each other.
    """
    slot = F.floor(F.col("asked_at") / within)
    asked = served.select("request_id", "user_id", "asked_at", "rank", "item_id", F.explode(F.array(slot, slot + 1)).alias("slot"))
    seen = events.select("user_id", "item_id", "timestamp", F.floor(F.col("timestamp") / within).alias("slot")).distinct()
    followed = (asked.join(seen, ["user_id", "item_id", "slot"])
                .where(F.col("timestamp").between(F.col("asked_at"), F.col("asked_at") + within))
                .groupBy("request_id").agg(F.count_distinct("item_id").alias("num_followed"), F.min("rank").alias("first_rank")))
    return (served.groupBy("request_id", "user_id").agg(F.count(F.lit(1)).cast("int").alias("list_size"))
            .join(followed, "request_id", "left")
            .select("request_id", "user_id", "list_size",
                    F.coalesce("num_followed", F.lit(0)).cast("int").alias("num_followed"), "first_rank"))


def recommendation_hits(spark: SparkSession, root: str, within: int = FOLLOW_SECONDS) -> DataFrame:
    """Whether viewers took up, within the hour, the movies of each list that was served to them."""
    asked = (ServiceTables(spark, root).request_log.where("status = 200")
             .select("request_id", epoch_seconds(F.col("requested_at")).alias("asked_at")))
    lists = batch_recommend(spark, root).select("request_id", "user_id", "rank", "item_id")
    return followed_recommendations(materialize(lists.join(asked, "request_id"), "served-lists"),
                                    dedup_events(spark, root).where("event_type <> 'skip'"), within)


RECOMMENDATION_HITS_SQL = f"""
WITH lists AS ({BATCH_RECOMMEND_SQL}),
kept AS ({DEDUP_EVENTS_SQL}),
served AS (SELECT l.*, epoch_us(r.requested_at) / 1e6 AS asked_at FROM lists l JOIN request_log r USING (request_id) WHERE r.status = 200)
SELECT s.request_id, s.user_id, count(DISTINCT s.item_id) AS list_size,
       count(DISTINCT s.item_id) FILTER (WHERE e.item_id IS NOT NULL) AS num_followed,
       min(s.rank) FILTER (WHERE e.item_id IS NOT NULL) AS first_rank
FROM served s LEFT JOIN kept e ON e.user_id = s.user_id AND e.item_id = s.item_id AND e.event_type <> 'skip'
  AND e.timestamp BETWEEN s.asked_at AND s.asked_at + 3600
GROUP BY s.request_id, s.user_id"""
