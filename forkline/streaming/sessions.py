"""Visits of the app's users, from the stream of their events.

Visits that can no longer change are written to a table as the watermark passes
them.  The others live in the stream's checkpointed state, from which the final
read adds them, so every visit is in the result without closing the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.functions.measures import micros_between
from forkline.schemas import EVENTS
from forkline.streaming.feeds import DEFAULT_LATENESS, Feed, run_stream

VISITS_SCHEMA = "user_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, event_count bigint, purchases bigint"


def visits(events: DataFrame, pause: str, lateness: str) -> DataFrame:
    """Streamed events grouped into visits; rows equal in every column count once."""
    # Watermarks need a zoned time. Reading stored times as UTC keeps every pause as long as it was.
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    timed = events.where("user_id is not null and ts is not null").withColumn(
        "event_time", F.timestamp_micros(micros_between(epoch, "ts"))
    )
    once = timed.withWatermark("event_time", lateness).dropDuplicates()
    return once.groupBy("user_id", F.session_window("event_time", pause)).agg(
        F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), F.count("*").alias("event_count"),
        F.sum(F.when(F.col("event_type") == "purchase", 1).otherwise(0)).alias("purchases"),
    ).drop("session_window")


def _open_visits(spark: SparkSession, checkpoint: str) -> DataFrame | None:
    """Visits still held in the stream's state, as of its last finished batch."""
    operator = spark.read.format("state-metadata").load(checkpoint).where("operatorName like 'sessionWindow%'").first()
    if operator is None:
        return None  # no batch has run: the feed was empty
    state = spark.read.format("statestore").option("operatorId", operator.operatorId).load(checkpoint)
    # The state names each figure of visits() by its aggregate function.
    return state.select("value.user_id", "value.min", "value.max", "value.count", "value.sum")


def app_sessions_stream(
    spark: SparkSession,
    feed: Feed,
    output: str,
    checkpoint: str,
    pause: str = "2 hours",
    lateness: str = DEFAULT_LATENESS,
) -> DataFrame:
    """Drain the event feed and return every visit: its user, first and last event, events and purchases.

    A visit is a run of one user's events, each at most ``pause`` after the one
    before.  Rows may come in any order, up to ``lateness`` behind the newest; a late
    event can join two visits.  Started again with the same folders, the job
    goes on where it stopped.
    """
    found = visits(feed.read(spark, EVENTS), pause, lateness)
    run_stream(found.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    closed = spark.read.schema(VISITS_SCHEMA).parquet(output)
    still_open = _open_visits(spark, checkpoint)
    return closed if still_open is None else closed.union(still_open)


APP_SESSIONS_STREAM_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 2 HOUR THEN 0 ELSE 1 END AS starts FROM e
  WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
v AS (SELECT *, SUM(starts) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM s)
SELECT user_id, MIN(ts) AS visit_start, MAX(ts) AS visit_end, COUNT(*) AS event_count,
  COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM v GROUP BY user_id, visit
"""
