"""Streaming ingestion of the order change feed and the delivery feed.

Feeds are folders where new Parquet files land.  Every job keeps its
progress in a checkpoint folder and writes through an exactly-once sink:
either Spark's file sink (its own commit log) or ``foreachBatch`` into a
snapshot table whose log records the batch id, so a batch replayed after a
failure is recognised and skipped.  A job can therefore be stopped and
restarted at any point and ends with the same result as an uninterrupted
run.

Timestamps are stored without time zone; event-time watermarks need a
zoned timestamp, so the event time is a zoned copy of the stored one used
for the watermark only, while grouping keys stay in stored time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkline.functions.measures import clock_hour
from forkline.operators.enrichment import delay_micros, late_flag
from forkline.operators.upsert import ORDER_PARTITIONS, CurrentOrders, with_order_partitions
from forkline.operators.versions import completed, latest_versions
from forkline.schemas import DELIVERIES, FOOD_ORDERS
from forkline.sources.snapshots import SnapshotTable

#: How late a row may arrive, after its event time, and still count: the
#: feed delivers rows at most 30 days late; a day of margin keeps a row that
#: arrives exactly 30 days late from meeting the watermark.
DEFAULT_LATENESS = "31 days"


@dataclass(frozen=True)
class Feed:
    """A landing folder and the file pattern of one feed in it."""

    folder: str
    pattern: str = "*.parquet"
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        reader = spark.readStream.schema(schema).option("pathGlobFilter", self.pattern)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self.folder)


def run_stream(writer, checkpoint: str, available_now: bool = True):
    """Start a stream that keeps its progress in ``checkpoint``; by default, drain the feed and return."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _event_time(col: str) -> F.Column:
    return F.col(col).cast("timestamp")


# -------------------------------------------------------- current orders

def order_feed_ingest(
    spark: SparkSession, feed: Feed, table_path: str, checkpoint: str, available_now: bool = True
) -> DataFrame:
    """Keep a current-orders table (latest version per order) up to date
    from the order change feed; returns the table once the feed is drained.

    Each micro-batch is merged into the table: new orders are inserted, a
    newer version replaces the stored one, older or repeated versions change
    nothing.  No watermark is needed: the merge accepts a version however
    late it arrives.
    """
    store = CurrentOrders(spark, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch, tag=f"{checkpoint}#{batch_id}")

    run_stream(feed.read(spark, FOOD_ORDERS).writeStream.foreachBatch(merge), checkpoint, available_now)
    stored = store.read()
    return spark.createDataFrame([], FOOD_ORDERS) if stored is None else stored


# ------------------------------------------------------------ hourly orders

def hourly_orders_stream(
    spark: SparkSession,
    feed: Feed,
    table_path: str,
    checkpoint: str,
    lateness: str = DEFAULT_LATENESS,
    available_now: bool = True,
) -> DataFrame:
    """Distinct orders placed per clock hour, from the order change feed.

    Repeated rows and later versions of an order are dropped by a streaming
    de-duplication on (order_id, placement time) whose state is kept for the
    allowed lateness; each micro-batch's first-seen orders are counted per
    hour and added to the stored hourly counts.
    """
    store = SnapshotTable(spark, table_path)
    firsts = (
        feed.read(spark, FOOD_ORDERS)
        .select("order_id", "order_date", _event_time("order_date").alias("event_time"))
        .withWatermark("event_time", lateness)
        .dropDuplicates(["order_id", "event_time"])
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        tag = f"{checkpoint}#{batch_id}"
        if store.has_tag(tag):
            return
        counts = batch.groupBy(clock_hour("order_date").alias("window_start")).agg(
            F.count(F.lit(1)).alias("order_count")
        )
        if store.exists():
            counts = store.read().select("window_start", "order_count").unionByName(counts)
        merged = counts.groupBy("window_start").agg(F.sum("order_count").alias("order_count"))
        store.publish(merged, tag=tag)

    run_stream(firsts.writeStream.foreachBatch(add), checkpoint, available_now)
    if not store.exists():
        return spark.createDataFrame([], "window_start timestamp_ntz, window_end timestamp_ntz, order_count bigint")
    out = store.read()
    return out.select(
        "window_start",
        F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"),
        F.col("order_count").cast("bigint").alias("order_count"),
    )


# ---------------------------------------------------------------- live KPIs

def daily_kpis(orders: DataFrame) -> DataFrame:
    """Per day of placement with completed current orders: completed orders,
    distinct customers and revenue (null total counts 0)."""
    done = completed(orders)
    return done.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("completed_orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(F.coalesce(F.col("total"), F.lit(0.0)).cast("decimal(28,12)")).cast("double").alias("revenue"),
    )


def live_kpis_stream(
    spark: SparkSession,
    feed: Feed,
    orders_path: str,
    kpis_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> DataFrame:
    """Daily completed orders, customers and revenue kept current as order
    versions arrive.

    Each micro-batch is merged into the current-orders table; the months it
    rewrote there are then recomputed and replace their old figures, so a later
    refund withdraws the order from its day, and a corrected placement time moves
    it to another.
    """
    orders = CurrentOrders(spark, orders_path)
    kpis = SnapshotTable(spark, kpis_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = f"{checkpoint}#{batch_id}"
        orders.upsert(batch, tag=tag)
        if kpis.has_tag(tag):
            return
        months = orders.months_merged(tag)
        current = orders.read(months)
        if current is None:
            return  # an empty first batch
        fresh = daily_kpis(current.where("order_date is not null"))
        if kpis.exists():
            old = with_order_partitions(kpis.read(), "order_day")
            kept = old.join(F.broadcast(months), list(ORDER_PARTITIONS), "left_anti").drop(*ORDER_PARTITIONS)
            fresh = kept.unionByName(fresh)
        kpis.publish(fresh, tag=tag)

    run_stream(feed.read(spark, FOOD_ORDERS).writeStream.foreachBatch(apply), checkpoint, available_now)
    if not kpis.exists():
        return spark.createDataFrame([], "order_day date, completed_orders bigint, customers bigint, revenue double")
    return kpis.read()


# --------------------------------------------------------------- deliveries

def _unique_deliveries(spark: SparkSession, feed: Feed, retention: str | None) -> DataFrame:
    """Delivery rows, each delivery id once.

    Without ``retention`` every id ever seen is remembered, so a repeat is
    dropped however late it comes, in whatever order files land (the state
    store on disk holds one small entry per delivery).  With a retention
    such as ``"30 days"``, ids are forgotten once the watermark on the
    estimated delivery time passes them, bounding the state; rows older than
    the watermark are then dropped.
    """
    rows = feed.read(spark, DELIVERIES)
    if retention is None:
        return rows.dropDuplicates(["delivery_id"])
    return (
        rows.withColumn("event_time", _event_time("estimated_delivery_time"))
        .withWatermark("event_time", retention)
        .dropDuplicates(["delivery_id", "event_time"])
        .drop("event_time")
    )


def delivery_feed_ingest(
    spark: SparkSession,
    feed: Feed,
    output: str,
    checkpoint: str,
    retention: str | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Land each delivery once, with its delay in minutes and late flag.

    Repeated messages are dropped by a streaming de-duplication on
    delivery id; the Parquet file sink commits each batch exactly once.
    """
    d = delay_micros()
    rows = _unique_deliveries(spark, feed, retention).select(
        *[f.name for f in DELIVERIES.fields],
        (d / 60_000_000.0).alias("delivery_delay_minutes"),
        late_flag(d).alias("is_late"),
    )
    run_stream(rows.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint, available_now)
    return spark.read.schema(rows.schema).parquet(output)


def late_delivery_alerts_stream(
    spark: SparkSession,
    feed: Feed,
    food_orders: Callable[[], DataFrame],
    restaurants: Callable[[], DataFrame],
    output: str,
    checkpoint: str,
    retention: str | None = None,
    available_now: bool = True,
) -> DataFrame:
    """One alert per late delivery, with the order's restaurant and area.

    Deliveries are de-duplicated by id in the stream, so a repeated message
    never raises a second alert.  ``food_orders`` and ``restaurants`` open the
    lookup tables; they are called for every micro-batch, so that orders stored
    after the stream started are found.  Let ``food_orders`` open the table kept by
    :func:`order_feed_ingest`, marked with ``mark_unique``, and no micro-batch
    derives current versions from the whole feed.  Each batch is published to
    the table at ``output`` once; ``SnapshotTable.read_all`` reads them together.
    """
    store = SnapshotTable(spark, output)
    d = delay_micros()
    late = _unique_deliveries(spark, feed, retention).where(late_flag(d)).select(
        "delivery_id", "order_id", "driver_id", (d / 60_000_000.0).alias("delay_minutes")
    )

    def alert(batch: DataFrame, batch_id: int) -> None:
        tag = f"{checkpoint}#{batch_id}"
        if store.has_tag(tag):
            return
        orders = latest_versions(food_orders()).select("order_id", "restaurant_id")
        areas = restaurants().select("restaurant_id", "area").distinct()
        alerts = batch.join(orders, "order_id", "left").join(areas, "restaurant_id", "left")
        store.publish(
            alerts.select("delivery_id", "order_id", "driver_id", "restaurant_id", "area", "delay_minutes"), tag=tag
        )

    run_stream(late.writeStream.foreachBatch(alert), checkpoint, available_now)
    if not store.exists():
        return spark.createDataFrame(
            [], "delivery_id string, order_id string, driver_id string, restaurant_id string, area string, delay_minutes double"
        )
    return store.read_all()


# ------------------------------------------------------------ SQL twins
# What each stream must end with, stated over the whole tables in batch.

_CUR = (
    "cur AS (SELECT * FROM food_orders QUALIFY row_number() OVER "
    "(PARTITION BY order_id ORDER BY updated_at DESC) = 1)"
)

ORDER_FEED_INGEST_SQL = f"WITH {_CUR} SELECT * FROM cur"

HOURLY_ORDERS_STREAM_SQL = """
SELECT date_trunc('hour', order_date) AS window_start, date_trunc('hour', order_date) + INTERVAL 1 HOUR AS window_end,
  COUNT(DISTINCT order_id) AS order_count FROM food_orders GROUP BY 1, 2
"""

LIVE_KPIS_STREAM_SQL = f"""
WITH {_CUR}
SELECT CAST(order_date AS DATE) AS order_day, COUNT(*) AS completed_orders, COUNT(DISTINCT customer_id) AS customers,
  CAST(SUM(CAST(COALESCE(total, 0.0) AS DECIMAL(28,12))) AS DOUBLE) AS revenue
FROM cur WHERE status = 'Completed' GROUP BY 1
"""

DELIVERY_FEED_INGEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM deliveries)
SELECT *, date_diff('microsecond', estimated_delivery_time, actual_delivery_time) / 60000000.0 AS delivery_delay_minutes,
  COALESCE(date_diff('microsecond', estimated_delivery_time, actual_delivery_time) > 300000000, FALSE) AS is_late
FROM d
"""

LATE_DELIVERY_ALERTS_STREAM_SQL = f"""
WITH {_CUR}, d AS (SELECT DISTINCT delivery_id, order_id, driver_id, estimated_delivery_time, actual_delivery_time
  FROM deliveries)
SELECT d.delivery_id, d.order_id, d.driver_id, o.restaurant_id, r.area,
  date_diff('microsecond', d.estimated_delivery_time, d.actual_delivery_time) / 60000000.0 AS delay_minutes
FROM d LEFT JOIN cur o ON d.order_id = o.order_id LEFT JOIN restaurants r ON o.restaurant_id = r.restaurant_id
WHERE date_diff('microsecond', d.estimated_delivery_time, d.actual_delivery_time) > 300000000
"""
