"""Sources, sinks and streams: lossless CSV and database round trips,
replace-not-append publishing, idempotent upserts, and streams that end with
the batch answer after being stopped and restarted."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows, data_dir, duckdb_result, rows_of, spark_rows
from forkline.operators.upsert import CurrentOrders
from forkline.plans import batch
from forkline.schemas import RAW_TABLES
from forkline.sources import csv as csv_io
from forkline.sources.snapshots import read_published
from forkline.sources.tables import Tables
from forkline.streaming import feeds
from tiny import table, ts


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def same_multiset(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def odd(spark):
    return Tables(spark, data_dir("odd"))


def test_csv_round_trip_is_lossless(spark, odd):
    folder = fresh_dir() + "/csv"
    counts = {r.table_name: r.row_count for r in csv_io.export_raw_csv(odd, folder).collect()}
    frames, report = csv_io.ingest_raw_csv(spark, folder)
    loaded = {r.table_name: (r.row_count, r.loaded) for r in report.collect()}
    for name in RAW_TABLES:
        assert loaded[name] == (counts[name], True)
        same_multiset(frames[name], odd[name])


def test_csv_failed_file_is_reported_and_others_load(spark, odd):
    folder = fresh_dir() + "/csv"
    for name in ("restaurants", "drivers"):
        csv_io.write_csv(odd[name], csv_io.csv_path(folder, name))
    _, report = csv_io.ingest_raw_csv(spark, folder)
    got = {r.table_name: (r.row_count, r.loaded) for r in report.collect()}
    assert got["restaurants"] == (odd["restaurants"].count(), True)
    assert got["food_orders"] == (0, False)


def test_csv_null_tokens(spark):
    folder = fresh_dir()
    path = os.path.join(folder, "drivers.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # made-up rows for the test
        fh.write("driver_id,name,phone,vehicle_type,rating,start_date,avg_deliveries_per_week,status\n")
        fh.write('d1,NA,"555, ext 1",N/A,null,2023-01-02 03:04:05,12,Active\n')
        fh.write('d2,"",555,Car,4.5,,20,New\n')
    df = csv_io.read_csv(spark, path, csv_io.RAW_SCHEMAS["drivers"])
    got = {r.driver_id: r for r in df.collect()}
    assert got["d1"].name is None and got["d1"].vehicle_type is None and got["d1"].rating is None
    assert got["d1"].phone == "555, ext 1"
    assert got["d2"].name == "" and got["d2"].start_date is None and got["d2"].rating == 4.5


def test_publishing_twice_replaces(spark, odd):
    root = fresh_dir() + "/published"
    first = batch.publish_curated_tables(spark, odd, root).collect()
    second = batch.publish_curated_tables(spark, odd, root).collect()
    assert first == second
    orders = read_published(spark, root, "orders")
    assert orders.count() == odd["food_orders"].count()
    assert {"order_year", "order_month"} <= set(orders.columns)
    same_multiset(orders.drop("order_year", "order_month").select(*odd["food_orders"].columns), odd["food_orders"])


def test_curation_skips_an_unreadable_table(spark):
    raw = fresh_dir()
    for name in RAW_TABLES:
        if name != "drivers":
            shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), os.path.join(raw, f"{name}.parquet"))
    out = fresh_dir() + "/curated"
    got = {r.table_name: r.row_count for r in batch.curate_delivery_tables(spark, raw, out).collect()}
    assert got["drivers"] is None
    want = duckdb_result(data_dir("sf0.001"), batch.CURATE_DELIVERY_TABLES_SQL)
    for r in want.itertuples():
        if r.table_name != "drivers":
            assert got[r.table_name] == r.row_count
    orders = read_published(spark, out, "orders")
    assert orders.where(F.col("total").isNull()).count() == 0
    assert {"order_hour", "is_weekend"} <= set(orders.columns)


def test_upsert_is_idempotent(spark, odd):
    store = CurrentOrders(spark, fresh_dir() + "/current")
    feed = odd["food_orders"]
    store.upsert(feed.where(F.col("updated_at") < F.lit("2023-06-01").cast("timestamp_ntz")), tag="a")
    store.upsert(feed, tag="b")
    first = sorted(map(tuple, store.read().collect()))
    assert store.upsert(feed, tag="b") is False
    store.upsert(feed)
    assert sorted(map(tuple, store.read().collect())) == first
    want = feed.withColumn("rn", F.row_number().over(Window.partitionBy("order_id").orderBy(F.desc("updated_at"))))
    assert sorted(map(tuple, want.where("rn = 1").drop("rn").collect())) == first


# ------------------------------------------------------------------ streams

def landing_files(table: str, parts: int) -> list[str]:
    """Split a table into ``parts`` Parquet files in arrival order."""
    data = pq.read_table(os.path.join(data_dir("odd"), f"{table}.parquet"))
    if "updated_at" in data.column_names:
        data = data.sort_by("updated_at")
    folder = fresh_dir()
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


def stream_in_two_runs(table: str, run):
    """Feed half of the files, stop, feed the rest, restart on the same
    checkpoint; return the final result."""
    files = landing_files(table, 6)
    landing = fresh_dir()
    state = fresh_dir()

    def land(paths):
        # Files land one after another, as a feed delivers them.
        for p in paths:
            target = shutil.copy(p, landing)
            stamp = 1_700_000_000 + files.index(p)
            os.utime(target, (stamp, stamp))

    land(files[:3])
    run(feeds.Feed(landing, "*.parquet", max_files_per_trigger=1), state)
    land(files[3:])
    return run(feeds.Feed(landing, "*.parquet", max_files_per_trigger=2), state)


def check_against_sql(result, sql):
    assert_same_rows(spark_rows(result), rows_of(duckdb_result(data_dir("odd"), sql)))


def test_order_feed_restart(spark):
    out = stream_in_two_runs(
        "food_orders", lambda feed, st: feeds.order_feed_ingest(spark, feed, f"{st}/table", f"{st}/ckpt")
    )
    check_against_sql(out.select(*[f.name for f in feeds.FOOD_ORDERS.fields]), feeds.ORDER_FEED_INGEST_SQL)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_hourly_orders_restart(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        out = stream_in_two_runs(
            "food_orders", lambda feed, st: feeds.hourly_orders_stream(spark, feed, f"{st}/table", f"{st}/ckpt")
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [kind for _, kind in out.dtypes] == ["timestamp_ntz", "timestamp_ntz", "bigint"]
    check_against_sql(out, feeds.HOURLY_ORDERS_STREAM_SQL)


def test_live_kpis_restart(spark):
    out = stream_in_two_runs(
        "food_orders",
        lambda feed, st: feeds.live_kpis_stream(spark, feed, f"{st}/orders", f"{st}/kpis", f"{st}/ckpt"),
    )
    check_against_sql(out, feeds.LIVE_KPIS_STREAM_SQL)


def test_delivery_feed_restart(spark):
    out = stream_in_two_runs(
        "deliveries", lambda feed, st: feeds.delivery_feed_ingest(spark, feed, f"{st}/out", f"{st}/ckpt")
    )
    check_against_sql(out, feeds.DELIVERY_FEED_INGEST_SQL)


def test_late_alerts_restart(spark, odd):
    out = stream_in_two_runs(
        "deliveries",
        lambda feed, st: feeds.late_delivery_alerts_stream(
            spark, feed, lambda: odd["food_orders"], lambda: odd["restaurants"], f"{st}/out", f"{st}/ckpt"
        ),
    )
    check_against_sql(out, feeds.LATE_DELIVERY_ALERTS_STREAM_SQL)


def test_order_feed_survives_a_crash_after_writing(spark, monkeypatch):
    """A batch whose output was written but whose progress was not yet
    committed is replayed on restart and recognised, not applied twice."""
    from forkline.operators import upsert as upsert_module

    files = landing_files("food_orders", 4)
    landing, state = fresh_dir(), fresh_dir()
    for i, f in enumerate(files):
        target = shutil.copy(f, landing)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    feed = feeds.Feed(landing, "*.parquet", max_files_per_trigger=1)
    real = upsert_module.CurrentOrders.upsert
    calls = {"n": 0}

    def crash_after_second_write(self, changes, tag=None):
        wrote = real(self, changes, tag)
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("simulated crash after the write")  # made up for the test
        return wrote

    monkeypatch.setattr(upsert_module.CurrentOrders, "upsert", crash_after_second_write)
    with pytest.raises(Exception):
        feeds.order_feed_ingest(spark, feed, f"{state}/table", f"{state}/ckpt")
    monkeypatch.setattr(upsert_module.CurrentOrders, "upsert", real)
    out = feeds.order_feed_ingest(spark, feed, f"{state}/table", f"{state}/ckpt")
    check_against_sql(out.select(*[f.name for f in feeds.FOOD_ORDERS.fields]), feeds.ORDER_FEED_INGEST_SQL)
    log = spark.read.json(f"{state}/table/_log")
    versions_per_batch = log.groupBy("tag").agg(F.count_distinct("version").alias("n")).collect()
    assert len(versions_per_batch) == 4 and all(r.n == 1 for r in versions_per_batch)


def test_corrected_placement_time_moves_an_order(spark):
    """Its old day loses the order, in the stored orders and in the daily figures."""
    landing, state = fresh_dir(), fresh_dir()
    feed = feeds.Feed(landing, "*.parquet")

    def land(placed, updated):
        order = {"order_id": "a", "status": "Completed", "total": 5.0, "order_date": ts(placed), "updated_at": ts(updated)}
        table(spark, "food_orders", [order]).write.mode("append").parquet(landing)
        return feeds.live_kpis_stream(spark, feed, f"{state}/orders", f"{state}/kpis", f"{state}/ckpt").collect()

    assert [str(r.order_day) for r in land("2023-03-31", "2023-03-31")] == ["2023-03-31"]
    assert [str(r.order_day) for r in land("2023-04-01", "2023-04-02")] == ["2023-04-01"]
    # A stale version changes nothing.
    assert [str(r.order_day) for r in land("2023-05-01", "2023-04-01")] == ["2023-04-01"]
    stored = feeds.CurrentOrders(spark, f"{state}/orders").read().collect()
    assert [str(r.order_date) for r in stored] == ["2023-04-01 00:00:00"]


def test_alerts_find_orders_stored_after_the_stream_started(spark):
    landing, orders, state = fresh_dir(), fresh_dir(), fresh_dir()
    restaurants = table(spark, "restaurants", [{"restaurant_id": "r", "area": "Uptown"}])

    def opened():
        """The orders stored so far; more are stored right after."""
        found = spark.read.schema(feeds.FOOD_ORDERS).parquet(orders)
        new = [{"order_id": f"o{i}", "restaurant_id": "r"} for i in range(2)]
        table(spark, "food_orders", new).write.mode("append").parquet(orders)
        return found

    for i in range(2):
        late = {"delivery_id": f"d{i}", "order_id": f"o{i}", "actual_delivery_time": ts("2023-01-02")}
        table(spark, "deliveries", [late]).coalesce(1).write.mode("append").parquet(landing)
    feed = feeds.Feed(landing, "*.parquet", max_files_per_trigger=1)
    alerts = feeds.late_delivery_alerts_stream(spark, feed, opened, lambda: restaurants, f"{state}/out", f"{state}/ckpt")
    assert {r.delivery_id: r.delay_minutes for r in alerts.collect()} == {"d0": 1440.0, "d1": 1440.0}
    assert {r.area for r in alerts.collect()} == {None, "Uptown"}


def test_empty_feeds_give_empty_results(spark):
    feed, state = feeds.Feed(fresh_dir(), "*.parquet"), fresh_dir()
    none = table(spark, "food_orders", []), table(spark, "restaurants", [])
    results = [
        feeds.order_feed_ingest(spark, feed, f"{state}/a", f"{state}/ca"),
        feeds.hourly_orders_stream(spark, feed, f"{state}/b", f"{state}/cb"),
        feeds.live_kpis_stream(spark, feed, f"{state}/c", f"{state}/d", f"{state}/cc"),
        feeds.delivery_feed_ingest(spark, feed, f"{state}/e", f"{state}/ce"),
        feeds.late_delivery_alerts_stream(spark, feed, lambda: none[0], lambda: none[1], f"{state}/f", f"{state}/cf"),
    ]
    assert [df.count() for df in results] == [0] * 5 and [len(df.columns) for df in results] == [16, 3, 4, 11, 6]
