"""Jobs that store tables, search, forecast or look back, on small rows made up
for these tests and on the stored data sets."""

import datetime as dt

import numpy as np
import pytest
from compare import assert_same_rows, data_dir, spark_rows
from pyspark.sql import functions as F
from tiny import TinyTables, table, ts

from forkline.operators import identities
from forkline.operators.audits import NAMED_TABLES, RELATIONS
from forkline.operators.nearest_place import nearest_km
from forkline.plans import forecast, history, warehouse, workload
from forkline.schemas import EVENTS, PRIMARY_KEYS, SIGNUPS
from forkline.sources.table_sets import TableSet
from forkline.sources.tables import Tables
from forkline.streaming.feeds import Feed
from forkline.streaming.sessions import app_sessions_stream


def _km(a, b):
    a, b = np.radians(a), np.radians(b)
    half = np.sin((b - a) / 2) ** 2
    h = half[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * half[..., 1]
    return 2 * 6371.0 * np.arcsin(np.minimum(1, np.sqrt(h)))


def test_nearest_place_equals_comparing_all(spark):
    rng = np.random.default_rng(3)
    step = 360 / 2**15
    towns = np.array([[40.7, -73.9], [0, 179.99], [89.9, 10], [-33.0, 151.0]])
    places = np.concatenate([(t + rng.normal(0, 0.02, (30, 2))) for t in towns[:3]])
    places = np.clip(places, [-90, -180], [90, 180])
    points = np.concatenate([
        np.clip(np.repeat(towns, 10, axis=0) + rng.normal(0, 0.05, (40, 2)), [-90, -180], [90, 180]),
        places[:10], np.round(places[10:20] / step) * step, [[0, -179.99], [-90, 0], [90, 180], [12.5, 60]],
    ])
    want = _km(points[:, None], places[None]).min(axis=1)
    frame = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "id long, latitude double, longitude double")
    known = spark.createDataFrame([tuple(map(float, p)) for p in places] + [(None, 1.0), (float("nan"), 1.0)], "latitude double, longitude double")
    found = {r.id: r.nearest_km for r in nearest_km(frame, known, "id").collect()}
    assert len(found) == len(points)
    assert max(abs(found[i] - km) for i, km in enumerate(want)) < 1e-6
    assert nearest_km(frame, known.where("false"), "id").count() == 0


def test_accepted_tables_satisfy_every_constraint(spark, tmp_path):
    t, store = Tables(spark, data_dir("odd")), TableSet(spark, str(tmp_path))
    refusals = [sorted(spark_rows(warehouse.constrained_load(t, store))) for _ in range(2)]
    assert refusals[0] == refusals[1]  # loading twice leaves one copy
    good = {name: warehouse.accepted_rows(store, name) for name in warehouse.LOAD_ORDER}
    for name in NAMED_TABLES:
        assert good[name].where("name is null").isEmpty()
    for child, column, parent, key in RELATIONS:
        missing = good[child].where(F.col(column).isNotNull()).join(good[parent], good[child][column] == good[parent][key], "left_anti")
        assert missing.isEmpty()
    for name, key in PRIMARY_KEYS.items():
        bad = warehouse.refused_rows(store, name)
        keys = [{r[0] for r in df.select(key).collect()} for df in (good[name], bad, t[name])]
        assert keys[0] | keys[1] == keys[2] and not keys[0] & keys[1]


def test_refusals_pass_down(spark, tmp_path):
    t = TinyTables(
        spark, restaurants=[{"restaurant_id": "r", "name": None}, {"restaurant_id": "s", "name": ""}],
        food_orders=[{"order_id": "o", "restaurant_id": "r", "customer_id": None}, {"order_id": "p", "restaurant_id": "s", "customer_id": None}],
        deliveries=[{"delivery_id": "d", "order_id": "o", "driver_id": None}, {"delivery_id": "e", "order_id": "p", "driver_id": None}],
    )
    refused = set(spark_rows(warehouse.constrained_load(t, TableSet(spark, str(tmp_path)))))
    assert refused == {("restaurants", "r", "name"), ("food_orders", "o", "restaurant_id"), ("deliveries", "d", "order_id")}


def test_star_schema_switches_as_one_and_its_keys_resolve(spark, tmp_path):
    small = TinyTables(spark, food_orders=[{"order_id": "o", "restaurant_id": "unknown"}])
    store = TableSet(spark, str(tmp_path))
    assert warehouse.star_schema_load(small, store).first().restaurant_id is None
    # A load that was cut off after some tables leaves the old ones in force.
    store.draft().write("fact_table", small["food_orders"].where("false"))
    assert warehouse.star_schema(spark, str(tmp_path))["fact_table"].count() == 1
    for _ in range(2):
        warehouse.star_schema_load(Tables(spark, data_dir("odd")), store)
    star = warehouse.star_schema(spark, str(tmp_path))
    facts = star["fact_table"]
    assert facts.count() == facts.select("order_id").distinct().count() > 1000
    dims = [("datetime_dim", "datetime_key")] + [(name, key) for name, _, key in warehouse.DIMENSIONS]
    for name, key in dims:
        assert star[name].count() == star[name].select(key).distinct().count()
        if key in facts.columns:
            assert facts.where(F.col(key).isNotNull()).join(star[name], key, "left_anti").isEmpty()
    assert facts.agg(F.sum("line_count")).first()[0] <= star["order_items_fact"].count()


def test_forecast_beats_the_mean_and_knows_nothing_later(spark):
    t = Tables(spark, data_dir("sf0.01"))
    expected = forecast.demand_forecast(t.food_orders, t.restaurants)
    errors = forecast.forecast_errors(expected, t.food_orders, t.restaurants).first()
    assert errors.hours == 1464 and errors.mse_ratio < 0.9
    areas = t.restaurants.select(F.coalesce("area", F.lit("Unknown"))).distinct().count()
    assert expected.count() == areas * 1464 == expected.select("area", "hour_start").distinct().count()
    assert expected.where("expected_orders < 0 or isnan(expected_orders) or expected_orders is null").isEmpty()
    early = t.food_orders.where("updated_at < timestamp_ntz'2023-11-01'")
    assert_same_rows(spark_rows(forecast.demand_forecast(early, t.restaurants)), spark_rows(expected))


def test_forecast_without_orders_is_zero(spark):
    t = TinyTables(spark, restaurants=[{"restaurant_id": "r", "area": "Uptown"}])
    rows = forecast.demand_forecast(t["food_orders"], t["restaurants"])
    assert rows.count() == 1464 and rows.agg(F.max("expected_orders")).first()[0] == 0


def test_any_moment_can_be_looked_back_from(spark):
    feed = Tables(spark, data_dir("odd")).food_orders
    versions = history.order_versions(feed)
    moments = [dt.datetime(2023, 3, 5, 17, 20), dt.datetime(2022, 1, 1), dt.datetime(2023, 7, 1, 0, 0), dt.datetime(2025, 1, 1)]
    exact = feed.select(F.max("updated_at")).first()[0].replace(microsecond=0)
    got = {(r.known_at, r.order_month): r.order_count for r in history.monthly_sales_as_of(versions, [*moments, exact]).collect()}
    want = {}
    for moment in [*moments, exact]:
        then = feed.where(F.col("updated_at") < F.lit(str(moment)).cast("timestamp_ntz"))
        ids = then.groupBy("order_id").agg(F.max_by("order_date", "updated_at").alias("d"))
        want |= {(moment, r.m): r["count"] for r in ids.groupBy(F.date_format("d", "yyyy-MM").alias("m")).count().collect()}
        assert history.known_at(versions, moment).count() == ids.count()
    assert got == want


def test_touching_spans_do_not_overlap(spark):
    spans = [("A", "2023-01-01 10:00", "2023-01-01 10:30"), ("A", "2023-01-01 10:30", "2023-01-01 13:00"),
             ("A", "2023-01-01 10:40", "2023-01-01 12:00"), ("B", "2023-01-01 23:59", "2023-01-02 00:00")]
    frame = spark.createDataFrame([(a, ts(s), ts(e)) for a, s, e in spans], "area string, starts timestamp_ntz, ends timestamp_ntz")
    found = {(r.area, r.hour_start.hour): (r.peak_deliveries, r.peak_at.strftime("%H:%M")) for r in workload.peak_parallel(frame).collect()}
    assert found == {("A", 10): (2, "10:40"), ("A", 11): (2, "11:00"), ("A", 12): (1, "12:00"), ("B", 23): (1, "23:59")}


def test_signups_written_differently_are_one_person(spark):
    # Emails and phones are made up for this test.
    rows = [
        ("c", " Ann+shop@Mail.example ", None), ("b", "ann@mail.example", "+1 (212) 555-0101 x9"), ("a", "other@mail.example", "2125550101"),
        ("d", "no email", "555-0101"), ("e", None, None), ("e", None, None),
        *[(f"f{i}", "none@mail.example", None) for i in range(6)],
    ]
    frame = spark.createDataFrame([(i, "x", e, p, "App", ts("2023-01-01")) for i, e, p in rows], SIGNUPS)
    found = {r.signup_id: (r.person_id, r.person_signups) for r in identities.customer_identities(frame).collect()}
    assert found == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1), **{f"f{i}": (f"f{i}", 1) for i in range(6)}}


@pytest.mark.parametrize("restarts", [False, True])
def test_visits_do_not_depend_on_restarts_or_order(spark, tmp_path, restarts):
    times = ["10:00", "15:00", "12:00", "14:00:00.000001", "13:59"]  # the last joins two visits
    rows = [(i, ts(f"2024-01-01 {t}"), 7, "purchase" if i == 1 else None, 1.0, "{}") for i, t in enumerate(times)]
    rows += [(9, ts("2024-01-25 00:00"), 7, "view", 1.0, "{}"), (9, ts("2024-01-25 00:00"), 7, "view", 1.0, "{}"), (10, None, 7, "view", 1.0, "{}")]
    rows = [rows[5], *rows[:5], *rows[6:]]
    feed = Feed(f"{tmp_path}/events", max_files_per_trigger=1)
    for part in [rows[:3], rows[3:]] if restarts else [rows]:
        spark.createDataFrame(part, EVENTS).coalesce(1).write.mode("append").parquet(feed.folder)
        found = app_sessions_stream(spark, feed, f"{tmp_path}/visits", f"{tmp_path}/progress")
    assert sorted((r.visit_start, r.event_count, r.purchases) for r in found.collect()) == [
        (ts("2024-01-01 10:00"), 5, 1), (ts("2024-01-25 00:00"), 1, 0),
    ]


def test_visits_of_an_empty_feed(spark, tmp_path):
    (tmp_path / "events").mkdir()
    assert app_sessions_stream(spark, Feed(f"{tmp_path}/events"), f"{tmp_path}/visits", f"{tmp_path}/progress").count() == 0
