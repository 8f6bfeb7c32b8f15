"""Hand-made rows with known answers for the semantics the reports rest on.

All rows here are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forkline.operators import audits
from forkline.operators.slicing import Slice
from forkline.plans import curation, dashboard, findings, reports
from tiny import TinyTables, ts

UPDATED = ts("2023-12-31 00:00:00")


@pytest.fixture(scope="module")
def t(spark):
    return TinyTables(
        spark,
        restaurants=[
            {"restaurant_id": "r1", "cuisine": "Thai", "area": "Downtown", "name": "One", "price_range": "$"},
            {"restaurant_id": "r2", "cuisine": None, "area": "Uptown", "name": "Two", "price_range": "$$"},
            {"restaurant_id": "r3", "cuisine": "Pizza", "area": "Midtown", "name": "Three", "price_range": "$$$"},
        ],
        customers=[
            {"customer_id": "c1", "segment": "VIP", "has_dashpass": True},
            {"customer_id": "c2", "segment": "New", "has_dashpass": False},
            {"customer_id": "c3", "segment": "New", "has_dashpass": False},
        ],
        food_orders=[
            dict(order_id="o1", customer_id="c1", restaurant_id="r1", order_date=ts("2023-11-30 18:00:00"),
                 day_of_week="Sunday", status="Completed", total=20.0, tip=2.0, updated_at=UPDATED),
            dict(order_id="o2", customer_id="c1", restaurant_id="r1", order_date=ts("2023-12-01 12:00:00"),
                 day_of_week="Friday", status="Cancelled", total=40.0, tip=4.0, updated_at=UPDATED),
            dict(order_id="o3", customer_id="c2", restaurant_id="r2", order_date=ts("2023-03-01 00:00:00"),
                 day_of_week="Wednesday", status="Completed", total=30.0, tip=None, updated_at=UPDATED),
            dict(order_id="o4", customer_id="c2", restaurant_id="r2", order_date=ts("2023-03-31 00:00:00"),
                 day_of_week="Friday", status="Completed", total=None, tip=6.0, updated_at=UPDATED),
            dict(order_id="o5", customer_id="c2", restaurant_id="r1", order_date=ts("2023-03-04 14:59:00"),
                 day_of_week="Saturday", status="Completed", total=10.0, tip=0.0, updated_at=UPDATED),
        ],
        deliveries=[
            dict(delivery_id="d1", order_id="o1", estimated_delivery_time=ts("2023-11-30 18:30:00"),
                 actual_delivery_time=ts("2023-11-30 18:35:00"), delivery_duration_minutes=35.5, customer_rating=5.0),
            dict(delivery_id="d2", order_id="o3", estimated_delivery_time=ts("2023-03-01 00:30:00"),
                 actual_delivery_time=ts("2023-03-01 00:36:00"), delivery_duration_minutes=36.0,
                 customer_rating=None, issue_reported="Missing items"),
            dict(delivery_id="d3", order_id="o4", estimated_delivery_time=ts("2023-03-31 00:30:00"),
                 actual_delivery_time=ts("2023-03-31 00:20:00"), delivery_duration_minutes=20.0, customer_rating=4.0),
        ],
        drivers=[{"driver_id": "x", "vehicle_type": "Car"}],
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_imputation(t):
    zero = {r.order_id: r.total for r in curation.impute_zero(t["food_orders"]).collect()}
    assert zero["o4"] == 0.0
    filled = {(r.source, r.row_id): r.value for r in curation.impute_mean(t["deliveries"], t["food_orders"]).collect()}
    assert filled[("food_orders", "o3")] == 3.0
    assert filled[("deliveries", "d2")] == 4.5
    unknown = {r.restaurant_id: r.cuisine for r in curation.impute_unknown(t["restaurants"]).collect()}
    assert unknown["r2"] == "Unknown" and unknown["r1"] == "Thai"


def test_weekend_flag_uses_time_and_share_uses_label(t):
    weekend = {r.order_id for r in curation.order_calendar_parts(t["food_orders"]).collect() if r.is_weekend}
    assert weekend == {"o5"}
    assert findings.finding_weekend_share(t["food_orders"]).first().weekend_share == 0.5


def test_delays_and_lateness(t):
    got = {r.delivery_id: (r.delivery_delay_minutes, r.is_late) for r in curation.delivery_lateness(t["deliveries"]).collect()}
    assert got == {"d1": (5.0, False), "d2": (6.0, True), "d3": (-10.0, False)}


def test_rollups_count_every_status_but_reports_only_completed(t):
    roll = {r.restaurant_id: r for r in curation.restaurant_rollup(t["restaurants"], t["food_orders"]).collect()}
    assert roll["r1"].order_count == 3
    assert (roll["r3"].order_count, roll["r3"].avg_order_value, roll["r3"].avg_tip, roll["r3"].total_tips) == (0, 0.0, 0.0, 0.0)
    top = {r.restaurant_id: r.order_count for r in reports.popular_restaurants(t["food_orders"], t["restaurants"]).collect()}
    assert top["r1"] == 2 and "r3" not in top


def test_recency_is_elapsed_days(t):
    got = {r.customer_id: (r.days_since_last_order, r.customer_lifetime_days)
           for r in curation.customer_recency(t["customers"], t["food_orders"]).collect()}
    assert got["c1"] == (30, 0)
    assert got["c3"] == (None, None)


def test_area_report(t):
    got = rows(reports.delivery_time_by_area(t["deliveries"], t["food_orders"], t["restaurants"]))
    assert got == [("Downtown", 1, 35.5, 5.0, 0.0), ("Uptown", 2, 28.0, -2.0, 50.0)]


def test_retention(t):
    got = rows(reports.customer_retention(t["customers"], t["food_orders"]))
    assert got == [("VIP", 1, 2.0, 60.0, 0.0, 100.0), ("New", 2, 1.5, 20.0, 30.0, 0.0)]


def test_frequency_buckets_put_no_orders_in_top_bucket(t):
    got = {r.order_count_bucket: r.customer_count for r in reports.customer_frequency(t["customers"], t["food_orders"]).collect()}
    assert got == {"2-5 orders": 2, "20+ orders": 1}


def test_top_one_tie_goes_to_smallest_id(t):
    got = reports.popular_restaurants(t["food_orders"], t["restaurants"], limit=1).collect()
    assert [r.restaurant_id for r in got] == ["r1"]


def test_kpis_exclude_the_end_day(t):
    sl = Slice(dt.date(2023, 3, 1), dt.date(2023, 3, 31), ())
    got = rows(dashboard.sliced_kpis(t["food_orders"], t["restaurants"], t["deliveries"], sl))
    assert got == [(2, 1, 40.0, 20.0, 36.0, 50.0)]


def test_kpis_of_an_empty_slice(t):
    sl = Slice(dt.date(2020, 1, 1), dt.date(2020, 12, 31), ())
    got = rows(dashboard.sliced_kpis(t["food_orders"], t["restaurants"], t["deliveries"], sl))
    assert got == [(0, 0, None, None, None, None)]


def test_missing_segment_gives_nulls(spark, t):
    no_vip = dict(t)
    no_vip["customers"] = t["customers"].where(F.col("segment") != "VIP")
    got = findings.finding_segment_contrast(no_vip["customers"], no_vip["food_orders"]).first()
    assert got.vip_avg_orders is None and got.vip_avg_spent is None
    assert got.new_avg_orders is not None


def test_cuisine_with_apostrophe_filters_exactly(spark):
    tt = TinyTables(
        spark,
        restaurants=[{"restaurant_id": "r1", "cuisine": "Po' Boys"}, {"restaurant_id": "r2", "cuisine": "po' boys "}],
        food_orders=[
            dict(order_id="a", restaurant_id="r1", order_date=ts("2023-05-01 10:00:00"), status="Completed"),
            dict(order_id="b", restaurant_id="r2", order_date=ts("2023-05-01 10:00:00"), status="Completed"),
        ],
    )
    got = dashboard.slice_orders(tt["food_orders"], tt["restaurants"], Slice(cuisines=("Po' Boys",)))
    assert [r.order_id for r in got.collect()] == ["a"]


def test_bucket_edges_twenty_and_twenty_one(spark):
    orders = [dict(order_id=f"a{i}", customer_id="c20", updated_at=UPDATED) for i in range(20)]
    orders += [dict(order_id=f"b{i}", customer_id="c21", updated_at=UPDATED) for i in range(21)]
    tt = TinyTables(spark, customers=[{"customer_id": "c20"}, {"customer_id": "c21"}], food_orders=orders)
    got = {r.order_count_bucket: r.customer_count for r in reports.customer_frequency(tt["customers"], tt["food_orders"]).collect()}
    assert got == {"11-20 orders": 1, "20+ orders": 1}


def test_null_timestamp_gives_null_parts(spark):
    tt = TinyTables(spark, food_orders=[dict(order_id="a", order_date=None)])
    r = curation.order_calendar_parts(tt["food_orders"]).first()
    assert (r.order_year, r.order_hour, r.is_weekend) == (None, None, False)


def test_audits_find_planted_faults(spark):
    tt = TinyTables(
        spark,
        restaurants=[{"restaurant_id": "r1", "name": None}, {"restaurant_id": "r1", "name": "dup"}],
        menu_items=[{"item_id": "i1", "restaurant_id": "ghost"}, {"item_id": "i2", "restaurant_id": "r1"}],
    )
    pk = {r.table_name: (r.row_count, r.null_keys, r.duplicate_rows) for r in audits.audit_primary_keys(tt).collect()}
    assert pk["restaurants"] == (2, 0, 1)
    nn = {r.table_name: r.null_names for r in audits.audit_not_null(tt).collect()}
    assert nn["restaurants"] == 1
    fk = {r.relation: r.orphan_rows for r in audits.audit_foreign_keys(tt).collect()}
    assert fk["menu_items.restaurant_id"] == 1


def test_later_version_replaces_earlier(spark):
    tt = TinyTables(
        spark,
        food_orders=[
            dict(order_id="a", status="Completed", total=10.0, updated_at=ts("2023-01-01 00:00:00")),
            dict(order_id="a", status="Refunded", total=10.0, updated_at=ts("2023-01-05 00:00:00")),
            dict(order_id="a", status="Refunded", total=10.0, updated_at=ts("2023-01-05 00:00:00")),
        ],
    )
    assert reports.peak_hours(tt["food_orders"]).count() == 0


def test_conforming_fills_absent_columns_and_drops_values_of_another_type(spark):
    from forkline.operators.cleaning import conform
    from forkline.schemas import ORDERS

    # Made-up rows: one value is no number, one no time, and most columns are absent.
    rows = [("7.5", "two", "o1", "2023-05-01 10:00:00", True), (None, "3", "o2", "soon", False)]
    found = conform(spark.createDataFrame(rows, "total string, items_count string, order_id string, order_date string, extra boolean"), ORDERS)
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in ORDERS]
    first, second = found.collect()
    assert (first.order_id, first.total, first.items_count, str(first.order_date)) == ("o1", 7.5, None, "2023-05-01 10:00:00")
    assert (second.total, second.items_count, second.order_date) == (None, 3, None)
    assert first.customer_id is None and first.status is None
