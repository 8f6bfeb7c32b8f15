"""Shared trips, behaviour groups and the safe copy, on small rows made up for
these tests and on the stored data sets."""

import datetime as dt
import hashlib
import hmac
from collections import Counter

import numpy as np
import pytest
from compare import data_dir, spark_rows
from pyspark.sql import functions as F
from tiny import table

from forkline.plans import segments, sharing, trips
from forkline.schemas import RAW_TABLES
from forkline.sources.table_sets import TableSet
from forkline.sources.tables import Tables


def _km(a, b):
    (lat1, lon1), (lat2, lon2) = np.radians(a), np.radians(b)
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * np.arcsin(min(1.0, np.sqrt(h)))


@pytest.mark.parametrize("minutes, km", [(15, 5), (1, 900), (240, 0.3)])
def test_shared_trips_equal_comparing_all_orders(spark, minutes, km):
    rng, start = np.random.default_rng(int(km)), dt.datetime(1969, 12, 31, 20)
    towns = [(0.0, 0.0), (40.7, -73.9), (-17.0, 179.99), (-17.0, -179.99), (89.99, 20.0), (-90.0, 0.0)]
    homes = {
        f"c{i}": tuple(np.clip(np.array(towns[i % 6]) + rng.normal(0, km / 111, 2), [-90, -180], [90, 180]).tolist())
        for i in range(60)
    }
    # One restaurant has most of the orders.
    orders = [
        (f"r{max(0, int(rng.integers(-8, 5)))}", f"o{i}", f"c{rng.integers(0, 62)}", start + dt.timedelta(seconds=int(rng.integers(0, 60_000))))
        for i in range(400)
    ]
    want = {}
    known = [o for o in orders if o[2] in homes]
    for r, o, c, at in known:
        near = any(
            r == r2 and o != o2 and abs(at - at2) <= dt.timedelta(minutes=minutes) and _km(homes[c], homes[c2]) <= km
            for r2, o2, c2, at2 in known
        )
        count, shareable = want.get(r, (0, 0))
        want[r] = count + 1, shareable + near
    food_orders = table(spark, "food_orders", [
        {"restaurant_id": r, "order_id": o, "customer_id": c, "order_date": at, "status": "Completed"} for r, o, c, at in orders
    ] + [{"restaurant_id": "r1", "order_id": "open", "customer_id": "c1", "status": "Cancelled"}])
    customers = table(spark, "customers", [{"customer_id": c, "latitude": y, "longitude": x} for c, (y, x) in homes.items()] * 2)
    found = trips.shared_trips(food_orders, customers, minutes, km).collect()
    assert {r.restaurant_id: (r.order_count, r.shareable_orders) for r in found} == want
    assert 0 < sum(r.shareable_orders for r in found) < len(known)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_behaviour_groups_are_close_and_ordered(spark, data):
    t = Tables(spark, data_dir(data))
    rows = segments.behaviour_segments(t.food_orders, t.customers).collect()
    assert len(rows) == t.food_orders.where("customer_id is not null").select("customer_id").distinct().count()
    x = np.array([[np.log(r.order_count), np.log1p(r.avg_order_value), r.days_since_last_order] for r in rows])
    x, group = (x - x.mean(0)) / x.std(0), np.array([r.behaviour_group for r in rows])
    assert set(group) == {1, 2, 3, 4, 5}
    means = np.array([x[group == g].mean(0) for g in range(1, 6)])
    away = ((x[:, None] - means) ** 2).sum(2)
    assert away[np.arange(len(x)), group - 1].sum() <= 0.4 * (x**2).sum()
    assert (away.argmin(1) + 1 != group).mean() <= 0.05
    counts = [np.mean([r.order_count for r in rows if r.behaviour_group == g]) for g in range(1, 6)]
    assert counts == sorted(counts, reverse=True)


def test_behaviour_of_few_customers(spark):
    at = dt.datetime(2023, 12, 30, 12)
    orders = table(spark, "food_orders", [
        {"order_id": "a", "customer_id": "c1", "order_date": at, "total": None, "updated_at": at},
        {"order_id": "a", "customer_id": "c1", "order_date": at, "total": 4.0, "updated_at": at + dt.timedelta(1)},
        {"order_id": "b", "customer_id": "c1", "order_date": at, "total": None},
        {"order_id": "c", "customer_id": None},
    ])
    customers = table(spark, "customers", [{"customer_id": "c1", "segment": None}] * 2)
    assert spark_rows(segments.behaviour_segments(orders, customers)) == [("c1", "Unknown", 1, 2, 2.0, 1)]
    assert segments.behaviour_segments(orders.where("false"), customers).count() == 0


def test_safe_copy_hides_people_and_keeps_references(spark, tmp_path):
    t, store, secret = Tables(spark, data_dir("odd")), TableSet(spark, str(tmp_path)), "made up for this test"
    first = spark_rows(sharing.share_safe_copy(t, store, secret))
    again = spark_rows(sharing.share_safe_copy(t, store, secret))
    assert sorted(map(str, first)) == sorted(map(str, again))

    def key(value):
        return None if value is None else hmac.new(secret.encode(), value.encode(), hashlib.sha256).hexdigest()

    people = {r.customer_id: r for r in t.customers.collect()}
    orders = Counter(r.customer_id for r in t.food_orders.select("customer_id", "order_id").distinct().collect())
    alike = Counter((r.area, r.segment, r.has_dashpass) for r in people.values())
    want = []
    for c, r in people.items():
        traits = (r.area, r.segment, r.has_dashpass)
        want.append((key(c), *(traits if alike[traits] >= 10 else (None,) * 3), orders[c]))
    assert sorted(map(str, again)) == sorted(map(str, want))

    copy, hidden = store.tables(), set(people) | {r.driver_id for r in t.drivers.collect()}
    for name in RAW_TABLES:
        rows = copy.read(name)
        assert rows.count() == t[name].distinct().count()
        assert not set(rows.columns) & set(sharing.LEFT_OUT.get(name, ()))
        texts = [F.col(c) for c, kind in rows.dtypes if kind == "string"]
        assert not hidden & {r[0] for r in rows.select(F.explode(F.array(*texts))).distinct().collect()}
    for child, parent, column in (("food_orders", "customers", "customer_id"), ("deliveries", "drivers", "driver_id")):
        def matched(tables):
            return tables[child].distinct().join(tables[parent].select(column).distinct(), column).count()
        assert matched({n: copy.read(n) for n in (child, parent)}) == matched(t)
