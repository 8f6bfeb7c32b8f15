"""Properties that hold whatever the data: totals agree across groupings,
adjacent slices add up, partitioning changes nothing, and approximate or
random results stay within their stated error."""

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import data_dir
from forkline import jobs
from forkline.operators.slicing import Slice
from forkline.plans import analytics, batch, dashboard, reports
from forkline.session import run_dir
from forkline.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, data_dir("sf0.01"))


def _total(df, col="order_count"):
    return df.agg(F.sum(col)).first()[0]


def test_hour_weekday_and_month_counts_agree(t):
    by_hour = _total(reports.peak_hours(t.food_orders))
    by_day = _total(reports.weekly_trends(t.food_orders))
    everything = Slice(dt.date(2000, 1, 1), dt.date(2100, 1, 1), ())
    by_month = _total(dashboard.sliced_monthly_trends(t.food_orders, t.restaurants, everything))
    assert by_hour == by_day == by_month


def test_adjacent_slices_add_up(t):
    a, b, c = dt.date(2023, 2, 1), dt.date(2023, 6, 15), dt.date(2023, 11, 1)
    cuisines = ("Italian", "Chinese", "Indian", "Thai")

    def n(lo, hi):
        return _total(dashboard.sliced_peak_hours(t.food_orders, t.restaurants, Slice(lo, hi, cuisines)))

    assert n(a, b) + n(b, c) == n(a, c)


def test_partitioning_changes_no_result(spark, t):
    base = reports.popular_restaurants(t.food_orders, t.restaurants).collect()
    shuffled = reports.popular_restaurants(t.food_orders.repartition(13), t.restaurants.repartition(3)).collect()
    assert base == shuffled
    areas = reports.delivery_time_by_area(t.deliveries.repartition(7), t.food_orders.repartition(5), t.restaurants)
    assert areas.collect() == reports.delivery_time_by_area(t.deliveries, t.food_orders, t.restaurants).collect()


def test_monthly_active_estimate_within_five_percent(t):
    est = {r.month: r.active_customers for r in analytics.approx_monthly_active_customers(t.food_orders).collect()}
    cur = t.food_orders.withColumn(
        "rn", F.row_number().over(Window.partitionBy("order_id").orderBy(F.desc("updated_at")))
    ).where("rn = 1 AND status = 'Completed' AND customer_id IS NOT NULL")
    exact = {r.month: r.n for r in cur.groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def test_quantiles_within_one_percent_rank(t):
    got = {r.area: r for r in analytics.delivery_time_quantiles(t.deliveries, t.food_orders, t.restaurants).collect()}
    dlv = t.deliveries.select("delivery_id", "order_id", "delivery_duration_minutes").distinct()
    cur = t.food_orders.withColumn(
        "rn", F.row_number().over(Window.partitionBy("order_id").orderBy(F.desc("updated_at")))
    ).where("rn = 1").select("order_id", "restaurant_id")
    j = dlv.join(cur, "order_id").join(t.restaurants.select("restaurant_id", "area"), "restaurant_id")
    per_area = {}
    for r in j.select(F.coalesce("area", F.lit("Unknown")).alias("area"), "delivery_duration_minutes").collect():
        per_area.setdefault(r.area, []).append(r.delivery_duration_minutes)
    assert per_area.keys() == got.keys()
    for area, values in per_area.items():
        values.sort()
        n = len(values)
        assert got[area].delivery_count == n
        for p, q in ((0.5, got[area].p50_minutes), (0.9, got[area].p90_minutes)):
            lo = sum(1 for v in values if v < q)
            hi = sum(1 for v in values if v <= q)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_weighted_assignment_is_fair_and_stable(spark, t):
    a = analytics.weighted_driver_assignment(t.food_orders, t.drivers, seed=7)
    rows = a.collect()
    completed = (
        t.food_orders.withColumn(
            "rn", F.row_number().over(Window.partitionBy("order_id").orderBy(F.desc("updated_at")))
        ).where("rn = 1 AND status = 'Completed'").count()
    )
    assert len(rows) == completed == len({r.order_id for r in rows})
    weights = {r.driver_id: r.avg_deliveries_per_week for r in t.drivers.collect() if (r.avg_deliveries_per_week or 0) > 0}
    total = sum(weights.values())
    counts = {}
    for r in rows:
        counts[r.driver_id] = counts.get(r.driver_id, 0) + 1
    assert set(counts) <= set(weights)
    for d, w in weights.items():
        e = completed * w / total
        assert abs(counts.get(d, 0) - e) <= 4 * math.sqrt(e) + 1
    again = analytics.weighted_driver_assignment(t.food_orders.repartition(11), t.drivers.repartition(3), seed=7)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    other_seed = analytics.weighted_driver_assignment(t.food_orders, t.drivers, seed=8)
    assert sorted(map(tuple, other_seed.collect())) != sorted(map(tuple, rows))


def test_delivery_model_beats_constant_on_held_out_months(t):
    preds, metrics = analytics.delivery_time_model(t.deliveries, t.food_orders, t.restaurants, t.drivers, t.customers)
    m = metrics.first()
    assert m.test_rows > 0 and m.model_mae <= 0.95 * m.baseline_mae
    stats = preds.agg(F.count("*").alias("n"), F.min("predicted_minutes").alias("lo"), F.max("predicted_minutes").alias("hi")).first()
    known = t.deliveries.select("delivery_id", "order_id").distinct().join(
        t.food_orders.select("order_id").distinct(), "order_id", "left_semi"
    )
    assert stats.n == known.count()
    assert 0 <= stats.lo and stats.hi <= 300


def test_churn_model_ranks_held_out_customers(t):
    scores, metrics = analytics.churn_model(t.customers, t.food_orders)
    assert metrics.first().held_out_auc > 0.65
    probs = scores.agg(F.min("churn_probability"), F.max("churn_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0


def test_reports_on_curated_tables_match_raw(spark, t):
    import tempfile

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/curated"
    batch.curate_delivery_tables(spark, data_dir("sf0.01"), out)
    cur = batch.curated_tables(spark, out)
    sl = Slice(dt.date(2023, 3, 1), dt.date(2023, 9, 1), ("Italian", "Chinese", "Indian", "Thai"))
    pairs = [
        (dashboard.sliced_kpis(cur["food_orders"], cur["restaurants"], cur["deliveries"], sl),
         dashboard.sliced_kpis(t.food_orders, t.restaurants, t.deliveries, sl)),
        (dashboard.sliced_price_ranges(cur["food_orders"], cur["restaurants"], sl),
         dashboard.sliced_price_ranges(t.food_orders, t.restaurants, sl)),
        (reports.delivery_time_by_area(cur["deliveries"], cur["food_orders"], cur["restaurants"]),
         reports.delivery_time_by_area(t.deliveries, t.food_orders, t.restaurants)),
        (reports.popular_restaurants(cur["food_orders"], cur["restaurants"]),
         reports.popular_restaurants(t.food_orders, t.restaurants)),
    ]
    for curated, raw in pairs:
        assert curated.collect() == raw.collect()
    stored = [batch.figures(batch.stored_reports(x, run_dir(spark, "reports")), "report") for x in (cur, t)]
    assert sorted(map(str, stored[0].collect())) == sorted(map(str, stored[1].collect()))
    plan = dashboard.sliced_peak_hours(cur["food_orders"], cur["restaurants"], sl)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "order_year" in plan.split("PartitionFilters: [")[1].split("]")[0]


def cells(df, key):
    """(key, column, value) of every figure of a result."""
    def text(x):
        return x if x is None else str(x).lower() if isinstance(x, bool) else str(x)

    def plain(x):
        return x if x is None or isinstance(x, str) else float(x)

    return {(text(r[key]), c, plain(r[c])) for r in df.collect() for c in df.columns if c != key}


def test_report_results_hold_the_values_of_every_report(spark, t):
    found = {}
    for r in jobs.report_results(spark, data_dir("sf0.001")).collect():
        found.setdefault(r.report, set()).add((r.row_key, r.field, r.value if r.label is None else r.label))
    assert set(found) == set(reports.REPORT_NAMES)
    for name in found:
        df = getattr(jobs, name)(spark, data_dir("sf0.001"))
        assert found[name] == cells(df, df.columns[0])


def test_dashboard_figures_match_the_queries_of_the_same_slice(spark):
    root = data_dir("sf0.001")
    small = Tables(spark, root)
    found = {}
    for r in jobs.dashboard_figures(spark, root).collect():
        found.setdefault(r.part, set()).add((r.row_key, r.field, r.value if r.label is None else r.label))
    first, last = dashboard.order_date_range(small.food_orders).first()
    opening = Slice(first.date(), last.date(), ())
    hours = dashboard.sliced_peak_hours(small.food_orders, small.restaurants, opening)
    assert len(found) == 10 and found["sliced_peak_hours"] == cells(hours, "order_hour")
    kpis = dashboard.sliced_kpis(small.food_orders, small.restaurants, small.deliveries, opening).first()
    assert found["sliced_kpis"] == {("all", name, float(value)) for name, value in kpis.asDict().items()}
    refreshed = {r.part for r in jobs.dashboard_refresh(spark, data_dir("sf0.01")).collect()}
    assert refreshed == {"distinct_cuisines", "order_date_range", "sliced_kpis", *batch.DASHBOARD_TABS["trends"]}


def test_adhoc_sql_binds_values_and_sees_curated_orders_once(spark, t):
    got = batch.run_sql(spark, t, "SELECT COUNT(*) AS n FROM order_items").first().n
    assert got == t.order_items.count()
    # a value with a quote is bound as data, never spliced into the text
    tricky = batch.run_sql(spark, t, "SELECT COUNT(*) AS n FROM restaurants WHERE cuisine = :c", {"c": "Po' Boys"})
    assert tricky.first().n == t.restaurants.where(F.col("cuisine") == "Po' Boys").count()
    small = Tables(spark, data_dir("sf0.001"))
    mix = jobs.adhoc_sql(spark, data_dir("sf0.001"))
    assert mix.agg(F.sum("orders")).first()[0] == small.food_orders.select("order_id").distinct().count()


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_sketches_on_other_data(spark, data):
    tt = Tables(spark, data_dir(data))
    est = {r.month: r.active_customers for r in analytics.approx_monthly_active_customers(tt.food_orders).collect()}
    cur = tt.food_orders.withColumn(
        "rn", F.row_number().over(Window.partitionBy("order_id").orderBy(F.desc("updated_at")))
    ).where("rn = 1 AND status = 'Completed' AND customer_id IS NOT NULL")
    exact = {r.month: r.n for r in cur.groupBy(F.date_format("order_date", "yyyy-MM").alias("month")).agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n
    completed = tt.food_orders.withColumn(
        "rn", F.row_number().over(Window.partitionBy("order_id").orderBy(F.desc("updated_at")))
    ).where("rn = 1 AND status = 'Completed'")
    assignment = analytics.weighted_driver_assignment(tt.food_orders, tt.drivers, seed=3)
    assert assignment.count() == completed.count() == assignment.select("order_id").distinct().count()
