"""Physical plans stay on the JVM and avoid pair explosions; scans read only
the columns a query needs."""

import re

import pytest

from compare import data_dir
from forkline import jobs

QUERIES = [
    "peak_hours", "delivery_time_by_area", "popular_restaurants", "customer_retention", "subscription_impact",
    "driver_performance", "popular_cuisines", "weekly_trends", "delivery_issues", "customer_frequency",
    "sliced_kpis", "sliced_monthly_trends", "sliced_price_ranges", "sliced_popular_restaurants",
    "sliced_area_delivery", "sliced_driver_performance", "sliced_delivery_issues", "order_delivery_facts",
    "order_lines_enriched", "restaurant_menu_lists", "basket_subtotal", "delivery_fee_schedule",
    "order_total_check", "meal_period_labels", "delivery_eta", "audit_primary_keys", "audit_foreign_keys",
    "approx_monthly_active_customers", "delivery_time_quantiles", "restaurant_affinity_topk",
    "weighted_driver_assignment", "impute_mean", "restaurant_rollup", "customer_rollup",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_rows_or_pair_explosions(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_scan_reads_only_needed_columns(spark):
    plan = executed_plan(jobs.peak_hours(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas, plan
    for s in schemas:
        cols = {c.split(":")[0] for c in s.split(",")}
        assert cols <= {"order_id", "order_date", "status", "total", "updated_at"}


def test_latest_version_limits_rows_before_the_shuffle(spark):
    plan = executed_plan(jobs.peak_hours(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
