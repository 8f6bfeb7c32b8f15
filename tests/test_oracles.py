"""Every query with a SQL twin gives the same rows as that SQL on DuckDB,
on the sf0.01 tables and on the odd tables (nulls, repeats, repeated keys)."""

import pytest

from compare import assert_same_rows, data_dir, duckdb_result, rows_of, spark_rows
from forkline import jobs
from forkline.operators import audits
from forkline.operators import identities
from forkline.plans import (
    analytics, baskets, batch, charts, coverage, cubes, curation, dashboard, findings, history, pricing, reports, trips,
    warehouse, workload,
)
from forkline.streaming import feeds, sessions

CASES = {
    "peak_hours": reports.PEAK_HOURS_SQL,
    "delivery_time_by_area": reports.DELIVERY_TIME_BY_AREA_SQL,
    "popular_restaurants": reports.POPULAR_RESTAURANTS_SQL,
    "customer_retention": reports.CUSTOMER_RETENTION_SQL,
    "subscription_impact": reports.SUBSCRIPTION_IMPACT_SQL,
    "driver_performance": reports.DRIVER_PERFORMANCE_SQL,
    "popular_cuisines": reports.POPULAR_CUISINES_SQL,
    "weekly_trends": reports.WEEKLY_TRENDS_SQL,
    "delivery_issues": reports.DELIVERY_ISSUES_SQL,
    "customer_frequency": reports.CUSTOMER_FREQUENCY_SQL,
    "area_hour_heatmap": reports.AREA_HOUR_HEATMAP_SQL,
    "segment_dashpass_mix": reports.SEGMENT_DASHPASS_MIX_SQL,
    "distinct_cuisines": dashboard.DISTINCT_CUISINES_SQL,
    "order_date_range": dashboard.ORDER_DATE_RANGE_SQL,
    "slice_orders": dashboard.SLICE_ORDERS_SQL,
    "sliced_kpis": dashboard.SLICED_KPIS_SQL,
    "sliced_monthly_trends": dashboard.SLICED_MONTHLY_TRENDS_SQL,
    "sliced_peak_hours": dashboard.SLICED_PEAK_HOURS_SQL,
    "sliced_weekly_patterns": dashboard.SLICED_WEEKLY_PATTERNS_SQL,
    "sliced_price_ranges": dashboard.SLICED_PRICE_RANGES_SQL,
    "sliced_popular_restaurants": dashboard.SLICED_POPULAR_RESTAURANTS_SQL,
    "sliced_popular_cuisines": dashboard.SLICED_POPULAR_CUISINES_SQL,
    "sliced_area_delivery": dashboard.SLICED_AREA_DELIVERY_SQL,
    "sliced_driver_performance": dashboard.SLICED_DRIVER_PERFORMANCE_SQL,
    "sliced_delivery_issues": dashboard.SLICED_DELIVERY_ISSUES_SQL,
    "price_range_share": dashboard.PRICE_RANGE_SHARE_SQL,
    "cuisine_share_top15": dashboard.CUISINE_SHARE_TOP15_SQL,
    "restaurant_detail_table": dashboard.RESTAURANT_DETAIL_TABLE_SQL,
    "subscription_scaled_counts": charts.SUBSCRIPTION_SCALED_COUNTS_SQL,
    "top_three_hours": charts.TOP_THREE_HOURS_SQL,
    "area_lateness_bands": charts.AREA_LATENESS_BANDS_SQL,
    "finding_peak_hours": findings.FINDING_PEAK_HOURS_SQL,
    "finding_meal_share": findings.FINDING_MEAL_SHARE_SQL,
    "finding_area_extremes": findings.FINDING_AREA_EXTREMES_SQL,
    "finding_late_rate": findings.FINDING_LATE_RATE_SQL,
    "finding_top_restaurant": findings.FINDING_TOP_RESTAURANT_SQL,
    "finding_restaurant_mean": findings.FINDING_RESTAURANT_MEAN_SQL,
    "finding_segment_contrast": findings.FINDING_SEGMENT_CONTRAST_SQL,
    "finding_active_rate": findings.FINDING_ACTIVE_RATE_SQL,
    "finding_subscription_lift": findings.FINDING_SUBSCRIPTION_LIFT_SQL,
    "finding_fee_savings": findings.FINDING_FEE_SAVINGS_SQL,
    "finding_best_vehicles": findings.FINDING_BEST_VEHICLES_SQL,
    "finding_top_cuisines": findings.FINDING_TOP_CUISINES_SQL,
    "finding_busiest_day": findings.FINDING_BUSIEST_DAY_SQL,
    "finding_weekend_share": findings.FINDING_WEEKEND_SHARE_SQL,
    "finding_loyal_customers": findings.FINDING_LOYAL_CUSTOMERS_SQL,
    "finding_top_issue": findings.FINDING_TOP_ISSUE_SQL,
    "impute_zero": curation.IMPUTE_ZERO_SQL,
    "impute_mean": curation.IMPUTE_MEAN_SQL,
    "impute_unknown": curation.IMPUTE_UNKNOWN_SQL,
    "order_calendar_parts": curation.ORDER_CALENDAR_PARTS_SQL,
    "delivery_lateness": curation.DELIVERY_LATENESS_SQL,
    "restaurant_rollup": curation.RESTAURANT_ROLLUP_SQL,
    "customer_rollup": curation.CUSTOMER_ROLLUP_SQL,
    "customer_recency": curation.CUSTOMER_RECENCY_SQL,
    "order_delivery_facts": curation.ORDER_DELIVERY_FACTS_SQL,
    "order_lines_enriched": curation.ORDER_LINES_ENRICHED_SQL,
    "restaurant_menu_lists": curation.RESTAURANT_MENU_LISTS_SQL,
    "conform_schemas": curation.CONFORM_SCHEMAS_SQL,
    "basket_subtotal": pricing.BASKET_SUBTOTAL_SQL,
    "delivery_fee_schedule": pricing.DELIVERY_FEE_SCHEDULE_SQL,
    "order_total_check": pricing.ORDER_TOTAL_CHECK_SQL,
    "meal_period_labels": pricing.MEAL_PERIOD_LABELS_SQL,
    "delivery_eta": pricing.DELIVERY_ETA_SQL,
    "table_row_counts": audits.TABLE_ROW_COUNTS_SQL,
    "audit_primary_keys": audits.AUDIT_PRIMARY_KEYS_SQL,
    "audit_not_null": audits.AUDIT_NOT_NULL_SQL,
    "audit_foreign_keys": audits.AUDIT_FOREIGN_KEYS_SQL,
    "restaurant_affinity_topk": analytics.RESTAURANT_AFFINITY_TOPK_SQL,
    "curate_delivery_tables": batch.CURATE_DELIVERY_TABLES_SQL,
    "publish_curated_tables": batch.PUBLISH_CURATED_TABLES_SQL,
    "export_raw_csv": batch.EXPORT_RAW_CSV_SQL,
    "database_roundtrip": batch.DATABASE_ROUNDTRIP_SQL,
    "report_suite": batch.REPORT_SUITE_SQL,
    "curated_sql_query": batch.CATEGORY_SALES_SQL,
    "cohort_retention": analytics.COHORT_RETENTION_SQL,
    "sliced_segment_mix": dashboard.SLICED_SEGMENT_MIX_SQL,
    "items_bought_together": baskets.ITEMS_BOUGHT_TOGETHER_SQL,
    "revenue_cube": cubes.REVENUE_CUBE_SQL,
    "peak_parallel_deliveries": workload.PEAK_PARALLEL_DELIVERIES_SQL,
    "delivery_coverage_map": coverage.DELIVERY_COVERAGE_MAP_SQL,
    "orders_as_of": history.ORDERS_AS_OF_SQL,
    "constrained_load": warehouse.CONSTRAINED_LOAD_SQL,
    "star_schema_load": warehouse.STAR_SCHEMA_LOAD_SQL,
    "customer_identities": identities.CUSTOMER_IDENTITIES_SQL,
    "shared_trips": trips.SHARED_TRIPS_SQL,
    "app_sessions_stream": sessions.APP_SESSIONS_STREAM_SQL,
    "order_feed_ingest": feeds.ORDER_FEED_INGEST_SQL,
    "hourly_orders_stream": feeds.HOURLY_ORDERS_STREAM_SQL,
    "live_kpis_stream": feeds.LIVE_KPIS_STREAM_SQL,
    "delivery_feed_ingest": feeds.DELIVERY_FEED_INGEST_SQL,
    "late_delivery_alerts_stream": feeds.LATE_DELIVERY_ALERTS_STREAM_SQL,
}

# Results whose order is part of the answer.
ORDERED = {
    "peak_hours", "delivery_time_by_area", "popular_restaurants", "customer_retention", "driver_performance",
    "popular_cuisines", "weekly_trends", "delivery_issues", "distinct_cuisines", "sliced_monthly_trends",
    "sliced_peak_hours", "sliced_weekly_patterns", "sliced_price_ranges", "sliced_popular_restaurants",
    "sliced_popular_cuisines", "sliced_area_delivery", "sliced_driver_performance", "sliced_delivery_issues",
    "top_three_hours", "area_hour_heatmap", "segment_dashpass_mix",
}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql(spark, name, data):
    root = data_dir(data)
    got = spark_rows(getattr(jobs, name)(spark, root))
    want = rows_of(duckdb_result(root, CASES[name]))
    assert_same_rows(got, want, ordered=name in ORDERED)
