"""Results stay right when one restaurant, one customer and one menu item
each hold a third of the rows.

The skewed tables are made up for the test: a copy of the sf0.01 tables in
which every third order is moved to one restaurant and one customer, and
every third basket line to one item.
"""

import os
import tempfile

import duckdb
import pytest

from compare import RAW, assert_same_rows, data_dir, duckdb_result, rows_of, spark_rows
from forkline import jobs
from forkline.operators import audits
from forkline.plans import curation, dashboard, pricing, reports


@pytest.fixture(scope="module")
def skewed_root():
    src = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src}/{t}.parquet')")
    hot_r = con.execute("SELECT min(restaurant_id) FROM restaurants").fetchone()[0]
    hot_c = con.execute("SELECT min(customer_id) FROM customers").fetchone()[0]
    hot_i = con.execute("SELECT min(item_id) FROM menu_items").fetchone()[0]
    rewrites = {
        "food_orders": f"""SELECT * REPLACE (
              CASE WHEN hash(order_id) % 3 = 0 THEN '{hot_r}' ELSE restaurant_id END AS restaurant_id,
              CASE WHEN hash(order_id) % 3 = 0 THEN '{hot_c}' ELSE customer_id END AS customer_id)
            FROM food_orders""",
        "order_items": f"""SELECT * REPLACE (
              CASE WHEN hash(order_item_id) % 3 = 0 THEN '{hot_i}' ELSE item_id END AS item_id)
            FROM order_items""",
    }
    for t in RAW:
        query = rewrites.get(t, f"SELECT * FROM {t}")
        con.execute(f"COPY ({query}) TO '{os.path.join(out, t + '.parquet')}' (FORMAT PARQUET)")
    return out


CASES = {
    "popular_restaurants": reports.POPULAR_RESTAURANTS_SQL,
    "delivery_time_by_area": reports.DELIVERY_TIME_BY_AREA_SQL,
    "customer_retention": reports.CUSTOMER_RETENTION_SQL,
    "subscription_impact": reports.SUBSCRIPTION_IMPACT_SQL,
    "popular_cuisines": reports.POPULAR_CUISINES_SQL,
    "sliced_kpis": dashboard.SLICED_KPIS_SQL,
    "sliced_price_ranges": dashboard.SLICED_PRICE_RANGES_SQL,
    "restaurant_rollup": curation.RESTAURANT_ROLLUP_SQL,
    "customer_rollup": curation.CUSTOMER_ROLLUP_SQL,
    "order_delivery_facts": curation.ORDER_DELIVERY_FACTS_SQL,
    "order_lines_enriched": curation.ORDER_LINES_ENRICHED_SQL,
    "delivery_fee_schedule": pricing.DELIVERY_FEE_SCHEDULE_SQL,
    "audit_foreign_keys": audits.AUDIT_FOREIGN_KEYS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_hot_keys_give_the_same_answer(spark, skewed_root, name):
    got = spark_rows(getattr(jobs, name)(spark, skewed_root))
    want = rows_of(duckdb_result(skewed_root, CASES[name]))
    assert_same_rows(got, want)


SMALL_CLUSTER_SETTINGS = {
    # No broadcast, and skew thresholds scaled down to these small tables,
    # so that the plan takes the path it takes on large data.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("name", ["order_lines_enriched", "order_delivery_facts"])
def test_hot_join_keys_are_split(spark, skewed_root, name):
    saved = {k: spark.conf.get(k, None) for k in SMALL_CLUSTER_SETTINGS}
    try:
        for k, v in SMALL_CLUSTER_SETTINGS.items():
            spark.conf.set(k, v)
        df = getattr(jobs, name)(spark, skewed_root)
        rows = spark_rows(df)
        assert "SortMergeJoin(skew=true)" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert_same_rows(rows, rows_of(duckdb_result(skewed_root, CASES[name])))
