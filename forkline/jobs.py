"""Ready-to-run jobs: each takes a session and the folder holding the raw
tables (one ``<table>.parquet`` per table) and returns a DataFrame.

Queries return lazy plans.  Jobs that write (curation, publishing, exports,
database copies, streams) or train a model do that work first and return a
DataFrame describing or reading back the result.  Output and state of those
jobs go to fresh folders under the session's shared folder
(``spark.checkpoint.dir``).

These are the entry points a scheduler or notebook calls.  Parameters take
their documented defaults; call the underlying plan functions directly to
change them (another slice, another as-of time, another k).
"""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import DataFrame, SparkSession

from forkline.operators import audits, identities
from forkline.plans import analytics as A
from forkline.plans import baskets, coverage, cubes, forecast, history, segments, sharing, trips, warehouse, workload
from forkline.plans import charts as C
from forkline.plans import curation as U
from forkline.plans import dashboard as D
from forkline.plans import findings as I
from forkline.plans import pricing as P
from forkline.plans import reports as R
from forkline.plans import batch as L
from forkline.schemas import RAW_TABLES
from forkline.session import job_dir, run_dir
from forkline.sources import csv as csv_io
from forkline.sources import jdbc
from forkline.sources.snapshots import SnapshotTable
from forkline.sources.table_sets import TableSet
from forkline.sources.tables import Tables, read_table
from forkline.streaming import feeds as S
from forkline.streaming import sessions


log = logging.getLogger(__name__)


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# ------------------------------------------------------------- reports

def peak_hours(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders per hour of day with mean order value and revenue, busiest hour first (ties
    by hour)."""
    return R.peak_hours(_t(spark, root).food_orders)


def delivery_time_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Delivery count, mean duration, mean delay and late percentage per area of the delivering
    restaurant, slowest area first."""
    t = _t(spark, root)
    return R.delivery_time_by_area(t.deliveries, t.food_orders, t.restaurants)


def popular_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """The restaurants with most completed orders (top 20 by default) with revenue, mean order value
    and tips; null tips count as the mean tip."""
    t = _t(spark, root)
    return R.popular_restaurants(t.food_orders, t.restaurants)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per segment: customers, mean orders, mean spend, mean lifetime of customers with orders, and
    the percent active in the last 30 days; highest mean spend first."""
    t = _t(spark, root)
    return R.customer_retention(t.customers, t.food_orders)


def subscription_impact(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers against non-subscribers (and unknown membership) on completed orders: customers,
    orders per customer, order value, delivery fee and revenue."""
    t = _t(spark, root)
    return R.subscription_impact(t.food_orders, t.customers)


def driver_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle type: drivers, deliveries, deliveries per driver, mean duration, mean rating and
    late percentage; fastest first."""
    t = _t(spark, root)
    return R.driver_performance(t.deliveries, t.drivers)


def popular_cuisines(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders, revenue, mean order value and restaurant count per cuisine, busiest first."""
    t = _t(spark, root)
    return R.popular_cuisines(t.food_orders, t.restaurants)


def weekly_trends(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders, mean order value and revenue per weekday label."""
    return R.weekly_trends(_t(spark, root).food_orders)


def delivery_issues(spark: SparkSession, root: str) -> DataFrame:
    """Count of deliveries per reported issue, with mean rating and delay."""
    return R.delivery_issues(_t(spark, root).deliveries)


def customer_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Customers grouped by order-count bucket with mean order value and mean spend; customers
    without orders fall in `20+ orders`."""
    t = _t(spark, root)
    return R.customer_frequency(t.customers, t.food_orders)


def area_hour_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders and revenue per restaurant area and hour of day."""
    t = _t(spark, root)
    return R.area_hour_heatmap(t.food_orders, t.restaurants)


def segment_dashpass_mix(spark: SparkSession, root: str) -> DataFrame:
    """Customers, ordering customers, completed orders and revenue per segment and subscription flag."""
    t = _t(spark, root)
    return R.segment_dashpass_mix(t.customers, t.food_orders)


# ----------------------------------------------------------- dashboard

def distinct_cuisines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cuisine values of all restaurants (null shown as Unknown), ascending: the choices of
    the cuisine filter."""
    return D.distinct_cuisines(_t(spark, root).restaurants)


def order_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest order placement time over all rows."""
    return D.order_date_range(_t(spark, root).food_orders)


def slice_orders(spark: SparkSession, root: str) -> DataFrame:
    """The current orders (any status) of a slice."""
    t = _t(spark, root)
    return D.slice_orders(t.food_orders, t.restaurants)


def sliced_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of the completed orders of a slice, each order counted once per delivery row
    (once when it has none): orders, customers, revenue, mean order value, mean delivery time, late
    percent."""
    t = _t(spark, root)
    return D.sliced_kpis(t.food_orders, t.restaurants, t.deliveries)


def sliced_monthly_trends(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders, revenue and mean order value per month of a slice."""
    t = _t(spark, root)
    return D.sliced_monthly_trends(t.food_orders, t.restaurants)


def sliced_peak_hours(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders and mean order value per hour of day of a slice."""
    t = _t(spark, root)
    return D.sliced_peak_hours(t.food_orders, t.restaurants)


def sliced_weekly_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders and mean order value per stored weekday label of a slice, Monday to Sunday,
    other labels first."""
    t = _t(spark, root)
    return D.sliced_weekly_patterns(t.food_orders, t.restaurants)


def sliced_price_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue, mean order value, restaurants and mean tip per price tier of a slice,
    cheapest first (other labels first)."""
    t = _t(spark, root)
    return D.sliced_price_ranges(t.food_orders, t.restaurants)


def sliced_popular_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """The restaurants with most completed orders of a slice (top 15), with revenue and tips; not
    rounded."""
    t = _t(spark, root)
    return D.sliced_popular_restaurants(t.food_orders, t.restaurants)


def sliced_popular_cuisines(spark: SparkSession, root: str) -> DataFrame:
    """The cuisines with most completed orders of a slice (top 15), with revenue and restaurant
    counts; not rounded."""
    t = _t(spark, root)
    return D.sliced_popular_cuisines(t.food_orders, t.restaurants)


def sliced_area_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Delivery measures per restaurant area for completed orders of a slice, rounded, slowest
    first."""
    t = _t(spark, root)
    return D.sliced_area_delivery(t.food_orders, t.restaurants, t.deliveries)


def sliced_driver_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle type delivery figures for the orders of a slice (any status), rounded, fastest
    first. Missing ratings count as the mean rating of all deliveries, not only the slice's."""
    t = _t(spark, root)
    return D.sliced_driver_performance(t.food_orders, t.restaurants, t.deliveries, t.drivers)


def sliced_delivery_issues(spark: SparkSession, root: str) -> DataFrame:
    """Issue counts with mean rating and delay for deliveries of the orders of a slice (any status),
    rounded, commonest first."""
    t = _t(spark, root)
    return D.sliced_delivery_issues(t.food_orders, t.restaurants, t.deliveries)


def price_range_share(spark: SparkSession, root: str) -> DataFrame:
    """Each price tier's share of the completed orders of a slice."""
    t = _t(spark, root)
    return D.price_range_share(t.food_orders, t.restaurants)


def cuisine_share_top15(spark: SparkSession, root: str) -> DataFrame:
    """Each leading cuisine's share of the orders of the top 15 cuisines."""
    t = _t(spark, root)
    return D.cuisine_share_top15(t.food_orders, t.restaurants)


def restaurant_detail_table(spark: SparkSession, root: str) -> DataFrame:
    """Display table of the leading restaurants of a slice: rating as `4.4★` and money as
    `$1,234.50`."""
    t = _t(spark, root)
    return D.restaurant_detail_table(t.food_orders, t.restaurants)


# -------------------------------------------------------------- charts

def subscription_scaled_counts(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber and non-subscriber customer and order counts, each also as a percent of the
    largest count in either column."""
    t = _t(spark, root)
    return C.subscription_scaled_counts(t.food_orders, t.customers)


def top_three_hours(spark: SparkSession, root: str) -> DataFrame:
    """The busiest hours of completed orders (top 3) with 12-hour labels."""
    return C.top_three_hours(_t(spark, root).food_orders)


def area_lateness_bands(spark: SparkSession, root: str) -> DataFrame:
    """Colour band per area from its late percentage: red above 20, orange above 10, else green."""
    t = _t(spark, root)
    return C.area_lateness_bands(t.deliveries, t.food_orders, t.restaurants)


# ------------------------------------------------------------ findings

def finding_peak_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hour with most completed orders and hour with the highest mean value."""
    return I.finding_peak_hours(_t(spark, root).food_orders)


def finding_meal_share(spark: SparkSession, root: str) -> DataFrame:
    """Share (0 to 1) of completed orders placed in lunch and dinner hours, from the hourly counts."""
    return I.finding_meal_share(_t(spark, root).food_orders)


def finding_area_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Areas with the fastest and slowest mean delivery time."""
    t = _t(spark, root)
    return I.finding_area_extremes(t.deliveries, t.food_orders, t.restaurants)


def finding_late_rate(spark: SparkSession, root: str) -> DataFrame:
    """Plain mean of the areas' late percentages (each area counts once)."""
    t = _t(spark, root)
    return I.finding_late_rate(t.deliveries, t.food_orders, t.restaurants)


def finding_top_restaurant(spark: SparkSession, root: str) -> DataFrame:
    """The restaurant with most completed orders (ties by id), with cuisine, order count and
    revenue; one row of nulls when there is none."""
    t = _t(spark, root)
    return I.finding_top_restaurant(t.food_orders, t.restaurants)


def finding_restaurant_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean completed-order count of the leading restaurants (top 20)."""
    t = _t(spark, root)
    return I.finding_restaurant_mean(t.food_orders, t.restaurants)


def finding_segment_contrast(spark: SparkSession, root: str) -> DataFrame:
    """Mean orders and spend of VIP customers beside New customers."""
    t = _t(spark, root)
    return I.finding_segment_contrast(t.customers, t.food_orders)


def finding_active_rate(spark: SparkSession, root: str) -> DataFrame:
    """Plain mean of the segments' 30-day active percentages."""
    t = _t(spark, root)
    return I.finding_active_rate(t.customers, t.food_orders)


def finding_subscription_lift(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber orders per customer over non-subscriber, minus 1, and the difference in mean order
    value; the unknown-membership group is ignored."""
    t = _t(spark, root)
    return I.finding_subscription_lift(t.food_orders, t.customers)


def finding_fee_savings(spark: SparkSession, root: str) -> DataFrame:
    """Mean delivery fee of non-subscribers minus that of subscribers."""
    t = _t(spark, root)
    return I.finding_fee_savings(t.food_orders, t.customers)


def finding_best_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle type with the fastest mean delivery and the best mean rating."""
    t = _t(spark, root)
    return I.finding_best_vehicles(t.deliveries, t.drivers)


def finding_top_cuisines(spark: SparkSession, root: str) -> DataFrame:
    """Most ordered cuisine with its order and restaurant counts, and the cuisine with the highest
    mean order value."""
    t = _t(spark, root)
    return I.finding_top_cuisines(t.food_orders, t.restaurants)


def finding_busiest_day(spark: SparkSession, root: str) -> DataFrame:
    """Weekday label with most completed orders and the one with the highest mean order value."""
    return I.finding_busiest_day(_t(spark, root).food_orders)


def finding_weekend_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of completed orders whose stored weekday label is a weekend day, from the weekday
    counts (an Unknown label counts as not weekend)."""
    return I.finding_weekend_share(_t(spark, root).food_orders)


def finding_loyal_customers(spark: SparkSession, root: str) -> DataFrame:
    """Size, mean spend and mean order value of the top order-count bucket (which also holds
    customers who never ordered)."""
    t = _t(spark, root)
    return I.finding_loyal_customers(t.customers, t.food_orders)


def finding_top_issue(spark: SparkSession, root: str) -> DataFrame:
    """Most common delivery issue with its count and mean rating."""
    return I.finding_top_issue(_t(spark, root).deliveries)


def findings_report(spark: SparkSession, root: str) -> DataFrame:
    """The eighteen headline findings as (position, topic, text) rows."""
    return I.findings_report(_t(spark, root))


# ------------------------------------------------ cleaning and enrichment

def impute_zero(spark: SparkSession, root: str) -> DataFrame:
    """Every order row with missing subtotal, delivery fee and total as 0."""
    return U.impute_zero(_t(spark, root).food_orders)


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Filled customer ratings of distinct deliveries and filled tips of current orders, as (source,
    row_id, value) rows."""
    t = _t(spark, root)
    return U.impute_mean(t.deliveries, t.food_orders)


def impute_unknown(spark: SparkSession, root: str) -> DataFrame:
    """Restaurant text columns with null shown as `Unknown`."""
    return U.impute_unknown(_t(spark, root).restaurants)


def order_calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Year, month, day, hour, minute and weekend flag of every order row."""
    return U.order_calendar_parts(_t(spark, root).food_orders)


def delivery_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Signed delay in minutes and late flag of every delivery row."""
    return U.delivery_lateness(_t(spark, root).deliveries)


def restaurant_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per restaurant: order count, mean order value, mean tip and total tips over its current
    orders of every status (zeros without orders)."""
    t = _t(spark, root)
    return U.restaurant_rollup(t.restaurants, t.food_orders)


def customer_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct customer: order count, total and mean spend, first and last order time over
    current orders of every status."""
    t = _t(spark, root)
    return U.customer_rollup(t.customers, t.food_orders)


def customer_recency(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct customer: whole days since the last order at `as_of` and whole days between
    first and last order (null without orders)."""
    t = _t(spark, root)
    return U.customer_recency(t.customers, t.food_orders)


def order_delivery_facts(spark: SparkSession, root: str) -> DataFrame:
    """Each current order with its restaurant's area and cuisine and each of its deliveries (one row
    per delivery; one row with null delivery columns when it has none)."""
    t = _t(spark, root)
    return U.order_delivery_facts(t.food_orders, t.deliveries, t.restaurants)


def order_lines_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Distinct basket lines with their menu item and restaurant attributes (null when the item or
    restaurant is unknown)."""
    t = _t(spark, root)
    return U.order_lines_enriched(t.order_items, t.menu_items, t.restaurants)


def restaurant_menu_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per restaurant_id of the menu (known or not): its distinct item ids, sorted, and their
    number."""
    return U.restaurant_menu_lists(_t(spark, root).menu_items)


def conform_schemas(spark: SparkSession, root: str) -> DataFrame:
    """The order feed cast to the declared orders schema."""
    return U.conform_schemas(_t(spark, root).food_orders)


# ----------------------------------------------------------- pricing audits

def basket_subtotal(spark: SparkSession, root: str) -> DataFrame:
    """Per current order: line count and sum of line prices of its distinct basket lines beside the
    recorded subtotal, and whether they agree."""
    t = _t(spark, root)
    return P.basket_subtotal(t.order_items, t.food_orders)


def delivery_fee_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Per current order: the fee the schedule asks for beside the recorded delivery fee, and
    whether they agree."""
    t = _t(spark, root)
    return P.delivery_fee_schedule(t.food_orders, t.customers, t.restaurants)


def order_total_check(spark: SparkSession, root: str) -> DataFrame:
    """Per current order: tax and total recomputed from their parts, whether the recorded total
    agrees, and whether the promotion follows the rule."""
    return P.order_total_check(_t(spark, root).food_orders)


def meal_period_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per current order: meal period from the hour of placement beside the recorded meal_time, and
    whether they agree (null when none recorded)."""
    return P.meal_period_labels(_t(spark, root).food_orders)


def delivery_eta(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct delivery of a known order: the estimate the rule gives and the gap, in minutes,
    from it to the recorded estimate."""
    t = _t(spark, root)
    return P.delivery_eta(t.deliveries, t.food_orders)


# ------------------------------------------------------- integrity audits

def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each raw table, repeats and versions included."""
    return audits.table_row_counts(_t(spark, root))


def audit_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per table: rows, rows with a null key, and rows with a non-null key beyond the number of
    distinct non-null keys (repeats and versions)."""
    return audits.audit_primary_keys(_t(spark, root))


def audit_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Per table: rows (repeats included) whose required name is null."""
    return audits.audit_not_null(_t(spark, root))


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per relation `child.column`: rows pointing at no parent row."""
    return audits.audit_foreign_keys(_t(spark, root))


# ------------------------------------------------ approximate and matching

def approx_monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers with completed orders per month."""
    return A.approx_monthly_active_customers(_t(spark, root).food_orders)


def delivery_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per restaurant area: exact delivery count and approximate median and 90th percentile of
    delivery duration."""
    t = _t(spark, root)
    return A.delivery_time_quantiles(t.deliveries, t.food_orders, t.restaurants)


def restaurant_affinity_topk(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's k best restaurants by affinity score."""
    t = _t(spark, root)
    return A.restaurant_affinity_topk(t.customers, t.restaurants)


def weighted_driver_assignment(spark: SparkSession, root: str) -> DataFrame:
    """One driver per completed order, drawn by weekly-delivery weight."""
    t = _t(spark, root)
    return A.weighted_driver_assignment(t.food_orders, t.drivers, seed=42)


# ------------------------------------------------------------- batch jobs

def curate_delivery_tables(spark: SparkSession, root: str) -> DataFrame:
    """Curate the raw tables into a fresh folder under the shared folder."""
    return L.curate_delivery_tables(spark, root, run_dir(spark, "curated"))


def publish_curated_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish the raw tables as curated snapshots (orders by year and month) and report the rows
    read back."""
    return L.publish_curated_tables(spark, _t(spark, root), run_dir(spark, "published"))


def export_raw_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write each raw table as CSV with a header and report the rows written."""
    return csv_io.export_raw_csv(_t(spark, root), run_dir(spark, "csv_export"))


def database_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Round trip through an embedded in-memory database private to this
    process (no server, no port)."""
    import uuid

    url = f"jdbc:derby:memory:forkline_{uuid.uuid4().hex};create=true"
    _, report = jdbc.database_roundtrip(
        spark, _t(spark, root), url, RAW_TABLES, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    )
    return report


def report_suite(spark: SparkSession, root: str) -> DataFrame:
    """Run the ten whole-history reports as one job, store each under its name, and report the rows
    stored.

    The reports apply the curation rules themselves (latest versions,
    imputation), so raw and curated tables give the same results; pass
    ``batch.curated_tables(...)`` to ``batch.stored_reports`` to run
    them over published curated tables instead."""
    return L.report_counts(L.stored_reports(_t(spark, root), run_dir(spark, "report_suite")))


def report_results(spark: SparkSession, root: str) -> DataFrame:
    """The ten whole-history reports as one table of values: a row per report, report row and
    column."""
    return L.figures(L.stored_reports(_t(spark, root), run_dir(spark, "report_results")), "report")


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The figures of one dashboard refresh: filter domains, KPI cards and one tab."""
    return L.dashboard_refresh_figures(_t(spark, root), run_dir(spark, "dashboard_refresh"))


def dashboard_figures(spark: SparkSession, root: str) -> DataFrame:
    """All figures the dashboard opens with: KPI cards and every tab, over the whole history."""
    return L.dashboard_figures(_t(spark, root), run_dir(spark, "dashboard_figures"))


def _curated(spark: SparkSession, root: str) -> str:
    folder = run_dir(spark, "curated")
    L.curate_delivery_tables(spark, root, folder)
    return folder


def adhoc_sql(spark: SparkSession, root: str) -> DataFrame:
    """An analyst query in Spark SQL over the curated tables: orders and revenue per payment method
    and status."""
    return L.run_curated_sql(spark, _curated(spark, root), L.PAYMENT_MIX_SQL, {"start": "2023-01-01"})


def curated_sql_query(spark: SparkSession, root: str, query: str = L.CATEGORY_SALES_QUERY) -> DataFrame:
    """Any SQL text over the curated tables; by default orders, units and sales per menu category."""
    return L.run_curated_sql(spark, _curated(spark, root), query)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of the customers who first ordered in a month that order again in each later month."""
    return A.cohort_retention(_t(spark, root).food_orders)


def sliced_segment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Customers, their share, orders and revenue per customer segment within a slice."""
    t = _t(spark, root)
    return D.sliced_segment_mix(t.food_orders, t.restaurants, t.customers)


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """How many completed orders hold both of two menu items, for every pair that shares an order."""
    t = _t(spark, root)
    return baskets.items_bought_together(t.order_items, t.food_orders, t.menu_items)


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders, customers and revenue by area, cuisine and month, with every subtotal."""
    t = _t(spark, root)
    return cubes.revenue_cube(t.food_orders, t.restaurants)


def peak_parallel_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Most deliveries under way at once per restaurant area and hour, and when."""
    t = _t(spark, root)
    return workload.peak_parallel_deliveries(t.deliveries, t.food_orders, t.restaurants)


def delivery_coverage_map(spark: SparkSession, root: str) -> DataFrame:
    """Customers, their mean distance to the nearest restaurant, deliveries and late share per map cell."""
    t = _t(spark, root)
    return coverage.delivery_coverage_map(t.customers, t.restaurants, t.food_orders, t.deliveries)


def orders_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales as they were known at the start of each month.

    Stores every order version with the span in which it was current, and
    answers from that table."""
    versions = SnapshotTable(spark, job_dir(spark, "order_versions"))
    versions.publish(history.order_versions(_t(spark, root).food_orders))
    return history.monthly_sales_as_of(versions.read())


def constrained_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw tables under their declared constraints; returns each refused row with the
    constraint it breaks."""
    return warehouse.constrained_load(_t(spark, root), TableSet(spark, job_dir(spark, "constrained_tables")))


def star_schema_load(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored star schema and return its fact table of orders."""
    return warehouse.star_schema_load(_t(spark, root), TableSet(spark, job_dir(spark, "star_schema")))


def customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """Which sign-ups come from the same person, however email and phone are written."""
    return identities.customer_identities(read_table(spark, root, "signups"))


def shared_trips(spark: SparkSession, root: str) -> DataFrame:
    """Per restaurant, how many completed orders one driver could have delivered with another."""
    t = _t(spark, root)
    return trips.shared_trips(t.food_orders, t.customers)


def behaviour_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every ordering customer in one of five groups of like ordering, beside the stored segment."""
    t = _t(spark, root)
    return segments.behaviour_segments(t.food_orders, t.customers)


def share_safe_copy(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Replace the stored copy of all tables that hides customers and drivers; returns its customers.

    Pass a ``secret`` to get the same stand-ins in every run; without one, each run draws its own."""
    store = TableSet(spark, job_dir(spark, "share_safe_copy"))
    return sharing.share_safe_copy(_t(spark, root), store, secret or secrets.token_hex(32))


# -------------------------------------------------------------- streaming
# The raw folder doubles as the landing folder of each feed: the stream
# picks up the feed's file(s) and drains them (available-now trigger).

def _stream_dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    base = run_dir(spark, job)
    return f"{base}/output", f"{base}/checkpoint"


def order_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Keep a current-orders table (latest version per order) up to date from the order change feed;
    returns the table once the feed is drained."""
    out, ckpt = _stream_dirs(spark, "order_feed_ingest")
    return S.order_feed_ingest(spark, S.Feed(root, "food_orders.parquet"), out, ckpt)


def hourly_orders_stream(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders placed per clock hour, from the order change feed."""
    out, ckpt = _stream_dirs(spark, "hourly_orders_stream")
    return S.hourly_orders_stream(spark, S.Feed(root, "food_orders.parquet"), out, ckpt)


def live_kpis_stream(spark: SparkSession, root: str) -> DataFrame:
    """Daily completed orders, customers and revenue kept current as order versions arrive."""
    out, ckpt = _stream_dirs(spark, "live_kpis_stream")
    return S.live_kpis_stream(spark, S.Feed(root, "food_orders.parquet"), f"{out}/orders", f"{out}/kpis", ckpt)


def delivery_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land each delivery once, with its delay in minutes and late flag."""
    out, ckpt = _stream_dirs(spark, "delivery_feed_ingest")
    return S.delivery_feed_ingest(spark, S.Feed(root, "deliveries.parquet"), out, ckpt)


def late_delivery_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """One alert per late delivery, with the order's restaurant and area."""
    out, ckpt = _stream_dirs(spark, "late_delivery_alerts_stream")
    return S.late_delivery_alerts_stream(
        spark, S.Feed(root, "deliveries.parquet"),
        lambda: _t(spark, root).food_orders, lambda: _t(spark, root).restaurants, out, ckpt,
    )


def app_sessions_stream(spark: SparkSession, root: str) -> DataFrame:
    """Visits of the app's users, grouped from their events as they arrive."""
    out, ckpt = _stream_dirs(spark, "app_sessions_stream")
    return sessions.app_sessions_stream(spark, S.Feed(root, "events.parquet"), out, ckpt)


# ----------------------------------------------------------------- models

def _report_errors(spark: SparkSession, job: str, errors: DataFrame) -> None:
    """Log a model's held-out error and store it under the job's shared folder."""
    found = errors.collect()
    log.info("%s: %s", job, found[0].asDict())
    spark.createDataFrame(found, errors.schema).coalesce(1).write.json(f"{run_dir(spark, job)}/errors")


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Orders expected per area and hour of the two months after October 2023.

    Logs and stores the forecast's error beside that of always predicting the past mean."""
    t = _t(spark, root)
    expected = forecast.demand_forecast(t.food_orders, t.restaurants)
    _report_errors(spark, "demand_forecast", forecast.forecast_errors(expected, t.food_orders, t.restaurants))
    return expected


def demand_forecast_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared error of the hourly demand forecast beside that of always predicting the past mean."""
    t = _t(spark, root)
    expected = forecast.demand_forecast(t.food_orders, t.restaurants)
    return forecast.forecast_errors(expected, t.food_orders, t.restaurants)


def delivery_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the delivery-time model on orders placed before November 2023 and predict the duration
    of every delivery; logs and stores its held-out error."""
    t = _t(spark, root)
    predictions, errors = A.delivery_time_model(t.deliveries, t.food_orders, t.restaurants, t.drivers, t.customers)
    _report_errors(spark, "delivery_time_model", errors)
    return predictions


def delivery_time_model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Held-out mean absolute error of the delivery-time model beside that of predicting the
    training mean."""
    t = _t(spark, root)
    _, metrics = A.delivery_time_model(t.deliveries, t.food_orders, t.restaurants, t.drivers, t.customers)
    return metrics


def churn_model(spark: SparkSession, root: str) -> DataFrame:
    """Churn probability of every customer with orders at the end of the history, from a model
    trained where the outcome is known."""
    t = _t(spark, root)
    scores, _ = A.churn_model(t.customers, t.food_orders)
    return scores
