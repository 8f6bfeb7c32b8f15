"""Dashboard queries: filter domains, KPI cards and the sliced tabs.

Every sliced query takes the current orders through a :class:`Slice` first
and then reuses the aggregation code of the whole-history reports, so a tab
and its report can never disagree on what a measure means.  Measures shown
on cards and tabs are rounded half away from zero to two places; the
leaderboards (top restaurants, top cuisines) are not rounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions.labels import PRICE_TIERS, WEEKDAYS, domain_rank, month_label, or_unknown
from forkline.functions.measures import dec, dec_sum, ratio, round_half_away
from forkline.operators.enrichment import late_flag
from forkline.operators.slicing import ALL_CUISINES, Slice
from forkline.operators.versions import completed
from forkline.plans.common import (
    present,
    SQL_CURRENT_ORDERS,
    SQL_DISTINCT_DELIVERIES,
    SQL_MEAN_RATING,
    SQL_MEAN_TIP,
    customers_once,
    deliveries_once,
    filled,
    mean_rating,
    mean_tip,
    orders_now,
    sql_round2,
    sql_sum,
)
from forkline.plans.reports import (
    _popular_cuisines_sql,
    _popular_restaurants_sql,
    _sql_area_measures,
    _sql_issue_measures,
    _sql_vehicle_measures,
    _sql_weekday_rank,
    area_delivery,
    cuisine_leaders,
    hourly_orders,
    issue_summary,
    restaurant_leaders,
    vehicle_performance,
    weekday_orders,
)

DEFAULT_SLICE = Slice()

ORDER_COLUMNS = ["customer_id", "restaurant_id", "order_date", "day_of_week", "status", "total", "tip"]
PARTITION_COLUMNS = ["order_year", "order_month"]


def _rounded(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: round_half_away(c, 2) for c in columns})


def _sliced(food_orders: DataFrame, restaurants: DataFrame, sl: Slice, only_completed: bool = True):
    cols = ORDER_COLUMNS + [c for c in PARTITION_COLUMNS if c in food_orders.columns]
    cur = orders_now(food_orders, cols)
    picked = sl.apply(cur, restaurants)
    return (completed(picked) if only_completed else picked), cur


# ----------------------------------------------------------- filter domains

def distinct_cuisines(restaurants: DataFrame) -> DataFrame:
    """Distinct cuisine values of all restaurants (null shown as Unknown),
    ascending: the choices of the cuisine filter."""
    return present(restaurants.select(or_unknown("cuisine").alias("cuisine")).distinct(), "cuisine")


DISTINCT_CUISINES_SQL = "SELECT DISTINCT COALESCE(cuisine, 'Unknown') AS cuisine FROM restaurants ORDER BY cuisine"


def order_date_range(food_orders: DataFrame) -> DataFrame:
    """Earliest and latest order placement time over all rows."""
    return food_orders.agg(F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date"))


ORDER_DATE_RANGE_SQL = "SELECT MIN(order_date) AS min_date, MAX(order_date) AS max_date FROM food_orders"


def slice_orders(food_orders: DataFrame, restaurants: DataFrame, sl: Slice = DEFAULT_SLICE) -> DataFrame:
    """The current orders (any status) of a slice."""
    cols = ["restaurant_id", "order_date", "status"] + [c for c in PARTITION_COLUMNS if c in food_orders.columns]
    cur = orders_now(food_orders, cols)
    return sl.apply(cur, restaurants).select("order_id", "restaurant_id", "order_date", "status")


def _slice_sql(sl: Slice, body: str, status: str = "AND o.status = 'Completed'") -> str:
    return body.replace("{SLICE}", f"{sl.sql_where('o')} {status}")


SLICE_ORDERS_SQL = f"""
WITH {SQL_CURRENT_ORDERS}
SELECT o.order_id, o.restaurant_id, o.order_date, o.status FROM cur o WHERE {DEFAULT_SLICE.sql_where('o')}
"""


# --------------------------------------------------------------- KPI cards

def sliced_kpis(
    food_orders: DataFrame, restaurants: DataFrame, deliveries: DataFrame, sl: Slice = DEFAULT_SLICE
) -> DataFrame:
    """Headline figures of the completed orders of a slice, each order
    counted once per delivery row (once when it has none): orders,
    customers, revenue, mean order value, mean delivery time, late percent.

    Deliveries are first reduced to one row per order, so the two distinct
    counts need no row expansion and each order is weighted by its number
    of delivery rows.
    """
    orders, _ = _sliced(food_orders, restaurants, sl)
    dlv = deliveries_once(
        deliveries,
        ["delivery_id", "order_id", "estimated_delivery_time", "actual_delivery_time", "delivery_duration_minutes"],
    )
    per_order = dlv.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("m"),
        dec_sum("delivery_duration_minutes").alias("dur_dec"),
        F.count("delivery_duration_minutes").alias("dur_n"),
        F.count_if(late_flag(F.col("delay_us"))).alias("late_n"),
    )
    j = orders.join(per_order, "order_id", "left")
    rows = F.greatest(F.coalesce(F.col("m"), F.lit(0)), F.lit(1)).cast("bigint")
    agg = j.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.sum(rows).alias("rows"),
        F.sum(dec(F.coalesce(F.col("total"), F.lit(0.0))) * rows).alias("total_dec"),
        F.sum("dur_dec").alias("dur_dec"),
        F.sum("dur_n").alias("dur_n"),
        F.sum("late_n").alias("late_n"),
    )
    out = agg.select(
        "total_orders",
        "total_customers",
        F.col("total_dec").cast("double").alias("total_revenue"),
        ratio(F.col("total_dec"), F.col("rows")).alias("avg_order_value"),
        ratio(F.col("dur_dec"), F.col("dur_n")).alias("avg_delivery_time"),
        F.try_divide(F.col("late_n").cast("double") * 100.0, F.col("rows")).alias("late_percentage"),
    )
    return _rounded(out, ["total_revenue", "avg_order_value", "avg_delivery_time", "late_percentage"])


SLICED_KPIS_SQL = _slice_sql(DEFAULT_SLICE, f"""
WITH {SQL_CURRENT_ORDERS}, {SQL_DISTINCT_DELIVERIES},
j AS (SELECT o.order_id, o.customer_id, COALESCE(o.total, 0.0) AS total, d.delivery_duration_minutes, d.delay_us
  FROM cur o LEFT JOIN dlv d ON o.order_id = d.order_id WHERE {{SLICE}}),
a AS (SELECT COUNT(DISTINCT order_id) AS total_orders, COUNT(DISTINCT customer_id) AS total_customers,
  {sql_sum('total')} AS total_revenue, {sql_sum('total')} / COUNT(*) AS avg_order_value,
  {sql_sum('delivery_duration_minutes')} / COUNT(delivery_duration_minutes) AS avg_delivery_time,
  CAST(COUNT(*) FILTER (WHERE delay_us > 300000000) AS DOUBLE) * 100.0 / COUNT(*) AS late_percentage FROM j)
SELECT total_orders, total_customers, {sql_round2('total_revenue')} AS total_revenue,
  {sql_round2('avg_order_value')} AS avg_order_value, {sql_round2('avg_delivery_time')} AS avg_delivery_time,
  {sql_round2('late_percentage')} AS late_percentage FROM a
""")


# ------------------------------------------------------------- trend tabs

def sliced_monthly_trends(food_orders: DataFrame, restaurants: DataFrame, sl: Slice = DEFAULT_SLICE) -> DataFrame:
    """Completed orders, revenue and mean order value per month of a slice."""
    orders, _ = _sliced(food_orders, restaurants, sl)
    agg = orders.groupBy(month_label("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        dec_sum(F.coalesce(F.col("total"), F.lit(0.0))).alias("total_dec"),
    )
    out = agg.select(
        "month",
        "order_count",
        F.col("total_dec").cast("double").alias("total_revenue"),
        ratio(F.col("total_dec"), F.col("order_count")).alias("avg_order_value"),
    )
    return present(_rounded(out, ["total_revenue", "avg_order_value"]), "month")


SLICED_MONTHLY_TRENDS_SQL = _slice_sql(DEFAULT_SLICE, f"""
WITH {SQL_CURRENT_ORDERS},
a AS (SELECT strftime(o.order_date, '%Y-%m') AS month, COUNT(*) AS order_count,
  {sql_sum('COALESCE(o.total, 0.0)')} AS total_revenue, {sql_sum('COALESCE(o.total, 0.0)')} / COUNT(*) AS avg_order_value
  FROM cur o WHERE {{SLICE}} GROUP BY 1)
SELECT month, order_count, {sql_round2('total_revenue')} AS total_revenue,
  {sql_round2('avg_order_value')} AS avg_order_value FROM a ORDER BY month
""")


def sliced_peak_hours(food_orders: DataFrame, restaurants: DataFrame, sl: Slice = DEFAULT_SLICE) -> DataFrame:
    """Completed orders and mean order value per hour of day of a slice."""
    orders, _ = _sliced(food_orders, restaurants, sl)
    out = hourly_orders(orders).select("order_hour", "order_count", "avg_order_value")
    return present(_rounded(out, ["avg_order_value"]), "order_hour")


SLICED_PEAK_HOURS_SQL = _slice_sql(DEFAULT_SLICE, f"""
WITH {SQL_CURRENT_ORDERS},
a AS (SELECT CAST(hour(o.order_date) AS INTEGER) AS order_hour, COUNT(*) AS order_count,
  {sql_sum('COALESCE(o.total, 0.0)')} / COUNT(*) AS avg_order_value FROM cur o WHERE {{SLICE}} GROUP BY 1)
SELECT order_hour, order_count, {sql_round2('avg_order_value')} AS avg_order_value FROM a ORDER BY order_hour
""")


def sliced_weekly_patterns(food_orders: DataFrame, restaurants: DataFrame, sl: Slice = DEFAULT_SLICE) -> DataFrame:
    """Completed orders and mean order value per stored weekday label of a
    slice, Monday to Sunday, other labels first."""
    orders, _ = _sliced(food_orders, restaurants, sl)
    out = weekday_orders(orders).select("day_of_week", "order_count", "avg_order_value")
    return present(_rounded(out, ["avg_order_value"]), domain_rank("day_of_week", WEEKDAYS), "day_of_week")


SLICED_WEEKLY_PATTERNS_SQL = _slice_sql(DEFAULT_SLICE, f"""
WITH {SQL_CURRENT_ORDERS},
a AS (SELECT COALESCE(o.day_of_week, 'Unknown') AS day_of_week, COUNT(*) AS order_count,
  {sql_sum('COALESCE(o.total, 0.0)')} / COUNT(*) AS avg_order_value FROM cur o WHERE {{SLICE}} GROUP BY 1)
SELECT day_of_week, order_count, {sql_round2('avg_order_value')} AS avg_order_value FROM a
ORDER BY {_sql_weekday_rank('day_of_week')}, day_of_week
""")


def sliced_price_ranges(food_orders: DataFrame, restaurants: DataFrame, sl: Slice = DEFAULT_SLICE) -> DataFrame:
    """Orders, revenue, mean order value, restaurants and mean tip per price
    tier of a slice, cheapest first (other labels first)."""
    orders, cur = _sliced(food_orders, restaurants, sl)
    tip_mean = mean_tip(cur)
    per_restaurant = orders.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("n"),
        dec_sum(F.coalesce(F.col("total"), F.lit(0.0))).alias("total_dec"),
        dec_sum(filled("tip", tip_mean)).alias("tip_dec"),
    )
    joined = per_restaurant.join(restaurants.select("restaurant_id", "price_range"), "restaurant_id")
    agg = joined.groupBy(or_unknown("price_range").alias("price_range")).agg(
        F.sum("n").alias("order_count"),
        F.sum("total_dec").alias("total_dec"),
        F.count(F.lit(1)).alias("restaurant_count"),
        F.sum("tip_dec").alias("tip_dec"),
    )
    out = agg.select(
        "price_range",
        "order_count",
        F.col("total_dec").cast("double").alias("total_revenue"),
        ratio(F.col("total_dec"), F.col("order_count")).alias("avg_order_value"),
        "restaurant_count",
        ratio(F.col("tip_dec"), F.col("order_count")).alias("avg_tip"),
    )
    return present(_rounded(out, ["total_revenue", "avg_order_value", "avg_tip"]),
        domain_rank("price_range", PRICE_TIERS), "price_range"
    )


def _sql_price_rank(col: str) -> str:
    cases = " ".join(f"WHEN '{p}' THEN {i + 1}" for i, p in enumerate(PRICE_TIERS))
    return f"CASE {col} {cases} ELSE 0 END"


SLICED_PRICE_RANGES_SQL = _slice_sql(DEFAULT_SLICE, f"""
WITH {SQL_CURRENT_ORDERS}, {SQL_MEAN_TIP},
a AS (SELECT COALESCE(r.price_range, 'Unknown') AS price_range, COUNT(*) AS order_count,
  {sql_sum('COALESCE(o.total, 0.0)')} AS total_revenue, {sql_sum('COALESCE(o.total, 0.0)')} / COUNT(*) AS avg_order_value,
  COUNT(DISTINCT r.restaurant_id) AS restaurant_count,
  {sql_sum('COALESCE(o.tip, (SELECT m FROM mt))')} / COUNT(*) AS avg_tip
  FROM cur o JOIN restaurants r ON o.restaurant_id = r.restaurant_id WHERE {{SLICE}} GROUP BY 1)
SELECT price_range, order_count, {sql_round2('total_revenue')} AS total_revenue,
  {sql_round2('avg_order_value')} AS avg_order_value, restaurant_count, {sql_round2('avg_tip')} AS avg_tip
FROM a ORDER BY {_sql_price_rank('price_range')}, price_range
""")


# ------------------------------------------------------------ leaderboards

def sliced_popular_restaurants(
    food_orders: DataFrame, restaurants: DataFrame, sl: Slice = ALL_CUISINES, limit: int = 15
) -> DataFrame:
    """The restaurants with most completed orders of a slice (top 15), with
    revenue and tips; not rounded."""
    orders, cur = _sliced(food_orders, restaurants, sl)
    return restaurant_leaders(orders, restaurants, mean_tip(cur), limit)


SLICED_POPULAR_RESTAURANTS_SQL = _popular_restaurants_sql(f"AND {ALL_CUISINES.sql_where('o')}", 15)


def sliced_popular_cuisines(
    food_orders: DataFrame, restaurants: DataFrame, sl: Slice = ALL_CUISINES, limit: int = 15
) -> DataFrame:
    """The cuisines with most completed orders of a slice (top 15), with
    revenue and restaurant counts; not rounded."""
    orders, _ = _sliced(food_orders, restaurants, sl)
    return cuisine_leaders(orders, restaurants, limit)


SLICED_POPULAR_CUISINES_SQL = _popular_cuisines_sql(f"AND {ALL_CUISINES.sql_where('o')}", "LIMIT 15")


# ---------------------------------------------------------- delivery tabs

def _slice_deliveries(deliveries: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct deliveries of the sliced orders, and all distinct deliveries."""
    every = deliveries_once(deliveries)
    return every.join(orders.select("order_id"), "order_id", "left_semi"), every


def sliced_area_delivery(
    food_orders: DataFrame, restaurants: DataFrame, deliveries: DataFrame, sl: Slice = DEFAULT_SLICE
) -> DataFrame:
    """Delivery measures per restaurant area for completed orders of a slice,
    rounded, slowest first."""
    orders, _ = _sliced(food_orders, restaurants, sl)
    dlv, _ = _slice_deliveries(deliveries, orders)
    out = area_delivery(dlv, orders, restaurants)
    return present(_rounded(out, ["avg_delivery_time", "avg_delay", "late_percentage"]),
        F.desc("avg_delivery_time"), "area"
    )


SLICED_AREA_DELIVERY_SQL = _slice_sql(DEFAULT_SLICE, f"""
WITH {SQL_CURRENT_ORDERS}, {SQL_DISTINCT_DELIVERIES},
a AS (SELECT COALESCE(r.area, 'Unknown') AS area, {_sql_area_measures('area')}
  FROM dlv d JOIN cur o ON d.order_id = o.order_id JOIN restaurants r ON o.restaurant_id = r.restaurant_id
  WHERE {{SLICE}} GROUP BY 1)
SELECT area, delivery_count, {sql_round2('avg_delivery_time')} AS avg_delivery_time,
  {sql_round2('avg_delay')} AS avg_delay, {sql_round2('late_percentage')} AS late_percentage
FROM a ORDER BY avg_delivery_time DESC, area
""")


def sliced_driver_performance(
    food_orders: DataFrame,
    restaurants: DataFrame,
    deliveries: DataFrame,
    drivers: DataFrame,
    sl: Slice = DEFAULT_SLICE,
) -> DataFrame:
    """Per vehicle type delivery figures for the orders of a slice (any
    status), rounded, fastest first.  Missing ratings count as the mean
    rating of all deliveries, not only the slice's."""
    orders, _ = _sliced(food_orders, restaurants, sl, only_completed=False)
    dlv, every = _slice_deliveries(deliveries, orders)
    out = vehicle_performance(dlv, drivers, mean_rating(every))
    return present(_rounded(out, ["deliveries_per_driver", "avg_delivery_time", "avg_rating", "late_percentage"]),
        "avg_delivery_time", "vehicle_type"
    )


SLICED_DRIVER_PERFORMANCE_SQL = _slice_sql(DEFAULT_SLICE, f"""
WITH {SQL_CURRENT_ORDERS}, {SQL_DISTINCT_DELIVERIES}, {SQL_MEAN_RATING},
a AS (SELECT COALESCE(v.vehicle_type, 'Unknown') AS vehicle_type, {_sql_vehicle_measures()}
  FROM dlv d JOIN drivers v ON d.driver_id = v.driver_id
  WHERE d.order_id IN (SELECT o.order_id FROM cur o WHERE {{SLICE}}) GROUP BY 1)
SELECT vehicle_type, driver_count, delivery_count, {sql_round2('deliveries_per_driver')} AS deliveries_per_driver,
  {sql_round2('avg_delivery_time')} AS avg_delivery_time, {sql_round2('avg_rating')} AS avg_rating,
  {sql_round2('late_percentage')} AS late_percentage
FROM a ORDER BY avg_delivery_time, vehicle_type
""", status="")


def sliced_delivery_issues(
    food_orders: DataFrame, restaurants: DataFrame, deliveries: DataFrame, sl: Slice = DEFAULT_SLICE
) -> DataFrame:
    """Issue counts with mean rating and delay for deliveries of the orders
    of a slice (any status), rounded, commonest first."""
    orders, _ = _sliced(food_orders, restaurants, sl, only_completed=False)
    dlv, every = _slice_deliveries(deliveries, orders)
    out = issue_summary(dlv, mean_rating(every))
    return present(_rounded(out, ["avg_rating", "avg_delay"]), F.desc("issue_count"), "issue_reported")


SLICED_DELIVERY_ISSUES_SQL = _slice_sql(DEFAULT_SLICE, f"""
WITH {SQL_CURRENT_ORDERS}, {SQL_DISTINCT_DELIVERIES}, {SQL_MEAN_RATING},
a AS (SELECT d.issue_reported, {_sql_issue_measures()}
  FROM dlv d WHERE d.issue_reported IS NOT NULL
  AND d.order_id IN (SELECT o.order_id FROM cur o WHERE {{SLICE}}) GROUP BY 1)
SELECT issue_reported, issue_count, {sql_round2('avg_rating')} AS avg_rating, {sql_round2('avg_delay')} AS avg_delay
FROM a ORDER BY issue_count DESC, issue_reported
""", status="")


# ------------------------------------------------------------- chart data

def _share(df: DataFrame, count_col: str = "order_count") -> DataFrame:
    """Each row's share of the column total.  The input is an aggregated
    result of a few rows, so one window over all of them is cheap."""
    return df.withColumn("share", ratio(F.col(count_col), F.sum(count_col).over(Window.partitionBy())))


def price_range_share(food_orders: DataFrame, restaurants: DataFrame, sl: Slice = DEFAULT_SLICE) -> DataFrame:
    """Each price tier's share of the completed orders of a slice."""
    tiers = sliced_price_ranges(food_orders, restaurants, sl).select("price_range", "order_count")
    return present(_share(tiers), domain_rank("price_range", PRICE_TIERS), "price_range")


PRICE_RANGE_SHARE_SQL = _slice_sql(DEFAULT_SLICE, f"""
WITH {SQL_CURRENT_ORDERS},
a AS (SELECT COALESCE(r.price_range, 'Unknown') AS price_range, COUNT(*) AS order_count
  FROM cur o JOIN restaurants r ON o.restaurant_id = r.restaurant_id WHERE {{SLICE}} GROUP BY 1)
SELECT price_range, order_count, CAST(order_count AS DOUBLE) / SUM(order_count) OVER () AS share FROM a
ORDER BY {_sql_price_rank('price_range')}, price_range
""")


def cuisine_share_top15(food_orders: DataFrame, restaurants: DataFrame, sl: Slice = ALL_CUISINES) -> DataFrame:
    """Each leading cuisine's share of the orders of the top 15 cuisines."""
    top = sliced_popular_cuisines(food_orders, restaurants, sl).select("cuisine", "order_count")
    return present(_share(top), F.desc("order_count"), "cuisine")


CUISINE_SHARE_TOP15_SQL = f"""
WITH {SQL_CURRENT_ORDERS},
a AS (SELECT COALESCE(r.cuisine, 'Unknown') AS cuisine, COUNT(*) AS order_count
  FROM cur o JOIN restaurants r ON o.restaurant_id = r.restaurant_id
  WHERE o.status = 'Completed' AND {ALL_CUISINES.sql_where('o')} GROUP BY 1 ORDER BY order_count DESC, cuisine LIMIT 15)
SELECT cuisine, order_count, CAST(order_count AS DOUBLE) / SUM(order_count) OVER () AS share FROM a
ORDER BY order_count DESC, cuisine
"""


def restaurant_detail_table(food_orders: DataFrame, restaurants: DataFrame, sl: Slice = ALL_CUISINES) -> DataFrame:
    """Display table of the leading restaurants of a slice: rating as
    ``4.4★`` and money as ``$1,234.50``."""
    from forkline.functions.labels import money_text, rating_text

    top = sliced_popular_restaurants(food_orders, restaurants, sl)
    return top.select(
        "name",
        "cuisine",
        "price_range",
        rating_text("rating").alias("rating"),
        "order_count",
        money_text("total_revenue").alias("total_revenue"),
        money_text("avg_order_value").alias("avg_order_value"),
        money_text("avg_tip").alias("avg_tip"),
    )


def _sql_round(x: str, places: int) -> str:
    scale = f"{10 ** places}.0"
    return f"(sign({x}) * floor(abs({x}) * {scale} + 0.5) / {scale} + 0.0)"


RESTAURANT_DETAIL_TABLE_SQL = f"""
WITH top AS ({SLICED_POPULAR_RESTAURANTS_SQL})
SELECT name, cuisine, price_range, format('{{:.1f}}', {_sql_round('rating', 1)}) || '★' AS rating, order_count,
  '$' || format('{{:,.2f}}', {_sql_round('total_revenue', 2)}) AS total_revenue,
  '$' || format('{{:,.2f}}', {_sql_round('avg_order_value', 2)}) AS avg_order_value,
  '$' || format('{{:,.2f}}', {_sql_round('avg_tip', 2)}) AS avg_tip
FROM top
"""


# ----------------------------------------------------------- customer tab

def sliced_segment_mix(
    food_orders: DataFrame, restaurants: DataFrame, customers: DataFrame, sl: Slice = DEFAULT_SLICE
) -> DataFrame:
    """Customers, their share, completed orders and revenue per customer segment of a slice.

    Orders are summed by customer before the join, which then counts each customer once."""
    orders, _ = _sliced(food_orders, restaurants, sl)
    per_customer = orders.groupBy("customer_id").agg(
        F.count("*").alias("n"), dec_sum(F.coalesce(F.col("total"), F.lit(0.0))).alias("total_dec")
    )
    joined = per_customer.join(customers_once(customers, ["segment"]), "customer_id")
    agg = joined.groupBy(or_unknown("segment").alias("segment")).agg(
        F.count("*").alias("customer_count"), F.sum("n").alias("order_count"), F.sum("total_dec").alias("total_dec")
    )
    whole = F.sum("customer_count").over(Window.partitionBy(F.lit(1)))  # one row per segment
    out = agg.select(
        "segment", "customer_count", (F.col("customer_count") / whole).alias("customer_share"), "order_count",
        F.col("total_dec").cast("double").alias("total_revenue"),
    )
    return present(_rounded(out, ["total_revenue"]), "segment")


SLICED_SEGMENT_MIX_SQL = _slice_sql(DEFAULT_SLICE, f"""
WITH {SQL_CURRENT_ORDERS},
a AS (SELECT COALESCE(c.segment, 'Unknown') AS segment, COUNT(DISTINCT o.customer_id) AS customer_count,
  COUNT(*) AS order_count, {sql_sum('COALESCE(o.total, 0.0)')} AS total_revenue
  FROM cur o JOIN (SELECT DISTINCT * FROM customers) c ON o.customer_id = c.customer_id WHERE {{SLICE}} GROUP BY 1)
SELECT segment, customer_count, customer_count / SUM(customer_count) OVER () AS customer_share, order_count,
  {sql_round2('total_revenue')} AS total_revenue FROM a
""")
