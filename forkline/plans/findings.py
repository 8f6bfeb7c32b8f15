"""Headline findings drawn from the reports.

Each finding is a lazy plan from the report rows to exactly one row (nulls
when the report has nothing to say), with no collect in between.  Picking a
best row uses ``min_by`` over a struct of (measure, label), which both skips
null measures and breaks ties by the label in ascending order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.measures import exact_avg, ratio, round_half_away
from forkline.operators.enrichment import DEFAULT_AS_OF
from forkline.plans import reports as R

LUNCH_HOURS = (11, 14)
DINNER_HOURS = (17, 21)
WEEKEND_LABELS = ("Saturday", "Sunday")


def _order_key(measure: str, label: str, largest: bool) -> Column:
    m = F.col(measure)
    return F.when(m.isNotNull(), F.struct((-m if largest else m).alias("m"), F.col(label).alias("k")))


def best(value: str, measure: str, label: str, largest: bool = True) -> Column:
    """``value`` of the row with the largest (or smallest) ``measure``; ties
    go to the smallest ``label``; null measures never win."""
    return F.min_by(F.col(value), _order_key(measure, label, largest))


# -------------------------------------------------------------- orders

def finding_peak_hours(food_orders: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Hour with most completed orders and hour with the highest mean value."""
    rows = R.peak_hours(food_orders) if rows is None else rows
    return rows.agg(
        best("order_hour", "order_count", "order_hour").alias("busiest_hour"),
        best("order_count", "order_count", "order_hour").alias("busiest_hour_orders"),
        best("order_hour", "avg_order_value", "order_hour").alias("top_value_hour"),
        best("avg_order_value", "avg_order_value", "order_hour").alias("top_value_hour_aov"),
    )


def finding_meal_share(
    food_orders: DataFrame | None,
    lunch: tuple[int, int] = LUNCH_HOURS,
    dinner: tuple[int, int] = DINNER_HOURS,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Share (0 to 1) of completed orders placed in lunch and dinner hours,
    from the hourly counts."""
    rows = R.peak_hours(food_orders) if rows is None else rows
    n = F.sum("order_count")
    h = F.col("order_hour")
    return rows.agg(
        ratio(F.sum(F.when(h.between(*lunch), F.col("order_count")).otherwise(0)), n).alias("lunch_share"),
        ratio(F.sum(F.when(h.between(*dinner), F.col("order_count")).otherwise(0)), n).alias("dinner_share"),
    )


def finding_weekend_share(
    food_orders: DataFrame | None, labels: tuple[str, ...] = WEEKEND_LABELS, rows: DataFrame | None = None
) -> DataFrame:
    """Share of completed orders whose stored weekday label is a weekend
    day, from the weekday counts (an Unknown label counts as not weekend)."""
    rows = R.weekly_trends(food_orders) if rows is None else rows
    weekend = F.sum(F.when(F.col("day_of_week").isin(list(labels)), F.col("order_count")).otherwise(0))
    return rows.agg(ratio(weekend, F.sum("order_count")).alias("weekend_share"))


def finding_busiest_day(food_orders: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Weekday label with most completed orders and the one with the highest
    mean order value."""
    rows = R.weekly_trends(food_orders) if rows is None else rows
    return rows.agg(
        best("day_of_week", "order_count", "day_of_week").alias("busiest_day"),
        best("order_count", "order_count", "day_of_week").alias("busiest_day_orders"),
        best("day_of_week", "avg_order_value", "day_of_week").alias("top_value_day"),
        best("avg_order_value", "avg_order_value", "day_of_week").alias("top_value_day_aov"),
    )


# ----------------------------------------------------------- deliveries

def finding_area_extremes(
    deliveries: DataFrame,
    food_orders: DataFrame,
    restaurants: DataFrame,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Areas with the fastest and slowest mean delivery time."""
    rows = R.delivery_time_by_area(deliveries, food_orders, restaurants) if rows is None else rows
    return rows.agg(
        best("area", "avg_delivery_time", "area", largest=False).alias("fastest_area"),
        best("avg_delivery_time", "avg_delivery_time", "area", largest=False).alias("fastest_minutes"),
        best("area", "avg_delivery_time", "area").alias("slowest_area"),
        best("avg_delivery_time", "avg_delivery_time", "area").alias("slowest_minutes"),
    )


def finding_late_rate(
    deliveries: DataFrame,
    food_orders: DataFrame,
    restaurants: DataFrame,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Plain mean of the areas' late percentages (each area counts once)."""
    rows = R.delivery_time_by_area(deliveries, food_orders, restaurants) if rows is None else rows
    return rows.agg(exact_avg("late_percentage").alias("mean_late_percentage"))


def finding_best_vehicles(
    deliveries: DataFrame,
    drivers: DataFrame,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Vehicle type with the fastest mean delivery and the best mean rating."""
    rows = R.driver_performance(deliveries, drivers) if rows is None else rows
    return rows.agg(
        best("vehicle_type", "avg_delivery_time", "vehicle_type", largest=False).alias("fastest_vehicle"),
        best("avg_delivery_time", "avg_delivery_time", "vehicle_type", largest=False).alias("fastest_minutes"),
        best("vehicle_type", "avg_rating", "vehicle_type").alias("best_rated_vehicle"),
        best("avg_rating", "avg_rating", "vehicle_type").alias("best_rating"),
    )


def finding_top_issue(deliveries: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Most common delivery issue with its count and mean rating."""
    rows = R.delivery_issues(deliveries) if rows is None else rows
    return rows.agg(
        best("issue_reported", "issue_count", "issue_reported").alias("top_issue"),
        best("issue_count", "issue_count", "issue_reported").alias("top_issue_count"),
        best("avg_rating", "issue_count", "issue_reported").alias("top_issue_rating"),
    )


# ---------------------------------------------------------- restaurants

def finding_top_restaurant(
    food_orders: DataFrame,
    restaurants: DataFrame,
    rows: DataFrame | None = None,
) -> DataFrame:
    """The restaurant with most completed orders (ties by id), with cuisine,
    order count and revenue; one row of nulls when there is none."""
    rows = R.popular_restaurants(food_orders, restaurants, limit=20) if rows is None else rows
    return rows.agg(
        *[
            best(c, "order_count", "restaurant_id").alias(c)
            for c in ("restaurant_id", "name", "cuisine", "order_count", "total_revenue")
        ]
    )


def finding_restaurant_mean(
    food_orders: DataFrame,
    restaurants: DataFrame,
    top: int = 20,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Mean completed-order count of the leading restaurants (top 20)."""
    rows = R.popular_restaurants(food_orders, restaurants, limit=top) if rows is None else rows
    return rows.agg(F.try_divide(F.sum("order_count").cast("double"), F.count(F.lit(1))).alias("top20_mean_orders"))


def finding_top_cuisines(
    food_orders: DataFrame,
    restaurants: DataFrame,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Most ordered cuisine with its order and restaurant counts, and the
    cuisine with the highest mean order value."""
    rows = R.popular_cuisines(food_orders, restaurants) if rows is None else rows
    return rows.agg(
        best("cuisine", "order_count", "cuisine").alias("top_cuisine"),
        best("order_count", "order_count", "cuisine").alias("top_cuisine_orders"),
        best("restaurant_count", "order_count", "cuisine").alias("top_cuisine_restaurants"),
        best("cuisine", "avg_order_value", "cuisine").alias("top_value_cuisine"),
        best("avg_order_value", "avg_order_value", "cuisine").alias("top_value_aov"),
    )


# ------------------------------------------------------------ customers

def _segment_value(value: str, segment: str) -> Column:
    return F.max(F.when(F.col("segment") == segment, F.col(value)))


def finding_segment_contrast(
    customers: DataFrame, food_orders: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Mean orders and spend of VIP customers beside New customers."""
    rows = R.customer_retention(customers, food_orders, as_of) if rows is None else rows
    return rows.agg(
        _segment_value("avg_orders_per_customer", "VIP").alias("vip_avg_orders"),
        _segment_value("avg_total_spent", "VIP").alias("vip_avg_spent"),
        _segment_value("avg_orders_per_customer", "New").alias("new_avg_orders"),
        _segment_value("avg_total_spent", "New").alias("new_avg_spent"),
    )


def finding_active_rate(
    customers: DataFrame,
    food_orders: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Plain mean of the segments' 30-day active percentages."""
    rows = R.customer_retention(customers, food_orders, as_of) if rows is None else rows
    return rows.agg(exact_avg("active_last_30_days_pct").alias("mean_active_pct"))


def _membership_value(value: str, member: bool) -> Column:
    return F.max(F.when(F.col("has_dashpass") == F.lit(member), F.col(value)))


def finding_subscription_lift(
    food_orders: DataFrame,
    customers: DataFrame,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Subscriber orders per customer over non-subscriber, minus 1, and the
    difference in mean order value; the unknown-membership group is ignored."""
    rows = R.subscription_impact(food_orders, customers) if rows is None else rows
    agg = rows.agg(
        _membership_value("orders_per_customer", True).alias("sub_opc"),
        _membership_value("orders_per_customer", False).alias("non_opc"),
        _membership_value("avg_order_value", True).alias("sub_aov"),
        _membership_value("avg_order_value", False).alias("non_aov"),
    )
    return agg.select(
        (F.try_divide(F.col("sub_opc"), F.col("non_opc")) - 1.0).alias("orders_per_customer_lift"),
        (F.col("sub_aov") - F.col("non_aov")).alias("aov_difference"),
    )


def finding_fee_savings(
    food_orders: DataFrame,
    customers: DataFrame,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Mean delivery fee of non-subscribers minus that of subscribers."""
    rows = R.subscription_impact(food_orders, customers) if rows is None else rows
    return rows.agg(
        (_membership_value("avg_delivery_fee", False) - _membership_value("avg_delivery_fee", True)).alias(
            "fee_savings"
        )
    )


def finding_loyal_customers(
    customers: DataFrame,
    food_orders: DataFrame,
    bucket: str = "20+ orders",
    rows: DataFrame | None = None,
) -> DataFrame:
    """Size, mean spend and mean order value of the top order-count bucket
    (which also holds customers who never ordered)."""
    rows = R.customer_frequency(customers, food_orders) if rows is None else rows
    pick = F.col("order_count_bucket") == bucket
    return rows.agg(
        F.max(F.when(pick, F.col("customer_count"))).alias("customer_count"),
        F.max(F.when(pick, F.col("avg_total_spent"))).alias("avg_total_spent"),
        F.max(F.when(pick, F.col("avg_order_value"))).alias("avg_order_value"),
    )


# --------------------------------------------------------------- report

def _fmt(template: str, *cols: Column) -> Column:
    return F.format_string(template, *cols)


def _money(c: str) -> Column:
    return round_half_away(c, 2)


def _pct(c: str, scale: float = 100.0) -> Column:
    return round_half_away(F.col(c) * scale, 1)


def _or_none(text: Column, *required: str, fallback: str) -> Column:
    cond = None
    for r in required:
        c = F.col(r).isNull()
        cond = c if cond is None else (cond | c)
    return F.when(cond, F.lit(fallback)).otherwise(text)


TOPICS = (
    "peak_hour",
    "peak_value_hour",
    "meal_share",
    "fastest_area",
    "slowest_area",
    "late_rate",
    "top_restaurant",
    "restaurant_mean",
    "segment_contrast",
    "active_rate",
    "subscription_lift",
    "fee_savings",
    "fastest_vehicle",
    "best_rated_vehicle",
    "top_cuisine",
    "top_value_cuisine",
    "busiest_day",
    "weekend_share",
)


def findings_report(tables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The eighteen headline findings as (position, topic, text) rows.

    Counts are printed as integers, money with two decimals and shares as
    percents with one decimal.  A finding without a value still has its row.
    """
    # Each report is computed once, as concurrent Spark jobs, and its few
    # rows are checkpointed to the shared folder; every finding then reads
    # the small stored report it needs, so the final plan stays small.
    from concurrent.futures import ThreadPoolExecutor

    from forkline.plans.batch import one_row_per_key
    from forkline.session import shared_dir

    shared_dir(tables["food_orders"].sparkSession)
    with one_row_per_key(tables) as once:
        suite = R.report_suite(once, as_of)
        with ThreadPoolExecutor(max_workers=len(suite)) as pool:
            rep = dict(zip(suite, pool.map(lambda df: df.checkpoint(), suite.values())))
    fo = rs = cu = dv = dr = None
    sentences: list[tuple[str, DataFrame, Column]] = []

    peak = finding_peak_hours(fo, rows=rep["peak_hours"])
    sentences.append(("peak_hour", peak, _or_none(
        _fmt("The busiest hour is %d:00 with %d completed orders.", "busiest_hour", "busiest_hour_orders"),
        "busiest_hour", fallback="There are no completed orders to find a busiest hour.")))
    sentences.append(("peak_value_hour", peak, _or_none(
        _fmt("Orders placed at %d:00 have the highest mean value, $%.2f.", "top_value_hour", _money("top_value_hour_aov")),
        "top_value_hour", fallback="There are no completed orders to compare order values by hour.")))
    meal = finding_meal_share(fo, rows=rep["peak_hours"])
    sentences.append(("meal_share", meal, _or_none(
        _fmt("Lunch hours hold %.1f%% of completed orders and dinner hours %.1f%%.",
             _pct("lunch_share"), _pct("dinner_share")),
        "lunch_share", fallback="There are no completed orders to split by meal.")))
    areas = finding_area_extremes(dv, fo, rs, rows=rep["delivery_time_by_area"])
    sentences.append(("fastest_area", areas, _or_none(
        _fmt("%s has the fastest deliveries, %.2f minutes on average.", "fastest_area", _money("fastest_minutes")),
        "fastest_area", fallback="No area has deliveries.")))
    sentences.append(("slowest_area", areas, _or_none(
        _fmt("%s has the slowest deliveries, %.2f minutes on average.", "slowest_area", _money("slowest_minutes")),
        "slowest_area", fallback="No area has deliveries.")))
    late = finding_late_rate(dv, fo, rs, rows=rep["delivery_time_by_area"])
    sentences.append(("late_rate", late, _or_none(
        _fmt("Across areas, %.1f%% of deliveries arrive late.", _pct("mean_late_percentage", 1.0)),
        "mean_late_percentage", fallback="No area has deliveries to measure lateness.")))
    top_r = finding_top_restaurant(fo, rs, rows=rep["popular_restaurants"])
    sentences.append(("top_restaurant", top_r, _or_none(
        _fmt("%s (%s, restaurant %s) leads with %d completed orders and $%.2f revenue.",
             "name", "cuisine", "restaurant_id", "order_count", _money("total_revenue")),
        "restaurant_id", fallback="No restaurant has completed orders.")))
    mean_r = finding_restaurant_mean(fo, rs, rows=rep["popular_restaurants"])
    sentences.append(("restaurant_mean", mean_r, _or_none(
        _fmt("The 20 leading restaurants average %.2f completed orders each.", _money("top20_mean_orders")),
        "top20_mean_orders", fallback="No restaurant has completed orders.")))
    seg = finding_segment_contrast(cu, fo, as_of, rows=rep["customer_retention"])
    seg_text = F.concat_ws(
        " ",
        F.when(F.col("vip_avg_orders").isNull(), F.lit("There are no VIP customers."))
        .otherwise(_fmt("VIP customers average %.2f orders and $%.2f spend.",
                        _money("vip_avg_orders"), _money("vip_avg_spent"))),
        F.when(F.col("new_avg_orders").isNull(), F.lit("There are no New customers."))
        .otherwise(_fmt("New customers average %.2f orders and $%.2f spend.",
                        _money("new_avg_orders"), _money("new_avg_spent"))),
    )
    sentences.append(("segment_contrast", seg, seg_text))
    act = finding_active_rate(cu, fo, as_of, rows=rep["customer_retention"])
    sentences.append(("active_rate", act, _or_none(
        _fmt("On average %.1f%% of a segment's customers ordered in the last 30 days.",
             _pct("mean_active_pct", 1.0)),
        "mean_active_pct", fallback="There are no customers to measure activity.")))
    lift = finding_subscription_lift(fo, cu, rows=rep["subscription_impact"])
    sentences.append(("subscription_lift", lift, _or_none(
        _fmt("Against non-subscribers, subscribers place %+.1f%% orders per customer and their mean order "
             "value differs by $%+.2f.",
             _pct("orders_per_customer_lift"), _money("aov_difference")),
        "orders_per_customer_lift", "aov_difference",
        fallback="Subscribers and non-subscribers cannot both be compared.")))
    fee = finding_fee_savings(fo, cu, rows=rep["subscription_impact"])
    sentences.append(("fee_savings", fee, _or_none(
        _fmt("Subscribers save $%.2f in delivery fees per order.", _money("fee_savings")),
        "fee_savings", fallback="Delivery fees of subscribers and non-subscribers cannot both be compared.")))
    veh = finding_best_vehicles(dv, dr, rows=rep["driver_performance"])
    sentences.append(("fastest_vehicle", veh, _or_none(
        _fmt("%s deliveries are the fastest, %.2f minutes on average.", "fastest_vehicle", _money("fastest_minutes")),
        "fastest_vehicle", fallback="There are no deliveries by vehicle.")))
    sentences.append(("best_rated_vehicle", veh, _or_none(
        _fmt("%s deliveries are rated best, %.2f on average.", "best_rated_vehicle", _money("best_rating")),
        "best_rated_vehicle", fallback="There are no deliveries by vehicle.")))
    cui = finding_top_cuisines(fo, rs, rows=rep["popular_cuisines"])
    sentences.append(("top_cuisine", cui, _or_none(
        _fmt("%s is the most ordered cuisine with %d completed orders from %d restaurants.",
             "top_cuisine", "top_cuisine_orders", "top_cuisine_restaurants"),
        "top_cuisine", fallback="No cuisine has completed orders.")))
    sentences.append(("top_value_cuisine", cui, _or_none(
        _fmt("%s orders have the highest mean value, $%.2f.", "top_value_cuisine", _money("top_value_aov")),
        "top_value_cuisine", fallback="No cuisine has completed orders.")))
    day = finding_busiest_day(fo, rows=rep["weekly_trends"])
    sentences.append(("busiest_day", day, _or_none(
        _fmt("%s is the busiest day with %d completed orders; orders on %s have the highest mean value, $%.2f.",
             "busiest_day", "busiest_day_orders", "top_value_day", _money("top_value_day_aov")),
        "busiest_day", fallback="There are no completed orders by day.")))
    wk = finding_weekend_share(fo, rows=rep["weekly_trends"])
    sentences.append(("weekend_share", wk, _or_none(
        _fmt("Weekends hold %.1f%% of completed orders.", _pct("weekend_share")),
        "weekend_share", fallback="There are no completed orders to split by weekday.")))

    out = None
    for position, (topic, frame, text) in enumerate(sentences, start=1):
        row = frame.select(
            F.lit(position).cast("int").alias("position"),
            F.lit(topic).alias("topic"),
            text.alias("text"),
        )
        out = row if out is None else out.unionByName(row)
    return out.orderBy("position")


# ------------------------------------------------------------ SQL twins

def _pick(report_sql: str, picks: dict[str, tuple[str, str]]) -> str:
    """One row of scalar picks over a report: name -> (value, ORDER BY)."""
    cols = ",\n  ".join(
        f"(SELECT {value} FROM rep WHERE {order.split()[0]} IS NOT NULL ORDER BY {order} LIMIT 1) AS {name}"
        for name, (value, order) in picks.items()
    )
    return f"WITH rep AS ({report_sql})\nSELECT {cols}"


FINDING_PEAK_HOURS_SQL = _pick(R.PEAK_HOURS_SQL, {
    "busiest_hour": ("order_hour", "order_count DESC, order_hour"),
    "busiest_hour_orders": ("order_count", "order_count DESC, order_hour"),
    "top_value_hour": ("order_hour", "avg_order_value DESC, order_hour"),
    "top_value_hour_aov": ("avg_order_value", "avg_order_value DESC, order_hour"),
})

FINDING_AREA_EXTREMES_SQL = _pick(R.DELIVERY_TIME_BY_AREA_SQL, {
    "fastest_area": ("area", "avg_delivery_time ASC, area"),
    "fastest_minutes": ("avg_delivery_time", "avg_delivery_time ASC, area"),
    "slowest_area": ("area", "avg_delivery_time DESC, area"),
    "slowest_minutes": ("avg_delivery_time", "avg_delivery_time DESC, area"),
})

FINDING_BEST_VEHICLES_SQL = _pick(R.DRIVER_PERFORMANCE_SQL, {
    "fastest_vehicle": ("vehicle_type", "avg_delivery_time ASC, vehicle_type"),
    "fastest_minutes": ("avg_delivery_time", "avg_delivery_time ASC, vehicle_type"),
    "best_rated_vehicle": ("vehicle_type", "avg_rating DESC, vehicle_type"),
    "best_rating": ("avg_rating", "avg_rating DESC, vehicle_type"),
})

FINDING_TOP_ISSUE_SQL = _pick(R.DELIVERY_ISSUES_SQL, {
    "top_issue": ("issue_reported", "issue_count DESC, issue_reported"),
    "top_issue_count": ("issue_count", "issue_count DESC, issue_reported"),
    "top_issue_rating": ("avg_rating", "issue_count DESC, issue_reported"),
})

FINDING_TOP_RESTAURANT_SQL = _pick(R.POPULAR_RESTAURANTS_SQL, {
    c: (c, "order_count DESC, restaurant_id")
    for c in ("restaurant_id", "name", "cuisine", "order_count", "total_revenue")
})

FINDING_TOP_CUISINES_SQL = _pick(R.POPULAR_CUISINES_SQL, {
    "top_cuisine": ("cuisine", "order_count DESC, cuisine"),
    "top_cuisine_orders": ("order_count", "order_count DESC, cuisine"),
    "top_cuisine_restaurants": ("restaurant_count", "order_count DESC, cuisine"),
    "top_value_cuisine": ("cuisine", "avg_order_value DESC, cuisine"),
    "top_value_aov": ("avg_order_value", "avg_order_value DESC, cuisine"),
})

FINDING_BUSIEST_DAY_SQL = _pick(R.WEEKLY_TRENDS_SQL, {
    "busiest_day": ("day_of_week", "order_count DESC, day_of_week"),
    "busiest_day_orders": ("order_count", "order_count DESC, day_of_week"),
    "top_value_day": ("day_of_week", "avg_order_value DESC, day_of_week"),
    "top_value_day_aov": ("avg_order_value", "avg_order_value DESC, day_of_week"),
})

FINDING_LATE_RATE_SQL = f"""
WITH rep AS ({R.DELIVERY_TIME_BY_AREA_SQL})
SELECT CAST(SUM(CAST(late_percentage AS DECIMAL(28,12))) AS DOUBLE) / COUNT(late_percentage) AS mean_late_percentage FROM rep
"""

FINDING_ACTIVE_RATE_SQL = f"""
WITH rep AS ({R.CUSTOMER_RETENTION_SQL})
SELECT CAST(SUM(CAST(active_last_30_days_pct AS DECIMAL(28,12))) AS DOUBLE) / COUNT(active_last_30_days_pct)
  AS mean_active_pct FROM rep
"""

FINDING_RESTAURANT_MEAN_SQL = f"""
WITH rep AS ({R.POPULAR_RESTAURANTS_SQL})
SELECT CAST(SUM(order_count) AS DOUBLE) / COUNT(*) AS top20_mean_orders FROM rep
"""

FINDING_SEGMENT_CONTRAST_SQL = f"""
WITH rep AS ({R.CUSTOMER_RETENTION_SQL})
SELECT MAX(avg_orders_per_customer) FILTER (WHERE segment = 'VIP') AS vip_avg_orders,
  MAX(avg_total_spent) FILTER (WHERE segment = 'VIP') AS vip_avg_spent,
  MAX(avg_orders_per_customer) FILTER (WHERE segment = 'New') AS new_avg_orders,
  MAX(avg_total_spent) FILTER (WHERE segment = 'New') AS new_avg_spent FROM rep
"""

FINDING_SUBSCRIPTION_LIFT_SQL = f"""
WITH rep AS ({R.SUBSCRIPTION_IMPACT_SQL}),
s AS (SELECT MAX(orders_per_customer) FILTER (WHERE has_dashpass) AS sub_opc,
  MAX(orders_per_customer) FILTER (WHERE NOT has_dashpass) AS non_opc,
  MAX(avg_order_value) FILTER (WHERE has_dashpass) AS sub_aov,
  MAX(avg_order_value) FILTER (WHERE NOT has_dashpass) AS non_aov FROM rep)
SELECT sub_opc / NULLIF(non_opc, 0) - 1.0 AS orders_per_customer_lift, sub_aov - non_aov AS aov_difference FROM s
"""

FINDING_FEE_SAVINGS_SQL = f"""
WITH rep AS ({R.SUBSCRIPTION_IMPACT_SQL})
SELECT MAX(avg_delivery_fee) FILTER (WHERE NOT has_dashpass) - MAX(avg_delivery_fee) FILTER (WHERE has_dashpass)
  AS fee_savings FROM rep
"""

FINDING_LOYAL_CUSTOMERS_SQL = f"""
WITH rep AS ({R.CUSTOMER_FREQUENCY_SQL})
SELECT MAX(customer_count) FILTER (WHERE order_count_bucket = '20+ orders') AS customer_count,
  MAX(avg_total_spent) FILTER (WHERE order_count_bucket = '20+ orders') AS avg_total_spent,
  MAX(avg_order_value) FILTER (WHERE order_count_bucket = '20+ orders') AS avg_order_value FROM rep
"""

FINDING_MEAL_SHARE_SQL = f"""
WITH {R.SQL_CURRENT_ORDERS}
SELECT CAST(COUNT(*) FILTER (WHERE hour(order_date) BETWEEN 11 AND 14) AS DOUBLE) / NULLIF(COUNT(*), 0) AS lunch_share,
  CAST(COUNT(*) FILTER (WHERE hour(order_date) BETWEEN 17 AND 21) AS DOUBLE) / NULLIF(COUNT(*), 0) AS dinner_share
FROM cur WHERE status = 'Completed'
"""

FINDING_WEEKEND_SHARE_SQL = f"""
WITH {R.SQL_CURRENT_ORDERS}
SELECT CAST(COUNT(*) FILTER (WHERE day_of_week IN ('Saturday', 'Sunday')) AS DOUBLE) / NULLIF(COUNT(*), 0)
  AS weekend_share FROM cur WHERE status = 'Completed'
"""
