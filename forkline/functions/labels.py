"""Display labels and category orders used by reports and charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forkline.functions.measures import col_, round_half_away

UNKNOWN = "Unknown"

# Weekday labels in presentation order, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Price tiers from cheapest to dearest.
PRICE_TIERS = ["$", "$$", "$$$", "$$$$"]

# Order-count buckets of customers, in presentation order.
FREQUENCY_BUCKETS = ["1 order", "2-5 orders", "6-10 orders", "11-20 orders", "20+ orders"]

# Meal periods by hour of day, bounds included; Late Night wraps midnight.
MEAL_PERIODS = [
    ("Breakfast", 6, 10),
    ("Lunch", 11, 14),
    ("Afternoon", 15, 16),
    ("Dinner", 17, 21),
]
LATE_NIGHT = "Late Night"


def or_unknown(c: str | Column) -> Column:
    """Null text shown as ``Unknown``; other values unchanged."""
    return F.coalesce(col_(c), F.lit(UNKNOWN))


def domain_rank(c: str | Column, labels: list[str]) -> Column:
    """Sort key: 0 for values outside ``labels`` (they sort first), else 1..n."""
    return F.coalesce(F.array_position(F.array(*[F.lit(x) for x in labels]), col_(c)), F.lit(0))


def frequency_bucket(order_count: str | Column) -> Column:
    """Bucket label of a customer's order count; 0 falls into ``20+ orders``."""
    n = col_(order_count)
    return (
        F.when(n == 1, "1 order")
        .when(n.between(2, 5), "2-5 orders")
        .when(n.between(6, 10), "6-10 orders")
        .when(n.between(11, 20), "11-20 orders")
        .otherwise("20+ orders")
    )


def meal_period(hour: str | Column) -> Column:
    """Meal period of an hour of day (0-23); null for a null hour."""
    h = col_(hour)
    expr = None
    for label, lo, hi in MEAL_PERIODS:
        cond = h.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(h.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(LATE_NIGHT))


def hour_label_12h(hour: str | Column) -> Column:
    """12-hour clock label: 0 is ``12 AM``, 13 is ``1 PM``."""
    h = col_(hour)
    twelve = F.when(F.pmod(h, F.lit(12)) == 0, F.lit(12)).otherwise(F.pmod(h, F.lit(12)))
    return F.concat(twelve.cast("string"), F.when(h < 12, F.lit(" AM")).otherwise(F.lit(" PM")))


def month_label(ts: str | Column) -> Column:
    """Timestamp as ``yyyy-MM`` text."""
    return F.date_format(col_(ts), "yyyy-MM")


def lateness_band(late_pct: str | Column) -> Column:
    """``red`` above 20 percent late, ``orange`` above 10, else ``green``."""
    p = col_(late_pct)
    return F.when(p > 20, "red").when(p > 10, "orange").otherwise("green")


def membership_label(flag: str | Column) -> Column:
    """Subscription flag as ``DashPass`` / ``Non-DashPass``; null stays null."""
    f = col_(flag)
    return F.when(f, F.lit("DashPass")).when(~f, F.lit("Non-DashPass"))


def money_text(c: str | Column) -> Column:
    """``$1,234.50``: rounded half away from zero, thousands separated."""
    return F.concat(F.lit("$"), F.format_number(round_half_away(c, 2), 2))


def rating_text(c: str | Column) -> Column:
    """Rating with one decimal and a star, as ``4.4★``."""
    return F.concat(F.format_number(round_half_away(c, 1), 1), F.lit("★"))
