"""Marketplace business rules as table operators: pricing, totals, meal
periods and delivery estimates, used to audit the recorded values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.labels import PRICE_TIERS, meal_period
from forkline.functions.measures import exact_sum, micros_between, round_half_away

#: Money tolerance: two amounts match when they differ by less than this.
CENT_TOLERANCE = 0.005

# Delivery fee by price tier ($ to $$$$) for non-subscribers, the surcharge
# when customer and restaurant are in different areas, and the sales tax and
# promotion rules.
TIER_FEES = [2.99, 3.99, 4.99, 5.99]
CROSS_AREA_SURCHARGE = 2.00
TAX_RATE = 0.08
PROMO_RATE = 0.20
PROMO_CAP = 10.0

# Delivery estimate: base minutes, and the rush-hour and weekend factors.
ETA_BASE_MINUTES = 30
RUSH_FACTOR = 1.3
WEEKEND_FACTOR = 1.2
WEEKDAY_RUSH_HOURS = (12, 13)
DAILY_RUSH_HOURS = (18, 19)


def matches(a: Column, b: Column, tol: float = CENT_TOLERANCE) -> Column:
    """True when two amounts differ by less than ``tol``; null if either is."""
    return F.abs(a - b) < tol


def basket_totals(order_items: DataFrame) -> DataFrame:
    """Per order_id of the distinct basket lines: line count and the sum of
    line prices (one menu price per line; quantity is not applied; a null
    price counts 0)."""
    lines = order_items.select("order_item_id", "order_id", "price").distinct()
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        exact_sum(F.coalesce(F.col("price"), F.lit(0.0))).alias("items_subtotal"),
    )


def tier_fee(price_range: Column) -> Column:
    """Base delivery fee of a price tier; null for any other value."""
    expr = None
    for tier, fee in zip(PRICE_TIERS, TIER_FEES):
        expr = F.when(price_range == tier, F.lit(fee)) if expr is None else expr.when(price_range == tier, F.lit(fee))
    return expr


def expected_delivery_fee(
    known_customer: Column,
    known_restaurant: Column,
    customer_member: Column,
    restaurant_member: Column,
    price_range: Column,
    customer_area: Column,
    restaurant_area: Column,
) -> Column:
    """Fee schedule: free when both subscribe, else the tier fee plus the
    cross-area surcharge.  Null for an unknown customer or restaurant, an
    unknown tier, or a missing area."""
    both = F.coalesce(customer_member, F.lit(False)) & F.coalesce(restaurant_member, F.lit(False))
    paid = tier_fee(price_range) + F.when(customer_area != restaurant_area, F.lit(CROSS_AREA_SURCHARGE)).otherwise(
        F.lit(0.0)
    )
    return (
        F.when(~known_customer | ~known_restaurant, F.lit(None).cast("double"))
        .when(customer_area.isNull() | restaurant_area.isNull(), F.lit(None).cast("double"))
        .when(both, F.lit(0.0))
        .otherwise(paid)
    )


def expected_tax(subtotal: Column) -> Column:
    """Sales tax of a subtotal, rounded half away from zero to cents."""
    return round_half_away(subtotal * TAX_RATE, 2)


def max_promotion(subtotal: Column) -> Column:
    """Largest promotion: 20% of the subtotal capped at 10, to cents."""
    return round_half_away(F.least(F.lit(PROMO_CAP), subtotal * PROMO_RATE), 2)


def expected_total(subtotal: Column, tax: Column, fee: Column, tip: Column, promo: Column) -> Column:
    """Order total: subtotal + tax + fee + tip - promotion, never below 0."""
    raw = subtotal + tax + fee + tip - promo
    return F.when(raw.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(F.lit(0.0), raw))


def eta_minutes(order_ts: Column, weather: float | Column = 1.0) -> Column:
    """Whole minutes of the delivery estimate for an order placed at
    ``order_ts``: floor(30 x rush x weekend x weather), in that order."""
    h = F.hour(order_ts)
    weekday = F.weekday(order_ts)  # Monday 0 .. Sunday 6
    rush = F.when(
        (h.isin(*WEEKDAY_RUSH_HOURS) & (weekday <= 4)) | h.isin(*DAILY_RUSH_HOURS), F.lit(RUSH_FACTOR)
    ).otherwise(F.lit(1.0))
    weekend = F.when(weekday >= 5, F.lit(WEEKEND_FACTOR)).otherwise(F.lit(1.0))
    w = weather if isinstance(weather, Column) else F.lit(float(weather))
    return F.floor(F.lit(float(ETA_BASE_MINUTES)) * rush * weekend * w).cast("int")


def expected_eta(order_ts: Column, weather: float | Column = 1.0) -> Column:
    """Order time plus the estimate's whole minutes."""
    return F.timestamp_add("MINUTE", eta_minutes(order_ts, weather), order_ts)


def minutes_gap(start: Column, end: Column) -> Column:
    return micros_between(start, end) / 60_000_000.0


__all__ = [
    "basket_totals",
    "eta_minutes",
    "expected_delivery_fee",
    "expected_eta",
    "expected_tax",
    "expected_total",
    "matches",
    "max_promotion",
    "meal_period",
    "minutes_gap",
    "tier_fee",
]
