"""Declared schemas and primary keys of the seven raw marketplace tables.

Ids are text (UUID-shaped), money is double in dollars, timestamps carry no
time zone.  These schemas are applied when reading CSV (never inferred) and
used to conform any input to the declared column order and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, B, TS = (
    T.StringType(),
    T.DoubleType(),
    T.IntegerType(),
    T.BooleanType(),
    T.TimestampNTZType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RESTAURANTS = _struct(
    ("restaurant_id", S), ("name", S), ("cuisine", S), ("price_range", S),
    ("rating", D), ("address", S), ("area", S), ("latitude", D),
    ("longitude", D), ("is_dashpass", B), ("avg_prep_time_min", I),
)

MENU_ITEMS = _struct(
    ("item_id", S), ("restaurant_id", S), ("name", S), ("price", D),
    ("category", S), ("is_popular", B),
)

CUSTOMERS = _struct(
    ("customer_id", S), ("name", S), ("email", S), ("phone", S),
    ("address", S), ("area", S), ("latitude", D), ("longitude", D),
    ("registration_date", TS), ("has_dashpass", B), ("segment", S),
)

DRIVERS = _struct(
    ("driver_id", S), ("name", S), ("phone", S), ("vehicle_type", S),
    ("rating", D), ("start_date", TS), ("avg_deliveries_per_week", I),
    ("status", S),
)

#: The declared orders schema (what a curated order row holds).
ORDERS = _struct(
    ("order_id", S), ("customer_id", S), ("restaurant_id", S),
    ("order_date", TS), ("day_of_week", S), ("meal_time", S), ("status", S),
    ("items_count", I), ("subtotal", D), ("tax", D), ("delivery_fee", D),
    ("tip", D), ("promo_discount", D), ("total", D), ("payment_method", S),
)

#: The raw order change feed: the orders schema plus the version time.
FOOD_ORDERS = T.StructType(ORDERS.fields + [T.StructField("updated_at", TS, True)])

ORDER_ITEMS = _struct(
    ("order_item_id", S), ("order_id", S), ("item_id", S), ("quantity", I),
    ("price", D), ("special_instructions", S),
)

DELIVERIES = _struct(
    ("delivery_id", S), ("order_id", S), ("driver_id", S),
    ("estimated_delivery_time", TS), ("actual_delivery_time", TS),
    ("delivery_duration_minutes", D), ("status", S), ("customer_rating", D),
    ("issue_reported", S),
)

#: Sign-up forms; the same person may fill in several.
SIGNUPS = _struct(
    ("signup_id", S), ("name", S), ("email", S), ("phone", S), ("channel", S), ("signed_up_at", TS),
)

#: Events of the app's users.
EVENTS = _struct(
    ("event_id", T.LongType()), ("ts", TS), ("user_id", T.LongType()), ("event_type", S), ("value", D), ("props", S),
)

#: Raw tables in load order, with their declared schema.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "restaurants": RESTAURANTS,
    "menu_items": MENU_ITEMS,
    "customers": CUSTOMERS,
    "drivers": DRIVERS,
    "food_orders": FOOD_ORDERS,
    "order_items": ORDER_ITEMS,
    "deliveries": DELIVERIES,
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

#: Primary key (first column) of each raw table.
PRIMARY_KEYS: dict[str, str] = {
    name: schema.fields[0].name for name, schema in RAW_SCHEMAS.items()
}
