"""A copy of the marketplace's tables in which no customer or driver can be recognised."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.schemas import RAW_TABLES
from forkline.sources.table_sets import TableSet

_PERSONAL = ("name", "email", "phone", "address", "latitude", "longitude", "registration_date", "start_date")
#: Columns that the copy leaves out.
LEFT_OUT = {"customers": _PERSONAL, "drivers": _PERSONAL, "order_items": ("special_instructions",)}
#: Ids that the copy replaces wherever they stand.
HIDDEN_IDS = ("customer_id", "driver_id")
#: What the copy still says about a customer, if enough others share all of it.
TRAITS = ("area", "segment", "has_dashpass")


def stand_in(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text under the secret, in hexadecimal; null for null."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def hide_rare_traits(customers: DataFrame, least: int) -> DataFrame:
    """Customers whose traits fewer than ``least`` customers share have them set to null."""
    shared = customers.groupBy(*TRAITS).agg((F.count_distinct("customer_id") >= least).alias("_shared"))
    shared = shared.select("_shared", *[F.col(c).alias(f"_{c}") for c in TRAITS])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in TRAITS]
    joined = customers.join(shared, same, "left")
    return joined.select(*[F.when(F.col("_shared"), F.col(c)).alias(c) if c in TRAITS else c for c in customers.columns])


def share_safe_copy(tables, store: TableSet, secret: str, least: int = 10) -> DataFrame:
    """Store the safe copy of all tables in place of an earlier one; returns its customers.

    Customer and driver ids become stand-ins that are the same in all tables, and in
    all runs with the same ``secret``.  The secret is part of the query plans, so
    Spark's event logs must not be shared along with the copy.  Returns customer_key,
    the traits and order_count, the number of orders of any status.
    """
    draft, stored = store.draft(), {}
    for name in RAW_TABLES:
        rows = tables[name].drop(*LEFT_OUT.get(name, ())).distinct()
        if name == "customers":
            rows = hide_rare_traits(rows, least)
        hidden = {c: stand_in(F.col(c), secret) for c in HIDDEN_IDS if c in rows.columns}
        stored[name] = draft.write(name, rows.withColumns(hidden) if hidden else rows)
    draft.commit()
    orders = stored["food_orders"].groupBy("customer_id").agg(F.count_distinct("order_id").alias("order_count"))
    return stored["customers"].join(orders, "customer_id", "left").select(
        F.col("customer_id").alias("customer_key"), *TRAITS, F.coalesce("order_count", F.lit(0)).alias("order_count")
    )
