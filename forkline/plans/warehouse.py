"""Loading the warehouse: declared constraints and the star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from forkline.functions.measures import clock_hour
from forkline.operators.audits import NAMED_TABLES, RELATIONS
from forkline.operators.versions import latest_versions
from forkline.plans.common import SQL_CURRENT_ORDERS
from forkline.schemas import PRIMARY_KEYS, RAW_SCHEMAS, RAW_TABLES
from forkline.sources.table_sets import TableSet

# ------------------------------------------------------ declared constraints

#: Parents before the tables that refer to them.
LOAD_ORDER = ("restaurants", "customers", "drivers", "menu_items", "food_orders", "order_items", "deliveries")


ACCEPTED, REFUSED = "accepted", "refused"


def _loaded_schema(name: str) -> StructType:
    """A raw table's declared columns, the columns whose constraint a row breaks, and its part."""
    extra = [StructField("broken", ArrayType(StringType())), StructField("load", StringType())]
    return StructType(RAW_SCHEMAS[name].fields + extra)


def check_constraints(name: str, rows: DataFrame, accepted_keys: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``broken``, the columns whose constraint a row breaks.

    A name must not be null; a reference must be null or equal the key of an
    accepted row of its parent table.
    """
    broken = [F.when(F.col("name").isNull(), "name")] if name in NAMED_TABLES else []
    for child, column, parent, key in RELATIONS:
        if child == name:
            found = accepted_keys[parent].select(F.col(key).alias(column), F.lit(True).alias(f"_{column}"))
            rows = rows.join(found, column, "left")
            broken.append(F.when(F.col(column).isNotNull() & F.col(f"_{column}").isNull(), column))
    flagged = rows.withColumn("broken", F.array_compact(F.array(*broken)))
    return flagged.drop(*[c for c in flagged.columns if c.startswith("_")])


def constrained_load(tables, store: TableSet) -> DataFrame:
    """Load the raw tables under the constraints their schema declares.

    Refusals pass down: the orders of a refused restaurant are refused, and then
    their lines and deliveries.  Every table is stored in two parts, ``load=accepted``
    and ``load=refused``; the latter keeps refused rows in full, with the columns
    they break.  :func:`accepted_rows` and :func:`refused_rows` read them.  All tables replace earlier content together.  Returns one row per
    refused row and broken constraint.
    """
    draft, keys, refusals = store.draft(), {}, []
    for name in LOAD_ORDER:
        key = PRIMARY_KEYS[name]
        rows = latest_versions(tables[name]) if name == "food_orders" else tables[name].distinct()
        checked = check_constraints(name, rows, keys).withColumn("load", F.when(F.size("broken") == 0, ACCEPTED).otherwise(REFUSED))
        stored = draft.write(name, checked.select(_loaded_schema(name).names), ("load",))
        keys[name] = stored.where(F.col("load") == ACCEPTED).select(key).where(F.col(key).isNotNull()).distinct()
        refusals.append(stored.where(F.col("load") == REFUSED).select(
            F.lit(name).alias("table_name"), F.col(key).alias("row_id"), F.explode("broken").alias("column_name")
        ))
    draft.commit()
    return reduce(DataFrame.unionByName, refusals)


def accepted_rows(store: TableSet, name: str) -> DataFrame:
    """The rows of a loaded table that satisfy every constraint."""
    return store.tables().read(name, _loaded_schema(name)).where(F.col("load") == ACCEPTED).drop("load", "broken")


def refused_rows(store: TableSet, name: str) -> DataFrame:
    """The refused rows of a loaded table, with the columns whose constraint each breaks (``broken``)."""
    return store.tables().read(name, _loaded_schema(name)).where(F.col("load") == REFUSED).drop("load")


def _constrained_load_sql() -> str:
    steps = [SQL_CURRENT_ORDERS]
    for name in LOAD_ORDER:
        source = "cur" if name == "food_orders" else f"(SELECT DISTINCT * FROM {name})"
        tests = [("name", "name IS NULL")] if name in NAMED_TABLES else []
        tests += [
            (c, f"{c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM ok_{p})") for child, c, p, k in RELATIONS if child == name
        ]
        bad = " UNION ALL ".join(
            f"SELECT '{name}' AS table_name, {PRIMARY_KEYS[name]} AS row_id, '{c}' AS column_name FROM in_{name} WHERE {t}"
            for c, t in tests
        )
        steps += [
            f"in_{name} AS MATERIALIZED (SELECT * FROM {source})", f"bad_{name} AS MATERIALIZED ({bad})",
            f"ok_{name} AS MATERIALIZED (SELECT {PRIMARY_KEYS[name]} FROM in_{name} "
            f"WHERE {PRIMARY_KEYS[name]} NOT IN (SELECT row_id FROM bad_{name}))",
        ]
    return f"WITH {', '.join(steps)} " + " UNION ALL ".join(f"SELECT * FROM bad_{name}" for name in RAW_TABLES)


CONSTRAINED_LOAD_SQL = _constrained_load_sql()


# --------------------------------------------------------------- star schema

#: Dimension, its source table and key.
DIMENSIONS = (
    ("customer_dim", "customers", "customer_id"),
    ("restaurant_dim", "restaurants", "restaurant_id"),
    ("driver_dim", "drivers", "driver_id"),
    ("menu_item_dim", "menu_items", "item_id"),
)


def datetime_dim(orders: DataFrame) -> DataFrame:
    """One row per clock hour with orders, and its parts."""
    key = F.col("datetime_key")
    hours = orders.select(clock_hour("order_date").alias("datetime_key")).where("datetime_key is not null").distinct()
    return hours.select(
        "datetime_key", F.to_date(key).alias("date"), F.year(key).alias("year"), F.quarter(key).alias("quarter"),
        F.month(key).alias("month"), F.day(key).alias("day"), F.hour(key).alias("hour"),
        F.date_format(key, "EEEE").alias("weekday"), (F.weekday(key) >= 5).alias("is_weekend"),
    )


def _or_null(facts: DataFrame, column: str, dimension: DataFrame) -> DataFrame:
    """``facts`` with ``column`` null where it has no row in its dimension."""
    found = dimension.select(F.col(column).alias("_known"))
    joined = facts.join(found, F.col(column) == F.col("_known"), "left")
    return joined.withColumn(column, F.col("_known")).drop("_known")


def star_schema_load(tables, store: TableSet) -> DataFrame:
    """Replace the star schema: five dimensions, ``fact_table`` (orders) and ``order_items_fact``.

    All seven tables switch to the new content together.  Orders count by their
    latest version.  A reference without a dimension row becomes null in
    ``fact_table``, so every key there finds its dimension.  Returns it as stored.
    """
    draft = store.draft()
    dims = {
        key: draft.write(name, tables[source].where(F.col(key).isNotNull()).dropDuplicates([key]))
        for name, source, key in DIMENSIONS
    }
    lines = draft.write("order_items_fact", tables["order_items"].distinct())
    orders = latest_versions(tables["food_orders"]).select("order_id", "order_date", "customer_id", "restaurant_id", "status", "total")
    draft.write("datetime_dim", datetime_dim(orders))
    # Drivers and line counts are found per order before they meet the orders.
    latest = F.max_by("driver_id", F.struct("estimated_delivery_time", "delivery_id"))
    driver = tables["deliveries"].groupBy("order_id").agg(latest.alias("driver_id"))
    counted = lines.groupBy("order_id").agg(F.count("*").alias("line_count"))
    facts = orders.join(driver, "order_id", "left").join(counted, "order_id", "left")
    for key in ("customer_id", "restaurant_id", "driver_id"):
        facts = _or_null(facts, key, dims[key])
    stored = draft.write("fact_table", facts.select(
        "order_id", clock_hour("order_date").alias("datetime_key"), "customer_id", "restaurant_id", "driver_id", "status",
        F.coalesce("total", F.lit(0.0)).alias("total"), F.coalesce("line_count", F.lit(0)).alias("line_count"),
    ))
    draft.commit()
    return stored


def star_schema(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The seven tables in force under ``path``, all of one load."""
    current = TableSet(spark, path).tables()
    return {name: current.read(name) for name in ("datetime_dim", *[d[0] for d in DIMENSIONS], "fact_table", "order_items_fact")}


STAR_SCHEMA_LOAD_SQL = f"""
WITH {SQL_CURRENT_ORDERS},
d AS (SELECT order_id, driver_id FROM deliveries QUALIFY row_number() OVER
  (PARTITION BY order_id ORDER BY estimated_delivery_time DESC, delivery_id DESC) = 1),
n AS (SELECT order_id, COUNT(*) AS line_count FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1)
SELECT c.order_id, date_trunc('hour', order_date) AS datetime_key,
  CASE WHEN customer_id IN (SELECT customer_id FROM customers) THEN customer_id END AS customer_id,
  CASE WHEN restaurant_id IN (SELECT restaurant_id FROM restaurants) THEN restaurant_id END AS restaurant_id,
  CASE WHEN driver_id IN (SELECT driver_id FROM drivers) THEN driver_id END AS driver_id,
  status, COALESCE(total, 0.0) AS total, COALESCE(line_count, 0) AS line_count
FROM cur c LEFT JOIN d ON c.order_id = d.order_id LEFT JOIN n ON c.order_id = n.order_id
"""
