"""Which orders one driver could have delivered together."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.operators.nearest_place import EARTH_RADIUS_KM, great_circle_km
from forkline.operators.enrichment import ts_literal
from forkline.operators.versions import completed
from forkline.plans.common import SQL_CURRENT_ORDERS, customers_once, orders_now


class _Grid:
    """Map cells so small that two points of one cell are never further apart than ``max_km``.

    Cells are rows of equal height; each row is cut into as many equal columns as
    its longest parallel needs.
    """

    def __init__(self, max_km: float):
        self.angle = min(max_km / EARTH_RADIUS_KM, math.pi)
        # The sides of a square whose diagonal is the chord of the greatest distance.
        self.side = math.degrees(math.sqrt(2) * math.sin(self.angle / 2)) * (1 - 1e-9)

    def row(self, lat: Column) -> Column:
        return F.floor(lat / self.side)

    def columns(self, row: Column) -> Column:
        """Number of cells in a row."""
        to_equator = F.when(row >= 0, row).otherwise(-row - 1) * self.side
        return F.greatest(F.lit(1), F.ceil(360 / self.side * F.cos(F.radians(to_equator))))

    def column(self, lon: Column, row: Column) -> Column:
        return F.pmod(F.floor((lon + 180) / 360 * self.columns(row)), self.columns(row))

    def around(self, lat: Column, lon: Column) -> Column:
        """All cells that may hold a point within the greatest distance."""
        reach = math.degrees(self.angle) * (1 + 1e-9)
        rows = F.sequence(self.row(F.greatest(lat - reach, F.lit(-90.0))), self.row(F.least(lat + reach, F.lit(90.0))))
        # Longitudes within reach, all of them where a pole is.
        sideways = F.when(F.abs(lat) + reach >= 90, 180.0).otherwise(
            F.degrees(F.asin(F.least(F.lit(1.0), math.sin(self.angle) / F.cos(F.radians(lat))))) * (1 + 1e-9)
        )

        def cells(row: Column) -> Column:
            first, last = (F.floor((lon + 180 + way * sideways) / 360 * self.columns(row)) for way in (-1, 1))
            last = F.least(last, first + self.columns(row) - 1)
            return F.transform(F.sequence(first, last), lambda x: F.struct(
                row.alias("cell_y"), F.pmod(x, self.columns(row)).alias("cell_x")
            ))

        return F.flatten(F.transform(rows, cells))


def shared_trips(food_orders: DataFrame, customers: DataFrame, max_minutes: float = 15, max_km: float = 5) -> DataFrame:
    """Per restaurant, the completed orders that could share a trip with another.

    Two orders can when they were placed at most ``max_minutes`` apart for customers
    who live at most ``max_km`` apart (both above 0).  Orders of unknown customers are left out.

    Orders are gathered by restaurant, time slot and map cell, small enough that
    all orders of one cell can share a trip.  Only an order alone in its cell is
    compared with those around it, so the work grows with the number of orders
    even where one restaurant has most of them.
    """
    grid, slot = _Grid(max_km), int(max_minutes * 60_000_000)
    homes = customers_once(customers, ["customer_id", "latitude", "longitude"])
    orders = completed(orders_now(food_orders, ["restaurant_id", "customer_id", "order_date", "status"]))
    placed = orders.join(homes, "customer_id").select(
        "restaurant_id", "order_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        F.timestamp_diff("MICROSECOND", ts_literal(dt.datetime(1970, 1, 1)), F.col("order_date")).alias("at"),
    ).withColumns({"slot": F.floor(F.col("at") / slot), "cell_y": grid.row(F.col("lat"))})
    placed = placed.withColumn("cell_x", grid.column(F.col("lon"), F.col("cell_y")))
    where = ["restaurant_id", "slot", "cell_y", "cell_x"]
    cells = placed.groupBy(*where).agg(F.count("*").alias("orders"), F.min(F.struct("order_id", "at", "lat", "lon")).alias("one"))

    # A restaurant has at most as many slots as its history has quarters of an hour.
    nearby = Window.partitionBy("restaurant_id").orderBy("slot").rangeBetween(-1, 1)
    slots = cells.groupBy("restaurant_id", "slot").agg(F.sum("orders").alias("orders"))
    busy = slots.withColumn("near", F.sum("orders").over(nearby)).where("near > 1").select("restaurant_id", "slot")
    alone = cells.where("orders = 1").join(busy, ["restaurant_id", "slot"], "left_semi").select("restaurant_id", "slot", "one.*")
    asked = alone.select(
        "restaurant_id", F.explode(F.array(*[F.col("slot") + n for n in (-1, 0, 1)])).alias("slot"),
        *[F.col(c).alias(f"own_{c}") for c in ("order_id", "at", "lat", "lon")],
    ).select("*", F.inline(grid.around(F.col("own_lat"), F.col("own_lon"))))
    together = (
        (F.col("order_id") != F.col("own_order_id")) & (F.abs(F.col("at") - F.col("own_at")) <= slot)
        & (great_circle_km(F.col("lat"), F.col("lon"), F.col("own_lat"), F.col("own_lon")) <= max_km)
    )
    found = asked.join(placed, where).where(together).select("restaurant_id", "own_order_id").distinct()

    crowded = F.when(F.col("orders") > 1, F.col("orders")).otherwise(0)
    figures = cells.select("restaurant_id", "orders", crowded.alias("shareable")).unionByName(
        found.select("restaurant_id", F.lit(0).alias("orders"), F.lit(1).alias("shareable"))
    )
    return figures.groupBy("restaurant_id").agg(
        F.sum("orders").alias("order_count"), F.sum("shareable").alias("shareable_orders")
    ).withColumn("shareable_pct", F.col("shareable_orders") * 100.0 / F.col("order_count"))


SHARED_TRIPS_SQL = f"""
WITH {SQL_CURRENT_ORDERS},
home AS (SELECT DISTINCT customer_id, radians(latitude) AS lat, radians(longitude) AS lon FROM customers),
o AS (SELECT cur.restaurant_id, cur.order_id, cur.order_date, lat, lon FROM cur JOIN home USING (customer_id)
  WHERE status = 'Completed'),
near AS (SELECT DISTINCT a.order_id FROM o a JOIN o b ON a.restaurant_id = b.restaurant_id AND a.order_id <> b.order_id
  AND b.order_date BETWEEN a.order_date - INTERVAL 15 MINUTE AND a.order_date + INTERVAL 15 MINUTE
  WHERE 2 * 6371.0 * asin(least(1.0, sqrt(
    pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) <= 5)
SELECT restaurant_id, COUNT(*) AS order_count, COUNT(near.order_id) AS shareable_orders,
  COUNT(near.order_id) * 100.0 / COUNT(*) AS shareable_pct
FROM o LEFT JOIN near USING (order_id) GROUP BY 1
"""
