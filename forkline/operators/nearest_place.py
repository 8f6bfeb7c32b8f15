"""Exact distance from many points to the nearest of many places.

Points are gathered into small cells.  For every cell the places around it are
searched in growing rings, until nothing outside the ring can be nearest to any
point of the cell.  Points then meet only the few places kept for their cell,
so no point is compared with all places.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.session import shared_dir

EARTH_RADIUS_KM = 6371.0

#: Cells are 360 / 2**level degrees wide and high.  The finest is about 1.2 km
#: high; at level 1 a cell and its neighbours cover the whole sphere.
FINEST_LEVEL = 15
LEVELS = (15, 13, 11, 9, 7, 5, 3, 1)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere between two points in degrees (haversine formula)."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    a = F.sin(half_lat) * F.sin(half_lat) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(half_lon) * F.sin(half_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _cell(degrees: Column, level: int) -> Column:
    return F.floor(degrees * (2.0**level / 360.0))


def _beyond_ring_km(lat: Column, level: int) -> Column:
    """Least distance from a point to anything outside the cells around its own."""
    if level <= 1:
        return F.lit(float("inf"))
    width = 2 * math.pi / 2**level
    sideways = F.asin(F.cos(F.radians(lat)) * math.sin(min(width, math.pi / 2)))
    return EARTH_RADIUS_KM * F.least(F.lit(width), sideways)


def _candidates(cells: DataFrame, places: DataFrame) -> DataFrame:
    """(cell_y, cell_x, place_lat, place_lon): all places that can be nearest to a point of a cell."""
    found, waiting = None, cells
    for level in LEVELS:
        around = F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)]))
        rings = waiting.withColumn("dy", around).withColumn("dx", around).withColumns({
            "y": _cell(F.col("lat"), level) + F.col("dy"), "x": F.pmod(_cell(F.col("lon"), level) + F.col("dx"), F.lit(2**level)),
        }).drop("dy", "dx").distinct()
        there = places.withColumns({"y": _cell(F.col("place_lat"), level), "x": F.pmod(_cell(F.col("place_lon"), level), F.lit(2**level))})
        met = rings.join(there, ["y", "x"]).withColumn(
            "km", great_circle_km(F.col("lat"), F.col("lon"), F.col("place_lat"), F.col("place_lon"))
        )
        # A place nearest to some point of the cell is at most two radii further from the middle than the nearest.
        reach = met.groupBy("cell_y", "cell_x").agg((F.min("km") + 2 * F.first("radius_km")).alias("reach_km"))
        settled = waiting.join(reach, ["cell_y", "cell_x"]).where(F.col("reach_km") < _beyond_ring_km(F.col("lat"), level))
        settled = settled.select("cell_y", "cell_x", "reach_km").checkpoint()
        kept = met.join(settled, ["cell_y", "cell_x"]).where("km <= reach_km").select("cell_y", "cell_x", "place_lat", "place_lon")
        found = kept if found is None else found.unionByName(kept)
        waiting = waiting.join(settled, ["cell_y", "cell_x"], "left_anti").checkpoint()
        if waiting.isEmpty():
            break
    return found


def nearest_km(points: DataFrame, places: DataFrame, id_col: str) -> DataFrame:
    """Distance in kilometres from every point to its nearest place.

    ``points`` has ``id_col`` (unique), latitude and longitude; ``places`` has
    latitude and longitude.  Places lacking a coordinate are ignored.  Returns
    (``id_col``, nearest_km); points lacking a coordinate have no row, nor has any
    when there are no places.
    """
    shared_dir(points.sparkSession)
    located = points.where("latitude is not null and longitude is not null").select(
        id_col, "latitude", "longitude",
        _cell(F.col("latitude"), FINEST_LEVEL).alias("cell_y"), _cell(F.col("longitude"), FINEST_LEVEL).alias("cell_x"),
    )
    size = 360.0 / 2**FINEST_LEVEL
    middle = [((F.col(c) + 0.5) * size).alias(name) for c, name in (("cell_y", "lat"), ("cell_x", "lon"))]
    # Half the diagonal of a cell at the equator, where cells are widest, and a margin for rounding.
    radius = F.lit(EARTH_RADIUS_KM * math.radians(size) / math.sqrt(2) * 1.001)
    cells = located.select("cell_y", "cell_x").distinct().select("cell_y", "cell_x", *middle, radius.alias("radius_km"))
    where = places.where("not isnan(latitude) and not isnan(longitude)").select(
        F.col("latitude").alias("place_lat"), F.col("longitude").alias("place_lon")
    ).distinct()
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("place_lat"), F.col("place_lon"))
    return located.join(_candidates(cells, where), ["cell_y", "cell_x"]).groupBy(id_col).agg(F.min(km).alias("nearest_km"))
