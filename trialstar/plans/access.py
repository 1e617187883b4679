"""How far patients must travel to the nearest active study of a condition."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialstar.functions import EARTH_RADIUS_KM, haversine_km

CELL_DEGREES = 2.0
#: No point of a cell is farther from its centre: half a cell in both directions, at the equator.
CELL_REACH_KM = 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(2) * math.sin(math.radians(CELL_DEGREES / 2) / 2)) + 0.001


def _cell(degrees: str, highest: float) -> Column:
    """The middle of the grid cell that holds a coordinate; the ``highest`` one lies in the last cell."""
    middle = (F.floor(F.col(degrees) / CELL_DEGREES) + 0.5) * CELL_DEGREES
    return F.least(middle, F.lit(highest - CELL_DEGREES / 2))


def studied_places(places: DataFrame, site_links: DataFrame, conditions: DataFrame, flags: DataFrame) -> DataFrame:
    """Places on the map and the conditions studied there, with ``serves`` for an active study."""
    at = places.where("latitude between -90 and 90 and longitude between -180 and 180").select(
        "site_key", "latitude", "longitude")
    links = site_links.select("study_key", "site_key").distinct().join(
        conditions.select("study_key", "condition_key").distinct(), "study_key").join(
        flags.where("is_active"), "study_key", "left")
    return links.groupBy("site_key", "condition_key").agg(
        F.bool_or(F.coalesce("is_active", F.lit(False))).alias("serves")).join(at, "site_key")


def underserved_places(studied: DataFrame) -> DataFrame:
    """Each studied place and condition with the nearest place that has an active study of it.

    Sites of a city often share its coordinates, so distances are taken between distinct
    points.  A grid narrows the search: a cell's points can have their nearest one only in cells
    about as near as the nearest serving cell.  Cells are compared with cells of the same
    condition, and their number is bounded by the grid.
    """
    points = studied.groupBy("condition_key", "latitude", "longitude").agg(
        F.min(F.when(F.col("serves"), F.col("site_key"))).alias("server")).withColumns(
        {"row": _cell("latitude", 90.0), "col": _cell("longitude", 180.0)})
    serving = points.where("server is not null").select(
        "condition_key", F.col("latitude").alias("to_lat"), F.col("longitude").alias("to_lon"), "server",
        F.col("row").alias("to_row"), F.col("col").alias("to_col"))
    asking = points.where("server is null").drop("server")
    between = haversine_km("row", "col", "to_row", "to_col")
    cells = asking.select("condition_key", "row", "col").distinct().join(
        serving.select("condition_key", "to_row", "to_col").distinct(), "condition_key").withColumn("between", between)
    nearest = F.min("between").over(Window.partitionBy("condition_key", "row", "col"))
    near = cells.withColumn("nearest", nearest).where(F.col("between") <= F.col("nearest") + 4 * CELL_REACH_KM)
    distance = haversine_km("latitude", "longitude", "to_lat", "to_lon")
    point = ["condition_key", "latitude", "longitude"]
    found = asking.join(near, ["condition_key", "row", "col"]).join(
        serving, ["condition_key", "to_row", "to_col"]).groupBy(*point).agg(
        F.min(F.struct(distance.alias("distance_km"), F.col("server").alias("nearest_site_key"))).alias("found"))
    here = points.where("server is not null").select(
        *point, F.struct(F.lit(0.0).alias("distance_km"), F.col("server").alias("nearest_site_key")).alias("found"))
    return studied.join(found.unionByName(here), point, "left").select(
        "site_key", "condition_key", "found.distance_km", "found.nearest_site_key")
