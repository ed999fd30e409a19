"""How much of each condo project's land already carries permitted units."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geometry import SQUARE_FEET_PER_ACRE
from .density import PERMIT_KEY
from .dissolve import shared_land
from .spatial import spatial_join


def built_parcels(permits: DataFrame, points: DataFrame, records: DataFrame) -> DataFrame:
    """``(name, geometry)``: the parcel records that the points of each project's permits touch.

    ``permits`` has a project ``name`` per permit. Where a point touches the parcel of a unit and the whole lot that the
    unit belongs to (its id with the last four characters ``0000``), only the unit counts.
    """
    places = permits.join(points, PERMIT_KEY).select("name", "x", "y").distinct()
    touched = spatial_join(places.select("x", "y").distinct(), records.select("parcelid", "record", "geometry"))
    lot = F.expr("left(parcelid, greatest(length(parcelid) - 4, 0))")
    is_unit = ~F.col("parcelid").endswith("0000")
    with_units = touched.withColumn("lot", lot).withColumn("units", F.max(is_unit).over(Window.partitionBy("x", "y", "lot")))
    counted = with_units.filter(is_unit | ~F.col("units")).select("x", "y", "record")
    return places.join(counted, ["x", "y"]).select("name", "record").distinct().join(records, "record").select("name", "geometry")


def project_buildout(density: DataFrame, points: DataFrame, records: DataFrame, footprints: DataFrame, project_acres: DataFrame) -> DataFrame:
    """Per condo project: its permits, their dwellings, its acres, and how many of these permitted parcels cover.

    ``project_acres`` has one row per project; land under several parcels or footprints counts once.
    """
    permits = density.filter("condo_proj is not null").withColumnRenamed("condo_proj", "name")
    totals = permits.groupBy("name").agg(F.count("*").alias("permits"), F.sum("sum_dwellings").alias("sum_dwellings"))
    built = shared_land(footprints, built_parcels(permits, points, records), "name")
    built = built.select("name", (F.col("union_area") / SQUARE_FEET_PER_ACRE).alias("built_acres"))
    found = project_acres.select("name", "acres").join(totals, "name", "left").join(built, "name", "left")
    share = F.when(F.col("acres") > 0, F.least(F.col("built_acres") / F.col("acres"), F.lit(1.0)))
    return (
        found.fillna(0, ["permits", "sum_dwellings", "built_acres"])
        .select("name", "permits", "sum_dwellings", "acres", "built_acres", share.alias("built_share"))
    )
