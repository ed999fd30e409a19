"""Summaries of permitted dwellings by region, class, block, zone and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .density import PERMIT_KEY, housing_class
from .spatial import smallest_match, spatial_join


def permit_regions(points: DataFrame, regions: DataFrame, name_col: str) -> DataFrame:
    """Each permit's region: the smallest name among regions any of its points touches."""
    polys = regions.select(F.col(name_col).alias("region"), "geometry")
    return smallest_match(points, PERMIT_KEY, polys, "region")


def region_summary(density: DataFrame, points: DataFrame, regions: DataFrame, name_col: str = "nhood_name") -> DataFrame:
    """Dwellings per region, source, year and housing class; each permit counts in one region."""
    regions_of = permit_regions(points, regions, name_col)
    classed = density.select(*PERMIT_KEY, "sum_dwellings", housing_class("sum_dwellings").alias("housing_class"))
    j = classed.filter(F.col("housing_class").isNotNull()).join(regions_of, PERMIT_KEY)
    return j.groupBy("source", "year", "region", "housing_class").agg(F.sum("sum_dwellings").alias("sum_dwellings"))


def region_address_detail(density: DataFrame, points: DataFrame, regions: DataFrame, name_col: str = "nhood_name") -> DataFrame:
    """Multi-family dwelling totals per address and the region holding it."""
    regions_of = permit_regions(points, regions, name_col)
    multi = density.filter(F.col("sum_dwellings") >= 3).select(*PERMIT_KEY, "address", "sum_dwellings")
    j = multi.join(regions_of, PERMIT_KEY)
    return j.groupBy("source", "year", "address", "region").agg(F.sum("sum_dwellings").alias("sum_dwellings"))


def combine_summaries(*summaries: DataFrame, distinct: bool = False) -> DataFrame:
    """Totals per region and class across summaries; ``distinct`` first drops equal subtotal rows."""
    rows = summaries[0]
    for s in summaries[1:]:
        rows = rows.unionByName(s)
    if distinct:
        rows = rows.distinct()
    return rows.groupBy("region", "housing_class").agg(
        F.sum("sum_dwellings").alias("sum_dwellings"), F.count_distinct("year").alias("years")
    )


def multi_dwelling_permits(permits: DataFrame, minimum: int = 3) -> DataFrame:
    """Permits whose dwellings on one parcel add up to at least ``minimum``."""
    per = permits.groupBy(*PERMIT_KEY, "geocode").agg(F.sum(F.col("dwellings").cast("long")).alias("total"))
    return per.filter(F.col("total") >= minimum).select(*PERMIT_KEY, "total").distinct()


def count_points_within(addrs: DataFrame, regions: DataFrame, name_col: str = "nhood_name") -> DataFrame:
    """Address points strictly inside each region, counted once per point row and name."""
    pts = addrs.select(F.col("geometry.x").alias("x"), F.col("geometry.y").alias("y"))
    counted = pts.groupBy("x", "y").agg(F.count(F.lit(1)).alias("_n"))
    polys = regions.select(F.col(name_col).alias("_name"), "geometry")
    hits = spatial_join(counted, polys, predicate="within").select("x", "y", "_n", "_name").distinct()
    return hits.groupBy(F.col("_name").alias(name_col)).agg(F.sum("_n").alias("points"))


def polygon_rollup(density: DataFrame, points: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per census block with permits: permit count, dwelling total and the block's population value."""
    block_of = smallest_match(points, PERMIT_KEY, blocks.select("geoid", "geometry"), "geoid")
    j = density.select(*PERMIT_KEY, "sum_dwellings").join(block_of, PERMIT_KEY)
    per = j.groupBy("geoid").agg(F.count(F.lit(1)).alias("permits"), F.sum("sum_dwellings").alias("sum_dwellings"))
    return per.join(blocks.select("geoid", "d002"), "geoid", "left").select("geoid", "permits", "sum_dwellings", "d002")


def attach_attributes(layer: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Table columns added to layer rows by key; rows without a partner on either side drop."""
    return layer.join(table, key)


def new_residents(rollup: DataFrame, households: DataFrame) -> DataFrame:
    """New residents per block: permitted dwellings times the block's mean household size."""
    size = households.groupBy("geoid").agg(F.avg("hd01_s04").alias("household_size"))
    j = rollup.join(size, "geoid", "left")
    return j.select("geoid", "sum_dwellings", "household_size", (F.col("sum_dwellings") * F.col("household_size")).alias("new_residents"))


def density_by_region(density: DataFrame, points: DataFrame, regions: DataFrame, areas: DataFrame, name_col: str = "nhood_name") -> DataFrame:
    """Permits and dwellings per region and year, and dwellings per acre of the region's land in ``areas (region, acres)``."""
    permits = density.select(*PERMIT_KEY, "sum_dwellings").join(permit_regions(points, regions, name_col), PERMIT_KEY)
    totals = permits.groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("permits"), F.coalesce(F.sum("sum_dwellings"), F.lit(0)).alias("sum_dwellings")
    )
    per_acre = F.when(F.col("acres") > 0, F.col("sum_dwellings") / F.col("acres"))
    return totals.join(areas, "region", "left").withColumn("density", per_acre).select(
        "region", "year", "permits", "sum_dwellings", "acres", "density"
    )


def new_residents_by_region(
    density: DataFrame, points: DataFrame, regions: DataFrame, blocks: DataFrame, households: DataFrame, name_col: str = "nhood_name"
) -> DataFrame:
    """New residents per region: each permit's dwellings times the mean household size of its census block.

    Dwellings of permits without a block or household size are counted in ``unestimated_dwellings`` instead.
    """
    size = households.groupBy("geoid").agg(F.avg("hd01_s04").alias("household_size"))
    block_of = smallest_match(points, PERMIT_KEY, blocks.select("geoid", "geometry"), "geoid")
    permits = (
        density.select(*PERMIT_KEY, "sum_dwellings")
        .join(permit_regions(points, regions, name_col), PERMIT_KEY)
        .join(block_of, PERMIT_KEY, "left")
        .join(size, "geoid", "left")
    )
    unestimated = F.when(F.col("household_size").isNull(), F.col("sum_dwellings"))
    return permits.groupBy("region").agg(
        F.count(F.lit(1)).alias("permits"),
        F.coalesce(F.sum("sum_dwellings"), F.lit(0)).alias("sum_dwellings"),
        F.sum(F.col("sum_dwellings") * F.col("household_size")).alias("new_residents"),
        F.coalesce(F.sum(unestimated), F.lit(0)).alias("unestimated_dwellings"),
    )


def dwellings_by_zone(density: DataFrame, points: DataFrame, zones: DataFrame) -> DataFrame:
    """Permits and dwellings per zoning code, source and year; each permit in its smallest code touched."""
    zone_of = smallest_match(points, PERMIT_KEY, zones.select("base", "geometry"), "base")
    j = density.select(*PERMIT_KEY, "sum_dwellings").join(zone_of, PERMIT_KEY)
    return j.groupBy("source", "year", "base").agg(
        F.count(F.lit(1)).alias("permits"), F.sum("sum_dwellings").alias("sum_dwellings")
    )


def housing_trend(density: DataFrame) -> DataFrame:
    """Per year and housing class: permits, dwellings and the class's share of the year's dwellings."""
    classed = density.select("year", "sum_dwellings", housing_class("sum_dwellings").alias("housing_class")).filter(
        F.col("housing_class").isNotNull()
    )
    per = classed.groupBy("year", "housing_class").agg(
        F.count(F.lit(1)).alias("permits"), F.sum("sum_dwellings").alias("sum_dwellings")
    )
    totals = per.groupBy("year").agg(F.sum("sum_dwellings").alias("_total"))
    return per.join(totals, "year").select(
        "year", "housing_class", "permits", "sum_dwellings", F.try_divide(F.col("sum_dwellings"), F.col("_total")).alias("share")
    )


def unlocated_report(located: DataFrame) -> DataFrame:
    """Per source and year: permits, those never placed, unplaced rows and the dwellings left off the map."""
    per = located.groupBy(*PERMIT_KEY).agg(
        F.count_if(F.col("notes").isNotNull()).alias("_located"),
        F.count_if(F.col("notes").isNull()).alias("_unlocated_rows"),
        F.sum_distinct(F.col("dwellings").cast("long")).alias("_dw"),
    )
    unplaced = F.col("_located") == 0
    return per.groupBy("source", "year").agg(
        F.count(F.lit(1)).alias("permits"),
        F.count_if(unplaced).alias("unlocated_permits"),
        F.sum("_unlocated_rows").alias("unlocated_rows"),
        F.coalesce(F.sum(F.when(unplaced, F.col("_dw"))), F.lit(0)).cast("long").alias("unlocated_dwellings"),
    )


def monthly_volume(permits: DataFrame) -> DataFrame:
    """Permits, rows and dwellings per source and month of first issue."""
    per = permits.groupBy(*PERMIT_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum_distinct(F.col("dwellings").cast("long")).alias("_dw"),
        F.min("permit_issued_date").alias("_first"),
    )
    return per.groupBy("source", "year", F.trunc("_first", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("permits"), F.sum("_rows").alias("rows"), F.sum("_dw").alias("sum_dwellings")
    )
