"""Dwellings per acre: per permit, per condo project, per zone and over time.

Located permit rows are first collapsed to one row per permit (its dwelling total
and its distinct points), so every spatial test afterwards runs on distinct
locations rather than on export rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import geometry as G
from .spatial import smallest_match, spatial_join

PERMIT_KEY = ["source", "year", "permit_number"]


def collapse_permits(located: DataFrame) -> DataFrame:
    """One row per permit with at least one located row.

    ``sum_dwellings`` adds the permit's distinct dwelling values (rows of one
    permit repeat its total once per parcel, so 4 and 4 give 4 while 4 and 6
    give 10); ``points`` counts its distinct located points.
    """
    is_located = F.col("notes").isNotNull()
    out = located.groupBy(*PERMIT_KEY).agg(
        F.min("address").alias("address"),
        F.sum_distinct(F.col("dwellings").cast("long")).alias("sum_dwellings"),
        F.count_distinct(F.when(is_located, F.struct("x", "y"))).cast("int").alias("points"),
        F.count_if(is_located).alias("_located"),
    )
    return out.filter(F.col("_located") > 0).drop("_located")


def permit_points(located: DataFrame) -> DataFrame:
    """Distinct located points of each permit: ``(source, year, permit_number, x, y)``."""
    return located.filter(F.col("notes").isNotNull()).select(*PERMIT_KEY, "x", "y").distinct()


def shaped_parcels(parcels: DataFrame) -> DataFrame:
    """Parcel rows with a shape, repeats included, their area in acres and a key of ``(parcelid, geometry)``."""
    shaped = parcels.filter(F.col("geometry").isNotNull())
    return shaped.select(
        "parcelid", "geometry", G.acres(F.col("geometry")).alias("acres"), F.xxhash64("parcelid", "geometry").alias("record")
    )


def parcel_records(parcels: DataFrame) -> DataFrame:
    """Distinct ``(parcelid, geometry)`` records with a shape, their area in acres and a record key."""
    return shaped_parcels(parcels).distinct()


def touched_parcels(points: DataFrame, records: DataFrame, keys: list[str] = PERMIT_KEY) -> DataFrame:
    """Per key, each distinct parcel record touched by any of its points; ``records`` may repeat."""
    distinct_pts = points.select("x", "y").distinct()
    hits = spatial_join(distinct_pts, records.select("parcelid", "geometry", "acres", "record")).distinct()
    return points.join(hits, ["x", "y"]).select(*keys, "parcelid", "acres", "record").dropDuplicates([*keys, "record"])


def floor_density(dwellings, acres):
    """``floor(dwellings / acres)`` as a double; null when acres is 0 or either side is null."""
    return F.floor(F.try_divide(F.col(dwellings).cast("double"), F.when(F.col(acres) != 0, F.col(acres)))).cast("double")


def permit_density(collapsed: DataFrame, points: DataFrame, records: DataFrame, footprints: DataFrame) -> DataFrame:
    """Parcel area, dwellings per acre and condo project of each permit touching a parcel.

    ``records`` comes from :func:`shaped_parcels`: a repeated record counts once, and
    is found by its key after the join, so whole shapes are not grouped before.
    ``footprints`` is ``(name, geometry)`` already in the parcels' coordinates. Area and project are found by
    two separate joins, so touching two projects never doubles a permit's acres.
    """
    touched = touched_parcels(points, records)
    area = touched.groupBy(*PERMIT_KEY).agg(F.sum("acres").alias("acres"), F.min("parcelid").alias("geocode"))
    project = smallest_match(points, PERMIT_KEY, footprints, "name").withColumnRenamed("name", "condo_proj")
    out = collapsed.join(area, PERMIT_KEY).join(project, PERMIT_KEY, "left")
    return out.select(
        *PERMIT_KEY,
        "geocode",
        "address",
        "sum_dwellings",
        "acres",
        floor_density("sum_dwellings", "acres").alias("duac"),
        "condo_proj",
    )


def project_density(density: DataFrame, project_acres: DataFrame, area_per_permit: bool = False) -> DataFrame:
    """Dwellings, area and floored density per condo project, source and year.

    A project's area is counted once however many permits it holds; with
    ``area_per_permit`` it is counted once per permit instead.
    """
    per = density.filter(F.col("condo_proj").isNotNull()).groupBy("source", "year", "condo_proj").agg(
        F.sum("sum_dwellings").alias("sum_dwellings"), F.count(F.lit(1)).alias("_permits")
    )
    pa = project_acres.select(F.col("name").alias("condo_proj"), "acres")
    j = per.join(pa, "condo_proj", "left")
    if area_per_permit:
        j = j.withColumn("acres", F.col("acres") * F.col("_permits"))
    return j.select(
        "source",
        "year",
        F.col("condo_proj").alias("name"),
        "sum_dwellings",
        "acres",
        floor_density("sum_dwellings", "acres").alias("proj_duac"),
    )


def raise_zero(c):
    """A floored density of 0 becomes 1; null stays null."""
    return F.when(F.col(c) == 0, F.lit(1.0)).otherwise(F.col(c))


def finalize_density(density: DataFrame, projects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Condo permits take their project's density, then zero densities become one.

    Returns ``(permit rows, project rows)``.
    """
    p = projects.select(
        "source", "year", F.col("name").alias("condo_proj"), F.col("proj_duac").alias("_pd"), F.lit(True).alias("_has")
    )
    j = density.join(p, ["source", "year", "condo_proj"], "left")
    duac = F.when(F.col("condo_proj").isNotNull() & F.col("_has").isNotNull(), F.col("_pd")).otherwise(F.col("duac"))
    permits = j.withColumn("duac", duac).withColumn("duac", raise_zero("duac")).drop("_pd", "_has")
    return permits.select(*density.columns), projects.withColumn("proj_duac", raise_zero("proj_duac"))


def housing_class(dwellings):
    """'sfr' for 1, 'duplex' for 2, 'multi' for 3 or more; null otherwise."""
    d = F.col(dwellings)
    return F.when(d == 1, F.lit("sfr")).when(d == 2, F.lit("duplex")).when(d >= 3, F.lit("multi"))


def zoning_density(
    density: DataFrame,
    points: DataFrame,
    zones: DataFrame,
    parent_shapes: DataFrame,
    parent_acres: DataFrame,
    low: int = 1,
    high: int = 100,
) -> DataFrame:
    """Dwellings per acre by geocode and zone, for developments of ``low < dwellings < high``.

    ``zones`` is ``(base, geometry)``; ``parent_shapes`` is ``(parent_id, geometry)``
    with one row per member shape of each dissolved parent (a point touches the
    union exactly when it touches a member); ``parent_acres`` is ``(parent_id, acres)``.
    """
    key = ["source", "year", "geocode"]
    per_geo = density.groupBy(*key).agg(F.sum("sum_dwellings").alias("dwellings"))
    geo_points = density.select(*PERMIT_KEY, "geocode").join(points, PERMIT_KEY).select(*key, "x", "y").distinct()
    zoning = smallest_match(geo_points, key, zones, "base").withColumnRenamed("base", "zoning")
    kept = per_geo.filter((F.col("dwellings") > low) & (F.col("dwellings") < high))
    pts = geo_points.join(kept.select(*key), key, "left_semi")
    distinct_pts = pts.select("x", "y").distinct()
    hits = spatial_join(distinct_pts, parent_shapes.select("parent_id", "geometry")).select("x", "y", "parent_id").distinct()
    parents = pts.join(hits, ["x", "y"]).select(*key, "parent_id").distinct()
    out = kept.join(zoning, key, "left").join(parents, key).join(parent_acres, "parent_id", "left")
    return out.select(
        *key, "dwellings", "zoning", "parent_id", "acres", floor_density("dwellings", "acres").alias("duac")
    )


def rank_row_density(located: DataFrame, permit_types: DataFrame, records: DataFrame) -> DataFrame:
    """Density of each located row on each parcel row it sits on, single-family codes excluded, ranked.

    ``records`` are the parcel layer's rows with area; a row that is repeated there counts each time.
    """
    rows = located.filter(F.col("notes").isNotNull()).drop("permit_type").join(permit_types, PERMIT_KEY, "left")
    rows = rows.filter(F.col("permit_type").isNull() | ~F.lower(F.col("permit_type")).startswith("bns"))
    distinct_pts = rows.select("x", "y").distinct()
    hits = spatial_join(distinct_pts, records.select("parcelid", "geometry", "acres"))
    j = rows.join(hits, ["x", "y"])
    j = j.withColumn("duac", floor_density("dwellings", "acres")).filter(F.col("duac").isNotNull())
    ranked = j.select(*PERMIT_KEY, "parcelid", "dwellings", "acres", "duac").transform(dense_rank_desc("duac"))
    return ranked.select(*PERMIT_KEY, "parcelid", "dwellings", "acres", "duac", "rank")


def dense_rank_desc(value: str):
    """Add ``rank`` = 1 + the number of rows with a larger ``value``, without a global sort.

    Rows are counted per distinct value first; only that histogram (one row per
    distinct floored density, not per permit) is ordered in one task, and the
    ranks are joined back.
    """

    def run(df: DataFrame) -> DataFrame:
        hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
        above = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
        ranks = hist.withColumn("rank", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("long")).drop("_n")
        return df.join(ranks, value)

    return run


def cumulative_project_density(density: DataFrame, project_acres: DataFrame) -> DataFrame:
    """Running dwellings and floored density of each condo project year by year, both sources together."""
    per = density.filter(F.col("condo_proj").isNotNull()).groupBy(F.col("condo_proj").alias("name"), "year").agg(
        F.sum("sum_dwellings").alias("dwellings")
    )
    w = Window.partitionBy("name").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = per.withColumn("cumulative", F.sum("dwellings").over(w)).join(project_acres.select("name", "acres"), "name", "left")
    return j.select("name", "year", "dwellings", "cumulative", "acres", floor_density("cumulative", "acres").alias("cum_duac"))


def merge_density_years(final: DataFrame) -> DataFrame:
    """One row per permit number: its latest year's row (ties to the smallest source), with its year count."""
    row = F.struct("source", "year", "sum_dwellings", "acres", "duac")
    latest_first = F.struct((-F.col("year")).alias("neg_year"), F.col("source"))
    best = final.groupBy("permit_number").agg(
        F.min_by(row, latest_first).alias("_r"), F.count_distinct("year").alias("years")
    )
    return best.select(
        "permit_number", "_r.source", "_r.year", "_r.sum_dwellings", "_r.acres", "_r.duac", "years"
    )
