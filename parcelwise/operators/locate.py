"""Placing permit rows on the map: hand corrections, then parcel and address lookups.

Every lookup is reduced to one row per key before it is joined (the smallest
point, the smallest id), so a key repeated in a layer never multiplies permit
rows and every pick is deterministic. All joins are equi-joins on text keys;
adaptive execution chooses broadcast or sort-merge from the measured sizes and
splits a skewed key (a large development site, the empty address) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import geometry as G
from .spatial import spatial_join

POINT = "struct<x:double,y:double>"


def parse_overrides(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split correction lines into (accepted, rejected).

    Exact repeats count once. A permit with two or more different lines is a
    conflict: all its lines are rejected and none is applied.
    """
    distinct = lines.select("permit_number", "address", "geocode").distinct()
    counts = distinct.groupBy("permit_number").agg(F.count(F.lit(1)).alias("_lines"))
    tagged = distinct.join(counts, "permit_number")
    accepted = tagged.filter(F.col("_lines") == 1).drop("_lines")
    rejected = tagged.filter(F.col("_lines") > 1).drop("_lines")
    return accepted, rejected


def apply_overrides(permits: DataFrame, overrides: DataFrame) -> DataFrame:
    """Give listed permits the corrected geocode and address; drop those marked ``REMOVE``."""
    o = overrides.select(
        "permit_number", F.col("geocode").alias("_o_geocode"), F.col("address").alias("_o_address"), F.lit(True).alias("_o")
    )
    j = permits.join(o, "permit_number", "left")
    hit = F.col("_o").isNotNull()
    out = j.withColumn("geocode", F.when(hit, F.col("_o_geocode")).otherwise(F.col("geocode"))).withColumn(
        "address", F.when(hit, F.col("_o_address")).otherwise(F.col("address"))
    )
    out = out.withColumn("overridden", hit).drop("_o_geocode", "_o_address", "_o")
    return out.filter(~F.col("geocode").eqNullSafe("REMOVE"))


def parcel_points(parcels: DataFrame) -> DataFrame:
    """Per parcel id, the smallest interior point of its records with a shape of positive area.

    Points are computed on the scanned rows, before any shuffle, so this costly
    expression runs in every scan task; repeated records cannot change a minimum.
    """
    shaped = parcels.filter(F.col("geometry").isNotNull())
    pts = shaped.select("parcelid", G.interior_point(F.col("geometry")).alias("p"), G.area(F.col("geometry")).alias("a"))
    return pts.filter((F.col("a") > 0) & F.col("p").isNotNull()).groupBy("parcelid").agg(F.min("p").alias("p"))


def address_points_by_address(addrs: DataFrame) -> DataFrame:
    """Per full address, its smallest point and, at that point, the smallest parcel id."""
    ordered = F.struct(F.col("geometry.x"), F.col("geometry.y"), F.col("parcelid").isNull(), F.col("parcelid"))
    best = addrs.groupBy("fulladdress").agg(F.min(ordered).alias("_b"))
    return best.select(
        "fulladdress",
        F.struct(F.col("_b.x").alias("x"), F.col("_b.y").alias("y")).alias("p"),
        F.col("_b.parcelid").alias("point_parcelid"),
    )


def locate_permits(permits: DataFrame, parcels: DataFrame, addrs: DataFrame, order=("geocode", "fulladdr", "a.parcelid")) -> DataFrame:
    """Give each permit row a point: its parcel's interior point, else its address point,
    else an address point on its parcel. ``notes`` records the lookup that succeeded.

    Lookups by parcel id (parcel interior points and address points on the parcel)
    share one table keyed by id, so permits are joined twice, not three times.
    """
    by_parcel_shape = parcel_points(parcels).select("parcelid", F.col("p").alias("p_geocode"), F.lit(None).cast(POINT).alias("p_apid"))
    by_point_parcel = (
        addrs.filter(F.col("parcelid").isNotNull())
        .groupBy("parcelid")
        .agg(F.min("geometry").alias("p_apid"))
        .select("parcelid", F.lit(None).cast(POINT).alias("p_geocode"), "p_apid")
    )
    by_id = by_parcel_shape.unionByName(by_point_parcel).groupBy("parcelid").agg(
        F.min("p_geocode").alias("p_geocode"), F.min("p_apid").alias("p_apid")
    )
    by_addr = addrs.groupBy("fulladdress").agg(F.min("geometry").alias("p_fulladdr"))
    j = permits.join(by_id, permits["geocode"] == by_id["parcelid"], "left").drop("parcelid")
    j = j.join(by_addr, j["address"] == by_addr["fulladdress"], "left").drop("fulladdress")
    columns = {"geocode": "p_geocode", "fulladdr": "p_fulladdr", "a.parcelid": "p_apid"}
    pt = F.coalesce(*[F.col(columns[m]) for m in order])
    notes = None
    for m in order:
        notes = (F.when if notes is None else notes.when)(F.col(columns[m]).isNotNull(), F.lit(m))
    out = j.withColumn("notes", notes).withColumn("x", pt.x).withColumn("y", pt.y)
    return out.drop(*columns.values())


def locate_by_coverage(permits: DataFrame, parcels: DataFrame, addrs: DataFrame) -> DataFrame:
    """Per source and year, the single lookup method that matches every row, if any."""
    rates = match_counts(permits, parcels, addrs)
    method = (
        F.when(F.col("address_matches") == F.col("rows"), F.lit("address"))
        .when(F.col("parcel_matches") == F.col("rows"), F.lit("parcel"))
        .otherwise(F.lit("repair"))
    )
    return rates.select("source", "year", "rows", "address_matches", "parcel_matches", method.alias("method"))


def match_counts(permits: DataFrame, parcels: DataFrame, addrs: DataFrame) -> DataFrame:
    """Per source and year: rows, rows whose geocode is a parcel with a shape, rows whose address is an address point.

    Each side is reduced to its distinct keys first, so a row counts once however
    many records carry its key.
    """
    shaped_ids = parcels.filter(F.col("geometry").isNotNull()).select(F.col("parcelid").alias("_pid")).distinct().withColumn("_pm", F.lit(True))
    known = addrs.select(F.col("fulladdress").alias("_fa")).distinct().withColumn("_am", F.lit(True))
    j = permits.join(shaped_ids, permits["geocode"] == shaped_ids["_pid"], "left")
    j = j.join(known, j["address"] == known["_fa"], "left")
    return j.groupBy("source", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_pm").isNotNull()).alias("parcel_matches"),
        F.count_if(F.col("_am").isNotNull()).alias("address_matches"),
    )


def match_rates(permits: DataFrame, parcels: DataFrame, addrs: DataFrame) -> DataFrame:
    c = match_counts(permits, parcels, addrs)
    return c.select(
        "source",
        "year",
        "rows",
        "parcel_matches",
        "address_matches",
        (F.col("parcel_matches") / F.col("rows")).alias("parcel_rate"),
        (F.col("address_matches") / F.col("rows")).alias("address_rate"),
        ((F.col("parcel_matches") == F.col("rows")) & (F.col("address_matches") == F.col("rows"))).alias("all_matched"),
    )


def drop_unlocated_siblings(located: DataFrame) -> DataFrame:
    """Drop unlocated rows of permits that have at least one located row."""
    located_keys = (
        located.filter(F.col("notes").isNotNull()).select("source", "year", "permit_number").distinct().withColumn("_has", F.lit(True))
    )
    j = located.join(located_keys, ["source", "year", "permit_number"], "left")
    return j.filter(F.col("notes").isNotNull() | F.col("_has").isNull()).drop("_has")


def parent_id(geocode, digits: int = 3):
    """The parcel id with its last ``digits`` characters replaced by zeros; ids keep their length."""
    g = F.col(geocode) if isinstance(geocode, str) else geocode
    n = F.length(g)
    return F.when(n < digits, g).otherwise(F.concat(F.substring(g, F.lit(1), n - digits), F.lit("0" * digits)))


def locate_by_prefix(located: DataFrame, parent_points: DataFrame, digits: int = 3) -> DataFrame:
    """Place unlocated condo-unit rows on the dissolved parent parcel sharing their id prefix.

    ``parent_points`` is ``(parent_id, x, y)``: one interior point per dissolved parent.
    """
    g = F.col("geocode")
    eligible = F.col("notes").isNull() & (F.length(g) >= digits + 1) & ~g.endswith("0" * digits)
    with_parent = located.withColumn("_parent", F.when(eligible, parent_id(g, digits)))
    pp = parent_points.select(F.col("parent_id").alias("_parent"), F.col("x").alias("_px"), F.col("y").alias("_py"))
    j = with_parent.join(pp, "_parent", "left")
    hit = F.col("_px").isNotNull()
    return (
        j.withColumn("notes", F.when(hit, F.lit("prefix")).otherwise(F.col("notes")))
        .withColumn("x", F.when(hit, F.col("_px")).otherwise(F.col("x")))
        .withColumn("y", F.when(hit, F.col("_py")).otherwise(F.col("y")))
        .drop("_parent", "_px", "_py")
    )


def snap_to_project(located: DataFrame, footprints: DataFrame, project_points: DataFrame) -> DataFrame:
    """Tag located rows that fall in a condo project and move them to the project's interior point.

    ``footprints`` is ``(name, geometry)`` in the permits' coordinates: a point touches
    a project exactly when it touches one of its footprints, so the union shape is
    not needed for the test. ``project_points`` is ``(name, x, y)``.
    """
    pts = located.filter(F.col("x").isNotNull()).select("x", "y").distinct()
    hits = (
        spatial_join(pts, footprints.filter(F.col("name").isNotNull()).select("name", "geometry"))
        .groupBy("x", "y")
        .agg(F.min("name").alias("condo_project"))
    )
    j = located.join(hits, ["x", "y"], "left")
    pp = project_points.select(F.col("name").alias("condo_project"), F.col("x").alias("_px"), F.col("y").alias("_py"))
    j = j.join(pp, "condo_project", "left")
    return j.withColumn("x", F.coalesce(F.col("_px"), F.col("x"))).withColumn("y", F.coalesce(F.col("_py"), F.col("y"))).drop(
        "_px", "_py"
    )


def first_row_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row of each key in ``order`` (used where a whole row, not a column, is chosen)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
