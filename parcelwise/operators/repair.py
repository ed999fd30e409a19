"""Audits and repairs of permit keys against the parcel and address layers.

Each repair reads one snapshot of the permits and returns every input row,
changed or not, so repairs compose in any order. Lookups are reduced to one row
per key before they are joined back, and fuzzy address matching is turned into
equi-joins on exact tokens with the loose test only as a residual filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import materialize, run_dir
from ..functions import geometry as G
from ..functions.text import standardized_address
from .locate import address_points_by_address, locate_by_coverage, locate_permits, parcel_points, parent_id
from .spatial import spatial_join


def unmatched_parcels(permits: DataFrame, parcels: DataFrame) -> DataFrame:
    """Rows whose geocode is no parcel id of the layer (any shape); a null geocode is unmatched."""
    ids = parcels.select(F.col("parcelid").alias("geocode")).distinct()
    return permits.join(ids, "geocode", "left_anti")


def unmatched_addresses(permits: DataFrame, addrs: DataFrame) -> DataFrame:
    """Rows with no address point for their address, or whose chosen point has no parcel id."""
    best = address_points_by_address(addrs).select(F.col("fulladdress").alias("address"), "point_parcelid", F.lit(True).alias("has_point"))
    j = permits.join(best, "address", "left")
    j = j.withColumn("has_point", F.coalesce(F.col("has_point"), F.lit(False)))
    return j.filter(~F.col("has_point") | F.col("point_parcelid").isNull()).drop("point_parcelid")


def unknown_addresses(permits: DataFrame, addrs: DataFrame) -> DataFrame:
    """Distinct non-null permit addresses missing from the address layer, with their row counts."""
    known = addrs.select(F.col("fulladdress").alias("address")).distinct()
    per = permits.filter(F.col("address").isNotNull()).groupBy("address").agg(F.count(F.lit(1)).alias("rows"))
    return per.join(known, "address", "left_anti")


def standardize_addresses(permits: DataFrame) -> DataFrame:
    """House number, street name, suffix and match pattern of every distinct permit address."""
    a = permits.select("address").filter(F.col("address").isNotNull()).distinct()
    s = a.select("address", standardized_address(F.col("address")).alias("s"))
    return s.select("address", "s.number", "s.name", "s.suffix", "s.pattern", "s.parsed")


def parent_geocodes(permits: DataFrame, digits: int = 3) -> DataFrame:
    """Each distinct geocode with its parent parcel id and whether it is a unit of that parent."""
    g = permits.select("geocode").filter(F.col("geocode").isNotNull()).distinct()
    return g.select("geocode", parent_id(F.col("geocode"), digits).alias("parent")).withColumn(
        "is_unit", F.col("geocode") != F.col("parent")
    )


def _address_tokens(addrs: DataFrame) -> DataFrame:
    """Per distinct full address: its first token (the house number of a pattern) and every
    right-hand piece of each later space-terminated token, upper-cased.

    A pattern ``'<number> %<name> %'`` can only match an address that starts with
    ``<number> `` and holds ``<name> `` in a later token, ending where the token ends;
    these pieces make that an equi-join key.
    """
    a = addrs.select("fulladdress").distinct().withColumn("_u", F.upper(F.col("fulladdress")))
    words = F.split(F.col("_u"), " ")
    later = F.slice(words, 2, F.greatest(F.size(words) - 2, F.lit(0)))
    pieces = F.array_distinct(
        F.flatten(F.transform(later, lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda i: F.substr(t, i))))
    )
    return a.select("fulladdress", F.element_at(words, 1).alias("_num"), F.explode(pieces).alias("_piece"))


def repair_addresses(permits: DataFrame, addrs: DataFrame) -> DataFrame:
    """Replace unknown addresses by the smallest known address matching their standard pattern.

    Changed rows get ``notes = 'CHANGED: <old address>'``; all others keep their
    address and get null notes.

    The pieces of the known addresses are many times their rows, which Spark's size
    estimate does not see, so they are merged and never broadcast. One address is kept
    per piece, so unknown addresses that share number and name do not multiply.
    """
    unknown = unknown_addresses(permits, addrs).select("address")
    # Exploding one element keeps Spark from moving the costly pattern into a filter on all permits.
    parsed = unknown.select("address", F.explode(F.array(standardized_address(F.col("address")))).alias("s")).filter(F.col("s.parsed"))
    wanted = parsed.select(
        "address", F.upper(F.col("s.number")).alias("_num"), F.upper(F.col("s.name")).alias("_piece")
    )
    keys = ["_num", "_piece"]
    smallest = _address_tokens(addrs).groupBy(*keys).agg(F.min("fulladdress").alias("_new"))
    best = wanted.join(smallest.hint("merge"), keys).groupBy("address").agg(F.min("_new").alias("_new"))
    j = permits.join(best, "address", "left")
    changed = F.col("_new").isNotNull()
    return j.select(
        *[c for c in permits.columns if c not in ("address", "notes")],
        F.when(changed, F.col("_new")).otherwise(F.col("address")).alias("address"),
        F.when(changed, F.concat(F.lit("CHANGED: "), F.col("address"))).alias("notes"),
    )


def repair_geocode_by_address(permits: DataFrame, parcels: DataFrame, addrs: DataFrame) -> DataFrame:
    """Rows at an address of an unmatched-parcel row take the smallest parcel id pointed at that address."""
    cand = unmatched_parcels(permits, parcels).select("address").filter(F.col("address").isNotNull()).distinct()
    ids = addrs.filter(F.col("parcelid").isNotNull()).groupBy(F.col("fulladdress").alias("address")).agg(F.min("parcelid").alias("_id"))
    fixes = cand.join(ids, "address")
    j = permits.join(fixes, "address", "left")
    new = F.coalesce(F.col("_id"), F.col("geocode"))
    return j.withColumn("changed", ~new.eqNullSafe(F.col("geocode"))).withColumn("geocode", new).drop("_id")


def repair_address_by_parcel(permits: DataFrame, addrs: DataFrame) -> DataFrame:
    """Rows on a parcel of an unmatched-address row take the parcel's shortest address."""
    geos = unmatched_addresses(permits, addrs).select("geocode").filter(F.col("geocode").isNotNull()).distinct()
    shortest = (
        addrs.filter(F.col("parcelid").isNotNull())
        .groupBy(F.col("parcelid").alias("geocode"))
        .agg(F.min(F.struct(F.length("fulladdress").alias("n"), F.col("fulladdress").alias("a"))).alias("_s"))
        .select("geocode", F.col("_s.a").alias("_new"))
    )
    fixes = geos.join(shortest, "geocode")
    j = permits.join(fixes, "geocode", "left")
    changed = F.col("_new").isNotNull() & ~F.col("_new").eqNullSafe(F.col("address"))
    return j.select(
        *[c for c in permits.columns if c not in ("address", "notes")],
        F.when(changed, F.col("_new")).otherwise(F.col("address")).alias("address"),
        F.when(changed, F.concat(F.lit("CHANGED: "), F.coalesce(F.col("address"), F.lit("")))).alias("notes"),
    )


def _words(c):
    return F.filter(F.split(c, " "), lambda w: w != "")


def repair_by_affix(permits: DataFrame, parcels: DataFrame, addrs: DataFrame) -> DataFrame:
    """Unmatched-parcel rows take address and parcel id of a point with the same first word and last two words."""
    rows = unmatched_parcels(permits, parcels).select("address").filter(F.col("address").isNotNull()).distinct()
    w = _words(F.col("address"))
    rows = rows.filter(F.size(w) >= 3).select(
        "address",
        F.element_at(w, 1).alias("_first"),
        F.concat_ws(" ", F.slice(w, -2, 2)).alias("_tail"),
    )
    aw = _words(F.col("fulladdress"))
    pts = addrs.filter(F.size(aw) >= 2).select(
        "fulladdress",
        "parcelid",
        F.substring_index(F.col("fulladdress"), " ", 1).alias("_first"),
        F.concat_ws(" ", F.slice(aw, -2, 2)).alias("_tail"),
    )
    cand = rows.join(pts, ["_first", "_tail"]).filter(F.col("fulladdress").startswith(F.concat(F.col("_first"), F.lit(" "))))
    best = cand.groupBy("address").agg(F.min(F.struct("fulladdress", "parcelid")).alias("_b"))
    known = parcels.select(F.col("parcelid").alias("geocode")).distinct().withColumn("_known", F.lit(True))
    j = permits.join(best, "address", "left").join(known, "geocode", "left")
    hit = F.col("_b").isNotNull() & F.col("_known").isNull()
    out = j.select(
        *[c for c in permits.columns if c not in ("address", "geocode")],
        F.when(hit, F.col("_b.fulladdress")).otherwise(F.col("address")).alias("address"),
        F.when(hit, F.col("_b.parcelid")).otherwise(F.col("geocode")).alias("geocode"),
        hit.alias("repaired"),
    )
    return out


def propagate_orphan_geocodes(permits: DataFrame, parcels: DataFrame, addrs: DataFrame) -> DataFrame:
    """Spread a geocode known to address points but not to parcels to every permit at those addresses."""
    orphans = (
        permits.select(F.col("geocode").alias("parcelid"))
        .filter(F.col("parcelid").isNotNull())
        .distinct()
        .join(parcels.select("parcelid").distinct(), "parcelid", "left_anti")
    )
    spread = addrs.join(orphans, "parcelid").groupBy(F.col("fulladdress").alias("address")).agg(F.min("parcelid").alias("_orphan"))
    j = permits.join(spread, "address", "left")
    return j.withColumn("geocode", F.coalesce(F.col("_orphan"), F.col("geocode"))).drop("_orphan")


def repair_geocode_by_location(permits: DataFrame, parcels: DataFrame, addrs: DataFrame) -> DataFrame:
    """When a row's address point names an unknown parcel, take the parcel lying under that point."""
    best = address_points_by_address(addrs)
    known = parcels.select(F.col("parcelid").alias("point_parcelid")).distinct()
    stale = best.filter(F.col("point_parcelid").isNotNull()).join(known, "point_parcelid", "left_anti")
    stale = stale.select(F.col("fulladdress").alias("address"), F.col("p.x").alias("x"), F.col("p.y").alias("y"))
    shapes = parcels.filter(F.col("geometry").isNotNull()).select(F.col("parcelid").alias("_under"), "geometry")
    under = spatial_join(stale.select("x", "y").distinct(), shapes).groupBy("x", "y").agg(F.min("_under").alias("_under"))
    fixes = stale.join(under, ["x", "y"]).select("address", "_under")
    j = permits.join(fixes, "address", "left")
    return j.withColumn("geocode", F.coalesce(F.col("_under"), F.col("geocode"))).drop("_under")


def locate_by_method(permits: DataFrame, parcels: DataFrame, addrs: DataFrame) -> DataFrame:
    """Locate each source-year's rows by the lookup that covers them all, named in ``method``.

    Where every address has a point, rows take that point (``address``); else, where every geocode is a parcel with a
    shape, the parcel's interior point (``parcel``). In all other source-years, addresses and then geocodes are repaired
    before the usual chain of lookups (``repair``). ``permits`` is read several times, so store it before.
    """
    methods = locate_by_coverage(permits, parcels, addrs).select(F.col("source").alias("_source"), F.col("year").alias("_year"), "method")
    same = permits["source"].eqNullSafe(F.col("_source")) & permits["year"].eqNullSafe(F.col("_year"))
    chosen = permits.join(methods, same).drop("_source", "_year")
    by_address = locate_permits(chosen.filter(F.col("method") == "address"), parcels, addrs, order=("fulladdr",))
    by_parcel = locate_permits(chosen.filter(F.col("method") == "parcel"), parcels, addrs, order=("geocode",))
    repaired = repair_addresses(chosen.filter(F.col("method") == "repair"), addrs)
    # Read several times below, and costly.
    repaired = materialize(repaired, f"{run_dir(permits.sparkSession, 'locate_by_method')}/addresses")
    repaired = locate_permits(repair_geocode_by_address(repaired, parcels, addrs).drop("changed"), parcels, addrs)
    return by_address.unionByName(by_parcel).unionByName(repaired)


def snap_misplaced(located: DataFrame, parcels: DataFrame) -> DataFrame:
    """Move every located row of a geocode whose own parcel misses one of its points to that parcel's interior point."""
    shapes = parcels.filter(F.col("geometry").isNotNull()).select(F.col("parcelid").alias("geocode"), "geometry").distinct()
    pts = located.filter(F.col("x").isNotNull() & F.col("geocode").isNotNull()).select("geocode", "x", "y").distinct()
    tested = pts.join(shapes, "geocode").groupBy("geocode", "x", "y").agg(
        F.bool_or(G.touches(F.col("geometry"), F.col("x"), F.col("y"))).alias("_inside")
    )
    misplaced = tested.groupBy("geocode").agg(F.bool_and("_inside").alias("_ok")).filter(~F.col("_ok")).select("geocode")
    target = parcel_points(parcels).select(F.col("parcelid").alias("geocode"), F.col("p.x").alias("_tx"), F.col("p.y").alias("_ty"))
    moves = misplaced.join(target, "geocode")
    j = located.join(moves, "geocode", "left")
    move = F.col("_tx").isNotNull() & F.col("x").isNotNull()
    return (
        j.withColumn("x", F.when(move, F.col("_tx")).otherwise(F.col("x")))
        .withColumn("y", F.when(move, F.col("_ty")).otherwise(F.col("y")))
        .withColumn("moved", move)
        .drop("_tx", "_ty")
    )


def repair_invalid_points(located: DataFrame, parcels: DataFrame, addrs: DataFrame) -> DataFrame:
    """Rows without a point take the centroid of the parcel under their address point."""
    best = address_points_by_address(addrs).select(
        F.col("fulladdress").alias("address"), F.col("p.x").alias("_ax"), F.col("p.y").alias("_ay")
    )
    need = located.filter(F.col("x").isNull()).select("address").distinct().join(best, "address")
    shapes = parcels.filter(F.col("geometry").isNotNull()).select(F.col("parcelid").alias("_under"), "geometry")
    under = (
        spatial_join(need.select(F.col("_ax").alias("x"), F.col("_ay").alias("y")).distinct(), shapes)
        .groupBy("x", "y")
        .agg(F.min("_under").alias("_under"))
    )
    cents = (
        parcels.filter(F.col("geometry").isNotNull())
        .select(F.col("parcelid").alias("_under"), G.centroid(F.col("geometry")).alias("c"))
        .filter(F.col("c").isNotNull())
        .groupBy("_under")
        .agg(F.min("c").alias("_c"))
    )
    fixes = (
        need.join(under, (need["_ax"] == under["x"]) & (need["_ay"] == under["y"]))
        .join(cents, "_under")
        .select("address", "_c")
    )
    j = located.join(fixes, "address", "left")
    fix = F.col("x").isNull() & F.col("_c").isNotNull()
    # All at once, since the condition reads x as it was.
    return j.withColumns(
        {
            "x": F.when(fix, F.col("_c.x")).otherwise(F.col("x")),
            "y": F.when(fix, F.col("_c.y")).otherwise(F.col("y")),
            "fixed": fix,
        }
    ).drop("_c")


def fill_null_points(located: DataFrame, addrs: DataFrame) -> DataFrame:
    """Rows without a point take their address's point and that point's parcel id."""
    best = address_points_by_address(addrs).select(
        F.col("fulladdress").alias("address"), F.col("p.x").alias("_ax"), F.col("p.y").alias("_ay"), "point_parcelid"
    )
    j = located.join(best, "address", "left")
    fill = F.col("x").isNull() & F.col("_ax").isNotNull()
    # All at once, since the condition reads x as it was.
    return j.withColumns(
        {
            "geocode": F.when(fill, F.col("point_parcelid")).otherwise(F.col("geocode")),
            "x": F.when(fill, F.col("_ax")).otherwise(F.col("x")),
            "y": F.when(fill, F.col("_ay")).otherwise(F.col("y")),
        }
    ).drop("_ax", "_ay", "point_parcelid")
