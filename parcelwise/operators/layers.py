"""Map-layer jobs: measure, place, convert, audit and dissolve whole layers.

Per-feature work is a column expression (see :mod:`parcelwise.functions.geometry`).
Dissolving, the only step that needs several features at once, is in
:mod:`parcelwise.operators.dissolve`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from .dissolve import dissolve
from .locate import parent_id

# Map layers, their key column and the coordinate system they arrive in.
LAYER_KEYS = {
    "tax_parcels": "parcelid",
    "condo_footprints": "name",
    "nhood_areas": "nhood_name",
    "zoning_areas": "zone_id",
    "census_blocks": "geoid",
}
WORKING_SRID = 2256
SURVEY_FEET_SRID = 102700


def to_working_srid(layer: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Convert rows in US survey feet (SRID 102700) to international feet (SRID 2256)."""
    survey = F.col("srid") == SURVEY_FEET_SRID
    return layer.withColumn(
        geometry,
        F.when(survey, G.scale_geometry(F.col(geometry), G.SURVEY_TO_INTERNATIONAL_FEET)).otherwise(F.col(geometry)),
    ).withColumn("srid", F.when(survey, F.lit(WORKING_SRID)).otherwise(F.col("srid")))


def measure_acres(layer: DataFrame, key: str = "parcelid") -> DataFrame:
    return layer.select(key, G.acres(F.col("geometry")).alias("acres"))


def interior_points(layer: DataFrame, key: str = "parcelid") -> DataFrame:
    """A point strictly inside each feature of positive area, with the check that it is."""
    shaped = layer.filter(F.col("geometry").isNotNull()).select(
        key, "geometry", G.interior_point(F.col("geometry")).alias("p"), G.area(F.col("geometry")).alias("_a")
    )
    shaped = shaped.filter(F.col("_a") > 0)
    return shaped.select(
        key,
        F.col("p.x").alias("x"),
        F.col("p.y").alias("y"),
        F.coalesce(G.strictly_inside(F.col("geometry"), F.col("p.x"), F.col("p.y")), F.lit(False)).alias("inside_check"),
    )


def centroids(layer: DataFrame, key: str = "parcelid") -> DataFrame:
    c = layer.filter(F.col("geometry").isNotNull()).select(key, G.centroid(F.col("geometry")).alias("c"))
    return c.filter(F.col("c").isNotNull()).select(key, F.col("c.x").alias("x"), F.col("c.y").alias("y"))


def flatten_vertices(layer: DataFrame, key: str) -> DataFrame:
    """One row per key, part, ring and vertex position (all 0-based)."""
    g = layer.filter(F.col("geometry").isNotNull())
    parts = g.select(key, "srid", F.posexplode("geometry").alias("part", "_rings"))
    rings = parts.select(key, "srid", "part", F.posexplode("_rings").alias("ring", "_verts"))
    verts = rings.select(key, "srid", "part", "ring", F.posexplode("_verts").alias("vertex", "_v"))
    return verts.select(key, "part", "ring", "vertex", F.col("_v.x").alias("x"), F.col("_v.y").alias("y"), "srid")


def to_wkt(layer: DataFrame, key: str = "parcelid") -> DataFrame:
    """Each shape as well-known text, with a check that parsing the text gives the shape back."""
    w = layer.select(key, "geometry", G.shape_to_wkt(F.col("geometry")).alias("wkt"))
    return w.select(key, "wkt", G.shape_from_wkt(F.col("wkt")).eqNullSafe(F.col("geometry")).alias("round_trip"))


def audit_layers(layers: dict[str, DataFrame]) -> DataFrame:
    """Per layer and validity reason: feature count, and the layer's sorted distinct SRIDs."""
    out = None
    for name, df in layers.items():
        per = df.select(F.lit(name).alias("layer"), G.ring_issue(F.col("geometry")).alias("reason"), "srid")
        out = per if out is None else out.unionByName(per)
    counts = out.groupBy("layer", "reason").agg(F.count(F.lit(1)).alias("features"))
    srids = out.groupBy("layer").agg(F.array_sort(F.collect_set(F.col("srid").cast("int"))).alias("srids"))
    return counts.join(srids, "layer")


def condo_projects(footprints: DataFrame) -> DataFrame:
    """Condo footprints in working coordinates, named and shaped: ``(name, geometry)``."""
    fp = to_working_srid(footprints).filter(F.col("name").isNotNull() & F.col("geometry").isNotNull())
    return fp.select("name", "geometry")


def dissolve_condo_projects(footprints: DataFrame) -> DataFrame:
    """One row per project name: footprints, union acres and connected parts."""
    fp = condo_projects(footprints)
    counts = fp.groupBy("name").agg(F.count(F.lit(1)).alias("footprints"))
    union = dissolve(fp, "name")
    return counts.join(union, "name").select(
        "name", "footprints", (F.col("union_area") / G.SQUARE_FEET_PER_ACRE).alias("acres"), F.col("pieces").alias("parts")
    )


def parent_parcels(parcels: DataFrame, digits: int = 4) -> DataFrame:
    """Parcels with a shape, keyed by their parent id: ``(parent_id, parcelid, geometry)``."""
    shaped = parcels.filter(F.col("geometry").isNotNull())
    return shaped.select(parent_id(F.col("parcelid"), digits).alias("parent_id"), "parcelid", "geometry")


def dissolve_parent_parcels(parcels: DataFrame, digits: int = 4) -> DataFrame:
    """One row per parent id: member records, distinct member ids and the union's acres."""
    members = parent_parcels(parcels, digits)
    counts = members.groupBy("parent_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("parcelid").alias("ids")
    )
    union = dissolve(members, "parent_id")
    return counts.join(union, "parent_id").select(
        "parent_id", "records", "ids", (F.col("union_area") / G.SQUARE_FEET_PER_ACRE).alias("acres")
    )


def as_features(members: DataFrame, key: str) -> DataFrame:
    """``(feature, srid, acres, geometry)``: the members of each key dissolved into one shape in working coordinates."""
    return dissolve(members, key).select(
        F.col(key).alias("feature"),
        F.lit(WORKING_SRID).alias("srid"),
        (F.col("union_area") / G.SQUARE_FEET_PER_ACRE).alias("acres"),
        "geometry",
    )


def member_points(members: DataFrame, key: str) -> DataFrame:
    """Per key, the smallest interior point of its member shapes; it lies inside their union."""
    pts = members.select(key, G.interior_point(F.col("geometry")).alias("p")).filter(F.col("p").isNotNull())
    best = pts.groupBy(key).agg(F.min("p").alias("p"))
    return best.select(key, F.col("p.x").alias("x"), F.col("p.y").alias("y"))


def prepare_layer(name: str, df: DataFrame) -> DataFrame:
    """One layer in working coordinates with area, bounding box and interior point per feature.

    Condo footprints are dissolved into projects (layer ``condo_projects``): a
    project's box covers all its footprints, its area is the union's, and its
    point is a footprint's interior point, which lies inside the union.
    """
    key = LAYER_KEYS[name]
    g = to_working_srid(df).filter(F.col("geometry").isNotNull())
    if name == "condo_footprints":
        fp = g.filter(F.col("name").isNotNull()).select("name", "geometry")
        bb = (
            fp.withColumn("_bb", G.bbox(F.col("geometry")))
            .groupBy("name")
            .agg(
                F.min("_bb.xmin").alias("xmin"),
                F.min("_bb.ymin").alias("ymin"),
                F.max("_bb.xmax").alias("xmax"),
                F.max("_bb.ymax").alias("ymax"),
            )
        )
        rows = (
            bb.join(dissolve(fp, "name"), "name")
            .join(member_points(fp, "name"), "name", "left")
            .select(
                F.lit("condo_projects").alias("layer"),
                F.col("name").alias("feature"),
                (F.col("union_area") / G.SQUARE_FEET_PER_ACRE).alias("acres"),
                "xmin",
                "ymin",
                "xmax",
                "ymax",
                F.col("x").alias("ix"),
                F.col("y").alias("iy"),
            )
        )
        return rows
    feat = g.select(
        F.col(key).cast("string").alias("feature"),
        G.acres(F.col("geometry")).alias("acres"),
        G.bbox(F.col("geometry")).alias("_bb"),
        G.interior_point(F.col("geometry")).alias("_ip"),
    )
    return feat.select(
        F.lit(name).alias("layer"),
        "feature",
        "acres",
        F.col("_bb.xmin").alias("xmin"),
        F.col("_bb.ymin").alias("ymin"),
        F.col("_bb.xmax").alias("xmax"),
        F.col("_bb.ymax").alias("ymax"),
        F.col("_ip.x").alias("ix"),
        F.col("_ip.y").alias("iy"),
    )
