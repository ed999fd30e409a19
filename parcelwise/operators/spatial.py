"""Point-in-polygon joins that plan as hash joins.

Spark has no spatial index, and a join whose only condition is a range or a
geometric test plans as a nested loop over every pair. Here both sides are keyed
by the cells of a uniform grid instead, following the partition-based
spatial-merge join (Patel and DeWitt, SIGMOD 1996):

1. Every polygon is assigned a grid *level* so that its bounding box spans at
   most two cells in each direction (cell side ``2**level``), and one row
   is emitted per cell its box covers. Large polygons therefore go to coarse
   levels and the replication of any polygon stays bounded.
2. Every point gets exactly one cell at each level in use.
3. The two sides are equi-joined on ``(level, cx, cy)``. Layers measured to be
   small are broadcast; else both sides are shuffled and adaptive execution can
   split skewed cells. Points are never broadcast: Spark does not know that each
   of them has a row per level. A pair meets in exactly one cell, so no
   de-duplication is needed.
4. The bounding box is checked before the exact test (even-odd ray casting over
   all rings, or on an edge), which is the only per-pair work.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G

# Used when a layer is empty and no cell size can be measured.
DEFAULT_CELL_SIZE = 500.0
#: Layers whose rows take at most this room are broadcast; a polygon has a row in each of up to four cells.
BROADCAST_BYTES = 8 << 20
POLYGON_BYTES, VERTEX_BYTES = 200, 32


def with_bbox(polygons: DataFrame, geometry: str = "geometry") -> DataFrame:
    if "_bb" in polygons.columns:
        return polygons
    return polygons.withColumn("_bb", G.bbox(F.col(geometry)))


def _exponent() -> Column:
    """The power of two that a box's longer side fits in; null for a box without extent."""
    bb = F.col("_bb")
    return F.ceil(F.log2(F.greatest(bb.xmax - bb.xmin, bb.ymax - bb.ymin))).cast("int")


def measure_levels(polygons: DataFrame, cell_size: float | None = None, geometry: str = "geometry") -> tuple[int, list[int], int]:
    """``(finest, levels, room)``, in one pass over the layer.

    These are the grid levels that its boxes need, none finer than their median, and about how many bytes its rows take
    when each is repeated for four cells.
    """
    room = 4 * (F.lit(POLYGON_BYTES) + VERTEX_BYTES * F.size(G.vertices(geometry)))
    row = polygons.select(_exponent().alias("e"), room.cast("long").alias("room")).agg(
        F.percentile_approx("e", 0.5, 1000).alias("median"), F.collect_set("e").alias("all"), F.sum("room").alias("room")
    ).first()
    median = row["median"] if row["median"] is not None else math.ceil(math.log2(DEFAULT_CELL_SIZE))
    finest = math.ceil(math.log2(cell_size)) if cell_size else median
    return finest, sorted({finest, *(e for e in row["all"] if e > finest)}), row["room"] or 0


def _polygon_cells(polygons: DataFrame, finest: int) -> DataFrame:
    bb = F.col("_bb")
    with_level = polygons.withColumn("_lvl", F.greatest(_exponent(), F.lit(finest)))
    cs = F.pow(F.lit(2.0), F.col("_lvl"))
    cells = F.flatten(
        F.transform(
            F.sequence(F.floor(bb.xmin / cs), F.floor(bb.xmax / cs)),
            lambda cx: F.transform(
                F.sequence(F.floor(bb.ymin / cs), F.floor(bb.ymax / cs)),
                lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")),
            ),
        )
    )
    return with_level.withColumn("_cell", F.explode(cells)).select(
        "*", F.col("_cell.cx").alias("_cx"), F.col("_cell.cy").alias("_cy")
    ).drop("_cell")


def spatial_join(
    points: DataFrame,
    polygons: DataFrame,
    *,
    x: str = "x",
    y: str = "y",
    geometry: str = "geometry",
    predicate: str = "intersects",
    cell_size: float | None = None,
    on: list[str] | None = None,
    keep_geometry: bool = False,
) -> DataFrame:
    """Inner join of points to the polygons they lie in.

    ``predicate`` is ``"intersects"`` (inside by the even-odd rule over all rings
    of a part, or on any edge) or ``"within"`` (inside and on no edge). ``on``
    names extra equality keys present on both sides. Rows with a null point or
    null shape never match. The result has every column of both inputs; the
    polygon's geometry only when ``keep_geometry``.
    """
    if predicate not in ("intersects", "within"):
        raise ValueError("predicate must be 'intersects' or 'within'")
    on = list(on or [])
    polys = with_bbox(polygons.filter(F.col(geometry).isNotNull()), geometry).filter(F.col("_bb.xmin").isNotNull())
    finest, levels, room = measure_levels(polys, cell_size, geometry)
    cells = _polygon_cells(polys, finest).hint("broadcast" if room <= BROADCAST_BYTES else "merge")
    px, py = F.col(x), F.col(y)
    point_cells = F.array(
        *[
            F.struct(
                F.lit(lvl).alias("l"),
                F.floor(px / F.lit(2.0**lvl)).alias("cx"),
                F.floor(py / F.lit(2.0**lvl)).alias("cy"),
            )
            for lvl in levels
        ]
    )
    pts = (
        points.filter(px.isNotNull() & py.isNotNull())
        .withColumn("_pc", F.explode(point_cells))
        .select("*", F.col("_pc.l").alias("_lvl"), F.col("_pc.cx").alias("_cx"), F.col("_pc.cy").alias("_cy"))
        .drop("_pc")
    )
    joined = pts.join(cells, ["_lvl", "_cx", "_cy", *on])
    bb = F.col("_bb")
    in_box = (px >= bb.xmin) & (px <= bb.xmax) & (py >= bb.ymin) & (py <= bb.ymax)
    test = G.touches(F.col(geometry), px, py) if predicate == "intersects" else G.strictly_inside(F.col(geometry), px, py)
    out = joined.filter(in_box & test).drop("_lvl", "_cx", "_cy", "_bb")
    return out if keep_geometry else out.drop(geometry)


def smallest_match(
    points: DataFrame,
    keys: list[str],
    polygons: DataFrame,
    value: str,
    *,
    x: str = "x",
    y: str = "y",
    geometry: str = "geometry",
    cell_size: float | None = None,
) -> DataFrame:
    """Per key, the smallest non-null ``value`` among polygons touched by any of its points.

    Points are de-duplicated before the spatial join, so the exact test runs once
    per distinct location however many rows share it; the result is joined back
    to the keys and reduced.
    """
    located = points.select(*keys, x, y).filter(F.col(x).isNotNull())
    distinct_pts = located.select(x, y).distinct()
    polys = polygons.filter(F.col(value).isNotNull()).select(value, geometry)
    hits = (
        spatial_join(distinct_pts, polys, x=x, y=y, geometry=geometry, cell_size=cell_size)
        .groupBy(x, y)
        .agg(F.min(value).alias(value))
    )
    return located.join(hits, [x, y]).groupBy(*keys).agg(F.min(value).alias(value))


def scaled_layer(layer: DataFrame, factor: float = G.SURVEY_TO_INTERNATIONAL_FEET, geometry: str = "geometry") -> DataFrame:
    """A layer converted from US survey feet to international feet."""
    return layer.withColumn(geometry, G.scale_geometry(F.col(geometry), factor))
