"""Polygon union by key, and the land that several layers share, with the outline as a shape.

Parts are de-duplicated per key and dealt over square tiles: at first one tile holds all of a key, and tiles with too many
parts are split until each is small, so crowded places get small tiles and no task holds a whole key's edges. Each tile
gives the pieces of outline inside it. These are few compared to the parts, and are joined into rings key by key (see
:mod:`parcelwise.operators.outline`). A call for each tile or key would take far longer than the work in it, so they are
dealt into buckets of bounded size, and a call works on a whole bucket.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ..context import materialize, run_dir
from ..functions import geometry as G
from .outline import Parts, grouped_outlines, grouped_shapes

#: A tile with more parts is split into ``SPLIT`` by ``SPLIT`` smaller ones, unless it is this short (in feet) already:
#: different parts piled on one spot never come apart.
TILE_PARTS = 100
SPLIT = 4
LEAST_TILE = 10.0
#: A part belongs to each tile that its box comes this close to.
MARGIN = 1e-3
#: Vertices in a bucket of tiles or keys, on average, unless one tile has more.
BUCKET_VERTICES = 20_000

TILE = ["tile_x", "tile_y", "tile_side"]


def _is_plain(part: Column) -> Column:
    """Whether a part is one triangle or convex quadrilateral, closed: such a shape is its own outline."""
    return (F.size(part) == 1) & F.exists(part, G.is_small_and_convex)


def _tiled(parts: DataFrame, key: str, tile_parts: int) -> DataFrame:
    """``parts`` with a row for each tile that they reach."""
    folder = run_dir(parts.sparkSession, "dissolve")
    box = {name: F.col("box")[name] for name in ("xmin", "ymin", "xmax", "ymax")}
    parts = parts.withColumn("box", G.bbox(F.array("part"))).filter(box["xmin"].isNotNull())
    extent = F.greatest(F.max(box["xmax"]) - F.min(box["xmin"]), F.max(box["ymax"]) - F.min(box["ymin"]))
    whole = parts.groupBy(key).agg(
        (F.floor(F.min(box["xmin"])) - 1.0).alias("tile_x"), (F.floor(F.min(box["ymin"])) - 1.0).alias("tile_y"), (F.ceil(extent) + 3.0).alias("tile_side")
    )
    tiles = materialize(parts.join(whole, key), f"{folder}/tiles")
    done, turn = [], 0
    while True:
        crowded = tiles.groupBy(key, *TILE).count().filter((F.col("count") > tile_parts) & (F.col("tile_side") > LEAST_TILE))
        crowded = materialize(crowded.drop("count"), f"{folder}/crowded{turn}")
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, [*done, tiles])
        done.append(tiles.join(crowded, [key, *TILE], "left_anti"))
        side = F.col("tile_side") / SPLIT
        step = F.explode(F.sequence(F.lit(0), F.lit(SPLIT - 1)))
        finer = tiles.join(crowded, [key, *TILE], "left_semi").withColumn("i", step).withColumn("j", step)
        finer = finer.withColumns({"tile_x": F.col("tile_x") + F.col("i") * side, "tile_y": F.col("tile_y") + F.col("j") * side, "tile_side": side})
        reached = F.lit(True)
        for axis, low, high in (("tile_x", "xmin", "xmax"), ("tile_y", "ymin", "ymax")):
            reached &= (box[high] >= F.col(axis) - MARGIN) & (box[low] <= F.col(axis) + F.col("tile_side") + MARGIN)
        tiles, turn = materialize(finer.filter(reached).drop("i", "j"), f"{folder}/tiles{turn}"), turn + 1


def _bucketed(rows: DataFrame, buckets: int, *keys: str) -> GroupedData:
    """``rows`` grouped into ``buckets`` by a hash of ``keys``.

    They are dealt over all shuffle partitions: rows are small for the work they make, so these are not merged.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("bucket")
    return rows.select("*", bucket).repartition(partitions, "bucket").groupBy("bucket")


def _by_group(rows: pa.Table, keys: list[str]) -> tuple[pa.Table, np.ndarray, pa.Table]:
    """``(rows in order of groups, group of each, first row of each group)``; a group has the same values in ``keys``."""
    group = rows.select(keys).to_pandas().groupby(keys, sort=False).ngroup().to_numpy()
    order = np.argsort(group, kind="stable")
    group = group[order]
    rows = rows.take(pa.array(order)).combine_chunks()
    return rows, group, rows.take(pa.array(np.flatnonzero(np.diff(group, prepend=-1))))


def _sizes(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def _column(rows: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(rows[name].chunks)


def _outlines(parts: DataFrame, key: str, layers: int, tile_parts: int) -> DataFrame:
    """``(key, geometry, union_area)`` of the land that parts of all ``layers`` cover, for each key in ``parts``."""
    key_type = parts.schema[key].dataType.simpleString()

    def pieces(rows: pa.Table) -> pa.Table:
        rows, group, tiles = _by_group(rows, [key, *TILE])
        shapes = _column(rows, "part")
        rings = shapes.flatten()
        vertices = np.column_stack([axis.to_numpy(zero_copy_only=False) for axis in rings.flatten().flatten()]).astype(float)
        ring_part = np.repeat(np.arange(len(shapes)), _sizes(shapes))
        flat = Parts(vertices, _sizes(rings), ring_part, group, rows["layer"].to_numpy())
        found, of = grouped_outlines(flat, layers, np.column_stack([tiles[c].to_numpy() for c in TILE]).astype(float))
        ends = np.searchsorted(of, np.arange(tiles.num_rows + 1)) * 4
        return pa.table({key: tiles[key], "pieces": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ravel()))})

    def shape(rows: pa.Table) -> pa.Table:
        rows, group, keys = _by_group(rows, [key])
        outlines = _column(rows, "pieces")
        found = outlines.flatten().to_numpy().reshape(-1, 4)
        made = grouped_shapes(found, np.repeat(group, _sizes(outlines) // 4), keys.num_rows)
        geometry = pa.StructArray.from_arrays([pa.array(axis) for axis in np.ascontiguousarray(made.vertices.T)], ["x", "y"])
        for ends in (made.vertex_ends, made.ring_ends, made.part_ends):
            geometry = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), geometry)
        return pa.table({key: keys[key], "geometry": geometry, "union_area": pa.array(made.area)})

    tiles = _tiled(parts, key, tile_parts).select(key, *TILE, "layer", "part")
    size = tiles.agg(F.sum(F.size(F.flatten("part")).cast("long"))).first()[0] or 0
    buckets = 1 + max(size, 0) // BUCKET_VERTICES
    outline = _bucketed(tiles, buckets, key, *TILE).applyInArrow(pieces, f"`{key}` {key_type}, pieces array<double>")
    geometry = "array<array<array<struct<x: double, y: double>>>>"
    return _bucketed(outline, buckets, key).applyInArrow(shape, f"`{key}` {key_type}, geometry {geometry}, union_area double")


def _parts(layer: DataFrame, key: str) -> DataFrame:
    shaped = layer.filter(F.col(key).isNotNull() & F.col("geometry").isNotNull())
    return shaped.select(key, F.explode("geometry").alias("part")).filter("part is not null").distinct()


def dissolve(layer: DataFrame, key: str, tile_parts: int = TILE_PARTS) -> DataFrame:
    """``(key, geometry, union_area, pieces)``: the union of each key's shapes, its area and its number of parts.

    A point lies in the union exactly if it lies in a part of one of the shapes by the even-odd rule. The union's parts do
    not overlap and meet in single points at most; rings are closed and do not cross themselves. Rows with a null key or
    shape are left out. A key whose shapes cover no land has an empty geometry.
    """
    folder = run_dir(layer.sparkSession, "dissolve")
    parts = materialize(_parts(layer, key), f"{folder}/parts")
    alone = parts.groupBy(key).agg(F.count("*").alias("n"), F.first("part").alias("part")).filter(F.col("n") == 1)
    alone = alone.filter(_is_plain(F.col("part"))).select(key, F.array("part").alias("geometry"))
    alone = materialize(alone.withColumn("union_area", G.area(F.col("geometry"))), f"{folder}/alone")
    others = parts.join(alone.select(key), key, "left_anti").withColumn("layer", F.lit(0))
    keys = layer.filter(F.col(key).isNotNull() & F.col("geometry").isNotNull()).select(key).distinct()
    found = alone.unionByName(_outlines(others, key, 1, tile_parts))
    nothing = F.array().cast(found.schema["geometry"].dataType)
    return keys.join(found, key, "left").select(
        key,
        F.coalesce("geometry", nothing).alias("geometry"),
        F.coalesce("union_area", F.lit(0.0)).alias("union_area"),
        F.coalesce(F.size("geometry"), F.lit(0)).alias("pieces"),
    )


def shared_land(first: DataFrame, second: DataFrame, key: str, tile_parts: int = TILE_PARTS) -> DataFrame:
    """``(key, geometry, union_area)``: the land that a shape of ``first`` and one of ``second`` with the same key cover.

    Land covered several times counts once. Keys without such land may be missing.
    """
    layers = [_parts(layer, key).withColumn("layer", F.lit(number)) for number, layer in enumerate((first, second))]
    both = [one.join(other.select(key).distinct(), key, "left_semi") for one, other in (layers, layers[::-1])]
    return _outlines(both[0].unionByName(both[1]), key, 2, tile_parts)
