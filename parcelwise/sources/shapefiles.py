"""Read a folder of ESRI shapefiles as one two-dimensional layer of polygons or points.

Each ``.shp`` file is paired with the ``.dbf`` of the same name by an equi-join
on the file stem; pairs are parsed in parallel with ``mapInPandas``, a few files
per task by their size (a shapefile cannot be split). Shapes become multipolygons (rings
grouped under the clockwise shell that holds them; Z and M values dropped), or
points in a column of their own, and attributes are decoded as UTF-8 into a
``map<string,string>``. Records marked as deleted are left out with their shapes.
Lines and multipoints are an error, so that no layer comes out empty unnoticed.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYER_SCHEMA = (
    "file string, record int, attributes map<string,string>, "
    "geometry array<array<array<struct<x:double,y:double>>>>, point struct<x:double,y:double>"
)

# Shape types that carry polygons: plain, with Z, with M.
POLYGON_TYPES = {5, 15, 25}
POINT_TYPES = {1, 11, 21}
NULL_TYPE = 0

#: Shapes take many times their size as Python values, so only this many are held as such.
RECORDS_AT_ONCE = 1000
#: Bytes of files that one task is given, unless a single file is larger.
TASK_BYTES = 16_000_000


def _ring_area2(r: np.ndarray) -> float:
    return float(np.sum(r[:-1, 0] * r[1:, 1] - r[1:, 0] * r[:-1, 1]))


def _inside(pt, ring: np.ndarray) -> bool:
    x, y = pt
    a, b = ring[:-1], ring[1:]
    straddle = (a[:, 1] > y) != (b[:, 1] > y)
    with np.errstate(divide="ignore", invalid="ignore"):
        xs = a[:, 0] + (y - a[:, 1]) * (b[:, 0] - a[:, 0]) / (b[:, 1] - a[:, 1])
    return bool(np.sum(straddle & (x < xs)) % 2 == 1)


def _group_rings(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Clockwise rings are shells; each other ring joins the first shell holding it."""
    shells = [r for r in rings if _ring_area2(r) <= 0]
    holes = [r for r in rings if _ring_area2(r) > 0]
    if not shells:
        shells, holes = holes, []
    parts = [[s] for s in shells]
    for h in holes:
        host = next((p for p in parts if _inside(h[0], p[0])), parts[-1])
        host.append(h)
    return parts


def parse_shp(content: bytes) -> list[list[list[np.ndarray]] | tuple[float, float] | None]:
    """Shapes of a ``.shp`` file in record order: parts of rings, or a point's ``(x, y)``; None for null shapes."""
    out = []
    pos = 100
    n = len(content)
    while pos + 8 <= n:
        _, length_words = struct.unpack(">ii", content[pos : pos + 8])
        body = content[pos + 8 : pos + 8 + 2 * length_words]
        pos += 8 + 2 * length_words
        shape_type = struct.unpack("<i", body[:4])[0] if len(body) >= 4 else NULL_TYPE
        if shape_type == NULL_TYPE:
            out.append(None)
            continue
        if shape_type in POINT_TYPES:
            out.append(struct.unpack("<2d", body[4:20]))
            continue
        if shape_type not in POLYGON_TYPES:
            raise ValueError(f"record {len(out) + 1} has shape type {shape_type}, which is neither polygon nor point")
        num_parts, num_points = struct.unpack("<ii", body[36:44])
        starts = list(struct.unpack(f"<{num_parts}i", body[44 : 44 + 4 * num_parts]))
        pts_at = 44 + 4 * num_parts
        pts = np.frombuffer(body[pts_at : pts_at + 16 * num_points], dtype="<f8").reshape(-1, 2)
        bounds = starts + [num_points]
        rings = [pts[bounds[k] : bounds[k + 1]] for k in range(num_parts)]
        out.append(_group_rings([r for r in rings if len(r)]))
    return out


def parse_dbf(content: bytes, encoding: str = "utf-8") -> list[dict[str, str | None] | None]:
    """Attribute records of a ``.dbf`` file as text, padding removed; None where a record is marked as deleted."""
    num_records, header_len, record_len = struct.unpack("<IHH", content[4:12])
    fields = []
    pos = 32
    while content[pos] != 0x0D:
        name = content[pos : pos + 11].split(b"\x00")[0].decode(encoding)
        width = content[pos + 16]
        fields.append((name, width))
        pos += 32
    records = []
    for i in range(num_records):
        start = header_len + i * record_len
        rec = content[start : start + record_len]
        if rec[:1] == b"*":
            records.append(None)
            continue
        values = {}
        off = 1
        for name, width in fields:
            text = rec[off : off + width].decode(encoding, errors="replace").strip()
            values[name] = text or None
            off += width
        records.append(values)
    return records


def _parse_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The records of each file, at most ``RECORDS_AT_ONCE`` in a frame."""
    for pdf in batches:
        for stem, shp, dbf in zip(pdf["stem"], pdf["shp"], pdf["dbf"]):
            shapes = parse_shp(bytes(shp))
            attrs = parse_dbf(bytes(dbf)) if dbf is not None else [{} for _ in shapes]
            for start in range(0, len(shapes), RECORDS_AT_ONCE):
                rows = []
                for k, shape in enumerate(shapes[start : start + RECORDS_AT_ONCE], start):
                    values = attrs[k] if k < len(attrs) else {}
                    if values is None:
                        continue
                    geometry = point = None
                    if isinstance(shape, tuple):
                        point = {"x": shape[0], "y": shape[1]}
                    elif shape is not None:
                        geometry = [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in part] for part in shape]
                    rows.append((stem.rsplit("/", 1)[-1], k + 1, values, geometry, point))
                yield pd.DataFrame(rows, columns=["file", "record", "attributes", "geometry", "point"])


def read_shapefiles(spark: SparkSession, folder: str, srid: int) -> DataFrame:
    """All shapefiles in ``folder`` as one layer: file, record, attributes, geometry, point, srid."""

    def files(ext):
        df = spark.read.format("binaryFile").option("pathGlobFilter", f"*.{ext}").load(folder)
        return df.select(F.regexp_replace("path", rf"\.{ext}$", "").alias("stem"), F.col("content").alias(ext), "length")

    # Reading lengths alone opens no file.
    total = files("shp").unionByName(files("dbf").withColumnRenamed("dbf", "shp")).agg(F.sum("length")).first()[0] or 0
    tasks = math.ceil(total / TASK_BYTES) or 1
    shapes, attributes = (files(ext).drop("length").repartition(tasks, "stem") for ext in ("shp", "dbf"))
    pairs = shapes.join(attributes.hint("merge"), "stem", "left")
    return pairs.mapInPandas(_parse_pairs, schema=LAYER_SCHEMA).withColumn("srid", F.lit(srid))
