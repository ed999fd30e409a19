"""Turn invalid polygon shapes into valid multipolygons; leave valid shapes alone.

Validity is judged by the column expression :func:`parcelwise.functions.geometry.ring_issue`
(null, unclosed ring, self-crossing ring), so valid rows never leave the JVM.
Only flagged rows are rebuilt, in Arrow batches through ``mapInPandas``; each
row is independent, so the work spreads over every partition of the layer.

A flagged shape is replaced by the outline of the land that its parts cover by
the even-odd rule, the rule the rest of the library uses to decide what is
inside: a bow tie becomes two triangles that meet at one point.

A shape that covers no land comes back null and is flagged ``valid = false``;
it is never dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from .outline import assemble, outline_pieces


def repair_shape(geometry) -> list | None:
    """A shape (nested lists of ``{x, y}``) as the outline of what it covers; None if that is nothing."""
    if geometry is None:
        return None
    parts = [
        [np.array([[v["x"], v["y"]] for v in ring], float).reshape(-1, 2) for ring in part if ring is not None]
        for part in geometry
        if part is not None
    ]
    found, _ = assemble(outline_pieces(parts, np.zeros(len(parts), int)))
    return [[[{"x": x, "y": y} for x, y in ring.tolist()] for ring in part] for part in found] or None


def _repair_batches(key: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            shapes = [repair_shape(g) for g in pdf["geometry"]]
            yield pd.DataFrame({key: pdf[key], "reason": pdf["reason"], "geometry": shapes})

    return run


def repair_polygons(layer: DataFrame, key: str = "parcelid") -> DataFrame:
    """Every row of ``layer`` as ``(key, reason, repaired, valid, geometry)``.

    ``reason`` is the row's validity problem before repair. Valid and null shapes
    pass through unchanged (``repaired`` false). Unclosed and self-crossing
    shapes are rebuilt (``repaired`` true) and checked again. ``valid`` is true
    when the final shape is non-null and has no problem left.
    """
    # Exploding the single reason keeps Spark from working it out again for each use below.
    flagged = layer.select(key, "geometry", F.explode(F.array(G.ring_issue(F.col("geometry")))).alias("reason"))
    good = flagged.filter(F.col("reason").isin("ok", "null")).select(
        key, "reason", F.lit(False).alias("repaired"), (F.col("reason") == "ok").alias("valid"), "geometry"
    )
    bad = flagged.filter(~F.col("reason").isin("ok", "null"))
    schema = f"{key} {layer.schema[key].dataType.simpleString()}, reason string, geometry {layer.schema['geometry'].dataType.simpleString()}"
    rebuilt = bad.mapInPandas(_repair_batches(key), schema=schema).select(
        key, "reason", F.lit(True).alias("repaired"), (G.ring_issue(F.col("geometry")) == "ok").alias("valid"), "geometry"
    )
    return good.unionByName(rebuilt)
