"""Polygon union (dissolve) and polygon repair on shapes whose answers are known exactly."""

import random

import pytest
from pyspark.sql import functions as F

from parcelwise.functions import geometry as G
from parcelwise.operators import layers
from parcelwise.operators.polygon_repair import repair_polygons, repair_shape

from .shapes import GEOMETRY_SCHEMA, bow_tie, point_in_shape, rect, to_rows

SQFT_PER_ACRE = 43560.0


def _layer(spark, rows):
    return spark.createDataFrame(
        [(k, to_rows(g)) for k, g in rows], f"key string, geometry {GEOMETRY_SCHEMA}"
    )


def _union(spark, rows):
    out = layers.dissolve(_layer(spark, rows), "key").collect()
    return {r.key: (r.union_area, r.pieces) for r in out}


def test_overlapping_stacked_touching_and_holed(spark):
    rows = [
        # Two 2x2 squares overlapping in a 1x1 square.
        ("overlap", [[rect(0, 0, 2, 2)]]),
        ("overlap", [[rect(1, 1, 3, 3)]]),
        # Stacked copies of one shape count once.
        ("stacked", [[rect(0, 0, 5, 5)]]),
        ("stacked", [[rect(0, 0, 5, 5)]]),
        ("stacked", [[rect(0, 0, 5, 5)[::-1]]]),
        # Neighbours sharing a side make one piece.
        ("side", [[rect(0, 0, 1, 1)]]),
        ("side", [[rect(1, 0, 2, 1)]]),
        # Squares meeting at one corner stay two pieces.
        ("corner", [[rect(0, 0, 1, 1)]]),
        ("corner", [[rect(1, 1, 2, 2)]]),
        # A holed square and a small square inside the hole: the rest of the hole stays a hole.
        ("holed", [[rect(0, 0, 10, 10), rect(2, 2, 8, 8)[::-1]]]),
        ("holed", [[rect(4, 4, 5, 5)]]),
        # A strip inside its parent (condo units as strips of the lot).
        ("strips", [[rect(0, 0, 10, 4)]]),
        ("strips", [[rect(0, 0, 10, 2)]]),
        ("strips", [[rect(0, 2, 10, 4)]]),
        ("single", [[rect(0, 0, 3, 7)]]),
    ]
    got = _union(spark, rows)
    assert got["overlap"] == (pytest.approx(7.0), 1)
    assert got["stacked"] == (pytest.approx(25.0), 1)
    assert got["side"] == (pytest.approx(2.0), 1)
    assert got["corner"] == (pytest.approx(2.0), 2)
    assert got["holed"] == (pytest.approx(100 - 36 + 1), 2)
    assert got["strips"] == (pytest.approx(40.0), 1)
    assert got["single"] == (pytest.approx(21.0), 1)


def test_union_area_matches_grid_count(spark):
    """Random axis-aligned rectangles on an integer grid: the union's area is the count of covered unit cells."""
    rnd = random.Random(11)
    rows, expected = [], {}
    for g in range(6):
        cells = set()
        for _ in range(rnd.randint(2, 7)):
            x0, y0 = rnd.randint(0, 8), rnd.randint(0, 8)
            x1, y1 = x0 + rnd.randint(1, 5), y0 + rnd.randint(1, 5)
            rows.append((f"g{g}", [[rect(x0, y0, x1, y1)]]))
            cells |= {(i, j) for i in range(x0, x1) for j in range(y0, y1)}
        expected[f"g{g}"] = float(len(cells))
    got = _union(spark, rows)
    assert {k: v[0] for k, v in got.items()} == pytest.approx(expected)


def test_dissolve_condo_projects_names_and_scale(spark):
    rows = [
        ("Alder Court", to_rows([[rect(0, 0, 100, 100)]]), 102700),
        ("Alder Court", to_rows([[rect(50, 0, 150, 100)]]), 102700),
        ("Alder Court ", to_rows([[rect(0, 0, 10, 10)]]), 102700),
        (None, to_rows([[rect(0, 0, 10, 10)]]), 102700),
        ("Birch Row", None, 102700),
    ]
    df = spark.createDataFrame(rows, f"name string, geometry {GEOMETRY_SCHEMA}, srid int")
    got = {r.name: r for r in layers.dissolve_condo_projects(df).collect()}
    assert set(got) == {"Alder Court", "Alder Court "}
    k = 1.000002000004
    assert got["Alder Court"].footprints == 2
    assert got["Alder Court"].acres == pytest.approx(150 * 100 * k * k / SQFT_PER_ACRE)
    assert got["Alder Court"].parts == 1


def test_dissolve_parent_parcels(spark):
    rows = [
        ("04000000001230000", to_rows([[rect(0, 0, 10, 10)]]), 2256),
        ("04000000001230001", to_rows([[rect(0, 0, 10, 10)]]), 2256),
        ("04000000001230002", to_rows([[rect(0, 0, 10, 5)]]), 2256),
        ("04000000001230002", to_rows([[rect(0, 0, 10, 5)]]), 2256),
        ("04000000001240000", None, 2256),
    ]
    df = spark.createDataFrame(rows, f"parcelid string, geometry {GEOMETRY_SCHEMA}, srid int")
    got = {r.parent_id: r for r in layers.dissolve_parent_parcels(df).collect()}
    assert set(got) == {"04000000001230000"}
    r = got["04000000001230000"]
    assert (r.records, r.ids) == (4, 3)
    assert r.acres == pytest.approx(100 / SQFT_PER_ACRE)


def _area(shape):
    total = 0.0
    for part in shape:
        for k, ring in enumerate(part):
            a = abs(sum(p["x"] * q["y"] - q["x"] * p["y"] for p, q in zip(ring[:-1], ring[1:]))) / 2
            total += a if k == 0 else -a
    return total


def test_repair_bow_tie_gives_two_triangles():
    fixed = repair_shape(to_rows(bow_tie()))
    assert len(fixed) == 2
    assert _area(fixed) == pytest.approx(2.0)
    for part in fixed:
        assert part[0][0] == part[0][-1]


def test_repair_keeps_even_odd_inside():
    # A figure with a spike doubling back on itself and a ring left open.
    spiky = [[[(0, 0), (4, 0), (4, 4), (2, 4), (2, 6), (2, 4), (0, 4)]]]
    fixed = repair_shape(to_rows(spiky))
    assert _area(fixed) == pytest.approx(16.0)
    as_tuples = [[[(v["x"], v["y"]) for v in ring] for ring in part] for part in fixed]
    rnd = random.Random(3)
    for _ in range(200):
        x, y = rnd.uniform(-1, 5), rnd.uniform(-1, 7)
        want = 0 < x < 4 and 0 < y < 4
        got = any(point_in_shape([part], x, y) == "inside" for part in as_tuples)
        assert got == want


def test_repair_polygons_layer(spark):
    open_ring = [[[(0, 0), (3, 0), (3, 3), (0, 3)]]]
    rows = [
        ("ok", to_rows([[rect(0, 0, 2, 2)]])),
        ("bow", to_rows(bow_tie())),
        ("open", to_rows(open_ring)),
        ("none", None),
        ("line", to_rows([[[(0, 0), (1, 1), (0, 0)]]])),
    ]
    df = spark.createDataFrame(rows, f"parcelid string, geometry {GEOMETRY_SCHEMA}")
    out = repair_polygons(df).withColumn("a", G.area(F.col("geometry"))).collect()
    got = {r.parcelid: r for r in out}
    assert len(out) == len(rows)
    assert (got["ok"].reason, got["ok"].repaired, got["ok"].valid) == ("ok", False, True)
    assert got["ok"].geometry == df.filter("parcelid = 'ok'").first().geometry
    assert (got["bow"].reason, got["bow"].repaired, got["bow"].valid, got["bow"].a) == ("self_crossing", True, True, 2.0)
    assert (got["open"].reason, got["open"].valid, got["open"].a) == ("unclosed", True, 9.0)
    assert (got["none"].reason, got["none"].repaired, got["none"].valid) == ("null", False, False)
    # Nothing of positive area is left: kept as a null shape and flagged, never dropped.
    assert (got["line"].repaired, got["line"].valid, got["line"].geometry) == (True, False, None)


def test_tiled_dissolve_equals_one_call(spark):
    """Forcing every key through the tiled path gives the one-call area and pieces."""
    rnd = random.Random(5)
    rows = []
    for g in range(4):
        for _ in range(rnd.randint(12, 30)):
            x0, y0 = rnd.uniform(0, 40), rnd.uniform(0, 40)
            rows.append((f"g{g}", [[rect(x0, y0, x0 + rnd.uniform(1, 9), y0 + rnd.uniform(1, 9))]]))
    # Strips sharing sides across tile lines, a holed lot, and two squares meeting at a corner.
    rows += [("strips", [[rect(i, 0, i + 1, 10)]]) for i in range(20)]
    rows += [("holed", [[rect(0, 0, 30, 30), rect(5, 5, 25, 25)[::-1]]]), ("holed", [[rect(10, 10, 12, 12)]])]
    rows += [("holed", [[rect(40, 40, 41, 41)]]), ("holed", [[rect(41, 41, 42, 42)]])]
    layer = _layer(spark, rows)
    once = {r.key: (r.union_area, r.pieces) for r in layers.dissolve(layer, "key").collect()}
    for per_tile in (1, 3):
        tiled = {r.key: (r.union_area, r.pieces) for r in layers.dissolve(layer, "key", tile_parts=per_tile).collect()}
        assert set(tiled) == set(once)
        for k, (area, pieces) in once.items():
            assert tiled[k][0] == pytest.approx(area, rel=1e-9), k
            assert tiled[k][1] == pieces, k
    assert once["strips"] == (pytest.approx(200.0), 1)
    # The holed lot, the square in its hole, and two squares that only meet at a corner.
    assert once["holed"] == (pytest.approx(900 - 400 + 4 + 2), 4)
