"""Geometry expressions and the grid spatial join, checked against plain-Python brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from parcelwise.functions import geometry as G
from parcelwise.operators import layers, spatial

from .shapes import GEOMETRY_SCHEMA, bow_tie, point_in_shape, rect, square_with_hole, to_rows, two_parts, u_shape

SHAPES = {
    "square": [[rect(0, 0, 4, 4)]],
    "holed": square_with_hole(),
    "u": u_shape(),
    "two": two_parts(),
    "far": [[rect(100, 100, 400, 250)]],
}


@pytest.fixture(scope="module")
def polygons(spark):
    rows = [(k, to_rows(v)) for k, v in SHAPES.items()] + [("empty", None)]
    return spark.createDataFrame(rows, f"name string, geometry {GEOMETRY_SCHEMA}")


def _points():
    rnd = random.Random(7)
    pts = [(rnd.uniform(-2, 12), rnd.uniform(-2, 12)) for _ in range(300)]
    pts += [(rnd.uniform(90, 410), rnd.uniform(90, 260)) for _ in range(100)]
    # Vertices, edge points, hole edges and notch edges: the boundary cases.
    pts += [(0, 0), (4, 2), (2, 4), (3, 5), (7, 7), (5, 3), (6, 8), (4, 10), (8, 9), (100, 175), (400, 250)]
    pts += [(5, 5), (5, 8), (1, 1)]
    return [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)]


@pytest.mark.parametrize("cell_size", [None, 0.5, 3.0, 1000.0])
def test_spatial_join_matches_brute_force(spark, polygons, cell_size):
    pts = spark.createDataFrame(_points(), "id int, x double, y double")
    got = {(r.id, r.name) for r in spatial.spatial_join(pts, polygons, cell_size=cell_size).collect()}
    want = {
        (i, name)
        for i, x, y in _points()
        for name, shape in SHAPES.items()
        if point_in_shape(shape, x, y) != "outside"
    }
    assert got == want


def test_within_excludes_edges(spark, polygons):
    pts = spark.createDataFrame(_points(), "id int, x double, y double")
    got = {(r.id, r.name) for r in spatial.spatial_join(pts, polygons, predicate="within").collect()}
    want = {
        (i, name)
        for i, x, y in _points()
        for name, shape in SHAPES.items()
        if point_in_shape(shape, x, y) == "inside"
    }
    assert got == want


def test_null_points_never_match(spark, polygons):
    pts = spark.createDataFrame([(1, None, 1.0), (2, 1.0, None)], "id int, x double, y double")
    assert spatial.spatial_join(pts, polygons).count() == 0


def test_area_and_acres(spark):
    rows = [
        ("square", to_rows([[rect(0, 0, 4, 4)]])),
        ("holed", to_rows(square_with_hole())),
        ("u", to_rows(u_shape())),
        ("two", to_rows(two_parts())),
        ("bow", to_rows(bow_tie())),
        ("none", None),
        # Far from the origin, as real eastings are: shifting must not lose the area.
        ("offset", to_rows([[rect(2_000_000.5, 700_000.25, 2_000_209.5, 700_417.25)]])),
    ]
    df = spark.createDataFrame(rows, f"k string, geometry {GEOMETRY_SCHEMA}")
    got = {r.k: r.a for r in df.select("k", G.area(F.col("geometry")).alias("a")).collect()}
    assert got["square"] == 16
    assert got["holed"] == 100 - 16
    assert got["u"] == 100 - 14
    assert got["two"] == 4 + 12
    assert got["bow"] == 0
    assert got["none"] is None
    assert got["offset"] == pytest.approx(209 * 417)
    acres = {r.k: r.acres for r in layers.measure_acres(df, "k").collect()}
    assert acres["offset"] == pytest.approx(209 * 417 / 43560)


def test_interior_points_lie_inside(spark):
    rows = [(k, to_rows(v)) for k, v in SHAPES.items()] + [("bow", to_rows(bow_tie())), ("none", None)]
    df = spark.createDataFrame(rows, f"parcelid string, geometry {GEOMETRY_SCHEMA}")
    got = {r.parcelid: r for r in layers.interior_points(df).collect()}
    assert set(got) == set(SHAPES)
    for k, r in got.items():
        assert r.inside_check
        assert point_in_shape(SHAPES[k], r.x, r.y) == "inside"
    assert (got["square"].x, got["square"].y) == (2.0, 2.0)


def test_centroids(spark):
    l_shape = [[[(0, 0), (2, 0), (2, 1), (1, 1), (1, 2), (0, 2), (0, 0)]]]
    rows = [("square", to_rows([[rect(0, 0, 4, 2)]])), ("l", to_rows(l_shape)), ("holed", to_rows(square_with_hole()))]
    df = spark.createDataFrame(rows, f"parcelid string, geometry {GEOMETRY_SCHEMA}")
    got = {r.parcelid: (r.x, r.y) for r in layers.centroids(df).collect()}
    assert got["square"] == pytest.approx((2.0, 1.0))
    # A 2x1 block centred (1, 0.5) plus a 1x1 block centred (0.5, 1.5).
    assert got["l"] == pytest.approx((5 / 6, 5 / 6))
    assert got["holed"] == pytest.approx((5.0, 5.0))


def test_ring_issue(spark):
    open_ring = [[[(0, 0), (1, 0), (1, 1), (0, 1)]]]
    rows = [("ok", to_rows(square_with_hole())), ("bow", to_rows(bow_tie())), ("open", to_rows(open_ring)), ("none", None)]
    df = spark.createDataFrame(rows, f"k string, geometry {GEOMETRY_SCHEMA}")
    got = {r.k: r.reason for r in df.select("k", G.ring_issue(F.col("geometry")).alias("reason")).collect()}
    assert got == {"ok": "ok", "bow": "self_crossing", "open": "unclosed", "none": "null"}


def test_wkt_round_trip(spark):
    odd = [[[(0.1, 0.2), (1e-7, 3.0), (2_000_123.456789, 1 / 3), (0.1, 0.2)]], [rect(5, 5, 6, 6), rect(5.2, 5.2, 5.4, 5.4)]]
    rows = [("a", to_rows(odd)), ("b", None)]
    df = spark.createDataFrame(rows, f"parcelid string, geometry {GEOMETRY_SCHEMA}")
    got = {r.parcelid: r for r in layers.to_wkt(df).collect()}
    assert got["a"].round_trip is True
    assert got["a"].wkt.startswith("MULTIPOLYGON (((0.1 0.2, 1.0E-7 3.0") or got["a"].wkt.startswith("MULTIPOLYGON (((0.1 0.2, 1e-07 3")
    assert got["b"].wkt is None


def test_survey_feet_conversion(spark):
    rows = [(1, to_rows([[rect(0, 0, 1_000_000, 10)]]), 102700), (2, to_rows([[rect(0, 0, 1, 1)]]), 2256)]
    df = spark.createDataFrame(rows, f"zone_id long, geometry {GEOMETRY_SCHEMA}, srid int")
    out = {r.zone_id: r for r in layers.to_working_srid(df).collect()}
    assert out[1].srid == 2256 and out[2].srid == 2256
    assert out[1].geometry[0][0][1].x == pytest.approx(1_000_000 * 1.000002000004)
    assert out[2].geometry[0][0][1].x == 1.0


def test_ring_issue_of_a_ring_with_many_vertices(spark):
    turns = [2 * math.pi * k / 500 for k in range(500)]
    ring = [(1000 * math.cos(t), 1000 * math.sin(t)) for t in turns]
    swapped = [*ring[:250], ring[251], ring[250], *ring[252:]]
    df = spark.createDataFrame([(k, to_rows([[[*r, r[0]]]])) for k, r in (("round", ring), ("swapped", swapped))], f"k string, geometry {GEOMETRY_SCHEMA}")
    got = {r.k: r.reason for r in df.select("k", G.ring_issue(F.col("geometry")).alias("reason")).collect()}
    assert got == {"round": "ok", "swapped": "self_crossing"}


def test_only_closed_convex_rings_of_up_to_four_sides_are_small_and_convex(spark):
    rings = {
        "square": [(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)],
        "clockwise": [(0, 0), (0, 2), (2, 2), (2, 0), (0, 0)],
        "triangle": [(0, 0), (2, 0), (1, 1), (0, 0)],
        "arrow": [(0, 0), (4, 0), (1, 1), (0, 4), (0, 0)],
        "bow tie": [(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)],
        "line": [(0, 0), (1, 1), (2, 2), (0, 0)],
        "open": [(0, 0), (2, 0), (2, 2), (0, 2)],
        "five sides": [(0, 0), (2, 0), (3, 1), (2, 2), (0, 2), (0, 0)],
        "no height": [(0, 0), (2, None), (1, 1), (0, 0)],
        "empty": [],
    }
    rows = [(k, [[[(float(x), None if y is None else float(y)) for x, y in ring]]]) for k, ring in rings.items()]
    df = spark.createDataFrame(rows, "k string, geometry array<array<array<struct<x: double, y: double>>>>")
    convex = F.transform(F.flatten("geometry"), G.is_small_and_convex)[0]
    assert {r.k: r.convex for r in df.select("k", convex.alias("convex")).collect()} == {k: k in ("square", "clockwise", "triangle") for k in rings}
