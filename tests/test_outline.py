"""Outlines of united and shared land against point tests on the shapes they come from."""

import random

import numpy as np
import pytest

from parcelwise.operators.dissolve import dissolve, shared_land
from parcelwise.operators.outline import Parts, Tile, assemble, grouped_outlines, grouped_shapes, outline_pieces

from .shapes import GEOMETRY_SCHEMA, bow_tie, point_in_shape, rect, to_rows


def inside(part, x, y):
    odd = False
    for ring in part:
        for (ax, ay), (bx, by) in zip(ring, np.roll(ring, -1, axis=0), strict=True):
            if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
                odd = not odd
    return odd


def random_parts(rng):
    """Random rings, many of them self-crossing; on a small grid edges often overlap or meet in one point."""
    number = rng.choice([lambda: rng.randint(0, 6), lambda: rng.uniform(0, 6)])

    def ring():
        return np.array([(number(), number()) for _ in range(rng.randint(3, 7))], float)

    return [[ring() for _ in range(rng.choice([1, 1, 2]))] for _ in range(rng.randint(1, 6))]


@pytest.mark.parametrize("layers", [1, 2])
def test_points_lie_inside_exactly_if_the_parts_hold_them(layers):
    rng = random.Random(layers)
    for trial in range(150):
        parts = random_parts(rng)
        layer = np.array([rng.randrange(layers) for _ in parts])
        shape, area = assemble(outline_pieces(parts, layer, layers))
        tiles = [outline_pieces(parts, layer, layers, Tile(x, y, 3.5)) for x in (-0.5, 3.0) for y in (-0.5, 3.0)]
        tiled, tiled_area = assemble(np.concatenate(tiles))
        assert len(tiled) == len(shape) and tiled_area == pytest.approx(area, abs=1e-5), trial
        for _ in range(60):
            x, y = rng.uniform(-1, 7), rng.uniform(-1, 7)
            covered = all(any(inside(p, x, y) for p, own in zip(parts, layer, strict=True) if own == n) for n in range(layers))
            assert sum(inside([r[:-1] for r in part], x, y) for part in shape) == covered, trial


def test_shapes_on_one_spot_are_outlined_together_without_meeting():
    """Many small groups in one call give what a call for each of them gives."""
    rng = random.Random(7)
    groups = [random_parts(rng) for _ in range(80)]
    tile = Tile(-0.5, -0.5, 3.5)
    parts = [part for group in groups for part in group]
    rings = [ring for part in parts for ring in part]
    together = Parts(
        np.concatenate(rings),
        np.array([len(r) for r in rings]),
        np.repeat(np.arange(len(parts)), [len(p) for p in parts]),
        np.repeat(np.arange(len(groups)), [len(g) for g in groups]),
        np.zeros(len(parts), int),
    )
    for tiles in (None, np.array([tile] * len(groups))):
        pieces, group = grouped_outlines(together, 1, tiles)
        shapes = grouped_shapes(pieces, group, len(groups))
        for n, own in enumerate(groups):
            alone = outline_pieces(own, np.zeros(len(own), int), 1, None if tiles is None else tile)
            assert np.array_equal(pieces[group == n], alone), n
            shape, area = assemble(alone)
            assert shapes.part_ends[n + 1] - shapes.part_ends[n] == len(shape), n
            assert shapes.area[n] == pytest.approx(area), n


def _layer(spark, rows):
    return spark.createDataFrame([(k, to_rows(g)) for k, g in rows], f"key string, geometry {GEOMETRY_SCHEMA}")


def test_self_crossing_shapes_have_their_even_odd_area(spark):
    rows = [("tie", bow_tie()), ("beside", bow_tie()), ("beside", [[rect(10, 0, 11, 1)]]), ("line", [[[(0, 0), (1, 1), (0, 0)]]]), ("none", [])]
    found = {r.key: (r.union_area, r.pieces, r.geometry) for r in dissolve(_layer(spark, rows), "key").collect()}
    assert found["tie"][:2] == (pytest.approx(2.0), 2)
    assert found["beside"][:2] == (pytest.approx(3.0), 3)
    assert found["line"] == found["none"] == (0.0, 0, [])


def test_shape_of_many_lots_with_a_court_inside(spark):
    lots = [("block", [[rect(x, y, x + 10, y + 10)]]) for x in range(0, 120, 10) for y in range(0, 120, 10) if not (30 <= x < 60 and 30 <= y < 60)]
    row = dissolve(_layer(spark, lots), "key", tile_parts=12).first()
    shape = [[[(v.x, v.y) for v in ring] for ring in part] for part in row.geometry]
    assert row.union_area == pytest.approx(120 * 120 - 900)
    assert [[len(ring) for ring in part] for part in shape] == [[5, 5]]
    assert point_in_shape(shape, 45.0, 45.0) == "outside" and point_in_shape(shape, 65.0, 45.0) == "inside"


def test_shared_land_counts_once_and_needs_both_layers(spark):
    first = _layer(spark, [("a", [[rect(0, 0, 10, 10)]]), ("a", [[rect(5, 0, 15, 10)]]), ("b", [[rect(0, 0, 1, 1)]]), ("c", [[rect(0, 0, 1, 1)]])])
    second = _layer(spark, [("a", [[rect(8, 5, 20, 20)]]), ("a", [[rect(8, 5, 12, 12)]]), ("c", [[rect(5, 5, 6, 6)]]), ("d", [[rect(0, 0, 1, 1)]])])
    found = {r.key: r.union_area for r in shared_land(first, second, "key").collect() if r.union_area}
    assert found == {"a": pytest.approx(35.0)}
