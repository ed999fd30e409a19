"""Planar geometry as Spark column expressions.

Shapes are plain nested arrays so that every layer stays an ordinary DataFrame:

* a point is ``struct<x: double, y: double>``;
* a multipolygon is ``array<array<array<point>>>``: parts, then rings (shell first,
  holes after), then vertices. Rings are closed (first vertex repeated last).

Every function here returns a :class:`~pyspark.sql.Column` built from Spark's
higher-order array functions (``transform``, ``aggregate``, ``filter``,
``exists``, ``zip_with``), so the work runs inside the JVM next to the scan and
never round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One acre in square feet; layer coordinates are in feet.
SQUARE_FEET_PER_ACRE = 43560.0

# US survey feet (SRID 102700) to international feet (SRID 2256): both systems are
# the same Lambert conformal conic and differ only in the length of the foot,
# (1200 / 3937) / 0.3048.
SURVEY_TO_INTERNATIONAL_FEET = 1.000002000004


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point(x, y) -> Column:
    """A point struct from two numeric columns."""
    return F.struct(_col(x).cast("double").alias("x"), _col(y).cast("double").alias("y"))


def scale_geometry(geometry, factor: float) -> Column:
    """Multiply every coordinate of a multipolygon by ``factor``."""
    k = F.lit(float(factor))
    return F.transform(
        _col(geometry),
        lambda part: F.transform(
            part,
            lambda ring: F.transform(ring, lambda v: F.struct((v.x * k).alias("x"), (v.y * k).alias("y"))),
        ),
    )


def scale_point(pt, factor: float) -> Column:
    k = F.lit(float(factor))
    p = _col(pt)
    return F.struct((p.x * k).alias("x"), (p.y * k).alias("y"))


def vertices(geometry) -> Column:
    """All vertices of a multipolygon as one flat array."""
    return F.flatten(F.flatten(_col(geometry)))


def _edges(ring: Column) -> Column:
    """Consecutive vertex pairs of a ring, closing it if the last vertex differs from the first."""
    nxt = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    return F.zip_with(
        ring,
        nxt,
        lambda a, b: F.struct(a.x.alias("ax"), a.y.alias("ay"), b.x.alias("bx"), b.y.alias("by")),
    )


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Spark re-evaluates a sub-expression every time a lambda refers to it; binding
    it through a one-element array keeps costly intermediate arrays (sorted
    crossings, per-ring terms) from being rebuilt for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _sum(arr: Column, zero) -> Column:
    return F.aggregate(arr, F.lit(zero), lambda acc, v: acc + v)


def ring_area2(ring: Column) -> Column:
    """Twice the signed shoelace area of a ring (positive when counter-clockwise).

    Coordinates are shifted to the ring's first vertex first, which keeps full
    precision for state-plane eastings in the millions of feet.
    """
    first = F.try_element_at(ring, F.lit(1))
    x0, y0 = first.x, first.y
    terms = F.transform(_edges(ring), lambda e: (e.ax - x0) * (e.by - y0) - (e.bx - x0) * (e.ay - y0))
    return _sum(terms, 0.0)


def part_area(part: Column) -> Column:
    """Area of one polygon: its shell minus its holes, each ring taken as an absolute value."""
    signed = F.transform(
        part,
        lambda ring, i: F.when(i == 0, F.abs(ring_area2(ring))).otherwise(-F.abs(ring_area2(ring))) / 2.0,
    )
    return _sum(signed, 0.0)


def area(geometry) -> Column:
    """Planar area of a multipolygon in squared coordinate units; null for a null shape."""
    return _sum(F.transform(_col(geometry), part_area), 0.0)


def acres(geometry) -> Column:
    return area(geometry) / F.lit(SQUARE_FEET_PER_ACRE)


def bbox(geometry) -> Column:
    """``struct<xmin, ymin, xmax, ymax>`` over all vertices."""
    v = vertices(geometry)
    xs = F.transform(v, lambda p: p.x)
    ys = F.transform(v, lambda p: p.y)
    return F.struct(
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
    )


def _crosses(e: Column, px: Column, py: Column) -> Column:
    """Even-odd ray test: does the edge cross the ray from the point towards +x (half-open in y)?"""
    x_at = e.ax + F.try_divide((py - e.ay) * (e.bx - e.ax), e.by - e.ay)
    return ((e.ay > py) != (e.by > py)) & (px < x_at)


def _on_edge(e: Column, px: Column, py: Column) -> Column:
    cross = (e.bx - e.ax) * (py - e.ay) - (e.by - e.ay) * (px - e.ax)
    return (
        (cross == 0)
        & (px >= F.least(e.ax, e.bx))
        & (px <= F.greatest(e.ax, e.bx))
        & (py >= F.least(e.ay, e.by))
        & (py <= F.greatest(e.ay, e.by))
    )


def _part_inside(part: Column, px: Column, py: Column) -> Column:
    crossings = F.aggregate(
        part, F.lit(0), lambda acc, ring: acc + F.size(F.filter(_edges(ring), lambda e: _crosses(e, px, py)))
    )
    return crossings % 2 == 1


def _part_on_edge(part: Column, px: Column, py: Column) -> Column:
    return F.exists(part, lambda ring: F.exists(_edges(ring), lambda e: _on_edge(e, px, py)))


def touches(geometry, x, y) -> Column:
    """True when the point lies inside some part (even-odd over its rings) or on any edge."""
    px, py = _col(x), _col(y)
    return F.exists(_col(geometry), lambda part: _part_inside(part, px, py) | _part_on_edge(part, px, py))


def on_boundary(geometry, x, y) -> Column:
    px, py = _col(x), _col(y)
    return F.exists(_col(geometry), lambda part: _part_on_edge(part, px, py))


def strictly_inside(geometry, x, y) -> Column:
    """True when the point is inside some part by the even-odd rule and on no edge of any part."""
    px, py = _col(x), _col(y)
    g = _col(geometry)
    return F.exists(g, lambda part: _part_inside(part, px, py)) & ~on_boundary(g, px, py)


def centroid(geometry) -> Column:
    """Area-weighted centre of a multipolygon (holes weigh negatively); null when the area is zero.

    Each ring's centroid comes from the standard moment formulas on coordinates
    shifted to its first vertex; rings are weighted by their absolute area, negated
    for holes, exactly as :func:`area` counts them.
    """

    def ring_stats(ring, i):
        first = F.try_element_at(ring, F.lit(1))
        x0, y0 = first.x, first.y
        terms = F.transform(
            _edges(ring),
            lambda e: F.struct(
                ((e.ax - x0) * (e.by - y0) - (e.bx - x0) * (e.ay - y0)).alias("c"),
                (e.ax - x0 + e.bx - x0).alias("sx"),
                (e.ay - y0 + e.by - y0).alias("sy"),
            ),
        )
        sums = F.aggregate(
            terms,
            F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my")),
            lambda acc, t: F.struct(
                (acc.a2 + t.c).alias("a2"), (acc.mx + t.sx * t.c).alias("mx"), (acc.my + t.sy * t.c).alias("my")
            ),
        )

        def weigh(st):
            w = F.when(i == 0, F.abs(st.a2)).otherwise(-F.abs(st.a2)) / 2.0
            cx = x0 + F.try_divide(st.mx, st.a2 * 3.0)
            cy = y0 + F.try_divide(st.my, st.a2 * 3.0)
            return F.struct(
                w.alias("w"),
                F.when(st.a2 == 0, F.lit(0.0)).otherwise(w * cx).alias("wx"),
                F.when(st.a2 == 0, F.lit(0.0)).otherwise(w * cy).alias("wy"),
            )

        return _let(sums, weigh)

    rings = F.flatten(F.transform(_col(geometry), lambda part: F.transform(part, ring_stats)))
    total = F.aggregate(
        rings,
        F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("wx"), F.lit(0.0).alias("wy")),
        lambda acc, r: F.struct((acc.w + r.w).alias("w"), (acc.wx + r.wx).alias("wx"), (acc.wy + r.wy).alias("wy")),
    )
    return _let(total, lambda t: F.when(t.w != 0, F.struct((t.wx / t.w).alias("x"), (t.wy / t.w).alias("y"))))


def _widest_span(geometry: Column, y0: Column) -> Column:
    """Widest inside span of the horizontal line ``y = y0``, as ``struct<w, x, y>``.

    Per part, crossings of all its rings are sorted and paired (even-odd rule);
    the span with the largest width wins, ties to the larger midpoint. Null when
    the line crosses nothing.
    """

    def part_best(part):
        xs = F.array_sort(
            F.flatten(
                F.transform(
                    part,
                    lambda ring: F.transform(
                        F.filter(_edges(ring), lambda e: (e.ay > y0) != (e.by > y0)),
                        lambda e: e.ax + (y0 - e.ay) * (e.bx - e.ax) / (e.by - e.ay),
                    ),
                )
            )
        )
        def best_of(xs):
            n = F.size(xs)
            starts = F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda k: (k % 2 == 1) & (k < n))
            spans = F.transform(
                starts,
                lambda k: F.struct(
                    (F.try_element_at(xs, k + 1) - F.try_element_at(xs, k)).alias("w"),
                    ((F.try_element_at(xs, k) + F.try_element_at(xs, k + 1)) / 2.0).alias("x"),
                    y0.alias("y"),
                ),
            )
            return F.array_max(spans)

        return _let(xs, best_of)

    return F.array_max(F.filter(F.transform(geometry, part_best), lambda s: s.isNotNull()))


def interior_point(geometry) -> Column:
    """A point strictly inside the shape, chosen only from the geometry.

    The scan line runs at mid-height of the bounding box, nudged half-way to the
    next vertex height if a vertex sits exactly there, so no vertex and no
    horizontal edge lies on it; the midpoint of the widest inside span is then
    strictly inside. For a rectangle this is its exact centre. If that line
    misses every inside span (a gap between parts, a pinched shape), every band
    between consecutive vertex heights is tried and the widest span wins.
    """
    g = _col(geometry)
    ys_sorted = F.array_sort(F.array_distinct(F.transform(vertices(g), lambda p: p.y)))

    def from_heights(ys):
        lo = F.try_element_at(ys, F.lit(1))
        hi = F.try_element_at(ys, F.lit(-1))
        mid = (lo + hi) / 2.0
        y0 = F.when(F.array_contains(ys, mid), (mid + F.array_min(F.filter(ys, lambda y: y > mid))) / 2.0).otherwise(mid)
        n = F.size(ys)
        bands = F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda k: k < n)

        def choose(first):
            fallback = F.array_max(
                F.filter(
                    F.transform(
                        bands,
                        lambda k: _widest_span(g, (F.try_element_at(ys, k) + F.try_element_at(ys, k + 1)) / 2.0),
                    ),
                    lambda s: s.isNotNull(),
                )
            )
            return F.when(first.w > 0, first).otherwise(fallback)

        best = _let(_widest_span(g, _let(y0, lambda v: v)), choose)
        return _let(best, lambda b: F.when(b.w > 0, F.struct(b.x.alias("x"), b.y.alias("y"))))

    return _let(ys_sorted, from_heights)


def is_small_and_convex(ring: Column) -> Column:
    """Whether a ring is a triangle or convex quadrilateral, closed. Never null.

    ``ring`` should be a lambda variable: looking the ring up for each vertex makes the test take more than twice as long.
    """

    def turn(i: int) -> Column:
        after = F.when(F.size(ring) == i + 2, 1).otherwise(i + 2)
        a, b, c = (F.get(ring, k) for k in (F.lit(i), F.lit(i + 1), after))
        return F.signum((b.x - a.x) * (c.y - b.y) - (b.y - a.y) * (c.x - b.x))

    turns = turn(0) + turn(1) + turn(2) + F.when(F.size(ring) == 5, turn(3)).otherwise(turn(0))
    closed = F.size(ring).isin(4, 5) & (F.get(ring, F.lit(0)) == F.try_element_at(ring, F.lit(-1)))
    return F.coalesce(F.when(closed, F.abs(turns) == 4), F.lit(False))


def ring_issue(geometry) -> Column:
    """First validity problem of a shape: 'null', 'unclosed', 'self_crossing' or 'ok'.

    A ring is unclosed when its first and last vertex differ or it has under four
    vertices. Two edges of one ring are self-crossing when they cross or touch
    anywhere except at the shared endpoint of consecutive edges.
    """
    g = _col(geometry)
    unclosed = F.exists(
        g,
        lambda part: F.exists(
            part,
            lambda ring: (F.size(ring) < 4) | (F.try_element_at(ring, F.lit(1)) != F.try_element_at(ring, F.lit(-1))),
        ),
    )
    # Most shapes are small and convex, which is far quicker to see than that no two edges meet.
    crossing = F.exists(g, lambda part: F.exists(part, lambda ring: ~is_small_and_convex(ring) & _ring_self_crosses(ring)))
    return (
        F.when(g.isNull(), F.lit("null"))
        .when(unclosed, F.lit("unclosed"))
        .when(crossing, F.lit("self_crossing"))
        .otherwise(F.lit("ok"))
    )


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def _on_seg(ax, ay, bx, by, px, py) -> Column:
    return (
        (px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx)) & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by))
    )


def _segments_meet(e: Column, f: Column) -> Column:
    o1 = _orient(e.ax, e.ay, e.bx, e.by, f.ax, f.ay)
    o2 = _orient(e.ax, e.ay, e.bx, e.by, f.bx, f.by)
    o3 = _orient(f.ax, f.ay, f.bx, f.by, e.ax, e.ay)
    o4 = _orient(f.ax, f.ay, f.bx, f.by, e.bx, e.by)
    proper = (o1 != o2) & (o3 != o4)
    return (
        proper
        | ((o1 == 0) & _on_seg(e.ax, e.ay, e.bx, e.by, f.ax, f.ay))
        | ((o2 == 0) & _on_seg(e.ax, e.ay, e.bx, e.by, f.bx, f.by))
        | ((o3 == 0) & _on_seg(f.ax, f.ay, f.bx, f.by, e.ax, e.ay))
        | ((o4 == 0) & _on_seg(f.ax, f.ay, f.bx, f.by, e.bx, e.by))
    )


def _boxes_meet(e: Column, f: Column) -> Column:
    return (
        (F.greatest(e.ax, e.bx) >= F.least(f.ax, f.bx))
        & (F.greatest(f.ax, f.bx) >= F.least(e.ax, e.bx))
        & (F.greatest(e.ay, e.by) >= F.least(f.ay, f.by))
        & (F.greatest(f.ay, f.by) >= F.least(e.ay, e.by))
    )


def _ring_self_crosses(ring: Column) -> Column:
    """Edges i < j of a closed ring meet other than at the endpoint shared by neighbours.

    The edges are built once per ring, and only those whose boxes meet are tested exactly.
    """
    n = F.greatest(F.size(ring) - 1, F.lit(0))
    starts = F.transform(F.slice(ring, 1, n), lambda p, k: F.struct(p.x.alias("x"), p.y.alias("y"), (k + 1).alias("i")))
    edges = F.zip_with(
        starts,
        F.slice(ring, 2, n),
        lambda a, b: F.struct(a.i.alias("i"), a.x.alias("ax"), a.y.alias("ay"), b.x.alias("bx"), b.y.alias("by")),
    )

    def pair_bad(e, f, count):
        adjacent = (f.i == e.i + 1) | ((e.i == 1) & (f.i == count))
        # Neighbouring edges share one endpoint; they are bad only if they overlap beyond it.
        return _boxes_meet(e, f) & (~adjacent | _collinear_overlap(e, f)) & _segments_meet(e, f)

    def any_bad(es):
        return F.exists(es, lambda e: F.exists(F.slice(es, e.i + 1, F.size(es)), lambda f: pair_bad(e, f, F.size(es))))

    return _let(edges, any_bad)


def _collinear_overlap(e: Column, f: Column) -> Column:
    """Two collinear segments sharing more than a single point."""
    collinear = (_orient(e.ax, e.ay, e.bx, e.by, f.ax, f.ay) == 0) & (_orient(e.ax, e.ay, e.bx, e.by, f.bx, f.by) == 0)
    dx = e.bx - e.ax
    dy = e.by - e.ay
    length2 = dx * dx + dy * dy
    t1 = F.try_divide((f.ax - e.ax) * dx + (f.ay - e.ay) * dy, length2)
    t2 = F.try_divide((f.bx - e.ax) * dx + (f.by - e.ay) * dy, length2)
    overlap = F.least(F.greatest(t1, t2), F.lit(1.0)) - F.greatest(F.least(t1, t2), F.lit(0.0))
    return collinear & (overlap > 0)


def shape_to_wkt(geometry) -> Column:
    """``MULTIPOLYGON (((x y, x y, ...)), ...)`` with each coordinate in Spark's shortest round-trip text."""

    def num(v):
        return v.cast("string")

    def ring_txt(ring):
        return F.concat(F.lit("("), F.array_join(F.transform(ring, lambda p: F.concat(num(p.x), F.lit(" "), num(p.y))), ", "), F.lit(")"))

    def part_txt(part):
        return F.concat(F.lit("("), F.array_join(F.transform(part, ring_txt), ", "), F.lit(")"))

    g = _col(geometry)
    return F.when(
        g.isNotNull(), F.concat(F.lit("MULTIPOLYGON ("), F.array_join(F.transform(g, part_txt), ", "), F.lit(")"))
    )


def shape_from_wkt(wkt) -> Column:
    """Parse the text written by :func:`shape_to_wkt` back to a multipolygon."""
    w = _col(wkt)
    body = F.regexp_replace(F.regexp_replace(w, r"^\s*MULTIPOLYGON\s*\(\s*\(\s*\(", ""), r"\)\s*\)\s*\)\s*$", "")
    parts = F.split(body, r"\)\s*\)\s*,\s*\(\s*\(")
    return F.when(
        w.isNotNull(),
        F.transform(
            parts,
            lambda part: F.transform(
                F.split(part, r"\)\s*,\s*\("),
                lambda ring: F.transform(
                    F.split(F.trim(ring), r"\s*,\s*"),
                    lambda v: F.struct(
                        F.split(F.trim(v), r"\s+").getItem(0).cast("double").alias("x"),
                        F.split(F.trim(v), r"\s+").getItem(1).cast("double").alias("y"),
                    ),
                ),
            ),
        ),
    )
