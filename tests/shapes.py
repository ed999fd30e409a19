"""Small shapes for geometry tests, as nested ``(x, y)`` lists: parts, rings, vertices."""

GEOMETRY_SCHEMA = "array<array<array<struct<x:double,y:double>>>>"


def rect(x0, y0, x1, y1):
    """A closed counter-clockwise rectangle ring."""
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def square_with_hole():
    return [[rect(0, 0, 10, 10), rect(3, 3, 7, 7)[::-1]]]


def u_shape():
    """A concave U: the notch (4..6, 3..10) is outside."""
    ring = [(0, 0), (10, 0), (10, 10), (6, 10), (6, 3), (4, 3), (4, 10), (0, 10), (0, 0)]
    return [[ring]]


def two_parts():
    return [[rect(0, 0, 2, 2)], [rect(5, 5, 8, 9)]]


def bow_tie():
    return [[[(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]]]


def to_rows(shape):
    """A shape as Spark rows of ``struct<x, y>``."""
    if shape is None:
        return None
    return [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in part] for part in shape]


def point_in_shape(shape, px, py):
    """Plain-Python even-odd test with the boundary counted as inside: the brute-force check."""
    for part in shape:
        inside = False
        for ring in part:
            for (ax, ay), (bx, by) in zip(ring[:-1], ring[1:]):
                cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
                if cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
                    return "edge"
                if (ay > py) != (by > py):
                    xs = ax + (py - ay) * (bx - ax) / (by - ay)
                    if px < xs:
                        inside = not inside
        if inside:
            return "inside"
    return "outside"
