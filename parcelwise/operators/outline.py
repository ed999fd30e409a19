"""The outline of polygons laid over each other: where they are united, or where several layers cover the same land.

A part is a list of rings and covers what they enclose by the even-odd rule, so self-crossing rings and holes need no
special care. Edges are split where they meet, which leaves pieces that share end points or nothing. A ray from the middle
of each piece tells which parts cover the land beside it. Pieces with covered land on one side only form the outline; they
are chained into rings, and each hole goes to the shell around it.

Most tiles and keys have a handful of edges only, so many of them are worked on together: each is a *group*, and nothing of
one group meets anything of another. :mod:`parcelwise.operators.dissolve` deals them out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

#: Points closer than this (in feet) are one vertex, and a vertex this close to an edge lies on it.
SNAP = 1e-6
#: Pairs of edges, or of edges and rays, looked at in one go.
PAIRS = 1 << 20
#: Rings turn at their vertices; a vertex with a smaller turn (its sine) is left out.
STRAIGHT = 1e-9
#: Directions tried for the rays, in radians. The one that is least in line with any edge is taken.
RAYS = (0.3, 0.9, 1.4, 2.1, 2.7)

Part = Sequence[np.ndarray]


class Tile(NamedTuple):
    """A square with its lower and left sides."""

    x: float
    y: float
    side: float


def _cross(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    return u[..., 0] * v[..., 1] - u[..., 1] * v[..., 0]


class Parts(NamedTuple):
    """The parts of several groups, as flat arrays."""

    #: The vertices of all rings, one ring after the other.
    vertices: np.ndarray
    #: How many vertices each ring has, and the number of its part.
    ring_sizes: np.ndarray
    ring_part: np.ndarray
    #: The group of each part, and the number of its layer.
    group: np.ndarray
    layer: np.ndarray


class Shapes(NamedTuple):
    """A shape for each group; ``ends`` have a leading zero and count what the next level holds."""

    area: np.ndarray
    part_ends: np.ndarray
    ring_ends: np.ndarray
    vertex_ends: np.ndarray
    vertices: np.ndarray


def _ends(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _following(sizes: np.ndarray) -> np.ndarray:
    """The index of the next vertex of the same ring, for rings of these sizes one after the other."""
    ends = _ends(sizes)
    filled = sizes > 0
    following = np.arange(1, ends[-1] + 1)
    following[ends[1:][filled] - 1] = ends[:-1][filled]
    return following


def _places(group: np.ndarray, values: np.ndarray, of: np.ndarray, sought: np.ndarray, side: str) -> np.ndarray:
    """Like ``np.searchsorted`` in ``values`` that are in order within each group, for values ``sought`` in groups ``of``."""
    is_sought = np.repeat([False, True], [len(values), len(sought)])
    ties = is_sought if side == "right" else ~is_sought
    order = np.lexsort((ties, np.concatenate([values, sought]), np.concatenate([group, of])))
    before = np.empty(len(order), np.int64)
    before[order] = np.cumsum(~is_sought[order])
    return before[len(values):]


def _edges(parts: Parts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(from, to, part number)`` of all edges, each from its left to its right end, in order of group and these ends."""
    a, b = parts.vertices, parts.vertices[_following(parts.ring_sizes)]
    owner = np.repeat(parts.ring_part, parts.ring_sizes)
    used = np.repeat(parts.ring_sizes > 2, parts.ring_sizes) & (a != b).any(axis=1)
    a, b, owner = a[used], b[used], owner[used]
    backwards = (a[:, 0] > b[:, 0]) | ((a[:, 0] == b[:, 0]) & (a[:, 1] > b[:, 1]))
    a, b = np.where(backwards[:, None], b, a), np.where(backwards[:, None], a, b)
    order = np.lexsort((b[:, 1], b[:, 0], a[:, 1], a[:, 0], parts.group[owner]))
    return a[order], b[order], owner[order]


def _in_blocks(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(i, j)`` for each row ``i`` and each ``j`` from ``starts[i]`` up to ``ends[i]``, some rows at a time."""
    sizes = np.maximum(ends - starts, 0)
    total = np.cumsum(sizes)
    row = 0
    while row < len(sizes):
        before = total[row - 1] if row else 0
        last = max(row + 1, int(np.searchsorted(total, before + PAIRS, side="right")))
        n = sizes[row:last]
        i = np.repeat(np.arange(row, last), n)
        yield i, np.arange(len(i)) + np.repeat(starts[row:last] - (np.cumsum(n) - n), n)
        row = last


def _meeting_points(a: np.ndarray, b: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(edge, how far along it, point)`` where other edges cross or touch an edge between its ends."""
    edges, along, points = [], [], []

    def add(edge: np.ndarray, t: np.ndarray, point: np.ndarray) -> None:
        edges.append(edge)
        along.append(t)
        points.append(point)

    n = np.arange(len(a))
    low, high = np.minimum(a[:, 1], b[:, 1]), np.maximum(a[:, 1], b[:, 1])
    for i, j in _in_blocks(n + 1, _places(group, a[:, 0], group, b[:, 0] + SNAP, "right")):
        near = (low[i] <= high[j] + SNAP) & (low[j] <= high[i] + SNAP)
        i, j = i[near], j[near]
        touched = np.zeros(len(i), bool)
        for edge, other in ((i, j), (j, i)):
            d = b[edge] - a[edge]
            length = np.hypot(d[:, 0], d[:, 1])
            for point in (a[other], b[other]):
                w = point - a[edge]
                distance = np.abs(_cross(d, w)) / length
                t = (d * w).sum(axis=1) / length
                on = (distance <= SNAP) & (t >= -SNAP) & (t <= length + SNAP)
                touched |= on
                inner = on & (t > SNAP) & (t < length - SNAP)
                add(edge[inner], t[inner] / length[inner], point[inner])
        i, j = i[~touched], j[~touched]
        d, e, w = b[i] - a[i], b[j] - a[j], a[j] - a[i]
        turn = _cross(d, e)
        turn[turn == 0] = np.inf
        t, u = _cross(w, e) / turn, _cross(w, d) / turn
        crossed = (t > 0) & (t < 1) & (u > 0) & (u < 1)
        point = a[i[crossed]] + t[crossed, None] * d[crossed]
        add(i[crossed], t[crossed], point)
        add(j[crossed], u[crossed], point)
    if not edges:
        return np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 2))
    return np.concatenate(edges), np.concatenate(along), np.concatenate(points)


def _tile_lines(a: np.ndarray, b: np.ndarray, tiles: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Like :func:`_meeting_points`, where edges cross the lines along the sides of their tile."""
    x, y, side = tiles.T
    for axis, lines in ((0, x), (0, x + side), (1, y), (1, y + side)):
        edge = np.flatnonzero((a[:, axis] < lines) != (b[:, axis] < lines))
        t = (lines[edge] - a[edge, axis]) / (b[edge, axis] - a[edge, axis])
        point = a[edge] + t[:, None] * (b[edge] - a[edge])
        point[:, axis] = lines[edge]
        yield edge, t, point


def _numbered(points: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(index of each distinct point, number of each point)``, by group; of points that are one vertex, the first is kept."""
    cells = np.round(points / SNAP).astype(np.int64)
    x, y = (np.unique(cells[:, axis], return_inverse=True)[1] for axis in (0, 1))
    place = np.unique(x * (len(points) + 1) + y, return_inverse=True)[1]
    _, first, number = np.unique(group * (len(points) + 1) + place, return_index=True, return_inverse=True)
    return first, number


def _pieces(parts: Parts, tiles: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(points, ends, group, piece, part)``: the pieces between points, and which parts have an odd number of edges along them."""
    a, b, owner = _edges(parts)
    group = parts.group[owner]
    found = [_meeting_points(a, b, group), *(() if tiles is None else _tile_lines(a, b, tiles[group]))]
    n = np.arange(len(a))
    edge = np.concatenate([n, n, *(f[0] for f in found)])
    along = np.concatenate([np.zeros(len(a)), np.ones(len(a)), *(f[1] for f in found)])
    points = np.concatenate([a, b, *(f[2] for f in found)])
    first, number = _numbered(points, group[edge])
    points, point_group = points[first], group[edge[first]]
    order = np.lexsort((along, edge))
    edge, number = edge[order], number[order]
    whole = (edge[1:] == edge[:-1]) & (number[1:] != number[:-1])
    p, q, part = number[:-1][whole], number[1:][whole], owner[edge[:-1][whole]]
    pieces, piece = np.unique(np.minimum(p, q) * (len(points) + 1) + np.maximum(p, q), return_inverse=True)
    width = len(parts.group) + 1
    keys, times = np.unique(piece * width + part, return_counts=True)
    keys = keys[times % 2 == 1]
    ends = np.column_stack([pieces // (len(points) + 1), pieces % (len(points) + 1)])
    return points, ends, point_group[ends[:, 0]], keys // width, keys % width


def grouped_outlines(parts: Parts, layers: int = 1, tiles: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(pieces, group of each)``, in order of groups: what :func:`outline_pieces` gives for the parts of each group.

    ``tiles`` has a row ``(x, y, side)`` for each group.
    """
    points, ends, group, piece, part = _pieces(parts, tiles)
    if not len(piece):
        return np.zeros((0, 4)), np.zeros(0, np.int64)
    a, b = points[ends[:, 0]], points[ends[:, 1]]
    middle, d = (a + b) / 2, b - a
    directions = np.array([(np.cos(r), np.sin(r)) for r in RAYS])
    slant = np.abs(d @ np.array([-directions[:, 1], directions[:, 0]])) / np.hypot(d[:, 0], d[:, 1])[:, None]
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    best = np.minimum.reduceat(slant, starts).argmax(axis=1)
    along, across = directions[np.repeat(best, np.diff(starts, append=len(group)))].T
    # In coordinates along the group's ray and across it, no piece has both ends at the same height.
    a, b, m = (np.column_stack([p[:, 0] * along + p[:, 1] * across, p[:, 1] * along - p[:, 0] * across]) for p in (a, b, middle))
    wanted = np.ones(len(ends), bool)
    if tiles is not None:
        low, side = tiles[group, :2], tiles[group, 2:]
        wanted = ((middle >= low) & (middle < low + side)).all(axis=1)
    wanted = np.flatnonzero(wanted)
    wanted = wanted[np.lexsort((m[wanted, 1], group[wanted]))]
    height = m[wanted, 1]
    low, high = np.minimum(a[piece, 1], b[piece, 1]), np.maximum(a[piece, 1], b[piece, 1])
    first, last = (_places(group[wanted], height, group[piece], end, "left") for end in (low, high))
    width = len(parts.group) + 1
    ahead = np.zeros(0, np.int64)
    for i, j in _in_blocks(first, last):
        e, s = piece[i], wanted[j]
        at = a[e, 0] + (height[j] - a[e, 1]) * (b[e, 0] - a[e, 0]) / (b[e, 1] - a[e, 1])
        hit = (at > m[s, 0]) & (e != s)
        keys, times = np.unique(np.concatenate([ahead, s[hit] * width + part[i[hit]]]), return_counts=True)
        ahead = keys[times % 2 == 1]
    # Behind a piece, exactly the parts with an edge along it change between covering and not.
    keys, times = np.unique(np.concatenate([ahead, piece * width + part]), return_counts=True)
    covered = []
    for side in (ahead, keys[times == 1]):
        by_layer = np.zeros((len(ends), layers), bool)
        by_layer[side // width, parts.layer[side % width]] = True
        covered.append(by_layer.all(axis=1))
    chosen = wanted[(covered[0] != covered[1])[wanted]]
    # Going up, land ahead of the ray is on the right.
    backwards = (b[chosen, 1] > a[chosen, 1]) == covered[0][chosen]
    start, end = np.where(backwards[:, None], ends[chosen][:, ::-1], ends[chosen]).T
    return np.column_stack([points[start], points[end]]), group[chosen]


def outline_pieces(parts: Sequence[Part], layer: np.ndarray, layers: int = 1, tile: Tile | None = None) -> np.ndarray:
    """The straight pieces ``(x from, y from, x to, y to)`` around the land that every layer covers, with it on their left.

    ``layer`` gives the number of each part's layer, from 0 up to ``layers``. With a ``tile``, only pieces inside it are
    given; all parts that reach the tile must be there.
    """
    rings = [ring for part in parts for ring in part]
    flat = Parts(
        np.concatenate([np.zeros((0, 2)), *rings]),
        np.array([len(ring) for ring in rings], np.int64),
        np.repeat(np.arange(len(parts)), [len(part) for part in parts]),
        np.zeros(len(parts), np.int64),
        layer,
    )
    return grouped_outlines(flat, layers, np.array([tile]) if tile else None)[0]


def _loops(start: np.ndarray, end: np.ndarray, points: np.ndarray) -> Iterator[list[int]]:
    """Closed paths over pieces between numbered points, none of which passes a point twice.

    Where several paths meet, the next piece is the first one clockwise from the way back. It borders the same land, so
    areas that only meet in a point get rings of their own.
    """
    leaving: dict[int, list[int]] = {}
    for piece, point in enumerate(start.tolist()):
        leaving.setdefault(point, []).append(piece)
    d = points[end] - points[start]
    angle = np.arctan2(d[:, 1], d[:, 0]).tolist()
    ends = end.tolist()
    starts = start.tolist()
    for first in list(leaving):
        point, path, place, came = first, [first], {first: 0}, None
        while point in leaving:
            options = leaving[point]
            piece = options[0]
            if len(options) > 1 and came is not None:
                back = angle[came] + np.pi
                piece = min(options, key=lambda p: (back - angle[p]) % (2 * np.pi) or 2 * np.pi)
            options.remove(piece)
            if not options:
                del leaving[starts[piece]]
            point, came = ends[piece], piece
            if point in place:
                cut = place[point]
                yield path[cut:]
                for passed in path[cut + 1 :]:
                    del place[passed]
                del path[cut + 1 :]
            else:
                place[point] = len(path)
                path.append(point)


def _holds(ring: np.ndarray, x: float, y: float) -> bool:
    a, b = ring, np.roll(ring, -1, axis=0)
    rising = (a[:, 1] > y) != (b[:, 1] > y)
    a, b = a[rising], b[rising]
    return bool(np.count_nonzero(a[:, 0] + (y - a[:, 1]) * (b[:, 0] - a[:, 0]) / (b[:, 1] - a[:, 1]) > x) % 2)


def grouped_shapes(pieces: np.ndarray, group: np.ndarray, groups: int) -> Shapes:
    """The shape that the pieces of an outline make, for each of ``groups``; ``pieces`` are in order of groups.

    Rings are closed. Of each part the shell comes first and then its holes.
    """
    first, number = _numbered(pieces.reshape(-1, 2), np.repeat(group, 2))
    points, point_group = pieces.reshape(-1, 2)[first], np.repeat(group, 2)[first]
    loops = [loop for loop in _loops(number[::2], number[1::2], points) if len(loop) > 2]
    sizes = np.array([len(loop) for loop in loops], np.int64)
    ring_group = point_group[[loop[0] for loop in loops]] if loops else np.zeros(0, np.int64)
    vertices = points[np.concatenate([np.zeros(0, np.int64), *loops])]

    # Vertices at which a ring does not turn are left out.
    ring = np.repeat(np.arange(len(sizes)), sizes)
    after = vertices[_following(sizes)] - vertices
    before = np.empty_like(after)
    before[_following(sizes)] = after
    lengths = np.hypot(before[:, 0], before[:, 1]) * np.hypot(after[:, 0], after[:, 1])
    turning = np.abs(_cross(before, after)) > STRAIGHT * lengths
    sizes = np.bincount(ring[turning], minlength=len(sizes))
    vertices = vertices[turning & (sizes > 2)[ring]]
    ring_group, sizes = ring_group[sizes > 2], sizes[sizes > 2]

    # Areas are positive for rings that run counter-clockwise: these are the shells.
    starts = _ends(sizes)
    ring = np.repeat(np.arange(len(sizes)), sizes)
    moved = vertices - vertices[starts[:-1]][ring]
    area = np.bincount(ring, _cross(moved, moved[_following(sizes)]), len(sizes)) / 2
    shells = np.flatnonzero(area > 0)
    shells = shells[np.lexsort((area[shells], ring_group[shells]))]
    part = np.full(len(sizes), -1)
    part[shells] = np.arange(len(shells))
    holes = np.flatnonzero(area < 0)
    if len(holes):
        low, high = (end.reduceat(vertices, starts[:-1])[shells] for end in (np.minimum, np.maximum))
        of_group = [np.searchsorted(ring_group[shells], ring_group[holes], side=side).tolist() for side in ("left", "right")]
        for hole, begin, end in zip(holes.tolist(), *of_group, strict=True):
            x, y = vertices[starts[hole] : starts[hole] + 2].sum(axis=0) / 2
            around = begin + np.flatnonzero((low[begin:end] <= (x, y)).all(axis=1) & (high[begin:end] >= (x, y)).all(axis=1))
            part[hole] = next((i for i in around if _holds(vertices[starts[shells[i]] : starts[shells[i] + 1]], x, y)), -1)

    rings = np.flatnonzero(part >= 0)
    rings = rings[np.lexsort((area[rings] < 0, part[rings]))]
    closed = sizes[rings] + 1
    ends = _ends(closed)
    index = np.arange(ends[-1]) + np.repeat(starts[rings] - ends[:-1], closed)
    index[ends[1:] - 1] = starts[rings]
    return Shapes(
        np.bincount(ring_group[rings], area[rings], groups),
        _ends(np.bincount(ring_group[shells], minlength=groups)),
        _ends(np.bincount(part[rings], minlength=len(shells))),
        ends,
        vertices[index],
    )


def assemble(pieces: np.ndarray) -> tuple[list[list[np.ndarray]], float]:
    """``(parts, area)`` from the pieces of an outline: closed rings, of each part the shell first and then its holes."""
    shape = grouped_shapes(pieces, np.zeros(len(pieces), np.int64), 1)
    rings = np.split(shape.vertices, shape.vertex_ends[1:-1]) if len(shape.vertices) else []
    return [rings[a:b] for a, b in pairwise(shape.ring_ends.tolist())], float(shape.area[0])
