"""Connected components by label propagation, checked against a plain union-find."""

import random

from parcelwise.operators.components import min_label_components


def _union_find(edges):
    parent = {}

    def find(v):
        parent.setdefault(v, v)
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for g, a, b in edges:
        ra, rb = find((g, a)), find((g, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v)[1] for v in list(parent)}


def test_components_match_union_find(spark):
    rnd = random.Random(9)
    edges = []
    for g in ("a", "b"):
        # A long chain, random extra links, and self-edges for isolated vertices.
        edges += [(g, i, i + 1) for i in range(0, 30, 1) if rnd.random() < 0.8]
        edges += [(g, rnd.randint(0, 60), rnd.randint(0, 60)) for _ in range(25)]
        edges += [(g, v, v) for v in range(70, 75)]
    df = spark.createDataFrame(edges, "g string, src long, dst long")
    got = {(r.g, r.vertex): r.label for r in min_label_components(df, ["g"]).collect()}
    want = _union_find(edges)
    assert got == want
