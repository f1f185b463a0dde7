"""Bridges and the parts around them against taking out every vertex in turn."""

import random
from collections import Counter

import pytest

from idgraph.operators import cut_vertices
from idgraph.plans.bridges import bridges
from unionfind import components


def _without(edges, vertices, gone):
    """The parts that remain of the component of ``gone``, as lists of vertices."""
    whole = components(edges, vertices)
    left = components([e for e in edges if gone not in e], [v for v in vertices if v != gone])
    parts = {}
    for v, name in left.items():
        if whole[v] == whole[gone]:
            parts.setdefault(name, []).append(v)
    return list(parts.values())


@pytest.mark.parametrize("n, m", [(40, 45), (60, 300)])
def test_parts_equal_taking_out_each_vertex(spark, monkeypatch, n, m):
    monkeypatch.setattr(cut_vertices, "SPAN", 4)  # several levels of arrays
    draw = random.Random(n)
    edges = [(a, b) for a, b in ((draw.randrange(n), draw.randrange(n)) for _ in range(m)) if a != b]
    weights = {v: draw.randrange(3) for e in edges for v in e}
    parts, _ = cut_vertices.parts_without(spark.createDataFrame(edges, "src long, dst long"),
                                          spark.createDataFrame(list(weights.items()), "id long, weight long"))
    expected = Counter((v, sum(weights[x] for x in part)) for v in weights for part in _without(edges, weights, v))
    assert Counter((r.id, r.weight) for r in parts.collect()) == expected


def test_bridges_equal_taking_out_each_id(spark):
    draw = random.Random(7)
    rows = [(f"i{draw.randrange(60)}", f"g{draw.randrange(45)}") for _ in range(95)]
    rows += [(f"i{100 + k}", f"g{100 + k + side}") for k in range(70) for side in (0, 1)]  # a long chain
    rows += [(f"j{k}", "junk") for k in range(40)] + [("i3", "junk"), ("i104", "junk")]
    rows += [*rows[:20], (None, "g1"), ("i1", None), ("g1", "i1"), ("lone", "alone")]
    edges = [(("0", i), ("1", g)) for i, g in rows if i and g]
    vertices = {v for e in edges for v in e}
    whole, expected = components(edges, vertices), set()
    for v in vertices:
        if v[0] == "0":
            sizes = sorted((sum(x[0] == "0" for x in part) for part in _without(edges, vertices, v)), reverse=True)
            if len([s for s in sizes if s]) > 1:
                expected.add((v[1], whole[v][1], len([s for s in sizes if s]), sizes[1]))
    found = [tuple(r) for r in bridges(spark.createDataFrame(rows, "id string, group_id string")).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 60


def test_no_memberships(spark):
    assert bridges(spark.createDataFrame([("a", "g")], "id string, group_id string")).count() == 0
    assert bridges(spark.createDataFrame([], "id string, group_id string")).count() == 0
