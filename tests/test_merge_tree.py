"""The merge tree against a union-find run for every day."""

import random

import pytest

from idgraph.operators import merge_tree as merging
from idgraph.operators.merge_tree import merge_tree
from unionfind import components


def _tree(spark, links):
    found = merge_tree(spark.createDataFrame(links, "src long, dst long, day long")).collect()
    assert len({r.node for r in found}) == len(found)
    return {r.node: (r.parent, r.day) for r in found}


def _random_links(draw, n, m, days):
    return [(draw.randrange(n), draw.randrange(n), draw.randrange(days)) for _ in range(m)]


def _shuffled_chain(draw, n, days):
    order = draw.sample(range(n), n)
    return [(a, b, draw.randrange(days)) for a, b in zip(order, order[1:])]


@pytest.mark.parametrize("links", [
    _random_links(random.Random(1), 60, 55, 9), _random_links(random.Random(2), 200, 190, 1),
    _shuffled_chain(random.Random(3), 120, 30), [(30, i, 30 - i) for i in range(30)]],
    ids=["random", "one day", "chain", "star that shrinks its name every day"])
def test_names_hold_on_every_day(spark, links):
    tree = _tree(spark, links)
    vertices = {v for a, b, _ in links for v in (a, b)}
    for day in {d for *_, d in links}:
        expected = components([(a, b) for a, b, d in links if d <= day], vertices)
        for v in vertices:
            name = v
            while name in tree and tree[name][1] <= day:
                name = tree[name][0]
            assert name == expected[v]


def test_numbered_links_give_a_spanning_forest(spark):
    links = [(a, b, i) for i, (a, b, _) in enumerate(_random_links(random.Random(4), 150, 260, 1))]
    tree = _tree(spark, links)
    kept = [links[number][:2] for _, number in tree.values()]
    assert len(set(kept)) == len(tree)
    vertices = {v for a, b, _ in links for v in (a, b)}
    assert components(kept, vertices) == components([link[:2] for link in links], vertices)


def test_no_links(spark):
    assert _tree(spark, []) == {}
    assert _tree(spark, [(1, 1, 3), (None, 2, 1), (2, None, 1)]) == {}


def test_settled_vertices_leave_the_rounds(spark, monkeypatch):
    written, write = [], merging.materialize

    def counted(df):
        written.append(write(df))
        rows.append(written[-1].count())
        return written[-1]
    rows = []
    monkeypatch.setattr(merging, "materialize", counted)
    pairs = [(2 * i, 2 * i + 1, i % 5) for i in range(1000, 3000)]
    tree = _tree(spark, pairs + _shuffled_chain(random.Random(6), 60, 5))
    assert all(tree[b] == (a, day) for a, b, day in pairs)
    # Every pair is written a few times, not in every round that the chain needs.
    assert sum(rows) < 6 * len(pairs)


def test_leaves_set_aside_end_up_in_one_table(spark):
    links = spark.createDataFrame([(4, i, 4 - i) for i in range(4)], "src long, dst long, day long")
    plan = merge_tree(links)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1, "a table for each step makes planning slower with every round"
