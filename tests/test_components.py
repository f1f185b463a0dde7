import random

import pytest
from pyspark.sql import functions as F

from idgraph.operators import components as searching
from idgraph.operators.components import connected_components, star_forest
from unionfind import components


@pytest.fixture(autouse=True, params=[0, searching.FEW], ids=["rounds", "one task"])
def few(request, monkeypatch):
    """Every search runs twice: in rounds to the end, and with its last links decided in one task."""
    monkeypatch.setattr(searching, "FEW", request.param)
    return request.param


def _run(spark, pairs, vertices=None):
    df = spark.createDataFrame(pairs, "src long, dst long")
    v = None if vertices is None else spark.createDataFrame([(x,) for x in vertices], "id long")
    return {r["id"]: r["component"] for r in connected_components(df, v).collect()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_union_find_on_random_graphs(spark, seed):
    rnd = random.Random(seed)
    pairs = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(150)]
    pairs += [(1000 + i, 1001 + i) for i in range(40)]
    assert _run(spark, pairs) == components(pairs)


def test_direction_repeats_and_self_loops_do_not_matter(spark):
    pairs = [(1, 2), (2, 3), (5, 4), (7, 7), (9, 8), (8, 9), (8, 9), (-3, 0), (0, 1)]
    flipped = [(b, a) for a, b in pairs] + pairs
    assert _run(spark, pairs) == _run(spark, flipped) == components(pairs)


def test_isolated_vertices_label_themselves(spark):
    got = _run(spark, [(1, 2)], vertices=[1, 2, 3, 0])
    assert got == {1: 1, 2: 1, 3: 3, 0: 0}


def test_long_chain_converges(spark):
    n = 3000
    order = list(range(n))
    random.Random(5).shuffle(order)
    pairs = [(order[i], order[i + 1]) for i in range(n - 1)]
    got = _run(spark, pairs)
    assert set(got.values()) == {0} and len(got) == n


def test_hub_and_many_pairs(spark):
    hub = spark.range(1, 20001).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    pairs = spark.range(0, 20000).select((F.col("id") * 2 + 100000).alias("src"),
                                         (F.col("id") * 2 + 100001).alias("dst"))
    out = connected_components(hub.unionByName(pairs))
    stats = out.groupBy("component").count()
    assert stats.count() == 1 + 20000
    assert stats.where("component = 0").first()["count"] == 20001


def test_empty_edges(spark):
    assert _run(spark, [], vertices=[4]) == {4: 4}


@pytest.mark.parametrize("pairs", [[], [(3, 3)], [(1, 2), (1, 3)], [(1, 3), (2, 3), (2, 4), (5, 4), (9, 8)]])
def test_small_batches_reach_the_same_stars(spark, pairs):
    edges = spark.createDataFrame(pairs, "src long, dst long")
    found = {r.hi: r.lo for r in star_forest(edges, hubs=False).collect()}
    assert found == {v: first for v, first in components(pairs).items() if v != first}


def test_settled_vertices_leave_the_rounds(spark, monkeypatch):
    rows, write = [], searching.materialize

    def counted(df):
        table = write(df)
        rows.append(table.count())
        return table
    monkeypatch.setattr(searching, "materialize", counted)
    order = random.Random(6).sample(range(60), 60)
    pairs = [(2 * i, 2 * i + 1) for i in range(1000, 3000)]
    links = pairs + list(zip(order, order[1:]))
    forest = {r.hi: r.lo for r in star_forest(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert forest == {v: first for v, first in components(links).items() if v != first}
    # Every pair is written a few times, not in every round that the chain needs.
    assert sum(rows) < 6 * len(pairs)


@pytest.mark.parametrize("hubs", [True, False])
def test_repeated_links_give_each_vertex_one_row(spark, hubs):
    edges = spark.createDataFrame([(1, 2), (2, 1), (1, 2), (4, 3), (3, 5), (3, 4)], "src long, dst long")
    assert sorted(map(tuple, star_forest(edges, hubs=hubs).collect())) == [(2, 1), (4, 3), (5, 3)]


def test_few_links_need_no_rounds(spark, few, monkeypatch):
    searched = []
    monkeypatch.setattr(searching, "_small_star", lambda *a, step=searching._small_star: searched.append(a) or step(*a))
    pairs = [(i, i + 1) for i in range(50)]
    assert _run(spark, pairs) == components(pairs)
    assert bool(searched) == (few == 0)
