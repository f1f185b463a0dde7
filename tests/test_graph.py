import random

import pytest
from pyspark.sql import functions as F

from idgraph.operators import traversal
from idgraph.operators.graph import Graph
from idgraph.operators.traversal import bfs_levels, min_label_rounds, propagate, undirected_adjacency

# A ring of five with a tail, a pair linked both ways, and a vertex alone.
EDGES = [(10, 11), (11, 12), (12, 13), (13, 14), (14, 10), (15, 12), (20, 21), (21, 20)]
RING, PAIR, ALONE = [10, 11, 12, 13, 14, 15], [20, 21], 30


def _graph(spark):
    v = spark.createDataFrame([(i, f"city{i}") for i in [*RING, *PAIR, ALONE]], "id long, name string")
    e = spark.createDataFrame(EDGES, "src long, dst long")
    return Graph(v, e)


def test_components_and_flood(spark):
    g = _graph(spark)
    comp = {r.id: r.component for r in g.connected_components().collect()}
    assert comp == {**dict.fromkeys(RING, 10), **dict.fromkeys(PAIR, 20), ALONE: ALONE}
    adj = undirected_adjacency(g.edges)
    seed = spark.createDataFrame([(15, 15)], "id long, root long")
    full = {r.id: r.hops for r in bfs_levels(adj, seed).collect()}
    assert full == {15: 0, 12: 1, 11: 2, 13: 2, 10: 3, 14: 3}
    near = {r.id for r in bfs_levels(adj, seed, max_hops=1).collect()}
    assert near == {15, 12}


def test_filters_subgraph_and_degrees(spark):
    g = _graph(spark)
    assert sorted((r.src, r.dst) for r in g.filter_edges(F.col("src") > F.col("dst")).collect()) == [
        (14, 10), (15, 12), (21, 20)]
    sub = g.subgraph(F.col("id") != 12)
    assert sub.vertices.count() == 8
    assert sorted((r.src, r.dst) for r in sub.edges.collect()) == [
        (10, 11), (13, 14), (14, 10), (20, 21), (21, 20)]
    assert {r.id: r.out_degree for r in g.out_degrees().collect()} == dict.fromkeys([*RING, *PAIR], 1)
    assert {r.id: r.degree for r in g.degrees().collect()}[12] == 3


def test_split_by_label(spark):
    g = _graph(spark)
    labelled = g.map_vertices(name=F.col("name"), label=F.when(F.col("id") < 20, F.lit("ring")))
    comp, rest = labelled.split_by_label("label", "ring")
    assert (comp.vertices.count(), comp.edges.count()) == (6, 6)
    assert (rest.vertices.count(), rest.edges.count()) == (3, 2)


def test_vertex_joins(spark):
    g = _graph(spark)
    renamed = spark.createDataFrame([(11, "port"), (11, "quay"), (30, None), (77, "lost")], "id long, now string")
    j = {r.id: r.name for r in g.join_vertices(renamed, name=F.col("now")).vertices.collect()}
    assert len(j) == g.join_vertices(renamed, name=F.col("now")).vertices.count() == 9
    assert (j[11], j[30], j[12]) == ("port", None, "city12")
    o = {r.id: r.size for r in g.outer_join_vertices(renamed, size=F.coalesce(F.length("now"), F.lit(0))).vertices.collect()}
    assert o == {**dict.fromkeys([*RING, *PAIR, ALONE], 0), 11: 4}


def test_repeated_vertices_count_once(spark):
    v = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c"), (2, "c")], "id long, name string")
    g = Graph.from_tables(v, spark.createDataFrame([(1, 2), (2, 3)], "src long, dst long"))
    assert sorted((r.id, r.name or "") for r in g.vertices.collect()) == [(1, "a"), (2, "c"), (3, "")]


def test_defaults_for_missing_ends(spark):
    v = spark.createDataFrame([(1, "ann", "lead"), (2, "bo", "lead"), (3, "cy", "analyst")],
                              "id long, name string, role string")
    e = spark.createDataFrame([(1, 2), (2, 3), (3, 9)], "src long, dst long")
    g = Graph.from_tables(v, e, {"name": "unknown", "role": "missing"})
    assert g.vertices.where("id = 9").first().name == "unknown"
    assert g.count_vertices().first().n == 4
    assert g.count_vertices(F.col("role") == "lead").first().n == 2
    t = g.triplets().where("src = 3").first()
    assert t.dst_attr.role == "missing"


def test_min_label_rounds(spark):
    v = spark.createDataFrame([(i,) for i in range(1, 7)], "id long")
    e = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (4, 5), (5, 6)], "src long, dst long")
    got = {r.id: r.label for r in min_label_rounds(undirected_adjacency(e), v, 2).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 2, 5: 3, 6: 4}


def test_contracted_distances_equal_level_search(spark):
    import random
    from idgraph.operators.traversal import bfs_distances
    rnd = random.Random(8)
    pairs = [(rnd.randrange(60), rnd.randrange(60)) for _ in range(50)]
    pairs += [(100 + i, 101 + i) for i in range(30)] + [(130, 5), (100, 7)]   # chain between hubs
    pairs += [(200 + i, 200 + (i + 1) % 12) for i in range(12)]               # cycle holding a seed
    pairs += [(300 + i, 300 + (i + 1) % 9) for i in range(9)]                 # cycle without seeds
    pairs += [(400, 401), (401, 402), (402, 403), (403, 404), (500, 501)]     # paths, a lone edge
    e = spark.createDataFrame(pairs, "src long, dst long")
    adj = undirected_adjacency(e)
    seeds = spark.createDataFrame([(0, 0), (100, 100), (402, 402), (205, 205), (3, 3)], "id long, root long")
    levels = sorted(tuple(r) for r in bfs_levels(adj, seeds).collect())
    assert sorted(tuple(r) for r in bfs_distances(adj, seeds).collect()) == levels
    assert sorted(tuple(r) for r in bfs_distances(adj, seeds, peel_rounds=0).collect()) == levels


def test_flood_and_propagate(spark):
    g = _graph(spark)
    full = {r.id: r.label for r in g.flood(13).collect()}
    assert {k for k, v in full.items() if v == 13} == set(RING)
    assert all(full[k] is None for k in [*PAIR, ALONE])
    one = {r.id for r in g.flood(13, max_iter=1).collect() if r.label == 13}
    assert one == {12, 13, 14}


def test_propagate_min_equals_components(spark):
    g = _graph(spark)
    v = g.vertices.select("id", F.col("id").alias("value"))
    out = propagate(v, g.edges, update=lambda old, msg: F.least(old, msg),
                    to_src=lambda s, d: F.when(d < s, d), to_dst=lambda s, d: F.when(s < d, s))
    comp = {r.id: r.component for r in g.connected_components().collect()}
    assert {r.id: r.value for r in out.collect()} == comp


def test_union_clusters(spark):
    from idgraph.operators.graph import union_clusters
    a = spark.createDataFrame([(1, 1)], "id long, cluster_id int")
    b = spark.createDataFrame([(1, 2)], "cluster_id int, id long")
    assert sorted(tuple(r) for r in union_clusters(a, b).collect()) == [(1, 1), (2, 1)]


def _plain_propagation(values, edges, rounds):
    """Sums of both ends' messages, edge by edge, while an end changed in the round before."""
    active = set(values)
    for _ in range(rounds):
        sent = {}
        for s, d in edges:
            if s in values and d in values and (s in active or d in active):
                sent.setdefault(d, []).append(values[s])
                if values[d] > values[s]:
                    sent.setdefault(s, []).append(1)
        new = {v: min(values[v] + sum(ms), 50) for v, ms in sent.items()}
        active = {v for v, x in new.items() if x != values[v]}
        values = {**values, **new}
    return values


@pytest.mark.parametrize("rounds", [1, 2, 5])
def test_propagate_matches_sending_edge_by_edge(spark, rounds):
    """Summed messages show any edge that is sent twice or missed; parallel edges, loops and unknown ends occur."""
    draw = random.Random(rounds)
    edges = [(draw.randrange(30), draw.randrange(32)) for _ in range(45)] + [(1, 2), (1, 2), (3, 3)]
    values = {v: draw.randrange(3) for v in range(30)}
    found = propagate(spark.createDataFrame(list(values.items()), "id long, value long"),
                      spark.createDataFrame(edges, "src long, dst long"),
                      update=lambda old, msg: F.least(old + msg, F.lit(50)), agg=F.sum, max_iter=rounds,
                      to_dst=lambda s, d: s, to_src=lambda s, d: F.when(d > s, 1))
    assert {r.id: r.value for r in found.collect()} == _plain_propagation(values, edges, rounds)


def test_propagate_leaves_edges_where_they_are_stored(spark):
    edges = traversal._incidence(spark.range(3000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")))
    active = spark.range(5).withColumn("v", F.lit(1)).hint("merge")
    plan = traversal._live_edges(active, edges)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1  # that of the active vertices
