"""What falls apart when one vertex is taken out, for all vertices at once.

The method is that of Tarjan and Vishkin, "An Efficient Parallel Biconnectivity
Algorithm" (1985): a spanning forest is walked around in an Euler tour, whose
list ranking numbers the vertices so that every subtree is an interval; the
lowest and highest number that a subtree's other edges reach tell which tree
edges lie on a common cycle; components of tree edges are the blocks of the
graph.  Taking out a vertex leaves one part for each of its blocks.

No step follows paths edge by edge: the rounds grow with the logarithm of the
component size, also on long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from idgraph.operators.components import connected_components
from idgraph.operators.merge_tree import merge_tree
from idgraph.operators.numbering import number_keys
from idgraph.session import discard, materialize

#: Neighbouring values that are kept in one array when intervals are searched.
SPAN = 256


def spanning_forest(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(edges of a spanning forest, ``node`` of every vertex that is not the smallest of its component)."""
    # Merging in the order of a hash keeps the number of names that a vertex has had small.
    order = F.struct(F.xxhash64("src", "dst").alias("hash"), "src", "dst")
    tree = merge_tree(edges.withColumn("day", order))
    return tree.select("day.src", "day.dst"), tree.select("node")


def euler_tour(forest: DataFrame, nodes: DataFrame, weights: DataFrame) -> DataFrame:
    """Both directions of every forest edge with their place in the tour around their tree.

    Returns ``a``, ``b``, ``left`` (arcs from this one to the last), ``weight``
    (summed over these arcs; a vertex counts once, on one of the arcs that
    leave it), ``own`` (this arc's share) and ``tour``, a key of the tree.
    """
    ends = F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
                   F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))
    arcs = number_keys(forest.select(F.explode(ends).alias("arc")).select("arc.*"), ["a", "b"], "n")
    span = materialize(arcs.groupBy("a").agg(F.min("n").alias("first"), F.max("n").alias("last")))
    # After entering b from a, the tour leaves b by the arc that follows (b, a) around b.
    back = arcs.select(F.col("a").alias("b"), F.col("b").alias("a"), F.col("n").alias("back"))
    around = span.select(F.col("a").alias("b"), F.col("first").alias("b_first"), F.col("last").alias("b_last"))
    onward = F.when(F.col("back") == F.col("b_last"), F.col("b_first")).otherwise(F.col("back") + 1)
    roots = span.join(nodes.withColumnRenamed("node", "a"), "a", "left_anti").select(F.col("first").alias("next"), F.lit(True).alias("start"))
    own = F.when(F.col("n") == F.col("first"), F.col("weight")).otherwise(0)
    tour = (arcs.join(back, ["a", "b"]).join(around, "b").withColumn("next", onward).join(roots, "next", "left")
            .join(span, "a").join(weights.withColumnRenamed("id", "a"), "a")
            .select("a", "b", "n", F.when(F.col("start").isNull(), F.col("next")).alias("next"), own.alias("own")))
    tour = materialize(tour)
    ranked = materialize(tour.select("n", "next", F.lit(1).cast("long").alias("left"), F.col("own").alias("weight"),
                                     F.col("n").alias("tour")))
    while True:
        ahead = ranked.select(F.col("n").alias("next"), F.col("next").alias("then"), F.col("left").alias("more"),
                              F.col("weight").alias("added"), F.col("tour").alias("end"))
        going = Observation()
        longer = (ranked.join(ahead, "next", "left").observe(going, F.count("then").alias("n"))
                  .select("n", F.col("then").alias("next"), (F.col("left") + F.coalesce("more", F.lit(0))).alias("left"),
                          (F.col("weight") + F.coalesce("added", F.lit(0))).alias("weight"),
                          F.coalesce("end", "tour").alias("tour")))
        done, ranked = ranked, materialize(longer)
        discard(done)
        if not going.get["n"]:
            return tour.select("a", "b", "n", "own").join(ranked.drop("next"), "n")


def interval_extremes(values: DataFrame, intervals: DataFrame) -> DataFrame:
    """``key``, ``low``, ``high``: the least ``low`` and greatest ``high`` of the values from ``first`` to ``last``.

    ``values`` has ``at`` (0, 1, 2, ... without gaps), ``low`` and ``high``.
    They are kept in short arrays.  An interval looks into the arrays at its
    two ends; the whole arrays in between are an interval of the next level.
    """
    found = []
    while True:
        arrays = materialize(values.groupBy(F.floor(F.col("at") / SPAN).alias("span")).agg(
            F.sort_array(F.collect_list(F.struct("at", "low", "high"))).alias("held")))
        begin, end = F.floor(F.col("first") / SPAN), F.floor(F.col("last") / SPAN)
        one = F.array(F.struct(begin.alias("span"), F.col("first").alias("x"), F.col("last").alias("y")))
        two = F.array(F.struct(begin.alias("span"), F.col("first").alias("x"), (begin * SPAN + SPAN - 1).alias("y")),
                      F.struct(end.alias("span"), (end * SPAN).alias("x"), F.col("last").alias("y")))
        pieces = intervals.select("key", F.inline(F.when(begin == end, one).otherwise(two)))
        part = F.expr(f"slice(held, int(x % {SPAN}) + 1, int(y - x) + 1)")
        found.append(materialize(pieces.join(arrays, "span").select(
            "key", F.array_min(part["low"]).alias("low"), F.array_max(part["high"]).alias("high"))))
        intervals = materialize(intervals.where(end - begin > 1).select(
            "key", (begin + 1).alias("first"), (end - 1).alias("last")))
        if not intervals.limit(1).count():
            break
        values = arrays.select(F.col("span").alias("at"), F.array_min("held.low").alias("low"), F.array_max("held.high").alias("high"))
    every = found[0]
    for level in found[1:]:
        every = every.unionByName(level)
    return every.groupBy("key").agg(F.min("low").alias("low"), F.max("high").alias("high"))


def parts_without(edges: DataFrame, weights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The parts into which each vertex's component falls if that vertex is taken out.

    ``edges`` has ``src`` and ``dst`` (numbers), ``weights`` has ``id`` and
    ``weight`` for every end.  Returns ``id``, ``part`` and ``weight``, the sum
    over the part's vertices, with one row for each part that remains; and
    ``id`` and ``component``, a key of each vertex's component.
    """
    s, d = F.least("src", "dst"), F.greatest("src", "dst")
    edges = materialize(edges.where("src <> dst").select(s.alias("src"), d.alias("dst")).distinct())
    forest, nodes = spanning_forest(edges)
    tour = materialize(euler_tour(forest, nodes, weights))

    # The arc towards a child comes before the arc back.
    back = tour.select(F.col("a").alias("b"), F.col("b").alias("a"), F.col("left").alias("back"),
                       (F.col("weight") - F.col("own")).alias("after"))
    children = (tour.join(back, ["a", "b"]).where("left > back")
                .select("tour", F.col("b").alias("id"), F.col("a").alias("parent"), "left",
                        ((F.col("left") - F.col("back") + 1) / 2).cast("long").alias("size"),
                        (F.col("weight") - F.col("own") - F.col("after")).alias("weight")))
    whole = tour.groupBy("tour").agg(F.max("left").alias("arcs"), F.max("weight").alias("total"))
    roots = (tour.join(nodes.withColumnRenamed("node", "a"), "a", "left_anti").select("tour", F.col("a").alias("id")).distinct()
             .join(whole, "tour").select("tour", "id", F.lit(None).cast("long").alias("parent"), (F.col("arcs") + 1).alias("left"),
                                         (F.col("arcs") / 2 + 1).cast("long").alias("size"), F.col("total").alias("weight")))
    order = children.unionByName(roots).withColumn("place", -F.col("left"))
    numbered = number_keys(order, ["tour", "place"], "n", carry=["id", "parent", "size", "weight"])
    first = F.col("n") - 1
    tree = materialize(numbered.select("tour", "id", "parent", "weight", first.alias("first"), (first + F.col("size") - 1).alias("last")))

    # Edges outside the forest, by the numbers of their ends.
    place = tree.select("id", "first", "last")
    other = materialize(edges.join(forest, ["src", "dst"], "left_anti")
                        .join(place.toDF("src", "x", "x_last"), "src").join(place.toDF("dst", "y", "y_last"), "dst")
                        .select("x", "x_last", "y", "y_last"))
    ends = F.array(F.struct(F.col("x").alias("first"), F.col("y").alias("to")), F.struct(F.col("y").alias("first"), F.col("x").alias("to")))
    reach = (other.select(F.inline(ends)).groupBy("first").agg(F.min("to").alias("least"), F.max("to").alias("most")))
    values = tree.join(reach, "first", "left").select(
        F.col("first").alias("at"), F.least("first", "least").alias("low"), F.greatest("first", "most").alias("high"))
    extremes = interval_extremes(values, tree.select(F.col("first").alias("key"), "first", "last"))

    # A vertex stands for the tree edge to its parent; edges on a common cycle are linked.
    above = place.toDF("parent", "p_first", "p_last")
    rooted = materialize(tree.where("parent IS NOT NULL").join(above, "parent"))
    inner = tree.where("parent IS NOT NULL").select(F.col("id").alias("parent"))
    upward = (rooted.join(inner, "parent", "left_semi").join(extremes.withColumnRenamed("key", "first"), "first")
              .where("low < p_first OR high > p_last").select(F.col("first").alias("src"), F.col("p_first").alias("dst")))
    across = other.where("x > y_last OR y > x_last").select(F.col("x").alias("src"), F.col("y").alias("dst"))
    blocks = materialize(connected_components(upward.unionByName(across), rooted.select(F.col("first").alias("id")), out_col="part")
                         .withColumnRenamed("id", "first"))

    blocked = materialize(rooted.join(blocks, "first"))
    below = blocked.select(F.col("parent").alias("id"), "part", "weight")
    rest = blocked.join(whole, "tour").select("id", "part", (F.col("total") - F.col("weight")).alias("weight"))
    parts = below.unionByName(rest).groupBy("id", "part").agg(F.sum("weight").alias("weight"))
    return parts, tree.select("id", F.col("tour").alias("component"))
