"""Traversals over undirected graphs: breadth-first levels and min-label rounds.

Breadth-first search advances one level per round.  On an undirected graph a
neighbour of level ``d`` lies on level ``d - 1``, ``d`` or ``d + 1``, so each
round removes only the two latest levels from the candidates instead of
everything visited: a round costs the size of its frontier, not of the graph.
The adjacency is materialized once and reused; joins against it are planned
per round, so adaptive execution can split a hub vertex's skewed partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idgraph.session import bucketed, discard, materialize

_COMPACT_EVERY = 32


def undirected_adjacency(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(src, dst)`` both ways, without self-loops or repeats, materialized."""
    s, d = F.col(src), F.col(dst)
    kept = edges.where(s.isNotNull() & d.isNotNull() & (s != d))
    both = kept.select(F.explode(F.array(
        F.struct(s.alias("src"), d.alias("dst")),
        F.struct(d.alias("src"), s.alias("dst")))).alias("e")).select("e.*")
    return materialize(both.distinct())


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def bfs_levels(adjacency: DataFrame, seeds: DataFrame, max_hops: int | None = None,
               vid: str = "id", root: str = "root", hops: str = "hops") -> DataFrame:
    """Shortest hop count from a set of seeds to every reachable vertex.

    ``adjacency`` comes from :func:`undirected_adjacency`.  ``seeds`` has
    columns ``vid`` and ``root``; a vertex reached from several roots keeps
    the smallest.  Returns ``vid, root, hops`` with ``hops = 0`` for seeds.
    ``max_hops`` stops the search after that many levels.
    """
    adj = adjacency.select(F.col("src").alias("_s"), F.col("dst").alias("_d"))
    frontier = materialize(seeds.select(F.col(vid).alias("id"), F.col(root).alias("root"))
                           .where(F.col("id").isNotNull())
                           .groupBy("id").agg(F.min("root").alias("root")))
    done: list[DataFrame] = []
    levels = [frontier.withColumn("hops", F.lit(0))]
    previous = None
    depth = 0
    while max_hops is None or depth < max_hops:
        reached = (frontier.join(adj, F.col("id") == F.col("_s"))
                   .select(F.col("_d").alias("id"), F.col("root")))
        reached = reached.join(frontier.select("id"), "id", "left_anti")
        if previous is not None:
            reached = reached.join(previous.select("id"), "id", "left_anti")
        nxt = materialize(reached.groupBy("id").agg(F.min("root").alias("root")))
        if nxt.limit(1).count() == 0:
            break
        depth += 1
        levels.append(nxt.withColumn("hops", F.lit(depth)))
        previous, frontier = frontier, nxt
        if len(levels) >= _COMPACT_EVERY:
            done.append(materialize(_union(levels)))
            levels = []
    parts = done + levels
    out = _union(parts)
    return out.select(F.col("id").alias(vid), F.col("root").alias(root),
                      F.col("hops").cast("int").alias(hops))


def min_label_rounds(adjacency: DataFrame, vertices: DataFrame, rounds: int,
                     vid: str = "id", label: str = "label") -> DataFrame:
    """Every vertex starts with its own key and, each round, takes the smallest
    label among itself and its neighbours."""
    labels = materialize(vertices.select(F.col(vid).alias("id")).distinct()
                         .withColumn("label", F.col("id")))
    adj = adjacency.select(F.col("src").alias("_s"), F.col("dst").alias("_d"))
    for _ in range(rounds):
        sent = (labels.join(adj, F.col("id") == F.col("_s"))
                .select(F.col("_d").alias("id"), F.col("label")))
        best = sent.groupBy("id").agg(F.min("label").alias("nb"))
        done, labels = labels, materialize(labels.join(best, "id", "left")
                                           .select("id", F.least(F.col("label"), F.col("nb")).alias("label")))
        discard(done)
    return labels.select(F.col("id").alias(vid), F.col("label").alias(label))


def aggregate_messages(triplets: DataFrame, to_src, to_dst, agg, src: str = "src",
                       dst: str = "dst", out_col: str = "msg") -> DataFrame:
    """Each edge may send a value to either end; values are reduced per receiver.

    ``to_src``/``to_dst`` are nullable column expressions over the edge rows
    (a null sends nothing); ``agg`` turns a column into an aggregate, such as
    ``F.min``.  Returns ``id`` and ``out_col`` for every vertex that receives.
    """
    msgs = []
    if to_src is not None:
        msgs.append(F.struct(F.col(src).alias("id"), to_src.alias("m")))
    if to_dst is not None:
        msgs.append(F.struct(F.col(dst).alias("id"), to_dst.alias("m")))
    sent = (triplets.select(F.explode(F.array(*msgs)).alias("x")).select("x.*")
            .where(F.col("m").isNotNull()))
    return sent.groupBy("id").agg(agg(F.col("m")).alias(out_col))


def shortest_path(adjacency: DataFrame, source: int, target: int,
                  max_hops: int | None = None) -> list[int] | None:
    """Vertex keys on one shortest path from ``source`` to ``target``, or None.

    The search stops at the level that reaches the target.  Each level keeps,
    for every new vertex, the smallest key that reached it, so the returned
    path is the lexicographically smallest shortest path read from the target
    backwards.  Only the path itself (one row per level) reaches the driver.
    """
    spark = adjacency.sparkSession
    if source == target:
        return [source]
    adj = adjacency.select(F.col("src").alias("_s"), F.col("dst").alias("_d"))
    frontier = materialize(spark.createDataFrame([(source, None)], "id long, parent long"))
    levels = [frontier]
    previous = None
    while max_hops is None or len(levels) <= max_hops:
        reached = (frontier.join(adj, F.col("id") == F.col("_s"))
                   .select(F.col("_d").alias("id"), F.col("_s").alias("parent")))
        reached = reached.join(frontier.select("id"), "id", "left_anti")
        if previous is not None:
            reached = reached.join(previous.select("id"), "id", "left_anti")
        nxt = materialize(reached.groupBy("id").agg(F.min("parent").alias("parent")))
        levels.append(nxt)
        hit = nxt.where(F.col("id") == F.lit(target)).select("parent").collect()
        if hit:
            path, node = [target], target
            for level in reversed(levels[1:]):
                node = level.where(F.col("id") == F.lit(node)).select("parent").first()[0]
                path.append(node)
            return list(reversed(path))
        if nxt.limit(1).count() == 0:
            return None
        previous, frontier = frontier, nxt
    return None


def bfs_distances(adjacency: DataFrame, seeds: DataFrame, vid: str = "id",
                  root: str = "root", hops: str = "hops", peel_rounds: int = 3) -> DataFrame:
    """Exact hop distances from a set of seeds, in few rounds even on long chains.

    Level-by-level search needs one round per hop, which is slow on long
    chains.  Here:

    0. up to ``peel_rounds`` times, vertices of degree one that are not seeds
       are peeled off (their distance is their neighbour's plus one), which
       turns more vertices into chain vertices;
    1. vertices of degree two that are not seeds ("chain vertices") get, by
       pointer doubling, the first other vertex in both directions and its
       distance;
    2. each chain becomes one weighted edge between its two end vertices;
    3. shortest distances on that smaller graph come from relaxation rounds;
    4. a chain vertex takes the smaller of (end distance + offset) over its
       two ends; peeled vertices follow from their neighbours.

    A vertex keeps the smallest root among the seeds at its distance.
    Returns ``vid, root, hops`` for every reachable vertex.
    """
    adj = adjacency.select("src", "dst")
    sd = materialize(seeds.select(F.col(vid).alias("id"), F.col(root).alias("root"))
                     .where(F.col("id").isNotNull())
                     .groupBy("id").agg(F.min("root").alias("root")))
    peeled = []
    for _ in range(peel_rounds):
        degree = adj.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("deg"))
        leaves = degree.where(F.col("deg") == 1).select("id").join(sd.select("id"), "id", "left_anti")
        parents = materialize(adj.join(leaves.withColumnRenamed("id", "src"), "src", "left_semi")
                              .select(F.col("src").alias("leaf"), F.col("dst").alias("parent")))
        if parents.limit(1).count() == 0:
            break
        peeled.append(parents)
        gone = parents.select("leaf")
        adj = materialize(adj.join(gone.withColumnRenamed("leaf", "src"), "src", "left_anti")
                          .join(gone.withColumnRenamed("leaf", "dst"), "dst", "left_anti"))
    out = _contracted_distances(adj, sd)
    for parents in reversed(peeled):
        grown = (parents.join(out.select(F.col("id").alias("parent"), "root", "d"), "parent")
                 .select(F.col("leaf").alias("id"), "root", (F.col("d") + 1).alias("d")))
        out = out.unionByName(grown)
    return out.select(F.col("id").alias(vid), F.col("root").alias(root), F.col("d").cast("int").alias(hops))


def _contracted_distances(adj: DataFrame, sd: DataFrame, levels: int = 4) -> DataFrame:
    """id, root, d over ``adj`` (both directions) from seeds ``sd`` (id, root)."""
    wadj = adj.select("src", "dst", F.lit(1).cast("long").alias("w"))
    return _weighted_distances(wadj, sd, levels)


def _weighted_distances(wadj: DataFrame, sd: DataFrame, levels: int) -> DataFrame:
    """Distances over weighted edges (src, dst, w), both directions, one row per pair.

    Contracts chains of vertices with exactly two neighbours, then recurses on
    the contracted graph (whose own chains appear once parallel paths have
    collapsed into single edges), ``levels`` times at most.
    """
    degree = wadj.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("deg"))
    chain = materialize(degree.where(F.col("deg") == 2).select("id")
                        .join(sd.select("id"), "id", "left_anti"))
    n_chain = chain.count()
    if levels == 0 or n_chain == 0:
        discard(chain)
        return _relax(wadj, sd)
    is_chain = chain.select(F.col("id").alias("t"), F.lit(True).alias("tc"))

    # 1. pointers (v, fh, t, d, k, pt): from chain vertex v via neighbour fh the
    # walk reaches t after weight d and k edges, pt being the vertex before t.
    ptr = (wadj.join(chain.withColumnRenamed("id", "src"), "src", "left_semi")
           .select(F.col("src").alias("v"), F.col("dst").alias("fh"), F.col("dst").alias("t"),
                   F.col("w").alias("d"), F.lit(1).cast("long").alias("k"), F.col("src").alias("pt")))
    ptr = materialize(ptr.join(is_chain, "t", "left")
                      .withColumn("tc", F.coalesce(F.col("tc"), F.lit(False))))
    while ptr.where(F.col("tc")).limit(1).count() > 0:
        a, b = ptr.where(F.col("tc")).alias("a"), ptr.alias("b")
        jumped = (a.join(b, (F.col("a.t") == F.col("b.v")) & (F.col("b.fh") != F.col("a.pt")))
                  .select(F.col("a.v"), F.col("a.fh"), F.col("b.t"), (F.col("a.d") + F.col("b.d")).alias("d"),
                          (F.col("a.k") + F.col("b.k")).alias("k"), F.col("b.pt"), F.col("b.tc"))
                  .where(F.col("k") <= F.lit(n_chain + 1)))
        done, ptr = ptr, materialize(ptr.where(~F.col("tc")).unionByName(jumped))
        discard(done)
    ends = ptr.select("v", "fh", "t", "d")

    # 2. contracted edges between the other vertices
    outer = wadj.join(chain.withColumnRenamed("id", "src"), "src", "left_anti")
    direct = (outer.join(chain.withColumnRenamed("id", "dst"), "dst", "left_anti")
              .select(F.col("src").alias("a"), F.col("dst").alias("b"), "w"))
    via = (outer.join(ends, (F.col("dst") == F.col("v")) & (F.col("fh") != F.col("src")))
           .select(F.col("src").alias("a"), F.col("t").alias("b"), (F.col("d") + F.col("w")).alias("w")))
    contracted = materialize(direct.unionByName(via).where(F.col("a") != F.col("b"))
                             .groupBy("a", "b").agg(F.min("w").alias("w"))
                             .select(F.col("a").alias("src"), F.col("b").alias("dst"), "w"))

    # 3. distances of the other vertices, recursively
    dist = materialize(_weighted_distances(contracted, sd, levels - 1))

    # 4. chain vertices from their two ends
    inner = (ends.join(dist.select(F.col("id").alias("t"), "root", F.col("d").alias("td")), "t")
             .select(F.col("v").alias("id"),
                     F.struct((F.col("d") + F.col("td")).alias("d"), F.col("root").alias("root")).alias("s")))
    chain_dist = (inner.groupBy("id").agg(F.min("s").alias("s"))
                  .select("id", F.col("s.root").alias("root"), F.col("s.d").alias("d")))
    return dist.unionByName(chain_dist)


def _relax(wadj: DataFrame, sd: DataFrame) -> DataFrame:
    """Frontier relaxation rounds over weighted edges; each round writes one table."""
    edges = materialize(wadj.select(F.col("src").alias("a"), F.col("dst").alias("b"), "w"))
    dist = materialize(sd.withColumn("d", F.lit(0).cast("long")).withColumn("changed", F.lit(True)))
    while dist.where(F.col("changed")).limit(1).count() > 0:
        frontier = dist.where(F.col("changed"))
        cand = (frontier.join(edges, F.col("id") == F.col("a"))
                .select(F.col("b").alias("id"), F.struct((F.col("d") + F.col("w")).alias("d"),
                                                          F.col("root").alias("root")).alias("s")))
        best = cand.groupBy("id").agg(F.min("s").alias("s"))
        old = dist.select("id", F.struct("d", "root").alias("o"))
        merged = old.join(best, "id", "full")
        improved = F.col("s").isNotNull() & (F.col("o").isNull() | (F.col("s") < F.col("o")))
        pick = F.when(improved, F.col("s")).otherwise(F.col("o"))
        done, dist = dist, materialize(merged.select("id", pick["root"].alias("root"), pick["d"].alias("d"),
                                                     improved.alias("changed")))
        discard(done)
    return dist.select("id", "root", "d")


def _incidence(edges: DataFrame) -> DataFrame:
    """Every edge at both of its ends: ``end``, ``other`` and ``outward``, stored by ``end``."""
    both = F.array(F.struct(F.col("src").alias("end"), F.col("dst").alias("other"), F.lit(True).alias("outward")),
                   F.struct(F.col("dst").alias("end"), F.col("src").alias("other"), F.lit(False).alias("outward")))
    return bucketed(edges.select(F.inline(both)), "end")


def _live_edges(active: DataFrame, incidence: DataFrame) -> DataFrame:
    """The edges at active vertices (``id``, ``v``); only these vertices move to where their edges are."""
    return active.select(F.col("id").alias("end"), F.col("v").alias("ev")).join(incidence, "end")


def propagate(vertices: DataFrame, edges: DataFrame, update, to_src=None, to_dst=None,
              agg=F.min, max_iter: int | None = None, value: str = "value") -> DataFrame:
    """Spread vertex values along edges until no vertex changes (or ``max_iter`` rounds).

    ``vertices`` has ``id`` (one row each) and ``value``; ``edges`` has ``src``
    and ``dst``.  Each round, every edge with an end that changed in the previous
    round (every edge in the first round) may send a message: ``to_dst(s, d)`` to
    its target and ``to_src(s, d)`` to its source, where ``s`` and ``d`` are the
    two ends' values; a null sends nothing.  Messages are reduced per receiver
    with ``agg`` and ``update(old, msg)`` gives the new value.  Returns
    ``id, value`` after the last round.

    Edges and first values are stored once, in buckets by vertex.  A round
    writes the vertices that changed, and joins only those and their
    neighbours to what is stored.
    """
    incidence = _incidence(edges)
    first = bucketed(vertices.select("id", F.col(value).alias("v"), F.lit(0).alias("round")), "id")
    versions, active, rounds = [first], first, 0
    while max_iter is None or rounds < max_iter:
        live = _live_edges(active, incidence)
        if rounds == 0:  # every edge is live at both ends
            live = live.where("outward")
        live = materialize(live)
        # The latest value of each neighbour, and whether it is active itself.
        asked = live.select(F.col("other").alias("id")).distinct()
        known = materialize(_latest([v.join(asked, "id", "left_semi") for v in versions]))
        ends = live.join(known.select(F.col("id").alias("other"), F.col("v").alias("ov"), "round"), "other")
        pick = lambda a, b: F.when(F.col("outward"), F.col(a)).otherwise(F.col(b))
        triplets = ends.where(F.col("outward") | (F.col("round") < rounds)).select(
            pick("end", "other").alias("src"), pick("other", "end").alias("dst"), pick("ev", "ov").alias("sv"), pick("ov", "ev").alias("dv"))
        s, d = F.col("sv"), F.col("dv")
        messages = aggregate_messages(triplets, None if to_src is None else to_src(s, d),
                                      None if to_dst is None else to_dst(s, d), agg, out_col="m")
        receivers = known.select("id", "v").unionByName(active.select("id", "v")).distinct()
        new = update(F.col("v"), F.col("m"))
        rounds += 1
        active = materialize(messages.join(receivers, "id").select("id", F.col("v").alias("old"), new.alias("v"))
                             .where(~F.col("v").eqNullSafe(F.col("old"))).select("id", "v", F.lit(rounds).alias("round")))
        discard(live)
        discard(known)
        if active.limit(1).count() == 0:
            break
        versions.append(active)
    result = materialize(_latest(versions).select("id", F.col("v").alias(value)))
    for table in (incidence, *versions):
        discard(table)
    return result


def _latest(versions: list[DataFrame]) -> DataFrame:
    """``id``, ``v`` and ``round`` of every vertex's last version."""
    last = F.max_by(F.struct("v", "round"), "round").alias("last")
    return _union(versions).groupBy("id").agg(last).select("id", "last.v", "last.round")
