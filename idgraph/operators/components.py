"""Weakly connected components with alternating large-star and small-star rounds.

The method follows Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014).  Edges are kept once as ``(hi, lo)`` with ``hi > lo``.

* small-star: each vertex and its smaller neighbours are linked to the
  smallest of them;
* large-star: each vertex's larger neighbours are linked to the smallest
  vertex of its closed neighbourhood.

Both steps are an aggregate (``min`` per key, with map-side partial
aggregation) and an equi-join, so a hub vertex never has its neighbours
collected into one array.  The aggregate is written before it is joined: only
then are both sides of the join plain shuffles, of which adaptive execution
splits skewed partitions.
The rounds stop at a star forest where every vertex points at its
component's smallest vertex; the round that makes it also notices it.  Every round is checkpointed.

A vertex with a single link, to a smaller vertex, changes nothing for the
others.  Such leaves are set aside, and get their component's smallest vertex
at the end.  So the rounds carry only what is not yet decided, which shrinks
quickly, instead of all vertices.  Once that is few links, however large the
graph was, one task decides them, which spares the last rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from idgraph.session import discard, materialize
from idgraph.sources.sinks import SnapshotTable

#: So many links are decided in one task; it holds some 50 bytes for each.
FEW = 1 << 17


class NotConvergedError(RuntimeError):
    """Raised instead of returning partial components."""


def _canonical_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    s, d = F.col(src), F.col(dst)
    return (edges.where(s.isNotNull() & d.isNotNull() & (s != d))
            .select(F.greatest(s, d).alias("hi"), F.least(s, d).alias("lo")))


def _small_star(e: DataFrame, minima) -> DataFrame:
    """Links to each vertex's minimum; ``leaf`` marks a vertex that has no other link at all.

    Rows may repeat.
    """
    ends = F.array(F.struct(F.col("hi").alias("hi"), F.col("lo").alias("below")),
                   F.struct(F.col("lo").alias("hi"), F.when(F.lit(False), F.col("lo")).alias("below")))
    m = minima(e.select(F.inline(ends)).groupBy("hi")
               .agg(F.min("below").alias("m"), F.max("below").alias("top"), F.max(F.col("below").isNull()).alias("above"))
               .where("m IS NOT NULL").select("hi", "m", (~F.col("above") & (F.col("m") == F.col("top"))).alias("leaf")))
    # A vertex keeps one link to its minimum: the row of the minimum itself gives it.
    return e.join(m, on="hi").select(
        F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo")).alias("hi"), F.col("m").alias("lo"), "leaf")


def _large_star(e: DataFrame, minima, parents: Observation) -> DataFrame:
    """``parents`` learns whether any vertex of ``e`` has several smaller neighbours; ``deep`` marks chains."""
    m = minima(e.groupBy("hi").agg(F.min("lo").alias("m"), F.max("lo").alias("top"))
               .observe(parents, F.max(F.col("m") != F.col("top")).alias("several"))
               .select(F.col("hi").alias("lo"), "m"))
    j = e.join(m, on="lo", how="left")
    return (j.select(F.col("hi"), F.coalesce(F.col("m"), F.col("lo")).alias("lo"), F.col("m").isNotNull().alias("deep"))
            .groupBy("hi", "lo").agg(F.bool_or("deep").alias("deep")))


def _decide(e: DataFrame) -> DataFrame:
    """The star forest of at most ``FEW`` links."""
    # Defined here, so that workers get the function itself and need not import this package.
    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b[0].to_numpy(), b[1].to_numpy()) for b in batches]
        if not held:
            return
        names, ends = np.unique(np.concatenate([np.concatenate(side) for side in zip(*held)]), return_inverse=True)
        hi, lo = np.split(ends, 2)
        least = np.arange(len(names))
        while True:
            a, b = least[hi], least[lo]
            joined = least.copy()
            np.minimum.at(joined, np.maximum(a, b), np.minimum(a, b))
            joined = joined[joined]
            if np.array_equal(joined, least):
                break
            least = joined
        below = np.nonzero(least != np.arange(len(names)))[0]
        yield pa.RecordBatch.from_arrays([pa.array(names[below]), pa.array(names[least[below]])], names=["hi", "lo"])
    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in e.schema)
    return e.coalesce(1).mapInArrow(stars, kinds)


def worth_setting_aside(counts: Observation) -> bool:
    """Whether the leaves (``leaves`` of ``n`` links) are so many that later rounds gain from their absence."""
    return (counts.get["leaves"] or 0) * 8 >= max(counts.get["n"], 1)


def _hang(leaves: list[DataFrame], forest: DataFrame) -> DataFrame:
    """Add the rows marked ``leaf``, the last ones first: each belongs where its only neighbour does."""
    for level in reversed(leaves):
        above = forest.select(F.col("hi").alias("lo"), F.col("lo").alias("root"))
        forest = forest.unionByName(materialize(
            level.where("leaf").join(above, "lo", "left").select("hi", F.coalesce("root", "lo").alias("lo"))))
        discard(level)
    return forest


def star_forest(edges: DataFrame, src: str = "src", dst: str = "dst",
                max_rounds: int = 200, progress_dir: str | None = None,
                hubs: bool = True) -> DataFrame:
    """``(hi, lo)``: every non-root vertex with the smallest vertex of its component.

    Roots (the smallest vertex of each component) and vertices without edges
    have no row.  Raises ``NotConvergedError`` after ``max_rounds`` rounds.

    With ``progress_dir`` every round's edge set is saved there as a committed
    snapshot, and a run that finds saved rounds continues from the newest one.
    The caller must choose a folder that belongs to this input alone.

    ``hubs=False`` writes fewer tables; it suits small batches that come from
    a written table, where one vertex's edges fit a task.
    """
    saved = SnapshotTable(edges.sparkSession, progress_dir) if progress_dir else None
    e = saved.read() if saved else None
    left = None
    if e is None:
        # A leaf set aside in the first round has one row only if links do not repeat.
        e = _canonical_edges(edges, src, dst).distinct()
        if saved:
            saved.commit(e)
            e = saved.read()
        elif hubs:
            first = Observation()
            e = materialize(e.observe(first, F.count(F.lit(1)).alias("n")))
            left = first.get["n"]
    changed = True
    leaves: list[DataFrame] = []
    for _ in range(max_rounds):
        if not changed:
            return _hang(leaves, e.select("hi", "lo"))
        # Saved rounds are all alike, so that a later run can go on from any.
        if not saved and left is not None and left <= FEW:
            done, e = e, materialize(_decide(e.select("hi", "lo")))
            discard(done)
            return _hang(leaves, e)
        steps: list[DataFrame] = []

        def written(df: DataFrame) -> DataFrame:
            steps.append(materialize(df))
            return steps[-1]
        keep = written if hubs else (lambda df: df)
        counts, links, parents = Observation(), Observation(), Observation()
        near = written(_small_star(e.select("hi", "lo"), keep)
                       .observe(counts, F.count(F.lit(1)).alias("n"), F.count_if("leaf").alias("leaves")))
        # Saved rounds hold all links, so that the newest one is enough to go on from.
        if not saved and worth_setting_aside(counts):
            leaves.append(steps.pop())
            near = near.where("NOT leaf")
        nxt = (_large_star(near.select("hi", "lo"), keep, parents)
               .observe(links, F.count(F.lit(1)).alias("n"), F.max("deep").alias("deep")))
        if saved:
            saved.commit(nxt)
            e = saved.read()
        else:
            done, e = e, materialize(nxt)
            discard(done)
        # One parent for every vertex, and no parent below another: these are the stars.
        left = links.get["n"]
        changed = left > 0 and (links.get["deep"] or parents.get["several"])
        for step in steps:
            discard(step)
    raise NotConvergedError(f"components did not converge in {max_rounds} rounds")


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         src: str = "src", dst: str = "dst", vid: str = "id",
                         out_col: str = "component",
                         max_rounds: int = 200,
                         progress_dir: str | None = None) -> DataFrame:
    """Label every vertex with the smallest vertex key of its weakly connected component.

    ``vertices`` (column ``vid``) adds isolated vertices, which label
    themselves; without it the vertex set is the edge ends.  Direction,
    parallel edges and self-loops do not matter.
    """
    if vertices is None:
        # Read twice, below as well.
        edges = materialize(edges.select(src, dst))
    forest = star_forest(edges, src, dst, max_rounds, progress_dir)
    if vertices is None:
        s, d = F.col(src), F.col(dst)
        vertices = (edges.where(s.isNotNull() & d.isNotNull())
                    .select(F.explode(F.array(s, d)).alias(vid)).distinct())
    else:
        vertices = vertices.select(vid).where(F.col(vid).isNotNull()).distinct()
    return (vertices.join(forest.withColumnRenamed("hi", vid), on=vid, how="left")
            .select(vid, F.coalesce(F.col("lo"), F.col(vid)).alias(out_col)))
