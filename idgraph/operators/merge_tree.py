"""When components merge: the tree of their smallest vertices over time.

Every link carries a day.  The links up to some day form components, each
named by its smallest vertex.  As days pass, a vertex gives up its name once:
on the first day that links it to anything smaller.  The tree has one row for
each such vertex, with that day and the name that holds at its end, and so
answers what every component was called on any day, without a run per day.

The rounds alternate the two star steps of :mod:`idgraph.operators.components`,
but a link moves only along links that are no younger than itself.  This keeps
what is connected on each day.  Rounds follow the logarithm of the component
size and the number of names that one vertex has had.

A vertex with a single link, to a smaller vertex, changes nothing for the
others.  Such leaves are set aside, and look up at the end what their
neighbour was called on the day of their link.  So the rounds carry only what
is not yet decided.

With a different number on every link instead of a day, the numbers in the
tree are those of a spanning forest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from idgraph.operators.components import NotConvergedError, worth_setting_aside
from idgraph.session import discard, materialize


def _earliest(links: DataFrame) -> DataFrame:
    """Each vertex's oldest link to a smaller vertex, and whether it has links to several."""
    return links.groupBy("hi").agg(F.min(F.struct("day", "lo")).alias("first"),
                                   (F.min("lo") != F.max("lo")).alias("several"))


def _nearest(links: DataFrame) -> DataFrame:
    """Each vertex's oldest link to a smaller vertex; ``leaf`` if it has no other link at all."""
    below = F.struct("day", "lo")
    ends = F.array(F.struct(F.col("hi").alias("hi"), below.alias("below")),
                   F.struct(F.col("lo").alias("hi"), F.when(F.lit(False), below).alias("below")))
    return (links.select(F.inline(ends)).groupBy("hi")
            .agg(F.min("below").alias("first"), F.max("below").alias("last"), F.max(F.col("below").isNull()).alias("above"))
            .where("first IS NOT NULL")
            .select("hi", "first", (~F.col("above") & (F.col("first") == F.col("last"))).alias("leaf")))


def _hang(leaves: list[DataFrame], tree: DataFrame) -> DataFrame:
    """Add the rows marked ``leaf``, the last ones first, under the names that hold on their days."""
    for level in reversed(leaves):
        above = tree.select(F.col("hi").alias("lo"), F.col("lo").alias("next"), F.col("day").alias("since"))
        waiting, named = level.where("leaf").select("hi", "lo", "day"), []
        while True:
            renamed, moved = Observation(), F.coalesce(F.col("since") <= F.col("day"), F.lit(False))
            named.append(materialize(waiting.join(above, "lo", "left")
                                     .select("hi", F.when(moved, F.col("next")).otherwise(F.col("lo")).alias("lo"), "day",
                                             moved.alias("moved"))
                                     .observe(renamed, F.max("moved").alias("any"))))
            if not renamed.get["any"]:
                break
            # The new name may have been given up by that day as well.
            waiting = named[-1].where("moved").select("hi", "lo", "day")
            if len(named) == 1:
                # From here on, only names that others took are looked up.
                taken = above.select(F.col("next").alias("lo")).distinct()
                above = materialize(above.join(taken, "lo", "left_semi"))
        # One table again, so that the next level does not read each step's table in every join.
        parts, tree = [tree, *named], materialize(reduce(DataFrame.unionByName, [
            tree.select("hi", "lo", "day"), *[rows.where("NOT moved").select("hi", "lo", "day") for rows in named]]))
        for done in (*parts, above, level):
            discard(done)
    return tree


def _one_each(links: DataFrame) -> DataFrame:
    return links.groupBy("hi", "lo").agg(F.min("day").alias("day"))


def merge_tree(links: DataFrame, src: str = "src", dst: str = "dst", day: str = "day",
               max_rounds: int = 500) -> DataFrame:
    """``node``, ``parent``, ``day``: the day on which ``node`` stops naming a component, and the name that follows.

    Vertices that still name their component have no row.  Direction, repeats,
    self-links and links with a null end do not matter; of parallel links the
    oldest counts.  Parents are smaller than their nodes, and a parent's own
    day, if it has one, is later.
    """
    s, d = F.col(src), F.col(dst)
    found = links.where(s.isNotNull() & d.isNotNull() & (s != d)).select(
        F.greatest(s, d).alias("hi"), F.least(s, d).alias("lo"), F.col(day).alias("day"))
    e = materialize(_one_each(found))
    leaves: list[DataFrame] = []
    for _ in range(max_rounds):
        # A vertex keeps its oldest link; the other ends are linked to that link's end.
        first, counts = materialize(_nearest(e)), Observation()
        oldest = F.col("first.lo")
        near = materialize(e.join(first, "hi").select(
            F.when(F.col("lo") == oldest, F.col("hi")).otherwise(F.greatest("lo", oldest)).alias("hi"),
            F.when(F.col("lo") == oldest, oldest).otherwise(F.least("lo", oldest)).alias("lo"), "day", "leaf")
            .observe(counts, F.count(F.lit(1)).alias("n"), F.count_if("leaf").alias("leaves")))
        steps = [e, first, near]
        if worth_setting_aside(counts):
            leaves.append(steps.pop())
            near = near.where("NOT leaf")
        # Then every link moves on to what its lower end was linked to by that day.
        several, moved = Observation(), Observation()
        below = materialize(_earliest(near).observe(several, F.max("several").alias("any"))
                            .select(F.col("hi").alias("lo"), "first"))
        moves = F.coalesce(F.col("first.day") <= F.col("day"), F.lit(False))
        far = (near.join(below, "lo", "left")
               .select("hi", F.when(moves, F.col("first.lo")).otherwise(F.col("lo")).alias("lo"), "day",
                       moves.alias("moves"))
               .groupBy("hi", "lo").agg(F.min("day").alias("day"), F.max("moves").alias("moves")))
        e = materialize(far.observe(moved, F.max("moves").alias("any")).select("hi", "lo", "day"))
        for step in [*steps, below]:
            discard(step)
        if not several.get["any"] and not moved.get["any"]:
            return _hang(leaves, e).select(F.col("hi").alias("node"), F.col("lo").alias("parent"), "day")
    raise NotConvergedError(f"components did not converge in {max_rounds} rounds")
