"""A cluster table kept as a log of changes, one committed folder per batch.

A token enters the log once, with the name (smallest token) of its cluster at
the end of its first day.  A cluster that joins a smaller one adds a single
row, which redirects its old name to the new one.  So a batch writes what it
changed, however large the clusters are that it joins.  Names are resolved on
reading; now and then the table is written out with all names resolved, and
reading starts from there.  The log itself is kept: it dates every change.

Batches that wait together are searched together, but each day's changes are
what a run on that day would have written, and are committed one day after
the other.  A stop leaves whole days behind, and the next run goes on with the
first missing one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.operators.merge_tree import merge_tree
from idgraph.session import discard, fresh_path, materialize
from idgraph.sources.sinks import add_folder, folder_names, move_into_place

#: ``entered`` marks a token's first row; other rows redirect a name.
CHANGES = "node string, name string, day date, entered boolean"
TABLE = "node string, name string"


def follow(redirects: DataFrame) -> DataFrame:
    """``name``, ``latest``: where each old name leads in the end; the steps at least double each round."""
    ways = materialize(redirects.select(F.col("node").alias("name"), F.col("name").alias("latest")))
    while True:
        onward = ways.select(F.col("name").alias("latest"), F.col("latest").alias("further"))
        longer = materialize(ways.join(onward, "latest", "left"))
        moved = longer.where("further IS NOT NULL").limit(1).count()
        done, ways = ways, longer.select("name", F.coalesce("further", "latest").alias("latest"))
        discard(done)
        if not moved:
            return ways


class ClusterLog:
    """The log under ``folder``, which all executors share.  One writer at a time."""

    def __init__(self, spark: SparkSession, folder: str, compact_every: int = 64):
        self.spark, self.folder, self.compact_every = spark, folder.rstrip("/"), compact_every

    def _batches(self) -> list[str]:
        """Committed batches in order, as ``<number>_<day>_<key>``."""
        return sorted(folder_names(self.spark, f"{self.folder}/changes"))

    def keys(self) -> set[str]:
        """The keys of all committed batches."""
        return {name.split("_", 2)[2] for name in self._batches()}

    def changes(self, after: int = 0) -> DataFrame:
        """The log's rows from batch number ``after`` on: ``node``, ``name``, ``day`` and ``entered``."""
        paths = [f"{self.folder}/changes/{name}" for name in self._batches()[after:]]
        return self.spark.read.schema(CHANGES).parquet(*paths) if paths else self.spark.createDataFrame([], CHANGES)

    def read(self) -> DataFrame:
        """``node`` and ``name``: every token with the smallest token of its cluster as of the last batch."""
        written = max(map(int, folder_names(self.spark, f"{self.folder}/tables")), default=0)
        recent = self.changes(written)
        table = recent.where("entered").select("node", "name")
        if written:
            base = self.spark.read.schema(TABLE).parquet(f"{self.folder}/tables/{written:06d}")
            table = table.unionByName(base)
        latest = follow(recent.where("NOT entered"))
        return table.join(latest, "name", "left").select("node", F.coalesce("latest", "name").alias("name"))

    def absorb(self, pairs: DataFrame, batches: dict[date, list[str]]) -> None:
        """Take in links between tokens (``left``, ``right``, ``day``) and commit them day by day.

        ``batches`` gives the keys of each day's batches; one without changes
        is committed too.  No day may lie before the last committed one.
        Taking in the same links again changes nothing.
        """
        rows = pairs.where("left IS NOT NULL AND right IS NOT NULL")
        tokens = materialize(rows.select(F.col("right").alias("hub"), F.explode(F.array("left", "right")).alias("node"), "day")
                             .groupBy("hub", "node").agg(F.min("day").alias("day"))
                             .join(self.read(), "node", "left")
                             .select("hub", "node", "day", F.col("name").isNull().alias("new"),
                                     F.coalesce("name", "node").alias("name")))
        # The names of a row's two tokens meet at the right token's own text.
        tree = merge_tree(tokens, "hub", "name")
        entering = tokens.where("new").groupBy("node").agg(F.min("day").alias("entry"))
        own = tree.join(entering, "node", "left")
        redirects = (own.where("entry < day").select("node", "parent", "day")
                     .unionByName(tree.join(tokens.where("NOT new").select(F.col("name").alias("node")).distinct(),
                                            "node", "left_semi").select("node", "parent", "day"))
                     .select("node", F.col("parent").alias("name"), "day", F.lit(False).alias("entered")))
        at_once = F.col("day") == F.col("entry")
        entries = (entering.join(tree, "node", "left")
                   .select("node", F.when(at_once, F.col("parent")).otherwise(F.col("node")).alias("name"),
                           F.col("entry").alias("day"), F.lit(True).alias("entered")))
        self._commit(entries.unionByName(redirects), batches)
        discard(tokens)
        discard(tree)

    def _commit(self, changes: DataFrame, batches: dict[date, list[str]]) -> None:
        staged = fresh_path(self.spark, "changes")
        changes.withColumn("batch", F.col("day")).repartition("batch").write.partitionBy("batch").parquet(staged)
        filled, number = folder_names(self.spark, staged), len(self._batches())
        for day, key in ((day, key) for day in sorted(batches) for key in batches[day]):
            number += 1
            target = f"{self.folder}/changes/{number:06d}_{day}_{key}"
            if f"batch={day}" in filled:
                move_into_place(self.spark, f"{staged}/batch={day}", target)
                filled.remove(f"batch={day}")
            else:
                add_folder(self.spark, target)
        written = max(map(int, folder_names(self.spark, f"{self.folder}/tables")), default=0)
        if number - written >= self.compact_every:
            table = fresh_path(self.spark, "table")
            self.read().write.parquet(table)
            move_into_place(self.spark, table, f"{self.folder}/tables/{number:06d}")

    def last_day(self) -> date | None:
        """The latest committed day."""
        return max((date.fromisoformat(name.split("_", 2)[1]) for name in self._batches()), default=None)
