"""A persistent crosswalk from each duplicate tax ID to its canonical ID.

Each run computes the duplicate IDs for the current input and merges them into
the stored crosswalk, keyed by ID: new IDs are inserted, IDs whose canonical
ID or cluster changed are updated, IDs in no group any more are deleted.  The
table is kept as committed snapshots, so a stopped run leaves the previous
crosswalk intact and a rerun never produces duplicate keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.plans.rules import duplicate_ids, load_rules
from idgraph.session import materialize, work_path
from idgraph.sources.sinks import SnapshotTable
from idgraph.sources.tables import read_table

COLUMNS = ["id", "canonical_id", "cluster_id"]


def changed_ids(current: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """What turns ``current`` into ``fresh``: one row for each ID that is inserted, updated or deleted.

    Returns ``id``, ``change`` and the old and new canonical ID and cluster
    number; the old ones are null on inserts, the new ones on deletes.
    """
    current = fresh.limit(0) if current is None else current
    old, new = F.col("old"), F.col("new")
    both = (current.select("id", F.struct("canonical_id", "cluster_id").alias("old"))
            .join(fresh.select("id", F.struct("canonical_id", "cluster_id").alias("new")), "id", "full"))
    change = F.when(old.isNull(), "insert").when(new.isNull(), "delete").when(old != new, "update")
    return (both.select("id", change.alias("change"),
                        old["canonical_id"].alias("old_canonical_id"), new["canonical_id"].alias("new_canonical_id"),
                        old["cluster_id"].alias("old_cluster_id"), new["cluster_id"].alias("new_cluster_id"))
            .where(F.col("change").isNotNull()))


def merge_crosswalk(table: SnapshotTable, fresh: DataFrame) -> DataFrame:
    """Merge ``fresh`` into the crosswalk; commit a new snapshot only if anything changed."""
    fresh = materialize(fresh.select(*COLUMNS))
    current = table.read()
    changes = changed_ids(current, fresh)
    if current is None or changes.limit(1).count() > 0:
        kept = (current.join(changes, "id", "left_anti").select(*COLUMNS)
                if current is not None else None)
        upserts = fresh.join(changes.where(F.col("change") != "delete"), "id", "left_semi")
        merged = upserts if kept is None else kept.unionByName(upserts)
        table.commit(merged)
    return table.read()


def publish_id_crosswalk(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Recompute the duplicate IDs and merge them into the stored crosswalk."""
    records = read_table(spark, data_dir, "id_records")
    rules = load_rules(read_table(spark, data_dir, "match_rules"))
    path = table_path or work_path(spark, "id_crosswalk")
    return merge_crosswalk(SnapshotTable(spark, path), duplicate_ids(records, rules))
