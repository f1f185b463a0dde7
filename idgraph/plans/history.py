"""Which canonical ID every ID had on any day, for audits.

The history is the log of the daily merge, in which IDs and groups are kept
apart: an ID's first row starts its first period, and each redirect of its
canonical ID starts the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idgraph.operators.graph import union_clusters
from idgraph.plans.cluster_log import ClusterLog
from idgraph.plans.incremental import merge_by_day
from idgraph.session import materialize
from idgraph.sources.tables import read_table
from idgraph.streaming.runner import job_folder

#: Put before the texts, they keep IDs and groups apart, and every ID before every group.
ID, GROUP = "0", "1"


def periods(log: ClusterLog, nodes: str) -> DataFrame:
    """``node``, ``name``, ``valid_from`` and ``valid_to`` (null: still valid) of the tokens that satisfy ``nodes``.

    There are as many rounds as one token has had names, and each round
    handles only the tokens that had so many.
    """
    changes = materialize(log.changes())
    redirects = changes.where("NOT entered").select("node", F.col("name").alias("next"), F.col("day").alias("since"))
    found = [materialize(changes.where("entered").where(nodes).select("node", "name", "day"))]
    while found[-1].limit(1).count():
        found.append(materialize(found[-1].join(redirects.withColumnRenamed("node", "name"), "name")
                                 .select("node", F.col("next").alias("name"), F.col("since").alias("day"))))
    # Names only get smaller: of several on one day, the smallest was the last.
    daily = union_clusters(*found).groupBy("node", "day").agg(F.min("name").alias("name"))
    following = F.lead("day").over(Window.partitionBy("node").orderBy("day"))
    return daily.select("node", "name", F.col("day").alias("valid_from"), F.date_sub(following, 1).alias("valid_to"))


def id_history(members: DataFrame, folder: str) -> DataFrame:
    """Bring the history in ``folder`` up to date with ``members`` and return it."""
    log = merge_by_day(members, folder, F.concat(F.lit(ID), "id"), F.concat(F.lit(GROUP), "group_id"))
    return periods(log, f"startswith(node, '{ID}')").select(
        F.expr("substring(node, 2)").alias("id"), F.expr("substring(name, 2)").alias("canonical_id"),
        "valid_from", "valid_to")


def canonical_id_history(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every ID's canonical ID with the dates between which it held, updated by each day's memberships."""
    return id_history(read_table(spark, data_dir, "group_members"),
                      folder or job_folder(spark, "canonical_id_history", data_dir))
