"""Maintaining the membership clusters day by day as batches load.

Memberships are taken in by UTC day of ``loaded_at``, oldest first, into a
:class:`~idgraph.plans.cluster_log.ClusterLog`.  A day is committed under its row
count and a checksum of its rows: a restart goes on with the first day that is
not committed, a day that was taken in is left alone, and one whose rows have
changed since is taken in again and counts from the last committed day on.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.plans.cluster_log import ClusterLog
from idgraph.sources.tables import read_table
from idgraph.streaming.runner import job_folder


def day_batches(members: DataFrame) -> DataFrame:
    """``day``, ``n_rows`` and ``checksum`` of each UTC load day (a short table: one row per day of the span)."""
    return (members.where(F.col("loaded_at").isNotNull()).groupBy(F.to_date("loaded_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(F.xxhash64("id", "group_id", "loaded_at").cast("decimal(38,0)")).alias("checksum")))


def merge_by_day(members: DataFrame, folder: str, left: Column | None = None, right: Column | None = None) -> ClusterLog:
    """Take in all days that are new or have changed; ``left`` and ``right`` are the tokens that a row links."""
    log = ClusterLog(members.sparkSession, folder)
    done, last = log.keys(), log.last_day()
    waiting: dict[date, list[str]] = {}
    own_days = []
    for day, n_rows, checksum in sorted(map(tuple, day_batches(members).collect())):
        key = f"{day}-{n_rows}-{checksum}"
        if key not in done:
            own_days.append(day)
            waiting.setdefault(max(day, last or day), []).append(key)
    if waiting:
        day = F.to_date("loaded_at")
        log.absorb(members.where(day.isin(own_days)).select(
            (F.col("id") if left is None else left).alias("left"),
            (F.col("group_id") if right is None else right).alias("right"),
            F.greatest(day, F.lit(last)).alias("day")), waiting)
    return log


def incremental_merge_groups(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The cluster table after every daily batch of memberships has been merged in."""
    log = merge_by_day(read_table(spark, data_dir, "group_members"),
                       folder or job_folder(spark, "incremental_merge_groups", data_dir))
    return log.read().withColumnRenamed("name", "first_node")
