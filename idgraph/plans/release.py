"""Comparing the published duplicate IDs with those of the next run, before publishing.

The published run rests on the master records as they are stored; the next run
rests on them after the change feed.  Both are tables of ``id``,
``canonical_id`` (the cluster's smallest ID) and ``cluster_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.operators.numbering import number_keys
from idgraph.plans.changes import refresh_duplicate_ids_after_changes
from idgraph.plans.crosswalk import changed_ids
from idgraph.plans.rules import find_duplicate_ids
from idgraph.session import fresh_path, materialize
from idgraph.sources.sinks import write_parquet_once


def published_and_next(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The duplicate IDs before and after the change feed, each computed once."""
    return (materialize(find_duplicate_ids(spark, data_dir)),
            materialize(refresh_duplicate_ids_after_changes(spark, data_dir)))


def crosswalk_changes(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The IDs that publishing the next run inserts, updates or deletes, written for downstream readers."""
    changes = changed_ids(*published_and_next(spark, data_dir))
    return spark.read.parquet(write_parquet_once(changes, out_path or fresh_path(spark, "crosswalk_changes")))


def split_and_merged(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs of an old and a new cluster with IDs in common, where the old one split or the new one merged.

    An ID that one of the runs lacks is a cluster of its own there.
    """
    ids = (old.select("id", F.col("canonical_id").alias("o"))
           .join(new.select("id", F.col("canonical_id").alias("n")), "id", "full"))
    pairs = materialize(ids.groupBy(F.coalesce("o", "id").alias("old_canonical_id"),
                                    F.coalesce("n", "id").alias("new_canonical_id"))
                        .agg(F.count(F.lit(1)).alias("n_ids")))
    # Written, so that a cluster with very many counterparts can be split in the joins.
    split = materialize(pairs.groupBy("old_canonical_id").agg((F.count(F.lit(1)) > 1).alias("old_split")))
    merged = materialize(pairs.groupBy("new_canonical_id").agg((F.count(F.lit(1)) > 1).alias("new_merged")))
    return (pairs.join(split, "old_canonical_id").join(merged, "new_canonical_id")
            .where("old_split OR new_merged")
            .select("old_canonical_id", "new_canonical_id", "n_ids", "old_split", "new_merged"))


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which clusters split or merged between the published run and the next one."""
    return split_and_merged(*published_and_next(spark, data_dir))


def carry_numbers(old: DataFrame, new: DataFrame) -> DataFrame:
    """The clusters of ``new`` under the numbers of ``old``: id, canonical_id, cluster_id, carried_over.

    An old cluster lives on where the smallest of its remaining IDs is now.  Of
    several that live on in one cluster, the smallest number stays.  Clusters
    in which none lives on are numbered after the largest old number.
    """
    heirs = (old.select("id", "cluster_id").join(new.select("id", "canonical_id"), "id")
             .groupBy("cluster_id").agg(F.min(F.struct("id", "canonical_id"))["canonical_id"].alias("canonical_id")))
    carried = materialize(heirs.groupBy("canonical_id").agg(F.min("cluster_id").alias("cluster_id")))
    last = old.agg(F.max("cluster_id")).first()[0] or 0
    added = number_keys(new.join(carried, "canonical_id", "left_anti"), ["canonical_id"], "n")
    numbers = materialize(carried.withColumn("carried_over", F.lit(True)).unionByName(
        added.select("canonical_id", (F.col("n") + last).cast("int").alias("cluster_id"), F.lit(False).alias("carried_over"))))
    return new.select("id", "canonical_id").join(numbers, "canonical_id").select(
        "id", "canonical_id", "cluster_id", "carried_over")


def persistent_cluster_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next run's duplicate IDs with published cluster numbers carried over."""
    return carry_numbers(*published_and_next(spark, data_dir))
