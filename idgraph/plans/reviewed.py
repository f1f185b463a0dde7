"""Duplicate IDs with the stewards' decisions applied, published together with what is held back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.plans.member_graph import membership_pairs
from idgraph.plans.reviews import pair_outcomes
from idgraph.plans.rules import string_clusters
from idgraph.session import fresh_path, materialize
from idgraph.sources.sinks import write_parquet_together
from idgraph.sources.tables import read_table


def reviewed_clusters(members: DataFrame, reviews: DataFrame) -> DataFrame:
    """``id``, ``canonical_id``, ``n_ids`` and ``n_conflicts``, written.

    Groups and pairs judged 'same' link IDs; a conflict is a pair judged
    'different' whose IDs are in one cluster all the same.
    """
    pairs = materialize(membership_pairs(members))
    # Both sides are plain scans, so adaptive execution can split a large group.
    first = materialize(pairs.groupBy("group_id").agg(F.min("id").alias("first")))
    outcomes = materialize(pair_outcomes(reviews))
    same = outcomes.where("decision = 'same'").select(F.col("id_high").alias("member"), F.col("id_low").alias("first"))
    links = materialize(pairs.join(first, "group_id").select(F.col("id").alias("member"), "first").unionByName(same).distinct())
    clusters = materialize(string_clusters(links).select("id", "canonical_id"))
    low, high = clusters.toDF("id_low", "canonical_id"), clusters.toDF("id_high", "other")
    conflicts = (outcomes.where("decision = 'different'").join(low, "id_low").join(high, "id_high")
                 .where("canonical_id = other").groupBy("canonical_id").agg(F.count(F.lit(1)).alias("n_conflicts")))
    counts = materialize(clusters.groupBy("canonical_id").agg(F.count(F.lit(1)).alias("n_ids"))
                         .join(conflicts, "canonical_id", "left").fillna(0, subset=["n_conflicts"]))
    return materialize(clusters.join(counts, "canonical_id").select("id", "canonical_id", "n_ids", "n_conflicts"))


def publish_reviewed(members: DataFrame, reviews: DataFrame, folder: str) -> DataFrame:
    """Write ``folder/publish`` and ``folder/review`` (clusters with conflicts) in one commit; return all their rows."""
    clusters = reviewed_clusters(members, reviews)
    write_parquet_together({"publish": clusters.where("n_conflicts = 0"), "review": clusters.where("n_conflicts > 0")}, folder)
    return members.sparkSession.read.schema(clusters.schema).parquet(f"{folder}/publish", f"{folder}/review")


def reviewed_duplicate_ids(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Duplicate IDs after the stewards' reviews; clusters that a review contradicts go to a table of their own."""
    return publish_reviewed(read_table(spark, data_dir, "group_members"), read_table(spark, data_dir, "review_decisions"),
                            folder or fresh_path(spark, "reviewed-ids"))
