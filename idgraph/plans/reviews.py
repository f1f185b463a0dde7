"""Steward review decisions on ID pairs (``review_decisions``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.plans.memberships import member_duplicate_ids
from idgraph.sources.tables import read_table


def unordered(reviews: DataFrame) -> DataFrame:
    """Reviews with the pair as id_low < id_high (binary order); self-pairs dropped."""
    a, b = F.col("tax_id_a"), F.col("tax_id_b")
    return (reviews.where(a.isNotNull() & b.isNotNull() & (a != b))
            .withColumn("id_low", F.least(a, b)).withColumn("id_high", F.greatest(a, b)))


def pair_outcomes(reviews: DataFrame) -> DataFrame:
    """One current decision per unordered pair: the latest review's, ties to the larger review_id."""
    r = unordered(reviews).where(F.col("decision").isNotNull())
    return (r.groupBy("id_low", "id_high")
            .agg(F.max_by("decision", F.struct("decided_at", "review_id")).alias("decision"),
                 F.count(F.lit(1)).alias("n_reviews")))


def review_pair_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current steward decision for every reviewed ID pair."""
    return pair_outcomes(read_table(spark, data_dir, "review_decisions"))


def conflicting_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs decided both 'same' and 'different' at some point."""
    r = unordered(read_table(spark, data_dir, "review_decisions"))
    counts = r.groupBy("id_low", "id_high").agg(
        F.count(F.when(F.col("decision") == "same", 1)).alias("n_same"),
        F.count(F.when(F.col("decision") == "different", 1)).alias("n_different"))
    return counts.where((F.col("n_same") > 0) & (F.col("n_different") > 0))


def member_cluster_review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often membership clusters join 'same' pairs and keep 'different' pairs apart."""
    pairs = pair_outcomes(read_table(spark, data_dir, "review_decisions")).where(
        F.col("decision").isin("same", "different"))
    clusters = member_duplicate_ids(spark, data_dir).select("id", "canonical_id")
    lo = clusters.select(F.col("id").alias("id_low"), F.col("canonical_id").alias("c_low"))
    hi = clusters.select(F.col("id").alias("id_high"), F.col("canonical_id").alias("c_high"))
    j = pairs.join(lo, "id_low", "left").join(hi, "id_high", "left")
    return (j.groupBy("decision")
            .agg(F.count(F.lit(1)).alias("n_pairs"),
                 F.count(F.when(F.col("c_low") == F.col("c_high"), 1)).alias("n_together"),
                 F.count(F.when(F.col("c_low").isNull() | F.col("c_high").isNull(), 1))
                 .alias("n_unclustered")))


def pairs_by_rule(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``rule``: one row for every rule of which the two IDs share a group.

    Only the given pairs are joined to their memberships (once per side), so
    no group is ever expanded into all of its pairs.
    """
    from idgraph.plans.quality import rule_of
    m = (members.where(F.col("id").isNotNull() & F.col("group_id").isNotNull())
         .select("id", "group_id").distinct())
    low = pairs.join(m.withColumnRenamed("id", "id_low"), "id_low")
    return (low.join(m.withColumnRenamed("id", "id_high"), ["id_high", "group_id"])
            .select(*pairs.columns, rule_of(F.col("group_id")).alias("rule")).distinct())


def _decision_counts() -> list[Column]:
    return [F.count(F.when(F.col("decision") == decision, 1)).alias(f"n_{decision}") for decision in ("same", "different")]


def rule_agreement(members: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per rule: reviewed pairs sharing one of its groups, split by current decision."""
    pairs = pair_outcomes(reviews).where(F.col("decision").isin("same", "different"))
    return pairs_by_rule(members, pairs.drop("n_reviews")).groupBy("rule").agg(*_decision_counts())


def precision_by_month(members: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per rule and month of the current decision: how many of the rule's reviewed pairs are one person."""
    latest = F.max_by(F.struct("decision", "decided_at"), F.struct("decided_at", "review_id")).alias("latest")
    pairs = (unordered(reviews).where(F.col("decision").isNotNull()).groupBy("id_low", "id_high").agg(latest)
             .select("id_low", "id_high", "latest.decision", F.trunc("latest.decided_at", "month").alias("month"))
             .where(F.col("decision").isin("same", "different")))
    return (pairs_by_rule(members, pairs).groupBy("rule", "month").agg(*_decision_counts())
            .withColumn("precision", F.col("n_same") / (F.col("n_same") + F.col("n_different"))))


def rule_precision_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matching rule and month, how often stewards confirmed the pairs that its groups join."""
    return precision_by_month(read_table(spark, data_dir, "group_members"), read_table(spark, data_dir, "review_decisions"))


def rule_review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often steward-reviewed pairs that a rule's groups join were judged the same person."""
    return rule_agreement(read_table(spark, data_dir, "group_members"),
                          read_table(spark, data_dir, "review_decisions"))
