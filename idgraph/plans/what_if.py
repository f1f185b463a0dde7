"""What each matching rule does to the result: the deduplication with one rule switched.

All trials are searched in one run.  A vertex is an ID in a trial, so the
rounds of the component search serve every trial at once, and the records are
read and grouped once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.operators.components import connected_components
from idgraph.operators.numbering import number_keys
from idgraph.plans.rules import load_rules, set_links
from idgraph.session import materialize
from idgraph.sources.tables import read_table


def trial_clusters(records: DataFrame, rules: list, trials: list[set[str]]) -> DataFrame:
    """``trial``, ``id`` and ``component`` (numbers) of every ID in a cluster; trial t uses the rules ``trials[t]``."""
    n = len(trials)
    stars = materialize(set_links(records, rules, "tax_id").groupBy("member", "first").agg(F.collect_set("rule").alias("rules")))
    keys = number_keys(stars.select(F.explode(F.array("member", "first")).alias("node")), ["node"], "key")
    # One entry for each trial: a bound set by the rules, not by the data.
    of_trials = [F.when(F.arrays_overlap("rules", F.array(*map(F.lit, sorted(used)))), F.lit(t)) for t, used in enumerate(trials) if used]
    links = (stars.join(keys.toDF("member", "a"), "member").join(keys.toDF("first", "b"), "first")
             .select("a", "b", F.explode(F.array_compact(F.array(*of_trials))).alias("trial")))
    found = connected_components(links.select((F.col("a") * n + F.col("trial")).alias("src"), (F.col("b") * n + F.col("trial")).alias("dst")))
    return materialize(found.select((F.col("id") % n).cast("int").alias("trial"), F.floor(F.col("id") / n).alias("id"), "component"))


def switched_rules(records: DataFrame, rules_table: DataFrame) -> DataFrame:
    """One row per rule: the result with that rule switched the other way, and the IDs whose cluster differs.

    An ID without a cluster in one of the runs is alone there.
    """
    stored = [(r["rule_name"], bool(r["enabled"])) for r in rules_table.select("rule_name", "enabled").collect()]
    rules, used = load_rules(rules_table, enabled_only=False), {name for name, enabled in stored if enabled}
    trials = [used, *(used ^ {name} for name, _ in stored)]
    clusters = trial_clusters(records, rules, trials)

    sizes = materialize(clusters.groupBy("trial", "component").agg(F.count(F.lit(1)).alias("size")))
    result = sizes.groupBy("trial").agg(F.sum("size").alias("n_ids"), F.count(F.lit(1)).alias("n_clusters"),
                                        F.max("size").alias("largest_cluster"))
    before = clusters.where("trial = 0").select("id", F.col("component").alias("old"))
    # A cluster is unchanged if all its IDs, and no others, meet again in one cluster.
    met = clusters.where("trial > 0").join(before, "id").groupBy("trial", "component", "old").agg(F.count(F.lit(1)).alias("n"))
    old = sizes.where("trial = 0").select(F.col("component").alias("old"), F.col("size").alias("old_size"))
    same = (met.join(sizes, ["trial", "component"]).join(old, "old")
            .groupBy("trial").agg(F.sum("n").alias("in_both"), F.sum(F.when((F.col("n") == F.col("size")) & (F.col("n") == F.col("old_size")), F.col("n"))).alias("unchanged")))
    names = records.sparkSession.createDataFrame([(t, *rule) for t, rule in enumerate(stored, 1)],
                                                 "trial int, rule_name string, enabled boolean")
    n_before = sizes.where("trial = 0").agg(F.sum("size")).first()[0] or 0
    changed = n_before + F.col("n_ids") - F.col("in_both") - F.col("unchanged")
    return (names.join(result, "trial", "left").join(same, "trial", "left").fillna(0)
            .select("rule_name", "enabled", "n_ids", "n_clusters", "largest_cluster", changed.alias("n_ids_changed")))


def rule_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the duplicate IDs change when each matching rule is switched on or off."""
    return switched_rules(read_table(spark, data_dir, "id_records"), read_table(spark, data_dir, "match_rules"))
