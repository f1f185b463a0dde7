"""Jobs whose result is open within bounds: estimates, a learned score, a random sample."""

import os

import pytest
from pyspark.sql import functions as F

from idgraph.plans import matching, memberships, quality
from idgraph.sources.tables import read_table


def _dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_estimates_within_bounds(spark, data_root):
    d = _dir(data_root)
    got = {r.source: r.n_estimate for r in quality.approx_distinct_ids(spark, d).collect()}
    exact_r = read_table(spark, d, "id_records").agg(F.countDistinct("tax_id")).first()[0]
    exact_m = read_table(spark, d, "group_members").agg(F.countDistinct("id")).first()[0]
    assert abs(got["id_records"] - exact_r) <= 0.03 * exact_r
    assert abs(got["group_members"] - exact_m) <= 0.03 * exact_m
    m = read_table(spark, d, "group_members").where("id is not null and group_id is not null")
    exact = {r.rule: r.n for r in m.groupBy(quality.rule_of(F.col("group_id")).alias("rule"))
             .agg(F.countDistinct("id").alias("n")).collect()}
    est = {r.rule: r.n_estimate for r in quality.approx_distinct_ids_per_rule(spark, d).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_meet_rank_bound(spark, data_root):
    d = _dir(data_root)
    m = read_table(spark, d, "group_members").where("id is not null and group_id is not null")
    sizes = sorted(r.n for r in m.groupBy("group_id").agg(F.countDistinct("id").alias("n")).collect())
    n = len(sizes)
    for r in quality.approx_group_size_quantiles(spark, d).collect():
        ranks = [i + 1 for i, s in enumerate(sizes) if s == r["size"]]
        assert ranks and min(abs(k - r.q * n) for k in range(ranks[0] - 1, ranks[-1] + 1)) <= 0.001 * n + 1


def _auc(rows):
    pos = [s for label, s in rows if label == 1]
    neg = [s for label, s in rows if label == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_learned_match_generalises(spark, data_root, scratch_dir):
    out = matching.learn_pair_match(spark, _dir(data_root), model_root=os.path.join(scratch_dir, "m"))
    rows = [(r.label, r.score) for r in out.collect()]
    assert all(0.0 <= s <= 1.0 for _, s in rows)
    assert _auc(rows) >= 0.80
    assert len(os.listdir(os.path.join(scratch_dir, "m"))) == 1


def test_scores_cover_decided_pairs_and_ignore_held_out_decisions(spark, data_root, scratch_dir):
    members, reviews, records = (read_table(spark, _dir(data_root), name)
                                 for name in ("group_members", "review_decisions", "id_records"))
    decided = matching.labelled_pairs(reviews)
    held = decided.where(matching.held_out())
    flipped = (reviews.join(held.select(F.col("last_review").alias("review_id"), F.lit(True).alias("held")), "review_id", "left")
               .withColumn("decision", F.when(F.col("held"), F.when(F.col("decision") == "same", "different").otherwise("same"))
                           .otherwise(F.col("decision"))).select(*reviews.columns))

    def scores(decisions):
        return {(r.id_low, r.id_high): (r.n_shared_groups, r.score)
                for r in matching.score_pairs(members, decisions, records, os.path.join(scratch_dir, "m")).collect()}
    found, without = scores(reviews), scores(flipped)
    pairs = {(r.id_low, r.id_high) for r in matching.candidate_pairs(members).union(
        decided.select("id_low", "id_high", F.lit(0))).collect()}
    assert set(found) == pairs and any(n == 0 for n, _ in found.values())
    assert _auc([(r.label, found[r.id_low, r.id_high][1]) for r in held.collect()]) >= 0.80
    assert all(without[pair] == (n, pytest.approx(s, abs=1e-6)) for pair, (n, s) in found.items() if pair in without)


def test_cluster_sample_keeps_clusters_whole(spark, data_root):
    members = read_table(spark, os.path.join(data_root, "odd"), "group_members")
    small = memberships.sample_clusters(members, 0.1, seed=3)
    large = memberships.sample_clusters(members, 0.3, seed=3)
    clusters = memberships.member_clusters(members).where(F.col("as_id")).select(
        F.col("node").alias("id"), "component")
    drawn = small.join(clusters, "id").select("component").distinct()
    whole = (members.where("id is not null and group_id is not null").join(clusters, "id")
             .join(drawn, "component", "left_semi"))
    assert whole.count() == small.count()
    assert small.join(large, ["id", "group_id", "loaded_at"], "left_anti").count() == 0
    total = clusters.select("component").distinct().count()
    k = drawn.count()
    assert abs(k - 0.1 * total) <= 4 * (total * 0.1 * 0.9) ** 0.5
