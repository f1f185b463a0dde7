"""Plan checks: jobs stay in the JVM, never form Cartesian products or global windows,
and read only the columns they need."""

import os

from idgraph.plans import landed, links, memberships, rules, sampling
from idgraph.plans.rules import load_rules, rule_keys
from idgraph.sources.tables import read_table

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_clean(df):
    plan = _plan(df)
    for word in BANNED:
        assert word not in plan, word
    for line in plan.splitlines():
        if "Window" in line and "SinglePartition" in line:
            raise AssertionError(line)


def test_jobs_have_clean_plans(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for job in (rules.find_duplicate_ids, rules.group_by_rules, landed.merge_groups,
                memberships.merge_member_table, links.link_components, sampling.sample_overlapping_groups,
                links.link_triplets, memberships.member_duplicate_ids):
        _assert_clean(job(spark, d))


def test_rule_scans_read_only_rule_columns(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    records = read_table(spark, d, "id_records")
    plan = _plan(rule_keys(records, load_rules(read_table(spark, d, "match_rules")), "tax_id"))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "Scan parquet" in line]
    assert schemas
    for line in schemas:
        assert "source_system" not in line and "updated_at" not in line and "gender" not in line
    assert "IsNotNull(tax_id)" in plan
