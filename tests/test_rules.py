from idgraph.plans.memberships import merge_member_table
from idgraph.plans.rules import (Rule, duplicate_ids, group_by_rules, group_memberships, link_within_batches,
                                 long_clusters, normalize_records, rule_star_edges, set_links)

RULES = [Rule("RULE1", ("email",)), Rule("RULE2", ("phone",))]
SCHEMA = "record_id long, tax_id string, email string, phone string"


def test_small_master(spark):
    records = spark.createDataFrame([
        (1, "1", "a@example.com", "100"), (2, "2", "a@example.com", "200"),
        (3, "3", "b@example.com", "200"), (4, "4", None, "300"), (5, "5", None, "400"),
        (6, "6", "c@example.com", None), (7, "6", "c@example.com", None),
        (8, None, "c@example.com", None)], SCHEMA)
    groups = sorted(tuple(r) for r in group_memberships(records, RULES).collect())
    assert groups == [("1", "RULE1_1"), ("2", "RULE1_1"), ("2", "RULE2_1"), ("3", "RULE2_1")]
    dup = sorted(tuple(r) for r in duplicate_ids(records, RULES).collect())
    assert dup == [("1", "1", 1), ("2", "1", 1), ("3", "1", 1)]


def test_numbering_by_smallest_id_then_values(spark):
    records = spark.createDataFrame([
        (1, "B", "x@example.com", None), (2, "C", "x@example.com", None),
        (3, "B", "w@example.com", None), (4, "Z", "w@example.com", None),
        (5, "A", "v@example.com", None), (6, "Y", "v@example.com", None)], SCHEMA)
    rows = sorted((r.group_id, r.id) for r in group_memberships(records, RULES[:1]).collect())
    assert rows[:2] == [("RULE1_1", "A"), ("RULE1_1", "Y")]
    assert ("RULE1_2", "B") in rows and ("RULE1_2", "Z") in rows
    assert ("RULE1_3", "C") in rows


def test_normalized_ignores_case_and_spacing(spark):
    records = spark.createDataFrame([
        (1, " ab0000001c", "A@Example.com ", None), (2, "AB0000002C", "a@example.COM", None),
        (3, "AB0000001C", "  ", None), (4, "ZZ0000009Z", "98765 43210", "98765 43210"),
        (5, "YY0000009Y", None, "9876543210")], SCHEMA)
    got = sorted(tuple(r) for r in duplicate_ids(normalize_records(records), RULES).collect())
    assert got == [("AB0000001C", "AB0000001C", 1), ("AB0000002C", "AB0000001C", 1)]


def test_written_memberships_feed_the_merge(spark, data_root):
    groups = group_by_rules(spark, f"{data_root}/sf0.001")
    folder = groups.inputFiles()[0].split("/group_members.parquet/")[0]
    merged = merge_member_table(spark, folder)
    assert groups.count() > 0 and merged.count() > 0


def test_links_are_found_without_shuffling_attribute_texts(spark):
    rules = [Rule("RULE1", ("email", "phone"))]
    # Values made up for the test: joined without their lengths, those of records 1 and 2 would be equal.
    records = spark.createDataFrame([(1, "1", "a1:", "b"), (2, "2", "a", "1:b"), (3, "3", "a", "1:b"), (4, "4", "a", None)], SCHEMA)
    links = rule_star_edges(records, rules, "tax_id")
    plan = links._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not any("key#" in line for line in shuffled)
    assert [tuple(r) for r in links.collect()] == [("3", "2")]


def test_candidate_sets_are_linked_in_one_shuffle(spark):
    records = spark.createDataFrame([(n, str(n), f"mail {n // 2}", "1") for n in range(10)], SCHEMA)
    links = set_links(records, [Rule("RULE1", ("email", "phone"))], "tax_id")
    assert links._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {frozenset(r) for r in links.select("member", "first").collect()} == {frozenset((str(n), str(n + 1))) for n in range(0, 10, 2)}


def test_a_value_that_many_records_share_leaves_few_rows_to_shuffle(spark):
    sets = spark.range(5000, numPartitions=2).selectExpr("id AS member", "'RULE1' AS rule", "CAST(CAST(id % 2 AS STRING) AS BINARY) AS set")
    assert link_within_batches(sets).where("near IS NULL").count() <= 4
    records = sets.selectExpr("member AS record_id", "string(member) AS tax_id", "string(member % 2) AS email", "'1' AS phone")
    clusters = long_clusters(rule_star_edges(records, [Rule("RULE1", ("email", "phone"))], "record_id"))
    assert {tuple(r) for r in clusters.collect()} == {(n, n % 2, n % 2 + 1) for n in range(5000)}


def test_members_that_a_task_connects_are_linked_once(spark):
    # Ten people with three records each, which share three values.
    sets = spark.range(30, numPartitions=1).selectExpr("30 - id AS member", "explode(array('a', 'b', 'c')) AS kind", "id % 10 AS person")
    linked = link_within_batches(sets.selectExpr("member", "CAST(concat(kind, person) AS BINARY) AS set")).collect()
    assert sorted((r.member, r.near) for r in linked if r.near is not None) == [(n, (n - 1) % 10 + 1) for n in range(11, 31)]
    assert sorted(r.member for r in linked if r.set is not None) == sorted(3 * [*range(1, 11)])


def test_links_of_different_rules_stay_apart_if_asked(spark):
    records = spark.createDataFrame([(1, "1", "a", None), (2, "2", "a", "b"), (3, "3", None, "b")], SCHEMA)
    assert {tuple(r) for r in set_links(records, RULES, "record_id").collect()} == {("RULE1", 2, 1), ("RULE2", 3, 2)}
    assert {tuple(r) for r in long_clusters(rule_star_edges(records, RULES, "record_id")).collect()} == {(1, 1, 1), (2, 1, 1), (3, 1, 1)}
