"""Trial runs of rules, reviewed clusters and links between people, on small made-up rows."""

import os

import pytest
from pyspark.sql import functions as F

from idgraph.operators.graph import Graph
from idgraph.plans.links import changed_record_graph, link_edges, link_people
from idgraph.plans.reviewed import publish_reviewed
from idgraph.plans.rules import Rule, duplicate_ids, find_duplicate_records, load_rules
from idgraph.plans.what_if import switched_rules
from idgraph.sources.tables import read_table


def _clusters(records, rules):
    sets = {}
    for r in duplicate_ids(records, rules).collect():
        sets.setdefault(r.canonical_id, set()).add(r.id)
    return {i: frozenset(ids) for ids in sets.values() for i in ids}


def test_each_trial_equals_its_own_full_run(spark, data_root):
    records, table = (read_table(spark, os.path.join(data_root, "odd"), name) for name in ("id_records", "match_rules"))
    table = table.union(spark.createDataFrame([("NONE", ["tax_id", "record_id"], True, "")], table.schema))
    stored = {r.rule_name: r.enabled for r in table.collect()}
    rules = load_rules(table, enabled_only=False)
    before = _clusters(records, [r for r in rules if stored[r.name]])
    found = {r.rule_name: tuple(r[1:]) for r in switched_rules(records, table).collect()}
    assert set(found) == set(stored) and found["NONE"][-1] == 0
    for name in [n for n in ("RULE1", "RULE4", "RULE6") if n in stored]:
        after = _clusters(records, [Rule(r.name, r.attributes) for r in rules if stored[r.name] != (r.name == name)])
        changed = sum(before.get(i, {i}) != after.get(i, {i}) for i in before.keys() | after.keys())
        assert found[name] == (stored[name], len(after), len(set(after.values())), max(map(len, after.values()), default=0), changed)


def test_both_tables_appear_in_one_commit(spark, scratch_dir, monkeypatch):
    members = spark.createDataFrame([("a", "g"), ("b", "g"), ("c", "h"), ("d", "i"), ("d", "i"), (None, "g"), ("a", None)],
                                    "id string, group_id string")
    reviews = spark.createDataFrame([
        (1, "b", "a", "different"), (2, "c", "d", "different"), (3, "d", "c", "same"), (4, "e", "f", "same"),
        (5, "a", "c", "unsure"), (6, "d", "a", "different")],
        "review_id long, tax_id_a string, tax_id_b string, decision string").withColumn("decided_at", F.timestamp_seconds("review_id"))
    folder = os.path.join(scratch_dir, "out")
    found = {tuple(r) for r in publish_reviewed(members, reviews, folder).collect()}
    assert found == {("a", "a", 2, 1), ("b", "a", 2, 1), ("c", "c", 2, 0), ("d", "c", 2, 0), ("e", "e", 2, 0), ("f", "e", 2, 0)}
    assert {r.id for r in spark.read.parquet(f"{folder}/review").collect()} == {"a", "b"}

    writer, written = type(spark.range(1).write), []
    plain = writer.parquet

    def stop_at_second_table(self, path, *args, **options):
        if path.endswith("/review"):
            written.append(path)
            raise OSError("stopped")
        return plain(self, path, *args, **options)
    monkeypatch.setattr(writer, "parquet", stop_at_second_table)
    with pytest.raises(OSError, match="stopped"):
        publish_reviewed(members, reviews, os.path.join(scratch_dir, "next"))
    assert written and not os.path.exists(os.path.join(scratch_dir, "next"))


def test_links_between_people_account_for_every_link(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    links = link_edges(read_table(spark, data_dir, "id_links")).select("src", "dst", "link_type")
    people = {r.record_id: r.canonical_record_id for r in find_duplicate_records(spark, data_dir).collect()}
    expected, dropped = {}, 0
    for src, dst, kind in links.collect():
        ends = people.get(src, src), people.get(dst, dst)
        if ends[0] == ends[1]:
            dropped += 1
        else:
            expected.setdefault(ends, []).append(kind)
    table = spark.createDataFrame(list(people.items()), "id long, into long")
    found = {(r.src_person, r.dst_person): (r.n_links, r.link_types) for r in link_people(Graph.from_edges(links, None), table).collect()}
    assert found == {ends: (len(kinds), sorted(set(kinds))) for ends, kinds in expected.items()}
    assert sum(n for n, _ in found.values()) + dropped == links.count()


def test_repeated_records_are_one_vertex_with_values_of_one_row(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    changes, links = (read_table(spark, data_dir, name) for name in ("record_changes", "id_links"))
    listed, types = {}, {}
    for r in changes.collect():
        listed.setdefault(r.record_id, set()).add((r.tax_id, r.full_name))
    ends = set()
    for r in links.where("dst_id IS NOT NULL").collect():
        ends |= {r.src_id, r.dst_id}
        types.setdefault(r.src_id, set()).add(r.link_type)
    found = changed_record_graph(changes, links).vertices.collect()
    assert sorted(r.id for r in found) == sorted(listed.keys() | ends)
    for r in found:
        assert (r.tax_id, r.full_name) in listed.get(r.id, {(None, None)}) and r.link_type in types.get(r.id, {None})
