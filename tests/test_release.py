"""Changes, splits, merges and carried numbers between two runs, worked out by hand."""

import os

import pytest

from idgraph.plans.crosswalk import changed_ids
from idgraph.plans.release import carry_numbers, crosswalk_changes, split_and_merged

SCHEMA = "id string, canonical_id string, cluster_id int"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def runs(spark):
    """A-D split in two, E-F and G-H merged, I-J gone, K-L unchanged, M-N and a-b new."""
    old = [*[(i, "A", 1) for i in "ABCD"], *[(i, "E", 2) for i in "EF"], *[(i, "G", 3) for i in "GH"],
           *[(i, "I", 4) for i in "IJ"], *[(i, "K", 5) for i in "KL"]]
    new = [*[(i, "A", 1) for i in "AB"], *[(i, "C", 2) for i in "CD"], *[(i, "E", 3) for i in "EFGH"],
           *[(i, "K", 4) for i in "KL"], *[(i, "M", 5) for i in "MN"], *[(i, "a", 6) for i in "ab"]]
    return spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)


def test_changed_ids_turn_old_into_new(runs):
    old, new = ({r.id: (r.canonical_id, r.cluster_id) for r in run.collect()} for run in runs)
    changes = changed_ids(*runs).collect()
    assert {r.id for r in changes if r.change == "update"} == set("CDEFGHKL")
    for r in changes:
        assert old.pop(r.id, (None, None)) == (r.old_canonical_id, r.old_cluster_id)
        if r.change != "delete":
            old[r.id] = (r.new_canonical_id, r.new_cluster_id)
    assert old == new
    assert changed_ids(runs[1], runs[1]).count() == 0
    assert {r.change for r in changed_ids(None, runs[1]).collect()} == {"insert"}


def test_splits_and_merges(runs):
    found = _rows(split_and_merged(*runs))
    assert found == [("A", "A", 2, True, False), ("A", "C", 2, True, False), ("E", "E", 2, False, True),
                     ("G", "E", 2, False, True), ("I", "I", 1, True, False), ("I", "J", 1, True, False),
                     ("M", "M", 1, False, True), ("N", "M", 1, False, True),
                     ("a", "a", 1, False, True), ("b", "a", 1, False, True)]
    assert _rows(split_and_merged(*runs[::-1])) == sorted((n, o, k, m, s) for o, n, k, s, m in found)


def test_numbers_are_carried_over(runs):
    found = {(r.canonical_id, r.cluster_id, r.carried_over) for r in carry_numbers(*runs).collect()}
    assert found == {("A", 1, True), ("C", 6, False), ("E", 2, True), ("K", 5, True), ("M", 7, False), ("a", 8, False)}
    same = carry_numbers(runs[0], runs[0])
    assert _rows(same.drop("carried_over")) == _rows(runs[0]) and same.where("NOT carried_over").count() == 0
    empty = runs[0].limit(0)
    assert carry_numbers(runs[0], empty).count() == 0
    assert {r.cluster_id for r in carry_numbers(empty, runs[1]).collect()} == set(range(1, 7))


def test_changes_are_written_for_readers(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "changes")
    found = crosswalk_changes(spark, os.path.join(data_root, "sf0.001"), out)
    assert _rows(spark.read.parquet(out)) == _rows(found)
    assert found.groupBy("id").count().where("count > 1").count() == 0
