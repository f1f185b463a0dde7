import datetime as dt

from pyspark.sql import functions as F

from idgraph.plans.changes import apply_changes, change_state, master_after_changes, merge_states, records_to_recluster, resolve

REC = "record_id long, tax_id string, full_name string, email string, phone string, " \
      "birth_date date, updated_at timestamp, father_name string"
CHG = "change_seq long, record_id long, op string, tax_id string, full_name string, email string, " \
      "phone string, birth_date date, changed_at timestamp, received_at timestamp"


def t(h):
    return dt.datetime(2026, 8, 1, h)


def _inputs(spark):
    records = spark.createDataFrame([
        (1, "A", "ann", "a@x", "1", None, t(0), "pa"),
        (2, "B", "bo", None, "2", None, t(0), "pb"),
        (3, "C", "cy", None, None, None, t(0), "pc")], REC)
    changes = spark.createDataFrame([
        (10, 1, "update", None, "ANN", None, None, None, t(5), t(5)),
        (11, 1, "update", "A2", None, None, None, None, t(3), t(9)),      # late
        (11, 1, "update", "A2", None, None, None, None, t(3), t(9)),      # repeated delivery
        (12, 2, "delete", None, None, None, None, None, t(4), t(4)),
        (13, 2, "insert", "B9", None, None, None, None, t(6), t(6)),
        (14, 3, "update", "C1", None, None, None, None, t(2), t(2)),
        (15, 3, "delete", None, None, None, None, None, t(2), t(8)),      # same time, later seq
        (16, 4, "insert", "D", "di", None, None, None, t(1), t(1))], CHG)
    return records, changes


def test_apply(spark):
    records, changes = _inputs(spark)
    got = {r.record_id: (r.tax_id, r.full_name, r.email, r.phone, r.updated_at)
           for r in apply_changes(records, changes).collect()}
    assert got == {1: ("A2", "ANN", "a@x", "1", t(5)),
                   2: ("B9", None, None, None, t(6)),
                   4: ("D", "di", None, None, t(1))}


def test_order_and_split_do_not_matter(spark):
    records, changes = _inputs(spark)
    first = changes.where("received_at < '2026-08-01 05:00:00'")
    second = changes.where("received_at >= '2026-08-01 05:00:00'")
    merged = merge_states(change_state(second), change_state(first))
    a = sorted(tuple(r) for r in resolve(records, merged).collect())
    b = sorted(tuple(r) for r in apply_changes(records, changes).collect())
    assert a == b


def test_rerun_changes_nothing(spark):
    records, changes = _inputs(spark)
    once = apply_changes(records, changes, keep_other=True)
    twice = apply_changes(once, changes, keep_other=True)
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())


def test_merge_into_master_table_twice(spark, scratch_dir):
    import os
    from idgraph.plans.changes import merge_changes_into_master
    from idgraph.sources.sinks import SnapshotTable
    records, changes = _inputs(spark)
    table = SnapshotTable(spark, os.path.join(scratch_dir, "master"))
    table.commit(records)
    once = sorted(tuple(r) for r in merge_changes_into_master(table, changes).collect())
    twice = sorted(tuple(r) for r in merge_changes_into_master(table, changes).collect())
    assert once == twice
    assert {r[0] for r in once} == {1, 2, 4}
    father = {r[0]: r[-1] for r in once}
    assert father[1] == "pa" and father[2] is None and father[4] is None


def test_quarantine_master_records(spark, scratch_dir):
    import os
    from idgraph.plans.quality import quarantine_master_records
    # Made-up tax IDs covering each reason.
    records = spark.createDataFrame(
        [(1, "KQ0482917T"), (2, None), (3, "NOTGIVEN"), (4, "kq0482917t"), (5, "KQ0482917T "),
         (6, "KQ04829170")], "record_id long, tax_id string")
    path = os.path.join(scratch_dir, "quarantine")
    kept = quarantine_master_records(records, path)
    assert [r.record_id for r in kept.collect()] == [1]
    reasons = {r.record_id: r.reason for r in spark.read.parquet(path).collect()}
    assert reasons == {2: "null", 3: "placeholder", 4: "format", 5: "format", 6: "format"}


def test_records_are_joined_with_the_changes_once(spark):
    records, changes = _inputs(spark)
    records = records.withColumn("address", F.struct(F.col("father_name").alias("line1")))
    master = master_after_changes(records, changes)
    got = {r.record_id: (r.tax_id, r.full_name, r.father_name, r.address and r.address.line1) for r in master.collect()}
    # A record that was deleted and came back keeps what the feed does not carry.
    assert got == {1: ("A2", "ANN", "pa", "pa"), 2: ("B9", None, "pb", "pb"), 4: ("D", "di", None, None)}
    assert master._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1


def test_records_are_shuffled_once_to_find_those_that_changed(spark, scratch_dir):
    records, changes = _inputs(spark)
    # Besides: a record that only gets a new time, one without an ID, and an ID on two unlike records.
    more = spark.createDataFrame([(5, "E", None, "", None, None, t(0), None), (None, "N", None, None, None, None, t(0), None),
                                  (6, "F", None, None, None, None, t(0), None), (6, "G", None, None, None, None, t(0), None)], REC)
    late = spark.createDataFrame([(17, 5, "update", "E", None, "", None, None, t(7), t(7)),
                                  (18, 7, "insert", "H", None, None, None, None, t(1), t(1)),
                                  (19, 7, "delete", None, None, None, None, None, t(2), t(2))], CHG)
    records.unionByName(more).write.parquet(f"{scratch_dir}/id_records.parquet")
    changes.unionByName(late).write.parquet(f"{scratch_dir}/record_changes.parquet")
    found = records_to_recluster(spark, scratch_dir)
    assert sorted(tuple(r) for r in found.collect() if r.record_id) == [
        (1, "changed"), (2, "changed"), (3, "deleted"), (4, "inserted"), (6, "changed"), (6, "changed")]
    assert sorted(r.kind for r in found.collect() if r.record_id is None) == ["deleted", "inserted"]
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
