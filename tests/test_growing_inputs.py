"""Inputs that grow, come in parts or lie in folders lose no rows."""

import os

from pyspark.sql import functions as F

from idgraph.plans.changes import apply_changes, merge_changes_into_master
from idgraph.plans.incremental import merge_by_day
from idgraph.plans.landed import run_merge_job
from idgraph.sources.lines import read_landed_lines
from idgraph.sources.sinks import SnapshotTable
from idgraph.streaming.changes import hourly_change_counts
from idgraph.streaming.members import stream_member_clusters


def _members(spark, rows):
    return (spark.createDataFrame(rows, "id string, group_id string, at string")
            .select("id", "group_id", F.to_timestamp("at").alias("loaded_at")))


def test_row_added_to_a_committed_day_is_absorbed(spark, scratch_dir):
    rows = [("B", "g1", "2026-07-01 01:00:00"), ("C", "g1", "2026-07-02 01:00:00")]
    first = {r.node: r.name for r in merge_by_day(_members(spark, rows), scratch_dir).read().collect()}
    assert first == {"B": "B", "C": "B", "g1": "B"}
    rows.append(("A", "g1", "2026-07-01 09:00:00"))
    again = {r.node: r.name for r in merge_by_day(_members(spark, rows), scratch_dir).read().collect()}
    assert again == {"A": "A", "B": "A", "C": "A", "g1": "A"}


def test_streams_read_tables_that_are_folders(spark, data_root, scratch_dir):
    for name in ("record_changes", "group_members"):
        table = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    changes = spark.read.parquet(os.path.join(scratch_dir, "record_changes.parquet"))
    counted = hourly_change_counts(spark, scratch_dir).agg(F.sum("n_changes")).first()[0]
    assert counted == changes.select("change_seq").distinct().count()
    members = spark.read.parquet(os.path.join(scratch_dir, "group_members.parquet")).dropna(subset=["id", "group_id"])
    nodes = members.select(F.explode(F.array("id", "group_id"))).distinct().count()
    assert stream_member_clusters(spark, scratch_dir).count() == nodes


def test_lines_of_many_small_files_are_numbered_by_file(spark, scratch_dir):
    for i in range(16):
        with open(os.path.join(scratch_dir, f"part{i:02}.csv"), "w", newline="") as out:
            out.write(f"A{i},g{i}\nbroken\n")
    found = read_landed_lines(spark, scratch_dir).collect()
    assert sorted((r.line_no, r.line == "broken") for r in found) == [(1, False)] * 16 + [(2, True)] * 16


def test_written_clusters_keep_carriage_returns(spark, scratch_dir):
    lines = spark.createDataFrame([("f", 1, "A1,G5\r")], "file_name string, line_no long, line string")
    written = run_merge_job(lines, os.path.join(scratch_dir, "out"))
    assert sorted(r.Node for r in written.collect()) == ["A1", "G5\r"]


def test_change_feed_in_parts_equals_whole_feed(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    base, changes = (spark.read.parquet(os.path.join(folder, f"{n}.parquet")) for n in ("id_records", "record_changes"))
    master = SnapshotTable(spark, os.path.join(scratch_dir, "master"))
    master.commit(base)
    for part in (2, 0, 1):
        merged = merge_changes_into_master(master, changes.where(F.pmod(F.xxhash64("change_seq"), F.lit(3)) == part))
    whole = apply_changes(base, changes, keep_other=True).select(*merged.columns)
    assert merged.exceptAll(whole).isEmpty() and whole.exceptAll(merged).isEmpty()
