"""Streaming, incremental and resumable jobs end in the batch jobs' state."""

import os
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from idgraph.plans import cluster_log
from idgraph.plans.changes import apply_changes
from idgraph.plans.cluster_log import ClusterLog
from idgraph.plans.crosswalk import merge_crosswalk
from idgraph.plans.history import id_history
from idgraph.plans.incremental import merge_by_day
from idgraph.plans.memberships import member_clusters, merge_members_resumable
from idgraph.sources.sinks import SnapshotTable, move_into_place
from idgraph.sources.tables import read_table
from idgraph.streaming.changes import hourly_counts, start_hourly_counts, start_master_stream
from idgraph.streaming.members import start_cluster_stream
from idgraph.streaming.runner import folder_stream, run_to_end
from unionfind import components


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _split(df, column, parts, folder):
    """Write ``df`` as several files, one per bucket of ``column``, to stream them in turn."""
    bucket = F.pmod(F.xxhash64(column), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def _members(spark, data_root):
    return read_table(spark, os.path.join(data_root, "odd"), "group_members")


def _batch_clusters(members):
    return member_clusters(members).select("node", "first_node")


def _links(members, day):
    return members.select(F.col("id").alias("left"), F.col("group_id").alias("right"), F.lit(day).alias("day"))


def test_absorb_in_any_split_equals_batch(spark, data_root, scratch_dir):
    members = _members(spark, data_root)
    expected = _rows(_batch_clusters(members), ["node", "first_node"])
    log = ClusterLog(spark, scratch_dir, compact_every=2)
    for i in range(3):
        part = members.where(F.pmod(F.xxhash64("id", "group_id"), F.lit(3)) == i)
        log.absorb(_links(part, date(2026, 7, 1 + i)), {date(2026, 7, 1 + i): [f"part{i}"]})
    assert _rows(log.read(), ["node", "name"]) == expected
    assert len(os.listdir(os.path.join(scratch_dir, "tables"))) == 1
    rows = log.changes().count()
    log.absorb(_links(members.limit(50), date(2026, 7, 9)), {date(2026, 7, 9): ["again"]})
    assert _rows(log.read(), ["node", "name"]) == expected
    assert log.changes().count() == rows


def test_cluster_stream_over_several_batches(spark, data_root, scratch_dir):
    members = _members(spark, data_root)
    land = os.path.join(scratch_dir, "land")
    os.makedirs(land)
    for i, path in enumerate(_split(members, "loaded_at", 4, os.path.join(scratch_dir, "parts"))):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.replace(os.path.join(path, f), os.path.join(land, f"m{i}.parquet"))
    folder = os.path.join(scratch_dir, "job")
    stream = folder_stream(spark, land, members.schema, max_files_per_trigger=1)
    run_to_end(start_cluster_stream(stream, folder))
    log = ClusterLog(spark, f"{folder}/clusters")
    assert _rows(log.read(), ["node", "name"]) == _rows(_batch_clusters(members), ["node", "first_node"])
    # a restart from the checkpoint finds nothing new and keeps the table
    run_to_end(start_cluster_stream(folder_stream(spark, land, members.schema), folder))
    assert log.keys() == {f"part-{i}" for i in range(4)}


def test_change_streams_equal_batch(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    records = read_table(spark, data_dir, "id_records")
    changes = read_table(spark, data_dir, "record_changes")
    land = os.path.join(scratch_dir, "changes")
    changes.repartition(3, "received_at").write.parquet(land)
    stream = folder_stream(spark, land, changes.schema, max_files_per_trigger=1)
    folder = os.path.join(scratch_dir, "master")
    run_to_end(start_master_stream(records, stream, folder))
    cols = ["record_id", "tax_id", "full_name", "email", "phone", "birth_date", "updated_at"]
    got = SnapshotTable(spark, f"{folder}/master").read()
    assert _rows(got, cols) == _rows(apply_changes(records, changes), cols)
    counts = os.path.join(scratch_dir, "counts")
    run_to_end(start_hourly_counts(folder_stream(spark, land, changes.schema, 1), counts))
    got = SnapshotTable(spark, f"{counts}/table").read()
    assert _rows(got, ["window_start", "op", "n_changes"]) == _rows(hourly_counts(changes),
                                                                    ["window_start", "op", "n_changes"])


def test_incremental_restarts_after_last_committed_day(spark, data_root, scratch_dir):
    # All rows of a month count as loaded on its first day, so that there are few batches.
    members = _members(spark, data_root).withColumn("loaded_at", F.date_trunc("month", "loaded_at"))
    expected = _rows(_batch_clusters(members), ["node", "first_node"])
    folder = os.path.join(scratch_dir, "incr")
    first_days = members.where(F.col("loaded_at") < F.lit("2026-09-01"))
    early = merge_by_day(first_days, folder).keys()
    log = merge_by_day(members, folder)
    assert _rows(log.read(), ["node", "name"]) == expected
    assert early < log.keys()
    written = log.changes().count()
    assert merge_by_day(members, folder).changes().count() == written


def _plain_history(rows):
    """(id, canonical id, first day, last day) from a union-find over all rows up to each day."""
    rows = [(i, g, t.date()) for i, g, t in rows if i is not None and g is not None]
    history, current = [], {}
    for day in sorted({d for *_, d in rows}):
        links = [(("0", i), ("1", g)) for i, g, d in rows if d <= day]
        for (kind, node), (_, name) in components(links).items():
            if kind == "0" and current.get(node, [None])[0] != name:
                if node in current:
                    history.append((node, *current[node], day - timedelta(days=1)))
                current[node] = (name, day)
    return sorted([*history, *((i, *period, None) for i, period in current.items())], key=str)


def test_history_gives_the_canonical_id_of_every_day(spark, data_root, scratch_dir, monkeypatch):
    """Also if the days come in two runs, after a stop between two days, and once more."""
    members = (_members(spark, data_root).withColumn("loaded_at", F.date_trunc("week", "loaded_at"))
               .select("id", "group_id", "loaded_at"))
    expected = _plain_history(members.collect())

    def found(rows, folder):
        return sorted((tuple(r) for r in id_history(rows, folder).collect()), key=str)
    whole, parts = os.path.join(scratch_dir, "whole"), os.path.join(scratch_dir, "parts")
    assert found(members, whole) == expected
    id_history(members.where(F.col("loaded_at") < F.lit("2026-09-10")), parts)
    assert found(members, parts) == expected
    assert found(members, whole) == expected

    stopped, moves = os.path.join(scratch_dir, "stopped"), []

    def stop_after_nine(*args):
        if len(moves) == 9:
            raise OSError("stopped")
        moves.append(move_into_place(*args))
    with monkeypatch.context() as patched:
        patched.setattr(cluster_log, "move_into_place", stop_after_nine)
        with pytest.raises(OSError, match="stopped"):
            id_history(members, stopped)
    assert len(ClusterLog(spark, stopped).keys()) == 9
    assert found(members, stopped) == expected


def test_resumable_merge_reuses_saved_rounds(spark, data_root, scratch_dir):
    members = _members(spark, data_root)
    root = os.path.join(scratch_dir, "progress")
    first = _rows(merge_members_resumable(members, root), ["node", "cluster_id"])
    second = _rows(merge_members_resumable(members, root), ["node", "cluster_id"])
    assert first == second
    other = merge_members_resumable(members.where(F.col("id") != "x-not-there").limit(100), root)
    assert other.count() <= 200
    assert len(os.listdir(root)) == 2


def test_crosswalk_merge_is_idempotent(spark, scratch_dir):
    table = SnapshotTable(spark, os.path.join(scratch_dir, "xwalk"))
    v1 = spark.createDataFrame([("a", "a", 1), ("b", "a", 1), ("c", "c", 2), ("d", "c", 2)],
                               "id string, canonical_id string, cluster_id int")
    v2 = spark.createDataFrame([("a", "a", 1), ("b", "a", 1), ("d", "d", 2), ("e", "d", 2)],
                               "id string, canonical_id string, cluster_id int")
    merge_crosswalk(table, v1)
    out = merge_crosswalk(table, v2)
    assert _rows(out, ["id", "canonical_id", "cluster_id"]) == _rows(v2, ["id", "canonical_id", "cluster_id"])
    version = table.current_version()
    merge_crosswalk(table, v2)
    assert table.current_version() == version
