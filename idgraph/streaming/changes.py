"""Streaming jobs over the master-data change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.plans.changes import MASTER_COLUMNS, change_state, merge_states, resolve
from idgraph.sources.sinks import SnapshotTable
from idgraph.sources.tables import read_table
from idgraph.streaming.runner import job_folder, run_to_end, table_stream


def hourly_counts(changes: DataFrame) -> DataFrame:
    """Distinct changes per UTC hour of changed_at and operation (streaming or batch)."""
    w = F.window(F.col("changed_at").cast("timestamp"), "1 hour")
    return (changes.dropDuplicates(["change_seq"])
            .groupBy(w.alias("w"), "op").agg(F.count(F.lit(1)).alias("n_changes"))
            .select(F.col("w.start").alias("window_start"), "op", "n_changes"))


def start_hourly_counts(stream: DataFrame, folder: str, trigger: dict | None = None):
    """Start the hourly count query; each micro-batch commits the full count table.

    Duplicates are dropped with streaming state on change_seq and no watermark,
    so a change counts in the window of its changed_at however late it arrives.
    """
    table = SnapshotTable(stream.sparkSession, f"{folder}/table")

    def commit(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch)

    writer = (hourly_counts(stream).writeStream.outputMode("complete")
              .option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(commit))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def hourly_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes per hour of change time and operation, counted by a streaming aggregate."""
    folder = job_folder(spark, "hourly_change_counts", data_dir)
    run_to_end(start_hourly_counts(table_stream(spark, data_dir, "record_changes"), folder))
    return SnapshotTable(spark, f"{folder}/table").read()


def start_master_stream(base: DataFrame, stream: DataFrame, folder: str, trigger: dict | None = None):
    """Apply the change stream to the master records, one upsert per micro-batch.

    The change state is kept as a snapshot table of per-record maxima; each
    micro-batch merges its own state into it and commits the resolved master
    table.  Replaying a micro-batch gives the same tables.
    """
    spark = stream.sparkSession
    state_table = SnapshotTable(spark, f"{folder}/state")
    master_table = SnapshotTable(spark, f"{folder}/master")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        current = state_table.read()
        fresh = change_state(batch)
        merged = fresh if current is None else merge_states(current, fresh)
        state_table.commit(merged)
        master_table.commit(resolve(base, state_table.read(), keep_other=True))

    writer = (stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
              .foreachBatch(upsert))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_apply_record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master records after the change feed is applied as a stream."""
    folder = job_folder(spark, "stream_apply_record_changes", data_dir)
    base = read_table(spark, data_dir, "id_records")
    run_to_end(start_master_stream(base, table_stream(spark, data_dir, "record_changes"), folder))
    master = SnapshotTable(spark, f"{folder}/master").read()
    if master is None:
        return base.select(*MASTER_COLUMNS)
    return master.select(*MASTER_COLUMNS)
