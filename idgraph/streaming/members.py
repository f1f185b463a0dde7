"""Keeping membership clusters current from a stream of membership rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.plans.cluster_log import ClusterLog
from idgraph.streaming.runner import job_folder, run_to_end, table_stream


def start_cluster_stream(stream: DataFrame, folder: str, trigger: dict | None = None):
    """Add what each micro-batch of memberships changes to the cluster log in ``folder``.

    A micro-batch counts from its latest load day on, or from that of an
    earlier one if that is later.  One that is replayed after a failure is
    found in the log and left alone.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        log = ClusterLog(batch.sparkSession, f"{folder}/clusters")
        if f"part-{batch_id}" in log.keys():
            return
        days = [d for d in (batch.agg(F.max(F.to_date("loaded_at"))).first()[0], log.last_day()) if d]
        if days:
            log.absorb(batch.select(F.col("id").alias("left"), F.col("group_id").alias("right"),
                                    F.lit(max(days)).alias("day")), {max(days): [f"part-{batch_id}"]})

    writer = (stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
              .foreachBatch(update))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_member_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership clusters kept current from the memberships read as a stream."""
    folder = job_folder(spark, "stream_member_clusters", data_dir)
    run_to_end(start_cluster_stream(table_stream(spark, data_dir, "group_members"), folder))
    return ClusterLog(spark, f"{folder}/clusters").read().withColumnRenamed("name", "first_node")
