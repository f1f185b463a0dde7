"""Session defaults and lineage cutting.

Iterative jobs (components, traversals) cut their lineage every round.  They
use reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``; only a local master may fall back to a private
scratch folder, because there every task shares one file system.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "idgraph", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, configuring Spark to use it.

    The folder comes from the running context or from ``spark.checkpoint.dir``.
    When neither is set and the master is local, a fresh scratch folder is
    taken; on a cluster that would not survive the loss of an executor, so the
    job stops with a clear message instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; iterative jobs "
                "checkpoint every round")
        configured = tempfile.mkdtemp(prefix="idgraph-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_dir(spark: SparkSession) -> str:
    """The configured shared folder itself.

    Spark checkpoints into a per-context subfolder of it; tables that must
    outlive the session (progress, crosswalks, stream state) live beside
    those subfolders, so a new session finds them again.
    """
    current = checkpoint_dir(spark)
    return os.path.dirname(current.rstrip("/"))


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path for tables this library keeps, under the shared checkpoint folder."""
    return os.path.join(shared_dir(spark), "idgraph-tables", *parts)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path in the shared folder for one run's intermediate table."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage by writing it to the shared folder.

    The table is written as Parquet under a fresh path and read back, so
    every later plan starts from files with their measured size.  (A plain
    checkpoint would carry the optimizer's size estimate, which a self-join
    multiplies every round until planning itself dominates an iterative
    job.)  The data survives the loss of any executor.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "step")
    df.write.parquet(path)
    # The known schema saves a job that would read it from the files.
    out = spark.read.schema(df.schema).parquet(path)
    out._idgraph_path = path
    return out


def bucketed(df: DataFrame, column: str) -> DataFrame:
    """Write ``df`` once, dealt and sorted by ``column``, so that joins on it need not shuffle it again.

    There are as many buckets as shuffle partitions.
    """
    spark = df.sparkSession
    path, buckets = fresh_path(spark, "bucketed"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"bucketed_{uuid.uuid4().hex}"
    (df.repartition(buckets, column).write.bucketBy(buckets, column).sortBy(column)
     .option("path", path).format("parquet").saveAsTable(name))
    out = spark.table(name)
    out._idgraph_path, out._idgraph_table = path, name
    return out


def discard(df: DataFrame | None) -> None:
    """Delete the files of a table made by :func:`materialize` or :func:`bucketed` in this run.

    Call it only on a table that no remaining plan reads.  Other tables are
    left alone.
    """
    path = getattr(df, "_idgraph_path", None) if df is not None else None
    if not path:
        return
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(jpath, True)
    if getattr(df, "_idgraph_table", None):
        spark.sql(f"DROP TABLE {df._idgraph_table}")
    df._idgraph_path = None
