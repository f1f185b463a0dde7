"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from idgraph.session import work_path
from idgraph.sources.sinks import is_folder
from idgraph.sources.tables import read_table, table_path


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``data_dir`` as they land.

    The table is one file, or a folder of files as Spark writes it.
    """
    schema = read_table(spark, data_dir, name).schema
    if is_folder(spark, table_path(data_dir, name)):
        return folder_stream(spark, table_path(data_dir, name), schema, max_files_per_trigger)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(data_dir)


def folder_stream(spark: SparkSession, folder: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file that lands in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Shared folder for one streaming job over one source (checkpoint and tables)."""
    digest = hashlib.sha256(source.encode()).hexdigest()[:16]
    return work_path(spark, "streams", job, digest)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
