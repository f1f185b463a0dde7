"""The main merge job over landed membership lines (table ``group_lines``).

Steps: classify every line, quarantine the malformed ones with file name and
line number, merge the groups of the well-formed ones transitively, report
tokens whose 32-bit NodeID is shared, and write ``NodeID, Node, ClusterID`` as
a headerless CSV folder that appears complete or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idgraph.plans.memberships import key_collisions, merge_members, murmur_keys, tokens_of
from idgraph.sources.lines import malformed_lines, parse_lines
from idgraph.sources.sinks import path_exists, write_headerless_csv, write_parquet_once
from idgraph.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "group_lines")


def parse_group_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed id and group pairs of the well-formed lines, with file and line."""
    return parse_lines(_lines(spark, data_dir))


def validate_group_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed line with its reason: the quarantine of the merge job."""
    return malformed_lines(_lines(spark, data_dir))


def merge_lines(lines: DataFrame) -> DataFrame:
    """NodeID, Node, ClusterID for every token of the well-formed lines."""
    return merge_members(parse_lines(lines))


def merge_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the groups of the landed lines that share an ID, transitively."""
    return merge_lines(_lines(spark, data_dir))


def _write_report(report: DataFrame, path: str) -> None:
    spark = report.sparkSession
    if not path_exists(spark, path):
        write_parquet_once(report, path)
        return
    found = spark.read.parquet(path).select(*report.columns)
    if not (found.exceptAll(report).isEmpty() and report.exceptAll(found).isEmpty()):
        raise FileExistsError(f"{path} holds a report on other input")


def run_merge_job(lines: DataFrame, out_path: str, quarantine_path: str | None = None,
                  collisions_path: str | None = None, single_file: bool = False) -> DataFrame:
    """Run the whole job and write its outputs; return the written clusters.

    The output folder must not exist.  Quarantine and collision reports are
    written first, as Parquet.  A report left by a stopped run is kept if it
    says what this run would say; one from other input stops the job.
    """
    spark = lines.sparkSession
    if path_exists(spark, out_path):
        raise FileExistsError(f"output folder {out_path} already exists")
    if quarantine_path:
        _write_report(malformed_lines(lines), quarantine_path)
    pairs = parse_lines(lines)
    if collisions_path:
        _write_report(key_collisions(murmur_keys(tokens_of(pairs))), collisions_path)
    write_headerless_csv(merge_members(pairs), out_path, single_file=single_file)
    return (spark.read.schema("NodeID string, Node string, ClusterID int")
            .option("lineSep", "\n").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(out_path))
