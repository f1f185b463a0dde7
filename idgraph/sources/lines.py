"""Landed membership files: headerless ``id,group_id`` text lines.

A line is well-formed when it holds exactly one comma with non-empty text on
both sides.  Both texts are kept verbatim: blanks, quotes, letter case and a
trailing carriage return are part of the token, and a header line is data.
Everything else is quarantined with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANK, ONE_FIELD, EXTRA_FIELDS, EMPTY_FIELD = "blank", "one_field", "extra_fields", "empty_field"


def comma_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(","), F.lit("")))


def line_reason(line: Column) -> Column:
    """Why a line is malformed, or null when it is well-formed."""
    commas = comma_count(line)
    left = F.substring_index(line, ",", 1)
    right = F.substring_index(line, ",", -1)
    return (F.when(F.length(line) == 0, F.lit(BLANK))
            .when(commas >= 2, F.lit(EXTRA_FIELDS))
            .when(commas == 0, F.lit(ONE_FIELD))
            .when((F.length(left) == 0) | (F.length(right) == 0), F.lit(EMPTY_FIELD)))


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``lines`` with a ``reason`` column (null for well-formed lines)."""
    return lines.withColumn("reason", line_reason(F.col(line_col)))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_no, line, reason for every malformed line."""
    return (classify_lines(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_no, id, group_id for every well-formed line, verbatim."""
    return (classify_lines(lines).where(F.col("reason").isNull())
            .select("file_name", "line_no",
                    F.substring_index(F.col("line"), ",", 1).alias("id"),
                    F.substring_index(F.col("line"), ",", -1).alias("group_id")))


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read landed headerless CSV files as raw text lines.

    Returns file_name, line_no (1-based within its file) and line.  Lines are
    split on ``\\n`` only, so a carriage return stays part of the line.  A
    large file is read in several blocks, and a task may read blocks of many
    files; each line's number is its position in its block plus the line count
    of the file's earlier blocks, so no file has to pass through a single task.
    """
    from pyspark.sql import Window
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.input_file_name().alias("file_name"), F.col("value").alias("line"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_pos")))
    counts = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    w = Window.partitionBy("file_name").orderBy("_block")
    offsets = counts.select("file_name", "_block",
                            (F.sum("_n").over(w) - F.col("_n") - F.col("_first")).alias("_before"))
    return (raw.join(offsets, ["file_name", "_block"])
            .select("file_name", (F.col("_before") + F.col("_pos") + 1).cast("long").alias("line_no"), "line"))


def read_pairs(spark: SparkSession, path: str, on_malformed: str = "error") -> DataFrame:
    """id, group_id pairs from landed files; raise on a malformed line unless
    ``on_malformed='drop'``."""
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    reason = line_reason(F.col("line"))
    if on_malformed == "error":
        lines = lines.withColumn(
            "line", F.when(reason.isNull(), F.col("line"))
            .otherwise(F.raise_error(F.concat(F.lit("malformed line ("), reason,
                                              F.lit("): "), F.col("line")))))
    elif on_malformed == "drop":
        lines = lines.where(reason.isNull())
    else:
        raise ValueError("on_malformed must be 'error' or 'drop'")
    return lines.select(F.substring_index(F.col("line"), ",", 1).alias("id"),
                        F.substring_index(F.col("line"), ",", -1).alias("group_id"))
