"""Samplers over the memberships table that keep groups whole.

The overlapping-groups sampler takes the first n IDs that occur in more than
one row, collects their groups and returns every row of those groups.  The
expansion happens once: other groups of the returned IDs are not followed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idgraph.sources.sinks import write_csv_with_header
from idgraph.sources.tables import read_csv_table, read_table

MEMBER_COLUMNS = ["id", "group_id", "loaded_at"]


def _members(spark, data_dir):
    return read_table(spark, data_dir, "group_members")


def counts_per_id(members: DataFrame) -> DataFrame:
    """id, n: rows per non-null id, each repeated row counting again."""
    return (members.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.count(F.lit(1)).alias("n")))


def repeated(members: DataFrame, min_count: int = 2) -> DataFrame:
    return counts_per_id(members).where(F.col("n") >= min_count)


def first_repeated(members: DataFrame, n: int = 50, min_count: int = 2) -> DataFrame:
    """rank, id, n_rows for the n smallest repeated IDs (a top-n, planned as such)."""
    top = repeated(members, min_count).orderBy("id").limit(n)
    return top.select(F.row_number().over(Window.orderBy("id")).cast("int").alias("rank"),
                      "id", F.col("n").alias("n_rows"))


def rows_for_ids(members: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose id is in ``ids`` (column id), all columns, repeats kept."""
    return members.join(ids.select("id").where(F.col("id").isNotNull()).distinct(), "id", "left_semi")


def rows_for_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Every row of the groups in ``groups`` (column group_id), repeats kept."""
    chosen = groups.select("group_id").where(F.col("group_id").isNotNull()).distinct()
    return members.join(chosen, "group_id", "left_semi")


def overlapping_groups_sample(members: DataFrame, n: int = 50) -> DataFrame:
    seeds = first_repeated(members, n).select("id")
    groups = rows_for_ids(members, seeds).select("group_id")
    return rows_for_groups(members, groups).select(*MEMBER_COLUMNS)


def membership_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership rows per ID."""
    return counts_per_id(_members(spark, data_dir))


def repeated_ids(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """IDs found in at least ``min_count`` membership rows."""
    return repeated(_members(spark, data_dir), min_count)


def distinct_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups present in the memberships table."""
    return (_members(spark, data_dir).where(F.col("group_id").isNotNull())
            .select("group_id").distinct())


def first_n_repeated_ids(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The n smallest repeated IDs in binary order, ranked 1..n."""
    return first_repeated(_members(spark, data_dir), n)


def reviewed_ids(reviews: DataFrame) -> DataFrame:
    return (reviews.select(F.explode(F.array("tax_id_a", "tax_id_b")).alias("id"))
            .where(F.col("id").isNotNull()).distinct())


def rows_for_reviewed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership rows of every ID that stewards reviewed."""
    members = _members(spark, data_dir)
    ids = reviewed_ids(read_table(spark, data_dir, "review_decisions"))
    return rows_for_ids(members, ids).select(*MEMBER_COLUMNS)


def rows_for_reviewed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the groups that hold a reviewed ID, each group whole."""
    members = _members(spark, data_dir)
    ids = reviewed_ids(read_table(spark, data_dir, "review_decisions"))
    groups = rows_for_ids(members, ids).select("group_id")
    return rows_for_groups(members, groups).select(*MEMBER_COLUMNS)


def sample_overlapping_groups(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """All rows of every group holding one of the first n repeated IDs."""
    return overlapping_groups_sample(_members(spark, data_dir), n)


def run_sampler(spark: SparkSession, csv_in: str, csv_out: str, n: int = 50,
                single_file: bool = False) -> DataFrame:
    """Read memberships from CSV with a header, write the sample as CSV with a
    header and no row index, and return the sample."""
    members = read_csv_table(spark, csv_in, "id string, group_id string, loaded_at timestamp")
    sample = overlapping_groups_sample(members, n)
    write_csv_with_header(sample, csv_out, single_file=single_file)
    return sample
