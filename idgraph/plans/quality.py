"""Data-quality and health figures for master records and memberships."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.sources.sinks import write_parquet_once
from idgraph.sources.tables import read_table

# A well-formed tax ID: two capital letters, seven digits, one capital letter.
TAX_ID_PATTERN = r"\A[A-Z]{2}[0-9]{7}[A-Z]\z"
PLACEHOLDER = "NOTGIVEN"


def rule_of(group_id: Column) -> Column:
    """Text of a group label before its last underscore (the whole label if none)."""
    return F.when(F.instr(group_id, "_") > 0,
                  F.regexp_extract(group_id, r"(?s)^(.*)_[^_]*\z", 1)).otherwise(group_id)


def id_check(tax_id: Column) -> Column:
    """'null', 'placeholder', 'format', or null for a well-formed ID."""
    return (F.when(tax_id.isNull(), F.lit("null"))
            .when(tax_id == F.lit(PLACEHOLDER), F.lit("placeholder"))
            .when(~tax_id.rlike(TAX_ID_PATTERN), F.lit("format")))


def validate_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master records whose ID is missing, a placeholder or malformed, with the reason."""
    records = read_table(spark, data_dir, "id_records")
    return (records.select("record_id", "tax_id", id_check(F.col("tax_id")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def quarantine_master_records(records: DataFrame, quarantine_path: str) -> DataFrame:
    """Write failing records to ``quarantine_path`` and return the others unchanged."""
    checked = records.withColumn("_reason", id_check(F.col("tax_id")))
    bad = checked.where(F.col("_reason").isNotNull()).select(
        "record_id", "tax_id", F.col("_reason").alias("reason"))
    write_parquet_once(bad, quarantine_path)
    return checked.where(F.col("_reason").isNull()).drop("_reason")


def new_ids_per_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs seen for the first time on each UTC load day of the memberships, and that day's rows."""
    rows = (read_table(spark, data_dir, "group_members").where(F.col("id").isNotNull())
            .select("id", F.to_date("loaded_at").alias("load_day")))
    first = rows.groupBy("id").agg(F.min("load_day").alias("load_day"))
    new = first.groupBy("load_day").agg(F.count(F.lit(1)).alias("n_new_ids"))
    return new.join(rows.groupBy("load_day").agg(F.count(F.lit(1)).alias("n_rows")), "load_day")


def overused_ids(spark: SparkSession, data_dir: str, threshold: int = 50) -> DataFrame:
    """Tax IDs carried by more than ``threshold`` records, such as placeholders."""
    records = read_table(spark, data_dir, "id_records").where(F.col("tax_id").isNotNull())
    return (records.groupBy("tax_id")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.countDistinct("full_name").alias("n_names"))
            .where(F.col("n_records") > threshold))


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matching rule: groups, rows and distinct IDs in the memberships."""
    m = read_table(spark, data_dir, "group_members").where(F.col("group_id").isNotNull())
    return (m.groupBy(rule_of(F.col("group_id")).alias("rule"))
            .agg(F.countDistinct("group_id").alias("n_groups"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("id").alias("n_ids")))


def oversized_groups(spark: SparkSession, data_dir: str, threshold: int = 100) -> DataFrame:
    """Groups with more than ``threshold`` distinct IDs."""
    m = read_table(spark, data_dir, "group_members").where(F.col("group_id").isNotNull())
    return (m.groupBy("group_id")
            .agg(F.countDistinct("id").alias("n_ids"), F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_ids") > threshold))


def approx_distinct_ids(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Cheap estimates of the distinct IDs in the master records and the memberships."""
    rec = read_table(spark, data_dir, "id_records").agg(
        F.approx_count_distinct("tax_id", rsd).cast("double").alias("n_estimate"))
    mem = read_table(spark, data_dir, "group_members").agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("n_estimate"))
    return (rec.select(F.lit("id_records").alias("source"), "n_estimate")
            .unionByName(mem.select(F.lit("group_members").alias("source"), "n_estimate")))


def approx_distinct_ids_per_rule(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per rule, a cheap estimate of the distinct IDs in its groups."""
    m = read_table(spark, data_dir, "group_members").where(
        F.col("id").isNotNull() & F.col("group_id").isNotNull())
    return (m.groupBy(rule_of(F.col("group_id")).alias("rule"))
            .agg(F.approx_count_distinct("id", rsd).cast("double").alias("n_estimate")))


QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_group_size_quantiles(spark: SparkSession, data_dir: str,
                                accuracy: int = 100000) -> DataFrame:
    """Approximate quantiles of group size (distinct IDs per group)."""
    m = read_table(spark, data_dir, "group_members").where(
        F.col("id").isNotNull() & F.col("group_id").isNotNull())
    sizes = m.groupBy("group_id").agg(F.countDistinct("id").alias("size"))
    qs = sizes.agg(F.percentile_approx("size", list(QUANTILES), accuracy).alias("v"))
    return qs.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"),
                                            F.col("v").alias("size"))).alias("x")).select(
        F.col("x.q").cast("double").alias("q"), F.col("x.size").cast("double").alias("size"))
