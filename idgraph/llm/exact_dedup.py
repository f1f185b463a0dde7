"""Exact deduplication against a persistent index of text digests.

Every text is reduced to the SHA-256 of its white-space-normalized form.  The
index is a Parquet table of digests seen so far, bucketed and sorted by
digest.  A new batch is grouped by digest, compared with the index in one
sort-merge anti-join that needs no shuffle of the index, and its new digests
are appended.  Texts are read once; everything after that moves 32-byte
digests.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.llm.rows import WHITE, numbered, text_of
from idgraph.session import fresh_path, materialize
from idgraph.sources.tables import read_table


def text_digest(column: str = "text") -> Column:
    """SHA-256 (binary) of the text with every run of white space made one blank."""
    return F.unhex(F.sha2(F.regexp_replace(text_of(column), f"{WHITE}+", " "), 256))


class DigestIndex:
    """Digests of all texts accepted so far, each with the id of the document that stays.

    ``path`` is a folder that all executors share.  A later session opens the
    same index by giving the same path and number of buckets.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:20]}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) "
                  f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
                  f"LOCATION '{path}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, batch: DataFrame) -> DataFrame:
        """Take in a batch (``doc_id``, ``digest``); say for each digest which document stays.

        Returns one row per digest of the batch: ``digest``, ``keep_id`` and
        ``group_size``, the number of rows of the batch that have it.  A text
        that the index knew keeps the document stored there; a new text keeps
        the smallest id of the batch (null only if all its ids are null).
        Adding a batch again changes nothing.
        """
        groups = materialize(batch.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("group_size")))
        fresh = groups.join(self.read().hint("merge"), "digest", "left_anti")
        (materialize(fresh.select("digest", F.col("first_id").alias("keep_id")))
         .repartition(self.buckets, "digest").write.insertInto(self.table))
        self.spark.catalog.refreshTable(self.table)
        return groups.join(self.read().hint("merge"), "digest").select("digest", "keep_id", "group_size")


def deduplicate(docs: DataFrame, index: DigestIndex, *also: str) -> DataFrame:
    """Compare documents with the index and with each other.

    Returns ``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept``,
    one row per row of ``docs``.  A null text counts as empty, and empty texts
    equal each other.  Rows that repeat a ``doc_id`` with the same text are one
    document and get the same answer.  Of the other columns of ``docs`` only those
    named in ``also`` are read and returned.
    """
    digests = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                      text_digest().alias("digest"), *also))
    # Both sides are plain scans, so adaptive execution can split a text with very many copies.
    groups = materialize(index.add(digests))
    return (digests.join(groups, "digest")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))


def new_documents(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents that stay, with all their columns; one row of those that repeat a ``doc_id`` and text."""
    rows = numbered(docs)
    wanted = (deduplicate(rows, index, "_row").where("kept")
              .groupBy("doc_id", "digest").agg(F.min("_row").alias("_row")))
    return rows.join(wanted, "_row", "left_semi").drop("_row")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays, starting from an empty index."""
    index = DigestIndex(spark, fresh_path(spark, "digests"))
    return deduplicate(read_table(spark, data_dir, "documents"), index).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
