"""Web archives (WARC), and an audit that finds where two replicas differ.

Every record of an archive is hashed, in the order of its byte offset.
Neighbours make a node, whose hash covers theirs and their byte ranges within
it; nodes make further nodes, up to one root for each archive.  A node ends
where a hash says so, on average after sixteen children.  A lost record
therefore changes the nodes above it alone, not those that only moved.
Replicas with equal roots are equal.  Where roots differ, the audit descends,
level by level, only into branches that the other side lacks, and ends at the
damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idgraph.session import materialize

#: First line of every record, and what ends a record.
START, END = "WARC/1.0\r\n", "\r\n\r\n"
#: Children of a node, on average and at most; a root has no more than the former.
FANOUT, MOST = 16, 256


def _record(record_id: Column, url: Column, payload: Column) -> Column:
    """One WARC resource record, without its ending."""
    payload = F.coalesce(payload, F.lit(""))
    return F.concat(F.lit(START + "WARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
                    F.coalesce(record_id.cast("string"), F.lit("none")), F.lit(">\r\nWARC-Target-URI: "),
                    F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]", ""),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.octet_length(payload).cast("string"), F.lit(END), payload)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` as compressed WARC files under ``path``, one from each task.

    Null values become empty.
    """
    records = pages.select(_record(F.col("page_id"), F.col("url"), F.col("html")))
    records.write.option("lineSep", END).option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in the folder ``path``, without their payloads.

    ``archive`` is the file's name, without the random part that a Spark job
    gives it.  ``position`` counts the records of an archive from 0; ``offset``
    and ``length`` are bytes before compression; ``digest`` is the SHA-256 of
    all of the record.  A payload that holds a record's first line is hashed
    in parts.
    """
    lines = spark.read.option("lineSep", START).text(path)
    name = F.regexp_replace(F.col("_metadata.file_name"), r"^(part-\d+)-[0-9a-f-]{36}", "$1")
    found = materialize(lines.select(
        name.alias("archive"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        (F.octet_length("value") + len(START)).cast("long").alias("length"), F.sha2("value", 256).alias("digest"),
        F.regexp_extract("value", r"WARC-Record-ID: ([^\r\n]*)", 1).alias("record_id")))
    order = Window.partitionBy("archive").orderBy("block", "line")
    # Before the first record of a file stands nothing, which reads as an empty line.
    return (found.where(F.col("length") > len(START))
            .withColumn("position", F.row_number().over(order).cast("long") - 1)
            .withColumn("offset", F.sum("length").over(order) - F.col("length"))
            .select("archive", "position", "record_id", "offset", "length", "digest"))


def _with_parents(level: DataFrame) -> DataFrame:
    """``level`` with ``parent``, the position at which its node starts.

    A node ends after a child whose hash ends in 0, which one of sixteen does, or has ``MOST`` children.
    """
    order = Window.partitionBy("archive").orderBy("position")
    runs = (level.withColumn("last", F.lag(F.col("digest").endswith("0"), 1, False).over(order).cast("int"))
            .withColumn("run", F.sum("last").over(order)))
    nth = F.row_number().over(Window.partitionBy("archive", "run").orderBy("position"))
    parts = runs.withColumn("part", F.floor((nth - 1) / MOST))
    parent = F.min("position").over(Window.partitionBy("archive", "run", "part"))
    return parts.withColumn("parent", parent).drop("last", "run", "part")


def _nodes(level: DataFrame) -> DataFrame:
    """The nodes above ``level``; equal children in equal order give equal hashes, wherever they stand."""
    children = F.sort_array(F.collect_list(F.struct("position", "offset", "length", "digest")))
    ranges = F.transform("children", lambda c: F.concat_ws(":", c["offset"] - F.col("offset"), c["length"], c["digest"]))
    return (level.groupBy("archive", F.col("parent").alias("position"))
            .agg(F.min("offset").alias("offset"), F.sum("length").alias("length"), children.alias("children"))
            .withColumn("digest", F.sha2(F.array_join(ranges, ","), 256)).drop("children"))


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """Levels of the trees, records first and roots last.

    Each has ``archive``, ``position`` (of the first record), ``offset``, ``length``, ``digest`` and ``parent``.
    """
    levels = [materialize(_with_parents(records))]
    while (levels[-1].groupBy("archive").count().agg(F.max("count")).first()[0] or 0) > FANOUT:
        levels.append(materialize(_with_parents(_nodes(levels[-1]))))
    levels[-1] = levels[-1].withColumn("parent", F.lit(0).cast("long"))
    return [*levels, materialize(_nodes(levels[-1]).withColumn("parent", F.lit(0).cast("long")))]


def _apart(here: DataFrame, there: DataFrame) -> list[DataFrame]:
    """What each side has and the other lacks, by archive and hash; of equal nodes or records, each copy counts."""
    here, there = _nth(here, "digest"), _nth(there, "digest")
    same = ["archive", "digest", "nth"]
    return [materialize(one.join(other.select(*same), same, "left_anti").drop("nth"))
            for one, other in ((here, there), (there, here))]


def _nth(records: DataFrame, key: str) -> DataFrame:
    """``records`` with ``nth``, which numbers those of an archive that share ``key``."""
    return records.withColumn("nth", F.row_number().over(Window.partitionBy("archive", key).orderBy("position")))


def audit(spark: SparkSession, path: str, replica: str) -> DataFrame:
    """Where the archives under ``replica`` differ from those under ``path``.

    One row for each damaged record: ``archive``, ``record_id``, ``status``
    (``altered``, ``missing`` or ``extra``), and ``offset`` and ``length`` on
    both sides.  A record that only moved, because one before it is gone or
    grew, is not damaged.  Of equal records in an archive, each copy counts.
    Equal replicas give no row.
    """
    trees = [hash_tree(read_records(spark, p)) for p in (path, replica)]
    # Where one tree is higher, the descent starts at the top of the lower one.
    top = min(map(len, trees)) - 1
    sides = _apart(*(t[top] for t in trees))
    for level in range(top - 1, -1, -1):
        above = [s.select("archive", F.col("position").alias("parent")) for s in sides]
        # Branches left out are equal on both sides, so what is left differs by the same records.
        sides = _apart(*(t[level].join(a, ["archive", "parent"], "left_semi") for t, a in zip(trees, above)))
    here, there = sides
    here, there = _nth(here, "record_id"), _nth(there, "record_id")
    keys = ["archive", "record_id", "nth"]
    sides = here.select(*keys, "offset", "length").join(
        there.select(*keys, F.col("offset").alias("replica_offset"), F.col("length").alias("replica_length")), keys, "full")
    status = F.when(F.col("replica_offset").isNull(), "missing").when(F.col("offset").isNull(), "extra").otherwise("altered")
    return sides.select("archive", "record_id", status.alias("status"), "offset", "length", "replica_offset", "replica_length")
