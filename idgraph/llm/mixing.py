"""Mixing document sources to target weights.

Every source is dealt into blocks of documents.  How many blocks of each
source the mix needs follows from the target weights.  A splitting tree deals
them to the output shards: at each node a multivariate hypergeometric draw
says how many blocks of every source go to the left half of the shards.  Each
shard walks down from the root by itself, with random numbers that depend only
on the seed and the node, and so learns which range of each source's permuted
blocks is its own.  Shards are disjoint, and every rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idgraph.llm.rows import WHITE, WORD, map_batches, numbered, text_of
from idgraph.session import materialize
from idgraph.sources.tables import read_table


def cycling_weights(sources: list[str | None]) -> list[float]:
    """Weights 1, 2, 3, repeating, for sources in order."""
    return [float(i % 3 + 1) for i in range(len(sources))]


def target_sizes(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Share the sum of ``sizes`` by weight; none gets over ``most`` times its size, the others share the rest."""
    targets, free, left = [0.0] * len(sizes), list(range(len(sizes))), float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        share = {i: left * weights[i] / total if total else 0.0 for i in free}
        over = [i for i in free if share[i] > most * sizes[i]]
        for i in over or free:
            targets[i] = most * sizes[i] if over else share[i]
        if not over:
            break
        left -= sum(targets[i] for i in over)
        free = [i for i in free if i not in set(over)]
    return targets


def _shard_ranges(batches: Iterator[pa.RecordBatch], quotas: list[int], shards: int,
                  seed: int) -> Iterator[pa.RecordBatch]:
    """For each shard, where its range of every source's drawn blocks starts, and how many it has."""
    for batch in batches:
        rows = []
        for shard in batch[0].to_pylist():
            low, high, first, count = 0, shards, np.zeros(len(quotas), np.int64), np.array(quotas, np.int64)
            while high - low > 1:
                middle = (low + high) // 2
                draw = np.random.default_rng([seed, low, high])
                total = int(count.sum())
                left = draw.multivariate_hypergeometric(count, total * (middle - low) // (high - low),
                                                        method="marginals")
                if shard < middle:
                    high, count = middle, left
                else:
                    low, first, count = middle, first + left, count - left
            rows += [(shard, source, int(first[source]), int(n)) for source, n in enumerate(count) if n]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(4)],
                                         ["shard", "source_no", "first", "blocks"])


def draw_mix(docs: DataFrame, weights: Callable[[list[str | None]], list[float]] = cycling_weights,
             most: float = 3.0, block_docs: int = 2048, shard_blocks: int = 16,
             seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Decide how often the mix takes each document.

    Returns two tables.  The first has every row of ``docs``: ``_row``,
    ``doc_id``, ``size`` (words), ``source_size`` and ``target``.  The second has
    one row for each time that a document is taken: ``_row``, ``doc_id``,
    ``lot`` (what its draws depend on), ``shard``, ``turn`` (1, 2, ...),
    ``words`` and ``size``.  Documents are taken whole, but for one of each
    source, of which the mix takes only so many words that the target is met.

    ``_row`` tells rows apart.  It is taken from ``docs`` if that has it, and
    given out here otherwise.  Ids may be null or repeat: each row counts.

    ``weights`` gets the sources in code point order, null last; one number
    for each source has to fit in memory, and nothing else is gathered.  A
    null text has no words.  Sources without words, and documents without
    words, add nothing to the mix.
    """
    spark = docs.sparkSession
    row = F.col("_row") if "_row" in docs.columns else F.monotonically_increasing_id()
    doc_id = F.col("doc_id").cast("long")
    sized = materialize(docs.select(row.alias("_row"), doc_id.alias("doc_id"),
                                    F.coalesce(doc_id, F.xxhash64(text_of())).alias("lot"),
                                    F.col("source").cast("string").alias("source"),
                                    F.regexp_count(text_of(), F.lit(WORD)).cast("long").alias("size")))
    found = sized.groupBy("source").agg(F.sum("size"), F.count(F.lit(1))).collect()
    found = sorted(found, key=lambda r: (r[0] is None, r[0] or ""))
    names, sizes = [r[0] for r in found], [r[1] for r in found]
    targets = target_sizes(sizes, weights(names), most)
    sources = spark.createDataFrame(
        [(i, n, s, t, -(-r[2] // block_docs)) for i, (n, s, t, r) in enumerate(zip(names, sizes, targets, found))],
        "source_no long, name string, source_size long, target double, n_blocks long")
    # One row for each source, as gathered above: broadcast, so that a large source stays in many tasks.
    sized = (sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["name"]))
             .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "lot"), "n_blocks"))
             .select("_row", "doc_id", "lot", "size", "source_no", "source_size", "target", "block"))

    # Every turn goes through a source's blocks in another order; the last one ends where the target is met.
    blocks = sized.groupBy("source_no", "block").agg(
        F.sum("size").alias("block_size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    turns = (blocks.where("source_size > 0")
             .withColumn("turn", F.explode(F.sequence(F.lit(1), F.ceil(F.round("target") / F.col("source_size")).cast("int") + 1))))
    order = Window.partitionBy("source_no", "turn").orderBy(F.xxhash64(F.lit(seed), "turn", "block"), "block")
    before = (F.col("turn") - 1) * F.col("source_size") + F.coalesce(
        F.sum("block_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = (turns.withColumn("room", F.round("target").cast("long") - before)
             .where("room > 0 AND block_size > 0")
             .withColumn("place", F.row_number().over(
                 Window.partitionBy("source_no").orderBy("turn", F.desc("room"), "block")).cast("long") - 1))
    drawn = materialize(drawn.select("source_no", "block", "turn", "place", "room", "block_size"))

    quotas = {r[0]: r[1] for r in drawn.groupBy("source_no").count().collect()}
    shards = max(1, -(-sum(quotas.values()) // shard_blocks))
    ranges = map_batches(spark.range(shards), lambda b: _shard_ranges(
        b, [quotas.get(i, 0) for i in range(len(names))], shards, seed),
        "shard long, source_no long, first long, blocks long")
    dealt = ranges.select("shard", "source_no", F.explode(
        F.sequence(F.col("first"), F.col("first") + F.col("blocks") - 1)).alias("place"))
    drawn = drawn.join(dealt, ["source_no", "place"])

    taken = (sized.where("size > 0").select("_row", "doc_id", "lot", "size", "source_no", "block")
             .join(drawn, ["source_no", "block"]))
    whole = taken.where("room >= block_size").withColumn("words", F.col("size"))
    inside = Window.partitionBy("source_no", "block").orderBy(F.xxhash64(F.lit(seed + 1), "lot"), "lot", "size", "_row")
    cut = (taken.where("room < block_size")
           .withColumn("words", F.least("size", F.col("room") + F.col("size") - F.sum("size").over(
               inside.rowsBetween(Window.unboundedPreceding, 0))))
           .where("words > 0"))
    columns = ["_row", "doc_id", "lot", "shard", "turn", "words", "size"]
    return (sized.select("_row", "doc_id", "size", "source_size", "target"),
            whole.select(*columns).unionByName(cut.select(*columns)))


def mix(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, with a row for each time that a document is taken.

    Rows of a shard lie together in random order.  Every row of ``docs`` counts
    as a document, also if its ``doc_id`` is null or repeats.  Of the one
    document a source takes in part, the first words remain, joined by single
    blanks.
    """
    rows = numbered(docs)
    _, taken = draw_mix(rows, seed=seed, **options)
    taken = materialize(taken.select("_row", *[F.col(c).alias(f"_{c}") for c in ("lot", "shard", "turn", "words", "size")]))
    words = F.slice(F.split(F.regexp_replace("text", f"^{WHITE}+", ""), f"{WHITE}+"), 1, F.col("_words").cast("int"))
    mixed = rows.join(taken, "_row").withColumn(
        "text", F.when(F.col("_words") < F.col("_size"), F.array_join(words, " ")).otherwise(F.col("text")))
    shuffled = mixed.repartition("_shard").sortWithinPartitions(
        "_shard", F.xxhash64(F.lit(seed), "_lot", "_turn"))
    return shuffled.select(*[F.col(f"`{c}`") for c in docs.columns])


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with the target of its source."""
    docs, taken = draw_mix(read_table(spark, data_dir, "documents"))
    words = taken.groupBy("_row").agg(F.sum("words").alias("taken"))
    return docs.join(words, "_row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))
