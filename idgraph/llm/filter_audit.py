"""How filters interact: what each one removes, alone and behind every order of the others.

Every document gets one bit per filter that it fails, and documents are
counted by part and bits.  Whatever an order of filters does follows from
these few counts.  A recursive query extends prefixes of filters by unused
letters, carries the bits applied so far, and so gives the documents that
each next filter removes; all orders that begin alike share their rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.llm.rows import WHITE, text_of
from idgraph.session import materialize
from idgraph.sources.tables import read_table

#: One row per prefix and combination of failed filters: what the prefix's last filter does with such documents.
PREFIXES = """
WITH RECURSIVE letters AS (
  SELECT letter, shiftleft(1, place) AS bit FROM (SELECT posexplode(split('{letters}', '')) AS (place, letter))
), steps (prefix, step, letter, applied, bit, mask) AS (
  SELECT '', 0, '', 0, 0, mask FROM (SELECT explode(sequence(0, {masks} - 1)) AS mask)
  UNION ALL
  SELECT concat(prefix, letters.letter), step + 1, letters.letter, applied | steps.bit, letters.bit, mask
  FROM steps JOIN letters ON instr(prefix, letters.letter) = 0
)
SELECT prefix, step, letter, mask,
       mask & (applied | bit) = 0 AS kept,
       mask & bit <> 0 AND mask & applied = 0 AS removed,
       mask & bit <> 0 AND mask & applied <> 0 AS redundant,
       mask = bit AS alone
FROM steps WHERE step > 0
"""


@dataclass(frozen=True)
class TextFilters:
    """When a text fails: too short, repetitive, shouting, or holding a symbol."""

    least_words: int = 100
    least_distinct: int = 80
    most_capitals: int = 10
    symbols: str = r"[#$%&*|]"

    def failures(self, text: Column) -> dict[str, Column]:
        """By letter, whether ``text`` fails; percentages are compared as whole numbers."""
        words = F.array_remove(F.split(text, f"{WHITE}+"), "")
        capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
        return {"A": F.size(words) < self.least_words,
                "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * self.least_distinct,
                "C": capitals * 100 > F.length(text) * self.most_capitals,
                "D": text.rlike(self.symbols)}


def failure_masks(docs: DataFrame, filters: TextFilters, part: str) -> DataFrame:
    """``doc_id``, ``part`` and ``mask`` of every row: bit i is set if it fails the i-th filter.

    The last filter fails for a text that a row with a smaller ``doc_id`` has
    as well.  A null text is empty.  Rows without an id come after all others:
    they fail if a row with an id has their text.
    """
    text = F.col("_text")
    failures = filters.failures(text).values()
    mask = sum((F.when(failed, 1 << place).otherwise(0) for place, failed in enumerate(failures)), F.lit(0))
    rows = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("_text"),
                                   F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
                       .select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")))
    # Both sides of the join are plain scans, so adaptive execution can split a text with very many copies.
    first = materialize(rows.groupBy("digest").agg(F.min("doc_id").alias("first_id")))
    copy = F.col("first_id").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first_id")))
    return rows.join(first, "digest").select(
        "doc_id", "part", (F.col("mask") + F.when(copy, 1 << len(failures)).otherwise(0)).alias("mask"))


def filter_orders(masks: DataFrame, letters: str, measures: dict[str, Column]) -> DataFrame:
    """Every step of every order of the filters, for every part of ``masks``.

    Returns ``part``, ``filter_order``, ``step``, the rows ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing its filter, but gone
    before), ``unique_fails`` (failing no other filter), ``<name>_lost`` for
    each of ``measures`` (removed rows where the condition holds), and
    ``shapley``: what its filter removes, summed over all orders.
    """
    spark = masks.sparkSession
    counts = materialize(masks.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), *[F.count(F.when(c, 1)).alias(name) for name, c in measures.items()]))
    # Their numbers depend on the number of filters alone.
    steps = materialize(spark.sql(PREFIXES.format(letters=letters, masks=1 << len(letters))))
    orders = steps.where(F.col("step") == len(letters)).select(F.col("prefix").alias("filter_order")).distinct()

    def total(condition: str, column: str = "n") -> Column:
        return F.sum(F.when(F.col(condition), F.col(column)).otherwise(0))
    lost = [f"{name}_lost" for name in measures]
    found = ["kept", "removed", "redundant", "unique_fails", *lost]
    by_prefix = (counts.join(F.broadcast(steps), "mask").groupBy("part", "prefix", "step", "letter")
                 .agg(total("kept").alias("kept"), total("removed").alias("removed"),
                      total("redundant").alias("redundant"), total("alone").alias("unique_fails"),
                      *[total("removed", name).alias(f"{name}_lost") for name in measures]))
    rows = materialize(by_prefix.join(F.broadcast(orders), F.expr("left(filter_order, step) = prefix")))
    shapley = rows.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return rows.join(shapley, ["part", "letter"]).select("part", "filter_order", "step", *found, "shapley")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove per language in each of their 120 orders, and the good and toxic texts lost."""
    masks = failure_masks(read_table(spark, data_dir, "documents"), TextFilters(), part="lang")
    labels = (read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic")))
    return filter_orders(masks.join(labels, "doc_id", "left"), "ABCDE",
                         {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1})
