"""Gap-free numbering of distinct keys, 1..K in key order, without a global window.

A window over the whole table would send every row to one task.  Instead the
distinct keys are range-partitioned and sorted, each row gets its position
inside its partition, and the partition sizes (one number per partition, a
bound set by the partition count, not by the data) give each partition's
starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idgraph.session import materialize

_LOW_BITS = (1 << 33) - 1


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_keys(df: DataFrame, order_by: Sequence[str], out_col: str = "n",
                num_partitions: int | None = None,
                carry: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``order_by`` tuple with ``out_col`` = 1..K in ascending order.

    Nulls sort first, as in Spark's ascending order.  The result is
    materialized, so numbers are stable even if the input is recomputed.
    ``carry`` names extra columns to keep; the input must then already hold
    one row per key.
    """
    cols = list(order_by)
    carry = list(carry)
    keys = df.select(*cols, *carry) if carry else df.select(*cols).distinct()
    ranged = (keys.repartitionByRange(_partition_count(df, num_partitions), *cols)
              .sortWithinPartitions(*cols)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = materialize(ranged)
    pid = F.shiftright(F.col("_mid"), 33)
    sizes = {row["p"]: row["c"] for row in
             ranged.groupBy(pid.alias("p")).agg(F.count(F.lit(1)).alias("c")).collect()}
    offsets, total = [], 0
    for p in range(max(sizes) + 1 if sizes else 0):
        offsets.append(total)
        total += sizes.get(p, 0)
    if not offsets:
        return ranged.select(*cols, *carry, F.lit(None).cast("long").alias(out_col))
    start = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]),
                         (pid + 1).cast("int"))
    local = F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    return ranged.select(*cols, *carry, (start + local + 1).alias(out_col))


def dense_rank_within(df: DataFrame, partition_by: Sequence[str],
                      order_by: Sequence[str], out_col: str) -> DataFrame:
    """Dense rank 1..k of ``order_by`` restarting for each ``partition_by`` key.

    Numbers all keys globally in (partition, order) order, then subtracts the
    first number of each partition.
    """
    keys = list(partition_by) + list(order_by)
    numbered = number_keys(df, keys, "_g")
    firsts = numbered.groupBy(*partition_by).agg(F.min("_g").alias("_g0"))
    local = (numbered.join(firsts, on=list(partition_by))
             .select(*keys, (F.col("_g") - F.col("_g0") + 1).cast("int").alias(out_col)))
    return df.join(local, on=keys, how="left")
