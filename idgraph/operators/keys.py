"""Vertex keys for text tokens.

Graph work runs on 64-bit keys: aggregates over longs are hash aggregates,
over strings sort aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extract_tokens(pairs: DataFrame, left: str = "id", right: str = "group_id",
                   out_col: str = "node") -> DataFrame:
    """Distinct texts found on either side of rows with no null side (one namespace)."""
    kept = pairs.where(F.col(left).isNotNull() & F.col(right).isNotNull())
    return (kept.select(F.explode(F.array(F.col(left), F.col(right))).alias(out_col))
            .distinct())


def xxhash_keys(tokens: DataFrame, col: str = "node", key_col: str = "id") -> DataFrame:
    """Distinct tokens with a 64-bit key that depends on the text alone.

    Raises ``ValueError`` when two distinct tokens share a key, rather than
    silently fusing them into one vertex.
    """
    keyed = tokens.where(F.col(col).isNotNull()).select(
        F.xxhash64(F.col(col)).alias(key_col), F.col(col)).distinct()
    clashes = (keyed.groupBy(key_col).agg(F.count(F.lit(1)).alias("k"))
               .where(F.col("k") > 1).limit(1).collect())
    if clashes:
        raise ValueError(f"vertex key {clashes[0][key_col]} is shared by distinct tokens")
    return keyed
