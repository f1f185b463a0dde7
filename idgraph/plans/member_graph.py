"""The membership graph: ID and group tokens as vertices, one edge per membership.

Tokens are compared verbatim.  By default IDs and groups share one namespace
(equal texts are one vertex), as in earlier merge outputs; with
``separate=True`` an ID and a group never fuse, even when their texts are
equal.  Tokens get dense keys in binary string order, so the smallest key of
a cluster names its smallest token and no key is ever shared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idgraph.operators.components import connected_components
from idgraph.operators.numbering import number_keys
from idgraph.session import materialize

ID_SIDE, GROUP_SIDE = 0, 1


@dataclass
class TokenGraph:
    """``keys``: kind, node, as_id, as_group, key.  ``edges``: src (ID key), dst (group key)."""

    keys: DataFrame
    edges: DataFrame
    separate: bool



def membership_pairs(members: DataFrame, left: str = "id", right: str = "group_id") -> DataFrame:
    """Distinct ``(id, group_id)`` pairs with no null side; repeats add nothing."""
    return (members.where(F.col(left).isNotNull() & F.col(right).isNotNull())
            .select(F.col(left).alias("id"), F.col(right).alias("group_id"))
            .distinct())


def token_graph(pairs: DataFrame, separate: bool = False) -> TokenGraph:
    """Key every token of ``pairs`` (columns id, group_id) and build the edges."""
    gk = GROUP_SIDE if separate else ID_SIDE
    tokens = pairs.select(F.explode(F.array(
        F.struct(F.lit(ID_SIDE).alias("kind"), F.col("id").alias("node"),
                 F.lit(True).alias("as_id"), F.lit(False).alias("as_group")),
        F.struct(F.lit(gk).alias("kind"), F.col("group_id").alias("node"),
                 F.lit(False).alias("as_id"), F.lit(True).alias("as_group")))).alias("t")
    ).select("t.*")
    roles = tokens.groupBy("kind", "node").agg(F.bool_or("as_id").alias("as_id"),
                                               F.bool_or("as_group").alias("as_group"))
    keys = number_keys(roles, ["kind", "node"], "key", carry=["as_id", "as_group"])
    ids = keys.where(F.col("kind") == ID_SIDE).select(F.col("node").alias("id"), F.col("key").alias("src"))
    groups = keys.where(F.col("kind") == gk).select(F.col("node").alias("group_id"),
                                                    F.col("key").alias("dst"))
    edges = pairs.join(ids, "id").join(groups, "group_id").select("src", "dst")
    return TokenGraph(keys, edges, separate)


def token_clusters(graph: TokenGraph) -> DataFrame:
    """kind, node, as_id, as_group, key, component (smallest key of its cluster)."""
    comp = connected_components(graph.edges, graph.keys.select(F.col("key").alias("id")))
    out = graph.keys.join(comp.withColumnRenamed("id", "key"), "key")
    return materialize(out)


def with_first_node(clusters: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``first_node``: the token whose key names the cluster."""
    names = keys.select(F.col("key").alias("component"), F.col("node").alias("first_node"))
    return clusters.join(names, "component")


def with_cluster_number(clusters: DataFrame, out_col: str = "cluster_id") -> DataFrame:
    """Add ``out_col``: clusters numbered 1..K by their smallest key."""
    numbers = number_keys(clusters, ["component"], out_col)
    return clusters.join(numbers.withColumn(out_col, F.col(out_col).cast("int")), "component")
