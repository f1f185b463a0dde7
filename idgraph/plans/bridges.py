"""IDs that alone hold a merged cluster together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idgraph.operators.cut_vertices import parts_without
from idgraph.plans.member_graph import ID_SIDE, membership_pairs, token_graph
from idgraph.session import materialize
from idgraph.sources.tables import read_table


def bridges(members: DataFrame) -> DataFrame:
    """``id``, ``canonical_id``, ``n_parts`` and ``second_part_ids`` of every ID whose removal splits its cluster.

    Only parts that hold an ID count.  IDs of a single group cannot be bridges:
    each is counted at its group and left out of the search, which spares it
    most of a large group.
    """
    graph = token_graph(membership_pairs(members), separate=True)
    edges = materialize(graph.edges)
    groups_of = materialize(edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"), F.min("dst").alias("only")))
    several = groups_of.where("n > 1").select("src")
    single = groups_of.where("n = 1").groupBy(F.col("only").alias("id")).agg(
        F.count(F.lit(1)).alias("weight"), F.min("src").alias("least"))
    core = materialize(edges.join(several, "src", "left_semi"))
    groups = core.select(F.col("dst").alias("id")).distinct().join(single, "id", "left")
    vertices = materialize(several.select(F.col("src").alias("id"), F.lit(1).cast("long").alias("weight"), F.col("src").alias("least"))
                           .unionByName(groups.fillna(0, subset=["weight"])))
    parts, components = parts_without(core, vertices.select("id", "weight"))

    counted = materialize(parts.join(several.withColumnRenamed("src", "id"), "id", "left_semi").where("weight > 0"))
    # Spark keeps two rows for each ID and task before it shuffles for this rank.
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.col("weight").desc()))
    second = counted.withColumn("rank", rank).where("rank <= 2").where("rank = 2").select("id", F.col("weight").alias("second_part_ids"))
    n_parts = counted.groupBy("id").agg(F.count(F.lit(1)).alias("n_parts"))
    components = materialize(components)
    least = components.join(vertices, "id").groupBy("component").agg(F.min("least").alias("least"))
    names = graph.keys.where(F.col("kind") == ID_SIDE).select("key", "node")
    return (second.join(n_parts, "id").join(components, "id").join(least, "component")
            .join(names.toDF("id", "bridge"), "id").join(names.toDF("least", "canonical_id"), "least")
            .select(F.col("bridge").alias("id"), "canonical_id", "n_parts", "second_part_ids"))


def bridge_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likeliest places where a merge fused different people: IDs without which a cluster falls apart."""
    return bridges(read_table(spark, data_dir, "group_members"))
