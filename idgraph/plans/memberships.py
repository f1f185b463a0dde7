"""Jobs over the stored memberships table ``group_members`` (id, group_id, loaded_at).

They build the membership graph, key its tokens, merge groups that share an
ID into clusters and report on those clusters.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idgraph.functions.murmur import murmur3_string_hash
from idgraph.operators.keys import extract_tokens, xxhash_keys
from idgraph.operators.traversal import bfs_distances, undirected_adjacency
from idgraph.plans.member_graph import (
    ID_SIDE, membership_pairs, token_clusters, token_graph, with_cluster_number,
    with_first_node)
from idgraph.session import materialize, work_path
from idgraph.sources.sinks import path_exists, write_parquet_once
from idgraph.sources.tables import read_table

HAS_GROUP = "has group"


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "group_members")


def tokens_of(members: DataFrame) -> DataFrame:
    """Distinct ID and group texts of rows with no null side, one namespace."""
    return extract_tokens(members, "id", "group_id", "node")


def extract_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vertex set of the merge graph: every distinct ID or group text."""
    return tokens_of(_members(spark, data_dir))


def murmur_keys(tokens: DataFrame) -> DataFrame:
    return tokens.select(murmur3_string_hash(F.col("node")).alias("id"), "node")


def murmur_vertex_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token with the 32-bit key used by earlier merge outputs."""
    return murmur_keys(tokens_of(_members(spark, data_dir)))


def assign_vertex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token with a stable 64-bit key; fails if two tokens would share one."""
    return xxhash_keys(tokens_of(_members(spark, data_dir)), "node", "id").select("id", "node")


def key_collisions(keyed: DataFrame) -> DataFrame:
    """Tokens whose key is shared by another distinct token (key, node, n_tokens).

    Keys are computed once for each token.  The tokens of a key are few, since each token comes once.
    """
    counted = keyed.withColumn("n_tokens", F.count("id").over(Window.partitionBy("id")))
    return (counted.where(F.col("n_tokens") > 1)
            .select(F.col("id").alias("key"), "node", F.col("n_tokens").cast("int")))


def vertex_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens that a 32-bit key would fuse into one vertex if used as the vertex key."""
    return key_collisions(murmur_keys(tokens_of(_members(spark, data_dir))))


def build_membership_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One directed edge per membership row, ID key to group key, repeats kept."""
    m = _members(spark, data_dir)
    kept = m.where(F.col("id").isNotNull() & F.col("group_id").isNotNull())
    return kept.select(murmur3_string_hash(F.col("id")).alias("src"),
                       murmur3_string_hash(F.col("group_id")).alias("dst"),
                       F.lit(HAS_GROUP).alias("label"))


def smallest_token(tokens: DataFrame) -> DataFrame:
    """One row with the smallest token in binary order, or none if there are none."""
    return tokens.agg(F.min("node").alias("node")).where(F.col("node").isNotNull())


def pick_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The start vertex of a flood: the smallest token."""
    return smallest_token(tokens_of(_members(spark, data_dir)))


def member_clusters(members: DataFrame, separate: bool = False,
                    progress_dir: str | None = None) -> DataFrame:
    """kind, node, as_id, as_group, key, component, first_node for every token."""
    graph = token_graph(membership_pairs(members), separate)
    if progress_dir:
        from idgraph.operators.components import connected_components
        comp = connected_components(graph.edges, graph.keys.select(F.col("key").alias("id")),
                                    progress_dir=progress_dir)
        clusters = graph.keys.join(comp.withColumnRenamed("id", "key"), "key")
    else:
        clusters = token_clusters(graph)
    # Written, so that later joins on the component have a plain side that can be split.
    return materialize(with_first_node(clusters, graph.keys))


def merge_members(members: DataFrame) -> DataFrame:
    """NodeID, Node, ClusterID: one row per token, clusters numbered by smallest token."""
    clusters = with_cluster_number(member_clusters(members), "ClusterID")
    return clusters.select(murmur3_string_hash(F.col("node")).cast("string").alias("NodeID"),
                           F.col("node").alias("Node"), "ClusterID")


def merge_member_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge groups that share an ID over the stored memberships table."""
    return merge_members(_members(spark, data_dir))


def run_member_merge(spark: SparkSession, data_dir: str, out_path: str,
                     collisions_path: str | None = None) -> DataFrame:
    """Write the cluster table (and the tokens sharing a NodeID) and return it."""
    members = _members(spark, data_dir)
    if collisions_path:
        write_parquet_once(key_collisions(murmur_keys(tokens_of(members))), collisions_path)
    write_parquet_once(merge_members(members), out_path)
    return spark.read.parquet(out_path)


def number_member_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token with its cluster's number, 1..K by the cluster's smallest token."""
    clusters = with_cluster_number(member_clusters(_members(spark, data_dir)))
    return clusters.select("node", "cluster_id")


def _cluster_stats(clusters: DataFrame) -> DataFrame:
    return (clusters.groupBy("component", "first_node")
            .agg(F.count(F.when(F.col("as_id"), 1)).alias("n_ids"),
                 F.count(F.when(F.col("as_group"), 1)).alias("n_groups"),
                 F.count(F.lit(1)).alias("n_tokens")))


def member_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clusters have each size, size counted in distinct ID tokens."""
    stats = _cluster_stats(member_clusters(_members(spark, data_dir)))
    return (stats.where(F.col("n_ids") > 0).groupBy("n_ids")
            .agg(F.count(F.lit(1)).alias("n_clusters")))


def largest_member_clusters(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k clusters with the most ID tokens, ties to the smaller first token."""
    stats = _cluster_stats(member_clusters(_members(spark, data_dir)))
    top = stats.orderBy(F.col("n_ids").desc(), F.col("first_node").asc()).limit(k)
    w = Window.orderBy(F.col("n_ids").desc(), F.col("first_node").asc())
    return top.select(F.row_number().over(w).alias("rank"), "first_node", "n_ids", "n_groups")


def member_cluster_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster's ID and group counts and its depth from its smallest token."""
    members = _members(spark, data_dir)
    graph = token_graph(membership_pairs(members))
    clusters = with_first_node(token_clusters(graph), graph.keys)
    roots = (clusters.where(F.col("key") == F.col("component"))
             .select(F.col("key").alias("id"), F.col("key").alias("root")))
    levels = bfs_distances(undirected_adjacency(graph.edges), roots)
    depth = levels.groupBy(F.col("root").alias("component")).agg(F.max("hops").alias("depth"))
    stats = _cluster_stats(clusters)
    return (stats.join(depth, "component")
            .select("first_node", "n_ids", "n_groups", F.col("depth").cast("int")))


def member_flood(members: DataFrame, seed: str | None = None) -> DataFrame:
    """Tokens linked to ``seed`` by a chain of rows, with the shortest chain length."""
    graph = token_graph(membership_pairs(members))
    keys = graph.keys
    if seed is None:
        start = keys.agg(F.min("key").alias("id"))
    else:
        start = keys.where(F.col("node") == F.lit(seed)).select(F.col("key").alias("id"))
    start = start.where(F.col("id").isNotNull()).withColumn("root", F.col("id"))
    levels = bfs_distances(undirected_adjacency(graph.edges), start)
    return (levels.join(keys, levels["id"] == keys["key"])
            .select("node", "hops"))


def member_flood_from_seed(spark: SparkSession, data_dir: str, seed: str | None = None) -> DataFrame:
    """Every ID and group transitively linked to one token, by default the smallest."""
    return member_flood(_members(spark, data_dir), seed)


def member_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which IDs belong to one person, from the stored memberships.

    IDs and groups are kept apart even when their texts coincide; the
    canonical ID is the smallest ID token of the cluster.
    """
    clusters = member_clusters(_members(spark, data_dir), separate=True)
    ids = clusters.where(F.col("kind") == ID_SIDE)
    sizes = ids.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    numbered = with_cluster_number(ids.join(sizes, "component"))
    return numbered.select(F.col("node").alias("id"), F.col("first_node").alias("canonical_id"),
                           "cluster_size", "cluster_id")


def _draw_unit(first_node, seed: int):
    bits = F.xxhash64(first_node, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def sample_clusters(members: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Rows of the clusters drawn with probability ``fraction``, every drawn cluster whole.

    A cluster is drawn when a hash of its smallest token and the seed falls
    below ``fraction``, so the same seed repeats the sample and a larger
    fraction keeps every cluster drawn at a smaller one.
    """
    clusters = member_clusters(members)
    drawn = (clusters.where(F.col("as_id") & (_draw_unit(F.col("first_node"), seed) < fraction))
             .select(F.col("node").alias("id")))
    kept = members.where(F.col("id").isNotNull() & F.col("group_id").isNotNull())
    return kept.join(drawn, "id", "left_semi").select("id", "group_id", "loaded_at")


def sample_whole_clusters(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                          seed: int = 7) -> DataFrame:
    """A random sample of membership clusters, each drawn cluster kept whole."""
    return sample_clusters(_members(spark, data_dir), fraction, seed)


def input_fingerprint(pairs: DataFrame) -> str:
    """A content fingerprint of distinct (id, group_id) pairs, for naming saved progress."""
    row = pairs.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("id", "group_id").cast("decimal(38,0)")).alias("s"),
                    F.sum(F.xxhash64("group_id", "id").cast("decimal(38,0)")).alias("t")).first()
    return hashlib.sha256(f"{row['n']}:{row['s']}:{row['t']}".encode()).hexdigest()[:24]


def merge_members_resumable(members: DataFrame, progress_root: str) -> DataFrame:
    """number_member_clusters, saving each round under a folder named by the input."""
    spark = members.sparkSession
    pairs = membership_pairs(members)
    progress = f"{progress_root.rstrip('/')}/{input_fingerprint(pairs)}"
    out = f"{progress}/result"
    if not path_exists(spark, out):
        clusters = with_cluster_number(member_clusters(members, progress_dir=f"{progress}/rounds"))
        write_parquet_once(clusters.select("node", "cluster_id"), out)
    return spark.read.parquet(out)


def merge_groups_resumable(spark: SparkSession, data_dir: str,
                           progress_root: str | None = None) -> DataFrame:
    """Cluster numbering that resumes from saved rounds after a stop."""
    root = progress_root or work_path(spark, "merge_progress")
    return merge_members_resumable(_members(spark, data_dir), root)


def explain_link(members: DataFrame, id_a: str | None = None, id_b: str | None = None) -> DataFrame:
    """The chain of rows linking two tokens: step, node, role ('id', 'group' or 'both').

    Without arguments it explains the first cluster holding two or more ID
    tokens: from its smallest ID token to its largest.  Returns no rows when
    the two tokens are not linked.
    """
    spark = members.sparkSession
    graph = token_graph(membership_pairs(members))
    keys = graph.keys
    if id_a is None or id_b is None:
        clusters = token_clusters(graph)
        ids = clusters.where(F.col("as_id"))
        spans = (ids.groupBy("component").agg(F.min("key").alias("a"), F.max("key").alias("b"))
                 .where(F.col("a") < F.col("b")).orderBy("component").limit(1).collect())
        if not spans:
            return spark.createDataFrame([], "step int, node string, role string")
        a, b = spans[0]["a"], spans[0]["b"]
    else:
        found = {r["node"]: r["key"] for r in
                 keys.where(F.col("node").isin(id_a, id_b)).select("node", "key").collect()}
        if id_a not in found or id_b not in found:
            return spark.createDataFrame([], "step int, node string, role string")
        a, b = found[id_a], found[id_b]
    from idgraph.operators.traversal import shortest_path
    path = shortest_path(undirected_adjacency(graph.edges), a, b)
    if path is None:
        return spark.createDataFrame([], "step int, node string, role string")
    steps = spark.createDataFrame(list(enumerate(path)), "step int, key long")
    role = (F.when(F.col("as_id") & F.col("as_group"), "both")
            .when(F.col("as_id"), "id").otherwise("group"))
    return (steps.join(keys, "key").select("step", "node", role.alias("role")).orderBy("step"))


def explain_id_link(spark: SparkSession, data_dir: str, id_a: str | None = None,
                    id_b: str | None = None) -> DataFrame:
    """The chain of groups that puts two IDs into one merged cluster."""
    return explain_link(_members(spark, data_dir), id_a, id_b)
