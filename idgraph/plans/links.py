"""Jobs over the record link graph: master records as vertices, ``id_links`` as edges.

Link ends missing from ``id_records`` join the graph as vertices with default
attributes.  A link with a null target is not an edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.operators.graph import Graph
from idgraph.operators.traversal import (bfs_distances, bfs_levels, min_label_rounds,
                                         undirected_adjacency)
from idgraph.plans.rules import find_duplicate_records
from idgraph.session import materialize
from idgraph.sources.tables import read_table

DEFAULT_TAX_ID = "unknown"
DEFAULT_NAME = "missing"
HUB_RECORD = 10000000001


def _records(spark, data_dir):
    return read_table(spark, data_dir, "id_records")


def _links(spark, data_dir):
    return read_table(spark, data_dir, "id_links")


def link_edges(links: DataFrame) -> DataFrame:
    """Links with both ends, as ``src``/``dst`` plus the link's own columns."""
    return (links.where(F.col("src_id").isNotNull() & F.col("dst_id").isNotNull())
            .withColumnRenamed("src_id", "src").withColumnRenamed("dst_id", "dst"))


def record_graph(records: DataFrame, links: DataFrame) -> Graph:
    """Records (record_id, tax_id, full_name) plus missing link ends with defaults."""
    vertices = records.select(F.col("record_id").alias("id"), "tax_id", "full_name")
    links = links.withColumnRenamed("src_id", "src").withColumnRenamed("dst_id", "dst")
    ends = (links.select(F.explode(F.array("src", "dst")).alias("id"))
            .where(F.col("id").isNotNull()).distinct())
    missing = ends.join(vertices.select("id"), "id", "left_anti")
    added = missing.select("id", F.lit(DEFAULT_TAX_ID).alias("tax_id"),
                           F.lit(DEFAULT_NAME).alias("full_name"))
    edges = links.where(F.col("dst").isNotNull())
    return Graph(vertices.unionByName(added), edges)


def _graph(spark, data_dir) -> Graph:
    return record_graph(_records(spark, data_dir), _links(spark, data_dir))


def record_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex table of the link graph: records plus missing link ends with defaults."""
    return _graph(spark, data_dir).vertices.withColumnRenamed("id", "record_id")


def link_graph_from_edges(spark: SparkSession, data_dir: str, default: str = "linked") -> DataFrame:
    """A graph built from link pairs alone; every distinct end gets ``default``."""
    g = Graph.from_edges(link_edges(_links(spark, data_dir)), default, "attr")
    return g.vertices.select("id", "attr")


def link_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link with both end records' key, tax ID and name."""
    t = _graph(spark, data_dir).triplets(["tax_id", "full_name"])
    shape = lambda c: F.struct(F.col(f"{c}.id").alias("record_id"), F.col(f"{c}.tax_id").alias("tax_id"),
                               F.col(f"{c}.full_name").alias("full_name"))
    return t.select("link_id", "link_type", shape("src_attr").alias("src"),
                    shape("dst_attr").alias("dst"))


def link_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing links per record."""
    return Graph(None, link_edges(_links(spark, data_dir))).out_degrees()


def link_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming links per record, which exposes hub records."""
    return Graph(None, link_edges(_links(spark, data_dir))).in_degrees()


def link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """All links touching each record, in either direction."""
    return Graph(None, link_edges(_links(spark, data_dir))).degrees()


def filter_record_vertices(spark: SparkSession, data_dir: str, source: str = "kiosk") -> DataFrame:
    """Master-record vertices from one source system."""
    return (_records(spark, data_dir).where(F.col("source_system") == F.lit(source))
            .select("record_id", "tax_id", "source_system"))


def backward_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose source key is greater than their target key."""
    e = Graph(None, link_edges(_links(spark, data_dir))).filter_edges(F.col("src") > F.col("dst"))
    return e.select("link_id", F.col("src").alias("src_id"), F.col("dst").alias("dst_id"), "link_type")


def link_subgraph(spark: SparkSession, data_dir: str, source: str = "branch") -> DataFrame:
    """Links among the records of one source system (both ends kept)."""
    records = _records(spark, data_dir).select(F.col("record_id").alias("id"), "source_system")
    g = Graph(records, link_edges(_links(spark, data_dir)))
    sub = g.subgraph(F.col("source_system") == F.lit(source))
    return sub.edges.select("link_id", F.col("src").alias("src_id"), F.col("dst").alias("dst_id"))


def _components(g: Graph) -> DataFrame:
    return materialize(g.connected_components())


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex of the link graph with the smallest key of its component."""
    return _components(_graph(spark, data_dir))


def split_by_seed_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices and links, each marked as in the smallest vertex's component or the residue."""
    g = _graph(spark, data_dir)
    comp = _components(g)
    seed = g.pick_seed().select(F.col("id").alias("seed"))
    marked = comp.crossJoin(F.broadcast(seed)).select(
        "id", F.when(F.col("component") == F.col("seed"), "component").otherwise("residue").alias("side"))
    vertices = marked.select(F.lit("vertex").alias("kind"), "id", "side")
    edges = (g.edges.join(marked.withColumnRenamed("id", "src"), "src")
             .select(F.lit("edge").alias("kind"), F.col("link_id").alias("id"), "side"))
    return vertices.unionByName(edges)


def latest_updates(changes: DataFrame) -> DataFrame:
    """record_id, tax_id of each record's latest insert or update change."""
    ups = changes.where(F.col("op").isin("insert", "update"))
    order = F.struct("changed_at", "change_seq")
    return (ups.groupBy("record_id")
            .agg(F.max_by(F.struct("tax_id"), order).alias("u"))
            .select("record_id", F.col("u.tax_id").alias("tax_id")))


def join_vertex_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's tax ID replaced by that of its latest change, if any."""
    records = _records(spark, data_dir).select(F.col("record_id").alias("id"), "tax_id")
    updates = latest_updates(read_table(spark, data_dir, "record_changes"))
    g = Graph(records, None).join_vertices(updates.withColumnRenamed("record_id", "id")
                                           .withColumnRenamed("tax_id", "new_tax_id"),
                                           tax_id=F.col("new_tax_id"))
    return g.vertices.select(F.col("id").alias("record_id"), "tax_id")


def outer_join_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its outgoing link count, zero when it has none."""
    records = _records(spark, data_dir).select(F.col("record_id").alias("id"), "full_name")
    g = Graph(records, link_edges(_links(spark, data_dir)))
    out = g.outer_join_vertices(g.out_degrees(), full_name=F.col("full_name"),
                                out_degree=F.coalesce(F.col("out_degree"), F.lit(0)))
    return out.vertices.select(F.col("id").alias("record_id"), "full_name",
                               F.col("out_degree").cast("int"))


def count_vertices(spark: SparkSession, data_dir: str, source: str = "online") -> DataFrame:
    """The number of link-graph vertices and of records from one source system."""
    g = _graph(spark, data_dir)
    n_all = g.count_vertices().select(F.col("n").alias("n_vertices"))
    n_match = (_records(spark, data_dir).where(F.col("source_system") == F.lit(source))
               .agg(F.count(F.lit(1)).alias("n_matching")))
    return n_all.crossJoin(n_match)


def neighbour_min_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One round of message passing: each record gets its neighbours' smallest key."""
    from idgraph.operators.traversal import aggregate_messages
    e = link_edges(_links(spark, data_dir))
    return aggregate_messages(e, to_src=F.col("dst"), to_dst=F.col("src"), agg=F.min,
                              out_col="min_neighbour")


def _seed_vertex(g: Graph, seed: int) -> DataFrame:
    return g.vertices.where(F.col("id") == F.lit(seed)).select("id", F.col("id").alias("root")).limit(1)


def flood_from_seed(spark: SparkSession, data_dir: str, seed: int = HUB_RECORD) -> DataFrame:
    """Every record reachable from the seed, labelled with the seed."""
    g = _graph(spark, data_dir)
    comp = _components(g)
    target = comp.where(F.col("id") == F.lit(seed)).select("component")
    return (comp.join(target, "component", "left_semi")
            .select("id", F.lit(seed).cast("long").alias("label")))


def _hops(g: Graph, seed: int, max_hops: int | None) -> DataFrame:
    adj = undirected_adjacency(g.edges)
    if max_hops is None:
        return bfs_distances(adj, _seed_vertex(g, seed)).select("id", "hops")
    return bfs_levels(adj, _seed_vertex(g, seed), max_hops=max_hops).select("id", "hops")


def k_hop_neighbourhood(spark: SparkSession, data_dir: str, seed: int = HUB_RECORD,
                        k: int = 2) -> DataFrame:
    """Records within k links of the seed, with their distance."""
    return _hops(_graph(spark, data_dir), seed, k)


def hop_distance_from_seed(spark: SparkSession, data_dir: str, seed: int = HUB_RECORD) -> DataFrame:
    """Every record reachable from the seed with its link distance."""
    return _hops(_graph(spark, data_dir), seed, None)


def propagate_min_label(spark: SparkSession, data_dir: str, rounds: int = 3) -> DataFrame:
    """Labels after a fixed number of smallest-key propagation rounds."""
    g = _graph(spark, data_dir)
    return min_label_rounds(undirected_adjacency(g.edges), g.vertices, rounds)


def component_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, link count and depth of every component with two or more vertices."""
    g = _graph(spark, data_dir)
    comp = _components(g)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("n_vertices"))
    big = sizes.where(F.col("n_vertices") >= 2)
    n_edges = (g.edges.join(comp.withColumnRenamed("id", "src"), "src")
               .groupBy("component").agg(F.count(F.lit(1)).alias("n_edges")))
    roots = big.select(F.col("component").alias("id"), F.col("component").alias("root"))
    depth = (bfs_distances(undirected_adjacency(g.edges), roots)
             .groupBy(F.col("root").alias("component")).agg(F.max("hops").alias("depth")))
    return (big.join(n_edges, "component", "left").join(depth, "component")
            .select("component", "n_vertices",
                    F.coalesce(F.col("n_edges"), F.lit(0)).cast("long").alias("n_edges"),
                    F.col("depth").cast("int")))


def link_people(graph: Graph, people: DataFrame) -> DataFrame:
    """``src_person``, ``dst_person``, ``n_links`` and ``link_types`` between the groups of records in ``people`` (id, into)."""
    # Written, so that the links of a record with very many can be split.
    links = graph.contract(materialize(people))
    return (links.groupBy(F.col("src").alias("src_person"), F.col("dst").alias("dst_person"))
            .agg(F.count(F.lit(1)).alias("n_links"), F.sort_array(F.collect_set("link_type")).alias("link_types")))


def person_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links between people instead of between their duplicate records."""
    edges = materialize(link_edges(_links(spark, data_dir)).select("src", "dst", "link_type"))
    people = find_duplicate_records(spark, data_dir).select(F.col("record_id").alias("id"), F.col("canonical_record_id").alias("into"))
    return link_people(Graph.from_edges(edges, None), people)


def changed_record_graph(changes: DataFrame, links: DataFrame) -> Graph:
    """Changed records and link ends as vertices, each once, however often the tables list them."""
    rows = changes.select(F.col("record_id").alias("id"), "tax_id", "full_name")
    types = links.where("dst_id IS NOT NULL").select(F.col("src_id").alias("id"), "link_type")
    return (Graph.from_tables(rows, link_edges(links))
            .outer_join_vertices(types, tax_id=F.col("tax_id"), full_name=F.col("full_name"), link_type=F.col("link_type")))


def one_vertex_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vertices of the link graph over the raw change feed, one for each record."""
    return changed_record_graph(read_table(spark, data_dir, "record_changes"), _links(spark, data_dir)).vertices
