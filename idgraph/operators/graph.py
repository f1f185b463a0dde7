"""A property graph held as two DataFrames, with the usual graph operators.

``vertices`` has an ``id`` column plus attributes; ``edges`` has ``src`` and
``dst`` plus attributes.  Every operator returns new DataFrames; nothing is
collected.  Edges are directed; parallel edges and self-loops are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idgraph.operators.components import connected_components


def one_per_id(table: DataFrame) -> DataFrame:
    """One row for each ``id``: of repeated ones, that with the smallest other values, in column order."""
    others = [c for c in table.columns if c != "id"]
    if not others:
        return table.distinct()
    kept = table.groupBy("id").agg(F.min(F.struct(*others)).alias("_kept"))
    return kept.select(*["id" if c == "id" else F.col(f"_kept.{c}") for c in table.columns])


@dataclass
class Graph:
    vertices: DataFrame
    edges: DataFrame

    @staticmethod
    def from_tables(vertices: DataFrame, edges: DataFrame,
                    defaults: dict[str, object] | None = None) -> "Graph":
        """Build a graph; edge ends missing from ``vertices`` are added with
        ``defaults`` for their attributes (null where no default is given).
        Edges with a null end are dropped.  A vertex that ``vertices`` repeats
        is kept once, see :func:`one_per_id`."""
        vertices = one_per_id(vertices)
        edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        missing = ends.join(vertices.select("id"), "id", "left_anti")
        defaults = defaults or {}
        fill = [F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name)
                for f in vertices.schema.fields if f.name != "id"]
        added = missing.select("id", *fill)
        return Graph(vertices.unionByName(added), edges)

    @staticmethod
    def from_edges(edges: DataFrame, default: object, attr: str = "attr") -> "Graph":
        """Build a graph from ``src``/``dst`` pairs alone; every end gets ``default``."""
        edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        vertices = (edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
                    .withColumn(attr, F.lit(default)))
        return Graph(vertices, edges)

    # projections and filters
    def map_vertices(self, **exprs: Column) -> "Graph":
        return Graph(self.vertices.select("id", *[e.alias(k) for k, e in exprs.items()]), self.edges)

    def mark_seed(self, seed, label: str = "label") -> "Graph":
        """Label the seed vertex with its own key and leave the others null."""
        v = self.vertices.withColumn(label, F.when(F.col("id") == F.lit(seed), F.col("id")))
        return Graph(v, self.edges)

    def filter_vertices(self, pred: Column) -> DataFrame:
        return self.vertices.where(pred)

    def filter_edges(self, pred: Column) -> DataFrame:
        return self.edges.where(pred)

    def subgraph(self, vertex_pred: Column) -> "Graph":
        """Keep matching vertices and the edges with both ends kept."""
        kept = self.vertices.where(vertex_pred)
        ids = kept.select("id")
        e = (self.edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
             .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
        return Graph(kept, e)

    def split_by_label(self, label: str, value) -> tuple["Graph", "Graph"]:
        """(subgraph with ``label == value``, subgraph with no label), label dropped."""
        comp = self.subgraph(F.col(label) == F.lit(value))
        rest = self.subgraph(F.col(label).isNull())
        return (Graph(comp.vertices.drop(label), comp.edges),
                Graph(rest.vertices.drop(label), rest.edges))

    # joins
    def triplets(self, attrs: list[str] | None = None) -> DataFrame:
        """Each edge with structs of both ends' ``id`` and attributes."""
        cols = ["id", *(attrs if attrs is not None else
                        [c for c in self.vertices.columns if c != "id"])]
        v = self.vertices.select(*cols)
        s = v.select(F.col("id").alias("src"), F.struct(*cols).alias("src_attr"))
        d = v.select(F.col("id").alias("dst"), F.struct(*cols).alias("dst_attr"))
        return self.edges.join(s, "src").join(d, "dst")

    def join_vertices(self, table: DataFrame, **updates: Column) -> "Graph":
        """Update matched vertices with ``updates``; unmatched ones keep their values.

        A repeated ``id`` in ``table`` counts once, see :func:`one_per_id`.  A
        marker column tells a match from an update to null.
        """
        t = one_per_id(table).withColumn("_matched", F.lit(True))
        joined = self.vertices.join(t, "id", "left")
        cols = []
        for c in self.vertices.columns:
            if c == "id":
                cols.append(F.col("id"))
            elif c in updates:
                cols.append(F.when(F.col("_matched"), updates[c]).otherwise(self.vertices[c]).alias(c))
            else:
                cols.append(self.vertices[c])
        return Graph(joined.select(*cols), self.edges)

    def outer_join_vertices(self, table: DataFrame, **exprs: Column) -> "Graph":
        """Recompute every vertex from ``table``; unmatched vertices see nulls.
        A repeated ``id`` in ``table`` counts once."""
        joined = self.vertices.join(one_per_id(table), "id", "left")
        return Graph(joined.select("id", *[e.alias(k) for k, e in exprs.items()]), self.edges)

    def contract(self, into: DataFrame) -> DataFrame:
        """The edges between groups of vertices: ``into`` (``id``, ``into``) names each vertex's group.

        A vertex without a row is its own group.  Edges within a group are
        dropped; the others keep their direction and columns, so parallel
        edges remain to be counted or merged.
        """
        into = one_per_id(into)
        ends = (self.edges.join(into.toDF("src", "_src"), "src", "left").join(into.toDF("dst", "_dst"), "dst", "left")
                .withColumn("src", F.coalesce("_src", "src")).withColumn("dst", F.coalesce("_dst", "dst")))
        return ends.where("src <> dst").select(*self.edges.columns)

    # aggregates
    def count_vertices(self, pred: Column | None = None) -> DataFrame:
        v = self.vertices if pred is None else self.vertices.where(pred)
        return v.agg(F.count(F.lit(1)).alias("n"))

    def out_degrees(self) -> DataFrame:
        return self.edges.groupBy(F.col("src").alias("id")).agg(
            F.count(F.lit(1)).cast("int").alias("out_degree"))

    def in_degrees(self) -> DataFrame:
        return self.edges.groupBy(F.col("dst").alias("id")).agg(
            F.count(F.lit(1)).cast("int").alias("in_degree"))

    def degrees(self) -> DataFrame:
        ends = self.edges.select(F.explode(F.array("src", "dst")).alias("id"))
        return ends.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("degree"))

    def pick_seed(self) -> DataFrame:
        """The vertex with the smallest key."""
        return self.vertices.agg(F.min("id").alias("id")).where(F.col("id").isNotNull())

    def connected_components(self, out_col: str = "component") -> DataFrame:
        return connected_components(self.edges, self.vertices.select("id"), out_col=out_col)

    def flood(self, seed, max_iter: int | None = None, label: str = "label") -> DataFrame:
        """Label every vertex reachable from ``seed`` (either direction) with the seed.

        ``max_iter`` stops after that many rounds, labelling the seed's
        ``max_iter``-hop neighbourhood.  Unreached vertices keep a null label.
        """
        from idgraph.operators.traversal import propagate
        marked = self.mark_seed(seed, "value").vertices.select("id", "value")
        both = lambda a, b: F.when(a.isNull(), b)
        out = propagate(marked, self.edges, update=lambda old, msg: F.coalesce(old, msg),
                        to_src=lambda s, d: both(s, d), to_dst=lambda s, d: both(d, s),
                        agg=F.min, max_iter=max_iter)
        return out.withColumnRenamed("value", label)


def union_clusters(*tables: DataFrame) -> DataFrame:
    """Concatenate labelled vertex tables by column name (UNION ALL)."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out
