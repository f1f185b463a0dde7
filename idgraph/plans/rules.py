"""Matching rules over master records (``id_records``, ``match_rules``).

A rule names attribute columns (``address.x`` names a field of the address
struct).  Records whose listed attributes are all non-null and equal form a
candidate set.  Its members are linked to one of them, never expanded into all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from idgraph.functions.text import normalize_text
from idgraph.operators.components import connected_components, star_forest
from idgraph.operators.numbering import number_keys
from idgraph.session import fresh_path, materialize
from idgraph.sources.sinks import write_parquet_once
from idgraph.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    name: str
    attributes: tuple[str, ...]


def load_rules(rules_table: DataFrame, enabled_only: bool = True) -> list[Rule]:
    """The rules as a small driver-side list (the table is configuration, a few rows)."""
    rows = rules_table.select("rule_name", "attributes", "enabled").collect()
    out = [Rule(r["rule_name"], tuple(r["attributes"])) for r in rows
           if r["enabled"] or not enabled_only]
    return sorted(out, key=lambda r: r.name)


def attribute(name: str) -> Column:
    """Column for an attribute name; ``address.x`` is null when address is null."""
    return F.col(name)


def rule_keys(records: DataFrame, rules: list[Rule], member: str) -> DataFrame:
    """``rule``, ``key``, ``member``: one row for each record and rule whose attributes are all non-null.

    The records are read once for all rules.  ``key`` holds the attributes as text.
    """
    keys = [F.struct(F.lit(rule.name).alias("rule"),
                     F.array(*[attribute(a).cast("string") for a in rule.attributes]).alias("key"))
            for rule in rules]
    kept = F.filter(F.array(*keys), lambda k: F.forall(k["key"], lambda a: a.isNotNull()))
    rows = records.where(F.col(member).isNotNull()).select(F.col(member).alias("member"), F.explode(kept).alias("k"))
    return rows.select("k.rule", "k.key", "member")


def rule_sets(records: DataFrame, rules: list[Rule], member: str) -> tuple[DataFrame, DataFrame]:
    """(rows of :func:`rule_keys`, sets with at least two distinct members and their smallest).

    Both are written: joins of the two then have plain sides, and adaptive
    execution can split an attribute value that very many records share.
    """
    keyed = materialize(rule_keys(records, rules, member).distinct())
    sets = (keyed.groupBy("rule", "key")
            .agg(F.min("member").alias("first"), F.max("member").alias("last"))
            .where(F.col("first") < F.col("last")).drop("last"))
    return keyed, materialize(sets)


def set_digest(rule: Rule) -> Column:
    """96 bits of SHA-256 that stand for the rule and a record's attribute values; null if one of them is null.

    Each value follows its length, so that different values never give the same text.
    """
    values = [attribute(a).cast("string") for a in rule.attributes]
    parts = [part for v in values for part in (F.octet_length(v).cast("string"), F.lit(":"), v)]
    return F.unhex(F.substring(F.sha2(F.concat(F.lit(f"{rule.name}:"), *parts), 256), 1, 24))


def link_within_batches(keyed: DataFrame, most: int = 1 << 20) -> DataFrame:
    """Join the members that sets connect within about ``most`` rows of a task.

    Each connected member has one row with ``near``, the smallest one among
    them, and a number ``apart`` instead of the set.  Of each set, one row is
    left, which holds that smallest member.  Other columns, such as the rule,
    keep their links apart.
    """
    # Defined here, so that workers get the function itself and need not import this package.
    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= most:
                yield pa.concat_batches(held)
                held = []
        if held:
            yield pa.concat_batches(held)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches):
            sets = batch["set"].dictionary_encode().indices.to_numpy()
            nodes = pc.rank(batch["member"], tiebreaker="dense").to_numpy().astype(np.int64)
            for name in batch.schema.names:
                if name not in ("set", "member"):
                    nodes += batch[name].dictionary_encode().indices.to_numpy() * (nodes.max(initial=0) + 1)
            _, one, nodes = np.unique(nodes, return_index=True, return_inverse=True)
            least = np.arange(len(one))
            while True:
                lowest = np.full(batch.num_rows, len(one))
                np.minimum.at(lowest, sets, least[nodes])
                joined = least.copy()
                np.minimum.at(joined, least[nodes], lowest[sets])
                np.minimum.at(joined, nodes, lowest[sets])
                joined = joined[joined]
                if np.array_equal(joined, least):
                    break
                least = joined
            holders, links = np.unique(sets, return_index=True)[1], np.nonzero(least != np.arange(len(one)))[0]
            alone = np.arange(len(holders) + len(links)) < len(holders)
            kept = np.concatenate([one[least[nodes[holders]]], one[links]])
            columns = {name: batch[name].take(pa.array(kept)) for name in batch.schema.names}
            columns["set"] = batch["set"].take(pa.array(np.concatenate([holders, links]), mask=~alone))
            columns["near"] = batch["member"].take(pa.array(np.concatenate([holders, one[least[links]]]), mask=alone))
            columns["apart"] = pa.array(kept, pa.int32(), mask=alone)
            yield pa.RecordBatch.from_pydict(columns)

    columns = {field.name: field.dataType.simpleString() for field in keyed.schema}
    schema = columns | {"near": columns["member"], "apart": "int"}
    return keyed.mapInArrow(linked, ", ".join(f"{name} {kind}" for name, kind in schema.items()))


def set_links(records: DataFrame, rules: list[Rule], member: str, by_rule: bool = True) -> DataFrame:
    """``rule``, ``member``, ``first``: links that join the members of each candidate set; rows may repeat.

    Sets are told apart by a digest, so that no attribute texts are shuffled.
    The records are read and shuffled once.  Members that a task sees together
    are linked before the shuffle.  So a value that very many records share
    leaves few rows, which are linked to the smallest member among them.
    Without ``by_rule`` the links of all rules are one graph, with fewer repeats and no ``rule``.
    """
    names = ["rule", "member"] if by_rule else ["member"]
    sets = F.array(*[F.struct(F.lit(rule.name).alias("rule"), set_digest(rule).alias("set")) for rule in rules])
    keyed = (records.where(F.col(member).isNotNull()).select(F.col(member).alias("member"), F.inline(sets))
             .where("set IS NOT NULL").select(*names, "set"))
    # A row that has its link already is no member of a set; its number spreads such rows over the tasks.
    smallest = F.min("member").over(Window.partitionBy("set", "apart"))
    return (link_within_batches(keyed).select(*names, F.coalesce("near", smallest).alias("first"))
            .where("member <> first"))


def rule_star_edges(records: DataFrame, rules: list[Rule], member: str) -> DataFrame:
    """(member, first): links that join the members of each kept set; rows may repeat, but link no member to itself."""
    if not rules:
        kind = records.schema[member].dataType.simpleString()
        return records.sparkSession.createDataFrame([], f"member {kind}, first {kind}")
    return set_links(records, rules, member, by_rule=False)


def group_memberships(records: DataFrame, rules: list[Rule], member: str = "tax_id") -> DataFrame:
    """id, group_id: one row per distinct (ID, group) pair.

    Groups of rule R are named R_n, n = 1..k ordered by the set's smallest ID
    (binary string order), then by its attribute values.
    """
    if not rules:
        return records.sparkSession.createDataFrame([], "id string, group_id string")
    keyed, sets = rule_sets(records, rules, member)
    numbered = number_keys(sets, ["rule", "first", "key"], "n")
    # One row for each rule.
    before = numbered.groupBy("rule").agg((F.min("n") - 1).alias("before"))
    label = F.concat("rule", F.lit("_"), (F.col("n") - F.col("before")).cast("string"))
    labelled = materialize(numbered.join(before, "rule").select("rule", "key", label.alias("group_id")))
    return keyed.join(labelled, ["rule", "key"]).select(F.col("member").alias("id"), "group_id")


def write_memberships(records: DataFrame, rules: list[Rule], path: str) -> DataFrame:
    """Write the memberships table that the merge jobs start from; return it.

    It has the columns of ``group_members``, with the time of the run as load
    time.  The folder appears complete or not at all, and must not exist.
    """
    table = group_memberships(records, rules).withColumn("loaded_at", F.current_timestamp())
    return records.sparkSession.read.parquet(write_parquet_once(table, path))


def string_clusters(edges: DataFrame) -> DataFrame:
    """id, canonical_id, cluster_id for string vertices linked by ``edges`` (member, first).

    IDs get dense keys in binary order, so the component's smallest key is
    its smallest ID; clusters are numbered by that ID.
    """
    edges = materialize(edges)  # read twice
    ends = edges.select(F.explode(F.array("member", "first")).alias("node"))
    keys = number_keys(ends, ["node"], "key")
    a = keys.select(F.col("node").alias("member"), F.col("key").alias("src"))
    b = keys.select(F.col("node").alias("first"), F.col("key").alias("dst"))
    keyed = edges.join(a, "member").join(b, "first").select("src", "dst")
    comp = materialize(connected_components(keyed, keys.select(F.col("key").alias("id"))))
    numbers = number_keys(comp, ["component"], "cluster_id")
    names = keys.select(F.col("key").alias("component"), F.col("node").alias("canonical_id"))
    # All that a cluster gives its members, in one written table: one join with plain sides, which can be split.
    named = materialize(numbers.join(names, "component"))
    return (materialize(comp.join(keys.select(F.col("key").alias("id"), "node"), "id"))
            .join(named, "component")
            .select(F.col("node").alias("id"), "canonical_id",
                    F.col("cluster_id").cast("int").alias("cluster_id")))


def long_clusters(edges: DataFrame, out_key: str = "record_id",
                  canonical: str = "canonical_record_id") -> DataFrame:
    """Clusters of numeric vertices linked by ``edges`` (member, first) to others."""
    forest = star_forest(edges, "member", "first").select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    # Every cluster has one row here, which is that of its smallest vertex as well.
    numbers = number_keys(forest, ["component"], "cluster_id")
    return (forest.join(numbers, "component").select("id", "component", "cluster_id")
            .unionByName(numbers.withColumn("id", F.col("component")))
            .select(F.col("id").alias(out_key), F.col("component").alias(canonical),
                    F.col("cluster_id").cast("int").alias("cluster_id")))


def duplicate_ids(records: DataFrame, rules: list[Rule]) -> DataFrame:
    """id, canonical_id, cluster_id for every ID in at least one group."""
    return string_clusters(rule_star_edges(records, rules, "tax_id").distinct())


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[Rule]]:
    return read_table(spark, data_dir, "id_records"), load_rules(read_table(spark, data_dir, "match_rules"))


def group_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """ID-to-group memberships under every enabled matching rule, read from the table written for the merge jobs.

    The table is ``group_members.parquet`` in a new folder, which those jobs take as their data folder.
    """
    records, rules = _inputs(spark, data_dir)
    path = f"{fresh_path(spark, 'memberships')}/group_members.parquet"
    return write_memberships(records, rules, path).select("id", "group_id")


def find_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tax IDs belong to one person: rule groups merged transitively."""
    records, rules = _inputs(spark, data_dir)
    return duplicate_ids(records, rules)


def normalize_records(records: DataFrame) -> DataFrame:
    """Normalize tax_id and every string attribute, address fields included."""
    cols = []
    for field in records.schema.fields:
        if field.name == "tax_id" or isinstance(field.dataType, StringType):
            cols.append(normalize_text(F.col(field.name)).alias(field.name))
        elif field.name == "address":
            sub = [normalize_text(F.col(f"address.{f.name}")).alias(f.name)
                   if isinstance(f.dataType, StringType) else F.col(f"address.{f.name}")
                   for f in field.dataType.fields]
            cols.append(F.when(F.col("address").isNotNull(), F.struct(*sub)).alias("address"))
        else:
            cols.append(F.col(field.name))
    return records.select(*cols)


def find_duplicate_ids_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate IDs when IDs and text compare ignoring case and stray white space."""
    records, rules = _inputs(spark, data_dir)
    return duplicate_ids(normalize_records(records), rules)


def find_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of master records matched by the rules; the smallest record_id is canonical."""
    records, rules = _inputs(spark, data_dir)
    return long_clusters(rule_star_edges(records, rules, "record_id"))


def cluster_records_by_rules_and_links(spark: SparkSession, data_dir: str,
                                       link_types: tuple[str, ...] = ("steward_link", "replaced_by")
                                       ) -> DataFrame:
    """Clusters of records linked by a matching rule or by a steward or replacement link."""
    records, rules = _inputs(spark, data_dir)
    links = read_table(spark, data_dir, "id_links")
    known = records.select(F.col("record_id").alias("id"))
    trusted = (links.where(F.col("link_type").isin(*link_types) & F.col("dst_id").isNotNull()
                           & (F.col("src_id") != F.col("dst_id")))
               .join(known.withColumnRenamed("id", "src_id"), "src_id", "left_semi")
               .join(known.withColumnRenamed("id", "dst_id"), "dst_id", "left_semi")
               .select(F.col("src_id").alias("member"), F.col("dst_id").alias("first")))
    edges = rule_star_edges(records, rules, "record_id").unionByName(trusted)
    return long_clusters(edges)


def golden_from(records: DataFrame, clusters: DataFrame) -> DataFrame:
    """One surviving record per cluster: latest updated_at, ties to the smaller record_id."""
    joined = records.join(clusters.select(F.col("id").alias("tax_id"), "cluster_id", "canonical_id"),
                          "tax_id")
    order = F.struct(F.col("updated_at"), (-F.col("record_id")).alias("r"))
    pick = F.struct("record_id", "full_name", "email", "phone")
    agg = (joined.groupBy("cluster_id", "canonical_id")
           .agg(F.max_by(pick, order).alias("s"), F.count(F.lit(1)).alias("n_records")))
    return agg.select("cluster_id", "canonical_id", "s.record_id", "s.full_name", "s.email",
                      "s.phone", "n_records")


def golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently updated record of each duplicate-ID cluster."""
    records, rules = _inputs(spark, data_dir)
    return golden_from(records, duplicate_ids(records, rules))
