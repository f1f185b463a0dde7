"""Applying the master-data change feed (``record_changes``) to ``id_records``.

The feed is folded into a per-record *change state* made only of maxima:

* ``last``: the latest change (changed_at, change_seq, op);
* ``last_delete``: the latest delete;
* per field: the latest change with a non-null value for it.

Maxima are order-independent and idempotent, so repeated deliveries, late
arrivals and reprocessed micro-batches all give the same state, and two
states merge by taking maxima again.  The master row is then resolved: a
record whose last change is a delete is gone; otherwise each field takes the
latest non-null value after the last delete, else the base row's value (the
base is empty for new records and for records with any delete).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.plans.rules import duplicate_ids, load_rules
from idgraph.sources.sinks import SnapshotTable
from idgraph.sources.tables import read_table

FIELDS = ("tax_id", "full_name", "email", "phone", "birth_date")
MASTER_COLUMNS = ("record_id", *FIELDS, "updated_at")
STATE_COLUMNS = ("last", "last_delete", *[f"v_{f}" for f in FIELDS])


def change_state(changes: DataFrame) -> DataFrame:
    """record_id plus the state columns, one row per changed record."""
    version = F.struct("changed_at", "change_seq")
    is_delete = F.col("op") == F.lit("delete")
    aggs = [F.max(F.struct("changed_at", "change_seq", "op")).alias("last"),
            F.max(F.when(is_delete, version)).alias("last_delete")]
    for f in FIELDS:
        aggs.append(F.max(F.when(~is_delete & F.col(f).isNotNull(),
                                 F.struct("changed_at", "change_seq", f))).alias(f"v_{f}"))
    return changes.groupBy("record_id").agg(*aggs)


def merge_states(a: DataFrame, b: DataFrame) -> DataFrame:
    """The state of both feeds together (column-wise maxima)."""
    j = a.alias("a").join(b.alias("b"), "record_id", "full")
    return j.select("record_id", *[F.greatest(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c)
                                   for c in STATE_COLUMNS])


def resolve(base: DataFrame, state: DataFrame, keep_other: bool = False, lasting: tuple[str, ...] = ()) -> DataFrame:
    """Master rows after the changes in ``state`` are applied to ``base``.

    ``lasting`` names columns of ``base`` that a record keeps even if it was deleted and came back.
    """
    extra = [c for c in base.columns if c not in (*MASTER_COLUMNS, *lasting)] if keep_other else []
    b = base.select(*MASTER_COLUMNS, *extra, *lasting)
    j = b.join(state, "record_id", "full")
    deleted_last = F.col("last.op") == F.lit("delete")
    had_delete = F.col("last_delete").isNotNull()
    cols = [F.col("record_id")]
    for f in FIELDS:
        v = F.col(f"v_{f}")
        after_delete = ~had_delete | (F.struct(v["changed_at"], v["change_seq"]) > F.col("last_delete"))
        cols.append(F.when(v.isNotNull() & after_delete, v[f])
                    .when(had_delete, F.lit(None))
                    .otherwise(F.col(f)).cast(base.schema[f].dataType).alias(f))
    cols.append(F.coalesce(F.col("last.changed_at"), F.col("updated_at")).alias("updated_at"))
    for c in extra:
        cols.append(F.when(~had_delete, F.col(c)).alias(c))
    kept = j.where(F.col("last").isNull() | ~deleted_last)
    return kept.select(*cols, *lasting)


def apply_changes(records: DataFrame, changes: DataFrame, keep_other: bool = False) -> DataFrame:
    return resolve(records, change_state(changes), keep_other)


def apply_record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master records after the whole change feed is merged in."""
    records = read_table(spark, data_dir, "id_records")
    changes = read_table(spark, data_dir, "record_changes")
    return apply_changes(records, changes)


def merge_changes_into_master(master, changes: DataFrame) -> DataFrame:
    """Upsert a part of the feed into a master ``SnapshotTable``; other columns are kept.

    The state of all changes seen so far is kept beside the master table, so
    the feed may come in any parts, in any order and more than once: the
    result is that of the whole feed at once.
    """
    seen = SnapshotTable(changes.sparkSession, f"{master.path}-changes")
    before, fresh = seen.read(), change_state(changes)
    seen.commit(fresh if before is None else merge_states(before, fresh))
    master.commit(resolve(master.read(), seen.read(), keep_other=True))
    return master.read()


def late_changes(spark: SparkSession, data_dir: str, limit_seconds: int = 3600) -> DataFrame:
    """Changes that arrived more than ``limit_seconds`` after they happened."""
    c = read_table(spark, data_dir, "record_changes")
    micros = (F.unix_micros(F.col("received_at").cast("timestamp"))
              - F.unix_micros(F.col("changed_at").cast("timestamp")))
    delay = F.floor(micros / F.lit(1000000))
    late = micros > F.lit(limit_seconds * 1000000)
    return (c.where(late).dropDuplicates(["change_seq"])
            .select("change_seq", "record_id", "op", delay.cast("long").alias("delay_seconds")))


def changed_records(before: DataFrame, after: DataFrame) -> DataFrame:
    """record_id, kind ('inserted', 'deleted', 'changed') between two master states."""
    a = before.select("record_id", *[F.col(f).alias(f"a_{f}") for f in FIELDS]).withColumn("_a", F.lit(True))
    b = after.select("record_id", *[F.col(f).alias(f"b_{f}") for f in FIELDS]).withColumn("_b", F.lit(True))
    j = a.join(b, "record_id", "full")
    differs = None
    for f in FIELDS:
        d = ~F.col(f"a_{f}").eqNullSafe(F.col(f"b_{f}"))
        differs = d if differs is None else (differs | d)
    kind = (F.when(F.col("_a").isNull(), F.lit("inserted"))
            .when(F.col("_b").isNull(), F.lit("deleted"))
            .when(differs, F.lit("changed")))
    return j.select("record_id", kind.alias("kind")).where(F.col("kind").isNotNull())


def records_to_recluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose matching inputs the change feed touched."""
    # Applying the changes and comparing both join the records by ID: one shuffle of them serves both.
    records = read_table(spark, data_dir, "id_records").repartition("record_id")
    after = apply_changes(records, read_table(spark, data_dir, "record_changes"))
    return changed_records(records, after)


def master_after_changes(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Applied master rows plus father_name and address of the original record."""
    return resolve(records, change_state(changes), lasting=("father_name", "address"))


def refresh_duplicate_ids_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate IDs recomputed on the master records after the change feed."""
    records = read_table(spark, data_dir, "id_records")
    changes = read_table(spark, data_dir, "record_changes")
    rules = load_rules(read_table(spark, data_dir, "match_rules"))
    return duplicate_ids(master_after_changes(records, changes), rules)
