"""Small helpers that the corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idgraph.session import materialize

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE = r"[\x20\x09-\x0D]"
#: One word: a longest run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_key() -> Column:
    """SHA-256 of the text as it is; with the id it tells documents apart without a written copy of them."""
    return F.unhex(F.sha2(text_of(), 256))


def with_columns(schema: str, df: DataFrame, names: tuple[str, ...]) -> str:
    """``schema`` and the columns ``names`` of ``df``."""
    return ", ".join([schema, *(f"{name} {df.schema[name].dataType.simpleString()}" for name in names)])


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, written, with a key of its own for every row in ``_row``.

    It tells rows apart that have no id or repeat one.
    """
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()))


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver program has it.

    A cluster has the package installed or shipped with the job; there this changes nothing.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package importable in the workers."""
    share_package(df.sparkSession)
    return df.mapInArrow(function, schema)
