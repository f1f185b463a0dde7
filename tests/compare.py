"""Helpers that compare a Spark job with its DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(rows):
    return [tuple(_norm(x) for x in r) for r in rows]


def diff(spark_df, data_dir: str, sql: str, limit: int = 5):
    """Return a description of the differences, or None when the row multisets match."""
    from collections import Counter
    cols, rows = duck(data_dir, sql)
    if list(cols) != list(spark_df.columns):
        return f"columns differ: {spark_df.columns} vs {cols}"
    a, b = Counter(spark_rows(spark_df)), Counter(duck_rows(rows))
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"{sum((a - b).values())} rows only in Spark, e.g. {only_a}; "
            f"{sum((b - a).values())} only in SQL, e.g. {only_b}")
