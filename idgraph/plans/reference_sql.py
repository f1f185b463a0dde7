"""Reference SQL for the jobs, written for DuckDB over the same tables.

Each ``sql/<job>.sql`` file states in plain SQL what one job returns, with
the tables registered as views under their own names.  They are the
independent check the tests compare the Spark jobs with; the jobs do not use
them.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("idgraph.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files("idgraph.plans").joinpath("sql", f"{name}.sql").read_text()
