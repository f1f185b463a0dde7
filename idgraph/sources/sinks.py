"""Writers with all-or-nothing results.

Spark's file committer writes into the target folder, so a stopped job can
leave a partial folder behind.  These writers first write into a fresh
sibling folder and then rename it into place, so the target either does not
exist or holds a complete result.  Tables that are updated run after run are
kept as numbered snapshots; a snapshot counts only once its ``_SUCCESS``
marker exists, so a stopped merge never shows half-written rows.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def folder_names(spark: SparkSession, folder: str) -> set[str]:
    """Names of the folders in ``folder``; none if it does not exist."""
    fs, p = _fs(spark, folder)
    return {f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()} if fs.exists(p) else set()


def add_folder(spark: SparkSession, path: str) -> None:
    """Create an empty folder; it appears at once or not at all."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def move_into_place(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a written folder, so that it appears complete under its final name."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def _staging(path: str) -> str:
    return f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"


def write_headerless_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as a headerless CSV folder; fail if ``path`` exists.

    Blanks around values are kept.  ``single_file`` writes one part file,
    which sends all rows through one task; use it only for small results.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"output folder {path} already exists")
    out = df.coalesce(1) if single_file else df
    staging = _staging(path)
    (out.write.option("header", False)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(staging))
    move_into_place(spark, staging, path)
    return path


def write_csv_with_header(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header row and no row index; fail if ``path`` exists."""
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"output folder {path} already exists")
    out = df.coalesce(1) if single_file else df
    staging = _staging(path)
    (out.write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(staging))
    move_into_place(spark, staging, path)
    return path


def write_parquet_once(df: DataFrame, path: str) -> str:
    """Write a Parquet folder that appears complete or not at all; fail if it exists."""
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"output folder {path} already exists")
    staging = _staging(path)
    df.write.parquet(staging)
    move_into_place(spark, staging, path)
    return path


def write_parquet_together(tables: dict[str, DataFrame], path: str) -> str:
    """Write several tables as folders under ``path``, in one commit; fail if ``path`` exists.

    A reader finds either all of them or none, wherever the job stops.
    """
    spark = next(iter(tables.values())).sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"output folder {path} already exists")
    staging = _staging(path)
    for name, table in tables.items():
        table.write.parquet(f"{staging}/{name}")
    move_into_place(spark, staging, path)
    return path


_VERSION = re.compile(r"^v(\d{8})$")


class SnapshotTable:
    """A table kept as numbered Parquet snapshots under one folder.

    ``read()`` returns the newest committed snapshot; ``commit(df)`` writes the
    next one.  Because a snapshot is committed by one rename, a rerun after a
    stop sees either the old or the new table, never a mix or duplicate keys.
    Of the snapshots that one object commits, the last two are kept.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._committed: list[str] = []
        self._schema = None

    def _named_versions(self) -> list[int]:
        fs, p = _fs(self.spark, self.path)
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            m = _VERSION.match(status.getPath().getName())
            if m:
                found.append(int(m.group(1)))
        return sorted(found)

    def current_version(self) -> int | None:
        """The newest version whose ``_SUCCESS`` marker exists."""
        fs, _ = _fs(self.spark, self.path)
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for version in reversed(self._named_versions()):
            if fs.exists(jpath(f"{self.path}/v{version:08d}", "_SUCCESS")):
                return version
        return None

    def read(self) -> DataFrame | None:
        version = self.current_version()
        if version is None:
            return None
        reader = self.spark.read.schema(self._schema) if self._schema else self.spark.read
        return reader.parquet(f"{self.path}/v{version:08d}")

    def commit(self, df: DataFrame) -> int:
        version = max([0, *self._named_versions()]) + 1
        target = f"{self.path}/v{version:08d}"
        staging = f"{self.path}/staging-{uuid.uuid4().hex}"
        df.write.parquet(staging)
        move_into_place(self.spark, staging, target)
        self._committed.append(target)
        self._schema = df.schema
        if len(self._committed) > 2:
            fs, old = _fs(self.spark, self._committed.pop(0))
            fs.delete(old, True)
        return version
