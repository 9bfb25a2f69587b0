"""Writing tables without ever deleting, and the raw-zone guard.

A job never removes or overwrites a folder it is pointed at.  Every write goes
into a fresh version folder, ``<path>/version=<time>-<id>``; the committer's
``_SUCCESS`` marker makes a version complete, and readers take the newest
complete version.  A rerun therefore supersedes the earlier output instead of
adding to it, an interrupted write is never read, and nothing outside the new
folder is touched.  Old versions stay until the owner of the storage prunes
them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, qualified = _fs(spark, path)
    return bool(fs.exists(qualified))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, qualified = _fs(spark, path)
    return bool(fs.exists(qualified)) and bool(fs.getFileStatus(qualified).isFile())


def is_inside(spark: SparkSession, path: str, root: str) -> bool:
    """True when ``path`` is ``root`` or lies below it (after qualifying both)."""
    _, p = _fs(spark, path)
    _, r = _fs(spark, root)
    child, parent = p.toString().rstrip("/"), r.toString().rstrip("/")
    return child == parent or child.startswith(parent + "/")


def refuse_raw_zone(spark: SparkSession, target: str, raw_root: str | None) -> None:
    """Raise before writing anything when ``target`` is inside the raw input root."""
    if raw_root and is_inside(spark, target, raw_root):
        raise ValueError(f"refusing to write {target}: it lies inside the raw input root {raw_root}")


#: Folders that one task writes into side by side; with more, it sorts the rest of its rows by folder.
OPEN_FOLDERS = 100


@contextmanager
def open_folders(spark: SparkSession) -> Iterator[None]:
    """Tasks keep a file open for each folder that they write into, instead of sorting all their rows by folder first."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(OPEN_FOLDERS))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def new_version_id() -> str:
    """Sortable by time, unique across concurrent writers."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{int(time.time() * 1000) % 1000:03d}-" + uuid.uuid4().hex[:8]


def versions(spark: SparkSession, path: str, complete: bool = True) -> list[str]:
    """Version folders under ``path``, oldest first (only complete ones by default)."""
    fs, qualified = _fs(spark, path)
    if not fs.exists(qualified):
        return []
    found = []
    for status in fs.listStatus(qualified):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION):
            folder = status.getPath().toString()
            if not complete or fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(folder)
    return sorted(found)


def latest_version(spark: SparkSession, path: str) -> str | None:
    found = versions(spark, path)
    return found[-1] if found else None


def write_version(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_within: Sequence[str] = (),
                  raw_root: str | None = None, fmt: str = "parquet", options: dict | None = None) -> str:
    """Write ``df`` into a new version folder under ``path`` and return that folder."""
    spark = df.sparkSession
    refuse_raw_zone(spark, path, raw_root)
    out = df
    if sort_within:
        # Range-partition on the folder columns plus the sort key: a large month is
        # split across tasks by customer range instead of landing in one task, and
        # each file covers a narrow key range, so Parquet min/max statistics let a
        # lookup skip the other files of the month.
        out = out.repartitionByRange(*partition_by, *sort_within).sortWithinPartitions(
            *partition_by, *sort_within)
    target = f"{path.rstrip('/')}/{VERSION}{new_version_id()}"
    writer = out.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with open_folders(spark):
        writer.save(target)
    return target


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table written by :func:`write_table`."""
    latest = latest_version(spark, path)
    if latest is None:
        raise FileNotFoundError(f"no complete version under {path}")
    return spark.read.parquet(latest)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                sort_within: Sequence[str] = (), raw_root: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet version under ``path`` and return it read back."""
    target = write_version(df, path, partition_by, sort_within, raw_root)
    # With the schema given, a table without rows reads back as well.
    return df.sparkSession.read.schema(df.schema).parquet(target)


def export_rules(rules: DataFrame, out: str, k: int = 100, raw_root: str | None = None) -> DataFrame:
    """Write the full rule set as a Parquet table under ``out/rules`` and the ``k``
    rules of highest lift (ties: pair count, then items) as one CSV file with a
    header under ``out/top_rules``.  Only the top-k file is gathered into one
    task; the full set is written in parallel.  Returns the full set as written.
    """
    written = write_table(rules, f"{out}/rules", raw_root=raw_root)
    order = [F.col("lift").desc(), F.col("pair_count").desc(), F.col("antecedent").asc(),
             F.col("consequent").asc()]
    write_version(written.orderBy(*order).limit(k).coalesce(1), f"{out}/top_rules", raw_root=raw_root,
                  fmt="csv", options={"header": "true"})
    return written
