"""Session-level helpers shared by every job: clock, shared folders, joins."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables are joined by broadcast only below this many rows; beyond
# it the join falls back to a shuffle join chosen by Spark.
BROADCAST_ROW_LIMIT = 2_000_000


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC: every business date here is a UTC date."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate and result tables under it so lineage can be cut
    and a lost executor never loses committed work.  On a local master with
    no setting, a private folder is created and registered; on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        configured = tempfile.mkdtemp(prefix="shelfstack-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder under the shared folder for one job run."""
    return f"{shared_dir(spark).rstrip('/')}/shelfstack/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each write in this block once it is done, not when they are collected as garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the Python process can touch the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is a directory, asked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def folder_sizes(spark: SparkSession, paths: list[str]) -> list[tuple[str, int, int]]:
    """The lowest folders that together hold every file below ``paths``, each with its number of files and bytes.

    A folder that holds a file itself is given whole, with its sub-folders.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def look(path: str) -> tuple[list[str], list[tuple[str, int, int]]]:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        inside = []
        for child in fs.listStatus(hpath):
            if not child.getPath().getName().startswith(("_", ".")):
                if not child.isDirectory():
                    break
                inside.append(child.getPath().toString())
        else:
            return inside, []
        summary = fs.getContentSummary(hpath)
        return [], [(path, summary.getFileCount(), summary.getLength())]

    found: list[tuple[str, int, int]] = []
    with ThreadPoolExecutor(max_workers=16) as pool:
        while paths:
            seen = list(pool.map(look, paths))
            found += [size for _, sizes in seen for size in sizes]
            paths = [path for inside, _ in seen for path in inside]
    return found


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a folder through Hadoop's file system API (atomic on HDFS)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s = jvm.org.apache.hadoop.fs.Path(src)
    fs = s.getFileSystem(conf)
    if not fs.rename(s, jvm.org.apache.hadoop.fs.Path(dst)):
        raise RuntimeError(f"could not rename {src} to {dst}")


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created in the same run (never an input)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows.  A larger side is returned
    unmarked so Spark plans a shuffle join (and AQE may still broadcast it).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"
