"""Table lifecycle jobs: retention, tiering, re-clustering, compaction, staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstack.functions.parsing import utc_date
from shelfstack.session import broadcast_if_small, delete_own_path
from shelfstack.operators.tables import few_files, materialize


def apply_retention(events: DataFrame, ts: str, path: str, as_of: str, days: int) -> DataFrame:
    """Store ``events`` by event date at ``path``, then delete expired date partitions.

    A row is expired when its event date is before ``as_of`` minus ``days``.
    Returns one row: retention days, rows kept and rows expired.  Each date
    gets few files, a busy one is written by several tasks, and only whole
    partitions this job wrote are deleted.
    """
    spark = events.sparkSession
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    dated = events.withColumn("event_date", utc_date(ts))
    table = materialize(few_files(dated, "event_date"), path, partition_by=["event_date"])
    per_date = table.groupBy("event_date").count().withColumn("expired", F.col("event_date") < cutoff).collect()
    expired_dates = [r["event_date"] for r in per_date if r["expired"]]
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(lambda d: delete_own_path(spark, f"{path}/event_date={d.isoformat()}"), expired_dates))
    expired = sum(r["count"] for r in per_date if r["expired"])
    kept = sum(r["count"] for r in per_date if not r["expired"])
    return spark.createDataFrame(
        [(int(days), int(kept), int(expired))], "retention_days int, kept_rows bigint, expired_rows bigint"
    )


def table_swap(spark, name: str, new_path: str, previous_name: str) -> DataFrame:
    """Point table ``name`` at ``new_path``; the old table stays readable as ``previous_name``.

    Both are external tables over explicit paths, so renaming moves no data
    and no file is deleted.  The row count is verified after the swap.
    """
    fresh = spark.read.parquet(new_path)
    expected = fresh.count()
    staged = f"{name}__incoming"
    spark.sql(f"DROP TABLE IF EXISTS {staged}")
    spark.catalog.createTable(staged, path=new_path, source="parquet")
    if any(c.isPartition for c in spark.catalog.listColumns(staged)):
        # A partitioned table over existing files must register its partitions.
        spark.sql(f"ALTER TABLE {staged} RECOVER PARTITIONS")
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE IF EXISTS {previous_name}")
        spark.sql(f"ALTER TABLE {name} RENAME TO {previous_name}")
    spark.sql(f"ALTER TABLE {staged} RENAME TO {name}")
    spark.sql(f"REFRESH TABLE {name}")
    got = spark.table(name).count()
    if got != expected:
        raise RuntimeError(f"table {name} reads {got} rows after the swap, expected {expected}")
    return spark.table(name)


def recluster(fact: DataFrame, path: str, ts: str = "transaction_timestamp", key: str = "warehouse_id",
              sort_keys: tuple[str, ...] = ("transaction_timestamp", "warehouse_id", "product_id")) -> DataFrame:
    """Rewrite the fact laid out by month and warehouse, sorted within files.

    Rows are range-partitioned on (month, warehouse, time) so a hot warehouse
    is split across tasks, then sorted, so row-group statistics let scans
    skip by time and warehouse.
    """
    from shelfstack.functions.parsing import utc_month

    laid = (
        fact.withColumn("txn_month", utc_month(ts))
        .repartitionByRange("txn_month", key, ts)
        .sortWithinPartitions(*sort_keys)
    )
    materialize(laid, path, partition_by=["txn_month"])
    return fact.sparkSession.read.parquet(path).drop("txn_month")


def split_tiers(fact: DataFrame, cutoff: str, ts: str = "transaction_timestamp") -> tuple[DataFrame, DataFrame]:
    """(hot, cold): rows at or after ``cutoff`` and rows before it."""
    c = F.lit(cutoff).cast("timestamp")
    return fact.where(F.col(ts) >= c), fact.where(F.col(ts) < c)


def archive_cold(spark, hot_path: str, cold_path: str, new_hot_path: str, cutoff: str, run_id: str,
                 ts: str = "transaction_timestamp") -> tuple[str, str]:
    """Move rows before ``cutoff`` from the hot table to the cold store.

    This run's cold rows go to their own ``archive_run`` partition of the
    cold store; that copy is verified (row count and order-free content
    digest against the hot rows it came from) before the trimmed hot table is
    written to ``new_hot_path``.  No file is deleted; with nothing older than
    the cutoff the run moves nothing.  Returns the (hot, cold) paths to read.
    """
    from shelfstack.operators.quality import reconcile
    from shelfstack.session import path_exists

    hot = spark.read.parquet(hot_path)
    trimmed, cold_rows = split_tiers(hot, cutoff, ts)
    if cold_rows.limit(1).count() > 0:
        cold_rows.withColumn("archive_run", F.lit(run_id)).write.mode("append").option(
            "compression", "zstd"
        ).partitionBy("archive_run").parquet(cold_path)
        copied = spark.read.parquet(cold_path).where(F.col("archive_run") == run_id).select(*hot.columns)
        whole = F.lit(1).alias("_all")
        mismatch = reconcile(cold_rows.select("*", whole), copied.select("*", whole), "_all")
        if mismatch.limit(1).count() > 0:
            raise RuntimeError("cold copy does not match the rows it came from; hot table not trimmed")
    materialize(trimmed, new_hot_path)
    if not path_exists(spark, cold_path):
        hot.limit(0).withColumn("archive_run", F.lit(run_id)).write.partitionBy("archive_run").parquet(cold_path)
    return new_hot_path, cold_path


def full_history(hot: DataFrame, cold: DataFrame) -> DataFrame:
    """Both tiers as one table (they are disjoint, so repeats are kept)."""
    return hot.unionByName(cold, allowMissingColumns=True)


# Target size of a compacted file.
TARGET_FILE_BYTES = 128 * 1024 * 1024
# Small partitions are sorted together by one task up to about this many bytes, which take many times as much memory.
SORTED_BYTES_PER_TASK = 16 * 1024 * 1024


def _partition_columns(spark, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("'", "\\'") + "'"
    if hasattr(v, "isoformat"):
        return f"'{v.isoformat()}'"
    return str(v)


def compaction_plan(spark, table: str, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Per partition: bytes, current files and the files the size target needs."""
    from pyspark.sql import functions as F

    cols = _partition_columns(spark, table)
    files = spark.table(table).select(
        *cols, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")
    ).distinct()
    return files.groupBy(*cols).agg(
        F.sum("bytes").alias("bytes"),
        F.count(F.lit(1)).alias("files"),
    ).withColumn("target_files", F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_file_bytes))).cast("int"))


def compact_partitions(
    spark,
    table: str,
    sort_keys: list[str],
    out_root: str,
    partitions: DataFrame | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> list[dict]:
    """Merge small files of a catalog table's partitions into few sorted files.

    ``partitions`` lists the partitions to rewrite (by partition column
    values); by default those holding more files than their size needs.
    Each is rewritten under ``out_root`` into about its target number of
    files, sorted by ``sort_keys``; a big partition is cut into ranges of the
    sort keys, so its files do not overlap and no task gets all of it.  Only
    after every new file is written
    are the partitions pointed at their new folders; the old files stay in
    place for running readers.  Returns the rewritten partition specs.
    """
    from pyspark.sql import functions as F

    cols = _partition_columns(spark, table)
    plan = compaction_plan(spark, table, target_file_bytes)
    if partitions is None:
        chosen = plan.where(F.col("files") > F.col("target_files"))
    else:
        chosen = plan.join(partitions.select(*cols).distinct(), cols, "left_semi")
    chosen = chosen.select(*cols, "target_files", "bytes").persist()
    try:
        found = chosen.collect()
        specs = [{c: r[c] for c in cols} for r in found]
        if not specs:
            return []
        rows = spark.table(table).join(broadcast_if_small(chosen), cols, "inner")
        if any(r["target_files"] > 1 for r in found):
            # Only big partitions are cut by sort key; a small one has a single range and so a single file.
            tasks = -(-sum(r["bytes"] for r in found) // target_file_bytes)
            rows = rows.repartitionByRange(tasks, *cols, *[F.when(F.col("target_files") > 1, F.col(k)) for k in sort_keys])
        else:
            tasks = sum(r["bytes"] for r in found) // SORTED_BYTES_PER_TASK
            rows = rows.repartitionByRange(max(tasks, spark.sparkContext.defaultParallelism), *cols)
        laid = rows.sortWithinPartitions(*cols, *sort_keys).drop("target_files", "bytes")
        laid.write.option("compression", "zstd").partitionBy(*cols).parquet(out_root)
        for spec in specs:
            where = ", ".join(f"{c}={_literal(spec[c])}" for c in cols)
            folder = "/".join(f"{c}={spec[c]}" for c in cols)
            spark.sql(f"ALTER TABLE {table} PARTITION ({where}) SET LOCATION '{out_root}/{folder}'")
        spark.sql(f"REFRESH TABLE {table}")
        return specs
    finally:
        chosen.unpersist()


def register_table(spark, name: str, path: str) -> DataFrame:
    """Register a Parquet folder as an external catalog table (partitions recovered)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)
