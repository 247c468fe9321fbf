"""Stored tables: few files per partition, files in order, and dimensions from raw records.

All rows and records here are made up for the tests.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import functions as F

from shelfstack.operators import lifecycle, master
from shelfstack.operators.tables import few_files, materialize
from shelfstack.plans import warehouse
from shelfstack.session import new_work_dir


def test_partitions_get_few_files(spark):
    rows = few_files(spark.range(20_000).repartition(16).withColumn("month", F.col("id") % 12), "month")
    stored = materialize(rows, new_work_dir(spark, "few"), partition_by=["month"])
    files = stored.select("month", "_metadata.file_path").distinct().groupBy("month").count()
    assert stored.count() == 20_000 and {r["count"] for r in files.collect()} == {1}


def test_files_of_a_big_partition_do_not_overlap(spark, tmp_path):
    df = spark.range(40_000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"), F.expr("if(id < 100, 1, 0)").alias("day"))
    df.repartition(12).write.partitionBy("day").parquet(str(tmp_path / "t"))
    name = f"big_{uuid.uuid4().hex[:6]}"
    lifecycle.register_table(spark, name, str(tmp_path / "t"))
    lifecycle.compact_partitions(spark, name, ["k"], str(tmp_path / "new"), target_file_bytes=600_000)
    table = spark.table(name)
    spans = table.groupBy("day", "_metadata.file_path").agg(F.min("k").alias("a"), F.max("k").alias("b")).orderBy("day", "a").collect()
    big = [(r["a"], r["b"]) for r in spans if r["day"] == 0]
    assert table.count() == 40_000 and 3 <= len(big) <= 8 and len(spans) == len(big) + 1
    assert all(x[1] < y[0] for x, y in zip(big, big[1:]))


def test_small_partitions_are_sorted_by_more_tasks_for_larger_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lifecycle, "SORTED_BYTES_PER_TASK", 500)
    spark.range(40_000).withColumn("day", F.col("id") % 100).repartition(3).write.partitionBy("day").parquet(str(tmp_path / "t"))
    name = f"small_{uuid.uuid4().hex[:6]}"
    lifecycle.register_table(spark, name, str(tmp_path / "t"))
    lifecycle.compact_partitions(spark, name, ["id"], str(tmp_path / "new"))
    files = [p.name for p in (tmp_path / "new").glob("day=*/*.parquet")]
    tasks = {f.split("-")[1] for f in files}
    assert spark.table(name).count() == 40_000 and len(files) == 100 and len(tasks) > 50


def test_the_latest_valid_master_record_wins(spark):
    good = {"Supplier Id": "5", "supplierName": " Ann ", "COUNTRY": "Chile", "rating": 4.5, "status": "Active", "created-date": "2020-01-02", "x": 1}
    payloads = [good, good | {"rating": None, "COUNTRY": "Peru"}, good | {"rating": 5.001}, good | {"status": " "}, good | {"created-date": "2020-1-2"}, [1]]
    texts = [json.dumps(p) for p in payloads] + [json.dumps(good)[:-9], json.dumps(good | {"Supplier Id": "x"})]
    feed = spark.createDataFrame([(k, "supplier", k, t) for k, t in enumerate(texts)], "record_id long, entity string, arrived_at long, payload string")
    records = master.parse_records(feed)
    assert [r["record_id"] for r in records.where("is_valid").orderBy("record_id").collect()] == [0, 1]
    (row,) = master.latest_valid(records, "supplier").collect()
    assert (row["supplier_id"], row["supplier_name"], row["country"], row["rating"]) == (5, "Ann", "Peru", None)


def test_dimension_jobs(spark, sf_small):
    loaded = warehouse.load_dimensions(spark, sf_small)
    assert loaded.count() == loaded.select("entity", "id").distinct().count() > 0
    days = warehouse.dim_date(spark, sf_small)
    first, last, n = days.agg(F.min("date_value"), F.max("date_value"), F.count("*")).first()
    assert (first.month, first.day, last.month, last.day) == (1, 1, 12, 31) and n == (last - first).days + 1
