"""Edge cases of silver, gold metrics, calendar and telemetry on small built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from shelfstack.operators import  telemetry
from shelfstack.operators.silver import merge_latest, silver_transactions, typed_rows
from shelfstack.operators.star import build_dim_date

LANDING = (
    "transaction_id string, timestamp_string string, warehouse_id string, product_id string, sku string, "
    "transaction_type string, quantity string, unit_price string, currency string, "
    "ingestion_timestamp timestamp, source_file string, batch_id string, ingestion_date date, source_system string"
)


def _bronze(spark, rows):
    full = []
    for r in rows:
        ts = r[9]
        full.append(tuple(r[:9]) + (ts, r[10], r[10], ts.date(), "wms"))
    return spark.createDataFrame(full, LANDING)


def _warehouses(spark):
    return spark.createDataFrame([(1000, "A", "x", "North America")], "warehouse_id int, warehouse_name string, location string, region string")


def test_parsing_and_flags(spark):
    t = dt.datetime(2024, 3, 2, 10, 0)
    rows = [
        (" 1 ", "2024-01-05 10:00:00", "1000", "200000", " AB-1 ", " PICK ", "-1.5", "2.00", None, t, "f1"),
        ("2", "2024-02-30 10:00:00", None, "x", "   ", "receipt", "x", None, "", t, "f1"),
        ("3", "2024-01-05 10:00:00", "9001", "200000", "", "receipt", "1.00", "1.00", "EUR", t, "f1"),
    ]
    got = {r.transaction_id: r for r in typed_rows(_bronze(spark, rows), _warehouses(spark)).collect()}
    a, b, c = got[1], got[2], got[3]
    assert (a.sku, a.transaction_type, a.quantity, a.currency) == ("ab-1", "pick", Decimal("-1.50"), "USD")
    assert a.is_negative_qty and not a.has_null_in_critical_cols and not a.is_invalid_warehouse_id
    assert b.transaction_timestamp is None and b.quantity is None and b.currency == ""
    assert b.is_missing_sku and b.is_missing_warehouse_id and b.is_missing_product_id
    assert b.has_null_in_critical_cols and b.is_invalid_warehouse_id and not b.is_negative_qty
    assert c.is_invalid_warehouse_id and c.is_missing_sku and not c.is_missing_warehouse_id


def test_dedupe_latest_and_null_ids(spark):
    day = dt.datetime(2024, 3, 2)
    rows = [
        ("7", "2024-01-05 10:00:00", "1000", "200000", "a", "pick", "1.00", "1.00", "USD", day.replace(hour=10), "f1"),
        ("7", "2024-01-05 10:00:00", "1000", "200000", "a", "pick", "2.00", "1.00", "USD", day.replace(hour=10, minute=15), "f2"),
        (None, "2024-01-05 10:00:00", "1000", "200000", "a", "pick", "1.00", "1.00", "USD", day.replace(hour=9), "f0"),
        (None, "2024-01-05 10:00:00", "1000", "200000", "b", "pick", "1.00", "1.00", "USD", day.replace(hour=9), "f0"),
        (None, "2024-01-05 10:00:00", "1000", "200000", "c", "pick", "1.00", "1.00", "USD", day.replace(hour=9), "f0"),
    ]
    silver = silver_transactions(_bronze(spark, rows), _warehouses(spark)).collect()
    assert len(silver) == 2
    kept = [r for r in silver if r.transaction_id == 7][0]
    assert kept.quantity == Decimal("2.00") and kept.source_file == "f2"
    # A correction on a later day replaces the earlier version across days.
    later = rows[:2] + [("7", "2024-01-05 10:00:00", "1000", "200000", "a", "pick", "5.00", "1.00", "USD",
                         dt.datetime(2024, 3, 12, 8), "f3")]
    merged = merge_latest(silver_transactions(_bronze(spark, later), _warehouses(spark))).collect()
    assert [(r.transaction_id, r.quantity) for r in merged] == [(7, Decimal("5.00"))]


def _txn(spark, rows):
    return spark.createDataFrame(
        rows,
        "transaction_id bigint, transaction_timestamp timestamp, warehouse_id int, product_id int, "
        "transaction_type string, quantity decimal(18,2), unit_price decimal(18,2)",
    )


def test_dim_date_fiscal_columns(spark):
    days = {r.date_value: r for r in build_dim_date(spark, "2024-01-01", "2024-03-03", fiscal_start_month=2).collect()}
    jan, feb = days[dt.date(2024, 1, 31)], days[dt.date(2024, 2, 1)]
    assert (jan.fiscal_year, jan.fiscal_period, jan.fiscal_quarter) == (2024, 12, 4)
    assert (feb.fiscal_year, feb.fiscal_period, feb.fiscal_week) == (2025, 1, 1)
    sat = days[dt.date(2024, 3, 2)]
    assert sat.is_weekend and sat.day_of_week == 6 and sat.day_name == "Saturday" and sat.month_name == "March"


def test_overlapping_writers_is_exact(spark):
    base = dt.datetime(2024, 12, 31, 22)
    rows = [
        (1, "t", base, base + dt.timedelta(minutes=90)),
        (2, "t", base + dt.timedelta(minutes=89), base + dt.timedelta(minutes=95)),
        (3, "t", base + dt.timedelta(minutes=95), base + dt.timedelta(minutes=96)),
        (4, "u", base, base + dt.timedelta(hours=3)),
        (5, None, base, base + dt.timedelta(hours=3)),
        (6, "t", base - dt.timedelta(hours=5), base + dt.timedelta(hours=5)),
    ]
    w = spark.createDataFrame(rows, "query bigint, target_table string, starttime timestamp, endtime timestamp")
    got = sorted((r.query_a, r.query_b) for r in telemetry.overlapping_writers(w).collect())
    brute = sorted(
        (a[0], b[0]) for a in rows for b in rows
        if a[1] is not None and a[1] == b[1] and a[0] < b[0] and a[2] < b[3] and b[2] < a[3]
    )
    assert got == brute


def test_ratio_rounding_is_exact_half_up(spark):
    import random
    from fractions import Fraction

    random.seed(7)
    rows = [(random.randint(0, 3_000_000), random.randint(1, 3_000_000)) for _ in range(2000)]
    rows += [(12_800, 102_400), (1, 8), (5, 1000), (0, 7), (1, 3)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select("n", "d", telemetry.ratio_half_up(F.col("n"), F.col("d")).alias("r")).collect()
    for r in got:
        q = Fraction(r.n, r.d) * 100
        want = int(q) + (1 if q - int(q) >= Fraction(1, 2) else 0)
        assert abs(r.r - want / 100) < 1e-12, (r.n, r.d, r.r)


def test_previous_in_key_matches_a_plain_window_with_a_hot_key(spark):
    import random

    from pyspark.sql import Window

    from shelfstack.operators.ordered import previous_in_key

    random.seed(3)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{i % 17}"  # one key holds two thirds of the rows
        seq = None if i % 11 == 0 else random.randint(0, 5)
        rows.append((key, random.randint(0, 50), seq, i, random.randint(0, 1000)))
    df = spark.createDataFrame(rows, "k string, ts int, seq int, rid int, v int")
    got = previous_in_key(df, ["k"], ["ts", "seq", "rid"], ["v"], num_partitions=7)
    w = Window.partitionBy("k").orderBy("ts", "seq", "rid")
    want = df.select("*", F.lag("v").over(w).alias("prev_v"), F.lag("rid").over(w).isNotNull().alias("has_prev"))
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert got.count() == want.count()


def test_following_min_matches_brute_force_with_a_hot_key(spark):
    import random

    from shelfstack.operators.ordered import following_min

    random.seed(5)
    rows = []
    for i in range(2000):
        key = "hot" if i % 4 else f"k{i % 13}"  # one key holds three quarters of the rows
        value = None if i % 9 == 0 else random.randint(0, 10_000)
        rows.append((key, random.randint(0, 300), i, value))
    df = spark.createDataFrame(rows, "k string, ts int, rid int, v int")
    got = {r.rid: r.m for r in following_min(df, ["k"], ["ts", "rid"], "v", "m", num_partitions=6).collect()}
    by_key: dict[str, list] = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key_rows in by_key.values():
        key_rows.sort(key=lambda r: (r[1], r[2]))
        for i, r in enumerate(key_rows):
            later = [x[3] for x in key_rows[i:] if x[3] is not None]
            assert got[r[2]] == (min(later) if later else None)


def test_overlapping_writers_matches_brute_force_on_a_busy_table(spark):
    import random

    random.seed(11)
    base = dt.datetime(2024, 12, 31, 18)
    rows = []
    for q in range(400):
        table = "hot" if q % 4 else random.choice(["a", "b", None])  # most writes hit one table
        start = base + dt.timedelta(seconds=random.randint(0, 6 * 3600))
        length = dt.timedelta(seconds=random.choice([0, 1, 30, 600, 3600]))
        rows.append((q, table, start, start + length))
    rows.append((1000, "hot", base, base))  # zero-length writes at the same instant
    rows.append((1001, "hot", base, base + dt.timedelta(seconds=5)))
    w = spark.createDataFrame(rows, "query bigint, target_table string, starttime timestamp, endtime timestamp")
    got = sorted(tuple(r) for r in telemetry.overlapping_writers(w).collect())
    brute = sorted(
        (a[0], b[0], a[1], max(a[2], b[2]), min(a[3], b[3])) for a in rows for b in rows
        if a[1] is not None and a[1] == b[1] and a[0] < b[0] and a[2] < b[3] and b[2] < a[3]
    )
    assert got == brute


def test_conform_keeps_only_rows_that_fit_the_declaration(spark):
    from shelfstack.operators.star import conform

    rows = [("1", "Rome", "IT", "Europe", "10.5"), ("x", "Oslo", "NO", "Europe", "1"),
            ("3", "Lima", "P" * 60, "Latin America", "2"), ("4", "Kyiv", "UA", "Europe", None)]
    df = spark.createDataFrame(rows, "warehouse_id string, warehouse_name string, location string, region string, capacity string")
    out = conform(df, "dim_warehouses").collect()
    assert [(r.warehouse_id, r.capacity) for r in out] == [(1, Decimal("10.50"))]


def test_snake_case_columns(spark):
    from shelfstack.operators.silver import snake_case_columns

    df = spark.createDataFrame([(1, 2, 3)], "`Transaction ID` int, `warehouseId` int, `unit-price` int")
    assert snake_case_columns(df).columns == ["transaction_id", "warehouse_id", "unit_price"]


def test_archival_boundaries(spark):
    as_of = "2025-01-01 00:00:00"
    tables = spark.createDataFrame(
        [(1, "public", "old_big", 10240, 5, 0.0, 0.0), (2, "public", "never_small", 10239, 5, 0.0, 0.0),
         (3, "pg_catalog", "sys_big", 99999, 5, 0.0, 0.0), (4, "public", "recent_big", 20000, 5, 0.0, 0.0)],
        "table_id bigint, schema_name string, table_name string, size_mb bigint, tbl_rows bigint, unsorted double, vacuum_sort_benefit double")
    scans = spark.createDataFrame(
        [(9, 1, dt.datetime(2024, 6, 15), dt.datetime(2024, 6, 15, 0, 1)),   # 200 days back: outside the window
         (9, 4, dt.datetime(2024, 12, 20), dt.datetime(2024, 12, 20, 0, 1))],
        "query bigint, tbl bigint, starttime timestamp, endtime timestamp")
    got = telemetry.archival_candidates(tables, scans, as_of).collect()
    assert [(r.table_id, r.last_scan_time, r.days_since_last_scan) for r in got] == [(1, None, None)]


def test_compaction_bounds_files_and_sorts_rows(spark, tmp_path):
    import uuid

    from shelfstack.operators import lifecycle

    rows = [(f"{(i * 7919) % 500:05d}", f"t{i % 3}", i % 2) for i in range(500)]
    df = spark.createDataFrame(rows, "transaction_id string, timestamp_string string, day int")
    df.repartition(10).write.partitionBy("day").parquet(str(tmp_path / "t"))
    name = f"compact_probe_{uuid.uuid4().hex[:6]}"
    lifecycle.register_table(spark, name, str(tmp_path / "t"))
    before = spark.table(name).collect()
    specs = lifecycle.compact_partitions(spark, name, ["transaction_id", "timestamp_string"], str(tmp_path / "new"))
    assert sorted(s["day"] for s in specs) == [0, 1]
    plan = {r.day: r.files for r in lifecycle.compaction_plan(spark, name).collect()}
    assert plan == {0: 1, 1: 1}
    after = spark.table(name)
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, before))
    for day in (0, 1):
        ids = [(r.transaction_id, r.timestamp_string) for r in after.where(F.col("day") == day).collect()]
        assert ids == sorted(ids)


def test_table_swap_keeps_the_previous_table(spark, tmp_path):
    import uuid

    from shelfstack.operators import lifecycle

    old = spark.range(500).withColumn("part", F.col("id") % 5)
    old.write.partitionBy("part").parquet(str(tmp_path / "old"))
    old.where("id < 300").write.partitionBy("part").parquet(str(tmp_path / "new"))
    name = f"swap_probe_{uuid.uuid4().hex[:6]}"
    lifecycle.table_swap(spark, name, str(tmp_path / "old"), f"{name}_previous")
    assert spark.table(name).count() == 500
    lifecycle.table_swap(spark, name, str(tmp_path / "new"), f"{name}_previous")
    assert spark.table(name).count() == 300
    assert spark.table(f"{name}_previous").count() == 500


def test_utc_date_ignores_the_session_time_zone(spark):
    from shelfstack.functions.parsing import utc_date, utc_hour

    df = spark.createDataFrame([(1704074400,)], "s long").select(F.timestamp_seconds("s").alias("ts"))  # 2024-01-01 02:00 UTC
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(utc_date("ts").alias("d"), F.unix_seconds(utc_hour("ts")).alias("h")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.d == dt.date(2024, 1, 1) and row.h == 1704074400
