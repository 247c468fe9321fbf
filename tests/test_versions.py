"""History of the dimensions: hand-written records, and the stored feed against a plain loop."""

from __future__ import annotations

import datetime as dt
import json

from shelfstack.operators import master, versions
from shelfstack.operators.tables import materialize
from shelfstack.plans import warehouse
from shelfstack.session import new_work_dir
from shelfstack.sources.catalog import MASTER_FEED, read_table


def test_only_changes_start_versions(spark):
    """Made-up suppliers: unchanged, changed, invalid, repeated and returning values, loaded in parts and again."""
    def record(k, day, country, rating=4.5, supplier=5):
        fields = {"supplier_id": supplier, "supplier_name": "Ann", "country": country, "rating": rating, "status": "Active", "created_date": "2020-01-02"}
        return k, "supplier", dt.datetime(2024, 1, day), json.dumps(fields)

    feed = spark.createDataFrame([
        record(1, 1, "Chile"), record(2, 2, " Chile "), record(3, 3, "Peru"), record(4, 3, "PERU"), record(5, 4, "Cuba", rating=9),
        record(6, 5, "PERU", None), record(7, 6, "PERU", None), record(8, 7, "Chile"), record(9, 7, "Chile", supplier=6),
    ], "record_id long, entity string, arrived_at timestamp, payload string")
    records = materialize(master.parse_records(feed), new_work_dir(spark, "records_test"))
    history = new_work_dir(spark, "history_test")
    expected = [(5, 1, 3, "Chile"), (5, 3, 5, "PERU"), (5, 5, 7, "PERU"), (5, 7, None, "Chile"), (6, 7, None, "Chile")]
    for day in (2, 3, 4, 3, 6, 6, 8, 8, 2):
        versions.add_deliveries(records, history, f"2024-01-0{day} 00:00:00")
    rows = versions.read_history(spark, history).orderBy("id", "valid_from").collect()
    assert [(r["id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["country"]) for r in rows] == expected
    assert all(r["is_current"] == (r["valid_to"] is None) and r["supplier_id"] is None for r in rows)


def test_stored_feed(spark, sf_small):
    """The same versions as a plain loop over the valid records finds, and current ones equal to the loaded dimensions."""
    got = warehouse.dimension_history(spark, sf_small)
    parsed = materialize(master.parse_records(read_table(spark, sf_small, MASTER_FEED)), new_work_dir(spark, "records_test"))
    records = versions.counted_records(parsed).collect()
    expected, current = set(), {}
    for r in sorted(records, key=lambda r: r["valid_from"]):
        key, row = (r["entity"], r["id"]), tuple(r[c] for c in versions.COLUMNS)
        if current.get(key) != row:
            expected.add((*key, r["valid_from"], *row))
        current[key] = row
    found = [tuple(r) for r in got.select("entity", "id", "valid_from", *versions.COLUMNS).collect()]
    assert len(found) == len(expected) > len(current) and set(found) == expected
    columns = ["entity", "id", *versions.COLUMNS]
    loaded = {tuple(r) for r in warehouse.load_dimensions(spark, sf_small).select(*columns).collect()}
    assert {tuple(r) for r in got.where("is_current").select(*columns).collect()} == loaded
