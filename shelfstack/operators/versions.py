"""Every past version of the dimensions' rows, with its period of validity.

The stored history only has the start of each version, so a load adds rows and
never changes earlier ones; a version ends where the next one of its id starts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstack.operators.master import ENTITIES
from shelfstack.operators.star import DIMENSION_SHAPES
from shelfstack.streaming.sinks import BATCH_COLUMN, declare_table, read_table, write_batch

COLUMNS = [
    "warehouse_name", "location", "region", "capacity", "sku", "product_category", "subcategory", "brand", "supplier_id",
    "supplier_name", "country", "rating", "status", "created_date",
]


def _for_entity(column_of: dict[str, str]) -> Column:
    """The column that each kind of record has for a purpose; NULL for the others."""
    chosen = F.lit(None)
    for entity, column in column_of.items():
        chosen = F.when(F.col("entity") == entity, F.col(column)).otherwise(chosen)
    return chosen


def counted_records(records: DataFrame) -> DataFrame:
    """Valid records as entity, id, valid_from and COLUMNS; of several for an id in one delivery, the last one.

    The records with the same ``arrived_at`` are one delivery.
    """
    own = {
        c: {e: c for e, (table, key) in ENTITIES.items() if c != key and c in [name for name, *_ in DIMENSION_SHAPES[table]]}
        for c in COLUMNS
    }
    rows = records.where("is_valid").select(
        "entity", _for_entity({e: key for e, (_, key) in ENTITIES.items()}).alias("id"), F.col("arrived_at").alias("valid_from"), "record_id",
        F.struct(*[_for_entity(own[c]).alias(c) for c in COLUMNS]).alias("row"),
    )
    return rows.groupBy("entity", "id", "valid_from").agg(F.max_by("row", "record_id").alias("row")).select("entity", "id", "valid_from", "row.*")


def add_deliveries(records: DataFrame, history: str, until: str) -> None:
    """Add the versions that deliveries up to ``until`` start to the history at that path.

    Only deliveries since the last load that found changes are looked at, against
    each id's stored current version.  A load is a partition named by ``until``:
    repeating it, also after a stop, replaces what it wrote.  Deliveries are
    loaded in the order in which they arrived.  ``records`` are read more than once,
    so they should be a stored table.
    """
    spark = records.sparkSession
    load = int(dt.datetime.fromisoformat(until).replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    arrived = F.unix_micros("valid_from")
    counted = counted_records(records)
    declare_table(spark, history, counted.schema)
    stored = read_table(spark, history).where(F.col(BATCH_COLUMN) < load)
    last = stored.agg(F.max(BATCH_COLUMN)).first()[0]
    new = counted.where(arrived <= load)
    if last is not None:
        new = new.where(arrived > last)
    row = F.struct(*COLUMNS)
    current = stored.groupBy("entity", "id").agg(F.max("valid_from").alias("valid_from"), F.max_by(row, "valid_from").alias("row"))
    both = new.select("entity", "id", "valid_from", row.alias("row"), F.lit(True).alias("is_new")).unionByName(
        current.withColumn("is_new", F.lit(False))
    )
    before = F.lag("row").over(Window.partitionBy("entity", "id").orderBy("valid_from"))
    starts = both.withColumn("before", before).where("is_new and not row <=> before")
    write_batch(starts.select("entity", "id", "valid_from", "row.*"), history, load)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """All versions; an id's periods neither overlap nor leave gaps, and the last one is open."""
    of_id = Window.partitionBy("entity", "id").orderBy("valid_from")
    versions = read_table(spark, history).withColumn("valid_to", F.lead("valid_from").over(of_id))
    return versions.select("entity", "id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *COLUMNS)
