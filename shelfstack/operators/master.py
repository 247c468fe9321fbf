"""Master data: raw JSON records to the warehouse, product and supplier dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstack.functions.parsing import holds_one_object
from shelfstack.operators.star import DIMENSION_SHAPES

# The dimension that each kind of record feeds, and its id.
ENTITIES = {
    "warehouse": ("dim_warehouses", "warehouse_id"),
    "product": ("dim_products", "product_id"),
    "supplier": ("dim_suppliers", "supplier_id"),
}


def parse_records(feed: DataFrame) -> DataFrame:
    """Type every record and tell in ``is_valid`` whether it fits its dimension.

    Field names match whatever their case, spaces, underscores and hyphens.
    Text is trimmed and blank text is NULL.  A record is invalid if its payload
    is no JSON object, a value can't be read, is missing or too long, or a
    rating is not between 0 and 5.
    """
    entries = F.map_entries(F.when(holds_one_object("payload"), F.from_json("payload", "map<string,string>")))
    named = F.transform(entries, lambda e: F.struct(
        F.lower(F.regexp_replace(e["key"], "[ _-]", "")).alias("name"), F.nullif(F.trim(e["value"]), F.lit("")).alias("value")
    ))
    shapes = {c: kind for shape in DIMENSION_SHAPES.values() for c, kind, _, _ in shape}
    texts = feed.withColumn("_fields", named).select(
        "record_id", "entity", "arrived_at", "payload",
        *[_value(c).alias(f"_{c}") for c in shapes],
    )
    typed = texts.withColumns({c: _typed(f"_{c}", kind) for c, kind in shapes.items()})
    valid = F.lit(False)
    for entity, (table, _) in ENTITIES.items():
        valid = F.when(F.col("entity") == entity, _fits(table)).otherwise(valid)
    return typed.withColumn("is_valid", F.coalesce(valid, F.lit(False))).drop(*[f"_{c}" for c in shapes])


def _value(column: str) -> Column:
    """Text of the field that stands for a column."""
    name = column.replace("_", "")
    return F.get(F.filter("_fields", lambda field: field["name"] == name), F.lit(0))["value"]


def _typed(text: str, kind: str) -> Column:
    value = F.col(text)
    if kind == "date":
        value = F.when(value.rlike(r"^\d{4}-\d{2}-\d{2}$"), value)
    return value.try_cast(kind)


def _fits(table: str) -> Column:
    fits = F.lit(True)
    for c, _, nullable, longest in DIMENSION_SHAPES[table]:
        fits &= F.col(c).isNotNull() | (F.lit(nullable) & F.col(f"_{c}").isNull())
        if longest is not None:
            fits &= F.length(c) <= longest
        if c == "rating":
            fits &= F.col("_rating").isNull() | F.col("_rating").try_cast("decimal(38,18)").between(0, 5)
    return fits


def latest_valid(records: DataFrame, entity: str) -> DataFrame:
    """A dimension's rows: for each id the valid record that arrived last."""
    table, key = ENTITIES[entity]
    columns = [c for c, *_ in DIMENSION_SHAPES[table]]
    newest = F.max_by(F.struct(*columns), F.struct("arrived_at", "record_id")).alias("row")
    own = records.where(F.col("is_valid") & (F.col("entity") == entity))
    return own.groupBy(F.col(key).alias("_id")).agg(newest).select("row.*")
