"""Change events: decoding, deduplication, state, alerts and windowed KPIs.

Every function here is a DataFrame transform.  The stateless ones work on a
batch or a streaming DataFrame alike; the stateful ones are run on streams by
``shelfstack.streaming.jobs`` with checkpoints and idempotent sinks, and the
batch forms here define the results those streams must reach.

Events are keyed by (warehouse, lower-cased SKU).  ``qty`` is the absolute
stock level after the change.  A key's winning event is the greatest by
event time, then ``seq`` (NULL lowest), then stream offset, whatever the
arrival order, so a late UPDATE stamped before a DELETE never revives a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstack.functions.parsing import holds_one_object, utc_date
from shelfstack.operators.ordered import previous_in_key
from shelfstack.session import broadcast_if_small

# Valid change operations.
OPERATIONS = ["INSERT", "UPDATE", "DELETE"]
# Reorder level of every key and the largest allowed jump between levels.
REORDER_LEVEL = 10
MAX_JUMP = 100

KEY = ["wh", "sku"]
EVENT_COLUMNS = ["record_id", "arrival_ts", "op", "sku", "wh", "qty", "ts", "seq"]

_PAYLOAD_AS_TEXT = "op string, sku string, wh string, qty string, ts string, seq string, _corrupt string"
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def _parsed(raw: DataFrame) -> DataFrame:
    """Payload fields as text, plus the two typed readings validation needs."""
    text = F.from_json("payload", _PAYLOAD_AS_TEXT, {"columnNameOfCorruptRecord": "_corrupt"})
    wh_number = F.from_json("payload", "wh bigint")
    return raw.select(
        "record_id", "arrival_ts", "payload", text.alias("p"), wh_number["wh"].alias("_wh_number"), holds_one_object("payload").alias("_alone"),
    )


def _decoded_columns() -> dict[str, Column]:
    p = F.col("p")
    op = F.upper(F.trim(p["op"]))
    qty_text = p["qty"]
    qty = F.when(qty_text.rlike(r"^[0-9]+$"), qty_text.try_cast("int"))
    seq_text = p["seq"]
    return {
        "is_object": F.col("_alone") & p.isNotNull() & p["_corrupt"].isNull(),
        "op": op,
        "op_ok": op.isin(*OPERATIONS),
        "wh": F.col("_wh_number").try_cast("int"),
        "sku_trimmed": F.trim(p["sku"]),
        "ts": F.when(p["ts"].rlike(_ISO_INSTANT), p["ts"].try_cast("timestamp")),
        "qty": qty,
        "seq": F.when(seq_text.rlike(r"^-?[0-9]+$"), seq_text.try_cast("bigint")),
    }


def _with_reason(raw: DataFrame) -> DataFrame:
    c = _decoded_columns()
    needs_qty = c["op"].isin("INSERT", "UPDATE")
    reason = (
        F.when(~c["is_object"], F.lit("malformed"))
        .when(~F.coalesce(c["op_ok"], F.lit(False)), F.lit("bad_op"))
        .when(c["wh"].isNull(), F.lit("missing_wh"))
        .when(c["sku_trimmed"].isNull() | (c["sku_trimmed"] == ""), F.lit("missing_sku"))
        .when(c["ts"].isNull(), F.lit("bad_ts"))
        .when(needs_qty & c["qty"].isNull(), F.lit("missing_qty"))
    )
    return _parsed(raw).select(
        "record_id",
        "arrival_ts",
        "payload",
        c["op"].alias("op"),
        F.lower(c["sku_trimmed"]).alias("sku"),
        c["wh"].alias("wh"),
        F.when(c["op"] != "DELETE", c["qty"]).alias("qty"),
        c["ts"].alias("ts"),
        c["seq"].alias("seq"),
        reason.alias("reason"),
    )


def decode_cdc(raw: DataFrame) -> DataFrame:
    """Valid events, standardised: op upper case, sku trimmed and lower-cased.

    ``qty`` is NULL on DELETE even if sent.  Redelivered copies are kept.
    """
    return _with_reason(raw).where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def cdc_rejects(raw: DataFrame) -> DataFrame:
    """Records that fail decoding, with the first failed check as ``reason``."""
    return _with_reason(raw).where(F.col("reason").isNotNull()).select(
        "record_id", "arrival_ts", "payload", "reason"
    )


def decode_with_reason(raw: DataFrame) -> DataFrame:
    """Every record once: decoded fields and a NULL or failing ``reason``."""
    return _with_reason(raw)


EVENT_IDENTITY = ["op", "sku", "wh", "qty", "ts", "seq"]


def first_copies(events: DataFrame) -> DataFrame:
    """One row per distinct event (NULL equal to NULL): the smallest record_id.

    Grouping keys treat NULLs as equal, and the minimum is taken with a
    partial aggregation before the shuffle, so a hot event is reduced map-side.
    """
    return events.groupBy(*EVENT_IDENTITY).agg(F.min("record_id").alias("record_id")).select(
        "record_id", *EVENT_IDENTITY
    )


def _winner_order() -> Column:
    return F.struct("ts", "seq", "record_id")


def latest_per_key(events: DataFrame) -> DataFrame:
    """Each key's winning event (greatest ts, then seq with NULL lowest, then offset)."""
    w = F.max_by(F.struct("op", "qty", "ts", "seq", "record_id"), _winner_order())
    return events.groupBy(*KEY).agg(w.alias("e")).select(
        *KEY, "e.op", "e.qty", "e.ts", "e.seq", "e.record_id"
    )


def current_state(events: DataFrame) -> DataFrame:
    """Stock per key whose winning event is an INSERT or UPDATE."""
    return latest_per_key(events).where(F.col("op") != "DELETE").select("wh", "sku", "qty", "ts", "seq")


def state_as_of(log: DataFrame, until: str) -> DataFrame:
    """Stock per key as it stood at ``until``, replayed from the event log."""
    return current_state(log.where(F.col("ts") <= F.lit(until).cast("timestamp")))


def surviving_records(log: DataFrame, as_of: str, tombstone_days: int = 1) -> DataFrame:
    """Latest record per key; tombstones older than ``tombstone_days`` are dropped."""
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(days=F.lit(tombstone_days))
    return latest_per_key(log).where((F.col("op") != "DELETE") | (F.col("ts") >= cutoff))


def compact_changelog(log: DataFrame, as_of: str, tombstone_days: int = 1) -> DataFrame:
    """The surviving records, with deletions as rows without a quantity."""
    deleted = F.col("op") == "DELETE"
    return surviving_records(log, as_of, tombstone_days).select(
        "wh", "sku", F.when(~deleted, F.col("qty")).alias("qty"), "ts", "seq", "record_id",
        deleted.alias("is_deleted"),
    )


def collapse_batches(events: DataFrame, batch: Column | None = None) -> DataFrame:
    """The last change per key in each arrival batch, with the batch's event count.

    The default batch is the UTC hour of arrival.
    """
    from shelfstack.functions.parsing import utc_hour

    batch = batch if batch is not None else utc_hour("arrival_ts")
    return (
        events.withColumn("batch_hour", batch)
        .groupBy("batch_hour", *KEY)
        .agg(
            F.max_by(F.struct("op", "qty", "ts", "seq"), _winner_order()).alias("e"),
            F.count(F.lit(1)).alias("n_events"),
        )
        .select("batch_hour", *KEY, "e.op", "e.qty", "e.ts", "e.seq", "n_events")
    )


def low_stock_alerts(events: DataFrame, warehouses: DataFrame, level: int = REORDER_LEVEL) -> DataFrame:
    """One alert per INSERT/UPDATE that leaves stock strictly below ``level``.

    Works on a stream: the warehouse dimension is a static, size-checked
    broadcast side; unknown warehouses still raise an alert.
    """
    wh = warehouses.select(F.col("warehouse_id").alias("wh"), "warehouse_name", "region")
    return (
        events.where(F.col("op").isin("INSERT", "UPDATE") & (F.col("qty") < level))
        .join(broadcast_if_small(wh), "wh", "left")
        .select(
            "record_id", "wh", "sku", "qty", "ts",
            F.lit(level).alias("threshold"), F.lit("LOW_STOCK").alias("alert_type"),
            "warehouse_name", "region",
        )
    )


def anomaly_alerts(events: DataFrame, max_jump: int = MAX_JUMP) -> DataFrame:
    """INSERT/UPDATE events whose level moves more than ``max_jump`` from the key's previous event.

    Defined on event-time order per key (ts, then seq NULL first, then
    offset); a preceding DELETE resets the comparison.  The previous event is
    found without sending a whole key to one task.
    """
    with_prev = previous_in_key(events, KEY, ["ts", "seq", "record_id"], ["op", "qty"])
    jump = F.col("qty") - F.col("prev_qty")
    return with_prev.where(
        F.col("op").isin("INSERT", "UPDATE")
        & F.col("has_prev")
        & (F.col("prev_op") != "DELETE")
        & (F.abs(jump) > max_jump)
    ).select("record_id", "wh", "sku", "ts", "prev_qty", "qty", jump.cast("int").alias("jump"))


def kpi_columns() -> list[Column]:
    op = F.col("op")
    return [
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(op == "INSERT").alias("n_insert"),
        F.count_if(op == "UPDATE").alias("n_update"),
        F.count_if(op == "DELETE").alias("n_delete"),
        F.coalesce(F.sum(F.when(op.isin("INSERT", "UPDATE"), F.col("qty").cast("bigint"))), F.lit(0)).cast("bigint").alias("qty_total"),
    ]


def windowed_kpis(events: DataFrame, size: str) -> DataFrame:
    """Tumbling-window KPIs per warehouse: events by operation and quantity total."""
    return (
        events.groupBy(F.window("ts", size).alias("w"), "wh")
        .agg(*kpi_columns())
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "wh",
            "n_events", "n_insert", "n_update", "n_delete", "qty_total",
        )
    )


def with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", utc_date("ts"))


def stock_by_category(state: DataFrame, products: DataFrame, warehouses: DataFrame, level: int = REORDER_LEVEL) -> DataFrame:
    """Live stock per warehouse and product category; unmatched SKUs fall in NULL."""
    pr = products.select(F.lower("sku").alias("sku"), "product_category").dropDuplicates(["sku"])
    wh = warehouses.select(F.col("warehouse_id").alias("wh"), "region")
    return (
        state.join(broadcast_if_small(pr), "sku", "left")
        .groupBy("wh", "product_category")
        .agg(
            F.count(F.lit(1)).alias("n_skus"),
            F.sum(F.col("qty").cast("bigint")).alias("total_qty"),
            F.count_if(F.col("qty") < level).alias("low_stock_skus"),
        )
        .join(broadcast_if_small(wh), "wh", "left")
        .select("wh", "region", "product_category", "n_skus", "total_qty", "low_stock_skus")
    )


def closing_levels(events: DataFrame, products: DataFrame) -> DataFrame:
    """Closing stock that the day's last event of a key sets, for every product with its SKU.

    Events carry absolute levels, so they set stock and never add to it.  A day
    that ends with a DELETE has no level.
    """
    last = events.groupBy(*KEY, utc_date("ts").alias("snapshot_date")).agg(
        F.max_by(F.struct("op", "qty"), _winner_order()).alias("e")
    )
    pr = products.select(F.lower("sku").alias("sku"), "product_id")
    return last.where("e.op <> 'DELETE'").join(broadcast_if_small(pr), "sku").select(
        "snapshot_date", F.col("wh").alias("warehouse_id"), "product_id", F.col("e.qty").alias("level")
    )
