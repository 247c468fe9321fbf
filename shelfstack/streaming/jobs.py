"""Streaming consumers of the change feed.

Each consumer is its own ``StreamingQuery`` with its own checkpoint, so the
operational path (decode, dedupe, alert) and the analytical paths (event
log, state, KPIs) progress independently on one stream.  Runs use
``trigger(availableNow=True)``: everything available is processed, then the
query stops; a rerun resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstack.operators import lifecycle
from shelfstack.session import is_directory
from shelfstack.streaming import cdc, domain
from shelfstack.streaming.sinks import declare_table, latest_by_batch, read_batches, read_latest, read_table, upsert_batch, write_batch

# Redeliveries of an event arrive within this delay of its first copy.
REDELIVERY_WINDOW = "15 minutes"
REDELIVERY_MINUTES = 15
# Events may arrive this late in event time and still count in the KPIs.
KPI_LATENESS = "6 hours"


def read_feed_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The raw change feed as a stream of (record_id, shard, arrival_ts, payload)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.parquet(path)
    # A single stored file: watch its folder for files of that name only.
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def operational_consumer(raw_stream: DataFrame, out: str, checkpoint: str, warehouses: DataFrame):
    """Decode, reject, deduplicate and alert, one idempotent step per micro-batch.

    Tables under ``out``: ``events`` (decoded, redeliveries kept),
    ``rejects``, ``deduped`` (first copy of each event) and ``alerts``.
    A redelivery is recognised against the batch itself and against first
    copies that arrived within the redelivery window before it; older state
    expires, and event-time lateness never drops an original event.
    """
    spark = raw_stream.sparkSession
    paths = {k: f"{out}/{k}" for k in ("events", "rejects", "deduped", "alerts")}

    def step(batch: DataFrame, batch_id: int) -> None:
        decoded = cdc.decode_with_reason(batch).persist()
        try:
            valid = decoded.where(F.col("reason").isNull()).select(*cdc.EVENT_COLUMNS)
            write_batch(valid, paths["events"], batch_id)
            write_batch(
                decoded.where(F.col("reason").isNotNull()).select("record_id", "arrival_ts", "payload", "reason"),
                paths["rejects"], batch_id,
            )
            firsts = cdc.first_copies(valid).join(
                valid.select("record_id", "arrival_ts"), "record_id", "inner"
            )
            seen = read_batches(spark, paths["deduped"], before=batch_id)
            if seen is not None:
                oldest = valid.agg(F.min("arrival_ts")).first()[0]
                if oldest is not None:
                    recent = seen.where(
                        F.col("arrival_ts") >= F.lit(oldest) - F.expr(f"INTERVAL {REDELIVERY_MINUTES} MINUTES")
                    ).select(*cdc.EVENT_IDENTITY)
                    firsts = firsts.join(recent, [firsts[c].eqNullSafe(recent[c]) for c in cdc.EVENT_IDENTITY], "left_anti")
            firsts = firsts.select("record_id", "arrival_ts", *cdc.EVENT_IDENTITY).persist()
            write_batch(firsts, paths["deduped"], batch_id)
            write_batch(cdc.low_stock_alerts(firsts, warehouses), paths["alerts"], batch_id)
            firsts.unpersist()
        finally:
            decoded.unpersist()

    return (
        raw_stream.writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def event_log_consumer(raw_stream: DataFrame, out: str, checkpoint: str):
    """Append every decoded event to a log partitioned by event date.

    The file sink commits each batch in its own log, so a restart never
    writes a record twice.
    """
    events = cdc.with_event_date(cdc.decode_cdc(raw_stream))
    return (
        events.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("compression", "zstd")
        .partitionBy("event_date")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out)
    )


def read_event_log(spark: SparkSession, out: str) -> DataFrame:
    """All events of the log; none if the feed had no valid ones."""
    columns = "record_id long, arrival_ts timestamp, op string, sku string, wh int, qty int, ts timestamp, seq long, event_date date"
    return spark.read.schema(columns).parquet(out)


def state_consumer(raw_stream: DataFrame, out: str, checkpoint: str):
    """Keep each key's winning event in the state store; upsert changed keys.

    The streaming aggregation emits only keys changed by a batch (update
    mode).  Tombstones are kept as DELETE winners.  The winner is a maximum,
    so replaying a batch or reading all batches gives the same state.
    """
    events = cdc.decode_cdc(raw_stream)
    winners = events.groupBy(*cdc.KEY).agg(
        F.max_by(F.struct("op", "qty", "ts", "seq", "record_id"), F.struct("ts", "seq", "record_id")).alias("e")
    ).select(*cdc.KEY, "e.op", "e.qty", "e.ts", "e.seq", "e.record_id")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, out, batch_id, cdc.KEY)

    return (
        winners.writeStream.foreachBatch(upsert)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_state(spark: SparkSession, out: str) -> DataFrame:
    """Current stock per key from the state table (tombstones hidden)."""
    return cdc.current_state(read_latest(spark, out, cdc.KEY))


def read_events_stream(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a batch-partitioned event table as a stream."""
    return spark.readStream.schema(read_table(spark, path).schema).parquet(path)


def kpi_consumer(events: DataFrame, out: str, checkpoint: str, size: str):
    """Tumbling-window KPIs per warehouse over distinct events, tolerating events up to 6 hours late.

    Update mode emits the windows a batch changed; the table keeps each
    window's latest value, so windows still open when the stream stops are
    included.
    """
    kpis = cdc.windowed_kpis(events.withWatermark("ts", KPI_LATENESS), size)
    declare_table(events.sparkSession, out, kpis.schema)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, out, batch_id, ["window_start", "wh"])

    return (
        kpis.writeStream.foreachBatch(upsert)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_kpis(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, ["window_start", "wh"])


def read_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Any stored table's files as a stream of its rows."""
    return read_feed_stream(spark, path)


def _upsert_aggregate(agg: DataFrame, out: str, checkpoint: str, keys: list[str]):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, out, batch_id, keys)

    return (
        agg.writeStream.foreachBatch(upsert)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def fulfillment_consumer(events: DataFrame, out: str, checkpoint: str):
    """Per-order stage times as a streaming aggregation; changed orders are upserted."""
    return _upsert_aggregate(domain.order_stage_times(events), out, checkpoint, ["order_id"])


def read_fulfillment(spark: SparkSession, out: str) -> DataFrame:
    return domain.stage_durations(read_latest(spark, out, ["order_id"]))


def movements_consumer(typed: DataFrame, out: str, checkpoint: str):
    """Latest version per transaction as a streaming aggregation."""
    return _upsert_aggregate(domain.latest_versions(typed), out, checkpoint, ["transaction_id"])


def read_movements(spark: SparkSession, out: str) -> DataFrame:
    return domain.movement_totals(read_latest(spark, out, ["transaction_id"]))


def keep_movements(spark: SparkSession, out: str, stream: str, as_of: str, days: int) -> DataFrame:
    """Store the counted movements by event date at ``stream``, without those past their retention, and read them back."""
    dated = domain.counted_movements(read_latest(spark, out, ["transaction_id"])).where("transaction_timestamp is not null")
    lifecycle.apply_retention(dated, "transaction_timestamp", stream, as_of, days)
    return spark.read.schema(dated.withColumn("event_date", F.current_date()).schema).parquet(stream)


def deliveries_consumer(events: DataFrame, out: str, checkpoint: str):
    """Store each batch's delivery events, then re-match only the deliveries it touched.

    A delivery's match can only improve as events arrive, so the newest
    match per delivery is the answer; replays overwrite their own batch.
    """
    spark = events.sparkSession
    stored, matches = f"{out}/events", f"{out}/matches"

    def step(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, stored, batch_id)
        touched = batch.select("delivery_id").distinct()
        history = read_batches(spark, stored).where(F.col("batch_id") <= batch_id).drop("batch_id")
        relevant = history.join(touched, "delivery_id", "left_semi")
        write_batch(domain.match_deliveries(relevant), matches, batch_id)

    return (
        events.writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def delivery_progress_consumer(events: DataFrame, out: str, checkpoint: str, as_of: str):
    """Each delivery's first shipment and whether it was received, as a streaming aggregation."""
    return _upsert_aggregate(domain.delivery_progress(events, as_of), out, checkpoint, ["delivery_id"])


def read_matches(spark: SparkSession, out: str) -> DataFrame:
    return latest_by_batch(read_batches(spark, f"{out}/matches"), ["delivery_id"])
