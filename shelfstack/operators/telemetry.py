"""Storage and query-log analytics over telemetry tables.

The inputs are ordinary tables of disk usage, table statistics, scans,
queries and query text, so the same checks run on any engine's logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstack.functions.parsing import minutes_between, utc_date
from shelfstack.operators.ordered import following_min, running_count

# Catalog schemas that never hold user tables.
SYSTEM_SCHEMAS = ["pg_catalog", "information_schema"]
# Table-name fragments of temporary and work tables (matched case-insensitively).
TEMP_NAME_FRAGMENTS = ["temp", "worktable", "internal"]
# Error text of a serialization conflict (matched case-insensitively).
CONFLICT_PATTERN = "%serializ%"


def ratio_half_up(num: F.Column, den: F.Column, scale: int = 2) -> F.Column:
    """``num / den`` rounded half up to ``scale`` decimals, exactly, as DOUBLE.

    The rounding is done in integer arithmetic, so no earlier rounding of the
    quotient can move a value across a half-way point.  Non-negative inputs.
    """
    k = 10**scale
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    whole = F.floor((n * F.lit(2 * k) + d) / (d * F.lit(2))).cast("decimal(38,0)")
    exact = F.when((whole * d * 2 - d) <= n * F.lit(2 * k), whole).otherwise(whole - 1)
    return (exact / F.lit(k)).cast("double")


def disk_usage(disks: DataFrame) -> DataFrame:
    """Used share of each disk, fullest first; NULL for a zero capacity."""
    pct = F.when(F.col("capacity") != 0, ratio_half_up(F.col("used") * 100, F.col("capacity")))
    return disks.select("node", "diskno", "used", "capacity", pct.alias("percent_used")).orderBy(
        F.col("percent_used").desc_nulls_last(), "node", "diskno"
    )


def user_tables(tables: DataFrame) -> DataFrame:
    return tables.where(~F.col("schema_name").isin(*SYSTEM_SCHEMAS))


def largest_tables(tables: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest user tables, in MB and GB."""
    size_gb = ratio_half_up(F.col("size_mb"), F.lit(1024))
    return (
        user_tables(tables)
        .orderBy(F.col("size_mb").desc(), "table_id")
        .limit(k)
        .select("table_id", "schema_name", "table_name", "size_mb", size_gb.alias("size_gb"), "tbl_rows")
    )


def compaction_candidates(tables: DataFrame, unsorted_pct: float = 5.0) -> DataFrame:
    """Tables more than ``unsorted_pct`` percent unsorted, highest sort benefit first."""
    return (
        tables.where(F.col("unsorted") > unsorted_pct)
        .select("table_id", "schema_name", "table_name", "unsorted", "vacuum_sort_benefit")
        .orderBy(F.col("vacuum_sort_benefit").desc_nulls_last(), "table_id")
    )


def temp_bloat(tables: DataFrame) -> DataFrame:
    """Non-empty temporary and work tables, largest first."""
    name_matches = F.lit(False)
    for frag in TEMP_NAME_FRAGMENTS:
        name_matches = name_matches | F.col("table_name").ilike(f"%{frag}%")
    return (
        tables.where((F.col("tbl_rows") > 0) & name_matches)
        .select("table_id", "schema_name", "table_name", "tbl_rows", "size_mb", "unsorted")
        .orderBy(F.col("size_mb").desc(), "table_id")
    )


def archival_candidates(
    tables: DataFrame,
    scans: DataFrame,
    as_of: str,
    window_days: int = 180,
    idle_days: int = 60,
    min_gb: float = 10.0,
    k: int = 20,
) -> DataFrame:
    """Big user tables not scanned for ``idle_days``, measured over a scan window.

    Scans are reduced to one last-scan time per table before the join, so the
    scan log is never joined row by row.
    """
    as_of_ts = F.lit(as_of).cast("timestamp")
    last_scan = (
        scans.where(F.col("starttime") >= as_of_ts - F.make_dt_interval(days=F.lit(window_days)))
        .groupBy(F.col("tbl").alias("table_id"))
        .agg(F.max("endtime").alias("last_scan_time"))
    )
    size_gb = F.col("size_mb").cast("double") / F.lit(1024.0)
    return (
        user_tables(tables)
        .withColumn("size_gb", size_gb)
        .where(F.col("size_gb") >= min_gb)
        .join(last_scan, "table_id", "left")
        .where(
            F.col("last_scan_time").isNull()
            | (F.col("last_scan_time") < as_of_ts - F.make_dt_interval(days=F.lit(idle_days)))
        )
        .select(
            "table_id", "schema_name", "table_name", "size_gb", "tbl_rows", "last_scan_time",
            F.datediff(utc_date(as_of_ts), utc_date("last_scan_time")).alias("days_since_last_scan"),
        )
        .orderBy(F.col("last_scan_time").asc_nulls_first(), F.col("size_gb").desc(), "table_id")
        .limit(k)
    )


def conflict_errors(queries: DataFrame, as_of: str, hours: int = 6, text_chars: int = 200) -> DataFrame:
    """Queries started in the last ``hours`` that failed on a serialization conflict."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    return (
        queries.where(
            (F.col("starttime") >= as_of_ts - F.make_dt_interval(hours=F.lit(hours)))
            & F.col("err_reason").ilike(CONFLICT_PATTERN)
        )
        .select("query", "starttime", "endtime", "usename", F.left("err_reason", F.lit(text_chars)).alias("err_reason"))
        .orderBy(F.col("starttime").desc(), "query")
    )


def reassemble_text(chunks: DataFrame) -> DataFrame:
    """Each query's full text: its chunks in sequence order, repeats used once."""
    parts = chunks.dropDuplicates(["query", "sequence"])
    return parts.groupBy("query").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("sequence", "text"))), lambda x: x["text"]),
            "",
        ).alias("full_sql"),
        F.count(F.lit(1)).alias("n_chunks"),
    )


def recent_error_count(queries: DataFrame, as_of: str, minutes: int = 30) -> DataFrame:
    """Serialization errors that ended within the last ``minutes`` (strictly after the start)."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    return queries.where(
        F.col("err_reason").ilike(CONFLICT_PATTERN)
        & (F.col("endtime") > as_of_ts - F.make_dt_interval(mins=F.lit(minutes)))
        & (F.col("endtime") <= as_of_ts)
    ).agg(F.count(F.lit(1)).alias("n_errors"))


def overlapping_writers(writes: DataFrame) -> DataFrame:
    """Pairs of writers of the same table whose intervals overlap (touching ends do not).

    Of two overlapping writers, the one later in (start, query) order starts
    inside the other's interval.  Each writer gets its position in that
    order and the number of the table's writers starting before its end;
    the writers between the two positions are exactly those starting inside
    its interval, and only they are joined to it.  The work is proportional
    to the pairs found, never to all pairs of a table's writers, and the
    positions are computed without sending a busy table to one task.
    """
    w = writes.where(F.col("target_table").isNotNull() & (F.col("starttime") <= F.col("endtime"))).select(
        "query", "target_table", "starttime", "endtime"
    )
    # Writers sort by start; the probe of a writer's end sorts before writers starting at that instant.
    rows = w.select("target_table", F.col("starttime").alias("t"), F.lit(1).alias("kind"), "query",
                    F.lit(True).alias("is_writer"))
    probes = w.select("target_table", F.col("endtime").alias("t"), F.lit(0).alias("kind"), "query",
                      F.lit(False).alias("is_writer"))
    counted = running_count(rows.unionByName(probes), ["target_table"], ["t", "kind", "query"], "is_writer", "pos")
    position = counted.where("is_writer").select("target_table", "query", "pos")
    end_rank = counted.where(~F.col("is_writer")).select("target_table", "query", F.col("pos").alias("end_pos"))
    ranked = w.join(position, ["target_table", "query"]).join(end_rank, ["target_table", "query"])
    candidates = ranked.where(F.col("end_pos") > F.col("pos") + 1).select(
        "target_table", F.col("query").alias("q1"), F.col("starttime").alias("s1"), F.col("endtime").alias("e1"),
        F.explode(F.sequence(F.col("pos") + 1, F.col("end_pos") - 1)).alias("pos"),
    )
    other = ranked.select("target_table", "pos", F.col("query").alias("q2"), F.col("starttime").alias("s2"),
                          F.col("endtime").alias("e2"))
    pairs = candidates.join(other, ["target_table", "pos"]).where(
        (F.col("s1") < F.col("e2")) & (F.col("s2") < F.col("e1")) & (F.col("q1") != F.col("q2"))
    )
    return pairs.select(
        F.least("q1", "q2").alias("query_a"),
        F.greatest("q1", "q2").alias("query_b"),
        "target_table",
        F.greatest("s1", "s2").alias("overlap_start"),
        F.least("e1", "e2").alias("overlap_end"),
    )


def conflict_reruns(queries: DataFrame) -> DataFrame:
    """Each load that a serialization conflict failed, with the first successful rerun after it.

    A rerun is by the same user into the same table.  It is found by one pass
    over the loads in order of time, which a busy table doesn't send to one task.
    """
    loads = queries.where("target_table is not null").select(
        "query", "userid", "usename", "target_table", "endtime", (F.col("status") == "success").alias("worked"), "starttime",
        F.coalesce(F.col("err_reason").ilike("%serializ%"), F.lit(False)).alias("failed"),
    ).where("worked or failed")
    # A failed load looks from its end on; a rerun that starts at this very time counts.
    timed = loads.withColumns({
        "at": F.when(F.col("failed"), F.col("endtime")).otherwise(F.col("starttime")),
        "rerun": F.when(~F.col("failed"), F.struct("starttime", "query", "endtime")),
        "follows": ~F.col("failed"),
    })
    found = following_min(timed, ["userid", "target_table"], ["at", "follows", "query"], "rerun", "next").where("failed")
    return found.select(
        "query", "usename", "target_table", F.col("endtime").alias("failed_at"), F.col("next.query").alias("rerun_query"),
        F.col("next.endtime").alias("recovered_at"), minutes_between("next.endtime", "endtime").alias("stale_minutes"),
    )
