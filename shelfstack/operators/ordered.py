"""Previous-row lookups per key that stay balanced when one key is huge.

A window partitioned by key sends every row of a key to one task, so a key
holding a third of the rows becomes one straggler.  Here rows are
range-partitioned on (key, order), which splits a hot key across several
tasks; the previous row is taken inside each task, and the first row of a
key in a task gets the last row of that key from the nearest earlier task.
Only one row per (task, key) segment travels in that fix-up step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstack.operators.tables import materialize
from shelfstack.session import new_work_dir


def _laid(df: DataFrame, keys: list[str], order: list[str], n: int) -> DataFrame:
    """Rows with the number of their range, ``_part``, stored once in the shared folder.

    Range boundaries are sampled anew each time a plan runs.  Both halves of a
    lookup must see the same ones, so they read the stored rows.
    """
    laid = df.repartitionByRange(n, *keys, *order).withColumn("_part", F.spark_partition_id())
    return materialize(laid, new_work_dir(df.sparkSession, "ordered"))


def previous_in_key(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry`` and ``has_prev``.

    ``order`` names columns that order rows within a key, ascending with
    NULLs first, and must be a total order (end with a unique column).
    ``prev_<c>`` is the value in the key's previous row; ``has_prev`` is
    false on a key's first row.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = _laid(df, keys, order, n)
    inside = Window.partitionBy("_part", *keys).orderBy(*order)
    with_prev = laid.select(
        "*",
        *[F.lag(c).over(inside).alias(f"_lag_{c}") for c in carry],
        (F.row_number().over(inside) == 1).alias("_first_in_part"),
    )
    # Struct order puts NULLs lowest, matching ascending NULLs-first order.
    segments = laid.groupBy("_part", *keys).agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("_last")
    )
    before = Window.partitionBy(*keys).orderBy("_part")
    carried = segments.select("_part", *keys, F.lag("_last").over(before).alias("_from_before"))
    joined = with_prev.join(carried, ["_part", *keys], "left")
    first = F.col("_first_in_part")
    return joined.select(
        *df.columns,
        *[F.when(first, F.col("_from_before")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in carry],
        F.when(first, F.col("_from_before").isNotNull()).otherwise(F.lit(True)).alias("has_prev"),
    )


def following_min(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the least ``value`` over the current and all later rows of the key.

    Same layout as ``previous_in_key``: a suffix minimum inside each task,
    combined with the least value of the key's segments in later tasks.
    NULL values are ignored.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = _laid(df, keys, order, n)
    # Read backwards, a running minimum takes one step for each row; a frame up to the end would start over for each.
    backwards = [F.col(c).desc_nulls_last() for c in order]
    inside = Window.partitionBy("_part", *keys).orderBy(*backwards).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = laid.withColumn("_local_min", F.min(value).over(inside))
    segments = laid.groupBy("_part", *keys).agg(F.min(value).alias("_seg_min"))
    later = Window.partitionBy(*keys).orderBy("_part").rowsBetween(1, Window.unboundedFollowing)
    carried = segments.select("_part", *keys, F.min("_seg_min").over(later).alias("_later_min"))
    joined = local.join(carried, ["_part", *keys], "left")
    best = F.when(F.col("_later_min").isNull(), F.col("_local_min")).when(
        F.col("_local_min").isNull(), F.col("_later_min")
    ).otherwise(F.least("_local_min", "_later_min"))
    return joined.select(*df.columns, best.alias(out))


def running_count(df: DataFrame, keys: list[str], order: list[str], flag: str, out: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: how many rows of the key with ``flag`` true come strictly before each row.

    Rows are range-partitioned on (key, order); each task counts locally and
    adds the flagged rows of the key in earlier tasks.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = _laid(df, keys, order, n)
    flagged = F.when(F.col(flag), 1).otherwise(0)
    inside = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = laid.withColumn("_local", F.coalesce(F.sum(flagged).over(inside), F.lit(0)))
    segments = laid.groupBy("_part", *keys).agg(F.sum(flagged).alias("_seg"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select("_part", *keys, F.coalesce(F.sum("_seg").over(earlier), F.lit(0)).alias("_offset"))
    return local.join(offsets, ["_part", *keys], "left").select(
        *df.columns, (F.col("_local") + F.col("_offset")).cast("bigint").alias(out)
    )
