"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstack.session import new_work_dir


def components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: ``node`` and ``component``, its smallest node.

    ``links`` has two columns of ids, a and b.  Each round first joins every
    node's larger neighbours, then its smaller ones, to the smallest node it
    knows, until nothing changes; the number of rounds grows with the logarithm
    of the graph's size.  Links are kept in the shared folder between rounds.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")
    current = _stored(links.select("a", "b").where("a <> b"), f"{folder}/0")
    before, step = None, 0
    while True:
        step += 1
        both = current.union(current.select("b", "a"))
        large = _joined_to_least(both, "b > a")
        small = _joined_to_least(large.where("a > b").union(large.where("a < b").select("b", "a")), "b <= a")
        current = _stored(small, f"{folder}/{step}")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    ).distinct()


def _joined_to_least(links: DataFrame, which: str) -> DataFrame:
    """For every node a, link the neighbours b that ``which`` names, and a itself, to the least of a and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = links.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()


def _stored(links: DataFrame, folder: str) -> DataFrame:
    links.distinct().write.parquet(folder)
    return links.sparkSession.read.schema(links.schema).parquet(folder)
