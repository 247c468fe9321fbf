"""Nearest neighbours by cosine through vantage-point trees, one for each shard.

Vectors are scaled to length one, where the largest cosine is the least distance.
A tree splits vectors by their distance to a vantage point; by the triangle
inequality, a query's own distance to the point bounds how near anything on
either side can be.  ``factor`` stretches these bounds: 1 is exact, more skips
more of the tree and may miss neighbours.

A tree over a bounded sample splits the space into regions, and regions into
shards of bounded size.  A query first searches its own region, and then only
those others whose bound is below the distances it has found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstack.session import new_work_dir

#: Vectors from which regions are made, at most; every vector is then assigned to one.
SAMPLE = 4096
#: Vectors of a region while there are few; and the most components of a shard, of which a larger region has several.
REGION_ROWS = 4096
SHARD_VALUES = 8 << 20
#: Queries that search a shard together.
BLOCK_ROWS = 10_000
LEAF_ROWS = 256
#: Cosines that are computed at a time.
PAIRS = 4 << 20
#: Rounding of distances and cosines, which must never hide a neighbour.
SLACK = 1e-6


class Tree:
    """A balanced vantage-point tree; its leaves are numbered from left to right."""

    def __init__(self, points: np.ndarray, leaf_rows: int):
        self.depth = max(0, int(np.ceil(np.log2(max(1, len(points) / leaf_rows)))))
        inner = (1 << self.depth) - 1
        self.points, self.radii = np.zeros((inner, points.shape[1])), np.zeros(inner)
        held = {0: points}
        for node in range(inner):
            own = held.pop(node)
            if len(own):
                # The point farthest from the middle sees the others at the most different distances.
                self.points[node] = own[np.argmin(own @ own.mean(axis=0))]
                away = distances(own, self.points[node : node + 1])[:, 0]
                self.radii[node] = np.median(away)
                far = away > self.radii[node]
                held[2 * node + 1], held[2 * node + 2] = own[~far], own[far]
            else:
                held[2 * node + 1] = held[2 * node + 2] = own

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and leaf the least distance that anything in the leaf can have."""
        away = distances(queries, self.points) - self.radii
        least = np.zeros((len(queries), 1))
        for level in range(self.depth):
            own = away[:, (1 << level) - 1 : (2 << level) - 1]
            least = np.stack([np.maximum(least, own), np.maximum(least, -own)], axis=2).reshape(len(queries), -1)
        return least

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        node = np.zeros(len(vectors), np.int64)
        for _ in range(self.depth):
            cosine = np.einsum("ij,ij->i", vectors, self.points[node])
            node = 2 * node + 1 + (np.sqrt(np.maximum(2 - 2 * cosine, 0)) > self.radii[node])
        return node - len(self.radii)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    sizes = np.asarray(vectors.value_lengths())
    flat = np.asarray(vectors.flatten(), dtype=np.float64)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / lengths(vectors)[:, None]


def search(ids: np.ndarray, vectors: np.ndarray, ask_ids: np.ndarray, asked: np.ndarray, reach: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, ...]:
    """The k nearest of ``vectors`` for each row of ``asked``, no farther than ``reach``: row, id and cosine.

    ``ids`` are distinct.  Equal cosines go by the smaller id.  A query's own id is none of its neighbours.
    """
    units, queries = unit(vectors), unit(asked)
    tree = Tree(units, LEAF_ROWS)
    leaf = tree.leaf(units)
    order = np.argsort(leaf, kind="stable")
    edges = np.searchsorted(leaf[order], np.arange((1 << tree.depth) + 1))
    least, home = tree.bounds(queries) * factor, tree.leaf(queries)
    best, best_ids = np.full((len(asked), k), -np.inf), np.zeros((len(asked), k), np.int64)
    # The cosine that a neighbour must have to count.
    worst = 1 - reach**2 / 2

    def look(who: np.ndarray, rows: np.ndarray) -> None:
        near = queries[who] @ units[rows].T
        near[ask_ids[who, None] == ids[rows]] = -np.inf
        bar = worst[who]
        if len(rows) > k:
            bar = np.maximum(bar, np.partition(near, -k, axis=1)[:, -k])
        at, row = np.nonzero(near >= bar[:, None] - SLACK)
        if not len(at):
            return
        at, row = who[at], rows[row]
        # Row by row, so that equal vectors get equal cosines.
        cosine = (asked[at] * vectors[row]).sum(axis=1) / (lengths(asked[at]) * lengths(vectors[row]))
        old = np.unique(at)
        at = np.concatenate([at, np.repeat(old, k)])
        cosine = np.concatenate([cosine, best[old].ravel()])
        found = np.concatenate([ids[row], best_ids[old].ravel()])
        first = np.lexsort((found, -cosine, at))
        at, cosine, found = at[first], cosine[first], found[first]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        kept = place < k
        best[at[kept], place[kept]], best_ids[at[kept], place[kept]] = cosine[kept], found[kept]
        worst[old] = np.maximum(worst[old], best[old, -1])

    for at_home in (True, False):
        for number in range(1 << tree.depth):
            rows = order[edges[number] : edges[number + 1]]
            near = least[:, number] <= np.sqrt(np.maximum(2 - 2 * worst, 0)) + SLACK
            who = np.flatnonzero(home == number if at_home else near & (home != number))
            step = max(1, PAIRS // max(1, len(rows)))
            for start in range(0, len(who) if len(rows) else 0, step):
                look(who[start : start + step], rows)
    at, place = np.nonzero(best > -np.inf)
    return at, best_ids[at, place], best[at, place]


def nearest(
    vectors: DataFrame, queries: str, k: int = 5, factor: float = 1.0, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine): the k nearest of all vectors for some of them.

    ``queries`` is an SQL condition on the id, which it calls ``id``.  Equal
    cosines are ranked by the smaller id.  Vectors that are NULL, empty, zero or
    hold NULL or non-finite components take no part, nor do rows without an id.
    Of several vectors with one id the least counts.  Shorter vectors are
    compared as if they ended in zeros.  Other columns are neither read nor returned.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "vantage")
    usable = "id is not null and exists(v, x -> x <> 0) and forall(v, x -> x is not null and abs(x) < double('inf'))"
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("v")).where(usable)
    count, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toArrow()["v"].combine_chunks()
    regions = Tree(unit(matrix(sample, width)), max(16, len(sample) * REGION_ROWS / count))
    shipped = spark.sparkContext.broadcast(regions)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = shipped.value.leaf(unit(matrix(batch.column("v"), width)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.int32())], names=["id", "v", "region"])

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    shape = f"id long, v {rows.schema['v'].dataType.simpleString()}, region int"
    placed = stored(rows.groupBy("id").agg(F.min("v").alias("v")).mapInArrow(place, shape), "placed")
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest of any query.
    copy = F.expr("row_number() over (partition by xxhash64(v), v order by id)")
    known = stored(placed.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"), "known")
    sizes = _by_region(known, regions, SHARD_VALUES // width)

    def find(table: pa.Table, asked: pa.Table) -> pa.Table:
        at, ids, cosine = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        if len(table) and len(asked):
            own, ask = (matrix(t["v"].combine_chunks(), width) for t in (table, asked))
            at, ids, cosine = search(np.asarray(table["id"]), own, np.asarray(asked["id"]), ask, np.array(asked["reach"]), k, factor)
        return pa.table({"query_id": asked["id"].take(pa.array(at)), "vec_id": ids, "score": cosine})

    def searched(asked: DataFrame, name: str) -> DataFrame:
        """Neighbours in the region that each row of id, v, region and reach names."""
        crowds = _by_region(asked, regions, BLOCK_ROWS)
        shards, blocks = F.get(F.lit(sizes), "region"), F.get(F.lit(crowds), "region")
        parts = ["region", "shard", "block"]
        left = known.where(blocks > 0).select("*", F.pmod(F.xxhash64("id"), shards).alias("shard"), F.explode(F.sequence(F.lit(1), blocks)).alias("block"))
        right = asked.where(shards > 0).select("*", F.explode(F.sequence(F.lit(0).cast("long"), shards.cast("long") - 1)).alias("shard")).withColumn(
            "block", (F.pmod(F.xxhash64("id"), blocks) + 1).cast("int")
        )
        found = left.groupBy(*parts).cogroup(right.groupBy(*parts)).applyInArrow(find, "query_id long, vec_id long, score double")
        return stored(found, name)

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = shipped.value.bounds(unit(matrix(batch.column("v"), width))) * factor
            near = least <= np.asarray(batch.column("reach"))[:, None] + SLACK
            near[np.arange(len(near)), np.asarray(batch.column("region"))] = False
            lists = pa.array([np.flatnonzero(row) for row in near], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), lists, batch.column("reach")], names=["id", "v", "regions", "reach"])

    place_of = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    asking = placed.where(queries)
    first = searched(asking.withColumn("reach", F.lit(2.0)), "first")
    last = first.withColumn("place", place_of).where(f"place = {k}").select(F.col("query_id").alias("id"), F.sqrt(F.greatest(2 - 2 * F.col("score"), F.lit(0.0))).alias("far"))
    bounded = asking.join(last, "id", "left").select("id", "v", "region", F.coalesce("far", F.lit(2.0)).alias("reach"))
    left_over = bounded.mapInArrow(others, shape.replace("region int", "regions array<int>, reach double"))
    second = searched(stored(left_over.select("id", "v", F.explode("regions").alias("region"), "reach"), "left_over"), "second")
    ranked = first.union(second).withColumn("rank", place_of).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _by_region(rows: DataFrame, regions: Tree, most: int) -> list[int]:
    """Into how many parts of at most about ``most`` rows each region's rows go."""
    counts = {r["region"]: r["count"] for r in rows.groupBy("region").count().collect()}
    return [-(-counts.get(region, 0) // most) for region in range(1 << regions.depth)]
