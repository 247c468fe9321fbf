"""Find documents whose sets of word shingles are nearly equal (Jaccard similarity).

Shingles are put in one order for all documents, rare ones first.  Two similar
sets must share several of their first shingles, so only these prefixes are
compared.  Each document chooses how many shared ones to ask for: a longer
prefix costs more look-ups but rules out more pairs before texts are compared
(adaptive prefixes).  How common a shingle is comes from a table of counters
over the whole corpus, which only serves the order and never drops anything.

Equal sets are taken as one.  Large groups of near copies are first tied to one
member each; after that only pairs from different groups are looked at, so a
group is never expanded into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstack.llm import exchange, grams
from shelfstack.llm.components import components
from shelfstack.llm.rows import slices
from shelfstack.session import new_work_dir

SHINGLE = 5
#: Least similarity in hundredths.
ALIKE = 80
#: Counters of how common shingles are; 2 MB in all.
COUNTERS = 1 << 18
SEGMENTS = 16
#: Most shared shingles that a document asks for, and what comparing a pair costs against one look-up.
MOST_SHARED = 3
COMPARE = 20


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of all texts, with the text of each; a short text is one shingle."""
    words, first = grams.word_hashes(texts, grams.FOLDED)
    starts, found = grams.windows(words, first, SHINGLE)
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE))
    whole = grams.span_hashes(words, first[short], first[short + 1])
    return np.concatenate([found, whole]), np.concatenate([np.searchsorted(first, starts, "right") - 1, short])


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each text."""
    found, owner = shingles(texts)
    order = np.argsort(owner, kind="stable")
    edges = np.searchsorted(owner[order], np.arange(len(texts) + 1))
    found = found[order]
    return [np.unique(found[a:b]) for a, b in zip(edges[:-1], edges[1:])]


def _counter(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - 18)).astype(np.int64)


def commonness(docs: DataFrame) -> np.ndarray:
    """For each counter, the shingles of the whole corpus that fall on it; ``docs`` has body."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for start, end in slices(pa.compute.binary_length(batch.column(0))):
                total += np.bincount(_counter(shingles(batch.column(0).slice(start, end - start))[0]), minlength=COUNTERS)
        yield rows(total.reshape(SEGMENTS, -1), range(SEGMENTS))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[segment] = totals.get(segment, 0) + np.frombuffer(counts.as_py(), np.int64)
        if totals:
            yield rows(totals.values(), totals)

    def rows(counts: list[np.ndarray], segments: list[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(segments), pa.int32()), pa.array([c.tobytes() for c in counts], pa.binary())], names=["segment", "counts"])

    schema = "segment int, counts binary"
    found = docs.select("body").mapInArrow(count, schema).repartition(SEGMENTS, "segment").mapInArrow(add, schema).collect()
    total = np.zeros((SEGMENTS, COUNTERS // SEGMENTS), np.int64)
    for row in found:
        total[row["segment"]] += np.frombuffer(row["counts"], np.int64)
    return total.ravel()


def prefix(own: np.ndarray, common: np.ndarray, usual: float) -> tuple[np.ndarray, int]:
    """The shingles of a set to look up, and how many of them a similar set must share.

    ``usual`` is what a counter holds by chance; only what exceeds it speaks for
    a common shingle.
    """
    held = common[_counter(own)]
    order = np.lexsort((own, held))
    least = -(-ALIKE * len(own) // 100)
    base = len(own) - least
    most = min(MOST_SHARED, least)
    reads = np.cumsum(np.maximum(held[order[: base + most]] - usual, 1.0))[base:]
    shared = int(np.argmin(reads + COMPARE * reads / np.arange(1, most + 1))) + 1
    return own[order[: base + shared]], shared


def fingerprint(own: np.ndarray) -> np.uint64:
    """One hash for a whole set, whatever its order."""
    both = np.bitwise_xor.reduce(grams.mixed(own), keepdims=True) + own.sum(dtype=np.uint64, keepdims=True)
    return grams.mixed(both)[0]


def groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Two documents link when their sets' intersection is at least ALIKE
    hundredths of the union.  ``component_id`` is the smallest id that can be
    reached by links.  Words are lower-cased (A-Z).  A text without words, or
    NULL, has no shingles and no links; so has a row without an id, whose
    component is NULL.  Repeated rows stay.
    """
    spark = docs.sparkSession
    chunked, count = exchange.with_chunks(docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("words")), "id", "words")
    chunked = chunked.select("id", "chunk", exchange.text_bytes("words").alias("body"))
    common = commonness(chunked)
    shipped, usual = spark.sparkContext.broadcast(common), float(np.median(common) + 3 * np.sqrt(np.median(common)))

    def hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for k, own in enumerate(shingle_sets(texts)):
            if len(own):
                found += [prefix(own, shipped.value, usual)[0], np.array([fingerprint(own)])]
                owner.append(np.full(len(found[-2]) + 1, k))
        return np.concatenate(found), np.ones(sum(map(len, found)), np.int32), np.concatenate(owner)

    def seen_elsewhere(found: np.ndarray, chunks: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes that several chunks have: 1 for the first of these chunks, 2 for the others."""
        sizes = np.diff(np.append(starts, len(found)))
        first, last = np.repeat(chunks[starts], sizes), np.repeat(chunks[starts + sizes - 1], sizes)
        once = np.concatenate([[True], (found[1:] != found[:-1]) | (chunks[1:] != chunks[:-1])])
        sent = np.flatnonzero(once & (first != last))
        return sent, np.where(chunks[sent] == first[sent], 1, 2)

    answers = exchange.ask(chunked.where("id is not null"), count, hashes, seen_elsewhere)

    def describe(table: pa.Table, replies: pa.Table) -> pa.Table:
        """A row for each document; of equal sets one alone keeps its text and its shared shingles."""
        known, where = exchange.received(replies)
        bodies = pa.concat_arrays(table["body"].chunks)
        out: list[tuple] = []
        looked: list[np.ndarray] = []
        have_id = table["id"].is_valid().to_pylist()
        met: set[int] = set()
        for start, end in slices(pa.compute.binary_length(bodies)):
            for k, own in enumerate(shingle_sets(bodies.slice(start, end - start)), start):
                node = int(fingerprint(own).astype(np.int64)) if len(own) and have_id[k] else None
                asked = None
                if node is not None and node not in met:
                    met.add(node)
                    if exchange.looked_up(np.array([node]).astype(np.uint64), known, where)[0] < 2:
                        tokens, asked = prefix(own, shipped.value, usual)
                        looked.append(tokens)
                out.append((node, len(own), asked))
        flat = np.concatenate(looked) if looked else np.zeros(0, np.uint64)
        here, times = exchange.summed(flat, np.ones(len(flat), np.int64))
        shared = (exchange.looked_up(flat, known, where) > 0) | (exchange.looked_up(flat, here, times) > 1)
        edges = iter(np.cumsum([0, *map(len, looked)]).tolist())
        at, tokens, places = next(edges), [], []
        for _, _, asked in out:
            own = place = None
            if asked is not None:
                after = next(edges)
                if shared[at:after].any():
                    place = np.flatnonzero(shared[at:after])
                    own = flat[at:after][place].astype(np.int64)
                at = after
            tokens.append(own)
            places.append(place)
        return pa.table({
            "id": table["id"], "node": pa.array([x[0] for x in out], pa.int64()), "n": pa.array([x[1] for x in out], pa.int64()),
            "asked": pa.array([x[2] for x in out], pa.int32()), "tokens": pa.array(tokens, pa.list_(pa.int64())),
            "places": pa.array(places, pa.list_(pa.int32())),
            "body": pa.array([b if t is not None else None for b, t in zip(bodies, tokens)], pa.binary()),
        })

    folder = new_work_dir(spark, "shingles")
    schema = "id long, node long, n long, asked int, tokens array<long>, places array<int>, body binary"
    chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(describe, schema).write.parquet(folder)
    sets = spark.read.schema(schema).parquet(folder)
    found = _links(sets)
    own = F.coalesce("component", "node")
    placed = sets.select("id", "node", "n").join(components(found), "node", "left").select("id", "n", own.alias("component"))
    least = placed.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return placed.join(least, "component", "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


_SIZES = f"100 * least(n, other_n) >= {ALIKE} * greatest(n, other_n)"
#: Similar sets of n and m shingles have at least ALIKE * (n + m) / (100 + ALIKE) in common, so few come before the first ones they share.
_EARLY = " and ".join(
    f"{100 + ALIKE} * ({place} + 1 - least(asked, other_asked)) <= {100 + ALIKE} * {size} - {ALIKE} * (n + other_n)"
    for place, size in (("place", "n"), ("other_place", "other_n"))
)


def _links(sets: DataFrame) -> DataFrame:
    """Enough links between different sets to connect all that are similar."""
    spark = sets.sparkSession
    texts = sets.where("body is not null").select("node", "body")
    entries = sets.where("tokens is not null").select("node", "n", "asked", F.inline(F.arrays_zip("tokens", "places")).alias("token", "place"))
    # First each set is compared with one other, the hub of most of its shingles.  A shingle's hub is the set with the
    # fewest rarer shingles: of near copies that is the one with the fewest changes, to which most others are similar.
    hubs = entries.groupBy("token").agg(
        F.min(F.struct("place", "node", "n")).alias("hub"), F.min("node").alias("low"), F.max("node").alias("high")
    ).where("low <> high")
    tied = (
        entries.join(hubs.select("token", F.col("hub.node").alias("other"), F.col("hub.n").alias("other_n")), "token")
        .where(f"node <> other and {_SIZES}")
        .groupBy("node", "other").count()
        .groupBy("node").agg(F.max_by("other", "count").alias("other"))
    )
    folder = new_work_dir(spark, "links")
    _alike(tied.select(F.col("node").alias("a"), F.col("other").alias("b")), texts).write.parquet(f"{folder}/first")
    first = spark.read.schema("a long, b long").parquet(f"{folder}/first")
    # Then all pairs of different groups that share as many shingles as either asks for.
    grouped = entries.join(components(first), "node", "left").select("token", "place", "node", "n", "asked", F.coalesce("component", "node").alias("own"))
    sizes = grouped.groupBy("token", "own").count().groupBy("token").agg(
        F.max_by("own", "count").alias("main"), F.min("own").alias("low"), F.max("own").alias("high")
    ).where("low <> high").select("token", "main")
    grouped.join(sizes, "token").write.parquet(f"{folder}/mixed")
    mixed = spark.read.schema("token long, place int, node long, n long, asked int, own long, main long").parquet(f"{folder}/mixed")
    others = mixed.select("token", *[F.col(c).alias(f"other_{c}") for c in ("place", "node", "n", "asked", "own")])
    pairs = (
        mixed.where("own <> main").join(others, "token")
        .where(f"own <> other_own and (other_own = main or node < other_node) and {_SIZES} and {_EARLY}")
        .groupBy(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))
        .agg(F.count("*").alias("shared"), F.min(F.least("asked", "other_asked")).alias("asked"))
        .where("shared >= asked").select("a", "b")
    )
    _alike(pairs, texts).write.parquet(f"{folder}/second")
    return first.union(spark.read.schema("a long, b long").parquet(f"{folder}/second"))


def _alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs of sets that are similar, judged by their whole texts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for start, end in slices(pa.compute.binary_length(batch.column("left"))):
                left, right = (shingle_sets(batch.column(c).slice(start, end - start)) for c in ("left", "right"))
                for k, (x, y) in enumerate(zip(left, right), start):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep[k] = 100 * both >= ALIKE * (len(x) + len(y) - both)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    with_texts = pairs.join(texts.select(F.col("node").alias("a"), F.col("body").alias("left")), "a").join(
        texts.select(F.col("node").alias("b"), F.col("body").alias("right")), "b"
    )
    return with_texts.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")
