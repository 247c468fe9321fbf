"""Ask all other documents about one's own word windows, with one small shuffle.

Documents are taken in chunks, ranges of ids of about CHUNK_BYTES of text.  Every
chunk sends the distinct hashes of its windows to the buckets that own them,
packed into one row for each bucket.  A bucket sees each hash at most once from
every task that read it, however often it occurs, compares the chunks, and sends
back only what concerns a chunk.  The chunk's documents then meet its answers.
Nothing is ever held whole by one task or the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstack.llm.grams import packed, unpacked
from shelfstack.llm.rows import slices
from shelfstack.session import new_work_dir

#: Text of a chunk.  With 1 GB, 100 TB are 100,000 chunks; an executor needs about 20 times as much memory for a task.
CHUNK_BYTES = 8 << 20
#: Into how many parts a chunk is divided to weigh documents.
PARTS = 64
#: Hashes that a task gathers before it sends them.
HELD = 1_500_000

Hashes = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def with_chunks(docs: DataFrame, doc_id: str, text: str, chunk_bytes: int | None = None) -> tuple[DataFrame, int]:
    """Add ``chunk``, which grows with the id, and return the number of chunks, of CHUNK_BYTES each if not told otherwise.

    Chunks are even in bytes, not in rows: a document counts once for each PARTS-th of a chunk that its text fills, and one
    with less than that in proportion, chosen by the hash of its id.  Only one long document can make a chunk far
    larger.  Documents without an id are spread by their text.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    target = chunk_bytes or CHUNK_BYTES
    count = max(1, -(-size // target))
    edges = None
    if count > 1:
        unit = max(1, target // PARTS)
        times = F.floor((F.octet_length(text) + F.pmod(F.xxhash64(doc_id), F.lit(unit))) / unit).cast("int")
        weighed = docs.where(times > 0).select(F.explode(F.array_repeat(doc_id, times)).alias("id"))
        edges = weighed.agg(F.percentile_approx("id", [k / count for k in range(1, count)], max(10_000, 16 * count))).first()[0]
    spread = F.pmod(F.xxhash64(text), F.lit(count)).cast("int")
    return docs.withColumn("chunk", F.coalesce(_place(F.col(doc_id), sorted(set(edges or []))), spread)), count


def _place(value: Column, bounds: list[int]) -> Column:
    """A number for each range between ascending bounds, growing with the value; found among groups of bounds, then within one."""
    if not bounds:
        return F.when(value.isNotNull(), 0)
    width = math.isqrt(len(bounds)) + 1
    groups = [bounds[k : k + width] for k in range(0, len(bounds), width)]
    passed = F.size(F.filter(F.lit([g[-1] for g in groups]).cast("array<bigint>"), lambda b: b < value))
    within = F.get(F.array(*[F.lit(g).cast("array<bigint>") for g in groups]), passed)
    return F.when(value.isNotNull(), passed * width + F.coalesce(F.array_size(F.filter(within, lambda b: b < value)), F.lit(0)))


def ask(docs: DataFrame, count: int, hashes: Hashes, answer: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Answers for each chunk: rows of chunk, grams and values.

    ``docs`` has chunk and body (text as bytes).  ``hashes`` returns the windows'
    hashes of a run of texts, how often each counts, and the text it is from.
    ``answer`` gets all entries of a bucket, sorted by hash and then by chunk, as
    hashes, chunks, counts and the first entry of each distinct hash; it returns
    the entries to send back and a value for each.
    """

    def answers(table: pa.Table) -> pa.Table:
        grams, chunks, counts = entries(table)
        sent, values = answer(grams, chunks, counts, run_starts(grams))
        rows: list[tuple[int, bytes, bytes]] = []
        to = chunks[sent]
        for chunk in np.unique(to).tolist():
            own = to == chunk
            rows.append((chunk, packed(grams[sent[own]]), values[own].astype(np.int64).tobytes()))
        return pa.table({
            "chunk": pa.array([r[0] for r in rows], pa.int32()), "grams": pa.array([r[1] for r in rows], pa.binary()),
            "totals": pa.array([r[2] for r in rows], pa.binary()),
        })

    folder = new_work_dir(docs.sparkSession, "answers")
    requested(docs, count, hashes).groupBy("bucket").applyInArrow(answers, "chunk int, grams binary, totals binary").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def requested(docs: DataFrame, count: int, hashes: Hashes) -> DataFrame:
    """Every chunk's distinct hashes and their counts, packed into rows for ``count`` buckets; see ``ask``."""

    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for batch in batches:
            body, chunk = batch.column("body"), np.asarray(batch.column("chunk"))
            for start, end in slices(pa.compute.binary_length(body)):
                found, counts, texts = hashes(body.slice(start, end - start))
                held.append((chunk[start:end][texts], found, counts))
                if sum(len(x[1]) for x in held) >= HELD:
                    yield send(held)
                    held = []
        if held:
            yield send(held)

    def send(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        chunks, found, counts = (np.concatenate(x) for x in zip(*held))
        rows: list[tuple[int, int, bytes, bytes]] = []
        for chunk in np.unique(chunks).tolist():
            own = chunks == chunk
            grams, own_counts = summed(found[own], counts[own])
            # The top bits choose the bucket, so each bucket's hashes are one run.
            buckets = ((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            edges = np.searchsorted(buckets, np.arange(count + 1, dtype=np.uint64))
            for bucket, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                if b > a:
                    rows.append((bucket, chunk, packed(grams[a:b]), own_counts[a:b].astype(np.int32).tobytes()))
        return pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
            names=["bucket", "chunk", "grams", "counts"],
        )

    return docs.select("chunk", "body").mapInArrow(requests, "bucket int, chunk int, grams binary, counts binary")


def entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, chunks and counts that a bucket was sent, sorted by hash and then by chunk."""
    table = table.sort_by("chunk")
    parts = [unpacked(x.as_py()) for x in table["grams"]]
    chunks = np.repeat(np.asarray(table["chunk"]), [len(x) for x in parts])
    counts = np.concatenate([np.frombuffer(x.as_py(), dtype=np.int32) for x in table["counts"]])
    grams = np.concatenate(parts)
    del parts
    order = np.argsort(grams, kind="stable")
    return grams[order], chunks[order], counts[order]


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with the sum of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


def received(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A chunk's answers: distinct hashes in ascending order and their values summed over repeats."""
    if not answers.num_rows:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams = np.concatenate([unpacked(x.as_py()) for x in answers["grams"]])
    return summed(grams, np.concatenate([np.frombuffer(x.as_py(), dtype=np.int64) for x in answers["totals"]]))


def looked_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each key, 0 where it is not known."""
    if not len(known):
        return np.zeros(len(keys), values.dtype)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], 0)


def text_bytes(text: str) -> Column:
    """A text column as UTF-8 bytes, NULL as none."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")
