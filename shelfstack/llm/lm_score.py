"""Score texts with a stupid-backoff language model of the corpus they are in.

The counts of all n-grams are partitioned by hash and joined to the n-grams of
each chunk of documents; a document's score is the sum over its words.  A
document's own n-grams are taken out of the counts first, or every text would
look familiar.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstack.llm import exchange, grams
from shelfstack.session import new_work_dir, shuffles_removed

#: Longest n-grams of the model: a word is judged by the two before it, so common word pairs in a random order score low.
ORDER = 3
#: Factor for each step down to shorter n-grams.
BACKOFF = 0.4
#: Stands for "any word": its count is the number of words.
ANY = np.uint64(0)


def _all_grams(texts: pa.Array, order: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """First word and hash of all n-grams of each length up to order, and the words before each text."""
    words, first = grams.word_hashes(texts, grams.FOLDED)
    return [grams.windows(words, first, n) for n in range(1, order + 1)], first


def score(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_score`` (sum of natural logarithms) and ``perplexity`` for every row.

    Words are lower-cased (A-Z) runs of non-space.  A word that no other
    document has counts as seen once in the whole corpus.  A text without words,
    or NULL, scores 0 and has no perplexity.  Repeated rows are documents of
    their own, so each is familiar to the others.
    """
    # Every word has several n-grams, so half a chunk's text makes as many hashes as a task should hold.
    chunked, count = exchange.with_chunks(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("words")), "id", "words", exchange.CHUNK_BYTES // 2)
    chunked = chunked.select("id", "chunk", exchange.text_bytes("words").alias("body"))

    def hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found, first = _all_grams(texts, order)
        sizes = np.diff(first)
        owner = [np.searchsorted(first, starts, "right") - 1 for starts, _ in found]
        return (
            np.concatenate([*(h for _, h in found), np.full(len(sizes), ANY)]),
            np.concatenate([*(np.ones(len(h), np.int32) for _, h in found), sizes.astype(np.int32)]),
            np.concatenate([*owner, np.arange(len(sizes))]),
        )

    def totals(table: pa.Table) -> pa.Table:
        """For each chunk the whole counts of its n-grams in this bucket, in the order of their hashes."""
        bucket = table["bucket"][0].as_py()
        found, chunks, counts = exchange.entries(table)
        starts = exchange.run_starts(found)
        total = np.repeat(np.add.reduceat(counts.astype(np.int64), starts), np.diff(np.append(starts, len(found))))
        once = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (chunks[1:] != chunks[:-1])]))
        once = once[np.argsort(chunks[once], kind="stable")]
        edges = exchange.run_starts(chunks[once])
        return pa.table({
            "chunk": pa.array(chunks[once[edges]], pa.int32()), "bucket": pa.array([bucket] * len(edges), pa.int32()),
            "totals": pa.array([_planes(total[own]) for own in np.split(once, edges[1:])], pa.binary()),
        })

    folder = new_work_dir(docs.sparkSession, "counts")
    # A bucket for each chunk and order, so a bucket's size does not grow with the order.
    sent = exchange.requested(chunked, count * order, hashes)
    with shuffles_removed(docs.sparkSession):
        sent.groupBy("bucket").applyInArrow(totals, "chunk int, bucket int, totals binary").write.parquet(folder)
    answers = docs.sparkSession.read.parquet(folder)

    def judge(table: pa.Table, replies: pa.Table) -> pa.Table:
        words, first = grams.word_hashes(pa.concat_arrays(table["body"].chunks), grams.FOLDED)
        # Buckets are ranges of hashes, so their answers in order are those to the chunk's distinct hashes in order, ANY first.
        values = np.concatenate([_whole(x.as_py()) for x in replies.sort_by("bucket")["totals"]])
        known = np.unique(np.concatenate([grams.windows(words, first, n)[1] for n in range(1, order + 1)]))
        sizes = np.diff(first)
        others = np.maximum(np.repeat(values[0] - sizes, sizes), 1)
        depth = np.minimum(np.arange(first[-1]) - np.repeat(first[:-1], sizes) + 1, order)
        before, logs = None, np.zeros(first[-1])
        owner = np.repeat(np.arange(len(sizes)), sizes)
        # One length at a time, so that the n-grams of only one are in memory.
        for n in range(1, order + 1):
            starts, found = grams.windows(words, first, n)
            seen = _elsewhere(found, owner[starts], known, values[1:])
            if n == 1:
                logs = np.log(np.maximum(seen, 1) / others)
                before = seen
                logs += (depth - 1) * np.log(BACKOFF)
                continue
            hit = seen > 0
            at = starts[hit]
            logs[at + n - 1] = np.log(seen[hit] / before[at]) + (depth[at + n - 1] - n) * np.log(BACKOFF)
            before = np.zeros(first[-1], np.int64)
            before[starts] = seen
        sums = np.bincount(owner, logs, len(sizes))
        mean = np.divide(-sums, sizes, out=np.full(len(sizes), np.nan), where=sizes > 0)
        return pa.table({
            "id": table["id"], "n_words": pa.array(sizes, pa.int64()), "log_score": pa.array(sums),
            "perplexity": pa.array(np.exp(mean), from_pandas=True),
        })

    schema = "id long, n_words long, log_score double, perplexity double"
    scored = chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(judge, schema)
    return scored.withColumnRenamed("id", doc_id)


def _planes(values: np.ndarray) -> bytes:
    """Whole numbers byte by byte: most are small, so most bytes are zeros and compress well."""
    return values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _whole(data: bytes) -> np.ndarray:
    """The values that ``_planes`` was given."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _elsewhere(hashed: np.ndarray, owner: np.ndarray, known: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How often other documents have each n-gram, given the whole counts of all known hashes, which are in order."""
    order = np.argsort(hashed, kind="stable")
    found, owner = hashed[order], owner[order]
    own = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])])) if len(found) else order
    sizes = np.diff(np.append(own, len(found)))
    out = np.empty(len(found), np.int64)
    out[order] = np.repeat(totals[np.searchsorted(known, found[own])] - sizes, sizes)
    return out
