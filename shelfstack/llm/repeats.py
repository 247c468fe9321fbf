"""Remove passages that an earlier document already has.

Every window of WINDOW words is hashed (Rabin-Karp) and looked for in all
documents with a smaller id.  Repeated windows that touch or overlap merge into
maximal runs of words, which are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfstack.llm import exchange, grams

WINDOW = 13
ADDED = ("n_words", "removed", "kept_text")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_words``, ``removed`` and ``kept_text``; the text itself is not returned.

    ``removed`` are runs of words (first, one after the last) covered by windows
    that also start in a document with a smaller id; ``kept_text`` is what is
    left, joined by single spaces.  Windows are judged on the input.  Rows with
    equal ids do not count as earlier than each other.  A document without an
    id is neither changed nor a reason to change others.  A NULL or empty text
    has no words.  Hashes have 64 bits: two different windows among 10**9 meet
    with a probability of 3 in 100.
    """
    own = [c for c in docs.columns if c not in (*ADDED, text)]
    chunked, count = exchange.with_chunks(docs.select(
        F.struct(*own).alias("row"), F.col(doc_id).cast("long").alias("id"), F.col(text).alias("words")
    ), "id", "words")
    chunked = chunked.select("row", "id", "chunk", exchange.text_bytes("words").alias("body"))

    def hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, first = grams.word_hashes(texts)
        starts, found = grams.windows(words, first, WINDOW)
        return found, np.ones(len(found), np.int32), np.searchsorted(first, starts, "right") - 1

    def later(found: np.ndarray, chunks: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entries of chunks that come after the first chunk with the same window."""
        first = np.repeat(chunks[starts], np.diff(np.append(starts, len(found))))
        sent = np.flatnonzero(chunks > first)
        return sent, np.ones(len(sent), np.int64)

    answers = exchange.ask(chunked.where("id is not null"), count, hashes, later)
    row = chunked.schema["row"].dataType
    schema = StructType([StructField("row", row), *_added()])

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        earlier, _ = exchange.received(replies)
        ids = table["id"]
        named = len(table) - ids.null_count
        bodies = table["body"].combine_chunks()
        bodies = bodies.chunk(0) if isinstance(bodies, pa.ChunkedArray) else bodies
        words, first = grams.word_hashes(bodies)
        starts, found = grams.windows(words, first[: named + 1], WINDOW) if named else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        gone = _covered(starts[_repeated(found, starts, first, np.asarray(ids.slice(0, named)), earlier)], len(words))
        spans = _runs(gone, first)
        kept = [_without(body, own) for body, own in zip((x.as_py() for x in bodies), spans)]
        return pa.table({
            "row": table["row"],
            "n_words": pa.array(np.diff(first), pa.int64()),
            "removed": pa.array([[{"first": a, "after": b} for a, b in own] for own in spans], pa.list_(_SPAN)),
            "kept_text": pa.array(kept, pa.string()),
        })

    done = chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(remove, schema)
    return done.select(*[F.col("row").getField(c).alias(c) for c in own], *ADDED)


_SPAN = pa.struct([("first", pa.int64()), ("after", pa.int64())])


def _added() -> list[StructField]:
    from pyspark.sql.pandas.types import from_arrow_type

    kinds = (pa.int64(), pa.list_(_SPAN), pa.string())
    return [StructField(name, from_arrow_type(kind)) for name, kind in zip(ADDED, kinds)]


def _repeated(found: np.ndarray, starts: np.ndarray, first: np.ndarray, ids: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Windows that a smaller id has, in this chunk or in an earlier one; texts are in the order of their ids."""
    order = np.argsort(found, kind="stable")
    ordered = found[order]
    runs = exchange.run_starts(ordered)
    sizes = np.diff(np.append(runs, len(ordered)))
    seen = exchange.looked_up(ordered[runs], earlier, np.ones(len(earlier), bool)).astype(bool)
    several = np.flatnonzero(np.repeat((sizes > 1) | seen, sizes))
    owner = ids[np.searchsorted(first, starts[order[several]], "right") - 1]
    smallest = ids[np.searchsorted(first, starts[order[np.repeat(runs, sizes)[several]]], "right") - 1]
    return order[several[(owner > smallest) | np.repeat(seen, sizes)[several]]]


def _covered(starts: np.ndarray, n: int) -> np.ndarray:
    """Which of n words lie in a window that begins at one of the starts."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + WINDOW, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def _runs(gone: np.ndarray, first: np.ndarray) -> list[list[tuple[int, int]]]:
    """For each text its maximal runs of removed words."""
    spans: list[list[tuple[int, int]]] = [[] for _ in range(len(first) - 1)]
    touched = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(gone)])[first]))
    for k in touched.tolist():
        own = np.diff(np.concatenate([[0], gone[first[k] : first[k + 1]].astype(np.int8), [0]]))
        spans[k] = list(zip(np.flatnonzero(own == 1).tolist(), np.flatnonzero(own == -1).tolist()))
    return spans


def _without(body: bytes, spans: list[tuple[int, int]]) -> str:
    words = body.split()
    for start, end in reversed(spans):
        del words[start:end]
    return b" ".join(words).decode("utf-8", "replace")


def n_removed() -> Column:
    """Removed words of a document."""
    return F.expr("aggregate(removed, 0L, (n, x) -> n + x.after - x.first)")
