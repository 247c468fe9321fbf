"""Find benchmark passages in a corpus by Wu-Manber search over words.

Benchmark items are cut into windows of WINDOW words.  The search looks at a
block of two words at a time and reads from a table how far the next possible
match can be, so nearly all positions of a clean text are skipped.  Where the
table allows a match, the windows that end in the block are compared in full.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstack.llm.rows import add_columns
from shelfstack.session import new_work_dir

WINDOW = 13
#: Text of the items that are searched for in one pass over the corpus.
PASS_BYTES = 4 << 20

#: Bytes that separate words become spaces; A-Z become lower case; digits, a-z and all others stay.
_FOLD = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


def folded_words(text: bytes | None) -> list[bytes]:
    """Words of a text: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return (text or b"").translate(_FOLD).split()


class WindowSearch:
    """Wu-Manber tables for windows of one length."""

    def __init__(self, size: int):
        self.size = size
        self.block = min(2, size)
        self.far = size - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ends: dict[tuple[bytes, ...], dict[bytes, int]] = defaultdict(dict)
        #: Items that have each window; equal windows are one.
        self.items: list[set[int]] = []

    def add(self, item: int, words: list[bytes]) -> None:
        """Add every window of an item."""
        for start in range(len(words) - self.size + 1):
            for end in range(self.block, self.size + 1):
                block = tuple(words[start + end - self.block : start + end])
                self.shift[block] = min(self.shift.get(block, self.far), self.size - end)
            number = self.ends[block].setdefault(b" ".join(words[start : start + self.size]), len(self.items))
            if number == len(self.items):
                self.items.append(set())
            self.items[number].add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Each occurrence in a text: position of its first word, and the window's number in ``items``."""
        size, back, far, shift = self.size, self.block - 1, self.far, self.shift.get
        at, last = size - 1, len(words)
        while at < last:
            block = (words[at - 1], words[at]) if back else (words[at],)
            move = shift(block, far)
            if move:
                at += move
                continue
            start = at - size + 1
            number = self.ends[block].get(b" ".join(words[start : at + 1])) if block in self.ends else None
            if number is not None:
                yield start, number
            at += 1


def searches(items: list[tuple[int, bytes]]) -> list[WindowSearch]:
    """One search for each length of window; items shorter than WINDOW are one window of their own."""
    by_size: dict[int, WindowSearch] = {}
    for k, (_, text) in enumerate(items):
        words = folded_words(text)
        if words:
            size = min(len(words), WINDOW)
            by_size.setdefault(size, WindowSearch(size)).add(k, words)
    return list(by_size.values())


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans (from, to) in order, those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


SPAN = "array<struct<first: int, after: int>>"


def find_items(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
    keep_text: bool = True,
) -> DataFrame:
    """Add ``n_words``, ``hits`` and ``found_items`` to every document.

    ``hits`` are the runs of words (first, one after the last) that lie inside
    an occurrence of a window; ``found_items`` are the distinct ids of items with
    occurring windows.  A NULL or empty text has no words and no hits.  Items
    without words, or without an id, are not searched for.  Without ``keep_text``
    the texts are not returned.

    Benchmarks are small, so their texts travel to every task.  One larger than
    PASS_BYTES is searched for in several passes, each with a part of the items,
    and the hits are kept in the shared folder in between.
    """
    usable = items.where(F.col(item_id).isNotNull()).select(
        F.col(item_id).cast("long").alias("item"), F.col(item_text).cast("binary").alias("words")
    ).distinct()
    total = usable.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    passes = -(-total // PASS_BYTES) or 1
    part = F.pmod(F.xxhash64("item", "words"), F.lit(passes))
    found = docs.drop("n_words", "hits", "found_items")
    for k in range(passes):
        own = [(r["item"], bytes(r["words"] or b"")) for r in usable.where(part == k).collect()]
        found = _one_pass(found, own, text, first=k == 0, keep_text=keep_text or k < passes - 1)
        if k < passes - 1:
            folder = new_work_dir(docs.sparkSession, "benchmark_hits")
            found.write.parquet(folder)
            found = docs.sparkSession.read.parquet(folder)
    return found


def _one_pass(docs: DataFrame, items: list[tuple[int, bytes]], text: str, first: bool, keep_text: bool) -> DataFrame:
    shipped = docs.sparkSession.sparkContext.broadcast(items)

    def run(parts: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        ids = [item for item, _ in shipped.value]
        tables = searches(shipped.value)
        for part in parts:
            counts, hits, found = [], [], []
            for value in part.to_pylist():
                words = folded_words(value)
                spans, seen = [], set()
                for table in tables:
                    windows = set()
                    for start, window in table.find(words):
                        spans.append((start, start + table.size))
                        windows.add(window)
                    seen.update(ids[item] for window in windows for item in table.items[window])
                counts.append(len(words))
                hits.append([{"first": a, "after": b} for a, b in _merged(spans)])
                found.append(sorted(seen))
            yield [
                pa.array(counts, pa.int64()),
                pa.array(hits, pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())]))),
                pa.array(found, pa.list_(pa.int64())),
            ]

    added = f"n_words long, hits {SPAN}, found_items array<long>"
    if first:
        return add_columns(docs, text, added, run, keep_text)
    before = docs.withColumnsRenamed({"hits": "hits_before", "found_items": "items_before"})
    return add_columns(before, text, added, run, keep_text).withColumns({
        "hits": F.expr(_MERGE), "found_items": F.array_sort(F.array_union("items_before", "found_items")),
    }).drop("hits_before", "items_before")


#: Two lists of hits as one, touching and overlapping runs made one.
_MERGE = """aggregate(array_sort(concat(hits_before, hits)), cast(array() as array<struct<first: int, after: int>>),
  (done, x) -> if(size(done) > 0 and x.first <= element_at(done, -1).after,
    concat(slice(done, 1, size(done) - 1), array(named_struct('first', element_at(done, -1).first, 'after', greatest(element_at(done, -1).after, x.after)))),
    concat(done, array(x))))"""


def n_hit() -> Column:
    """Words of a document inside occurrences."""
    return F.expr("aggregate(hits, 0L, (n, x) -> n + x.after - x.first)")


def contaminated() -> Column:
    """Whether occurrences make up a twentieth of a document's words or more."""
    return (n_hit() > 0) & (20 * n_hit() >= F.col("n_words"))
