"""Find runs in texts: stretches of words that repeat with a period, such as looping boilerplate.

A run holds a root, the least rotation of its period, and that root is the
longest Lyndon word at its first place under one of two opposite orders of the
words.  The first phase of Baier's suffix sorter groups all places by their
longest Lyndon word, so two passes give every possible root.  Each is stretched
as far as its period holds (longest common extensions).

Only stretches that can hold a run are looked at: a run of LEAST words or more,
at least two periods long, has each stretch of LEAST / 2 words twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstack.llm import grams
from shelfstack.llm.rows import add_columns

#: Fewest words of a run.
LEAST = 12
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(codes: list[int]) -> list[int]:
    """Length of the longest Lyndon word that begins at each place; codes are 0, 1, 2 and so on, all in use.

    Groups hold places whose Lyndon words, as far as known, are equal.  They are
    settled from the greatest word to the least.  Each settled place lengthens
    the word of the nearest earlier place that isn't settled, which moves to a
    group above its own, higher the more words it took in.
    """
    lengths, group, left = [1] * len(codes), list(codes), list(range(-1, len(codes) - 1))
    members: list[list[int]] = [[] for _ in range(max(codes, default=-1) + 1)]
    for place, code in enumerate(codes):
        members[code].append(place)
    # Neighbours of each group in the order of their words; -1 is the end.
    below, above = list(range(-1, len(members) - 1)), [*range(1, len(members)), -1]
    now = len(members) - 1
    while now >= 0:
        own = [place for place in members[now] if group[place] == now]
        for place in own:
            group[place] = -1
        taken: dict[int, int] = {}
        for place in own:
            before = left[place]
            while before >= 0 and group[before] < 0:
                further = left[before]
                if further >= 0 and group[further] < 0:
                    further = left[before] = left[further]
                before = further
            if before >= 0:
                taken[before] = taken.get(before, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for place, times in taken.items():
            lengths[place] += times * lengths[own[0]]
            moved.setdefault((group[place], -times), []).append(place)
        for old, fewer in sorted(moved):
            new, higher = len(members), above[old]
            members.append(moved[old, fewer])
            for place in members[new]:
                group[place] = new
            below.append(old)
            above.append(higher)
            below[higher] = above[old] = new
        members[now] = []
        now = below[now]
    return lengths


def _ranks(codes: np.ndarray) -> list[np.ndarray]:
    """For each power of two, numbers that are equal where as many words are."""
    ranks, size = [codes.astype(np.int32)], 1
    while 2 * size <= len(codes):
        pairs = ranks[-1][:-size].astype(np.int64) << 32 | ranks[-1][size:]
        ranks.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
        size *= 2
    return ranks


def _stretch(ranks: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words are equal before two places, and from the places on; ``first`` is before ``second``."""
    before, after = np.zeros_like(first), np.zeros_like(first)
    for k in range(len(ranks) - 1, -1, -1):
        rank, size = ranks[k], 1 << k
        at, other = first - before - size, second - before - size
        fits = at >= 0
        before += size * (fits & (rank[np.where(fits, at, 0)] == rank[np.where(fits, other, 0)]))
        at, other = first + after, second + after
        fits = other + size <= len(ranks[0])
        after += size * (fits & (rank[np.where(fits, at, 0)] == rank[np.where(fits, other, 0)]))
    return before, after


def runs(words: list[bytes], least: int = LEAST) -> np.ndarray:
    """All runs of a list of words: start, length and least period, in this order.

    A run is at least two periods and ``least`` words long, and its period goes on on neither side.
    """
    numbers: dict[bytes, int] = {}
    codes = [numbers.setdefault(word, len(numbers)) for word in words]
    ranks, found = _ranks(np.array(codes)), []
    for order in (codes, [len(numbers) - 1 - code for code in codes]):
        period = np.array(lyndon_lengths(order), dtype=np.int64)
        root = np.flatnonzero(np.arange(len(words)) + period < len(words))
        period = period[root]
        near = ranks[0][root] == ranks[0][root + period]
        near |= (root > 0) & (ranks[0][root - 1] == ranks[0][root + period - 1])
        root, period = root[near], period[near]
        before, after = _stretch(ranks, root, root + period)
        long = before + after >= np.maximum(period, least - period)
        found.append(np.stack([root - before, before + period + after, period], axis=1)[long])
    return np.unique(np.concatenate(found), axis=0)


def _stretches(texts: pa.Array, least: int) -> dict[int, list[tuple[int, int]]]:
    """For each text the stretches of words (first, after) that can hold runs, if there are any."""
    words, first = grams.word_hashes(texts)
    half = (least + 1) // 2
    starts, found = grams.windows(words, first, half)
    owner = np.searchsorted(first, starts, "right") - 1
    _, same, times = np.unique(found + grams.mixed(owner.astype(np.uint64)), return_inverse=True, return_counts=True)
    again = starts[times[same] > 1]
    change = np.bincount(again, minlength=first[-1] + 1) - np.bincount(again + half, minlength=first[-1] + 1)
    covered = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
    edge = covered[1:] != covered[:-1]
    # Stretches end with their text.
    ends = first[1:-1]
    opens = np.flatnonzero(edge & covered[1:]).tolist() + ends[covered[ends] & covered[ends + 1]].tolist()
    closes = np.flatnonzero(edge & covered[:-1]).tolist() + ends[covered[ends] & covered[ends + 1]].tolist()
    out: dict[int, list[tuple[int, int]]] = {}
    for start, end in zip(sorted(opens), sorted(closes)):
        text = int(np.searchsorted(first, start, "right")) - 1
        out.setdefault(text, []).append((start - int(first[text]), end - int(first[text])))
    return out


def find_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = LEAST) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for every row.

    ``runs`` lists (start, length, period) in words, by start and then period;
    ``collapsed`` is the text with only the first period of every run, its words
    joined by single spaces.  Words are runs of non-space and compared as they
    are.  A text that is NULL, empty or blank has no words and no runs.
    Repeated rows and NULL ids stay; other columns are neither read nor returned.
    """

    def run(parts: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for part in parts:
            places, counts, lists, kept = _stretches(part, least), [], [], []
            for k, body in enumerate(part):
                words = (body.as_py() or b"").split()
                own = [runs(words[a:b], least) + (a, 0, 0) for a, b in places.get(k, ())]
                own = np.concatenate(own).tolist() if own else []
                counts.append(len(words))
                lists.append([{"start": a, "length": n, "period": p} for a, n, p in own])
                if own:
                    gone = np.zeros(len(words) + 1, np.int64)
                    for start, length, period in own:
                        gone[start + period] += 1
                        gone[start + length] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0).tolist()]
                kept.append(b" ".join(words).decode())
            yield [pa.array(counts, pa.int64()), pa.array(lists, pa.list_(_RUN)), pa.array(kept, pa.string())]

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    added = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return add_columns(rows, "text", added, run, keep_source=False).withColumnRenamed("id", doc_id)
