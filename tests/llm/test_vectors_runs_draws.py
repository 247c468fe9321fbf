"""Nearest vectors, periodic runs and importance resampling against plain-Python versions.

All vectors and texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shelfstack.llm import importance, periodic, vantage

VECTORS = "vec_id long, embedding array<float>, region string, score int"


def _nearest(rows: list[tuple], asks, k: int) -> set[tuple]:
    """Every query against every vector, in plain double arithmetic."""
    usable = {i: [float(x) for x in v] for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    found = set()
    for q, a in usable.items():
        if asks(q):
            cosines = sorted(
                (-sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a)) / math.sqrt(sum(y * y for y in b)), i)
                for i, b in usable.items() if i != q
            )
            found |= {(q, rank, i, round(-c, 9)) for rank, (c, i) in enumerate(cosines[:k], 1)}
    return found


def _vectors() -> list[tuple]:
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(12, 8))
    rows = [(k, (middles[k % 12] + 0.2 * rng.normal(size=8)).astype(np.float32).tolist()) for k in range(400)]
    rows += [(400 + k, rows[7][1]) for k in range(40)]  # a group of equal vectors
    return rows + [
        (500, None), (501, []), (502, [0.0] * 8), (503, [float("nan")] + [1.0] * 7), (504, [float("inf")] * 8),
        (505, [None] + [1.0] * 7), (None, rows[0][1]), (506, rows[10][1][:5]), (20, rows[20][1]),
    ]


@pytest.mark.parametrize("shard_values", [1 << 20, 200])
def test_factor_one_finds_the_nearest_vectors(spark, monkeypatch, shard_values):
    monkeypatch.setattr(vantage, "REGION_ROWS", 60)
    monkeypatch.setattr(vantage, "LEAF_ROWS", 8)
    monkeypatch.setattr(vantage, "SHARD_VALUES", shard_values)
    monkeypatch.setattr(vantage, "BLOCK_ROWS", 7)
    monkeypatch.setattr(vantage, "PAIRS", 100)
    rows = _vectors()
    got = vantage.nearest(spark.createDataFrame([(*r, "taken", 1) for r in rows], VECTORS), "id % 10 = 0", k=5)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert {(r["query_id"], r["rank"], r["vec_id"], round(r["score"], 9)) for r in got.collect()} == _nearest(rows, lambda i: i % 10 == 0, 5)


def test_a_larger_factor_skips_vectors_but_finds_most_neighbours(spark, monkeypatch):
    monkeypatch.setattr(vantage, "LEAF_ROWS", 8)
    rows = _vectors()
    got = {(r["query_id"], r["vec_id"]) for r in vantage.nearest(spark.createDataFrame([(*r, "", 1) for r in rows], VECTORS), "id % 10 = 0", factor=1.5).collect()}
    want = {(q, i) for q, _, i, _ in _nearest(rows, lambda i: i % 10 == 0, 5)}
    assert len(got & want) >= 0.9 * len(want)


def test_few_or_no_vectors(spark):
    def found(rows):
        return {tuple(r)[:3] for r in vantage.nearest(spark.createDataFrame([(*r, "", 1) for r in rows], VECTORS), "true").collect()}

    assert found([]) == found([(1, None)]) == found([(1, [1.0])]) == set()
    assert found([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [2.0, 0.0])]) == {(1, 1, 3), (1, 2, 2), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)}


def _lyndon(codes: list[int]) -> list[int]:
    """Each place's longest word that is less than all of its own endings."""
    return [
        max(j - i for j in range(i + 1, len(codes) + 1) if all(codes[i:j] < codes[k:j] for k in range(i + 1, j)))
        for i in range(len(codes))
    ]


def _runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Every period at every place, kept if no smaller one explains the same words."""
    found: list[tuple[int, int, int]] = []
    for period in range(1, len(words) // 2 + 1):
        same = "".join("x" if a == b else "." for a, b in zip(words, words[period:]))
        for match in re.finditer("x+", same):
            start, length = match.start(), len(match[0]) + period
            inner = any(s <= start and start + length <= s + n for s, n, _ in found)
            if length >= 2 * period and not inner:
                found.append((start, length, period))
    return sorted(r for r in found if r[1] >= least)


def test_lyndon_lengths_and_runs_of_random_words():
    rng = random.Random(9)
    for _ in range(1500):
        words = rng.choices(range(rng.randint(1, 4)), k=rng.randint(0, 24))
        codes = [sorted(set(words)).index(w) for w in words]
        assert periodic.lyndon_lengths(codes) == _lyndon(codes)
        for least in (2, 12):
            assert list(map(tuple, periodic.runs([b"%d" % w for w in words], least).tolist())) == _runs(words, least)


def test_runs_of_texts_are_found_and_collapsed(spark):
    rng = random.Random(4)
    plain = [f"w{k}" for k in range(90)]
    loops = [" ".join(rng.choices("ab", k=60)) for _ in range(30)]
    texts = [
        None, "", " \n\t", "one", "x " * 5000, " ".join(plain), " ".join(plain + plain), " ".join(plain[:7] * 4 + plain + plain[3:8] * 3),
        "A a " * 8, "  b " * 9, *loops, "y z " * 6, "y z " * 6,
    ]
    docs = spark.createDataFrame([(k if k else None, t, -1) for k, t in enumerate(texts)], "doc_id long, text string, runs int").coalesce(1)
    got = periodic.find_runs(docs).collect()
    assert len(got) == len(texts)
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row["doc_id"] or 0] or "")
        want = _runs(words, 12)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert (row["n_words"], [tuple(r) for r in row["runs"]]) == (len(words), want)
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic.find_runs(docs.limit(0)).collect() == []


def _features(text: str | None, longest: int) -> tuple[list[str], list[str]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_counts(spark, monkeypatch, longest):
    monkeypatch.setattr(importance, "BLOCK", 50)
    rng = random.Random(8)
    words = [f"w{k}" for k in range(60)] + ["É", "Ab", "x-y", "中文", "ß9"]
    texts = [" ".join(rng.choices(words, k=rng.choice([5, 19, 20, 40, 200]))) for _ in range(150)] + [None, "", "--", "a b " * 30]
    rows = [(k, t) for k, t in enumerate(texts)] + [(3, texts[3]), (None, texts[4])]
    items = [" ".join(rng.choices(words[:20], k=30)), None]
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10_000
    held, wanted = (Counter(bucket(f) for t in ts for f in _features(t, longest)[1]) for ts in ([t for _, t in rows], items))
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (held.total() + 10_000) / ((held[b] + 1) * (wanted.total() + 10_000))))
    want = []
    for i, text in rows:
        own, features = _features(text, longest)
        weight = sum(gain(bucket(f)) for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append((i, len(own), len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    fit = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    drawn = fit[: 30 * len(fit) // 100]
    docs = spark.createDataFrame([(*r, "taken") for r in rows], "doc_id long, text string, score string")
    got = importance.resample(docs, spark.createDataFrame([(t,) for t in items], "text string"), percent=30, longest=longest).collect()
    assert Counter(tuple(r)[:5] for r in got) == Counter(want)
    assert [tuple(r)[:5] for r in sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])] == drawn
    none = importance.resample(docs.limit(0), docs.limit(0))
    assert none.collect() == [] and none.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
