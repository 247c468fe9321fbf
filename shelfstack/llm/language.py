"""Identify the language of texts: multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of the labelled texts by language.  The table of log
probabilities is small and fixed in size (FEATURES numbers for each language),
travels to every task, and scores whole texts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstack.llm.exchange import text_bytes
from shelfstack.llm.grams import bytes_of
from shelfstack.llm.rows import add_columns, slices

FEATURES = 1 << 16
#: Languages a model can hold: with 4 bytes a feature, 64 MB in all.
LANGUAGES = 256
#: Added to every count, so an n-gram that a language never showed is only unlikely.
SMOOTHING = 0.5
UNKNOWN = "und"

#: ASCII letters are lower-cased; all other ASCII characters count as a space.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], dtype=np.uint32)


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Folded code points of all texts, and where each text's begin."""
    data, offsets = bytes_of(texts)
    codes = _FOLD[data]
    if not len(data) or data.max() < 128:
        return codes, offsets
    # UTF-8: a character's first byte tells how many follow; each of those holds six bits.
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    codes = codes[starts]
    wide = np.flatnonzero(codes >= 0xC0)
    lead, at = codes[wide], starts[wide]
    extra = 1 + (lead >= 0xE0) + (lead >= 0xF0)
    value = lead & (0x3F >> extra).astype(np.uint32)
    for k in range(1, 4):
        more = np.flatnonzero(extra >= k)
        value[more] = value[more] << 6 | data[np.minimum(at[more] + k, len(data) - 1)] & 0x3F
    codes[wide] = value
    return codes, np.searchsorted(starts, offsets)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of two and three characters of all texts, and where each text's begin.

    Characters are code points, so a run covers as many letters in every script.
    A text has two features for each character; beyond its ends it is spaces.
    """
    codes, offsets = _characters(texts)
    one, two = np.full(len(codes), 32, np.uint32), np.full(len(codes), 32, np.uint32)
    one[1:], two[2:] = codes[:-1], codes[:-2]
    edges = offsets[:-1][offsets[:-1] < len(codes)]
    one[edges], two[edges] = 32, 32
    later = edges[edges + 1 < len(codes)] + 1
    two[later] = 32
    found = np.empty((len(codes), 2), np.uint32)
    pair = one * np.uint32(0xC2B2AE35) + codes
    found[:, 0] = pair * np.uint32(0x9E3779B1) >> np.uint32(16)
    found[:, 1] = (two * np.uint32(0x27D4EB2F) + pair) * np.uint32(0x85EBCA77) >> np.uint32(16)
    return found.ravel(), 2 * offsets


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages in order, and the log probability of each feature (row) in each (column).

    Rows without a language are left out.  Raises ValueError for more than
    LANGUAGES distinct values, which is no column of languages.
    """
    labelled = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), text_bytes(text).alias("body"))
    known = sorted(r[0] for r in labelled.select("lang").distinct().limit(LANGUAGES + 1).collect())
    if len(known) > LANGUAGES:
        raise ValueError(f"more than {LANGUAGES} languages")
    place = {name: k for k, name in enumerate(known)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            langs = np.array([place[x] for x in batch.column("lang").to_pylist()])
            for start, end in slices(pa.compute.binary_length(batch.column("body"))):
                found, first = features(batch.column("body").slice(start, end - start))
                owner = np.repeat(langs[start:end], np.diff(first))
                for k in np.unique(langs[start:end]).tolist():
                    totals[k] = totals.get(k, 0) + np.bincount(found[owner == k], minlength=FEATURES)
        yield _rows(totals)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column("lang").to_pylist(), batch.column("counts")):
                totals[k] = totals.get(k, 0) + np.frombuffer(counts.as_py(), np.int64)
        yield _rows(totals)

    schema = "lang int, counts binary"
    # Tasks' tables are added up in two steps, so no task adds up those of all others.
    near = labelled.mapInArrow(count, schema).withColumn("part", F.pmod(F.spark_partition_id(), F.lit(64)))
    sums = near.repartition("lang", "part").select("lang", "counts").mapInArrow(add, schema).repartition("lang").mapInArrow(add, schema)
    counts = np.zeros((len(known), FEATURES))
    for row in sums.collect():
        counts[row["lang"]] += np.frombuffer(row["counts"], np.int64)
    counts += SMOOTHING
    return known, np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)


def _rows(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(totals), pa.int32()), pa.array([c.tobytes() for c in totals.values()], pa.binary())], names=["lang", "counts"]
    )


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; not so for NULL."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share (0 to 1) that the chosen language has among all.

    The whole text counts.  A text that is NULL or has no letter, and every
    text if the model knows no language, is ``und`` with score 0.  Of equally
    likely languages the first by name is chosen.
    """
    known, table = model
    shipped = docs.sparkSession.sparkContext.broadcast(table)

    def run(parts: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        columns = np.ascontiguousarray(shipped.value.T)
        for part in parts:
            found, first = features(part)
            full = np.flatnonzero(np.diff(first))
            sums = np.zeros((len(part), max(1, len(known))))
            for k, column in enumerate(columns if len(full) else ()):
                sums[full, k] = np.add.reduceat(column[found], first[full], dtype=np.float64)
            best = sums.argmax(axis=1)
            share = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            yield [pa.array([known[k] if known else None for k in best.tolist()], pa.string()), pa.array(share)]

    flag = "has_letter"
    while flag in docs.columns:
        flag += "_"
    lettered = docs.withColumn(flag, has_letter(F.col(text)))
    scored = add_columns(lettered, text, "lang_pred string, score double", run, keep_text)
    usable = F.col(flag) & F.col("lang_pred").isNotNull()
    return scored.withColumns({
        "score": F.when(usable, F.col("score")).otherwise(0.0), "lang_pred": F.when(usable, F.col("lang_pred")).otherwise(UNKNOWN),
    }).drop(flag)
