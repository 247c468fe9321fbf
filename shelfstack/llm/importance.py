"""Draw the documents whose words are most like those of a target corpus (importance resampling).

Words and runs of words are hashed into a fixed number of buckets.  A bucket's
gain says how much more often the target has it than the documents do; a
document's weight is the mean gain of its features.  Weights get a fixed noise
for each document before the highest are drawn, which samples without
replacement in proportion to the weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstack.llm.rows import add_columns
from shelfstack.session import new_work_dir

BUCKETS = 10_000
#: Tasks that add up the counts of all others.
SUMS = 16
#: Bytes of a text that are split into words at a time.
BLOCK = 4 << 20
#: Lower-cases A-Z and blanks all other ASCII characters but letters and digits; bytes of other characters stay.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def word_runs(text: bytes, longest: int = 1) -> Iterator[list[int]]:
    """CRC-32 hashes of all runs of 1 to ``longest`` words, joined by spaces, in lists; every first list is of single words."""
    text, start, before = text.translate(FOLD), 0, []
    while start < len(text):
        end = text.find(b" ", start + BLOCK)
        end = len(text) if end < 0 else end
        words = text[start:end].split()
        yield (seeds := list(map(crc32, words)))
        if longest > 1:
            # Words of the block before are taken along, for runs that end in this one.
            spaced, old = [b" " + w for w in before + words], len(before)
            seeds = list(map(crc32, before)) + seeds
            for n in range(1, longest):
                seeds = list(map(crc32, spaced[n:], seeds))
                yield seeds[max(0, old - n) :]
            before = (before + words)[1 - longest :]
        start = end


def tally(texts: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> list[int]:
    """How many features of all texts fall into each bucket; ``texts`` has one column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for found in word_runs(text.as_py() or b"", longest):
                    total.update(map(buckets.__rmod__, found))
        yield row(total[bucket] for bucket in range(buckets))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for counts in batch.column(0):
                total += counts.values.to_numpy()
        yield row(total)

    def row(counts: Iterable[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([list(counts)], pa.list_(pa.int64()))], names=["counts"])

    bodies, shape = texts.select(F.col(texts.columns[0]).cast("binary")), "counts array<long>"
    sums = bodies.mapInArrow(count, shape).repartition(SUMS).mapInArrow(add, shape).toArrow()["counts"]
    return np.sum([x.values.to_numpy() for x in sums], axis=0).tolist()


def gains(held: list[int], wanted: list[int]) -> list[int]:
    """For each bucket 1000 times the logarithm of its share in the target over its share in the documents, each count one up."""
    all_held, all_wanted = sum(held) + len(held), sum(wanted) + len(wanted)
    return [math.floor(1000 * math.log((t + 1) * all_held / ((s + 1) * all_wanted))) for s, t in zip(held, wanted)]


def weigh(docs: DataFrame, gain: list[int], longest: int = 1) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` to rows of id and text; the text is not returned."""
    shipped, buckets = docs.sparkSession.sparkContext.broadcast(gain), len(gain)

    def run(parts: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        value = shipped.value.__getitem__
        for part in parts:
            rows = []
            for text in part:
                words = features = total = 0
                for k, found in enumerate(word_runs(text.as_py() or b"", longest)):
                    words += 0 if k % longest else len(found)
                    features += len(found)
                    total += sum(map(value, map(buckets.__rmod__, found)))
                rows.append((words, features, total // features if features else 0))
            yield [pa.array(column, pa.int64()) for column in zip(*rows)]

    return add_columns(docs, "text", "n_words long, n_features long, weight long", run, keep_source=False)


def noise(doc_id: str, seed: str) -> Column:
    """Gumbel noise in thousandths that depends on id and seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
    seed: str = "2024", doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row of ``docs``.

    Of the rows with at least ``least_words`` words, ``percent`` hundredths are
    drawn: those with the highest scores, the smaller id first among equals.
    ``rank`` counts them from 1 and is NULL for all others.  ``target`` has a
    column named like ``text``.  Texts are read whole.  A NULL or empty text has
    no features and weighs 0; NULL ids share their noise and come first among
    equal scores.  Repeated rows are drawn one by one.  Empty tables are fine,
    and other columns are neither read nor returned.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "importance")
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    gain = gains(tally(rows.select("text"), longest=longest), tally(target.select(text), longest=longest))
    weighed = weigh(rows, gain, longest).withColumn("score", F.col("weight") + noise("id", seed))
    weighed.write.parquet(folder)
    weighed = spark.read.schema(weighed.schema).parquet(folder)
    fit = F.col("n_words") >= least_words
    # Scores are whole numbers between bounds that the noise and the logarithms set, some 200,000 at most however many
    # documents there are.  So a table of scores tells each document how many come before its own score.
    counts = sorted(weighed.where(fit).groupBy("score").count().collect(), reverse=True)
    draws = sum(n for _, n in counts) * percent // 100
    ahead = [0, *accumulate(n for _, n in counts)]
    before = spark.createDataFrame([(score, k) for (score, _), k in zip(counts, ahead) if k < draws], "score long, ahead long")
    placed = weighed.join(F.broadcast(before), "score", "left")
    near = fit & F.col("ahead").isNotNull()
    place = F.expr("ahead + row_number() over (partition by score order by id, n_features, weight)")
    ranked = placed.where(near).withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= draws, F.col("rank")))
    rest = placed.where(~near).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(F.col("id").alias(doc_id), "n_words", "n_features", "weight", "score", "rank")
