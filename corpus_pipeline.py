"""Turn raw documents into token ids for training, stage by stage.

Each stage takes what the one before it kept.  Stages are lazy functions of
(spark, docs, root); their results are written and read again in between, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstack.llm import bpe, decontaminate, quality, repeats, similar
from shelfstack.session import new_work_dir, table_path

QUALITY_POLICY = 2


def _set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """Rename all columns but those used, so that none clashes with what a stage adds; also return the columns as they were."""
    names = {c: c if c in used else f"own_column_{k}" for k, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(names[c]).alias(c) for c in docs.columns]


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the current quality policy; a NULL or empty text has too few words.

    Whole texts are judged, however long.  The documents' own columns stay as they are, whatever their names.
    """
    apart, own = _set_aside(docs, "text")
    return quality.ledger(apart).where(quality.passes(QUALITY_POLICY)).select(*own)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents that near copies connect keep the one with the smallest id; of repeated rows, one.

    Documents without an id cannot be told apart and stay.
    """
    first = similar.groups(docs).where("component_id = doc_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).union(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has; texts without any stay as they are, NULL and empty ones too."""
    apart, own = _set_aside(docs, "doc_id", "text", "n_chars")
    cut = repeats.remove_repeats(apart.withColumn("whole_text", F.col("text")))
    changed = F.size("removed") > 0
    new = {"text": F.when(changed, F.col("kept_text")).otherwise(F.col("whole_text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length("kept_text")).otherwise(F.col("n_chars"))
    return cut.withColumns(new).select(*own)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items; a NULL or empty text repeats nothing."""
    items = spark.read.parquet(table_path(root, "benchmark"))
    apart, own = _set_aside(docs, "text")
    return decontaminate.find_items(apart, items).where(~decontaminate.contaminated()).select(*own)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts, and note whether decoding gives each text back; a NULL or empty text has no ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode_and_check(docs.select("doc_id", "lang", "source", "text"), tokenizer)
    return encoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), "decodes")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; an empty table gives an empty result."""
    docs = spark.read.parquet(table_path(root, "documents"))
    folder = new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
