"""Corpus jobs: each reads whole tables under ``root`` and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstack.llm import (
    bpe,
    decontaminate,
    importance,
    language,
    lm_score,
    quality,
    repeats,
    sharding,
    similar,
    url_rules,
    vantage,
    warc,
)
from shelfstack.session import new_work_dir, table_path

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
SHARDS = 24
QUALITY_POLICY = 2


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the longest URL rule that fits it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _read(spark, root, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into shards of nearly equal bytes."""
    work = new_work_dir(spark, "sharding")
    text = F.coalesce("text", F.lit(""))
    _read(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        sharding.slot_of("doc_id", "text").alias("virtual_slot"),
    ).write.parquet(f"{work}/records")
    records = spark.read.parquet(f"{work}/records")
    slots = sharding.slot_sizes(records)
    first = sharding.first_map(SHARDS)
    sharding.save_map(spark, f"{work}/map", 0, first)
    balanced = sharding.rebalance(first, {k: size for k, (size, _) in slots.items()}, SHARDS)
    sharding.save_map(spark, f"{work}/map", 1, balanced)
    placed = sharding.place(
        records, sharding.load_map(spark, f"{work}/map", 1), {k: n for k, (_, n) in slots.items()},
        ["doc_id", "text_crc32", "size"],
    )
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document, note the rules it fails and apply the current policy."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    rows = quality.ledger(docs)
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(1)).alias("base_failed"), quality.passes(QUALITY_POLICY).alias("kept"),
        "n_lines", "n_capitals", "failures",
    )


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document into byte-level BPE ids and decode them again.

    The tokenizer file lies in the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = _read(spark, root, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, tokenizer, keep_text=False)
    digested = encoded.select(
        "doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
    )
    return bpe.decode(digested, tokenizer).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Count the words of every document that repeat benchmark items, and name the items."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_items(docs, _read(spark, root, "benchmark"), keep_text=False)
    items = F.array_sort(F.col("found_items").cast("array<string>"))
    return found.select(
        "doc_id", "n_words", decontaminate.n_hit().alias("n_hit"),
        F.size("found_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"),
    )


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove from every document the passages that documents with smaller ids have."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id", "n_words", repeats.n_removed().alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256")
    )


def group_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents that near copies connect."""
    return similar.groups(_read(spark, root, "documents").select("doc_id", "text"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, give every record its own gzip member, and read them back."""
    work = new_work_dir(spark, "archives")
    warc.write_archives(_read(spark, root, "pages").select("page_id", "url", "html"), f"{work}/streams")
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(f"{work}/streams").select("path")
    index = warc.normalise(archives, f"{work}/members", f"{work}/index")
    return warc.read_records(index).select(
        "page_id", "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "stated_digest").alias("payload_digest"), "record_type", "refers_to",
    )


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document; a quarter of them is never learned from."""
    docs = _read(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    docs = docs.withColumn("held_out", held_out)
    model = language.learn(docs.where("not held_out"))
    return language.predict(docs.select("doc_id", "held_out", "text"), model, keep_text=False)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by how familiar its words are to all other documents."""
    return lm_score.score(_read(spark, root, "documents").select("doc_id", "text"))


def find_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every vector whose id is divisible by 50; the search is exact."""
    return vantage.nearest(_read(spark, root, "embeddings"), "id % 50 = 0", k=5, factor=1.0)


def draw_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents of 20 words or more, preferring words that the benchmark uses."""
    drawn = importance.resample(_read(spark, root, "documents"), _read(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
