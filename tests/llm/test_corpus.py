"""Corpus operators against plain-Python versions on small rows, odd ones included.

All texts, pages and benchmark items here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfstack.llm import bpe, decontaminate, exchange, language, lm_score, quality, repeats, sharding, similar, url_rules, warc
from shelfstack.session import new_work_dir

DOCS = "doc_id long, text string, n_words string, chunk string"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Passages shared between documents, copies, near copies, repeated rows and odd texts."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)] + ["É", "ß", "中文"]
    passage = " ".join(rng.choices(words, k=40))
    rows = [(k, " ".join(rng.choices(words, k=60)) + (" " + passage if k % 3 == 0 else "")) for k in range(1, 40)]
    base = rng.choices(words, k=120)
    for k in range(40, 60):
        own = list(base)
        own[k] = "changed"
        rows.append((k, "\n".join(own).upper() if k % 2 else " ".join(own)))
    rows += [(60, None), (61, ""), (62, " \t\n"), (63, "one two"), (64, "One  two"), (None, passage), (5, rows[4][1]), (5, rows[4][1])]
    rows += [(65, "x " * 3000), (66, "a\n" * 50 + "b")]
    return [(i, t, "taken", "taken") for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS)


@pytest.fixture(autouse=True)
def small_chunks(monkeypatch):
    monkeypatch.setattr(exchange, "CHUNK_BYTES", 4_000)


def test_longest_url_rule_decides(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("b.org", "/x/y", "block"), ("b.org", "/x/y", "allow"), (None, "/", "block")]
    urls = {
        "http://a.example.net/en/1": ("example.net/en/", "allow"), "HTTP://A.EXAMPLE.NET/EN/1": ("net/", "block"),
        "http://b.org/x/yes?q": ("b.org/x/y", "block"), "http://b.org/x": (None, "allow"), "http://internet/": (None, "allow"),
        "http://net": (None, "allow"), "no scheme net/": (None, "allow"), None: (None, "allow"), "http://net/?/en/": ("net/", "block"),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls] * 2, "url string, verdict string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == 2 * len(urls)
    assert {r["url"]: (r["rule"], r["verdict"]) for r in got} == urls
    none = url_rules.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"))
    assert {r["verdict"] for r in none.collect()} == {"allow"}


def test_quality_measures_equal_plain_counts(docs, texts):
    got = Counter((r["doc_id"], int(r["n_words"]), r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) for r in quality.ledger(docs).collect())
    want = Counter()
    for i, text, *_ in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(runs)
        repeated = {j for k, run in enumerate(runs) if times[run] > 1 for j in range(k, k + 5)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
        want[i, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)] += 1
    assert got == want


def test_ablation_counts_what_each_rule_removes_alone(spark):
    few, repeated = quality.rule_mask(("few_words",)), quality.rule_mask(("repeated_words",))
    rows = spark.createDataFrame([(few,), (few,), (few | repeated,), (0,)], "failures int")
    got = {r["rule"]: (r["n_failed"], r["n_failed_alone"]) for r in quality.ablation(rows, 1).collect()}
    assert got == {"few_words": (3, 2), "repeated_words": (1, 0)}
    assert rows.where(quality.passes(1)).count() == 1


def test_fragments_encode_like_whole_texts(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, rng = Tokenizer.from_file(path), random.Random(3)
    parts = ["a", "b", "!", "'s", "'", " ", "  ", "\n", "é", "ñ", "1", "<|endoftext|>", "<|", "\xa0", "　", "中文", "😀", "Qz", "---", "'ll", "aaa"]
    rows = [("".join(rng.choices(parts, k=rng.randint(0, 14))),) for _ in range(3000)] + [(None,)]
    df = bpe.decode(bpe.encode(spark.createDataFrame(rows, "text string"), path).withColumn("ids", F.col("token_ids")), path, ids="ids")
    for row in df.collect():
        assert row["token_ids"] == whole.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")


@pytest.mark.parametrize("pass_bytes", [1 << 20, 150])
def test_benchmark_windows_are_all_found(spark, docs, texts, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontaminate, "PASS_BYTES", pass_bytes)
    own = [decontaminate.folded_words((t or "").encode()) for _, t, *_ in texts]
    items = [(1, b" ".join(own[2][5:30]).decode()), (2, "ONE two"), (3, b" ".join(own[8][10:22]).decode()), (4, None), (5, "..."), (None, "x"), (2, "changed")]
    wanted = []
    for item, text in items:
        words = decontaminate.folded_words((text or "").encode())
        size = min(13, len(words))
        wanted += [(item, words[k : k + size]) for k in range(len(words) - size + 1)] if words and item else []
    want = Counter()
    for (i, *_), words in zip(texts, own):
        hit, seen = set(), set()
        for item, run in wanted:
            for k in range(len(words) - len(run) + 1):
                if words[k : k + len(run)] == run:
                    hit.update(range(k, k + len(run)))
                    seen.add(item)
        want[i, len(words), len(hit), tuple(sorted(seen))] += 1
    found = decontaminate.find_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = found.select("doc_id", "n_words", decontaminate.n_hit().alias("n"), "found_items").collect()
    assert Counter((r["doc_id"], r["n_words"], r["n"], tuple(r["found_items"])) for r in got) == want


def test_only_later_documents_lose_repeated_passages(docs, texts):
    first: dict[tuple, int] = {}
    split = [(i, (t or "").encode().split()) for i, t, *_ in texts]
    for i, words in split:
        for k in range(len(words) - 12 if i is not None else 0):
            run = tuple(words[k : k + 13])
            first[run] = min(first.get(run, i), i)
    want = Counter()
    for i, words in split:
        starts = [k for k in range(len(words) - 12) if i is not None and first[tuple(words[k : k + 13])] < i]
        gone = {j for k in starts for j in range(k, k + 13)}
        want[i, len(words), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()] += 1
    got = repeats.remove_repeats(docs).collect()
    assert Counter((r["doc_id"], r["n_words"], r["kept_text"]) for r in got) == want
    assert {r["chunk"] for r in got} == {"taken"}


def test_similar_documents_share_a_component(docs, texts):
    sets = []
    for i, text, *_ in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    label = {k: k for k in range(len(texts))}
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if texts[a][0] is not None and texts[b][0] is not None and x and 100 * len(x & y) >= 80 * len(x | y):
                old, new = label[a], label[b]
                label = {k: new if v == old else v for k, v in label.items()}
    least = {v: min(texts[k][0] for k in label if label[k] == v and texts[k][0] is not None) for k, v in label.items() if texts[k][0] is not None}
    want = Counter((texts[k][0], len(sets[k]), least.get(v)) for k, v in label.items())
    assert Counter(map(tuple, similar.groups(docs).collect())) == want


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    kinds = {"xa": "the and ing tion of with".split(), "xb": "der und ung schön ist ein".split()}
    rows = [(k, lang, " ".join(rng.choices(own, k=20))) for k in range(60) for lang, own in kinds.items()]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language.learn(df.where("doc_id < 40"))
    odd = spark.createDataFrame([(0, "?", None), (0, "?", ""), (0, "?", "12 %")], df.schema)
    got = language.predict(df.where("doc_id >= 40").union(odd), model).collect()
    assert all(r["lang_pred"] == ("und" if r["lang"] == "?" else r["lang"]) and 0 <= r["score"] <= 1 for r in got)


def test_languages_of_one_script_differ_by_letter_pairs(spark):
    rows = [(k, lang, " ".join([word] * (3 + k % 5))) for k in range(20) for lang, word in (("xa", "გაბუგ"), ("xb", "გუბაგ"))]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    got = language.predict(df.where("doc_id >= 10"), language.learn(df.where("doc_id < 10"))).collect()
    assert len(got) == 20 and all(r["lang_pred"] == r["lang"] for r in got)


def test_characters_are_code_points():
    texts = ["Aé", "", "中文 ß", "x", "🙂Жz"]
    codes, first = language._characters(pa.array([t.encode() for t in texts], pa.binary()))
    assert codes.tolist() == [ord(c) for c in "".join(texts).replace("A", "a")] and first.tolist() == [0, 2, 2, 6, 7, 10]


def test_scores_leave_out_the_documents_own_words(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "A b c"), (3, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in lm_score.score(df).collect()}
    # Outside document 1 there are 3 words, one of them a, which b follows.
    assert got[1]["log_score"] == pytest.approx(__import__("math").log(1 / 3) + 0)
    assert (got[3]["n_words"], got[3]["log_score"], got[3]["perplexity"]) == (0, 0.0, None)


def test_scores_back_off_from_three_words(docs, texts):
    words = [(t or "").encode().lower().split() for _, t, *_ in texts]
    grams = [Counter(tuple(w[k : k + n]) for n in (1, 2, 3) for k in range(len(w) - n + 1)) for w in words]
    everywhere = sum(grams, Counter())
    want = []
    for (doc_id, *_), own, w in zip(texts, grams, words):
        total = 0.0
        for k in range(len(w)):
            longest = min(k + 1, 3)
            for n in range(longest, 0, -1):
                gram = tuple(w[k - n + 1 : k + 1])
                seen = everywhere[gram] - own[gram]
                if seen or n == 1:
                    known = everywhere[gram[:-1]] - own[gram[:-1]] if n > 1 else sum(map(len, words)) - len(w)
                    total += math.log(max(seen, 1) / known) + (longest - n) * math.log(0.4)
                    break
        want.append((doc_id or 0, len(w), total))
    got = sorted((r["doc_id"] or 0, r["n_words"], r["log_score"]) for r in lm_score.score(docs).collect())
    assert [r[:2] for r in got] == [r[:2] for r in sorted(want)]
    assert [r[2] for r in got] == pytest.approx([r[2] for r in sorted(want)])


def test_fluent_text_scores_above_its_word_pairs_in_another_order(spark):
    texts = ["a b c"] * 3 + ["x b d"] * 3 + ["a b d", "a b c"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["log_score"] for r in lm_score.score(df).collect()}
    assert got[7] > got[6] + 1


def test_archives_give_every_page_back(spark):
    long = "x\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(3, "http://a/", long), (1, None, long), (7, "http://b/\r\nX: y", "short"), (8, "u", "short"), (9, "u", None), (1, "u", long), (None, "u", long)]
    work = new_work_dir(spark, "archive_test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{work}/a")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(f"{work}/a")
    index = warc.normalise(files, f"{work}/b", f"{work}/c")
    got = Counter((r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload"] and bytes(r["payload"]).decode()) for r in warc.read_records(index).collect())
    stored, size = (1, "response", None, len(long), long), len(long)
    assert got == Counter([stored, stored, (3, "revisit", 1, size, None), (None, "revisit", 1, size, None),
                           (7, "response", None, 5, "short"), (8, "response", None, 5, "short"), (9, "response", None, 0, b"")])


def test_a_cut_archive_is_an_error():
    with pytest.raises(ValueError):
        list(warc.split_records(iter([b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc"])))


def test_rebalancing_moves_few_slots_and_evens_sizes(spark):
    rng = random.Random(1)
    sizes = {k: rng.randint(1, 1000) for k in range(sharding.SLOTS)}
    first = sharding.rebalance(sharding.first_map(10), sizes, 10)
    grown = sharding.rebalance(first, sizes, 11)
    load = Counter()
    for slot, shard in grown.items():
        load[shard] += sizes[slot]
    assert len(load) == 11 and max(load.values()) - min(load.values()) <= 1000
    assert sum(first[k] != grown[k] for k in first) < sharding.SLOTS / 5


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(none).count() == 0
    assert similar.groups(none).count() == 0
    assert lm_score.score(none).count() == 0
    assert quality.ledger(none).count() == 0
    assert language.predict(none, language.learn(none.withColumn("lang", F.lit("xa")))).count() == 0
    assert decontaminate.find_items(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


@pytest.mark.parametrize("giant", [0, 900_000])
def test_shards_get_equal_shares_and_few_slots_move(giant):
    rng = random.Random(6)
    sizes = {slot: int(rng.paretovariate(2) * 100) for slot in range(4000)} | {7: giant}
    slots = sharding.first_map(24)
    for shards in (24, 25):
        balanced = sharding.rebalance(slots, sizes, shards)
        load = [0] * shards
        for slot, shard in balanced.items():
            load[shard] += sizes.get(slot, 0)
        even = sorted(load)[: -1 if giant else None]
        assert even[-1] < 1.01 * even[0] and (not giant or max(load) == giant)
        assert sharding.rebalance(balanced, sizes, shards) == balanced
        moved = sum(sizes.get(slot, 0) for slot in slots if balanced[slot] != slots[slot])
        assert shards == 24 or moved < 1.5 * even[0]  # about what the new shard holds
        slots = balanced


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_very_long_white_space_is_encoded():
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    theirs = tokenizers.Tokenizer.from_file(path)
    for text in ("a" + " " * 20_000 + "b", "\n" * 15_000 + " 's", " " * 11_000 + "9", " \t\n" * 4_000):
        assert bpe.encoder(path).encode([text.encode()])[0].tolist() == theirs.encode(text, add_special_tokens=False).ids
    assert len(bpe.encoder(path).encode([(" " * 1_000_000 + "a").encode()])[0]) > 0


def test_columns_of_the_caller_stay(spark):
    """Input columns may be called like columns that the operators use inside."""
    names = ["best", "hit_host", "hit_path", "has_letter", "digest", "key"]
    rows = spark.createDataFrame([("http://a.net/x", "eins zwei drei", *names)], ["url", "text", *names])
    judged = url_rules.judge_urls(rows, spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string"))
    model = language.learn(spark.createDataFrame([("eins zwei", "de"), ("one two", "en")], "text string, lang string"))
    spoken = language.predict(rows, model)
    assert judged.first()["verdict"] == "block" and spoken.first()["lang_pred"] == "de"
    for result in (judged, spoken):
        assert [result.first()[name] for name in names] == names


def test_long_texts_without_repeats_have_none(spark):
    """A text of millions of distinct words, generated by Spark; at its end five words come again."""
    text = spark.range(1).select(F.expr("array_join(transform(sequence(1, 6000000), i -> string(i)), ' ')").alias("text"))
    rows = text.union(text.select(F.concat("text", F.lit(" 7 8 9 10 11"))))
    assert sorted(r[0] for r in quality.measure(rows).select("n_repeat_words").collect()) == [0, 10]


def test_repetitive_benchmark_items_are_one_window():
    search = decontaminate.searches([(k, b"again " * 20_000) for k in range(3)])[0]
    assert search.items == [{0, 1, 2}]
    assert len(list(search.find([b"again"] * 50_000))) == 50_000 - decontaminate.WINDOW + 1


def test_chunks_are_even_in_bytes(spark):
    """Long neighbours, many short texts and rows without an id or text."""
    size = F.when(F.col("id") % 10_000 < 50, 5_000).when(F.col("id") % 7 == 0, 0).otherwise(40)
    docs = spark.range(60_000).select(
        F.when(F.col("id") % 1000 != 1, F.col("id")).alias("id"), F.when(F.col("id") % 1000 != 2, F.repeat(F.lit("x"), size.cast("int"))).alias("text")
    )
    chunked, count = exchange.with_chunks(docs, "id", "text", 20_000)
    sizes = [r[0] for r in chunked.where("id is not null").groupBy("chunk").agg(F.sum(F.octet_length("text"))).collect()]
    assert count > 100 and max(sizes) < 2 * 20_000
    edges = chunked.where("id is not null").groupBy("chunk").agg(F.min("id"), F.max("id")).orderBy("chunk").collect()
    assert all(a[2] < b[1] for a, b in zip(edges, edges[1:]))
