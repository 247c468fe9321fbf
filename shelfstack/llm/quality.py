"""Quality rules kept as a ledger of failure bits and measurements.

Every rule is evaluated once per document.  The ledger stores what was
measured and one bit per failed rule; a policy is a set of bits, so a changed
policy, or the question what each rule removes on its own, is answered from
the ledger without reading the texts again.  Everything runs as built-in
DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Matches a line that has a word; words are separated by the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated when found again in the same text.
WINDOW = 5

#: Rules by name, in the order of their bits, as SQL over the measurements.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": "2 * n_capitals > word_chars",
}
#: Policies by version: the rules that reject a document.
POLICIES = {1: ("few_words", "repeated_words"), 2: tuple(RULES)}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in set(rules))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements that the rules need.

    A NULL or empty text measures 0 everywhere.  Input columns with the names
    of measurements are replaced.
    """
    # Names of the caller's columns are put aside, so they cannot clash with those used here.
    own = [c for c in docs.columns if c not in MEASURES]
    kept = [f"own_{k}" for k in range(len(own))]
    body = docs.select(*[F.col(c).alias(k) for c, k in zip(own, kept)], F.coalesce(F.col(text), F.lit("")).alias("body"))
    # Each array is used more than once by the next step, so Spark computes it once and keeps it.
    split = body.select(
        *kept, "body",
        F.array_remove(F.split(F.regexp_replace("body", r"[\x09-\x0D]", " "), " "), "").alias("words"),
        F.filter(F.split("body", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    hashed = split.select(
        *kept,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size(F.split("body", f"[{SYMBOLS}]")) - 1).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.regexp_count("body", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    done = [*kept, *(m for m in MEASURES if m != "n_repeat_words")]
    # The low bits of each window's hash give way to its position, as many as the text's length needs.
    # Sorted, equal windows then stand side by side and still tell where they were.
    windows = hashed.withColumn("bits", F.expr("length(bin(n_words))")).select(*done, "hashes", "bits", _windows().alias("windows"))
    likely = windows.select(*done, "hashes", F.expr(
        "transform(filter(windows, (x, i) ->"
        " shiftright(x ^ get(windows, i + 1), bits) <=> 0L or shiftright(x ^ get(windows, i - 1), bits) <=> 0L),"
        " x -> x & (shiftleft(1L, bits) - 1))"
    ).alias("likely"))
    # In long texts few bits are left for the hash, so windows that seem repeated are compared again by their full hashes.
    full = likely.select(*done, F.expr(
        f"sort_array(transform(likely, i -> struct({_window_hash('i')} as hash, i as place)))"
    ).alias("full"))
    found = full.select(*done, F.expr(
        "sort_array(transform(filter(full, (x, i) -> x.hash <=> get(full, i + 1).hash or x.hash <=> get(full, i - 1).hash), x -> x.place))"
    ).alias("found"))
    covered = F.expr(
        f"aggregate(transform(found, (x, i) -> least({WINDOW}L, coalesce(get(found, i + 1) - x, {WINDOW}L))), 0L, (a, x) -> a + x)"
    )
    # A filter on the measurements would otherwise be moved below these steps and compute each of them many times.
    measured = found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).select(
        *kept, F.explode(F.array(F.struct(*MEASURES))).alias("measured")
    )
    return measured.select(*[F.col(k).alias(c) for c, k in zip(own, kept)], "measured.*")


def _window_hash(start: str) -> str:
    """The hash of the WINDOW words from a position on, as SQL."""
    return f"xxhash64({', '.join(f'get(hashes, int({start}) + {k})' for k in range(WINDOW))})"


def _windows() -> Column:
    """One sorted value for each run of WINDOW words: its hash above, its position below."""
    return F.expr(
        f"if(n_words < {WINDOW}, cast(array() as array<bigint>), sort_array(transform(sequence(0L, n_words - {WINDOW}),"
        f" i -> shiftleft(shiftright({_window_hash('i')}, bits), bits) | i)))"
    )


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measurements and ``failures``, the bits of all rules that the document fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return measure(docs, text).withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits))


def passes(policy: int) -> Column:
    """Whether a ledger row passes the policy of that version."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: int) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that fail no other rule of the policy.

    The ledger is first counted by its bits, which leaves at most one row per
    combination of rules.
    """
    mask = rule_mask(POLICIES[policy])
    counts = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(rule_mask((rule,))).alias("bit")) for rule in POLICIES[policy]
    ])
    failed = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    alone = F.col("bits") == F.col("r.bit")
    return counts.select("bits", "n", F.explode(rules).alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(failed, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("n_failed_alone"),
    )
