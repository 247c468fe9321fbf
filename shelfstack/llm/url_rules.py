"""Allow and block lists for URLs, matched by hashed host and path expressions.

A rule names a host and a path.  It fits that host and every subdomain when
the URL's path starts with the rule's path; the longest fitting rule decides.
Each URL is expanded into the expressions a rule could be filed under (every
host suffix with every leading directory of the path), joined to the rules on
the first 32 bits of their SHA-256, and a hit counts only when the whole digest
and the rule's full path agree.  Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Hex digits of a digest that take part in the join.
PREFIX_DIGITS = 8
ALLOW, BLOCK = "allow", "block"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.translate(host, UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + F.lit(3))).otherwise(F.lit(""))


def _directory(path: Column) -> Column:
    """The path up to and with its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)", 1)


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def filed_rules(rules: DataFrame) -> DataFrame:
    """Rules (host, path, verdict) with the digest they are filed under.

    Rules without a host, path or verdict are left out.  Of rules for the same
    host and path, block wins.
    """
    clean = (
        rules.select(F.translate("host", UPPER, UPPER.lower()).alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
        .where("rule_host <> '' and rule_path is not null and verdict is not null")
        .groupBy("rule_host", "rule_path")
        .agg(F.max("verdict").alias("rule_verdict"))
    )
    digest = _digest(F.concat("rule_host", _directory(F.col("rule_path"))))
    return clean.withColumns({"rule_digest": digest, "rule_key": F.substring(digest, 1, PREFIX_DIGITS)})


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW) -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``.

    ``rule`` is the deciding rule's host and path, NULL when none fits; the
    verdict is then ``default``.  A NULL url, or one without ``://``, has an
    empty host and path and so no rule.  Repeated rows stay; input columns
    with the names of the new ones are replaced.
    """
    filed = filed_rules(rules)
    # No rule is deeper than these two, so longer expressions cannot match.
    labels, folders = filed.agg(
        F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")))
    ).first()
    pages = pages.drop("rule", "verdict").withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    # Work on distinct addresses: a site's popular page is expanded once.
    expanded = (
        pages.select("host", "path").where("host <> ''").distinct()
        .withColumn("parts", F.split("host", r"\."))
        .withColumn("suffix", F.explode(_suffixes(labels or 0)))
        .withColumn("folder", F.explode(_folders(folders or 0)))
        .withColumn("digest", _digest(F.concat("suffix", "folder")))
        .withColumn("key", F.substring("digest", 1, PREFIX_DIGITS))
    )
    confirmed = F.expr("digest = rule_digest and rule_host = suffix and startswith(path, rule_path)")
    hits = expanded.join(filed, F.col("key") == F.col("rule_key")).where(confirmed)
    rule = F.concat("rule_host", "rule_path")
    best = hits.groupBy(F.col("host").alias("hit_host"), F.col("path").alias("hit_path")).agg(
        F.max(F.struct(F.length(rule).alias("size"), F.length("rule_host").alias("host_size"), rule.alias("rule"),
                       F.col("rule_verdict").alias("verdict"))).alias("best")
    )
    # Columns are named by their table: the input may have columns called like those of ``best``.
    found = best["best"]
    return pages.join(best, (pages["host"] == best["hit_host"]) & (pages["path"] == best["hit_path"]), "left").select(
        *[pages[c] for c in pages.columns], found["rule"].alias("rule"), F.coalesce(found["verdict"], F.lit(default)).alias("verdict")
    )


def _suffixes(most: int) -> Column:
    """Every run of whole labels that ends the host, up to ``most`` labels."""
    return F.expr(
        f"transform(sequence(1, greatest(1, least(size(parts), {most}))),"
        " n -> array_join(slice(parts, size(parts) - n + 1, n), '.'))"
    )


def _folders(most: int) -> Column:
    """Every leading directory of the path, and the empty one, up to ``most`` slashes."""
    return F.expr(
        f"transform(sequence(0, least(size(split(path, '/')) - 1, {most})), n -> if(n = 0, '', substring_index(path, '/', n) || '/'))"
    )
