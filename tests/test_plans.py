"""Physical plans: filters reach the scans, dimensions are broadcast, dedupe limits map-side."""

from __future__ import annotations

import contextlib
import io
import re
from shelfstack.plans import common


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_dedupe_limits_before_the_shuffle(spark, sf_small):
    plan = _plan(common.silver(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_broadcast_only_after_the_size_check(spark):
    from shelfstack.session import broadcast_if_small

    big = spark.range(100).toDF("k")
    small = spark.range(5).toDF("k")
    fact = spark.range(1000).toDF("k")
    assert "broadcast" in _plan(fact.join(broadcast_if_small(small, max_rows=10), "k")).lower()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(fact.join(broadcast_if_small(big, max_rows=10), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.M)
