"""Running plain-SQL statements on DuckDB and comparing their rows with Spark results."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal


def duckdb_rows(root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def normalized(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(spark_df, root: str, sql: str, ordered: bool = False):
    """The Spark result and the SQL result hold the same rows (and columns)."""
    cols, expected = duckdb_rows(root, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = normalized([tuple(r) for r in spark_df.collect()])
    exp = normalized(expected)
    if ordered:
        assert got == exp
    else:
        missing = Counter(exp) - Counter(got)
        extra = Counter(got) - Counter(exp)
        assert not missing and not extra, (
            f"{sum(missing.values())} missing e.g. {list(missing)[:3]}; "
            f"{sum(extra.values())} extra e.g. {list(extra)[:3]}"
        )
    return len(got)
