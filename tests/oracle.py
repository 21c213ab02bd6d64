"""Compare a Spark result with SQL run by DuckDB over the same tables."""

import math
import os
from collections import Counter

import duckdb

TABLES = ["watchlist", "entities", "responses", "samples", "collector_settings"]


def duck(base_dir):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(base_dir, sql):
    con = duck(base_dir)
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, base_dir, sql, ordered=False):
    got = rows_of_spark(df)
    want = rows_of_sql(base_dir, sql)
    if ordered:
        assert got == want
    else:
        diff_got = Counter(got) - Counter(want)
        diff_want = Counter(want) - Counter(got)
        assert not diff_got and not diff_want, (list(diff_got)[:5], list(diff_want)[:5])
    return got
