"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from tradelake.sources.tables import CORPUS_TABLES


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in CORPUS_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_sql(base: str, sql: str) -> tuple[list[str], Counter]:
    con = duck(base)
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def assert_same(df, base: str, sql: str) -> None:
    cols_s, got = rows_of_spark(df)
    cols_d, want = rows_of_sql(base, sql)
    assert cols_s == cols_d, f"columns differ: {cols_s} vs {cols_d}"
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]} unexpected {list(extra)[:2]}"
    )
