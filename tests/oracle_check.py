"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("businesses", "tips", "matrix_lines", "pos_lexicon")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), places) for x in v.toArray())
    return v


def rows_of_spark(df, places: int = 6):
    return [tuple(_norm(x, places) for x in row) for row in df.collect()]


def rows_of_duck(con, sql: str, places: int = 6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return names, [tuple(_norm(x, places) for x in row) for row in res.fetchall()]


def assert_same(df, sql: str, tables_dir: str, places: int = 6) -> None:
    con = duck(tables_dir)
    names, expected = rows_of_duck(con, sql, places)
    assert list(df.columns) == names, f"columns {df.columns} != {names}"
    got = rows_of_spark(df, places)
    ce, cg = Counter(expected), Counter(got)
    missing = list((ce - cg).elements())[:5]
    extra = list((cg - ce).elements())[:5]
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}")
