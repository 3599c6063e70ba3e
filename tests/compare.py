"""Compare a Spark result with the rows of a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

from tests.conftest import TABLES


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dict):
        return tuple(sorted((_norm(k, digits), _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def _key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def assert_same_rows(spark_df, base_dir: str, sql: str, digits: int = 6,
                     ordered: bool = False) -> int:
    """Spark rows equal DuckDB rows (column names too); returns the row count."""
    cols, expected = duckdb_rows(base_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    a, e = normalise(actual, digits), normalise(expected, digits)
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    assert len(a) == len(e), (len(a), len(e))
    mismatches = [(x, y) for x, y in zip(a, e) if x != y]
    assert not mismatches, mismatches[:5]
    return len(a)
