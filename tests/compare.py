"""Helpers to compare Spark results with DuckDB results or expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("raw_postings", "listing_pages", "staging_jobs", "skill_seed", "company_seed")


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal, float)):
        f = float(v)
        return f
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v))
                 for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def sorted_rows(rows, float_digits: int = 12):
    def k(row):
        return tuple((0, "") if v is None else
                     (1, f"{v:.{float_digits}g}" if isinstance(v, float) else str(v)) for v in row)
    return sorted([tuple(_norm(v) for v in r) for r in rows], key=k)


def assert_same_rows(spark_rows, duck_rows_, columns=None):
    left = sorted_rows(spark_rows)
    right = sorted_rows(duck_rows_)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row widths differ at {i}: {a} vs {b}"
        for j, (x, y) in enumerate(zip(a, b)):
            name = columns[j] if columns else j
            assert _close(x, y), f"row {i} column {name}: spark {x!r} vs reference {y!r}\n{a}\n{b}"
