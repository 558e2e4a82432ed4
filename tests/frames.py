"""Helpers for comparing a DataFrame with an SQL statement as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

RAW_TABLES = ("vbak", "vbep", "vbap", "mara", "marc", "makt", "mbew", "mvke", "marm", "cepc")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def sql_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, source_dir: str, sql: str, check_names: bool = True) -> int:
    names, expected = sql_rows(source_dir, sql)
    got = [tuple(r) for r in df.collect()]
    if check_names:
        assert [n for n in df.columns] == names, (df.columns, names)
    a, b = multiset(got), multiset(expected)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_sql = list((b - a).items())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; only in DataFrame: {only_spark}; only in SQL: {only_sql}"
        )
    return len(got)
