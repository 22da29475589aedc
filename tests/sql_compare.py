"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "incidents_2010s",
    "incidents_2020s",
    "report_lines",
    "geocodes",
    "zip_income",
    "police_stations",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    """A folder of test tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    return os.path.join(data_root(), name)


def duck_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(spark_df, sql: str, base: str, digits: int = 6, ordered: bool = False):
    """The Spark result and the DuckDB statement hold the same rows.

    Columns are compared by position; floats are rounded to ``digits`` places.
    """
    got = [tuple(_norm(v, digits) for v in r) for r in spark_df.collect()]
    cols, exp = duck_rows(sql, base)
    exp = [tuple(_norm(v, digits) for v in r) for r in exp]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    if got != exp:
        missing = [r for r in exp if r not in got][:5]
        extra = [r for r in got if r not in exp][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected; missing {missing}; unexpected {extra}"
        )
