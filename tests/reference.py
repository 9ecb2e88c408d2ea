"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["corpus_lines", "weather_lines", "station_lines", "reading_lines", "citation_lines",
          "mail_lines", "account_lines", "score_lines", "search_lines", "salary_lines",
          "measure_lines", "pair_lines"]


def data_dir(scale: str) -> str:
    """Folder of the test tables at one scale (``sf0.001``, ``sf0.01``, ``odd``...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(v):
    """Make a value comparable across engines (floats to 10 significant digits)."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def compare(spark_df, tables_dir: str, sql: str) -> tuple[list, list]:
    """Rows only in Spark's result and rows only in DuckDB's (both empty when equal)."""
    got = normalized(spark_df.collect())
    want = normalized(duckdb_rows(tables_dir, sql))
    from collections import Counter
    g, w = Counter(got), Counter(want)
    return sorted((g - w).elements(), key=repr), sorted((w - g).elements(), key=repr)
