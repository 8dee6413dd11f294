"""Comparison of a Spark result with rows from plain SQL, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

from sheetlens.sources.tables import table_path


def duckdb_rows(data_dir: str, sql: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    for t in tables:
        p = table_path(data_dir, t)
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), places)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0)
                 for x in row)


def compare(df: DataFrame, columns: list[str], rows: list[tuple], places: int = 6) -> list[str]:
    """Differences between the Spark result and the expected rows, as messages."""
    problems = []
    got_cols = df.columns
    if [c.lower() for c in got_cols] != [c.lower() for c in columns]:
        problems.append(f"columns {got_cols} != {columns}")
        return problems
    got = sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=_key)
    exp = sorted((tuple(_norm(v, places) for v in r) for r in rows), key=_key)
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} != {len(exp)}")
    for a, b in zip(got, exp):
        if a != b:
            problems.append(f"first difference: {a} != {b}")
            break
    return problems
