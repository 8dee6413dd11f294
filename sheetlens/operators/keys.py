"""Join helpers for attaching per-group statistics back to rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from sheetlens.functions.columns import col_of


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null (a null level is a group).

    The right side's key columns are dropped from the result.  Catalyst plans
    a null-safe equality as an ordinary hash or sort-merge join key, and
    adaptive execution broadcasts the statistics side when it is small.
    """
    if not keys:
        raise ValueError("join_on_keys needs at least one key; use a literal group column")
    renamed = right.withColumnsRenamed({k: f"__rk{i}" for i, k in enumerate(keys)})
    cond = reduce(lambda a, b: a & b,
                  [col_of(k).eqNullSafe(F.col(f"__rk{i}")) for i, k in enumerate(keys)])
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__rk{i}" for i in range(len(keys))])
