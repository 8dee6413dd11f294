"""Keep one row per key: latest, earliest, or exact copies removed.

These are aggregations, not windows: the partial aggregate keeps one row per
key in each task before the shuffle, so a key holding a third of the table
never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sheetlens.functions.columns import col_of


def pick_per_key(df: DataFrame, keys: list[str | Column], rank: list[str], latest: bool = True,
                 count_name: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``rank`` tuple.

    The rank columns come first in a struct with the other columns after
    them, so ties on the rank tuple resolve by the remaining values; exact
    copies collapse.  With ``count_name`` each output row carries the size
    of its key's group.
    """
    key_cols = [col_of(k) if isinstance(k, str) else k for k in keys]
    key_names = [k if isinstance(k, str) else None for k in keys]
    rest = [c for c in df.columns if c not in rank and c not in key_names]
    packed = F.struct(*[col_of(c).alias(c) for c in rank + rest])
    agg = (F.max if latest else F.min)(packed).alias("__best")
    aggs = [agg]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    grouped = df.groupBy(*key_cols).agg(*aggs)
    keep = [F.col(f"__best.{c}").alias(c) for c in rank + rest]
    out = grouped.select(*[c for c in grouped.columns if c not in ("__best",)], *keep)
    return out


def distinct_rows(df: DataFrame, key: str | None = None) -> DataFrame:
    """Remove exact copies.

    Without ``key`` whole rows are compared, a hash aggregation on all
    columns with map-side combining.  With ``key``, rows equal in the key are
    taken as copies and one of them is kept.
    """
    return df.dropDuplicates([key]) if key else df.distinct()
