"""Stored quantile sketches that merge, so that longer periods need no second look at the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sheetlens.functions.columns import col_of, finite

# Values a sketch keeps per level; its rank error is then below 0.3 %, however many are merged.
SKETCH_SIZE = 1600


def store_summaries(df: DataFrame, y: str, groups: dict[str, Column], path: str) -> DataFrame:
    """One row per group with the number of finite values of ``y`` and their quantile sketch, read back from ``path``.

    Each task sketches its own rows first, so a large group costs no more than a small one to shuffle.
    """
    value = col_of(y).cast("double")
    out = df.where(finite(value)).groupBy(*[c.alias(name) for name, c in groups.items()]).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"))
    out.write.parquet(path)
    return df.sparkSession.read.schema(out.schema).parquet(path)


def summary_quartiles(summaries: DataFrame, groups: dict[str, Column]) -> DataFrame:
    """The exact number of values and approximate quartiles of wider groups: the group columns, n, q1, median, q3.

    The quartiles are values of the group whose rank is off by at most 1 % of n.
    """
    merged = summaries.groupBy(*[c.alias(name) for name, c in groups.items()]).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select(*groups, "n", *[F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name)
                                         for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))])
