"""Copies of a table laid out so that a range on any of several columns reads a small part."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from sheetlens.functions.columns import col_of, epoch_seconds


def _number(df: DataFrame, name: str) -> Column:
    times = isinstance(df.schema[name].dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))
    return epoch_seconds(col_of(name)) if times else col_of(name).cast("double")


def _bucket(value: Column, cuts: list[float], first: int = 0) -> Column:
    """How many of the sorted cuts a value reaches, by halving."""
    if not cuts:
        return F.lit(first)
    half = len(cuts) // 2
    return F.when(value < F.lit(cuts[half]), _bucket(value, cuts[:half], first)).otherwise(_bucket(value, cuts[half + 1:], first + half + 1))


def write_clustered(df: DataFrame, path: str, columns: list[str], bits: int = 5, files: int | None = None) -> DataFrame:
    """Store all rows and columns of ``df``, near each other where they are alike in all of ``columns``, and scan the copy.

    Each column's values are dealt into 2 ** ``bits`` buckets of about equal
    size, and the binary digits of the bucket numbers are interleaved into the
    sort key.  Every file and row group then spans a short range of each
    column, which its statistics state, so a range filter skips most of them.
    Nulls share the first bucket.  ``files`` sets the number of files; by
    default it is the number of shuffle partitions.
    """
    steps = [i / 2 ** bits for i in range(1, 2 ** bits)]
    cuts = df.agg(*[F.percentile_approx(_number(df, c), steps, 10_000) for c in columns]).first()
    buckets = [_bucket(_number(df, c), sorted(set(of or []))) for c, of in zip(columns, cuts, strict=True)]
    keyed = df.withColumns({f"__b{i}": F.when(col_of(c).isNull(), 0).otherwise(b) for i, (c, b) in enumerate(zip(columns, buckets, strict=True))})
    key = F.lit(0).cast("long")
    for bit in range(bits):
        for i in range(len(columns)):
            digit = F.shiftright(F.col(f"__b{i}"), bit).bitwiseAND(F.lit(1)).cast("long")
            key = key + F.shiftleft(digit, bit * len(columns) + i)
    order = [F.col("__key"), *map(col_of, columns)]
    keyed = keyed.withColumn("__key", key)
    dealt = keyed.repartitionByRange(files, *order) if files else keyed.repartitionByRange(*order)
    dealt.sortWithinPartitions(*order).select(*map(col_of, df.columns)).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
