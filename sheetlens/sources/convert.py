"""Columnar and delimited-text copies of a table.

Reading a copy back always passes an explicit schema, so no sampling pass
runs and the types of the copy are the types that were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from sheetlens.functions.columns import col_of

# Columns of the per-time-zone text export of zmanim.
EXPORT_COLUMNS_SCHEMA = T.StructType([
    T.StructField("zman_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("civil_date", T.TimestampNTZType()),
    T.StructField("shkia", T.TimestampNTZType()),
    T.StructField("notes", T.StringType()),
    T.StructField("tz_name", T.StringType()),
])

# Options that keep null apart from empty text and keep padded and multi-line
# text intact through CSV.
_CSV_WRITE = {"header": "true", "nullValue": "\\N", "emptyValue": '""', "quoteAll": "true",
              "escape": '"', "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_CSV_READ = {"header": "true", "nullValue": "\\N", "emptyValue": "", "multiLine": "true",
             "escape": '"', "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
             "mode": "FAILFAST"}


def _escaped(df: DataFrame, folders: list[str]) -> DataFrame:
    """Text columns in a form that no value shares with a null: a leading backslash is doubled.

    A folder's value cannot be empty text, which is written as \\E there.
    """
    def escaped(name: str) -> F.Column:
        text = F.when(col_of(name).startswith("\\"), F.concat(F.lit("\\"), col_of(name))).otherwise(col_of(name))
        return F.when(col_of(name) == "", F.lit("\\E")).otherwise(text) if name in folders else text

    return df.select(*[escaped(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else col_of(f.name)
                       for f in df.schema.fields])


def _restored(df: DataFrame, folders: list[str]) -> DataFrame:
    """The text columns as they were before ``_escaped``."""
    def restored(name: str) -> F.Column:
        text = F.when(col_of(name).startswith("\\"), F.substr(col_of(name), F.lit(2))).otherwise(col_of(name))
        return F.when(col_of(name) == "\\E", F.lit("")).otherwise(text) if name in folders else text

    return df.select(*[restored(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else col_of(f.name)
                       for f in df.schema.fields])


def _clustered(df: DataFrame, partition_cols: list[str], spread: list[str] | None) -> DataFrame:
    """Rows range-partitioned and sorted on the folder columns and ``spread``.

    Each task then writes one stretch of one or two folders, about one file,
    instead of a file for every folder each input split touches; a large
    folder is split over several tasks by the range sampler.
    """
    if not spread:
        return df
    keys = [col_of(c) for c in partition_cols + spread]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def convert_table(df: DataFrame, path: str, fmt: str = "parquet",
                  columns: list[str] | None = None, partition_by: list[str] | None = None,
                  spread: list[str] | None = None) -> DataFrame:
    """Store a copy with only ``columns`` in ``fmt`` (parquet or csv) and scan it back.

    The rows returned come from the written copy, read with the copy's
    schema; later filters on a Parquet copy reach its scan.  With
    ``partition_by``, ``spread`` columns cluster the rows before writing.
    """
    out = df.select(*[col_of(c) for c in columns]) if columns else df
    schema = out.schema
    if partition_by:
        out = _clustered(out, partition_by, spread)
    if fmt == "csv":
        out = _escaped(out, partition_by or [])
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
        return df.sparkSession.read.schema(schema).parquet(path)
    if fmt == "csv":
        writer.options(**_CSV_WRITE).csv(path)
        ordered = T.StructType([f for f in schema.fields if f.name not in (partition_by or [])]
                               + [f for f in schema.fields if f.name in (partition_by or [])])
        return _restored(df.sparkSession.read.schema(ordered).options(**_CSV_READ).csv(path), partition_by or [])
    raise ValueError(f"unknown format {fmt!r}")


def export_text(df: DataFrame, path: str, partition_col: str, schema: T.StructType,
                spread: list[str] | None = None) -> DataFrame:
    """Write delimited text with a header, one folder per value of ``partition_col``.

    A null partition value lands in Spark's default-partition folder and is
    read back as null.  ``spread`` columns cluster the rows before writing
    (see ``_clustered``).  Returns the rows read back from the folders.
    """
    df = _escaped(_clustered(df, [partition_col], spread), [partition_col])
    (df.write.mode("errorifexists").partitionBy(partition_col).options(**_CSV_WRITE).csv(path))
    back = df.sparkSession.read.schema(schema).options(**_CSV_READ).csv(path)
    return _restored(back, [partition_col])
