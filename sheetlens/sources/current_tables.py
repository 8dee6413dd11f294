"""Typed sheet tables of the current uploads, kept from load to load.

Each load decodes only the uploads that have become the newest of their
workbook since the last one, and adds their cells as files of their own.  A
stored cell holds every value it can be read as (text, number, time, flag),
so a column that changes its type is read from another field and nothing is
written anew.  A small table lists the current uploads and the load that
holds each; cells of replaced uploads are no longer read.

A load counts once its line is in the commit log.  One that failed half-way
leaves a folder that nothing reads, and is made good by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetlens.sources import workbooks as wb
from sheetlens.streaming import log

_UPLOADS = "workbook string, modification_time timestamp_ntz, path string, load string"
_CELLS = ("_file string, _row long, column string, width int, text_value string, number_value double, "
          "time_value timestamp_ntz, flag_value boolean, stage string, message string, load string, sheet string")
#: Field that holds a column's values, by the place of its widest cell in the order of types.
FIELDS = {4: "text_value", 3: "number_value", 2: "time_value", 1: "flag_value"}


def _uploads(spark: SparkSession, target: str) -> DataFrame:
    loads = log.committed_folders(spark, target)
    return log.read_paths(spark, [os.path.join(folder, "uploads") for _, folder in loads[-1:]], _UPLOADS)


def load_new(files: DataFrame, target: str, sheets: list[str]) -> int:
    """Bring the stored tables at ``target`` up to date with ``files``; return how many uploads were decoded.

    files: path, workbook, modification_time and content, of all uploads or
    only of those that arrived since the last load.  The current upload of a
    workbook has the latest modification_time, ties going to the greatest
    path; if it cannot be read, the workbook has no rows.  Files that were
    loaded before, or are older than what is stored, change nothing.
    """
    spark = files.sparkSession
    number = len(log.committed_folders(spark, target))
    folder = log.new_folder(target, number)
    load = os.path.basename(folder)
    arrived = files.where("path is not null").select("workbook", "modification_time", "path", F.lit(None).cast("string").alias("load"))
    # Of equal uploads the stored one is the greatest, since null sorts first.
    newest = (_uploads(spark, target).union(arrived).groupBy("workbook")
              .agg(F.max(F.struct("modification_time", "path", "load")).alias("last")))
    newest.select("workbook", "last.modification_time", "last.path", F.coalesce("last.load", F.lit(load)).alias("load")).write.parquet(
        os.path.join(folder, "uploads"))
    # Read back, the list has a known size: Spark sends it to the files if it is small, not the files to it.
    new = spark.read.schema(_UPLOADS).parquet(os.path.join(folder, "uploads")).where(F.col("load") == load)
    decoded = new.count()
    if not decoded:
        return 0
    new = new.select(F.col("path").alias("new_path"), F.col("modification_time").alias("new_time"))
    chosen = files.join(new, (F.col("path") == F.col("new_path")) & F.col("modification_time").eqNullSafe(F.col("new_time")), "left_semi")
    cells = (wb.decode_cells(chosen).where(F.col("sheet").isNull() | F.col("sheet").isin(sheets)).where("stage is not null or not is_header")
             .select("_file", "sheet", "_row", F.lower("name").alias("column"), "stage", "message", *wb.cell_readings())
             .where("stage is not null or width > 0"))
    keys = ["_file", "sheet", "_row", "column", "stage", "message"]
    once = cells.groupBy(*keys).agg(*(F.max(c).alias(c) for c in ("width", *FIELDS.values())))
    once.withColumn("load", F.lit(load)).sortWithinPartitions("sheet", "column").write.parquet(os.path.join(folder, "cells"))
    log.commit(spark, target, number, folder)
    return decoded


def _current_cells(spark: SparkSession, target: str) -> DataFrame:
    uploads = _uploads(spark, target).select(F.col("path").alias("_file"), "load")
    loads = [r["load"] for r in uploads.select("load").distinct().collect()]
    return log.read_paths(spark, [os.path.join(target, load, "cells") for load in sorted(loads)], _CELLS).join(
        uploads, ["_file", "load"], "left_semi")


def load_errors(spark: SparkSession, target: str) -> DataFrame:
    """Current uploads, or sheets of them, that could not be loaded: _file, sheet, stage, message."""
    return _current_cells(spark, target).where("stage is not null").select("_file", "sheet", "stage", "message")


def current_values(spark: SparkSession, target: str) -> DataFrame:
    """Every non-null value of the stored tables, in the field of its column's type.

    Output: sheet, _file, _row, column (lower case) and text_value,
    number_value, time_value and flag_value, of which one is filled.  A
    column's type is the widest of its cells over the current uploads.  A
    sheet that breaks off half-way gives no rows.
    """
    cells = _current_cells(spark, target)
    failed = load_errors(spark, target).where("sheet is not null").select("_file", "sheet").distinct()
    whole = cells.where("stage is null").join(failed, ["_file", "sheet"], "left_anti")
    types = whole.groupBy("sheet", "column").agg(F.max("width").alias("type"))
    fields = [F.when(F.col("type") == place, F.col(field)).alias(field) for place, field in FIELDS.items()]
    return (whole.join(types, ["sheet", "column"]).select("sheet", "_file", "_row", "column", *fields)
            .where(" or ".join(f"{field} is not null" for field in FIELDS.values())))
