"""Streaming jobs over the calendar tables."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from sheetlens.functions.columns import norm_text
from sheetlens.operators.dedup import pick_per_key
from sheetlens.plans.zmanim import latest_per_day
from sheetlens.session import fresh_dir, ship_package
from sheetlens.sources import workbooks as wb
from sheetlens.streaming import log
from sheetlens.sources.tables import table_path


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``path`` (a folder or a single file).

    A file stream watches a folder; a single file is followed by watching its
    folder for that file name only.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream of one named table of a data folder."""
    path = table_path(data_dir, name)
    return file_stream(spark, path, spark.read.parquet(path).schema, files_per_batch)


def run_to_end(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append") -> None:
    """Apply every micro-batch of all available input, then stop."""
    q = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(apply).trigger(availableNow=True).start())
    q.awaitTermination()


# ---------------------------------------------------------------- zmanim upsert

LATEST_SCHEMA = T.StructType([
    T.StructField("location", T.StringType()), T.StructField("civil_date", T.TimestampNTZType()),
    T.StructField("source_norm", T.StringType()), T.StructField("zman_id", T.LongType()),
    T.StructField("netz", T.TimestampNTZType()), T.StructField("shkia", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType())])

_DAY_KEY = ["location", "civil_date", "source_norm"]


def _year_key(ts: str) -> F.Column:
    """The part a row belongs to: its year as text, or 'none' without a date."""
    return F.coalesce(F.year(F.col(ts)).cast("string"), F.lit("none"))


def upsert_zmanim(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Keep, per place, day and source, the latest row of a zmanim stream in ``target``.

    The table is split by civil year.  Each micro-batch is reduced to its
    latest rows, merged with the current rows of only the years it touches,
    and those years are written anew; untouched years stay where they are.
    Late rows are merged like any other; a replayed batch is skipped.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if log.is_committed(spark, target, batch_id):
            return
        fresh = latest_per_day(batch).withColumn("part_key", _year_key("civil_date"))
        years = {r["part_key"] for r in fresh.select("part_key").distinct().collect()}
        if not years:
            return
        current = log.read_paths(spark, log.latest_part_paths(spark, target, years), LATEST_SCHEMA)
        merged = pick_per_key(current.unionByName(fresh.drop("part_key")), _DAY_KEY,
                              ["loaded_at", "zman_id"]).select(*LATEST_SCHEMA.names)
        folder = log.new_folder(target, batch_id)
        log.write_parts(merged.withColumn("part_key", _year_key("civil_date")), folder, "part_key",
                        spread=_DAY_KEY)
        log.commit(spark, target, batch_id, folder, sorted(years))
    run_to_end(stream, apply, checkpoint)


def read_upserted(spark: SparkSession, target: str) -> DataFrame:
    """The current upserted table: the newest version of every year."""
    return log.read_paths(spark, log.latest_part_paths(spark, target), LATEST_SCHEMA)


def zmanim_stream_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream zmanim into an upserted table of current rows; return the final table."""
    base = out_dir or fresh_dir(spark, "zmanim_stream_upsert")
    target = os.path.join(base, "table")
    upsert_zmanim(table_stream(spark, data_dir, "zmanim"), target, os.path.join(base, "checkpoint"))
    return read_upserted(spark, target)


# ---------------------------------------------------------------- events first arrivals

FIRST_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("event_date", T.TimestampNTZType()),
    T.StructField("title", T.StringType()), T.StructField("category_norm", T.StringType()),
    T.StructField("location", T.StringType()), T.StructField("loaded_at", T.TimestampNTZType())])

_EVENT_KEY = ["event_date", "__title_key", "category_norm", "location"]


def dedup_events(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Keep in ``target`` the first import of each event of a calendar stream, in whatever order rows arrive.

    The first import has the least (loaded_at, event_id) of its content.  Kept
    rows are split by the year of event_date, which is part of the content;
    each batch is merged with the years it touches, and those are written anew.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if log.is_committed(spark, target, batch_id):
            return
        firsts = (batch.select("event_id", "event_date", "title", norm_text(F.col("category")).alias("category_norm"),
                               "location", "loaded_at"))
        years = {r["part_key"] for r in firsts.select(_year_key("event_date").alias("part_key")).distinct().collect()}
        if not years:
            return
        current = log.read_paths(spark, log.latest_part_paths(spark, target, years), FIRST_SCHEMA)
        merged = pick_per_key(current.unionByName(firsts).withColumn("__title_key", F.trim("title")), _EVENT_KEY,
                              ["loaded_at", "event_id"], latest=False).select(*FIRST_SCHEMA.names)
        folder = log.new_folder(target, batch_id)
        log.write_parts(merged.withColumn("part_key", _year_key("event_date")), folder, "part_key",
                        spread=["event_date", "event_id"])
        log.commit(spark, target, batch_id, folder, sorted(years))
    run_to_end(stream, apply, checkpoint)


def read_first_arrivals(spark: SparkSession, target: str) -> DataFrame:
    """Every kept first import."""
    return log.read_paths(spark, log.latest_part_paths(spark, target), FIRST_SCHEMA).drop("loaded_at")


def events_stream_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the calendar feed, keeping the first import of each event; return all kept rows."""
    base = out_dir or fresh_dir(spark, "events_stream_dedup")
    target = os.path.join(base, "table")
    dedup_events(table_stream(spark, data_dir, "calendar_events"), target,
                 os.path.join(base, "checkpoint"))
    return read_first_arrivals(spark, target)


# ---------------------------------------------------------------- arrivals per month

_MONTH_COUNTS = T.StructType([T.StructField("month_start", T.TimestampNTZType()),
                              T.StructField("location", T.StringType()),
                              T.StructField("n", T.LongType())])


def count_arrivals(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Running row counts per arrival month and place, kept in the stream's state store.

    Each micro-batch emits the groups it changed with their new running
    totals (update mode); no row is dropped for lateness.
    """
    month = F.date_trunc("month", F.col("loaded_at")).cast("timestamp_ntz")
    counts = stream.groupBy(month.alias("month_start"), "location").agg(F.count(F.lit(1)).alias("n"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if log.is_committed(spark, target, batch_id):
            return
        folder = log.new_folder(target, batch_id)
        batch.select(*_MONTH_COUNTS.names).write.parquet(folder)
        log.commit(spark, target, batch_id, folder)
    run_to_end(counts, apply, checkpoint, output_mode="update")


def arrivals_by_month(spark: SparkSession, target: str) -> DataFrame:
    """Final totals per month from the committed running counts: month_start, n, n_locations."""
    updates = log.read_all(spark, target, _MONTH_COUNTS)
    latest = updates.groupBy("month_start", "location").agg(F.max("n").alias("n"))
    return latest.groupBy("month_start").agg(F.sum("n").cast("long").alias("n"),
                                             F.count(F.lit(1)).alias("n_locations"))


def zmanim_arrivals_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream zmanim arrivals into running monthly counts; return the final totals."""
    base = out_dir or fresh_dir(spark, "zmanim_arrivals_by_month")
    target = os.path.join(base, "counts")
    count_arrivals(table_stream(spark, data_dir, "zmanim"), target, os.path.join(base, "checkpoint"))
    return arrivals_by_month(spark, target)


# ---------------------------------------------------------------- workbook uploads

_UPLOAD_SCHEMA = T.StructType([
    T.StructField("workbook", T.StringType()), T.StructField("n_uploads", T.LongType()),
    T.StructField("latest_path", T.StringType()), T.StructField("latest_time", T.TimestampNTZType()),
    T.StructField("readable", T.BooleanType()), T.StructField("total_bytes", T.LongType())])


def follow_uploads(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Per workbook name: upload count, newest upload and total bytes, as running state."""
    ship_package(stream.sparkSession)
    files = stream.withColumn("readable", wb.readable_workbook(F.col("content"))).drop("content")
    newest = F.max(F.struct("modification_time", "path", "readable"))
    agg = files.groupBy("workbook").agg(F.count(F.lit(1)).alias("n_uploads"), newest.alias("__new"),
                                        F.sum("length").alias("total_bytes"))
    out = agg.select("workbook", "n_uploads", F.col("__new.path").alias("latest_path"),
                     F.col("__new.modification_time").cast("timestamp_ntz").alias("latest_time"),
                     F.col("__new.readable").alias("readable"),
                     F.col("total_bytes").cast("long").alias("total_bytes"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if log.is_committed(spark, target, batch_id):
            return
        folder = log.new_folder(target, batch_id)
        batch.select(*_UPLOAD_SCHEMA.names).write.parquet(folder)
        log.commit(spark, target, batch_id, folder)
    run_to_end(out, apply, checkpoint, output_mode="update")


def upload_totals(spark: SparkSession, target: str) -> DataFrame:
    """The newest running totals per workbook name."""
    updates = log.read_all(spark, target, _UPLOAD_SCHEMA)
    best = F.max(F.struct(*[F.col(c) for c in ("n_uploads", "latest_time", "latest_path",
                                                "readable", "total_bytes")]))
    out = updates.groupBy("workbook").agg(best.alias("__b"))
    return out.select("workbook", *[F.col(f"__b.{c}").alias(c) for c in _UPLOAD_SCHEMA.names[1:]])


def workbook_upload_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Follow workbook uploads as a stream; return per-name counts and newest versions."""
    base = out_dir or fresh_dir(spark, "workbook_upload_stream")
    target = os.path.join(base, "totals")
    follow_uploads(table_stream(spark, data_dir, "workbook_files"), target,
                   os.path.join(base, "checkpoint"))
    return upload_totals(spark, target)


# ---------------------------------------------------------------- newest sheet list per workbook

SHEET_LIST_SCHEMA = T.StructType([
    T.StructField("workbook", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("sheet_index", T.IntegerType()), T.StructField("sheet", T.StringType())])
_SEEN_SCHEMA = T.StructType([T.StructField("path", T.StringType())])


def apply_uploads(batch: DataFrame, target: str, batch_id: int) -> None:
    """Merge a batch of uploads into the newest-sheet-list table at ``target``.

    Files already seen are ignored, so a rerun changes nothing.  For each
    workbook name the current upload is the latest modification_time, ties
    by the greatest path; when a new file wins, all of that workbook's rows
    are replaced by its sheet list (one row with sheet_index 0 when the file
    cannot be read).  Only the winning new files are decoded.
    """
    spark = batch.sparkSession
    if log.is_committed(spark, target, batch_id):
        return
    folders = log.committed_folders(spark, target)
    if folders:
        last = folders[-1][1]
        rows = spark.read.schema(SHEET_LIST_SCHEMA).parquet(os.path.join(last, "rows"))
        seen = spark.read.schema(_SEEN_SCHEMA).parquet(os.path.join(last, "seen"))
    else:
        rows = spark.createDataFrame([], SHEET_LIST_SCHEMA)
        seen = spark.createDataFrame([], _SEEN_SCHEMA)
    files = batch.select("workbook", "path", "modification_time", "content")
    new = files.join(seen, "path", "left_anti")
    if new.select("path").limit(1).count() == 0:
        return
    current = rows.select("workbook", "path", "modification_time").dropDuplicates(["workbook"])
    candidates = current.withColumn("__new", F.lit(False)).unionByName(
        new.select("workbook", "path", "modification_time").withColumn("__new", F.lit(True)))
    winners = pick_per_key(candidates, ["workbook"], ["modification_time", "path"])
    won = winners.where(F.col("__new")).select("workbook", "path", "modification_time")
    decoded = wb.workbook_listing(new.join(won.select("path"), "path", "left_semi"))
    listed = won.join(decoded.withColumnRenamed("file", "path"), "path")
    readable_rows = listed.where(F.col("readable")).select(
        "workbook", "path", "modification_time", F.posexplode("sheets").alias("i", "sheet")).select(
        "workbook", "path", "modification_time", (F.col("i") + 1).cast("int").alias("sheet_index"),
        "sheet")
    unreadable_rows = listed.where(~F.col("readable")).select(
        "workbook", "path", "modification_time", F.lit(0).alias("sheet_index"),
        F.lit(None).cast("string").alias("sheet"))
    kept = rows.join(won.select("workbook"), "workbook", "left_anti")
    snapshot = kept.unionByName(readable_rows).unionByName(unreadable_rows)
    folder = log.new_folder(target, batch_id)
    snapshot.select(*SHEET_LIST_SCHEMA.names).write.parquet(os.path.join(folder, "rows"))
    seen.unionByName(new.select("path")).write.parquet(os.path.join(folder, "seen"))
    log.commit(spark, target, batch_id, folder)


def read_sheet_lists(spark: SparkSession, target: str) -> DataFrame:
    """The current newest-sheet-list table."""
    folders = log.committed_folders(spark, target)
    if not folders:
        return spark.createDataFrame([], SHEET_LIST_SCHEMA)
    return spark.read.schema(SHEET_LIST_SCHEMA).parquet(os.path.join(folders[-1][1], "rows"))


def track_sheet_lists(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Apply a stream of uploads to the newest-sheet-list table, batch by batch."""
    run_to_end(stream, lambda batch, batch_id: apply_uploads(batch, target, batch_id), checkpoint)


def latest_workbook_sheets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per workbook name, the sheet list of its newest upload, kept as a restartable upsert."""
    base = out_dir or fresh_dir(spark, "latest_workbook_sheets")
    target = os.path.join(base, "table")
    track_sheet_lists(table_stream(spark, data_dir, "workbook_files"), target,
                      os.path.join(base, "checkpoint"))
    return read_sheet_lists(spark, target)
