"""Jobs over ``workbook_files``: uploaded .xlsx workbooks and their sheets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetlens.functions.columns import col_of, flag_is
from sheetlens.operators import charts, profile
from sheetlens.session import fresh_dir, work_dir
from sheetlens.sources import current_tables, workbooks as wb
from sheetlens.sources.convert import convert_table
from sheetlens.sources.tables import read_table

# The sheets of the calendar and text-study workbook, in no particular order.
SHEET_NAMES = ["Fasts", "Haftaros", "Hebcal", "Holidays", "Parasha-Mitzvos", "Parashiyos",
               "Pasukim", "Zmanim"]


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_files")


def _decoded_once(spark: SparkSession, data_dir: str, sheet: str | None) -> DataFrame:
    """Decoded cells of the uploads, written to the working folder.

    Jobs that read the cells in more than one branch (types and values,
    headers and data) would otherwise run the decoder once per branch.
    """
    work_dir(spark)
    return wb.decode_cells(_files(spark, data_dir), sheet).checkpoint(eager=True)


def workbook_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheets of every readable upload in workbook order, with the sheet count."""
    return wb.workbook_catalog(_files(spark, data_dir))


def workbook_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per upload: readable or not, sheet count and names, or the error."""
    listing = wb.workbook_listing(_files(spark, data_dir))
    return listing.select("file", "readable", "n_sheets",
                          F.array_join("sheets", ", ").alias("sheet_names"), "error")


def sheet_cells_zmanim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells of the sheet named Zmanim of every readable upload."""
    return wb.sheet_cells(wb.decode_cells(_files(spark, data_dir), "Zmanim"))


def sheet_column_types_zmanim(spark: SparkSession, data_dir: str) -> DataFrame:
    """One inferred type per repaired column of the Zmanim sheets, from all rows."""
    return wb.infer_column_types(_decoded_once(spark, data_dir, "Zmanim"))


def ingest_errors_zmanim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads whose Zmanim sheet could not be loaded, and at which stage."""
    return wb.ingest_errors(wb.decode_cells(_files(spark, data_dir), "Zmanim"))


def sheet_load_losses_zmanim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload and column of the Zmanim sheet, the filled cells the typed load nulls."""
    return wb.load_losses(_decoded_once(spark, data_dir, "Zmanim"))


def workbook_sheet_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and cells of each kind per sheet of every readable upload."""
    return wb.sheet_sizes(wb.workbook_listing(_files(spark, data_dir)), _decoded_once(spark, data_dir, None))


def load_sheet_zmanim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Zmanim sheets of all uploads as one typed table, aligned by column name."""
    return wb.typed_table(wb.whole_sheets(_decoded_once(spark, data_dir, "Zmanim")))


def convert_zmanim_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A Parquet copy of the loaded Zmanim sheet with only the needed columns, scanned back."""
    loaded = load_sheet_zmanim(spark, data_dir)
    target = out_dir or fresh_dir(spark, "zmanim_sheet_copy")
    return convert_table(loaded, target, "parquet", ["_file", "_row", "id", "name", "date", "value"])


def load_all_sheets(files: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Load every named sheet of every upload into a typed Parquet table of its own under ``out_dir``.

    The files are decoded once, into one folder of cells per sheet, so that
    each table reads only its own.  White space alone counts as a blank cell.
    Files and sheets that could not be loaded are named in the table
    ``errors`` and give no rows.  Returns the written tables by sheet name.
    """
    cells = f"{out_dir}/cells"
    blank = (F.col("kind") == "text") & F.col("raw").rlike(r"^\s*$")
    decoded = wb.decode_cells(files).withColumn("kind", F.when(blank, "blank").otherwise(F.col("kind")))
    decoded.write.partitionBy("sheet").parquet(cells)
    decoded = files.sparkSession.read.schema(wb.CELL_SCHEMA).parquet(cells)
    failed = decoded.where("stage is not null").select("_file", "sheet", "stage", "message")
    errors = convert_table(failed, f"{out_dir}/errors")
    tables = wb.typed_tables(decoded.join(errors.select("_file", "sheet"), ["_file", "sheet"], "left_anti"), SHEET_NAMES)
    return {name: convert_table(df, f"{out_dir}/{name}") for name, df in tables.items()}


def load_all_sheets_typed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the eight named sheets into eight typed tables; report each written table's shape."""
    tables = load_all_sheets(_files(spark, data_dir), out_dir or fresh_dir(spark, "all_sheets"))
    parts = [profile.table_summary(df, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


_VALUE_FIELDS = {"text_value": "string", "number_value": "double", "time_value": "timestamp_ntz", "flag_value": "boolean"}


def sheet_values(table: DataFrame, sheet: str) -> DataFrame:
    """Every non-null value of a typed sheet table as a row, in the field of its column's type."""
    cells = [F.struct(F.lit(f.name.lower()).alias("column"),
                      *[(col_of(f.name) if f.dataType.simpleString() == t else F.lit(None).cast(t)).alias(field)
                        for field, t in _VALUE_FIELDS.items()])
             for f in table.schema if f.name not in ("_file", "_row")]
    none = F.array().cast("array<struct<column string, " + ", ".join(f"{f} {t}" for f, t in _VALUE_FIELDS.items()) + ">>")
    values = table.select(F.lit(sheet).alias("sheet"), "_file", "_row", F.inline(F.array(*cells) if cells else none))
    return values.where(" or ".join(f"{field} is not null" for field in _VALUE_FIELDS))


def all_sheets_read_back(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the eight named sheets into eight typed tables and read every value back from them."""
    tables = load_all_sheets(_files(spark, data_dir), out_dir or fresh_dir(spark, "all_sheets"))
    return reduce(DataFrame.unionByName, [sheet_values(df, name) for name, df in tables.items()])


def current_dates(files: DataFrame, sheet: str) -> DataFrame:
    """Dates of the ticked rows of a sheet in the newest upload of each workbook, in 30 bins, a panel per workbook.

    An older upload never stands in for a newest one that is unreadable or
    lacks the sheet.  Cells are decoded where the files are scanned and
    superseded ones dropped afterwards, so no file content is shuffled.
    Only date cells of the column ``date`` count, whatever else it holds.
    """
    newest = (files.groupBy("workbook").agg(F.max(F.struct("modification_time", "path")).alias("last"))
              .select(F.col("last.path").alias("_file"), "workbook"))
    work_dir(files.sparkSession)
    decoded = wb.decode_cells(files, sheet).join(newest, "_file", "left_semi").checkpoint()
    # A stray text or number among the dates must not turn them all into texts or numbers.
    rows = wb.typed_table(wb.whole_sheets(decoded), [("date", "timestamp_ntz", 1), ("flag", "string", 2)])
    return charts.histogram(rows.where(flag_is(F.col("flag"), True)).join(newest, "_file"), "date", facet="workbook")


def current_workbook_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None, loads: int = 3) -> DataFrame:
    """Load the uploads in the order they came, in several loads, and return every value the current tables hold."""
    target = out_dir or fresh_dir(spark, "current_tables")
    files = _files(spark, data_dir)
    cuts = files.select(F.unix_seconds(F.col("modification_time").cast("timestamp")).alias("t")).approxQuantile(
        "t", [i / loads for i in range(1, loads)], 0.01)
    came = F.coalesce(F.unix_seconds(F.col("modification_time").cast("timestamp")), F.lit(0))
    for i in range(len(cuts) + 1):
        since = came > cuts[i - 1] if i else F.lit(True)
        current_tables.load_new(files.where(since & (came <= cuts[i] if i < len(cuts) else F.lit(True))), target, SHEET_NAMES)
    return current_tables.current_values(spark, target)


def upload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns that each upload of a workbook adds to, drops from or retypes in the one before."""
    return wb.schema_drift(_files(spark, data_dir))


def current_upload_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticked holiday dates of every workbook's current upload, counted in bins."""
    return current_dates(_files(spark, data_dir), "Holidays")
