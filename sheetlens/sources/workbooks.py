"""Spark jobs that turn a collection of uploaded workbooks into tables.

Input is a DataFrame of files with ``path`` and ``content`` (binary) columns,
such as ``spark.read.format("binaryFile")`` gives or a table of uploads.  A
workbook cannot be split, so scale comes from the number of files: each task
decodes the files it scans inside ``mapInArrow``, streaming cells out in Arrow
batches.  Unreadable files
become tagged failure rows instead of failing the job.  Everything after the
decode (header repair, type inference, typing, pivoting) is built-in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from sheetlens.functions.columns import quote
from sheetlens.session import ship_package, work_dir
from sheetlens.sources.xlsx import KINDS, Workbook, WorkbookError

LISTING_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("n_sheets", T.IntegerType()),
    T.StructField("sheets", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])

CELL_SCHEMA = T.StructType([
    T.StructField("_file", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("_row", T.LongType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("raw", T.StringType()),
    T.StructField("is_header", T.BooleanType()),
    T.StructField("name", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("message", T.StringType()),
])

_BATCH = 8192


def read_uploads(spark, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Workbook files under ``path`` as rows of path, workbook, modification_time, length, content.

    Uses Spark's binary file source, which lists files in parallel and reads
    each one whole; ``workbook`` is the file name.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    return files.select("path", F.regexp_extract("path", r"([^/]+)$", 1).alias("workbook"),
                        F.col("modificationTime").cast(T.TimestampNTZType()).alias("modification_time"),
                        "length", "content")


def _contents(files: DataFrame) -> DataFrame:
    """Paths and contents, decoded by the tasks that scan them, so that no file content is shuffled."""
    ship_package(files.sparkSession)
    return files.select("path", "content")


def _listing_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        rows = {"file": [], "readable": [], "n_sheets": [], "sheets": [], "error": []}
        for i, path in enumerate(paths):
            content = contents[i].as_py()
            try:
                if content is None:
                    raise WorkbookError("file", "no content")
                names = Workbook(content).sheet_names
                rows["readable"].append(True)
                rows["n_sheets"].append(len(names))
                rows["sheets"].append(names)
                rows["error"].append(None)
            except WorkbookError as e:
                rows["readable"].append(False)
                rows["n_sheets"].append(None)
                rows["sheets"].append(None)
                rows["error"].append(e.message or "unreadable workbook")
            rows["file"].append(path)
        yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
            ("file", pa.string()), ("readable", pa.bool_()), ("n_sheets", pa.int32()),
            ("sheets", pa.list_(pa.string())), ("error", pa.string())]))


def workbook_listing(files: DataFrame) -> DataFrame:
    """One row per file: whether it is a readable workbook, its sheets in order, or why not."""
    return _contents(files).mapInArrow(_listing_batches, LISTING_SCHEMA)


def workbook_catalog(files: DataFrame) -> DataFrame:
    """One row per sheet of every readable workbook: file, sheet_index (1-based), sheet, n_sheets."""
    listing = workbook_listing(files).where(F.col("readable"))
    return listing.select("file", F.posexplode("sheets").alias("i", "sheet"), "n_sheets").select(
        "file", (F.col("i") + 1).cast("int").alias("sheet_index"), "sheet", "n_sheets")


def repair_names(header: dict[int, str]) -> dict[int, str]:
    """Unique column names from a header row, keyed by 1-based column.

    Every position up to the last non-empty header cell gets a name: an
    empty header becomes ``...j``; each copy of a name that repeats
    (compared without case) becomes ``name...j``, j being the column.
    """
    if not header:
        return {}
    last = max(header)
    counts: dict[str, int] = {}
    for j in range(1, last + 1):
        name = header.get(j, "")
        if name:
            counts[name.lower()] = counts.get(name.lower(), 0) + 1
    out = {}
    for j in range(1, last + 1):
        name = header.get(j, "")
        if not name:
            out[j] = f"...{j}"
        elif counts[name.lower()] > 1:
            out[j] = f"{name}...{j}"
        else:
            out[j] = name
    return out


_CELL_ARROW = pa.schema([("_file", pa.string()), ("sheet", pa.string()), ("_row", pa.int64()),
                         ("col", pa.int32()), ("kind", pa.string()), ("raw", pa.string()),
                         ("is_header", pa.bool_()), ("name", pa.string()),
                         ("stage", pa.string()), ("message", pa.string())])


def _cell_batches(batches: Iterator[pa.RecordBatch], sheet: str | None) -> Iterator[pa.RecordBatch]:
    cols = {f.name: [] for f in _CELL_ARROW}

    def emit():
        out = pa.RecordBatch.from_pydict(cols, schema=_CELL_ARROW)
        for v in cols.values():
            v.clear()
        return out

    def fail(path, name, stage, message):
        for k, v in (("_file", path), ("sheet", name), ("_row", None), ("col", None),
                     ("kind", None), ("raw", None), ("is_header", None), ("name", None),
                     ("stage", stage), ("message", message)):
            cols[k].append(v)

    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            content = contents[i].as_py()
            try:
                if content is None:
                    raise WorkbookError("file", "no content")
                wb = Workbook(content)
            except WorkbookError as e:
                fail(path, sheet, e.stage, e.message)
                continue
            names = wb.sheet_names if sheet is None else [sheet]
            for name in names:
                try:
                    header_row, header, names_by_col = None, {}, {}
                    pending = []
                    for row, col, kind, raw in wb.cells(name):
                        if header_row is None:
                            header_row = row
                        if row == header_row:
                            if kind != "blank":
                                header[col] = (raw or "").strip()
                            pending.append((row, col, kind, raw))
                            continue
                        if pending:
                            names_by_col = _flush_header(cols, path, name, pending, header)
                            pending = []
                        label = names_by_col.get(col) or f"...{col}"
                        _append(cols, path, name, row, col, kind, raw, False, label)
                        if len(cols["_file"]) >= _BATCH:
                            yield emit()
                    if pending:
                        _flush_header(cols, path, name, pending, header)
                except WorkbookError as e:
                    fail(path, name, e.stage, e.message)
                if len(cols["_file"]) >= _BATCH:
                    yield emit()
    if cols["_file"]:
        yield emit()


def _flush_header(cols, path, name, pending, header) -> dict[int, str]:
    """Emit the header row's cells, plus a blank header entry for each empty position."""
    names_by_col = repair_names(header)
    row = pending[0][0]
    seen = set()
    for r, c, k, v in pending:
        seen.add(c)
        _append(cols, path, name, r, c, k, v, True, names_by_col.get(c))
    for c, label in names_by_col.items():
        if c not in seen:
            _append(cols, path, name, row, c, "blank", None, True, label)
    return names_by_col


def _append(cols, path, sheet, row, col, kind, raw, is_header, name):
    for k, v in (("_file", path), ("sheet", sheet), ("_row", row), ("col", col), ("kind", kind),
                 ("raw", raw), ("is_header", is_header), ("name", name), ("stage", None),
                 ("message", None)):
        cols[k].append(v)


def decode_cells(files: DataFrame, sheet: str | None = None) -> DataFrame:
    """Cells of one named sheet (or of every sheet) of every file, with failure rows.

    Output follows ``CELL_SCHEMA``: a cell row has a null ``stage``; a file
    that cannot be read, or lacks the sheet, gives one row with ``stage``
    (file or sheet) and ``message``.  Header cells are marked, and every
    cell carries its column's repaired header name.
    """
    return _contents(files).mapInArrow(partial(_cell_batches, sheet=sheet), CELL_SCHEMA)


def sheet_cells(decoded: DataFrame) -> DataFrame:
    """The cell table: _file, _row, col, kind, raw (failure rows removed)."""
    cells = decoded.where(F.col("stage").isNull() & ~(F.col("is_header") & (F.col("kind") == "blank")))
    return cells.select("_file", "_row", "col", "kind", "raw")


def ingest_errors(decoded: DataFrame) -> DataFrame:
    """Files whose sheet could not be loaded: file, stage, message."""
    return decoded.where(F.col("stage").isNotNull()).select(
        F.col("_file").alias("file"), "stage", "message")


_KIND_RANK = {"blank": 0, "error": 0, "boolean": 1, "date1900": 2, "date1904": 2, "date": 2,
              "number": 3, "text": 4}
# Spark type of each inferred column kind.
SPARK_TYPES = {"blank": "boolean", "boolean": "boolean", "date": "timestamp_ntz",
               "number": "double", "text": "string"}


def _rank(kind: Column) -> Column:
    expr = F.lit(0)
    for k, r in _KIND_RANK.items():
        expr = F.when(kind == F.lit(k), F.lit(r)).otherwise(expr)
    return expr


def infer_column_types(decoded: DataFrame, guess_rows: int | None = None,
                       by_sheet: bool = False) -> DataFrame:
    """One type per repaired column name over all files: column, kind, spark_type, n_files.

    Names that differ only in case are one column, under the spelling that sorts first.

    kind is the widest data-cell kind in the order blank < boolean < date <
    number < text (errors count as blank, both date systems as date).  All
    data rows count unless ``guess_rows`` limits the guess to each sheet's
    first rows below the header.  With ``by_sheet`` the columns of every
    sheet are typed in the same pass, keyed by ``sheet`` as well, and
    ``position`` gives the least header column of each name.
    """
    keys = ["sheet", "folded"] if by_sheet else ["folded"]
    cells = decoded.where(F.col("stage").isNull()).withColumn("folded", F.lower("name"))
    data = cells.where(~F.col("is_header"))
    if guess_rows is not None:
        first = cells.where(F.col("is_header")).groupBy("_file", "sheet").agg(
            F.min("_row").alias("__h"))
        data = data.join(first, ["_file", "sheet"]).where(F.col("_row") <= F.col("__h") + guess_rows)
    widest = data.groupBy(*keys).agg(F.max(_rank(F.col("kind"))).alias("__r"))
    headers = cells.where(F.col("is_header")).groupBy(*keys).agg(
        F.min("name").alias("name"), F.count_distinct("_file").alias("n_files"), F.min("col").alias("position"))
    names = headers.join(widest, keys, "full").withColumn("name", F.coalesce("name", "folded"))
    kinds = F.lit("blank")
    for k in reversed(KINDS):
        kinds = F.when(F.col("__r") == F.lit(KINDS.index(k)), F.lit(k)).otherwise(kinds)
    types = F.lit("boolean")
    for k, t in SPARK_TYPES.items():
        types = F.when(kinds == F.lit(k), F.lit(t)).otherwise(types)
    extra = ["sheet"] if by_sheet else []
    cols = [F.col("name").alias("column"), kinds.alias("kind"), types.alias("spark_type"),
            F.coalesce(F.col("n_files"), F.lit(0)).cast("long").alias("n_files")]
    if by_sheet:
        cols.append(F.col("position"))
    return names.select(*extra, *cols)


def _blank_text(kind: Column, raw: Column) -> Column:
    """True for a text cell of white space only."""
    return (kind == "text") & raw.rlike(r"^\s*$")


def schema_drift(files: DataFrame) -> DataFrame:
    """What each upload of a workbook changes in the columns of the upload it replaces.

    files: path, workbook, modification_time and content.  The readable
    uploads of a workbook follow each other by modification_time, then path;
    the first has nothing to compare.  Output: path, previous_path, sheet,
    column (in lower case), old_kind, new_kind and change, for each column in
    either upload.  A kind is the widest of the column's data cells in that
    upload alone, error cells and white space counting as blank, and null
    where the upload lacks the column.  change is added, removed, retyped or
    same.  A sheet that cannot be read to its end counts as lacking.

    Each file is decoded once, where it is scanned; only one row per file,
    sheet and column goes on from there.
    """
    width = F.when(F.col("is_header") | _blank_text(F.col("kind"), F.col("raw")), 0).otherwise(_rank(F.col("kind")))
    work_dir(files.sparkSession)
    found = (decode_cells(files).groupBy("_file", "sheet", F.lower("name").alias("column"), "stage")
             .agg(F.max(width).alias("width")).checkpoint())
    failed = found.where("stage is not null").select("_file", "sheet").distinct()
    columns = found.where("stage is null and column is not null").join(failed, ["_file", "sheet"], "left_anti")
    readable = files.select("workbook", "modification_time", F.col("path").alias("_file")).join(
        failed.where("sheet is null"), "_file", "left_anti")
    before = F.lag("_file").over(Window.partitionBy("workbook").orderBy("modification_time", "_file"))
    steps = readable.select(F.col("_file").alias("path"), before.alias("previous_path")).where("previous_path is not null")
    none = F.lit(None).cast("int")
    new = columns.join(steps, F.col("_file") == F.col("path")).select(
        "path", "previous_path", "sheet", "column", none.alias("old"), F.col("width").alias("new"))
    old = columns.join(steps, F.col("_file") == F.col("previous_path")).select(
        "path", "previous_path", "sheet", "column", F.col("width").alias("old"), none.alias("new"))
    both = new.union(old).groupBy("path", "previous_path", "sheet", "column").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    kind = lambda width: F.when(F.col(width).isNotNull(), F.get(F.array(*map(F.lit, KINDS)), F.col(width)))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old") != F.col("new"), "retyped").otherwise("same"))
    return both.select("path", "previous_path", "sheet", "column", kind("old").alias("old_kind"), kind("new").alias("new_kind"),
                       change.alias("change"))


def serial_to_timestamp(serial: Column, system: Column) -> Column:
    """Wall-clock timestamp of a spreadsheet date serial.

    In the 1900 system serials from 61 count days from 1899-12-30, serials
    below 60 from 1899-12-31 (the system counts a 29 February 1900 that
    never was), and day 60 is null.  The 1904 system counts from 1904-01-01.
    Times of day are rounded to the millisecond.
    """
    base = (F.when(system == F.lit("date1904"), F.lit("1904-01-01 00:00:00"))
            .when(serial < 60, F.lit("1899-12-31 00:00:00"))
            .otherwise(F.lit("1899-12-30 00:00:00"))).cast(T.TimestampNTZType())
    ms = F.round(serial * F.lit(86400000.0)).cast("long")
    stamp = F.timestamp_add("MILLISECOND", ms, base)
    return F.when((system == F.lit("date1900")) & (serial == 60), F.lit(None)).otherwise(stamp)


def _cast_cell(kind: Column, raw: Column, target: str) -> Column:
    num = raw.try_cast("double")
    is_date = kind.isin("date1900", "date1904")
    if target == "boolean":
        return F.when(kind == "boolean", raw == F.lit("TRUE"))
    if target == "double":
        return (F.when(kind == "number", num)
                .when(is_date, num)
                .when(kind == "boolean", F.when(raw == F.lit("TRUE"), 1.0).otherwise(0.0)))
    if target == "timestamp_ntz":
        return F.when(is_date, serial_to_timestamp(num, kind))
    text = F.when(kind == "text", F.nullif(F.trim(raw), F.lit(""))).when(
        kind.isin("number", "boolean", "date1900", "date1904"), raw)
    return text


def cell_readings() -> list[Column]:
    """All that a decoded cell can be read as, and the place of its own kind in the order of types.

    Columns: width (0 for blank, error and white space, then 1 flag, 2 date,
    3 number, 4 text), text_value, number_value, time_value and flag_value;
    each value is what a column of that type holds for the cell.
    """
    kind = F.when(_blank_text(F.col("kind"), F.col("raw")), "blank").otherwise(F.col("kind"))
    fields = {"text_value": "string", "number_value": "double", "time_value": "timestamp_ntz", "flag_value": "boolean"}
    return [_rank(kind).alias("width"), *(_cast_cell(kind, F.col("raw"), t).cast(t).alias(name) for name, t in fields.items())]


def whole_sheets(decoded: DataFrame) -> DataFrame:
    """Decoded cells without those of sheets that break off half-way; failure rows stay.

    ``decoded`` is read twice, so it should be a stored table.
    """
    broken = decoded.where("stage is not null").select("_file", "sheet").distinct()
    return decoded.where("stage is null").join(broken, ["_file", "sheet"], "left_anti").unionByName(decoded.where("stage is not null"))


def typed_table(decoded: DataFrame, types: list[tuple[str, str, int]] | None = None) -> DataFrame:
    """The wide typed table of a sheet across files: _file, _row and one column per name.

    ``types`` lists (column, spark_type, position); by default it is
    inferred from ``decoded``.  Columns are ordered by their least header
    position.  Each cell is cast to its column's type: booleans in number
    columns become 1 or 0 and in text columns TRUE or FALSE; dates in number
    or text columns become their serial number; text is trimmed and empty
    text is null; anything that cannot be cast is null.  Interior blank rows
    stay as all-null rows.  Files that lack a column get nulls there.
    """
    if types is None:
        rows = infer_column_types(decoded, by_sheet=True).collect()
        types = [(r["column"], r["spark_type"], r["position"]) for r in rows]
    spec = sorted(types, key=lambda t: (t[2] if t[2] is not None else 1 << 30, t[0]))
    cells = decoded.where(F.col("stage").isNull() & ~F.col("is_header"))
    aggs = [F.first(F.when(F.lower("name") == F.lower(F.lit(n)), _cast_cell(F.col("kind"), F.col("raw"), t).cast(t)),
                    ignorenulls=True).alias(n) for n, t, _ in spec]
    rows = cells.groupBy("_file", "_row")
    wide = rows.agg(*aggs) if aggs else cells.select("_file", "_row").distinct()
    return wide.select("_file", "_row", *[F.col(quote(n)) for n, _, _ in spec])


def typed_tables(decoded: DataFrame, sheets: list[str]) -> dict[str, DataFrame]:
    """Typed tables of several sheets from one decode, with every column typed in one pass."""
    rows = infer_column_types(decoded, by_sheet=True).collect()
    out = {}
    for sheet in sheets:
        spec = [(r["column"], r["spark_type"], r["position"]) for r in rows if r["sheet"] == sheet]
        out[sheet] = typed_table(decoded.where(F.col("sheet") == F.lit(sheet)), spec)
    return out


def load_losses(decoded: DataFrame, guess_rows: int | None = None) -> DataFrame:
    """Per file, sheet and column, the non-blank cells the typed load turns into null.

    Columns are typed as ``typed_table`` types them (all rows, or each
    sheet's first ``guess_rows`` rows as a guessing reader would).  A cell is
    lost when it holds a spreadsheet error, or when its column's type cannot
    hold it: text in a number, date or flag column, a number in a date
    column, the 1900 system's day 60.  Whitespace-only text is a blank, not
    a loss.  Output: file, sheet, column, spark_type, n_cells (non-blank data
    cells), n_error, n_misfit, for columns that lose at least one cell.
    """
    types = infer_column_types(decoded, guess_rows, by_sheet=True).select(
        "sheet", F.lower("column").alias("folded"), F.col("column").alias("name"), "spark_type")
    cells = decoded.where(F.col("stage").isNull() & ~F.col("is_header")
                          & (F.col("kind") != F.lit("blank"))
                          & ~((F.col("kind") == F.lit("text")) & (F.trim("raw") == F.lit(""))))
    typed = cells.select("_file", "sheet", F.lower("name").alias("folded"), "kind", "raw").join(types, ["sheet", "folded"])
    kind, raw, target = F.col("kind"), F.col("raw"), F.col("spark_type")
    is_null = F.lit(True)
    for t in reversed(("boolean", "double", "timestamp_ntz", "string")):
        is_null = F.when(target == F.lit(t), _cast_cell(kind, raw, t).cast(t).isNull()).otherwise(is_null)
    error = kind == F.lit("error")
    out = typed.groupBy("_file", "sheet", "name", "spark_type").agg(
        F.count(F.lit(1)).alias("n_cells"), F.count_if(error).alias("n_error"),
        F.count_if(~error & is_null).alias("n_misfit"))
    return out.where((F.col("n_error") + F.col("n_misfit")) > 0).select(
        F.col("_file").alias("file"), "sheet", F.col("name").alias("column"), "spark_type",
        "n_cells", "n_error", "n_misfit")


def sheet_sizes(listing: DataFrame, decoded: DataFrame) -> DataFrame:
    """Rows and cells per sheet of every readable workbook, empty sheets included."""
    sheets = listing.where(F.col("readable")).select(
        "file", F.explode("sheets").alias("sheet"))
    cells = decoded.where(F.col("stage").isNull() & (F.col("kind") != "blank"))
    header = decoded.where(F.col("stage").isNull() & F.col("is_header") & (F.col("kind") != "blank"))
    h = header.groupBy("_file", "sheet").agg(F.min("_row").alias("__h"), F.max("col").alias("__hc"))
    k = F.col("kind")
    c = cells.groupBy("_file", "sheet").agg(
        F.count(F.lit(1)).alias("n_cells"), F.max("_row").alias("__last"),
        F.count_if(k == "text").alias("n_text"), F.count_if(k == "number").alias("n_number"),
        F.count_if(k == "boolean").alias("n_boolean"),
        F.count_if(k.isin("date1900", "date1904")).alias("n_date"),
        F.count_if(k == "error").alias("n_error"))
    stats = c.join(h, ["_file", "sheet"], "left").withColumnRenamed("_file", "file")
    out = sheets.join(stats, ["file", "sheet"], "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "file", "sheet",
        F.coalesce(F.col("n_cells"), zero).alias("n_cells"),
        F.coalesce(F.col("__last") - F.col("__h"), zero).cast("long").alias("n_rows"),
        F.coalesce(F.col("__hc"), F.lit(0)).cast("int").alias("n_columns"),
        *[F.coalesce(F.col(n), zero).alias(n) for n in
          ("n_text", "n_number", "n_boolean", "n_date", "n_error")])


def _is_readable(content: bytes | None) -> bool:
    if content is None:
        return False
    try:
        Workbook(content)
        return True
    except WorkbookError:
        return False


@F.pandas_udf(T.BooleanType())
def readable_workbook(content: pd.Series) -> pd.Series:
    """Whether each binary value is a workbook whose sheet list can be read."""
    return content.map(_is_readable).astype(bool)
