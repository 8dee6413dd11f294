"""Workbook decoding jobs on hand-built files, including broken ones.

The workbooks are made up for these tests; one file is deliberately not a
ZIP archive and another is cut short.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from sheetlens.plans.workbooks import SHEET_NAMES, current_dates, load_all_sheets, sheet_values
from sheetlens.sources import workbooks as wb
from sheetlens.sources.current_tables import current_values, load_errors, load_new
from tests.xlsx_maker import workbook_bytes

FILES_SCHEMA = "path string, workbook string, modification_time timestamp_ntz, length long, content binary"


def _files(spark, items):
    rows = [(p, p.split("/")[-1], dt.datetime(2030, 1, i + 1), len(c), bytearray(c))
            for i, (p, c) in enumerate(items)]
    return spark.createDataFrame(rows, FILES_SCHEMA)


@pytest.fixture()
def files(spark):
    main = workbook_bytes({
        "Zeta": {
            2: [("s", "a"), None, ("s", "a"), ("s", "unit price"), ("s", "flag"), ("s", "mix"),
                ("s", "blank"), ("s", "when")],
            3: [("b", True), ("inline", "  padded  "), ("n", 1), ("n", 2.5), ("s", "TRUE"), ("n", 1),
                None, ("d", 59)],
            4: [("n", 2), ("rich", ["ri", "ch"]), ("e", "#DIV/0!"), ("f", ("C4*2", 8)), ("b", False),
                ("s", "x"), None, ("d", 60)],
            6: [("n", 3), ("s", "שלום"), None, None, None, None, None, ("d", 45292.5)],
        },
        "Two-Part": {1: [("s", "k")], 2: [("n", 1)]},
        "Empty": {},
    })
    other = workbook_bytes({"Zeta": {1: [("s", "unit price"), ("s", "extra")], 2: [("n", 9), ("d", 0)]}},
                           date1904=True)
    no_zeta = workbook_bytes({"Other": {1: [("s", "a")]}})
    return _files(spark, [("/up/main.xlsx", main), ("/up/other.xlsx", other),
                          ("/up/nozeta.xlsx", no_zeta), ("/up/junk.xlsx", b"not a zip at all"),
                          ("/up/cut.xlsx", main[: len(main) // 2])])


def test_catalog_lists_sheets_in_order(files):
    got = [(r["file"], r["sheet_index"], r["sheet"], r["n_sheets"]) for r in
           wb.workbook_catalog(files).orderBy("file", "sheet_index").collect()]
    assert got[:3] == [("/up/main.xlsx", 1, "Zeta", 3), ("/up/main.xlsx", 2, "Two-Part", 3),
                       ("/up/main.xlsx", 3, "Empty", 3)]
    assert {g[0] for g in got} == {"/up/main.xlsx", "/up/other.xlsx", "/up/nozeta.xlsx"}


def test_listing_reports_unreadable_files(files):
    got = {r["file"]: r for r in wb.workbook_listing(files).collect()}
    assert not got["/up/junk.xlsx"]["readable"] and got["/up/junk.xlsx"]["error"]
    assert not got["/up/cut.xlsx"]["readable"]
    assert got["/up/main.xlsx"]["sheets"] == ["Zeta", "Two-Part", "Empty"]


def test_ingest_errors_by_stage(files):
    got = {r["file"]: r["stage"] for r in wb.ingest_errors(wb.decode_cells(files, "Zeta")).collect()}
    assert got == {"/up/nozeta.xlsx": "sheet", "/up/junk.xlsx": "file", "/up/cut.xlsx": "file"}


def test_cells_keep_raw_values(files):
    cells = wb.sheet_cells(wb.decode_cells(files, "Zeta")).where(F.col("_file") == "/up/main.xlsx")
    got = {(r["_row"], r["col"]): (r["kind"], r["raw"]) for r in cells.collect()}
    assert got[(3, 2)] == ("text", "  padded  ")
    assert got[(4, 2)] == ("text", "rich")
    assert got[(3, 1)] == ("boolean", "TRUE")
    assert got[(4, 3)] == ("error", "#DIV/0!")
    assert got[(4, 4)] == ("number", "8")
    assert got[(3, 8)] == ("date1900", "59")
    assert got[(5, 1)] == ("blank", None)
    assert (1, 1) not in got


def test_types_follow_the_widest_kind(files):
    types = {r["column"]: (r["kind"], r["spark_type"], r["n_files"]) for r in
             wb.infer_column_types(wb.decode_cells(files, "Zeta")).collect()}
    assert types["a...1"] == ("number", "double", 1)
    assert types["...2"] == ("text", "string", 1)
    assert types["a...3"] == ("number", "double", 1)
    assert types["unit price"] == ("number", "double", 2)
    assert types["mix"] == ("text", "string", 1)
    assert types["blank"] == ("blank", "boolean", 1)
    assert types["when"] == ("date", "timestamp_ntz", 1)


def test_typed_table(files):
    table = wb.typed_table(wb.decode_cells(files, "Zeta"))
    rows = {(r["_file"], r["_row"]): r for r in table.collect()}
    main3, main4 = rows[("/up/main.xlsx", 3)], rows[("/up/main.xlsx", 4)]
    assert main3["a...1"] == 1.0 and main4["a...1"] == 2.0
    assert main3["...2"] == "padded" and main4["...2"] == "rich"
    assert main3["mix"] == "1" and main4["mix"] == "x"
    assert main3["when"] == dt.datetime(1900, 2, 28) and main4["when"] is None
    assert rows[("/up/main.xlsx", 6)]["when"] == dt.datetime(2024, 1, 1, 12)
    assert rows[("/up/main.xlsx", 5)]["a...1"] is None
    assert rows[("/up/other.xlsx", 2)]["extra"] == dt.datetime(1904, 1, 1)
    assert rows[("/up/other.xlsx", 2)]["mix"] is None
    assert main3["blank"] is None


def test_sheet_sizes(files):
    sizes = {(r["file"], r["sheet"]): r for r in
             wb.sheet_sizes(wb.workbook_listing(files), wb.decode_cells(files)).collect()}
    z = sizes[("/up/main.xlsx", "Zeta")]
    assert (z["n_rows"], z["n_columns"], z["n_error"], z["n_boolean"]) == (4, 8, 1, 2)
    assert sizes[("/up/main.xlsx", "Empty")]["n_cells"] == 0
    assert ("/up/junk.xlsx", "Zeta") not in sizes


def test_read_uploads_from_a_folder(spark, scratch):
    import os
    folder = os.path.join(scratch, "uploads", "2030")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.xlsx"), "wb") as f:
        f.write(workbook_bytes({"Zeta": {1: [("s", "k")], 2: [("n", 5)]}}))
    with open(os.path.join(folder, "broken.xlsx"), "wb") as f:
        f.write(b"made-up bytes, not a workbook")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("ignored")
    files = wb.read_uploads(spark, os.path.join(scratch, "uploads"))
    assert sorted(r["workbook"] for r in files.collect()) == ["a.xlsx", "broken.xlsx"]
    listing = {r["file"].rsplit("/", 1)[-1]: r["readable"] for r in wb.workbook_listing(files).collect()}
    assert listing == {"a.xlsx": True, "broken.xlsx": False}


def test_load_losses_name_error_cells_and_misfits(files):
    got = {(r["file"], r["column"]): (r["spark_type"], r["n_cells"], r["n_error"], r["n_misfit"])
           for r in wb.load_losses(wb.decode_cells(files, "Zeta")).collect()}
    assert got[("/up/main.xlsx", "a...3")] == ("double", 2, 1, 0)
    assert got[("/up/main.xlsx", "when")] == ("timestamp_ntz", 3, 0, 1)
    assert ("/up/main.xlsx", "mix") not in got


def test_load_losses_agree_cell_by_cell_with_the_typed_table(spark, files):
    decoded = wb.decode_cells(files, "Zeta").cache()
    wide = wb.typed_table(decoded)
    names = [c for c in wide.columns if c not in ("_file", "_row")]
    values = {(r["_file"], r["_row"], n): r[n] for r in wide.collect() for n in names}
    expected = {}
    for r in decoded.where("stage IS NULL AND NOT is_header AND kind <> 'blank'").collect():
        if r["kind"] == "text" and not (r["raw"] or "").strip():
            continue
        key = (r["_file"], r["name"])
        total, lost = expected.get(key, (0, 0))
        expected[key] = (total + 1, lost + (values[(r["_file"], r["_row"], r["name"])] is None))
    got = {(r["file"], r["column"]): (r["n_cells"], r["n_error"] + r["n_misfit"])
           for r in wb.load_losses(decoded).collect()}
    assert got == {k: v for k, v in expected.items() if v[1] > 0}
    decoded.unpersist()


def test_guessing_reader_loses_late_misfits(spark):
    rows = {1: [("s", "n")]}
    rows.update({r: [("n", r)] for r in range(2, 8)})
    rows[8] = [("s", "late text")]
    files = _files(spark, [("/up/late.xlsx", workbook_bytes({"S": rows}))])
    decoded = wb.decode_cells(files, "S")
    assert wb.load_losses(decoded).count() == 0
    got = wb.load_losses(decoded, guess_rows=3).collect()
    assert [(r["column"], r["spark_type"], r["n_cells"], r["n_misfit"]) for r in got] == [
        ("n", "double", 7, 1)]


def _with_part(content: bytes, name: str, part: bytes) -> bytes:
    """The workbook with one part replaced."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as new:
        for item in old.namelist():
            new.writestr(item, part if item == name else old.read(item))
        if name not in old.namelist():
            new.writestr(name, part)
    return out.getvalue()


def _garbled(content: bytes, name: str) -> bytes:
    """The workbook with the compressed bytes of one part overwritten."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        info = z.getinfo(name)
    start = info.header_offset + 30 + len(name)
    return content[:start] + b"\xff" * info.compress_size + content[start + info.compress_size:]


def test_each_damaged_part_gives_one_error_row(spark):
    # Deliberately damaged copies of a good workbook.
    good = _with_part(workbook_bytes({"S": {1: [("s", "a")], 2: [("n", 1)]}}), "none.xml", b"")
    with zipfile.ZipFile(io.BytesIO(good)) as z:
        sheet = next(n for n in z.namelist() if "sheets/" in n)
    bad = {"part": _garbled(good, sheet), "strings": _with_part(good, "xl/sharedStrings.xml", b"<sst><si>"),
           "styles": _with_part(good, "xl/styles.xml", b"<styleSheet xmlns='http://schemas.openxmlformats.org/spreadsheetml/2006/main'>"
                                                       b"<cellXfs><xf numFmtId='x'/></cellXfs></styleSheet>"),
           "listing": _garbled(good, "xl/workbook.xml")}
    decoded = wb.decode_cells(_files(spark, [("good", good), *bad.items()]), "S")
    assert sorted((r["file"], r["stage"]) for r in wb.ingest_errors(decoded).collect()) == sorted((n, "file") for n in bad)
    assert {r["_file"] for r in wb.sheet_cells(decoded).collect()} == {"good"}
    listing = {r["file"]: r["readable"] for r in wb.workbook_listing(_files(spark, [("good", good), *bad.items()])).collect()}
    assert listing["good"] and not listing["listing"]


def test_names_that_differ_in_case_share_a_column_of_written_tables(spark, scratch):
    one = workbook_bytes({"Zmanim": {1: [("s", "Name"), ("s", "n")], 2: [("s", "x"), ("n", 1)]}})
    two = workbook_bytes({"Zmanim": {1: [("s", "N"), ("s", "name")], 2: [("n", 2), ("s", "y")]}})
    tables = load_all_sheets(_files(spark, [("one", one), ("two", two)]), scratch + "/out")
    assert len(tables) == 8
    rows = {(r["_file"], r["Name"], r["N"]) for r in tables["Zmanim"].collect()}
    assert rows == {("one", "x", 1.0), ("two", "y", 2.0)}


def test_values_read_back_from_written_tables(spark, scratch):
    # One sheet of the second workbook is deliberately cut off half-way.
    good = workbook_bytes({"Fasts": {1: [("s", "Name"), ("s", "n"), ("s", "ok"), ("s", "at")],
                                     2: [("s", " x "), ("n", 1), ("b", True), ("d", 45292.5)],
                                     3: [None, ("s", "  "), ("e", "#REF!"), None]}})
    two = workbook_bytes({"Fasts": {1: [("s", "n")], 2: [("n", 5)]}, "Zmanim": {1: [("s", "k")], 2: [("n", 7)]}})
    with zipfile.ZipFile(io.BytesIO(two)) as z:
        sheet = min(n for n in z.namelist() if "sheets/" in n)
        cut = _with_part(two, sheet, z.read(sheet)[:-20])
    tables = load_all_sheets(_files(spark, [("good", good), ("cut", cut), ("junk", b"junk")]), scratch + "/back")
    values = {tuple(r) for name, df in tables.items() for r in sheet_values(df, name).collect()}
    assert values == {("Fasts", "good", 2, "name", "x", None, None, None), ("Fasts", "good", 2, "n", None, 1.0, None, None),
                      ("Fasts", "good", 2, "ok", None, None, None, True),
                      ("Fasts", "good", 2, "at", None, None, dt.datetime(2024, 1, 1, 12), None),
                      ("Zmanim", "cut", 2, "k", None, 7.0, None, None)}
    errors = spark.read.parquet(scratch + "/back/errors").collect()
    assert {(r["_file"], r["sheet"]) for r in errors} == {("cut", "Fasts"), ("junk", None)}


def test_chart_of_current_uploads_ignores_superseded_ones(spark):
    def book(flag, *days):
        return workbook_bytes({"Holidays": {1: [("s", "date"), ("s", "flag")], **{i + 2: [("d", d), ("b", flag)] for i, d in enumerate(days)}}})
    files = _files(spark, [("a1", book(True, 1000)), ("a2", book(True, 45292, 45293, 45293)), ("b1", book(True, 45300)),
                           ("b2", b"junk"), ("c1", book(False, 2000))])
    files = files.withColumn("workbook", F.substring("path", 1, 1))
    bins = current_dates(files, "Holidays").collect()
    assert len(bins) == 30 and {r["facet"] for r in bins} == {"a"}
    assert {r["bin"]: r["n"] for r in bins if r["n"]} == {1: 1, 30: 2}


def test_chart_of_current_uploads_takes_only_date_cells(spark):
    # Texts, numbers, blanks and flags stand among the dates of this made-up sheet.
    rows = [("d", 40000), ("s", "unknown"), ("n", 41000), None, ("s", " "), ("b", True), ("d", 40029), ("e", "#N/A")]
    flags = [("b", True), ("s", "true"), ("n", 1)]
    sheet = {1: [("s", "Date"), ("s", "flag")]} | {i + 2: [cell, flags[i % 2]] for i, cell in enumerate(rows)} | {20: [("d", 50000), flags[2]]}
    bins = current_dates(_files(spark, [("/a/w.xlsx", workbook_bytes({"Holidays": sheet}))]), "Holidays").collect()
    day = 86400.0
    assert {r["bin"]: r["n"] for r in bins if r["n"]} == {1: 1, 30: 1}
    assert bins[0]["hi"] - bins[0]["lo"] == pytest.approx(day) and min(r["lo"] for r in bins) == pytest.approx((40000 - 25569 - 0.5) * day)


def test_schema_drift_compares_each_upload_with_the_one_before(spark):
    first = workbook_bytes({"S": {1: [("s", "Id"), ("s", "kept"), ("s", "gone"), ("s", "mixed")], 2: [("n", 1), ("s", " "), ("b", True), ("n", 1)]},
                            "Old": {1: [("s", "a")]}, "Empty": {}})
    second = workbook_bytes({"S": {1: [("s", "MIXED"), ("s", "id"), ("s", "kept"), ("s", "new")], 2: [("s", "x"), ("n", 2), ("e", "#N/A"), ("d", 9)]},
                             "Empty": {1: [("s", "now")]}})
    files = _files(spark, [("/1/w", first), ("/2/w", b"not a workbook"), ("/3/w", second), ("/4/w", second), ("/1/other", first)])
    rows = {tuple(r) for r in wb.schema_drift(files).collect()}
    changed = {r[2:] for r in rows if r[:2] == ("/3/w", "/1/w")}
    assert changed == {("S", "id", "number", "number", "same"), ("S", "kept", "blank", "blank", "same"), ("S", "gone", "boolean", None, "removed"),
                       ("S", "mixed", "number", "text", "retyped"), ("S", "new", None, "date", "added"), ("Old", "a", "blank", None, "removed"),
                       ("Empty", "now", None, "blank", "added")}
    assert {r[:2] for r in rows} == {("/3/w", "/1/w"), ("/4/w", "/3/w")} and {r[6] for r in rows if r[0] == "/4/w"} == {"same"}
    assert wb.schema_drift(files.limit(0)).count() == 0


def _versions(spark):
    """Made-up uploads: a replaced workbook whose column turns from numbers to text, a steady one, one whose newest upload is no workbook."""
    old = workbook_bytes({"Fasts": {1: [("s", "Name"), ("s", "n")], 2: [("s", "a"), ("n", 1)]}})
    new = workbook_bytes({"Fasts": {1: [("s", "name"), ("s", "n"), ("s", "day")], 2: [("s", " b "), ("s", "x"), ("d", 45292)]},
                          "Pasukim": {1: [("s", "ok")], 2: [("b", True)], 3: [("s", "  ")]}})
    steady = workbook_bytes({"Fasts": {1: [("s", "n"), ("s", "day")], 2: [("n", 2.5), ("d", 45293)], 3: [("b", True), ("e", "#N/A")]},
                             "Other": {1: [("s", "n")], 2: [("n", 7)]}})
    items = [("/1/w.xlsx", old), ("/1/steady.xlsx", steady), ("/1/gone.xlsx", old), ("/2/w.xlsx", new), ("/2/gone.xlsx", b"not a zip")]
    return _files(spark, items)


def _values(df):
    return sorted(tuple(map(str, r)) for r in df.select(
        "sheet", "_file", "_row", "column", "text_value", "number_value", "time_value", "flag_value").collect())


def test_current_tables_equal_one_full_load_however_uploads_arrive(spark, tmp_path):
    files = _versions(spark)
    newest = files.where("path in ('/1/steady.xlsx', '/2/w.xlsx', '/2/gone.xlsx')")
    tables = load_all_sheets(newest, str(tmp_path / "full"))
    full = sorted(v for name, df in tables.items() for v in _values(sheet_values(df, name)))
    assert ("Fasts", "/1/steady.xlsx", "2", "n", "2.5", "None", "None", "None") in full

    stepwise = str(tmp_path / "stepwise")
    counts = [load_new(files.where(f"path like '/{i}/%'"), stepwise, SHEET_NAMES) for i in (1, 2)]
    assert counts == [3, 2]
    assert load_new(files, stepwise, SHEET_NAMES) == 0  # nothing new: nothing is decoded
    backwards = str(tmp_path / "backwards")
    for i in (2, 1):
        load_new(files.where(f"path like '/{i}/%'"), backwards, SHEET_NAMES)
    at_once = str(tmp_path / "at_once")
    load_new(files.union(files), at_once, SHEET_NAMES)
    for target in (stepwise, backwards, at_once):
        assert _values(current_values(spark, target)) == full
        assert [(r["_file"], r["stage"]) for r in load_errors(spark, target).collect()] == [("/2/gone.xlsx", "file")]


def test_no_uploads_give_no_values(spark, tmp_path):
    assert load_new(_versions(spark).limit(0), str(tmp_path / "none"), SHEET_NAMES) == 0
    assert current_values(spark, str(tmp_path / "none")).count() == 0


def test_a_sheet_that_breaks_off_gives_no_rows_in_the_typed_table(spark, tmp_path):
    whole = workbook_bytes({"Fasts": {i: [("s", "n") if i == 1 else ("n", i)] for i in range(1, 6)}})
    source, out = zipfile.ZipFile(io.BytesIO(whole)), io.BytesIO()
    with zipfile.ZipFile(out, "w") as broken:  # deliberately cut: the sheet's XML ends half-way
        for name in source.namelist():
            part = source.read(name)
            broken.writestr(name, part[: len(part) - 60] if "worksheets/sheet1" in name and "rels" not in name else part)
    decoded = wb.decode_cells(_files(spark, [("/up/whole.xlsx", whole), ("/up/broken.xlsx", out.getvalue())]), "Fasts")
    kept = wb.whole_sheets(decoded)
    assert {r["_file"] for r in wb.typed_table(kept).collect()} == {"/up/whole.xlsx"}
    assert [r["file"] for r in wb.ingest_errors(kept).collect()] == ["/up/broken.xlsx"]
