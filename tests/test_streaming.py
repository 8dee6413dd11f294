"""Streaming jobs: many micro-batches, a stop and restart, and replayed batches."""

from __future__ import annotations

import os

from pyspark.sql import Window, functions as F
from sheetlens.plans.zmanim import latest_per_day
from sheetlens.sources.tables import read_table
from sheetlens.streaming import jobs, log


def _split_by_arrival(df, folder, parts):
    """Write ``df`` as ``parts`` files in loaded_at order, named so they sort in that order."""
    ranked = df.withColumn("__b", F.ntile(parts).over(Window.orderBy("loaded_at", df.columns[0])))
    paths = []
    for b in range(1, parts + 1):
        p = os.path.join(folder, f"part-{b:03d}")
        ranked.where(F.col("__b") == b).drop("__b").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _feed(src_parts, watched, upto):
    """Move the first ``upto`` part files into the watched folder (copies, in order)."""
    os.makedirs(watched, exist_ok=True)
    for i, p in enumerate(src_parts[:upto]):
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet"):
                dst = os.path.join(watched, f"{i:03d}-{name}")
                if not os.path.exists(dst):
                    with open(os.path.join(p, name), "rb") as a, open(dst, "wb") as b:
                        b.write(a.read())


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_survives_restart(spark, sf001, scratch):
    z = read_table(spark, sf001, "zmanim")
    parts = _split_by_arrival(z, os.path.join(scratch, "src"), 5)
    watched = os.path.join(scratch, "in")
    target, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _feed(parts, watched, 2)
    jobs.upsert_zmanim(jobs.file_stream(spark, watched, z.schema, 1), target, ckpt)
    assert len(log.committed_folders(spark, target)) == 2
    _feed(parts, watched, 5)
    jobs.upsert_zmanim(jobs.file_stream(spark, watched, z.schema, 1), target, ckpt)
    jobs.upsert_zmanim(jobs.file_stream(spark, watched, z.schema, 1), target, ckpt)
    assert len(log.committed_folders(spark, target)) == 5
    got = jobs.read_upserted(spark, target)
    assert _rows(got) == _rows(latest_per_day(z))


def test_first_imports_in_any_order_and_batches_of_copies(spark, scratch):
    day = "timestamp_ntz'2030-05-01 00:00:00'"
    row = lambda i, loaded: spark.sql(f"""select {i}L event_id, {day} event_date, 'Omer' title, 'omer' category, 'X' location,
                                          timestamp_ntz'2030-01-0{loaded} 00:00:00' loaded_at""")
    watched, target, ckpt = (os.path.join(scratch, n) for n in ("in", "out", "ckpt"))
    for name, df in (("a", row(2, 2)), ("b", row(1, 1)), ("c", row(3, 3))):
        df.coalesce(1).write.parquet(os.path.join(scratch, name))
        _feed([os.path.join(scratch, n) for n in "abc" if n <= name], watched, 3)
        jobs.dedup_events(jobs.file_stream(spark, watched, df.schema, 1), target, ckpt)
    assert [r["event_id"] for r in jobs.read_first_arrivals(spark, target).collect()] == [1]


def test_month_counts_over_batches(spark, sf001, scratch):
    z = read_table(spark, sf001, "zmanim")
    parts = _split_by_arrival(z, os.path.join(scratch, "src"), 3)
    watched = os.path.join(scratch, "in")
    target, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _feed(parts, watched, 2)
    jobs.count_arrivals(jobs.file_stream(spark, watched, z.schema, 1), target, ckpt)
    _feed(parts, watched, 3)
    jobs.count_arrivals(jobs.file_stream(spark, watched, z.schema, 1), target, ckpt)
    got = {r["month_start"]: (r["n"], r["n_locations"]) for r in jobs.arrivals_by_month(spark, target).collect()}
    month = F.date_trunc("month", "loaded_at").cast("timestamp_ntz")
    exp = {r[0]: (r[1], r[2]) for r in z.groupBy(month).agg(F.count("*"), F.count_distinct("location")).collect()}
    assert got == exp


def test_sheet_lists_replay_changes_nothing(spark, scratch):
    from tests.test_workbooks import _files
    from tests.xlsx_maker import workbook_bytes
    one = workbook_bytes({"A": {1: [("s", "x")]}, "B": {}})
    two = workbook_bytes({"C": {1: [("s", "y")]}})
    files = _files(spark, [("/up/v1/book.xlsx", one), ("/up/v2/book.xlsx", two),
                           ("/up/v1/other.xlsx", b"junk")])
    files = files.withColumn("workbook", F.regexp_extract("path", r"([^/]+)$", 1))
    target = os.path.join(scratch, "t")
    jobs.apply_uploads(files.where(F.col("path").contains("v1")), target, 0)
    first = {(r["workbook"], r["sheet_index"]): r["sheet"] for r in jobs.read_sheet_lists(spark, target).collect()}
    assert first == {("book.xlsx", 1): "A", ("book.xlsx", 2): "B", ("other.xlsx", 0): None}
    jobs.apply_uploads(files.where(F.col("path").contains("v2")), target, 1)
    jobs.apply_uploads(files.where(F.col("path").contains("v2")), target, 1)
    jobs.apply_uploads(files, target, 2)
    final = {(r["workbook"], r["sheet_index"]): r["sheet"] for r in jobs.read_sheet_lists(spark, target).collect()}
    assert final == {("book.xlsx", 1): "C", ("other.xlsx", 0): None}
    assert len(log.committed_folders(spark, target)) == 2


def test_upload_totals_survive_restart(spark, sf001, scratch):
    files = read_table(spark, sf001, "workbook_files")
    parts = _split_by_arrival(files.withColumnRenamed("modification_time", "loaded_at"),
                              os.path.join(scratch, "src"), 3)
    watched = os.path.join(scratch, "in")
    target, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    schema = files.withColumnRenamed("modification_time", "loaded_at").schema

    def stream():
        return jobs.file_stream(spark, watched, schema, 1).withColumnRenamed("loaded_at", "modification_time")
    _feed(parts, watched, 1)
    jobs.follow_uploads(stream(), target, ckpt)
    _feed(parts, watched, 3)
    jobs.follow_uploads(stream(), target, ckpt)
    jobs.follow_uploads(stream(), target, ckpt)
    got = {r["workbook"]: (r["n_uploads"], r["latest_path"], r["total_bytes"])
           for r in jobs.upload_totals(spark, target).collect()}
    exp = {}
    for r in files.collect():
        n, best, size = exp.get(r["workbook"], (0, None, 0))
        cand = (r["modification_time"], r["path"])
        exp[r["workbook"]] = (n + 1, max(best, cand) if best else cand, size + r["length"])
    assert got == {k: (n, best[1], size) for k, (n, best, size) in exp.items()}
    assert sum(v[0] for v in got.values()) == files.count()
