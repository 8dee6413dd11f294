"""Columnar and delimited-text copies keep every value, including awkward text.

The rows are made up for the test; they hold the kinds of text that break
naive CSV handling: empty versus missing, padding, line breaks and quotes.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T
from sheetlens.plans.zmanim import locations_per_year_approx
from sheetlens.sources.convert import convert_table, export_text

ROWS = [(1, "a", "", dt.datetime(2024, 1, 1, 12, 0, 0, 250000)),
        (2, "a", None, None),
        (3, "b", "  padded  ", dt.datetime(1999, 12, 31)),
        (4, None, "two\nlines", dt.datetime(2030, 6, 1, 5, 4, 3)),
        (5, "b/c", 'say "hi", then, go', dt.datetime(2001, 2, 3)),
        (6, "b", "שלום עולם", dt.datetime(2001, 2, 3))]
SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("zone", T.StringType()),
                       T.StructField("note", T.StringType()), T.StructField("at", T.TimestampNTZType())])


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_round_trip(spark, scratch, fmt):
    df = spark.createDataFrame(ROWS, SCHEMA)
    back = convert_table(df, os.path.join(scratch, fmt), fmt, ["id", "note", "at"])
    assert back.columns == ["id", "note", "at"]
    assert sorted(tuple(r) for r in back.collect()) == sorted((r[0], r[2], r[3]) for r in ROWS)


def test_partitioned_text_export(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    schema = T.StructType([SCHEMA["id"], SCHEMA["note"], SCHEMA["at"], SCHEMA["zone"]])
    back = export_text(df, os.path.join(scratch, "zones"), "zone", schema)
    assert sorted((r["id"], r["zone"], r["note"], r["at"]) for r in back.collect()) == \
        sorted((r[0], r[1], r[2], r[3]) for r in ROWS)
    assert any(name.startswith("zone=") for name in os.listdir(os.path.join(scratch, "zones")))


def test_text_copies_keep_null_markers_and_empty_folders(spark, scratch):
    rows = [("", "\\N"), (None, None), ("\\E", "\\\\N"), ("a/b", ""), ("z", "line\nbreak  ")]
    df = spark.createDataFrame(rows, "zone string, note string")
    back = export_text(df, scratch + "/out", "zone", T.StructType([df.schema["note"], df.schema["zone"]]))
    assert sorted(back.select("zone", "note").collect(), key=str) == sorted(map(tuple, rows), key=str)


def test_places_per_year_are_exact(spark, scratch):
    df = spark.range(1800).selectExpr("timestamp_ntz'2030-01-01 00:00:00' as civil_date", "cast(id % 900 as string) as location")
    df.write.parquet(scratch + "/zmanim.parquet")
    assert [tuple(r) for r in locations_per_year_approx(spark, scratch).collect()] == [(2030, 1800, 900)]
