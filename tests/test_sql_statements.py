"""Each job with a SQL statement beside it gives the same rows as DuckDB running it."""

from __future__ import annotations

import inspect

import pytest

from sheetlens.plans import  texts, zmanim
from sheetlens.sources.tables import SHEET_TABLES
from sheetlens.streaming import jobs as streams
from sheetlens.testing import compare, duckdb_rows


def test_stream_upsert_equals_batch_dedup(spark, sf001, scratch):
    streamed = streams.zmanim_stream_upsert(spark, sf001, scratch + "/up")
    cols, rows = duckdb_rows(sf001, zmanim.ZMANIM_LATEST_PER_DAY_SQL, SHEET_TABLES)
    assert not compare(streamed, cols, rows)


def test_stream_month_counts(spark, sf001, scratch):
    streamed = streams.zmanim_arrivals_by_month(spark, sf001, scratch + "/am")
    cols, rows = duckdb_rows(sf001, zmanim.ZMANIM_ARRIVALS_BY_MONTH_SQL, SHEET_TABLES)
    assert not compare(streamed, cols, rows)


def test_stream_upsert_on_odd_rows(spark, odd_dir, scratch):
    streamed = streams.zmanim_stream_upsert(spark, odd_dir, scratch + "/up")
    cols, rows = duckdb_rows(odd_dir, zmanim.ZMANIM_LATEST_PER_DAY_SQL, SHEET_TABLES)
    assert not compare(streamed, cols, rows)
