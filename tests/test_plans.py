"""Physical plans: filters reach the scan, pages are top-k, no Python or cross joins outside ingest."""

from __future__ import annotations

import re

import pytest

from sheetlens.plans import texts, zmanim


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_reaches_the_scan(spark, sf001):
    p = plan(zmanim.zmanim_latitude_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(latitude), GreaterThanOrEqual(latitude,31.5)" in p
    assert "ReadSchema: struct<zman_id:bigint,location:string,latitude:double,civil_date:timestamp_ntz>" in p


def test_boolean_filter_reaches_the_scan(spark, sf001):
    p = plan(zmanim.zmanim_dst_missing_filter(spark, sf001))
    assert "PushedFilters: [Or(Not(EqualTo(is_dst,true)),IsNull(is_dst))]" in p or \
        "PushedFilters: [Or(In(is_dst" in p or "Or(EqualTo(is_dst,false),IsNull(is_dst))" in p


def test_bar_totals_combine_before_the_shuffle(spark, sf001):
    p = plan(zmanim.candle_minutes_by_city(spark, sf001))
    assert "partial_count" in p and "partial_sum" in p


def test_concordance_shuffles_verses_before_they_are_split_into_words(spark, sf001):
    p = plan(texts.verse_concordance(spark, sf001))
    assert re.search(r"hashpartitioning\(pasuk_id#", p) and not re.search(r"hashpartitioning\(word#\d+, pasuk_id#", p)


def test_concordance_joins_rows_of_one_verse_id(spark, scratch):
    rows = [(1, "אב גד אב"), (1, "גד"), (2, "אָב־גד"), (None, "גד"), (None, " גד, הו"), (3, None), (4, ""), (5, "abc")]
    spark.createDataFrame(rows, "pasuk_id long, text_he string").write.parquet(f"{scratch}/pasukim.parquet")
    found = {tuple(r) for r in texts.verse_concordance(spark, scratch).collect()}
    assert found == {("אב", 1, 2, 1, 2), ("אב", 2, 1, 1, 2), ("גד", 1, 2, 1, 3), ("גד", 2, 1, 2, 3), ("גד", None, 2, 1, 3), ("הו", None, 1, 2, 1)}
