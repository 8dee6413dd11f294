"""Properties against brute-force computations, including a group that holds a third of the rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from sheetlens.operators import charts, quartiles
from sheetlens.operators import positions as positions_module
from sheetlens.operators.positions import group_positions


def _hot(spark, n=30_000):
    # One group ("hot") holds a third of all rows; the rest spread over 50 groups.
    return spark.range(0, n).select(
        "id",
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("g"),
        ((F.col("id") * 7919) % 1000 / F.lit(10.0)).alias("y"))


@pytest.mark.parametrize("limit", [10, 1_000_000], ids=["range_path", "window_path"])
def test_group_positions_with_a_hot_group(spark, monkeypatch, limit):
    monkeypatch.setattr(positions_module, "WINDOW_GROUP_LIMIT", limit)
    df = _hot(spark)
    ranked = group_positions(df, ["g"], [F.col("y"), F.col("id")], "r", num_partitions=16)
    rows = ranked.select("id", "g", "y", "r", "__n").toPandas()
    for g, part in rows.groupby("g"):
        expect = part.sort_values(["y", "id"]).reset_index(drop=True)
        assert list(expect["r"]) == list(range(1, len(part) + 1))
        assert set(part["__n"]) == {len(part)}


def test_box_stats_of_a_hot_group_match_numpy(spark):
    df = _hot(spark)
    got = {r["color"]: r for r in charts.box_stats(df, "y", color="g").collect()}
    pdf = df.toPandas()
    for g in ("hot", "7"):
        ys = pdf.loc[pdf["g"] == g, "y"].to_numpy()
        q1, med, q3 = np.percentile(ys, [25, 50, 75])
        r = got[g]
        assert math.isclose(r["q1"], q1) and math.isclose(r["median"], med) and math.isclose(r["q3"], q3)
        lof, hif = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert r["n_outliers"] == int(((ys < lof) | (ys > hif)).sum())
        assert r["n"] == len(ys)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=60),
       st.integers(min_value=2, max_value=40))
def test_histogram_matches_the_formula(spark, xs, bins):
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    h = charts.histogram(df, "x", bins=bins).collect()
    assert sum(r["n"] for r in h) == len(xs)
    lo, hi = min(xs), max(xs)
    if hi == lo:
        assert len(h) == 1
        return
    w = (hi - lo) / (bins - 1)
    origin = lo - w / 2
    counts = {}
    for x in xs:
        b = max(1, math.ceil((x - origin) / w - 1e-8))
        counts[b] = counts.get(b, 0) + 1
    assert {r["bin"]: r["n"] for r in h if r["n"]} == counts
    assert len(h) == bins


def _hazen(ys, p):
    s = np.sort(ys)
    n = len(s)
    h = min(max(n * p + 0.5, 1.0), float(n))
    lo, hi = math.floor(h), math.ceil(h)
    return s[lo - 1] + (h - lo) * (s[hi - 1] - s[lo - 1])


def _large_groups(spark, n=120_000):
    # "hot" holds two thirds of the rows with many ties; "spread" has distinct values;
    # "flat" is one value repeated; "small" has few rows.
    g = (F.when(F.col("id") % 3 != 0, F.lit("hot"))
         .when(F.col("id") % 9 == 0, F.lit("flat"))
         .when(F.col("id") % 9 == 3, F.lit("spread"))
         .otherwise(F.when(F.col("id") < 3000, F.lit("small")).otherwise(F.lit("spread"))))
    y = (F.when(g == "hot", (F.col("id") * 7919) % 1000 / F.lit(4.0))
         .when(g == "flat", F.lit(2.5))
         .otherwise(F.sin(F.col("id").cast("double")) * 100))
    return spark.range(0, n).select("id", g.alias("g"), y.alias("y"))


@pytest.mark.parametrize("method", ["linear", "hazen"])
def test_box_quartiles_of_large_groups_match_numpy(spark, method):
    df = _large_groups(spark)
    got = {r["color"]: r for r in charts.box_stats(df, "y", color="g", method=method).collect()}
    pdf = df.toPandas()
    for g, part in pdf.groupby("g"):
        ys = part["y"].to_numpy()
        if method == "linear":
            want = np.percentile(ys, [25, 50, 75])
        else:
            want = [_hazen(ys, p) for p in (0.25, 0.5, 0.75)]
        r = got[g]
        assert r["n"] == len(ys)
        for k, w in zip(("q1", "median", "q3"), want):
            assert math.isclose(r[k], w, rel_tol=1e-12, abs_tol=1e-9), (g, k, r[k], w)


def test_box_quartiles_stay_exact_when_brackets_miss(spark, monkeypatch):
    # A zero-width bracket misses most ranks, so the groups are redone over their whole range.
    monkeypatch.setattr(quartiles, "_MARGIN", 0.0)
    df = _large_groups(spark, 30_000)
    got = {r["color"]: r for r in charts.box_stats(df, "y", color="g").collect()}
    pdf = df.toPandas()
    for g, part in pdf.groupby("g"):
        want = np.percentile(part["y"].to_numpy(), [25, 50, 75])
        assert [got[g][k] for k in ("q1", "median", "q3")] == pytest.approx(list(want), rel=1e-12)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(min_value=-1e4, max_value=1e4, allow_nan=False), min_size=2, max_size=60),
       st.integers(min_value=2, max_value=40))
def test_zero_aligned_histogram_matches_the_formula(spark, xs, bins):
    lo, hi = min(xs), max(xs)
    if hi == lo:
        return
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    h = charts.histogram(df, "x", bins=bins, align="zero").collect()
    w = (hi - lo) / (bins - 1)
    origin = w / 2 + math.floor((lo - w / 2) / w) * w
    counts = {}
    for x in xs:
        b = max(1, math.ceil((x - origin) / w - 1e-8))
        counts[b] = counts.get(b, 0) + 1
    assert {r["bin"]: r["n"] for r in h if r["n"]} == counts
    assert len(h) == max(counts)
    assert all(math.isclose(r["lo"], origin + (r["bin"] - 1) * w, abs_tol=1e-9) for r in h)


def _paged(spark, n=40_000):
    # The leading column has many ties, some nulls, and is a date for a second variant.
    return spark.range(0, n).select(
        "id",
        F.when(F.col("id") % 101 == 0, F.lit(None)).otherwise((F.col("id") * 7919) % 997).alias("lead"),
        F.date_add(F.lit("2020-01-01").cast("date"), ((F.col("id") * 31) % 500).cast("int")).alias("day"))


def _brute_page(pdf, lead, asc, first, last):
    present = pdf[pdf[lead].notna()].sort_values([lead, "id"], ascending=[asc, True])
    missing = pdf[pdf[lead].isna()].sort_values("id")
    ordered = list(present["id"]) + list(missing["id"])
    return {pos: i for pos, i in enumerate(ordered, start=1) if first <= pos <= last}


@pytest.mark.parametrize("limit", [10, 1_000_000], ids=["range_path", "window_path"])
def test_group_positions_treat_a_null_level_as_a_group(spark, monkeypatch, limit):
    monkeypatch.setattr(positions_module, "WINDOW_GROUP_LIMIT", limit)
    df = spark.range(0, 3000).select(
        "id", F.when(F.col("id") % 4 == 0, F.lit(None)).otherwise((F.col("id") % 3).cast("string")).alias("g"),
        ((F.col("id") * 37) % 101).alias("y"))
    rows = group_positions(df, ["g"], [F.col("y"), F.col("id")], "r").select("id", "g", "y", "r", "__n").toPandas()
    for _, part in rows.groupby(rows["g"].fillna("<null>")):
        expect = part.sort_values(["y", "id"]).reset_index(drop=True)
        assert list(expect["r"]) == list(range(1, len(part) + 1))
        assert set(part["__n"]) == {len(part)}
    assert rows["g"].isna().sum() == 750
