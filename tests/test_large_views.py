"""Operators for tables too large to read or draw whole, on small made-up rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from sheetlens.operators import charts, filters, page_index, profile, search_index, summaries
from sheetlens.plans import large_views
from sheetlens.sources.clustered import write_clustered

ODD = [1.0, None, float("nan"), float("inf"), -float("inf"), -0.0, 2.0]


def test_match_counts_and_complete_rows_with_odd_numbers(spark):
    rows = [(i, x, y, level) for i, (x, y, level) in enumerate([*zip(ODD, [1] * 7, ["a"] * 7), (3.0, None, "a"), (3.0, 4, None), (3.0, 4, "")])]
    df = spark.createDataFrame(rows, "id long, x double, y int, level string")
    assert sorted(r["id"] for r in filters.drop_incomplete(df, ["x", "y", "level"]).collect()) == [0, 5, 6, 8, 9]
    assert tuple(profile.match_counts(df, F.col("x") > 1).first()) == (10, 6)  # NaN counts as greater than all numbers
    assert tuple(profile.match_counts(df, F.col("level") == "a").first()) == (10, 8)
    assert tuple(profile.match_counts(df.limit(0), F.lit(True)).first()) == (0, 0)


def test_linked_counts_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y", "X ", None]), rng.choice([True, False, None]), rng.choice([1.5, 2.0, None])) for _ in range(200)]
    df = spark.createDataFrame(rows, "a string, b boolean, c double")
    passes = {"a": lambda v: v is not None and "x" in v.lower(), "b": lambda v: v is True, "c": lambda v: v is not None and v >= 2}
    found = profile.linked_counts(df, {"a": filters.text_predicate("a", "x"), "b": filters.logical_predicate("b", {True}),
                                       "c": filters.range_predicate("c", 2)}, ["a", "b", "c"]).collect()
    shown = {True: "TRUE", False: "FALSE", 1.5: "1.5", 2.0: "2", None: None}
    expected = {(name, shown.get(v, v), passes[name](v), sum(r[i] == v and all(passes[o](r[j]) for j, o in enumerate("abc") if j != i) for r in rows))
                for i, name in enumerate("abc") for v in {r[i] for r in rows}}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_indexed_page_reaches_the_scan_and_sorts_only_its_range(spark, sf0001, scratch):
    large_views.zmanim_page_index(spark, sf0001, scratch + "/index")
    rows, index = spark.read.parquet(f"{sf0001}/zmanim.parquet"), spark.read.parquet(scratch + "/index")
    plan = page_index.indexed_page(rows, index, large_views.PAGE_KEYS, 20)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "PushedFilters: []" not in plan and "TakeOrderedAndProject" in plan


def test_panel_samples_are_exact_whatever_the_partitions(spark):
    rows = [("big" if i % 10 else "small", i, i % 7) for i in range(3000)]
    df = spark.createDataFrame(rows + rows[:500] + [(None, 5000, 1)], "panel string, id long, y long")
    found = [sorted(filters.sample_panels(df.repartition(n), "panel", "id", 320, seed=4).collect(), key=str) for n in (1, 13)]
    assert found[0] == found[1]
    sizes = {p: sum(r["panel"] == p for r in found[0]) for p in ("big", "small", None)}
    assert sizes == {"big": 320, "small": 300, None: 1} and len({r["id"] for r in found[0]}) == 621


@pytest.mark.parametrize("kind", ["double", "long", "date"])
def test_thinned_lines_keep_their_outline(spark, kind):
    rng = random.Random(6)
    points = [(rng.choice("ab"), rng.randint(0, 3000), round(rng.gauss(0, 5), 1), i) for i in range(4000)]
    df = spark.createDataFrame(points, "line string, t int, y double, id long")
    df = df.withColumn("t", F.date_add(F.lit("2000-01-01").cast("date"), F.col("t")) if kind == "date" else F.col("t").cast(kind))
    lines = charts.line_series(df, "t", "y", color="line", key="id")
    thin = {(r["color"], r["px"], r["id"]) for r in charts.thin_lines(lines, pixels=50).collect()}
    lo, hi = min(p[1] for p in points), max(p[1] for p in points)
    expected, columns = set(), {}
    for line, t, y, i in points:
        columns.setdefault((line, min(49, 50 * (t - lo) // (hi - lo))), []).append((t, i, y))
    for (line, px), own in columns.items():
        own.sort()
        chosen = [own[0], own[-1], min(own, key=lambda p: (p[2], p)), min(own, key=lambda p: (-p[2], p))]
        expected |= {(line, px, p[1]) for p in chosen}
    assert thin == expected


def test_clustered_copy_answers_each_range_from_few_files(spark, scratch):
    rng = random.Random(8)
    rows = [(i, rng.gauss(0, 1) if i % 50 else None, rng.randint(0, 10 ** 6), rng.random() * 100) for i in range(20_000)]
    df = spark.createDataFrame(rows, "id long, a double, b long, c double")
    copy = write_clustered(df, scratch + "/copy", ["a", "b", "c"], files=64)
    assert copy.columns == df.columns and copy.exceptAll(df).isEmpty() and copy.count() == 20_000
    spans = copy.groupBy(F.input_file_name()).agg(*[f(c).alias(f"{f.__name__}_{c}") for c in "abc" for f in (F.min, F.max)]).collect()
    for name, lo, hi in (("a", 0.1, 0.2), ("b", 500_000, 520_000), ("c", 90.0, 92.0)):
        read = sum(r[f"min_{name}"] is not None and r[f"min_{name}"] <= hi and r[f"max_{name}"] >= lo for r in spans)
        assert len(spans) >= 60 and read <= len(spans) / 2, (name, read, len(spans))


def test_merged_summaries_keep_the_rank_bound(spark, scratch):
    rng = random.Random(9)
    rows = [(rng.choice("ab"), i % 60, float(rng.choice([5.0, round(rng.paretovariate(1), 2), rng.random()]))) for i in range(60_000)]
    df = spark.createDataFrame([*rows, ("c", 0, None), ("c", 1, float("nan"))], "g string, month int, y double")
    months = summaries.store_summaries(df, "y", {"g": F.col("g"), "month": F.col("month")}, scratch + "/months")
    for r in summaries.summary_quartiles(months, {"g": F.col("g"), "half": F.floor(F.col("month") / 30)}).collect():
        own = [y for g, m, y in rows if g == r["g"] and m // 30 == r["half"]]
        assert r["n"] == len(own)
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert q in own and sum(y < q for y in own) <= math.ceil((p + 0.01) * len(own)) and sum(y <= q for y in own) >= (p - 0.01) * len(own)
    assert months.where("g = 'c'").isEmpty()


def test_search_index_finds_what_a_full_search_finds_in_few_blocks(spark, scratch):
    rng = random.Random(11)
    words = ["Candle", "lighting", "PARASHAT", "Noach", "מקץ", "ki tisa", "\U0001F600x", "a", "Ünal", "100%", "_", "\n"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 4))), rng.choice([None, "", "Noach's memo " * 3])) for i in range(400)]
    rows += [(400, None, None), (401, "rare needle here", None), (401, "rare needle here", None)]
    df = spark.createDataFrame(rows, "id long, title string, memo string")
    terms = ["noach", "ki ti", "קץ", "x", "ün", "0%", "_", "t n", "needle", "missing", "\U0001F600", "h's memo noach's"]
    index = search_index.store_search_index(df, "id", ["title", "memo"], scratch + "/index", rows_per_block=8)
    found = sorted(tuple(r) for r in index.search(spark.createDataFrame([(t,) for t in terms], "term string")).collect())
    held = lambda text, term: text is not None and term in text.lower()
    assert found == sorted((t, i, held(a, t), held(b, t)) for t in terms for i, a, b in rows if held(a, t) or held(b, t))
    assert index.blocks(spark.createDataFrame([("needle",)], "term string")).count() == 1
