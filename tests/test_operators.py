"""Operators on small hand-built tables with nulls, repeats and awkward names."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sheetlens.operators import charts, filters, profile, scales
from sheetlens.operators.positions import positions, running_sum
from sheetlens.operators.quartiles import quartiles


def ids(df, col="id"):
    return sorted(r[col] for r in df.select(col).collect())


@pytest.fixture()
def flags(spark):
    rows = [(1, True, "TRUE", None, "yes", 1.0, "TRUE"),
            (2, False, "False", None, "no", 0.0, "FALSE"),
            (3, True, "true", None, "yes", 1.0, "tRUE"),
            (4, None, "", None, None, None, None),
            (5, False, "FALSE", None, "no", 0.0, "TRUE"),
            (6, True, None, None, "yes", 1.0, "FALSE")]
    schema = ("id long, native boolean, mixed string, blank string, yes_no string, "
              "zero_one double, odd_case string")
    return spark.createDataFrame(rows, schema)


def test_boolean_columns(flags):
    got = {r["column"]: r["is_boolean"] for r in profile.boolean_columns(flags).collect()}
    assert got == {"id": False, "native": True, "mixed": True, "blank": True, "yes_no": False,
                   "zero_one": False, "odd_case": False}


def test_boolean_columns_of_empty_table(spark):
    df = spark.createDataFrame([], "a string, b boolean, c int")
    got = {r["column"]: r["is_boolean"] for r in profile.boolean_columns(df).collect()}
    assert got == {"a": True, "b": True, "c": False}


@pytest.mark.parametrize("sel,normalize,expected", [
    ({"native": {True}}, True, [1, 3, 6]),
    ({"native": {True, False}}, True, [1, 2, 3, 5, 6]),
    ({"native": set()}, True, [1, 2, 3, 4, 5, 6]),
    ({"mixed": {True}}, True, [1, 3]),
    ({"mixed": {True}}, False, [1]),
    ({"native": {True}, "mixed": {False}}, True, []),
    ({"blank": {True, False}}, True, []),
])
def test_boolean_filter(flags, sel, normalize, expected):
    assert ids(filters.boolean_filter(flags, sel, normalize)) == expected


def test_logical_filter(flags):
    assert ids(filters.logical_filter(flags, "native", {False, None})) == [2, 4, 5]


@pytest.fixture()
def items(spark):
    rows = [(1, "Red apple", "fruit", 10.0, dt.datetime(2024, 1, 1)),
            (2, "red 50%", "paint", 20.0, dt.datetime(2024, 1, 2, 6, 30)),
            (3, "שלום", "word", None, None),
            (4, None, "fruit", 20.0, dt.datetime(2024, 1, 3)),
            (5, "a.b", "red", -5.0, dt.datetime(2024, 1, 3, 0, 0, 1))]
    return spark.createDataFrame(rows, "id long, name string, tag string, amount double, "
                                       "seen timestamp_ntz")


def test_range_filters(items):
    assert ids(filters.range_filter(items, "amount", 10, 20)) == [1, 2, 4]
    got = filters.time_range_filter(items, "seen", "2024-01-02 00:00:00", "2024-01-03 00:00:00")
    assert ids(got) == [2, 4]


@pytest.mark.parametrize("text,expected", [("RED", [1, 2]), ("%", [2]), (".", [5]), ("", [1, 2, 3, 4, 5])])
def test_text_filter(items, text, expected):
    assert ids(filters.text_filter(items, "name", text)) == expected


@pytest.mark.parametrize("text,expected", [("red", [1, 2, 5]), ("red fruit", [1]), ("50%", [2]), ("-5", [5])])
def test_global_search(items, text, expected):
    assert ids(filters.global_search(items, text)) == expected


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 2000).alias("v"), "id")
    a = positions(df.repartition(3), [F.col("v"), F.col("id")]).collect()
    b = positions(df.repartition(11), [F.col("v"), F.col("id")]).collect()
    assert sorted((r["id"], r["pos"]) for r in a) == sorted((r["id"], r["pos"]) for r in b)
    assert sorted(r["pos"] for r in a) == list(range(1, 2001))


def test_running_sum_across_buckets(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("g"), "id", F.col("id").cast("double").alias("v"))
    out = running_sum(df, ["g"], [F.col("id")], F.col("v"), "s", bucket_rows=37)
    for r in out.collect():
        expected = sum(x for x in range(r["g"], r["id"] + 1, 3))
        assert r["s"] == expected and r["s_before"] == expected - r["id"]


@pytest.fixture()
def bars(spark):
    rows = [(1, "A", "p", 3.0), (2, "A", "q", 2.0), (3, "A", "p", -4.0), (4, "A", "q", 1.0),
            (5, "B", "p", 5.0), (6, "B", "p", float("nan")), (7, "B", None, None)]
    return spark.createDataFrame(rows, "id long, x string, color string, y double")


def test_bar_segments(bars):
    seg = charts.bar_segments(bars, "x", "y", color="color", key="id")
    got = {r["id"]: (r["y_start"], r["y_end"]) for r in seg.collect()}
    assert got == {1: (3.0, 6.0), 2: (0.0, 2.0), 3: (0.0, -4.0), 4: (2.0, 3.0), 5: (0.0, 5.0)}


def test_bar_totals_and_axis(bars):
    tot = {r["x"]: r for r in charts.bar_totals(bars, "x", "y").collect()}
    assert (tot["A"]["pos_total"], tot["A"]["neg_total"], tot["A"]["total"], tot["A"]["n"]) == (6.0, -4.0, 2.0, 4)
    seg = charts.bar_segments(bars, "x", "y", color="color", key="id")
    rng = scales.axis_ranges(seg, {"y": ["y_start", "y_end"]}, include_zero=True).first()
    assert (rng["y_min"], rng["y_max"]) == (-4.0, 6.0)


def test_bar_segment_ends_equal_totals(spark):
    df = spark.range(0, 300).select("id", (F.col("id") % 4).cast("string").alias("x"),
                                    ((F.col("id") % 11) - 5).cast("double").alias("y"))
    seg = charts.bar_segments(df, "x", "y", key="id")
    ends = seg.groupBy("x", F.col("y") < 0).agg(F.max(F.abs("y_end")).alias("e"))
    tot = {r["x"]: r for r in charts.bar_totals(df, "x", "y").collect()}
    for r in ends.collect():
        t = tot[r["x"]]
        assert r["e"] in (t["pos_total"], -t["neg_total"])


def test_line_series(spark):
    rows = [(1, "a", 3.0, 30.0), (2, "a", 1.0, 10.0), (3, "a", 2.0, None), (4, "a", 3.0, 25.0),
            (5, "b", 1.0, 7.0), (6, "b", None, 8.0), (7, None, 1.0, 9.0)]
    df = spark.createDataFrame(rows, "id long, color string, x double, y double")
    got = {r["id"]: (r["segment"], r["seq"]) for r in
           charts.line_series(df, "x", "y", color="color", key="id").collect()}
    assert got == {1: (1, 2), 2: (0, 1), 4: (1, 3), 5: (0, 1), 7: (0, 1)}
    assert charts.scatter_points(df, "x", "y", "color", key="id").count() == 5


def test_histogram(spark):
    rows = [("a", 0.0), ("a", 0.5), ("a", 1.0), ("a", 1.5), (None, 28.5), (None, 29.0), ("a", None),
            ("a", float("nan")), ("a", float("inf"))]
    df = spark.createDataFrame(rows, "facet string, x double")
    h = charts.histogram(df, "x", facet="facet", bins=30)
    assert h.count() == 60
    assert h.agg(F.sum("n")).first()[0] == 6
    got = {(r["facet"], r["bin"]): r["n"] for r in h.where("n > 0").collect()}
    assert got == {("a", 1): 2, ("a", 2): 2, (None, 29): 1, (None, 30): 1}
    first = h.where("bin = 1").first()
    assert (first["lo"], first["hi"]) == (-0.5, 0.5)


def test_histogram_constant_and_empty(spark):
    const = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    rows = charts.histogram(const, "x").collect()
    assert len(rows) == 1 and rows[0]["n"] == 2 and abs(rows[0]["lo"] - 1.95) < 1e-12
    empty = spark.createDataFrame([], "x double")
    assert charts.histogram(empty, "x").count() == 0


@pytest.fixture()
def boxes(spark):
    data = {"a": [1, 2, 3, 4, 5, 6, 7, 8, 9, 15], "clamped": [1, 2, 3, 100], "on_fence": [1, 2, 3, 4, 7],
            None: [5]}
    rows, i = [], 0
    for c, ys in data.items():
        for y in ys:
            i += 1
            rows.append((i, c, float(y)))
    return spark.createDataFrame(rows, "id long, color string, y double")


def test_box_stats_linear(boxes):
    got = {r["color"]: r for r in charts.box_stats(boxes, "y", color="color").collect()}
    a = got["a"]
    assert (a["q1"], a["median"], a["q3"], a["whisker_lo"], a["whisker_hi"], a["n_outliers"]) == \
        (3.25, 5.5, 7.75, 1.0, 9.0, 1)
    c = got["clamped"]
    assert (c["q1"], c["median"], c["q3"], c["whisker_lo"], c["whisker_hi"], c["n_outliers"]) == \
        (1.75, 2.5, 27.25, 1.0, 27.25, 1)
    f = got["on_fence"]
    assert (f["q1"], f["q3"], f["whisker_hi"], f["n_outliers"]) == (2.0, 4.0, 7.0, 0)
    n = got[None]
    assert (n["q1"], n["median"], n["q3"], n["whisker_lo"], n["whisker_hi"]) == (5.0,) * 5


def test_box_stats_hazen(boxes):
    a = {r["color"]: r for r in charts.box_stats(boxes, "y", color="color", method="hazen").collect()}["a"]
    assert (a["q1"], a["median"], a["q3"], a["whisker_lo"], a["whisker_hi"], a["n_outliers"]) == \
        (3.0, 5.5, 8.0, 1.0, 15.0, 0)


def test_box_outliers_match_counts(boxes):
    out = charts.box_outliers(boxes, "y", color="color", key="id")
    assert sorted((r["color"], r["y"]) for r in out.collect()) == [("a", 15.0), ("clamped", 100.0)]


def test_facet_panels_and_color_scale(spark):
    df = spark.createDataFrame([(1, "b", 2.0), (2, "a", 4.0), (3, None, None), (4, "b", 2.0)],
                               "id long, f string, e double")
    panels = [(r["panel"], r["facet"], r["n"]) for r in
              scales.facet_panels(df, "f").orderBy("panel").collect()]
    assert panels == [(1, "a", 1), (2, "b", 2), (3, None, 1)]
    sc = {r["id"]: r["scaled"] for r in scales.color_scale(df, "e", keep=["id"]).collect()}
    assert sc == {1: 0.0, 2: 1.0, 4: 0.0}


@pytest.mark.parametrize("names", [["unit price", "a-b", "a...2", "None"]])
def test_awkward_column_names(items, names):
    df = items.toDF("id", *names)
    assert ids(filters.range_filter(df, names[2], 10, 20)) == [1, 2, 4]
    assert ids(filters.text_filter(df, names[0], "RED")) == [1, 2]
    roles = filters.select_roles(df, x=names[2], y=names[2], color=names[3], facet=None, key="id")
    assert roles.columns == ["x", "y", "color", "key"]
    assert charts.bar_totals(df, names[1], names[2], facet=names[3]).count() == 4


def test_sample_is_repeatable(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = ids(filters.sample_rows(df.repartition(3), 0.1, "k", 17), "k")
    b = ids(filters.sample_rows(df.repartition(9), 0.1, "k", 17), "k")
    assert a == b and 350 < len(a) < 650


def test_table_summary_and_domains(items):
    s = profile.table_summary(items, "items").first()
    assert (s["n_rows"], s["n_columns"], s["column_names"]) == (5, 5, "id, name, tag, amount, seen")
    d = {r["column"]: r for r in profile.filter_domains(items).collect()}
    assert (d["amount"]["lo"], d["amount"]["hi"], d["amount"]["n_null"]) == ("-5", "20", 1)
    assert d["seen"]["hi"] == "2024-01-03 00:00:01"
    assert d["tag"]["kind"] == "discrete" and d["tag"]["n_distinct"] == 4


def test_box_stats_of_whole_column(boxes):
    a = boxes.where("color = 'a'")
    whole = charts.box_stats(a, "y").first()
    grouped = {r["color"]: r for r in charts.box_stats(boxes, "y", color="color").collect()}["a"]
    for k in ("n", "whisker_lo", "q1", "median", "q3", "whisker_hi", "n_outliers"):
        assert whole[k] == grouped[k]
    assert [r["y"] for r in charts.box_outliers(a, "y", key="id").collect()] == [15.0]
    assert charts.box_stats(boxes.where("false"), "y").count() == 0


def test_line_of_whole_table(spark):
    df = spark.range(0, 50).select("id", F.col("id").cast("double").alias("x"),
                                   F.when(F.col("id") % 10 == 3, None).otherwise(F.col("id") * 1.0).alias("y"))
    got = {r["id"]: (r["segment"], r["seq"]) for r in charts.line_series(df, "x", "y", key="id").collect()}
    assert got[0] == (0, 1) and got[4] == (1, 4) and got[49] == (5, 45) and 3 not in got


def test_filter_domains_agree_with_brute_force(spark):
    import datetime as dt
    import decimal
    import math
    schema = ("n int, x double, f float, small decimal(10,2), wide decimal(30,4), day date, "
              "ts timestamp_ntz, flag boolean, s string")
    D = decimal.Decimal
    rows = [(1, 1.5, 0.1, D("1.10"), D("12345678901234567890.1234"), dt.date(2020, 1, 2),
             dt.datetime(2020, 1, 2, 3, 4, 5), True, "a"),
            (1, float("nan"), None, D("-3.00"), D("-1.0000"), None, None, False, "a"),
            (None, -2.0, 0.1, None, None, dt.date(1969, 12, 31), dt.datetime(1969, 12, 31, 23, 59, 59),
             None, None),
            (7, float("nan"), 2.5, D("1.10"), D("12345678901234567890.1234"), dt.date(2020, 1, 2),
             dt.datetime(2020, 1, 2, 3, 4, 5), True, "")]
    df = spark.createDataFrame(rows, schema).repartition(3)
    got = {r["column"]: r.asDict() for r in profile.filter_domains(df).collect()}

    def show(v, name):
        if v is None:
            return None
        if isinstance(v, dt.datetime):
            return v.strftime("%Y-%m-%d %H:%M:%S")
        if isinstance(v, dt.date):
            return v.strftime("%Y-%m-%d 00:00:00")
        if name == "f":
            return str(v)
        if isinstance(v, float) and v == math.floor(v):
            return str(int(v))
        return str(v)

    floats = {"x": [1.5, -2.0], "f": ["0.1", "2.5"]}
    for j, f in enumerate(df.schema.fields):
        vals = [r[j] for r in rows]
        present = [v for v in vals if v is not None]
        keys = {("nan" if isinstance(v, float) and math.isnan(v) else v) for v in present}
        g = got[f.name]
        assert g["n_null"] == len(vals) - len(present), f.name
        assert g["n_distinct"] == len(keys), f.name
        assert g["is_constant"] == (len(keys) <= 1)
        if f.name in ("flag", "s"):
            assert g["kind"] == "discrete" and g["lo"] is None and g["hi"] is None
            continue
        assert g["kind"] == "continuous"
        if f.name == "f":
            assert (g["lo"], g["hi"]) == ("0.1", "2.5")
            continue
        real = [v for v in present if not (isinstance(v, float) and math.isnan(v))]
        assert (g["lo"], g["hi"]) == (show(min(real), f.name), show(max(real), f.name)), f.name
    empty = {r["column"]: r for r in profile.filter_domains(df.where("false")).collect()}
    assert set(empty) == set(df.columns)
    assert all(r["n_null"] == 0 and r["n_distinct"] == 0 and r["lo"] is None for r in empty.values())


def test_columns_named_like_roles_chart_in_every_kind(spark):
    df = spark.createDataFrame([(1, 5, 1.0, "a", "p"), (2, 5, 2.0, "a", "p"), (3, 6, None, "a", "p"), (4, 7, 4.0, "b", "p")],
                               "x long, y int, color double, facet string, None string")
    roles = {"x": "y", "y": "color", "color": "facet", "facet": "None", "key": "x"}
    rows = {kind: charts.chart_data(df, kind, **roles) for kind in
            ("bar", "bar_segments", "line", "scatter", "histogram", "box", "box_outliers")}
    assert {tuple(r) for r in rows["bar"].select("x", "color", "total").collect()} == {(5, "a", 3.0), (7, "b", 4.0)}
    assert {tuple(r) for r in rows["bar_segments"].select("key_x", "y_start", "y_end").collect()} == {
        (1, 0.0, 1.0), (2, 1.0, 3.0), (4, 0.0, 4.0)}
    assert {tuple(r) for r in rows["line"].select("key_x", "color", "seq", "x", "y").collect()} == {
        (1, "a", 1, 5, 1.0), (2, "a", 2, 5, 2.0), (4, "b", 1, 7, 4.0)}
    assert {r["key_x"] for r in rows["scatter"].collect()} == {1, 2, 4}
    assert sum(r["n"] for r in rows["histogram"].collect()) == 4
    assert {(r["color"], r["median"]) for r in rows["box"].collect()} == {("a", 1.5), ("b", 4.0)}
    assert rows["box_outliers"].columns == ["facet", "color", "key_x", "y"] and rows["box_outliers"].count() == 0


def test_colour_may_be_among_the_kept_columns(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None)], "id long, c string")
    levels = scales.color_scale(df, "c", keep=["id", "c"]).select("id", "c", "level").collect()
    assert {tuple(r) for r in levels} == {(1, "b", 2), (2, "a", 1), (3, None, 3)}


def test_histograms_of_many_columns_equal_single_ones(spark):
    df = spark.range(200).selectExpr("id", "cast(id * id % 17 as double) as v", "cast(null as int) as none", "7 as same",
                                     "if(id % 5 = 0, null, id % 3 = 0) as flag", "cast(id % 4 as string) as zone")
    many = charts.histograms(df, ["id", "v", "none", "same"], ["flag", "zone"])
    for x in ("id", "v", "none", "same"):
        for facet in ("flag", "zone"):
            got = many.where((F.col("x_column") == x) & (F.col("facet_column") == facet))
            one = charts.histogram(df, x, facet).withColumn("facet", F.col("facet").cast("string"))
            assert sorted(map(str, got.select(one.columns).collect())) == sorted(map(str, one.collect()))


@pytest.mark.parametrize("method", ["linear", "hazen"])
def test_quartiles_by_repeated_narrowing_equal_numpy(spark, method):
    """Large, tiny, constant and mostly equal groups, with so few values allowed that several passes are needed."""
    rng = np.random.default_rng(7)
    made = {"wide": rng.normal(size=60_000), "ties": np.round(rng.normal(size=50_000), 1), "heavy": np.where(rng.random(30_000) < 0.7, 5.0, rng.random(30_000) * 10),
            "one": np.array([3.0]), "same": np.full(9_000, 2.5), None: rng.random(2_001), "five": np.arange(5.0), "far": rng.pareto(0.3, 20_000)}
    pdf = pd.concat([pd.DataFrame({"g": g, "y": v}) for g, v in made.items()])
    df = spark.createDataFrame(pdf, "g string, y double").repartition(6).checkpoint()
    for few in (2_500, 1_000_000):
        found = {r["g"]: r for r in quartiles(df, ["g"], method, few=few).collect()}
        for g, v in made.items():
            expected = np.quantile(v, [0.25, 0.5, 0.75], method=method)
            assert (found[g]["n"], [found[g][q] for q in ("q1", "median", "q3")]) == (len(v), pytest.approx(expected, rel=1e-12))


def test_incomplete_rows_and_match_counts_on_missing_and_infinite_values(spark):
    nan, inf = float("nan"), float("inf")
    df = spark.createDataFrame(
        [(1, 1.5, 2, "a"), (2, nan, 2, "a"), (3, inf, 2, "a"), (4, -inf, 2, "a"), (5, None, 2, "a"), (6, 0.0, None, "a"), (7, -2.0, 0, None)],
        "id long, x double, `n of` long, level string")
    assert ids(filters.drop_incomplete(df, ["x", "n of", "level"])) == [1, 7]
    assert ids(filters.drop_incomplete(df, ["level"])) == [1, 2, 3, 4, 5, 6, 7]
    counted = lambda predicate, rows=df: tuple(profile.match_counts(rows, predicate).first())
    assert counted(F.col("n of") > 1) == (7, 5)  # a null neither passes nor leaves the total
    assert counted(filters.range_predicate("x", -5, 5)) == (7, 3)
    assert counted(F.lit(True), df.limit(0)) == (0, 0)
