"""The numbers behind the chart tab: bars, lines, scatter, histograms and boxes.

A chart here is the table a plotting tool would draw.  Roles name columns
chosen at run time; a role left as None has no output column.  Facets and
discrete colours are ordinary group keys, and a null level is a level of its
own.  A key column whose name is that of an output column, such as ``x``, is
returned as ``key_x``.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, functions as F, types as T

from sheetlens.functions.columns import col_of, finite, is_continuous_type
from sheetlens.operators.filters import boolean_filter, drop_incomplete
from sheetlens.operators.keys import join_on_keys
from sheetlens.operators.positions import group_positions, running_sum
from sheetlens.operators.quartiles import quartiles


def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def _require_numeric(df: DataFrame, name: str, role: str) -> None:
    if not isinstance(_dtype(df, name), T.NumericType):
        raise ValueError(f"{role} column {name!r} must be numeric")


def _discrete(df: DataFrame, name: str | None) -> bool:
    return name is not None and not is_continuous_type(_dtype(df, name))


def _roles(**roles: str | None) -> list[Column]:
    return [col_of(name).alias(role) for role, name in roles.items() if name is not None]


_OUTPUTS = {"facet", "x", "y", "color", "y_start", "y_end", "segment", "seq"}


def _keys(key: str | list[str] | None) -> dict[str, Column]:
    """Key columns by the names they get beside the roles."""
    names = [key] if isinstance(key, str) else list(key or [])
    out: dict[str, Column] = {}
    taken = _OUTPUTS | {n.lower() for n in names}
    for name in names:
        free = name
        while free.lower() in _OUTPUTS or (free != name and free.lower() in taken):
            free = f"key_{free}"
        out[free] = col_of(name).alias(free)
    return out


def bar_totals(df: DataFrame, x: str, y: str, color: str | None = None,
               facet: str | None = None) -> DataFrame:
    """Extent of each stacked bar: rows sharing an x stack, each sign apart.

    Rows with a null or non-finite y are dropped.  A continuous colour does
    not split bars.  Output: facet, x, color, n, pos_total, neg_total, total;
    zero stacks with the positives and a sign with no rows totals 0.
    """
    _require_numeric(df, y, "bar y")
    if not _discrete(df, color):
        color = None
    base = df.select(*_roles(facet=facet, x=x, color=color, y=y)).where(finite(F.col("y").cast("double")))
    groups = [r for r, n in (("facet", facet), ("x", x), ("color", color)) if n is not None]
    yv = F.col("y").cast("double")
    pos = F.coalesce(F.sum(F.when(yv >= 0, yv)), F.lit(0.0))
    neg = F.coalesce(F.sum(F.when(yv < 0, yv)), F.lit(0.0))
    out = base.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), pos.alias("pos_total"),
                                    neg.alias("neg_total"))
    return out.withColumn("total", F.col("pos_total") + F.col("neg_total"))


def bar_segments(df: DataFrame, x: str, y: str, color: str | None = None,
                 facet: str | None = None, key: str | list[str] | None = None) -> DataFrame:
    """Each row's piece of its stacked bar: y_start and y_end.

    Within a bar, rows with y >= 0 stack upward from 0 and rows with y < 0
    downward, separately.  Stacking order within a sign is colour descending
    with null first (so the last level sits nearest the axis), then the key.
    Output: key columns, facet, x, color, y, y_start, y_end.
    """
    _require_numeric(df, y, "bar y")
    keys = _keys(key)
    if not keys:
        raise ValueError("bar_segments needs a key that identifies rows")
    if not _discrete(df, color):
        color = None
    base = (df.select(*keys.values(), *_roles(facet=facet, x=x, color=color),
                      col_of(y).cast("double").alias("y"))
            .where(finite(F.col("y")))
            .withColumn("__neg", F.col("y") < 0))
    groups = [r for r, n in (("facet", facet), ("x", x)) if n is not None] + ["__neg"]
    order = ([F.col("color").desc_nulls_first()] if color else []) + [col_of(k).asc() for k in keys]
    out = running_sum(base, groups, order, F.col("y"), name="y_end")
    cols = [*map(col_of, keys), *[r for r, n in (("facet", facet), ("x", x), ("color", color)) if n is not None]]
    return out.select(*cols, "y", F.col("y_end_before").alias("y_start"), "y_end")


def line_series(df: DataFrame, x: str, y: str, color: str | None = None,
                facet: str | None = None, key: str | list[str] | None = None) -> DataFrame:
    """Points of each line in x order, not aggregated; a missing y breaks the line.

    Series are split by facet and a discrete colour.  Rows with a null x are
    dropped.  Within a series, rows are ordered by x then key; ``segment`` is
    the number of missing-y rows before the row, and the remaining rows are
    numbered ``seq`` from 1.  A series of any length is numbered across many
    partitions.  Output: facet, color, segment, seq, x, y, key columns.
    """
    keys = _keys(key)
    split = _discrete(df, color)
    base = df.select(*_roles(facet=facet, color=color, x=x),
                     col_of(y).alias("y"), *keys.values())
    base = base.where(F.col("x").isNotNull())
    groups = [r for r, n in (("facet", facet), ("color", color if split else None)) if n is not None]
    order = [F.col("x").asc()] + [col_of(k).asc() for k in keys]
    ranked = group_positions(base, groups, order, "__p").drop("__n")
    missing = F.col("y").isNull()
    if isinstance(_dtype(df, y), (T.FloatType, T.DoubleType)):
        missing = missing | ~finite(F.col("y"))
    present = ranked.where(~missing)
    numbered = group_positions(present, groups, [F.col("__p").asc()], "seq").drop("__n")
    out = numbered.withColumn("segment", F.col("__p") - F.col("seq"))
    cols = [r for r, n in (("facet", facet), ("color", color)) if n is not None]
    return out.select(*cols, F.col("segment").cast("long"), F.col("seq").cast("long"),
                      "x", "y", *map(col_of, keys))


def thin_lines(points: DataFrame, pixels: int = 1000) -> DataFrame:
    """The points of ``line_series`` that a chart of so many pixel columns can show.

    Per line and pixel column px the first, last, least and greatest point
    stay (of equals the first), so every line keeps its outline.  All lines
    share the x axis: px is floor(pixels (x - min) / (max - min)), at most
    pixels - 1.  Output: the columns of ``points`` with px.
    """
    dt = _dtype(points, "x")
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
        x = F.timestamp_diff("MICROSECOND", epoch, F.col("x").cast(T.TimestampNTZType()))
    else:
        x = F.col("x").cast("double" if isinstance(dt, (T.FloatType, T.DoubleType)) else "long")
    lo, hi = points.agg(F.min(x), F.max(x)).first()
    if lo is None or lo == hi:
        px = F.lit(0)
    elif isinstance(lo, float):
        px = F.floor((x - F.lit(lo)) * pixels / F.lit(hi - lo))
    else:
        px = F.call_function("div", (x - F.lit(lo)).cast("decimal(20,0)") * F.lit(pixels), F.lit(hi - lo).cast("decimal(20,0)"))
    lines = [c for c in ("facet", "color") if c in points.columns] + ["px"]
    point = F.struct("seq", *[col_of(c) for c in points.columns if c not in (*lines, "seq")])
    kept = points.withColumn("px", F.least(px, F.lit(pixels - 1)).cast("int")).groupBy(*lines).agg(
        F.min(point).alias("first"), F.max(point).alias("last"), F.min(F.struct("y", point.alias("p"))).alias("least"),
        F.min(F.struct(-F.col("y"), point.alias("p"))).alias("greatest"))
    chosen = F.array_distinct(F.array("first", "last", "least.p", "greatest.p"))
    return kept.select(*lines, F.inline(chosen)).select(*points.columns, "px")


def scatter_points(df: DataFrame, x: str, y: str, color: str | None = None,
                   facet: str | None = None, key: str | list[str] | None = None) -> DataFrame:
    """One point per row whose x and y are placeable; duplicates kept; no shuffle."""
    keys = _keys(key)
    base = df.select(*_roles(facet=facet, x=x, y=y, color=color), *keys.values())
    return drop_incomplete(base, ["x", "y"])


def _as_number(df: DataFrame, name: str) -> Column:
    dt = _dtype(df, name)
    c = col_of(name)
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
        return F.timestamp_diff("MICROSECOND", epoch, c.cast(T.TimestampNTZType())) / F.lit(1.0e6)
    if isinstance(dt, T.NumericType):
        return c.cast("double")
    raise ValueError(f"histogram x column {name!r} must be continuous")


def histogram(df: DataFrame, x: str, facet: str | None = None, bins: int = 30,
              align: str = "min") -> DataFrame:
    """Counts in equal-width, right-closed bins shared by all panels.

    Width is (max - min) / (bins - 1) over every kept row of every panel and
    the origin is min - width / 2 (``align="zero"`` puts a bin edge on a
    multiple of the width instead).  The bin of x is
    greatest(1, ceil((x - origin) / width - 1e-8)).  Each panel lists every
    bin, empty ones with n 0.  A constant x gives one bin of width 0.1 centred
    on it; no rows give no output.  Date-times are binned as seconds since
    the epoch.  Output: facet, bin, lo, hi, n.
    """
    if bins < 2:
        raise ValueError("bins must be at least 2")
    base = df.select(*_roles(facet=facet), _as_number(df, x).alias("x")).where(finite(F.col("x")))
    lo, hi = base.agg(F.min("x"), F.max("x")).first()
    if lo is None:
        schema = base.select(*_roles(facet="facet" if facet else None)).schema
        fields = list(schema.fields) + [T.StructField("bin", T.IntegerType()),
                                        T.StructField("lo", T.DoubleType()),
                                        T.StructField("hi", T.DoubleType()),
                                        T.StructField("n", T.LongType())]
        return df.sparkSession.createDataFrame([], T.StructType(fields))
    if hi == lo:
        width, origin, nbins = 0.1, lo - 0.05, 1
    else:
        width = (hi - lo) / (bins - 1)
        origin = lo - width / 2
        if align == "zero":
            origin = width / 2 + ((lo - width / 2) // width) * width
        nbins = bins
    b = F.greatest(F.lit(1), F.ceil((F.col("x") - F.lit(origin)) / F.lit(width) - F.lit(1e-8)))
    groups = ["facet"] if facet else []
    counts = base.withColumn("bin", b.cast("int")).groupBy(*groups, "bin").agg(
        F.count(F.lit(1)).alias("n"))
    if align != "min":
        nb = counts.agg(F.max("bin")).first()[0]
        nbins = max(int(nb), 1)
    # Each panel's counts fit in a map of at most ``nbins`` entries.
    panels = counts.groupBy(*groups).agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("__m"))
    grid = panels.select(*groups, F.col("__m"),
                         F.explode(F.sequence(F.lit(1), F.lit(nbins))).alias("bin"))
    lo_edge = F.lit(origin) + (F.col("bin") - 1).cast("double") * F.lit(width)
    return grid.select(*groups, F.col("bin").cast("int").alias("bin"),
                       lo_edge.alias("lo"), (lo_edge + F.lit(width)).alias("hi"),
                       F.coalesce(F.element_at("__m", F.col("bin")), F.lit(0)).cast("long").alias("n"))


def histograms(df: DataFrame, xs: list[str], facets: list[str], bins: int = 30) -> DataFrame:
    """The ``histogram`` of every column of ``xs`` with every panel column of ``facets``.

    The rows are read twice whatever the number of columns: once for all
    ranges, once to count all bins by the values of all panel columns, which
    are then added up for each of them.  Output: x_column, facet_column,
    facet (as text), bin, lo, hi, n.
    """
    values = {name: _as_number(df, name) for name in xs}
    kept = {name: F.when(finite(v), v) for name, v in values.items()}
    ranges = df.agg(*[F.struct(F.min(v), F.max(v)) for v in kept.values()]).first()
    scales = []
    for (name, v), (lo, hi) in zip(kept.items(), ranges, strict=True):
        if lo is not None:
            width = (hi - lo) / (bins - 1) if hi > lo else 0.1
            scales.append(F.struct(F.lit(name).alias("x_column"), v.alias("x"), F.lit(lo - width / 2).alias("origin"),
                                   F.lit(width).alias("width"), F.lit(bins if hi > lo else 1).alias("bins")))
    if not scales:
        return df.sparkSession.createDataFrame(
            [], "x_column string, facet_column string, facet string, bin int, lo double, hi double, n long")
    panels = [f"__facet{i}" for i in range(len(facets))]
    rows = df.select(F.explode(F.array(*scales)).alias("s"),
                     *[col_of(f).cast("string").alias(p) for f, p in zip(facets, panels, strict=True)])
    number = F.greatest(F.lit(1), F.ceil((F.col("x") - F.col("origin")) / F.col("width") - F.lit(1e-8))).cast("int")
    scale = ["x_column", "origin", "width", "bins"]
    counts = (rows.select("s.*", *panels).where(F.col("x").isNotNull())
              .groupBy(*scale, *panels, number.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    facet = F.array(*[F.struct(F.lit(f).alias("facet_column"), F.col(p).alias("facet"))
                      for f, p in zip(facets, panels, strict=True)])
    panel = [*scale, "facet_column", "facet"]
    filled = (counts.select(*scale, F.inline(facet), "bin", "n").groupBy(*panel, "bin").agg(F.sum("n").alias("n"))
              .groupBy(*panel).agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("__m")))
    grid = filled.select("*", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    lo_edge = F.col("origin") + (F.col("bin") - 1) * F.col("width")
    return grid.select("x_column", "facet_column", "facet", "bin", lo_edge.alias("lo"),
                       (lo_edge + F.col("width")).alias("hi"),
                       F.coalesce(F.element_at("__m", F.col("bin")), F.lit(0)).cast("long").alias("n"))


def _box_base(df: DataFrame, y: str, color: str | None, facet: str | None,
              keys: dict[str, Column]) -> tuple[DataFrame, list[str]]:
    _require_numeric(df, y, "box y")
    base = df.select(*_roles(facet=facet, color=color), col_of(y).cast("double").alias("y"),
                     *keys.values()).where(finite(F.col("y")))
    groups = [r for r, n in (("facet", facet), ("color", color)) if n is not None]
    return base, groups


def _fenced(stats: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return (stats.withColumn("__lof", F.col("q1") - F.lit(1.5) * iqr)
            .withColumn("__hif", F.col("q3") + F.lit(1.5) * iqr))


def _whole_quartiles(base: DataFrame, method: str) -> dict | None:
    """Quartiles of the whole column as numbers: n, q1, median, q3 (None when empty)."""
    if method == "approx":
        row = base.agg(F.count(F.lit(1)).alias("n"),
                       F.percentile_approx("y", [0.25, 0.5, 0.75], 10000).alias("q")).first()
        if not row["n"]:
            return None
        return {"n": row["n"], "q1": row["q"][0], "median": row["q"][1], "q3": row["q"][2]}
    row = quartiles(base.select(F.lit(0).alias("__all"), "y"), ["__all"], method).first()
    if row is None:
        return None
    return {"n": row["n"], "q1": row["q1"], "median": row["median"], "q3": row["q3"]}


def _whole_box(base: DataFrame, method: str) -> DataFrame:
    q = _whole_quartiles(base, method)
    schema = ("n bigint, whisker_lo double, q1 double, median double, q3 double, "
              "whisker_hi double, n_outliers bigint")
    if q is None:
        return base.sparkSession.createDataFrame([], schema)
    lof = q["q1"] - 1.5 * (q["q3"] - q["q1"])
    hif = q["q3"] + 1.5 * (q["q3"] - q["q1"])
    y = F.col("y")
    return base.agg(
        F.lit(q["n"]).cast("long").alias("n"),
        F.least(F.min(F.when(y >= F.lit(lof), y)), F.lit(q["q1"])).alias("whisker_lo"),
        F.lit(q["q1"]).alias("q1"), F.lit(q["median"]).alias("median"), F.lit(q["q3"]).alias("q3"),
        F.greatest(F.max(F.when(y <= F.lit(hif), y)), F.lit(q["q3"])).alias("whisker_hi"),
        F.count_if((y < F.lit(lof)) | (y > F.lit(hif))).cast("long").alias("n_outliers"))


def box_stats(df: DataFrame, y: str, color: str | None = None, facet: str | None = None,
              method: str = "linear") -> DataFrame:
    """Box plot statistics per facet and colour value (x is ignored).

    ``method="linear"`` is Hyndman-Fan type 7; ``"hazen"`` interpolates at
    rank n p + 0.5 clamped to [1, n]; ``"approx"`` uses percentile_approx for
    very large groups.  Fences are q1 - 1.5 IQR and q3 + 1.5 IQR; whiskers
    are the extreme values inside the fences but never inside the box;
    n_outliers counts values strictly outside.  Output: facet, color, n,
    whisker_lo, q1, median, q3, whisker_hi, n_outliers.
    """
    base, groups = _box_base(df, y, color, facet, {})
    if not groups:
        return _whole_box(base, method)
    if method == "approx":
        q = F.percentile_approx("y", [0.25, 0.5, 0.75], 10000)
        stats = base.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
            *groups, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
            F.col("__q")[2].alias("q3"))
    else:
        stats = quartiles(base, groups, method)
    fenced = _fenced(stats)
    rows = join_on_keys(base, fenced.select(*groups, "__lof", "__hif"), groups)
    inside_lo = F.min(F.when(F.col("y") >= F.col("__lof"), F.col("y")))
    inside_hi = F.max(F.when(F.col("y") <= F.col("__hif"), F.col("y")))
    outl = F.count_if((F.col("y") < F.col("__lof")) | (F.col("y") > F.col("__hif")))
    whisk = rows.groupBy(*groups).agg(inside_lo.alias("__wl"), inside_hi.alias("__wh"),
                                      outl.alias("n_outliers"))
    out = join_on_keys(stats, whisk, groups)
    return out.select(*groups, F.col("n").cast("long"),
                      F.least(F.col("__wl"), F.col("q1")).alias("whisker_lo"),
                      "q1", "median", "q3",
                      F.greatest(F.col("__wh"), F.col("q3")).alias("whisker_hi"),
                      F.col("n_outliers").cast("long"))


def box_outliers(df: DataFrame, y: str, color: str | None = None, facet: str | None = None,
                 key: str | list[str] | None = None, method: str = "linear") -> DataFrame:
    """The rows strictly outside their group's fences.  Output: facet, color, key, y."""
    keys = _keys(key)
    base, groups = _box_base(df, y, color, facet, keys)
    if not groups:
        q = _whole_quartiles(base.select("y"), method)
        if q is None:
            return base.select(*map(col_of, keys), "y").where(F.lit(False))
        lof = q["q1"] - 1.5 * (q["q3"] - q["q1"])
        hif = q["q3"] + 1.5 * (q["q3"] - q["q1"])
        return base.where((F.col("y") < F.lit(lof)) | (F.col("y") > F.lit(hif))).select(*map(col_of, keys), "y")
    qbase = base.select(*groups, "y")
    if method == "approx":
        q = F.percentile_approx("y", [0.25, 0.75], 10000)
        stats = qbase.groupBy(*groups).agg(q.alias("__q")).select(
            *groups, F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("q3"))
    else:
        stats = quartiles(qbase, groups, method)
    fenced = _fenced(stats).select(*groups, "__lof", "__hif")
    rows = join_on_keys(base, fenced, groups)
    out = rows.where((F.col("y") < F.col("__lof")) | (F.col("y") > F.col("__hif")))
    return out.select(*groups, *map(col_of, keys), "y")


def chart_data(df: DataFrame, kind: str, x: str | None = None, y: str | None = None,
               color: str | None = None, facet: str | None = None,
               flags: dict[str, set[bool]] | None = None, key: str | list[str] | None = None,
               bins: int = 30, method: str = "linear") -> DataFrame:
    """The chart tab: flag selections first, then the statistic of ``kind``.

    kind is one of bar, bar_segments, line, scatter, histogram, box and
    box_outliers.  Only
    the roles a kind uses are required.
    """
    if flags:
        df = boolean_filter(df, flags)
    if kind == "bar":
        return bar_totals(df, x, y, color, facet)
    if kind == "bar_segments":
        return bar_segments(df, x, y, color, facet, key)
    if kind == "line":
        return line_series(df, x, y, color, facet, key)
    if kind == "scatter":
        return scatter_points(df, x, y, color, facet, key)
    if kind == "histogram":
        return histogram(df, x, facet, bins)
    if kind == "box":
        return box_stats(df, y, color, facet, method)
    if kind == "box_outliers":
        return box_outliers(df, y, color, facet, key, method)
    raise ValueError(f"unknown chart kind {kind!r}")


__all__ = ["bar_totals", "bar_segments", "line_series", "thin_lines", "scatter_points", "histogram", "histograms",
           "box_stats", "box_outliers", "chart_data"]
