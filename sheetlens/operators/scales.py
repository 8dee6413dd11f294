"""Panels, axis ranges and colour scales shared by the panels of one chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from sheetlens.functions.columns import col_of, finite, is_continuous_type
from sheetlens.operators.keys import join_on_keys
from sheetlens.operators.positions import positions


def facet_panels(df: DataFrame, facet: str) -> DataFrame:
    """One panel per distinct value, sorted ascending with null last.

    Output: panel (1-based position), facet, n (rows).  The same numbering is
    the level order of a discrete axis or legend.  Levels are numbered with a
    distributed sort, so a unique column can serve as a facet.
    """
    counts = df.groupBy(col_of(facet).alias("facet")).agg(F.count(F.lit(1)).alias("n"))
    numbered = positions(counts, [F.col("facet").asc_nulls_last()], "panel")
    return numbered.select(F.col("panel").cast("int"), "facet", "n")


def axis_ranges(chart: DataFrame, columns: dict[str, list[str]], include_zero: bool = False) -> DataFrame:
    """Range of each continuous axis over a chart table, shared by all panels.

    ``columns`` maps an axis name to the chart columns it spans, e.g.
    ``{"y": ["y_start", "y_end"]}``; output has ``<axis>_min`` and ``<axis>_max``.
    With ``include_zero`` the range always covers 0 (as stacked bars do); both
    ends are null when the chart has no rows.
    """
    aggs = []
    for axis, cols in columns.items():
        lo = F.least(*[F.min(col_of(c)) for c in cols])
        hi = F.greatest(*[F.max(col_of(c)) for c in cols])
        if include_zero:
            lo = F.when(lo.isNotNull(), F.least(lo, F.lit(0.0)))
            hi = F.when(hi.isNotNull(), F.greatest(hi, F.lit(0.0)))
        aggs += [lo.cast("double").alias(f"{axis}_min"), hi.cast("double").alias(f"{axis}_max")]
    return chart.agg(*aggs)


def color_scale(df: DataFrame, color: str, keep: list[str] | None = None) -> DataFrame:
    """Each row's place on the colour scale.

    A continuous colour is scaled to [0, 1] by the min and max of its finite
    values over the whole table (0.5 when they are equal); rows with a null
    colour are dropped.  A discrete colour gets its 1-based level index in
    ascending order, null last.  Output: ``keep`` columns, the colour (once) and
    ``scaled`` (continuous) or ``level`` (discrete).
    """
    keep = [k for k in keep or [] if k.lower() != color.lower()]
    dt = df.schema[color].dataType
    c = col_of(color)
    if is_continuous_type(dt):
        num = c.cast("double")
        lo, hi = df.where(finite(num)).agg(F.min(num), F.max(num)).first()
        base = df.where(c.isNotNull()).select(*[col_of(k) for k in keep], c.alias(color))
        if lo is None:
            return base.withColumn("scaled", F.lit(None).cast(T.DoubleType()))
        if hi == lo:
            scaled = F.lit(0.5)
        else:
            scaled = (col_of(color).cast("double") - F.lit(lo)) / F.lit(hi - lo)
        return base.withColumn("scaled", scaled)
    levels = facet_panels(df, color).select(F.col("facet").alias(color), F.col("panel").alias("level"))
    base = df.select(*[col_of(k) for k in keep], c.alias(color))
    return join_on_keys(base, levels, [color])
