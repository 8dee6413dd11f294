"""Jobs over ``holidays`` and ``fasts``: occurrences per Hebrew year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetlens.functions.columns import hours_between
from sheetlens.operators import charts, scales
from sheetlens.plans.sql_rules import histogram_sql
from sheetlens.session import fresh_dir
from sheetlens.sources.tables import read_table


def _holiday_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    h = read_table(spark, data_dir, "holidays").where(F.col("end_time").isNotNull())
    return h.withColumn("hours", hours_between(F.col("start_time"), F.col("end_time")))


def holiday_bar_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holiday's piece of the stacked bar of duration hours per category."""
    seg = charts.bar_segments(_holiday_hours(spark, data_dir), x="category", y="hours",
                              color="diaspora_only", key="holiday_id")
    return seg.select("holiday_id", "x", "color", "y", "y_start", "y_end")


HOLIDAY_BAR_SEGMENTS_SQL = """
WITH b AS (SELECT holiday_id, category AS x, diaspora_only AS color,
                  date_diff('microsecond', start_time, end_time) / 3.6e9 AS y
           FROM holidays WHERE end_time IS NOT NULL)
SELECT holiday_id, x, color, y,
       coalesce(sum(y) OVER w - y, 0) AS y_start, sum(y) OVER w AS y_end
FROM b WHERE isfinite(y)
WINDOW w AS (PARTITION BY x, y < 0 ORDER BY color DESC NULLS FIRST, holiday_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def holiday_bar_axis_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared y range of the stacked holiday bars, taken after stacking."""
    seg = holiday_bar_segments(spark, data_dir)
    return scales.axis_ranges(seg, {"y": ["y_start", "y_end"]}, include_zero=True)


HOLIDAY_BAR_AXIS_RANGES_SQL = f"""
WITH s AS ({HOLIDAY_BAR_SEGMENTS_SQL})
SELECT CASE WHEN count(*) > 0 THEN least(0, min(y_start), min(y_end)) END AS y_min,
       CASE WHEN count(*) > 0 THEN greatest(0, max(y_start), max(y_end)) END AS y_max
FROM s
"""


def holiday_start_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday start times in 30 shared date-time bins, a panel per category."""
    h = read_table(spark, data_dir, "holidays")
    return charts.histogram(h, "start_time", facet="category", bins=30)


HOLIDAY_START_HISTOGRAM_SQL = histogram_sql(
    "SELECT category, epoch_us(start_time) / 1e6 AS x FROM holidays", "x", "category")


def fast_hours(fasts: DataFrame) -> DataFrame:
    """Fasts with their length in hours and whether their end lies after their start."""
    return fasts.withColumn("hours", hours_between(F.col("begins"), F.col("ends"))).withColumn(
        "valid", F.coalesce(F.col("ends") > F.col("begins"), F.lit(False)))


def fast_durations(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Fast length per name over valid rows; fasts with no or an early end are quarantined."""
    f = fast_hours(read_table(spark, data_dir, "fasts"))
    target = quarantine_dir or fresh_dir(spark, "fast_quarantine")
    f.where(~F.col("valid")).drop("valid", "hours").write.mode("errorifexists").parquet(target)
    valid_hours = F.when(F.col("valid"), F.col("hours"))
    return f.groupBy("name").agg(
        F.count_if(F.col("valid")).alias("n_valid"), F.count_if(~F.col("valid")).alias("n_invalid"),
        F.avg(valid_hours).alias("avg_hours"), F.min(valid_hours).alias("min_hours"),
        F.max(valid_hours).alias("max_hours"),
        F.count_if(F.col("valid") & F.coalesce(F.col("postponed"), F.lit(False))).alias("n_postponed"))


FAST_DURATIONS_SQL = """
WITH f AS (SELECT *, date_diff('microsecond', begins, ends) / 3.6e9 AS hours,
                  coalesce(ends > begins, false) AS valid FROM fasts)
SELECT name, count(*) FILTER (WHERE valid) AS n_valid, count(*) FILTER (WHERE NOT valid) AS n_invalid,
       avg(hours) FILTER (WHERE valid) AS avg_hours, min(hours) FILTER (WHERE valid) AS min_hours,
       max(hours) FILTER (WHERE valid) AS max_hours,
       count(*) FILTER (WHERE valid AND coalesce(postponed, false)) AS n_postponed
FROM f GROUP BY name
"""
