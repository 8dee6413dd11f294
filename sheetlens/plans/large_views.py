"""Jobs that serve the table view and the chart tab of a zmanim table too large to read or draw whole."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetlens.functions.columns import flag_is, hours_between
from sheetlens.operators import charts, filters, page_index, profile, summaries
from sheetlens.operators.dedup import distinct_rows
from sheetlens.session import fresh_dir
from sheetlens.sources.clustered import write_clustered
from sheetlens.sources.tables import read_table


def _zmanim(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zmanim")


def _with_hours(df: DataFrame) -> DataFrame:
    return df.withColumn("day_hours", hours_between(F.col("netz"), F.col("shkia")))


def zmanim_linked_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each value of the text and flag filters, the rows it gives beside the other filters of a sample view."""
    z = _zmanim(spark, data_dir)
    chosen = {"civil_date": filters.time_range_predicate(z, "civil_date", "2010-01-01 00:00:00", "2029-12-31 00:00:00"),
              "tz_name": filters.text_predicate("tz_name", "america"), "source": filters.text_predicate("source", "calc"),
              "is_dst": filters.logical_predicate("is_dst", {True}), "is_shabbos": flag_is(F.col("is_shabbos"), False)}
    return profile.linked_counts(z, chosen, ["tz_name", "source", "is_dst", "is_shabbos"])


ZMANIM_LINKED_FILTER_COUNTS_SQL = """
WITH f AS (SELECT tz_name, source, CASE WHEN is_dst THEN 'TRUE' WHEN NOT is_dst THEN 'FALSE' END AS dst, is_shabbos,
                  civil_date BETWEEN TIMESTAMP '2010-01-01' AND TIMESTAMP '2029-12-31' AS d,
                  coalesce(contains(lower(tz_name), 'america'), false) AS t, coalesce(contains(lower(source), 'calc'), false) AS s,
                  coalesce(is_dst, false) AS b, coalesce(upper(is_shabbos) = 'FALSE', false) AS h FROM zmanim)
SELECT 'tz_name' AS "column", tz_name AS value, t AS selected, count_if(d AND s AND b AND h) AS n FROM f GROUP BY ALL
UNION ALL SELECT 'source', source, s, count_if(d AND t AND b AND h) FROM f GROUP BY ALL
UNION ALL SELECT 'is_dst', dst, b, count_if(d AND t AND s AND h) FROM f GROUP BY ALL
UNION ALL SELECT 'is_shabbos', is_shabbos, h, count_if(d AND t AND s AND b) FROM f GROUP BY ALL
"""


PAGE_KEYS = ["location", "civil_date", "zman_id"]


def zmanim_page_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the page index of zmanim sorted by place, date and id, and return where each page starts."""
    index = page_index.build_page_index(_zmanim(spark, data_dir), PAGE_KEYS, out_dir or fresh_dir(spark, "zmanim_page_index"))
    return index.drop("before")


ZMANIM_PAGE_INDEX_SQL = """
WITH r AS (SELECT location, civil_date, zman_id, row_number() OVER (ORDER BY location, civil_date, zman_id) - 1 AS pos,
                  count(*) OVER () AS total FROM zmanim)
SELECT pos // 25 + 1 AS page, location, civil_date, zman_id, CAST(least(25, total - pos) AS INTEGER) AS n_rows FROM r WHERE pos % 25 = 0
"""


def day_length_lines_thinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day length over date, a line per time zone, with the points that 1,000 pixel columns can show."""
    z = _with_hours(distinct_rows(_zmanim(spark, data_dir), "zman_id"))
    lines = charts.line_series(z, "civil_date", "day_hours", color="tz_name", key="zman_id")
    return charts.thin_lines(lines).select("color", "px", "segment", "x", "y", "zman_id")


DAY_LENGTH_LINES_THINNED_SQL = """
WITH z AS (SELECT DISTINCT ON (zman_id) zman_id, tz_name AS color, civil_date AS x, date_diff('microsecond', netz, shkia) / 3.6e9 AS y FROM zmanim),
s AS (SELECT *, coalesce(sum(CASE WHEN y IS NULL THEN 1 ELSE 0 END) OVER (
          PARTITION BY color ORDER BY x, zman_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS segment FROM z WHERE x IS NOT NULL),
p AS (SELECT * FROM s WHERE y IS NOT NULL),
b AS (SELECT min(epoch_us(x)) AS lo, max(epoch_us(x)) AS hi FROM p),
c AS (SELECT p.*, CAST(CASE WHEN hi = lo THEN 0 ELSE least(999, 1000 * (epoch_us(x) - lo) // (hi - lo)) END AS INTEGER) AS px FROM p, b),
r AS (SELECT *, row_number() OVER (PARTITION BY color, px ORDER BY x, zman_id) AS f, row_number() OVER (PARTITION BY color, px ORDER BY x DESC, zman_id DESC) AS l,
             row_number() OVER (PARTITION BY color, px ORDER BY y, x, zman_id) AS lo, row_number() OVER (PARTITION BY color, px ORDER BY y DESC, x, zman_id) AS hi FROM c)
SELECT color, px, CAST(segment AS BIGINT) AS segment, x, y, zman_id FROM r WHERE 1 IN (f, l, lo, hi)
"""


def scatter_panel_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """500 repeatable random points of latitude against day length for every time zone's panel."""
    points = charts.scatter_points(_with_hours(_zmanim(spark, data_dir)), "latitude", "day_hours", color="source", facet="tz_name", key="zman_id")
    return filters.sample_panels(points, "facet", "zman_id", 500, seed=17).select("facet", "zman_id", "x", "y", "color")


SCATTER_PANEL_SAMPLES_SQL = """
WITH z AS (SELECT DISTINCT ON (zman_id) tz_name AS facet, zman_id, latitude AS x, date_diff('microsecond', netz, shkia) / 3.6e9 AS y, source AS color
           FROM zmanim WHERE isfinite(latitude) AND netz IS NOT NULL AND shkia IS NOT NULL)
SELECT facet, zman_id, x, y, color FROM z
QUALIFY row_number() OVER (PARTITION BY facet ORDER BY md5('17:' || zman_id)) <= 500
"""


_LOOKUPS = {"latitude": (30.0, 35.0), "elevation_m": (700.0, 900.0), "civil_date": ("2020-01-01 00:00:00", "2020-03-31 00:00:00")}


def zmanim_copy_for_filters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store zmanim so that a range of latitude, elevation or date reads a small part, and look up one range of each."""
    copy = write_clustered(_zmanim(spark, data_dir), out_dir or fresh_dir(spark, "zmanim_copy_for_filters"), list(_LOOKUPS))
    found = [filters.time_range_filter(copy, name, lo, hi) if name == "civil_date" else filters.range_filter(copy, name, lo, hi)
             for name, (lo, hi) in _LOOKUPS.items()]
    return reduce(DataFrame.union, [rows.select(F.lit(name).alias("lookup"), "zman_id", "location", "civil_date", "latitude", "elevation_m")
                                    for name, rows in zip(_LOOKUPS, found, strict=True)])


ZMANIM_COPY_FOR_FILTERS_SQL = """
SELECT 'latitude' AS lookup, zman_id, location, civil_date, latitude, elevation_m FROM zmanim WHERE latitude BETWEEN 30 AND 35
UNION ALL SELECT 'elevation_m', zman_id, location, civil_date, latitude, elevation_m FROM zmanim WHERE elevation_m BETWEEN 700 AND 900
UNION ALL SELECT 'civil_date', zman_id, location, civil_date, latitude, elevation_m FROM zmanim
WHERE civil_date BETWEEN TIMESTAMP '2020-01-01' AND TIMESTAMP '2020-03-31'
"""


def day_length_quartiles_any_period(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store monthly sketches of day length per time zone; give the quartiles of all months, years and the whole time from them."""
    months = summaries.store_summaries(
        _with_hours(_zmanim(spark, data_dir)), "day_hours", {"tz_name": F.col("tz_name"), "period": F.date_format("civil_date", "yyyy-MM")},
        out_dir or fresh_dir(spark, "day_length_months"))
    periods = [F.col("period"), F.substring("period", 1, 4), F.lit("all")]
    return reduce(DataFrame.union, [summaries.summary_quartiles(months, {"tz_name": F.col("tz_name"), "period": p}) for p in periods])
