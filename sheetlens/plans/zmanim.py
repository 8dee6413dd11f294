"""Jobs over ``zmanim``: daily prayer times per place, day and source.

The table is the largest sheet.  One place holds a large share of all rows,
the same (place, day) is reported by several sources, and about 1% of rows
are exact copies that share a ``zman_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sheetlens.functions.columns import (
    flag_is, hours_between, is_continuous_type, minutes_between, minutes_of_day, norm_text,
)
from sheetlens.operators import charts, filters, profile, scales
from sheetlens.operators.browse import sort_order, sort_rows
from sheetlens.operators.dedup import distinct_rows, pick_per_key
from sheetlens.operators.keys import join_on_keys
from sheetlens.operators.positions import group_positions
from sheetlens.plans.sql_rules import box_sql, flag_columns_sql, histogram_sql
from sheetlens.session import fresh_dir
from sheetlens.sources.convert import EXPORT_COLUMNS_SCHEMA, export_text
from sheetlens.sources.tables import read_table

# The place that holds about a tenth of all rows.
HOT_PLACE = "Givat Lomer"


def _zmanim(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zmanim")


def _day_hours(df: DataFrame) -> DataFrame:
    return df.withColumn("day_hours", hours_between(F.col("netz"), F.col("shkia")))


# ---------------------------------------------------------------- profiles

def flag_columns_zmanim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which zmanim columns can serve as a true/false filter."""
    return profile.boolean_columns(_zmanim(spark, data_dir))


FLAG_COLUMNS_ZMANIM_SQL = flag_columns_sql("zmanim")


def zmanim_filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range, null count and distinct count each zmanim column filter can offer."""
    return profile.filter_domains(_zmanim(spark, data_dir))


# Columns of zmanim by kind: numbers, timestamps, then discrete columns, in table order.
_ZMANIM_NUMBERS = ["zman_id", "latitude", "longitude", "elevation_m"]
_ZMANIM_TIMES = ["civil_date", "alos", "netz", "sof_zman_shma", "chatzos", "mincha_gedola", "shkia",
                 "tzeis", "candle_lighting", "loaded_at"]
_ZMANIM_COLUMNS = ["zman_id", "location", "latitude", "longitude", "tz_name", "elevation_m",
                   "civil_date", "alos", "netz", "sof_zman_shma", "chatzos", "mincha_gedola", "shkia",
                   "tzeis", "candle_lighting", "is_shabbos", "is_dst", "verified", "source", "notes",
                   "loaded_at"]


def _domain_sql(c: str) -> str:
    if c in _ZMANIM_NUMBERS:
        clean = f"CASE WHEN NOT isnan({c}) THEN {c} END" if c != "zman_id" else c
        show = ("CASE WHEN v = floor(v) AND abs(v) < 1e15 THEN CAST(CAST(v AS BIGINT) AS VARCHAR) "
                "ELSE CAST(v AS VARCHAR) END")
        lo, hi = show.replace("v", f"min({clean})"), show.replace("v", f"max({clean})")
        kind = "continuous"
    elif c in _ZMANIM_TIMES:
        lo, hi = (f"strftime(min({c}), '%Y-%m-%d %H:%M:%S')", f"strftime(max({c}), '%Y-%m-%d %H:%M:%S')")
        kind = "continuous"
    else:
        lo = hi = "CAST(NULL AS VARCHAR)"
        kind = "discrete"
    return (f"SELECT '{c}' AS \"column\", '{kind}' AS kind, {lo} AS lo, {hi} AS hi, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, count(DISTINCT {c}) AS n_distinct, "
            f"count(DISTINCT {c}) <= 1 AS is_constant FROM zmanim")


ZMANIM_FILTER_DOMAINS_SQL = "\nUNION ALL\n".join(_domain_sql(c) for c in _ZMANIM_COLUMNS)


def sheet_summary_zmanim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, row count, column count and column names of zmanim."""
    return profile.table_summary(_zmanim(spark, data_dir), "zmanim")


def zmanim_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after the table view's filters: latitude 30-40, year 2020, search 'lomer'."""
    z = _zmanim(spark, data_dir)
    pred = (filters.range_predicate("latitude", 30, 40)
            & filters.time_range_predicate(z, "civil_date", "2020-01-01 00:00:00",
                                           "2020-12-31 00:00:00")
            & filters.search_predicate(z, "lomer", [f.name for f in z.schema.fields
                                                    if f.dataType.typeName() == "string"]))
    return profile.match_counts(z, pred)


SHEET_SUMMARY_ZMANIM_SQL = f"""
SELECT 'zmanim' AS name, count(*) AS n_rows, CAST({len(_ZMANIM_COLUMNS)} AS INTEGER) AS n_columns,
       '{", ".join(_ZMANIM_COLUMNS)}' AS column_names FROM zmanim
"""


ZMANIM_MATCH_COUNTS_SQL = """
SELECT count(*) AS n_total,
       count(*) FILTER (WHERE latitude BETWEEN 30 AND 40
         AND civil_date BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2020-12-31 00:00:00'
         AND (coalesce(contains(lower(location), 'lomer'), false)
           OR coalesce(contains(lower(tz_name), 'lomer'), false)
           OR coalesce(contains(lower(is_shabbos), 'lomer'), false)
           OR coalesce(contains(lower(verified), 'lomer'), false)
           OR coalesce(contains(lower(source), 'lomer'), false)
           OR coalesce(contains(lower(notes), 'lomer'), false))) AS n_matched
FROM zmanim
"""


# ---------------------------------------------------------------- filters

def zmanim_latitude_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with 31.5 <= latitude <= 32.0, copies kept."""
    z = filters.range_filter(_zmanim(spark, data_dir), "latitude", 31.5, 32.0)
    return z.select("zman_id", "location", "latitude", "civil_date")


ZMANIM_LATITUDE_RANGE_SQL = """
SELECT zman_id, location, latitude, civil_date FROM zmanim WHERE latitude BETWEEN 31.5 AND 32.0
"""


def zmanim_sunset_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose wall-clock sunset falls in March 2024."""
    z = _zmanim(spark, data_dir)
    z = filters.time_range_filter(z, "shkia", "2024-03-01 00:00:00", "2024-03-31 23:59:59")
    return z.select("zman_id", "location", "shkia")


ZMANIM_SUNSET_TIME_RANGE_SQL = """
SELECT zman_id, location, shkia FROM zmanim
WHERE shkia BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 23:59:59'
"""


def zmanim_dst_missing_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose daylight-saving flag is false or missing."""
    z = filters.logical_filter(_zmanim(spark, data_dir), "is_dst", {False, None})
    return z.select("zman_id", "is_dst")


ZMANIM_DST_MISSING_FILTER_SQL = """
SELECT zman_id, is_dst FROM zmanim WHERE is_dst = false OR is_dst IS NULL
"""


def zmanim_shabbos_flag_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows flagged as Shabbos (any casing) whose verification flag says false."""
    z = filters.boolean_filter(_zmanim(spark, data_dir), {"is_shabbos": {True}, "verified": {False}})
    return z.select("zman_id", "is_shabbos", "verified")


ZMANIM_SHABBOS_FLAG_FILTER_SQL = """
SELECT zman_id, is_shabbos, verified FROM zmanim
WHERE upper(is_shabbos) = 'TRUE' AND upper(verified) = 'FALSE'
"""


def zmanim_notes_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in which both 'lomer' and 'ka' occur in some text column, ignoring case."""
    z = _zmanim(spark, data_dir)
    text_cols = [f.name for f in z.schema.fields if f.dataType.typeName() == "string"]
    return filters.global_search(z, "lomer KA", text_cols).select("zman_id", "location", "notes")


def _any_text_contains(term: str) -> str:
    cols = ["location", "tz_name", "is_shabbos", "verified", "source", "notes"]
    return "(" + " OR ".join(f"coalesce(contains(lower({c}), '{term}'), false)" for c in cols) + ")"


ZMANIM_NOTES_SEARCH_SQL = f"""
SELECT zman_id, location, notes FROM zmanim
WHERE {_any_text_contains('lomer')} AND {_any_text_contains('ka')}
"""


def zmanim_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 1% sample keyed on zman_id (seed 17), independent of partitioning."""
    z = filters.sample_rows(_zmanim(spark, data_dir), 0.01, "zman_id", 17)
    return z.select("zman_id", "location", "civil_date")


ZMANIM_SAMPLE_SQL = """
SELECT zman_id, location, civil_date FROM zmanim
WHERE ('0x' || substr(md5('17:' || CAST(zman_id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 < 0.01
"""


def zmanim_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a chart of latitude against day length can place."""
    z = _day_hours(_zmanim(spark, data_dir)).select("zman_id", "latitude", "day_hours", "source")
    return filters.drop_incomplete(z, ["latitude", "day_hours", "source"])


ZMANIM_COMPLETE_ROWS_SQL = """
SELECT zman_id, latitude, day_hours, source FROM (
  SELECT zman_id, latitude, date_diff('microsecond', netz, shkia) / 3.6e9 AS day_hours, source
  FROM zmanim)
WHERE latitude IS NOT NULL AND isfinite(latitude) AND day_hours IS NOT NULL AND isfinite(day_hours)
"""


# ---------------------------------------------------------------- chart roles

def zmanim_chart_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projection onto roles x civil_date, y and color latitude, facet tz_name, key zman_id."""
    return filters.select_roles(_zmanim(spark, data_dir), x="civil_date", y="latitude",
                                color="latitude", facet="tz_name", key="zman_id")


ZMANIM_CHART_ROLES_SQL = """
SELECT civil_date AS x, latitude AS y, latitude AS color, tz_name AS facet, zman_id AS key FROM zmanim
"""


def zmanim_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter of latitude against day length, coloured by source, a panel per time zone."""
    z = _day_hours(_zmanim(spark, data_dir))
    return charts.scatter_points(z, "latitude", "day_hours", "source", "tz_name", "zman_id")


ZMANIM_SCATTER_SQL = """
SELECT tz_name AS facet, latitude AS x, day_hours AS y, source AS color, zman_id FROM (
  SELECT *, date_diff('microsecond', netz, shkia) / 3.6e9 AS day_hours FROM zmanim)
WHERE latitude IS NOT NULL AND isfinite(latitude) AND day_hours IS NOT NULL AND isfinite(day_hours)
"""


def zmanim_color_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's place on a continuous colour scale of elevation."""
    return scales.color_scale(_zmanim(spark, data_dir), "elevation_m", keep=["zman_id"])


ZMANIM_COLOR_SCALE_SQL = """
WITH b AS (SELECT min(elevation_m) AS lo, max(elevation_m) AS hi FROM zmanim WHERE isfinite(elevation_m))
SELECT zman_id, elevation_m,
       CASE WHEN hi = lo THEN 0.5 ELSE (elevation_m - lo) / (hi - lo) END AS scaled
FROM zmanim, b WHERE elevation_m IS NOT NULL
"""


def zmanim_facet_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One panel per time zone in ascending order, null last, with row counts."""
    return scales.facet_panels(_zmanim(spark, data_dir), "tz_name")


ZMANIM_FACET_PANELS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY tz_name ASC NULLS LAST) AS INTEGER) AS panel,
       tz_name AS facet, n
FROM (SELECT tz_name, count(*) AS n FROM zmanim GROUP BY tz_name)
"""


# ---------------------------------------------------------------- bars

def candle_minutes_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total candle-lighting lead minutes by source for verified rows, a panel per DST flag."""
    z = _zmanim(spark, data_dir)
    z = z.where(flag_is(F.col("verified"), True) & F.col("candle_lighting").isNotNull()
                & F.col("shkia").isNotNull())
    z = z.withColumn("lead_min", minutes_between(F.col("candle_lighting"), F.col("shkia")))
    return charts.bar_totals(z, x="source", y="lead_min", facet="is_dst")


CANDLE_MINUTES_BY_CITY_SQL = """
SELECT is_dst AS facet, source AS x, count(*) AS n,
       coalesce(sum(y) FILTER (WHERE y >= 0), 0) AS pos_total,
       coalesce(sum(y) FILTER (WHERE y < 0), 0) AS neg_total,
       coalesce(sum(y) FILTER (WHERE y >= 0), 0) + coalesce(sum(y) FILTER (WHERE y < 0), 0) AS total
FROM (SELECT *, date_diff('microsecond', candle_lighting, shkia) / 6e7 AS y FROM zmanim
      WHERE upper(verified) = 'TRUE' AND candle_lighting IS NOT NULL AND shkia IS NOT NULL)
GROUP BY is_dst, source
"""


# ---------------------------------------------------------------- lines

def hot_city_sunset_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sunset minute-of-day over date for the hot place, one line per source."""
    z = _zmanim(spark, data_dir).where(F.col("location") == F.lit(HOT_PLACE))
    z = z.withColumn("sunset_min", minutes_of_day(F.col("shkia")))
    lines = charts.line_series(z, x="civil_date", y="sunset_min", color="source", key="zman_id")
    return lines.select("color", "segment", "seq", "x", "y", "zman_id")


HOT_CITY_SUNSET_LINES_SQL = """
WITH base AS (
  SELECT source AS color, civil_date AS x,
         date_diff('microsecond', date_trunc('day', shkia), shkia) / 6e7 AS y, zman_id
  FROM zmanim WHERE location = 'Givat Lomer' AND civil_date IS NOT NULL),
seg AS (
  SELECT *, count(*) FILTER (WHERE y IS NULL) OVER (
      PARTITION BY color ORDER BY x, zman_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment
  FROM base)
SELECT color, segment, row_number() OVER (PARTITION BY color ORDER BY x, zman_id) AS seq, x, y, zman_id
FROM seg WHERE y IS NOT NULL
"""


def all_days_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line of day length over date across the whole table, no colour or facet."""
    z = _day_hours(_zmanim(spark, data_dir))
    lines = charts.line_series(z, x="civil_date", y="day_hours", key="zman_id")
    return lines.select("segment", "seq", "x", "y", "zman_id")


ALL_DAYS_LINE_SQL = """
WITH base AS (
  SELECT civil_date AS x, date_diff('microsecond', netz, shkia) / 3.6e9 AS y, zman_id
  FROM zmanim WHERE civil_date IS NOT NULL),
seg AS (
  SELECT *, count(*) FILTER (WHERE y IS NULL) OVER (
      ORDER BY x, zman_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment
  FROM base)
SELECT segment, row_number() OVER (ORDER BY x, zman_id) AS seq, x, y, zman_id
FROM seg WHERE y IS NOT NULL
"""


# ---------------------------------------------------------------- histograms

def day_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day length in 30 shared bins, a panel per daylight-saving flag."""
    z = _day_hours(_zmanim(spark, data_dir))
    return charts.histogram(z, "day_hours", facet="is_dst", bins=30)


DAY_LENGTH_HISTOGRAM_SQL = histogram_sql(
    "SELECT is_dst, date_diff('microsecond', netz, shkia) / 3.6e9 AS day_hours FROM zmanim",
    "day_hours", "is_dst")


def shabbos_latitude_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart tab's histogram of latitude for rows flagged Shabbos, a panel per DST flag."""
    return charts.chart_data(_zmanim(spark, data_dir), "histogram", x="latitude", facet="is_dst",
                             flags={"is_shabbos": {True}})


SHABBOS_LATITUDE_CHART_SQL = histogram_sql(
    "SELECT is_dst, latitude FROM zmanim WHERE upper(is_shabbos) = 'TRUE'", "latitude", "is_dst")


# ---------------------------------------------------------------- boxes

def day_length_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of day length per time zone, type 7 quartiles."""
    z = _day_hours(_zmanim(spark, data_dir))
    return charts.box_stats(z, "day_hours", color="tz_name", method="linear")


def day_length_box_hazen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of day length per time zone, quartiles by the browser chart's rule."""
    z = _day_hours(_zmanim(spark, data_dir))
    return charts.box_stats(z, "day_hours", color="tz_name", method="hazen")


def day_length_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose day length lies outside their time zone's fences."""
    z = _day_hours(_zmanim(spark, data_dir))
    return charts.box_outliers(z, "day_hours", color="tz_name", key="zman_id").select(
        "color", "zman_id", "y")


_DAY_LENGTH_SOURCE = """SELECT tz_name AS color, zman_id, y FROM (
  SELECT tz_name, zman_id, date_diff('microsecond', netz, shkia) / 3.6e9 AS y FROM zmanim)
  WHERE y IS NOT NULL AND isfinite(y)"""

DAY_LENGTH_BOX_STATS_SQL = box_sql(_DAY_LENGTH_SOURCE, ["color"])
DAY_LENGTH_BOX_HAZEN_SQL = box_sql(_DAY_LENGTH_SOURCE, ["color"], "hazen")

DAY_LENGTH_BOX_OUTLIERS_SQL = f"""
WITH s AS ({_DAY_LENGTH_SOURCE}),
q AS (SELECT color, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3 FROM s GROUP BY color)
SELECT s.color, s.zman_id, s.y FROM s JOIN q ON s.color IS NOT DISTINCT FROM q.color
WHERE s.y < q.q1 - 1.5 * (q.q3 - q.q1) OR s.y > q.q3 + 1.5 * (q.q3 - q.q1)
"""


def day_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate day-length percentiles per time zone, with a bounded sketch per group.

    ``percentile_approx`` keeps a fixed-size summary per group, so a group of
    any size fits in memory; accuracy 10,000 keeps each rank within 0.01% of
    n, well inside the 1% asked for.
    """
    z = _day_hours(_zmanim(spark, data_dir)).where(F.col("day_hours").isNotNull())
    ps = [0.05, 0.25, 0.5, 0.75, 0.95]
    q = F.percentile_approx("day_hours", ps, 10000)
    out = z.groupBy("tz_name").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    names = ["p05", "p25", "p50", "p75", "p95"]
    return out.select("tz_name", "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])


# ---------------------------------------------------------------- ordering

def zmanim_sorted_by_sunset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row sorted by place, then latest sunset first, with its position."""
    z = _zmanim(spark, data_dir).select("zman_id", "location", "shkia")
    order = sort_order([("location", True), ("shkia", False)], "zman_id")
    return sort_rows(z, order).select("pos", "zman_id", "location", "shkia")


ZMANIM_SORTED_BY_SUNSET_SQL = """
SELECT row_number() OVER (ORDER BY location ASC NULLS LAST, shkia DESC NULLS LAST, zman_id) AS pos,
       zman_id, location, shkia FROM zmanim
"""


# ---------------------------------------------------------------- cleaning

def latest_per_day(z: DataFrame) -> DataFrame:
    """One current row per (location, civil_date, source_norm): latest loaded_at, then zman_id."""
    z = z.select("location", "civil_date", norm_text(F.col("source")).alias("source_norm"),
                 "zman_id", "netz", "shkia", "loaded_at")
    out = pick_per_key(z, ["location", "civil_date", "source_norm"], ["loaded_at", "zman_id"])
    return out.select("location", "civil_date", "source_norm", "zman_id", "netz", "shkia",
                      "loaded_at")


def zmanim_latest_per_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicate to one current row per place, day and source; write it and scan the copy."""
    target = out_dir or fresh_dir(spark, "zmanim_latest_per_day")
    latest_per_day(_zmanim(spark, data_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


ZMANIM_LATEST_PER_DAY_SQL = """
SELECT location, civil_date, source_norm, zman_id, netz, shkia, loaded_at FROM (
  SELECT *, lower(trim(source)) AS source_norm,
         row_number() OVER (PARTITION BY location, civil_date, lower(trim(source))
                            ORDER BY loaded_at DESC, zman_id DESC) AS rk
  FROM zmanim)
WHERE rk = 1
"""


def zmanim_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that arrived a day or more after their own date, per place and year."""
    z = distinct_rows(_zmanim(spark, data_dir).select("zman_id", "location", "civil_date",
                                                      "loaded_at"))
    late = F.col("loaded_at") >= F.col("civil_date") + F.expr("INTERVAL 1 DAY")
    delay = F.timestamp_diff("DAY", F.col("civil_date"), F.col("loaded_at"))
    return z.groupBy("location", F.year("civil_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.max(F.when(late, delay)).cast("int").alias("max_delay_days"))


ZMANIM_LATE_ARRIVALS_SQL = """
SELECT location, CAST(year(civil_date) AS INTEGER) AS year, count(*) AS n_rows,
       count(*) FILTER (WHERE loaded_at >= civil_date + INTERVAL 1 DAY) AS n_late,
       CAST(max(CASE WHEN loaded_at >= civil_date + INTERVAL 1 DAY
                     THEN floor(date_diff('microsecond', civil_date, loaded_at) / 86400e6) END) AS INTEGER)
         AS max_delay_days
FROM (SELECT DISTINCT ON (zman_id) zman_id, location, civil_date, loaded_at FROM zmanim)
GROUP BY location, year(civil_date)
"""


def zmanim_arrivals_by_month_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per month of loaded_at, as one batch job (the stream's final totals)."""
    z = _zmanim(spark, data_dir)
    month = F.date_trunc("month", F.col("loaded_at")).cast("timestamp_ntz")
    return z.groupBy(month.alias("month_start")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("location").alias("n_locations"))


ZMANIM_ARRIVALS_BY_MONTH_SQL = """
SELECT date_trunc('month', loaded_at) AS month_start, count(*) AS n,
       count(DISTINCT location) AS n_locations
FROM zmanim GROUP BY 1
"""


# ---------------------------------------------------------------- domain checks

def sunset_source_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far sources disagree on sunset for the same place and day, in minutes."""
    z = distinct_rows(_zmanim(spark, data_dir).where(F.col("shkia").isNotNull())
                      .select("zman_id", "location", "civil_date", "source", "shkia"))
    out = z.groupBy("location", "civil_date").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_distinct(norm_text(F.col("source"))).alias("n_sources"),
        minutes_between(F.min("shkia"), F.max("shkia")).alias("spread_min"))
    return out.where(F.col("n_reports") >= 2)


SUNSET_SOURCE_SPREAD_SQL = """
SELECT location, civil_date, count(*) AS n_reports, count(DISTINCT lower(trim(source))) AS n_sources,
       date_diff('microsecond', min(shkia), max(shkia)) / 6e7 AS spread_min
FROM (SELECT DISTINCT ON (zman_id) * FROM zmanim WHERE shkia IS NOT NULL)
GROUP BY location, civil_date HAVING count(*) >= 2
"""


def dst_shift_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose sunrise is 50 to 70 minutes off the median of the other reports.

    The median of a row's peers (its group without itself) is found from the
    group's order statistics: with the row at rank i of m values, the peers'
    type-7 median lies at ranks around (m - 1) / 2 of the remaining m - 1
    values, shifted by one past i.  So each group needs only four order
    statistics, found by a distributed numbering, and no group is gathered.
    """
    z = distinct_rows(_zmanim(spark, data_dir).where(F.col("netz").isNotNull())
                      .select("zman_id", "location", "civil_date", "netz"))
    z = z.withColumn("m", minutes_of_day(F.col("netz")))
    groups = ["location", "civil_date"]
    ranked = group_positions(z, groups, [F.col("m").asc(), F.col("zman_id").asc()], "rk")
    ranked = ranked.where(F.col("__n") >= 3)
    # Ranks among the peers (m - 1 values) of the two median neighbours.
    h = F.lit(1.0) + (F.col("__n") - 2).cast("double") * F.lit(0.5)
    wanted = ranked.select(*groups, "__n").dropDuplicates(groups)
    wanted = wanted.select(*groups, F.explode(F.array_distinct(F.array(
        *[r.cast("long") for r in (F.floor(h), F.ceil(h), F.floor(h) + 1, F.ceil(h) + 1)])))
        .alias("rk"))
    picked = join_on_keys(wanted, ranked.select(*groups, "rk", "m"), groups + ["rk"])
    values = picked.groupBy(*groups).agg(
        F.map_from_entries(F.collect_list(F.struct("rk", "m"))).alias("__v"))
    rows = join_on_keys(ranked, values, groups)

    def peer_value(k: str) -> F.Column:
        # The k-th smallest peer is the k-th value, or the next one at or past the row's rank.
        kk = F.col(k)
        return F.element_at("__v", F.when(kk < F.col("rk"), kk).otherwise(kk + 1))

    rows = rows.withColumn("__lo", F.floor(h).cast("long")).withColumn("__hi", F.ceil(h).cast("long"))
    vlo, vhi = peer_value("__lo"), peer_value("__hi")
    median = vlo + (h - F.floor(h)) * (vhi - vlo)
    rows = rows.withColumn("peer_median", median)
    off = F.col("m") - F.col("peer_median")
    return rows.where(F.abs(off).between(50, 70)).select(
        "zman_id", "location", "civil_date", off.alias("offset_min"))


DST_SHIFT_SUSPECTS_SQL = """
WITH z AS (SELECT DISTINCT ON (zman_id) zman_id, location, civil_date,
                  date_diff('microsecond', date_trunc('day', netz), netz) / 6e7 AS m
           FROM zmanim WHERE netz IS NOT NULL),
p AS (SELECT a.zman_id, a.location, a.civil_date, a.m, count(*) AS n_peers,
             quantile_cont(b.m, 0.5) AS peer_median
      FROM z a JOIN z b ON a.location = b.location AND a.civil_date = b.civil_date
                        AND a.zman_id <> b.zman_id
      GROUP BY a.zman_id, a.location, a.civil_date, a.m)
SELECT zman_id, location, civil_date, m - peer_median AS offset_min FROM p
WHERE n_peers >= 2 AND abs(m - peer_median) BETWEEN 50 AND 70
"""


def locations_per_year_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct places per civil year.

    Places are grouped before they are counted, so the counts are exact and
    each task holds only the places that it has met.
    """
    places = _zmanim(spark, data_dir).groupBy(F.year("civil_date").alias("year"), "location").agg(F.count("*").alias("n"))
    return places.groupBy("year").agg(F.sum("n").alias("n_rows"), F.count("location").alias("approx_locations"))


LOCATIONS_PER_YEAR_APPROX_SQL = """
SELECT CAST(year(civil_date) AS INTEGER) AS year, count(*) AS n_rows,
       count(DISTINCT location) AS approx_locations
FROM zmanim GROUP BY 1
"""


def candle_lighting_range_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest candle-lighting minute of day per place and year."""
    z = _zmanim(spark, data_dir).where(F.col("candle_lighting").isNotNull())
    minute = (F.hour("candle_lighting") * 60 + F.minute("candle_lighting")).cast("int")
    return z.groupBy("location", F.year("civil_date").alias("year")).agg(
        F.min(minute).alias("earliest"), F.max(minute).alias("latest"),
        F.count_distinct("civil_date").alias("n_days"))


CANDLE_LIGHTING_RANGE_BY_YEAR_SQL = """
SELECT location, CAST(year(civil_date) AS INTEGER) AS year,
       CAST(min(hour(candle_lighting) * 60 + minute(candle_lighting)) AS INTEGER) AS earliest,
       CAST(max(hour(candle_lighting) * 60 + minute(candle_lighting)) AS INTEGER) AS latest,
       count(DISTINCT civil_date) AS n_days
FROM zmanim WHERE candle_lighting IS NOT NULL GROUP BY location, year(civil_date)
"""


def day_length_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest and shortest day per place and the dates they fall on."""
    z = _zmanim(spark, data_dir).where(F.col("netz").isNotNull() & F.col("shkia").isNotNull())
    z = z.withColumn("day_min", minutes_between(F.col("netz"), F.col("shkia")))
    # max over (day_min, -epoch(civil_date), -zman_id) picks the earliest date, then least id.
    neg_date = -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"),
                                 F.col("civil_date"))
    longest = F.max(F.struct(F.col("day_min"), neg_date, -F.col("zman_id"), F.col("civil_date")))
    shortest = F.min(F.struct(F.col("day_min"), F.col("civil_date"), F.col("zman_id")))
    out = z.groupBy("location").agg(longest.alias("__l"), shortest.alias("__s"))
    return out.select("location", F.col("__l.day_min").alias("longest_min"),
                      F.col("__l.civil_date").alias("longest_date"),
                      F.col("__s.day_min").alias("shortest_min"),
                      F.col("__s.civil_date").alias("shortest_date"))


DAY_LENGTH_EXTREMES_SQL = """
WITH z AS (SELECT location, civil_date, zman_id, date_diff('microsecond', netz, shkia) / 6e7 AS d
           FROM zmanim WHERE netz IS NOT NULL AND shkia IS NOT NULL)
SELECT l.location, l.d AS longest_min, l.civil_date AS longest_date,
       s.d AS shortest_min, s.civil_date AS shortest_date
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location ORDER BY d DESC, civil_date, zman_id) AS r FROM z) WHERE r = 1) l
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location ORDER BY d ASC, civil_date, zman_id) AS r FROM z) WHERE r = 1) s
ON l.location = s.location
"""


def shabbos_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from Friday candle lighting to Saturday nightfall per place and source.

    One scan and one aggregation: each row offers itself as a Friday start
    (a Friday with candle lighting) and as the following day's end (any day
    with nightfall, keyed by the day before), and per place, Friday and
    source the latest report (loaded_at, then zman_id) of each side is kept.
    Copies of a report are equal, so they need no removal first.
    """
    z = _zmanim(spark, data_dir)
    friday_start = F.when(
        (F.dayofweek("civil_date") == 6) & F.col("candle_lighting").isNotNull(),
        F.struct(F.lit(0).alias("side"), F.col("civil_date").alias("friday"),
                 F.struct("loaded_at", "zman_id", F.col("candle_lighting").alias("t")).alias("v")))
    saturday_end = F.when(
        F.col("tzeis").isNotNull(),
        F.struct(F.lit(1).alias("side"), (F.col("civil_date") - F.expr("INTERVAL 1 DAY")).alias("friday"),
                 F.struct("loaded_at", "zman_id", F.col("tzeis").alias("t")).alias("v")))
    sides = z.select("location", norm_text(F.col("source")).alias("source_norm"),
                     F.explode(F.array(friday_start, saturday_end)).alias("e")).where(F.col("e").isNotNull())
    latest = sides.groupBy("location", F.col("e.friday").alias("friday"), "source_norm").agg(
        F.max(F.when(F.col("e.side") == 0, F.col("e.v"))).alias("__start"),
        F.max(F.when(F.col("e.side") == 1, F.col("e.v"))).alias("__end"))
    pairs = latest.where(F.col("__start").isNotNull() & F.col("__end").isNotNull())
    return pairs.select("location", "friday", "source_norm",
                        hours_between(F.col("__start.t"), F.col("__end.t")).alias("hours"))


SHABBOS_DURATION_SQL = """
WITH z AS (SELECT DISTINCT ON (zman_id) *, lower(trim(source)) AS source_norm FROM zmanim),
f AS (SELECT * FROM (SELECT location, source_norm, civil_date AS friday, candle_lighting,
        row_number() OVER (PARTITION BY location, civil_date, source_norm ORDER BY loaded_at DESC, zman_id DESC) AS r
      FROM z WHERE dayofweek(civil_date) = 5 AND candle_lighting IS NOT NULL) WHERE r = 1),
s AS (SELECT * FROM (SELECT location, source_norm, civil_date - INTERVAL 1 DAY AS friday, tzeis,
        row_number() OVER (PARTITION BY location, civil_date, source_norm ORDER BY loaded_at DESC, zman_id DESC) AS r
      FROM z WHERE tzeis IS NOT NULL) WHERE r = 1)
SELECT f.location, f.friday, f.source_norm,
       date_diff('microsecond', f.candle_lighting, s.tzeis) / 3.6e9 AS hours
FROM f JOIN s ON f.location = s.location AND f.friday = s.friday AND f.source_norm = s.source_norm
"""


def polar_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days per place with no sunrise reported, with the place's extreme latitude."""
    z = distinct_rows(_zmanim(spark, data_dir).select("zman_id", "location", "latitude",
                                                      "civil_date", "netz"))
    far = F.max(F.struct(F.abs("latitude"), F.col("latitude")))
    out = z.groupBy("location").agg(
        far.alias("__lat"),
        F.count_distinct(F.when(F.col("netz").isNull(), F.col("civil_date"))).alias("n_days"),
        F.count(F.lit(1)).alias("n_rows"))
    return out.where(F.col("n_days") > 0).select(
        "location", F.col("__lat.latitude").alias("latitude"), "n_days", "n_rows")


POLAR_DAY_REPORT_SQL = """
WITH z AS (SELECT DISTINCT ON (zman_id) * FROM zmanim)
SELECT location, arg_max(latitude, abs(latitude)) AS latitude,
       count(DISTINCT civil_date) FILTER (WHERE netz IS NULL) AS n_days, count(*) AS n_rows
FROM z GROUP BY location HAVING count(*) FILTER (WHERE netz IS NULL) > 0
"""


def zmanim_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days that no source reported, between a place's first and last report.

    Days are made distinct before the window, so a place holds at most one
    row per calendar day there, however many reports it has.
    """
    days = _zmanim(spark, data_dir).select("location", F.to_date("civil_date").alias("day")).dropna().distinct()
    following = F.lead("day").over(Window.partitionBy("location").orderBy("day"))
    gaps = days.select("location", F.date_add("day", 1).alias("first_day"), F.date_sub(following, 1).alias("last_day"))
    return gaps.where("first_day <= last_day").withColumn("n_days", F.date_diff("last_day", "first_day") + 1)


ZMANIM_MISSING_DAYS_SQL = """
WITH d AS (SELECT DISTINCT location, CAST(civil_date AS DATE) AS day FROM zmanim
           WHERE location IS NOT NULL AND civil_date IS NOT NULL),
g AS (SELECT location, day, lead(day) OVER (PARTITION BY location ORDER BY day) AS next FROM d)
SELECT location, day + 1 AS first_day, next - 1 AS last_day, CAST(next - day - 1 AS INTEGER) AS n_days
FROM g WHERE next - day > 1
"""


def facet_histogram_any_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of every continuous column, with panels by DST flag and by time zone."""
    z = _zmanim(spark, data_dir)
    return charts.histograms(z, [f.name for f in z.schema if is_continuous_type(f.dataType)], ["is_dst", "tz_name"])


_CONTINUOUS = {"zman_id": False, "latitude": False, "longitude": False, "elevation_m": False,
               **dict.fromkeys(["civil_date", "alos", "netz", "sof_zman_shma", "chatzos", "mincha_gedola", "shkia",
                                "tzeis", "candle_lighting", "loaded_at"], True)}

FACET_HISTOGRAM_ANY_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{x}' AS x_column, '{facet}' AS facet_column, * FROM (" + histogram_sql(
        f"SELECT CAST({facet} AS VARCHAR) AS f, {f'epoch_us({x}) / 1e6' if is_time else x} AS v FROM zmanim", "v", "f") + ")"
    for x, is_time in _CONTINUOUS.items() for facet in ("is_dst", "tz_name"))


def zmanim_export_by_zone(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export as delimited text in one folder per time zone and scan the export back."""
    cols = ["tz_name", "zman_id", "location", "civil_date", "shkia", "notes"]
    target = out_dir or fresh_dir(spark, "zmanim_export_by_zone")
    df = _zmanim(spark, data_dir).select(*cols)
    return export_text(df, target, "tz_name", EXPORT_COLUMNS_SCHEMA,
                       spread=["location", "civil_date", "zman_id"]).select(*cols)


ZMANIM_EXPORT_BY_ZONE_SQL = """
SELECT tz_name, zman_id, location, civil_date, shkia, notes FROM zmanim
"""


# ---------------------------------------------------------------- the chart tab

# A chart request of the chart tab: kind, roles and flag selections.
DEFAULT_CHART = {"kind": "box", "x": None, "y": "day_hours", "color": "tz_name", "facet": "is_dst",
                 "flags": {"is_shabbos": {True}}}


def zmanim_chart(spark: SparkSession, data_dir: str, request: dict | None = None) -> DataFrame:
    """The chart tab over zmanim for a request chosen at run time.

    ``request`` names the kind (bar, bar_segments, line, scatter, histogram,
    box), the columns in each role and the flag selections; the derived
    column ``day_hours`` (sunset minus sunrise) may fill any role.
    """
    req = dict(DEFAULT_CHART if request is None else request)
    z = _day_hours(_zmanim(spark, data_dir))
    return charts.chart_data(z, req.pop("kind"), key=req.pop("key", "zman_id"), **req)


def chart_data_any_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart tab's default request: day-length boxes per time zone and DST panel, Shabbos rows."""
    return zmanim_chart(spark, data_dir)


# ---------------------------------------------------------------- validations of the day's times

# The times of a day in the order they occur: dawn, sunrise, latest morning
# Shema, midday, earliest afternoon prayer, sunset, nightfall.
DAY_ORDER = ["alos", "netz", "sof_zman_shma", "chatzos", "mincha_gedola", "shkia", "tzeis"]


def zmanim_time_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose times of day are not strictly increasing in the order they occur.

    Missing times are skipped; a row is reported when its present times,
    taken in the order dawn ... nightfall, are not strictly increasing (a
    repeated or swapped time).  Copies count once.  Output: zman_id,
    location, civil_date, source, n_times (times present).
    """
    z = distinct_rows(_zmanim(spark, data_dir).select("zman_id", "location", "civil_date", "source",
                                                      *DAY_ORDER))
    present = F.filter(F.array(*[F.col(c) for c in DAY_ORDER]), lambda t: t.isNotNull())
    bad = (present != F.array_sort(present)) | (F.size(F.array_distinct(present)) < F.size(present))
    return z.where(bad).select("zman_id", "location", "civil_date", "source",
                               F.size(present).alias("n_times"))


ZMANIM_TIME_ORDER_VIOLATIONS_SQL = f"""
SELECT zman_id, location, civil_date, source, CAST(len(t) AS INTEGER) AS n_times FROM (
  SELECT DISTINCT zman_id, location, civil_date, source,
         list_filter([{", ".join(DAY_ORDER)}], lambda x: x IS NOT NULL) AS t FROM zmanim)
WHERE t <> list_sort(t) OR len(list_distinct(t)) < len(t)
"""


def candle_lead_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place, the usual number of minutes candle lighting precedes sunset.

    Leads are whole minutes (rounded) over reports with both times; copies
    count once.  mode_lead_min is the most frequent lead (ties by the
    smaller lead), n_at_mode its count and n_rows all such reports; places
    whose reports disagree with their own custom stand out by a low share.
    """
    z = distinct_rows(_zmanim(spark, data_dir).where(
        F.col("candle_lighting").isNotNull() & F.col("shkia").isNotNull())
        .select("zman_id", "location", "candle_lighting", "shkia"))
    lead = F.round(minutes_between(F.col("candle_lighting"), F.col("shkia"))).cast("int")
    per = z.groupBy("location", lead.alias("lead")).agg(F.count(F.lit(1)).alias("k"))
    best = F.max(F.struct(F.col("k"), (-F.col("lead")).alias("neg")))
    out = per.groupBy("location").agg(F.sum("k").alias("n_rows"), best.alias("__b"))
    return out.select("location", F.col("n_rows").cast("long"),
                      (-F.col("__b.neg")).alias("mode_lead_min"), F.col("__b.k").alias("n_at_mode"))


CANDLE_LEAD_BY_PLACE_SQL = """
WITH z AS (SELECT DISTINCT zman_id, location, candle_lighting, shkia FROM zmanim
           WHERE candle_lighting IS NOT NULL AND shkia IS NOT NULL),
p AS (SELECT location, CAST(round(date_diff('microsecond', candle_lighting, shkia) / 6e7) AS INTEGER) AS lead,
             count(*) AS k FROM z GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY k DESC, lead) AS rk,
             sum(k) OVER (PARTITION BY location) AS n_rows FROM p)
SELECT location, CAST(n_rows AS BIGINT) AS n_rows, lead AS mode_lead_min, k AS n_at_mode FROM r WHERE rk = 1
"""
