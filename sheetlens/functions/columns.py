"""Column expressions used across operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

# Texts that a true/false column may hold, exactly as written (no trimming).
BOOLEAN_TOKENS = ["TRUE", "True", "true", "FALSE", "False", "false"]


def quote(name: str) -> str:
    """Backtick-quote a column name so that spaces, dots and hyphens are literal."""
    return "`" + name.replace("`", "``") + "`"


def col_of(name: str | Column) -> Column:
    """A column by literal name, or the column itself."""
    if isinstance(name, Column):
        return name
    return F.col(quote(name))


def _ntz_midnight(ts: Column) -> Column:
    return F.to_date(ts).cast(T.TimestampNTZType())


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in hours as a double; null if either is null."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3.6e9)


def minutes_between(start: Column, end: Column) -> Column:
    """(end - start) in minutes as a double; null if either is null."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(6.0e7)


def minutes_of_day(ts: Column) -> Column:
    """Minutes after midnight of a wall-clock timestamp, as a double."""
    return F.timestamp_diff("MICROSECOND", _ntz_midnight(ts), ts) / F.lit(6.0e7)


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock timestamp, as a double."""
    epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
    return F.timestamp_diff("MICROSECOND", epoch, ts.cast(T.TimestampNTZType())) / F.lit(1.0e6)


def flag_is(c: Column, value: bool) -> Column:
    """True where a flag, read as upper-case text, says ``value``.

    Native booleans and any casing of TRUE / FALSE are accepted; null, empty
    and other text give false, never null.
    """
    token = "TRUE" if value else "FALSE"
    return F.coalesce(F.upper(c.cast("string")) == F.lit(token), F.lit(False))


def norm_text(c: Column) -> Column:
    """Text trimmed and lower-cased, the usual normal form of a label."""
    return F.lower(F.trim(c))


def finite(c: Column) -> Column:
    """True for a non-null, non-NaN, finite number."""
    return (c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))))


def is_continuous_type(dt: T.DataType) -> bool:
    """Numbers, dates and timestamps are continuous chart and filter axes."""
    return isinstance(dt, (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType))


def is_discrete_type(dt: T.DataType) -> bool:
    """Strings and booleans are discrete levels."""
    return isinstance(dt, (T.StringType, T.BooleanType))


def render_text(c: Column, dt: T.DataType) -> Column | None:
    """A column rendered as the text a table view shows, or None if not searchable.

    Strings are kept; integers print in plain decimal; doubles that hold a
    whole number print without a fraction; booleans print true / false;
    timestamps print as yyyy-MM-dd HH:mm:ss with any fraction of a second.
    Binary and nested columns are not searchable.
    """
    if isinstance(dt, T.StringType):
        return c
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        return c.cast("string")
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
        return F.when(whole, F.floor(c).cast("long").cast("string")).otherwise(c.cast("string"))
    if isinstance(dt, T.BooleanType):
        return c.cast("string")
    if isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return c.cast("string")
    return None
