"""Table profiles: shape, flag columns, filter domains and match counts.

Each profile is one aggregation pass over the table; only the schema is read
on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F, types as T

from sheetlens.functions.columns import (
    BOOLEAN_TOKENS, col_of, is_continuous_type, render_text,
)


def table_summary(df: DataFrame, name: str) -> DataFrame:
    """One row: name, n_rows, n_columns, column_names (joined by comma and space)."""
    names = df.columns
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("name"),
        F.col("n_rows"),
        F.lit(len(names)).cast("int").alias("n_columns"),
        F.lit(", ".join(names)).alias("column_names"),
    )


def _is_flag_text(c: Column) -> Column:
    return c.isNull() | (c == F.lit("")) | c.isin(*BOOLEAN_TOKENS)


def boolean_columns(df: DataFrame) -> DataFrame:
    """Per column, whether it can serve as a true/false filter.

    A boolean column qualifies, and so does a text column whose every value is
    null, empty, or one of the six exact spellings of TRUE and FALSE.  Only
    text columns are scanned, in a single aggregation; an empty table's text
    columns qualify.  Output: column, is_boolean.
    """
    fields = df.schema.fields
    text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    if text:
        aggs = [F.coalesce(F.bool_and(_is_flag_text(col_of(n))), F.lit(True)).alias(f"c{i}")
                for i, n in enumerate(text)]
        scanned = df.agg(*aggs)
        text_rows = scanned.select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("column"), F.col(f"c{i}").alias("is_boolean"))
            for i, n in enumerate(text)])))
    else:
        text_rows = None
    fixed = [(f.name, isinstance(f.dataType, T.BooleanType)) for f in fields
             if not isinstance(f.dataType, T.StringType)]
    spark = df.sparkSession
    schema = "column string, is_boolean boolean"
    fixed_rows = spark.createDataFrame(fixed, schema) if fixed else None
    parts = [p for p in (text_rows, fixed_rows) if p is not None]
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)




def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())

_INTS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TIMES = (T.TimestampType, T.TimestampNTZType)


def _is_wide_decimal(dt: T.DataType) -> bool:
    return isinstance(dt, T.DecimalType) and dt.precision > 15


def _slots(c: Column, dt: T.DataType) -> tuple[Column, Column, Column]:
    """A value as (long, double, text) with exactly one slot set, equal exactly when values are.

    Whole numbers, flags, dates (days) and timestamps (microseconds of wall
    clock) take the long slot, so their extremes come back exactly; floating
    numbers and decimals of up to 15 digits take the double slot; everything
    else is compared as text.
    """
    none_l, none_d, none_t = F.lit(None).cast("long"), F.lit(None).cast("double"), F.lit(None).cast("string")
    if isinstance(dt, (*_INTS, T.BooleanType)):
        return c.cast("long"), none_d, none_t
    if isinstance(dt, T.DateType):
        return F.unix_date(c).cast("long"), none_d, none_t
    if isinstance(dt, _TIMES):
        return F.timestamp_diff("MICROSECOND", _epoch_ntz(), c.cast(T.TimestampNTZType())), none_d, none_t
    if isinstance(dt, (T.FloatType, T.DoubleType)) or (isinstance(dt, T.DecimalType) and not _is_wide_decimal(dt)):
        return none_l, c.cast("double"), none_t
    if isinstance(dt, T.BinaryType):
        return none_l, none_d, F.hex(c)
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return none_l, none_d, F.to_json(c)
    return none_l, none_d, c.cast("string")


def _extreme_text(v: Column, dt: T.DataType) -> Column:
    """An extreme taken in its slot, turned back into the column's type and shown as text."""
    if isinstance(dt, T.DateType):
        return F.date_format(F.date_from_unix_date(v.cast("int")), "yyyy-MM-dd HH:mm:ss")
    if isinstance(dt, _TIMES):
        return F.date_format(F.timestamp_add("MICROSECOND", v, _epoch_ntz()), "yyyy-MM-dd HH:mm:ss")
    return render_text(v.cast(dt), dt)


def filter_domains(df: DataFrame) -> DataFrame:
    """What each column filter can offer.

    kind is continuous for numbers, dates and timestamps and discrete
    otherwise; lo and hi are the extreme non-null, non-NaN values of a
    continuous column as text; n_null counts nulls; n_distinct counts
    distinct non-null values; is_constant is n_distinct <= 1.

    One scan does it all: every row is stacked into one (column, value) pair
    per column, the pairs are counted by a partial aggregate before the
    shuffle (so a hot or constant value costs one pair per task), and a
    second, small aggregate per column reads the null count, the distinct
    count and the extremes off the distinct pairs.
    """
    fields = df.schema.fields
    spark = df.sparkSession
    meta_schema = "i int, column string, kind string"
    meta = spark.createDataFrame(
        [(i, f.name, "continuous" if is_continuous_type(f.dataType) else "discrete")
         for i, f in enumerate(fields)], meta_schema)
    if not fields:
        return meta.select("column", "kind", F.lit(None).cast("string").alias("lo"),
                           F.lit(None).cast("string").alias("hi"), F.lit(0).cast("long").alias("n_null"),
                           F.lit(0).cast("long").alias("n_distinct"), F.lit(True).alias("is_constant"))
    structs = []
    for i, f in enumerate(fields):
        l, d, t = _slots(col_of(f.name), f.dataType)
        structs.append(F.struct(F.lit(i).alias("i"), l.alias("l"), d.alias("d"), t.alias("t")))
    pairs = df.select(F.inline(F.array(*structs)))
    distinct = pairs.groupBy("i", "l", "d", "t").agg(F.count(F.lit(1)).alias("__c"))
    is_null = F.col("l").isNull() & F.col("d").isNull() & F.col("t").isNull()
    real = F.when(~F.isnan("d"), F.col("d"))
    aggs = [F.sum(F.when(is_null, F.col("__c"))).alias("n_null"),
            F.count_if(~is_null).alias("n_distinct"),
            F.min("l").alias("lo_l"), F.max("l").alias("hi_l"),
            F.min(real).alias("lo_d"), F.max(real).alias("hi_d")]
    wide = [(i, f) for i, f in enumerate(fields) if _is_wide_decimal(f.dataType)]
    for i, f in wide:
        v = F.when(F.col("i") == F.lit(i), F.col("t").cast(f.dataType))
        aggs += [F.min(v).alias(f"lo_w{i}"), F.max(v).alias(f"hi_w{i}")]
    stats = distinct.groupBy("i").agg(*aggs)
    lo = hi = F.lit(None).cast("string")
    for i, f in enumerate(fields):
        dt = f.dataType
        if not is_continuous_type(dt):
            continue
        if _is_wide_decimal(dt):
            lo_v, hi_v = F.col(f"lo_w{i}"), F.col(f"hi_w{i}")
        elif isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
            lo_v, hi_v = F.col("lo_d"), F.col("hi_d")
        else:
            lo_v, hi_v = F.col("lo_l"), F.col("hi_l")
        here = F.col("i") == F.lit(i)
        lo = F.when(here, _extreme_text(lo_v, dt)).otherwise(lo)
        hi = F.when(here, _extreme_text(hi_v, dt)).otherwise(hi)
    # One row per column on both sides: the broadcast is bounded by the schema width.
    out = meta.join(F.broadcast(stats), "i", "left")
    n = F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long")
    return out.select("column", "kind", lo.alias("lo"), hi.alias("hi"),
                      F.coalesce(F.col("n_null"), F.lit(0)).cast("long").alias("n_null"),
                      n.alias("n_distinct"), (n <= 1).alias("is_constant"))


def match_counts(df: DataFrame, predicate: Column) -> DataFrame:
    """One row: n_total rows and n_matched rows passing ``predicate``."""
    return df.agg(F.count(F.lit(1)).alias("n_total"),
                  F.count_if(F.coalesce(predicate, F.lit(False))).alias("n_matched"))


def linked_counts(df: DataFrame, filters: dict[str, Column], columns: list[str]) -> DataFrame:
    """For every value of some columns, the rows it would give under the filters of all other columns.

    ``filters`` holds one predicate per column; null fails.  Output: column,
    value (as text, booleans as TRUE or FALSE), selected (the value passes its
    own column's filter) and n, which may be 0.  One scan counts all columns:
    a row counts for a column when no filter but that column's own fails.
    """
    passes = {name: F.coalesce(p, F.lit(False)) for name, p in filters.items()}
    failed = reduce(lambda a, b: a + b, [(~p).cast("int") for p in passes.values()], F.lit(0))

    def facet(name: str) -> Column:
        value = render_text(col_of(name), df.schema[name].dataType)
        own = passes.get(name, F.lit(True))
        return F.struct(F.lit(name).alias("column"),
                        (F.upper(value) if isinstance(df.schema[name].dataType, T.BooleanType) else value).alias("value"),
                        own.alias("selected"), (F.col("__failed") == (~own).cast("int")).alias("counts"))

    facets = df.withColumn("__failed", failed).select(F.inline(F.array(*map(facet, columns))))
    return facets.groupBy("column", "value", "selected").agg(F.count_if("counts").alias("n")).select("column", "value", "selected", "n")
