"""Row filters of the table view and the chart tab.

Every filter is a plain ``where`` on built-in expressions, so Catalyst fuses
consecutive filters and pushes range and membership tests into the Parquet
scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from sheetlens.functions.columns import col_of, finite, flag_is, render_text


def _and_all(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, preds, F.lit(True))


def flag_predicate(name: str, ticked: set[bool] | list[bool],
                   normalize: bool = True) -> Column | None:
    """Predicate of one flag selection, or None when nothing is ticked.

    A row passes when its flag, upper-cased (exactly as written when
    ``normalize`` is false), is TRUE for a ticked true or FALSE for a ticked
    false.  Null, empty and any other text fail.
    """
    ticked = set(ticked)
    if not ticked:
        return None
    c = col_of(name)
    if normalize:
        preds = [flag_is(c, v) for v in sorted(ticked)]
    else:
        preds = [F.coalesce(c.cast("string") == F.lit("TRUE" if v else "FALSE"), F.lit(False))
                 for v in sorted(ticked)]
    return reduce(lambda a, b: a | b, preds)


def boolean_filter(df: DataFrame, selections: dict[str, set[bool]],
                   normalize: bool = True) -> DataFrame:
    """Rows whose flags are in the ticked sets, ANDed over columns.

    An empty set is no filter; native booleans are upper-cased before the
    comparison so that they match the TRUE / FALSE spelling.
    """
    preds = []
    for name, ticked in selections.items():
        if normalize or isinstance(df.schema[name].dataType, T.BooleanType):
            p = flag_predicate(name, ticked, True)
        else:
            p = flag_predicate(name, ticked, False)
        if p is not None:
            preds.append(p)
    return df.where(_and_all(preds)) if preds else df


def range_predicate(name: str, lo=None, hi=None) -> Column | None:
    """Inclusive numeric range; either end optional; nulls fail once a bound is set."""
    c = col_of(name)
    preds = []
    if lo is not None:
        preds.append(c >= F.lit(lo))
    if hi is not None:
        preds.append(c <= F.lit(hi))
    return _and_all(preds) if preds else None


def range_filter(df: DataFrame, name: str, lo=None, hi=None) -> DataFrame:
    """Rows with lo <= column <= hi."""
    p = range_predicate(name, lo, hi)
    return df if p is None else df.where(p)


def time_range_predicate(df: DataFrame, name: str, start=None, end=None) -> Column | None:
    """Inclusive date-time range, with literals cast to the column's own type."""
    dt = df.schema[name].dataType
    c = col_of(name)
    preds = []
    if start is not None:
        preds.append(c >= F.lit(start).cast(dt))
    if end is not None:
        preds.append(c <= F.lit(end).cast(dt))
    return _and_all(preds) if preds else None


def time_range_filter(df: DataFrame, name: str, start=None, end=None) -> DataFrame:
    """Rows with start <= column <= end, compared as wall-clock values."""
    p = time_range_predicate(df, name, start, end)
    return df if p is None else df.where(p)


def text_predicate(name: str, text: str) -> Column | None:
    """Case-blind literal substring test; empty text is no filter; nulls fail."""
    if not text:
        return None
    return F.coalesce(F.lower(col_of(name)).contains(F.lit(text.lower())), F.lit(False))


def text_filter(df: DataFrame, name: str, text: str) -> DataFrame:
    """Rows whose column contains ``text``, ignoring case."""
    p = text_predicate(name, text)
    return df if p is None else df.where(p)


def logical_predicate(name: str, values: set) -> Column | None:
    """Boolean column filter over True, False and None (missing)."""
    values = set(values)
    if not values:
        return None
    c = col_of(name)
    preds = []
    known = [v for v in values if v is not None]
    if known:
        preds.append(c.isin(*known))
    if None in values:
        preds.append(c.isNull())
    return reduce(lambda a, b: a | b, preds)


def logical_filter(df: DataFrame, name: str, values: set) -> DataFrame:
    """Rows whose boolean column is one of ``values``; None selects nulls."""
    p = logical_predicate(name, values)
    return df if p is None else df.where(p)


def search_predicate(df: DataFrame, text: str, columns: list[str] | None = None) -> Column | None:
    """Every whitespace-separated term occurs, ignoring case, in some column.

    Columns are rendered as the table view prints them; nulls never match and
    binary or nested columns are skipped.  Different terms may match
    different columns.  Empty text is no filter.
    """
    terms = [t.lower() for t in text.split()]
    if not terms:
        return None
    fields = df.schema.fields if columns is None else [df.schema[c] for c in columns]
    texts = []
    for f in fields:
        r = render_text(col_of(f.name), f.dataType)
        if r is not None:
            texts.append(F.lower(r))
    if not texts:
        return F.lit(False)
    per_term = []
    for t in terms:
        hits = [F.coalesce(x.contains(F.lit(t)), F.lit(False)) for x in texts]
        per_term.append(reduce(lambda a, b: a | b, hits))
    return _and_all(per_term)


def global_search(df: DataFrame, text: str, columns: list[str] | None = None) -> DataFrame:
    """Rows in which every search term occurs in at least one column."""
    p = search_predicate(df, text, columns)
    return df if p is None else df.where(p)


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows a chart cannot place.

    Continuous positions must be non-null, non-NaN and finite; a null level
    of a discrete column is kept as its own level.
    """
    preds = []
    for name in columns:
        dt = df.schema[name].dataType
        c = col_of(name)
        if isinstance(dt, (T.FloatType, T.DoubleType)):
            preds.append(finite(c))
        elif isinstance(dt, (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType)):
            preds.append(c.isNotNull())
    return df.where(_and_all(preds)) if preds else df


def sample_predicate(key: Column, fraction: float, seed: int) -> Column:
    """Keep a row when md5('seed:key')'s first 8 hex digits / 2^32 < fraction.

    The decision depends only on the key, so it is repeatable and does not
    depend on partitioning; copies of a key are kept or dropped together.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return (bucket / F.lit(float(2 ** 32))) < F.lit(fraction)


def sample_rows(df: DataFrame, fraction: float, key: str, seed: int) -> DataFrame:
    """A repeatable subset of about ``fraction`` of the keys."""
    return df.where(sample_predicate(col_of(key), fraction, seed))


def sample_panels(df: DataFrame, panel: str, key: str, size: int, seed: int) -> DataFrame:
    """The same number of random rows from every panel, or all rows of a smaller one.

    A row's rank is md5('seed:key') as text, and the ``size`` least of a panel
    stay, so the sample is repeatable whatever the order and partitioning of
    the rows.  Rows equal in the key are taken as copies and count once.  A
    panel is first thinned in parts, so no task gathers it whole.
    """
    rank = F.md5(F.concat(F.lit(f"{seed}:"), col_of(key).cast("string")))
    ranked = df.withColumn("__rank", rank).withColumn("__part", F.substring("__rank", 32, 1))
    for part in (["__part"], []):
        window = Window.partitionBy(col_of(panel), *part).orderBy("__rank")
        ranked = ranked.withColumn("__place", F.dense_rank().over(window)).where(F.col("__place") <= size)
    return ranked.dropDuplicates([key]).drop("__rank", "__part", "__place")


def select_roles(df: DataFrame, **roles: str | None) -> DataFrame:
    """Project columns chosen at run time onto chart roles.

    Each keyword is a role (x, y, color, facet, key, ...) naming a column; a
    role set to None has no output column.  One column may fill several roles.
    """
    cols = [col_of(name).alias(role) for role, name in roles.items() if name is not None]
    return df.select(*cols)
