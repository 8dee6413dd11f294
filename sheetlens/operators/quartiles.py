"""Exact quartiles of groups of any size by repeated narrowing.

A sketch of each group brackets its quartiles.  The next pass counts the
values below each bracket and sketches only those inside, which brackets the
quartiles some hundred times more narrowly, until few values are left.  The
last pass counts how often each of these occurs, everything between the
brackets counting as one entry, and reads the quartiles off these counts.  No
pass sorts, numbers or gathers a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sheetlens.operators.keys import join_on_keys
from sheetlens.session import work_dir

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Values inside the brackets of a group that the last pass may count one by one.
FEW_VALUES = 1_000_000
# Brackets end this far in probability from a quartile; the sketch's own rank
# error is ten times smaller.
_MARGIN, _ACCURACY = 1e-3, 10_000
# Groups so small that a margin is less than two ranks are counted whole.
_SMALL = int(2 / _MARGIN)
# A later sketch is read at this many even steps, and a bracket spans four of them.
_STEPS = 1_000


def _rank(p: float, method: str) -> Column:
    """The possibly fractional 1-based rank of a quartile among __n values."""
    n = F.col("__n").cast("double")
    if method == "linear":
        return 1.0 + (n - 1) * p
    if method == "hazen":
        return F.least(F.greatest(n * p + 0.5, F.lit(1.0)), n)
    raise ValueError(f"unknown quartile method {method!r}")


def _first_brackets(values: DataFrame, groups: list[str], method: str) -> DataFrame:
    """Per group its size, each quartile's rank __r and bracket from __a to __b, and the most values inside one."""
    probes = [q for p in QUARTILES.values() for q in (p - _MARGIN, p + _MARGIN)]
    sketch = values.groupBy(*groups).agg(F.count("*").alias("__n"), F.min("y").alias("__min"), F.max("y").alias("__max"),
                                         F.percentile_approx("y", probes, _ACCURACY).alias("__p"))
    small = F.col("__n") <= _SMALL
    brackets = [c for k, p in enumerate(QUARTILES.values()) for c in (
        _rank(p, method).alias(f"__r{k}"), F.when(small, F.col("__min")).otherwise(F.col("__p")[2 * k]).alias(f"__a{k}"),
        F.when(small, F.col("__max")).otherwise(F.col("__p")[2 * k + 1]).alias(f"__b{k}"))]
    inside = F.when(small, F.col("__n")).otherwise(F.ceil(F.col("__n") * (2 * _MARGIN + 2 / _ACCURACY)))
    return sketch.select(*groups, "__n", "__min", "__max", *brackets, inside.alias("__inside"))


def _narrowed(values: DataFrame, groups: list[str], brackets: DataFrame) -> DataFrame:
    """The brackets drawn closer by a sketch of the values strictly inside each.

    Many equal values do no harm: at the ends of a bracket they are counted
    apart, and a quartile that falls on such an end has its bracket closed there.
    """
    rows, y, n = join_on_keys(values, brackets, groups), F.col("y"), range(len(QUARTILES))
    within = [(y > F.col(f"__a{k}")) & (y < F.col(f"__b{k}")) for k in n]
    grid = [i / _STEPS for i in range(_STEPS + 1)]
    found = rows.groupBy(*groups).agg(
        *[F.count_if(y <= F.col(f"__a{k}")).alias(f"__upto{k}") for k in n], *[F.count_if(within[k]).alias(f"__in{k}") for k in n],
        *[F.percentile_approx(F.when(within[k], y), grid, _ACCURACY).alias(f"__g{k}") for k in n])
    both = join_on_keys(brackets, found, groups)
    drawn, inside = [], []
    for k in n:
        a, b, low, high = F.col(f"__a{k}"), F.col(f"__b{k}"), F.floor(f"__r{k}") - F.col(f"__upto{k}"), F.ceil(f"__r{k}") - F.col(f"__upto{k}")
        size = F.col(f"__in{k}")
        step = lambda rank, by: (F.floor(rank * _STEPS / size) + by).cast("int")
        from_ = F.when((low < 1) | (size == 0), a).otherwise(F.coalesce(F.get(f"__g{k}", step(low, -2)), a))
        to = F.when(high < 1, a).when((high > size) | (size == 0), b).otherwise(F.coalesce(F.get(f"__g{k}", step(high, 2)), b))
        drawn += [F.col(f"__r{k}"), from_.alias(f"__a{k}"), to.alias(f"__b{k}")]
        inside.append(F.when(high < 1, 0).otherwise(F.ceil(size * (5 / _STEPS + 2 / _ACCURACY)) + 1))
    return both.select(*groups, "__n", "__min", "__max", *drawn, F.greatest(*inside).alias("__inside"))


def _read(values: DataFrame, groups: list[str], brackets: DataFrame, few: int) -> DataFrame:
    """The quartiles, null where a bracket missed one, from counts of the values inside narrow brackets."""
    while (brackets.agg(F.max("__inside")).first()[0] or 0) > few:
        brackets = _narrowed(values, groups, brackets).checkpoint()
    y, n = F.col("y"), range(len(QUARTILES))
    rows = join_on_keys(values, brackets, groups)
    # A value outside the brackets is counted at the start of the next one, before the values there.
    inside = F.lit(False)
    for k in n:
        inside = inside | y.between(F.col(f"__a{k}"), F.col(f"__b{k}"))
    next_start = F.least(*[F.when(F.col(f"__a{k}") > y, F.col(f"__a{k}")) for k in n])
    bounds = ["__n", *[f"__r{k}" for k in n]]
    counts = (rows.select(*groups, *bounds, inside.alias("__in"), F.when(inside, y).otherwise(next_start).alias("y"))
              .groupBy(*groups, *bounds, "__in", "y").agg(F.count("*").alias("__c")))
    order = Window.partitionBy(*groups).orderBy(F.col("y").asc_nulls_last(), "__in").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = counts.withColumn("__upto", F.sum("__c").over(order))
    first = lambda rank: F.min(F.when(F.col("__upto") >= rank, F.struct("__upto", F.when(F.col("__in"), y).alias("y"))))["y"]
    found = upto.groupBy(*groups, *bounds).agg(*[first(side(f"__r{k}")).alias(f"__{name}{k}") for k in n
                                                 for name, side in (("low", F.floor), ("high", F.ceil))])
    part = [F.col(f"__r{k}") - F.floor(f"__r{k}") for k in n]
    return found.select(*groups, F.col("__n").alias("n"), *[
        (F.col(f"__low{k}") + part[k] * (F.col(f"__high{k}") - F.col(f"__low{k}"))).alias(name) for k, name in enumerate(QUARTILES)])


def quartiles(values: DataFrame, groups: list[str], method: str = "linear", few: int = FEW_VALUES) -> DataFrame:
    """Exact quartiles of the column y per group: the group columns, n, q1, median and q3.

    y is a double that is neither null nor NaN.  ``method`` is ``linear``
    (type 7) or ``hazen`` (rank n p + 0.5, clamped to [1, n]).  Should a
    sketch miss a quartile, its group is narrowed again from its whole range.
    """
    work_dir(values.sparkSession)
    values = values.select(*groups, "y")
    brackets = _first_brackets(values, groups, method).checkpoint()
    found = _read(values, groups, brackets, few).checkpoint()
    missed = F.greatest(*[F.col(q).isNull() for q in QUARTILES])
    again = found.where(missed).select(*groups)
    if again.isEmpty():
        return found
    whole = join_on_keys(brackets, again, groups, "left_semi").withColumns(
        {f"__{s}{k}": F.col(of) for k in range(len(QUARTILES)) for s, of in (("a", "__min"), ("b", "__max"))} | {"__inside": F.col("__n")})
    return found.where(~missed).union(_read(values, groups, whole, few))
