"""A stored index of the sorted table view, from which any page opens without sorting the table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from sheetlens.functions.columns import col_of
from sheetlens.operators.browse import PAGE_SIZE, sort_order
from sheetlens.operators.keys import join_on_keys
from sheetlens.operators.positions import positions


def build_page_index(df: DataFrame, keys: list[str], path: str, size: int = PAGE_SIZE) -> DataFrame:
    """Store where every page of the rows in the order of ``keys`` (ascending, nulls last) starts.

    Rows equal in all keys are taken as copies.  Output, read back from
    ``path``: page (from 1), the keys of its first row, n_rows, and before,
    the number of copies of that row that stand on earlier pages.
    """
    placed = positions(df.select(*map(col_of, keys)), sort_order([], keys), "__pos", total="__rows")
    copies = placed.groupBy(*map(col_of, keys)).agg(F.min("__pos").alias("__first"), F.count("*").alias("__n")).where("__n > 1")
    starts = join_on_keys(placed.where((F.col("__pos") - 1) % size == 0), copies, keys, "left")
    index = starts.select(F.expr(f"(__pos - 1) div {size} + 1").alias("page"), *map(col_of, keys),
                          F.least(F.lit(size), F.col("__rows") - F.col("__pos") + 1).cast("int").alias("n_rows"),
                          F.coalesce(F.col("__pos") - F.col("__first"), F.lit(0)).alias("before"))
    index.repartitionByRange("page").sortWithinPartitions("page").write.parquet(path)
    return df.sparkSession.read.schema(index.schema).parquet(path)


def _from(row: dict, keys: list[str], least: bool) -> Column:
    """True for rows at or after (or at or before) a row in the order of the keys; null comes last."""
    def beyond(name: str) -> Column:
        if row[name] is None:
            return F.lit(False) if least else col_of(name).isNotNull()
        return (col_of(name) > F.lit(row[name])) | col_of(name).isNull() if least else col_of(name) < F.lit(row[name])

    return reduce(lambda later, name: beyond(name) | (col_of(name).eqNullSafe(F.lit(row[name])) & later), reversed(keys), F.lit(True))


def indexed_page(df: DataFrame, index: DataFrame, keys: list[str], page: int) -> DataFrame:
    """One page of ``df``: only the rows between its first row and that of the next page are read and sorted.

    The range reaches the scan of the leading key.  A page beyond the last has no rows.
    """
    bounds = {r["page"]: r.asDict() for r in index.where(F.col("page").isin(page, page + 1)).collect()}
    if page not in bounds:
        return df.where(F.lit(False))
    start, lead = bounds[page], keys[0]
    near = df.where(_from(start, keys, least=True))
    if start[lead] is not None and page + 1 in bounds and bounds[page + 1][lead] is not None:
        near = near.where(col_of(lead).between(F.lit(start[lead]), F.lit(bounds[page + 1][lead])))
    if page + 1 in bounds:
        near = near.where(_from(bounds[page + 1], keys, least=False))
    return near.orderBy(*sort_order([], keys)).offset(start["before"]).limit(start["n_rows"])
