"""Exact positions and running sums in a total order, without a single task.

Spark has no distributed ``row_number`` over a whole table: a window without
``partitionBy`` moves every row into one partition.  Here the rows are
range-partitioned on the order (the range partitioner samples the keys, so a
hot value of a leading column is spread over many partitions), sorted within
each partition, numbered locally, and shifted by the counts of the earlier
partitions.  The offsets table has one row per partition, a proven bound,
so it is broadcast.  The numbered rows are checkpointed to the shared
working folder: that fixes the order once, cuts the lineage, and keeps the
positions stable if an executor is lost.

Within groups, a partitioned window is used instead when an aggregate shows
that no group exceeds a fixed row limit, so no window partition is unbounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sheetlens.operators.keys import join_on_keys
from sheetlens.session import work_dir

_PID, _LOCAL = "__pid", "__local"

# A window partition may hold at most this many rows.  When every group is
# this small, groups are numbered by a window partitioned on the group
# (a hash shuffle); otherwise by the range-partitioned path, which spreads a
# group of any size over many tasks.
WINDOW_GROUP_LIMIT = 1_000_000


def positions(df: DataFrame, order: list[Column], name: str = "pos",
              num_partitions: int | None = None, total: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` should be a total order (end it with a unique key); rows that
    tie are numbered in an arbitrary but fixed order.  With ``total`` the
    number of rows is added under that name as well.
    """
    work_dir(df.sparkSession)
    # Without a fixed count, adaptive execution may merge neighbouring ranges
    # of a small input; partition ids are read after the merge, in the same stage.
    ranged = (df.repartitionByRange(num_partitions, *order) if num_partitions
              else df.repartitionByRange(*order))
    numbered = (ranged
                .sortWithinPartitions(*order)
                .withColumn(_PID, F.spark_partition_id())
                .withColumn(_LOCAL, F.monotonically_increasing_id()
                            - F.col(_PID).cast("long") * F.lit(1 << 33)))
    numbered = numbered.checkpoint(eager=True)
    counts = numbered.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    extra = [F.sum("__n").over(Window.partitionBy()).alias(total)] if total else []
    offsets = counts.select(
        _PID,
        (F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow))
         - F.col("__n")).alias("__offset"), *extra)
    out = numbered.join(F.broadcast(offsets), _PID)
    return (out.withColumn(name, F.col("__offset") + F.col(_LOCAL) + F.lit(1))
            .drop(_PID, _LOCAL, "__offset"))


def group_positions(df: DataFrame, groups: list[str], order: list[Column],
                    name: str = "rank", num_partitions: int | None = None,
                    largest: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group.

    Also adds ``__n``, the size of the row's group.  A group may be any size:
    one aggregate finds the largest group first, and only when it is within
    ``WINDOW_GROUP_LIMIT`` rows are groups numbered by a partitioned window;
    otherwise its rows are numbered across as many partitions as it spans.
    Rows that tie in ``order`` get distinct positions in no set order, so the
    order should end with a unique key.  A caller that already knows the
    size of the largest group passes it as ``largest`` to skip the aggregate.
    """
    if not groups:
        return positions(df, order, name, num_partitions, total="__n")
    if largest is None:
        largest = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("__c")).agg(F.max("__c")).first()[0]
    if largest is None or largest <= WINDOW_GROUP_LIMIT:
        # Checkpointed like the range path: numbered once, then read by every
        # branch that uses the positions, and kept if an executor is lost.
        work_dir(df.sparkSession)
        group = Window.partitionBy(*[F.col(g) for g in groups])
        numbered = (df.withColumn(name, F.row_number().over(group.orderBy(*order)).cast("long"))
                    .withColumn("__n", F.count(F.lit(1)).over(group)))
        return numbered.checkpoint(eager=True)
    group_cols = [F.col(g).asc_nulls_last() for g in groups]
    pos = positions(df, group_cols + order, "__gpos", num_partitions)
    starts = pos.groupBy(*groups).agg(F.min("__gpos").alias("__start"),
                                      F.count(F.lit(1)).alias("__n"))
    out = join_on_keys(pos, starts, groups)
    return (out.withColumn(name, F.col("__gpos") - F.col("__start") + F.lit(1))
            .drop("__gpos", "__start"))


def running_sum(df: DataFrame, groups: list[str], order: list[Column], value: Column,
                name: str = "running", bucket_rows: int = 1_000_000,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` and ``name_before``: running sums of ``value`` within each group,
    including and excluding the row itself.

    Rows are numbered within their group, cut into buckets of at most
    ``bucket_rows`` rows, summed with a window inside each bucket, and
    shifted by the totals of the group's earlier buckets.  No window
    partition holds more than one bucket, however large the group.
    """
    ranked = group_positions(df.withColumn("__v", value), groups, order, "__r", num_partitions)
    ranked = ranked.withColumn("__b", F.floor((F.col("__r") - 1) / F.lit(bucket_rows)))
    keys = groups + ["__b"]
    inner = Window.partitionBy(*[F.col(k) for k in keys]).orderBy("__r").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*[F.col(k) for k in keys]).orderBy("__r").rowsBetween(
        Window.unboundedPreceding, -1)
    local = (ranked.withColumn("__local_sum", F.sum("__v").over(inner))
             .withColumn("__local_before", F.coalesce(F.sum("__v").over(before), F.lit(0.0))))
    totals = ranked.groupBy(*keys).agg(F.sum("__v").alias("__bt"))
    by_group = Window.partitionBy(*[F.col(g) for g in groups]).orderBy("__b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    if not groups:
        by_group = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = totals.select(*keys, (F.sum("__bt").over(by_group) - F.col("__bt")).alias("__off"))
    out = join_on_keys(local, offsets, keys)
    return (out.withColumn(name, F.col("__off") + F.col("__local_sum"))
            .withColumn(f"{name}_before", F.col("__off") + F.col("__local_before"))
            .drop("__v", "__r", "__n", "__b", "__local_sum", "__local_before", "__off"))
