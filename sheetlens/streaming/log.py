"""Versioned outputs committed through an append-only log.

A stream's output folder holds one sub-folder per applied micro-batch and a
``_log`` of JSON lines ``{batch_id, folder, parts}``.  A folder counts only
once its line is in the log, so a batch that failed half-way leaves an
ignored folder, and a replayed batch finds its line and does nothing.
Nothing is deleted.

Outputs may be split into parts (for example one per year); ``parts`` lists
the parts a batch wrote, so that later batches read and rewrite only the
parts they touch.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

_LOG_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()),
                            T.StructField("folder", T.StringType()),
                            T.StructField("parts", T.ArrayType(T.StringType()))])


def _log_path(target: str) -> str:
    return os.path.join(target, "_log")


def committed(spark: SparkSession, target: str) -> DataFrame:
    """The commit log of an output folder (empty when nothing is committed yet)."""
    try:
        return spark.read.schema(_LOG_SCHEMA).json(_log_path(target))
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], _LOG_SCHEMA)
        raise


def _entries(spark: SparkSession, target: str) -> list[tuple[int, str, list[str] | None]]:
    """One (batch_id, folder, parts) per committed batch, in batch order; small by nature."""
    rows = (committed(spark, target).groupBy("batch_id")
            .agg(F.min(F.struct("folder", "parts")).alias("e")).collect())
    return sorted((r["batch_id"], r["e"]["folder"], r["e"]["parts"]) for r in rows)


def committed_folders(spark: SparkSession, target: str) -> list[tuple[int, str]]:
    """(batch_id, folder) of every committed batch, in batch order."""
    return [(b, f) for b, f, _ in _entries(spark, target)]


def is_committed(spark: SparkSession, target: str, batch_id: int) -> bool:
    return any(b == batch_id for b, _ in committed_folders(spark, target))


def new_folder(target: str, batch_id: int) -> str:
    return os.path.join(target, f"batch={batch_id:012d}-{uuid.uuid4().hex[:8]}")


def commit(spark: SparkSession, target: str, batch_id: int, folder: str,
           parts: list[str] | None = None) -> None:
    """Record ``folder`` (holding ``parts``, if split) as the output of ``batch_id``."""
    spark.createDataFrame([(batch_id, folder, parts)], _LOG_SCHEMA).coalesce(1).write.mode(
        "append").json(_log_path(target))


def _part_dir(folder: str, part: str) -> str:
    return os.path.join(folder, f"part_key={part}")


def latest_part_paths(spark: SparkSession, target: str, parts: set[str] | None = None) -> list[str]:
    """For each part (or each of ``parts``), the folder of the newest batch that wrote it."""
    newest: dict[str, str] = {}
    for _, folder, written in _entries(spark, target):
        for p in written or []:
            if parts is None or p in parts:
                newest[p] = _part_dir(folder, p)
    return [newest[p] for p in sorted(newest)]


def write_parts(df: DataFrame, folder: str, part_col: str, spread: list[str] | None = None) -> None:
    """Write ``df`` split by ``part_col`` into ``folder`` (the column itself is not stored).

    With ``spread`` the rows are first range-partitioned and sorted on the
    part and those columns: each task then holds one stretch of one or two
    parts and writes about one file, a large part is split over several
    tasks by the range sampler, and files come out sorted, so later reads
    can skip row groups by their min / max statistics.
    """
    if spread:
        keys = [F.col(part_col)] + [F.col(c) for c in spread]
        df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    df.write.partitionBy(part_col).parquet(folder)


def read_paths(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Rows of the given part folders, or an empty frame of ``schema``."""
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_all(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The union of every committed batch output of an unsplit output."""
    folders = [f for _, f in committed_folders(spark, target)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
