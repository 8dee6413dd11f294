"""Named Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The sheets of the calendar and text-study workbook, stored as Parquet tables.
SHEET_TABLES = ["zmanim", "calendar_events", "pasukim", "parasha_mitzvos", "workbook_files",
                "parashiyos", "holidays", "fasts", "haftaros"]


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one named Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
