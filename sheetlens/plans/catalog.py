"""Jobs over every sheet table of a data folder at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from sheetlens.operators import profile
from sheetlens.plans.sql_rules import flag_columns_sql, table_summary_sql
from sheetlens.sources.tables import SHEET_TABLES, read_table


def flag_columns_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """True/false filter columns of every sheet table, one scan per table."""
    parts = [profile.boolean_columns(read_table(spark, data_dir, t))
             .select(F.lit(t).alias("table_name"), "column", "is_boolean") for t in SHEET_TABLES]
    return reduce(DataFrame.unionByName, parts)


def table_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of every sheet table: rows, columns and column names."""
    parts = [profile.table_summary(read_table(spark, data_dir, t), t) for t in SHEET_TABLES]
    return reduce(DataFrame.unionByName, parts)


FLAG_COLUMNS_ALL_TABLES_SQL = "\nUNION ALL\n".join(flag_columns_sql(t, with_table=True) for t in SHEET_TABLES)

TABLE_SUMMARIES_SQL = "\nUNION ALL\n".join(table_summary_sql(t) for t in SHEET_TABLES)
