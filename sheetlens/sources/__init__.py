"""Readers and writers: Parquet tables, workbook collections, converted copies."""
