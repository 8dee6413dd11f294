"""sheetlens: explore spreadsheet-shaped tables at scale on Apache Spark.

The library ingests collections of multi-sheet workbooks into typed
DataFrames, profiles any flat table, filters, searches, sorts and pages its
rows, and computes the numbers behind bar, line, scatter, histogram and box
charts.  Every operator takes and returns a DataFrame, so results compose
with ordinary Spark jobs and can feed any plotting tool.
"""

__version__ = "0.1.0"
