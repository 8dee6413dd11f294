"""Ready-made jobs over the calendar and text-study tables.

Each job takes a session and the folder that holds the tables, and returns a
DataFrame.  The ``*_SQL`` constants beside a job state the same result in
plain SQL over the same tables; the tests run them in DuckDB and compare.
"""
