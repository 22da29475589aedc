"""The analyses. Each job takes ``(spark, tables_dir)`` and returns a DataFrame.

Every module also exposes the DataFrame-level function the job wraps, so a
caller holding already-loaded tables can run the same analysis, and DuckDB
SQL constants that state what each job returns (used by the test suite).
"""
