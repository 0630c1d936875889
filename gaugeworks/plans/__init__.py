"""Named queries over a directory of Parquet tables. Each takes `(spark, data_dir)` and returns a DataFrame.

A plan only connects tables to operators and jobs; any output is written to a new scratch directory.
Where a query has a SQL equivalent, `<name>_sql` defines it for DuckDB, and the tests compare the results.
"""
