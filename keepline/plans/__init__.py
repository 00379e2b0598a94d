"""Named queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Queries write any output to a new directory under `spark.checkpoint.dir`; the jobs in `keepline.jobs` and
`keepline.streaming` run the same logic on configurable paths. Each `<area>_sql` module holds the DuckDB
SQL reference implementation of `<area>`, which the tests use to verify the query results.
"""
