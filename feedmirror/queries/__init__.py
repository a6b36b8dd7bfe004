"""Predefined queries over a dataset. Each takes `(spark, data_dir)` and returns a DataFrame.

A query binds one job or report to the dataset's tables and to default parameters. All writes go to scratch
space, so the dataset is never modified. Where a result can be expressed in SQL, the matching `_sql` module
provides a DuckDB reference query, and the tests compare the two.
"""
