"""Predefined reports and jobs over a directory of site tables, each a function of `(spark, data_dir)`.

Queries that run a job with output write it to a scratch directory and return the published result. To persist the
output, call the job in `broadsheet.plans` with your own target.

Each `<QUERY>_SQL` constant is the equivalent DuckDB query, which the tests use as a reference.
"""
