"""Models, data quality checks and batch jobs for an online shop's data warehouse.

A job is a function of ``(spark, source_dir)`` that returns its result as a DataFrame. Jobs that
write tables also take a ``warehouse_dir``, which defaults to a new directory. Each job module has
a companion ``_sql`` module with equivalent DuckDB queries that the tests use as a reference.
"""
