"""Test helpers for building small DataFrames and comparing results."""

import importlib
import io
import re
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import SparkSession
from pyspark.sql.functions import concat, lit, raise_error, rand

from martsmith.jobs import JOBS
from martsmith.operators.rows import summary_table
from martsmith.plans import models_sql
from martsmith.sources.shop_schema import SOURCES

# Maps DuckDB type names to Spark type names where they differ.
SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "hugeint": "bigint",
    "timestamp": "timestamp_ntz",
}


def make_df(schema, records):
    """Create a DataFrame from tuples."""
    return summary_table(SparkSession.active(), records, schema)


def at(text):
    """Parse an ISO timestamp, passing None through."""
    return text and datetime.fromisoformat(text)


def row_multiset(rows):
    """Return DataFrame or list rows as a multiset, rounding floats to nine significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def files(table, partition=None):
    """Return the data files of a stored table or one of its partitions."""
    return set(table.read_folders(table.folders(partition)).inputFiles())


def failing(rows):
    """Return ``rows`` with a filter that fails any task that evaluates it."""
    return rows.where(
        raise_error(concat(lit("stopped "), rand().cast("string"))).isNull()
    )


def sql_for(job_name):
    """Return the job's reference SQL from ``models_sql``, or else its sibling ``_sql`` module."""
    if hasattr(models_sql, job_name.upper()):
        return getattr(models_sql, job_name.upper())
    return getattr(
        importlib.import_module(f"{JOBS[job_name].__module__}_sql"), job_name.upper()
    )


def run_sql(sql, source_dir):
    """Run ``sql`` against the source tables in DuckDB and return the cursor."""
    connection = duckdb.connect()
    for name in SOURCES:
        path = Path(source_dir) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return connection.execute(sql)


def assert_matches_sql(actual_df, sql, source_dir):
    """Assert that ``actual_df`` has the same columns, types and rows as the result of ``sql``."""
    expected = run_sql(sql, source_dir)
    duckdb_types = [
        (name, str(data_type).lower()) for name, data_type, *_ in expected.description
    ]
    assert actual_df.dtypes == [
        (name, SPARK_TYPES.get(data_type, data_type))
        for name, data_type in duckdb_types
    ]
    assert row_multiset(actual_df) == row_multiset(expected.fetchall())


def get_physical_plan(rows):
    """Return the physical plan as text. Once ``rows`` is collected, this is the final AQE plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(rows):
    """Sum a collected DataFrame's shuffle row counts, each accurate to three significant digits."""
    with redirect_stdout(io.StringIO()) as plan:
        rows.explain("formatted")
    counts = re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)\)", plan.getvalue())
    assert counts
    return sum(map(float, counts))


def measure_shuffle_bytes(rows):
    """Collect ``rows`` and return the total compressed shuffle bytes written."""

    def sum_shuffle_bytes(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(index)) for index in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    rows.collect()
    total = sum_shuffle_bytes(rows._jdf.queryExecution().executedPlan())
    assert total
    return total
