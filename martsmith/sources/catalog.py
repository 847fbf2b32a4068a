"""Register Parquet folders as catalog views (e.g. ``marts.dim_date``) for SQL and BI tools."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a schema in the session catalog if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(name)} LOCATION {{folder}}",
        folder=location,
    )


def create_parquet_view(
    spark: SparkSession, schema: str, name: str, path: str, columns: Iterable[str]
) -> None:
    """Create or replace a view over the Parquet data at ``path``. Persistent with a metastore."""
    query = f"SELECT {', '.join(map(_quote_identifier, columns))} FROM parquet.{_quote_identifier(path)}"
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(schema)}.{_quote_identifier(name)} AS {query}"
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
