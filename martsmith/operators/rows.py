"""DataFrame helpers for unions, deduplication, row selection and null handling."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, max_by, min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martsmith.functions.columns import ColumnLike, Names, names


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs`` by column name."""
    return functools.reduce(lambda acc, df: acc.unionByName(df), dfs)


def labelled_union(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union all ``dfs``, prepending a ``label_column`` that holds each DataFrame's name."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def summary_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local DataFrame from a few Python records (e.g. one per model) without any tasks."""
    struct_type = StructType.fromDDL(schema)
    rows = [dict(zip(struct_type.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def latest_per_key(
    df: DataFrame, key: Names, order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``.

    Partial aggregation shuffles only one row per key from each task, regardless of key skew.
    """
    return _deduplicate_by_key(df, key, order_by, max_by)


def earliest_per_key(
    df: DataFrame, key: Names, order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Return the earliest row for each key according to ``order_by``."""
    return _deduplicate_by_key(df, key, order_by, min_by)


def _deduplicate_by_key(
    df: DataFrame,
    key: Names,
    order_by: Sequence[ColumnLike],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    key = names(key)
    value_columns = [name for name in df.columns if name not in key]
    deduplicated_df = df.groupBy(*key).agg(
        agg_func(struct(*value_columns), struct(*order_by)).alias("_row")
    )
    return deduplicated_df.select(*key, "_row.*").select(*df.columns)


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with the given defaults, preserving each column's exact type."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: coalesce(name, lit(value).cast(dtypes[name]))
            for name, value in defaults.items()
        }
    )


def top_n_rows(df: DataFrame, order_by: Sequence[ColumnLike], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, using a per-task top-N to avoid a full sort."""
    return df.orderBy(*order_by).limit(n)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    count = F.count("*").alias("row_count")
    return labelled_union(
        "table_name", {name: df.agg(count) for name, df in tables.items()}
    )
