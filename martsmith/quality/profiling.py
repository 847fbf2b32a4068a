"""Data profiling for keys, functional dependencies, grain and join cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
)

from martsmith.functions.columns import Names, names
from martsmith.operators.measures import distinct_sketch
from martsmith.operators.rows import labelled_union
from martsmith.quality.checks import TableResolver


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count and approximate distinct count in one pass."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
            hll_sketch_estimate(distinct_sketch(name)).alias("distinct_values"),
        )
        for name in df.columns
    ]
    return _aggregate_to_rows(df, profiles)


def find_dependency_violations(
    df: DataFrame, determinant: Names, dependent: Names
) -> DataFrame:
    """Return the non-null determinant values that map to more than one dependent value.

    Each is reported with its ``dependent_values`` count and ``row_count``. A null dependent counts
    as a distinct value.
    """
    determinant = names(determinant)
    return (
        df.dropna(subset=determinant)
        .groupBy(*determinant, *names(dependent))
        .agg(count("*").alias("row_count"))
        .groupBy(*determinant)
        .agg(
            count("*").alias("dependent_values"), F.sum("row_count").alias("row_count")
        )
        .where("dependent_values > 1")
    )


def varying_groups(df: DataFrame, group_by: Names, columns: Sequence[str]) -> DataFrame:
    """For each column, count the groups with multiple distinct values, treating null as a value.

    A column varies if its min and max differ or it is partially null. This needs one aggregation
    for all columns, whereas distinct counts would replicate the rows for each column.
    """

    def has_multiple_values(name: str) -> Column:
        is_partially_null = count(name).between(1, count("*") - 1)
        return (is_partially_null | (F.min(name) != F.max(name))).alias(name)

    group_flags = df.groupBy(*names(group_by)).agg(*map(has_multiple_values, columns))
    count_exprs = [
        struct(lit(name).alias("column_name"), count_if(name).alias("varying_groups"))
        for name in columns
    ]
    return _aggregate_to_rows(group_flags, count_exprs)


def profile_join_cardinality(
    resolver: TableResolver, join_key: str, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Report the cardinality, unmatched keys and join size of each table pair on ``join_key``.

    No join is executed. All metrics are derived from per-key row counts, computed in one shuffle.
    """
    keys_by_table = {
        name: resolver(name).select(join_key) for pair in pairs for name in pair
    }
    key_counts = (
        labelled_union("_table", keys_by_table)
        .where(col(join_key).isNotNull())
        .groupBy(join_key)
        .agg(*[count_if(col("_table") == name).alias(name) for name in keys_by_table])
    )
    return _aggregate_to_rows(
        key_counts, [_cardinality_struct(left, right) for left, right in pairs]
    )


def _cardinality_struct(left_table: str, right_table: str) -> Column:
    left_count = col(left_table)
    right_count = col(right_table)
    max_left = coalesce(F.max(when(right_count > 0, left_count)), lit(0))
    max_right = coalesce(F.max(when(left_count > 0, right_count)), lit(0))
    cardinality = (
        when(max_left == 0, "none")
        .when(max_left == 1, when(max_right == 1, "1:1").otherwise("1:N"))
        .otherwise(when(max_right == 1, "N:1").otherwise("M:N"))
    )
    return struct(
        lit(left_table).alias("left_table"),
        lit(right_table).alias("right_table"),
        cardinality.alias("cardinality"),
        max_left.alias("max_left"),
        max_right.alias("max_right"),
        count_if((left_count > 0) & (right_count == 0)).alias("left_only_keys"),
        count_if((left_count == 0) & (right_count > 0)).alias("right_only_keys"),
        coalesce(F.sum(left_count * right_count), lit(0)).alias("join_rows"),
    )


def _aggregate_to_rows(df: DataFrame, structs: Sequence[Column]) -> DataFrame:
    """Evaluate ``structs`` in a single global aggregation and return one row per struct."""
    return df.agg(array(*structs).alias("_rows")).select(inline("_rows"))
