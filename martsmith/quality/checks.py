"""Declarative data quality checks. Each check queries for violations and passes if it finds none.

Checks reference tables by name and resolve them at run time through a ``TableResolver``. Nulls
fail only :func:`not_null`, and string comparisons are exact.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, isnotnull, when

from martsmith.functions.columns import any_of
from martsmith.functions.keys import pack_key
from martsmith.operators import bitmaps
from martsmith.operators.joins import lookup_join
from martsmith.operators.rows import summary_table, union_all
from martsmith.operators.sizing import is_small, spread

TableResolver = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Check:
    """Base class for a named data quality rule on one ``column`` of a ``table``."""

    table: str
    column: str
    name: str

    @property
    def target(self) -> str:
        """The checked column as ``table.column``."""
        return f"{self.table}.{self.column}"

    def violations(self, resolver: TableResolver) -> DataFrame:
        """Return the rule's violations, one row per failure."""
        raise NotImplementedError

    def tally(self, resolver: TableResolver) -> DataFrame:
        """Return a DataFrame whose ``failures`` column sums to the number of violations."""
        return self.violations(resolver).selectExpr("1L AS failures")


@dataclass(frozen=True)
class RowCheck(Check):
    """Reports one failure per row whose value matches the ``is_broken`` predicate."""

    is_broken: Callable[[Column], Column]

    def condition(self) -> Column:
        """Return a boolean column that is true for failing rows."""
        return self.is_broken(col(self.column))

    def violations(self, resolver: TableResolver) -> DataFrame:
        return resolver(self.table).where(self.condition())


class ValueCheck(RowCheck):
    """Reports one failure per distinct value that matches the ``is_broken`` predicate."""

    def violations(self, resolver: TableResolver) -> DataFrame:
        return _count_by_value(super().violations(resolver), self.column)


@dataclass(frozen=True)
class QueryCheck(Check):
    """Reports one failure per row returned by ``query``, which may read any table."""

    query: Callable[[TableResolver], DataFrame]

    def violations(self, resolver: TableResolver) -> DataFrame:
        return self.query(resolver)


@dataclass(frozen=True)
class ForeignKeyCheck(Check):
    """Reports one failure per row whose key is missing from ``parent_column`` of ``parent``."""

    parent: str
    parent_column: str

    def violations(self, resolver: TableResolver) -> DataFrame:
        parent_keys = self._distinct(self._parents(resolver))
        return lookup_join(
            self._children(resolver), parent_keys, self.column, "left_anti"
        )

    def tally(self, resolver: TableResolver) -> DataFrame:
        """Count orphan rows per key, pre-aggregating so only distinct keys join to the parent.

        On large tables, integer keys are compared as bitmaps, and only blocks with orphans are
        counted. String keys on large tables are packed to reduce shuffle size, since each key is
        shuffled once by every task that reads it.
        """
        key = self.column
        child_df = self._children(resolver)
        parent_df = self._parents(resolver)
        if _is_large_id_column(child_df, key) and bitmaps.is_integer_key(
            parent_df, key
        ):
            orphan_blocks = bitmaps.blocks_with_orphans(child_df, parent_df, key)
            child_df = bitmaps.prefilter_by_blocks(child_df, orphan_blocks, key)
            parent_df = bitmaps.prefilter_by_blocks(parent_df, orphan_blocks, key)
        elif (
            _is_large_string_column(child_df, key)
            and (key, "string") in parent_df.dtypes
        ):
            packed_key = pack_key(key).alias(key)
            child_df = child_df.select(packed_key)
            parent_df = parent_df.select(packed_key)
        key_counts = child_df.groupBy(key).agg(count("*").alias("failures"))
        return key_counts.join(self._distinct(parent_df), key, "left_anti")

    def _children(self, resolver: TableResolver) -> DataFrame:
        return resolver(self.table).where(isnotnull(self.column))

    def _parents(self, resolver: TableResolver) -> DataFrame:
        keys = resolver(self.parent).select(self.parent_column).toDF(self.column)
        return keys.where(isnotnull(self.column))

    def _distinct(self, parent_df: DataFrame) -> DataFrame:
        return spread(parent_df, self.column).distinct()


def not_null(table: str, column: str) -> RowCheck:
    """Create a completeness check that fails on each row with a null value."""
    return RowCheck(table, column, "not_null", lambda value: value.isNull())


def not_negative(table: str, column: str) -> RowCheck:
    """Create a check that fails on each row with a negative value."""
    return RowCheck(table, column, "not_negative", lambda value: value < 0)


def satisfies(
    table: str, column: str, name: str, rule: Callable[[Column], Column]
) -> RowCheck:
    """Create a check that fails on each row where ``rule`` is false, like a CHECK constraint."""
    return RowCheck(table, column, name, lambda value: ~rule(value))


def unique(table: str, column: str) -> Check:
    """Create a check that reports each duplicated value and its ``occurrences``."""

    def find_duplicates(resolver: TableResolver) -> DataFrame:
        non_null_df = resolver(table).where(col(column).isNotNull())
        if _is_large_id_column(non_null_df, column):
            duplicate_blocks = bitmaps.blocks_with_repeats(non_null_df, column)
            non_null_df = bitmaps.prefilter_by_blocks(
                non_null_df, duplicate_blocks, column
            )
        return _count_by_value(spread(non_null_df, column), column).where(
            "occurrences > 1"
        )

    return QueryCheck(table, column, "unique", find_duplicates)


def accepted_values(table: str, column: str, values: Sequence[object]) -> Check:
    """Create a check that reports each distinct value not in ``values`` and its ``occurrences``."""
    return ValueCheck(
        table, column, "accepted_values", lambda value: ~value.isin(*values)
    )


def relationships(
    table: str,
    column: str,
    parent: str,
    parent_column: str | None = None,
    name: str = "relationships",
) -> Check:
    """Create a referential integrity check that fails on each row with no match in ``parent``."""
    return ForeignKeyCheck(table, column, name, parent, parent_column or column)


def _is_large_id_column(df: DataFrame, column: str) -> bool:
    return bitmaps.is_integer_key(df, column) and not is_small(df)


def _is_large_string_column(df: DataFrame, column: str) -> bool:
    return (column, "string") in df.dtypes and not is_small(df)


def _count_by_value(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(count("*").alias("occurrences"))


def find_failing_rows(
    df: DataFrame, checks: Mapping[object, RowCheck], label: str
) -> DataFrame:
    """Return each row once per check it fails, with the check's key in the ``label`` column.

    All checks share one scan, and Parquet statistics let Spark skip data that cannot fail.
    """
    conditions = {key: check.condition() for key, check in checks.items()}
    failed_keys = array(
        *[when(condition, key) for key, condition in conditions.items()]
    )
    failing_df = df.where(any_of(conditions.values())).withColumn(
        label, explode(failed_keys)
    )
    return failing_df.where(col(label).isNotNull())


def _count_failures_by_check(
    df: DataFrame, checks: Mapping[int, RowCheck]
) -> DataFrame:
    """Return partial ``failures`` counts by ``_check`` ID, using a single scan of the table."""
    value_exprs = [
        when(col("_check") == check_id, col(check.column).cast("string"))
        for check_id, check in checks.items()
        if isinstance(check, ValueCheck)
    ]
    failing_df = find_failing_rows(df, checks, "_check")
    if not value_exprs:
        return failing_df.selectExpr("_check", "1L failures")
    counts = failing_df.groupBy(
        "_check", coalesce(*value_exprs).alias("_value")
    ).count()
    return counts.selectExpr("_check", "if(_value IS NULL, count, 1) failures")


def run_checks(
    spark: SparkSession, resolver: TableResolver, checks: Sequence[Check]
) -> DataFrame:
    """Return a report with one row per check.

    The columns are ``table_name``, ``column_name``, ``check_name``, ``failures`` and ``passed``.
    All checks form one query, so scans run in parallel and a failed check does not stop the rest.
    """
    resolver = functools.cache(resolver)
    row_checks: dict[str, dict[int, RowCheck]] = defaultdict(dict)
    count_dfs = [
        spark.range(len(checks), numPartitions=1).selectExpr("id _check", "0L failures")
    ]
    for check_id, check in enumerate(checks):
        if isinstance(check, RowCheck):
            row_checks[check.table][check_id] = check
        else:
            count_dfs.append(
                check.tally(resolver).selectExpr(f"{check_id} _check", "failures")
            )
    count_dfs += [
        _count_failures_by_check(resolver(table), checks_by_id)
        for table, checks_by_id in row_checks.items()
    ]

    labels = summary_table(
        spark,
        [
            (check_id, check.table, check.column, check.name)
            for check_id, check in enumerate(checks)
        ],
        "_check long, table_name string, column_name string, check_name string",
    )
    totals = (
        union_all(count_dfs).groupBy("_check").agg(F.sum("failures").alias("failures"))
    )
    return (
        labels.join(totals, "_check")
        .drop("_check")
        .withColumn("passed", col("failures") == 0)
    )
