"""Aggregations for semi-additive, non-additive and mixed-grain measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from martsmith.functions.columns import ColumnLike, Names, column, names
from martsmith.operators.rows import union_all

# 2**14 registers give a standard error of 0.8% in at most 16 KB per group.
SKETCH_PRECISION = 14


def deduplicate_to_grain(
    fact: DataFrame, grain: Names, *columns: ColumnLike
) -> DataFrame:
    """Deduplicate ``columns`` repeated across a finer-grained fact to one row per ``grain`` key.

    Call this before summing or averaging such a measure, or it is counted ``row_count`` times.
    """
    return fact.groupBy(*names(grain), *columns).agg(count("*").alias("row_count"))


def weighted_average(value: ColumnLike, weight: ColumnLike) -> Column:
    """Aggregate a non-additive ratio to its weighted mean; null if total weight is zero or null."""
    value, weight = column(value), column(weight)
    total_weight = F.sum(when(value.isNotNull(), weight))
    return try_divide(F.sum(value * weight).cast("double"), total_weight.cast("double"))


def roll_up_balance(
    snapshot: DataFrame,
    by: Sequence[str],
    *,
    period: str,
    balance: str,
    flows: Sequence[str],
) -> DataFrame:
    """Roll up a periodic snapshot whose ``balance`` is additive across entities but not time.

    Returns the summed ``flows``, the ``closing_balance`` of each group's last period, and the
    ``average_balance`` across its periods.
    """
    dtypes = dict(snapshot.dtypes)
    sums = {
        name: F.sum(name).cast(dtypes[name]).alias(name) for name in (*flows, balance)
    }
    return (
        snapshot.groupBy(*by, period)
        .agg(*sums.values())
        .groupBy(*by)
        .agg(
            *[sums[name] for name in flows],
            max_by(balance, period).alias("closing_balance"),
            (F.sum(balance).cast("double") / count("*")).alias("average_balance"),
        )
    )


def drill_across(facts: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Sum the measures of several fact tables, grouped by the conformed columns in ``by``.

    All other columns are measures and default to 0 where their fact table has no rows. The tables
    are unioned rather than joined to avoid fan-out.
    """
    measures = [name for fact in facts for name in fact.columns if name not in by]
    padded = [
        fact.withColumns(
            {name: lit(0) for name in measures if name not in fact.columns}
        )
        for fact in facts
    ]
    return (
        union_all(padded)
        .groupBy(*by)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def distinct_sketch(value: ColumnLike) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch."""
    value = column(value)
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_PRECISION)


def estimate_distinct(
    df: DataFrame, value: str, levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``row_count`` and approximate ``distinct_values`` per level, labelled by ``grain``.

    Distinct counts are not additive, but sketches can be merged. The input is scanned once to build
    sketches at the finest grain, which are then merged for each level.
    """
    columns = list(dict.fromkeys(name for level in levels.values() for name in level))
    base_sketches = df.groupBy(*columns).agg(
        count("*").alias("row_count"), distinct_sketch(value).alias("sketch")
    )
    grouping_sets = [
        struct(
            lit(grain).alias("grain"),
            *[when(lit(name in level), col(name)).alias(name) for name in columns],
        )
        for grain, level in levels.items()
    ]
    return (
        base_sketches.select(inline(array(*grouping_sets)), "row_count", "sketch")
        .groupBy("grain", *columns)
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_values"),
        )
    )
