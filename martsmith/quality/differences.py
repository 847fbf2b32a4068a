"""Row-level source-to-target reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count_if, lit, struct, when

from martsmith.functions.columns import Names, names
from martsmith.functions.money import TOTAL_TYPE, sum_amount


def diff_by_key(
    source: DataFrame, target: DataFrame, key: Names, columns: Sequence[str]
) -> DataFrame:
    """Return the keys where ``source`` and ``target`` differ. Both must be unique on ``key``.

    ``finding`` is ``missing`` (source only), ``surplus`` (target only) or ``stale``, in which case
    ``stale_columns`` lists the columns that differ. Comparisons are null-safe.
    """
    key = names(key)
    expected = source.select(*key, struct(*columns).alias("_source"))
    actual = target.select(*key, struct(*columns).alias("_target"))
    source_row = col("_source")
    target_row = col("_target")
    unmatched_status = when(target_row.isNull(), "missing").when(
        source_row.isNull(), "surplus"
    )
    diff_exprs = [
        when(~source_row[name].eqNullSafe(target_row[name]), name) for name in columns
    ]
    return (
        expected.join(actual, key, "full")
        .where(~source_row.eqNullSafe(target_row))
        .select(
            *key,
            unmatched_status.otherwise("stale").alias("finding"),
            when(unmatched_status.isNull(), concat_ws(",", *diff_exprs)).alias(
                "stale_columns"
            ),
        )
    )


def key_coverage(
    source: DataFrame, target: DataFrame, key: str, amount_col: str | None = None
) -> DataFrame:
    """Compare source and target row counts and ``amount_col`` totals per key, in one shuffle.

    ``finding`` is ``missing`` for source-only keys and ``extra`` for target-only keys.
    ``repeated`` flags keys that are duplicated in the target.
    """
    amount = (col(amount_col) if amount_col else lit(None).cast(TOTAL_TYPE)).alias(
        "amount"
    )
    in_target = col("in_target")
    combined_df = source.select(key, amount, lit(False).alias("in_target")).unionByName(
        target.select(key, amount, lit(True).alias("in_target"))
    )
    finding = when(col("target_rows") == 0, "missing").when(
        col("source_rows") == 0, "extra"
    )
    return (
        combined_df.groupBy(key)
        .agg(
            count_if(~in_target).alias("source_rows"),
            count_if(in_target).alias("target_rows"),
            sum_amount(when(~in_target, col("amount"))).alias("source_amount"),
            sum_amount(when(in_target, col("amount"))).alias("target_amount"),
        )
        .withColumns({"finding": finding, "repeated": col("target_rows") > 1})
    )
