"""Build the calendar dimension and periodic snapshot facts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    element_at,
    explode,
    greatest,
    lag,
    lead,
    lit,
    months_between,
    quarter,
    sequence,
    weekday,
    weekofyear,
    when,
    year,
)

from martsmith.functions.dates import date_key, month_start
from martsmith.functions.money import TOTAL_TYPE, zero_if_null

# English names in calendar order. Hardcoded because formatting a date involves a time zone.
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def date_spine(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Return one ``date_day`` per day in the inclusive range, always including ``first_day``."""
    num_days = max((last_day - first_day).days, 0) + 1
    offset = col("id").cast("int")
    return spark.range(num_days, numPartitions=1).select(
        date_add(lit(first_day), offset).alias("date_day")
    )


def build_calendar(spine: DataFrame) -> DataFrame:
    """Derive the attributes of each ``date_day``. Weeks and weekdays use ISO 8601 (Monday is 1)."""
    day = col("date_day")
    day_of_week = weekday(day) + 1
    return spine.select(
        day,
        date_key(day).alias("date_key"),
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        element_at(lit(MONTH_NAMES), F.month(day)).alias("month_name"),
        weekofyear(day).alias("iso_week"),
        day_of_week.alias("day_of_week"),
        element_at(lit(DAY_NAMES), day_of_week).alias("day_name"),
        (day_of_week >= 6).alias("is_weekend"),
    )


def monthly_snapshot(
    entities: DataFrame,
    activity: DataFrame,
    key: str,
    *,
    at: str,
    flows: Sequence[str],
    balance_change: Column,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Build a periodic snapshot with one row per entity and month, including inactive months.

    ``flows`` are the amount columns of ``activity`` to sum per month. ``balance`` is the running
    total of ``balance_change``, an expression over those sums, since the earliest activity. Only
    months with activity are shuffled; inactive months are filled in by the final step.
    """
    start_month = lit(first_month.replace(day=1))
    end_month = lit(last_month.replace(day=1))
    opening_month = add_months(start_month, -1)
    month = col("_month")

    # Roll all earlier activity into the opening month, so each key has at most one row per month.
    active_months = (
        activity.withColumn("_month", month_start(at))
        .where(month <= end_month)
        .groupBy(key, greatest(month, opening_month).alias("_month"))
        .agg(*[F.sum(name).alias(name) for name in flows])
    )
    sparse_df = entities.join(active_months, key, "left").withColumns(
        {
            "_month": coalesce(month, opening_month),
            **{name: zero_if_null(name, TOTAL_TYPE) for name in flows},
        }
    )

    # Each row spans the months until the key's next row. The first also covers all earlier months.
    key_window = Window.partitionBy(key).orderBy(month)
    span_start = when(lag(month).over(key_window).isNull(), opening_month).otherwise(
        month
    )
    span_end = coalesce(add_months(lead(month).over(key_window), -1), end_month)
    spans = sparse_df.withColumns(
        {
            "_since": span_start,
            "_until": span_end,
            "_balance": F.sum(balance_change).over(key_window),
        }
    )
    month_offsets = sequence(lit(0), months_between("_until", "_since").cast("int"))
    snapshot_month = col("month_start")
    return (
        spans.withColumn("_step", explode(month_offsets))
        .withColumn("month_start", add_months("_since", "_step"))
        .where(snapshot_month >= start_month)
        .select(
            *entities.columns,
            snapshot_month,
            *[
                zero_if_null(
                    when(snapshot_month == month, col(name)), TOTAL_TYPE
                ).alias(name)
                for name in flows
            ],
            zero_if_null(
                when(snapshot_month >= month, col("_balance")), TOTAL_TYPE
            ).alias("balance"),
        )
    )
