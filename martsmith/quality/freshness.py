"""Freshness checks that detect stale sources before they affect downstream consumers."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, when

from martsmith.functions.dates import timestamp_ntz_literal, seconds_between


def evaluate_freshness(
    df: DataFrame,
    loaded_at_col: str,
    check_time: datetime,
    warn_after: timedelta,
    error_after: timedelta,
) -> DataFrame:
    """Return one row with the latest load time (``newest_at``), ``age_seconds`` and ``status``.

    ``status`` is ``pass``, ``warn`` or ``error``. An empty table is reported as ``error``.
    """
    age = floor(seconds_between("newest_at", timestamp_ntz_literal(check_time))).cast(
        "long"
    )
    status = (
        when(age.isNull() | (age > error_after.total_seconds()), "error")
        .when(age > warn_after.total_seconds(), "warn")
        .otherwise("pass")
    )
    latest_df = df.agg(F.max(loaded_at_col).alias("newest_at"))
    return latest_df.select(
        "newest_at", age.alias("age_seconds"), status.alias("status")
    )
