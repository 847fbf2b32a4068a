"""Views over a version history: transitions and SCD Type 3, 4 and 6 dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, max_by, struct, when

from martsmith.operators.joins import lookup_join
from martsmith.operators.rows import latest_per_key
from martsmith.operators.timeline import Timeline


@dataclass(frozen=True)
class History:
    """Versions of each ``key``, sorted by ``order``: a timestamp followed by a tiebreaker."""

    rows: DataFrame
    key: str
    order: Sequence[str]

    def current(self) -> DataFrame:
        """Return the latest version per key, the current table of an SCD Type 4 dimension."""
        return latest_per_key(self.rows, self.key, self.order)

    def transitions(self, columns: Sequence[str]) -> DataFrame:
        """Return one row per change in ``columns``, with their ``from_`` and ``to_`` values."""
        changes = self._first_rows_and_changes(columns).where(
            col("_before").isNotNull()
        )
        return changes.select(
            self.key,
            *self.order,
            *[col("_before")[name].alias(f"from_{name}") for name in columns],
            *[col(name).alias(f"to_{name}") for name in columns],
        )

    def current_and_previous(self, name: str) -> DataFrame:
        """Return a column's current value, previous value and change time per key (SCD Type 3)."""
        latest_df = latest_per_key(
            self._first_rows_and_changes([name]), self.key, self.order
        )
        previous = col("_before")
        return latest_df.select(
            self.key,
            col(name).alias(f"current_{name}"),
            previous[name].alias(f"previous_{name}"),
            when(previous.isNotNull(), col(self.order[0])).alias("changed_at"),
        )

    def hybrid(self, current: Sequence[str], previous: Sequence[str]) -> DataFrame:
        """Add columns from the key's previous and latest versions to each version (SCD Type 6)."""
        sort_key = struct(*self.order)
        latest_df = self.current().select(
            self.key,
            *[col(name).alias(f"current_{name}") for name in current],
            sort_key.alias("_last"),
        )
        versions = self._timeline(self.rows).with_previous("_before", *previous).rows()
        versions = versions.withColumns(
            {f"previous_{name}": col("_before")[name] for name in previous}
        )
        joined = lookup_join(versions, latest_df, self.key)
        return joined.withColumn("is_current", sort_key == col("_last")).drop(
            "_before", "_last"
        )

    def of_lowest_key(self) -> DataFrame:
        """Return all versions of the minimum key, with a 1-based ``version_no``."""
        min_key = self.rows.agg(F.min(self.key)).scalar()
        versions = self.rows.where(col(self.key) == min_key)
        numbered = self._timeline(versions).with_earlier_count("version_no").rows()
        return numbered.withColumn("version_no", (col("version_no") + 1).cast("int"))

    def _timeline(self, df: DataFrame) -> Timeline:
        return Timeline.of(df, self.key, self.order)

    def _first_rows_and_changes(self, columns: Sequence[str]) -> DataFrame:
        timeline = self._timeline(self.rows.select(self.key, *self.order, *columns))
        lagged_df = timeline.with_previous("_before", *columns).rows()
        return lagged_df.where(~struct(*columns).eqNullSafe(col("_before")))


def reconstruct_history(
    observations: DataFrame, key: str, day: str, value: str
) -> DataFrame:
    """Reconstruct SCD Type 2 history for a ``value`` recorded only on transactions.

    Each day takes its most frequent value, with ties going to the greatest. A new version starts
    when the value differs from the previous day with data, and ``row_count`` is the number of
    observations in that version. Aggregating by day first limits each window partition to one row
    per calendar day.
    """
    daily_values = (
        observations.groupBy(key, day, value)
        .agg(count("*").alias("_rows"))
        .groupBy(key, col(day).alias("valid_from"))
        .agg(
            max_by(value, struct("_rows", value)).alias(value),
            F.sum("_rows").alias("_rows"),
        )
    )
    window = Window.partitionBy(key).orderBy("valid_from")
    has_changed = ~struct(value).eqNullSafe(lag(struct(value)).over(window))
    versions = (
        daily_values.withColumn("_differs", has_changed)
        .withColumn("_version", count_if("_differs").over(window))
        .groupBy(key, "_version", value)
        .agg(F.min("valid_from").alias("valid_from"), F.sum("_rows").alias("row_count"))
    )
    valid_to = lead("valid_from").over(window).alias("valid_to")
    return versions.select(key, "valid_from", valid_to, value, "row_count")
