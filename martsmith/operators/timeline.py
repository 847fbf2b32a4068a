"""Skew-aware window functions over the ordered rows of each key.

A window sends all rows of a key to one task. Non-skewed keys use a plain window, while hot keys
are range-partitioned into consecutive slices. Each slice is windowed independently, then combined
with a carry-over value from the key's other slices, computed from one aggregate row per slice.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from martsmith.functions.columns import ColumnLike, column
from martsmith.scratch import written

# Session config: keys with more rows than this threshold are split into slices.
HOT_KEY_ROWS = "spark.martsmith.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Slices are hash-partitioned across tasks, so several per task are needed to balance the load.
_SLICES_PER_TASK = 4

_SLICE = "_slice"
_CARRY = "_carry"


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``key`` and sorted by ``order``, which must have no ties within a key.

    Create one with :meth:`of`, chain transformations, and get the result from :meth:`rows`.
    """

    key: str
    order: tuple[str, ...]
    ordinary: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[str]) -> Timeline:
        """Create a timeline, counting rows per key and slicing keys too large for one task."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        is_hot = _hot_key_condition(df, key, num_partitions)
        if is_hot is None:
            return cls(key, tuple(order), df)
        hot_df = df.where(is_hot).repartitionByRange(
            _SLICES_PER_TASK * num_partitions, key, *order
        )
        # Range bounds are sampled, so materialize the slices to keep them stable across reads.
        sliced = written(hot_df.withColumn(_SLICE, spark_partition_id()), "hot-keys")
        return cls(key, tuple(order), df.where(~is_hot), sliced)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(_SLICE))

    def where(self, condition: Column) -> Timeline:
        """Filter rows by ``condition``. Subsequent window functions see only the matching rows."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def with_previous(self, name: str, *fields: ColumnLike) -> Timeline:
        """Add the ``fields`` of the preceding row as a struct, null on a key's first row."""
        value = struct(*fields)
        last_value = max_by(value, struct(*self.order))
        return self._with(
            name, value, lambda c, w: lag(c).over(w), last_value, coalesce
        )

    def with_next(self, name: str, *fields: ColumnLike) -> Timeline:
        """Add the ``fields`` of the following row as a struct, null on a key's last row."""
        value = struct(*fields)
        first_value = min_by(value, struct(*self.order))
        return self._with(
            name, value, lambda c, w: lead(c).over(w), first_value, coalesce
        )

    def with_earlier_max(self, name: str, value: ColumnLike) -> Timeline:
        """Add the maximum ``value`` over the key's preceding rows."""
        return self._with(
            name, column(value), _max_of_preceding, F.max(value), greatest
        )

    def with_earlier_count(self, name: str) -> Timeline:
        """Add the count of the key's preceding rows."""
        return self._with(name, lit(1), _sum_of_preceding, count("*"), operator.add)

    def _with(
        self,
        name: str,
        value: Column,
        window_fn: Callable[[Column, WindowSpec], Column],
        slice_agg: Column,
        combine_fn: Callable[[Column, Column], Column],
    ) -> Timeline:
        """Add a column by applying ``window_fn`` within slices and across per-slice aggregates."""
        key_window = Window.partitionBy(self.key)
        ordinary = self.ordinary.withColumn(
            name, window_fn(value, key_window.orderBy(*self.order))
        )
        if self.sliced is None:
            return replace(self, ordinary=ordinary)

        slice_key = struct(self.key, _SLICE).alias("_part")
        carry_df = (
            self.sliced.groupBy(self.key, _SLICE)
            .agg(slice_agg.alias(_CARRY))
            .select(
                slice_key,
                window_fn(col(_CARRY), key_window.orderBy(_SLICE)).alias(_CARRY),
            )
        )
        within_slice = window_fn(
            value, Window.partitionBy("_part").orderBy(*self.order)
        )
        sliced = (
            self.sliced.select("*", slice_key)
            .join(carry_df, "_part")
            .withColumn(name, combine_fn(within_slice, col(_CARRY)))
            .drop("_part", _CARRY)
        )
        return replace(self, ordinary=ordinary, sliced=sliced)


def _hot_key_condition(df: DataFrame, key: str, max_hot_keys: int) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are no hot keys.

    If there are more than ``max_hot_keys`` hot keys, the predicate matches every row.
    """
    max_rows = int(df.sparkSession.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))
    counts = df.groupBy(xxhash64(key).alias("hash")).count()
    hashes = [
        row["hash"]
        for row in counts.where(col("count") > max_rows).take(max_hot_keys + 1)
    ]
    if not hashes:
        return None
    return xxhash64(key).isin(hashes) if len(hashes) <= max_hot_keys else lit(True)


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _max_of_preceding(value: Column, window: WindowSpec) -> Column:
    return F.max(value).over(_preceding_window(window))


def _sum_of_preceding(value: Column, window: WindowSpec) -> Column:
    return coalesce(F.sum(value).over(_preceding_window(window)), lit(0))
