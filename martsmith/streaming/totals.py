"""Persisted running totals, updated by applying each micro-batch's deltas exactly once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martsmith.operators.merge import merge
from martsmith.sources.table import Table

_LAST_BATCH = "last_batch"


@dataclass(frozen=True)
class RunningTotals:
    """Running sums grouped by ``by``. A group is deleted when its ``count`` column reaches zero."""

    table: Table
    by: Sequence[str]
    count: str

    def add(self, deltas: DataFrame, batch_id: str) -> None:
        """Merge signed deltas into the totals, unless ``batch_id`` was the last batch applied.

        Call this before updating the state that the deltas were computed from. A replayed batch
        is then either skipped here or recomputed from the same state as the first attempt.
        """
        if self.table.notes().get(_LAST_BATCH) == batch_id:
            return
        merge(
            self.table,
            self._summed(deltas),
            self.by,
            lambda target, source: self._summed(target.unionByName(source)).where(
                col(self.count) != 0
            ),
            {_LAST_BATCH: batch_id},
        )

    def _summed(self, df: DataFrame) -> DataFrame:
        measures = [
            (name, data_type) for name, data_type in df.dtypes if name not in self.by
        ]
        sums = [F.sum(name).cast(data_type).alias(name) for name, data_type in measures]
        return df.groupBy(*self.by).agg(*sums)
