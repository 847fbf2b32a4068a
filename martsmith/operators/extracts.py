"""Timestamped full extracts of a source table."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martsmith.functions.dates import timestamp_ntz_literal
from martsmith.scratch import ScratchDirectory
from martsmith.sources.table import CommitMetadata, Table

log = logging.getLogger(__name__)

EXTRACTED_AT = "extracted_at"

_LOADED_THROUGH = "loaded_through"


@dataclass(frozen=True)
class Extracts:
    """One or more extracts, held as ``rows`` tagged with ``extracted_at`` and sorted ``times``.

    Keys are unique within an extract, so windows partitioned by key are not skewed.
    """

    rows: DataFrame
    times: tuple[datetime, ...]

    @classmethod
    def single(cls, source: DataFrame, run_time: datetime) -> Extracts:
        """Create one extract from the current source table, timestamped with ``run_time``."""
        return cls(
            source.withColumn(EXTRACTED_AT, timestamp_ntz_literal(run_time)),
            (run_time,),
        )

    @classmethod
    def archive(cls, df: DataFrame) -> Extracts:
        """Read historical extracts from an archive table.

        An empty archive is treated as one empty extract, so loading it still creates a table.
        """
        times = sorted(row[0] for row in df.select(EXTRACTED_AT).distinct().collect())
        return cls(df, tuple(times or [datetime.min]))

    def before(self, cutoff: datetime) -> Extracts:
        """Return the extracts taken before ``cutoff``, or one empty extract if there are none."""
        times = tuple(time for time in self.times if time < cutoff) or (datetime.min,)
        return Extracts(
            self.rows.where(col(EXTRACTED_AT) < timestamp_ntz_literal(cutoff)), times
        )

    def followed_by(self, later: Extracts) -> Extracts:
        """Return the extracts taken before ``later`` starts, unioned with ``later``."""
        start = later.times[0]
        combined_df = self.before(start).rows.unionByName(later.rows)
        return Extracts(
            combined_df, (*[time for time in self.times if time < start], *later.times)
        )

    def last(self) -> Extracts:
        """Return only the latest extract."""
        return self._only(self.times[-1:])

    def one_by_one(self, table: Table) -> Iterator[Extracts]:
        """Yield the extracts not yet loaded into ``table``, in chronological order.

        Load each extract before requesting the next. The data is first staged with one partition
        per extract, so each load scans only its own partition.
        """
        pending = self.new_to(table)
        if pending is None:
            return
        with ScratchDirectory(table.spark, "extracts") as scratch:
            tagged_df = pending.rows.withColumn("run", col(EXTRACTED_AT).cast("string"))
            staged_df = scratch.written(tagged_df, "run")
            for time in pending.times:
                partition_filter = col("run") == timestamp_ntz_literal(time).cast(
                    "string"
                )
                yield Extracts(staged_df.where(partition_filter).drop("run"), (time,))

    def new_to(self, table: Table) -> Extracts | None:
        """Return the extracts newer than the last one loaded into ``table``, or None."""
        last_loaded = loaded_through(table)
        times = tuple(
            time for time in self.times if last_loaded is None or time > last_loaded
        )
        if not times:
            log.info("%s is loaded through %s already", table.path, last_loaded)
            return None
        return self._only(times)

    def notes(self) -> CommitMetadata:
        """Return the commit metadata that marks these extracts as loaded, so reruns skip them."""
        return {_LOADED_THROUGH: self.times[-1].isoformat()}

    def _only(self, times: tuple[datetime, ...]) -> Extracts:
        in_range = col(EXTRACTED_AT).between(
            timestamp_ntz_literal(times[0]), timestamp_ntz_literal(times[-1])
        )
        return Extracts(self.rows.where(in_range), times)


def loaded_through(table: Table) -> datetime | None:
    """Return the timestamp of the last extract loaded into ``table``, if any."""
    last_loaded = table.notes().get(_LOADED_THROUGH)
    return datetime.fromisoformat(last_loaded) if last_loaded else None
