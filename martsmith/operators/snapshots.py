"""Slowly changing dimensions (SCD Types 0, 1 and 2) maintained from full extracts.

Each loader gives the same result whether extracts are loaded individually or as a backlog. Extracts
that were already loaded are skipped, so reruns are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_first,
    coalesce,
    col,
    format_string,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    raise_error,
    row_number,
    when,
)

from martsmith.functions.columns import any_of
from martsmith.operators.effective import as_of
from martsmith.operators.extracts import EXTRACTED_AT, Extracts, loaded_through
from martsmith.operators.merge import insert_new, upsert
from martsmith.operators.rows import earliest_per_key, latest_per_key
from martsmith.sources.table import PartitionLayout, Table

# Closed versions are immutable. A separate partition lets loads avoid reading or rewriting them.
HISTORY_LAYOUT = PartitionLayout("is_open", "valid_to IS NULL")


@dataclass(frozen=True)
class CheckStrategy:
    """Start a new version at the extract time when a ``tracked`` column changes."""

    tracked: Sequence[str]

    def start(self) -> Column:
        """Return the ``valid_from`` expression for a new version."""
        return col(EXTRACTED_AT)

    def opens(self, window: WindowSpec) -> Column:
        """Return a condition that is true when a row starts a new version."""
        # Compare columns individually: a struct would be built before the shuffle and duplicate them.
        changed = [
            ~col(name).eqNullSafe(lag(name).over(window)) for name in self.tracked
        ]
        return any_of([row_number().over(window) == 1, *changed])

    def recorded(self, history: DataFrame, run_time: datetime) -> DataFrame:
        """Return the versions valid at ``run_time``, the baseline for validating a rerun."""
        return as_of(history, run_time)


@dataclass(frozen=True)
class TimestampStrategy:
    """Start a new version at the row's ``updated_at`` whenever that timestamp advances."""

    updated_at: str

    def start(self) -> Column:
        """Return the ``valid_from`` expression for a new version."""
        return col(self.updated_at)

    def opens(self, window: WindowSpec) -> Column:
        """Return a condition that is true when a row starts a new version."""
        previous_max = F.max("valid_from").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(col("valid_from") > previous_max, lit(True))

    def recorded(self, history: DataFrame, run_time: datetime) -> DataFrame:
        """Return the open versions, the baseline for validating any rerun."""
        return history.where(col("valid_to").isNull())


@dataclass(frozen=True)
class Snapshot:
    """SCD Type 2 history of ``attributes``. Keys missing from an extract keep their open version."""

    key: str
    attributes: Sequence[str]
    strategy: CheckStrategy | TimestampStrategy

    def run(self, table: Table, source: DataFrame, run_time: datetime) -> None:
        """Compare ``source`` with the stored history, closing and opening versions."""
        self.load(table, Extracts.single(source, run_time))

    def load(self, table: Table, extracts: Extracts) -> None:
        """Update the history in ``table`` in one shuffle. The table must use ``HISTORY_LAYOUT``.

        History cannot be backdated. If no extract is newer than the last run, the latest extract
        must match the stored history for its timestamp, or a ``ValueError`` is raised.
        """
        if table.layout != HISTORY_LAYOUT:
            raise ValueError(f"{table.path} must be opened with HISTORY_LAYOUT")
        pending = extracts.new_to(table)
        if pending is None:
            self._refuse_news(table, extracts.last())
        elif table.exists():
            open_folders = table.folders("true")
            versions = self.versions(pending.rows, table.read_folders(open_folders))
            table.rewrite(open_folders, versions, pending.notes())
        else:
            table.replace(self.versions(pending.rows), pending.notes())

    def versions(
        self, extracted_df: DataFrame, open_versions: DataFrame | None = None
    ) -> DataFrame:
        """Build versions from ``extracted_df``, continuing from ``open_versions`` if given."""
        valid_to = lead("valid_from").over(self._sightings()).alias("valid_to")
        version_starts = self._openings(extracted_df, open_versions)
        return version_starts.select(self.key, *self.attributes, "valid_from", valid_to)

    def _openings(
        self, extracted_df: DataFrame, existing_df: DataFrame | None
    ) -> DataFrame:
        """Return the existing versions plus the extracted rows that start new versions."""
        columns = [self.key, *self.attributes]
        df = extracted_df.select(
            *columns, self.strategy.start().alias("valid_from"), EXTRACTED_AT
        )
        if existing_df is not None:
            df = df.unionByName(
                existing_df.select(*columns, "valid_from"), allowMissingColumns=True
            )
        window = self._sightings()
        starts_version = self._refusing_bad_keys(window).otherwise(
            self.strategy.opens(window)
        )
        return df.withColumn("_opens", starts_version).where("_opens")

    def _refuse_news(self, table: Table, rerun_extract: Extracts) -> None:
        (run_time,) = rerun_extract.times
        version_starts = self._openings(
            rerun_extract.rows, self.strategy.recorded(table.read(), run_time)
        )
        if not version_starts.where(isnotnull(EXTRACTED_AT)).isEmpty():
            raise ValueError(
                f"the source differs from what {table.path} holds for {run_time}; "
                f"give a run time after {loaded_through(table)}"
            )

    def _sightings(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(asc_nulls_first(EXTRACTED_AT))

    def _refusing_bad_keys(self, window: WindowSpec) -> Column:
        is_duplicate = lag(EXTRACTED_AT).over(window) == col(EXTRACTED_AT)
        message = format_string(
            f"{self.key} is null or repeated in an extract: %s", self.key
        )
        return when(col(self.key).isNull() | is_duplicate, raise_error(message))


def retain_first(
    table: Table, extracts: Extracts, key: str, attributes: Sequence[str]
) -> None:
    """Append new keys with their ``first_seen_at``, never updating existing rows (SCD Type 0)."""
    pending = extracts.new_to(table)
    if pending is None:
        return
    batch = pending.rows.select(
        key, *attributes, col(EXTRACTED_AT).alias("first_seen_at")
    )
    if len(pending.times) > 1:
        batch = earliest_per_key(batch, key, ["first_seen_at"])
    insert_new(table, batch, key, notes=pending.notes())


def overwrite_updated(
    table: Table,
    extracts: Extracts,
    key: str,
    attributes: Sequence[str],
    updated_at: str,
) -> None:
    """Upsert the rows updated since the previous load, adding ``loaded_at`` (SCD Type 1).

    Like any timestamp-based polling, this misses deletes and changes that leave ``updated_at``
    unchanged.
    """
    pending = extracts.new_to(table)
    if pending is None:
        return
    batch = get_latest_polled_rows(
        pending, key, attributes, updated_at, since=loaded_through(table)
    )
    upsert(table, batch, key, notes=pending.notes())


def get_latest_polled_rows(
    extracts: Extracts,
    key: str,
    attributes: Sequence[str],
    updated_at: str,
    since: datetime | None = None,
) -> DataFrame:
    """Filter each extract to rows updated since the previous one and return the latest per key."""
    iso_times = [time and time.isoformat() for time in (since, *extracts.times)]
    poll_times = lit(iso_times).cast("array<timestamp_ntz>")
    previous_poll = get(
        poll_times, (array_position(poll_times, col(EXTRACTED_AT)) - 2).cast("int")
    )
    updated_df = extracts.rows.where(
        previous_poll.isNull() | (col(updated_at) > previous_poll)
    )
    df = updated_df.select(
        key, *attributes, updated_at, col(EXTRACTED_AT).alias("loaded_at")
    )
    return latest_per_key(df, key, ["loaded_at"]) if len(extracts.times) > 1 else df
