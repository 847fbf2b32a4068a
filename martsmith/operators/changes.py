"""Apply CDC inserts, updates and deletes that may be late, duplicated or out of order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from martsmith.functions.dates import timestamp_ntz_literal, month_key
from martsmith.operators.joins import lookup_join
from martsmith.operators.merge import MergeResult, insert_new, merge, upsert
from martsmith.operators.rows import latest_per_key
from martsmith.operators.timeline import Timeline
from martsmith.sources.table import PartitionLayout, Table

_HISTORY_START = "history_start"
_LOG_LAYOUT = PartitionLayout(
    "change_month", "year(valid_from) * 100 + month(valid_from)"
)


@dataclass(frozen=True)
class ChangeFeed:
    """The schema of a CDC feed. Every operation except ``delete`` carries the full new row."""

    key: str
    attributes: Sequence[str]
    sequence: str = "change_seq"
    changed_at: str = "changed_at"
    operation: str = "op"
    delete: str = "delete"

    def is_deleted(self) -> Column:
        """Return a boolean column that is true for delete operations."""
        return col(self.operation).eqNullSafe(self.delete).alias("is_deleted")


@dataclass(frozen=True)
class Replica:
    """A current-state table that keeps the change with the highest sequence number per key.

    Deleted keys are retained as tombstones so that an older change cannot reinsert them.
    """

    table: Table
    feed: ChangeFeed

    def start_from(self, source_df: DataFrame) -> None:
        """Load the initial snapshot from ``source_df``, unless the replica already exists."""
        if not self.table.exists():
            snapshot_df = source_df.select(self.feed.key, *self.feed.attributes)
            cdc_defaults = {
                "last_change_seq": lit(None).cast("long"),
                "is_deleted": lit(False),
            }
            self.table.replace(snapshot_df.withColumns(cdc_defaults))

    def apply(self, changes: DataFrame) -> MergeResult:
        """Upsert a batch of changes, ignoring any that are not newer than the stored row."""
        feed = self.feed
        sequence = col(feed.sequence).cast("long").alias("last_change_seq")
        updates = changes.select(
            feed.key, *feed.attributes, sequence, feed.is_deleted()
        )
        order_by = ["last_change_seq"]
        return upsert(
            self.table,
            latest_per_key(updates, feed.key, order_by),
            feed.key,
            newer_by=order_by,
        )

    def read(self) -> DataFrame:
        """Return the non-deleted rows with their ``last_change_seq``."""
        return self.table.read(~col("is_deleted")).drop("is_deleted")


@dataclass(frozen=True)
class ChangeHistory:
    """An SCD Type 2 history that orders changes by event time, regardless of arrival order.

    A no-op change can become significant when a late-arriving change precedes it, so all changes
    are retained in ``log``. A batch replays only the keys it affects, each from its earliest change
    in the batch.
    """

    table: Table
    feed: ChangeFeed
    tracked: Sequence[str]

    @staticmethod
    def layout(key: str) -> PartitionLayout:
        """Partition by open or closed status, since only late changes rewrite closed versions."""
        return PartitionLayout(
            "is_open", "valid_to IS NULL", (key, "valid_from"), "range"
        )

    @cached_property
    def log(self) -> Table:
        """The deduplicated log of all changes, stored under the history table's directory."""
        return Table(self.table.spark, f"{self.table.path}/changes", _LOG_LAYOUT)

    def start_from(self, source_df: DataFrame, start: datetime) -> None:
        """Open one version per source row at ``start``, unless the history already exists."""
        if not self.table.exists():
            snapshot_df = source_df.select(self.feed.key, *self.feed.attributes)
            validity = {
                "valid_from": timestamp_ntz_literal(start),
                "valid_to": lit(None).cast("timestamp_ntz"),
            }
            self.table.replace(
                snapshot_df.withColumns(validity), {_HISTORY_START: start.isoformat()}
            )

    def apply(self, changes: DataFrame) -> None:
        """Merge a batch of changes, ignoring any already reflected in the initial snapshot.

        Both writes are idempotent, so an interrupted batch can safely be retried.
        """
        feed = self.feed
        history_start = datetime.fromisoformat(self.table.notes()[_HISTORY_START])
        log_entries = changes.where(
            col(feed.changed_at) > timestamp_ntz_literal(history_start)
        ).select(
            feed.key,
            *feed.attributes,
            col(feed.changed_at).alias("valid_from"),
            feed.is_deleted(),
            feed.sequence,
        )
        insert_new(self.log, log_entries.distinct(), feed.sequence)
        replay_from = log_entries.groupBy(feed.key).agg(
            F.min("valid_from").alias("_since")
        )
        needs_replay = expr("valid_to IS NULL OR valid_to >= _since")
        merge(self.table, replay_from, feed.key, self._replayed, where=needs_replay)

    def _replayed(self, existing_df: DataFrame, replay_from: DataFrame) -> DataFrame:
        """Recompute the versions of each key in ``replay_from``, starting at its ``_since``."""
        key = self.feed.key
        replay_start = col("_since")
        valid_from = col("valid_from")
        base_versions = existing_df.where(valid_from < replay_start).withColumn(
            "is_deleted", lit(False)
        )

        first_month = replay_from.agg(month_key(F.min(replay_start))).collect()[0][0]
        recent_changes = self.log.read(col(_LOG_LAYOUT.partition) >= lit(first_month))
        log_entries = lookup_join(
            recent_changes,
            replay_from,
            key,
            "left_semi",
            where=valid_from >= replay_start,
        )
        latest_changes = latest_per_key(
            log_entries, [key, "valid_from"], [self.feed.sequence]
        )
        states = latest_changes.drop(self.feed.sequence).unionByName(
            base_versions.drop("valid_to", "_since")
        )
        return versions_from_states(states, key, self.tracked)


def versions_from_states(
    states: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Convert states, one per key and ``valid_from``, into SCD Type 2 versions with a ``valid_to``.

    A state marked ``is_deleted`` only closes the previous version. A state whose
    ``tracked_columns`` are unchanged from the previous state is ignored.
    """
    compare_columns = ["is_deleted", *tracked_columns]
    transitions = (
        Timeline.of(states, key, ["valid_from"])
        .with_previous("_before", *compare_columns)
        .where(~struct(*compare_columns).eqNullSafe(col("_before")))
        .with_next("_after", "valid_from")
        .rows()
    )
    return (
        transitions.where(~col("is_deleted"))
        .withColumn("valid_to", col("_after.valid_from"))
        .drop("is_deleted", "_before", "_after")
    )
