"""Key-based inserts, upserts and merges into stored tables.

A merge looks up the batch's keys in the table's key column and rewrites only the folders containing
changed rows, so the table should be partitioned by key. Unchanged rows in those folders are then
copied without a shuffle. Merges are atomic: an interrupted merge leaves the table intact. A batch
must have one row per key. If the table does not exist, it is created from the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from martsmith.functions.columns import ColumnLike, Names, all_of, any_of, names
from martsmith.functions.dates import timestamp_ntz_literal
from martsmith.operators.joins import lookup_join, semi_join, split_by_key_filter
from martsmith.operators.sizing import is_small
from martsmith.scratch import cached
from martsmith.sources.table import (
    FILE_COLUMN,
    CommitMetadata,
    Transform,
    Table,
    parent_folder,
)

# Types whose min and max values round-trip losslessly through a string cast.
_RANGED_TYPES = ("int", "bigint", "date", "string", "timestamp_ntz")

STORED = "_stored"
_HIGH_WATER_MARK_KEY = "high_water_mark"

# Maximum number of updated keys to broadcast. Above this, a Bloom filter is broadcast instead.
BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class MergeResult:
    """Counts of the rows inserted and updated by a merge."""

    inserted: int = 0
    updated: int = 0


def insert_new(
    table: Table,
    batch: DataFrame,
    key: Names,
    *,
    fixed: Sequence[str] = (),
    notes: CommitMetadata | None = None,
) -> None:
    """Append the rows of ``batch`` whose key is not already in ``table``.

    ``fixed`` lists columns that are immutable for a given key, such as an event time or the
    partition derived from it. Files outside the batch's range for these columns are skipped.
    """
    if not table.exists():
        table.replace(batch, notes)
        return
    with unseen_rows(table, batch, key, fixed) as new_df:
        table.append(new_df, notes)


@contextmanager
def unseen_rows(
    table: Table, batch: DataFrame, key: Names, fixed: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield the rows that :func:`insert_new` would append, for further processing."""
    key = names(key)
    with cached(batch):
        if not table.exists():
            yield batch
            return
        existing_keys = table.scan(
            _build_range_filter(table, batch, key, fixed)
        ).select(*key)
        yield batch.join(existing_keys.join(batch, key, "left_semi"), key, "left_anti")


def upsert(
    table: Table,
    batch: DataFrame,
    key: Names,
    *,
    newer_by: Sequence[ColumnLike] = (),
    notes: CommitMetadata | None = None,
) -> MergeResult:
    """Upsert ``batch`` into ``table`` by ``key``.

    With ``newer_by``, a row replaces the stored one only if it ranks strictly higher by these
    expressions. Batches can then arrive out of order, and replaying one is a no-op.
    """
    with pending_changes(table, batch, key, newer_by) as changes:
        return write_changes(table, changes, key, notes)


@contextmanager
def pending_changes(
    table: Table,
    batch: DataFrame,
    key: Names,
    newer_by: Sequence[ColumnLike] = (),
    stored_columns: Sequence[str] = (),
) -> Iterator[DataFrame]:
    """Yield the rows that :func:`upsert` would write, ready for :func:`write_changes`.

    The ``STORED`` struct holds ``stored_columns`` from the row being replaced, if any.
    """
    key, rank = names(key), struct(*newer_by)
    with cached(batch):
        existing_df = _find_stored_matches(table, batch, key).select(
            *key,
            FILE_COLUMN,
            rank.alias("_rank"),
            struct(*stored_columns).alias(STORED),
        )
        changes = batch.join(existing_df, key, "left")
        if newer_by:
            changes = changes.where(col(FILE_COLUMN).isNull() | (rank > col("_rank")))
        with cached(changes.drop("_rank")) as pending:
            yield pending


def write_changes(
    table: Table, changes: DataFrame, key: Names, notes: CommitMetadata | None = None
) -> MergeResult:
    """Write updated rows from ``table.locate()`` and insert rows whose ``FILE_COLUMN`` is null.

    ``changes`` is read more than once, so it should be cached or materialized.
    """
    key = names(key)
    folder_counts = _count_rows_per_folder(changes)
    inserted = folder_counts.pop(None, 0)
    updated = sum(folder_counts.values())
    if not table.exists():
        table.replace(changes.drop(FILE_COLUMN, STORED), notes)
    elif inserted or updated or notes:
        existing_df = table.read_folders(folder_counts)
        updated_keys = changes.where(isnotnull(FILE_COLUMN)).select(*key)
        output_df = changes.select(*existing_df.columns)
        if updated <= BROADCAST_KEYS:
            broadcast_keys = broadcast(updated_keys)
            table.rewrite(
                folder_counts,
                output_df,
                notes,
                lambda df: df.join(broadcast_keys, key, "left_anti"),
            )
        else:
            candidates, _ = split_by_key_filter(existing_df, updated_keys, key)
            output_df = output_df.unionByName(
                candidates.join(updated_keys, key, "left_anti")
            )
            table.rewrite(
                folder_counts,
                output_df,
                notes,
                lambda df: split_by_key_filter(df, updated_keys, key)[1],
            )
    return MergeResult(inserted, updated)


def merge(
    table: Table,
    batch: DataFrame,
    key: Names,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    notes: CommitMetadata | None = None,
    where: Column | None = None,
) -> None:
    """Replace the stored rows matching the batch's keys with ``combine(matched_rows, batch)``.

    A key can have any number of stored rows before and after the merge. Matched rows are passed to
    ``combine`` with the batch columns that the table does not have. ``where`` can reference the
    same columns, and stored rows that do not satisfy it are left unchanged.
    """
    if not table.exists():
        table.replace(combine(batch.where(lit(False)), batch), notes)
        return
    key = names(key)
    with cached(batch):
        candidates = table.locate(_build_range_filter(table, batch, key))
        batch_keys = batch.select(
            *key, *[name for name in batch.columns if name not in candidates.columns]
        )
        folders = _count_rows_per_folder(semi_join(candidates, batch_keys, key, where))
        existing_df, passthrough_filter = table.read_folders(folders), None
        if not is_small(existing_df):
            existing_df, passthrough_filter = (
                split_by_key_filter(existing_df, batch_keys, key)[0],
                lambda df: split_by_key_filter(df, batch_keys, key)[1],
            )
        merged_df = combine(
            lookup_join(existing_df, batch_keys, key, "inner", where), batch
        )
        unmatched_df = lookup_join(existing_df, batch_keys, key, "left_anti", where)
        table.rewrite(
            folders, unmatched_df.unionByName(merged_df), notes, passthrough_filter
        )


def update_where(
    table: Table, condition: Column, assignments: Mapping[str, Column]
) -> None:
    """Apply ``assignments`` to the rows matching ``condition``, like SQL UPDATE."""
    folders = _count_rows_per_folder(table.locate(condition))
    if not folders:
        return
    df = table.read_folders(folders)
    dtypes = dict(df.dtypes)
    updates = {
        name: when(condition, value.cast(dtypes[name])).otherwise(col(name))
        for name, value in assignments.items()
    }
    table.rewrite(
        folders, table.layout.with_partition(df).withColumns(updates).select(*dtypes)
    )


@dataclass(frozen=True)
class HighWaterMark:
    """The latest timestamp in a table's ``column``, saved in commit metadata to avoid a scan."""

    table: Table
    column: str

    def past(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows newer than the high-water mark."""
        watermark = self.table.notes().get(_HIGH_WATER_MARK_KEY)
        if watermark is None:
            return df
        return df.where(
            col(self.column) > timestamp_ntz_literal(datetime.fromisoformat(watermark))
        )

    def load(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        widen: Transform | None = None,
    ) -> MergeResult:
        """Run a full refresh of the table. For ``widen``, see :meth:`Table.stage`."""
        staged_load = self.table.stage(df, widen)
        count, watermark = self._measure(self.table.read_load(staged_load))
        self.table.publish(
            staged_load, {**(notes or {}), _HIGH_WATER_MARK_KEY: watermark}
        )
        return MergeResult(inserted=count)

    def merge(
        self, batch: DataFrame, key: Names, notes: CommitMetadata | None = None
    ) -> MergeResult:
        """Upsert a batch from :meth:`past` and advance the high-water mark. Skip empty batches."""
        with cached(batch):
            count, watermark = self._measure(batch)
            if not count:
                return MergeResult()
            return upsert(
                self.table,
                batch,
                key,
                notes={**(notes or {}), _HIGH_WATER_MARK_KEY: watermark},
            )

    def _measure(self, df: DataFrame) -> tuple[int, str | None]:
        count, max_timestamp = df.agg(F.count("*"), F.max(self.column)).collect()[0]
        return count, max_timestamp and max_timestamp.isoformat()


def _count_rows_per_folder(df: DataFrame) -> dict[str | None, int]:
    return dict(df.groupBy(parent_folder(FILE_COLUMN)).count().collect())


def _find_stored_matches(table: Table, batch: DataFrame, key: list[str]) -> DataFrame:
    """Return the stored rows matching a key in the cached ``batch``, with ``FILE_COLUMN``."""
    if not table.exists():
        return batch.where(lit(False)).withColumn(FILE_COLUMN, lit(None).cast("string"))
    return semi_join(
        table.locate(_build_range_filter(table, batch, key)), batch.select(*key), key
    )


def _build_range_filter(
    table: Table, batch: DataFrame, key: list[str], fixed: Sequence[str] = ()
) -> Column:
    """Build a scan predicate for ``table`` from the min and max values in the cached ``batch``.

    Computing the bounds also materializes the cache, so Spark has accurate size statistics when
    deciding whether to broadcast the batch's keys.
    """
    df = (
        table.layout.with_partition(batch) if table.layout.partition in fixed else batch
    )
    dtypes = dict(df.dtypes)
    range_columns = [name for name in (*key, *fixed) if dtypes[name] in _RANGED_TYPES]
    null_key_count, *ranges = df.agg(
        count_if(any_of(col(name).isNull() for name in key)),
        *[
            array(F.min(name), F.max(name)).cast("array<string>")
            for name in range_columns
        ],
    ).collect()[0]
    if null_key_count:
        raise ValueError(
            f"{null_key_count} rows for {table.path} have a null in the key {key}"
        )

    conditions = [lit(True)]
    for name, bounds in zip(range_columns, ranges, strict=True):
        in_range = col(name).between(
            *[lit(bound).cast(dtypes[name]) for bound in bounds]
        )
        conditions.append(in_range if name in key else in_range | col(name).isNull())
    return all_of(conditions)
