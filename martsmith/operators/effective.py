"""Point-in-time lookups against effective-dated history tables.

A history has the columns ``valid_from`` (inclusive) and ``valid_to`` (exclusive; null if open).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    first,
    get,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from martsmith.functions.dates import epoch_day, timestamp_ntz_literal
from martsmith.operators.joins import lookup_join, needed_by
from martsmith.scratch import written

_FIRST_DAY = -(2**31)
_LAST_DAY = 2**31 - 1
_VERSIONS_PER_BLOCK = 32


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return all versions valid at ``timestamp``. Overlaps yield several rows; gaps yield none."""
    as_of_time = timestamp_ntz_literal(timestamp)
    still_valid = col("valid_to").isNull() | (col("valid_to") > as_of_time)
    return history.where((col("valid_from") <= as_of_time) & still_valid)


def known_before(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the history as of just before ``timestamp``, reopening versions closed since."""
    cutoff = timestamp_ntz_literal(timestamp)
    valid_to_at_cutoff = when(col("valid_to") < cutoff, col("valid_to"))
    return history.where(col("valid_from") < cutoff).withColumn(
        "valid_to", valid_to_at_cutoff
    )


@dataclass(frozen=True)
class VersionLookup:
    """A history prepared for effective-dated joins. Build it with :meth:`of`.

    Versions cover whole days, from the date of ``valid_from`` (inclusive) to the date of
    ``valid_to`` (exclusive). If several cover a day, the earliest is used. If none does, the lookup
    falls back to the key's earliest version, so gaps and overlaps never drop or duplicate a fact.
    """

    key: str
    columns: Sequence[str]
    blocks: DataFrame

    @classmethod
    def of(
        cls,
        history: DataFrame,
        key: str,
        columns: Sequence[str],
        tie_break: Sequence[str] = (),
    ) -> VersionLookup:
        """Sort each key's versions by ``valid_from`` and ``tie_break`` into blocks of up to 32.

        A key's blocks cover all dates without overlap, so each fact joins to one block instead of
        every version of its key. Most keys have a single block.
        """
        # Among versions ending on the same day, only the earliest can be selected. Keeping just
        # that one leaves at most one row per key and day, so the window is safe for skewed keys.
        end_day = coalesce(epoch_day("valid_to"), lit(_LAST_DAY)).alias("_end")
        version = struct("valid_from", *tie_break, struct(*columns).alias("_values"))
        candidates = history.groupBy(key, end_day).agg(F.min(version).alias("_version"))

        key_window = Window.partitionBy(key).orderBy("_version")
        running_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        is_last = lead("_end").over(key_window).isNull()
        ranked_df = candidates.select(
            key,
            "_end",
            "_version._values",
            epoch_day("_version.valid_from").alias("_start"),
            row_number().over(key_window).alias("_place"),
            coalesce(F.max("_end").over(preceding_window), lit(_FIRST_DAY)).alias(
                "_from"
            ),
            when(is_last, _LAST_DAY)
            .otherwise(F.max("_end").over(running_window))
            .alias("_until"),
            first("_version._values").over(running_window).alias("_earliest"),
        )
        block_id = ceil(col("_place") / _VERSIONS_PER_BLOCK).alias("_block")
        sorted_versions = sort_array(
            collect_list(struct("_place", "_start", "_end", "_values"))
        )
        blocks = ranked_df.groupBy(key, block_id).agg(
            F.min("_from").alias("_from"),
            F.max("_until").alias("_until"),
            first("_earliest").alias("_earliest"),
            sorted_versions.alias("_versions"),
        )
        return cls(key, columns, blocks.drop("_block"))

    def stored(self) -> VersionLookup:
        """Return a materialized copy of this lookup for reuse across multiple joins."""
        return replace(self, blocks=written(self.blocks, "versions"))

    def needed_by(self, batch: DataFrame) -> VersionLookup:
        """Return this lookup filtered to the keys in a small ``batch``."""
        return replace(self, blocks=needed_by(self.blocks, batch, self.key))

    def attach(
        self, facts: DataFrame, time_column: str, match_column: str | None = None
    ) -> DataFrame:
        """Enrich each fact with ``columns`` from the version effective on its ``time_column`` date.

        A null date uses the earliest version, and a key with no versions yields nulls.
        ``match_column`` records the match type: ``covered``, ``fallback`` or ``none``. Facts go
        through a single join and no aggregation, so streaming DataFrames are supported.
        """
        day = col("_day")
        dated_facts = facts.withColumn(
            "_day", coalesce(epoch_day(time_column), lit(_FIRST_DAY))
        )
        in_block = (day >= col("_from")) & (day < col("_until"))
        joined_df = lookup_join(dated_facts, self.blocks, self.key, where=in_block)

        # Versions are sorted by start date, so if the first unexpired version has not started yet,
        # no version covers the day.
        first_unexpired = get(
            F.filter("_versions", lambda version: version["_end"] > day), 0
        )
        is_covered = col("_candidate._start") <= day
        values = when(is_covered, col("_candidate._values")).otherwise(col("_earliest"))

        lookup_columns = [values[name].alias(name) for name in self.columns]
        if match_column:
            has_versions = col("_earliest").isNotNull()
            match_type = (
                when(is_covered, "covered")
                .when(has_versions, "fallback")
                .otherwise("none")
            )
            lookup_columns.append(match_type.alias(match_column))
        return joined_df.withColumn("_candidate", first_unexpired).select(
            *facts.columns, *lookup_columns
        )
