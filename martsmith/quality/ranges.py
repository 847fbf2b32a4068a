"""Validity range checks for SCD Type 2 history tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from martsmith.operators.timeline import Timeline
from martsmith.quality.checks import Check, QueryCheck


def valid_scd_ranges(table: str, key: str) -> Check:
    """Create a check that fails on each version returned by :func:`find_range_violations`."""
    return QueryCheck(
        table,
        key,
        "ranges",
        lambda resolver: find_range_violations(resolver(table), key),
    )


def find_range_violations(
    history: DataFrame, key: str, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Return versions with invalid ranges, with a ``finding`` of ``empty``, ``overlap`` or ``gap``.

    A version is empty if ``valid_to <= valid_from``, and is then excluded from gap and overlap
    detection. Other versions are compared with ``covered_until``: the maximum ``valid_to`` of the
    key's earlier versions, or null if any of them is open-ended.
    """
    start = col("valid_from")
    end = col("valid_to")
    is_empty = coalesce(end <= start, lit(False))
    end_bound = when(
        ~is_empty, struct(end.isNull().alias("endless"), end.alias("until"))
    )
    versions = history.select(*tiebreakers, key, start, end)
    timeline = Timeline.of(versions, key, ["valid_from", *tiebreakers])

    max_prior_end = col("_reach")
    finding = (
        when(is_empty, "empty")
        .when(max_prior_end["endless"] | (max_prior_end["until"] > start), "overlap")
        .when(max_prior_end["until"] < start, "gap")
    )
    covered_until = when(~is_empty, max_prior_end["until"]).alias("covered_until")
    return (
        timeline.with_earlier_max("_reach", end_bound)
        .rows()
        .select(*tiebreakers, key, start, finding.alias("finding"), covered_until)
        .where(col("finding").isNotNull())
    )
