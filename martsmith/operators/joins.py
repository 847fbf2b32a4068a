"""Skew-tolerant many-to-one joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from martsmith.functions.columns import Names, names
from martsmith.functions.dates import timestamp_ntz_literal, seconds_between
from martsmith.operators.sizing import is_small, spread

_EPOCH = datetime(1970, 1, 1)

# Maximum 64-bit words in the ``split_by_key_filter`` Bloom filter, regardless of the key count.
SIEVE_WORDS = 1 << 19
# Types for which equal values have equal hashes.
_HASHED_TYPES = ("int", "bigint", "date", "string", "timestamp_ntz")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Names,
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to ``lookup_df``, which has few rows per key.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution splits
    skewed partitions across tasks, but only if each side is shuffled solely for this join. An
    aggregation on the join key just before or after the join would share its shuffle and pin a hot
    key to one task. Using ``<=>`` prevents this by giving the join its own partitioning
    expressions. Null keys still never match.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``where`` adds a join condition.
    """
    aliases = {name: f"_other_{name}" for name in names(on)}
    non_null_df = lookup_df.where(
        " AND ".join(f"`{name}` IS NOT NULL" for name in aliases)
    )
    keys_match = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    condition = keys_match if where is None else keys_match & where
    return rows.join(non_null_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_dimensions(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Join ``facts`` to each dimension on its foreign key, in the given order.

    Each foreign key must be null or exist in its dimension. Hash keys make up most of a fact
    table's size, so a large one is joined on a 64-bit hash of each string key, and the original key
    is restored from the dimension. A dimension with a hash collision is joined on the key itself.
    """
    join_keys = {key: key for key in dimensions}
    is_large = not is_small(facts)
    for key, dimension in dimensions.items():
        if (
            is_large
            and (key, "string") in facts.dtypes
            and _codes_are_unique(dimension, key)
        ):
            join_keys[key] = f"_{key}_code"
            facts = facts.withColumn(join_keys[key], _code(key)).drop(key)
    for key, dimension in dimensions.items():
        lookup_df = (
            dimension
            if join_keys[key] == key
            else dimension.withColumn(join_keys[key], _code(key))
        )
        facts = lookup_join(facts, lookup_df, join_keys[key])
    return facts.drop(*set(join_keys.values()) - set(dimensions))


def _code(key: str) -> Column:
    return when(isnotnull(key), xxhash64(key))


def _codes_are_unique(dimension: DataFrame, key: str) -> bool:
    hashes = spread(dimension.select(_code(key).alias("_code")).dropna(), "_code")
    return hashes.groupBy("_code").count().where("count > 1").isEmpty()


def needed_by(dimension: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large ``dimension``, with few rows per ``key``, to the keys in ``batch``.

    Joining a small batch to a large dimension would shuffle the dimension. Filtering it first lets
    Spark broadcast the batch's keys, if there are few enough, and filter during the scan. This uses
    a plain join because consecutive lookup joins on the same key would share a shuffle.
    """
    return dimension.join(batch.select(key).distinct(), key, "left_semi")


def split_by_key_filter(
    rows: DataFrame, other: DataFrame, on: Names
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for the keys in ``other``.

    A broadcast single-hash Bloom filter avoids shuffling ``rows``. The first result contains all
    matches plus some false positives, so it still needs an exact join, which shuffles only that
    subset. The split depends only on each row's key, so a table can be filtered in chunks.
    """
    shared_dtypes = set(rows.dtypes) & set(other.dtypes)
    hash_columns = [
        name
        for name in names(on)
        if any((name, dtype) in shared_dtypes for dtype in _HASHED_TYPES)
    ]
    key_hash = xxhash64(lit(0), *hash_columns)
    word_index = pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined.where(might_match).drop(*bloom_filter.columns), joined.where(
        ~might_match
    ).drop(*bloom_filter.columns)


def prefilter_by_keys(rows: DataFrame, other: DataFrame, on: Names) -> DataFrame:
    """Keep the ``rows`` whose key may be in ``other``. Small tables are not worth filtering."""
    return rows if is_small(rows) else split_by_key_filter(rows, other, on)[0]


def semi_join(
    rows: DataFrame, other: DataFrame, on: Names, where: Column | None = None
) -> DataFrame:
    """Return the ``rows`` that match ``other``, prefiltering large tables to reduce the shuffle."""
    return lookup_join(
        prefilter_by_keys(rows, other, on), other, on, "left_semi", where
    )


def flag_outcome_within(
    events: DataFrame,
    outcomes: DataFrame,
    key: Sequence[str],
    *,
    event_time: str,
    outcome_time: str,
    within: timedelta,
    flag: str,
) -> DataFrame:
    """Add ``flag``, true if the key has an outcome in ``[event_time, event_time + within)``.

    Joining events to all their outcomes would be quadratic for a hot key. Instead, time is split
    into buckets of length ``within``, so only two outcomes need checking: the latest in the event's
    bucket and the earliest in the next.
    """

    def time_bucket(time_column: str) -> Column:
        microseconds = (
            seconds_between(timestamp_ntz_literal(_EPOCH), time_column) * 1_000_000
        )
        elapsed = microseconds.cast("long")
        width = within // timedelta(microseconds=1)
        return call_function("div", elapsed - pmod(elapsed, lit(width)), lit(width))

    bucket_offset = col("_ahead")
    boundary_outcomes = (
        outcomes.select(*key, outcome_time, explode(lit([0, 1])).alias("_ahead"))
        .groupBy(*key, (time_bucket(outcome_time) - bucket_offset).alias("_period"))
        .agg(
            F.max(when(bucket_offset == 0, col(outcome_time))).alias("_last"),
            F.min(when(bucket_offset == 1, col(outcome_time))).alias("_next"),
        )
    )
    start = col(event_time)
    has_outcome = (col("_last") >= start) | (col("_next") < start + lit(within))
    joined = lookup_join(
        events.withColumn("_period", time_bucket(event_time)),
        boundary_outcomes,
        [*key, "_period"],
    )
    return joined.select(*events.columns, coalesce(has_outcome, lit(False)).alias(flag))
