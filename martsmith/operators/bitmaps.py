"""Exact sets of integer ids, stored as one bitmap per block of 64 consecutive ids.

Bitmaps are aggregated map-side, so sequential ids are shuffled 64 per row. Sparse ids give the
same results but take one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    lit,
    shiftright,
    zeroifnull,
)

from martsmith.operators.joins import prefilter_by_keys

_BLOCK, _BITMAP = "_id_block", "_id_bitmap"


def is_integer_key(df: DataFrame, key: str) -> bool:
    """Return whether ``key`` is an integer column, as the other functions here require."""
    return dict(df.dtypes).get(key) in ("int", "bigint")


def build_id_bitmaps(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return each block's bitmap and ``aggregates``. Null keys form a block with no ids."""
    bit_index = col(key).bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    return df.groupBy(_block(key)).agg(bit_or(bit_mask).alias(_BITMAP), *aggregates)


def bitmap_cardinality() -> Column:
    """Return the number of distinct ids in a row from :func:`build_id_bitmaps`."""
    return zeroifnull(bit_count(_BITMAP))


def blocks_with_repeats(df: DataFrame, key: str) -> DataFrame:
    """Return the blocks that contain duplicate ids."""
    return build_id_bitmaps(df, key, count(key).alias("_rows")).where(
        col("_rows") > bitmap_cardinality()
    )


def blocks_with_orphans(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return the blocks in which ``child_df`` has an id that is missing from ``parent_df``."""
    parent_bitmaps = build_id_bitmaps(parent_df, key).withColumnRenamed(
        _BITMAP, "_known"
    )
    orphan_bits = col(_BITMAP).bitwiseAND(bitwise_not(zeroifnull("_known")))
    return (
        build_id_bitmaps(child_df, key)
        .join(parent_bitmaps, _BLOCK, "left")
        .where(orphan_bits != 0)
    )


def prefilter_by_blocks(df: DataFrame, blocks: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` to the rows in ``blocks`` without shuffling it.

    False positives are possible, but each block is kept or dropped as a whole.
    """
    return prefilter_by_keys(df.select("*", _block(key)), blocks, _BLOCK).drop(_BLOCK)


def _block(key: str) -> Column:
    return shiftright(col(key).cast("long"), 6).alias(_BLOCK)
