"""Normalization into outrigger and bridge tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, posexplode, struct, trim

from martsmith.functions.keys import row_hash


def snowflake(
    dimension: DataFrame, columns: Sequence[str], key: str
) -> tuple[DataFrame, DataFrame]:
    """Move ``columns`` to an outrigger table and return the remaining dimension and the outrigger.

    The two are linked by ``key``, a hash of the moved values, so the split needs no join.
    """
    surrogate_key = row_hash(*columns).alias(key)
    outrigger = dimension.select(*columns).distinct().select(surrogate_key, *columns)
    return dimension.select("*", surrogate_key).drop(*columns), outrigger


def build_bridge_table(
    df: DataFrame, key: str, groups: Mapping[str, Column], value: str
) -> DataFrame:
    """Explode repeating groups (string arrays) into first normal form, one row per element.

    ``slot_no`` is the 1-based position within ``group_name``. Elements are trimmed, and empty ones
    are dropped without renumbering the rest.
    """
    group_structs = [
        struct(lit(name).alias("group_name"), entries.alias("_entries"))
        for name, entries in groups.items()
    ]
    slot_no = (col("_index") + 1).alias("slot_no")
    return (
        df.select(key, inline(array(*group_structs)))
        .select(key, "group_name", posexplode("_entries").alias("_index", "_entry"))
        .select(key, "group_name", slot_no, trim("_entry").alias(value))
        .where(col(value) != "")
    )
