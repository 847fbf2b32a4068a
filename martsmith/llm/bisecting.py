"""Binary search in an array column, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when


def with_bucket(
    rows: DataFrame, name: str, value: Column, cuts: Column, most: int
) -> DataFrame:
    """Add ``name``: how many of the ascending ``cuts``, at ``most`` so many, are ``<= value``."""
    rows = rows.withColumn(name, lit(0))
    for power in reversed(range(most.bit_length())):
        further = col(name) + (1 << power)
        reached = get(cuts, further - 1) <= value
        rows = rows.withColumn(name, when(reached, further).otherwise(col(name)))
    return rows
