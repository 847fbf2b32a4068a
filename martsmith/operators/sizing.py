"""Size estimation and repartitioning to limit the data per task on large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martsmith.functions.columns import Names, names

# Tables up to this size fit in a single task, so large-table optimizations are skipped.
SMALL_SOURCE_BYTES = 32 << 20


def is_small(df: DataFrame) -> bool:
    """Return whether the sources of ``df`` are small. Uses plan statistics, so no job runs."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
    return sum(sizes) <= SMALL_SOURCE_BYTES


def spread(df: DataFrame, key: Names) -> DataFrame:
    """Repartition a large ``df``, with few rows per ``key``, across all shuffle partitions.

    Spark coalesces shuffle partitions by compressed size. IDs compress to a few bytes each, so one
    task could end up grouping or sorting ten million of them. An explicit partition count prevents
    coalescing, including on the other side of a join on ``key``. The downstream aggregation or join
    needs no additional shuffle.
    """
    if is_small(df):
        return df
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *names(key))
