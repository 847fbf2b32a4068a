"""Utilities for batching and partitioning text so that Python tasks use bounded memory."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from martsmith.scratch import written

BLOCK_BYTES = 8 << 20
_SMALL_BLOCK_BYTES = 256 << 10


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def as_list(values: pa.Array | pa.ChunkedArray) -> list:
    """Convert Arrow bytes, strings or non-null numbers to a list, faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def batch_texts(texts: pa.Array | pa.ChunkedArray, size: int) -> Iterator[list[bytes]]:
    """Yield ``texts`` in order, in batches of about ``size`` bytes.

    Texts are never split, so one larger than ``size`` gets its own batch.
    """
    # Include the Python object overhead of each text, which also caps the empty texts per batch.
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 64, dtype=np.int64)
    start, consumed_bytes = 0, 0
    while start < len(texts):
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, consumed_bytes + size, "right"))
        )
        yield as_list(texts[start:stop])
        start = stop
        consumed_bytes = end_offsets[stop - 1]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_round_robin(
    df: DataFrame, group_column: str, num_groups: int
) -> DataFrame:
    """Assign ``num_groups`` equally sized groups, numbered from 0, to partitions round-robin.

    With so few groups, hash partitioning would overload some partitions and leave others empty.
    """
    return df.repartitionById(min(num_groups, get_shuffle_partitions(df)), group_column)


def with_position_hash(df: DataFrame, output_column: str, seed: int = 0) -> DataFrame:
    """Add a hash of each row's position, which distributes even exact duplicates evenly.

    Row positions within a partition can change on task retry, so the result is materialized. That
    write is the extra cost of using this instead of a hash of column values.
    """
    position_hash = xxhash64(lit(seed), monotonically_increasing_id())
    return written(df.withColumn(output_column, position_hash), "scattered")


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents hash-partitioned into ``count`` blocks that each fit in a task's memory.

    Hashing both id and text evenly distributes duplicate texts and documents from the same source.
    If the duplicates of a single row would exceed the block size, row positions are hashed instead.
    In both cases, block assignment is stable across task retries. All passes over the blocks within
    one query share a single shuffle.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls, docs: DataFrame, size: int = BLOCK_BYTES, num_tasks: int = 1
    ) -> DocumentBlocks:
        """Build blocks of about ``size`` bytes of ``text``, or smaller to occupy ``num_tasks``."""
        content_hash = xxhash64("doc_id", "text")
        row_bytes = octet_length("text") + 64
        bytes_by_hash = docs.groupBy(content_hash).agg(
            F.sum(row_bytes).alias("bytes"),
            (F.sum(row_bytes) - F.max(row_bytes)).alias("repeated"),
        )
        total_bytes, max_duplicate_bytes = (
            bytes_by_hash.agg(F.sum("bytes"), F.max("repeated")).fillna(0).first()
        )
        num_blocks = max(
            1,
            math.ceil(total_bytes / size),
            min(num_tasks, total_bytes // _SMALL_BLOCK_BYTES),
        )
        if max_duplicate_bytes > size:
            hashed_df = with_position_hash(docs, "block")
        else:
            hashed_df = docs.withColumn("block", content_hash)
        return cls(
            hashed_df.withColumn("block", pmod("block", lit(num_blocks)).cast("int")),
            num_blocks,
        )

    def grouped(self, df: DataFrame | None = None, by: str = "block") -> GroupedData:
        """Group the documents by block, or group another ``df`` that uses the same block ids."""
        return repartition_round_robin(
            self.rows if df is None else df, by, self.count
        ).groupBy(by)
