"""Exact top-k search by integer inner product."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from martsmith.llm.sorted_access import top_k_rows

_RESULTS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    all_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    queries_per_block: int = 4096,
    rows_per_block: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``, and are hash-partitioned into blocks by
    id. Each task searches one candidate block for one query block, so neither side is broadcast
    and duplicate vectors do not cause skew. The per-block results are then ranked globally.

    A query never matches its own id, and ties go to the smaller id. Rows with a null id, vector or
    component are ignored. Short vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Scores are clamped to the signed 64-bit range.
    """
    num_query_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    num_row_blocks = max(1, math.ceil(candidates.count() / rows_per_block))
    query_tiles_df = _replicate_to_tiles(
        queries, "query_block", num_query_blocks, "row_block", num_row_blocks
    )
    candidate_tiles_df = _replicate_to_tiles(
        candidates, "row_block", num_row_blocks, "query_block", num_query_blocks
    )

    def search(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return (
            _search_tile(query_block, row_block, k)
            if len(query_block) and len(row_block)
            else _RESULTS_SCHEMA.empty_table()
        )

    tile_keys = ("query_block", "row_block")
    matches_df = (
        query_tiles_df.groupBy(*tile_keys)
        .cogroup(candidate_tiles_df.groupBy(*tile_keys))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = matches_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.where(col("rank") <= k)


def _replicate_to_tiles(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Assign each vector to a block by id and replicate it for every block of the other side.

    Rows are deduplicated by id first, so a hot id cannot skew its block.
    """
    valid_df = df.where(col("vec_id").isNotNull() & forall("vector", isnotnull))
    deduplicated_df = valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return deduplicated_df.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("vector").cast("array<long>").alias("vector"),
        pmod(F.hash("vec_id"), lit(num_blocks)).alias(block_col),
        explode(sequence(lit(0), lit(num_other_blocks - 1))).alias(other_block_col),
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    width = max(
        1,
        *(
            pc.max(pc.list_value_length(t["vector"])).as_py()
            for t in (queries, candidates)
        ),
    )
    query_ids, query_matrix = _to_padded_matrix(queries, width)
    candidate_ids, candidate_matrix = _to_padded_matrix(candidates, width)
    non_self_mask = query_ids[:, None] != candidate_ids
    matches = [
        (query_ids[query], candidate_ids[row], min(max(score, -(2**63)), 2**63 - 1))
        for query, row, score in top_k_rows(
            query_matrix, candidate_matrix, non_self_mask, k
        )
    ]
    return pa.table(
        list(np.array(matches, np.int64).reshape(-1, 3).T), schema=_RESULTS_SCHEMA
    )


def _to_padded_matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and a matrix of their vectors zero-padded to ``width``."""
    ids = table["vec_id"].to_numpy()
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(ids), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    order = np.argsort(ids)
    return ids[order], matrix[order]
