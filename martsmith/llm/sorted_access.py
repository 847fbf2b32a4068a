"""Top-k inner product search using no-random-access (NRA) aggregation over sorted lists.

Implements the NRA algorithm of Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for
Middleware" (2001), vectorized over queries. Each dimension has a list of rows sorted by descending
value for positive query weights, and a negated list for negative weights. An unread entry lies
between the last value read and the minimum of its list, which gives a lower and an upper bound on
every row's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_QUERIES_AT_ONCE = 64


def top_k_rows(
    queries: np.ndarray, rows: np.ndarray, eligible: np.ndarray, k: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(query, row, score)`` for each query's top ``k`` rows among ``eligible[query]``.

    Ties go to the lower row index. A query stops scanning once every row outside its top k has an
    upper bound below the k-th lower bound. Only then are the full vectors of its top rows read to
    compute exact scores.
    """
    dtype, sentinel = _select_exact_dtype(queries, rows)
    queries = queries.astype(dtype)
    rows = rows.astype(dtype)
    weights = np.maximum(np.hstack([queries, -queries]), 0)
    candidate_mask = eligible.copy()

    for min_values, max_values, exhausted in read_lists(np.hstack([rows, -rows])):
        active_queries = np.flatnonzero(candidate_mask.any(axis=1))
        for start in range(0, len(active_queries), _QUERIES_AT_ONCE):
            batch = active_queries[start : start + _QUERIES_AT_ONCE]
            active_rows = np.flatnonzero(candidate_mask[batch].any(axis=0))
            batch_mask = candidate_mask[batch][:, active_rows]
            lower_bounds = np.where(
                batch_mask, weights[batch] @ min_values[active_rows].T, sentinel
            )
            kth_index = max(0, len(active_rows) - k)
            threshold = np.partition(lower_bounds, kth_index, axis=1)[:, [kth_index]]
            batch_mask &= weights[batch] @ max_values[active_rows].T >= threshold

            for finished in np.flatnonzero(exhausted | (batch_mask.sum(axis=1) <= k)):
                remaining = np.flatnonzero(batch_mask[finished])
                for row in active_rows[
                    remaining[
                        np.argsort(-lower_bounds[finished, remaining], kind="stable")[
                            :k
                        ]
                    ]
                ]:
                    yield int(batch[finished]), int(row), int(
                        queries[batch[finished]] @ rows[row]
                    )
                batch_mask[finished] = False
            candidate_mask[np.ix_(batch, active_rows)] = batch_mask
        if not candidate_mask.any():
            return


def read_lists(columns: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Scan each column in descending order, in chunks that halve the unread part after the first.

    After each chunk, yield the lower and upper bound of every cell given the entries read so far,
    and whether the lists are exhausted.
    """
    sorted_indices = np.argsort(-columns, axis=0)
    values = np.take_along_axis(columns, sorted_indices, axis=0)
    min_values = np.tile(values[-1], (len(values), 1))
    seen = np.zeros(values.shape, bool)
    offset, depth = 0, max(1, len(values) // 16)
    while offset < len(values):
        np.put_along_axis(
            min_values, sorted_indices[offset:depth], values[offset:depth], axis=0
        )
        np.put_along_axis(seen, sorted_indices[offset:depth], True, axis=0)
        yield min_values, np.where(seen, min_values, values[depth - 1]), depth == len(
            values
        )
        offset = depth
        depth = (depth + len(values) + 1) // 2


def _select_exact_dtype(queries: np.ndarray, rows: np.ndarray) -> tuple[type, int]:
    """Return the fastest dtype that holds every bound exactly, and a sentinel below all bounds."""
    max_abs_score = queries.shape[1]
    for matrix in (queries, rows):
        max_abs_score *= max(1, int(matrix.max()), -int(matrix.min()))
    return (
        np.float64
        if max_abs_score < 2**52
        else np.int64 if max_abs_score < 2**62 else object
    ), -max_abs_score - 1
