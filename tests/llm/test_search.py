"""Tests that sorted-access top-k search finds the same neighbours as brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from martsmith.llm import sorted_access
from martsmith.llm.search import quantize, top_inner_products
from tests.support import row_multiset, make_df


def make_vectors(records):
    embeddings = make_df("vec_id long, embedding array<float>", records)
    return embeddings.select(
        "*", quantize("embedding").alias("vector"), lit(0).alias("score")
    )


def brute_force_top_k(vectors, k):
    results = []
    for query_id, query in vectors.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return results


@pytest.mark.parametrize("reach", [1, 100, 2**28, 2**50])
@pytest.mark.parametrize(("count", "width"), [(1, 3), (4, 1), (90, 6)])
def test_pruning_preserves_exact_top_k(reach, count, width):
    matrix = np.random.default_rng(count).integers(-reach, reach + 1, (count, width))
    result = sorted_access.top_k_rows(matrix, matrix, ~np.eye(count, dtype=bool), 5)
    expected = brute_force_top_k(dict(enumerate(matrix.tolist())), 5)
    assert sorted(result) == sorted(
        (query, row, score) for query, _, row, score in expected
    )


def test_stops_early_when_unseen_rows_cannot_reach_top_k(monkeypatch):
    batches, read_lists = [], sorted_access.read_lists

    def spy_read_lists(columns):
        for batch in read_lists(columns):
            batches.append(batch)
            yield batch

    monkeypatch.setattr(sorted_access, "read_lists", spy_read_lists)
    matrix = np.arange(1000)[:, None] * [1, -2]
    result = sorted_access.top_k_rows(
        np.array([[3, -1]]), matrix, np.ones((1, 1000), bool), 2
    )
    assert list(result) == [(0, 999, 4995), (0, 998, 4990)]
    assert len(batches) == 1


def test_blockwise_search_handles_ties_and_duplicate_vectors():
    values = [
        *np.random.default_rng(0).integers(-3, 4, (80, 4)).tolist(),
        *[[3, 3, 0, 0]] * 40,
    ]
    vectors = make_vectors(
        [(n, [x / 256 for x in vector]) for n, vector in enumerate(values)]
    )
    result = top_inner_products(
        vectors, vectors, 5, queries_per_block=50, rows_per_block=16
    )
    assert row_multiset(result) == row_multiset(
        brute_force_top_k(dict(enumerate(values)), 5)
    )


def test_handles_edge_case_vectors_and_empty_inputs():
    invalid = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (None, [1.0]),
    ]
    vectors = make_vectors(
        [*invalid, (5, [-0.001, 1.0]), (6, [0.5]), (6, [0.5]), (6, [0.7]), (7, [])]
    )
    expected = brute_force_top_k({5: [-1, 256], 6: [128], 7: []}, 5)
    assert row_multiset(top_inner_products(vectors, vectors, 5)) == row_multiset(
        expected
    )
    assert top_inner_products(vectors, make_vectors([]), 5).collect() == []
    assert top_inner_products(make_vectors([]), vectors, 5).collect() == []


def test_hot_id_is_deduplicated_to_smallest_vector():
    vectors = make_vectors(
        [(1, [1.0]), (2, [2.0]), *((3, [float(n)]) for n in range(-5, 300))]
    )
    result = top_inner_products(
        vectors, vectors, 5, queries_per_block=200, rows_per_block=200
    )
    assert row_multiset(result) == row_multiset(
        brute_force_top_k({1: [256], 2: [512], 3: [-1280]}, 5)
    )
