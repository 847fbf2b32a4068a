"""Tests that the Jaccard similarity join finds the same groups as an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest

from martsmith.llm.arrays import mix64
from martsmith.llm.components import components
from martsmith.llm.near_duplicates import NearDuplicates
from martsmith.llm.signatures import SignatureScheme
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs,
    replace_random_words,
    brute_force_duplicate_groups,
    brute_force_similar_pairs,
    generate_prose,
)
from tests.support import row_multiset, make_df


@pytest.mark.parametrize("threshold", [Fraction(n, 100) for n in (50, 75, 90, 100)])
def test_sets_at_threshold_share_signature_after_size_filter(threshold):
    rng = random.Random(0)
    scheme = SignatureScheme(threshold, classes=3)
    for _ in range(400):
        union_size = rng.choice([1, 2, 4, 5, 8, 13, 40, 64, 150])
        tokens = mix64(np.array(rng.sample(range(10**9), union_size), np.uint64))
        weights = [rng.random() ** 3 for _ in range(3)]
        arity = np.sort(rng.choices([1, 2, 3], weights, k=union_size))
        # The worst case is a pair that differs in its prefix tokens.
        positions = rng.choice(
            [list(range(union_size)), rng.sample(range(union_size), union_size)]
        )
        differing = positions[: union_size - scheme.least_overlap(union_size)]
        split = rng.randint(0, len(differing))
        left, right = (
            np.delete(range(union_size), part)
            for part in (differing[:split], differing[split:])
        )

        def get_eligible_signatures(indices, other_indices):
            signatures, max_sizes = scheme.of(
                tokens[indices], arity[indices], len(indices)
            )
            return set(signatures[max_sizes >= len(other_indices)])

        assert get_eligible_signatures(left, right) & get_eligible_signatures(
            right, left
        )


def test_frequent_tokens_appear_only_in_composite_signatures():
    tokens = mix64(np.arange(1, 101, dtype=np.uint64))
    scheme = SignatureScheme(Fraction(3, 4), 3)
    signatures, _ = scheme.of(tokens, np.repeat([1, 2, 3], [10, 45, 45]), 100)
    assert set(signatures) & set(tokens) == set(tokens[:10])
    assert len(signatures) > 26


def corpus():
    base = generate_prose("base", 120)
    template = generate_prose("template", 80)
    chain = generate_prose("chain", 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\x0bWORDS",
        "É one",
        "é one",
        "a b c d e f g",
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i j",
        replace_random_words(EDGE_CASE_TEXTS[-1], 0, 500),
    ]
    texts += [replace_random_words(base, seed, seed % 6) for seed in range(120)]
    texts += [
        f"{template} {generate_prose(seed // 2, 12 + seed % 5)} {seed}"
        for seed in range(80)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    return list(zip(random.Random(0).sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize(
    "join",
    [
        NearDuplicates(),
        NearDuplicates(0.85, 3, class_limits=(2, 20), pivots=1, block_bytes=50_000),
    ],
    ids=["defaults", "mostly combinations, in many blocks and passes"],
)
def test_groups_match_brute_force(join):
    expected = brute_force_duplicate_groups(
        corpus(), round(100 * join.threshold), join.words
    )
    assert row_multiset(join.group(make_docs(corpus()))) == row_multiset(expected)


def test_clusters_and_cluster_pairs_expand_to_all_similar_pairs():
    members, pairs = NearDuplicates(class_limits=(10, 60)).join(make_docs(corpus()))
    clusters = {doc_id: [doc_id] for doc_id, _ in corpus()}
    for doc_id, pivot in members.collect():
        clusters[pivot].append(doc_id)
    intra_cluster = {
        pair for ids in clusters.values() for pair in combinations(sorted(ids), 2)
    }
    inter_cluster = {
        tuple(sorted(pair)): similarity
        for doc_id, pivot, similarity in pairs.collect()
        for pair in product(clusters[doc_id], clusters[pivot])
    }
    expected = brute_force_similar_pairs(corpus())
    assert intra_cluster | set(inter_cluster) == set(expected)
    assert inter_cluster.items() <= expected.items()


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_keeps_lowest_id_per_group_and_preserves_schema(monkeypatch, broadcast_keys):
    monkeypatch.setattr("martsmith.llm.near_duplicates.BROADCAST_KEYS", broadcast_keys)
    text = generate_prose(1, 50)
    docs = make_docs(
        [(5, text), (3, text), (3, text), (None, text), (7, None), (8, None)]
    )
    deduped = NearDuplicates().keep_first(docs)
    assert deduped.dtypes == docs.dtypes
    assert row_multiset(deduped.select("doc_id")) == row_multiset(
        [(3,), (3,), (None,), (7,), (8,)]
    )


def test_handles_empty_corpus():
    assert NearDuplicates().group(make_docs([])).collect() == []


def test_connected_components_merge_across_tasks():
    nodes = random.Random(1).sample(range(40), 40)
    edges = make_df(
        "one long, other long", [*zip(nodes, nodes[1:]), (51, 50), (60, 60)]
    )
    expected = [*((node, 0) for node in range(1, 40)), (51, 50)]
    assert row_multiset(components(edges, links_per_task=15)) == row_multiset(expected)
