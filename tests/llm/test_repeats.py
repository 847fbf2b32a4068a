"""Tests for Burrows-Wheeler transform merging and substring deduplication against brute force."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martsmith.llm.bwt import BurrowsWheelerTransform, find_repeated_substrings, merge
from martsmith.llm.repeats import SubstringDeduplicator
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs,
    replace_random_words,
    generate_prose,
    brute_force_repeats,
)
from tests.support import get_physical_plan

STRINGS = st.lists(
    st.lists(st.sampled_from(b"ab\x00\xff"), max_size=25).map(bytes), min_size=1
)


@settings(deadline=None)
@given(st.lists(STRINGS, min_size=1, max_size=4))
def test_merged_shards_match_global_bwt_and_lcp_array(shards):
    strings = [string for shard in shards for string in shard]
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    pairs = [(suffixes[a], suffixes[b]) for a, b in zip(suffix_array, suffix_array[1:])]

    merged, lcp = merge(
        [BurrowsWheelerTransform.of(shard) for shard in shards], depth=30
    )

    assert merged.suffixes.tolist() == suffix_array
    assert merged.before.tolist() == BurrowsWheelerTransform.of(strings).before.tolist()
    assert lcp.tolist() == [0, *(len(os.path.commonprefix(pair)) for pair in pairs)]


@settings(deadline=None)
@given(STRINGS, st.integers(1, 9))
def test_finds_all_occurrences_after_the_first(strings, length):
    positions = [
        (n, start)
        for n, string in enumerate(strings)
        for start in range(len(string) - length + 1)
    ]
    windows = [strings[n][start : start + length] for n, start in positions]
    expected = [
        position for i, position in enumerate(positions) if windows[i] in windows[:i]
    ]
    assert (
        list(zip(*find_repeated_substrings(strings, length, shard_bytes=20)))
        == expected
    )


def corpus():
    passage = generate_prose("passage", 60)
    line = generate_prose("line", 13)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        replace_random_words(passage, 1, 2),
        "é" * 200,
        "a" * 100,
        "a" * 101,
    ]
    texts += [
        f"{generate_prose(n, n)} {passage} {generate_prose(-n, 20)}"
        for n in range(1, 12)
    ]
    texts += [
        f"{generate_prose(n % 7, 9)}\n{line}\n{generate_prose(n + 99, 30)}"
        for n in range(40)
    ]
    texts += [EDGE_CASE_TEXTS[-1][5_000:45_000], passage[:150], passage[150:]]
    return [(7 * index % 101 - 50, text) for index, text in enumerate(texts)]


@pytest.mark.parametrize(
    "remover",
    [
        SubstringDeduplicator(),
        SubstringDeduplicator(crowded=3, block_bytes=9_000),
        SubstringDeduplicator(length=7),
    ],
    ids=["defaults", "crowded anchors in many blocks", "short windows"],
)
def test_substring_dedup_matches_brute_force(remover):
    rows = remover.find(make_docs(corpus())).collect()
    actual = {
        row.doc_id: ([tuple(span) for span in row.spans], row.kept) for row in rows
    }
    assert actual == brute_force_repeats(corpus(), remover.length)


def test_matches_do_not_cross_document_boundaries():
    first = generate_prose(1, 30)[:70]
    second = generate_prose(2, 30)[:70]
    result = SubstringDeduplicator().find(
        make_docs([(1, first), (2, second), (3, first + second)])
    )
    assert [row.spans for row in result.collect()] == [[], [], []]


def test_preserves_valid_utf8_and_schema():
    shared = "x" + generate_prose(3, 40, "abc") + "x"
    docs = make_docs(
        [(1, f"Ā{shared}é"), (2, f"À{shared}è!"), (3, shared), (4, None), (5, "")]
    )
    deduped = SubstringDeduplicator().remove(docs)
    assert deduped.dtypes == docs.dtypes
    texts = {row.doc_id: row.text for row in deduped.collect()}
    assert texts == {1: f"Ā{shared}é", 2: "Àè!", 4: None, 5: ""}


def test_deduplicates_rows_with_null_ids_ordered_last():
    text = generate_prose(4, 40)
    deduped = SubstringDeduplicator().remove(
        make_docs([(None, text), (9, text), (9, text), (None, "own")])
    )
    assert sorted((row.text, row.doc_id) for row in deduped.collect()) == sorted(
        [(text, 9), ("own", None)]
    )


def test_handles_empty_corpus():
    assert SubstringDeduplicator().find(make_docs([])).collect() == []


def test_all_three_passes_reuse_one_text_shuffle(spark, data_dir):
    result = SubstringDeduplicator().find(
        spark.read.parquet(str(data_dir / "sf0.001/documents.parquet"))
    )
    result.collect()
    assert (
        get_physical_plan(result).split("== Initial Plan ==")[0].count("FileScan") == 1
    )
