"""Tests that winnowing finds the same contaminated words as a brute-force sliding-window search."""

import random
import re

import pytest

from martsmith.llm.decontamination import BenchmarkIndex
from tests.llm.support import EDGE_CASE_TEXTS, make_docs, mask_to_spans, generate_prose
from tests.support import row_multiset, make_df

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_search(text, items, window):
    words, matched_ids = split_words(text), set()
    hit_mask = bytearray(len(words))
    for item_id, item in items:
        item = split_words(item)
        width = min(window, len(item))
        ngrams = {
            tuple(item[start : start + width])
            for start in range(len(item) - width + 1)
            if width
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                hit_mask[start : start + width] = b"\x01" * width
                matched_ids.add(item_id)
    return (
        len(words),
        sum(hit_mask),
        mask_to_spans(hit_mask),
        sorted(matched_ids - {None}),
    )


def assert_matches_brute_force(texts, items, window=10, gram=6):
    result = BenchmarkIndex.of(make_df(ITEMS_SCHEMA, items), window, gram).find_in(
        make_docs(enumerate(texts))
    )
    actual = {
        row.doc_id: (
            row.n_words,
            row.n_hit,
            [tuple(span) for span in row.spans],
            row["items"],
        )
        for row in result.collect()
    }
    assert actual == {
        n: brute_force_search(text, items, window) for n, text in enumerate(texts)
    }


def test_detects_full_partial_and_short_item_matches():
    # The benchmark items are synthetic.
    item = generate_prose("item", 40).split()
    items = [
        (1, " ".join(item)),
        (2, "Short, ÉTÉ one"),
        (3, None),
        (4, "?!"),
        (None, "x"),
    ]
    items += [(1, " ".join(item)), (10, " ".join(item[20:32]))]
    texts = [
        *EDGE_CASE_TEXTS,
        "-".join(item).upper(),
        "so SHORT ÉTÉ one; short été one",
    ]
    texts += [
        f"{generate_prose(start, 9)} {' '.join(item[start : start + n])}"
        for start in range(31)
        for n in (9, 10)
    ]
    texts += [" ".join(item[:5]), " ".join(item[5:10])]
    assert_matches_brute_force(texts, items)


@pytest.mark.parametrize(("window", "gram"), [(10, 6), (7, 1)])
def test_handles_hash_ties_from_two_word_vocabulary(window, gram):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(4, 40))) for _ in range(90)]
    assert_matches_brute_force(texts[8:], list(enumerate(texts[:8])), window, gram)


def test_handles_boilerplate_shared_by_items_and_documents():
    phrase = "which of the following statements is not true"
    items = [
        (n, f"{generate_prose(n, 4)} {phrase} {generate_prose(-n, 4)}")
        for n in range(1, 41)
    ]
    texts = [
        f"{generate_prose(100 + n, 4)} {phrase} {generate_prose(200 + n, 4)}"
        for n in range(40)
    ]
    assert_matches_brute_force(
        [*texts, items[7][1], f"{phrase} {generate_prose(-9, 4)}"], items
    )


def test_shared_passage_matches_once_unless_item_ids_are_requested():
    passage = generate_prose("template", 10)
    benchmark = BenchmarkIndex.of(
        make_df(
            ITEMS_SCHEMA, [(n, f"{passage} {generate_prose(n, 5)}") for n in range(50)]
        )
    )
    scanned = benchmark._scan(make_docs([(n, f"page{n} {passage}") for n in range(30)]))
    assert benchmark._matches(scanned).count() == 30
    assert benchmark._matches(scanned, "item_id").count() == 30 * 50


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids():
    docs = make_docs(
        [
            (1, "a leak"),
            (1, "clean"),
            (None, "leak"),
            (None, "fine"),
            (2, None),
            (2, None),
        ]
    )
    clean_docs = BenchmarkIndex.of(
        make_df(ITEMS_SCHEMA, [(1, "leak")])
    ).drop_contaminated(docs)
    assert clean_docs.dtypes == docs.dtypes
    expected = [(1, "clean"), (None, "fine"), (2, None), (2, None)]
    assert row_multiset(clean_docs.select("doc_id", "text")) == row_multiset(expected)


def test_handles_empty_benchmark_or_corpus():
    assert_matches_brute_force(["some words"], [])
    assert_matches_brute_force([], [(1, "some words")])
