"""Tests that token IDs match the reference tokenizer and round-trip through storage and packing."""

import mmap
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martsmith.llm.elias_fano import EliasFano
from martsmith.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_minimum_slack,
    pack_documents,
)
from martsmith.llm.token_files import TokenFile, TokenStore
from martsmith.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, vocabulary_file
from tests.llm.support import EDGE_CASE_TEXTS, make_docs, generate_prose

VOCABULARY = vocabulary_file("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(VOCABULARY)
LOCAL_ENCODER = Encoder(VOCABULARY, end_id=2)
FRAGMENTS = [
    *"aZé×ß漢 \n\t\r.,'!1\x00\x1c\x85\u00a0\u2003\u3000",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def reference_token_ids(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def unpack_ids(ids):
    return np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()


@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_piecewise_encoding_matches_reference_tokenizer(texts):
    encoded = LOCAL_ENCODER.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    assert [ids.tolist() for ids in encoded] == [
        reference_token_ids(text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("martsmith.llm.tokenizing._PORTION_BYTES", 500)
    monkeypatch.setattr("martsmith.llm.tokenizing._REMEMBERED_BYTES", 4000)
    texts = [generate_prose(n % 20, 30, "abc") for n in range(60)]
    encoded = LOCAL_ENCODER.encode(pa.array([text.encode() for text in texts]))
    assert [ids.tolist() for ids in encoded] == [
        reference_token_ids(text) for text in texts
    ]


def test_word_bpe_vocabulary_falls_back_to_whole_text_encoding():
    path = vocabulary_file("word_bpe_49k.json")
    text = "It's  MIXED case, 12."
    (ids,) = Encoder(path, end_id=7).encode(pa.array([text.encode()]))
    assert list(ids) == [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        7,
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1), min_size=1),
    st.integers(1, 150),
)
def test_elias_fano_round_trip(values, copies):
    values = sorted(values * copies)
    buffer = b"pad" + EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    decoded = EliasFano.from_buffer(buffer, 3)
    assert decoded.take(np.arange(len(values))[::-1]).tolist() == values[::-1]
    assert decoded.nbytes == len(buffer) - 3


def test_elias_fano_has_near_optimal_size_and_rejects_invalid_input():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2048, 10_000))
    encoded = EliasFano.encode(offsets)
    assert 8 * encoded.nbytes / len(offsets) < np.log2(1024) + 2.5
    with pytest.raises(IndexError):
        encoded.take([10_000])
    with pytest.raises(ValueError):
        EliasFano.encode(offsets[::-1])


def test_token_ids_over_16_bits_are_stored_as_32_bit():
    token_file = TokenFile(
        TokenFile.build(
            0,
            0,
            [4, 9],
            [np.array([1], TOKEN_ID_DTYPE), np.array([70_000, 2], TOKEN_ID_DTYPE)],
        )
    )
    assert (token_file.header.id_bytes, token_file.document(1).tolist()) == (
        4,
        [70_000, 2],
    )
    with pytest.raises(ValueError):
        TokenFile(b"something else" * 9)


def test_token_store_round_trips_documents_in_sorted_order(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(n, n) for n in range(60))]
    records = [(37 * n % 101, text) for n, text in enumerate(texts)]
    records += [
        (-(2**63), "first"),
        (2**63 - 1, "last"),
        (200, "b"),
        (200, "a"),
        (200, "a"),
    ]
    store = TokenStore(spark, str(tmp_path / "token store"))
    store.write(
        make_docs([*records, (None, "no id")]), Encoder(VOCABULARY, 2), file_tokens=300
    )

    records.sort(key=lambda record: (record[0], record[1] or ""))
    expected = [reference_token_ids(text) for _, text in records]
    rows = store.with_start(store.read()).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in records]
    assert [unpack_ids(row.ids) for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected))
    )

    files = store.manifest().orderBy("first_token").collect()
    assert len(files) > len({file.part for file in files}) > 1
    with open(tmp_path / "token store" / "files" / files[0].name, "rb") as handle:
        mapped_file = TokenFile(mmap.mmap(handle.fileno(), 0, access=mmap.ACCESS_READ))
        assert mapped_file.document(1).tolist() == expected[1]


def test_skewed_doc_id_is_split_across_partitions_in_order(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = sorted(generate_prose(n, 30, "abc") for n in range(80))
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(
        make_docs([(5, text) for text in reversed(texts)]), Encoder(VOCABULARY, 2)
    )
    assert store.manifest().select("part").distinct().count() > 4
    rows = store.with_start(store.read()).orderBy("start").collect()
    assert [unpack_ids(row.ids) for row in rows] == [
        reference_token_ids(text) for text in texts
    ]


@pytest.mark.parametrize("ending", ["''", "id"])
def test_skewed_doc_id_is_split_when_texts_are_identical_or_share_a_prefix(
    spark, tmp_path, settings, ending
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    text_expr = f"concat(repeat('same ', 20), {ending}) AS text"
    docs_df = spark.range(80, numPartitions=8).selectExpr("5L AS doc_id", text_expr)
    store = TokenStore(spark, str(tmp_path / "store")).write(
        docs_df, Encoder(VOCABULARY, 2)
    )
    assert store.manifest().select("part").distinct().count() > 4
    stored_ids = [unpack_ids(row.ids) for row in store.read().collect()]
    assert sorted(stored_ids) == sorted(
        reference_token_ids(row.text) for row in docs_df.collect()
    )


def test_empty_token_store_returns_no_rows(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store")).write(
        make_docs([]), Encoder(VOCABULARY, 2)
    )
    assert store.with_start(store.read()).collect() == []


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_matches_brute_force(lengths, capacity):
    selected = solve_subset_sum(Counter(lengths), capacity)
    sums = (sum(subset) for size in range(10) for subset in combinations(lengths, size))
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)
    assert selected <= Counter(lengths)


def test_minimum_slack_packs_tighter_than_first_fit():
    assert list(pack_minimum_slack([2, 2, 3, 4, 4, 5], 10)) == [[5, 3, 2], [4, 4, 2]]


@pytest.mark.parametrize("block_bytes", [1 << 20, 60_000])
def test_every_token_is_packed_once_with_little_padding(block_bytes):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *(generate_prose(n, n % 90) for n in range(400))])
    )
    chunks_df = pack_documents(
        make_docs(texts.items()), Encoder(VOCABULARY, 2), 256, block_bytes
    )
    rows = chunks_df.collect()
    documents = defaultdict(list)
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.start):
        assert (row.start, row.length) == (
            len(documents[row.doc_id]),
            len(unpack_ids(row.ids)),
        )
        assert row.length == min(256, row.doc_tokens - row.start)
        documents[row.doc_id] += unpack_ids(row.ids)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == len(sequences[row.sequence_id]) <= 256 - row.length
        sequences[row.sequence_id] += unpack_ids(row.ids)

    assert documents == {
        doc_id: reference_token_ids(text) for doc_id, text in texts.items()
    }
    assert sum(map(len, sequences.values())) > 0.99 * 256 * len(sequences)
    padded = {
        sequence_id: ids + [9] * (256 - len(ids))
        for sequence_id, ids in sequences.items()
    }
    assembled = assemble_sequences(chunks_df, 256, pad_id=9).collect()
    assert {row.sequence_id: unpack_ids(row.ids) for row in assembled} == padded


def test_packing_handles_null_ids_duplicates_invalid_utf8_and_empty_input():
    docs_df = make_docs([(None, "a"), (1, "a"), (1, "a")]).select("doc_id", "text")
    # Add a synthetic row whose text is invalid UTF-8.
    docs_df = docs_df.union(docs_df.limit(1).selectExpr("2L", "CAST(X'FF' AS STRING)"))
    packed = pack_documents(docs_df, Encoder(VOCABULARY, 2)).collect()
    assert Counter(row.doc_id for row in packed) == {None: 1, 1: 2, 2: 1}
    assert pack_documents(make_docs([]), Encoder(VOCABULARY, 2)).collect() == []
