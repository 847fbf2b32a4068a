"""Tests for block sizes and correctness under skew, with one row making up a third of the corpus."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from martsmith.llm.near_duplicates import NearDuplicates
from martsmith.llm.packing import pack_documents
from martsmith.llm.repeats import SubstringDeduplicator
from martsmith.llm.texts import DocumentBlocks
from martsmith.llm.tokenizing import Encoder, vocabulary_file
from tests.llm.support import make_docs, generate_prose
from tests.support import row_multiset

BLOCK_BYTES = 8000
DISTINCT = [(n, generate_prose(n, 30)) for n in range(400)]
HOT_VALUE = DISTINCT[7]


@pytest.mark.parametrize("hot_id", [None, 7])
def test_block_sizes_are_bounded_under_skew(hot_id):
    records = [*DISTINCT, *[(hot_id, HOT_VALUE[1])] * 200]
    blocks = DocumentBlocks.of(make_docs(records), BLOCK_BYTES)
    assert row_multiset(blocks.rows.select("doc_id", "text")) == row_multiset(records)
    sizes = blocks.grouped().agg(F.sum(octet_length("text"))).collect()
    assert max(size for _, size in sizes) < 2 * BLOCK_BYTES


def test_substring_dedup_keeps_one_copy_of_hot_row():
    docs = make_docs([*DISTINCT, *[HOT_VALUE] * 200])
    deduped = SubstringDeduplicator(block_bytes=BLOCK_BYTES).remove(docs)
    assert deduped.dtypes == docs.dtypes
    assert row_multiset(deduped.select("doc_id", "text")) == row_multiset(DISTINCT)


def test_hot_rows_are_grouped_with_matching_document():
    docs = make_docs([*DISTINCT, *[(900, HOT_VALUE[1])] * 200])
    groups = NearDuplicates(block_bytes=BLOCK_BYTES).group(docs).drop("n_shingles")
    assert row_multiset(groups) == row_multiset(
        [*((n, n) for n, _ in DISTINCT), *[(900, 7)] * 200]
    )


def test_packing_preserves_duplicate_rows():
    records = [*DISTINCT, *[HOT_VALUE] * 200]
    encoder = Encoder(vocabulary_file("byte_bpe_50k.json"), 1)
    pieces = pack_documents(
        make_docs(records), encoder, block_bytes=BLOCK_BYTES
    ).collect()
    assert Counter(piece.doc_id for piece in pieces) == Counter(n for n, _ in records)
