"""Tests that each block receives global counts for its hashes, for any number of shuffle hops."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from martsmith.llm.arrays import word_hashes
from martsmith.llm.tally import MAX_COUNT, map_with_global_counts
from martsmith.llm.texts import DocumentBlocks, utf8
from tests.llm.support import make_docs, generate_prose
from tests.support import get_physical_plan


@pytest.mark.parametrize(("fan_out", "hops"), [(100, 1), (6, 2), (3, 3)])
def test_global_counts_match_local_counter(fan_out, hops):
    texts = [f"everywhere {generate_prose(n, 60, 'abcd')}" for n in range(150)]
    texts += [None, "", "hot " * 40_000, "hot " * 40_001]
    docs = make_docs(enumerate(texts)).select("doc_id", utf8("text").alias("text"))
    blocks = DocumentBlocks.of(docs, size=17_000)
    assert 20 < blocks.count < 25
    schema = pa.schema({"word": pa.string(), "count": pa.int64()})

    def split_words(block):
        return b" ".join(block["text"].to_pylist()).split()

    def lookup_counts(block, global_counts):
        unique_words = sorted(set(split_words(block)))
        return pa.table(
            [
                unique_words,
                global_counts.of(word_hashes(unique_words)).astype(np.int64),
            ],
            schema=schema,
        )

    result = map_with_global_counts(
        blocks,
        lambda block: word_hashes(split_words(block)),
        lookup_counts,
        schema,
        fan_out,
    )
    counts = Counter(" ".join(filter(None, texts)).split())
    expected = {(word, min(count, MAX_COUNT)) for word, count in counts.items()}
    assert set(map(tuple, result.collect())) == expected
    final_plan = get_physical_plan(result).split("== Initial Plan ==")[0]
    assert final_plan.count("FlatMapCoGroupsInArrow") == hops
    assert final_plan.count("FlatMapGroupsInArrow") == hops + 1
