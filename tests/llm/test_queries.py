"""Tests for the queries and the pipeline on sample and synthetic corpora."""

import hashlib
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from martsmith.llm import queries, queries_sql
from martsmith.llm.tokenizing import vocabulary_file
from martsmith.scratch import written
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs,
    replace_random_words,
    generate_prose,
    brute_force_repeats,
)
from tests.support import row_multiset, make_df


@pytest.fixture(scope="module")
def corpus(data_dir):
    return str(data_dir / "sf0.01")


def column(corpus_dir, table, column_name):
    columns = pq.read_table(f"{corpus_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column_name]))


def checksum(token_ids):
    return zlib.crc32(
        b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
    )


@pytest.mark.parametrize(
    "name",
    ["url_verdicts", "nearest_embeddings", "benchmark_overlap", "duplicate_groups"],
)
def test_query_matches_reference_sql(spark, corpus, name):
    connection = duckdb.connect()
    for table in ("documents", "pages", "embeddings", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{corpus}/{table}.parquet'"
        )
    expected = connection.execute(getattr(queries_sql, name.upper()))
    result = getattr(queries, name)(spark, corpus)
    assert result.columns == [field[0] for field in expected.description]
    assert row_multiset(result) == row_multiset(expected.fetchall())


@pytest.mark.parametrize(
    ("query", "guess", "table", "truth"),
    [
        (queries.quality_scores, "predicted", "labels", "quality"),
        (queries.predicted_languages, "lang_pred", "documents", "lang"),
    ],
)
def test_held_out_accuracy(spark, corpus, query, guess, table, truth):
    rows, truth = query(spark, corpus).collect(), column(corpus, table, truth)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in truth]
    is_correct = [row[guess] == truth[row.doc_id] for row in held_out_rows]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_repeated_passages_match_brute_force(spark, corpus):
    texts = column(corpus, "documents", "text")
    expected = []
    for doc_id, (spans, remaining) in brute_force_repeats(texts.items(), 100).items():
        num_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, len(remaining) + num_removed, num_removed, len(spans), digest)
        )
    assert row_multiset(queries.repeated_passages(spark, corpus)) == row_multiset(
        expected
    )


def test_stored_and_packed_token_ids_match_tokenizer(spark, corpus):
    tokenizer = Tokenizer.from_file(vocabulary_file(queries.VOCABULARY))
    texts = sorted(column(corpus, "documents", "text").items())
    tokens_by_doc = {
        n: tokenizer.encode(text or "", add_special_tokens=False).ids
        for n, text in texts
    }

    expected, offset = [], 0
    for doc_id, token_ids in tokens_by_doc.items():
        expected.append((doc_id, offset, len(token_ids) + 1, checksum([*token_ids, 2])))
        offset += len(token_ids) + 1
    assert row_multiset(queries.stored_tokens(spark, corpus)) == row_multiset(expected)

    pieces = queries.packed_pieces(spark, corpus).collect()
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            [*tokens_by_doc[piece.doc_id], 1][piece.start :][: piece.length]
        )
    assert sum(piece.length for piece in pieces) == offset
    assert offset > 0.995 * 2048 * len({piece.sequence_id for piece in pieces})


def write_corpus(corpus_dir, records, labels, items):
    documents = make_docs(records).selectExpr(
        "*", "CAST(length(text) AS LONG) AS n_chars"
    )
    documents.write.parquet(f"{corpus_dir}/documents.parquet")
    make_df("doc_id long, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_df("item_id long, text string", items).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return documents


def test_each_stage_removes_its_injected_bad_data(spark, tmp_path):
    # All texts are synthetic.
    passage = generate_prose("passage", 60, "xyz")
    item = generate_prose("item", 20)
    texts = {n: generate_prose(n, 150) for n in range(40)} | dict(
        enumerate(EDGE_CASE_TEXTS[:2], 40)
    )
    spam = {n: "buy### " * n for n in range(100, 120)}
    duplicates = {200: texts[1], 201: replace_random_words(texts[2], 0, 2)}
    texts |= {
        50: f"{generate_prose(50, 99)}.{passage}",
        51: f"{generate_prose(51, 99)},{passage}",
    }
    texts |= {60: f"{generate_prose(60, 99)} {item}", None: generate_prose(61, 150)}
    labels = [(n, int(n < 100)) for n in [*range(42), *spam]]
    docs = write_corpus(
        tmp_path, (texts | spam | duplicates).items(), labels, [(1, item)]
    )

    deduped = texts | {51: f"{generate_prose(51, 99)},"}
    clean = {n: text for n, text in deduped.items() if n != 60}
    input_dtypes = docs.dtypes
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, [texts | duplicates, texts, deduped, clean]
    ):
        docs = written(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == input_dtypes
        assert row_multiset(docs.select("doc_id", "text")) == row_multiset(
            expected.items()
        )
        assert docs.where("NOT n_chars <=> length(text)").isEmpty()
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == set(clean)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
