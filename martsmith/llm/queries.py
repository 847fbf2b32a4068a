"""Queries that run each operator on the tables of a corpus directory and return a compact report.

The directory holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each as
``<table>.parquet``. Texts and token ids are reported as checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from martsmith.llm.decontamination import BenchmarkIndex
from martsmith.llm.language import LanguageModel
from martsmith.llm.near_duplicates import NearDuplicates
from martsmith.llm.packing import pack_documents
from martsmith.llm.quality import THRESHOLD, QualityClassifier
from martsmith.llm.repeats import SubstringDeduplicator
from martsmith.llm.search import quantize, top_inner_products
from martsmith.llm.sharding import shuffle_into_shards
from martsmith.llm.texts import utf8
from martsmith.llm.token_files import TokenStore
from martsmith.llm.tokenizing import Encoder, vocabulary_file
from martsmith.llm.url_rules import apply_url_rules
from martsmith.operators.rows import summary_table
from martsmith.scratch import new_scratch_path

VOCABULARY = "byte_bpe_50k.json"
STORED_END_ID = 2
PACKED_END_ID = 1
ROW_OVERHEAD_BYTES = 16

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag documents in the 20% holdout set excluded from training. Null ids are held out."""
    return crc32(utf8(col("doc_id").cast("string"))) % 5 == 0


def quality_classifier(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> QualityClassifier:
    """Fit a quality classifier on ``docs`` using the corpus labels, excluding the holdout set."""
    return QualityClassifier.fit(
        docs, read_table(spark, source_dir, "labels").where(~held_out())
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the quality of every document and flag whether it meets the threshold."""
    docs = read_table(spark, source_dir, "documents")
    score = quality_classifier(spark, docs, source_dir).score()
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule. Unmatched pages are allowed."""
    rules = summary_table(spark, URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(read_table(spark, source_dir, "pages"), rules)


def nearest_embeddings(
    spark: SparkSession, source_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each id divisible by ``query_every``."""
    embeddings = read_table(spark, source_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_inner_products(
        vectors.where(col("vec_id") % query_every == 0), vectors, k
    )


def stored_tokens(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and report offsets, sizes and checksums."""
    store = TokenStore(spark, store_dir or new_scratch_path(spark, "tokens"))
    encoder = Encoder(vocabulary_file(VOCABULARY), STORED_END_ID)
    documents = store.write(read_table(spark, source_dir, "documents"), encoder).read()
    checksummed = documents.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return store.with_start(checksummed).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def shard_assignments(
    spark: SparkSession, source_dir: str, shards: int = 40
) -> DataFrame:
    """Shuffle all documents into shards with equal row counts.

    ``grown_shard`` is null because adding a shard needs a full reshuffle, not an incremental move.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(docs, shards).select(
        "doc_id",
        (length(utf8("text")).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, and the items it matches."""
    benchmark = BenchmarkIndex.of(read_table(spark, source_dir, "benchmark"))
    items_csv = array_join(sort_array(col("items").cast("array<string>")), ",")
    return benchmark.find_in(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(items_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document, excluding the holdout set from training."""
    docs = read_table(spark, source_dir, "documents")
    prediction = LanguageModel.fit(docs.where(~held_out())).predict()
    scored = docs.select(
        "doc_id", held_out().alias("held_out"), prediction.alias("best")
    )
    return scored.select(
        "doc_id", "held_out", col("best.lang").alias("lang_pred"), "best.score"
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each document's duplicate spans of 100+ bytes, and hash the deduplicated text."""
    deduplicated = SubstringDeduplicator().find(
        read_table(spark, source_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences, returning pieces with token ids and checksums."""
    pieces = pack_documents(docs, Encoder(vocabulary_file(VOCABULARY), PACKED_END_ID))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the training sequence and offset of each document piece after packing."""
    return build_packed_pieces(read_table(spark, source_dir, "documents")).drop("ids")


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return NearDuplicates().group(read_table(spark, source_dir, "documents"))
