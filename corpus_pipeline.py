"""Pipeline that converts raw documents into packed training sequences.

Run it as ``spark-submit corpus_pipeline.py CORPUS OUTPUT``. ``CORPUS`` is a directory containing
``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. With ``--work-dir``, an
interrupted run resumes after its last completed stage.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the columns of ``docs``.
Null text is treated as empty, and empty input produces empty output. See each stage's underlying
operator for how null and duplicate ids are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from martsmith.llm.decontamination import BenchmarkIndex
from martsmith.llm.near_duplicates import NearDuplicates
from martsmith.llm.queries import build_packed_pieces, quality_classifier, read_table
from martsmith.llm.repeats import SubstringDeduplicator
from martsmith.llm.stages import VersionedDataFrame
from martsmith.scratch import new_scratch_path
from martsmith.session import create_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels."""
    return quality_classifier(spark, docs, sf_dir).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return NearDuplicates().keep_first(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that already occur in earlier text, and recompute ``n_chars``."""
    deduplicated_df = SubstringDeduplicator().remove(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return BenchmarkIndex.of(read_table(spark, sf_dir, "benchmark")).drop_contaminated(
        docs
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per piece with its ids."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus, checkpointing each stage's output for the next to read.

    Outputs are written to ``work_dir``, or to a new scratch directory. Stages completed there by
    a previous run are skipped, unless a corpus file has changed since.
    """
    work_dir = work_dir or new_scratch_path(spark, "pipeline")
    input_paths = [
        f"{sf_dir}/{table}.parquet" for table in ("documents", "labels", "benchmark")
    ]
    result = VersionedDataFrame.of(read_table(spark, sf_dir, "documents"), input_paths)
    for name, stage in STAGES:
        result = result.then(f"{work_dir}/{name}", stage, sf_dir)
    return result.rows


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("corpus")
    parser.add_argument("output")
    parser.add_argument(
        "--work-dir", help="keep each stage's result here, and resume from it"
    )
    arguments = parser.parse_args()
    pieces = run(
        create_session("corpus-pipeline"), arguments.corpus, arguments.work_dir
    )
    pieces.write.parquet(arguments.output)
