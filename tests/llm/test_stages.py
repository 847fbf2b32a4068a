"""Tests that the pipeline resumes after its last completed stage and reruns when input changes."""

import pytest

import corpus_pipeline
from tests.support import row_multiset, failing


def test_runs_only_incomplete_or_stale_stages(spark, tmp_path, monkeypatch):
    for table in ("documents", "labels", "benchmark"):
        spark.range(6).toDF("doc_id").write.parquet(f"{tmp_path}/{table}.parquet")

    def run_pipeline(last_transform):
        started_stages = []

        def make_stage(name, transform):
            def apply(_spark, docs, _corpus_dir):
                started_stages.append(name)
                return transform(docs)

            return name, apply

        even_stage = make_stage("even", lambda docs: docs.where("doc_id % 2 = 0"))
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [even_stage, make_stage("last", last_transform)]
        )
        return (
            row_multiset(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")),
            started_stages,
        )

    def filter_positive(docs):
        return docs.where("doc_id > 0")

    with pytest.raises(Exception, match="stopped"):
        run_pipeline(failing)
    assert run_pipeline(filter_positive) == (row_multiset([(2,), (4,)]), ["last"])
    assert run_pipeline(filter_positive) == (row_multiset([(2,), (4,)]), [])

    spark.range(6, 8).toDF("doc_id").write.parquet(
        f"{tmp_path}/documents.parquet", mode="append"
    )
    assert run_pipeline(filter_positive) == (
        row_multiset([(2,), (4,), (6,)]),
        ["even", "last"],
    )
