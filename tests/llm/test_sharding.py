"""Tests for exact shard sizes, contiguous slots and uniform shuffling."""

import math
import random
import statistics
from collections import Counter

import pytest

from martsmith.llm.sharding import (
    sample_communication_matrix,
    assign_balanced_partitions,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_docs
from tests.support import row_multiset, get_physical_plan


def test_samples_follow_hypergeometric_distribution():
    rng = random.Random(0)
    observed = Counter(sample_hypergeometric(rng, 7, 5, 8) for _ in range(20_000))
    for count in range(9):
        probability = math.comb(7, count) * math.comb(5, 8 - count) / math.comb(12, 8)
        assert observed[count] / 20_000 == pytest.approx(probability, abs=0.01)


def test_hypergeometric_sampling_handles_large_population():
    rng = random.Random(0)
    samples = [
        sample_hypergeometric(rng, 10**10, 9 * 10**10, 10**4) for _ in range(1000)
    ]
    assert statistics.mean(samples) == pytest.approx(1000, abs=4)
    assert statistics.stdev(samples) == pytest.approx(30, abs=3)


def test_communication_matrix_sums_match_partition_and_shard_sizes():
    matrix = sample_communication_matrix([0, 500, 3, 40], 4, seed=1)
    assert [sum(row) for row in matrix] == [0, 500, 3, 40]
    assert [sum(column) for column in zip(*matrix)] == [136, 136, 136, 135]


@pytest.mark.parametrize("shards", [1, 7, 500])
def test_assigns_unique_slot_to_each_row(shards):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(n, "copy") for n in range(200)],
        *[(None, "a")] * 9,
    ]
    rows = shuffle_into_shards(make_docs(records), shards).collect()
    assert row_multiset((row.doc_id, row.text) for row in rows) == row_multiset(records)
    expected_slots = [(n % shards, n // shards) for n in range(len(records))]
    assert row_multiset((row.shard, row.slot) for row in rows) == row_multiset(
        expected_slots
    )


def test_shuffle_is_uniform_and_depends_on_seed_not_partitioning(spark):
    docs = spark.range(4000).toDF("doc_id")
    sharded = shuffle_into_shards(docs, 4)
    assignments = sorted(sharded.collect())
    assert not any(
        keyword in get_physical_plan(sharded)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
    assert sorted(shuffle_into_shards(docs.repartition(3), 4).collect()) == assignments
    assert sorted(shuffle_into_shards(docs, 4, seed=1).collect()) != assignments

    bin_counts = Counter(
        (doc_id // 1000, shard, slot // 250) for doc_id, shard, slot in assignments
    )
    assert sum((count - 62.5) ** 2 / 62.5 for count in bin_counts.values()) < 90


def test_writes_one_directory_per_shard_and_handles_empty_input(spark, tmp_path):
    sharded = shuffle_into_shards(spark.range(30).toDF("doc_id"), 3)
    write_shards(sharded, str(tmp_path / "shards"))
    second_shard = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert row_multiset(second_shard) == row_multiset(
        sharded.where("shard = 1").drop("shard")
    )
    assert shuffle_into_shards(make_docs([]), 3).collect() == []


@pytest.mark.parametrize("hot_id", ["NULL", "7"])
def test_hot_key_is_spread_across_partitions_and_shards(spark, hot_id):
    docs = spark.range(3000).selectExpr(f"if(id % 3 = 0, {hot_id}, id + 10) AS doc_id")
    _, sizes = assign_balanced_partitions(docs, "doc_id", 30, seed=0)
    assert sum(sizes) == 3000 and max(sizes) < 150

    assignments = shuffle_into_shards(docs, 4).collect()
    assert row_multiset(row[:1] for row in assignments) == row_multiset(docs)
    assert row_multiset(row[1:] for row in assignments) == row_multiset(
        (n % 4, n // 4) for n in range(3000)
    )
    hot_key_counts = Counter(
        row.shard for row in assignments if row.doc_id in (None, 7)
    )
    assert all(200 < hot_key_counts[shard] < 300 for shard in range(4))


def test_partition_sizing_reads_only_key_column(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.001/documents.parquet"))
    partitioned, _ = assign_balanced_partitions(docs, "doc_id", 5, seed=0)
    assert "ReadSchema: struct<doc_id:bigint>" in get_physical_plan(
        partitioned.select("partition")
    )
