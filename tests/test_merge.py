"""Tests for merging batches into stored tables."""

import pytest
from pyspark.sql.functions import col, lit

from martsmith.operators.merge import (
    MergeResult,
    insert_new,
    merge,
    update_where,
    upsert,
)
from martsmith.sources.table import PartitionLayout, Table
from tests.support import row_multiset, files, make_df


def rows(*records):
    return make_df("id long, version int, value string", records)


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_upsert_updates_inserts_and_reports_counts(table, monkeypatch, broadcast_keys):
    monkeypatch.setattr("martsmith.operators.merge.BROADCAST_KEYS", broadcast_keys)
    assert upsert(table, rows((1, 1, "a"), (2, 1, "b")), "id") == MergeResult(
        inserted=2
    )
    assert upsert(table, rows((2, 0, None), (3, 1, "c")), "id") == MergeResult(1, 1)
    assert row_multiset(table.read()) == row_multiset(
        [(1, 1, "a"), (2, 0, None), (3, 1, "c")]
    )


def test_upsert_rewrites_only_files_with_changed_rows(table):
    initial_files = files(table.replace(rows((1, 1, "a"), (9, 1, "z"))))
    table.append(rows((5, 1, "b")))
    upsert(table, rows((5, 2, "c"), (9, 0, "stale")), "id", newer_by=["version"])
    assert initial_files < files(table)
    assert row_multiset(table.read()) == row_multiset(
        [(1, 1, "a"), (5, 2, "c"), (9, 1, "z")]
    )


def test_upsert_of_narrow_key_range_rewrites_few_files(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": 32})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    hashed_df = spark.range(20_000).selectExpr("xxhash64(id) AS id", "0 AS version")
    table = Table(
        spark, str(tmp_path / "a b%20c+d"), PartitionLayout.by_key("id")
    ).replace(hashed_df)
    files_before = files(table)
    batch_df = hashed_df.where("id BETWEEN 0 AND 1e17").withColumn("version", lit(1))
    assert (
        upsert(table, batch_df, "id").updated
        == table.read().where("version = 1").count()
        > 50
    )
    assert len(files_before) == 32 and len(files_before - files(table)) <= 2
    assert table.read().count() == 20_000


@pytest.mark.parametrize(
    "batch", [[(1, 5, "same version")], [(1, None, "no version")], []]
)
def test_upsert_without_newer_rows_is_noop(table, batch):
    files_before = files(table.replace(rows((1, 5, "a"))))
    assert upsert(table, rows(*batch), "id", newer_by=["version"]) == MergeResult()
    assert files(table) == files_before


def test_upsert_does_not_duplicate_row_that_changes_partition(spark, tmp_path):
    table = Table(spark, str(tmp_path), PartitionLayout("part", "version")).replace(
        rows((1, 1, "a"))
    )
    upsert(table, rows((1, None, "b")), "id")
    upsert(table, rows((1, 2, "c")), "id")
    assert row_multiset(table.read()) == row_multiset([(1, 2, "c")])


def test_small_batch_writes_few_files_despite_many_shuffle_partitions(
    spark, table, settings
):
    settings({"spark.sql.shuffle.partitions": 200})
    batch_df = spark.range(1000).groupBy((col("id") * 2).alias("key")).count()
    upsert(table.replace(batch_df.where("key < 10")), batch_df, "key")
    assert table.read().count() == 1000 and len(files(table)) <= 2


def test_upsert_rejects_null_key(table):
    with pytest.raises(ValueError, match="null in the key"):
        upsert(table.replace(rows((1, 1, "a"))), rows((None, 1, "b")), "id")


def test_insert_new_does_not_update_existing_rows(table):
    insert_new(table, rows((1, None, "a"), (2, 4, "b")), "id", fixed=["version"])
    insert_new(
        table, rows((1, None, "x"), (2, 4, "x"), (3, 7, "c")), "id", fixed=["version"]
    )
    assert row_multiset(table.read()) == row_multiset(
        [(1, None, "a"), (2, 4, "b"), (3, 7, "c")]
    )


def test_merge_callback_receives_exactly_the_rows_matching_batch_keys(table):
    table.replace(rows((1, 1, "a"), (1, 2, "b"), (2, 1, "c")).coalesce(1))
    merge(
        table,
        make_df("id long", [(1,)]),
        "id",
        lambda stored_df, _: stored_df.where("version > 1"),
    )
    assert row_multiset(table.read()) == row_multiset([(1, 2, "b"), (2, 1, "c")])


def test_update_where_reads_old_values_and_skips_null_conditions(table):
    table.replace(rows((1, 1, "a"), (2, None, "b"), (3, 2, "c")).coalesce(1))
    update_where(
        table, col("version") == 1, {"version": lit(9), "value": col("version")}
    )
    assert row_multiset(table.read()) == row_multiset(
        [(1, 9, "1"), (2, None, "b"), (3, 2, "c")]
    )


def test_upsert_unpersists_cached_dataframes(spark, table):
    spark.catalog.clearCache()
    upsert(table.replace(rows((1, 1, "a"))), rows((1, 2, "b")), "id")
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
