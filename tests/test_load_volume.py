"""Loads and merges keep shuffle and write volume close to the size of the new data."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from martsmith.operators.joins import semi_join, split_by_key_filter
from martsmith.operators.merge import MergeResult, merge, upsert
from martsmith.plans import incremental, models, rekeying
from martsmith.plans.shop import Shop
from martsmith.plans.warehouse import Warehouse
from martsmith.sources.table import PartitionLayout, Table
from tests.support import (
    assert_matches_sql,
    row_multiset,
    failing,
    files,
    make_df,
    sql_for,
)

DERIVED_COLUMNS = {
    "customer_key",
    "product_key",
    "employee_key",
    "net_amount",
    "margin_amount",
}


@pytest.fixture
def shuffled(monkeypatch):
    """Record the columns and row count of each DataFrame that is shuffled for a write."""
    shuffles = []
    original_arrange = PartitionLayout.arrange

    def spy_on_arrange(layout, df):
        if layout.spread != "as_is":
            shuffles.append((set(df.columns), df.count()))
        return original_arrange(layout, df)

    monkeypatch.setattr(PartitionLayout, "arrange", spy_on_arrange)
    return shuffles


@pytest.fixture
def ranges(spark, tmp_path, monkeypatch, as_if_large):
    """Return a table of IDs 0-999 at version 0, written in two loads to two partitions (one null)."""
    monkeypatch.setattr("martsmith.sources.table.LEAST_COPIED_BYTES", 0)
    bytes_per_task = 5000 // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "martsmith.sources.table._COPIED_BYTES_PER_TASK", bytes_per_task
    )
    table = Table(
        spark,
        str(tmp_path),
        PartitionLayout("odd", "nullif(id % 2, 0)", ("id",), "range"),
    )
    df = spark.range(1000).withColumn("version", lit(0))
    return table.replace(df.where("id < 500")).append(df.where("id >= 500"))


def make_batch(ids):
    return make_df("id long, version int", [(value, 1) for value in ids])


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_sparse_updates_do_not_shuffle_unchanged_rows(
    ranges, shuffled, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("martsmith.operators.merge.BROADCAST_KEYS", broadcast_keys)
    changed_ids = [0, 1, 998, 999, 1000]
    assert upsert(ranges, make_batch(changed_ids), "id") == MergeResult(
        inserted=1, updated=4
    )
    assert upsert(ranges, make_batch([7]), "id") == MergeResult(updated=1)
    assert [count for _, count in shuffled] == [5, 1]
    assert row_multiset(ranges.read()) == row_multiset(
        (n, int(n in [7, *changed_ids])) for n in range(1001)
    )


def test_rewrite_failure_after_copy_leaves_table_unchanged(ranges):
    files_before = files(ranges)
    with pytest.raises(Exception, match="stopped"):
        ranges.rewrite(ranges.folders(), failing(ranges.read()), staying=lambda df: df)
    assert files(ranges) == files_before


@pytest.mark.parametrize(
    ("words", "key_type"), [(1, "long"), (1 << 19, "long"), (8, "int")]
)
def test_key_filter_preserves_all_rows_and_matches(
    spark, as_if_large, monkeypatch, words, key_type
):
    monkeypatch.setattr("martsmith.operators.joins.SIEVE_WORDS", words)
    df = spark.range(-300, 300).selectExpr("nullif(id, 5) AS id")
    keys_df = make_df(f"id {key_type}", [(-7,), (0,), (0,), (299,), (None,)])
    candidates_df, unmatched_df = split_by_key_filter(df, keys_df, "id")
    assert row_multiset(candidates_df.union(unmatched_df)) == row_multiset(df)
    assert row_multiset(semi_join(df, keys_df, "id")) == row_multiset(
        [(-7,), (0,), (299,)]
    )


def test_initial_load_computes_derived_columns_after_shuffle(spark, odd_shop, shuffled):
    shop = Shop(spark, odd_shop)
    table = shop.table("marts", "fact", models.MERGED_FACT_LAYOUT)
    incremental.OrderFactLoader(shop, table).load_once()
    assert [columns & DERIVED_COLUMNS for columns, _ in shuffled] == [set()]
    assert all(file.endswith(".zstd.parquet") for file in files(table))
    assert_matches_sql(
        table.read().drop("updated_at"), sql_for("fact_orders"), odd_shop
    )


def test_batches_do_not_rescan_customer_extracts(spark, odd_shop):
    shop = Shop(spark, odd_shop)
    batches = incremental.split_feed_into_batches(
        shop.source("order_feed"), incremental.COLLECTION_TIMES
    )
    (input_files,) = {
        frozenset(shop.customer_keys(batch_df).blocks.inputFiles())
        for batch_df in batches
    }
    assert not any("customer_extracts" in file for file in input_files)


def test_order_load_defers_derived_columns_and_supports_rekeying(
    spark, odd_shop, as_if_large, shuffled
):
    shop = Shop(spark, odd_shop)
    loader = incremental.ChangedOrderLoader(shop)
    loader.run()
    assert [columns & DERIVED_COLUMNS for columns, _ in shuffled] == [set()]
    table, fact_df = loader.table, loader.table.read()
    customer_df = fact_df.where("customer_key IS NOT NULL").agg(
        F.min("customer_id").alias("customer_id")
    )
    is_target_customer = col("customer_id").eqNullSafe(customer_df.first()[0])
    table.replace(
        fact_df.withColumn(
            "customer_key", when(~is_target_customer, col("customer_key"))
        )
    )
    assert not rekeying.repair_customer_keys(
        table, shop.version_ranges(), customer_df
    ).isEmpty()
    assert row_multiset(table.read()) == row_multiset(
        fact_df.withColumn("rekeyed", is_target_customer)
    )


def test_conditional_merge_shuffles_only_rows_matching_batch_keys(
    ranges, shuffled, monkeypatch
):
    """The affected directories exceed the small-source threshold together, but not individually."""
    max_file_bytes = max(
        Path(urlparse(file).path).stat().st_size for file in files(ranges)
    )
    monkeypatch.setattr("martsmith.operators.sizing.SMALL_SOURCE_BYTES", max_file_bytes)
    monkeypatch.setattr("martsmith.sources.table._COPIED_BYTES_PER_TASK", 1)

    def update_version(stored_df, _batch_df):
        return stored_df.select("id", col("wanted").alias("version"))

    batch_df = make_df("id long, wanted int", [(0, 2), (2, 0), (999, 2)])
    merge(ranges, batch_df, "id", update_version, where=expr("version != wanted"))
    assert [count for _, count in shuffled] == [3]
    assert row_multiset(ranges.read()) == row_multiset(
        (n, 2 * (n in (0, 999))) for n in range(1000)
    )


def test_warehouse_build_computes_derived_columns_after_shuffle(
    spark, odd_shop, shuffled
):
    warehouse = Warehouse(Shop(spark, odd_shop))
    warehouse.build(checks=())
    assert [columns & DERIVED_COLUMNS for columns, _ in shuffled] == [set()]
    assert_matches_sql(warehouse.read("fact_orders"), sql_for("fact_orders"), odd_shop)
