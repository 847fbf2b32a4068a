"""Incremental loads are idempotent, order-independent and rewrite only the affected files."""

from datetime import date

import pytest
from pyspark.sql.functions import count_distinct, lit, trunc

from martsmith.operators.merge import HighWaterMark, MergeResult
from martsmith.plans import incremental, incremental_sql, marts
from martsmith.plans.incremental import (
    COLLECTION_TIMES,
    OrderFactLoader,
    split_feed_into_batches,
)
from martsmith.plans.models import MERGED_FACT_LAYOUT
from martsmith.plans.shop import Shop
from martsmith.sources.table import FILE_COLUMN
from tests import made_up_shop
from tests.support import assert_matches_sql, at, row_multiset, files, make_df


@pytest.fixture
def shop(spark, odd_shop, tmp_path):
    return Shop(spark, odd_shop, str(tmp_path))


def test_incremental_load_reports_row_counts_and_rerun_is_noop(shop):
    loader = OrderFactLoader(shop, shop.table("marts", "fact", MERGED_FACT_LAYOUT))
    loader.load_once(lit(1).alias("load_run"))
    initial_count = loader.table.read().count()
    result = loader.merge_past_mark(shop.source("order_feed"), run=2)
    assert result.inserted == loader.table.read().count() - initial_count > 0
    assert (
        result.inserted + result.updated
        == loader.table.read().where("load_run = 2").count()
    )
    assert loader.merge_past_mark(shop.source("order_feed"), run=3) == MergeResult()


def test_high_water_mark_does_not_scan_table(table, monkeypatch):
    df = make_df(
        "id long, seen timestamp_ntz", [(1, at("2026-01-02")), (2, at("2026-01-03"))]
    )
    watermark = HighWaterMark(table, "seen")
    watermark.load(df.where("id = 1"))
    monkeypatch.setattr(table, "scan", None)
    assert row_multiset(watermark.past(df).select("id")) == row_multiset([(2,)])


def test_out_of_order_and_replayed_batches_produce_same_fact(shop):
    loader = OrderFactLoader(shop, shop.table("marts", "fact", MERGED_FACT_LAYOUT))
    loader.load_once(lit(None).cast("long").alias("event_id"))
    early_df, late_df = split_feed_into_batches(
        shop.source("order_feed"), COLLECTION_TIMES[:1]
    )
    loader.merge_newer(late_df)
    loader.merge_newer(early_df)
    assert loader.merge_newer(late_df) == MergeResult()
    expected_sql = incremental_sql.INCREMENTAL_FACT_LATE_ROWS
    assert_matches_sql(loader.table.read(), expected_sql, shop.source_dir)


def test_backfill_is_idempotent_and_preserves_other_partitions(spark, shop):
    empty_range = [date(2000, 1, 1)] * 2
    quarter = (date(2025, 10, 1), date(2025, 12, 31))
    incremental.fact_backfill(spark, shop.source_dir, shop.warehouse_dir, *empty_range)
    table = shop.table("marts", "fact_sales", MERGED_FACT_LAYOUT)
    files_before = files(table)

    assert (
        incremental.backfill_date_range(
            table, shop.source("order_feed"), *quarter
        ).updated
        > 0
    )
    assert all("order_month=20251" in file for file in files_before ^ files(table))
    assert (
        incremental.backfill_date_range(table, shop.source("order_feed"), *quarter)
        == MergeResult()
    )


def test_rekeyed_facts_match_full_build_keys(spark, shop):
    assert not incremental.rekey_facts(
        spark, shop.source_dir, shop.warehouse_dir
    ).isEmpty()
    stored_df = shop.table("marts", "fact_order_customers", MERGED_FACT_LAYOUT).read()
    keys = ["order_item_id", "order_date_key", "customer_key"]
    assert row_multiset(stored_df.select(keys)) == row_multiset(
        shop.fact_orders().select(keys)
    )
    assert incremental.rekey_facts(spark, shop.source_dir, shop.warehouse_dir).isEmpty()


def test_order_lifecycle_rerun_writes_no_files(spark, shop):
    first_df = incremental.fact_order_lifecycle(
        spark, shop.source_dir, shop.warehouse_dir
    )
    second_df = incremental.fact_order_lifecycle(
        spark, shop.source_dir, shop.warehouse_dir
    )
    assert sorted(first_df.inputFiles()) == sorted(second_df.inputFiles())


def test_order_lifecycle_ignores_orphan_payments(spark, tmp_path):
    tables = made_up_shop.make_clean_tables()
    tables["payments"].append((2, 404, *tables["payments"][0][2:]))
    orders_df = incremental.fact_order_lifecycle(
        spark, made_up_shop.write(tmp_path, tables)
    )
    assert row_multiset(orders_df.select("order_id", "paid_date_key")) == row_multiset(
        [(1, 20230101), (2, None)]
    )


def test_layout_writes_one_file_per_order_and_one_month_per_file(
    shop, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": 32})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tables = made_up_shop.make_edge_case_tables()
    sparse_items = [(item_id << 20, *rest) for item_id, *rest in tables["order_items"]]
    source_dir = made_up_shop.write(
        tmp_path / "sparse", tables | {"order_items": sparse_items}
    )
    marts.fact_table_layout(shop.spark, source_dir, shop.warehouse_dir)
    lines_df = shop.table(
        "marts", "order_lines", marts.LINES_BY_MONTH_AND_ORDER
    ).locate()
    files_per_order = lines_df.groupBy("order_id").agg(count_distinct(FILE_COLUMN))
    months_per_file = lines_df.groupBy(FILE_COLUMN).agg(
        count_distinct(trunc("order_date", "month"))
    )
    assert {
        row[1] for row in files_per_order.collect() + months_per_file.collect()
    } == {1}
