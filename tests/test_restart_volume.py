"""Partial fact recomputation and control totals shuffle few fact rows."""

import pytest
from pyspark.sql.functions import col

from martsmith.plans.builds import control_totals
from martsmith.plans.shop import Shop
from martsmith.plans.warehouse import Warehouse
from tests.support import row_multiset, count_shuffled_rows


@pytest.fixture
def warehouse(spark, small_shop):
    built_warehouse = Warehouse(Shop(spark, small_shop), replay_extracts=False)
    built_warehouse.build(checks=())
    return built_warehouse


def test_partial_fact_recompute_shuffles_fewer_rows_than_full_table(
    warehouse, as_if_large
):
    is_pending = col("order_status") == "pending"
    fact_df = warehouse.read("fact_orders")
    pending_df = warehouse.models["fact_orders"].compute(
        warehouse, of_orders=is_pending
    )
    assert (
        row_multiset(pending_df)
        == row_multiset(fact_df.where(is_pending))
        != row_multiset([])
    )
    assert count_shuffled_rows(pending_df) < fact_df.count()


def test_control_totals_detect_duplicates_with_small_shuffle(spark, warehouse):
    order_lines_df = spark.range(64_000).selectExpr(
        "nullif(id % 63990 - 100, 7) AS order_item_id",
        "20250101 AS order_date_key",
        "CAST(0.25 AS decimal(18,2)) AS net_amount",
    )
    warehouse.table("fact_orders").replace(order_lines_df)
    totals_df = control_totals(warehouse).where("table_name = 'fact_orders'")
    assert row_multiset(totals_df) == row_multiset(
        [("fact_orders", 64_000, 63_989, 16_000)]
    )
    assert count_shuffled_rows(totals_df) < 10_000
