"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from martsmith.jobs import JOBS
from martsmith.plans.shop import Shop
from martsmith.plans.warehouse import Warehouse
from tests.support import get_physical_plan

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "ExistingRDD",
)


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 999,
        }
    )


@pytest.mark.parametrize(
    "name",
    [
        "check_fact_grain",
        "grain_safe_sum",
        "join_effective_dated",
        "relationship_cardinality",
        "semi_additive_balance",
        "view_to_order_conversion",
    ],
)
def test_plan_has_no_slow_operators_or_forced_broadcasts(spark, small_shop, name):
    plan = get_physical_plan(JOBS[name](spark, small_shop))
    assert [
        operator
        for operator in (*SLOW_OPERATORS, "BroadcastExchange")
        if operator in plan
    ] == []


def test_star_query_forces_broadcast_of_calendar_only(spark, small_shop):
    plan = get_physical_plan(JOBS["star_revenue"](spark, small_shop))
    assert plan.count("BroadcastExchange") == 1
    assert "ReadSchema: struct<order_id:bigint,order_date:date>" in plan


def test_order_fact_scans_each_source_once(spark, small_shop):
    scanned_tables = re.findall(
        r"/(\w+)\.parquet\]", get_physical_plan(Shop(spark, small_shop).fact_orders())
    )
    assert len(scanned_tables) == len(set(scanned_tables)) == 7


@pytest.mark.parametrize("name", ["star_revenue", "snowflake_revenue"])
def test_revenue_joins_products_once(spark, small_shop, name):
    assert (
        len(
            re.findall(
                r"Join \[\S*product_", get_physical_plan(JOBS[name](spark, small_shop))
            )
        )
        == 1
    )


def test_order_fact_shuffles_headers_lines_and_payments_by_order_once(
    spark, small_shop
):
    plan = get_physical_plan(Shop(spark, small_shop).fact_orders())
    assert len(re.findall(r"hashpartitioning\(\S*order_id", plan)) == 3


def test_warehouse_fact_shuffles_headers_lines_and_payments_by_order_once(
    spark, small_shop, tmp_path
):
    warehouse = Warehouse(Shop(spark, small_shop, str(tmp_path)), replay_extracts=False)
    for name in warehouse.models:
        if name != "fact_orders":
            warehouse.materialize(name)
    plan = get_physical_plan(warehouse.models["fact_orders"].compute(warehouse))
    assert len(re.findall(r"hashpartitioning\(\S*order_id", plan)) == 3


def test_order_filter_is_pushed_down_to_header_and_line_scans(spark, small_shop):
    plan = get_physical_plan(
        Shop(spark, small_shop).fact_orders().where("order_id = 42")
    )
    filtered_tables = re.findall(r"/(\w+)\.parquet\].*EqualTo\(order_id,42\)", plan)
    assert {"order_headers", "order_items"} <= set(filtered_tables)


def test_timeline_pushes_down_customer_filter(spark, small_shop):
    plan = get_physical_plan(JOBS["customer_timeline"](spark, small_shop))
    scans = re.findall(r"FileScan.*customer_id.*", plan)
    assert scans and all("EqualTo(customer_id,1)" in scan for scan in scans)


def test_point_lookup_is_pushed_down_to_scan(spark, small_shop):
    plan = get_physical_plan(JOBS["point_lookup"](spark, small_shop))
    assert "EqualTo(order_id,42)" in plan and "Exchange" not in plan


def test_row_checks_share_one_filtered_scan(spark, small_shop):
    plan = get_physical_plan(JOBS["check_not_negative"](spark, small_shop))
    assert plan.count("FileScan") == 1 and "LessThan(quantity,0)" in plan
