"""Joins on order_id that feed large aggregations keep their partition count and stay correct."""

import re

from martsmith.jobs import JOBS
from tests.support import assert_matches_sql, get_physical_plan, sql_for


def assert_repartitioned_by_order(spark, source_dir, job):
    result = JOBS[job](spark, source_dir)
    assert_matches_sql(result, sql_for(job), source_dir)
    assert re.search(
        r"hashpartitioning\(order_id\S*, 8\), REPARTITION_BY_NUM",
        get_physical_plan(result),
    )


def test_reconciliation_repartitions_by_order(spark, odd_shop, as_if_large):
    assert_repartitioned_by_order(spark, odd_shop, "check_reconciliation")


def test_margin_by_region_repartitions_by_order(spark, odd_shop, as_if_large):
    assert_repartitioned_by_order(spark, odd_shop, "star_margin_by_region")


def test_conversion_repartitions_by_order(spark, odd_shop, as_if_large):
    assert_repartitioned_by_order(spark, odd_shop, "view_to_order_conversion")
