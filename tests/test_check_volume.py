"""Tests that key checks on large tables are exact and shuffle few of the valid IDs."""

from collections import Counter

import pytest

from martsmith.plans.builds import warehouse_build
from martsmith.quality.checks import relationships, run_checks, unique
from tests.support import (
    assert_matches_sql,
    row_multiset,
    make_df,
    get_physical_plan,
    count_shuffled_rows,
    sql_for,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_uniqueness_check_shuffles_few_valid_ids(spark):
    df = spark.range(64_000).union(make_df("id long", [(63,), (63,), (5000,)]))
    duplicates_df = unique("rows", "id").violations({"rows": df}.get)
    assert row_multiset(duplicates_df) == row_multiset([(63, 3), (5000, 2)])
    assert count_shuffled_rows(duplicates_df) < 2000


def test_foreign_key_check_shuffles_few_valid_ids(spark):
    child_df = spark.range(128_000).selectExpr("id div 2 AS id")
    tables = {
        "child": child_df,
        "parent": spark.range(64_000).where("id NOT IN (63, 5000)"),
    }
    orphans_df = relationships("child", "id", "parent").tally(tables.get)
    assert row_multiset(orphans_df) == row_multiset([(63, 2), (5000, 2)])
    assert count_shuffled_rows(orphans_df) < 6000


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_key_checks_are_exact_for_null_negative_and_sparse_ids(
    spark, monkeypatch, words
):
    monkeypatch.setattr("martsmith.operators.joins.SIEVE_WORDS", words)
    boundary_ids = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**32, 2**63 - 1]
    child_ids = [*boundary_ids, *boundary_ids[::2], *range(-(10**9), 10**9, 10**7 + 1)]
    parent_ids = [-64, -1, -1, 0, 63, *child_ids[-150:]]
    tables = {
        "child": make_df("id long", [(value,) for value in (*child_ids, None, None)]),
        "parent": make_df("key int", [(value,) for value in (*parent_ids, None)]),
    }
    checks = [unique("child", "id"), relationships("child", "id", "parent", "key")]
    report_df = run_checks(spark, tables.get, checks).select("check_name", "failures")
    assert dict(report_df.collect()) == {
        "unique": sum(count > 1 for count in Counter(child_ids).values()),
        "relationships": sum(value not in parent_ids for value in child_ids),
    }


def test_large_build_uses_bitmaps_for_key_checks(spark, small_shop, monkeypatch):
    bitmap_checked_tables = set()

    def run_checks_spy(session, tables, checks):
        report_df = run_checks(session, tables, checks)
        if "partial_bit_or" in get_physical_plan(report_df):
            bitmap_checked_tables.add(checks[0].table)
        return report_df

    monkeypatch.setattr("martsmith.quality.gate.run_checks", run_checks_spy)
    assert_matches_sql(
        warehouse_build(spark, small_shop), sql_for("warehouse_build"), small_shop
    )
    assert {
        "stg_orders",
        "stg_order_items",
        "stg_payments",
        "fact_orders",
    } <= bitmap_checked_tables
