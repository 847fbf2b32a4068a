"""Tests for star schema builds, rebuilds, blocking quality checks and failure recovery."""

import shutil
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from martsmith import cli
from martsmith.plans import builds, history, marts, reports, rules, star
from martsmith.plans.builds import TABLE_KEYS, version_usage
from martsmith.plans.rules import KNOWN_EMPLOYEE_REGION
from martsmith.plans.shop import Shop
from martsmith.plans.warehouse import STAGES, Warehouse
from tests import made_up_shop
from tests.support import (
    assert_matches_sql,
    row_multiset,
    failing,
    files,
    get_physical_plan,
    sql_for,
)

FIRST_RUN = datetime(2025, 6, 1)
SECOND_RUN = datetime(2025, 7, 1, 15, 30)


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    return made_up_shop.write(
        tmp_path_factory.mktemp("clean"), made_up_shop.make_clean_tables()
    )


@pytest.fixture(scope="module")
def first_build(spark, source_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("built"))
    assert cli.main(["build", source_dir, warehouse_dir, FIRST_RUN.isoformat()]) == 0
    return warehouse_dir


@pytest.fixture
def reopen(spark, source_dir, first_build, tmp_path):
    """Return a factory that opens a per-test warehouse copy with optional source or model transforms."""
    warehouse_dir = str(shutil.copytree(first_build, tmp_path / "warehouse"))

    def open_copy(run_time=FIRST_RUN, sources=None, models=None):
        base_shop = Shop(spark, source_dir)
        overrides = {
            name: transform(base_shop.source(name))
            for name, transform in (sources or {}).items()
        }
        stages = [
            [patch_model(model, (models or {}).get(model.name)) for model in stage]
            for stage in STAGES
        ]
        shop = Shop(
            spark, source_dir, warehouse_dir, run_time=run_time, overrides=overrides
        )
        return Warehouse(shop, stages=stages)

    return open_copy


def patch_model(model, transform):
    return (
        replace(model, define=lambda *inputs: transform(model.define(*inputs)))
        if transform
        else model
    )


def collect_tables(warehouse):
    return {name: row_multiset(warehouse.read(name)) for name in TABLE_KEYS}


def move_to_lisbon(customers):
    return customers.replace("Brno", "Lisbon")


def test_declared_checks_are_complete():
    check_counts = Counter(check.name for check in rules.WAREHOUSE_CHECKS)
    assert (
        sum(check_counts.values()),
        check_counts["unique"],
        check_counts["not_null"],
    ) == (60, 17, 25)
    assert (len(rules.DATABASE_CONSTRAINTS), len(rules.FEED_CONSTRAINTS)) == (68, 19)


def test_views_are_not_materialized(first_build):
    parquet_files = Path(first_build).rglob("*.parquet")
    layers = {file.relative_to(first_build).parts[0] for file in parquet_files}
    assert layers == {"seeds", "snapshots", "marts"}


def test_failed_check_skips_only_downstream_models_and_preserves_their_tables(reopen):
    warehouse = reopen(sources={"employees": lambda df: df.replace("EMEA", "nowhere")})
    tables_before = collect_tables(warehouse)
    fact_files = files(warehouse.table("fact_orders"))
    outcomes = warehouse.build([KNOWN_EMPLOYEE_REGION])
    assert {o.model: o.status for o in outcomes if o.status != "passed"} == {
        "stg_employees": "failed",
        "int_orders_enriched": "skipped",
        "dim_employees": "skipped",
        "fact_orders": "skipped",
    }
    assert (collect_tables(warehouse), files(warehouse.table("fact_orders"))) == (
        tables_before,
        fact_files,
    )


def test_rebuild_recovers_from_failed_fact_load(reopen):
    source_transforms = {"customers": move_to_lisbon}
    fact_rows_before = row_multiset(reopen().read("fact_orders"))
    with pytest.raises(Exception, match="stopped"):
        reopen(SECOND_RUN, source_transforms, {"fact_orders": failing}).build(checks=())
    assert row_multiset(reopen().read("fact_orders")) == fact_rows_before

    warehouse = reopen(SECOND_RUN, source_transforms)
    warehouse.build(checks=())
    assert row_multiset(version_usage(warehouse).drop("customer_key")) == row_multiset(
        [
            (1, "Brno", FIRST_RUN, SECOND_RUN, False, 1),
            (1, "Lisbon", SECOND_RUN, None, True, 1),
            (2, "Lima", FIRST_RUN, None, True, 0),
        ]
    )


def test_only_reconciliation_detects_missing_discount(reopen):
    gross_amount = col("quantity") * col("unit_price")
    warehouse = reopen(
        models={"fact_orders": lambda df: df.withColumn("net_amount", gross_amount)}
    )
    warehouse.materialize("fact_orders")
    paths_before = sorted(Path(warehouse.shop.warehouse_dir).rglob("*"))
    failed_checks_df = (
        warehouse.test().where("NOT passed").select("check_name", "failures")
    )
    assert row_multiset(failed_checks_df) == row_multiset([("reconciliation", 1)])
    assert (
        warehouse.violations("fact_orders.order_id", "reconciliation").first().order_id
        == 1
    )
    assert sorted(Path(warehouse.shop.warehouse_dir).rglob("*")) == paths_before


def test_strict_checks_detect_renamed_column(reopen):
    model_transforms = {
        "fact_orders": lambda df: df.withColumnRenamed("channel", "sold_through")
    }
    warehouse = reopen(models=model_transforms)
    strict_only_checks = rules.STRICT_CHECKS[len(rules.WAREHOUSE_CHECKS) :]
    assert warehouse.test(strict_only_checks).where("NOT passed").isEmpty()
    warehouse.materialize("fact_orders")
    violations_df = warehouse.violations(
        "fact_orders.*", "contract", strict_only_checks
    )
    expected = [("channel", "missing"), ("sold_through", "unexpected")]
    assert row_multiset(violations_df.select("column_name", "finding")) == row_multiset(
        expected
    )


def test_fact_payments_references_stored_customer_versions(spark, source_dir, reopen):
    warehouse = reopen()
    payments_df = marts.fact_payments(spark, source_dir, warehouse.shop.warehouse_dir)
    versions_df = payments_df.join(warehouse.read("dim_customers"), "customer_key")
    assert row_multiset(versions_df.select("valid_from")) == row_multiset(
        [(FIRST_RUN,)]
    )


def test_date_range_query_prunes_month_partitions(spark, source_dir, first_build):
    df = marts.fact_date_range(
        spark, source_dir, first_build, date(2025, 2, 9), date(2025, 3, 1)
    )
    assert row_multiset(df.select("order_item_id")) == row_multiset([(1,)])
    assert "PartitionFilters: [isnotnull(order_month" in get_physical_plan(df)


def test_sql_queries_prune_month_partitions(spark, reopen):
    warehouse = reopen()
    warehouse.register_views()
    warehouse.publish_to_catalog()
    for name in ("fact_orders", "marts.fact_orders"):
        df = spark.sql(f"SELECT order_item_id FROM {name} WHERE order_month = 202508")
        assert row_multiset(df) == row_multiset([(2,)])
        assert "PartitionFilters: [isnotnull(order_month" in get_physical_plan(df)


def test_load_audit_detects_missing_extra_and_duplicate_rows(
    spark, source_dir, reopen, tmp_path
):
    def corrupt_fact(df):
        return df.union(df.where("order_item_id = 1")).replace(2, 9, "order_item_id")

    warehouse = reopen(models={"fact_orders": corrupt_fact})
    output_dir = str(tmp_path / "gaps")
    warehouse.materialize("fact_orders")
    warehouse_dir = warehouse.shop.warehouse_dir
    audit_df = builds.check_load_completeness(spark, source_dir, warehouse_dir).where(
        "target = 'star'"
    )
    assert row_multiset(audit_df) == row_multiset(
        [("star", 2, 3, 1, 1, 1, Decimal("28.79"), Decimal("37.38"))]
    )
    cli.main(["gaps", source_dir, warehouse_dir, "fact_orders", "--output", output_dir])
    gaps_df = spark.read.parquet(output_dir).select(
        "order_item_id", "finding", "repeated"
    )
    assert row_multiset(gaps_df) == row_multiset(
        [(1, None, True), (2, "missing", False), (9, "extra", False)]
    )


def test_row_counts_include_materialized_marts(spark, source_dir, first_build):
    counts = dict(reports.table_row_counts(spark, source_dir, first_build).collect())
    assert (counts["order_items"], counts["fact_orders"], counts["dim_date"]) == (
        2,
        2,
        973,
    )


def test_customer_versions_filters_by_customer_id(spark, source_dir, first_build):
    versions_df = history.customer_versions(
        spark, source_dir, first_build, customer_id=2
    )
    assert row_multiset(versions_df.select("city", "valid_from")) == row_multiset(
        [("Lima", FIRST_RUN)]
    )


def test_dim_date_logs_out_of_range_orders(spark, source_dir, caplog):
    dates_df = marts.dim_date(
        spark, source_dir, run_time=datetime(2020, 1, 1), start=date(2025, 3, 1)
    )
    assert row_multiset(dates_df.select("date_key")) == row_multiset([(20250301,)])
    assert "1 orders are dated outside" in caplog.text


def test_masked_customers_are_not_published_without_a_salt(spark, source_dir, tmp_path):
    with pytest.raises(ValueError, match="salt"):
        marts.mask_pii(spark, source_dir, str(tmp_path))


def test_reports_do_not_write_names_or_emails_to_scratch_dirs(spark, source_dir):
    input_files = reports.scd7_as_was_as_is(spark, source_dir).inputFiles()
    scratch_df = spark.read.parquet(
        *[file for file in input_files if source_dir not in file]
    )
    assert not {"first_name", "last_name", "full_name", "email"} & set(
        scratch_df.columns
    )


def test_build_rejects_check_on_unknown_model(reopen):
    with pytest.raises(ValueError, match="stg_staff"):
        reopen().build([replace(KNOWN_EMPLOYEE_REGION, table="stg_staff")])


@pytest.mark.parametrize("job", [star.star_revenue, star.star_margin_by_region])
def test_materialized_star_matches_results_from_sources(
    spark, source_dir, first_build, job
):
    result_df = job(spark, source_dir, first_build)
    assert all(first_build in file for file in result_df.inputFiles())
    assert row_multiset(result_df) == row_multiset(job(spark, source_dir))


def test_materialized_star_matches_reference_sql_on_edge_cases(
    spark, odd_shop, tmp_path
):
    Warehouse(Shop(spark, odd_shop, str(tmp_path))).build(checks=())
    product_jobs = star.star_revenue, star.snowflake_revenue, star.star_margin_by_region
    for job in (*product_jobs, star.monthly_revenue_mart, star.customer_timeline):
        assert_matches_sql(
            job(spark, odd_shop, str(tmp_path)), sql_for(job.__name__), odd_shop
        )


def test_cli_runs_sql_and_violations_commands(source_dir, first_build, capsys):
    query = """SELECT sum(net_amount) FROM marts.fact_orders
    JOIN source.orders USING (order_id) JOIN stg_customers USING (customer_id)"""
    assert cli.main(["sql", source_dir, first_build, query]) == 0
    assert "28.79" in capsys.readouterr().out
    assert (
        cli.main(
            ["violations", source_dir, first_build, "stg_orders.order_id", "unique"]
        )
        == 0
    )


def test_cli_exits_nonzero_on_failed_check(odd_shop, first_build):
    assert cli.main(["test", odd_shop, first_build]) == 1


def test_cli_runs_job_with_typed_options(spark, source_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    cli.main(
        ["run", "point_lookup", source_dir, "--order-id", "2", "--output", output_dir]
    )
    assert row_multiset(
        spark.read.parquet(output_dir).select("channel")
    ) == row_multiset([("store",)])
