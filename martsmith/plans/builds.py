"""Jobs that build or test the whole warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from martsmith.functions.money import TOTAL_TYPE, sum_amount
from martsmith.operators.bitmaps import (
    is_integer_key,
    build_id_bitmaps,
    bitmap_cardinality,
)
from martsmith.operators.joins import lookup_join, with_dimensions
from martsmith.operators.rows import labelled_union, row_counts, summary_table
from martsmith.plans.rules import KNOWN_EMPLOYEE_REGION, WAREHOUSE_CHECKS
from martsmith.plans.shop import RUN_TIME, Shop
from martsmith.plans.warehouse import ModelResult, Warehouse
from martsmith.quality.checks import Check
from martsmith.quality.differences import key_coverage

# The primary key columns of each materialized model.
TABLE_KEYS = {
    "customers_snapshot": ("customer_id", "valid_from"),
    "dim_customers": ("customer_key",),
    "dim_products": ("product_key",),
    "dim_employees": ("employee_key",),
    "dim_date": ("date_key",),
    "fact_orders": ("order_item_id",),
}

# The source of each mart, as (staging model, join key, amount column to reconcile).
LOADED_FROM = {
    "dim_customers": ("stg_customers", "customer_id", None),
    "dim_products": ("stg_products", "product_id", None),
    "dim_employees": ("stg_employees", "employee_id", None),
    "fact_orders": ("stg_order_items", "order_item_id", "net_amount"),
    "star": ("stg_order_items", "order_item_id", "net_amount"),
}


def warehouse_build(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build and test the star schema; report each model's status, row count and failed checks."""
    warehouse = Warehouse(Shop(spark, source_dir, warehouse_dir, run_time=run_time))
    return build_report(warehouse, warehouse.build()).select(
        "model",
        "status",
        when(col("status") != "skipped", col("readable_rows")).alias("row_count"),
        "failed_checks",
    )


def warehouse_first_build(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run an initial load without customer history and return the fact joined to its dimensions."""
    shop = Shop(spark, source_dir, warehouse_dir, run_time=run_time)
    warehouse = Warehouse(shop, replay_extracts=False)
    warehouse.build(checks=())

    read = warehouse.read
    # Join products before customers to avoid shuffling the wider customer columns again.
    dimensions = {
        "product_key": read("dim_products").select("product_key", "sku"),
        "customer_key": read("dim_customers").withColumnRenamed(
            "full_name", "customer_name"
        ),
        "employee_key": read("dim_employees").selectExpr(
            "employee_key", "full_name employee_name"
        ),
        "order_date_key": read("dim_date").withColumnRenamed(
            "date_key", "order_date_key"
        ),
    }
    star = with_dimensions(read("fact_orders"), dimensions)
    dim_columns = [
        "customer_key",
        "customer_name",
        "region",
        "sku",
        "employee_name",
        "date_day",
    ]
    return star.select("order_item_id", *dim_columns, "net_amount", "margin_amount")


def warehouse_build_blocked(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    new_checks: Sequence[Check] = (KNOWN_EMPLOYEE_REGION,),
) -> DataFrame:
    """Build, rebuild with ``new_checks``, and report what is blocked and what remains readable."""
    warehouse = Warehouse(Shop(spark, source_dir, warehouse_dir, run_time=run_time))
    warehouse.build()
    return build_report(warehouse, warehouse.build([*WAREHOUSE_CHECKS, *new_checks]))


def warehouse_test(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run all declared checks on a warehouse, building one first if ``warehouse_dir`` is None."""
    warehouse = Warehouse(Shop(spark, source_dir, warehouse_dir, run_time=run_time))
    if warehouse_dir is None:
        warehouse.build(checks=())
    return warehouse.test()


def check_load_completeness(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile each mart with its source: row counts, missing/extra/duplicate keys and revenue.

    An existing warehouse is not modified. If ``warehouse_dir`` is None, a new one is built first.
    """
    warehouse = Warehouse(Shop(spark, source_dir, warehouse_dir))
    if warehouse_dir is None:
        warehouse.build(checks=())

    def summarize_coverage(target: str) -> DataFrame:
        sides = ("source", "target")
        has_amount = lit(LOADED_FROM[target][2] is not None)
        return load_coverage(warehouse, target).agg(
            *[
                zeroifnull(F.sum(f"{side}_rows")).alias(f"{side}_rows")
                for side in sides
            ],
            count_if(col("finding") == "missing").alias("missing_keys"),
            count_if(col("finding") == "extra").alias("extra_keys"),
            count_if("repeated").alias("repeated_keys"),
            *[
                when(has_amount, sum_amount(f"{s}_amount")).alias(f"{s}_amount")
                for s in sides
            ],
        )

    return labelled_union(
        "target", {target: summarize_coverage(target) for target in LOADED_FROM}
    )


def load_coverage(warehouse: Warehouse, target: str) -> DataFrame:
    """Return the :func:`key_coverage` of a mart against its source.

    The ``star`` target covers only fact rows that match both the date and product dimensions.
    """
    source, key, amount_column = LOADED_FROM[target]
    read = warehouse.read
    if target != "star":
        return key_coverage(read(source), read(target), key, amount_column)
    date_keys = read("dim_date").select(col("date_key").alias("order_date_key"))
    date_matched = lookup_join(
        read("fact_orders"), date_keys, "order_date_key", "left_semi"
    )
    star = lookup_join(date_matched, read("dim_products"), "product_key", "left_semi")
    return key_coverage(read(source), star, key, amount_column)


def build_report(warehouse: Warehouse, results: Sequence[ModelResult]) -> DataFrame:
    """Return each model's build result with its post-build row count as ``readable_rows``."""
    report = summary_table(
        warehouse.spark,
        [(result.model, result.status, result.failed_checks) for result in results],
        "model string, status string, failed_checks int",
    )
    readable = {
        name: warehouse.read(name)
        for name in warehouse.models
        if warehouse.is_built(name)
    }
    return report.join(
        row_counts(readable).toDF("model", "readable_rows"), "model", "left"
    )


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return row count, distinct key count and revenue per stored table for completeness checks."""

    def compute_totals(name: str) -> DataFrame:
        df = warehouse.read(name)
        key_columns = TABLE_KEYS[name]
        is_fact = name == "fact_orders"
        row_count = count("*")
        distinct_keys = count_distinct(*key_columns)
        if is_fact and is_integer_key(df, *key_columns):
            # Use bitmaps, since a distinct count would shuffle every line with its own subtotals.
            subtotals = count("*").alias("lines"), F.sum("net_amount").alias(
                "net_amount"
            )
            df = build_id_bitmaps(df, *key_columns, *subtotals)
            row_count, distinct_keys = (
                zeroifnull(F.sum(n)) for n in ("lines", bitmap_cardinality())
            )
        revenue = sum_amount("net_amount") if is_fact else lit(None).cast(TOTAL_TYPE)
        return df.agg(
            row_count.alias("row_count"),
            distinct_keys.alias("distinct_keys"),
            revenue.alias("net_amount_total"),
        )

    return labelled_union(
        "table_name", {name: compute_totals(name) for name in TABLE_KEYS}
    )


def version_usage(warehouse: Warehouse) -> DataFrame:
    """Return each customer version with the count of fact rows referencing it as ``fact_lines``."""
    versions = warehouse.read("dim_customers").select(
        "customer_key", "customer_id", "city", "valid_from", "valid_to", "is_current"
    )
    fact = warehouse.read("fact_orders")
    line_counts = fact.groupBy("customer_key").agg(count("*").alias("fact_lines"))
    return versions.join(line_counts, "customer_key", "left").fillna({"fact_lines": 0})
