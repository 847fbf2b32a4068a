"""Jobs that run data quality checks and profiling on the shop's data and report the results."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from martsmith.functions.money import ONE_CENT
from martsmith.operators.rows import labelled_union, union_all
from martsmith.operators.snapshots import get_latest_polled_rows
from martsmith.plans import models, rules
from martsmith.plans.shop import RUN_TIME, Shop
from martsmith.quality import profiling
from martsmith.quality.checks import (
    accepted_values,
    not_negative,
    not_null,
    find_failing_rows,
    relationships,
    run_checks,
    unique,
)
from martsmith.quality.differences import diff_by_key
from martsmith.quality.freshness import evaluate_freshness
from martsmith.quality.ranges import find_range_violations
from martsmith.sources.shop_schema import (
    CHANNELS,
    CUSTOMER_ATTRIBUTES,
    ORDER_STATUSES,
    SALES_REGIONS,
    SEGMENTS,
)

# The timestamp column used to measure each source's freshness.
LOADED_AT = {
    "customers": "updated_at",
    "products": "updated_at",
    "order_headers": "updated_at",
    "payments": "paid_at",
    "customer_extracts": "extracted_at",
    "customer_change_log": "received_at",
    "order_feed": "received_at",
    "page_views": "received_at",
}

# The expected functional dependency in each table, as (determinant, dependent).
SUPPOSED_DEPENDENCIES = {
    "customers": ("city", "country"),
    "products": ("subcategory", "category"),
    "order_items": ("product_id", "unit_price"),
    "order_feed": ("order_id", "customer_id"),
}

# The table pairs that analysts join, grouped by join key.
JOINED_TABLES = {
    "customer_id": (
        ("customers", "order_headers"),
        ("customers", "customer_address_history"),
        ("order_headers", "customer_address_history"),
    ),
    "order_id": (
        ("order_headers", "order_items"),
        ("order_headers", "payments"),
        ("order_items", "payments"),
    ),
    "product_id": (("products", "order_items"),),
    "employee_id": (("employees", "order_headers"),),
}

_LINE_NUMBERS = ("quantity", "unit_price", "discount_pct")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate customer emails, event IDs and view IDs."""
    shop = Shop(spark, source_dir)
    tables = {
        "stg_customers": models.stg_customers(shop.source("customers")),
        "order_feed": shop.source("order_feed"),
        "page_views": shop.source("page_views"),
    }
    checks = [
        unique("stg_customers", "email"),
        unique("order_feed", "event_id"),
        unique("page_views", "view_id"),
    ]
    violations = {
        check.target: check.violations(tables.get).select(
            col(check.column).cast("string").alias("key_value"), "occurrences"
        )
        for check in checks
    }
    return labelled_union("target", violations)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order events with a null in a required column, along with their delivery counts."""
    required = ("customer_id", "product_id", "order_status", "channel", "order_date")
    checks = {
        column: not_null("order_feed", column) for column in (*required, *_LINE_NUMBERS)
    }
    violations = find_failing_rows(
        Shop(spark, source_dir).source("order_feed"), checks, "column_name"
    )
    return violations.groupBy("event_id", "column_name").agg(
        count("*").alias("occurrences")
    )


def check_not_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order events with a negative quantity, price or discount."""
    checks = {column: not_negative("order_feed", column) for column in _LINE_NUMBERS}
    violations = find_failing_rows(
        Shop(spark, source_dir).source("order_feed"), checks, "column_name"
    )
    return violations.select(
        "column_name", "event_id", "order_item_id", "order_id", *_LINE_NUMBERS
    )


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return regions, segments, statuses and channels that are not among the accepted values."""
    shop = Shop(spark, source_dir)
    checks = [
        accepted_values("employees", "region", SALES_REGIONS),
        accepted_values("customers", "segment", SEGMENTS),
        accepted_values("order_feed", "order_status", ORDER_STATUSES),
        accepted_values("order_feed", "channel", CHANNELS),
    ]
    violations = {
        check.target: check.violations(shop.source).withColumnRenamed(
            check.column, "bad_value"
        )
        for check in checks
    }
    return labelled_union("target", violations)


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order events with orphaned foreign keys and fact rows dated outside ``dim_date``."""
    shop = Shop(spark, source_dir)
    marts = {
        "fact_orders": models.fact_orders(shop.order_items(), shop.orders()),
        "dim_date": shop.dim_date(),
    }
    id_columns = {"order_feed": "event_id", "fact_orders": "order_item_id"}
    checks = [
        relationships("order_feed", "customer_id", "customers"),
        relationships("order_feed", "product_id", "products"),
        relationships("order_feed", "employee_id", "employees"),
        relationships("fact_orders", "order_date_key", "dim_date", "date_key"),
    ]

    def get_table(name: str) -> DataFrame:
        return marts[name] if name in marts else shop.source(name)

    violations = {
        check.target: check.violations(get_table).select(
            col(id_columns[check.table]).alias("row_id"),
            col(check.column).cast("long").alias("missing_key"),
        )
        for check in checks
    }
    return labelled_union("target", violations)


def check_reconciliation(
    spark: SparkSession, source_dir: str, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Return payments that differ from their order's line total. Instalments are also flagged."""
    shop = Shop(spark, source_dir)
    return rules.find_mismatched_payments(
        shop.order_items(), shop.orders(), shop.payments(), tolerance
    )


def check_reconciliation_strict(
    spark: SparkSession, source_dir: str, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Return orders that are unpaid, underpaid, overpaid or paid but have no line items."""
    shop = Shop(spark, source_dir)
    return rules.find_unsettled_orders(
        shop.order_items(), shop.orders(), shop.payments(), tolerance
    )


def check_polling_gaps(
    spark: SparkSession, source_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return customers that would be out of sync in a replica that polls on ``updated_at``.

    These come from hard deletes and updates that leave ``updated_at`` unchanged, which only
    snapshots or change data capture (CDC) would detect.
    """
    shop = Shop(spark, source_dir, run_time=run_time)
    polled = get_latest_polled_rows(
        shop.customer_runs(), "customer_id", CUSTOMER_ATTRIBUTES, "updated_at"
    )
    return diff_by_key(
        shop.source("customers"), polled, "customer_id", CUSTOMER_ATTRIBUTES
    )


def check_source_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count violations of each database constraint in the landed tables and the order feed."""
    constraints = [*rules.DATABASE_CONSTRAINTS, *rules.FEED_CONSTRAINTS]
    report = run_checks(spark, Shop(spark, source_dir).source, constraints).drop(
        "passed"
    )
    return report.withColumnsRenamed({"check_name": "rule", "failures": "violations"})


def check_scd_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return address versions whose validity ranges are empty, overlap or leave a gap."""
    history = Shop(spark, source_dir).source("customer_address_history")
    return find_range_violations(history, "customer_id", ["history_id"])


def check_freshness(
    spark: SparkSession,
    source_dir: str,
    check_time: datetime = datetime(2026, 2, 13),
    warn_after_days: float = 7.0,
    error_after_days: float = 60.0,
) -> DataFrame:
    """Report pass, warn or error per source, based on its latest row's age at ``check_time``."""
    shop = Shop(spark, source_dir)
    thresholds = timedelta(days=warn_after_days), timedelta(days=error_after_days)
    freshness = {
        name: evaluate_freshness(shop.source(name), column, check_time, *thresholds)
        for name, column in LOADED_AT.items()
    }
    return labelled_union("table_name", freshness)


def check_functional_dependency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return functional dependency violations, such as a city that maps to two countries."""
    shop = Shop(spark, source_dir)

    def find_violations(name: str, determinant: str, dependent: str) -> DataFrame:
        df = profiling.find_dependency_violations(
            shop.source(name), determinant, dependent
        )
        value = col(determinant).cast("string").alias("determinant")
        return df.select(value, "dependent_values", "row_count")

    violations = {
        name: find_violations(name, *cols)
        for name, cols in SUPPOSED_DEPENDENCIES.items()
    }
    return labelled_union("table_name", violations)


def check_fact_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag fact columns that are constant within each order and must not be summed across lines."""
    fact = Shop(spark, source_dir).fact_orders()
    columns = [
        name for name in fact.columns if name not in ("order_item_id", "order_id")
    ]
    varying_counts = profiling.varying_groups(fact, "order_id", columns)
    report = varying_counts.withColumnRenamed("varying_groups", "varying_orders")
    return report.withColumn("order_level", col("varying_orders") == 0)


def relationship_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the join cardinality (1:1, 1:N, N:1 or M:N) and join size of source table pairs."""
    shop = Shop(spark, source_dir)
    return union_all(
        profiling.profile_join_cardinality(shop.source, key, pairs)
        for key, pairs in JOINED_TABLES.items()
    )


def approx_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile null and approximate distinct counts in the large tables to find candidate keys."""
    shop = Shop(spark, source_dir)
    tables = ("customers", "order_headers", "order_items", "payments")
    profiles = {name: profiling.profile_columns(shop.source(name)) for name in tables}
    return labelled_union("table_name", profiles)
