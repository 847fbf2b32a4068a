"""Data quality checks for the shop's models and source tables."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from martsmith.functions.money import ONE_CENT, round_to_cents, zero_if_null
from martsmith.operators.joins import lookup_join
from martsmith.operators.sizing import spread
from martsmith.plans.models import FACT_ORDERS, order_payments, order_totals
from martsmith.quality.checks import (
    Check,
    QueryCheck,
    TableResolver,
    accepted_values,
    not_negative,
    not_null,
    relationships,
    satisfies,
    unique,
)
from martsmith.quality.contract import matches_contract
from martsmith.quality.ranges import valid_scd_ranges
from martsmith.sources.shop_schema import (
    CHANNELS,
    DATABASE_TABLES,
    ORDER_FEED,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    SALES_REGIONS,
    SEGMENTS,
)


def filter_billable_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that are not cancelled."""
    return orders.where(col("order_status") != "cancelled")


def find_mismatched_payments(
    lines: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    tolerance: Decimal = ONE_CENT,
) -> DataFrame:
    """Return individual payments that do not match their billable order's line total.

    This catches join fan-out and incorrect formulas, which row-level checks miss.
    """
    totals = order_totals(lines).join(
        spread(filter_billable_orders(orders), "order_id"), "order_id", "left_semi"
    )
    paid_amounts = payments.select("order_id", col("amount").alias("amount_paid"))
    exceeds_tolerance = F.abs(col("net_amount_total") - col("amount_paid")) > lit(
        tolerance
    )
    mismatched = lookup_join(
        paid_amounts, totals, "order_id", "inner", where=exceeds_tolerance
    )
    return mismatched.select("order_id", "net_amount_total", "amount_paid")


def find_unsettled_orders(
    lines: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    tolerance: Decimal = ONE_CENT,
) -> DataFrame:
    """Return billable orders whose payment and line totals differ, classified by ``finding``."""
    due = zero_if_null("net_amount_total")
    paid = zero_if_null("amount_paid")
    finding = (
        when(col("amount_paid").isNull(), "no_payment")
        .when(col("line_count").isNull(), "no_lines")
        .when(paid < due, "underpaid")
        .otherwise("overpaid")
    )
    return (
        filter_billable_orders(orders)
        .join(order_totals(lines), "order_id", "left")
        .join(order_payments(payments), "order_id", "left")
        .select(
            "order_id",
            due.alias("net_amount_total"),
            paid.alias("amount_paid"),
            round_to_cents(paid - due).alias("difference"),
            finding.alias("finding"),
        )
        .where(F.abs("difference") > lit(tolerance))
    )


def _reconcile_payments(tables: TableResolver) -> DataFrame:
    return find_mismatched_payments(
        tables("fact_orders"), tables("stg_orders"), tables("stg_payments")
    )


def _keys(table: str, *columns: str) -> list[Check]:
    return [check(table, column) for column in columns for check in (unique, not_null)]


def _required_foreign_key(
    table: str, column: str, parent: str, key: str | None = None
) -> list[Check]:
    return [not_null(table, column), relationships(table, column, parent, key)]


WAREHOUSE_CHECKS: tuple[Check, ...] = (
    *_keys("region_country_map", "country"),
    not_null("region_country_map", "region"),
    *_keys("stg_customers", "customer_id", "email"),
    accepted_values("stg_customers", "segment", SEGMENTS),
    *_keys("stg_products", "product_id", "sku"),
    not_negative("stg_products", "unit_cost"),
    not_negative("stg_products", "unit_price"),
    *_keys("stg_employees", "employee_id"),
    *_keys("stg_orders", "order_id"),
    *_required_foreign_key("stg_orders", "customer_id", "stg_customers"),
    accepted_values("stg_orders", "order_status", ORDER_STATUSES),
    accepted_values("stg_orders", "channel", CHANNELS),
    *_keys("stg_order_items", "order_item_id"),
    *_required_foreign_key("stg_order_items", "order_id", "stg_orders"),
    *_required_foreign_key("stg_order_items", "product_id", "stg_products"),
    not_negative("stg_order_items", "quantity"),
    not_negative("stg_order_items", "net_amount"),
    *_keys("stg_payments", "payment_id"),
    *_required_foreign_key("stg_payments", "order_id", "stg_orders"),
    not_negative("stg_payments", "amount"),
    *_keys("dim_customers", "customer_key"),
    not_null("dim_customers", "customer_id"),
    *_keys("dim_products", "product_key", "product_id"),
    *_keys("dim_employees", "employee_key", "employee_id"),
    *_keys("dim_date", "date_key", "date_day"),
    *_keys("fact_orders", "order_item_id"),
    *_required_foreign_key("fact_orders", "order_date_key", "dim_date", "date_key"),
    *_required_foreign_key("fact_orders", "customer_key", "dim_customers"),
    relationships("fact_orders", "product_key", "dim_products"),
    not_negative("fact_orders", "quantity"),
    not_negative("fact_orders", "net_amount"),
    QueryCheck("fact_orders", "order_id", "reconciliation", _reconcile_payments),
)

# The source database does not constrain employee regions, so the warehouse must validate them.
KNOWN_EMPLOYEE_REGION = accepted_values("stg_employees", "region", SALES_REGIONS)

# For teams that also gate builds on valid SCD ranges and the fact table's schema contract.
STRICT_CHECKS: tuple[Check, ...] = (
    *WAREHOUSE_CHECKS,
    KNOWN_EMPLOYEE_REGION,
    valid_scd_ranges("dim_customers", "customer_id"),
    relationships("fact_orders", "employee_key", "dim_employees"),
    matches_contract(FACT_ORDERS),
)


def _foreign_key(table: str, column: str, parent: str) -> Check:
    return relationships(table, column, parent, name="foreign_key")


def _one_of(table: str, column: str, values: tuple[str, ...]) -> Check:
    return satisfies(
        table, column, "accepted_values", lambda value: value.isin(*values)
    )


def _at_least(table: str, column: str, min_value: int) -> Check:
    return satisfies(table, column, "range", lambda value: value >= min_value)


# Constraints that the source database enforces on write. Landed files do not enforce them.
DATABASE_CONSTRAINTS: tuple[Check, ...] = (
    *(
        not_null(table.name, column)
        for table in DATABASE_TABLES
        for column in table.required
    ),
    *(unique(table.name, table.key) for table in DATABASE_TABLES),
    unique("customers", "email"),
    unique("products", "sku"),
    _foreign_key("order_headers", "customer_id", "customers"),
    _foreign_key("order_headers", "employee_id", "employees"),
    _foreign_key("order_items", "order_id", "order_headers"),
    _foreign_key("order_items", "product_id", "products"),
    _foreign_key("payments", "order_id", "order_headers"),
    _foreign_key("customer_address_history", "customer_id", "customers"),
    _one_of("customers", "segment", SEGMENTS),
    _one_of("order_headers", "order_status", ORDER_STATUSES),
    _one_of("order_headers", "channel", CHANNELS),
    _one_of("payments", "payment_method", PAYMENT_METHODS),
    _at_least("products", "unit_cost", 0),
    _at_least("products", "unit_price", 0),
    _at_least("order_items", "quantity", 1),
    _at_least("order_items", "unit_price", 0),
    satisfies(
        "order_items", "discount_pct", "range", lambda value: value.between(0, 100)
    ),
    _at_least("payments", "amount", 0),
)


def _feed_constraints() -> tuple[Check, ...]:
    """Derive the order feed's constraints from those on order headers and items.

    Skip uniqueness and the ``order_id`` foreign key, as the feed has duplicate IDs and new orders.
    """
    inherited_checks = {
        (check.column, check.name): replace(check, table=ORDER_FEED.name)
        for check in DATABASE_CONSTRAINTS
        if check.table in ("order_headers", "order_items")
        and check.column in ORDER_FEED.columns
        and check.name != "unique"
    }
    del inherited_checks["order_id", "foreign_key"]
    return tuple(inherited_checks.values())


FEED_CONSTRAINTS = _feed_constraints()
