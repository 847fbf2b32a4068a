"""The shop's star schema models, each implemented as a pure DataFrame transformation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from martsmith.functions.dates import date_key, date_to_key
from martsmith.functions.keys import surrogate_key
from martsmith.functions.money import (
    AMOUNT_TYPE,
    round_to_cents,
    discounted_amount,
    zero_if_null,
)
from martsmith.functions.text import full_name, lower_case
from martsmith.operators.calendar import build_calendar, date_spine
from martsmith.operators.effective import VersionLookup
from martsmith.operators.joins import lookup_join
from martsmith.operators.rows import fill_nulls
from martsmith.operators.snapshots import CheckStrategy, Snapshot
from martsmith.sources.shop_schema import (
    CUSTOMER_ATTRIBUTES,
    ID,
    ORDER_HEADERS,
    ORDER_ITEMS,
    PAYMENTS,
    PERCENT,
    PRICE,
    TEXT,
)
from martsmith.sources.spec import TableSpec
from martsmith.sources.table import PartitionLayout

CALENDAR_START = date(2023, 1, 1)
CALENDAR_HORIZON = timedelta(days=90)

UNKNOWN = "Unknown"
UNCATEGORIZED = "Uncategorized"

# A change to any of these creates a new customer version. A name change alone does not.
TRACKED_ATTRIBUTES = ("city", "country", "segment", "email")
CUSTOMER_SNAPSHOT = Snapshot(
    "customer_id", CUSTOMER_ATTRIBUTES, CheckStrategy(TRACKED_ATTRIBUTES)
)

# Sort key for order feed events: a later event supersedes an earlier one.
EVENT_ORDER = ("updated_at", "event_id")

# Order fact schema: degenerate dimensions, foreign keys, line measures, order measures.
FACT_ORDERS = TableSpec(
    "fact_orders",
    {
        "order_item_id": ID,
        "order_id": ID,
        "order_status": TEXT,
        "channel": TEXT,
        "order_date_key": "int",
        "customer_key": TEXT,
        "product_key": TEXT,
        "employee_key": TEXT,
        "quantity": "int",
        "unit_price": PRICE,
        "discount_pct": PERCENT,
        "net_amount": AMOUNT_TYPE,
        "cost_amount": AMOUNT_TYPE,
        "margin_amount": AMOUNT_TYPE,
        "days_to_ship": "int",
        "amount_paid": AMOUNT_TYPE,
    },
    optional=("employee_key", "days_to_ship"),
)
FACT_COLUMNS = tuple(FACT_ORDERS.columns)
FACT_LAYOUT = PartitionLayout(
    "order_month",
    "int(order_date_key div 100)",
    ("order_item_id",),
    "rebalance",
    compact=True,
)
# Layout for merge targets: each month partition is split into disjoint order_item_id ranges.
MERGED_FACT_LAYOUT = replace(FACT_LAYOUT, spread="range")

# A narrow fact holds the unhashed inputs of each surrogate key; null if unknown.
_KEY_PARTS = {
    "customer_key": ("_customer", "_customer_from"),
    "product_key": ("_product",),
    "employee_key": ("_employee",),
}
# Narrow fact columns are grouped by grain to improve shuffle compression: the values shared by
# an order's lines form one long repeated sequence instead of many short ones.
_NARROW_COLUMNS = (
    (
        "discount_pct",
        "quantity",
        "unit_price",
        "unit_cost",
        "_product",
        "order_item_id",
    ),
    ("order_id", "amount_paid", "_customer", "_customer_from", "_employee"),
    ("days_to_ship", "order_date_key", "order_status", "channel"),
)


def exact_line_amount() -> Column:
    """Return the discounted line amount to six decimal places."""
    return discounted_amount("quantity", "unit_price", "discount_pct")


def net_amount() -> Column:
    """Return the discounted line amount rounded to cents."""
    return round_to_cents(exact_line_amount()).alias("net_amount")


def days_to_ship() -> Column:
    """Return the days from order to shipment, or null if not yet shipped."""
    return datediff("ship_date", "order_date").alias("days_to_ship")


def customer_key() -> Column:
    """Return the surrogate key of a customer version."""
    return surrogate_key("customer_id", "valid_from").alias("customer_key")


def is_current() -> Column:
    """Return whether a version is current (``valid_to`` is null)."""
    return col("valid_to").isNull().alias("is_current")


def order_date_between(first_day: date, last_day: date) -> Column:
    """Return an inclusive order date filter that enables partition pruning by month."""
    start_key = date_to_key(first_day)
    end_key = date_to_key(last_day)
    partition_filter = col(FACT_LAYOUT.partition).between(
        start_key // 100, end_key // 100
    )
    return partition_filter & col("order_date_key").between(start_key, end_key)


def _name_columns() -> list[Column | str]:
    return [
        "first_name",
        "last_name",
        full_name("first_name", "last_name").alias("full_name"),
    ]


def stg_customers(customers: DataFrame) -> DataFrame:
    """Stage customers, adding a full name and lowercasing the email."""
    email = lower_case("email").alias("email")
    passthrough_cols = ["city", "country", "segment", "created_at", "updated_at"]
    return customers.select("customer_id", *_name_columns(), email, *passthrough_cols)


def stg_employees(employees: DataFrame) -> DataFrame:
    """Stage employees, adding a full name."""
    return employees.select("employee_id", *_name_columns(), "role", "region")


def stg_products(products: DataFrame) -> DataFrame:
    """Stage products, adding the unit margin and a default for null subcategories."""
    attr_cols = ["product_id", "sku", "product_name", "category", "subcategory"]
    unit_margin = round_to_cents(col("unit_price") - col("unit_cost")).alias(
        "unit_margin"
    )
    return fill_nulls(products, {"subcategory": UNCATEGORIZED}).select(
        *attr_cols,
        "unit_cost",
        "unit_price",
        unit_margin,
        "is_active",
        "created_at",
        "updated_at",
    )


def stg_orders(headers: DataFrame) -> DataFrame:
    """Stage order headers, adding ``days_to_ship``."""
    id_cols = ["order_id", "customer_id", "employee_id"]
    date_cols = ["order_date", "ship_date", days_to_ship()]
    return headers.select(
        *id_cols, "order_status", "channel", *date_cols, "created_at", "updated_at"
    )


def stg_order_items(items: DataFrame) -> DataFrame:
    """Stage order lines, adding ``net_amount``."""
    return items.select(*ORDER_ITEMS.columns, net_amount())


def stg_payments(payments: DataFrame) -> DataFrame:
    """Stage payments, selecting the source columns unchanged."""
    return payments.select(*PAYMENTS.columns)


def with_order_defaults(events: DataFrame) -> DataFrame:
    """Fill null channels and discounts in feed events with the source database defaults."""
    defaults = {
        "channel": ORDER_HEADERS.defaults["channel"],
        "discount_pct": ORDER_ITEMS.defaults["discount_pct"],
    }
    return fill_nulls(events, defaults)


def stg_order_events(events: DataFrame) -> DataFrame:
    """Stage feed events, adding the same derived columns as staged orders and lines."""
    return with_order_defaults(events).select("*", net_amount(), days_to_ship())


def order_payments(payments: DataFrame) -> DataFrame:
    """Return the total paid and the latest payment time for each order with payments."""
    return payments.groupBy("order_id").agg(
        round_to_cents(F.sum("amount")).alias("amount_paid"),
        F.max("paid_at").alias("last_paid_at"),
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate staged lines or fact rows to a line count and net amount per order."""
    return lines.groupBy("order_id").agg(
        count("*").alias("line_count"),
        round_to_cents(F.sum("net_amount")).alias("net_amount_total"),
    )


def with_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add payment totals to orders. Pre-aggregating avoids join fan-out from instalments."""
    joined = orders.join(order_payments(payments), "order_id", "left")
    return joined.withColumn("amount_paid", zero_if_null("amount_paid"))


def int_orders_enriched(
    orders: DataFrame, employees: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per order, enriched with the employee's region and payment totals."""
    regions = employees.select("employee_id", col("region").alias("employee_region"))
    id_cols = ["order_id", "customer_id", "employee_id"]
    date_cols = ["order_date", "ship_date", "days_to_ship"]
    orders_with_region = lookup_join(orders, regions, "employee_id").select(
        *id_cols, "employee_region", "order_status", "channel", *date_cols
    )
    return with_payments(orders_with_region, payments)


def with_region(df: DataFrame, region_map: DataFrame) -> DataFrame:
    """Add the sales region by country. If a country has several, use the first alphabetically."""
    regions = region_map.groupBy("country").agg(F.min("region").alias("region"))
    return fill_nulls(lookup_join(df, regions, "country"), {"region": UNKNOWN})


def dim_customers(snapshot: DataFrame, region_map: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with a surrogate key and region per version."""
    attr_cols = [*_name_columns(), "email", "city", "country", "region", "segment"]
    return with_region(snapshot, region_map).select(
        customer_key(),
        "customer_id",
        *attr_cols,
        "valid_from",
        "valid_to",
        is_current(),
    )


def dim_products(products: DataFrame) -> DataFrame:
    """Build the SCD Type 1 dimension from staged products, including inactive ones."""
    keyed_products = products.select(
        surrogate_key("product_id").alias("product_key"), "*"
    )
    return keyed_products.drop("created_at", "updated_at")


def dim_employees(employees: DataFrame) -> DataFrame:
    """Build the SCD Type 1 dimension from staged employees."""
    keyed_employees = employees.select(
        surrogate_key("employee_id").alias("employee_key"), "*"
    )
    return keyed_employees.drop("first_name", "last_name")


def dim_date(
    spark: SparkSession, run_time: datetime, start: date = CALENDAR_START
) -> DataFrame:
    """Build the date dimension from ``start`` to 90 days after ``run_time``."""
    return build_calendar(date_spine(spark, start, run_time.date() + CALENDAR_HORIZON))


def customer_keys(dimension: DataFrame) -> VersionLookup:
    """Build a point-in-time ``customer_key`` lookup from the customer dimension."""
    return VersionLookup.of(dimension, "customer_id", ["customer_key"])


def version_keys(versions: DataFrame) -> VersionLookup:
    """Like :func:`customer_keys`, but for a customer history without surrogate keys."""
    return customer_keys(
        versions.select("customer_id", "valid_from", "valid_to", customer_key())
    )


def version_starts(versions: DataFrame) -> VersionLookup:
    """Like :func:`version_keys`, but looks up ``valid_from`` for use in :func:`narrow_fact`."""
    versions_with_start = versions.withColumn("_customer_from", col("valid_from"))
    return VersionLookup.of(versions_with_start, "customer_id", ["_customer_from"])


def with_order_keys(
    orders: DataFrame,
    customers: VersionLookup | None = None,
    employees: DataFrame | None = None,
) -> DataFrame:
    """Add the date key and a foreign key for each dimension provided."""
    orders = orders.withColumn("order_date_key", date_key("order_date"))
    if customers is not None:
        orders = customers.attach(orders, "order_date")
    if employees is not None:
        orders = lookup_join(
            orders, employees.select("employee_id", "employee_key"), "employee_id"
        )
    return orders


def with_product_costs(
    lines: DataFrame, products: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add the product's key and ``extra_cols``, plus cost and margin at its current unit cost."""
    costs = products.select("product_id", "product_key", "unit_cost", *extra_cols)
    return _with_margin(lookup_join(lines, costs, "product_id"))


def _with_margin(lines: DataFrame) -> DataFrame:
    cost = col("quantity") * col("unit_cost")
    amount_cols = {
        "cost_amount": round_to_cents(cost),
        "margin_amount": round_to_cents(col("net_amount") - cost),
    }
    return lines.withColumns(amount_cols).drop("unit_cost")


def order_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join order lines to their headers, dropping orphaned lines."""
    return items.join(orders, "order_id")


def fact_orders(
    items: DataFrame,
    orders: DataFrame,
    customers: VersionLookup | None = None,
    products: DataFrame | None = None,
    employees: DataFrame | None = None,
    payments: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build the transaction fact at order-line grain, excluding the columns of omitted inputs.

    ``carry`` lists additional order or line columns to pass through.
    """
    return widen_fact(
        narrow_fact(items, orders, customers, products, employees, payments, carry)
    )


def narrow_fact(
    items: DataFrame,
    orders: DataFrame,
    customers: VersionLookup | None = None,
    products: DataFrame | None = None,
    employees: DataFrame | None = None,
    payments: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Apply the joins of :func:`fact_orders`, deferring derived columns to :func:`widen_fact`.

    Hashed keys and amounts dominate row size, so they are best added after the last shuffle.
    Order-level values are computed once per order, and products are joined before the header.
    Payments and lines are joined last, so they share a single shuffle of the orders.
    """
    orders = with_order_keys(orders, customers)
    if employees is not None:
        employee_ids = employees.selectExpr("employee_id", "employee_id AS _employee")
        orders = lookup_join(orders, employee_ids, "employee_id")
    if payments is not None:
        orders = with_payments(orders, payments)
    if products is not None:
        costs = products.selectExpr("product_id", "product_id AS _product", "unit_cost")
        items = lookup_join(items.drop("net_amount"), costs, "product_id")
    lines = order_lines(items, orders)
    if "_customer_from" in lines.columns:
        lines = lines.withColumn("_customer", col("customer_id"))
    output_cols = dict.fromkeys(chain(*_NARROW_COLUMNS, FACT_COLUMNS))
    return lines.select(
        *[name for name in output_cols if name in lines.columns], *carry
    )


def widen_fact(lines: DataFrame) -> DataFrame:
    """Add surrogate keys and amounts to :func:`narrow_fact` rows, placing extra columns last."""
    for key, input_cols in _KEY_PARTS.items():
        if input_cols[0] in lines.columns:
            lines = lines.withColumn(key, surrogate_key(*input_cols)).drop(*input_cols)
    if "unit_cost" in lines.columns:
        lines = _with_margin(lines.select("*", net_amount()))
    extra_cols = [name for name in lines.columns if name not in FACT_COLUMNS]
    return lines.select(
        *[name for name in FACT_COLUMNS if name in lines.columns], *extra_cols
    )


def event_facts(
    events: DataFrame,
    customers: VersionLookup,
    products: DataFrame,
    employees: DataFrame,
) -> DataFrame:
    """Add the order fact's keys and line measures to feed events. No header join is needed."""
    keyed_events = with_order_keys(stg_order_events(events), customers, employees)
    return with_product_costs(keyed_events, products)
