"""Jobs that refresh a single dimension or fact of the marts layer directly from the sources."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, quarter, year

from martsmith.functions.dates import date_key
from martsmith.functions.money import sum_amount
from martsmith.operators.calendar import monthly_snapshot
from martsmith.operators.joins import lookup_join
from martsmith.operators.masking import MaskingPolicy
from martsmith.operators.measures import roll_up_balance
from martsmith.plans import models, staging
from martsmith.plans.rules import filter_billable_orders
from martsmith.plans.shop import RUN_TIME, Shop
from martsmith.sources.table import PartitionLayout

log = logging.getLogger(__name__)

CUSTOMER_PRIVACY = MaskingPolicy(
    hashed=("email",),
    dropped=("customer_id", "first_name", "last_name", "full_name", "city"),
)

# Only for trying out masking in a scratch directory. This salt is public and offers no protection.
DEMO_SALT = "demo-salt"

# Files hold disjoint order_id ranges, so an order is never split across files.
LINES_BY_MONTH_AND_ORDER = PartitionLayout(
    "order_month", "year(order_date) * 100 + month(order_date)", ("order_id",), "range"
)
PAYMENTS_BY_MONTH = PartitionLayout(
    "paid_month", "int(paid_date_key div 100)", ("payment_id",), "rebalance"
)
RETURNS_BY_MONTH = PartitionLayout(
    "return_month", "int(return_date_key div 100)", ("order_item_id",), "rebalance"
)

FIRST_BALANCE_MONTH = date(2023, 1, 1)
LAST_BALANCE_MONTH = date(2025, 12, 1)


def dim_customers(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh the SCD Type 2 customer dimension, with a surrogate key and region per version."""
    shop = Shop(spark, source_dir, warehouse_dir, run_time=run_time)
    table = shop.table("marts", "dim_customers")
    return table.replace(shop.dim_customers()).read()


def dim_products(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the SCD Type 1 product dimension, with a surrogate key and unit margin."""
    shop = Shop(spark, source_dir, warehouse_dir)
    table = shop.table("marts", "dim_products")
    return table.replace(
        models.dim_products(staging.stg_products(spark, source_dir))
    ).read()


def dim_employees(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the SCD Type 1 employee dimension, with a surrogate key."""
    shop = Shop(spark, source_dir, warehouse_dir)
    table = shop.table("marts", "dim_employees")
    return table.replace(
        models.dim_employees(staging.stg_employees(spark, source_dir))
    ).read()


def dim_date(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    start: date = models.CALENDAR_START,
) -> DataFrame:
    """Refresh the date dimension from ``start`` to 90 days after ``run_time``.

    Logs the number of orders dated outside that range.
    """
    shop = Shop(spark, source_dir, warehouse_dir)
    dates = (
        shop.table("marts", "dim_date")
        .replace(models.dim_date(spark, run_time, start))
        .read()
    )
    end = dates.agg(F.max("date_day")).collect()[0][0]
    out_of_range_count = (
        shop.orders().where(~col("order_date").between(start, end)).count()
    )
    level = logging.WARNING if out_of_range_count else logging.INFO
    log.log(
        level,
        "%d orders are dated outside the calendar of %s to %s",
        out_of_range_count,
        start,
        end,
    )
    return dates


def mask_pii(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    salt: str | None = None,
    policy: MaskingPolicy = CUSTOMER_PRIVACY,
) -> DataFrame:
    """Refresh the PII-masked customer dimension. Writing to a warehouse requires a ``salt``."""
    if warehouse_dir and not salt:
        raise ValueError(
            "give a secret salt to publish masked customers in a warehouse"
        )
    shop = Shop(spark, source_dir, warehouse_dir, run_time=run_time)
    masked = policy.apply(shop.dim_customers(), salt or DEMO_SALT)
    table = shop.table("marts", "dim_customers_masked")
    return table.replace(masked).read()


def fact_orders(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh the order-line fact: exact revenue, cost, margin and point-in-time customer keys."""
    shop = Shop(spark, source_dir, warehouse_dir, run_time=run_time)
    table = shop.table("marts", "fact_orders", models.FACT_LAYOUT)
    lines = shop.narrow_fact(shop.customer_versions())
    return table.replace(lines, widen=models.widen_fact).read()


def fact_date_range(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = date(2024, 12, 15),
    last_day: date = date(2025, 2, 14),
) -> DataFrame:
    """Read a date range from the order fact, pruning the other month partitions.

    If ``warehouse_dir`` is not given, the fact table is built and written first.
    """
    shop = Shop(spark, source_dir, warehouse_dir)
    table = shop.table("marts", "fact_orders", models.FACT_LAYOUT)
    if warehouse_dir is None:
        table.replace(
            shop.narrow_fact(shop.customer_versions()), widen=models.widen_fact
        )
    return table.read(models.order_date_between(first_day, last_day))


def fact_table_layout(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write order lines partitioned by month and clustered by order, and return monthly totals.

    This layout lets a query for one month or one order skip most files.
    """
    shop = Shop(spark, source_dir, warehouse_dir)
    lines = shop.order_lines()
    columns = [
        "order_item_id",
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "net_amount",
    ]
    table = shop.table("marts", "order_lines", LINES_BY_MONTH_AND_ORDER)
    stored_lines = table.replace(lines.select(*columns)).scan()
    return stored_lines.groupBy("order_month").agg(
        count("*").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        sum_amount("net_amount").alias("net_amount_total"),
    )


def fact_payments(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh the payment fact on conformed dimensions, with the customer key as of payment."""
    shop = Shop(spark, source_dir, warehouse_dir, run_time=run_time)
    payments = lookup_join(shop.payments(), shop.orders(), "order_id")
    keyed_payments = shop.customer_keys().attach(payments, "paid_at")
    fact = keyed_payments.select(
        "payment_id",
        "order_id",
        "payment_method",
        date_key("paid_at").alias("paid_date_key"),
        date_key("order_date").alias("order_date_key"),
        "customer_key",
        "amount",
    )
    table = shop.table("marts", "fact_payments", PAYMENTS_BY_MONTH)
    return table.replace(fact).read()


def fact_returns(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh the returned-line fact on conformed dimensions, dated by ``updated_at``."""
    shop = Shop(spark, source_dir, warehouse_dir, run_time=run_time)
    returned_orders = shop.orders().where(col("order_status") == "returned")
    keyed_orders = shop.customer_keys().attach(returned_orders, "updated_at")
    lines = models.order_lines(shop.order_items(), keyed_orders)
    fact = models.with_product_costs(lines, shop.dim_products()).select(
        "order_item_id",
        "order_id",
        date_key("updated_at").alias("return_date_key"),
        date_key("order_date").alias("order_date_key"),
        "customer_key",
        "product_key",
        "quantity",
        "net_amount",
        datediff(col("updated_at").cast("date"), "order_date").alias("days_to_return"),
    )
    return shop.table("marts", "fact_returns", RETURNS_BY_MONTH).replace(fact).read()


def periodic_snapshot(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_month: date = FIRST_BALANCE_MONTH,
    last_month: date = LAST_BALANCE_MONTH,
) -> DataFrame:
    """Refresh the snapshot of month-end customer balances, including months with no activity."""
    shop = Shop(spark, source_dir, warehouse_dir)
    balances = account_balances(shop, first_month, last_month)
    table = shop.table("marts", "fact_account_balances")
    return table.replace(balances.drop("segment")).read()


def semi_additive_balance(
    spark: SparkSession,
    source_dir: str,
    first_month: date = FIRST_BALANCE_MONTH,
    last_month: date = LAST_BALANCE_MONTH,
) -> DataFrame:
    """Roll up balances by quarter and segment, summing across customers but not across months."""
    balances = account_balances(Shop(spark, source_dir), first_month, last_month)
    quarter_cols = {"year": year("month_start"), "quarter": quarter("month_start")}
    return roll_up_balance(
        balances.withColumns(quarter_cols),
        ["year", "quarter", "segment"],
        period="month_start",
        balance="balance",
        flows=["billed", "paid"],
    )


def account_balances(shop: Shop, first_month: date, last_month: date) -> DataFrame:
    """Return ``billed``, ``paid`` and the outstanding ``balance`` per customer and month."""
    invoices = filter_billable_orders(shop.orders_with_totals()).select(
        "customer_id",
        col("order_date").alias("day"),
        col("net_amount_total").alias("billed"),
    )
    payments = lookup_join(shop.payments(), shop.orders(), "order_id", "inner").select(
        "customer_id",
        col("paid_at").cast("date").alias("day"),
        col("amount").alias("paid"),
    )
    return monthly_snapshot(
        shop.source("customers").select("customer_id", "segment"),
        invoices.unionByName(payments, allowMissingColumns=True),
        "customer_id",
        at="day",
        flows=["billed", "paid"],
        balance_change=col("billed") - col("paid"),
        first_month=first_month,
        last_month=last_month,
    )
