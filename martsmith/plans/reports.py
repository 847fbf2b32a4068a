"""Reports on orders, lines and payments that do not require a materialized warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_add,
    datediff,
    desc,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    when,
    year,
)

from martsmith.functions.dates import month_start
from martsmith.functions.money import TOTAL_TYPE, zero_if_null, sum_amount
from martsmith.operators.calendar import build_calendar
from martsmith.operators.joins import lookup_join, needed_by
from martsmith.operators.measures import (
    deduplicate_to_grain,
    drill_across,
    estimate_distinct,
    weighted_average,
)
from martsmith.operators.rows import fill_nulls, top_n_rows, row_counts
from martsmith.plans import models
from martsmith.plans.rules import filter_billable_orders
from martsmith.plans.shop import RUN_TIME, Shop
from martsmith.plans.warehouse import Warehouse
from martsmith.scratch import written
from martsmith.sources.shop_schema import SOURCES

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def point_lookup(spark: SparkSession, source_dir: str, order_id: int = 42) -> DataFrame:
    """Look up an order by ID. Predicate pushdown lets the scan skip other row groups."""
    return (
        Shop(spark, source_dir)
        .source("order_headers")
        .where(col("order_id") == order_id)
    )


def table_row_counts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the rows in each source table and mart. Without a warehouse, marts are computed."""
    shop = Shop(spark, source_dir, warehouse_dir)
    dim_builders = (
        shop.dim_customers,
        shop.dim_products,
        shop.dim_employees,
        shop.dim_date,
    )
    tables = {name: shop.source(name) for name in SOURCES}
    for build_mart in (*dim_builders, shop.fact_orders):
        name = build_mart.__name__
        tables[name] = Warehouse(shop).read(name) if warehouse_dir else build_mart()
    return row_counts(tables)


def fact_preview(spark: SparkSession, source_dir: str, count: int = 5) -> DataFrame:
    """Preview the first ``count`` rows of the order fact, which is mostly keys and measures."""
    shop = Shop(spark, source_dir)
    matched_items = lookup_join(
        shop.order_items(), shop.orders(), "order_id", "left_semi"
    )
    items = written(top_n_rows(matched_items, ["order_item_id"], count), "first-lines")
    return shop.facts_of(items, needed_by(shop.orders(), items, "order_id"))


def orders_with_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders with the customer's current name and city."""
    shop = Shop(spark, source_dir)
    customers = models.stg_customers(shop.source("customers"))
    joined = lookup_join(shop.orders(), customers, "customer_id", "inner")
    return joined.select("order_id", "order_date", "full_name", "city")


def order_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return calendar attributes and order counts for each day from the first order to the last."""
    orders = Shop(spark, source_dir).orders()
    orders_by_day = orders.groupBy(col("order_date").alias("date_day"))
    daily_counts = written(
        orders_by_day.agg(F.count("*").alias("order_count")), "orders-per-day"
    )
    bounds = daily_counts.agg(
        F.min("date_day").alias("first"), F.max("date_day").alias("last")
    )
    offsets = bounds.select(
        "first", explode(sequence(lit(0), datediff("last", "first")))
    )
    dates = build_calendar(offsets.select(date_add("first", "col").alias("date_day")))
    return dates.join(daily_counts, "date_day", "left").fillna({"order_count": 0})


def monthly_revenue_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute unrounded monthly revenue directly from the normalized source tables."""
    lines = Shop(spark, source_dir).order_lines()
    revenue = F.sum(models.exact_line_amount()).cast("decimal(38,6)").alias("revenue")
    return lines.groupBy(month_start("order_date").alias("month_start")).agg(revenue)


def order_invoice_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the amount due for non-cancelled orders, rounded to cents per order, not per line."""
    shop = Shop(spark, source_dir)
    exact_amount = F.sum(models.exact_line_amount()).alias("exact_amount")
    amounts = shop.source("order_items").groupBy("order_id").agg(exact_amount)
    invoices = filter_billable_orders(shop.orders()).join(amounts, "order_id", "left")
    return invoices.select("order_id", zero_if_null("exact_amount").alias("amount_due"))


def order_net_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the line count and net amount for each order."""
    orders = Shop(spark, source_dir).orders_with_totals()
    return orders.select("order_id", "line_count", "net_amount_total")


def payments_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the total paid and the latest payment time for each order."""
    return models.order_payments(Shop(spark, source_dir).payments())


def top_orders_by_lines(
    spark: SparkSession, source_dir: str, count: int = 5
) -> DataFrame:
    """Return the orders with the most lines, illustrating the fact's order-line grain."""
    orders = Shop(spark, source_dir).orders_with_totals()
    line_counts = orders.select("order_id", col("line_count").alias("line_items"))
    return top_n_rows(line_counts, [desc("line_items"), "order_id"], count)


def degenerate_dim_counts(
    spark: SparkSession, source_dir: str, count: int = 10
) -> DataFrame:
    """Return the degenerate dimensions and line counts of the first ``count`` orders."""
    orders = Shop(spark, source_dir).orders_with_totals()
    line_counts = orders.select("order_id", "order_status", "channel", "line_count")
    return top_n_rows(line_counts, ["order_id"], count)


def grain_safe_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare payment totals at line grain (overcounted), at order grain and in the source."""
    shop = Shop(spark, source_dir)
    line_counts = shop.orders_with_totals().select("order_id", "line_count")
    orders = models.order_payments(shop.payments()).join(
        line_counts, "order_id", "left"
    )
    amount_paid = col("amount_paid")
    line_count = col("line_count")
    return orders.agg(
        sum_amount(amount_paid * line_count).alias("naive_sum"),
        sum_amount(when(line_count > 0, amount_paid)).alias("grain_safe_sum"),
        sum_amount(amount_paid).alias("source_total"),
    )


def days_to_ship_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average days to ship by month and channel, counting each order once rather than per line."""
    shop = Shop(spark, source_dir)
    orders = models.order_lines(
        deduplicate_to_grain(shop.order_items(), "order_id"), shop.orders()
    )
    return orders.groupBy(
        month_start("order_date").alias("month_start"), "channel"
    ).agg(
        F.count("*").alias("order_count"),
        F.count("days_to_ship").alias("shipped_orders"),
        avg("days_to_ship").alias("avg_days_to_ship"),
    )


def weighted_discount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the average discount by category and channel, weighted by gross line amount."""
    lines = _lines_with_category(Shop(spark, source_dir), "inner")
    gross_amount = col("quantity") * col("unit_price")
    return lines.groupBy("category", "channel").agg(
        sum_amount(gross_amount).alias("gross_amount"),
        weighted_average("discount_pct", gross_amount).alias("weighted_discount_pct"),
    )


def drill_across_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare orders and returns by month and category. Returns count in the month recorded."""
    lines = _lines_with_category(Shop(spark, source_dir), "left")
    returned_at = when(col("order_status") == "returned", col("updated_at"))
    # Orders and returns come from the same lines, so aggregate both in a single pass.
    summary = written(
        fill_nulls(lines, {"category": models.UNKNOWN})
        .groupBy(
            "category",
            month_start("order_date").alias("ordered"),
            month_start(returned_at).alias("returned"),
        )
        .agg(F.sum("quantity").alias("quantity"), F.sum("net_amount").alias("amount")),
        "orders-and-returns",
    )

    def select_measures(process: str) -> DataFrame:
        df = summary.where(isnotnull(process)).select(
            process, "category", "quantity", "amount"
        )
        return df.toDF(
            "month_start", "category", f"{process}_quantity", f"{process}_amount"
        )

    comparison = drill_across(
        [select_measures("ordered"), select_measures("returned")],
        ["month_start", "category"],
    )
    amount_cols = ("ordered_amount", "returned_amount")
    return comparison.withColumns(
        {name: col(name).cast(TOTAL_TYPE) for name in amount_cols}
    )


def scd7_as_was_as_is(
    spark: SparkSession, source_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compare revenue by customer region and segment at order time (as-was) and now (as-is)."""
    shop = Shop(spark, source_dir, run_time=run_time)
    pii_cols = ("first_name", "last_name", "full_name", "email", "city", "country")
    versions = written(shop.dim_customers().drop(*pii_cols), "customer-groups")
    # The fact holds both the durable customer_id and the version's customer_key.
    fact = models.customer_keys(versions).attach(
        shop.orders_with_totals(), "order_date"
    )
    net_total = sum_amount("net_amount_total").alias("net")
    revenue = fact.groupBy("customer_id", "customer_key").agg(net_total)

    group_key = struct("region", "segment")
    as_was = versions.select("customer_key", group_key.alias("as_was"))
    as_is = versions.where("is_current").select("customer_id", group_key.alias("as_is"))
    joined = lookup_join(
        lookup_join(revenue, as_was, "customer_key"), as_is, "customer_id"
    )
    unpivoted = joined.select(
        "net", posexplode(array("as_was", "as_is")).alias("side", "group")
    )

    def sum_revenue(side: int) -> Column:
        return sum_amount(when(col("side") == side, col("net")))

    return (
        unpivoted.select("group.*", "side", "net")
        .fillna(models.UNKNOWN)
        .groupBy("region", "segment")
        .agg(
            sum_revenue(0).alias("revenue_as_was"),
            sum_revenue(1).alias("revenue_as_is"),
        )
    )


def approx_distinct_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct buyers by month and category, with subtotals and a grand total."""
    lines = _lines_with_category(Shop(spark, source_dir), "inner")
    grouping_sets = {
        "month_category": ["month_start", "category"],
        "month": ["month_start"],
        "category": ["category"],
        "all": [],
    }
    lines_with_month = lines.withColumn("month_start", month_start("order_date"))
    estimates = estimate_distinct(lines_with_month, "customer_id", grouping_sets)
    return estimates.withColumnsRenamed(
        {"row_count": "line_count", "distinct_values": "buyers"}
    )


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value by year and channel."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "net_amount_total", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    orders = Shop(spark, source_dir).orders_with_totals()
    return orders.groupBy(year("order_date").alias("year"), "channel").agg(
        F.count("*").alias("order_count"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )


def _lines_with_category(shop: Shop, how: str) -> DataFrame:
    """Return lines with header columns and category. An ``inner`` join drops unmatched products."""
    categories = shop.source("products").select("product_id", "category")
    return lookup_join(shop.order_lines(), categories, "product_id", how)
