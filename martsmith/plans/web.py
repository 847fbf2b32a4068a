"""Jobs that link web page views to the warehouse's customers and products."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    nullif,
    split,
)

from martsmith.functions.dates import date_key, month_start
from martsmith.functions.text import normalize_stock_code, normalize_email
from martsmith.operators.joins import flag_outcome_within, lookup_join
from martsmith.operators.matching import group_linked_keys, match_identifiers
from martsmith.operators.normalize import build_bridge_table
from martsmith.operators.rows import earliest_per_key, union_all
from martsmith.plans.shop import RUN_TIME, Shop
from martsmith.sources.shop_schema import OFFER_SLOTS
from martsmith.sources.table import PartitionLayout

VIEWS_BY_MONTH = PartitionLayout(
    "view_month", "year(viewed_at) * 100 + month(viewed_at)", ("view_id",), "rebalance"
)


def conform_source(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Map each web login to a customer by current or historical email address."""
    shop = Shop(spark, source_dir, warehouse_dir)
    logins = (
        shop.source("page_views")
        .select("view_id", normalize_email("login_email").alias("login"))
        .where(col("login") != "")
        .groupBy("login")
        .agg(count_distinct("view_id").alias("view_count"))
    )
    mapping = match_identifiers(
        logins, _known_logins(shop), "login", "customer_id"
    ).select("login", "match_status", "customer_id", "candidates", "view_count")
    return shop.table("marts", "map_logins").replace(mapping).read()


def fact_page_views(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the factless fact table of product page views, whose only measure is the row count."""
    shop = Shop(spark, source_dir, warehouse_dir, run_time=run_time)
    return (
        shop.table("marts", "fact_page_views", VIEWS_BY_MONTH)
        .replace(build_page_view_facts(shop))
        .read()
    )


def build_page_view_facts(shop: Shop) -> DataFrame:
    """Return deduplicated page views with their date, customer and product dimension keys."""
    views = shop.customer_keys().attach(_views_with_customer_id(shop), "viewed_at")
    return with_product(
        views, product_catalogue(shop.dim_products(), "product_key")
    ).select(
        "view_id",
        "viewed_at",
        date_key("viewed_at").alias("view_date_key"),
        "customer_key",
        "product_key",
    )


def view_to_order_conversion(
    spark: SparkSession, source_dir: str, days: int = 7
) -> DataFrame:
    """Count total, identified and converted page views by month and category.

    A view converts if the same customer orders the product within ``days`` days after viewing it.
    """
    shop = Shop(spark, source_dir)
    categories = product_catalogue(shop.source("products"), "category")
    views = with_product(_views_with_customer_id(shop), categories)
    flagged_views = flag_outcome_within(
        views.where(isnotnull("product_id")),
        shop.order_lines(),
        ["customer_id", "product_id"],
        event_time="viewed_at",
        outcome_time="created_at",
        within=timedelta(days=days),
        flag="converted",
    )
    return flagged_views.groupBy(
        month_start("viewed_at").alias("month_start"), "category"
    ).agg(
        count("*").alias("view_count"),
        count("customer_id").alias("identified_views"),
        count_if("converted").alias("converted_views"),
    )


def normalize_repeating_group(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Explode each page view's cart list and offer columns into a bridge table joinable on SKU."""
    shop = Shop(spark, source_dir, warehouse_dir)
    page_views = shop.source("page_views")
    views = page_views.select("view_id", "cart_skus", *OFFER_SLOTS).dropDuplicates(
        ["view_id"]
    )
    groups = {"cart": split("cart_skus", ","), "offer": array(*OFFER_SLOTS)}
    table = shop.table("marts", "bridge_view_skus")
    return table.replace(build_bridge_table(views, "view_id", groups, "sku")).read()


def duplicate_customer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group duplicate customer accounts that are transitively linked by shared emails."""
    groups = group_linked_keys(
        _known_logins(Shop(spark, source_dir)), "customer_id", "login"
    )
    return groups.withColumnRenamed("master", "master_customer_id")


def product_catalogue(products: DataFrame, *columns: str) -> DataFrame:
    """Build a lookup of ``product_id`` and ``columns`` keyed by normalized SKU.

    If several products share a SKU, keep the one with the lowest ``product_id``.
    """
    keyed_df = products.select(
        normalize_stock_code("sku").alias("_code"), "product_id", *columns
    )
    return earliest_per_key(keyed_df, "_code", ["product_id"])


def with_product(views: DataFrame, product_lookup: DataFrame) -> DataFrame:
    """Join page views to a :func:`product_catalogue` lookup on normalized SKU."""
    keyed_df = views.withColumn("_code", normalize_stock_code("sku"))
    return lookup_join(keyed_df, product_lookup, "_code").drop("_code")


def _known_logins(shop: Shop) -> DataFrame:
    """Return all current and historical customer emails as ``login``, with blanks set to null."""
    login = nullif(normalize_email("email"), lit("")).alias("login")
    sources = ("customers", "customer_extracts")
    return union_all(shop.source(name).select("customer_id", login) for name in sources)


def _views_with_customer_id(shop: Shop) -> DataFrame:
    """Deduplicate page views and add ``customer_id`` where the login matches a single customer."""
    login = normalize_email("login_email").alias("login")
    views = shop.source("page_views").select("view_id", "viewed_at", "sku", login)
    distinct_views = views.dropDuplicates(["view_id"])
    return match_identifiers(
        distinct_views, _known_logins(shop), "login", "customer_id"
    )
