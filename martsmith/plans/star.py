"""Star schema queries over the order fact table and its dimensions.

Given the ``warehouse_dir`` of a built warehouse, these jobs read its materialized marts. Otherwise
they derive only the required part of the star schema from the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct

from martsmith.functions.dates import month_start
from martsmith.functions.money import TOTAL_TYPE, sum_amount
from martsmith.operators.effective import VersionLookup
from martsmith.operators.joins import lookup_join
from martsmith.operators.normalize import snowflake
from martsmith.operators.rows import fill_nulls
from martsmith.operators.sizing import spread
from martsmith.plans import models
from martsmith.plans.shop import Shop
from martsmith.plans.warehouse import Warehouse

_LABELS = ["customer_region", "employee_region", "category"]


class StoredStar:
    """Star schema backed by a warehouse's materialized marts."""

    def __init__(self, shop: Shop) -> None:
        self.shop = shop
        self._read = Warehouse(shop).read

    def products(self) -> DataFrame:
        """Read the product dimension."""
        return self._read("dim_products")

    def sales(self) -> DataFrame:
        """Join the fact table to the date dimension."""
        return _join_calendar(self._read("fact_orders"), self._read("dim_date"))

    def product_sales(self, products: DataFrame) -> DataFrame:
        """Join sales to ``products``, pre-aggregating by month and product to avoid join skew."""
        grouped_sales = self.sales().groupBy("year", "month_name", "product_key")
        totals = grouped_sales.agg(sum_amount("net_amount").alias("net_amount"))
        return lookup_join(totals, products, "product_key", "inner")

    def customer_sales(self, customer_id: int) -> tuple[DataFrame, DataFrame]:
        """Return a customer's versions and the fact rows that reference them."""
        versions = self._read("dim_customers").where(col("customer_id") == customer_id)
        return versions, lookup_join(
            self._read("fact_orders"), versions, "customer_key", "left_semi"
        )

    def labelled_sales(self) -> DataFrame:
        """Return sales with margin, customer region, employee region and product category."""
        dimensions = [
            self._read("dim_customers").selectExpr(
                "customer_key", "region AS customer_region"
            ),
            self._read("dim_employees").selectExpr(
                "employee_key", "region AS employee_region"
            ),
            self.products().select("product_key", "category"),
        ]
        sales = self.sales()
        for dimension in dimensions:
            sales = lookup_join(sales, dimension, dimension.columns[0])
        return spread(sales, "order_id")


class DerivedStar:
    """Equivalent of :class:`StoredStar`, computed from only the sources each query needs."""

    def __init__(self, shop: Shop) -> None:
        self.shop = shop

    def products(self) -> DataFrame:
        """Build the product dimension."""
        return self.shop.dim_products()

    def sales(self) -> DataFrame:
        """Build fact rows with date attributes, skipping the other dimension key lookups."""
        fact = models.fact_orders(self.shop.order_items(), self.shop.orders())
        return _join_calendar(fact, self.shop.dim_date())

    def product_sales(self, products: DataFrame) -> DataFrame:
        """Join sales to ``products`` on the natural key, so the dimension is joined only once."""
        fact = models.fact_orders(
            self.shop.order_items(), self.shop.orders(), carry=["product_id"]
        )
        return lookup_join(
            _join_calendar(fact, self.shop.dim_date()), products, "product_id", "inner"
        )

    def customer_sales(self, customer_id: int) -> tuple[DataFrame, DataFrame]:
        """Return a customer's versions and fact rows, using predicate pushdown on the ID."""
        customer_filter = col("customer_id") == customer_id
        history = self.shop.customer_versions().where(customer_filter)
        versions = history.select("*", models.customer_key(), models.is_current())
        items = self.shop.order_items()
        orders = self.shop.orders().where(customer_filter)
        return versions, models.fact_orders(
            items, orders, models.customer_keys(versions)
        )

    def labelled_sales(self) -> DataFrame:
        """Enrich sales with attributes instead of keys to avoid joining each dimension twice."""
        shop = self.shop
        customers = shop.dim_customers().withColumnRenamed("region", "customer_region")
        employees = shop.dim_employees().selectExpr(
            "employee_id", "region AS employee_region"
        )
        regions = VersionLookup.of(customers, "customer_id", ["customer_region"])
        orders = lookup_join(
            models.with_order_keys(shop.orders(), regions), employees, "employee_id"
        )
        items = models.with_product_costs(
            shop.order_items(), self.products(), "category"
        )
        return _join_calendar(
            models.order_lines(items, spread(orders, "order_id")), shop.dim_date()
        )


def star_revenue(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate revenue by year, month and product category across all order statuses."""
    star = _open_star(spark, source_dir, warehouse_dir)
    return (
        star.product_sales(
            star.products().select("product_key", "product_id", "category")
        )
        .groupBy("year", "month_name", "category")
        .agg(sum_amount("net_amount").alias("revenue"))
    )


def monthly_revenue_mart(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate revenue by month of the date dimension, from line amounts rounded to cents."""
    sales = _open_star(spark, source_dir, warehouse_dir).sales()
    month = month_start("date_day").alias("month_start")
    return sales.groupBy(month).agg(sum_amount("net_amount").alias("revenue"))


def star_margin_by_region(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate orders, revenue and margin by quarter, customer and employee region, and category.

    The customer's region is resolved as of the order date.
    """
    sales = _open_star(spark, source_dir, warehouse_dir).labelled_sales()
    return (
        sales.fillna(models.UNKNOWN, _LABELS)
        .groupBy("year", "quarter", *_LABELS)
        .agg(
            count_distinct("order_id").alias("order_count"),
            sum_amount("net_amount").alias("revenue"),
            F.sum("margin_amount").cast(TOTAL_TYPE).alias("margin"),
        )
    )


def snowflake_revenue(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write normalized product and category tables, then join them to report revenue."""
    star = _open_star(spark, source_dir, warehouse_dir)
    hierarchy = ["category", "subcategory"]
    normalized_products, outrigger = snowflake(
        star.products(), hierarchy, "category_key"
    )
    products = (
        star.shop.table("snowflake", "dim_products").replace(normalized_products).read()
    )
    categories = (
        star.shop.table("snowflake", "dim_categories").replace(outrigger).read()
    )

    revenue = (
        star.product_sales(products.select("product_key", "product_id", "category_key"))
        .groupBy("year", "month_name", "category_key")
        .agg(sum_amount("net_amount").alias("revenue"))
    )
    category_revenue = lookup_join(revenue, categories, "category_key", "inner")
    return category_revenue.select("year", "month_name", *hierarchy, "revenue")


def customer_timeline(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    customer_id: int = 1,
) -> DataFrame:
    """Return every version of a customer with its order count and revenue."""
    versions, lines = _open_star(spark, source_dir, warehouse_dir).customer_sales(
        customer_id
    )
    sales = lines.groupBy("customer_key").agg(
        count_distinct("order_id").alias("order_count"),
        sum_amount("net_amount").alias("revenue"),
    )
    attributes = versions.select(
        "customer_key", "city", "valid_from", "valid_to", "is_current"
    )
    timeline = attributes.join(sales, "customer_key", "left")
    return fill_nulls(timeline, {"order_count": 0, "revenue": 0})


def _open_star(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> StoredStar | DerivedStar:
    shop = Shop(spark, source_dir, warehouse_dir)
    return DerivedStar(shop) if warehouse_dir is None else StoredStar(shop)


def _join_calendar(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Inner join to the date dimension, dropping orders outside its date range."""
    # Safe to broadcast: the date dimension has one row per day regardless of data volume.
    dates = broadcast(dim_date.withColumnRenamed("date_key", "order_date_key"))
    return fact.join(dates, "order_date_key")
