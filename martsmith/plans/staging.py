"""Jobs that register the staging and intermediate models as temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsmith.plans import models
from martsmith.plans.shop import Shop


def register_view(name: str, rows: DataFrame) -> DataFrame:
    """Register ``rows`` as the temporary view ``name`` and return the view as a DataFrame."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a view of customers with full names and lowercase emails."""
    customers = Shop(spark, source_dir).source("customers")
    return register_view("stg_customers", models.stg_customers(customers))


def stg_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a view of employees with full names."""
    employees = Shop(spark, source_dir).source("employees")
    return register_view("stg_employees", models.stg_employees(employees))


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a view of products with unit margins and a default for missing subcategories."""
    products = Shop(spark, source_dir).source("products")
    return register_view("stg_products", models.stg_products(products))


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a view of order headers with the days from order to shipment."""
    return register_view("stg_orders", Shop(spark, source_dir).orders())


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a view of order lines with each line's exact net amount."""
    return register_view("stg_order_items", Shop(spark, source_dir).order_items())


def stg_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a view of payments with their declared column types."""
    return register_view("stg_payments", Shop(spark, source_dir).payments())


def int_orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a view of orders enriched with the employee's region and payment totals."""
    enriched = models.int_orders_enriched(
        stg_orders(spark, source_dir),
        stg_employees(spark, source_dir),
        stg_payments(spark, source_dir),
    )
    return register_view("int_orders_enriched", enriched)
