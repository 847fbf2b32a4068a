"""Jobs that load a Data Vault of customers and orders and build a mart from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from martsmith.functions.dates import timestamp_ntz_literal
from martsmith.operators.joins import lookup_join
from martsmith.operators.measures import drill_across
from martsmith.operators.rows import fill_nulls, latest_per_key
from martsmith.operators.vault import load_hub, load_link, load_satellite
from martsmith.plans.models import UNKNOWN
from martsmith.plans.shop import RUN_TIME, Shop


def vault_hub(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the customer hub with each ID's earliest load timestamp and record source."""
    shop = Shop(spark, source_dir, warehouse_dir, run_time=run_time)
    load_times = {
        "customer_change_log": col("received_at"),
        "customer_extracts": col("extracted_at"),
        "customers": timestamp_ntz_literal(run_time),
        "order_feed": col("received_at"),
    }
    sources = {
        name: shop.source(name).withColumn("load_ts", ts)
        for name, ts in load_times.items()
    }
    table = shop.table("vault", "hub_customer")
    load_hub(table, sources, "customer_id")
    return table.read()


def vault_link(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the append-only link between orders, customers and products."""
    shop = Shop(spark, source_dir, warehouse_dir, run_time=run_time)
    sources = {
        "order_items": shop.order_lines().withColumn(
            "load_ts", timestamp_ntz_literal(run_time)
        ),
        "order_feed": shop.source("order_feed").withColumnRenamed(
            "received_at", "load_ts"
        ),
    }
    hub_keys = {"customer_id": "customer_hub_key", "product_id": "product_hub_key"}
    table = shop.table("vault", "link_order")
    load_link(table, sources, ["order_id", "customer_id", "product_id"], hub_keys)
    return table.read()


def vault_satellite(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the customer address satellite, appending only new or changed addresses."""
    shop = Shop(spark, source_dir, warehouse_dir)
    table = shop.table("vault", "sat_customer_address")
    for extract in shop.customer_archive().one_by_one(table):
        load_satellite(
            table, extract, "customer_id", ["city", "country"], "address_hash"
        )
    return table.read()


def vault_to_mart(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the vault and build the country mart using only the vault tables."""
    resolved_dir = Shop(spark, source_dir, warehouse_dir).warehouse_dir
    return country_mart(
        vault_hub(spark, source_dir, resolved_dir, run_time),
        vault_link(spark, source_dir, resolved_dir, run_time),
        vault_satellite(spark, source_dir, resolved_dir),
    )


def country_mart(hub: DataFrame, link: DataFrame, satellite: DataFrame) -> DataFrame:
    """Count distinct customers, orders and products by the customer's current country."""
    addresses = latest_per_key(
        satellite.select("hub_key", "load_ts", "country"), "hub_key", ["load_ts"]
    )
    hub_with_country = hub.select("hub_key").join(
        addresses.drop("load_ts"), "hub_key", "left"
    )
    customers = fill_nulls(hub_with_country, {"country": UNKNOWN})

    links = link.withColumnRenamed("customer_hub_key", "hub_key")
    purchases = lookup_join(links, customers, "hub_key", "inner")
    customer_counts = customers.groupBy("country").agg(
        count("*").alias("customer_count")
    )
    purchase_counts = purchases.groupBy("country").agg(
        count_distinct("order_id").alias("order_count"),
        count_distinct("product_hub_key").alias("product_count"),
    )
    return drill_across([customer_counts, purchase_counts], ["country"])
