"""Jobs that maintain or query customer and price history as slowly changing dimensions (SCDs)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martsmith.functions.dates import date_key
from martsmith.operators import snapshots
from martsmith.operators.changes import ChangeFeed, ChangeHistory, Replica
from martsmith.operators.effective import VersionLookup, as_of
from martsmith.operators.history import History, reconstruct_history
from martsmith.operators.rows import top_n_rows, labelled_union
from martsmith.operators.snapshots import HISTORY_LAYOUT, TimestampStrategy, Snapshot
from martsmith.plans.models import (
    CUSTOMER_SNAPSHOT,
    TRACKED_ATTRIBUTES,
    customer_key,
    is_current,
)
from martsmith.plans.shop import RUN_TIME, Shop
from martsmith.sources.shop_schema import CUSTOMER_ATTRIBUTES
from martsmith.sources.table import PartitionLayout

CUSTOMER_CHANGES = ChangeFeed("customer_id", CUSTOMER_ATTRIBUTES)
BY_CUSTOMER = PartitionLayout.by_key("customer_id")

_LOGGED = ("city", "country", "segment")


def customers_snapshot(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """SCD Type 2: snapshot each archived customer extract, then the source at ``run_time``."""
    shop = Shop(spark, source_dir, warehouse_dir, run_time=run_time)
    table = shop.customer_history()
    for extract in shop.customer_archive().before(run_time).one_by_one(table):
        CUSTOMER_SNAPSHOT.load(table, extract)
    CUSTOMER_SNAPSHOT.run(table, shop.source("customers"), run_time)
    return table.read()


def scd0_retain(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """SCD Type 0: retain each customer's original attributes so cohort reports stay stable."""
    shop = Shop(spark, source_dir, warehouse_dir)
    table = shop.table("snapshots", "customers_first_seen")
    for extract in shop.customer_archive().one_by_one(table):
        snapshots.retain_first(table, extract, "customer_id", _LOGGED)
    return table.read()


def scd1_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """SCD Type 1: upsert the customers updated since the previous extract."""
    shop = Shop(spark, source_dir, warehouse_dir)
    table = shop.table("snapshots", "customers_polled", BY_CUSTOMER)
    for extract in shop.customer_archive().one_by_one(table):
        snapshots.overwrite_updated(
            table, extract, "customer_id", CUSTOMER_ATTRIBUTES, "updated_at"
        )
    return table.read()


def scd2_timestamp(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """SCD Type 2: use the source's ``updated_at`` to detect changes and set effective dates."""
    shop = Shop(spark, source_dir, warehouse_dir)
    snapshot = Snapshot(
        "customer_id", CUSTOMER_ATTRIBUTES, TimestampStrategy("updated_at")
    )
    table = shop.table("snapshots", "customers_by_update", HISTORY_LAYOUT)
    for extract in shop.customer_archive().one_by_one(table):
        snapshot.load(table, extract)
    return table.read()


def scd2_change_feed(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """SCD Type 2: build history from CDC events, including deletes and updates between extracts."""
    shop = Shop(spark, source_dir, warehouse_dir, run_time=run_time)
    history = open_change_history(shop, "snapshots")
    history.apply(shop.source("customer_change_log"))
    return history.table.read()


def cdc_apply(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply CDC events to the customer replica."""
    shop = Shop(spark, source_dir, warehouse_dir)
    replica = open_replica(shop, "landing")
    replica.apply(shop.source("customer_change_log"))
    return replica.read()


def open_replica(shop: Shop, layer: str) -> Replica:
    """Return the customer replica, initializing it from the source table on first use."""
    replica = Replica(
        shop.table(layer, "customers_replica", BY_CUSTOMER), CUSTOMER_CHANGES
    )
    replica.start_from(shop.source("customers"))
    return replica


def open_change_history(shop: Shop, layer: str) -> ChangeHistory:
    """Return the CDC-based customer history, initializing it as of the run time on first use."""
    table = shop.table(layer, "customers_history", ChangeHistory.layout("customer_id"))
    history = ChangeHistory(table, CUSTOMER_CHANGES, TRACKED_ATTRIBUTES)
    history.start_from(shop.source("customers"), shop.run_time)
    return history


def scd3_previous(spark: SparkSession, source_dir: str) -> DataFrame:
    """SCD Type 3: return each customer's current and previous city."""
    return _address_history(Shop(spark, source_dir)).current_and_previous("city")


def scd4_split(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """SCD Type 4: write a small current-address table for joins and a separate history table."""
    shop = Shop(spark, source_dir, warehouse_dir)
    addresses = _address_history(shop)
    current = shop.table("marts", "dim_address_current").replace(addresses.current())
    history = shop.table("marts", "dim_address_history").replace(addresses.rows)
    return labelled_union(
        "stored_in", {"current": current.read(), "history": history.read()}
    )


def scd6_hybrid(spark: SparkSession, source_dir: str) -> DataFrame:
    """SCD Type 6: return every address version with the previous city and current attributes."""
    return _address_history(Shop(spark, source_dir)).hybrid(
        current=_LOGGED, previous=["city"]
    )


def fact_customer_moves(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a fact table with one row per address change, with its time, origin and destination."""
    shop = Shop(spark, source_dir, warehouse_dir)
    moves = _address_history(shop).transitions(["city", "country"])
    date_columns = [
        col("valid_from").alias("moved_at"),
        date_key("valid_from").alias("move_date_key"),
    ]
    fact = moves.select(
        "history_id",
        "customer_id",
        *date_columns,
        "from_city",
        "from_country",
        "to_city",
        "to_country",
    )
    return shop.table("marts", "fact_customer_moves").replace(fact).read()


def join_effective_dated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each order to the address effective on its date, handling history gaps and overlaps."""
    shop = Shop(spark, source_dir)
    address_history = shop.source("customer_address_history")
    addresses = VersionLookup.of(
        address_history, "customer_id", ["history_id", *_LOGGED], ["history_id"]
    )
    orders = shop.orders().select("order_id", "customer_id", "order_date")
    return addresses.attach(orders, "order_date", match_column="match_kind")


def history_as_of(
    spark: SparkSession, source_dir: str, moment: datetime = datetime(2024, 6, 1)
) -> DataFrame:
    """Return each customer's address and segment as of ``moment``."""
    valid_versions = as_of(_address_history(Shop(spark, source_dir)).rows, moment)
    return valid_versions.select("history_id", "customer_id", *_LOGGED)


def first_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the numbered address versions of the customer with the lowest ID."""
    return _address_history(Shop(spark, source_dir)).of_lowest_key()


def customer_versions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    count: int = 10,
    customer_id: int | None = None,
) -> DataFrame:
    """Return the first ``count`` versions by customer and start time, optionally filtered by ID."""
    versions = Shop(spark, source_dir, warehouse_dir).customer_versions()
    if customer_id is not None:
        versions = versions.where(col("customer_id") == customer_id)
    return top_n_rows(versions, ["customer_id", "valid_from"], count).select(
        customer_key(), "customer_id", *_LOGGED, "valid_from", "valid_to", is_current()
    )


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive SCD Type 2 price history from order lines, as products store only current prices."""
    lines = Shop(spark, source_dir).order_lines()
    prices = reconstruct_history(lines, "product_id", "order_date", "unit_price")
    return prices.withColumnRenamed("row_count", "line_count")


def _address_history(shop: Shop) -> History:
    df = shop.source("customer_address_history")
    return History(df, "customer_id", ["valid_from", "history_id"])
