"""Streaming job that processes customer changes and order events in a single query."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from martsmith.operators.joins import lookup_join, needed_by
from martsmith.operators.merge import upsert
from martsmith.operators.rows import latest_per_key
from martsmith.plans import models
from martsmith.plans.history import open_change_history
from martsmith.plans.models import EVENT_ORDER
from martsmith.plans.rekeying import repair_customer_keys
from martsmith.plans.shop import RUN_TIME, Shop
from martsmith.scratch import cached
from martsmith.sources.shop_schema import CUSTOMER_CHANGE_LOG, ORDER_FEED
from martsmith.streaming.feeds import TriggerConfig, consume_stream, read_feed

_LINE = (
    "order_item_id",
    "event_id",
    "order_id",
    "customer_id",
    "order_status",
    "order_date_key",
)


def stream_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Incrementally update customer history and the order fact table, even if either feed lags.

    Each micro-batch reads from both feeds, so each table has a single writer. An order line is
    written with the best available customer version, if any, and rekeyed when its customer changes.
    Every step is idempotent, so an interrupted batch can safely be replayed.
    """
    shop = Shop(spark, source_dir, warehouse_dir, run_time=run_time)
    history = open_change_history(shop, "live")
    fact = shop.table("live", "fact_orders", models.MERGED_FACT_LAYOUT)

    def apply_customer_changes(changes: DataFrame) -> None:
        history.apply(changes)
        if fact.exists():
            with cached(changes.select("customer_id").distinct()) as changed_ids:
                repair_customer_keys(fact, history.table.read(), changed_ids)

    def upsert_orders(events: DataFrame) -> None:
        customer_keys = models.version_keys(
            needed_by(history.table.read(), events, "customer_id")
        )
        latest_lines = latest_per_key(
            models.stg_order_events(events), "order_item_id", EVENT_ORDER
        )
        keyed_lines = models.with_order_keys(latest_lines, customer_keys)
        updates = keyed_lines.select(*_LINE, "customer_key", "net_amount", "updated_at")
        upsert(fact, updates, "order_item_id", newer_by=EVENT_ORDER)

    def process_batch(batch: DataFrame, _batch_id: str) -> None:
        changes, events = (
            batch.dropna(subset=feed).select(f"{feed}.*") for feed in batch.columns
        )
        with cached(changes), cached(events):
            if not changes.isEmpty():
                apply_customer_changes(changes)
            upsert_orders(events)

    change_log, order_feed = (
        read_feed(spark, source_dir, spec, pace).select(struct("*").alias(spec.name))
        for spec in (CUSTOMER_CHANGE_LOG, ORDER_FEED)
    )
    consume_stream(
        change_log.unionByName(order_feed, allowMissingColumns=True),
        process_batch,
        fact,
        pace,
    )

    customers = models.dim_customers(
        history.table.read(), shop.source("region_country_map")
    )
    attributes = customers.select("customer_key", "region", "segment")
    return lookup_join(fact.read(), attributes, "customer_key").select(
        *_LINE, *attributes.columns, "net_amount"
    )
