"""Streaming jobs over the feed of order line events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from martsmith.functions.money import TOTAL_TYPE, zero_if_null
from martsmith.operators.joins import needed_by
from martsmith.operators.merge import (
    STORED,
    insert_new,
    merge,
    pending_changes,
    write_changes,
)
from martsmith.operators.rows import latest_per_key, union_all
from martsmith.plans import models
from martsmith.plans.models import EVENT_ORDER
from martsmith.plans.shop import Shop
from martsmith.scratch import cached
from martsmith.sources.shop_schema import ORDER_FEED
from martsmith.sources.table import PartitionLayout
from martsmith.streaming.feeds import TriggerConfig, consume_stream, read_feed
from martsmith.streaming.totals import RunningTotals

# Maps each order status to the milestone column that records when it was first reached.
MILESTONES = {
    "pending": "placed_at",
    "shipped": "shipped_at",
    "delivered": "delivered_at",
    "cancelled": "cancelled_at",
    "returned": "returned_at",
}

# Partition by event time, so a batch writes to few partitions even if its orders are years old.
EVENTS_BY_MONTH = PartitionLayout(
    "event_month",
    "year(updated_at) * 100 + month(updated_at)",
    ("event_id",),
    "rebalance",
)

_EVENT_COLUMNS = ("event_id", "order_item_id", "order_id", "order_status", "updated_at")
_EVENT_KEYS = ("order_date_key", "customer_key", "product_key", "employee_key")
_EVENT_MEASURES = ("quantity", "net_amount", "margin_amount")


def stream_fact_append(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append deduplicated order events to a fact table, with the customer key as of the order date.

    Dimensions are snapshotted when the job starts. Restart it to pick up dimension changes.
    """
    shop = Shop(spark, source_dir, warehouse_dir)
    fact_table = shop.table("streaming", "fact_order_events", EVENTS_BY_MONTH)
    customers = shop.customer_keys().stored()
    products = shop.dim_products()
    employees = shop.dim_employees()

    def append_events(batch: DataFrame, _batch_id: str) -> None:
        with cached(batch.dropDuplicates(["event_id"])) as events:
            batch_products = needed_by(products, events, "product_id")
            facts = models.event_facts(
                events, customers.needed_by(events), batch_products, employees
            )
            output_df = facts.select(*_EVENT_COLUMNS, *_EVENT_KEYS, *_EVENT_MEASURES)
            insert_new(
                fact_table, output_df, "event_id", fixed=["event_month", "updated_at"]
            )

    stream = read_feed(spark, source_dir, ORDER_FEED, pace)
    consume_stream(stream, append_events, fact_table, pace)
    return fact_table.read()


def stream_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain revenue by order date and channel as newer events supersede earlier ones.

    The latest event for each order line is stored. A newer event retracts the old amount from its
    date and channel and adds the new amount.
    """
    shop = Shop(spark, source_dir, warehouse_dir)
    lines = shop.table(
        "streaming", "latest_order_lines", PartitionLayout.by_key("order_item_id")
    )
    revenue = shop.table(
        "streaming", "daily_revenue", PartitionLayout.by_month("order_date")
    )
    totals = RunningTotals(revenue, ["order_date", "channel"], "line_count")
    value_cols = ["order_date", "channel", "net_amount"]

    def update_revenue(batch: DataFrame, batch_id: str) -> None:
        latest_df = latest_per_key(batch, "order_item_id", EVENT_ORDER)
        with pending_changes(
            lines, latest_df, "order_item_id", EVENT_ORDER, value_cols
        ) as changes:
            retractions = _revenue_deltas(changes.select(f"{STORED}.*"), -1)
            totals.add(_revenue_deltas(changes, 1).unionByName(retractions), batch_id)
            write_changes(lines, changes, "order_item_id")

    events = models.stg_order_events(read_feed(spark, source_dir, ORDER_FEED, pace))
    consume_stream(
        events.select("order_item_id", *value_cols, *EVENT_ORDER),
        update_revenue,
        revenue,
        pace,
    )
    return revenue.read()


def _revenue_deltas(lines: DataFrame, sign: int) -> DataFrame:
    return lines.where(isnotnull("order_date")).select(
        "order_date",
        "channel",
        lit(sign).cast("long").alias("line_count"),
        zero_if_null(col("net_amount") * sign, TOTAL_TYPE).alias("revenue"),
    )


def stream_order_lifecycle(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain an accumulating snapshot of each order's current status and milestone timestamps."""
    shop = Shop(spark, source_dir, warehouse_dir)
    table = shop.table(
        "streaming", "order_milestones", PartitionLayout.by_key("order_id")
    )

    def upsert_milestones(batch: DataFrame, _batch_id: str) -> None:
        merge(
            table,
            _merge_milestones(batch),
            "order_id",
            lambda *dfs: _merge_milestones(union_all(dfs)),
        )

    consume_stream(
        _events_to_milestones(read_feed(spark, source_dir, ORDER_FEED, pace)),
        upsert_milestones,
        table,
        pace,
    )
    current_status = col("last_event.order_status").alias("current_status")
    return table.read().select("order_id", current_status, *MILESTONES.values())


def _events_to_milestones(events: DataFrame) -> DataFrame:
    """Map each event to a partial milestone row for its order. An unknown status yields nulls."""
    status = col("order_status")
    last_event = when(status.isin(*MILESTONES), struct(*EVENT_ORDER, "order_status"))
    milestone_cols = [
        when(status == name, col("updated_at")).alias(milestone)
        for name, milestone in MILESTONES.items()
    ]
    return events.select("order_id", last_event.alias("last_event"), *milestone_cols)


def _merge_milestones(df: DataFrame) -> DataFrame:
    """Aggregate to one row per order. Min and max are unaffected by duplicates or arrival order."""
    min_timestamps = [
        F.min(milestone).alias(milestone) for milestone in MILESTONES.values()
    ]
    return df.groupBy("order_id").agg(
        F.max("last_event").alias("last_event"), *min_timestamps
    )
