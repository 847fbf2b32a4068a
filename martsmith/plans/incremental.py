"""Jobs that update fact tables incrementally instead of rebuilding them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, struct

from martsmith.functions.dates import date_key, timestamp_ntz_literal
from martsmith.operators.effective import known_before
from martsmith.operators.joins import lookup_join, semi_join, needed_by
from martsmith.operators.merge import (
    HighWaterMark,
    MergeResult,
    merge,
    upsert,
    write_changes,
)
from martsmith.operators.rows import fill_nulls, latest_per_key
from martsmith.plans import models
from martsmith.plans.models import EVENT_ORDER, FACT_COLUMNS, MERGED_FACT_LAYOUT
from martsmith.plans.rekeying import (
    REKEYED,
    catch_up_with_history,
    key_watermark_metadata,
)
from martsmith.plans.shop import RUN_TIME, Shop
from martsmith.scratch import cached
from martsmith.sources.table import FILE_COLUMN, PartitionLayout, CommitMetadata, Table

log = logging.getLogger(__name__)

# Batch cutoffs for the order feed. A final batch holds everything received from the last cutoff on.
COLLECTION_TIMES = (datetime(2026, 1, 11), datetime(2026, 1, 21))

# Lookback window: a payment may arrive in the source up to this long after its ``paid_at``.
PAYMENT_DELAY = timedelta(days=7)
_PAYMENTS_READ_AT = "payments_read_at"

_PROGRESS = ("order_status", "placed_date_key", "shipped_date_key", "days_to_ship")
_LIFECYCLE = ("order_id", *_PROGRESS[:2], "paid_date_key", *_PROGRESS[2:], *EVENT_ORDER)


def load_changed_orders(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    run_number: int = 0,
) -> DataFrame:
    """Snapshot the customers and incrementally load the order fact from the source tables only.

    Merged lines get ``run_number`` as their ``load_run``; 0 increments the previous run number.
    """
    location = warehouse_dir or Shop(spark, source_dir).warehouse_dir
    loader = ChangedOrderLoader(Shop(spark, source_dir, location, run_time=run_time))
    loader.run(run_number)
    return loader.table.read()


@dataclass(frozen=True)
class RunResult:
    """A run's merge counts and the number of other lines assigned a new customer key."""

    merged: MergeResult
    rekeyed: int


class ChangedOrderLoader:
    """Syncs the order fact with the source orders, payments and customer history.

    Changed orders are detected by ``updated_at``. New payments do not advance that timestamp, so
    they are detected by ``paid_at``. Updates to lines, costs or old payments reach the fact only
    with the order's next change.
    """

    def __init__(self, shop: Shop) -> None:
        self.shop = shop
        self.table = shop.table("marts", "fact_orders_current", MERGED_FACT_LAYOUT)
        self._mark = HighWaterMark(self.table, "updated_at")

    def run(self, run_number: int = 0) -> RunResult:
        """Merge orders and payments, then rekey. Each step checkpoints its progress for reruns."""
        metadata = {"load_run": run_number or self.table.notes().get("load_run", 0) + 1}
        audit_columns = {"load_run": lit(metadata["load_run"]), REKEYED: lit(False)}
        shop = self.shop
        passthrough_columns = ["customer_id", "updated_at"]
        versions = shop.version_ranges()
        payment_metadata = {_PAYMENTS_READ_AT: shop.run_time.isoformat()}
        if self.table.exists():
            orders = self._mark.past(shop.orders())
            with cached(semi_join(shop.order_items(), orders, "order_id")) as items:
                facts = shop.facts_of(items, orders, passthrough_columns).withColumns(
                    audit_columns
                )
                merge_result = self._mark.merge(facts, "order_item_id", metadata)
            self._merge_payments(payment_metadata)
            result = RunResult(
                merge_result, catch_up_with_history(self.table, versions).count()
            )
        else:
            facts = shop.narrow_fact(versions, passthrough_columns).withColumns(
                audit_columns
            )
            initial_metadata = (
                metadata | payment_metadata | key_watermark_metadata(versions)
            )
            result = RunResult(
                self._mark.load(facts, initial_metadata, models.widen_fact), 0
            )
        log.info("%s, run %d: %s", self.table.path, metadata["load_run"], result)
        return result

    def _merge_payments(self, notes: CommitMetadata) -> None:
        """Recompute ``amount_paid`` for recently paid orders and update the lines that differ."""
        recent_payments = self.shop.payments()
        if last_read_at := self.table.notes().get(_PAYMENTS_READ_AT):
            lookback_start = datetime.fromisoformat(last_read_at) - PAYMENT_DELAY
            recent_payments = recent_payments.where(
                col("paid_at") >= timestamp_ntz_literal(lookback_start)
            )
        totals = models.order_payments(self.shop.payments_of(recent_payments))
        updates = totals.select("order_id", col("amount_paid").alias("paid_now"))

        def update_amount_paid(lines: DataFrame, _updates: DataFrame) -> DataFrame:
            return lines.drop("amount_paid").withColumnRenamed(
                "paid_now", "amount_paid"
            )

        merge(
            self.table,
            updates,
            "order_id",
            update_amount_paid,
            notes,
            expr("amount_paid != paid_now"),
        )


def incremental_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    collection_times: Sequence[datetime] = COLLECTION_TIMES,
) -> DataFrame:
    """Run an initial load of the order fact, then merge only events past its high-water mark.

    This strategy is cheap but misses late-arriving events.
    """
    shop = Shop(spark, source_dir, warehouse_dir)
    table = shop.table("marts", "fact_orders_incremental", MERGED_FACT_LAYOUT)
    loader = OrderFactLoader(shop, table)
    loader.load_once(lit(1).alias("load_run"))
    for run_number, events in enumerate(
        split_feed_into_batches(shop.source("order_feed"), collection_times), start=2
    ):
        loader.merge_past_mark(events, run_number)
    return table.read()


def incremental_fact_late_rows(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    collection_times: Sequence[datetime] = COLLECTION_TIMES,
) -> DataFrame:
    """Upsert event batches into the order fact, keeping the latest state of each line."""
    shop = Shop(spark, source_dir, warehouse_dir)
    table = shop.table("marts", "fact_orders_merged", MERGED_FACT_LAYOUT)
    loader = OrderFactLoader(shop, table)
    loader.load_once(_null_event_id())
    for events in split_feed_into_batches(shop.source("order_feed"), collection_times):
        loader.merge_newer(events)
    return table.read()


def split_feed_into_batches(
    feed: DataFrame, collection_times: Sequence[datetime]
) -> list[DataFrame]:
    """Split a feed into batches by ``received_at``, using ``collection_times`` as cutoffs."""
    cutoff_filters = [
        col("received_at") < timestamp_ntz_literal(cutoff)
        for cutoff in sorted(collection_times)
    ]
    boundary_filters = [lit(False), *cutoff_filters, lit(True)]
    return [
        feed.where(before_end & ~before_start)
        for before_start, before_end in pairwise(boundary_filters)
    ]


class OrderFactLoader:
    """Merges feed events into an order fact table that tracks each line's ``updated_at``."""

    def __init__(self, shop: Shop, table: Table) -> None:
        self.shop = shop
        self.table = table
        self._mark = HighWaterMark(table, "updated_at")

    def load_once(self, *extra_columns: Column) -> None:
        """Run a full load from the source tables, unless the fact table already exists."""
        if not self.table.exists():
            fact = self.shop.narrow_fact(
                self.shop.version_ranges(), carry=["updated_at"]
            )
            result = self._mark.load(
                fact.select("*", *extra_columns), widen=models.widen_fact
            )
            self._report("full load", result)

    def merge_past_mark(self, events: DataFrame, run: int) -> MergeResult:
        """Merge events newer than the high-water mark, setting ``load_run`` to ``run``."""
        facts = self._latest_facts(self._mark.past(events))
        updates = facts.drop("event_id").withColumn("load_run", lit(run))
        return self._report(f"run {run}", self._mark.merge(updates, "order_item_id"))

    def merge_newer(self, events: DataFrame) -> MergeResult:
        """Upsert events newer than their matching target row, including late-arriving events."""
        updates = self._latest_facts(events)
        return self._report(
            "batch",
            upsert(self.table, updates, "order_item_id", newer_by=_recency_order()),
        )

    def _latest_facts(self, events: DataFrame) -> DataFrame:
        shop = self.shop
        lines = latest_per_key(events, "order_item_id", EVENT_ORDER)
        facts = models.event_facts(
            lines,
            shop.customer_keys(events),
            needed_by(shop.dim_products(), events, "product_id"),
            shop.dim_employees(),
        )
        with_payments = lookup_join(
            facts, models.order_payments(shop.payments_of(events)), "order_id"
        )
        return fill_nulls(with_payments, {"amount_paid": 0}).select(
            *FACT_COLUMNS, *EVENT_ORDER
        )

    def _report(self, step: str, result: MergeResult) -> MergeResult:
        log.info("%s, %s: %s", self.table.path, step, result)
        return result


def fact_order_lifecycle(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain an accumulating snapshot of each order's placed, paid and shipped milestones.

    Every run reads headers, events and payments. Payments are applied even without a newer event.
    """
    shop = Shop(spark, source_dir, warehouse_dir)
    table = shop.table(
        "marts", "fact_order_lifecycle", PartitionLayout.by_key("order_id")
    )
    headers = shop.orders().select("*", _null_event_id())
    if not table.exists():
        table.replace(
            _aggregate_order_milestones(headers, shop.payments()).select(*_LIFECYCLE)
        )

    events = models.stg_order_events(shop.source("order_feed"))
    states = headers.unionByName(events, allowMissingColumns=True)
    existing_struct = struct(*_LIFECYCLE).alias("as_stored")
    existing = table.locate().select(
        "order_id", _order_state_struct(is_news=False), existing_struct, FILE_COLUMN
    )
    current = _aggregate_order_milestones(states, shop.payments(), existing)
    changed = current.where(~struct(*_LIFECYCLE).eqNullSafe(col("as_stored")))
    with cached(changed.select(*_LIFECYCLE, FILE_COLUMN)) as changes:
        write_changes(table, changes, "order_id")
    return table.read().drop(*EVENT_ORDER)


def _aggregate_order_milestones(
    states: DataFrame, payments: DataFrame, *existing_dfs: DataFrame
) -> DataFrame:
    """Aggregate states, payments and existing rows into one row per order in a single shuffle."""
    date_keys = {
        "placed_date_key": date_key("order_date"),
        "shipped_date_key": date_key("ship_date"),
    }
    combined = states.withColumns(date_keys).select(
        "order_id", _order_state_struct(is_news=True)
    )
    for df in (payments.select("order_id", "paid_at"), *existing_dfs):
        combined = combined.unionByName(df, allowMissingColumns=True)
    max_exprs = [
        F.max(name).alias(name) for name in combined.drop("order_id", "paid_at").columns
    ]
    return (
        combined.groupBy("order_id")
        .agg(date_key(F.min("paid_at")).alias("paid_date_key"), *max_exprs)
        .where(isnotnull("progress"))
        .select("*", "progress.*")
    )


def _order_state_struct(is_news: bool) -> Column:
    """Build an order state struct that sorts by recency. Incoming rows win ties with stored rows."""
    return struct(*_recency_order(), lit(is_news).alias("is_news"), *_PROGRESS).alias(
        "progress"
    )


def fact_backfill(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = date(2025, 10, 1),
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Backfill a date range of the fact table from feed corrections, leaving other dates as is."""
    shop = Shop(spark, source_dir, warehouse_dir)
    table = shop.table("marts", "fact_sales", MERGED_FACT_LAYOUT)
    if not table.exists():
        lines = models.fact_orders(
            shop.order_items(), shop.orders(), carry=["updated_at"]
        )
        table.replace(
            lines.select("order_item_id", "order_date_key", *_sales_columns(False))
        )
    backfill_date_range(table, shop.source("order_feed"), first_day, last_day)
    return table.read().drop("updated_at")


def backfill_date_range(
    table: Table, feed: DataFrame, first_day: date, last_day: date
) -> MergeResult:
    """Update each existing line in the date range from its latest event, if the event is newer.

    Only monthly partitions in the range are read, and only those with corrections are rewritten.
    If the range starts or ends mid-month, other days in that month are rewritten unchanged.
    """
    existing = table.locate(models.order_date_between(first_day, last_day)).select(
        "order_item_id",
        "order_date_key",
        FILE_COLUMN,
        col("updated_at").alias("stored_at"),
    )
    events = models.stg_order_events(feed).select(
        "order_item_id", "event_id", *_sales_columns(True)
    )
    corrections = latest_per_key(events, "order_item_id", EVENT_ORDER)
    restated = existing.join(corrections, "order_item_id").where(
        "updated_at > stored_at"
    )
    with cached(restated):
        return write_changes(table, restated, "order_item_id")


def _sales_columns(is_restated: bool) -> list[Column | str]:
    restated_flag = lit(is_restated).alias("restated")
    return ["order_status", "quantity", "net_amount", restated_flag, "updated_at"]


def rekey_facts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    loaded_at: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Update a fact table's customer keys to account for late-arriving dimension versions."""
    shop = Shop(spark, source_dir, warehouse_dir)
    table = shop.table("marts", "fact_order_customers", MERGED_FACT_LAYOUT)
    ranges = shop.customer_versions().select("customer_id", "valid_from", "valid_to")
    with cached(ranges) as versions:
        if not table.exists():
            initial_versions = known_before(versions, loaded_at)
            orders = models.with_order_keys(
                shop.orders(), models.version_keys(initial_versions)
            )
            fact = models.order_lines(shop.order_items(), orders)
            lines = fact.select(
                "order_item_id", "order_date_key", "customer_key", "customer_id"
            )
            table.replace(lines, key_watermark_metadata(initial_versions))
        return catch_up_with_history(table, versions)


def _null_event_id() -> Column:
    """Return a null ``event_id`` column for rows loaded from the source database."""
    return lit(None).cast("long").alias("event_id")


def _recency_order() -> list[Column]:
    """Return recency sort keys: ``updated_at``, then database over feed, then ``event_id``."""
    return [
        col("updated_at"),
        isnull("event_id").alias("from_database"),
        col("event_id"),
    ]
