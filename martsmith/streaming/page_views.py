"""Streaming jobs over the page view feed, which has at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from martsmith.functions.dates import hour_start, seconds_between
from martsmith.operators.merge import insert_new, unseen_rows
from martsmith.plans.models import UNKNOWN
from martsmith.plans.shop import Shop
from martsmith.plans.web import VIEWS_BY_MONTH, product_catalogue, with_product
from martsmith.scratch import cached, written
from martsmith.sources.shop_schema import PAGE_VIEWS
from martsmith.sources.table import PartitionLayout
from martsmith.streaming.feeds import TriggerConfig, consume_stream, read_feed
from martsmith.streaming.totals import RunningTotals

LATE_AFTER_SECONDS = 3600

# Duplicates share an event time, so deduplication only scans the batch's time range.
_SAME_IN_COPIES = ("view_month", "viewed_at")


def stream_dedup(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Write each page view exactly once, no matter how late a duplicate arrives."""
    shop = Shop(spark, source_dir, warehouse_dir)
    table = shop.table("streaming", "page_views", VIEWS_BY_MONTH)

    def insert_new_views(batch: DataFrame, _batch_id: str) -> None:
        insert_new(
            table, batch.dropDuplicates(["view_id"]), "view_id", fixed=_SAME_IN_COPIES
        )

    stream = read_feed(spark, source_dir, PAGE_VIEWS, pace)
    views = stream.select("view_id", "viewed_at", "received_at", "login_email", "sku")
    consume_stream(views, insert_new_views, table, pace)
    return table.read()


def stream_hourly_views(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count page views by category and event-time hour, including late-arriving views."""
    shop = Shop(spark, source_dir, warehouse_dir)
    categories = written(
        product_catalogue(shop.source("products"), "category"), "catalogue"
    )
    counted_views = shop.table("streaming", "counted_views", VIEWS_BY_MONTH)
    hourly_views = shop.table(
        "streaming", "hourly_views", PartitionLayout.by_month("hour_start")
    )
    totals = RunningTotals(hourly_views, ["hour_start", "category"], "view_count")

    def update_counts(batch: DataFrame, batch_id: str) -> None:
        views = batch.dropDuplicates(["view_id"])
        is_late = seconds_between("viewed_at", "received_at") > LATE_AFTER_SECONDS
        new_views_context = unseen_rows(
            counted_views, views, "view_id", _SAME_IN_COPIES
        )
        with new_views_context as new_views, cached(new_views):
            increments = with_product(new_views, categories).select(
                hour_start("viewed_at").alias("hour_start"),
                coalesce("category", lit(UNKNOWN)).alias("category"),
                lit(1).cast("long").alias("view_count"),
                is_late.cast("long").alias("late_views"),
            )
            totals.add(increments, batch_id)
            counted_views.append(new_views.select("view_id", "viewed_at"))

    stream = read_feed(spark, source_dir, PAGE_VIEWS, pace)
    views = stream.select("view_id", "viewed_at", "received_at", "sku")
    consume_stream(views, update_counts, hourly_views, pace)
    return hourly_views.read()
