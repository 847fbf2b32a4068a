"""Streaming jobs over the customer change data capture (CDC) log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martsmith.plans.history import open_change_history, open_replica
from martsmith.plans.models import with_region
from martsmith.plans.shop import RUN_TIME, Shop
from martsmith.sources.shop_schema import CUSTOMER_ATTRIBUTES, CUSTOMER_CHANGE_LOG
from martsmith.streaming.feeds import TriggerConfig, consume_stream, read_feed


def stream_cdc_dimension(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the current state of each customer from the CDC stream.

    The region is joined at read time, so changes to the country mapping do not require a replay.
    """
    shop = Shop(spark, source_dir, warehouse_dir)
    replica = open_replica(shop, "streaming")
    stream = read_feed(spark, source_dir, CUSTOMER_CHANGE_LOG, pace)
    consume_stream(stream, lambda batch, _: replica.apply(batch), replica.table, pace)

    customers = with_region(replica.read(), shop.source("region_country_map"))
    return customers.select(
        "customer_id", *CUSTOMER_ATTRIBUTES, "region", "last_change_seq"
    )


def stream_scd2_history(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Maintain SCD2 customer history from the CDC stream, applying late changes retroactively."""
    shop = Shop(spark, source_dir, warehouse_dir, run_time=run_time)
    history = open_change_history(shop, "streaming")
    stream = read_feed(spark, source_dir, CUSTOMER_CHANGE_LOG, pace)
    consume_stream(stream, lambda batch, _: history.apply(batch), history.table, pace)
    return history.table.read()
