"""Rekey stored order lines to the correct customer version after the customer history changes.

The lines must have ``order_item_id``, ``customer_id``, ``order_date_key`` and ``customer_key``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from martsmith.functions.dates import date_to_key, key_to_date, timestamp_ntz_literal
from martsmith.operators.joins import prefilter_by_keys, needed_by
from martsmith.operators.merge import write_changes
from martsmith.plans import models
from martsmith.scratch import written
from martsmith.sources.table import CommitMetadata, Table

REKEYED = "rekeyed"

_KEY_WATERMARK = "keyed_through"


def key_watermark_metadata(versions: DataFrame) -> CommitMetadata:
    """Return the watermark metadata to commit when loading a fact keyed against ``versions``."""
    max_valid_from = versions.agg(F.max("valid_from")).collect()[0][0]
    return {_KEY_WATERMARK: (max_valid_from or datetime.min).isoformat()}


def catch_up_with_history(table: Table, versions: DataFrame) -> DataFrame:
    """Rekey the lines of customers with snapshot versions newer than the table's watermark.

    A new version applies only from its start date, unless it is the customer's first. Partitions
    before the earliest new version are therefore scanned only for lines with a null key.
    """
    watermark = datetime.fromisoformat(table.notes()[_KEY_WATERMARK])
    new_versions = versions.where(
        col("valid_from") > timestamp_ntz_literal(watermark)
    ).groupBy("customer_id")
    start_ranges = new_versions.agg(
        F.min("valid_from").alias("first"), F.max("valid_from").alias("last")
    )
    changed_customers = written(start_ranges, "changed-customers")
    min_valid_from, max_valid_from = changed_customers.agg(
        F.min("first"), F.max("last")
    ).collect()[0]
    if min_valid_from is None:
        return repair_customer_keys(
            table, versions, changed_customers, table.locate(lit(False))
        )

    is_recent = coalesce(
        col("order_month") >= date_to_key(min_valid_from) // 100, lit(True)
    )
    lines = table.locate(is_recent).unionByName(
        table.locate(~is_recent & isnull("customer_key"))
    )
    return repair_customer_keys(
        table,
        versions,
        changed_customers,
        lines,
        {_KEY_WATERMARK: max_valid_from.isoformat()},
    )


def repair_customer_keys(
    table: Table,
    versions: DataFrame,
    customers: DataFrame,
    lines: DataFrame | None = None,
    metadata: CommitMetadata | None = None,
) -> DataFrame:
    """Rekey the lines of ``customers`` against ``versions``, then write and return the changes.

    ``customers`` must be unique on ``customer_id``. ``lines`` limits the scan to a subset of
    ``table.locate()``. If the table has a ``rekeyed`` column, it is set on the updated lines.
    """
    lines = prefilter_by_keys(
        table.locate() if lines is None else lines, customers, "customer_id"
    )
    customer_lines = (
        lines.join(customers, "customer_id", "left_semi")
        .withColumnRenamed("customer_key", "old_customer_key")
        .withColumn("_ordered_on", key_to_date("order_date_key"))
    )
    key_lookup = models.version_keys(needed_by(versions, customers, "customer_id"))
    updates = key_lookup.attach(customer_lines, "_ordered_on").where(
        "NOT customer_key <=> old_customer_key"
    )
    updates = written(updates.withColumn(REKEYED, lit(True)), "key-repairs")
    write_changes(table, updates, "order_item_id", metadata)
    new_key = col("customer_key").alias("new_customer_key")
    return updates.select("order_item_id", "customer_id", "old_customer_key", new_key)
