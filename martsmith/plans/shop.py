"""Job context that exposes the shop's sources, warehouse tables and lazily evaluated models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martsmith.functions.dates import timestamp_ntz_literal
from martsmith.operators.effective import VersionLookup
from martsmith.operators.extracts import EXTRACTED_AT, Extracts
from martsmith.operators.joins import lookup_join, needed_by
from martsmith.operators.sizing import spread
from martsmith.operators.snapshots import HISTORY_LAYOUT
from martsmith.plans import models
from martsmith.scratch import new_scratch_path, written
from martsmith.sources import files
from martsmith.sources.shop_schema import SOURCES
from martsmith.sources.table import PartitionLayout, Table

# Source database extraction time. Jobs never read the system clock, so reruns are deterministic.
RUN_TIME = datetime(2026, 1, 1)


class Shop:
    """A job's access to the warehouse and to the tables in ``source_dir`` as of ``run_time``.

    ``warehouse_dir`` defaults to a new directory in the cluster's shared scratch space.
    ``overrides`` replaces individual source tables, e.g. with data from a CSV file or a database.
    If ``run_time`` is omitted, the warehouse's customer history is not refreshed.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        warehouse_dir: str | None = None,
        *,
        run_time: datetime | None = None,
        overrides: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.run_time = run_time or RUN_TIME
        self._history_is_due = bool(warehouse_dir and run_time)
        self._warehouse_dir = warehouse_dir
        self._sources = dict(overrides or {})
        self._derived_ranges: DataFrame | None = None

    @property
    def warehouse_dir(self) -> str:
        """The warehouse root directory, with one subdirectory per layer."""
        if self._warehouse_dir is None:
            self._warehouse_dir = new_scratch_path(self.spark, "warehouse")
        return self._warehouse_dir

    def folder(self, layer: str, name: str) -> str:
        """Return the path of ``name`` in a warehouse layer such as ``marts``."""
        return f"{self.warehouse_dir}/{layer}/{name}"

    def table(
        self, layer: str, name: str, layout: PartitionLayout | None = None
    ) -> Table:
        """Return a handle to a warehouse table, which may not exist yet."""
        return Table(self.spark, self.folder(layer, name), layout)

    def source(self, name: str) -> DataFrame:
        """Read a source table with its declared schema, listing its files only once."""
        if name not in self._sources:
            self._sources[name] = SOURCES[name].read_parquet(
                self.spark, self.source_path(name)
            )
        return self._sources[name]

    def source_path(self, name: str) -> str:
        """Return the path of a landed table's current load, falling back to ``<name>.parquet``."""
        landed_table = Table(self.spark, f"{self.source_dir}/{name}")
        return (
            landed_table.folder()
            if landed_table.exists()
            else f"{landed_table.path}.parquet"
        )

    def orders(self) -> DataFrame:
        """Return the staged order headers."""
        return models.stg_orders(self.source("order_headers"))

    def order_items(self) -> DataFrame:
        """Return the staged order lines."""
        return models.stg_order_items(self.source("order_items"))

    def payments(self) -> DataFrame:
        """Return the staged payments."""
        return models.stg_payments(self.source("payments"))

    def order_lines(self) -> DataFrame:
        """Join the staged order lines to their headers."""
        return models.order_lines(self.order_items(), spread(self.orders(), "order_id"))

    def orders_with_totals(self) -> DataFrame:
        """Inner join orders to their line totals, pre-aggregated to avoid join skew."""
        return self.orders().join(models.order_totals(self.order_items()), "order_id")

    def customer_archive(self) -> Extracts:
        """Return the archived extracts of the customers table."""
        return Extracts.archive(self.source("customer_extracts"))

    def customer_runs(self) -> Extracts:
        """Return any customer extracts archived before the run time, then the current extract."""
        current_extract = Extracts.single(self.source("customers"), self.run_time)
        name = "customer_extracts"
        if name in self._sources or files.exists(self.spark, self.source_path(name)):
            return self.customer_archive().followed_by(current_extract)
        return current_extract

    def customer_history(self) -> Table:
        """Return the snapshot table that stores SCD Type 2 customer history."""
        return self.table("snapshots", "customers_snapshot", HISTORY_LAYOUT)

    def customer_versions(self) -> DataFrame:
        """Return the stored customer history, so all facts share the same surrogate keys.

        Any pending refresh up to the run time is applied first. Without a stored history, derive
        the equivalent versions from the archived extracts and the current source table.
        """
        if self._has_current_history():
            return self.customer_history().read()
        before_run_time = col(EXTRACTED_AT) < timestamp_ntz_literal(self.run_time)
        current_df = Extracts.single(self.source("customers"), self.run_time).rows
        extracts = (
            self.source("customer_extracts")
            .where(before_run_time)
            .unionByName(current_df)
        )
        return models.CUSTOMER_SNAPSHOT.versions(extracts)

    def version_ranges(self) -> DataFrame:
        """Return the validity ranges of :meth:`customer_versions` for repeated lookups.

        Without a stored history, materialize them once to avoid comparing the extracts again.
        """
        columns = ["customer_id", "valid_from", "valid_to"]
        if self._has_current_history():
            return self.customer_history().read().select(*columns)
        if self._derived_ranges is None:
            self._derived_ranges = written(
                self.customer_versions().select(*columns), "versions"
            )
        return self._derived_ranges

    def _has_current_history(self) -> bool:
        """Apply any pending history refresh and return whether the history table exists."""
        if self._history_is_due:
            models.CUSTOMER_SNAPSHOT.load(self.customer_history(), self.customer_runs())
            self._history_is_due = False
        return bool(self._warehouse_dir) and self.customer_history().exists()

    def customer_keys(self, batch: DataFrame | None = None) -> VersionLookup:
        """Return customer keys and validity ranges, optionally pruned for a small ``batch``."""
        if batch is None:
            return models.version_keys(self.customer_versions())
        return models.version_keys(
            needed_by(self.version_ranges(), batch, "customer_id")
        )

    def dim_customers(self) -> DataFrame:
        """Build the customer dimension."""
        return models.dim_customers(
            self.customer_versions(), self.source("region_country_map")
        )

    def dim_products(self) -> DataFrame:
        """Build the product dimension."""
        return models.dim_products(models.stg_products(self.source("products")))

    def dim_employees(self) -> DataFrame:
        """Build the employee dimension."""
        return models.dim_employees(models.stg_employees(self.source("employees")))

    def dim_date(self) -> DataFrame:
        """Build the date dimension."""
        return models.dim_date(self.spark, self.run_time)

    def fact_orders(self, carry: Sequence[str] = ()) -> DataFrame:
        """Build the full order fact table, including the passthrough columns in ``carry``."""
        return models.widen_fact(self.narrow_fact(self.customer_versions(), carry))

    def narrow_fact(self, versions: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Build all narrow order fact rows using customer ``versions``, to be widened on write."""
        dimensions = (
            models.version_starts(versions),
            self.dim_products(),
            self.dim_employees(),
        )
        items, orders = self.order_items(), self.orders()
        return models.narrow_fact(items, orders, *dimensions, self.payments(), carry)

    def facts_of(
        self, items: DataFrame, orders: DataFrame, carry: Sequence[str] = ()
    ) -> DataFrame:
        """Build fact rows for a small batch, joining only the records that it references."""
        products = needed_by(self.dim_products(), items, "product_id")
        dimensions = self.customer_keys(orders), products, self.dim_employees()
        return models.fact_orders(
            items, orders, *dimensions, self.payments_of(orders), carry
        )

    def payments_of(self, batch: DataFrame) -> DataFrame:
        """Filter payments to the orders in ``batch`` to avoid aggregating the full table."""
        return lookup_join(
            self.payments(),
            batch.select("order_id").distinct(),
            "order_id",
            "left_semi",
        )
