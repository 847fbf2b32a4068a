"""Build and test the star schema models in dependency order."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame

from martsmith.operators.extracts import Extracts
from martsmith.operators.joins import prefilter_by_keys
from martsmith.operators.snapshots import HISTORY_LAYOUT
from martsmith.plans import models
from martsmith.plans.rules import WAREHOUSE_CHECKS
from martsmith.plans.shop import Shop
from martsmith.quality.checks import Check, run_checks
from martsmith.quality.gate import failed_checks
from martsmith.sources import catalog
from martsmith.sources.pointer import ManifestStore
from martsmith.sources.shop_schema import DATABASE_NAMES, SOURCES
from martsmith.sources.table import PartitionLayout, Table

log = logging.getLogger(__name__)

_VIEW_LAYERS = ("staging", "intermediate")
_MAX_CONCURRENT_MODELS = 8


@dataclass(frozen=True)
class Model:
    """A view or full-refresh table, computed by applying ``define`` to ``source`` and ``inputs``.

    The model is built only if all models in ``inputs`` and ``gated_by`` pass their checks.
    """

    name: str
    layer: str
    define: Callable[..., DataFrame] = lambda df: df
    source: str | None = None
    inputs: tuple[str, ...] = ()
    layout: PartitionLayout | None = None
    gated_by: tuple[str, ...] = ()

    @property
    def is_view(self) -> bool:
        """Whether the model is a view, recomputed on every read."""
        return self.layer in _VIEW_LAYERS

    def compute(self, warehouse: Warehouse) -> DataFrame:
        """Compute the model from its source and the current state of its upstream models."""
        sources = [warehouse.shop.source(self.source)] if self.source else []
        return self.define(*sources, *map(warehouse.read, self.inputs))

    def store(self, warehouse: Warehouse) -> None:
        """Refresh the model's table."""
        warehouse.table(self.name).replace(self.compute(warehouse))


class CalendarModel(Model):
    """A model that depends only on the run time."""

    def compute(self, warehouse: Warehouse) -> DataFrame:
        return self.define(warehouse.spark, warehouse.shop.run_time)


class CustomerHistoryModel(Model):
    """The customer snapshot, the only model that keeps state between builds."""

    def store(self, warehouse: Warehouse) -> None:
        shop = warehouse.shop
        extracts = Extracts.single(self.compute(warehouse), shop.run_time)
        if warehouse.replay_extracts:
            extracts = shop.customer_archive().followed_by(extracts)
        models.CUSTOMER_SNAPSHOT.load(warehouse.table(self.name), extracts)


class FactModel(Model):
    """The order fact table. With the default definition, rows are widened after all shuffles."""

    def compute(
        self, warehouse: Warehouse, of_orders: Column | None = None
    ) -> DataFrame:
        """Compute the fact rows, optionally only for staged orders matching ``of_orders``.

        Filtering the result instead would still shuffle the lines and payments of every order.
        """
        if of_orders is None:
            return super().compute(warehouse)
        inputs = {name: warehouse.read(name) for name in self.inputs}
        inputs["stg_orders"] = inputs["stg_orders"].where(of_orders)
        for name in ("stg_order_items", "stg_payments"):
            inputs[name] = prefilter_by_keys(
                inputs[name], inputs["stg_orders"], "order_id"
            )
        return self.define(*inputs.values())

    def store(self, warehouse: Warehouse) -> None:
        if self.define is _fact_orders:
            narrow_df = _narrow_fact(*map(warehouse.read, self.inputs))
            warehouse.table(self.name).replace(narrow_df, widen=models.widen_fact)
        else:
            super().store(warehouse)


def _fact_orders(*inputs: DataFrame) -> DataFrame:
    return models.widen_fact(_narrow_fact(*inputs))


def _narrow_fact(
    items: DataFrame, orders: DataFrame, customers: DataFrame, *other_inputs: DataFrame
) -> DataFrame:
    """Build the narrow fact, joining payments last.

    Reading payments from the enriched orders would shuffle on the order key twice.
    """
    return models.narrow_fact(
        items, orders, models.version_starts(customers), *other_inputs
    )


# Models in a stage depend only on earlier stages, so they are built concurrently.
STAGES: tuple[tuple[Model, ...], ...] = (
    (
        CustomerHistoryModel(
            "customers_snapshot", "snapshots", source="customers", layout=HISTORY_LAYOUT
        ),
        Model("region_country_map", "seeds", source="region_country_map"),
        CalendarModel("dim_date", "marts", models.dim_date),
        Model("stg_customers", "staging", models.stg_customers, source="customers"),
        Model("stg_products", "staging", models.stg_products, source="products"),
        Model("stg_employees", "staging", models.stg_employees, source="employees"),
        Model("stg_orders", "staging", models.stg_orders, source="order_headers"),
        Model(
            "stg_order_items", "staging", models.stg_order_items, source="order_items"
        ),
        Model("stg_payments", "staging", models.stg_payments, source="payments"),
    ),
    (
        Model(
            "dim_customers",
            "marts",
            models.dim_customers,
            inputs=("customers_snapshot", "region_country_map"),
        ),
        Model("dim_products", "marts", models.dim_products, inputs=("stg_products",)),
        Model(
            "dim_employees", "marts", models.dim_employees, inputs=("stg_employees",)
        ),
        Model(
            "int_orders_enriched",
            "intermediate",
            models.int_orders_enriched,
            inputs=("stg_orders", "stg_employees", "stg_payments"),
        ),
    ),
    (
        FactModel(
            "fact_orders",
            "marts",
            _fact_orders,
            inputs=(
                "stg_order_items",
                "stg_orders",
                "dim_customers",
                "dim_products",
                "dim_employees",
                "stg_payments",
            ),
            layout=models.FACT_LAYOUT,
            gated_by=("int_orders_enriched",),
        ),
    ),
)


@dataclass(frozen=True)
class ModelResult:
    """The build result for one model. ``failed_checks`` is None if the model was skipped."""

    model: str
    failed_checks: int | None

    @property
    def status(self) -> str:
        """The build status: ``passed``, ``failed`` or ``skipped``."""
        if self.failed_checks is None:
            return "skipped"
        return "failed" if self.failed_checks else "passed"


class Warehouse:
    """Builds, tests and reads the models stored in the warehouse directory of ``shop``.

    With ``replay_extracts``, the customer history also loads archived extracts newer than its
    last run. Disable it if there is no extract archive.
    """

    def __init__(
        self,
        shop: Shop,
        *,
        replay_extracts: bool = True,
        stages: Sequence[Sequence[Model]] = STAGES,
    ) -> None:
        self.spark = shop.spark
        self.shop = shop
        self.replay_extracts = replay_extracts
        self.stages = stages
        self.models = {model.name: model for stage in stages for model in stage}
        self._tables = {
            name: shop.table(model.layer, name, model.layout)
            for name, model in self.models.items()
            if not model.is_view
        }

    def table(self, name: str) -> Table:
        """Return the table backing a persisted model."""
        return self._tables[name]

    def is_built(self, name: str) -> bool:
        """Return whether the model has been built in this or an earlier session."""
        if self.models[name].is_view:
            return self._view_record(name).get() is not None
        return self.table(name).exists()

    def read(self, name: str) -> DataFrame:
        """Read a model from its table, or compute it if it is a view."""
        model = self.models[name]
        return model.compute(self) if model.is_view else self.table(name).read()

    def register_views(self) -> None:
        """Register every built model as a temp view for ``spark.sql``."""
        for name in filter(self.is_built, self.models):
            self._exposed(name).createOrReplaceTempView(name)

    def publish_to_catalog(self) -> None:
        """Create catalog views over the current tables in the ``source`` and ``marts`` schemas."""
        for schema in ("source", "marts"):
            catalog.create_schema(
                self.spark, schema, self.shop.folder("catalog", schema)
            )
        for name, view in DATABASE_NAMES.items():
            path = self.shop.source_path(name)
            catalog.create_parquet_view(
                self.spark, "source", view, path, SOURCES[name].columns
            )
        for name, table in self._tables.items():
            if self.models[name].layer == "marts" and table.exists():
                catalog.create_parquet_view(
                    self.spark, "marts", name, table.folder(), table.scan().columns
                )

    def build(self, checks: Sequence[Check] = WAREHOUSE_CHECKS) -> list[ModelResult]:
        """Build and test each stage in order, skipping models downstream of a failed check.

        A failed model is not rolled back, and a skipped model keeps its previous table. Each table
        is updated atomically, so an interrupted build can be completed by rerunning it.
        """
        unknown_models = sorted({check.table for check in checks} - set(self.models))
        if unknown_models:
            raise ValueError(f"checks are declared on unknown models: {unknown_models}")
        results: dict[str, ModelResult] = {}
        for stage in self.stages:
            ready_models = [
                model.name
                for model in stage
                if all(
                    results[name].status == "passed"
                    for name in model.inputs + model.gated_by
                )
            ]
            failure_counts = self._build_side_by_side(ready_models, checks)
            for model in stage:
                result = ModelResult(model.name, failure_counts.get(model.name))
                log.info("%s %s", model.name, result.status)
                results[model.name] = result
        return list(results.values())

    def materialize(self, name: str) -> None:
        """Build one model without running its checks, and register it as a temp view."""
        model = self.models[name]
        if model.is_view:
            model.compute(self).createOrReplaceTempView(name)
            self._view_record(name).set({"run_time": self.shop.run_time.isoformat()})
        else:
            model.store(self)
            self._exposed(name).createOrReplaceTempView(name)

    def test(self, checks: Sequence[Check] = WAREHOUSE_CHECKS) -> DataFrame:
        """Return the result of every check without modifying the warehouse."""
        return run_checks(self.spark, self.read, checks).withColumnRenamed(
            "table_name", "model"
        )

    def violations(
        self, target: str, check_name: str, checks: Sequence[Check] = WAREHOUSE_CHECKS
    ) -> DataFrame:
        """Return the rows that fail ``check_name`` on ``target``, given as ``model.column``."""
        for check in checks:
            if (check.target, check.name) == (target, check_name):
                return check.violations(self.read)
        raise ValueError(f"no check {check_name} is declared on {target}")

    def _build_side_by_side(
        self, names: Sequence[str], checks: Sequence[Check]
    ) -> dict[str, int]:
        """Build and test independent models concurrently, and return their failed check counts."""
        builds: dict[str, Future] = {}

        def read_after_build(name: str) -> DataFrame:
            if name in builds:
                builds[name].result()
            return self.read(name)

        def count_failures(name: str) -> int:
            builds[name].result()
            model_checks = [check for check in checks if check.table == name]
            return len(failed_checks(self.spark, read_after_build, model_checks))

        # Each task gets its own copy of the caller's job group and scheduler pool.
        wrap_task = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(_MAX_CONCURRENT_MODELS) as pool:
            builds.update(
                {name: pool.submit(wrap_task(self.materialize), name) for name in names}
            )
            tests = {
                name: pool.submit(wrap_task(count_failures), name) for name in names
            }
        return {name: future.result() for name, future in tests.items()}

    def _exposed(self, name: str) -> DataFrame:
        """Return a model for SQL access, keeping its partition column for partition pruning."""
        return self.read(name) if self.models[name].is_view else self.table(name).scan()

    def _view_record(self, name: str) -> ManifestStore:
        return ManifestStore(
            self.spark, self.shop.folder(self.models[name].layer, name)
        )
