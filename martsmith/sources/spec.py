"""Source table specifications: data types, required columns and defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martsmith.functions.dates import timestamp_ntz_literal

# Sentinel default value that resolves to the load timestamp.
LOAD_TIME = object()


class SchemaMismatchError(ValueError):
    """Raised when input columns do not match the target table's schema."""


@dataclass(frozen=True)
class TableSpec:
    """A table's ordered columns and SQL types. Columns not in ``optional`` are required."""

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def required(self) -> list[str]:
        """The columns that must not be null."""
        return [name for name in self.columns if name not in self.optional]

    @property
    def key(self) -> str:
        """The key column, which is always the first column."""
        return next(iter(self.columns))

    def ddl(self, *columns: str) -> str:
        """Return a DDL schema string for the given columns (all columns by default)."""
        return ", ".join(
            f"`{name}` {self.columns[name]}" for name in columns or self.columns
        )

    def read_parquet(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a Parquet file or folder with the declared schema, skipping schema inference."""
        return spark.read.schema(self.ddl()).parquet(path)

    def check_layout(self, columns: list[str]) -> None:
        """Raise on unknown or duplicate columns, or missing required columns with no default."""
        violations = {
            "unknown": [name for name in columns if name not in self.columns],
            "repeated": sorted({name for name in columns if columns.count(name) > 1}),
            "missing": [
                name for name in self.required if name not in (*columns, *self.defaults)
            ],
        }
        errors = [
            f"{kind} columns {names}" for kind, names in violations.items() if names
        ]
        if errors:
            raise SchemaMismatchError(
                f"input for {self.name} has {' and '.join(errors)}"
            )

    def conform(self, df: DataFrame, load_time: datetime) -> DataFrame:
        """Cast ``df`` to the declared schema, filling missing columns with their defaults.

        Nulls in existing columns are preserved so that data quality checks can report them.
        """
        self.check_layout(df.columns)
        exprs = {name: col(name) for name in df.columns}
        missing_columns = [name for name in self.columns if name not in exprs]
        exprs.update({name: self._default(name, load_time) for name in missing_columns})
        return df.select(
            *[
                exprs[name].cast(data_type).alias(name)
                for name, data_type in self.columns.items()
            ]
        )

    def _default(self, name: str, load_time: datetime) -> Column:
        value = self.defaults.get(name)
        return timestamp_ntz_literal(load_time) if value is LOAD_TIME else lit(value)
