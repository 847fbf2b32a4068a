"""Data contracts: a table must exactly match its declared columns, types and nullability."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from martsmith.operators.rows import summary_table
from martsmith.quality.checks import Check, QueryCheck, TableResolver
from martsmith.sources.spec import TableSpec
from martsmith.sources.table import Table


@dataclass(frozen=True)
class ContractReport:
    """Findings per column: ``missing``, ``unexpected``, ``wrong_type``, ``has_nulls`` or ``ok``."""

    findings: Mapping[str, str]
    null_counts: Mapping[str, int]

    @property
    def accepted(self) -> bool:
        """Whether every column satisfies the contract."""
        return all(finding == "ok" for finding in self.findings.values())

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row for each column in either the contract or the data."""
        records = [
            (name, finding, self.null_counts.get(name), self.accepted)
            for name, finding in self.findings.items()
        ]
        schema = "column_name string, finding string, null_count long, accepted boolean"
        return summary_table(spark, records, schema)


def validate_contract(df: DataFrame, contract: TableSpec) -> ContractReport:
    """Validate ``df`` against ``contract`` and report the first violation for each column.

    Nullability in file metadata is unreliable, so nulls are counted in one pass over the data.
    """
    actual_types = dict(df.dtypes)
    common_columns = [name for name in contract.columns if name in actual_types]
    count_exprs = [count_if(col(name).isNull()).alias(name) for name in common_columns]
    null_counts = df.agg(*count_exprs).collect()[0].asDict() if common_columns else {}

    def classify(name: str) -> str:
        if name not in actual_types:
            return "missing"
        if name not in contract.columns:
            return "unexpected"
        if actual_types[name] != contract.columns[name]:
            return "wrong_type"
        return "has_nulls" if null_counts[name] and name in contract.required else "ok"

    return ContractReport(
        {name: classify(name) for name in {**contract.columns, **actual_types}},
        null_counts,
    )


def matches_contract(contract: TableSpec) -> Check:
    """Create a check on the contract's table that fails on each non-compliant column."""

    def find_violations(resolver: TableResolver) -> DataFrame:
        df = resolver(contract.name)
        return (
            validate_contract(df, contract)
            .report(df.sparkSession)
            .where("finding != 'ok'")
        )

    return QueryCheck(contract.name, "*", "contract", find_violations)


def write_if_compliant(
    table: Table, df: DataFrame, contract: TableSpec
) -> ContractReport:
    """Overwrite ``table`` with ``df`` if it satisfies the contract; otherwise write nothing."""
    result = validate_contract(df, contract)
    if result.accepted:
        table.replace(df.select(*contract.columns))
    return result
