"""Write-audit-publish: a new table version is published only if it passes its checks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from martsmith.quality.checks import Check, TableResolver, run_checks
from martsmith.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AuditResult:
    """The row count of a staged load and the report rows for its failed checks."""

    row_count: int
    failures: Sequence[Row]

    @property
    def published(self) -> bool:
        """Whether the staged load passed its checks and was published."""
        return not self.failures


def failed_checks(
    spark: SparkSession, resolver: TableResolver, checks: Sequence[Check]
) -> list[Row]:
    """Run ``checks`` eagerly, then log and return the report rows for those that fail."""
    if not checks:
        return []
    failures = run_checks(spark, resolver, checks).where("NOT passed").collect()
    for row in failures:
        log.warning(
            "%(table_name)s.%(column_name)s fails %(check_name)s %(failures)d times",
            row.asDict(),
        )
    return failures


def publish_if_valid(
    table: Table,
    table_name: str,
    df: DataFrame,
    checks: Sequence[Check],
    resolver: TableResolver | None = None,
) -> AuditResult:
    """Stage ``df`` and publish it as the new version of ``table`` if all checks pass.

    Checks on ``table_name`` read the staged files. Other tables come from ``resolver``, which
    defaults to the session catalog. A rejected load stays in its own directory for inspection.
    """
    resolver = resolver or table.spark.table
    load = table.stage(df)
    staged_df = table.read_load(load)
    failures = failed_checks(
        table.spark,
        lambda name: staged_df if name == table_name else resolver(name),
        checks,
    )
    audit = AuditResult(staged_df.count(), failures)
    if audit.published:
        table.publish(load)
    else:
        log.warning(
            "%s was not published; see %s/%s", table_name, table.path, load.folder
        )
    return audit
