"""Helpers for normalizing column arguments and combining conditions."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str
Names = str | Sequence[str]


def column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def names(value: Names) -> list[str]:
    """Normalize one or more column names to a list."""
    return [value] if isinstance(value, str) else list(value)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return functools.reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return functools.reduce(operator.or_, conditions)
