"""Exact decimal arithmetic for monetary amounts, with no floating-point conversions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from martsmith.functions.columns import ColumnLike, column

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
ONE_CENT = Decimal("0.01")
ONE_PERCENT = Decimal("0.01")


def round_to_cents(value: ColumnLike) -> Column:
    """Round ``value`` to the nearest cent, with ties rounded away from zero (HALF_UP)."""
    return column(value).cast(AMOUNT_TYPE)


def discounted_amount(
    quantity: ColumnLike, unit_price: ColumnLike, discount_pct: ColumnLike
) -> Column:
    """Return quantity times unit price, net of the discount, without rounding."""
    gross = column(quantity) * column(unit_price)
    return gross * (100 - column(discount_pct)) * lit(ONE_PERCENT)


def zero_if_null(value: ColumnLike, data_type: str = AMOUNT_TYPE) -> Column:
    """Replace null with 0 and cast to ``data_type``."""
    return coalesce(column(value), lit(0)).cast(data_type)


def sum_amount(value: ColumnLike) -> Column:
    """Sum an amount column, returning 0 instead of null for empty input."""
    return zero_if_null(F.sum(value), TOTAL_TYPE)
