"""Text normalization for names, emails and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import collate, concat, lit, lower, trim, upper

from martsmith.functions.columns import ColumnLike


def full_name(first_name: ColumnLike, last_name: ColumnLike) -> Column:
    """Join the first and last name with a space, returning null if either is null."""
    return concat(first_name, lit(" "), last_name)


def lower_case(text: ColumnLike) -> Column:
    """Lowercase text using Unicode rules. Plain ``lower`` depends on each JVM's locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def upper_case(text: ColumnLike) -> Column:
    """Uppercase text using Unicode rules, regardless of locale."""
    return collate(upper(collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_email(email: ColumnLike) -> Column:
    """Trim and lowercase an email address for matching."""
    return lower_case(trim(email))


def normalize_stock_code(code: ColumnLike) -> Column:
    """Trim and uppercase a stock code for matching."""
    return upper_case(trim(code))
