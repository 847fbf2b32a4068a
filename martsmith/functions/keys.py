"""Hash-based keys that tasks can compute independently, without a sequence or lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, length, lit, md5, sha2, unhex, when

from martsmith.functions.columns import ColumnLike, column

SEPARATOR = "|"


def surrogate_key(first_col: ColumnLike, *other_cols: ColumnLike) -> Column:
    """Return the hex MD5 of the columns as strings joined by ``|``, or null if any is null."""
    parts = [column(first_col).cast("string")]
    for col in other_cols:
        parts += [lit(SEPARATOR), column(col).cast("string")]
    return md5(concat(*parts))


def pack_key(key: ColumnLike) -> Column:
    """Encode a key losslessly as binary. A :func:`surrogate_key` shrinks from 32 to 17 bytes."""
    key_col = column(key)
    packed_digest = concat(lit(b"\0"), unhex(key_col))
    fallback = concat(lit(b"\1"), key_col.cast("binary"))
    return when(key_col.rlike(r"\A[0-9a-f]{32}\z"), packed_digest).otherwise(fallback)


def row_hash(*cols: ColumnLike) -> Column:
    """Return a SHA-256 hash of ``cols`` for comparing rows.

    Each value is length-prefixed, which distinguishes null from the empty string and keeps column
    boundaries unambiguous.
    """
    string_cols = [column(col).cast("string") for col in cols]
    prefixed_cols = [
        concat(length(col).cast("string"), lit(":"), col) for col in string_cols
    ]
    return sha2(concat(*[coalesce(col, lit("-")) for col in prefixed_cols]), 256)


def salted_hash(value: ColumnLike, salt: str) -> Column:
    """Return the hex SHA-256 of ``salt|value``, or null if ``value`` is null."""
    return sha2(concat(lit(salt + SEPARATOR), column(value).cast("string")), 256)
