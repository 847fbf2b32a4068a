"""PII masking for published reporting tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martsmith.functions.keys import salted_hash
from martsmith.functions.text import lower_case


@dataclass(frozen=True)
class MaskingPolicy:
    """Columns to be ``hashed`` or ``dropped``. Hashed columns still support distinct counts."""

    hashed: Sequence[str] = ()
    dropped: Sequence[str] = ()

    def apply(self, df: DataFrame, salt: str) -> DataFrame:
        """Mask ``df``, replacing each hashed column with a case-insensitive ``<name>_hash``.

        Raises ``ValueError`` if a policy column is missing, since a renamed column would otherwise
        pass through unmasked.
        """
        missing = [
            name for name in (*self.hashed, *self.dropped) if name not in df.columns
        ]
        if missing:
            raise ValueError(
                f"the masking policy names columns that are not there: {missing}"
            )
        if self.hashed and not salt:
            raise ValueError("hashing needs a salt")
        hashes = {
            name: salted_hash(lower_case(col(name).cast("string")), salt).alias(
                f"{name}_hash"
            )
            for name in self.hashed
        }
        output_columns = [name for name in df.columns if name not in self.dropped]
        return df.select(*[hashes.get(name, name) for name in output_columns])
