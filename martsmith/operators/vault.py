"""Append-only, idempotent Data Vault loads for hubs, links and satellites.

Hubs and links are loaded from record sources: a mapping from source name to a DataFrame with the
business keys and a ``load_ts``. Ties on the earliest ``load_ts`` go to the source listed first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, max_by, when

from martsmith.functions.keys import row_hash, surrogate_key
from martsmith.operators.extracts import EXTRACTED_AT, Extracts
from martsmith.operators.merge import insert_new
from martsmith.operators.rows import union_all
from martsmith.sources.table import Table

RecordSources = Mapping[str, DataFrame]


def load_hub(table: Table, sources: RecordSources, key: str) -> None:
    """Append each new business key with its earliest load timestamp and record source."""
    first_seen = _first_seen_keys(sources, [key])
    insert_new(table, first_seen.select(surrogate_key(key).alias("hub_key"), "*"), key)


def load_link(
    table: Table,
    sources: RecordSources,
    keys: Sequence[str],
    hub_columns: Mapping[str, str],
) -> None:
    """Append each new combination of ``keys``.

    ``hub_columns`` maps a business key to the hub key column that replaces it. Keys without a hub
    are stored unchanged.
    """
    links = _first_seen_keys(sources, keys).select(
        surrogate_key(*keys).alias("link_key"),
        *[
            surrogate_key(key).alias(hub_columns[key]) if key in hub_columns else key
            for key in keys
        ],
        "load_ts",
        "record_source",
    )
    insert_new(
        table, links, "link_key", fixed=[key for key in keys if key not in hub_columns]
    )


def load_satellite(
    table: Table,
    extracts: Extracts,
    key: str,
    attributes: Sequence[str],
    hash_column: str,
) -> None:
    """Append the rows whose ``attributes`` differ from the latest ones stored for their hub key."""
    pending = extracts.new_to(table)
    if pending is None:
        return
    df = pending.rows.select(
        surrogate_key(key).alias("hub_key"),
        col(EXTRACTED_AT).alias("load_ts"),
        *attributes,
        row_hash(*attributes).alias(hash_column),
    )
    prev_hash = lag(hash_column).over(Window.partitionBy("hub_key").orderBy("load_ts"))
    if table.exists():
        stored_hash = max_by(hash_column, "load_ts").alias("_stored")
        df = df.join(
            table.read().groupBy("hub_key").agg(stored_hash), "hub_key", "left"
        )
        prev_hash = coalesce(prev_hash, "_stored")
    changed = df.withColumn("_is_new", ~col(hash_column).eqNullSafe(prev_hash)).where(
        "_is_new"
    )
    table.append(changed.drop("_stored", "_is_new"), pending.notes())


def _first_seen_keys(sources: RecordSources, keys: Sequence[str]) -> DataFrame:
    """Deduplicate non-null ``keys``, keeping the earliest ``load_ts`` and its ``record_source``."""
    source_names = list(sources)
    unioned = union_all(
        df.select(*keys, "load_ts", lit(i).alias("_source"))
        for i, df in enumerate(sources.values())
    )
    # One timestamp per source keeps the buffer fixed-size, so Spark uses hash aggregation
    # instead of sort aggregation.
    min_times = [
        F.min(when(col("_source") == i, col("load_ts")))
        for i in range(len(source_names))
    ]
    first_ts = F.min("load_ts")
    first_source = coalesce(
        *[
            when(ts == first_ts, name)
            for ts, name in zip(min_times, source_names, strict=True)
        ]
    )
    return (
        unioned.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(first_ts.alias("load_ts"), first_source.alias("record_source"))
    )
