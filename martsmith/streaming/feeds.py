"""Read a folder of incoming Parquet files as a stream of micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martsmith.sources.spec import TableSpec
from martsmith.sources.table import Table

# Takes a micro-batch and a batch ID that is stable across replays.
BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Process available data and stop, or run indefinitely at an interval like ``1 minute``."""

    every: str | None = None
    files_per_batch: int = 1000


def read_feed(
    spark: SparkSession, source_dir: str, spec: TableSpec, pace: TriggerConfig
) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` as a stream with the declared schema."""
    reader = spark.readStream.schema(spec.ddl()).option(
        "maxFilesPerTrigger", pace.files_per_batch
    )
    # Use a glob pattern so that the path can be either a single file or a folder.
    return reader.parquet(f"{source_dir}/{{{spec.name}.parquet}}")


def consume_stream(
    stream: DataFrame, handler: BatchHandler, target: Table, pace: TriggerConfig
) -> None:
    """Call ``handler`` on each micro-batch, resuming from the last checkpoint.

    The checkpoint is stored under the ``target`` table's path, so the two move together.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint. A new checkpoint restarts batch IDs at 0 under
        # a new query ID.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, f"{query_id}/{batch_id}")

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    writer.start(checkpointLocation=f"{target.path}/_checkpoint").awaitTermination()
    if not target.exists():
        handler(
            target.spark.createDataFrame([], stream.schema), "nothing delivered yet"
        )
