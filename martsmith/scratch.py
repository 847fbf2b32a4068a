"""Checkpointing and caching for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martsmith.sources.files import hadoop_path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path inside the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def written(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back to truncate their lineage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Spark recomputes any lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class ScratchDirectory:
    """A temporary directory in shared storage, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, label)

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, path = hadoop_path(self._spark, self._folder)
        fs.delete(path, True)

    def written(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``rows`` to Parquet and read them back, so the result survives executor loss."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def release_shuffles(self) -> None:
        """Trigger a JVM GC so that Spark removes the shuffle files of completed jobs.

        This avoids waiting for Spark's periodic cleanup, which runs every 30 minutes.
        """
        # Py4J takes up to a second to release the JVM references that keep a completed job alive.
        time.sleep(1.2)
        self._spark._jvm.System.gc()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(prefix="martsmith-")
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()
