"""Checkpointed corpus pipeline stages, so an interrupted run resumes after the last completed one."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from martsmith.sources.pointer import ManifestStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VersionedDataFrame:
    """Materialized ``rows`` with a ``version`` that changes whenever their upstream data changes."""

    rows: DataFrame
    version: str

    @classmethod
    def of(cls, df: DataFrame, paths: Sequence[str]) -> VersionedDataFrame:
        """Version ``df`` by the names, sizes and modification times of the files under ``paths``."""
        files_df = df.sparkSession.read.load(
            list(paths), "binaryFile", recursiveFileLookup=True
        )
        fingerprint_df = files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        )
        return cls(df, str(fingerprint_df.first()[0]))

    def then(
        self, output_dir: str, stage: Callable[..., DataFrame], *args: object
    ) -> VersionedDataFrame:
        """Checkpoint ``stage(spark, rows, *args)`` to ``output_dir``, unless it is up to date.

        Each attempt writes to its own subdirectory and is committed to the manifest on completion,
        so partial output is never read. Code or argument changes do not invalidate the checkpoint.
        """
        spark = self.rows.sparkSession
        manifest_store = ManifestStore(spark, f"{output_dir}/_finished")
        manifest = manifest_store.get()
        if manifest is None or manifest["input"] != self.version:
            manifest = {"input": self.version, "output": uuid.uuid4().hex}
            stage(spark, self.rows, *args).write.parquet(
                f"{output_dir}/{manifest['output']}"
            )
            manifest_store.set(manifest)
        else:
            log.info("%s is up to date", output_dir)
        return VersionedDataFrame(
            spark.read.parquet(f"{output_dir}/{manifest['output']}"), manifest["output"]
        )
