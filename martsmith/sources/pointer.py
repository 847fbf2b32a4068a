"""A small JSON manifest in shared storage, updated atomically."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from martsmith.sources.files import hadoop_path


class ManifestStore:
    """A folder of versioned JSON manifests, of which the highest version is current.

    A new manifest is written to a hidden temporary file and then renamed, so readers see either
    the old version or the new one. Works on any file system that Spark can write to. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._fs, self._folder = hadoop_path(spark, folder)
        self._last_seen = 0

    def get(self) -> dict | None:
        """Return the current manifest, or None if none has been written."""
        version = self._newest()
        if not version:
            return None
        stream = self._fs.open(self._file(version))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def set(self, manifest: dict) -> None:
        """Commit ``manifest`` as the next version."""
        target_path = self._file(self._newest() + 1)
        temp_path = self._folder.suffix(f"/_{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise RuntimeError(f"another writer got to {target_path} first")

    def _newest(self) -> int:
        """Return the latest version, or 0 if there is none.

        Lists the folder once, then probes for later versions, since a stream adds a file per batch.
        """
        version = self._last_seen
        if not version:
            sorted_files = self._fs.globStatus(self._folder.suffix("/*.json"))
            version = (
                int(sorted_files[-1].getPath().getName().split(".")[0])
                if sorted_files
                else 0
            )
        while self._fs.exists(self._file(version + 1)):
            version += 1
        self._last_seen = version
        return version

    def _file(self, version: int):
        return self._folder.suffix(f"/{version:010d}.json")
