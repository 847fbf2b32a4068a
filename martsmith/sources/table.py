"""Parquet tables with atomic commits.

Overwriting a Parquet folder deletes it first, so a job cannot read the table it is replacing and a
failure mid-write loses the table. Instead, every write goes to a new ``load_id=`` folder and is
then committed by updating a manifest of the table's partition folders. Nothing is ever deleted.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, regexp_extract, url_decode
from pyspark.sql.types import StructType

from martsmith.sources.files import hadoop_path
from martsmith.sources.pointer import ManifestStore

FILE_COLUMN = "_file"
_LOAD, _RANGE = "load_id", "key_range"

_MAX_RANGES_PER_LOAD = 4096
_SMALL_FOLDER_BYTES = 16 << 20
_MAX_SMALL_LOADS = 8

# A rewrite copies key ranges of at least this size without a shuffle and repartitions smaller ones.
LEAST_COPIED_BYTES = 1 << 20
# Approximate amount of Parquet data that a write task can sort in memory.
_COPIED_BYTES_PER_TASK = 32 << 20

# Zstandard halves the size of hex keys, which Snappy cannot compress. The default 1 MB dictionary
# page fills up after 30,000 such keys, and Parquet then falls back to plain encoding.
_COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": 16 << 20,
}

CommitMetadata = Mapping[str, object]
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PartitionLayout:
    """How a table is partitioned into folders. A merge rewrites whole folders.

    ``partition`` is a partition column, computed on write from the SQL expression ``derived_from``.
    ``spread`` is the write distribution mode: ``as_is`` skips the shuffle, ``rebalance`` shuffles
    by partition and splits large ones, and ``range`` writes subfolders of disjoint ``sort_by``
    ranges. ``compact`` trades write time for better compression, which pays off for hashed keys.
    """

    partition: str | None = None
    derived_from: str | None = None
    sort_by: tuple[str, ...] = ()
    spread: Literal["as_is", "rebalance", "range"] = "as_is"
    compact: bool = False

    @classmethod
    def by_key(cls, *key_cols: str) -> PartitionLayout:
        """Range-partition by key, so that merging a few keys rewrites little data."""
        return cls(sort_by=key_cols, spread="range")

    @classmethod
    def by_month(cls, time_col: str) -> PartitionLayout:
        """Partition by the year and month of ``time_col``."""
        return cls(
            "month",
            f"year({time_col}) * 100 + month({time_col})",
            (time_col,),
            "rebalance",
        )

    @property
    def derived(self) -> list[str]:
        """The partition column as a list, or an empty list if there is none."""
        return [self.partition] if self.partition else []

    @property
    def levels(self) -> list[str]:
        """The columns passed to ``partitionBy`` on write."""
        return [*self.derived, _RANGE] if self.spread == "range" else self.derived

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the derived partition column to ``df``."""
        return df.withColumns({name: expr(self.derived_from) for name in self.derived})

    def arrange(self, df: DataFrame) -> DataFrame:
        """Distribute and sort ``df`` for writing. It must already have its partition column."""
        if self.spread == "rebalance":
            df = df.hint("rebalance", *self.derived)
        elif self.spread == "range":
            num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            range_id = expr(
                f"spark_partition_id() div {math.ceil(num_tasks / _MAX_RANGES_PER_LOAD)}"
            )
            df = df.repartitionByRange(*self.derived, *self.sort_by).withColumn(
                _RANGE, range_id
            )
        return (
            df.sortWithinPartitions(*self.levels, *self.sort_by) if self.sort_by else df
        )


@dataclass(frozen=True)
class StagedLoad:
    """Data written under a table's path that is not visible to readers until published."""

    folder: str
    schema: StructType


def parent_folder(file_col: str = FILE_COLUMN) -> Column:
    """Extract a data file's folder from its path, in the format used by :meth:`Table.folders`."""
    encoded_folder = regexp_extract(file_col, f".*/({_LOAD}=.*)/", 1)
    return url_decode(F.replace(encoded_folder, lit("+"), lit("%2B")))


class Table:
    """A single-writer Parquet table. ``notes`` is metadata committed atomically with the data."""

    def __init__(
        self, spark: SparkSession, path: str, layout: PartitionLayout | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout or PartitionLayout()
        self._pointer = ManifestStore(spark, f"{path}/_current")
        self._listed: tuple[dict, DataFrame] | None = None

    def exists(self) -> bool:
        """Return whether any load has been published."""
        return self._pointer.get() is not None

    def notes(self) -> dict:
        """Return the commit metadata accumulated across loads, such as high-water marks."""
        return (self._pointer.get() or {}).get("notes", {})

    def read(self, where: Column | None = None) -> DataFrame:
        """Read the published rows. A ``where`` filter on the partition column prunes partitions."""
        return self.scan(where).drop(*self.layout.derived)

    def scan(self, where: Column | None = None) -> DataFrame:
        """Like :meth:`read`, but include the partition column."""
        manifest = self._current()
        # Published files are immutable, so cache the file listing per version.
        if self._listed is None or self._listed[0] != manifest:
            self._listed = manifest, self._scan(manifest["folders"], self._schema())
        df = self._listed[1]
        return df if where is None else df.where(where)

    def locate(self, where: Column | None = None) -> DataFrame:
        """Like :meth:`scan`, but add each row's file path as ``FILE_COLUMN``."""
        return self.scan(where).withColumn(FILE_COLUMN, col("_metadata.file_path"))

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given folders without listing the rest of the table."""
        return self._scan(folders, self._schema()).drop(*self.layout.derived)

    def read_load(self, load: StagedLoad) -> DataFrame:
        """Read a staged load, whether or not it has been published."""
        return self._scan([load.folder], load.schema).drop(*self.layout.derived)

    def folders(self, partition: object = None) -> list[str]:
        """List the published folders, optionally filtered to one partition value."""
        segment = "" if partition is None else f"/{self.layout.partition}={partition}/"
        return [
            folder for folder in self._current()["folders"] if segment in f"{folder}/"
        ]

    def folder(self) -> str:
        """Return the folder holding all rows after a full refresh, for plain Parquet readers."""
        load_folder = self._current()["load"]
        if not all(folder.startswith(load_folder) for folder in self.folders()):
            raise ValueError(
                f"{self.path} is spread over several loads; refresh it in full first"
            )
        return f"{self.path}/{load_folder}"

    def stage(self, df: DataFrame, widen: Transform | None = None) -> StagedLoad:
        """Write ``df`` to a new load folder without publishing it.

        ``widen`` adds columns in the write tasks, which keeps them out of the shuffle. It must be
        a row-wise transform that passes unknown columns through.
        """
        widen = widen or (lambda x: x)
        folder = self._write(widen(self.layout.arrange(self.layout.with_partition(df))))
        return StagedLoad(folder, self.layout.with_partition(widen(df)).schema)

    def publish(self, load: StagedLoad, notes: CommitMetadata | None = None) -> None:
        """Atomically replace the table's contents with ``load``."""
        self._switch({}, load, notes)

    def replace(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        widen: Transform | None = None,
    ) -> Table:
        """Overwrite the table (full refresh). ``df`` may be derived from the table itself."""
        self.publish(self.stage(df, widen), notes)
        return self

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> Table:
        """Append ``df``, creating the table if it does not exist."""
        return self.rewrite([], df, notes) if self.exists() else self.replace(df, notes)

    def rewrite(
        self,
        old_folders: Collection[str],
        df: DataFrame,
        notes: CommitMetadata | None = None,
        staying: Transform | None = None,
    ) -> Table:
        """Replace the contents of ``old_folders`` with ``df``.

        ``staying`` filters any subset of the old rows down to those to retain unchanged. These
        are already sorted, so key ranges are copied without another shuffle.

        If a partition has accumulated too many small loads, they are compacted into this write,
        which limits the number of folders to list as streaming batches arrive.
        """
        dtypes = {field.name: field.dataType.simpleString() for field in self._schema()}
        dtypes.pop(self.layout.partition, None)
        if dict(df.dtypes) != dtypes:
            raise ValueError(f"{self.path} holds {dtypes}, not {dict(df.dtypes)}")
        sizes = self._current()["folders"]
        retained = sizes.keys() - old_folders
        if to_compact := _find_folders_to_compact(
            [name for name in retained if sizes[name] < _SMALL_FOLDER_BYTES]
        ):
            df = df.unionByName(self.read_folders(to_compact))
        folders = {name: sizes[name] for name in sorted(retained - to_compact)}
        if staying:
            ranges = old_folders if self.layout.spread == "range" else ()
            to_copy = {
                name: sizes[name]
                for name in ranges
                if sizes[name] >= LEAST_COPIED_BYTES
            }
            bytes_per_job = (
                _COPIED_BYTES_PER_TASK * self.spark.sparkContext.defaultParallelism
            )
            for group in _group_folders_by_size(to_copy, bytes_per_job):
                folders |= self._sizes(self._copy(group, staying))
            if to_shuffle := set(old_folders) - to_copy.keys():
                df = df.unionByName(staying(self.read_folders(to_shuffle)))
        self._switch(folders, self.stage(df.select(*dtypes)), notes)
        return self

    def _copy(self, folders: Collection[str], staying: Transform) -> str:
        """Copy the rows retained by ``staying`` to a new load, with one folder per key range."""
        existing_df = self._files(folders, self._schema())
        # Range IDs are only unique within a load, so hash them together with the load ID.
        df = staying(existing_df.withColumn(_RANGE, F.hash(_LOAD, _RANGE)).drop(_LOAD))
        df = df.select(*existing_df.drop(_LOAD).columns)
        return self._write(
            df.sortWithinPartitions(*self.layout.levels, *self.layout.sort_by)
        )

    def _write(self, df: DataFrame) -> str:
        folder = f"{_LOAD}=v{uuid.uuid4().hex}"
        layout = self.layout
        writer = df.write.partitionBy(layout.levels)
        writer.options(**_COMPACT_WRITE_OPTIONS if layout.compact else {}).parquet(
            f"{self.path}/{folder}"
        )
        return folder

    def _current(self) -> dict:
        manifest = self._pointer.get()
        if manifest is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return manifest

    def _schema(self) -> StructType:
        return StructType.fromJson(self._current()["schema"])

    def _sizes(self, load_folder: str) -> dict[str, int]:
        """Return the size in bytes of each folder in a load."""
        partition_glob = "/*=*" * len(self.layout.levels)
        fs, table_path = hadoop_path(
            self.spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)
        )
        sizes = {}
        for status in fs.globStatus(
            table_path.suffix(f"/{load_folder}{partition_glob}")
        ):
            folder = status.getPath()
            name = load_folder + folder.toString().rpartition(load_folder)[2]
            sizes[name] = fs.getContentSummary(folder).getLength()
        return sizes

    def _switch(
        self, retained: dict[str, int], load: StagedLoad, notes: CommitMetadata | None
    ) -> None:
        self._pointer.set(
            {
                "load": load.folder,
                "folders": retained | self._sizes(load.folder),
                "schema": load.schema.jsonValue(),
                "notes": {**self.notes(), **(notes or {})},
            }
        )

    def _scan(self, folders: Collection[str], schema: StructType) -> DataFrame:
        return self._files(folders, schema).drop(_LOAD, _RANGE)

    def _files(self, folders: Collection[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders])


def _group_folders_by_size(
    sizes: Mapping[str, int], target_bytes: int
) -> Iterator[list[str]]:
    """Split folders into the fewest similarly sized groups of roughly ``target_bytes`` or less."""
    sorted_folders = sorted(sizes, key=sizes.get)
    num_groups = min(len(sorted_folders), math.ceil(sum(sizes.values()) / target_bytes))
    return (sorted_folders[offset::num_groups] for offset in range(num_groups))


def _find_folders_to_compact(small_folders: list[str]) -> set[str]:
    """Return the ``small_folders`` in partitions that have accumulated too many small loads."""
    by_partition = defaultdict(lambda: defaultdict(list))
    for folder in small_folders:
        load, _, partition = folder.partition(f"/{_RANGE}=")[0].partition("/")
        by_partition[partition][load].append(folder)
    fragmented = [
        loads for loads in by_partition.values() if len(loads) >= _MAX_SMALL_LOADS
    ]
    return {
        folder
        for loads in fragmented
        for folders in loads.values()
        for folder in folders
    }
