"""Strict readers for CSV files with headers. An invalid header or value fails the load."""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from martsmith.operators.rows import union_all
from martsmith.sources.files import read_first_bytes
from martsmith.sources.spec import TableSpec

# Quoted values escape quotes by doubling them, and may span multiple lines.
_STRICT_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
}

# A null marker that never occurs distinguishes "" (empty string) from an empty field (null).
_KEEP_EMPTY_STRING_OPTIONS = {"nullValue": "\x00"}

_HEADER_BYTES = 16 << 10
_MAX_CONCURRENT_HEADER_READS = 16


def read_lookup(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a manually maintained CSV whose columns match ``spec``. Empty values load as null."""
    return spark.read.options(**_STRICT_CSV_OPTIONS).schema(spec.ddl()).csv(path)


def read_exports(
    spark: SparkSession,
    location: str,
    spec: TableSpec,
    load_time: datetime,
    line_breaks_in_values: bool = True,
) -> DataFrame:
    """Read all CSV files under ``location`` into one DataFrame. Their headers may differ.

    Files with the same header are scanned together, and missing columns are filled with their
    defaults. Spark can only split a large file across tasks if ``line_breaks_in_values`` is False.
    """
    options = {
        **_STRICT_CSV_OPTIONS,
        **_KEEP_EMPTY_STRING_OPTIONS,
        "multiLine": line_breaks_in_values,
    }
    files_by_header = _group_files_by_header(spark, location) or {
        tuple(spec.columns): []
    }
    dfs = []
    for header, files in files_by_header.items():
        spec.check_layout(list(header))
        df = spark.read.options(**options).schema(spec.ddl(*header)).csv(files)
        dfs.append(spec.conform(df, load_time))
    return union_all(dfs)


def _group_files_by_header(
    spark: SparkSession, location: str
) -> dict[tuple[str, ...], list[str]]:
    """Group non-empty files by header, reading only the first bytes of each."""

    def read_header(file: str) -> tuple[str, ...] | None:
        first_bytes = read_first_bytes(spark, file, _HEADER_BYTES)
        lines = first_bytes.decode("utf-8-sig", "replace").lstrip("\r\n").splitlines()
        if not lines and len(first_bytes) < _HEADER_BYTES:
            return None
        return tuple(next(csv.reader(lines[:1]), ()))

    files = sorted(
        map(unquote, spark.read.text(location, recursiveFileLookup=True).inputFiles())
    )
    files_by_header: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
        for file, header in zip(files, pool.map(read_header, files), strict=True):
            if header is not None:
                files_by_header.setdefault(header, []).append(file)
    return files_by_header
