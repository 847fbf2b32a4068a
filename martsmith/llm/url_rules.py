"""Match URLs against allow and block rules using a sort-merge range join.

Reversing a rule's host labels makes it a prefix of exactly the keys it matches:
``example.org/es/`` becomes ``org.example#/es/``. In sorted order those keys form an interval, and
any two rule intervals are either disjoint or nested. A single sweep over rules and URLs, with a
stack of open intervals, therefore finds the innermost rule for each key. Rules also match
subdomains, so a URL gets one probe key per host suffix whose label count equals that of some rule.

Rules are never broadcast or collected to the driver, so the rule set can be arbitrarily large.
"""

from __future__ import annotations

import json
import string
from base64 import b64encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    from_json,
    length,
    lit,
    rand,
    regexp_extract,
    reverse,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    substring,
    translate,
)

from martsmith.llm.bisecting import with_bucket
from martsmith.llm.texts import as_list, get_shuffle_partitions

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 32

# The input partition id salts the page key, so a heavily duplicated row is spread across tasks.
_PAGE_COLUMNS = ("id", "host", "path", "origin")


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A to Z."""
    return _ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, key: str = "page_id", default: str = "allow"
) -> DataFrame:
    """Return ``key``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    ``rules`` has ``host``, ``path`` and a ``verdict`` of allow or block. A rule matches its host
    and all subdomains when its path is a prefix of the path in the page's ``url``. The longest rule
    takes precedence; ties go to block, then to the last rule alphabetically. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Duplicate rows and null keys are
    preserved. A rule with a null path matches every path. Rules with a missing host or verdict, or
    with characters not allowed in their URL component, are ignored.
    """
    rules = _build_rule_intervals(rules)
    depths, max_key_length = rules.agg(
        collect_set("depth"), F.max(length("key"))
    ).first()
    probes = _build_probes(pages, key, sorted(depths) or [1], max_key_length or 0)
    boundaries = [
        b64encode(boundary).decode() for boundary in _compute_range_boundaries(probes)
    ]
    boundary_array = from_json(lit(json.dumps(boundaries)), "array<binary>")

    def with_range_id(df: DataFrame, output_column: str, value: Column) -> DataFrame:
        return with_bucket(df, output_column, value, boundary_array, len(boundaries))

    # Replicate each rule to every range its interval overlaps. Appending 0xFF gives an upper bound
    # because that byte never occurs in UTF-8.
    rules = with_range_id(rules, "first", col("key"))
    rules = with_range_id(rules, "last", concat("key", lit(b"\xff")))
    rules = rules.select(
        "key", "rule", explode(sequence("first", "last")).alias("range")
    )
    merged_df = (
        with_range_id(probes, "range", col("key"))
        .unionByName(rules, allowMissingColumns=True)
        .repartitionById(len(boundaries) + 1, "range")
        .sortWithinPartitions("key", "rule")
    )
    verdicts_df = (
        merged_df.mapInArrow(
            _sweep_rule_intervals, merged_df.drop("key", "range").schema
        )
        .groupBy(*_PAGE_COLUMNS)
        .agg(
            F.max("rule").alias("rule"), count_if("leading").cast("int").alias("copies")
        )
        .withColumn("copy", explode(array_repeat(lit(True), "copies")))
    )
    return verdicts_df.select(
        col("id").alias(key),
        "host",
        "path",
        col("rule.text").alias("rule"),
        coalesce("rule.verdict", lit(default)).alias("verdict"),
    )


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_labels() -> Column:
    return reverse(split("host", r"\."))


def _url_sort_key(labels: Column) -> Column:
    return concat(array_join(labels, "."), lit("#"), "path").cast("binary")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return each valid rule's sort key, host label count and a struct that sorts by precedence."""
    rule_text = concat("host", "path")
    rule = struct(length(rule_text).alias("length"), "verdict", rule_text.alias("text"))
    return (
        rules.select(_ascii_lower("host").alias("host"), "path", "verdict")
        .fillna({"path": ""})
        .where("verdict IS NOT NULL AND host != ''")
        .where("NOT host RLIKE '[/?#]' AND NOT path RLIKE '[?#]'")
        .select(
            _url_sort_key(_reversed_host_labels()).alias("key"),
            size(_reversed_host_labels()).alias("depth"),
            rule.alias("rule"),
        )
        .distinct()
    )


def _build_probes(
    pages: DataFrame, key: str, depths: list[int], max_key_length: int
) -> DataFrame:
    """Build the probe keys for each page.

    Bytes beyond ``max_key_length``, the length of the longest rule key, cannot affect which rules
    match. They are replaced with a hash salt, so even one hot URL of any length can span ranges.
    """
    depth = col("depth")
    is_first_probe = col("depth") == depths[0]
    key_prefix = substring(
        _url_sort_key(F.slice(_reversed_host_labels(), 1, depth)), 1, max_key_length
    )
    probe_key = concat(
        key_prefix, lit(b"?"), F.hex(F.hash(*_PAGE_COLUMNS)).cast("binary")
    )
    return (
        pages.select(
            key, extract_host("url"), extract_path("url"), spark_partition_id()
        )
        .toDF(*_PAGE_COLUMNS)
        .withColumn("depth", explode(lit(depths)))
        .where(is_first_probe | (depth <= size(_reversed_host_labels())))
        .select(probe_key.alias("key"), *_PAGE_COLUMNS, is_first_probe.alias("leading"))
    )


def _compute_range_boundaries(probes: DataFrame) -> list[bytes]:
    """Sample keys that split the probes into even ranges. They affect partitioning, not results."""
    sample_size = get_shuffle_partitions(probes) * _SAMPLES_PER_RANGE
    sample_df = (
        probes.select("key", rand(0).alias("draw")).orderBy("draw").limit(sample_size)
    )
    keys = sorted(bytes(row.key) for row in sample_df.collect())
    return sorted(set(keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))


def _sweep_rule_intervals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match each probe in a sorted range to the innermost rule interval containing its key."""
    stack: list[tuple[bytes, dict | None]] = [(b"", None)]
    for batch in batches:
        matched_rules = []
        for key, rule in zip(as_list(batch["key"]), batch["rule"].to_pylist()):
            while not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is None:
                matched_rules.append(stack[-1][1])
            else:
                stack.append((key, rule))
        probes = batch.filter(batch["rule"].is_null()).drop_columns(
            ["key", "range", "rule"]
        )
        yield probes.append_column("rule", pa.array(matched_rules, batch["rule"].type))
