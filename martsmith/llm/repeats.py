"""Exact substring deduplication by merging Burrows-Wheeler transforms (BWTs).

A *window* is a substring of ``length`` bytes within one document. Refining a single BWT interleave
over the whole corpus would take one shuffle per byte of a window. Instead, windows are partitioned
so that equal ones go to the same task, and each task merges the BWTs of its own shards:

1. A window's *anchor* (minimizer) is its substring of a fixed shorter length with the smallest
   hash. Consecutive windows sharing an anchor form a *segment*. Equal windows have equal anchors.
2. Anchors are counted across the corpus. A segment whose anchor occurs once has no duplicates.
3. The remaining segments are shuffled by anchor. To avoid skew, segments with a hot anchor are
   split into single windows and shuffled by content, so no task gets every context of a passage.
4. Identical segments are deduplicated: the earliest is kept and the rest are marked as duplicates.
5. The BWTs of the distinct segments are merged. Within each common-prefix interval, every window
   except the earliest is a duplicate.

Hashes only determine where bytes are compared, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, size, struct, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from martsmith.llm.arrays import (
    concat_offsets,
    run_start_mask,
    ngram_hashes,
    merge_ranges,
    mix64,
    sliding_argmin,
)
from martsmith.llm.bwt import find_repeated_substrings
from martsmith.llm.tally import MAX_COUNT, GlobalCounts, map_with_global_counts
from martsmith.llm.texts import (
    BLOCK_BYTES,
    DocumentBlocks,
    as_list,
    get_shuffle_partitions,
    utf8,
)

_WINDOWS_PER_BATCH = 15_000
_MERGE_BYTES = 1 << 16
_ROWS_PER_BATCH = 1 << 16
_MAX_ID = 2**63 - 1
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))

# A window is identified by its block and its offset in the block's text. A run is [start, end).
_ROUTED_SEGMENTS_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "segment": pa.binary(),
        "doc_id": pa.int64(),
        "block": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_RUNS_SCHEMA = pa.schema({"block": pa.int32(), "start": pa.int64(), "end": pa.int64()})
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_DEDUPLICATED_SCHEMA = pa.schema(
    {"n_bytes": pa.int64(), "spans": _SPANS_TYPE, "kept": pa.binary()}
)


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Removes every byte covered by a substring of ``length`` bytes that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Substrings may overlap, never cross documents, and are matched against the original input. Null
    text is treated as empty, and null ids sort last. Rows with the same id are ordered arbitrarily,
    so one copy of a duplicated row is kept intact.

    ``crowded`` (the hot-anchor threshold) and ``block_bytes`` bound per-task memory and do not
    affect what counts as a duplicate.
    """

    length: int = 100
    crowded: int = 4096
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.length < 1 or not 1 <= self.crowded < MAX_COUNT:
            raise ValueError(
                f"length must be positive, and crowded from 1 to {MAX_COUNT - 1}"
            )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, maximal removed byte ``spans`` and ``kept`` bytes per row."""
        deduplicated_df = self._cut(
            docs.select("doc_id", "text"), whole_characters=False
        )
        return deduplicated_df.select("row.doc_id", *_DEDUPLICATED_SCHEMA.names)

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate substrings from ``text`` and drop rows that become empty.

        Partially covered characters are kept so the text remains valid UTF-8. Rows whose text was
        already null or empty are also kept.
        """
        has_duplicates = size("spans") > 0
        text = when(col("row.text"), col("kept").cast("string"))
        return (
            self._cut(docs, whole_characters=True)
            .where(~has_duplicates | (F.length("kept") > 0))
            .select(col("row").withField("text", text).alias("row"))
            .select("row.*")
        )

    def _cut(self, docs: DataFrame, whole_characters: bool) -> DataFrame:
        """Remove duplicate spans. In the output, ``row.text`` flags whether the text was non-null."""
        prepared_df = docs.select(
            coalesce("doc_id", lit(_MAX_ID)).alias("doc_id"),
            utf8("text").alias("text"),
            struct("*").withField("text", isnotnull("text")).alias("row"),
        )
        blocks = DocumentBlocks.of(
            prepared_df, self.block_bytes, get_shuffle_partitions(docs)
        )
        duplicates_df = (
            map_with_global_counts(
                blocks, self._anchors, self._route, _ROUTED_SEGMENTS_SCHEMA
            )
            .repartition("key")
            .sortWithinPartitions(*_ROUTED_SEGMENTS_SCHEMA.names)
            .mapInArrow(self._find_runs, from_arrow_schema(_RUNS_SCHEMA))
        )

        def remove_runs(table: pa.Table, runs: pa.Table) -> pa.Table:
            ends = runs["end"].to_numpy() + self.length - 1
            return _TextBlock(table).without(
                runs["start"].to_numpy(), ends, whole_characters
            )

        schema = StructType(
            [*from_arrow_schema(_DEDUPLICATED_SCHEMA), blocks.rows.schema["row"]]
        )
        return (
            blocks.grouped()
            .cogroup(blocks.grouped(duplicates_df))
            .applyInArrow(remove_runs, schema)
        )

    def _anchors(self, table: pa.Table) -> np.ndarray:
        return _TextBlock(table).segments(self.length)[0]

    def _route(self, table: pa.Table, global_counts: GlobalCounts) -> pa.Table:
        """Assign shuffle keys to a block's candidate segments, omitting bytes for known duplicates."""
        block = _TextBlock(table)
        anchors, starts, ends = block.segments(self.length)
        counts = global_counts.of(anchors)
        candidates = (
            memoryview(values[counts > 1]) for values in (anchors, starts, ends, counts)
        )

        first_seen: dict[bytes, tuple[int, int, int]] = {}
        duplicate_bounds: list[int] = []
        for anchor, start, end, count in zip(*candidates):
            is_hot = count > self.crowded
            step = 1 if is_hot else end - start
            for offset in range(start, end, step):
                segment = block.text[offset : offset + step + self.length - 1]
                if segment not in first_seen:
                    key = xxh3_64_intdigest(segment) if is_hot else anchor
                    first_seen[segment] = key, offset, offset + step
                elif duplicate_bounds and duplicate_bounds[-1] == offset:
                    duplicate_bounds[-1] += step
                else:
                    duplicate_bounds += offset, offset + step

        duplicates = [
            (start, start, end)
            for start, end in zip(duplicate_bounds[::2], duplicate_bounds[1::2])
        ]
        runs = (
            np.array([*first_seen.values(), *duplicates], np.uint64)
            .reshape(-1, 3)
            .view(np.int64)
        )
        keys, starts, ends = runs.T
        rows = block.table.select(["doc_id", "block"]).take(block.row_at(starts))
        segments = [*first_seen, *[None] * len(duplicates)]
        return pa.table(
            [keys, segments, *rows.columns, starts, ends],
            schema=_ROUTED_SEGMENTS_SCHEMA,
        )

    def _find_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*map(as_list, batch.columns)) for batch in batches
        )
        runs = self._repeated_runs(rows)
        while chunk := list(islice(runs, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=_RUNS_SCHEMA)

    def _repeated_runs(self, rows: Iterator[tuple]) -> Iterator[tuple[int, int, int]]:
        """Yield runs of duplicate windows from routed rows sorted by key, content and position."""
        pending, pending_bytes = [], 0
        for _, group in groupby(rows, itemgetter(0)):
            distinct = []
            for _, segment, doc_id, block, start, end in group:
                if segment is None or (distinct and segment == distinct[-1][-1]):
                    yield block, start, end
                else:
                    distinct.append((doc_id, block, start, segment))
            # Windows within one segment have the anchor at different offsets, so none are equal.
            if len(distinct) > 1:
                pending += distinct
                pending_bytes += sum(len(entry[-1]) for entry in distinct)
            if pending_bytes >= _MERGE_BYTES:
                yield from self._merged_runs(pending)
                pending, pending_bytes = [], 0
        if pending:
            yield from self._merged_runs(pending)

    def _merged_runs(self, entries: list[tuple]) -> Iterator[tuple[int, int, int]]:
        _, blocks, starts, segments = zip(*sorted(entries))
        indices, offsets = find_repeated_substrings(segments, self.length)
        run_starts = np.flatnonzero(
            run_start_mask(indices) | run_start_mask(offsets - np.arange(len(offsets)))
        )
        runs = np.stack(
            [
                indices[run_starts],
                offsets[run_starts],
                np.diff(run_starts, append=len(indices)),
            ]
        )
        for index, offset, run_length in runs.T.tolist():
            yield blocks[index], starts[index] + offset, starts[
                index
            ] + offset + run_length


class _TextBlock:
    """The texts of a block, concatenated in ``doc_id`` order."""

    def __init__(self, table: pa.Table) -> None:
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = as_list(self.table["text"])
        self.text = b"".join(texts)
        self.bounds = concat_offsets(texts)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the row containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def segments(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's anchor hash and its start and exclusive end window offsets."""
        anchor_length = max(1, length * 2 // 5)
        data = np.frombuffer(self.text, np.uint8)
        batches = [
            (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
        ]
        for base in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
            chunk = data[base : base + _WINDOWS_PER_BATCH + length - 1]
            hashes = ngram_hashes(_BYTE_HASHES.take(chunk), anchor_length)
            anchor_offsets = sliding_argmin(hashes, length - anchor_length + 1)
            first_row, last_row = self.row_at([base, base + len(chunk) - 1])
            for boundary in self.bounds[first_row + 1 : last_row + 1] - base:
                anchor_offsets[max(0, boundary - length + 1) : boundary] = -1
            starts = np.flatnonzero(run_start_mask(anchor_offsets))
            ends = np.append(starts[1:], len(anchor_offsets))
            within_doc = anchor_offsets[starts] >= 0
            starts = starts[within_doc]
            ends = ends[within_doc]
            batches.append((hashes[anchor_offsets[starts]], base + starts, base + ends))
        return tuple(map(np.concatenate, zip(*batches)))

    def without(
        self, starts: np.ndarray, ends: np.ndarray, whole_characters: bool
    ) -> pa.Table:
        """Return the block's rows with the given byte ranges removed."""
        # Shift each range by its row index so that ranges from adjacent rows are not merged.
        row_indices = self.row_at(starts)
        starts, ends = merge_ranges(starts + row_indices, ends + row_indices)
        bases = self.bounds + np.arange(len(self.bounds))
        first_spans = np.searchsorted(starts, bases)

        all_spans, deduplicated_texts = [], []
        for text, base, lo, hi in zip(
            as_list(self.table["text"]), bases, first_spans, first_spans[1:]
        ):
            spans = list(
                zip((starts[lo:hi] - base).tolist(), (ends[lo:hi] - base).tolist())
            )
            if whole_characters:
                spans = list(_align_to_char_boundaries(text, spans))
            bounds = [0, *chain.from_iterable(spans), len(text)]
            all_spans.append(spans)
            deduplicated_texts.append(
                b"".join(text[i:j] for i, j in zip(bounds[::2], bounds[1::2]))
            )
        result = pa.table(
            [np.diff(self.bounds), all_spans, deduplicated_texts],
            schema=_DEDUPLICATED_SCHEMA,
        )
        return result.append_column(self.table.field("row"), self.table["row"])


def _align_to_char_boundaries(
    text: bytes, spans: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Shrink each span to UTF-8 character boundaries, dropping spans that become empty."""
    for start, end in spans:
        while start < end and text[start] & 0xC0 == 0x80:
            start += 1
        while start < end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        if start < end:
            yield start, end
