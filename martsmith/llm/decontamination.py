"""Detect benchmark contamination in training documents using winnowing.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). In each window of words, the k-gram with the smallest hash is selected as a fingerprint.
Identical windows select the same k-gram, so there are no false negatives. A fingerprint shared by
a document and a benchmark item is a candidate, and is expanded to the windows that selected it.

A common phrase can be a fingerprint of thousands of items and millions of documents. To avoid
pairwise comparisons, each candidate is expanded once and joined to the expanded benchmark windows.

The benchmark can be any size. The only explicit broadcast is a fixed-size bitmap filter, which
prunes nearly all corpus fingerprints before the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from martsmith.llm.arrays import (
    concat_offsets,
    run_start_mask,
    ngram_hashes,
    sliding_argmin,
    word_hashes,
)
from martsmith.llm.texts import batch_texts, utf8
from martsmith.operators.joins import lookup_join
from martsmith.scratch import written

_PORTION_BYTES = 1 << 17
_FILTER_BITS = 1 << 26

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()

# A k-gram hash, the words of all windows that selected it, and the position of the first word.
_FINGERPRINT_TYPE = pa.struct(
    {
        "bit": pa.int32(),
        "window": pa.int32(),
        "gram": pa.int64(),
        "position": pa.int32(),
        "context": pa.list_(pa.binary()),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "fingerprints": pa.list_(_FINGERPRINT_TYPE)}
)


@dataclass(frozen=True)
class BenchmarkIndex:
    """Fingerprint index of benchmark items, used to detect contaminated documents.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null
    text has no words.
    """

    fingerprints: DataFrame
    gram: int

    @classmethod
    def of(cls, items: DataFrame, window: int = 10, gram: int = 6) -> BenchmarkIndex:
        """Index every ``window`` consecutive words of each item's ``text`` by its ``item_id``.

        Shorter items are indexed as a single window, and items with no words are skipped.
        ``gram`` is the k-gram size in words and only affects performance.
        """

        def fingerprint(texts: pa.Array) -> pa.Array:
            results = []
            for text in chain.from_iterable(batch_texts(texts, _PORTION_BYTES)):
                item = _WordBatch([text])
                results += item.scan(
                    [min(window, len(item.words))] if item.words else [], gram
                )
            return pa.array(results, _SCAN_RESULT_TYPE)

        scan_col = arrow_udf(fingerprint, from_arrow_type(_SCAN_RESULT_TYPE))(
            utf8("text")
        )
        fingerprints_df = items.select("item_id", inline(scan_col["fingerprints"]))
        return cls(written(fingerprints_df.distinct(), "benchmark"), gram)

    def find_in(self, docs: DataFrame) -> DataFrame:
        """Report the words covered by a matching benchmark window for each row of ``docs``.

        Return ``doc_id``, ``n_words``, the matched word count ``n_hit``, the maximal matched
        ``spans`` as half-open word ranges, and the distinct non-null ids of the matched ``items``.
        Each row is evaluated on its own text, even if its id is null or duplicated.
        """
        scanned_df = self._scan(docs)
        joined_df = lookup_join(
            scanned_df.drop("fingerprints"), self._overlap(scanned_df), "digest"
        )
        return joined_df.select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("items", array()).alias("items"),
        )

    def drop_contaminated(self, docs: DataFrame) -> DataFrame:
        """Drop documents that contain a benchmark window, leaving all columns unchanged."""
        contaminated_df = written(
            self._matches(self._scan(docs)).select("digest").distinct(), "leaks"
        )
        return docs.join(
            contaminated_df, _text_digest() == contaminated_df["digest"], "left_anti"
        )

    def _scan(self, docs: DataFrame) -> DataFrame:
        """Compute each document's word count and the fingerprints that pass the bitmap filter."""
        gram = self.gram
        windows = [
            window
            for (window,) in self.fingerprints.select("window").distinct().collect()
        ]
        bitmap_bc = docs.sparkSession.sparkContext.broadcast(self._filter())

        def fingerprint(texts: pa.Array) -> pa.Array:
            batches = batch_texts(texts, _PORTION_BYTES)
            results = (
                _WordBatch(batch).scan(windows, gram, bitmap_bc.value)
                for batch in batches
            )
            return pa.concat_arrays(
                [pa.array(result, _SCAN_RESULT_TYPE) for result in results]
            )

        scan_col = arrow_udf(fingerprint, from_arrow_type(_SCAN_RESULT_TYPE))(
            utf8("text")
        ).alias("scanned")
        scanned_df = docs.select("doc_id", _text_digest().alias("digest"), scan_col)
        return written(scanned_df.select("doc_id", "digest", "scanned.*"), "scanned")

    def _filter(self) -> np.ndarray:
        """Build the bitmap filter as a byte array, with each benchmark fingerprint's bit set."""
        masks = (
            self.fingerprints.groupBy(expr("bit div 64").alias("word"))
            .agg(expr("bit_or(shiftleft(1L, bit % 64))").alias("mask"))
            .toArrow()
        )
        bitmap = np.zeros(_FILTER_BITS // 64, "<i8")
        bitmap[masks["word"].to_numpy()] = masks["mask"].to_numpy()
        return bitmap.view(np.uint8)

    def _matches(self, scanned_df: DataFrame, *item_cols: str) -> DataFrame:
        """Join on fingerprints, expand the candidates, and keep windows found in the benchmark.

        Each window appears once per distinct value of ``item_cols``, or once if none are given.
        """
        join_keys = ["window", "gram"]
        corpus_df = (
            scanned_df.select("digest", inline("fingerprints")).drop("bit").distinct()
        )
        hits_df = lookup_join(
            corpus_df,
            self.fingerprints.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        benchmark_df = (
            _expand_to_passages(self.fingerprints, *item_cols).drop("start").distinct()
        )
        return lookup_join(
            _expand_to_passages(hits_df, "digest"), benchmark_df, "passage", "inner"
        )

    def _overlap(self, scanned_df: DataFrame) -> DataFrame:
        covered = sequence("start", col("start") + size("passage") - 1)
        positions = col("words")
        starts = F.filter(
            positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
        )
        ends = F.filter(
            positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
        )
        spans = zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
        )
        return (
            self._matches(scanned_df, "item_id")
            .groupBy("digest")
            .agg(
                sort_array(array_distinct(flatten(collect_set(covered)))).alias(
                    "words"
                ),
                sort_array(collect_set("item_id")).alias("items"),
            )
            .withColumns({"n_hit": size(positions).cast("long"), "spans": spans})
            .drop("words")
        )


class _WordBatch:
    """The words of a batch of texts, concatenated for vectorized winnowing."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        tokenized = [text.translate(_WORD_TRANSLATION_TABLE).split() for text in texts]
        self.bounds = concat_offsets(tokenized)
        self.words = list(chain.from_iterable(tokenized))

    def scan(
        self, windows: Sequence[int], gram: int, bitmap: np.ndarray | None = None
    ) -> list:
        """Return each text's word count and fingerprints, filtered by ``bitmap`` if given."""
        word_counts = np.diff(self.bounds)
        hashes = word_hashes(self.words)
        text_ids = np.repeat(np.arange(len(word_counts)), word_counts)
        results = [
            {"n_words": count, "fingerprints": []} for count in word_counts.tolist()
        ]
        for window in windows:
            k = min(gram, window)
            gram_hashes = ngram_hashes(hashes, k)
            min_indices = sliding_argmin(gram_hashes, window - k + 1)
            starts = np.flatnonzero(
                text_ids[: len(min_indices)] == text_ids[window - 1 :]
            )
            is_run_start = run_start_mask(min_indices[starts])
            first_starts = starts[is_run_start]
            last_starts = starts[np.roll(is_run_start, -1)]
            min_hashes = gram_hashes[min_indices[first_starts]].view(np.int64)
            bits = (min_hashes + window) % _FILTER_BITS
            mask = (
                slice(None)
                if bitmap is None
                else (bitmap[bits >> 3] >> (bits & 7) & 1) == 1
            )
            runs = np.stack(
                [text_ids[first_starts], bits, min_hashes, first_starts, last_starts],
                axis=1,
            )[mask]
            for text_id, bit, gram_hash, first, last in runs.tolist():
                position = first - self.bounds[text_id]
                context = self.words[first : last + window]
                results[text_id]["fingerprints"].append(
                    (bit, window, gram_hash, position, context)
                )
        return results


def _text_digest() -> Column:
    return unhex(sha2(utf8("text"), 256))


def _expand_to_passages(fingerprints_df: DataFrame, *columns: str) -> DataFrame:
    """Explode each fingerprint into one row per window, with its ``start`` and ``passage``."""
    offset = explode(sequence(lit(0), size("context") - col("window")))
    return fingerprints_df.withColumn("shift", offset).select(
        *columns,
        (col("position") + col("shift")).alias("start"),
        F.slice("context", col("shift") + 1, col("window")).alias("passage"),
    )
