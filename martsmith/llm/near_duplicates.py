"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

1. Compute each shingle's document frequency. This orders the shingles, assigns them to frequency
   classes, and prunes documents with too many unique shingles to match any other.
2. Collapse matching documents with the same set size and shared shingles into an equivalence
   group with a single representative.
3. Build an inverted index of the representatives, keyed by the token-combination signatures of
   their prefixes.
4. Verify documents that share a signature against a few pivots at a time. Documents already in the
   same connected component are never compared, so a large cluster takes linear work. Repeat until
   no signature spans two components, so no edge that affects the grouping is missed.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from martsmith.llm.arrays import run_start_mask, ngram_hashes, word_hashes
from martsmith.llm.components import components
from martsmith.llm.signatures import SignatureScheme
from martsmith.llm.tally import GlobalCounts, map_with_global_counts
from martsmith.llm.texts import (
    BLOCK_BYTES,
    DocumentBlocks,
    as_list,
    get_shuffle_partitions,
    utf8,
)
from martsmith.operators.joins import lookup_join
from martsmith.operators.merge import BROADCAST_KEYS
from martsmith.scratch import ScratchDirectory, written

_TOKEN_DTYPE = np.dtype("<u8")
_SHINGLE_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "tokens": pa.binary(),
        "class_sizes": pa.list_(pa.int64()),
    }
)
_POSTINGS_SCHEMA = pa.schema(
    dict.fromkeys(["signature", "room", "doc_id", "size"], pa.int64())
)
_POSTINGS_PER_BATCH = 1 << 17
_PIVOT_GROWTH = 8


@dataclass(frozen=True)
class NearDuplicates:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is ASCII-lowercased and split on ASCII whitespace, and a shingle is ``words`` consecutive
    words. A shorter text is a single shingle. A text that is null or has no words has an empty set
    and never matches. Rows that share a ``doc_id`` are treated as one document with the union of
    their matches, and rows with a null id never match.

    A shingle whose document frequency exceeds the k-th of the ``class_limits`` is in class k + 1.
    These limits, the initial number of ``pivots`` and ``block_bytes`` affect only speed and memory.
    """

    threshold: float = 0.75
    words: int = 5
    class_limits: tuple[int, ...] = (64, 4096)
    pivots: int = 8
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.words, self.pivots) < 1:
            raise ValueError(
                "threshold must be in (0, 1], and words and pivots must be positive"
            )

    def join(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matches as equivalence group ``members`` and ``pairs`` of matching groups.

        ``members`` maps each non-representative ``doc_id`` to its representative, a ``pivot`` with
        a smaller id. Documents in a group all match and are equally similar to any other document.
        ``pairs`` holds matching representatives, a ``doc_id`` and a smaller ``pivot``, with their
        ``similarity``. The pair count is quadratic in cluster size; :meth:`group` avoids this.
        """
        with ScratchDirectory(docs.sparkSession, "jaccard-join") as scratch:
            sets, distinct, postings = self._index(docs, scratch)
            singletons = postings.withColumns(
                {"component": col("doc_id"), "is_pivot": lit(True)}
            )
            pairs = self._verified(_pivot_pairs(singletons), distinct)
            return written(
                _exact_duplicate_members(sets, distinct), "members"
            ), written(pairs, "pairs")

    def group(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (min connected id)."""
        with ScratchDirectory(docs.sparkSession, "near-duplicates") as scratch:
            sets, distinct, postings = self._index(docs, scratch)
            labels = self._components(
                _exact_duplicate_members(sets, distinct), distinct, postings, scratch
            )
            grouped = _with_component(sets.select("doc_id", "size"), labels)
            return written(
                grouped.toDF("doc_id", "n_shingles", "component_id"), "components"
            )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the smallest id in each component and preserving columns.

        The ids to drop are counted, and broadcast if at most a million. Otherwise ``docs`` is shuffled.
        """
        duplicate_ids = (
            self.group(docs)
            .where("doc_id != component_id")
            .select(col("doc_id").alias("id"))
        )
        if duplicate_ids.count() <= BROADCAST_KEYS:
            duplicate_ids = broadcast(duplicate_ids)
        return docs.join(
            duplicate_ids, docs["doc_id"] == duplicate_ids["id"], "left_anti"
        )

    @property
    def _scheme(self) -> SignatureScheme:
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return SignatureScheme(threshold, len(self.class_limits) + 1)

    def _index(
        self, docs: DataFrame, scratch: ScratchDirectory
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Materialize all shingle sets, the representative sets, and the latter's postings."""
        rows = docs.select(col("doc_id").cast("long"), utf8("text").alias("text"))
        blocks = DocumentBlocks.of(rows, self.block_bytes, get_shuffle_partitions(docs))
        sets = scratch.written(
            map_with_global_counts(
                blocks, self._all_shingles, self._sets, _SHINGLE_SETS_SCHEMA
            )
        )
        scratch.release_shuffles()
        first_values = [
            first(name).alias(name) for name in ("size", "tokens", "class_sizes")
        ]
        by_digest = sets.where(isnotnull("digest")).groupBy("digest")
        distinct = scratch.written(
            by_digest.agg(F.min("doc_id").alias("doc_id"), *first_values)
        )
        postings = distinct.mapInArrow(
            self._postings, from_arrow_schema(_POSTINGS_SCHEMA)
        )
        return sets, distinct, scratch.written(postings)

    def _components(
        self,
        members: DataFrame,
        distinct: DataFrame,
        postings: DataFrame,
        scratch: ScratchDirectory,
    ) -> DataFrame:
        def merge_components(edges: DataFrame, pairs: DataFrame) -> DataFrame:
            new_edges = self._verified(pairs, distinct).drop("similarity")
            return components(scratch.written(edges.union(new_edges)))

        labels = merge_components(members, _initial_candidate_pairs(postings))
        num_pivots = self.pivots
        while True:
            postings = scratch.written(
                _unresolved_postings(_with_component(postings, labels), num_pivots)
            )
            if postings.isEmpty():
                return labels
            labels = merge_components(labels, _pivot_pairs(postings))
            postings = postings.where("NOT is_pivot").select(*_POSTINGS_SCHEMA.names)
            num_pivots *= _PIVOT_GROWTH

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return ``(doc_id, pivot)`` pairs that meet the threshold, with their exact similarity."""
        scheme = self._scheme

        def compute_jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
            tokens = zip(left.field("tokens"), right.field("tokens"))
            overlap = np.array([_overlap(*pair) for pair in tokens])
            sizes = [side.field("size").to_numpy() for side in (left, right)]
            return pa.array(
                overlap / (sum(sizes) - overlap), mask=~scheme.similar(overlap, *sizes)
            )

        # Mark the UDF nondeterministic so that Spark does not evaluate it again for the filter.
        similarity = arrow_udf(compute_jaccard, "double").asNondeterministic()(
            "set", "other"
        )
        sets = sets.select("doc_id", struct("size", "tokens").alias("set"))
        joined = lookup_join(pairs, sets, "doc_id", "inner")
        joined = lookup_join(joined, sets.toDF("pivot", "other"), "pivot", "inner")
        return joined.select("doc_id", "pivot", similarity.alias("similarity")).dropna()

    def _shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingle hashes of a text, in ascending order."""
        words = text.lower().split()
        hashes = np.sort(
            ngram_hashes(word_hashes(words), min(self.words, max(1, len(words))))
        )
        return hashes[run_start_mask(hashes)]

    def _all_shingles(self, block: pa.Table) -> np.ndarray:
        return np.concatenate([self._shingles(text) for text in as_list(block["text"])])

    def _sets(self, block: pa.Table, global_counts: GlobalCounts) -> pa.Table:
        """Return each set's size and, if it has enough to match, its shared tokens, rarest first."""
        scheme, rows = self._scheme, []
        for doc_id, text in zip(block["doc_id"].to_pylist(), as_list(block["text"])):
            shingles = self._shingles(text)
            size = len(shingles)
            counts = global_counts.of(shingles)
            num_shared = int(np.count_nonzero(counts > 1))
            rows.append({"doc_id": doc_id, "size": size})
            if doc_id is None or num_shared < max(1, scheme.least_overlap(size)):
                continue
            order = np.argsort(counts, kind="stable")[size - num_shared :]
            tokens = shingles[order].astype(_TOKEN_DTYPE).tobytes()
            # Sets that differ only in unique tokens are interchangeable, provided that they match.
            salt = None if scheme.similar(num_shared, size, size) else doc_id
            rows[-1] |= {
                "digest": hashlib.sha256(f"{salt} {size} ".encode() + tokens).digest(),
                "tokens": tokens,
                "class_sizes": np.bincount(
                    np.searchsorted(self.class_limits, counts[order])
                ),
            }
        return pa.Table.from_pylist(rows, _SHINGLE_SETS_SCHEMA)

    def _postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one posting per set and signature. ``room`` is the maximum candidate set size."""
        scheme = self._scheme
        for batch in batches:
            buffer, num_buffered = [], 0
            for row_number, row in enumerate(batch.to_pylist(), 1):
                arity = np.repeat(
                    np.arange(len(row["class_sizes"])) + 1, row["class_sizes"]
                )
                tokens = np.frombuffer(row["tokens"], _TOKEN_DTYPE)
                signatures, max_sizes = scheme.of(tokens, arity, row["size"])
                columns = (
                    signatures.view(np.int64),
                    max_sizes,
                    row["doc_id"],
                    row["size"],
                )
                buffer.append(np.stack(np.broadcast_arrays(*columns)))
                num_buffered += len(signatures)
                if num_buffered >= _POSTINGS_PER_BATCH or row_number == len(batch):
                    yield pa.record_batch(
                        list(np.hstack(buffer)), schema=_POSTINGS_SCHEMA
                    )
                    buffer, num_buffered = [], 0


def _overlap(left_tokens: pa.Scalar, right_tokens: pa.Scalar) -> int:
    merged = np.sort(
        np.frombuffer(left_tokens.as_py() + right_tokens.as_py(), _TOKEN_DTYPE)
    )
    return np.count_nonzero(merged[1:] == merged[:-1])


def _exact_duplicate_members(sets: DataFrame, distinct: DataFrame) -> DataFrame:
    representatives = distinct.select("digest", col("doc_id").alias("pivot"))
    members = lookup_join(
        sets.select("doc_id", "digest").dropna(), representatives, "digest", "inner"
    )
    return members.drop("digest").where("doc_id != pivot")


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup_join(df, labels, "doc_id").withColumn(
        "component", coalesce("component", "doc_id")
    )


def _initial_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Pair each document with one likely match: the smallest id that shares a signature with it."""
    pivots = postings.groupBy("signature").agg(F.min("doc_id"), count("*"))
    pivots = pivots.toDF("signature", "pivot", "members").where("members > 1")
    return (
        lookup_join(postings, pivots, "signature", "inner")
        .where("pivot < doc_id")
        .groupBy("doc_id")
        .agg(F.min("pivot").alias("pivot"))
    )


def _unresolved_postings(postings: DataFrame, num_pivots: int) -> DataFrame:
    """Return postings that may still merge components, flagging about ``num_pivots`` per signature.

    Every cross-component pair has a member outside the signature's largest component, so only
    those members become pivots. Sampling by id hash selects the same pivots across signatures,
    which keeps the number of distinct pairs low.
    """
    size_bounds = F.min("smallest").alias("smallest"), F.max("roomiest").alias(
        "roomiest"
    )
    signatures = (
        postings.withColumnsRenamed({"size": "smallest", "room": "roomiest"})
        .groupBy("signature", "component")
        .agg(count("*").alias("members"), *size_bounds)
        .groupBy("signature")
        .agg(
            max_by("component", struct("members", "component")).alias("largest"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            *size_bounds,
        )
        .where("outsiders > 0 AND smallest <= roomiest")
    )
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 52)) / (1 << 52)
    is_pivot = (col("component") != col("largest")) & (
        sample_key * col("outsiders") < num_pivots
    )
    return (
        lookup_join(postings, signatures, "signature", "inner")
        .where("size <= roomiest AND smallest <= room")
        .select(*postings.columns, is_pivot.alias("is_pivot"))
    )


def _pivot_pairs(postings: DataFrame) -> DataFrame:
    """Pair pivots with members of other components, where each is within the other's size bound.

    The smaller set in such a pair always satisfies its own bound (``size <= room``). Adding that
    flag to the join key avoids pairing up the many pages of one template, which do not satisfy it.
    """
    members = postings.withColumn("roomy", col("room") >= col("size"))
    join_flags = when(col("roomy"), lit([True, False])).otherwise(lit([True]))
    pivots = members.where("is_pivot").select(
        "signature",
        struct("doc_id", "size", "room", "component").alias("pivot"),
        explode(join_flags).alias("roomy"),
    )
    condition = expr(
        "component != pivot.component AND size <= pivot.room AND pivot.size <= room"
    )
    pairs = lookup_join(members, pivots, ["signature", "roomy"], "inner", condition)
    id_cols = "doc_id", "pivot.doc_id"
    return pairs.select(
        greatest(*id_cols).alias("doc_id"), least(*id_cols).alias("pivot")
    ).distinct()
