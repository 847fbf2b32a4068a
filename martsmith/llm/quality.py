"""Text quality scoring using boosted trees over simple statistical features."""

from __future__ import annotations

import string
import zlib
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from martsmith.llm.boosting import Boosting, Forest
from martsmith.llm.model_files import load_fields, save_fields
from martsmith.llm.texts import batch_texts, utf8

THRESHOLD = 0.3

_PORTION_BYTES = 1 << 18
_PROSE_PUNCTUATION = ".,;:'\"()-?"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "vowels": b"aeiouAEIOU",
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stops": b".",
    "commas": b",",
    "exclamations": b"!",
    "symbols": "".join(
        char for char in string.punctuation if char not in _PROSE_PUNCTUATION
    ).encode(),
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = np.array(
    [np.isin(range(256), list(chars)) for chars in _BYTE_CLASSES.values()], float
)


class TextFeatures(NamedTuple):
    """Classifier features for a text. Fields from ``lower_case`` on are fractions of its bytes."""

    size: int
    words: int
    word_length: float
    longest_word: int
    distinct_words: float
    commonest_word: float
    distinct_word_pairs: float
    words_per_line: float
    distinct_lines: float
    finished_lines: float
    compression: float
    entropy: float
    lower_case: float
    upper_case: float
    vowels: float
    digits: float
    white_space: float
    full_stops: float
    commas: float
    exclamations: float
    symbols: float
    beyond_ascii: float

    @classmethod
    def of(cls, text: bytes) -> TextFeatures:
        """Extract features from the full text. All ratios are 0 for an empty text."""
        words = text.split()
        lines = [line for line in map(bytes.strip, text.splitlines()) if line]
        size, n_words, n_lines = (max(1, len(parts)) for parts in (text, words, lines))
        word_counts = Counter(words)
        byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / size
        nonzero_freqs = byte_freqs[byte_freqs > 0]
        return cls(
            size=len(text),
            words=len(words),
            word_length=sum(map(len, words)) / n_words,
            longest_word=max(map(len, word_counts), default=0),
            distinct_words=len(word_counts) / n_words,
            commonest_word=max(word_counts.values(), default=0) / n_words,
            distinct_word_pairs=len(set(zip(words, words[1:]))) / max(1, n_words - 1),
            words_per_line=len(words) / n_lines,
            distinct_lines=len(set(lines)) / n_lines,
            finished_lines=sum(line[-1] in b'.?"' for line in lines) / n_lines,
            compression=len(text) / len(zlib.compress(text, 1)),
            entropy=float(-nonzero_freqs @ np.log2(nonzero_freqs)),
            **dict(zip(_BYTE_CLASSES, (_BYTE_CLASS_MASKS @ byte_freqs).tolist())),
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A binary text quality classifier that uses only :class:`TextFeatures`."""

    forest: Forest

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_rows: int = 50_000,
        boosting: Boosting = Boosting(),
    ) -> QualityClassifier:
        """Train on the documents whose ``doc_id`` has a ``label_col`` of 0 or 1 in ``labels``.

        At most ``max_rows`` documents are sampled by id hash, which bounds the ids broadcast and
        the features collected to the driver. Null and other labels are ignored, and conflicting
        labels for an id resolve to the lower one. With no labelled documents, all scores are 0.5.
        """
        hash_order = (xxhash64("doc_id"), "doc_id")
        sampled_labels = (
            labels.where(col(label_col).isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min(label_col).cast("int").alias("label"))
            .join(docs.select("doc_id"), "doc_id", "left_semi")
            .orderBy(*hash_order)
            .limit(max_rows)
        )
        features_udf = arrow_udf(_extract_features_arrow, "array<double>")
        sample = (
            docs.select("doc_id", "text")
            .join(broadcast(sampled_labels), "doc_id")
            .select("doc_id", "label", features_udf(utf8("text")).alias("statistics"))
            .orderBy(*hash_order, "statistics")
            .limit(max_rows)
            .toArrow()
        )
        values = sample["statistics"].combine_chunks().flatten().to_numpy()
        features = values.reshape(-1, len(TextFeatures._fields))
        return cls(boosting.fit(features, sample["label"].to_numpy()))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a saved classifier from ``path``."""
        stored = load_fields(spark, Forest, path)
        return cls(Forest(float(stored.pop("prior")), **stored))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory, so later corpora can be scored consistently."""
        save_fields(spark, self.forest, path)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of high quality, without a shuffle. Null is treated as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.forest.probability(_extract_features(texts)))

        return arrow_udf(score_batch, "double")(utf8(text))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter ``docs`` to rows that score at least ``threshold``, preserving columns."""
        return docs.where(self.score() >= threshold)


def _extract_features(texts: pa.Array) -> np.ndarray:
    rows = [
        TextFeatures.of(text)
        for batch in batch_texts(texts, _PORTION_BYTES)
        for text in batch
    ]
    return np.array(rows, float).reshape(-1, len(TextFeatures._fields))


def _extract_features_arrow(texts: pa.Array) -> pa.Array:
    return pa.array(list(_extract_features(texts)), pa.list_(pa.float64()))
