"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, of every length up to a maximum,
that two texts share, and is normalized so that self-similarity is 1. Under the Nystrom
approximation, each language's one-vs-rest regressor is a weighted sum of the similarities to a
small set of landmark texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from martsmith.llm.arrays import run_start_mask
from martsmith.llm.model_files import load_fields, save_fields
from martsmith.llm.texts import batch_texts, utf8
from martsmith.operators.joins import lookup_join
from martsmith.scratch import written

UNDETERMINED = "und"

# N-grams are hashed to this many bits. Batches are small enough to index rows with the other 14.
_NGRAM_HASH_BITS = 18
_NUM_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
_PORTION_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_TRANSLATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256)
)


class NgramMatrix:
    """A sparse n-gram presence matrix with one L2-normalized row per text."""

    def __init__(self, texts: Sequence[bytes], longest: int) -> None:
        words = (
            b" ".join(text.translate(_LETTER_TRANSLATION_TABLE).split())
            for text in texts
        )
        cleaned = [f" {text.decode(errors='replace').lower()} " for text in words]
        self.has_letter = np.array([any(map(str.isalpha, text)) for text in cleaned])

        codepoints = np.frombuffer("".join(cleaned).encode("utf-32-le"), "<u4")
        row_keys = np.arange(len(texts), dtype=np.uint32) << _NGRAM_HASH_BITS
        char_rows = np.repeat(row_keys, list(map(len, cleaned)))
        cells = []
        hashes = np.ones(len(codepoints) + 1, np.uint32)
        for n in range(longest):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] * _HASH_MULTIPLIER + codepoints[n:]
            ) * _HASH_MULTIPLIER
            cells.append(
                (char_rows[n:] | hashes >> (32 - _NGRAM_HASH_BITS))[
                    char_rows[: len(hashes)] == char_rows[n:]
                ]
            )
        entries = np.sort(np.concatenate(cells))
        entries = entries.compress(run_start_mask(entries))

        self.starts = np.searchsorted(entries, row_keys)
        self.grams = (entries & (_NUM_NGRAM_BUCKETS - 1)).astype(np.intp)
        self.scale = np.diff(self.starts, append=len(entries)) ** -0.5

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per n-gram bucket."""
        columns = [
            np.add.reduceat(column.take(self.grams), self.starts)
            for column in weights.T
        ]
        return np.stack(columns, axis=1) * self.scale[:, None]

    def rows(self) -> list[np.ndarray]:
        """Return the hashed n-grams of each text."""
        return np.split(self.grams, self.starts[1:])


class Landmarks:
    """The n-gram spectra of the landmark texts that form the Nystrom basis."""

    def __init__(self, spectra: Sequence[np.ndarray]) -> None:
        self.spectra = spectra
        self._scale = np.array([len(ngrams) ** -0.5 for ngrams in spectra])
        self._holders = np.zeros((_NUM_NGRAM_BUCKETS, -(-len(spectra) // 8)), np.uint8)
        for index, ngrams in enumerate(spectra):
            self._holders[ngrams, index // 8] |= 0x80 >> index % 8

    def kernel(self, spectra: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the similarity of each spectrum to each landmark."""
        rows = [
            np.unpackbits(self._holders[ngrams], axis=1).sum(axis=0, dtype=np.uint32)
            / np.sqrt(len(ngrams))
            for ngrams in spectra
        ]
        return np.array(rows)[:, : len(self.spectra)] * self._scale

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the matrix W such that ``spectra @ W == kernel(spectra) @ coefficients``."""
        weights = np.zeros((_NUM_NGRAM_BUCKETS, coefficients.shape[1]), order="F")
        for ngrams, row in zip(self.spectra, coefficients * self._scale[:, None]):
            weights[ngrams] += row
        return weights.astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-rest regressors for ``languages``, expanded to one weight per n-gram and language."""

    languages: list[str]
    weights: np.ndarray
    longest_gram: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_rows: int = 12_000,
        landmarks: int = 512,
        longest_gram: int = 4,
        ridge: float = 0.01,
    ) -> LanguageModel:
        """Fit a model to predict ``lang`` from ``text``, ignoring rows with no label or no letters.

        The ``max_rows`` training rows, and the ``landmarks`` among them, are sampled by hash and
        split evenly across languages (at least one each). Their product bounds the size of the
        kernel matrix collected to the driver. With no training data, every text is undetermined.
        """
        examples = docs.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        sample_key = pmod(xxhash64("doc_id", "text"), lit(1 << 52)) / (1 << 52)
        examples = examples.select(
            "lang", sample_key.alias("draw"), utf8("text").alias("text")
        )
        lang_stats = count("*").alias("rows"), F.min("draw").alias("lowest_draw")
        lang_stats = written(examples.groupBy("lang").agg(*lang_stats), "languages")
        languages = sorted(row.lang for row in lang_stats.collect())
        if not languages:
            return cls(
                [UNDETERMINED],
                np.zeros((_NUM_NGRAM_BUCKETS, 1), np.float32),
                longest_gram,
            )

        def extract_ngrams(texts: pa.Array) -> pa.Array:
            matrices = (
                NgramMatrix(batch, longest_gram)
                for batch in batch_texts(texts, _PORTION_BYTES)
            )
            return pa.array(
                [
                    row.astype("<u4").tobytes()
                    for matrix in matrices
                    for row in matrix.rows()
                ]
            )

        sample = _stratified_sample(
            examples, lang_stats, max(1, max_rows // len(languages))
        )
        sample = sample.withColumn(
            "grams", arrow_udf(extract_ngrams, "binary")("text")
        ).drop("text")
        sample = written(sample, "language-sample")
        landmark_rows = sample.where(
            col("rank") <= max(1, landmarks // len(languages))
        ).toArrow()
        landmark_rows = landmark_rows.sort_by(
            [("lang", "ascending"), ("rank", "ascending")]
        )
        basis = Landmarks([_unpack_ngrams(ngrams) for ngrams in landmark_rows["grams"]])

        labels, kernel = _compute_kernel_rows(sample, basis)
        one_hot = labels[:, None] == np.array(languages, object)
        system = kernel.T @ kernel + ridge * basis.kernel(basis.spectra)
        # Duplicate landmarks make the system singular, so use the minimum-norm solution.
        coefficients = np.linalg.pinv(system, 1e-12, hermitian=True) @ (
            kernel.T @ one_hot
        )
        return cls(languages, basis.gram_weights(coefficients), longest_gram)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model from ``path``."""
        stored = load_fields(spark, cls, path)
        return cls(
            stored["languages"].tolist(), stored["weights"], int(stored["longest_gram"])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, for reuse on corpora without language labels."""
        save_fields(spark, self, path)

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the top ``lang`` and its regressor's ``score``, clipped to [0, 1].

        A text that is null or has no letters gets ``und`` with score 0. Ties are broken
        alphabetically by language. No shuffle is required.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                list(map(self._identify, batch_texts(texts, _PORTION_BYTES)))
            )

        return arrow_udf(predict_batch, "lang string, score double")(utf8(text))

    def _identify(self, texts: list[bytes]) -> pa.Array:
        spectra = NgramMatrix(texts, self.longest_gram)
        scores = spectra @ self.weights
        predictions = np.array(self.languages, object)[scores.argmax(axis=1)]
        lang = pa.array(
            np.where(spectra.has_letter, predictions, UNDETERMINED), pa.string()
        )
        score = pa.array(scores.max(axis=1).clip(0, 1) * spectra.has_letter)
        return pa.StructArray.from_arrays([lang, score], ["lang", "score"])


def _stratified_sample(
    examples: DataFrame, lang_stats: DataFrame, quota: int
) -> DataFrame:
    """Sample between one and ``quota`` rows per language, with a 1-based ``rank``.

    Rows are prefiltered on ``draw``, so each window partition holds only about ``quota`` rows.
    """
    is_sampled = expr(f"draw * rows < {quota} OR draw = lowest_draw")
    candidates = lookup_join(examples, lang_stats, "lang", "inner", is_sampled)
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = candidates.select("lang", rank.alias("rank"), "text").where(
        col("rank") <= quota
    )
    return ranked.repartition("lang", "rank")


def _compute_kernel_rows(
    sample: DataFrame, basis: Landmarks
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sampled text's language label and its similarities to the landmarks."""
    spectra = basis.spectra

    def compute_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        landmarks = Landmarks(spectra)
        for batch in batches:
            kernel = landmarks.kernel(
                [_unpack_ngrams(ngrams) for ngrams in batch["grams"]]
            )
            yield pa.record_batch(
                {"lang": batch["lang"], "kernel": list(map(bytes, kernel))}
            )

    rows = sample.mapInArrow(compute_kernel, "lang string, kernel binary").toArrow()
    kernel = np.stack([np.frombuffer(row.as_buffer()) for row in rows["kernel"]])
    return rows["lang"].to_numpy(), kernel


def _unpack_ngrams(ngrams: pa.Scalar) -> np.ndarray:
    return np.frombuffer(ngrams.as_buffer(), "<u4")
