"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import pickle
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from martsmith.llm.arrays import concat_offsets
from martsmith.llm.texts import as_list, batch_texts, utf8

# Binary columns store token ids as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_PORTION_BYTES = 3 << 20
_REMEMBERED_BYTES = 40 << 20
_PIECES_PER_CALL = 256
_KNOWN_PIECES_SCHEMA = pa.schema({"piece": pa.string(), "ids": pa.list_(pa.uint32())})


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def to_valid_utf8(text: Column | str) -> Column:
    """Convert text to bytes for :meth:`Encoder.encode`, replacing invalid UTF-8 with U+FFFD."""
    return utf8(make_valid_utf8(text))


class Encoder:
    """Encodes whole texts, adding no special tokens other than ``end_id``.

    Byte-level BPE never merges across word boundaries. For such vocabularies, texts are split into
    pieces at word boundaries and the token ids of each piece are cached, which gives identical
    output several times faster. Other vocabularies fall back to encoding one text at a time.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self.end_id = end_id
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_pieces = _can_split_at_word_boundaries(json.loads(self._definition))
        self._known = _KNOWN_PIECES_SCHEMA.empty_table()

    def shared(self, spark: SparkSession) -> Broadcast:
        """Broadcast this encoder. Each worker loads it once and reuses its cache across tasks."""
        return spark.sparkContext.broadcast(_PickleWithCode(self))

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, with ``end_id`` appended."""
        for encoded in map(self._encode_portion, batch_texts(texts, _PORTION_BYTES)):
            # Arrow's memory pool would otherwise retain freed pages for the worker's lifetime.
            pa.default_memory_pool().release_unused()
            yield from encoded

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the library's word cache: it outlives the tokenizer and leaks memory across tasks.
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Token lengths in bytes, indexed by id. Byte-level tokens have one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return byte_lengths

    def _encode_portion(self, texts: list[bytes]) -> list[np.ndarray]:
        ids, offsets = (
            self._encode_pieces(texts) if self._by_pieces else self._encode_whole(texts)
        )
        terminated_ids = np.insert(ids, offsets[1:], self.end_id)
        return np.split(terminated_ids, (offsets + np.arange(len(offsets)))[1:-1])

    def _encode_whole(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return self._ids([text.decode() for text in texts], is_pretokenized=False)

    def _encode_pieces(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = b"".join(texts)
        text_offsets = concat_offsets(texts)
        boundaries = _find_word_boundaries(np.frombuffer(data, np.uint8), text_offsets)
        buffers = [None, pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.string(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _look_up(self, unique_pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, encoding only cache misses.

        When the cache exceeds its size limit, all entries except ``unique_pieces`` are evicted.
        """
        match_indices = pc.index_in(self._known["piece"], unique_pieces)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(unique_pieces)), hit_indices)
        cached_ids = self._known["ids"].filter(match_indices.is_valid())
        new_pieces = unique_pieces.take(miss_indices)
        new_ids = self._encode_each(new_pieces)
        ids = pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )

        self._known = pa.concat_tables(
            [self._known, pa.table([new_pieces, new_ids], _KNOWN_PIECES_SCHEMA.names)]
        )
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._known = pa.table([unique_pieces, ids], _KNOWN_PIECES_SCHEMA.names)
        return ids

    def _encode_each(self, pieces: pa.Array) -> pa.Array:
        texts = as_list(pieces)
        batches = [
            texts[i : i + _PIECES_PER_CALL]
            for i in range(0, len(texts), _PIECES_PER_CALL)
        ]
        ids, _ = self._ids(batches, is_pretokenized=True)
        byte_ends = np.cumsum(pc.binary_length(pieces).to_numpy())
        token_ends = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), byte_ends, "right"
        )
        return pa.ListArray.from_arrays(np.append(0, token_ends), ids)

    def _ids(
        self, inputs: list, is_pretokenized: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all inputs and the offsets that delimit them."""
        encode = self._tokenizer.encode_batch_fast
        id_arrays = [
            np.array(
                encode([item], is_pretokenized, add_special_tokens=False)[0].ids,
                TOKEN_ID_DTYPE,
            )
            for item in inputs
        ]
        return np.concatenate(
            [np.empty(0, TOKEN_ID_DTYPE), *id_arrays]
        ), concat_offsets(id_arrays)


class _PickleWithCode:
    """A cloudpickle wrapper that unpickles as ``value``. A plain broadcast omits the class code."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _can_split_at_word_boundaries(config: dict) -> bool:
    """Return whether splitting at :func:`_find_word_boundaries` leaves the token ids unchanged."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]

    def is_split_safe(token: dict) -> bool:
        content = np.frombuffer(token["content"].encode(), np.uint8)
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return (
            token["content"].isascii()
            and not is_context_sensitive
            and not len(_find_word_boundaries(content, []))
        )

    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(map(is_split_safe, config["added_tokens"]))
    )


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray | list[int]
) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer regex always starts a new match.

    These are the text boundaries, any space or line feed after a non-whitespace character, and any
    ASCII character below ``A`` after an ASCII letter.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_non_space = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    # Two-byte characters from U+00C0 upward are never whitespace.
    is_non_space[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space & (
        (next_bytes == 0x20) | (next_bytes == 0x0A)
    ) | is_letter & (next_bytes < ord("A"))
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
