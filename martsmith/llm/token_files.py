"""Store a tokenized corpus as binary files that a trainer can memory-map.

Each file holds consecutive documents in the following little-endian layout:

1. a 48-byte header (see :class:`Header`);
2. the token ids of all documents, as 16-bit integers if they all fit and 32-bit otherwise;
3. each document's start offset plus the final end offset, Elias-Fano encoded;
4. the document ids relative to the first one, Elias-Fano encoded;
5. a line feed.

Sections 3 and 4 together take about two bytes per document, versus sixteen for two 64-bit tables.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    spark_partition_id,
    substring,
    substring_index,
    xxhash64,
)

from martsmith.llm.arrays import concat_offsets, run_start_mask
from martsmith.llm.elias_fano import EliasFano
from martsmith.llm.texts import as_list
from martsmith.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, to_valid_utf8
from martsmith.scratch import ScratchDirectory

_MAGIC = b"TOKENEF1"
_HEADER = "<8sIIqQQQ"
_HEADER_BYTES = struct.calcsize(_HEADER)
_TOKENS_PER_BATCH = 1 << 18

# Length of the text prefix in range partition bounds, which lets a hot id's rows span partitions.
_BOUND_BYTES = 64


class Header(NamedTuple):
    """Header fields after the eight magic bytes. Files are ordered by ``part``, ``number``."""

    part: int
    number: int
    first_doc_id: int
    n_docs: int
    n_tokens: int
    id_bytes: int

    @classmethod
    def of(cls, content: bytes | memoryview) -> Header:
        """Parse the header at the start of a token file."""
        if len(content) < _HEADER_BYTES or bytes(content[: len(_MAGIC)]) != _MAGIC:
            raise ValueError("this is not a token file")
        return cls(*struct.unpack_from(_HEADER, content)[1:])


class TokenFile:
    """A lazily decoded view over a token file buffer, such as an ``mmap``."""

    def __init__(self, content: bytes | memoryview) -> None:
        self.header = header = Header.of(content)
        self.ids = np.frombuffer(
            content, f"<u{header.id_bytes}", header.n_tokens, _HEADER_BYTES
        )
        tokens_end = _HEADER_BYTES + self.ids.nbytes
        self.bounds = EliasFano.from_buffer(content, tokens_end)
        self._doc_ids = EliasFano.from_buffer(content, tokens_end + self.bounds.nbytes)

    @staticmethod
    def build(
        partition_id: int,
        file_index: int,
        doc_ids: Sequence[int],
        docs: Sequence[np.ndarray],
    ) -> bytes:
        """Serialize documents as a token file. They must be sorted by ascending document id."""
        token_ids = _downcast_ids(np.concatenate(docs))
        header = Header(
            partition_id,
            file_index,
            doc_ids[0],
            len(docs),
            len(token_ids),
            token_ids.itemsize,
        )
        relative_ids = np.array([doc_id - doc_ids[0] for doc_id in doc_ids], np.uint64)
        tables = (
            EliasFano.encode(values).to_bytes()
            for values in (concat_offsets(docs), relative_ids)
        )
        return b"".join(
            [struct.pack(_HEADER, _MAGIC, *header), token_ids.data, *tables]
        )

    def doc_ids(self) -> np.ndarray:
        """Return the ids of all documents in the file."""
        relative_ids = self._doc_ids.take(np.arange(self.header.n_docs))
        return relative_ids.view(np.int64) + self.header.first_doc_id

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at position ``index`` in the file."""
        start, end = self.bounds.take([index, index + 1])
        return self.ids[start:end]


@dataclass(frozen=True)
class TokenStore:
    """A directory of token ``files`` with a Parquet ``manifest`` that records their order."""

    spark: SparkSession
    path: str

    def write(
        self, docs: DataFrame, encoder: Encoder, file_tokens: int = 4 << 20
    ) -> TokenStore:
        """Tokenize ``docs`` and write them to a new store in ascending ``doc_id`` order.

        Files roll over after the document that reaches ``file_tokens``. Null texts are stored as
        empty, and rows with a null id are dropped. Rows with duplicate ids are all stored, ordered
        by the first 64 bytes of their text and then by its hash. The manifest is written last, so
        its presence marks the store as complete.
        """
        broadcast_encoder = encoder.shared(self.spark)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for file_index, documents in enumerate(
                _batch_into_files(batches, broadcast_encoder.value, file_tokens)
            ):
                yield pa.record_batch(
                    {"content": [TokenFile.build(partition_id, file_index, *documents)]}
                )

        # The text sink writes bytes unchanged. Using it provides support for any Spark-compatible
        # file system and a commit protocol that discards the output of failed tasks.
        contents_df = _sort_documents(docs).mapInArrow(
            encode_partition, "content binary"
        )
        writer = contents_df.select(col("content").cast("string")).write
        writer.option("maxRecordsPerFile", 1).text(
            f"{self.path}/files", compression="none"
        )
        with ScratchDirectory(self.spark, "token-headers") as scratch_dir:
            headers = scratch_dir.written(self._file_headers())
            _with_token_offset(headers).write.parquet(f"{self.path}/manifest")
        return self

    def manifest(self) -> DataFrame:
        """Read each file's ``name``, header fields and global token offset (``first_token``)."""
        return self.spark.read.parquet(f"{self.path}/manifest")

    def read(self) -> DataFrame:
        """Read documents as ``doc_id``, ``n_tokens``, binary ``ids``, ``file`` and ``offset``."""
        schema = "doc_id long, n_tokens long, ids binary, file string, offset long"
        return self._files().mapInArrow(_read_documents, schema)

    def with_start(self, documents: DataFrame) -> DataFrame:
        """Replace ``file`` and ``offset`` with ``start``, the document's global token offset.

        This requires a join, so drop ``ids`` first unless it is needed.
        """
        file_offsets = self.manifest().select(col("name").alias("file"), "first_token")
        joined_df = documents.join(file_offsets, "file")
        start = col("first_token") + col("offset")
        return joined_df.withColumn("start", start).drop(
            "file", "offset", "first_token"
        )

    def _files(self) -> DataFrame:
        files = (
            self.spark.read.format("binaryFile")
            .load(f"{self.path}/files")
            .where("length > 0")
        )
        return files.select(substring_index("path", "/", -1).alias("name"), "content")

    def _file_headers(self) -> DataFrame:
        raw_headers = self._files().withColumn(
            "content", substring("content", 1, _HEADER_BYTES)
        )
        schema = ", ".join(
            ["name string", *(f"{field} long" for field in Header._fields)]
        )
        return raw_headers.mapInArrow(_parse_headers, schema)


def _sort_documents(docs: DataFrame) -> DataFrame:
    """Sort ids and texts globally, salting by input partition to spread heavily duplicated rows."""
    sort_keys = ["doc_id", substring("text", 1, _BOUND_BYTES), xxhash64("text")]
    return (
        docs.where(col("doc_id").isNotNull())
        .select(col("doc_id").cast("long"), to_valid_utf8("text").alias("text"))
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )


def _with_token_offset(headers: DataFrame) -> DataFrame:
    """Add ``first_token`` with a two-level prefix sum. Only partition totals need a global sort."""
    n_tokens = col("n_tokens")
    partition_totals = headers.groupBy("part").agg(F.sum(n_tokens).alias("n_tokens"))
    partition_offset = F.sum(n_tokens).over(Window.orderBy("part")) - n_tokens
    local_offset = (
        F.sum(n_tokens).over(Window.partitionBy("part").orderBy("number")) - n_tokens
    )
    joined_df = headers.join(
        partition_totals.select("part", partition_offset.alias("before")), "part"
    )
    return joined_df.select(
        *headers.columns, (col("before") + local_offset).alias("first_token")
    )


def _downcast_ids(ids: np.ndarray) -> np.ndarray:
    return ids.astype("<u2", copy=False) if ids.max() < 1 << 16 else ids


def _batch_into_files(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, file_tokens: int
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Tokenize documents and yield the document ids and token ids for each output file."""
    doc_ids, documents, n_tokens = [], [], 0
    for batch in batches:
        for doc_id, token_ids in zip(
            as_list(batch["doc_id"]), encoder.encode(batch["text"])
        ):
            doc_ids.append(doc_id)
            documents.append(_downcast_ids(token_ids))
            n_tokens += len(token_ids)
            if n_tokens >= file_tokens:
                yield doc_ids, documents
                doc_ids, documents, n_tokens = [], [], 0
    if documents:
        yield doc_ids, documents


def _parse_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = zip(as_list(batch["name"]), map(Header.of, as_list(batch["content"])))
        yield pa.RecordBatch.from_pylist(
            [{"name": name, **header._asdict()} for name, header in files]
        )


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch["name"], batch["content"]):
            token_file = TokenFile(memoryview(content.as_buffer()))
            doc_ids = token_file.doc_ids()
            doc_offsets = token_file.bounds.take(np.arange(len(doc_ids) + 1)).view(
                np.int64
            )
            batch_bounds = [
                *np.flatnonzero(run_start_mask(doc_offsets[:-1] // _TOKENS_PER_BATCH)),
                len(doc_ids),
            ]
            for start, end in pairwise(batch_bounds):
                token_offsets = doc_offsets[start : end + 1]
                token_ids = token_file.ids[token_offsets[0] : token_offsets[-1]].astype(
                    TOKEN_ID_DTYPE
                )
                byte_offsets = (
                    (token_offsets - token_offsets[0]) * TOKEN_ID_DTYPE.itemsize
                ).astype(np.int32)
                buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:end],
                        "n_tokens": np.diff(token_offsets),
                        "ids": pa.Array.from_buffers(pa.binary(), end - start, buffers),
                        "file": pa.repeat(name, end - start),
                        "offset": token_offsets[:-1],
                    }
                )
