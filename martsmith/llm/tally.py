"""Corpus-wide hash counting that reports to each block which of its hashes are duplicated.

A text has nearly as many hashes as words, and most occur only once. Using one Spark row per hash
would shuffle several times the corpus size. Instead, each block sends its hashes to the counting
buckets as packed arrays, and receives counts only for those that occur more than once.

If millions of blocks each wrote to every bucket, the arrays would shrink to one hash each. Each
sender therefore has a bounded fan-out, and further buckets are reached through relays, as in a
butterfly network. One hop scales to a quarter of a terabyte, and two scale to petabytes.

Blocks and relays pre-aggregate, sending each hash once with its count, so a hash that appears in
every document costs a receiver one entry per sender. Hashes with the same bucket and lower 32 bits
collide and are counted together. About one count in a thousand is overestimated, but counts are
never underestimated and are consistent across blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from martsmith.llm.arrays import concat_offsets, run_start_mask
from martsmith.llm.texts import DocumentBlocks, as_list, repartition_round_robin

MAX_COUNT = 65_535
FAN_OUT = 1 << 15

# A reply has the same sender and receiver as the request it answers.
_MESSAGE_SCHEMA = pa.schema(
    {
        "sender": pa.int32(),
        "receiver": pa.int32(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
_COUNT_DTYPE = np.dtype("<u2")


class _KeyCounts:
    """A count lookup over keys sorted in ascending order. Missing keys default to a count of 1."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._keys = np.append(keys, ~np.uint64(0))
        self._counts = np.append(counts, 1)

    def of(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._counts[indices], 1)


@dataclass(frozen=True)
class GlobalCounts:
    """The corpus-wide counts of one block's hashes."""

    totals: _KeyCounts
    buckets: int

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the number of occurrences of each hash, capped at ``MAX_COUNT``."""
        return self.totals.of(_keys(hashes, self.buckets))


def map_with_global_counts(
    blocks: DocumentBlocks,
    hash_fn: Callable[[pa.Table], np.ndarray],
    map_fn: Callable[[pa.Table, GlobalCounts], pa.Table],
    schema: pa.Schema,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Count ``hash_fn`` hashes across all blocks, then apply ``map_fn`` to each block and its counts.

    No block or relay sends to more than ``fan_out`` receivers.
    """
    hop = _Hop.first(blocks.count, fan_out)
    num_buckets = hop.radix * hop.place

    def build_requests(block: pa.Table) -> pa.Table:
        keys, counts = np.unique(_keys(hash_fn(block), num_buckets), return_counts=True)
        return hop.ask(block["block"][0].as_py(), keys, counts)

    def map_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        return map_fn(block, GlobalCounts(hop.totals(replies), num_buckets))

    requests_df = blocks.grouped().applyInArrow(
        build_requests, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    cogrouped = blocks.grouped().cogroup(
        blocks.grouped(_resolve_count_requests(requests_df, hop, num_buckets), "sender")
    )
    return cogrouped.applyInArrow(map_block, from_arrow_schema(schema))


def _keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Build keys from the bucket id (upper 32 bits) and the hash's own lower 32 bits."""
    return ((hashes >> 32) % np.uint64(num_buckets)) << 32 | hashes.astype(np.uint32)


def _resolve_count_requests(
    requests_df: DataFrame, hop: _Hop, num_buckets: int
) -> DataFrame:
    """Resolve a hop's requests by summing counts on the last hop, or forwarding them otherwise."""

    def group_messages(messages_df: DataFrame, key_col: str) -> GroupedData:
        return repartition_round_robin(messages_df, key_col, num_buckets).groupBy(
            key_col
        )

    def aggregate_counts(requests: pa.Table) -> pa.Table:
        return hop.reply(requests, _sums_by_key)

    def forward_requests(requests: pa.Table) -> pa.Table:
        keys, counts, _ = hop.unpack(requests)
        keys, inverse = np.unique(keys, return_inverse=True)
        return hop.next.ask(
            requests["receiver"][0].as_py(), keys, np.bincount(inverse, counts)
        )

    def relay_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
        return hop.reply(requests, lambda keys, _: hop.next.totals(replies).of(keys))

    by_receiver = group_messages(requests_df, "receiver")
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    if hop.is_last:
        return by_receiver.applyInArrow(aggregate_counts, schema)
    replies_df = _resolve_count_requests(
        by_receiver.applyInArrow(forward_requests, schema), hop.next, num_buckets
    )
    return by_receiver.cogroup(group_messages(replies_df, "sender")).applyInArrow(
        relay_replies, schema
    )


def _sums_by_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return, for each entry, the total count of all entries with the same 32-bit key."""
    entries = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint32)
    entries.sort()
    order = entries.astype(np.uint32)
    starts = np.flatnonzero(run_start_mask(entries >> 32))
    sums = np.add.reduceat(counts[order], starts, dtype=np.int64)
    totals = np.empty(len(keys), np.int64)
    totals[order] = np.repeat(sums, np.diff(starts, append=len(keys)))
    return totals


@dataclass(frozen=True)
class _Hop:
    """A routing step that replaces one digit of the sender id with that digit of the bucket id.

    Ids are in base ``radix``, and ``place`` is the digit's place value. The digit is stripped from
    each key when it is sent, so keys take only four bytes on the last hop.
    """

    radix: int
    place: int

    @classmethod
    def first(cls, num_blocks: int, fan_out: int) -> _Hop:
        """Return the first hop of the shortest route to at least ``num_blocks`` buckets."""
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        num_hops = 1
        while fan_out**num_hops < num_blocks:
            num_hops += 1
        radix = min(fan_out, math.ceil(num_blocks ** (1 / num_hops)))
        return cls(radix, radix ** (num_hops - 1))

    @property
    def is_last(self) -> bool:
        return self.place == 1

    @property
    def next(self) -> _Hop:
        return _Hop(self.radix, self.place // self.radix)

    def ask(self, sender: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build the requests for a sender's ``keys``, which must be distinct and ascending."""
        digits, remainders = np.divmod(keys, np.uint64(self.place << 32))
        starts = np.flatnonzero(run_start_mask(digits))
        receivers = (
            sender
            + (digits[starts].astype(np.int64) - self._digit(sender)) * self.place
        )
        return self._messages(sender, receivers, starts, remainders, counts)

    def reply(
        self,
        requests: pa.Table,
        total_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> pa.Table:
        """Build one receiver's replies, keeping only keys where ``total_fn(keys, counts) > 1``."""
        keys, counts, lengths = self.unpack(requests)
        totals = total_fn(keys, counts)
        duplicates = np.flatnonzero(totals > 1)
        senders = np.repeat(requests["sender"].to_numpy(), lengths)[duplicates]
        starts = np.flatnonzero(run_start_mask(senders))
        receiver = requests["receiver"][0].as_py()
        return self._messages(
            senders[starts], receiver, starts, keys[duplicates], totals[duplicates]
        )

    def totals(self, replies: pa.Table) -> _KeyCounts:
        """Decode the replies to one sender into counts indexed by its original keys."""
        replies = replies.sort_by("receiver")
        remainders, counts, lengths = self.unpack(replies)
        digits = self._digit(replies["receiver"].to_numpy()).astype(np.uint64)
        return _KeyCounts(
            np.repeat(digits * np.uint64(self.place << 32), lengths) + remainders,
            counts,
        )

    def unpack(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated keys and counts, and the number of entries in each message."""
        packed_counts = as_list(messages["counts"])
        keys = np.frombuffer(b"".join(as_list(messages["keys"])), self._key_type)
        lengths = np.diff(concat_offsets(packed_counts)) // _COUNT_DTYPE.itemsize
        return keys, np.frombuffer(b"".join(packed_counts), _COUNT_DTYPE), lengths

    @property
    def _key_type(self) -> np.dtype:
        return np.dtype("<u4" if self.is_last else "<u8")

    def _digit(self, node_id: np.ndarray | int) -> np.ndarray | int:
        return node_id // self.place % self.radix

    def _messages(
        self,
        sender: np.ndarray | int,
        receiver: np.ndarray | int,
        starts: np.ndarray,
        keys: np.ndarray,
        counts: np.ndarray,
    ) -> pa.Table:
        """Split ``keys`` and ``counts`` at ``starts`` and pack each slice into one message."""
        offsets = np.append(starts, len(keys)).astype(np.int32)

        def pack(values: np.ndarray) -> pa.Array:
            buffers = [
                None,
                pa.py_buffer(offsets * values.itemsize),
                pa.py_buffer(values),
            ]
            return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

        addresses = [
            np.full(len(starts), node_id, np.int32) for node_id in (sender, receiver)
        ]
        keys = keys.astype(self._key_type)
        counts = np.minimum(counts, MAX_COUNT).astype(_COUNT_DTYPE)
        return pa.table([*addresses, pack(keys), pack(counts)], schema=_MESSAGE_SCHEMA)
