"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

See Gupta and Ho, "A New Heuristic Algorithm for the One-Dimensional Bin-Packing Problem" (1999).
Each sequence starts with the longest remaining piece and is filled with the multiset of remaining
lengths that minimizes unused capacity, found exactly by a bitset subset-sum solver.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from martsmith.llm.texts import BLOCK_BYTES, DocumentBlocks
from martsmith.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, to_valid_utf8

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
    }
)


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 2048,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Pack ``docs`` into sequences of at most ``capacity`` tokens, returning one row per piece.

    A piece holds ``length`` binary token ``ids``, beginning at ``start`` within the ``doc_tokens``
    tokens of ``doc_id``, and is placed at ``offset`` in ``sequence_id``. Sequence ids are unique
    but not consecutive. Only documents longer than ``capacity`` are split, into full sequences and
    one remainder, and no tokens are dropped.

    Documents are shuffled once into blocks of about ``block_bytes``. Each block is a random sample
    of the corpus and is packed independently. A null or empty text encodes to just the end token.
    Every row is packed, even if its id is null or duplicated.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    broadcast_encoder = encoder.shared(docs.sparkSession)

    def pack(block: pa.Table) -> pa.Table:
        return _pack_block(block, broadcast_encoder.value, capacity)

    rows = docs.select(col("doc_id").cast("long"), to_valid_utf8("text").alias("text"))
    return (
        DocumentBlocks.of(rows, block_bytes)
        .grouped()
        .applyInArrow(pack, from_arrow_schema(_PIECES_SCHEMA))
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``, with its binary ``ids`` padded to ``capacity``.

    The ``pieces`` column lists each ``offset``, ``length`` and ``doc_id``, for attention masks.
    """
    parts = sort_array(collect_list(struct("offset", "length", "doc_id", "ids")))
    token_ids = aggregate("parts", lit(b""), lambda acc, part: concat(acc, part["ids"]))
    padded = rpad(
        token_ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")),
    )
    layout = transform("parts", lambda part: part.dropFields("ids"))
    sequences = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select("sequence_id", padded.alias("ids"), layout.alias("pieces"))


def pack_minimum_slack(lengths: Iterable[int], capacity: int) -> Iterator[list[int]]:
    """Yield each sequence's piece lengths, longest first. Lengths must be in [1, ``capacity``]."""
    length_counts = dict(sorted(Counter(lengths).items(), reverse=True))
    while length_counts:
        longest = next(iter(length_counts))
        length_counts[longest] -= 1
        pattern = solve_subset_sum(length_counts, capacity - longest) + Counter(
            [longest]
        )
        length_counts[longest] += 1
        # A pattern stays optimal as long as enough pieces of each of its lengths remain.
        repeats = min(
            length_counts[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            length_counts[length] -= count * repeats
            if not length_counts[length]:
                del length_counts[length]
        yield from [sorted(pattern.elements(), reverse=True)] * repeats


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the multiset of available lengths with the largest sum not exceeding ``capacity``.

    Bit s of ``sums`` is set once some subset adds up to s. Backtracking uses as few of the later
    lengths as possible, so input in descending order saves short pieces for later sequences.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in filter(capacity.__ge__, length_counts):
        steps.append((length, sums))
        count = min(length_counts[length], capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            sums |= (sums << group_size * length) & capacity_mask
            count = count - group_size
            group_size = 2 * group_size
        if sums >> capacity:
            break

    selected, total = Counter(), sums.bit_length() - 1
    for length, previous_sums in reversed(steps):
        while not (previous_sums >> total) & 1:
            selected[length] += 1
            total -= length
    return selected


def _pack_block(block: pa.Table, encoder: Encoder, capacity: int) -> pa.Table:
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    pieces = [
        {
            "doc_id": doc_id,
            "start": start,
            "length": min(capacity, len(ids) - start),
            "doc_tokens": len(ids),
            "ids": ids[start : start + capacity].tobytes(),
        }
        for doc_id, ids in zip(
            block["doc_id"].to_pylist(), encoder.encode(block["text"])
        )
        for start in range(0, len(ids), capacity)
    ]
    by_length = defaultdict(list)
    for piece in pieces:
        by_length[piece["length"]].append(piece)

    packed = []
    first_id = block["block"][0].as_py() << 32
    sequences = pack_minimum_slack((piece["length"] for piece in pieces), capacity)
    for sequence_id, lengths in enumerate(sequences, first_id):
        offset = 0
        for length in lengths:
            packed.append(
                {
                    **by_length[length].pop(),
                    "sequence_id": sequence_id,
                    "offset": offset,
                }
            )
            offset += length
    return pa.Table.from_pylist(packed, _PIECES_SCHEMA)
