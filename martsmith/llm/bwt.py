"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them without re-sorting.

The merge follows Holt and McMillan, "Merging of Multi-String BWTs with Applications" (2014). The
longest common prefix (LCP) computation and the skipping of resolved rows follow Egidi and Manzini,
"Lightweight BWT and LCP Merging via the Gap Algorithm" (2017).

Positions are offsets into the concatenated strings, each terminated by a sentinel. Sentinels sort
before all bytes and never match any symbol, including other sentinels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from martsmith.llm.arrays import concat_offsets, run_start_mask

SHARD_BYTES = 1 << 14
_END_SYMBOL = 0
_SETTLE_EVERY = 4


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """A suffix array (``suffixes``) and the symbol preceding each suffix (``before``).

    Symbols are encoded as the byte value plus one, with 0 reserved for the sentinel.
    """

    suffixes: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[bytes]) -> BurrowsWheelerTransform:
        """Build the BWT of a single shard of up to two million bytes."""
        data = np.frombuffer(b"".join(strings), np.uint8).astype(np.uint16)
        symbols = np.insert(data + 1, concat_offsets(strings)[1:], _END_SYMBOL)
        suffixes = _build_suffix_array(symbols, len(strings))
        return cls(
            suffixes, symbols[suffixes - 1].astype(np.min_scalar_type(symbols.max()))
        )


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[BurrowsWheelerTransform, np.ndarray]:
    """Merge the shards into one BWT, with suffixes sorted by their first ``depth`` symbols.

    Also return the LCP array: each suffix's common prefix length with the previous suffix, capped
    at ``depth``.

    The interleave maps each merged row to a shard row. If it is sorted by the first h symbols,
    applying the last-to-first (LF) mapping and grouping rows by their preceding symbol sorts it
    by the first h + 1. Adjacent rows first separated in that pass have an LCP of exactly h.
    """
    bases = concat_offsets(shard.before for shard in shards)
    bwt = np.concatenate([shard.before for shard in shards])
    inverse_lf = np.concatenate(
        [
            base + np.argsort(shard.before, kind="stable")
            for base, shard in zip(bases, shards)
        ]
    )
    lf_mapping = np.empty_like(inverse_lf)
    lf_mapping[inverse_lf] = np.arange(len(bwt))

    first_col = bwt[inverse_lf]
    interleave = np.argsort(first_col, kind="stable")
    first_col = first_col[interleave]
    lcp = np.where(
        run_start_mask(first_col) | (first_col == _END_SYMBOL), 0, depth
    ).astype(np.min_scalar_type(depth))
    sources = np.arange(len(bwt))
    targets = np.flatnonzero(first_col != _END_SYMBOL)

    for prefix_len in range(1, depth):
        if not len(targets):
            break
        rows = interleave.take(sources)
        is_block_start = lcp.take(sources) < prefix_len
        order = np.argsort(bwt.take(rows), kind="stable")[len(sources) - len(targets) :]
        interleave[targets] = lf_mapping.take(rows.take(order))
        block_ids = np.cumsum(is_block_start, dtype=np.int32).take(order)
        is_new_boundary = run_start_mask(block_ids) & (lcp.take(targets) == depth)
        lcp[targets.compress(is_new_boundary)] = prefix_len
        if prefix_len % _SETTLE_EVERY == 0:
            # Skip singleton blocks in later passes: their successors are now in final position.
            is_active = ~(is_block_start & np.append(is_block_start[1:], True))
            sources = sources.compress(is_active)
            targets = targets.compress(is_active.take(order))

    suffixes = np.concatenate(
        [base + shard.suffixes for base, shard in zip(bases, shards)]
    )
    return BurrowsWheelerTransform(suffixes[interleave], bwt[interleave]), lcp


def find_repeated_substrings(
    strings: Sequence[bytes], length: int, shard_bytes: int = SHARD_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the string index and offset of each ``length``-byte substring that occurred earlier.

    All occurrences of a substring form an interval of merged rows with an LCP of ``length``.
    """
    starts = concat_offsets(strings)[:-1] + np.arange(len(strings))
    bounds = [*np.flatnonzero(run_start_mask(starts // shard_bytes)), len(strings)]
    merged, lcp = merge(
        [BurrowsWheelerTransform.of(strings[a:b]) for a, b in zip(bounds, bounds[1:])],
        length,
    )

    is_block_start = lcp < length
    earliest = np.minimum.reduceat(merged.suffixes, np.flatnonzero(is_block_start))
    repeats = np.sort(
        merged.suffixes[merged.suffixes != earliest[np.cumsum(is_block_start) - 1]]
    )
    string_indices = np.searchsorted(starts, repeats, "right") - 1
    return string_indices, repeats - starts[string_indices]


def _build_suffix_array(symbols: np.ndarray, n_strings: int) -> np.ndarray:
    """Build a suffix array by prefix doubling.

    Each 64-bit sort key packs the suffix position and as many ranks as fit.
    """
    size = len(symbols)
    bits = (size + 256).bit_length()
    if bits > 21:
        raise ValueError(f"a shard of {size} bytes is too large")
    rank = symbols.astype(np.uint64) + np.uint64(n_strings - 1)
    rank[symbols == _END_SYMBOL] = np.arange(n_strings)
    positions = np.arange(size, dtype=np.uint64)
    span = 1
    ranks_per_key = 64 // bits - 1
    while True:
        keys = rank << bits
        for offset in range(span, span * ranks_per_key, span):
            keys[: max(0, size - offset)] |= rank[offset:]
            keys <<= bits
        keys |= positions
        keys.sort()
        suffixes = (keys & ((1 << bits) - 1)).view(np.int64)
        is_new_rank = run_start_mask(keys >> bits)
        if is_new_rank.all():
            return suffixes
        rank[suffixes] = np.cumsum(is_new_rank, dtype=np.uint64)
        span *= ranks_per_key
