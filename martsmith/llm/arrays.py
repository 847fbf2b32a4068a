"""Index arithmetic and hashing on numpy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence, Sized

import numpy as np
from xxhash import xxh3_64_intdigest

# The multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def concat_offsets(parts: Iterable[Sized]) -> np.ndarray:
    """Where each of ``parts`` starts once they are concatenated, and where the last one ends."""
    return np.cumsum([0, *map(len, parts)], dtype=np.int64)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first one does."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def ranks_in_runs(values: np.ndarray) -> np.ndarray:
    """How many equal values directly precede each value."""
    index = np.arange(len(values))
    return index - np.maximum.accumulate(np.where(run_start_mask(values), index, 0))


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open ranges, as ascending ranges that do not touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    apart = starts[1:] > ends[:-1]
    return np.r_[starts[:1], starts[1:][apart]], np.r_[ends[:-1][apart], ends[-1:]]


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection on unsigned 64-bit integers in which every bit affects every other."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive ``hashes``, built by doubling in about log n passes."""
    if len(hashes) < n:
        return hashes[:0]
    grams, span = hashes, 1
    for bit in f"{n:b}"[1:]:
        grams = grams[:-span] * np.uint64(pow(_GOLDEN, span, 1 << 64)) + grams[span:]
        span *= 2
        if bit == "1":
            grams = grams[:-1] * np.uint64(_GOLDEN) + hashes[span:]
            span += 1
    return mix64(grams)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` hashes, the position of its smallest one.

    Hashes are compared by their upper halves and the leftmost wins a tie, so equal windows always
    choose the same place in themselves.
    """
    least = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return (least & _LOW_32_MASK).view(np.int64)
