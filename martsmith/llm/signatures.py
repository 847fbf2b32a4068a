"""Prefix-filter signatures built from token combinations, for exact Jaccard similarity joins.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). Tokens are sorted from
rare to frequent and grouped into frequency classes. A rare token is a signature on its own. In
class k, a signature is a combination of k tokens, which is far more selective than any one of them.

To limit the number of combinations, each class is hash-partitioned into *cells*, and tokens are
combined only within a cell. If a prefix has n tokens in a cell of class k, a set that shares none
of their combinations is missing at least n - k + 1 of them. The sum over all cells is the prefix's
*coverage*. Prefixes are extended until their coverage exceeds the number of tokens a similar set
may be missing, which guarantees that two similar sets share a signature.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from martsmith.llm.arrays import run_start_mask, mix64, ranks_in_runs


@dataclass(frozen=True)
class SignatureScheme:
    """Generates signatures for a Jaccard ``threshold`` from tokens in classes 1 to ``classes``."""

    threshold: Fraction
    classes: int

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap between a set of ``size`` tokens and any similar set."""
        return math.ceil(self.threshold * size)

    def similar(self, overlap: int, size: int, other_size: int) -> bool:
        """Return whether two sets sharing ``overlap`` tokens meet the Jaccard threshold."""
        union_size = size + other_size - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def of(
        self, tokens: np.ndarray, arity: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's distinct signatures and the largest candidate set size that needs each.

        ``tokens`` must be in the global token order, and ``arity`` gives each token's class.
        ``size`` is the full set size. Tokens unique to this set, which would sort first, are
        omitted from ``tokens``.
        """
        # Both sets in a pair must use the same cells, so cells depend on the smaller set's size.
        bands = range(self.least_overlap(size).bit_length() - 1, size.bit_length())
        band_results = [self._in_band(tokens, arity, size, 1 << band) for band in bands]
        signatures, overlaps = map(np.concatenate, zip(*band_results))
        order = np.lexsort([-overlaps, signatures])
        order = order[run_start_mask(signatures[order])]
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            signatures[order],
            overlaps[order] * (numerator + denominator) // numerator - size,
        )

    def _in_band(
        self, tokens: np.ndarray, arity: np.ndarray, size: int, band_min_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a band's signatures and the highest required overlap that keeps each in the prefix."""
        # Each cell of class k may hold k - 1 tokens that add no coverage. Cap the number of cells
        # so that every set in the band can still reach its required coverage.
        num_cells = (self.least_overlap(band_min_size) - 1) // max(
            1, math.comb(self.classes, 2)
        )
        arity = arity.astype(np.int64) if num_cells else np.ones(len(tokens), np.int64)
        cell_ids = arity * num_cells + (tokens % np.uint64(max(1, num_cells))).astype(
            np.int64
        )

        cell_order = np.argsort(cell_ids, kind="stable")
        tokens = tokens[cell_order]
        num_needed = arity[cell_order] - 1
        rank_in_cell = ranks_in_runs(cell_ids[cell_order])
        adds_coverage = np.empty(len(tokens), bool)
        adds_coverage[cell_order] = rank_in_cell >= num_needed
        overlap = (len(tokens) + 1 - np.cumsum(adds_coverage))[cell_order]

        # Build each combination from its last token, adding earlier tokens of its cell one by one.
        positions = np.flatnonzero(
            (rank_in_cell >= num_needed) & (overlap >= self.least_overlap(size))
        )
        last_positions = positions
        signature = tokens[positions]
        results = []
        for num_added in range(self.classes):
            is_complete = num_needed[last_positions] == num_added
            results.append(
                (signature[is_complete], overlap[last_positions[is_complete]])
            )
            parent = np.repeat(
                np.arange(len(positions)),
                np.where(is_complete, 0, rank_in_cell[positions]),
            )
            positions = positions[parent] - 1 - ranks_in_runs(parent)
            last_positions = last_positions[parent]
            signature = mix64(signature[parent]) + tokens[positions]
        return tuple(map(np.concatenate, zip(*results)))
