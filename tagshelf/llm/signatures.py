"""Prefix-filter signatures built from token combinations (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, SIGMOD 2016).

Tokens are sorted by ascending frequency and grouped into frequency classes. A class 1 token is a signature on its
own. Class k tokens are too frequent to be selective, so they are indexed in combinations of k. To limit the number of
combinations, each class is hash-partitioned into cells, and only tokens in the same cell are combined.

The *coverage* of a prefix is its token count, excluding the first k - 1 tokens of each cell. The prefix is extended
until its coverage exceeds the set's *slack*: the maximum number of its tokens that a similar set can be missing.

This guarantees that similar sets share a signature. Proof: scan their common tokens in order until some cell contains
k of them. Before that point, each set's coverage is at most the number of its tokens missing from the other set, so
neither prefix has ended and both contain that combination.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tagshelf.llm.arrays import mix64, concat_ranges, find_run_offsets

_LEVELS_PER_DOUBLING = 4


def quantize_frequencies(frequencies: np.ndarray) -> np.ndarray:
    """Quantize frequencies to one-byte levels on a log scale. Only a frequency of 1 maps to level 0."""
    return np.ceil(np.log2(frequencies) * _LEVELS_PER_DOUBLING).astype(np.uint8)


@dataclass(frozen=True)
class PrefixFilterScheme:
    """Signature scheme for a Jaccard ``threshold``.

    ``class_limits`` holds the upper frequency bound of every class except the last.
    """

    threshold: Fraction
    class_limits: tuple[int, ...]

    def slack(self, size: int) -> int:
        return size - self._least_overlap(size)

    def signatures(self, tokens: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Return the signatures of a token set sorted in ascending order, omitting those no other set can share.

        Larger sets need more cells, so set sizes are grouped into power-of-two bands. Two sets are matched in the
        band of the smaller one, so a set emits signatures for every band that could contain a smaller match.
        """
        order = np.argsort(levels, kind="stable")
        tokens, levels = tokens[order], levels[order]
        bands = range(
            self._least_overlap(len(tokens)).bit_length(), len(tokens).bit_length() + 1
        )
        return np.concatenate(
            [
                mix64(self._combinations(tokens, levels, band)) + np.uint64(band)
                for band in bands
            ]
        )

    def _least_overlap(self, size: int) -> int:
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def _cells_per_class(self, band: int) -> int:
        """Return about one cell per prefix token, capped so similar sets always share a full combination in a cell."""
        uncovered_per_cell = max(math.comb(len(self.class_limits) + 1, 2), 1)
        return min(
            self.slack(1 << band) + 1,
            (self._least_overlap(1 << band - 1) - 1) // uncovered_per_cell,
        )

    def _combinations(
        self, tokens: np.ndarray, levels: np.ndarray, band: int
    ) -> np.ndarray:
        """Return the sum of the tokens in each combination generated from the prefix."""
        num_cells = self._cells_per_class(band)
        # Very small sets have too few tokens for combinations, so they fall back to single-token signatures.
        level_limits = quantize_frequencies(
            np.array(sorted(self.class_limits) if num_cells else [])
        )
        arity = 1 + np.searchsorted(level_limits, levels)
        cell_ids = arity * max(num_cells, 1) + tokens.view(np.int64) % max(num_cells, 1)
        cell_order = np.argsort(cell_ids, kind="stable")
        adds_coverage = np.empty(len(tokens), bool)
        adds_coverage[cell_order] = (
            concat_ranges(1, np.diff(find_run_offsets(cell_ids[cell_order])))
            >= arity[cell_order]
        )
        last_prefix_index = np.searchsorted(
            np.cumsum(adds_coverage), self.slack(len(tokens)) + 1
        )

        prefix_indices = cell_order[
            (cell_order <= last_prefix_index) & (levels[cell_order] > 0)
        ]
        tokens = tokens[prefix_indices]
        arity = arity[prefix_indices]
        cell_offsets = find_run_offsets(cell_ids[prefix_indices])
        cell_ends = np.repeat(cell_offsets[1:], np.diff(cell_offsets))
        complete_sums = []
        partial_sums = tokens
        last_indices = np.arange(len(tokens))
        for length in range(1, len(level_limits) + 2):
            is_complete = arity[last_indices] == length
            complete_sums.append(partial_sums[is_complete])
            extension_counts = np.where(
                is_complete, 0, cell_ends[last_indices] - last_indices - 1
            )
            last_indices = concat_ranges(last_indices + 1, extension_counts)
            partial_sums = (
                np.repeat(partial_sums, extension_counts) + tokens[last_indices]
            )
        return np.concatenate(complete_sums)
