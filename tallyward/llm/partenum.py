"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, 2006).

Similar sets have similar sizes, and within a size band they differ in at most ``k`` elements. Each band's scheme
splits the element domain into more than ``k / 2`` partitions, and each partition into three cells. A set gets one
signature for its elements in each subset of two of the three cells. At least one partition contains at most one
difference, so the subset that excludes the differing cell gives both sets the same signature.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from tallyward.llm.arrays import (
    GOLDEN,
    mix,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

_CELLS = 3


def band_upper_bounds(threshold: Fraction) -> np.ndarray:
    """Return each band's maximum set size. Bands are wide enough that similar sets fall in the same or adjacent ones."""
    upper_bounds = [0]
    while upper_bounds[-1] < 2**32:
        upper_bounds.append(int((upper_bounds[-1] + 1) * max(2, 1 / threshold)))
    return np.array(upper_bounds)


def max_partner_sizes(
    sizes: np.ndarray, max_overlap: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the maximum size of a match for each set, given that at most ``max_overlap`` elements can be shared."""
    return (
        max_overlap
        * (threshold.denominator + threshold.numerator)
        // threshold.numerator
        - sizes
    )


class Signatures:
    """Signatures for a batch of sets of 64-bit hashes, with ``granularity`` partitions per allowed difference.

    Each set has an entry for its own band, and one for the next if that band could contain a match. ``sets`` and
    ``bands`` give each entry's set and band. ``keys`` holds the signatures of non-empty subsets, and ``entries``
    maps each key to its entry.
    """

    def __init__(
        self,
        elements: np.ndarray,
        offsets: np.ndarray,
        threshold: Fraction,
        granularity: float,
    ):
        sizes = np.diff(offsets)
        upper_bounds = band_upper_bounds(threshold)
        own_band = np.searchsorted(upper_bounds, sizes)
        band_counts = (sizes > 0) * (
            1 + (max_partner_sizes(sizes, sizes, threshold) > upper_bounds[own_band])
        )
        self.sets = parent_indices(band_counts)
        self.bands = concat_ranges(own_band, band_counts)
        self._threshold, self._sizes = threshold, sizes[self.sets]
        self._bottoms, self._tops = (
            upper_bounds[self.bands - 1] + 1,
            upper_bounds[self.bands],
        )
        self._partitions = (
            granularity * self._differences(self._tops, self._tops)
        ).astype(np.int64) + 1

        cell_offsets = lengths_to_offsets(_CELLS * self._partitions)
        entry_elements = elements[concat_ranges(offsets[self.sets], self._sizes)]
        cell_indices = (entry_elements >> 32) * np.repeat(
            np.diff(cell_offsets), self._sizes
        ).view(np.uint64) >> 32
        cell_sums = np.zeros(cell_offsets[-1], np.uint64)
        np.add.at(
            cell_sums,
            cell_indices.view(np.int64) + np.repeat(cell_offsets[:-1], self._sizes),
            entry_elements,
        )
        subset_sums = (
            np.repeat(sum(cell_sums[cell::_CELLS] for cell in range(_CELLS)), _CELLS)
            - cell_sums
        )

        non_empty_indices = np.flatnonzero(subset_sums)
        self.entries = parent_indices(
            np.diff(np.searchsorted(non_empty_indices, cell_offsets))
        )
        salts = _CELLS * self.bands[self.entries] + non_empty_indices % _CELLS
        self.keys = mix(subset_sums[non_empty_indices] + salts.view(np.uint64) * GOLDEN)

    def needed(self, max_match_sizes: np.ndarray) -> np.ndarray:
        """Return how many signatures each entry needs to guarantee sharing one with any match up to ``max_match_sizes``.

        The first difference in a partition changes two of its signatures, and the second can change the third.
        The count is 0 if the entry's band cannot contain a match.
        """
        match_sizes = np.minimum(max_match_sizes[self.sets], self._tops)
        differences = self._differences(self._sizes, match_sizes)
        meets_min_size = (
            match_sizes * self._threshold.denominator
            >= self._sizes * self._threshold.numerator
        )
        can_match = meets_min_size & (
            np.maximum(match_sizes, self._sizes) >= self._bottoms
        )
        return can_match * (differences + np.minimum(differences, self._partitions) + 1)

    def _differences(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        numerator = self._threshold.numerator
        denominator = self._threshold.denominator
        return (
            (sizes + other_sizes)
            * (denominator - numerator)
            // (denominator + numerator)
        )
