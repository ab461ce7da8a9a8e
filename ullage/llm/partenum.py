"""PartEnum signatures: any two sets that meet the similarity threshold share a signature.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006. Set sizes are
grouped into *bands*, narrow enough that two similar sets fall in the same or adjacent bands and
differ in at most some ``k`` elements. For each band, the element domain is hash-partitioned into
*parts*, and each part into *cells*. There are enough parts that at least one contains no more than
``tolerated`` of the ``k`` differences. For every part, a set emits one signature per combination of
all but ``tolerated`` cells. At least one combination excludes all differences and so yields the
same signature for both sets.
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from ullage.llm.texts import (
    Ragged,
    lengths_to_bounds,
    concat_ranges,
    mix64,
    split_into_runs,
)

_MAX_SET_SIZE = 2**31


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity of at least ``percent``.

    ``surplus`` is a multiplier on the minimum number of parts. The extra parts let :meth:`needed`
    prune sets whose only shared signatures come from boilerplate.
    """

    percent: int = 80
    cells: int = 3
    tolerated: int = 1
    surplus: float = 1.25

    def __post_init__(self):
        if (
            not (50 <= self.percent <= 99 and 0 <= self.tolerated < self.cells)
            or self.surplus < 1
        ):
            raise ValueError(
                "it takes 50 <= percent <= 99, 0 <= tolerated < cells, surplus >= 1"
            )

    def signatures_per_element(self) -> float:
        """Estimate the number of signatures per element for a large set."""
        size = np.array([10_000])
        num_parts = sum(
            int(self._parts(self._band(size) + offset)[0]) for offset in (0, 1)
        )
        return num_parts * math.comb(self.cells, self.tolerated) / size[0]

    def sign(self, sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Generate all signatures for each set of hashes, in its own size band and the next.

        Returns the 64-bit signatures and the index of the set that each belongs to. The lowest bit
        of a signature distinguishes its two possible bands, and the next bits hold its part index.
        """
        sizes, chunks = sets.lengths(), []
        cell_subsets = list(
            combinations(range(self.cells), self.cells - self.tolerated)
        )
        for band in (self._band(sizes), self._band(sizes) + 1):
            num_parts = np.where(sizes > 0, self._parts(band), 0)
            cell_sums = self._cell_contents(sets, num_parts)
            set_index = np.repeat(np.arange(len(sets)), num_parts)
            part_index = concat_ranges(num_parts)
            label = (2 * part_index + band[set_index] % 2).view(np.uint64)
            label_mask = _label_mask(num_parts)[set_index].view(np.uint64)
            salt = mix64((band[set_index] << 32) + part_index)
            for i, subset in enumerate(cell_subsets):
                subset_hash = mix64(
                    sum(cell_sums[cell] for cell in subset) + salt + np.uint64(i)
                )
                chunks.append((subset_hash & ~label_mask | label, set_index))
        signatures, set_indices = zip(*chunks)
        return np.concatenate(signatures), np.concatenate(set_indices)

    def needed(
        self,
        set_id: np.ndarray,
        size: np.ndarray,
        signature: np.ndarray,
        rank: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prefix-filter the shared signatures, keeping only those required for the join.

        Signatures are globally ordered by ``rank``, with unshared ones first. Two similar sets are
        joined on their first common signature, and the differences needed to mismatch on all
        earlier ones cannot exceed the limit for their sizes. A signature can therefore be dropped
        if its prefix implies too many differences. Returns the indices of the retained signatures
        and their implied difference counts.
        """
        size_band = self._band(size)
        band = size_band + (signature - size_band) % 2
        num_parts = self._parts(band)
        label = signature & _label_mask(num_parts)

        desc_order = np.lexsort((-rank, band, set_id))
        band_runs = split_into_runs(set_id[desc_order], band[desc_order])
        part_key = (band_runs.owners() << 32) + label[desc_order]
        part_order = np.argsort(part_key, kind="stable")
        desc_rank_in_part = np.empty(len(set_id), np.int64)
        desc_rank_in_part[part_order] = split_into_runs(
            part_key[part_order]
        ).positions()

        decrements = np.append(-np.diff(self._differences_to_leave()), 0)
        reduction = lengths_to_bounds(
            decrements[np.minimum(desc_rank_in_part, len(decrements) - 1)]
        )
        reduction = reduction[1:] - np.repeat(
            reduction[band_runs.bounds[:-1]], band_runs.lengths()
        )
        min_differences = num_parts[desc_order] * (self.tolerated + 1) - reduction

        max_match_size = np.minimum(self._band_tops()[band], size * 100 // self.percent)
        in_prefix = (
            min_differences <= self._most_differences(size, max_match_size)[desc_order]
        )
        return desc_order[in_prefix], min_differences[in_prefix]

    def _cell_contents(self, sets: Ragged, num_parts: np.ndarray) -> np.ndarray:
        """Sum the elements in each cell, with one row per cell index and one column per part."""
        num_cells = num_parts * self.cells
        sizes = sets.lengths()
        offsets = lengths_to_bounds(num_cells)
        cell_index = (
            (sets.values >> 32) * np.repeat(num_cells.view(np.uint64), sizes)
        ) >> 32
        cell_sums = np.zeros(offsets[-1], np.uint64)
        np.add.at(
            cell_sums,
            np.repeat(offsets[:-1], sizes) + cell_index.view(np.int64),
            sets.values,
        )
        return cell_sums.reshape(-1, self.cells).T

    def _differences_to_leave(self) -> list[int]:
        """Return the fewest differences leaving at most 0, 1, 2... matching signatures per part."""
        subset_size = self.cells - self.tolerated
        match_counts = [
            math.comb(self.cells - num_diffs, subset_size)
            for num_diffs in range(self.tolerated + 2)
        ]
        return [
            sum(count > limit for count in match_counts)
            for limit in range(match_counts[0] + 1)
        ]

    def _most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def _band_tops(self) -> np.ndarray:
        max_sizes = [1]
        while len(max_sizes) < 2 or max_sizes[-2] < _MAX_SET_SIZE:
            max_sizes.append((max_sizes[-1] + 1) * 100 // self.percent)
        return np.array(max_sizes)

    def _band(self, size: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._band_tops(), size)

    def _parts(self, band: np.ndarray) -> np.ndarray:
        max_sizes = self._band_tops()
        min_parts = (self._most_differences(max_sizes, max_sizes) + 1) / (
            self.tolerated + 1
        )
        return (np.ceil(self.surplus * min_parts).astype(np.int64) + 1)[band]


def _label_mask(num_parts: np.ndarray) -> np.ndarray:
    """Return a mask for the low signature bits that hold the part index and band parity."""
    return (np.int64(2) << np.frexp(num_parts)[1]) - 1
