"""Vectorized range queries over a single array, in O(n log n) overall.

Steps use these to avoid a join that would pair every query with every row of its group.
"""

import numpy as np


def find_first_at_least(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the first index in each ``[start, end)`` with value >= threshold, or ``end`` if none."""
    sparse_table = [values]
    while 2 ** len(sparse_table) <= np.max(ends - starts, initial=0):
        half_width = 2 ** (len(sparse_table) - 1)
        sparse_table.append(
            np.maximum(sparse_table[-1][:-half_width], sparse_table[-1][half_width:])
        )

    positions = starts.copy()
    for power in reversed(range(len(sparse_table))):
        active_idx = np.flatnonzero(positions + 2**power <= ends)
        positions[
            active_idx[
                sparse_table[power][positions[active_idx]] < thresholds[active_idx]
            ]
        ] += (2**power)
    return positions


def sums_up_to(
    keys: np.ndarray,
    values: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """For each ``[start, end)``, sum the rows of ``values`` whose key is at most the limit.

    A range is covered by at most two aligned blocks of each size, and every block holds prefix
    sums in key order. Avoiding subtraction preserves precision when magnitudes differ widely.
    """
    padded_size = 1 << len(keys).bit_length()
    key_order = np.argsort(keys, kind="stable")
    ranks = np.arange(padded_size)
    ranks[key_order] = np.arange(len(keys))
    ranked_values = np.pad(values[key_order], ((0, padded_size - len(keys)), (0, 0)))
    rank_limits = np.searchsorted(keys[key_order], limits, side="right")

    totals = np.zeros((len(starts), values.shape[1]))
    low, high, width = starts, ends, 1
    while np.any(low < high):
        ranks = np.sort(ranks.reshape(-1, width))
        prefix_sums = ranked_values[ranks].cumsum(axis=1)
        index = (ranks + np.arange(len(ranks))[:, None] * padded_size).ravel()
        for boundary, block in ((low, low), (high, high - 1)):
            active_idx = np.flatnonzero((low < high) & (boundary % 2 == 1))
            blocks = block[active_idx]
            counts = (
                np.searchsorted(index, blocks * padded_size + rank_limits[active_idx])
                - blocks * width
            )
            totals[active_idx] += (
                prefix_sums[blocks, counts - 1] * (counts > 0)[:, None]
            )
        low = (low + 1) // 2
        high = high // 2
        width = width * 2
    return totals


def locate_queries(is_query: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Map queries interleaved with sorted data rows to indices into the data rows alone.

    Returns the group start, insertion position and group end for each query.
    """
    data_offsets = np.concatenate([[0], np.cumsum(~is_query)])
    query_idx = np.flatnonzero(is_query)
    group_idx = np.searchsorted(bounds, query_idx, side="right")
    return (
        data_offsets[bounds[group_idx - 1]],
        data_offsets[query_idx],
        data_offsets[bounds[group_idx]],
    )
