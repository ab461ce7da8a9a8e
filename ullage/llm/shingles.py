"""Build word shingle sets and compute exact Jaccard similarity between two blocks of sets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ullage.llm.texts import (
    Ragged,
    lengths_to_bounds,
    mix64,
    hash_ngrams,
    split_into_runs,
    utf8,
    words,
)

_COLUMNS_PER_CHUNK = 2048


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size``
    words produces a single shingle of all its words, and a text with no words produces none.
    """
    word_hashes = words(utf8(pc.ascii_lower(texts))).hashes()
    word_counts = word_hashes.lengths()
    pad_lengths = np.where(
        word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0
    )
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.bounds[1:], pad_lengths), 0
    )
    ngrams = hash_ngrams(
        Ragged(padded, lengths_to_bounds(word_counts + pad_lengths)), shingle_size
    )
    shingles = ngrams.with_values(mix64(ngrams.values))
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first = shingles.values != np.roll(shingles.values, 1)
    is_first[shingles.bounds[:-1][word_counts > 0]] = True
    return shingles.where(is_first)


def find_similar_sets(
    left: Ragged, right: Ragged, threshold_percent: int
) -> tuple[np.ndarray, ...]:
    """Return the left index, right index and Jaccard similarity of pairs that meet the threshold.

    Intersection sizes come from the product of two binary incidence matrices over the elements
    common to both sides, computed in chunks of a few thousand columns.
    """
    common = np.intersect1d(
        _distinct(left.values), _distinct(right.values), assume_unique=True
    )
    overlaps = np.zeros((len(left), len(right)), np.int32)
    for left_chunk, right_chunk in zip(
        _iter_incidence_matrices(left, common), _iter_incidence_matrices(right, common)
    ):
        overlaps += (left_chunk @ right_chunk.T).astype(np.int32)
    min_overlaps = -(
        -np.add.outer(left.lengths(), right.lengths())
        * threshold_percent
        // (100 + threshold_percent)
    )
    rows, columns = np.nonzero(overlaps >= min_overlaps)
    pair_overlaps = overlaps[rows, columns]
    return (
        rows,
        columns,
        pair_overlaps
        / (left.lengths()[rows] + right.lengths()[columns] - pair_overlaps),
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    runs = split_into_runs(np.sort(values))
    return runs.values[runs.bounds[:-1]]


def _iter_incidence_matrices(sets: Ragged, elements: np.ndarray):
    """Yield the incidence matrix of ``sets`` over the sorted ``elements`` in column chunks."""
    columns = np.searchsorted(elements, sets.values)
    match_indices = np.flatnonzero(
        columns < np.searchsorted(elements, sets.values, "right")
    )
    match_indices = match_indices[np.argsort(columns[match_indices])]
    rows = sets.owners()[match_indices]
    columns = columns[match_indices]
    for start in range(0, len(elements), _COLUMNS_PER_CHUNK):
        end = min(start + _COLUMNS_PER_CHUNK, len(elements))
        chunk_slice = slice(*np.searchsorted(columns, [start, end]))
        matrix = np.zeros((len(sets), end - start), np.float32)
        matrix[rows[chunk_slice], columns[chunk_slice] - start] = 1
        yield matrix
