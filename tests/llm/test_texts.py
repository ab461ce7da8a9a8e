"""Property-based tests comparing the array kernels with Python's string functions."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import by_hand
from ullage.llm import texts
from ullage.llm.components import find_component_roots
from ullage.llm.shingles import build_shingle_sets, find_similar_sets

BATCHES = st.lists(
    st.none() | st.text("abAB é😀.\n\t\x00", max_size=40), min_size=1, max_size=6
)

hypothesis_settings = settings(deadline=None, derandomize=True, database=None)


@hypothesis_settings
@given(BATCHES)
def test_word_hashes_are_equal_iff_words_are_equal(batch):
    expected = [by_hand.WORD_PATTERN.findall(text or "") for text in batch]
    for encode in (texts.utf8, texts.code_points):
        word_hashes = texts.words(encode(_make_sliced_array(batch))).hashes()
        assert word_hashes.lengths().tolist() == list(map(len, expected))
        _assert_one_to_one(word_hashes.values, sum(expected, []))


@hypothesis_settings
@given(BATCHES)
def test_character_ngrams_do_not_cross_row_boundaries(batch):
    padded = [
        " ".join(["", *by_hand.WORD_PATTERN.findall(text or ""), ""]) for text in batch
    ]
    characters = texts.pad_words(texts.code_points(_make_sliced_array(batch)))
    assert ["".join(map(chr, characters[row])) for row in range(len(batch))] == padded
    expected = [[text[i : i + 3] for i in range(len(text) - 2)] for text in padded]
    assert texts.hash_ngrams(characters, 3).lengths().tolist() == list(
        map(len, expected)
    )
    _assert_one_to_one(texts.hash_ngrams(characters, 3).values, sum(expected, []))


@hypothesis_settings
@given(BATCHES)
def test_similar_shingle_sets_match_reference(batch):
    batch = ["a b", *(text for text in batch if by_hand.shingles(text))]
    expected = {row: by_hand.shingles(text, 2) for row, text in enumerate(batch)}
    shingle_sets = build_shingle_sets(_make_sliced_array(batch), 2)
    assert shingle_sets.lengths().tolist() == list(map(len, expected.values()))
    left_indices, right_indices, _ = find_similar_sets(shingle_sets, shingle_sets, 50)
    assert {
        (a, b) for a, b in zip(left_indices, right_indices) if a < b
    } == by_hand.find_similar_pairs(expected, 50)


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_connected_components_match_reference_on_small_graphs(edges):
    roots = find_component_roots(20, *np.array(edges).T)
    assert dict(enumerate(roots)) == by_hand.find_connected_components(range(20), edges)


def test_batches_are_split_only_at_row_boundaries():
    batch = pa.record_batch({"text": ["a" * 5000, None, "b" * 600, "c" * 600, "d"]})
    slices = list(texts.slice_batches([batch], 1000))
    assert len(slices) > 1
    assert pa.concat_batches(slices) == batch


def _make_sliced_array(batch):
    return pa.array(["not part of it", *batch], pa.string())[1:]


def _assert_one_to_one(hashes, items):
    assert (
        len(set(hashes)) == len(set(items)) == len(set(zip(hashes, items, strict=True)))
    )
