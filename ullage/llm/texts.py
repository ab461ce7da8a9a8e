"""Vectorized word, line and n-gram operations on NumPy arrays, for use inside Spark tasks.

A batch of texts is stored as one flat array plus the start offset of each text, which avoids
per-word and per-character Python loops. Null texts are always treated as empty strings.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ullage.llm.columns import (
    PASSTHROUGH,
    TEXT,
    pack_passthrough,
    unpack_passthrough,
    valid_utf8_text,
)
from ullage.operators.batches import find_group_bounds

SPACE = ord(" ")

# Bytes of text processed at a time, since intermediate arrays take eight bytes per character.
SLICE_BYTES = 2**19

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

TextTransform = Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]]


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def lengths(self) -> np.ndarray:
        """Return the length of each sequence."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def positions(self) -> np.ndarray:
        """Return the position of each value within its sequence."""
        return concat_ranges(self.lengths())

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same bounds and the given values."""
        return Ragged(values, self.bounds)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values of each sequence by a boolean mask."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def sums(self, terms: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Return per-sequence sums of ``terms``, which must be aligned with ``values``."""
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths() > 0
        totals[non_empty] = np.add.reduceat(
            terms, self.bounds[:-1][non_empty], dtype=dtype
        )
        return totals

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, viewing uint64 as int64 since Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), values)


@dataclass(frozen=True)
class Spans:
    """Character ranges, such as words, within a :class:`Ragged` array, grouped by text."""

    characters: Ragged
    starts: np.ndarray
    ends: np.ndarray

    def bounds(self) -> np.ndarray:
        """Return the offsets into the span arrays that delimit each text's spans."""
        return np.searchsorted(self.starts, self.characters.bounds)

    def hashes(self) -> Ragged:
        """Compute a 64-bit hash of each span's full contents, in eight-byte chunks."""
        values = self.characters.values
        padded_bytes = np.concatenate([values.view(np.uint8), np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(
            len(padded_bytes) - 7, "<u8", padded_bytes, strides=(1,)
        )
        chunk_counts = ((self.ends - self.starts) * values.itemsize + 7) >> 3
        offsets = np.repeat(
            self.starts * values.itemsize, chunk_counts
        ) + 8 * concat_ranges(chunk_counts)
        remaining = np.repeat(self.ends * values.itemsize, chunk_counts) - offsets
        chunks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        chunks += remaining.view(np.uint64) * _GOLDEN_RATIO_64
        return Ragged(
            np.add.reduceat(mix64(chunks), np.cumsum(chunk_counts) - chunk_counts),
            self.bounds(),
        )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. length - 1`` for each length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def split_into_runs(*keys: np.ndarray) -> Ragged:
    """Split the first of the sorted key arrays into runs, starting a new run when any key changes."""
    return Ragged(
        keys[0], find_group_bounds(*keys) if len(keys[0]) else np.zeros(1, np.int64)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that any subset of the bits can be used as a hash."""
    mixed = values.astype(np.uint64) + _GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def to_buckets(hashes: Ragged, bits: int) -> Ragged:
    """Map each hash to one of ``2 ** bits`` buckets using its high bits."""
    return hashes.with_values((hashes.values >> (64 - bits)).view(np.int64))


def utf8(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return Ragged(
        np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    values = np.frombuffer(
        str(utf8(texts).values, "utf-8").encode("utf-32-le"), np.uint32
    )
    return Ragged(
        values, lengths_to_bounds(pc.utf8_length(texts).fill_null(0).to_numpy())
    )


def normalize_code_points(texts: pa.Array, is_allowed: Callable[[str], bool]) -> Ragged:
    """Return lowercased code points, replacing characters that fail ``is_allowed`` with spaces."""
    characters = code_points(texts)
    alphabet = np.flatnonzero(np.bincount(characters.values, minlength=1))
    lookup = np.zeros(characters.values.max(initial=0) + 1, np.uint32)
    lookup[alphabet] = [
        ord(c.lower()[0]) if is_allowed(c) else SPACE for c in map(chr, alphabet)
    ]
    return characters.with_values(lookup[characters.values])


def find_spans(characters: Ragged, mask: np.ndarray) -> Spans:
    """Find the maximal runs of characters where ``mask`` is true, split at text boundaries."""
    is_first, is_last = mask.copy(), mask.copy()
    is_first[1:] &= ~mask[:-1]
    is_last[:-1] &= ~mask[1:]
    boundaries = characters.bounds[
        (characters.bounds > 0) & (characters.bounds < len(mask))
    ]
    is_first[boundaries], is_last[boundaries - 1] = (
        mask[boundaries],
        mask[boundaries - 1],
    )
    return Spans(characters, np.flatnonzero(is_first), np.flatnonzero(is_last) + 1)


def is_whitespace(values: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace."""
    return (values == SPACE) | ((values >= 0x09) & (values <= 0x0D))


def words(characters: Ragged) -> Spans:
    """Tokenize each text on ASCII whitespace."""
    return find_spans(characters, ~is_whitespace(characters.values))


def pad_words(characters: Ragged) -> Ragged:
    """Return code points with exactly one space before, between and after the words of each text."""
    normalized = np.where(
        is_whitespace(characters.values), np.uint32(SPACE), characters.values
    )
    values = np.insert(normalized, np.repeat(characters.bounds, 2)[1:-1], SPACE)
    bounds = characters.bounds + 2 * np.arange(len(characters) + 1)
    mask = values != SPACE
    mask[1:] |= mask[:-1].copy()
    mask[bounds[:-1]] = True
    return Ragged(values, bounds).where(mask)


def hash_windows(items: Ragged, offsets: Sequence[int]) -> Ragged:
    """Hash the items at ``offsets`` in every sliding window that fits within its sequence.

    Only the high bits are well mixed; apply :func:`mix64` if the low bits are needed too.
    """
    max_offset = offsets[-1]
    num_windows = max(len(items.values) - max_offset, 0)
    hashes = np.full(
        num_windows, sum(1 << offset for offset in offsets) << 32, np.uint64
    )
    for offset in offsets:
        hashes += items.values[offset : offset + num_windows]
        hashes *= _GOLDEN_RATIO_64
    is_valid = np.ones(num_windows, bool)
    invalid_starts = (items.bounds[1:, None] - np.arange(1, max_offset + 1)).ravel()
    is_valid[invalid_starts[(invalid_starts >= 0) & (invalid_starts < num_windows)]] = (
        False
    )
    return Ragged(
        hashes[is_valid], lengths_to_bounds(np.maximum(items.lengths() - max_offset, 0))
    )


def hash_ngrams(items: Ragged, n: int) -> Ragged:
    """Hash every n-gram of ``n`` consecutive items."""
    return hash_windows(items, range(n))


def hash_word_bigrams(word_hashes: Ragged) -> Ragged:
    """Hash every word bigram. All repeated-word bigrams, such as ``the the``, share one hash.

    This lets a bigram model generalize to word repetitions that it did not see in training.
    """
    deltas = np.roll(word_hashes.values, -1) - word_hashes.values
    has_next = np.ones(len(deltas), bool)
    has_next[word_hashes.bounds[1:][word_hashes.lengths() > 0] - 1] = False
    return word_hashes.with_values(mix64(deltas)).where(has_next)


def slice_batches(
    batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes of text, never splitting a row."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[TEXT]).fill_null(0).to_numpy() + 16
        bounds = split_into_runs(lengths_to_bounds(row_sizes)[:-1] // size).bounds
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield batch[start:end]


def apply_text_udf(transform: TextTransform, schema: str) -> Column:
    """Apply ``transform`` to whole texts as an Arrow UDF, returning a struct that matches ``schema``."""
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def transform_texts(texts: pa.Array) -> pa.Array:
        results = (
            transform(chunk[TEXT])
            for chunk in slice_batches([pa.record_batch({TEXT: texts})])
        )
        batches = (
            pa.record_batch(result).select(arrow_schema.names).cast(arrow_schema)
            for result in results
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return F.arrow_udf(transform_texts, return_type)(valid_utf8_text())


def map_texts(
    docs: DataFrame,
    transform: TextTransform,
    schema: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the fields returned by :func:`apply_text_udf` as columns.

    The columns in ``keep`` (all by default) are passed through unless ``schema`` replaces them.
    """
    transformed = docs.select(
        pack_passthrough(docs, keep), apply_text_udf(transform, schema).alias("added")
    )
    return unpack_passthrough(
        transformed.select(PASSTHROUGH, "added.*"), StructType.fromDDL(schema).names
    )
