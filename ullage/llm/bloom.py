"""A size-bounded Bloom filter for dropping non-matching rows before a shuffle.

Each probe reads one 64-bit word and tests four of its bits (Putze, Sanders and Singler, "Cache-,
Hash- and Space-Efficient Bloom Filters", 2007). There are no false negatives. The false positive
rate stays below 1 in 10,000 until the filter reaches its maximum size, at 16 million members.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ullage.llm.texts import mix64

# Filter size ranges from 1 to 64 MB.
MIN_WORDS, MAX_WORDS = 2**17, 2**23

# With this many members, the largest filter has a false positive rate of one in three.
SATURATION_COUNT = 16 * MAX_WORDS

_MEMBERS_PER_WORD = 2
_NUM_PROBES = 2


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over well-mixed 64-bit hashes, stored as a broadcast array of words."""

    words: Broadcast

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        words = self.words.value
        indices = np.arange(len(hashes))
        for _ in range(_NUM_PROBES):
            word_indices, bitmasks = _probe(hashes, len(words))
            is_match = words[word_indices] & bitmasks == bitmasks
            indices = indices[is_match]
            hashes = mix64(hashes[is_match])
        return indices

    def passes(self, hash_col: Column) -> Column:
        """Return whether each hash may be in the filter. Hashes must not be null."""

        def might_contain(hashes: pa.Array) -> pa.Array:
            is_match = np.zeros(len(hashes), bool)
            is_match[self.passing(hashes.to_numpy())] = True
            return pa.array(is_match)

        return F.arrow_udf(might_contain, "boolean")(hash_col)


def build_bloom_filter(members: DataFrame, expected_count: int) -> BloomFilter:
    """Build a filter sized for ``expected_count`` hashes from the single column of ``members``."""
    num_words = int(np.clip(expected_count // _MEMBERS_PER_WORD, MIN_WORDS, MAX_WORDS))

    def compute_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(0).to_numpy()
            for _ in range(_NUM_PROBES):
                yield pa.record_batch(
                    list(_probe(hashes, num_words)), ["place", "bits"]
                )
                hashes = mix64(hashes)

    nonzero_words = (
        members.mapInArrow(compute_probes, "place bigint, bits bigint")
        .groupBy("place")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(members.sparkSession.sparkContext.broadcast(words))


def _probe(hashes: np.ndarray, num_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index (from its high 32 bits) and bitmask (from its low 32 bits)."""
    hashes, bitmasks = hashes.view(np.uint64), np.zeros(len(hashes), np.uint64)
    for shift in (0, 6, 12, 18):
        bitmasks |= np.uint64(1) << (hashes >> shift & 63)
    return ((hashes >> 32) * np.uint64(num_words) >> 32).view(np.int64), bitmasks.view(
        np.int64
    )
