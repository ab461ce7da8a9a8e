"""Find benchmark passages in training text, allowing for a few word substitutions.

A *spaced seed* hashes the words at the 1 positions of a fixed mask and ignores the 0 positions
(Ma, Tromp and Li, "PatternHunter", 2002). Benchmark seeds are joined to corpus seeds, and each hit
is verified by comparing the surrounding words. The masks guarantee that no overlap is missed.
A Bloom filter, sized to the benchmark, prunes non-matching corpus seeds before the join.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ullage.llm.bloom import build_bloom_filter
from ullage.llm.columns import (
    DOC_ID,
    TEXT,
    pack_passthrough,
    unpack_passthrough,
    valid_utf8_text,
)
from ullage.llm.lots import entries
from ullage.llm.text_joins import join_to_texts
from ullage.llm.texts import (
    Ragged,
    normalize_code_points,
    mix64,
    slice_batches,
    hash_windows,
    words,
)
from ullage.sources.workspace import materialize

_SEED_SCHEMA = (
    "id bigint, row_key bigint, seed bigint, position bigint, n_words bigint, "
    "around array<int>, starts array<int>, ends array<int>"
)
_HIT_SCHEMA = f"row_key bigint, {DOC_ID} bigint, item_id bigint, shift bigint, start bigint, end bigint"


@dataclass(frozen=True)
class SpacedSeedScheme:
    """Seed masks that detect ``window`` aligned words with at most ``substitutions`` mismatches."""

    masks: tuple[str, ...] = ("1111101", "1011000111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets()
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {mismatches}"
                )

    def offsets(self) -> list[list[int]]:
        """Return the word offsets that each mask selects."""
        return [
            [i for i, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]

    def neighbourhood(self) -> np.ndarray:
        """Return the word positions, relative to a seed, of all windows that can contain it."""
        min_span = min(offsets[-1] + 1 for offsets in self.offsets())
        return np.arange(min_span - self.window, self.window)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeedScheme = SpacedSeedScheme()
) -> DataFrame:
    """Return ``(doc_id, item_id, start, end)`` per alignment of a document and a benchmark item.

    ``start`` and ``end`` (exclusive) are code point offsets into the document, spanning its first
    to last matching word. Words are case-insensitive alphanumeric runs, so punctuation and layout
    are ignored. An item with fewer words than an overlap requires must match in full. Items shorter
    than every mask are too short to indicate contamination and never match, nor do null or empty
    texts. Duplicate rows are reported once, null ids are preserved, and other columns are ignored.
    """
    return _compute_overlaps(docs, benchmark, scheme).drop("row_key")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    scheme: SpacedSeedScheme = SpacedSeedScheme(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` and the ``overlaps`` to every row of ``docs``.

    The columns in ``keep`` (default: all) pass through unless an added column has the same name.
    """
    overlaps = F.array_sort(F.collect_list(F.struct("start", "end", "item_id"))).alias(
        "overlaps"
    )
    overlaps_by_row = (
        _compute_overlaps(docs, benchmark, scheme).groupBy("row_key").agg(overlaps)
    )
    flagged = (
        docs.select(pack_passthrough(docs, keep), _row_key(DOC_ID))
        .join(overlaps_by_row, "row_key", "left")
        .withColumn("contaminated", F.isnotnull("overlaps"))
        .withColumn("overlaps", F.coalesce("overlaps", F.array()))
        .withColumn("item_ids", F.array_sort(F.array_distinct("overlaps.item_id")))
    )
    return unpack_passthrough(flagged, ["contaminated", "item_ids", "overlaps"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeedScheme = SpacedSeedScheme()
) -> DataFrame:
    """Drop rows that overlap any benchmark item, preserving all columns."""
    contaminated_keys = materialize(
        _compute_overlaps(docs, benchmark, scheme).select("row_key").distinct(), "leaks"
    )
    keyed_docs = docs.select(pack_passthrough(docs, None), _row_key(DOC_ID))
    return unpack_passthrough(
        join_to_texts(keyed_docs, contaminated_keys, ["row_key"], "anti"), []
    )


def _row_key(id_column: str) -> Column:
    return F.xxhash64(id_column, TEXT).alias("row_key")


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, scheme: SpacedSeedScheme
) -> DataFrame:
    benchmark_seeds = _extract_seeds(
        benchmark, "item_id", scheme, lambda hashes: np.arange(len(hashes))
    )
    bloom = build_bloom_filter(benchmark_seeds.select("seed"), benchmark_seeds.count())
    doc_seeds = _extract_seeds(docs, DOC_ID, scheme, bloom.passing)
    # Force a sort-merge join: Spark underestimates the seeds' size from the benchmark text and
    # might broadcast them.
    hits = (
        doc_seeds.alias("doc")
        .join(benchmark_seeds.alias("item").hint("merge"), "seed")
        .selectExpr(
            "doc.row_key",
            f"doc.id AS {DOC_ID}",
            "item.id AS item_id",
            "doc.position - item.position AS shift",
            "doc.around",
            "doc.starts",
            "doc.ends",
            "item.around AS expected",
            "item.n_words",
        )
    )
    return (
        hits.mapInArrow(
            lambda batches: (_verify_hits(batch, scheme) for batch in batches),
            _HIT_SCHEMA,
        )
        .groupBy("row_key", DOC_ID, "item_id", "shift")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("shift")
    )


def _extract_seeds(
    texts: DataFrame,
    id_column: str,
    scheme: SpacedSeedScheme,
    select_seeds: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return the seeds chosen by ``select_seeds``, with their context words' hashes and offsets."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = words(normalize_code_points(batch[TEXT], str.isalnum))
            word_hashes = tokens.hashes()
            for offsets in scheme.offsets():
                all_seeds = hash_windows(word_hashes, offsets)
                seed_hashes = mix64(all_seeds.values).view(np.int64)
                seed_indices = select_seeds(seed_hashes)
                row_indices = (
                    np.searchsorted(all_seeds.bounds, seed_indices, "right") - 1
                )
                position = seed_indices - all_seeds.bounds[row_indices]
                n_words = word_hashes.lengths()[row_indices]

                context_positions = position[:, None] + scheme.neighbourhood()
                in_bounds = (context_positions >= 0) & (
                    context_positions < n_words[:, None]
                )
                word_indices = np.where(
                    in_bounds,
                    context_positions + word_hashes.bounds[row_indices, None],
                    0,
                )
                text_start = tokens.characters.bounds[row_indices, None]
                yield pa.record_batch(
                    {
                        "id": batch["id"].take(row_indices),
                        "row_key": batch["row_key"].take(row_indices),
                        "seed": seed_hashes[seed_indices],
                        "position": position,
                        "n_words": n_words,
                        "around": _to_list_array(
                            np.where(in_bounds, word_hashes.values[word_indices] | 1, 0)
                        ),
                        "starts": _to_list_array(
                            tokens.starts[word_indices] - text_start
                        ),
                        "ends": _to_list_array(tokens.ends[word_indices] - text_start),
                    }
                )

    text_id = F.col(id_column).cast("long").alias("id")
    return texts.select(text_id, _row_key(id_column), valid_utf8_text()).mapInArrow(
        extract, _SEED_SCHEMA
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    bounds = np.arange(len(matrix) + 1) * matrix.shape[1]
    return Ragged(matrix.astype(np.int32).ravel(), bounds).to_arrow()


def _verify_hits(hits: pa.RecordBatch, scheme: SpacedSeedScheme) -> pa.RecordBatch:
    """Return the seed hits that belong to an overlap, each with its matching document span."""
    width = len(scheme.neighbourhood())
    doc_words, item_words, starts, ends = (
        entries(hits, name).values.reshape(-1, width)
        for name in ("around", "expected", "starts", "ends")
    )
    is_equal = (doc_words == item_words) & (doc_words != 0)
    min_matches = np.minimum(
        scheme.window - scheme.substitutions, hits["n_words"].to_numpy()
    )
    matching_windows = (
        sliding_window_view(is_equal, scheme.window, axis=1).sum(axis=2)
        >= min_matches[:, None]
    )
    covered = np.zeros_like(is_equal)
    for offset in range(matching_windows.shape[1]):
        covered[:, offset : offset + scheme.window] |= matching_windows[:, [offset]]
    matched = is_equal & covered
    start = starts.min(axis=1, where=matched, initial=np.iinfo(np.int32).max)
    end = ends.max(axis=1, where=matched, initial=0)
    return (
        hits.select(["row_key", DOC_ID, "item_id", "shift"])
        .append_column("start", pa.array(start, pa.int64()))
        .append_column("end", pa.array(end, pa.int64()))
        .filter(matching_windows.any(axis=1))
    )
