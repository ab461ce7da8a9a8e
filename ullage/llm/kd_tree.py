"""A k-d tree with equal-weight leaves, built level by level from distributed histograms.

Each row has a ``weight``, a ``point`` of coordinates from 0 to ``QUANTIZATION_STEPS - 1``, and a
``tie`` hash that breaks ties between equal coordinates. This allows a split within a value that
most points share. Only partial sums are sorted or shuffled, and only histograms are collected.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ullage.llm.columns import array_literal

QUANTIZATION_STEPS = 2**12

_TIE_BITS = 50
_MAX_HISTOGRAM_CELLS = 2**18

# The median search stops when its range holds one point or at most this fraction of a leaf's weight.
_TOLERANCE = 0.002


@dataclass(frozen=True)
class TreeLevel:
    """The split dimension and the left child's maximum key for each node at one depth."""

    dimensions: list[int]
    cuts: list[int]


@dataclass(frozen=True)
class KdTree:
    """A k-d tree in which node ``i`` has children ``2i`` and ``2i + 1`` on the next level."""

    levels: list[TreeLevel]
    leaf_numbers: list[int]

    def with_leaf(self, points: DataFrame, output_column: str) -> DataFrame:
        """Add the number of the leaf that each point falls into."""
        leaf = _lookup_by_node(self.leaf_numbers, "int")
        return (
            _with_node(points, self.levels).withColumn(output_column, leaf).drop("node")
        )


def build_tree(points: DataFrame, total_weight: int, num_leaves: int) -> KdTree:
    """Split every node along its widest dimension until each has the weight of one leaf.

    A node is split at its weighted median or, if it needs an odd number of leaves, at the adjacent
    quantile. Splits target cumulative fractions of the total weight, so errors do not accumulate.
    """
    leaf_weight = total_weight / num_leaves
    levels = []
    first_leaf = np.array([0])
    leaf_counts = np.array([num_leaves])
    preceding_weights = np.array([0])
    while leaf_counts.max() > 1:
        nodes = _with_node(points, levels)
        left_counts = (leaf_counts + 1) // 2
        target_weights = np.where(
            leaf_counts > 1,
            (first_leaf + left_counts) * leaf_weight - preceding_weights,
            np.inf,
        )
        level, left_weights = _split_level(
            nodes, target_weights, _TOLERANCE * leaf_weight
        )
        levels.append(level)
        first_leaf = _interleave(
            first_leaf, np.minimum(first_leaf + left_counts, num_leaves - 1)
        )
        leaf_counts = _interleave(left_counts, leaf_counts - left_counts)
        preceding_weights = _interleave(
            preceding_weights, preceding_weights + left_weights
        )
    return KdTree(levels, first_leaf.tolist())


def _split_level(
    nodes: DataFrame, target_weights: np.ndarray, tolerance: float
) -> tuple[TreeLevel, np.ndarray]:
    """Return the splits whose left-child weights best match ``target_weights``, and those weights.

    Each pass narrows a node's key range to the histogram bin where its target weight is reached.
    """
    dimensions, low, high, range_weight = _find_widest_ranges(
        nodes, len(target_weights)
    )
    weight_below = np.zeros(len(target_weights), np.int64)
    while (
        (low < high) & (range_weight > tolerance) & np.isfinite(target_weights)
    ).any():
        for node, bins in _compute_histograms(nodes, dimensions, low, high).groupby(
            "node"
        ):
            cumulative_weights = weight_below[node] + bins["weight"].cumsum().to_numpy()
            bin_index = min(
                np.searchsorted(cumulative_weights, target_weights[node]), len(bins) - 1
            )
            low[node], high[node], range_weight[node] = (
                bins[name].iloc[bin_index] for name in ("low", "high", "weight")
            )
            weight_below[node] = cumulative_weights[bin_index] - range_weight[node]
    goes_left = 2 * (target_weights - weight_below) >= range_weight
    split_keys = np.where(goes_left, high, low - 1)
    return (
        TreeLevel(dimensions.tolist(), split_keys.tolist()),
        weight_below + range_weight * goes_left,
    )


def _find_widest_ranges(nodes: DataFrame, num_nodes: int) -> np.ndarray:
    """Return each node's widest dimension, its min and max key in that dimension, and its weight."""
    extents = (
        nodes.select("node", "weight", F.posexplode("point").alias("dimension", "step"))
        .groupBy("node", "dimension")
        .agg(*_range_and_weight_aggs("step"))
        .collect()
    )
    ranges = np.zeros((num_nodes, 4), np.int64)
    for row in sorted(extents, key=lambda row: (row.high - row.low, -row.dimension)):
        key_range = row.low << _TIE_BITS, ((row.high + 1) << _TIE_BITS) - 1
        ranges[row.node] = row.dimension, *key_range, row.weight
    return ranges.T


def _compute_histograms(
    nodes: DataFrame, dimensions: np.ndarray, low: np.ndarray, high: np.ndarray
):
    """Return the weight and min/max key per equal-width bin of each node's range, sorted by bin."""
    num_bins = int(np.clip(_MAX_HISTOGRAM_CELLS // len(low), 4, QUANTIZATION_STEPS))
    with_ranges = nodes.select(
        "node",
        "weight",
        _split_key(dimensions.tolist()).alias("key"),
        _lookup_by_node(low.tolist(), "bigint").alias("low"),
        _lookup_by_node(high.tolist(), "bigint").alias("high"),
    ).withColumn("width", F.expr(f"(high - low) div {num_bins} + 1"))
    bin_index = F.when(
        F.expr("key BETWEEN low AND high"), F.expr("(key - low) div width")
    )
    histograms = with_ranges.groupBy("node", bin_index.alias("bin")).agg(
        *_range_and_weight_aggs("key")
    )
    # Filter in pandas: Spark's predicate pushdown would repeat each level's expression many times.
    return histograms.toArrow().to_pandas().dropna().sort_values("bin")


def _range_and_weight_aggs(column: str) -> list[Column]:
    return [
        F.min(column).alias("low"),
        F.max(column).alias("high"),
        F.sum("weight").alias("weight"),
    ]


def _with_node(points: DataFrame, levels: list[TreeLevel]) -> DataFrame:
    nodes = points.withColumn("node", F.lit(0))
    for level in levels:
        goes_right = _split_key(level.dimensions) > _lookup_by_node(
            level.cuts, "bigint"
        )
        nodes = nodes.withColumn("node", 2 * F.col("node") + goes_right.cast("int"))
    return nodes


def _split_key(dimensions: list[int]) -> Column:
    coordinate = F.col("point")[_lookup_by_node(dimensions, "int")].cast("long")
    return F.shiftleft(coordinate, _TIE_BITS) + F.shiftrightunsigned(
        "tie", 64 - _TIE_BITS
    )


def _lookup_by_node(values: list[int], element_type: str) -> Column:
    return array_literal(values, element_type)[F.col("node")]


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.stack([even, odd], axis=1).ravel()
