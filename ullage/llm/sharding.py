"""Partition documents into shards of roughly equal byte size, clustered by metadata.

Shards are the leaves of a k-d tree over columns such as language, source and size, so a reader
filtering on one language or source can skip the shards that do not contain it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ullage.llm.columns import (
    DOC_ID,
    TEXT,
    pack_passthrough,
    quoted,
    unpack_passthrough,
)
from ullage.llm.groups import get_shuffle_partitions, exclusive_running_sum
from ullage.llm.kd_tree import QUANTIZATION_STEPS, build_tree
from ullage.operators.joins import attach
from ullage.sources.workspace import materialize, scratch

ROW_OVERHEAD_BYTES = 16

_BAND_BYTES = 2**26


def assign_shards(
    docs: DataFrame,
    num_shards: int | None = None,
    target_bytes: int = 2**30,
    dimensions: Sequence[str] = ("lang", "source", "size"),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard``, and a contiguous zero-based ``slot`` within the shard.

    ``size`` is the UTF-8 byte length of the full ``text`` (0 if null) plus 16. If ``num_shards``
    is omitted, it is derived from ``target_bytes`` per shard. Numeric ``dimensions`` are split on
    a logarithmic scale and others in hash order; null is treated as a distinct value.

    Duplicate texts share a shard unless they exceed a quarter of its size, in which case they are
    split by id. A shard deviates from its target size by at most about one such group or document.
    A document larger than the target size takes up one shard, and the remaining data is balanced
    across the others. Slots are ordered by a hash of the row, not by input order. Rows with the
    same text and id (including null ids) always share a shard, each with its own slot. Columns in
    ``keep`` (default: all) pass through unless their names collide with the three new columns.
    """
    size = (F.zeroifnull(F.octet_length(TEXT)).cast("long") + ROW_OVERHEAD_BYTES).alias(
        "weight"
    )
    axes = {
        f"axis_{index}": _coordinate(docs, name, size)
        for index, name in enumerate(dimensions)
    }
    metadata_cols = [
        size,
        F.xxhash64(TEXT).alias("text_hash"),
        F.xxhash64(TEXT, DOC_ID).alias("row_hash"),
        *(value.alias(name) for name, value in axes.items()),
    ]
    with scratch(docs.sparkSession, "sharding") as workspace:
        range_aggs = {f"min_{name}": F.min(name) for name in axes}
        range_aggs |= {f"max_{name}": F.max(name) for name in [*axes, "weight"]}
        metadata, stats = workspace.measured(
            docs.select(metadata_cols), "rows", bytes=F.sum("weight"), **range_aggs
        )
        num_shards = num_shards or max(math.ceil(stats["bytes"] / target_bytes), 1)
        shard_bytes = _compute_shard_bytes(metadata, stats, num_shards)
        duplicate_groups = materialize(
            _group_duplicate_texts(metadata, list(axes), shard_bytes / 4), "equal-texts"
        )
        min_bands = math.ceil(
            4 * get_shuffle_partitions(docs.sparkSession) / num_shards
        )
        band = F.pmod(
            "row_hash", F.lit(max(math.ceil(shard_bytes / _BAND_BYTES), min_bands))
        )

        def add_point_columns(df: DataFrame) -> DataFrame:
            is_grouped = F.isnotnull("group_bytes")
            coordinates = (
                _quantize_coordinate(F.coalesce(f"group_{axis}", axis), stats, axis)
                for axis in axes
            )
            return attach(df, duplicate_groups, ["text_hash"]).withColumns(
                {
                    "point": F.array(*coordinates),
                    "tie": F.when(is_grouped, F.col("text_hash")).otherwise(
                        F.col("row_hash")
                    ),
                    "band": band,
                }
            )

        capped_weight = F.least("weight", F.lit(shard_bytes)).alias("weight")
        points = add_point_columns(metadata).select(
            "point", "tie", capped_weight, "band"
        )
        points, point_stats = workspace.measured(
            points, "points", weight=F.sum("weight")
        )
        tree = build_tree(points, point_stats["weight"], num_shards)
        band_offsets = materialize(
            _compute_band_offsets(tree.with_leaf(points, "shard")), "shard-bands"
        )

    sharded_docs = tree.with_leaf(
        add_point_columns(docs.select(pack_passthrough(docs, keep), *metadata_cols)),
        "shard",
    )
    docs_with_slots = (
        sharded_docs.withColumn(
            "in_band", exclusive_running_sum(F.lit(1), ["shard", "band"], ["row_hash"])
        )
        .join(band_offsets, ["shard", "band"], "left")
        .withColumns(
            {"size": F.col("weight"), "slot": F.col("first_slot") + F.col("in_band")}
        )
    )
    return unpack_passthrough(docs_with_slots, ["size", "shard", "slot"])


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as one Parquet file per shard, in slot order."""
    sorted_docs = sharded_docs.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _compute_shard_bytes(metadata: DataFrame, stats: dict, num_shards: int) -> int:
    """Return the target bytes per shard after reserving a shard for each oversized document."""
    remaining_bytes = stats["bytes"]
    if stats["max_weight"] * num_shards > remaining_bytes:
        for (weight,) in (
            metadata.select("weight").orderBy(F.desc("weight")).take(num_shards - 1)
        ):
            if weight * num_shards > remaining_bytes:
                remaining_bytes = remaining_bytes - weight
                num_shards = num_shards - 1
    return max(math.ceil(remaining_bytes / num_shards), 1)


def _coordinate(docs: DataFrame, dimension: str, size: Column) -> Column:
    """Map each value of a dimension to a finite numeric coordinate."""
    if dimension == "size":
        return F.asinh(size)
    if not isinstance(docs.schema[dimension].dataType, NumericType):
        return F.xxhash64(quoted(dimension)).cast("double")
    scaled = F.asinh(quoted(dimension))
    return F.when(F.abs(scaled) < math.inf, scaled).otherwise(0.0)


def _quantize_coordinate(value: Column, stats: dict, axis: str) -> Column:
    """Min-max scale and quantize a coordinate so all dimensions have the same range at the root."""
    low = stats[f"min_{axis}"]
    high = stats[f"max_{axis}"]
    return F.rint((value - low) / (high - low or 1) * (QUANTIZATION_STEPS - 1)).cast(
        "int"
    )


def _group_duplicate_texts(
    metadata: DataFrame, axes: Sequence[str], max_bytes: float
) -> DataFrame:
    """Return a representative point for each group of duplicate texts within ``max_bytes``."""
    groups = metadata.groupBy("text_hash").agg(
        F.count("*").alias("copies"),
        F.sum("weight").alias("group_bytes"),
        F.min(F.struct(*axes)).alias("first"),
    )
    return groups.where(
        (F.col("copies") > 1) & (F.col("group_bytes") <= max_bytes)
    ).select(
        "text_hash",
        "group_bytes",
        *(F.col("first")[axis].alias(f"group_{axis}") for axis in axes),
    )


def _compute_band_offsets(sharded_points: DataFrame) -> DataFrame:
    """Return the first slot of each band, so a shard's bands can be numbered in parallel tasks."""
    counts = sharded_points.groupBy("shard", "band").count()
    offset = exclusive_running_sum("count", ["shard"], ["band"])
    return counts.select("shard", "band", offset.alias("first_slot"))
