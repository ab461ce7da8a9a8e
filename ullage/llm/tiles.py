"""Exact similarity comparison of unconnected documents within buckets of any size.

Related documents are packed into *tiles* of bounded size. Two tiles are sent to the same task if
they have documents in a common bucket that are not yet known to be connected. The task compares
them with a matrix product, so Spark only ever handles the document pairs that are edges.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ullage.llm.columns import DOC_ID
from ullage.llm.components import find_component_roots
from ullage.llm.groups import get_shuffle_partitions, with_group_totals
from ullage.llm.shingles import find_similar_sets
from ullage.llm.texts import Ragged, lengths_to_bounds
from ullage.operators.batches import Arrays, map_groups
from ullage.sources.workspace import ScratchSpace

# A document's weight is its shingle count plus this overhead, which also limits documents per tile.
_DOCUMENT_WEIGHT = 256
_TILE_WEIGHTS = (2**15, 2**18)


def find_edges_in_buckets(
    buckets: DataFrame,
    shingle_sets: DataFrame,
    assignments: DataFrame,
    percent: int,
    workspace: ScratchSpace,
    *,
    every_pair: bool,
) -> DataFrame:
    """Return ``(left_id, right_id, similarity)`` edges between component roots.

    With ``every_pair``, all edges are returned; otherwise only enough to connect the components.

    ``buckets`` has one row per ``bucket`` and ``doc_id``, with the ``size`` of the shingle set.
    ``shingle_sets`` has each document's ``shingles``. ``assignments`` has its component ``root``
    and its ``family``, the group of documents that it should preferably share a tile with.
    """
    buckets = workspace.table(
        _filter_unresolved_buckets(buckets, workspace.table(assignments, "placed")),
        "unsettled",
    )
    documents = buckets.select(DOC_ID, "root", "family").distinct()
    shingle_sets = workspace.table(
        documents.join(shingle_sets.select(DOC_ID, "shingles"), DOC_ID),
        "unsettled-sets",
    )
    tiles = _assign_tiles(
        _compute_weights_and_size_bounds(shingle_sets, percent), workspace
    )
    pair_sides = open_tile_pairs(buckets, tiles, workspace).select(
        F.xxhash64("tiles").alias("meeting"),
        F.posexplode("tiles").alias("side", "tile"),
    )
    members = tiles.join(shingle_sets.select(DOC_ID, "shingles").hint("merge"), DOC_ID)
    pair_members = pair_sides.join(members.hint("merge"), "tile").select(
        "meeting", "side", "root", "shingles"
    )

    def compare_tile_pairs(columns: Arrays, bounds: np.ndarray) -> Arrays:
        tile_pairs = (
            {name: values[start:end] for name, values in columns.items()}
            for start, end in zip(bounds[:-1], bounds[1:])
        )
        edges = [
            _compare_tile_pair(tile_pair, percent, every_pair)
            for tile_pair in tile_pairs
        ]
        return dict(
            zip(("left_id", "right_id", "similarity"), map(np.concatenate, zip(*edges)))
        )

    schema = "left_id bigint, right_id bigint, similarity double"
    return map_groups(pair_members, ["meeting"], ["side"], compare_tile_pairs, schema)


def open_tile_pairs(
    buckets: DataFrame, tiles: DataFrame, workspace: ScratchSpace
) -> DataFrame:
    """Return the tile pairs to compare, including single tiles to compare with themselves.

    A document is pruned from a bucket if even the smallest set there exceeds its size bound
    (``reach``). Buckets with the same tiles and per-tile roots are deduplicated. Tiles whose
    documents in a bucket all have that bucket's most common root are not paired with each other.
    """
    bucket_window = Window.partitionBy("bucket")
    bucket_tiles = (
        buckets.join(tiles.drop("root"), DOC_ID)
        .where("reach IS NULL OR reach >= smallest")
        .groupBy("bucket", "tile")
        .agg(F.when(F.min("root") == F.max("root"), F.min("root")).alias("root"))
        .select(
            F.bit_xor(F.xxhash64("tile", "root")).over(bucket_window).alias("bucket"),
            F.mode("root", deterministic=True).over(bucket_window).alias("main"),
            "tile",
            "root",
        )
    )
    bucket_tiles = workspace.table(bucket_tiles.distinct(), "cells")
    minority_tiles = bucket_tiles.where(
        F.isnull("root") | (F.col("root") != F.col("main"))
    )
    return (
        minority_tiles.alias("stray")
        .join(bucket_tiles.alias("other"), "bucket")
        .where(F.coalesce(F.col("stray.root") != F.col("other.root"), F.lit(True)))
        .select(
            F.sort_array(F.array_distinct(F.array("stray.tile", "other.tile"))).alias(
                "tiles"
            )
        )
        .distinct()
    )


def _filter_unresolved_buckets(buckets: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple roots, with each bucket's ``smallest`` set size."""
    members = buckets.select("bucket", DOC_ID, "size").join(assignments, DOC_ID)
    aggregates = {
        "smallest": (F.min, "size"),
        "lowest": (F.min, "root"),
        "highest": (F.max, "root"),
    }
    unresolved = with_group_totals(members, ["bucket"], DOC_ID, **aggregates).where(
        "lowest != highest"
    )
    return unresolved.select("bucket", "smallest", *assignments.columns)


def _compute_weights_and_size_bounds(
    shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Compute each document's ``weight`` and ``reach``, the maximum size of a set it could match.

    A shingle that occurs in only one set cannot be part of an intersection. This prunes the many
    pages that share a template but differ in content, without comparing them. ``reach`` is null
    for an ID with multiple texts.
    """
    singleton_shingles = (
        shingle_sets.select(DOC_ID, F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min(DOC_ID).alias(DOC_ID), F.count("*").alias("holders"))
        .where("holders = 1")
    )
    size = F.sum("size")
    max_match_size = (
        F.floor((size - F.count("holders")) * (100 + percent) / percent) - size
    )
    return (
        shingle_sets.select(DOC_ID, "root", "family", F.size("shingles").alias("size"))
        .unionByName(singleton_shingles, allowMissingColumns=True)
        .groupBy(DOC_ID)
        .agg(
            *(F.max(name).alias(name) for name in ("root", "family")),
            (size + _DOCUMENT_WEIGHT).alias("weight"),
            F.when(F.count("size") == 1, max_match_size).alias("reach"),
        )
    )


def _assign_tiles(documents: DataFrame, workspace: ScratchSpace) -> DataFrame:
    """Hash-partition each family into tiles, targeting the clamped mean weight per shuffle partition."""
    documents, totals = workspace.measured(
        documents, "families", weight=F.sum("weight")
    )
    weight_per_partition = totals["weight"] // get_shuffle_partitions(
        documents.sparkSession
    )
    num_tiles = F.ceil(
        F.col("family_weight") / int(np.clip(weight_per_partition, *_TILE_WEIGHTS))
    )
    tile = F.xxhash64("family", F.pmod(F.xxhash64(DOC_ID), num_tiles)).alias("tile")
    weighted_docs = with_group_totals(
        documents, ["family"], DOC_ID, family_weight=(F.sum, "weight")
    )
    return workspace.table(weighted_docs.select(DOC_ID, "root", "reach", tile), "tiles")


def _compare_tile_pair(
    tile_pair: Arrays, percent: int, every_pair: bool
) -> tuple[np.ndarray, ...]:
    """Find the edges between two tiles, or within one tile if the pair has a single side."""
    left, right = (
        np.flatnonzero(tile_pair["side"] == side) for side in (0, tile_pair["side"][-1])
    )
    left_sets, right_sets = (
        Ragged(
            np.concatenate(shingle_sets),
            lengths_to_bounds([len(shingles) for shingles in shingle_sets]),
        )
        for shingle_sets in (tile_pair["shingles"][left], tile_pair["shingles"][right])
    )
    left_indices, right_indices, similarity = find_similar_sets(
        left_sets, right_sets, percent
    )
    src = left[left_indices]
    dst = right[right_indices]
    if not every_pair:
        src = find_component_roots(len(tile_pair["root"]), src, dst)
        dst = np.arange(len(src))
        similarity = np.full(len(src), np.nan)
    roots = np.sort([tile_pair["root"][src], tile_pair["root"][dst]], axis=0)
    mask = (src < dst) & (roots[0] != roots[1])
    return roots[0][mask], roots[1][mask], similarity[mask]
