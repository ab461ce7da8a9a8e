"""An exact Jaccard self-join on word shingles, using PartEnum signatures to generate candidates.

1. Documents with identical shingle sets are deduplicated to one *representative*.
2. Representatives are bucketed by signature, and similar ones always share a bucket.
3. Each is compared with the *hubs* (most typical members) of its smallest and largest buckets.
   This connects a large cluster of direct or transitive near-duplicates in linear time.
4. A bucket's remaining unconnected pairs are compared in bounded-size tiles across executors.

Bucket sizes are not capped, so no match is lost. Shingles are compared by their 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ullage.llm.columns import (
    DOC_ID,
    TEXT,
    pack_passthrough,
    unpack_passthrough,
    valid_utf8_text,
)
from ullage.llm.components import connected_components
from ullage.llm.groups import with_group_totals
from ullage.llm.partenum import PartEnum
from ullage.llm.shingles import build_shingle_sets
from ullage.llm.signature_buckets import build_signature_buckets
from ullage.llm.text_joins import join_to_texts
from ullage.llm.texts import map_texts, mix64
from ullage.llm.tiles import find_edges_in_buckets
from ullage.sources.workspace import ScratchSpace, materialize, scratch


def find_near_duplicate_groups(
    docs: DataFrame, scheme: PartEnum = PartEnum(), shingle_size: int = 5
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for each ``(doc_id, text)`` row.

    Two documents match if the Jaccard similarity of their ``shingle_size``-word shingle sets is at
    least ``scheme.percent``, and ``component_id`` is the smallest id in the connected component.
    Texts are not truncated. Texts that are null or have no words never match, even each other.
    Rows sharing an id count as one document that can match on any of its texts; all rows are kept.
    A row with a null id matches nothing and has no component. Other columns are ignored.
    """
    with scratch(docs.sparkSession, "jaccard-join") as workspace:
        membership, buckets, shingle_sets = _find_candidates(
            docs, scheme, shingle_size, workspace
        )
        hub_components = connected_components(
            _find_hub_edges(buckets, shingle_sets, scheme.percent), workspace
        )

        root = F.coalesce("root", DOC_ID)
        leader_root = F.coalesce("leader_root", "leader")
        assignments = (
            shingle_sets.join(
                hub_components.toDF("leader", "leader_root"), "leader", "left"
            )
            .join(hub_components.toDF(DOC_ID, "root"), DOC_ID, "left")
            .withColumn("family", F.xxhash64(leader_root, root == leader_root))
            .select(DOC_ID, root.alias("root"), "family")
        )
        edges = find_edges_in_buckets(
            buckets,
            shingle_sets,
            assignments,
            scheme.percent,
            workspace,
            every_pair=False,
        )

        duplicate_edges = membership.select(DOC_ID, "representative_id")
        roots = connected_components(
            edges.drop("similarity").union(hub_components).union(duplicate_edges),
            workspace,
        )
        groups = membership.join(roots.toDF(DOC_ID, "root"), DOC_ID, "left").select(
            DOC_ID, "n_shingles", F.coalesce("root", DOC_ID).alias("component_id")
        )
        return materialize(groups, "near-duplicates")


def similar_pairs(
    docs: DataFrame, scheme: PartEnum = PartEnum(), shingle_size: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and each document's representative.

    Returns ``(left_id, right_id, similarity)`` between representatives, the smaller id first, and
    ``(doc_id, n_shingles, representative_id)`` for each row. Edge cases are handled as in
    :func:`find_near_duplicate_groups`. Prefer that function for deduplication: the number of pairs
    is quadratic in the size of a cluster of distinct near-duplicates.
    """
    with scratch(docs.sparkSession, "jaccard-join") as workspace:
        membership, buckets, shingle_sets = _find_candidates(
            docs, scheme, shingle_size, workspace
        )
        assignments = shingle_sets.selectExpr(
            DOC_ID, f"{DOC_ID} AS root", "leader AS family"
        )
        edges = find_edges_in_buckets(
            buckets,
            shingle_sets,
            assignments,
            scheme.percent,
            workspace,
            every_pair=True,
        )
        pairs, membership = edges.distinct(), membership.drop("text_hash")
        return materialize(pairs, "similar-pairs"), materialize(
            membership, "equal-sets"
        )


def drop_near_duplicates(
    docs: DataFrame, scheme: PartEnum = PartEnum(), shingle_size: int = 5
) -> DataFrame:
    """Keep rows whose id is null or the smallest in their group, preserving all columns."""
    groups = find_near_duplicate_groups(docs, scheme, shingle_size)
    duplicate_ids = groups.where(F.col(DOC_ID) != F.col("component_id")).select(DOC_ID)
    keyed_docs = docs.select(pack_passthrough(docs, None), DOC_ID)
    return unpack_passthrough(
        join_to_texts(keyed_docs, duplicate_ids, [DOC_ID], "anti"), []
    )


def _find_candidates(
    docs: DataFrame, scheme: PartEnum, shingle_size: int, workspace: ScratchSpace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's representative, the multi-member buckets, and their members' shingle sets.

    A member's ``leader`` is the hub of its largest bucket, and ``closest`` is the hub of the
    smallest bucket in which it is not itself the hub.
    """
    texts = docs.select(F.col(DOC_ID).cast("long"), valid_utf8_text())
    texts = texts.withColumn("text_hash", F.xxhash64(TEXT))
    is_duplicate = F.col(DOC_ID) != F.col("representative_id")
    membership, totals = workspace.measured(
        _with_representatives(
            workspace.table(_compute_set_digests(texts, shingle_size), "digests")
        ),
        "membership",
        copies=F.count_if(is_duplicate),
        shingles=F.sum(F.when(~is_duplicate, F.col("n_shingles"))),
    )
    representatives = join_to_texts(
        texts.where(F.isnotnull(DOC_ID)),
        membership.where(is_duplicate).select(DOC_ID, "text_hash"),
        [DOC_ID, "text_hash"],
        "anti",
        fact_count=totals["copies"],
    ).drop("text_hash")

    set_sizes = membership.where(~is_duplicate).select(DOC_ID, "n_shingles")
    signature_buckets = build_signature_buckets(
        representatives, set_sizes, totals["shingles"], scheme, shingle_size
    )
    buckets = with_group_totals(
        workspace.table(signature_buckets, "signed"),
        ["bucket"],
        DOC_ID,
        members=(F.sum, F.lit(1)),
        hub=(F.min, F.struct("distance", DOC_ID)),
    )
    buckets = buckets.where("members > 1").withColumn("hub", F.col("hub")[DOC_ID])
    buckets = workspace.table(buckets, "buckets")

    by_size = F.struct("members", "bucket")
    is_not_hub = F.col("hub") != F.col(DOC_ID)
    hubs = buckets.groupBy(DOC_ID).agg(
        F.max_by("hub", by_size).alias("leader"),
        F.min_by("hub", F.when(is_not_hub, by_size)).alias("closest"),
    )
    hubs, hub_metrics = workspace.measured(hubs, "hubs")
    shingle_sets = map_texts(
        join_to_texts(
            representatives, hubs, [DOC_ID], "inner", fact_count=hub_metrics["rows"]
        ),
        lambda batch: {"shingles": build_shingle_sets(batch, shingle_size).to_arrow()},
        "shingles array<bigint>",
        hubs.columns,
    )
    # Force sort-merge joins: near-duplicates compress so well that file size understates the cost
    # of a broadcast.
    return membership, buckets, workspace.table(shingle_sets, "sets").hint("merge")


def _compute_set_digests(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Compute each row's shingle count and both halves of a 128-bit digest of its shingle set."""

    def compute_digests(batch: pa.Array) -> dict:
        shingle_sets = build_shingle_sets(batch, shingle_size)
        high, low = (
            shingle_sets.sums(terms.view(np.int64))
            for terms in (shingle_sets.values, mix64(shingle_sets.values))
        )
        return {"n_shingles": shingle_sets.lengths(), "high": high, "low": low}

    schema = "n_shingles bigint, high bigint, low bigint"
    return map_texts(texts, compute_digests, schema, [DOC_ID, "text_hash"])


def _with_representatives(digests: DataFrame) -> DataFrame:
    """Add ``representative_id``, the smallest id among rows with the same shingle set."""
    grouped = with_group_totals(digests, ["high", "low"], DOC_ID, first=(F.min, DOC_ID))
    can_match = F.isnotnull(DOC_ID) & (F.col("n_shingles") > 0)
    representative = F.when(can_match, F.col("first")).otherwise(F.col(DOC_ID))
    return grouped.withColumn("representative_id", representative).drop(
        "high", "low", "first"
    )


def _find_hub_edges(
    buckets: DataFrame, shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return the edges between documents and their two hubs that meet the similarity threshold.

    Each bucket's hub is also compared with its members' leaders, which connects clusters that have
    several leaders. Adaptive query execution splits the skewed join for a large cluster's hub.
    """
    candidate_pairs = (
        shingle_sets.select(
            DOC_ID, F.explode(F.array("leader", "closest")).alias("hub")
        )
        .union(buckets.join(shingle_sets, DOC_ID).select("hub", "leader"))
        .where(F.col(DOC_ID) != F.col("hub"))
        .distinct()
        .join(shingle_sets.select(DOC_ID, "shingles"), DOC_ID)
        .join(shingle_sets.selectExpr(f"{DOC_ID} AS hub", "shingles AS theirs"), "hub")
    )
    intersection_size = F.size(F.array_intersect("shingles", "theirs")).cast("long")
    size_sum = F.size("shingles").cast("long") + F.size("theirs")
    return candidate_pairs.where(
        intersection_size * (100 + threshold_percent) >= size_sum * threshold_percent
    ).select(DOC_ID, "hub")
