"""Bucket documents that share a PartEnum signature, without enumerating pairs.

There is roughly one signature per word, and most occur in only one document. Signatures are packed
by hash partition and shuffled by value to find the shared ones, which are then shuffled by document
to prune those that are not needed. Only the low 32 bits are shuffled; the high bits select the
partition. A hash collision adds a candidate for exact comparison but never causes a false negative.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ullage.llm.columns import DOC_ID, TEXT
from ullage.llm.lots import (
    HASH_PARTITION,
    count_hash_partitions,
    pack_by_partition,
    entries,
    assign_hash_partitions,
)
from ullage.llm.partenum import PartEnum
from ullage.llm.shingles import build_shingle_sets
from ullage.llm.texts import mix64, split_into_runs, slice_batches

# Signatures that reach the threshold in a sample of this size are salted across all partitions.
SIGNATURE_SAMPLE_SIZE = 2**20
HOT_SIGNATURE_THRESHOLD = 8

_SHUFFLE_BATCH_BYTES = 2**22


def build_signature_buckets(
    docs: DataFrame,
    sizes: DataFrame,
    total_shingles: int,
    scheme: PartEnum,
    shingle_size: int,
) -> DataFrame:
    """Return ``(bucket, doc_id, distance, size)`` rows where every similar pair shares a bucket.

    ``sizes`` holds ``n_shingles`` per ``doc_id``, and ``total_shingles`` is their approximate sum.
    Signatures shared by the same documents collapse into one bucket, so a near-duplicate pair
    produces two rows instead of hundreds. A smaller ``distance`` means the document is more
    representative of its bucket.
    """
    spark = docs.sparkSession
    expected_signatures = int(total_shingles * scheme.signatures_per_element())
    num_partitions = count_hash_partitions(spark, expected_signatures)
    hot_signatures = spark.sparkContext.broadcast(
        _estimate_hot_signatures(docs, expected_signatures, scheme, shingle_size)
    )

    def partition_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SHUFFLE_BATCH_BYTES):
            signatures, doc_ids = _compute_signatures(batch, scheme, shingle_size)
            keys = signatures.astype(np.int32)
            is_hot = hot_signatures.value.index.get_indexer(keys) >= 0
            signatures[is_hot] = mix64(doc_ids[is_hot])
            yield pack_by_partition(
                assign_hash_partitions(signatures, num_partitions),
                key=keys,
                owner=doc_ids,
            )

    def filter_shared_signatures(partition: pa.Table) -> pa.Table:
        keys, doc_ids, buckets = _find_shared_keys(partition, hot_signatures.value)
        return pa.table(
            pack_by_partition(
                assign_hash_partitions(mix64(doc_ids), num_partitions),
                key=keys,
                owner=doc_ids,
                bucket=buckets,
            )
        )

    def partition_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch[DOC_ID].to_numpy()
            set_sizes = batch["n_shingles"].to_numpy()
            yield pack_by_partition(
                assign_hash_partitions(mix64(doc_ids), num_partitions),
                owner=doc_ids,
                size=set_sizes,
            )

    signature_schema = f"{HASH_PARTITION} int, key array<int>, owner array<bigint>"
    shared_signatures = (
        docs.mapInArrow(partition_signatures, signature_schema)
        .groupBy(HASH_PARTITION)
        .applyInArrow(
            filter_shared_signatures, f"{signature_schema}, bucket array<bigint>"
        )
    )
    partitioned_sizes = sizes.mapInArrow(
        partition_sizes,
        f"{HASH_PARTITION} int, owner array<bigint>, size array<bigint>",
    )
    return (
        shared_signatures.groupBy(HASH_PARTITION)
        .cogroup(partitioned_sizes.groupBy(HASH_PARTITION))
        .applyInArrow(
            lambda signature_rows, size_rows: _select_required_buckets(
                signature_rows, size_rows, scheme
            ),
            f"bucket bigint, {DOC_ID} bigint, distance bigint, size bigint",
        )
    )


def _compute_signatures(
    batch: pa.RecordBatch, scheme: PartEnum, shingle_size: int
) -> list[np.ndarray]:
    """Return parallel arrays of signatures and their document ids for a batch."""
    results = []
    for chunk in slice_batches([batch]):
        signatures, row_indices = scheme.sign(
            build_shingle_sets(chunk[TEXT], shingle_size)
        )
        results.append((signatures, chunk[DOC_ID].to_numpy()[row_indices]))
    return [np.concatenate(column) for column in zip(*results)]


def _estimate_hot_signatures(
    docs: DataFrame, expected_signatures: int, scheme: PartEnum, shingle_size: int
) -> pd.Series:
    """Estimate the document frequency of each hot signature from a bounded sample.

    The estimates affect only how signatures are partitioned and ranked, never the final result.
    """
    sample_modulus = max(expected_signatures // SIGNATURE_SAMPLE_SIZE, 1)

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {
                    "key": _compute_signatures(batch, scheme, shingle_size)[0].astype(
                        np.int32
                    )
                }
            )

    hot_counts = (
        docs.where(F.pmod(F.xxhash64(DOC_ID), F.lit(sample_modulus)) == 0)
        .mapInArrow(compute_keys, "key int")
        .groupBy("key")
        .count()
        .where(F.col("count") >= HOT_SIGNATURE_THRESHOLD)
        .orderBy(F.desc("count"), "key")
        .limit(SIGNATURE_SAMPLE_SIZE // HOT_SIGNATURE_THRESHOLD)
        .toArrow()
    )
    return pd.Series(
        hot_counts["count"].to_numpy() * sample_modulus, hot_counts["key"].to_numpy()
    )


def _find_shared_keys(
    partition: pa.Table, hot_signatures: pd.Series
) -> tuple[np.ndarray, ...]:
    """Return the key, document id and bucket of each entry in a partition whose key is shared.

    A bucket id holds the log-scaled member count in its high bits and a hash of the members in its
    low bits, so rare signatures sort first. Each hot signature gets its own bucket because its
    members are salted across partitions.
    """
    keys = entries(partition, "key").values
    doc_ids = entries(partition, "owner").values
    indexed_keys = np.sort((keys.astype(np.int64) << 32) + np.arange(len(keys)))
    runs = split_into_runs((indexed_keys >> 32).astype(np.int32))
    doc_ids = doc_ids[indexed_keys & 0xFFFFFFFF]
    unique_keys = runs.values[runs.bounds[:-1]]
    member_counts = runs.lengths()
    bucket_hashes = runs.sums(mix64(doc_ids), np.uint64)

    hot_indices = hot_signatures.index.get_indexer(unique_keys)
    is_hot = hot_indices >= 0
    member_counts[is_hot] = hot_signatures.to_numpy()[hot_indices[is_hot]]
    bucket_hashes[is_hot] = mix64(unique_keys[is_hot])

    is_shared = member_counts > 1
    log_counts = (4 * np.log2(member_counts[is_shared])).astype(np.int64)
    buckets = (log_counts << 55) + (bucket_hashes[is_shared] >> 9).view(np.int64)
    entry_mask = np.repeat(is_shared, runs.lengths())
    return (
        runs.values[entry_mask],
        doc_ids[entry_mask],
        np.repeat(buckets, runs.lengths()[is_shared]),
    )


def _select_required_buckets(
    signature_rows: pa.Table, size_rows: pa.Table, scheme: PartEnum
) -> pa.Table:
    """Return the bucket memberships that must be retained for the documents in a partition."""
    keys, doc_ids, buckets = (
        entries(signature_rows, name).values for name in ("key", "owner", "bucket")
    )
    sizes = pd.DataFrame(
        {name: entries(size_rows, name).values for name in ("owner", "size")}
    )
    # If an id has texts of different sizes, its entries are evaluated once per size.
    entry_sets = pd.DataFrame({"owner": doc_ids}).reset_index(names="entry")
    entry_sets = entry_sets.merge(
        sizes.drop_duplicates().reset_index(names="set"), on="owner"
    )
    entry_indices, set_ids, set_sizes = (
        entry_sets[name].to_numpy() for name in ("entry", "set", "size")
    )
    required, distances = scheme.needed(
        set_ids, set_sizes, keys[entry_indices], buckets[entry_indices]
    )
    memberships = pa.table(
        {
            "bucket": buckets[entry_indices[required]],
            DOC_ID: doc_ids[entry_indices[required]],
            "distance": distances,
            "size": set_sizes[required],
        }
    )
    grouped = memberships.group_by(["bucket", DOC_ID], use_threads=False)
    deduplicated = grouped.aggregate([("distance", "min"), ("size", "min")])
    return deduplicated.rename_columns(memberships.column_names)
