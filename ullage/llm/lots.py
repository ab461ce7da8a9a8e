"""Pack many small entries, such as one per word of a corpus, into array columns for shuffling.

The overhead of a Spark row is several times the cost of a hash and an id. Each task therefore sorts
its entries into hash partitions and emits one row of array columns per partition. Spark then groups
the rows by hash partition, so the next step gets all of a partition's entries in a few flat arrays.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from ullage.llm.groups import get_shuffle_partitions
from ullage.llm.texts import Ragged, lengths_to_bounds, split_into_runs

HASH_PARTITION = "lot"
ENTRIES_PER_PARTITION = 2**20


def count_hash_partitions(spark: SparkSession, num_entries: int) -> int:
    """Return the number of hash partitions needed for small partitions and full parallelism."""
    return max(
        math.ceil(num_entries / ENTRIES_PER_PARTITION), get_shuffle_partitions(spark)
    )


def assign_hash_partitions(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Map each hash to a partition id using its high bits."""
    return (((hashes >> 32) * np.uint64(num_partitions)) >> 32).astype(
        np.min_scalar_type(num_partitions)
    )


def pack_by_partition(
    partition_ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row per non-empty partition, preserving their order within each."""
    order = np.argsort(partition_ids, kind="stable")
    runs = split_into_runs(partition_ids[order])
    arrays = {
        name: runs.with_values(values[order]).to_arrow()
        for name, values in columns.items()
    }
    return pa.record_batch(
        {HASH_PARTITION: runs.values[runs.bounds[:-1]].astype(np.int32), **arrays}
    )


def entries(batch: pa.Table | pa.RecordBatch, column: str) -> Ragged:
    """Return an Arrow list column as a ragged array."""
    lengths = pc.list_value_length(batch[column]).to_numpy()
    return Ragged(pc.list_flatten(batch[column]).to_numpy(), lengths_to_bounds(lengths))
