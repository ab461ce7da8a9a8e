"""Size shuffles by row count, so that larger inputs produce more tasks rather than larger ones.

A session's shuffle partition count is fixed, and adaptive query execution coalesces partitions by
compressed size. A reading compresses to about 15 bytes, but takes several hundred in a task that
groups and sorts it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.ullage.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000


def estimate_partition_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count for ``row_count`` rows, or None if they fit in a single task."""
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    if row_count <= rows_per_task:
        return None
    return max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )


def shuffle_by(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by ``keys`` into exactly ``num_partitions``, or let Spark choose if it is None."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )
