"""Apply a NumPy transform to batches of small, sorted groups.

``applyInPandas`` incurs one call and one Arrow stream per group, which dominates the runtime when
a group is a tank-day of a hundred rows. Here Spark groups and sorts, and the transform receives an
Arrow batch of complete groups along with their start offsets.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ullage.operators.tasks import shuffle_by

Arrays = dict[str, np.ndarray]
GroupTransform = Callable[[Arrays, np.ndarray], Arrays]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    transform: GroupTransform,
    schema: str,
    partitions: int | None = None,
) -> DataFrame:
    """Call ``transform(columns, bounds)`` on complete groups of ``keys``, each sorted by ``order``.

    Group ``i`` spans rows ``bounds[i]:bounds[i + 1]``. The transform returns an array for each
    field of ``schema``; NaN becomes null. Each group is held in memory, so ``keys`` must bound its
    size. No shuffle is added if ``df`` is already partitioned by ``keys`` into ``partitions``.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _align_batches_to_groups(batches, keys):
            yield _apply_group_transform(transform, table, keys, arrow_schema)

    return _in_groups(df, keys, order, partitions=partitions).mapInArrow(
        process_partition, spark_schema
    )


def thin_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    transform: GroupTransform,
    partitions: int | None = None,
) -> DataFrame:
    """Like :func:`map_groups`, for a filtering transform whose only state is the last retained row.

    That row is prepended to the next Arrow batch, so a group never has to fit in memory.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in filter(len, batches):
            filtered = _apply_group_transform(
                transform,
                pa.Table.from_batches([*carryover, batch]),
                keys,
                batch.schema,
            )
            yield filtered[:-1]
            carryover = [filtered[-1:]]
        yield from carryover

    return _in_groups(df, keys, order, partitions=partitions).mapInArrow(
        process_partition, df.schema
    )


def find_group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the total row count."""
    key_changed = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(keys[0])]])


def take_rows(columns: Arrays, rows: np.ndarray) -> Arrays:
    """Select ``rows``, given as indices or a boolean mask, from every column."""
    return {name: values[rows] for name, values in columns.items()}


def _in_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    partitions: int | None
) -> DataFrame:
    return shuffle_by(df, keys, partitions).sortWithinPartitions(*keys, *order)


def _apply_group_transform(
    transform: GroupTransform,
    table: pa.Table,
    keys: Sequence[str],
    arrow_schema: pa.Schema,
) -> pa.RecordBatch:
    columns = {name: table[name].to_numpy() for name in table.column_names}
    result = transform(columns, find_group_bounds(*(columns[key] for key in keys)))
    arrays = [_to_arrow(result[field.name], field.type) for field in arrow_schema]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _to_arrow(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Convert a NumPy array to Arrow; each row of a 2-D array becomes a list value."""
    if values.ndim == 2:
        return pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1]).cast(
            kind
        )
    return pa.array(values, kind, from_pandas=True)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Realign batch boundaries so that no group is split across batches."""
    pending = []
    for batch in filter(len, batches):
        last_start = find_group_bounds(
            *(batch[key].to_numpy(zero_copy_only=False) for key in keys)
        )[-2]
        is_same_group = (
            pending
            and pending[-1].select(keys)[:1] == batch.select(keys)[last_start:][:1]
        )
        if not is_same_group and (pending or last_start):
            yield pa.Table.from_batches([*pending, batch[:last_start]])
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield pa.Table.from_batches(pending)
