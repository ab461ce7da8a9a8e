"""Split a dense day at points where a sequential calculation is guaranteed to reset its state.

Some calculations have no fixed-size state to carry between slices, but do have points whose result
is determined by their slice alone. Regrouping the day at one such point per slice gives segments
that can be computed independently and exactly. A slice without one merges into the previous segment.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ullage.operators.slicing import SLICE, SliceConfig
from ullage.schema import DATE_COL, TANK_COL, TIME_COL


def regroup_at_splits(
    points: DataFrame, slicing: SliceConfig, splits: DataFrame
) -> DataFrame:
    """Replace each point's slice ID with its segment ID and join its slice's split columns.

    ``splits`` has one row per slice. Its ``cut_time`` is the start of a new segment, or null.
    """
    day_window = Window.partitionBy(TANK_COL, DATE_COL).orderBy(SLICE)
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    last_split_slice = F.max(F.when(F.col("cut_time").isNotNull(), F.col(SLICE))).over(
        preceding_window
    )
    segment_lookup = splits.withColumn(
        "_open_piece", F.coalesce(last_split_slice, F.lit(-1))
    )
    segment_id = F.when(F.col(TIME_COL) >= F.col("cut_time"), F.col(SLICE)).otherwise(
        F.col("_open_piece")
    )
    return (
        points.join(segment_lookup, slicing.keys)
        .withColumn(SLICE, segment_id)
        .drop("_open_piece")
    )
