"""Compute ``lag`` and ``lead`` over a tank's full time series without moving it to a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ullage.operators.slicing import SliceConfig
from ullage.operators.tasks import shuffle_by
from ullage.schema import DATE_COL, TANK_COL, TIME_COL


def with_neighbours(
    points: DataFrame,
    slicing: SliceConfig,
    columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    reach: int = 1,
    order: Sequence[str] = (TIME_COL,),
    same_day: bool = False,
) -> DataFrame:
    """Add new window ``columns`` that lag or lead by at most ``reach`` rows in the tank's series.

    Interior rows are computed within their slice. Only the few boundary rows of each slice, plus
    the neighbouring rows they depend on, are shuffled to a window over the whole tank.
    """
    slice_window = slicing.window(*order)
    if same_day and not slicing.splits_days:
        return points.withColumns(columns(slice_window))

    def is_near_boundary(offset: int) -> Column:
        return (
            F.lag(TIME_COL, offset).over(slice_window).isNull()
            | F.lead(TIME_COL, offset).over(slice_window).isNull()
        )

    partition_keys = [TANK_COL, DATE_COL] if same_day else [TANK_COL]
    series_window = Window.partitionBy(*partition_keys).orderBy(*order)
    flags = {
        "_rim": is_near_boundary(reach),
        "_seen_from_rim": is_near_boundary(2 * reach),
    }
    interior_df = points.withColumns({**flags, **columns(slice_window)}).where(
        ~F.col("_rim")
    )
    boundary_df = shuffle_by(
        points.withColumns(flags).where("_seen_from_rim"),
        partition_keys,
        slicing.partitions,
    )
    return interior_df.unionByName(
        boundary_df.withColumns(columns(series_window)).where("_rim")
    ).drop(*flags)
