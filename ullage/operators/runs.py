"""Find maximal runs of consecutive points (gaps and islands) per slice, then merge across slices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ullage.functions.clock import add_seconds, time_bucket_index
from ullage.operators.slicing import ColumnAggregates, SliceConfig, build_agg_columns
from ullage.schema import TANK_COL, TIME_COL


def find_runs(
    points_df: DataFrame,
    slicing: SliceConfig,
    *,
    labels: Sequence[str],
    merges: ColumnAggregates,
    keep: Column | None = None,
) -> DataFrame:
    """Return one row per run of a tank's points with equal ``labels``, across days and gaps.

    Points are ordered by time, then by label. Each run has its labels, ``start_time``,
    ``end_time``, ``next_time`` (the time of the next point, null at the end of the series) and
    the aggregates in ``merges``. Only runs that satisfy ``keep`` are returned.

    Runs in the interior of a slice are already complete and are filtered there. Only the first
    and last run of each slice go through a window over the whole tank.
    """
    keep = F.lit(True) if keep is None else keep
    merge_kwargs = {"labels": labels, "merges": merges}

    spans_df = points_df.withColumns(
        {"start_time": F.col(TIME_COL), "end_time": F.col(TIME_COL)}
    )
    slice_runs_df = merge_spans(
        spans_df, slicing.keys, [TIME_COL, *labels], **merge_kwargs
    )

    is_boundary_run = (F.col("run_no") == 1) | F.col("next_time").isNull()
    candidates_df = slice_runs_df.where(is_boundary_run | keep).withColumn(
        "_lane", F.when(~is_boundary_run, F.struct(*slicing.keys[1:]))
    )
    runs_df = merge_spans(
        candidates_df,
        [TANK_COL, "_lane"],
        [*slicing.keys[1:], "run_no"],
        **merge_kwargs,
    )
    return runs_df.where(keep).select(
        TANK_COL, *labels, "start_time", "end_time", "next_time", *merges
    )


def build_gapless_spans(
    rows: DataFrame, max_gap_s: int, merges: ColumnAggregates
) -> DataFrame:
    """Aggregate a tank's rows into one span per time bucket of ``max_gap_s``, without sorting.

    A span cannot contain a gap longer than ``max_gap_s``, and the number of spans per tank is
    bounded by the number of buckets.
    """
    time_bounds = [
        F.min(TIME_COL).alias("start_time"),
        F.max(TIME_COL).alias("end_time"),
    ]
    buckets = rows.groupBy(
        TANK_COL, time_bucket_index(TIME_COL, max_gap_s).alias("_tick")
    )
    return buckets.agg(*time_bounds, *build_agg_columns(merges)).drop("_tick")


def merge_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    labels: Sequence[str] = (),
    max_gap_s: int | None = None,
    merges: ColumnAggregates,
) -> DataFrame:
    """Merge adjacent or overlapping spans within each group of ``keys`` into numbered runs.

    Each group is a single window partition, so the caller must ensure that groups are small.
    A span with a non-null ``next_time`` ends its run and is not merged with later spans.
    """
    if "next_time" not in spans_df.columns:
        spans_df = spans_df.withColumn("next_time", F.lit(None).cast("timestamp_ntz"))
    window = Window.partitionBy(*keys).orderBy(*order)
    prev_max_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )

    is_run_start = prev_max_end.isNull() | F.lag("next_time").over(window).isNotNull()
    for label in labels:
        is_run_start |= ~F.col(label).eqNullSafe(F.lag(label).over(window))
    if max_gap_s is not None:
        is_run_start |= F.col("start_time") > add_seconds(prev_max_end, max_gap_s)

    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    next_time = F.coalesce("next_time", F.lead("start_time").over(window))
    return (
        spans_df.withColumns({"_opens": is_run_start, "_following": next_time})
        .withColumn("_run_no", F.count_if("_opens").over(cumulative_window))
        .groupBy(*keys, F.col("_run_no").alias("run_no"), *labels)
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.when(F.every(F.isnotnull("_following")), F.max("_following")).alias(
                "next_time"
            ),
            *build_agg_columns(merges),
        )
    )
