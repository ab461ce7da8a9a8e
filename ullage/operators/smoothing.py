"""Time-based exponentially weighted moving average (EWMA), computed from two running sums.

The mean of ``v`` under weights ``exp(-(now - t) / T)`` equals ``sum(v * w) / sum(w)`` with
``w = exp((t - anchor) / T)`` for any anchor, because the factor that depends on ``now`` cancels.
Each slice uses local anchors and adds the decayed carry-over from earlier slices.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ullage.functions.clock import DAY_S, start_of_day, seconds_between
from ullage.functions.level import MAX_EXPONENT, STANDARD_MODEL, LevelModel, round_level
from ullage.operators.slicing import (
    ColumnAggregates,
    SliceConfig,
    SliceTransform,
    apply_in_slices,
)
from ullage.schema import DATE_COL, LEVEL_COL, TANK_COL, TIME_COL

# Lengths are in time constants. Each anchor interval is anchored at its midpoint. Slices that carry
# totals forward are short enough for the totals to stay finite when anchored at an epoch's start.
# Data two epochs back has a weight below exp(-200), which is negligible in double precision.
_ANCHOR_INTERVAL_LENGTH = 2 * MAX_EXPONENT
_MAX_ANCHOR_INTERVALS = 2
_SLICE_LENGTH = MAX_EXPONENT // 3
_EPOCH_LENGTH = MAX_EXPONENT - _SLICE_LENGTH

POINT_TOTAL_AGGS = {"readings": F.sum, "liters_sum": F.sum}


@dataclass(frozen=True)
class Decay:
    """EWMA settings: the time constant, whether to reset at midnight, and the sum and count columns."""

    time_constant_s: float
    restart_daily: bool = True
    total: str = "liters_sum"
    count: str = "readings"

    @property
    def fits_whole_days(self) -> bool:
        """Whether each day can be smoothed independently as a single slice."""
        return (
            self.restart_daily
            and DAY_S
            <= _MAX_ANCHOR_INTERVALS * _ANCHOR_INTERVAL_LENGTH * self.time_constant_s
        )


def with_point_totals(readings: DataFrame, liters: Column) -> DataFrame:
    """Initialize each reading's totals: ``readings`` to 1 and ``liters_sum`` to its liters."""
    return readings.withColumns(
        {"readings": F.lit(1).cast("long"), "liters_sum": liters}
    )


def aggregate_reading_points(
    readings: DataFrame, slicing: SliceConfig, liters: Column
) -> DataFrame:
    """Aggregate to one row per tank and timestamp, with the reading count and the sum of liters."""
    return slicing.collapse(
        with_point_totals(readings, liters), merges=POINT_TOTAL_AGGS
    )


def compute_level_points(
    readings: DataFrame,
    model: LevelModel = STANDARD_MODEL,
    post_transform: SliceTransform | None = None,
) -> DataFrame:
    """Return one row per tank and timestamp, with its date, totals and rounded level.

    Here and below, ``post_transform`` runs while the points are still partitioned by slice and sorted.
    """
    totals = with_point_totals(readings, model.liters())
    return levels_from_totals(totals, model.time_constant_s, post_transform)


def levels_from_totals(
    totals: DataFrame,
    time_constant_s: float,
    post_transform: SliceTransform | None = None,
) -> DataFrame:
    """Like :func:`compute_level_points`, for rows that already have ``readings`` and ``liters_sum``."""

    def round_levels(smoothed: DataFrame, slicing: SliceConfig) -> DataFrame:
        points = smoothed.withColumn(LEVEL_COL, round_level(F.col(LEVEL_COL)))
        return post_transform(points, slicing) if post_transform else points

    return smooth_points(totals, {LEVEL_COL: Decay(time_constant_s)}, round_levels)


def smooth_points(
    totals: DataFrame,
    decays: Mapping[str, Decay],
    post_transform: SliceTransform | None = None,
    aggregations: ColumnAggregates = POINT_TOTAL_AGGS,
) -> DataFrame:
    """Apply ``aggregations`` per tank and timestamp, then add one unrounded EWMA column per decay."""

    def aggregate_and_smooth(rows: DataFrame, slicing: SliceConfig) -> DataFrame:
        slicing = narrow_slicing(slicing, decays)
        points = smooth_slices(
            slicing.collapse(rows, merges=aggregations), slicing, decays
        )
        return post_transform(points, slicing) if post_transform else points

    return apply_in_slices(totals, aggregate_and_smooth)


def smooth_each_row(
    rows: DataFrame, slicing: SliceConfig, time_constant_s: float
) -> DataFrame:
    """Add ``smoothed_liters`` and the date to rows that have ``liters``, preserving duplicates.

    To bound the window size, flooded slices are aggregated by timestamp, smoothed and joined back.
    """
    decays = {"smoothed_liters": Decay(time_constant_s)}
    slicing = narrow_slicing(slicing, decays)
    liters = F.col("liters")
    if slicing.flooded:
        points = smooth_slices(
            aggregate_reading_points(rows, slicing, liters), slicing, decays
        )
        smoothed = rows.join(
            points.select(TANK_COL, TIME_COL, DATE_COL, *decays), [TANK_COL, TIME_COL]
        )
    else:
        row_totals = with_point_totals(slicing.partition(rows), liters)
        smoothed = smooth_slices(row_totals, slicing, decays)
    return smoothed.select(*rows.columns, DATE_COL, *decays)


def narrow_slicing(slicing: SliceConfig, decays: Mapping[str, Decay]) -> SliceConfig:
    """Cap the slice width so that the weights of these decays cannot overflow."""
    if _slices_are_independent(slicing, decays):
        return slicing
    return slicing.no_wider_than(
        _SLICE_LENGTH * min(d.time_constant_s for d in decays.values())
    )


def _slices_are_independent(slicing: SliceConfig, decays: Mapping[str, Decay]) -> bool:
    return not slicing.splits_days and all(
        decay.fits_whole_days for decay in decays.values()
    )


def smooth_slices(
    points: DataFrame, slicing: SliceConfig, decays: Mapping[str, Decay]
) -> DataFrame:
    """Compute all EWMAs in a single sorted pass. Rows with equal timestamps get the same values."""
    offset_df = points.withColumn(
        "_offset_s", seconds_between(start_of_day(DATE_COL), TIME_COL) - slicing.start_s
    )
    carry_specs = {
        _carry_column_name(name, column): (column, decay)
        for name, decay in decays.items()
        for column in (decay.total, decay.count)
    }
    if _slices_are_independent(slicing, decays):
        offset_df = offset_df.withColumns(dict.fromkeys(carry_specs, F.lit(0.0)))
    else:
        offset_df = offset_df.join(
            _compute_carry_over(offset_df, slicing, carry_specs), slicing.keys
        )
    means = [
        _running_mean(name, decay, slicing).alias(name)
        for name, decay in decays.items()
    ]
    return offset_df.select(*points.columns, *means)


def _carry_column_name(name: str, column: str) -> str:
    return f"_{name}_{column}_carried"


def _running_mean(name: str, decay: Decay, slicing: SliceConfig) -> Column:
    """Return the ratio of the weighted running sums for the anchor interval containing the row."""
    elapsed = F.col("_offset_s") / decay.time_constant_s
    length = slicing.width_s / decay.time_constant_s
    num_intervals = math.ceil(length / _ANCHOR_INTERVAL_LENGTH)

    def compute_interval_mean(interval: int) -> Column:
        anchor = (interval + 0.5) * length / num_intervals
        end = (interval + 1) * length / num_intervals
        total, count = (
            F.sum(F.col(column) * F.exp(elapsed - anchor)).over(slicing.window())
            + F.coalesce(_carry_column_name(name, column), F.lit(0.0))
            * math.exp(-anchor)
            for column in (decay.total, decay.count)
        )
        return F.when(elapsed <= end, F.try_divide(total, count))

    return F.coalesce(*map(compute_interval_mean, range(num_intervals)))


def _compute_carry_over(
    offset_df: DataFrame,
    slicing: SliceConfig,
    carry_specs: Mapping[str, tuple[str, Decay]],
) -> DataFrame:
    """For each slice and carry column, sum the earlier slices, decayed to the start of the slice."""
    totals = [
        F.sum(F.col(column) * F.exp(F.col("_offset_s") / decay.time_constant_s)).alias(
            name
        )
        for name, (column, decay) in carry_specs.items()
    ]
    carry_cols = [
        _decayed_prior_total(F.col(name), slicing, decay).alias(name)
        for name, (_, decay) in carry_specs.items()
    ]
    slice_totals = offset_df.groupBy(*slicing.keys).agg(*totals)
    return slice_totals.repartition(TANK_COL).select(*slicing.keys, *carry_cols)


def _decayed_prior_total(total: Column, slicing: SliceConfig, decay: Decay) -> Column:
    """Return the decayed sum of earlier slice totals, using running sums anchored at epoch starts."""
    partition_cols, start_s = [TANK_COL, DATE_COL], slicing.start_s
    if not decay.restart_daily:
        partition_cols, start_s = [TANK_COL], F.unix_date(DATE_COL).cast(
            "long"
        ) * DAY_S + start_s
    start = start_s / decay.time_constant_s

    def sum_preceding(value: Column, *extra_keys: Column) -> Column:
        window = Window.partitionBy(*partition_cols, *extra_keys).orderBy(
            *slicing.keys[1:]
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding_window), F.lit(0.0))

    if decay.restart_daily and DAY_S <= _EPOCH_LENGTH * decay.time_constant_s:
        return sum_preceding(total * F.exp(start)) / F.exp(start)

    epoch = F.floor(start / _EPOCH_LENGTH)
    weight = F.exp(start - epoch * _EPOCH_LENGTH)
    prev_epoch_window = (
        Window.partitionBy(*partition_cols).orderBy(epoch).rangeBetween(-1, -1)
    )
    prev_epoch_total = F.coalesce(
        F.sum(total * weight).over(prev_epoch_window), F.lit(0.0)
    ) * math.exp(-_EPOCH_LENGTH)
    return (sum_preceding(total * weight, epoch) + prev_epoch_total) / weight
