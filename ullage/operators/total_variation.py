"""Total-variation denoising per tank-day, which removes noise while preserving step changes."""

from collections import deque
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ullage.functions.columns import all_not_null
from ullage.operators.batches import Arrays, find_group_bounds, map_groups, take_rows
from ullage.operators.cuts import regroup_at_splits
from ullage.operators.slicing import SLICE, SliceConfig
from ullage.operators.smoothing import POINT_TOTAL_AGGS
from ullage.schema import DATE_COL, TANK_COL, TIME_COL

_CUT_FIELDS = (
    f"{TANK_COL} bigint, {DATE_COL} date, {SLICE} int, "
    "before_cut timestamp_ntz, cut_time timestamp_ntz, pull double"
)
_RUN_FIELDS = (
    f"{TANK_COL} bigint, {DATE_COL} date, {SLICE} int, "
    f"{TIME_COL} timestamp_ntz, readings bigint, liters_sum double"
)
_CLEAR_STEP_LITERS = 1e-7


def denoise(points: DataFrame, slicing: SliceConfig, penalty: float) -> DataFrame:
    """Compute ``denoised_liters`` per point: the values ``x`` that minimise, over each tank-day,
    ``sum(readings * (mean liters - x) ** 2) / 2 + penalty * sum(abs(change in x))``.
    """
    if penalty <= 0:
        raise ValueError(f"the penalty must be positive, got {penalty}")

    def denoise_batch(columns: Arrays, bounds: np.ndarray) -> Arrays:
        totals = columns["liters_sum"]
        weights = columns["readings"]
        return {
            **columns,
            "denoised_liters": _solve_groups(totals, weights, bounds, penalty),
        }

    def denoise_segments(segments: DataFrame) -> DataFrame:
        projected_df = segments.select(
            *slicing.keys, TIME_COL, "readings", "liters_sum"
        )
        schema = f"{TANK_COL} bigint, {TIME_COL} timestamp_ntz, denoised_liters double"
        return map_groups(
            projected_df,
            slicing.keys,
            [TIME_COL],
            denoise_batch,
            schema,
            slicing.partitions,
        )

    if not slicing.splits_days:
        return denoise_segments(points)
    runs = denoise_segments(
        _regroup_at_guaranteed_steps(
            _merge_fused_runs(points, slicing, penalty), slicing, penalty
        )
    )
    last_run_value = F.max_by(
        "denoised_liters", F.when(F.isnotnull("denoised_liters"), F.col(TIME_COL))
    )
    return (
        points.select(*slicing.keys, TIME_COL, "readings")
        .unionByName(slicing.with_keys(runs), allowMissingColumns=True)
        .transform(slicing.gather)
        .withColumn("denoised_liters", last_run_value.over(slicing.window()))
        .where(F.isnotnull("readings"))
        .select(runs.columns)
    )


def _merge_fused_runs(
    points: DataFrame, slicing: SliceConfig, penalty: float
) -> DataFrame:
    """Merge adjacent points in a slice that get the same value regardless of the rest of the day.

    In the taut string formulation, the solution's cumulative sums form the string, and the rest of
    the day only moves its two endpoints in a slice. It can only have knots where it does with both
    endpoints at their upper or at their lower bounds. A flat slice therefore reduces to one point,
    and a slice with only noise to a few.
    """

    def merge_runs(columns: Arrays, bounds: np.ndarray) -> Arrays:
        totals = columns["liters_sum"]
        weights = columns["readings"]
        adjustment = np.zeros(len(totals))
        adjustment[bounds[:-1]] += penalty
        adjustment[bounds[1:] - 1] -= penalty
        extremes = (
            _solve_groups(totals + delta, weights, bounds, penalty)
            for delta in (adjustment, -adjustment)
        )
        run_starts = np.union1d(
            bounds, find_group_bounds(*(np.round(x, 11) for x in extremes))
        )[:-1]
        run_totals = {
            name: np.add.reduceat(columns[name], run_starts)
            for name in POINT_TOTAL_AGGS
        }
        return {**take_rows(columns, run_starts), **run_totals}

    runs = map_groups(
        points, slicing.keys, [TIME_COL], merge_runs, _RUN_FIELDS, slicing.partitions
    )
    return slicing.gather(runs.where(all_not_null(*slicing.keys)))


def _regroup_at_guaranteed_steps(
    points: DataFrame, slicing: SliceConfig, penalty: float
) -> DataFrame:
    """Regroup dense days at step changes that occur regardless of the rest of the day.

    The rest of the day shifts the total at each end of a slice by at most the penalty, so solving
    the slice at both extremes gives lower and upper bounds on the true values. Where the ranges of
    two adjacent points do not overlap, there is a step of known direction. Its penalty term is
    then linear and is absorbed into the totals of those two points.
    """

    def find_first_step(columns: Arrays, bounds: np.ndarray) -> Arrays:
        starts, ends = bounds[:-1], bounds[1:] - 1
        adjustment = np.bincount(np.concatenate([starts, ends])) * penalty
        low, high = (
            _solve_groups(
                columns["liters_sum"] + sign * adjustment,
                columns["readings"],
                bounds,
                penalty,
            )
            for sign in (-1, 1)
        )
        is_step_up = low - np.roll(high, 1) > _CLEAR_STEP_LITERS
        is_step_down = np.roll(low, 1) - high > _CLEAR_STEP_LITERS
        step_indices = np.append(np.flatnonzero(is_step_up | is_step_down), bounds[-1])
        first_step_idx = step_indices[
            np.searchsorted(step_indices, starts, side="right")
        ]
        has_step = first_step_idx <= ends
        split_idx = np.minimum(first_step_idx, ends)
        return {
            **take_rows(columns, starts),
            "before_cut": np.where(
                has_step, columns[TIME_COL][split_idx - 1], np.datetime64("NaT")
            ),
            "cut_time": np.where(
                has_step, columns[TIME_COL][split_idx], np.datetime64("NaT")
            ),
            "pull": np.where(is_step_up[split_idx], penalty, -penalty),
        }

    splits = map_groups(
        points,
        slicing.keys,
        [TIME_COL],
        find_first_step,
        _CUT_FIELDS,
        slicing.partitions,
    )
    adjustment = (
        F.when(F.col(TIME_COL) == F.col("before_cut"), F.col("pull"))
        .when(F.col(TIME_COL) == F.col("cut_time"), -F.col("pull"))
        .otherwise(0.0)
    )
    segments = regroup_at_splits(points, slicing, splits)
    return segments.withColumn("liters_sum", F.col("liters_sum") + adjustment)


def _solve_groups(
    totals: np.ndarray, weights: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve each group. Runs of equal inputs always get equal outputs, so each is solved as one point."""
    run_bounds = np.union1d(bounds, find_group_bounds(totals / weights))
    totals, weights = (
        np.add.reduceat(values, run_bounds[:-1]) for values in (totals, weights)
    )
    solutions = [
        _solve_fused_lasso(
            totals[a:b].tolist(), weights[a:b].astype(float).tolist(), penalty
        )
        for a, b in pairwise(np.searchsorted(run_bounds, bounds))
    ]
    return np.repeat(np.concatenate(solutions), np.diff(run_bounds))


def _solve_fused_lasso(
    totals: list[float], weights: list[float], penalty: float
) -> list[float]:
    """Solve the 1D fused lasso in linear time (Johnson, "A dynamic programming algorithm for the
    fused lasso and L0-segmentation", 2013).

    The derivative of the optimal prefix cost is increasing and piecewise linear, stored as
    ``knots`` of (position, slope delta, intercept delta). The forward pass records, per point, the
    range in which that derivative stays within the penalty. The backward pass sets each value to
    its successor's, clamped to that range.
    """
    knots, ranges = deque(), []
    last_idx, prev_limit = len(totals) - 1, 0.0
    for idx, (total, weight) in enumerate(zip(totals, weights, strict=True)):
        limit = penalty if idx < last_idx else 0.0

        slope = weight
        intercept = limit - prev_limit - total
        while knots and slope * knots[0][0] + intercept < 0:
            _, slope_delta, intercept_delta = knots.popleft()
            slope = slope + slope_delta
            intercept = intercept + intercept_delta
        lower_knot = (-intercept / slope, slope, intercept)

        slope = weight
        intercept = prev_limit - limit - total
        while knots and slope * knots[-1][0] + intercept > 0:
            _, slope_delta, intercept_delta = knots.pop()
            slope = slope - slope_delta
            intercept = intercept - intercept_delta
        upper_knot = (-intercept / slope, -slope, -intercept)

        knots.appendleft(lower_knot)
        knots.append(upper_knot)
        ranges.append((lower_knot[0], upper_knot[0]))
        prev_limit = penalty

    value, values = ranges[-1][0], []
    for low, high in reversed(ranges):
        value = low if value < low else high if value > high else value
        values.append(value)
    return values[::-1]
