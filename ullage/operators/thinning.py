"""Downsample each tank-day with a deadband filter or Douglas-Peucker simplification."""

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ullage.operators.batches import (
    Arrays,
    find_group_bounds,
    map_groups,
    take_rows,
    thin_groups,
)
from ullage.operators.cuts import regroup_at_splits
from ullage.operators.kept_points import PART, split_curves, split_deadband_segments
from ullage.operators.slicing import SLICE, SliceConfig
from ullage.schema import (
    DATE_COL,
    LEVEL_COL,
    READING_COLUMNS,
    TANK_COL,
    TIME_COL,
    VOLTAGE_COL,
)
from ullage.sources.workspace import materialize, scratch

_CUT_FIELDS = f"{TANK_COL} bigint, {DATE_COL} date, {SLICE} int, cut_time timestamp_ntz, pairs bigint, quiet boolean"


def deadband(
    pairs: DataFrame, slicing: SliceConfig, band: int, heartbeat_s: int
) -> DataFrame:
    """Apply a deadband filter to each day's distinct (time, voltage) pairs.

    Keep the first pair, and each pair that differs from the last kept pair by more than ``band``
    or follows it by at least ``heartbeat_s``. ``stands_for`` counts a kept pair plus those dropped
    after it.

    For dense days, slices that cannot contain a kept pair are first reduced to one row. The rest
    is split where the voltage jumps by more than twice the band, since that pair is kept regardless
    of the previous kept pair. Segments still too large for one task are split again at the first
    kept pair of every five minutes.
    """
    sort_cols = [TIME_COL, VOLTAGE_COL]
    heartbeat_us = heartbeat_s * 1_000_000

    def filter_batch(columns: Arrays, bounds: np.ndarray) -> Arrays:
        micros = columns[TIME_COL].astype(np.int64)
        group_starts = set(bounds.tolist())
        kept_indices = []
        deadline_us = ref_voltage = 0
        for idx, (time, voltage) in enumerate(
            zip(micros.data, columns[VOLTAGE_COL].data, strict=True)
        ):
            if (
                time >= deadline_us
                or abs(voltage - ref_voltage) > band
                or idx in group_starts
            ):
                kept_indices.append(idx)
                deadline_us = time + heartbeat_us
                ref_voltage = voltage
        pair_counts = np.add.reduceat(columns["stands_for"], kept_indices)
        return {**take_rows(columns, np.array(kept_indices)), "stands_for": pair_counts}

    segments = pairs.withColumn("stands_for", F.lit(1).cast("long"))
    input_cols = [*slicing.keys, *sort_cols, "stands_for"]
    output_cols = [*READING_COLUMNS, "stands_for"]
    if not slicing.splits_days:
        filtered_df = thin_groups(
            segments.select(*input_cols),
            slicing.keys,
            sort_cols,
            filter_batch,
            slicing.partitions,
        )
        return filtered_df.select(*output_cols)
    segments = _reduce_and_regroup_slices(segments, slicing, band, heartbeat_us).select(
        *input_cols
    )
    with scratch(pairs.sparkSession, "deadband") as workspace:
        parts = split_deadband_segments(
            segments, band, heartbeat_us, workspace, slicing.partitions
        )
        filtered_df = thin_groups(
            parts, [*slicing.keys, PART], sort_cols, filter_batch, slicing.partitions
        )
        return materialize(filtered_df.select(*output_cols), "deadband")


def simplify(
    points: DataFrame, slicing: SliceConfig, tolerance_liters: float
) -> DataFrame:
    """Simplify each day's rounded levels with Douglas-Peucker, using vertical distance.

    Levels are compared as integer hundredths and times as integer microseconds, so ties are exact.
    The farthest point never lies inside a run of equal levels. For dense days, where the level
    changes by far less than a hundredth per point, those interior points are dropped per slice. The
    day is then split at its farthest points, so only segments that fit in one task are grouped.
    """
    tolerance = round(tolerance_liters * 100)
    schema = f"{TANK_COL} bigint, {TIME_COL} timestamp_ntz, {LEVEL_COL} double"

    def simplify_batch(columns: Arrays, bounds: np.ndarray) -> Arrays:
        hundredths = np.rint(columns[LEVEL_COL] * 100).astype(np.int64)
        micros = columns[TIME_COL].astype(np.int64)
        return take_rows(
            columns, _douglas_peucker(micros, hundredths, bounds, tolerance)
        )

    input_cols = [TANK_COL, DATE_COL, TIME_COL, LEVEL_COL]
    if not slicing.splits_days:
        curves = points.select(*input_cols)
        return map_groups(
            curves,
            [TANK_COL, DATE_COL],
            [TIME_COL],
            simplify_batch,
            schema,
            slicing.partitions,
        )
    with scratch(points.sparkSession, "simplified") as workspace:
        parts = split_curves(
            _drop_flat_points(points, slicing).select(*input_cols), tolerance, workspace
        )
        simplified_df = map_groups(
            parts,
            [TANK_COL, DATE_COL, PART],
            [TIME_COL],
            simplify_batch,
            schema,
            slicing.partitions,
        )
        return materialize(simplified_df.distinct(), "simplified")


def _reduce_and_regroup_slices(
    pairs: DataFrame, slicing: SliceConfig, band: int, heartbeat_us: int
) -> DataFrame:
    window = slicing.window(TIME_COL, VOLTAGE_COL)
    prev_time = F.lag(TIME_COL).over(window)
    is_jump = F.abs(F.col(VOLTAGE_COL) - F.lag(VOLTAGE_COL).over(window)) > 2 * band
    annotated_df = pairs.withColumns(
        {
            "gap": F.col(TIME_COL) - prev_time,
            "jump_time": F.when(
                is_jump & (F.col(TIME_COL) > prev_time), F.col(TIME_COL)
            ),
        }
    )
    summaries = annotated_df.groupBy(*slicing.keys).agg(
        F.count("*").alias("pairs"),
        F.min("jump_time").alias("cut_time"),
        F.min(TIME_COL).alias("first"),
        F.max(TIME_COL).alias("last"),
        F.ifnull(F.max("gap"), F.make_dt_interval()).alias("gap"),
        F.min(VOLTAGE_COL).alias("low"),
        F.max(VOLTAGE_COL).alias("high"),
    )

    def flag_skippable(columns: Arrays, bounds: np.ndarray) -> Arrays:
        stat_cols = ("first", "last", "gap", "low", "high")
        slice_stats = np.stack(
            [columns[name].astype(np.int64) for name in stat_cols], axis=1
        ).tolist()
        daily_flags = (
            _find_skippable_slices(slice_stats[a:b], band, heartbeat_us)
            for a, b in pairwise(bounds)
        )
        return {**columns, "quiet": np.concatenate(list(daily_flags))}

    splits = map_groups(
        summaries, [TANK_COL, DATE_COL], [SLICE], flag_skippable, _CUT_FIELDS
    )
    return (
        regroup_at_splits(annotated_df, slicing, splits)
        .where(~F.col("quiet") | F.isnull("gap"))
        .withColumn("stands_for", F.when(F.col("quiet"), F.col("pairs")).otherwise(1))
    )


def _find_skippable_slices(
    slice_stats: list[list[int]], band: int, heartbeat_us: int
) -> list[bool]:
    """Flag a day's slices that cannot contain a kept pair, using only min/max stats and the max gap.

    The last kept pair is unknown, so every slice that may contain it is tracked as a candidate,
    with a range for its voltage and one for the next heartbeat deadline. A slice is skippable if,
    for every candidate, it ends before the deadline and stays within the band.
    """
    start, *_, low, high = slice_stats[0]
    candidates, skippable = [(start, start, low, high)], []
    for first, last, max_gap, low, high in slice_stats:
        may_exceed_band = any(
            high - ref_low > band or ref_high - low > band
            for *_, ref_low, ref_high in candidates
        )
        deadlines = [
            (earliest, latest)
            for earliest, latest, *_ in candidates
            if earliest <= last
        ]
        skippable.append(not may_exceed_band and not deadlines)
        if skippable[-1]:
            continue
        min_kept_time, max_kept_time = first, last
        if not may_exceed_band and high - low <= band and last - first < heartbeat_us:
            min_kept_time = max(min(earliest for earliest, _ in deadlines), first)
            max_kept_time = min(
                max(first, *(latest + max_gap for _, latest in deadlines)), last
            )
        candidates = [
            (earliest, latest, ref_low, ref_high)
            for earliest, latest, ref_low, ref_high in candidates
            if last < latest and high - ref_high <= band and ref_low - low <= band
        ]
        candidates.append(
            (min_kept_time + heartbeat_us, max_kept_time + heartbeat_us, low, high)
        )
    return skippable


def _drop_flat_points(points: DataFrame, slicing: SliceConfig) -> DataFrame:
    def has_same_level(neighbour: Column) -> Column:
        return neighbour.over(slicing.window()).eqNullSafe(F.col(LEVEL_COL))

    is_flat = has_same_level(F.lag(LEVEL_COL)) & has_same_level(F.lead(LEVEL_COL))
    return points.withColumn("_flat", is_flat).where(~F.col("_flat"))


def _douglas_peucker(
    x: np.ndarray, y: np.ndarray, bounds: np.ndarray, tolerance: int
) -> np.ndarray:
    """Return a mask of points to keep. Each pass splits all pending segments of all groups at once."""
    keep_mask = np.zeros(len(x), dtype=bool)
    keep_mask[bounds[:-1]] = keep_mask[bounds[1:] - 1] = True
    indices = np.flatnonzero(~keep_mask)
    group = np.searchsorted(bounds, indices)
    left, right = bounds[group - 1], bounds[group] - 1
    while len(indices):
        width = x[right] - x[left]
        area = np.abs(
            (y[indices] - y[left]) * width
            - (y[right] - y[left]) * (x[indices] - x[left])
        )
        segment_bounds = find_group_bounds(left)
        starts = segment_bounds[:-1]
        sizes = np.diff(segment_bounds)
        max_area = np.repeat(np.maximum.reduceat(area, starts), sizes)
        candidates = np.where(area == max_area, indices, len(x))
        farthest = np.repeat(np.minimum.reduceat(candidates, starts), sizes)
        should_split = max_area > tolerance * width
        keep_mask[farthest[should_split]] = True
        is_pending = should_split & (indices != farthest)
        left = np.where(indices > farthest, farthest, left)[is_pending]
        right = np.where(indices < farthest, farthest, right)[is_pending]
        indices = indices[is_pending]
    return keep_mask
