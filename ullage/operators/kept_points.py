"""Split groups too large for one task at points that downsampling is guaranteed to retain.

The split points depend on the whole day. They are found in multiple passes, in which a task sees
either one five-minute time bucket (``tick``) or a few rows per bucket. Each resulting ``PART``
can then be downsampled independently, with exactly the same result as processing the whole day.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ullage.functions.clock import time_bucket_index
from ullage.operators.batches import Arrays, find_group_bounds, map_groups, take_rows
from ullage.operators.joins import attach
from ullage.operators.slicing import DENSE_SLICE_S, SLICE, get_max_group_rows
from ullage.schema import DATE_COL, LEVEL_COL, TANK_COL, TIME_COL, VOLTAGE_COL
from ullage.sources.workspace import ScratchSpace

PART = "part"

_TICK = "tick"
_SEGMENT_KEYS = [TANK_COL, DATE_COL, SLICE]
_TICK_KEYS = [*_SEGMENT_KEYS, _TICK]
_TICK_FIELDS = f"{TANK_COL} bigint, {DATE_COL} date, {SLICE} int, {_TICK} bigint"
_START_CANDIDATE_FIELDS = (
    f"{_TICK_FIELDS}, micros bigint, {VOLTAGE_COL} int, is_due boolean, "
    "exit_micros bigint, exit_voltage int, last_micros bigint"
)
_SPLIT_FIELDS = f"{_TICK_FIELDS}, cut_time timestamp_ntz, cut_voltage int, open_part bigint, wanted boolean"


def split_deadband_segments(
    df: DataFrame,
    band: int,
    heartbeat_us: int,
    scratch: ScratchSpace,
    num_partitions: int | None = None,
) -> DataFrame:
    """Split each oversized deadband segment at the first retained sample of every time bucket.

    A sample is a (time, voltage) pair. The samples before a split point are collapsed into one
    row. Takes one pass per heartbeat in a segment.
    """
    deadband = _Deadband(band, heartbeat_us)
    sort_cols = [TIME_COL, VOLTAGE_COL]
    samples_df = scratch.table(
        df.withColumn(_TICK, time_bucket_index(TIME_COL, DENSE_SLICE_S)), "pairs"
    )
    segment_size = F.sum("count").over(Window.partitionBy(*_SEGMENT_KEYS))
    buckets_df = (
        samples_df.groupBy(*_TICK_KEYS).count().withColumn("size", segment_size)
    )
    buckets_df = buckets_df.where(
        F.col("size") > get_max_group_rows(df.sparkSession)
    ).select(*_TICK_KEYS)
    buckets_df, metrics = scratch.measured(buckets_df, "ticks")
    if not metrics["rows"]:
        return samples_df.select(*df.columns, F.lit(0).alias(PART))

    oversized_df, small_df = (
        attach(samples_df, buckets_df, _TICK_KEYS, how, fact_count=metrics["rows"])
        for how in ("semi", "anti")
    )
    candidate_dfs, search_df = [], oversized_df
    while True:
        new_candidates_df = map_groups(
            search_df,
            _TICK_KEYS,
            sort_cols,
            deadband.openers,
            _START_CANDIDATE_FIELDS,
            num_partitions,
        )
        candidate_dfs.append(scratch.table(new_candidates_df, "openers"))
        candidates_df = reduce(DataFrame.union, candidate_dfs)
        splits_df = map_groups(
            candidates_df,
            _SEGMENT_KEYS,
            ["micros", VOLTAGE_COL],
            deadband.cuts,
            _SPLIT_FIELDS,
        )
        splits_df, metrics = scratch.measured(
            splits_df, "cuts", wanted=F.count_if("wanted")
        )
        if not metrics["wanted"]:
            break
        unresolved_df = splits_df.where("wanted").select(
            *_TICK_KEYS, F.col("cut_time").alias("due")
        )
        search_df = attach(
            samples_df, unresolved_df, _TICK_KEYS, "inner", fact_count=metrics["wanted"]
        )

    joined_df = attach(
        samples_df, splits_df, _TICK_KEYS, "inner", fact_count=metrics["rows"]
    )
    split_point = F.struct(
        F.col("cut_time").alias(TIME_COL), F.col("cut_voltage").alias(VOLTAGE_COL)
    )
    collapsed_df = (
        joined_df.where(F.struct(*sort_cols) < split_point)
        .groupBy(*_SEGMENT_KEYS, F.col("open_part").alias(PART))
        .agg(
            F.min(F.struct(*sort_cols)).alias("first"),
            F.sum("stands_for").alias("stands_for"),
        )
        .select(*_SEGMENT_KEYS, PART, "first.*", "stands_for")
    )
    remaining_df = joined_df.where(F.struct(*sort_cols) >= split_point).select(
        *df.columns, F.col(_TICK).alias(PART)
    )
    return remaining_df.unionByName(collapsed_df).union(
        small_df.select(*df.columns, F.lit(0))
    )


def split_curves(
    points_df: DataFrame, tolerance: int, scratch: ScratchSpace
) -> DataFrame:
    """Split each day's curve at its points of maximum deviation, as in Douglas-Peucker.

    Splitting stops once every segment is within ``tolerance`` or fits in one task. A segment
    within tolerance returns only its endpoints. A shared endpoint appears once per segment.
    """
    since_midnight = F.col(TIME_COL) - F.col(DATE_COL).cast("timestamp_ntz")
    coords_df = points_df.withColumns(
        {
            "x": (since_midnight.cast("decimal(11, 6)") * 1_000_000).cast("long"),
            "y": F.rint(F.col(LEVEL_COL) * 100).cast("long"),
            _TICK: time_bucket_index(TIME_COL, DENSE_SLICE_S),
        }
    )
    coords_df, point = scratch.table(coords_df, "points"), F.struct("x", "y", _TICK)
    x, y, left, right = map(F.col, ("x", "y", "left", "right"))
    width = right["x"] - left["x"]
    num_buckets = right[_TICK] - left[_TICK] + 1
    area = F.abs((y - left["y"]) * width - (right["y"] - left["y"]) * (x - left["x"]))
    needs_split = F.col("bends") & (
        F.col("size") > get_max_group_rows(points_df.sparkSession)
    )

    def get_segment_points(segments_df: DataFrame, total_buckets: int) -> DataFrame:
        exploded_df = segments_df.withColumn(
            _TICK, F.explode(F.sequence(left[_TICK], right[_TICK]))
        )
        joined_df = attach(
            coords_df,
            exploded_df,
            [TANK_COL, DATE_COL, _TICK],
            "inner",
            fact_count=total_buckets,
        )
        return joined_df.where(x.between(left["x"], right["x"]))

    days_df = coords_df.groupBy(TANK_COL, DATE_COL).agg(
        F.min(point).alias("left"), F.max(point).alias("right")
    )
    segments_df, metrics = scratch.measured(days_df, "days", ticks=F.sum(num_buckets))
    final_dfs, num_final_buckets = [], 0
    while True:
        stats_df = (
            get_segment_points(segments_df, metrics["ticks"])
            .groupBy(TANK_COL, DATE_COL, "left", "right")
            .agg(
                F.count("*").alias("size"),
                (F.max(area) > tolerance * width).alias("bends"),
                F.max_by(point, F.struct(area, -x)).alias("farthest"),
            )
        )
        stats_df, metrics = scratch.measured(
            stats_df,
            "segments",
            ticks=F.sum(F.when(needs_split, num_buckets + 1)),
            settled_ticks=F.sum(F.when(~needs_split, num_buckets)),
        )
        final_dfs.append(stats_df.where(~needs_split))
        num_final_buckets += metrics["settled_ticks"]
        if not metrics["ticks"]:
            break
        subsegments = (
            F.struct(F.col(start).alias("left"), F.col(end).alias("right"))
            for start, end in pairwise(("left", "farthest", "right"))
        )
        segments_df = stats_df.where(needs_split).select(
            TANK_COL, DATE_COL, F.inline(F.array(*subsegments))
        )

    return (
        get_segment_points(reduce(DataFrame.union, final_dfs), num_final_buckets)
        .where(F.col("bends") | x.isin(left["x"], right["x"]))
        .select(*points_df.columns, left["x"].alias(PART))
    )


@dataclass(frozen=True)
class _Deadband:
    """Deadband filter logic for finding the first retained sample of each time bucket."""

    band: int
    heartbeat_us: int

    def openers(self, columns: Arrays, bounds: np.ndarray) -> Arrays:
        """Find the candidates for each bucket's first retained sample.

        Each candidate includes its exit sample, the last one the bucket retains when starting
        from it. A sample qualifies by voltage only if it is a new minimum or maximum and the
        range before it is within twice the band. If a ``due`` time is given, the only candidate
        is the first sample at or after that time.
        """
        micros = columns[TIME_COL].astype(np.int64)
        voltages = columns[VOLTAGE_COL].astype(np.int64)
        candidates = []
        for start, end in pairwise(bounds):
            bucket_voltages = voltages[start:end]
            if "due" in columns:
                offsets = np.searchsorted(
                    columns[TIME_COL][start:end], columns["due"][[start]]
                )
            else:
                running_range = np.maximum.accumulate(
                    bucket_voltages
                ) - np.minimum.accumulate(bucket_voltages)
                search_end = np.searchsorted(running_range, 2 * self.band, "right") + 1
                offsets = find_group_bounds(running_range[:search_end])[:-1]
            exit_idx = self._exits(micros[start:end], bucket_voltages, offsets.tolist())
            candidates += [
                (start + offset, start + exit_idx[offset], end - 1)
                for offset in offsets
            ]
        candidate_idx, exit_idx, last_idx = np.array(candidates).T
        return {
            **take_rows(columns, candidate_idx),
            "micros": micros[candidate_idx],
            "is_due": np.full(len(candidate_idx), "due" in columns),
            "exit_micros": micros[exit_idx],
            "exit_voltage": voltages[exit_idx],
            "last_micros": micros[last_idx],
        }

    def cuts(self, columns: Arrays, bounds: np.ndarray) -> Arrays:
        """Choose each bucket's split point based on the last sample retained before that bucket.

        Each segment is processed up to the first heartbeat whose sample is not yet known, which
        is flagged as ``wanted``. A bucket that retains nothing is split after its last sample.
        """
        micros = columns["micros"]
        voltages = columns[VOLTAGE_COL].astype(np.int64)
        splits = []
        for start, end in pairwise(bounds):
            retained_idx = start
            splits.append(
                (start, micros[start], voltages[start], columns[_TICK][start], False)
            )
            for bucket_start, bucket_end in pairwise(
                start + find_group_bounds(columns[_TICK][start:end])[1:]
            ):
                deadline = columns["exit_micros"][retained_idx] + self.heartbeat_us
                part = columns[_TICK][retained_idx]
                exceeds_band = (
                    np.abs(
                        voltages[bucket_start:bucket_end]
                        - columns["exit_voltage"][retained_idx]
                    )
                    > self.band
                )
                is_eligible = (
                    exceeds_band & (micros[bucket_start:bucket_end] < deadline)
                ) | columns["is_due"][bucket_start:bucket_end]
                if is_eligible.any():
                    retained_idx = bucket_start + is_eligible.argmax()
                    splits.append(
                        (
                            bucket_start,
                            micros[retained_idx],
                            voltages[retained_idx],
                            part,
                            False,
                        )
                    )
                elif columns["last_micros"][bucket_start] < deadline:
                    splits.append((bucket_start, deadline, 0, part, False))
                else:
                    splits.append((bucket_start, deadline, 0, part, True))
                    break
        row_idx, split_time, split_voltage, previous_part, is_unresolved = np.array(
            splits, np.int64
        ).T.copy()
        return {
            **take_rows(columns, row_idx),
            "cut_time": split_time.astype("datetime64[us]"),
            "cut_voltage": split_voltage,
            "open_part": previous_part,
            "wanted": is_unresolved.astype(bool),
        }

    def _exits(
        self, micros: np.ndarray, voltages: np.ndarray, start_indices: Sequence[int]
    ) -> dict:
        exit_by_start = {}
        for idx in start_indices:
            path = []
            while idx < len(micros) and idx not in exit_by_start:
                path.append(idx)
                idx = self._next_kept(micros, voltages, idx)
            exit_by_start |= dict.fromkeys(
                path, exit_by_start[idx] if idx in exit_by_start else path[-1]
            )
        return exit_by_start

    def _next_kept(self, micros: np.ndarray, voltages: np.ndarray, idx: int) -> int:
        start, chunk_size = idx + 1, 64
        heartbeat_idx = max(
            int(micros.searchsorted(micros[idx] + self.heartbeat_us)), start
        )
        while start < heartbeat_idx:
            exceeds_band = (
                np.abs(
                    voltages[start : min(start + chunk_size, heartbeat_idx)]
                    - voltages[idx]
                )
                > self.band
            )
            if exceeds_band.any():
                return start + int(exceeds_band.argmax())
            start = start + chunk_size
            chunk_size = 4 * chunk_size
        return heartbeat_idx
