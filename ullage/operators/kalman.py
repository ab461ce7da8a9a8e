"""Kalman filter and smoother for a level modelled as a random walk within each day.

The recursion is written as an associative scan (Särkkä and García-Fernández, "Temporal
parallelization of Bayesian smoothers", 2021): any range of points reduces to a five-component
scan element, and two adjacent elements combine into one. Within a task, this vectorizes the loop.
Across tasks, it lets each slice of a dense day be processed independently, with the rest of the
day summarized in one context row before the slice's points and one after.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ullage.functions.clock import seconds_between
from ullage.operators.batches import Arrays, map_groups, take_rows
from ullage.operators.neighbours import with_neighbours
from ullage.operators.slicing import SLICE, SliceConfig
from ullage.schema import DATE_COL, TANK_COL, TIME_COL

# Pairs of scale factors for ``drift`` and ``noise``; the filter runs once for each pair.
NoiseScales = Sequence[tuple[float, float]]
# Scan elements are yielded one scale pair at a time, so only one set is held in memory.
ScanElementsPerScale = Iterator[np.ndarray]

_UNSCALED: NoiseScales = ((1.0, 1.0),)
_STRETCH_FIELDS = (
    f"{TANK_COL} bigint, {DATE_COL} date, {SLICE} int, stretch array<double>"
)

# Components of a scan element. Given the level x just before its range, the level at the end has
# mean GAIN * x + MEAN and variance VARIANCE. Its readings estimate x as EVIDENCE / PRECISION.
_GAIN, _MEAN, _VARIANCE, _EVIDENCE, _PRECISION = range(5)


def with_gaps(points_df: DataFrame, slicing: SliceConfig) -> DataFrame:
    """Add ``gap_s``, the seconds since the previous point (null for the first point of each day)."""
    return with_neighbours(
        points_df,
        slicing,
        lambda window: {
            "gap_s": seconds_between(F.lag(TIME_COL).over(window), TIME_COL)
        },
        same_day=True,
    )


def observations(
    points_df: DataFrame,
    drift: Column,
    sensor_noise: Column | float,
    keep: Sequence[str],
) -> DataFrame:
    """Select the filter inputs for each point: mean ``liters``, measurement ``noise`` and ``drift``.

    ``drift`` is the process noise variance since the previous point; null resets the filter.
    ``sensor_noise`` is the variance of a single reading. Throughout this module, the columns
    listed in ``keep`` are passed through.
    """
    return points_df.select(
        TIME_COL,
        (F.col("liters_sum") / F.col("readings")).alias("liters"),
        (sensor_noise / F.col("readings")).alias("noise"),
        drift.alias("drift"),
        *keep,
    )


def filter_forward(
    observed: DataFrame, slicing: SliceConfig, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute ``filtered_liters`` and ``filter_variance`` from the day's data up to each point."""

    def apply_filter(
        columns: Arrays, _bounds: np.ndarray, elements_per_scale: ScanElementsPerScale
    ) -> Arrays:
        state = _prefix_scan(next(elements_per_scale), _combine)
        result = {
            **columns,
            "filtered_liters": state[_MEAN],
            "filter_variance": state[_VARIANCE],
        }
        return take_rows(result, _is_point(columns))

    schema = f"{_point_fields(observed, keep)}, filtered_liters double, filter_variance double"
    return _apply_with_day_context(observed, slicing, _UNSCALED, apply_filter, schema)


def run_filter_trials(
    observed: DataFrame,
    slicing: SliceConfig,
    scales: NoiseScales,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute each point's ``trials`` array: its filtered liters for each pair in ``scales``."""

    def compute_trials(
        columns: Arrays, _bounds: np.ndarray, elements_per_scale: ScanElementsPerScale
    ) -> Arrays:
        trials = np.column_stack(
            [
                _prefix_scan(elements, _combine)[_MEAN].copy()
                for elements in elements_per_scale
            ]
        )
        return take_rows({**columns, "trials": trials}, _is_point(columns))

    schema = f"{_point_fields(observed, keep)}, trials array<double>"
    return _apply_with_day_context(observed, slicing, scales, compute_trials, schema)


def smooth_both_ways(observed: DataFrame, slicing: SliceConfig) -> DataFrame:
    """Compute ``smoothed_liters`` at each point with a forward-backward pass over the whole day."""

    def apply_smoother(
        columns: Arrays, _bounds: np.ndarray, elements_per_scale: ScanElementsPerScale
    ) -> Arrays:
        elements = next(elements_per_scale)
        forward = _prefix_scan(elements, _combine)
        backward = np.pad(_suffix_scan(elements)[:, 1:], ((0, 0), (0, 1)))
        liters = (forward[_MEAN] + forward[_VARIANCE] * backward[_EVIDENCE]) / (
            1 + forward[_VARIANCE] * backward[_PRECISION]
        )
        return take_rows({**columns, "smoothed_liters": liters}, _is_point(columns))

    schema = f"{_point_fields(observed)}, smoothed_liters double"
    return _apply_with_day_context(observed, slicing, _UNSCALED, apply_smoother, schema)


def prediction_loss(
    observed: DataFrame, slicing: SliceConfig, scales: NoiseScales
) -> DataFrame:
    """Count ``updates`` and sum their ``loss`` per slice and ``setting`` (an index into ``scales``).

    The loss of an update is twice its negative log-likelihood, without the constant term.
    """

    def compute_loss(
        columns: Arrays, bounds: np.ndarray, elements_per_scale: ScanElementsPerScale
    ) -> Arrays:
        is_update = ~np.isnan(columns["drift"])
        starts = bounds[:-1]
        losses = []
        for scale, elements in zip(scales, elements_per_scale, strict=True):
            drift, noise = _scale_noise(columns, scale)
            mean, variance = np.roll(
                _prefix_scan(elements, _combine)[[_MEAN, _VARIANCE]], 1, axis=-1
            )
            innovation_variance = variance + drift + noise
            loss = (
                np.log(innovation_variance)
                + (columns["liters"] - mean) ** 2 / innovation_variance
            )
            losses.append(np.add.reduceat(np.where(is_update, loss, 0.0), starts))
        return {
            TANK_COL: np.tile(columns[TANK_COL][starts], len(scales)),
            "setting": np.repeat(np.arange(len(scales)), len(starts)),
            "updates": np.tile(
                np.add.reduceat(is_update.astype(np.int64), starts), len(scales)
            ),
            "loss": np.concatenate(losses),
        }

    schema = f"{TANK_COL} bigint, setting int, updates bigint, loss double"
    return _apply_with_day_context(observed, slicing, scales, compute_loss, schema)


def _apply_with_day_context(
    observed: DataFrame,
    slicing: SliceConfig,
    scales: NoiseScales,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each slice, adding context rows for the rest of the day if days are split."""

    def process_batch(columns: Arrays, bounds: np.ndarray) -> Arrays:
        return func(columns, bounds, _build_scan_elements(columns, scales))

    if not slicing.splits_days:
        return map_groups(
            observed,
            slicing.keys,
            [TIME_COL],
            process_batch,
            schema,
            slicing.partitions,
        )
    padded_df = observed.withColumn("side", F.lit(0)).unionByName(
        _compute_day_context(observed, slicing, scales), allowMissingColumns=True
    )
    return map_groups(
        padded_df,
        slicing.keys,
        ["side", TIME_COL],
        process_batch,
        schema,
        slicing.partitions,
    )


def _compute_day_context(
    dense: DataFrame, slicing: SliceConfig, scales: NoiseScales
) -> DataFrame:
    """Summarize the day's points before (``side`` -1) and after (``side`` 1) each slice."""

    def summarize_slices(columns: Arrays, bounds: np.ndarray) -> Arrays:
        totals = [
            np.stack(
                [
                    _prefix_scan(elements[:, start:end], _combine)[:, -1]
                    for start, end in pairwise(bounds)
                ]
            )
            for elements in _build_scan_elements(columns, scales)
        ]
        packed = np.stack(totals, axis=-1).reshape(len(bounds) - 1, -1)
        return {**take_rows(columns, bounds[:-1]), "stretch": packed}

    def build_context_rows(columns: Arrays, bounds: np.ndarray) -> Arrays:
        elements = _unpack(columns["stretch"])
        non_first_idx = np.setdiff1d(np.arange(bounds[-1]), bounds)
        before = _prefix_scan(elements, _combine)[..., non_first_idx - 1]
        after = _suffix_scan(elements)[..., non_first_idx]
        return {
            **take_rows(columns, np.concatenate([non_first_idx, non_first_idx - 1])),
            "side": np.repeat([-1, 1], len(non_first_idx)),
            "stretch": np.vstack(np.concatenate([before, after], axis=-1)).T,
        }

    summaries_df = map_groups(
        dense,
        slicing.keys,
        [TIME_COL],
        summarize_slices,
        _STRETCH_FIELDS,
        slicing.partitions,
    )
    return map_groups(
        summaries_df,
        [TANK_COL, DATE_COL],
        [SLICE],
        build_context_rows,
        f"{_STRETCH_FIELDS}, side int",
    )


def _point_fields(observed: DataFrame, keep: Sequence[str] = ()) -> str:
    return observed.select(TANK_COL, TIME_COL, *keep).schema.toNullable().toDDL()


def _is_point(columns: Arrays) -> np.ndarray:
    return ~np.isnan(columns["liters"])


def _scale_noise(
    columns: Arrays, scale: tuple[float, float]
) -> tuple[np.ndarray, np.ndarray]:
    drift_factor, noise_factor = scale
    return drift_factor * columns["drift"], noise_factor * columns["noise"]


def _unpack(packed: np.ndarray) -> np.ndarray:
    return np.stack(packed, axis=-1).reshape(5, -1, len(packed))


def _build_scan_elements(columns: Arrays, scales: NoiseScales) -> ScanElementsPerScale:
    """Yield a (5, rows) array of per-row scan elements for each pair in ``scales``.

    A day's first point has zero gain and zero evidence. No information propagates across it in
    either direction, so a single scan can cover multiple days.
    """
    liters = columns["liters"]
    is_reset = np.isnan(columns["drift"])
    is_context = ~_is_point(columns)
    for scale_idx, scale in enumerate(scales):
        drift, noise = _scale_noise(columns, scale)
        precision = np.where(is_reset, 0.0, 1 / (drift + noise))
        kalman_gain = np.where(is_reset, 1.0, drift * precision)
        elements = np.stack(
            [
                noise * precision,
                kalman_gain * liters,
                kalman_gain * noise,
                precision * liters,
                precision,
            ]
        )
        if is_context.any():
            elements[:, is_context] = _unpack(columns["stretch"][is_context])[
                :, scale_idx
            ]
        yield elements


def _combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    damping = 1 / (1 + first[_VARIANCE] * second[_PRECISION])
    forward_gain = second[_GAIN] * damping
    backward_gain = first[_GAIN] * damping
    return np.stack(
        [
            forward_gain * first[_GAIN],
            forward_gain * (first[_MEAN] + first[_VARIANCE] * second[_EVIDENCE])
            + second[_MEAN],
            forward_gain * first[_VARIANCE] * second[_GAIN] + second[_VARIANCE],
            backward_gain * (second[_EVIDENCE] - second[_PRECISION] * first[_MEAN])
            + first[_EVIDENCE],
            backward_gain * second[_PRECISION] * first[_GAIN] + first[_PRECISION],
        ]
    )


def _prefix_scan(elements: np.ndarray, combine: Callable) -> np.ndarray:
    """Compute an inclusive prefix scan along the last axis by recursively combining adjacent pairs."""
    if elements.shape[-1] < 2:
        return elements
    pair_prefixes = _prefix_scan(
        combine(elements[..., :-1:2], elements[..., 1::2]), combine
    )
    even_elements = elements[..., 2::2]
    prefixes = np.empty_like(elements)
    prefixes[..., 0] = elements[..., 0]
    prefixes[..., 1::2] = pair_prefixes
    prefixes[..., 2::2] = combine(
        pair_prefixes[..., : even_elements.shape[-1]], even_elements
    )
    return prefixes


def _suffix_scan(elements: np.ndarray) -> np.ndarray:
    return _prefix_scan(
        elements[..., ::-1], lambda later, earlier: _combine(earlier, later)
    )[..., ::-1]
