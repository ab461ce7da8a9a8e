"""An adaptive Kalman filter whose process and sensor noise depend on the vehicle's motion state.

When parked, readings are precise and the level is constant. When driving, sloshing adds noise and
the level falls. The filter resets at a refuel or drain and ignores spikes. Sensor noise is
estimated per tank from the readings; process noise is tuned against manual measurements.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ullage.analytics.sensors import MAX_PLAUSIBLE_LITERS, filter_plausible_checks
from ullage.functions.columns import clamp
from ullage.functions.level import STANDARD_MODEL, LevelModel
from ullage.models.regimes import DRIVING, PARKED, with_point_features, with_regime
from ullage.models.ridge import fit_ridge, prediction
from ullage.operators import kalman
from ullage.operators.asof import (
    IS_CANDIDATE,
    TARGET,
    evaluate_at_candidates,
    match_nearest,
)
from ullage.operators.joins import attach
from ullage.operators.slicing import DensityProfile, SliceConfig, measure_density
from ullage.operators.smoothing import aggregate_reading_points
from ullage.operators.steady import REFILL_LITERS
from ullage.schema import TANK_COL, TIME_COL
from ullage.sources.workspace import cached, materialize

# Baseline process noise in liters squared per second, and the candidate scale factors evaluated
# against manual measurements. The first factor is the default when there are no measurements.
_PROCESS_NOISE = {PARKED: 1e-5, DRIVING: 1e-3}
_FACTORS = (1.0, 0.1, 0.3, 3.0, 10.0)

_MIN_SENSOR_NOISE = 1e-3
_UNKNOWN_VARIANCE = 1e6
# For Gaussian noise, the ratio of variance to the squared median absolute change between readings.
_VARIANCE_PER_SQUARED_CHANGE = 1.099
_WORST_MISS_LITERS = 3.0


@dataclass(frozen=True)
class AdaptiveLevels:
    """The filtered series and the tuned process noise for the parked and driving states."""

    levels: DataFrame
    process_noise: dict[str, float]


def adaptive_filter(
    readings: DataFrame, checks: DataFrame, model: LevelModel = STANDARD_MODEL
) -> AdaptiveLevels:
    """Compute ``regime``, raw ``liters``, ``filtered_liters`` and variance per tank and timestamp.

    ``corrected_liters`` also removes the tank's calibration error, estimated from manual
    measurements. Regime detection looks up to three readings ahead, so use this on historical
    data only, not on live data.
    """

    def extract_features(df: DataFrame, slicing: SliceConfig) -> DataFrame:
        return with_point_features(
            aggregate_reading_points(df, slicing, model.liters()), slicing
        )

    def run_filter(df: DataFrame, slicing: SliceConfig) -> DataFrame:
        return kalman.filter_forward(
            slicing.with_keys(df), slicing, keep=["regime", "liters"]
        )

    targets = filter_plausible_checks(checks, "checked_at").withColumnRenamed(
        "checked_at", TARGET
    )
    density = measure_density(
        readings.select(TANK_COL, TIME_COL).union(targets.select(TANK_COL, TARGET))
    )
    with cached(density.apply(readings, extract_features)) as features:
        observations = materialize(
            _build_observations(with_regime(features)), "observations"
        )

    trials = _evaluate_noise_factors(observations, density, targets)
    calibration = _fit_residual_lines(trials)
    factors = _select_noise_factors(attach(trials, calibration, [TANK_COL], "inner"))

    tuned = observations.withColumn(
        "drift", F.col("drift") * _select_by_motion(factors)
    )
    filtered = density.apply(tuned.drop("motion"), run_filter)
    corrected = clamp(
        F.col("filtered_liters") + prediction(_calibration_features()),
        0,
        MAX_PLAUSIBLE_LITERS,
    )
    levels = attach(filtered, calibration, [TANK_COL]).select(
        *filtered.columns, corrected.alias("corrected_liters")
    )
    return AdaptiveLevels(
        levels, {motion: q * factors[motion] for motion, q in _PROCESS_NOISE.items()}
    )


def _select_by_motion(values: dict) -> Column:
    return F.when(F.col("motion") == DRIVING, values[DRIVING]).otherwise(values[PARKED])


def _build_observations(classified: DataFrame) -> DataFrame:
    def estimate_sensor_noise(motion: str) -> Column:
        change_centiliters = F.rint(clamp(F.abs("change"), 0, REFILL_LITERS) * 100)
        median_change = (
            F.median(F.when(F.col("motion") == motion, change_centiliters)) / 100
        )
        return (median_change**2 * _VARIANCE_PER_SQUARED_CHANGE).alias(motion)

    noise_by_tank = classified.groupBy(TANK_COL).agg(
        *map(estimate_sensor_noise, _PROCESS_NOISE)
    )
    sensor_noise = _select_by_motion(
        {motion: F.col(motion) for motion in _PROCESS_NOISE}
    )
    noise = F.when(F.col("is_spike"), _UNKNOWN_VARIANCE).otherwise(
        F.greatest(sensor_noise, F.lit(_MIN_SENSOR_NOISE))
    )
    shift_variance = F.when(F.isnotnull("shift"), _UNKNOWN_VARIANCE).otherwise(0.0)
    drift = F.col("gap_s") * _select_by_motion(_PROCESS_NOISE) + shift_variance
    points = attach(classified, materialize(noise_by_tank, "sensor-noise"), [TANK_COL])
    return kalman.observations(
        points, drift, noise, keep=[TANK_COL, "motion", "regime"]
    )


def _evaluate_noise_factors(
    observations: DataFrame, density: DensityProfile, targets: DataFrame
) -> DataFrame:
    """As-of join each check to the preceding ``filtered_liters`` for every noise factor ``trial``."""
    scales = [(factor, 1.0) for factor in _FACTORS]

    def run_trials(df: DataFrame, slicing: SliceConfig) -> DataFrame:
        return kalman.run_filter_trials(
            df, slicing, scales, keep=["motion", IS_CANDIDATE]
        )

    trials = evaluate_at_candidates(
        targets, observations.drop("regime"), density, run_trials
    )
    matched = match_nearest(
        targets,
        trials,
        ["motion", "trials"],
        forward=False,
        same_day=True,
        density=density,
    )
    exploded_trials = F.posexplode("trials").alias("trial", "filtered_liters")
    return materialize(
        matched.select(TANK_COL, "motion", "measured_liters", exploded_trials), "trials"
    )


def _calibration_features() -> dict[str, Column]:
    return {"offset": F.lit(1.0), "gain": F.col("filtered_liters") / 40 - 1}


def _residual() -> Column:
    return F.col("measured_liters") - F.col("filtered_liters")


def _fit_residual_lines(trials: DataFrame) -> DataFrame:
    """Fit a line to each tank's residuals, so that calibration error is not attributed to the filter."""
    inliers = trials.where(F.abs(_residual()) < 3 * REFILL_LITERS)
    return materialize(
        fit_ridge(
            inliers, [TANK_COL], _calibration_features(), _residual(), penalty=1.0
        ),
        "lines",
    )


def _select_noise_factors(trials: DataFrame) -> dict[str, float]:
    """Select the factor with the lowest clipped mean absolute error after calibration, per motion state."""
    error = clamp(
        F.abs(_residual() - prediction(_calibration_features())), 0, _WORST_MISS_LITERS
    )
    scores = trials.groupBy("motion", "trial").agg(F.avg(error).alias("error"))
    best_trials = scores.groupBy("motion").agg(
        F.min_by("trial", F.struct(F.round("error", 6), "trial"))
    )
    trial_by_motion = dict(best_trials.collect())
    return {
        motion: _FACTORS[trial_by_motion.get(motion, 0)] for motion in _PROCESS_NOISE
    }
