"""Estimate the true fuel level with a model trained on manual measurements.

The standard level has three sources of error: smoothing lag, non-standard tanks and sensor drift.
A fleet-wide blend of fast and slow moving averages, calibrated with each tank's own curve,
corrects the first two. A small per-tank regression fits the remaining residual.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ullage.analytics.sensors import MAX_PLAUSIBLE_LITERS, filter_plausible_checks
from ullage.analytics.tank_curves import CURVE_ID, with_tank_curve_liters
from ullage.functions.clock import (
    DAY_S,
    DateTimeLike,
    seconds_between,
    timestamp_ntz_lit,
)
from ullage.functions.columns import clamp, round_for_report, row_count
from ullage.functions.level import STANDARD_MODEL, LevelModel, round_level
from ullage.models.ridge import fit_ridge, prediction
from ullage.operators.asof import MATCHED_TIME, TARGET, match_smoothed
from ullage.operators.joins import attach
from ullage.operators.smoothing import Decay, with_point_totals
from ullage.schema import MAX_VOLTAGE, READING_COLUMNS, TANK_COL, VOLTAGE_COL
from ullage.sources.workspace import materialize

_TIME_CONSTANTS_S = {"quick": 450, "slow": 1800}
_FLEET_OUTLIER_LITERS = 6.0
_TANK_OUTLIER_LITERS = (8.0, 2.0)
_RIDGE_PENALTY = 0.3


def estimate_held_out(
    readings: DataFrame,
    checks: DataFrame,
    tanks: DataFrame,
    knots: DataFrame,
    cutoff: DateTimeLike,
    model: LevelModel = STANDARD_MODEL,
) -> DataFrame:
    """Train on the checks before ``cutoff`` and predict the rest using only earlier readings.

    Returns each held-out check with its ``baseline_level``, ``estimated_liters`` and, for
    evaluation only, ``measured_liters``.
    """
    examples = materialize(
        _build_examples(readings, checks, tanks, knots, model), "level-examples"
    )
    is_training = F.col(TARGET) < timestamp_ntz_lit(cutoff)
    training = examples.where(is_training)

    fast_avg = F.col("quick")
    fleet_features = {"offset": F.lit(1.0), "trend": fast_avg - F.col("slow")}
    residual = F.col("measured_liters") - fast_avg
    weight = _robust_weight(residual, _FLEET_OUTLIER_LITERS)
    fleet_coefs = fit_ridge(
        training, [], fleet_features, residual, _RIDGE_PENALTY, weight
    ).first()
    fleet_estimate = fast_avg + sum(
        fleet_coefs[name] * value for name, value in fleet_features.items()
    )

    # Scale the features to roughly [-1, 1] so that one penalty suits all three.
    tank_features = {
        "offset": F.lit(1.0),
        "gain": (fast_avg - 40) / 30,
        "drift": seconds_between(timestamp_ntz_lit(cutoff), TARGET) / (15 * DAY_S) + 1,
    }
    residual = F.col("measured_liters") - fleet_estimate
    fleet_size = training.select(TANK_COL).distinct().count()
    scored, tank_residual = examples, residual
    for outlier_liters in _TANK_OUTLIER_LITERS:
        weight = _robust_weight(tank_residual, outlier_liters)
        tank_coefs = fit_ridge(
            scored.where(is_training),
            [TANK_COL],
            tank_features,
            residual,
            _RIDGE_PENALTY,
            weight,
        )
        scored = attach(examples, tank_coefs, [TANK_COL], fact_count=fleet_size)
        tank_residual = residual - prediction(tank_features)

    estimate = round_for_report(
        clamp(fleet_estimate + prediction(tank_features), 0, MAX_PLAUSIBLE_LITERS), 3
    )
    return scored.where(~is_training).select(
        "check_id",
        "baseline_level",
        estimate.alias("estimated_liters"),
        "measured_liters",
    )


def evaluate_held_out(estimates: DataFrame) -> DataFrame:
    """Return one row with the median absolute errors of estimate and baseline, to a milliliter."""

    def median_abs_error(name: str) -> Column:
        return F.median(F.round(F.abs(F.col(name) - F.col("measured_liters")), 3))

    return estimates.agg(
        row_count("checks"),
        median_abs_error("estimated_liters").alias("estimate_error"),
        median_abs_error("baseline_level").alias("baseline_error"),
    )


def _robust_weight(residual: Column, outlier_liters: float) -> Column:
    """Return a weight that suppresses outliers, such as checks during a refuel or sensor fault."""
    return F.pow(1 + F.pow(residual / outlier_liters, 2), -2)


def _build_examples(
    readings: DataFrame,
    checks: DataFrame,
    tanks: DataFrame,
    knots: DataFrame,
    model: LevelModel,
) -> DataFrame:
    """Join each valid check to the moving averages as of its tank's latest preceding reading."""
    decays = {
        "baseline_level": Decay(model.time_constant_s),
        **{
            name: Decay(t, total="own_sum", count="sound")
            for name, t in _TIME_CONSTANTS_S.items()
        },
    }
    with_curve = attach(
        readings.select(*READING_COLUMNS), tanks.select(TANK_COL, CURVE_ID), [TANK_COL]
    )
    calibrated = with_tank_curve_liters(with_curve, knots, model)
    in_range_flag = F.col(VOLTAGE_COL).between(1, MAX_VOLTAGE - 1).cast("long")
    totals = with_point_totals(calibrated, model.liters()).withColumns(
        {"sound": in_range_flag, "own_sum": in_range_flag * F.col("liters")}
    )

    targets = filter_plausible_checks(checks, "checked_at").select(
        "check_id", TANK_COL, F.col("checked_at").alias(TARGET), "measured_liters"
    )
    matched = match_smoothed(targets, totals, decays, forward=False, same_day=False)
    return matched.where(F.isnotnull(MATCHED_TIME)).withColumns(
        {
            "baseline_level": round_level(F.col("baseline_level")),
            **{name: F.coalesce(name, "baseline_level") for name in _TIME_CONSTANTS_S},
        }
    )
