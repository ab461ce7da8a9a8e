"""Tune smoother hyperparameters. All candidates are evaluated in one pass over the data."""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ullage.analytics.filters import apply_random_walk_model
from ullage.analytics.sensors import filter_plausible_checks
from ullage.functions.columns import row_count, sums
from ullage.functions.level import STANDARD_MODEL, LevelModel
from ullage.operators.asof import MATCHED_TIME, TARGET, match_smoothed
from ullage.operators.kalman import prediction_loss
from ullage.operators.smoothing import Decay, with_point_totals
from ullage.schema import TANK_COL

# Scores are compared at this many decimals, so that the order of summation cannot break a tie.
_TIE_DECIMALS = 11


def tune_time_constant(
    readings: DataFrame,
    checks: DataFrame,
    candidates_s: Sequence[int] = (60, 300, 900, 1800, 3600, 7200),
    model: LevelModel = STANDARD_MODEL,
) -> DataFrame:
    """Per time constant, its mean absolute error against dip checks, and whether it is ``chosen``.

    A check is compared with the unrounded level of its tank's last earlier reading of that day.
    The shorter time constant wins a tie.
    """
    decays = {f"level_{t}": Decay(t) for t in candidates_s}
    totals = with_point_totals(readings, model.liters())
    targets = filter_plausible_checks(checks, "checked_at").withColumn(
        TARGET, F.col("checked_at")
    )
    matched = match_smoothed(targets, totals, decays, forward=False, same_day=True)

    def score_candidate(name: str, decay: Decay) -> Column:
        error = F.avg(F.abs(F.col(name) - F.col("measured_liters")))
        return F.struct(
            F.round(error, _TIE_DECIMALS).alias("rank"),
            F.lit(decay.time_constant_s).alias("time_constant_s"),
            error.alias("mean_abs_error"),
        )

    return (
        matched.where(F.isnotnull(MATCHED_TIME))
        .agg(
            row_count("checks"),
            F.array(*(score_candidate(*item) for item in decays.items())).alias("all"),
        )
        .where(F.col("checks") > 0)
        .withColumn("score", F.explode("all"))
        .select(
            "score.time_constant_s",
            "checks",
            "score.mean_abs_error",
            (F.col("score") == F.array_min("all")).alias("chosen"),
        )
    )


def tune_kalman_noise(
    readings: DataFrame,
    process_noises: Sequence[float] = (0.001, 0.01, 0.1),
    sensor_noises: Sequence[float] = (0.25, 1.0, 4.0, 16.0),
    model: LevelModel = STANDARD_MODEL,
) -> DataFrame:
    """Grid search for the process and sensor noise that maximise each tank's likelihood.

    Ties go to the smaller process noise, then the smaller sensor noise.
    """
    param_grid = sorted(product(map(float, process_noises), map(float, sensor_noises)))
    losses = apply_random_walk_model(
        readings, 1.0, 1.0, model, partial(prediction_loss, scales=param_grid)
    )
    mean_loss = F.col("loss") / F.col("updates")
    score = F.struct(
        F.round(mean_loss, _TIE_DECIMALS), "setting", mean_loss.alias("mean_loss")
    )
    best_params = F.lit([list(params) for params in param_grid])[F.col("best.setting")]
    return (
        losses.where(F.col("updates") > 0)
        .groupBy(TANK_COL, "setting")
        .agg(*sums("updates", "loss"))
        .groupBy(TANK_COL, "updates")
        .agg(F.min(score).alias("best"))
        .select(
            TANK_COL,
            "updates",
            best_params[0].alias("process_noise"),
            best_params[1].alias("sensor_noise"),
            "best.mean_loss",
        )
    )
