"""Detect anomalous tank-days against each tank's baseline and identify the likely cause."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ullage.functions.clock import to_calendar_date
from ullage.functions.columns import clamp, round_for_report
from ullage.functions.level import STANDARD_MODEL, LevelModel
from ullage.operators.neighbours import with_neighbours
from ullage.operators.slicing import SliceConfig, apply_in_slices
from ullage.operators.steady import (
    QUARTER,
    QUARTERS_PER_HOUR,
    REFILL_LITERS,
    tank_window,
    drop_within_hour,
    build_steady_series,
)
from ullage.schema import DATE_COL, MAX_VOLTAGE, TANK_COL, TIME_COL, VOLTAGE_COL


class Signal(NamedTuple):
    """The suspected cause of a high signal value, and the floor on its day-to-day spread."""

    suspicion: str
    min_spread: float


SIGNALS = {
    "jitter_liters": Signal("failing_sensor", 0.25),
    "frozen_share": Signal("failing_sensor", 0.025),
    "off_scale_share": Signal("failing_sensor", 0.015),
    "idle_loss_per_hour": Signal("slow_leak", 0.04),
    "sharpest_drop_liters": Signal("tampering", 1.5),
}

# Converts a median absolute deviation to a standard deviation for normally distributed data.
_MAD_TO_SIGMA = 1.4826
# Pseudo-count of normal readings added to each day, to stabilise ratios on days with few readings.
_PRIOR_READINGS = 10
_IDLE_SPAN_HOURS = 3


def score_tank_days(
    readings: DataFrame,
    threshold: float = 6.0,
    min_days: int = 7,
    model: LevelModel = STANDARD_MODEL,
) -> DataFrame:
    """Return one row per tank-day with its signals, ``score`` and, if ``abnormal``, ``suspicion``.

    A tank's baseline is the median of each signal over its days. The score is the largest robust
    z-score above that baseline, and ``top_signal`` names the signal. A failing-sensor signal above
    the threshold takes priority, since a faulty sensor also causes false leak and theft signals.
    Tanks with fewer than ``min_days`` days are scored but never flagged as abnormal.
    """
    daily_signals = _compute_sensor_signals(readings, model).join(
        _compute_fuel_signals(readings, model), [TANK_COL, DATE_COL]
    )
    baseline_window = Window.partitionBy(TANK_COL)

    def excess_col(name: str) -> Column:
        return F.col(f"{name}_excess")

    def score_signal(name: str, signal: Signal) -> Column:
        robust_std = _MAD_TO_SIGMA * F.median(F.abs(excess_col(name))).over(
            baseline_window
        )
        score = F.greatest(
            excess_col(name) / F.greatest(robust_std, F.lit(signal.min_spread)),
            F.lit(0.0),
        )
        return F.struct(
            (score > threshold) & F.lit(signal.suspicion == "failing_sensor"),
            round_for_report(score, 3).alias("score"),
            F.lit(name).alias("top_signal"),
            F.lit(signal.suspicion).alias("suspicion"),
        )

    is_abnormal = (F.col("worst.score") > threshold) & (
        F.count("*").over(baseline_window) >= min_days
    )
    return (
        daily_signals.withColumns(
            {
                f"{n}_excess": F.col(n) - F.median(n).over(baseline_window)
                for n in SIGNALS
            }
        )
        .withColumn(
            "worst", F.greatest(*(score_signal(*item) for item in SIGNALS.items()))
        )
        .withColumn("abnormal", is_abnormal)
        .select(
            TANK_COL,
            DATE_COL,
            "worst.score",
            "abnormal",
            F.when(F.col("abnormal"), F.col("worst.suspicion")).alias("suspicion"),
            F.when(F.col("worst.score") > 0, F.col("worst.top_signal")).alias(
                "top_signal"
            ),
            *(round_for_report(name, 4).alias(name) for name in SIGNALS),
        )
    )


def _compute_sensor_signals(readings: DataFrame, model: LevelModel) -> DataFrame:
    """Compute jitter and the shares of frozen and off-scale readings per tank-day."""
    liters = model.liters()
    voltage = F.col(VOLTAGE_COL)
    order_cols = [TIME_COL, VOLTAGE_COL]

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "change": F.abs(liters - F.lag(liters).over(window)),
            "frozen": voltage == F.lag(voltage).over(window),
        }

    def aggregate_signals(df: DataFrame, slicing: SliceConfig) -> DataFrame:
        deduplicated = slicing.collapse(df, order_cols)
        lagged = with_neighbours(
            deduplicated, slicing, build_lag_columns, order=order_cols, same_day=True
        )
        smoothed_count = F.count("*") + _PRIOR_READINGS
        return lagged.groupBy(TANK_COL, DATE_COL).agg(
            (F.sum(clamp(F.col("change"), 0, REFILL_LITERS)) / smoothed_count).alias(
                "jitter_liters"
            ),
            (F.count_if("frozen") / smoothed_count).alias("frozen_share"),
            (F.count_if(voltage.isin(0, MAX_VOLTAGE)) / smoothed_count).alias(
                "off_scale_share"
            ),
        )

    return apply_in_slices(readings, aggregate_signals)


def _compute_fuel_signals(readings: DataFrame, model: LevelModel) -> DataFrame:
    """Compute each tank-day's sharpest drop and idle loss rate; only a leak persists while idle."""
    idle_window = tank_window().rangeBetween(-_IDLE_SPAN_HOURS * QUARTERS_PER_HOUR, 0)
    hours = (F.col(QUARTER) - F.first(QUARTER).over(idle_window)) / QUARTERS_PER_HOUR
    loss = F.first("steady").over(idle_window) - F.col("steady")
    is_valid_window = (hours >= _IDLE_SPAN_HOURS - 1) & (
        F.max("step").over(idle_window) <= REFILL_LITERS
    )
    return (
        build_steady_series(readings, model)
        .withColumns(
            {
                "drop": drop_within_hour(),
                "rate": F.when(is_valid_window, F.abs(loss) / hours),
            }
        )
        .groupBy(TANK_COL, to_calendar_date("quarter_start").alias(DATE_COL))
        .agg(
            F.percentile("rate", 0.1).alias("idle_loss_per_hour"),
            F.max("drop").alias("sharpest_drop_liters"),
        )
    )
