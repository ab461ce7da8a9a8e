"""Sensor health: reporting gaps, stuck values, noise, and error against manual measurements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ullage.analytics.curves import compute_level_curve
from ullage.analytics.lookups import look_up_levels
from ullage.functions.clock import HOUR_S, floor_time, add_seconds, seconds_between
from ullage.functions.columns import round_for_report, row_count
from ullage.functions.level import STANDARD_MODEL, LevelModel
from ullage.operators.asof import TARGET
from ullage.operators.runs import find_runs, build_gapless_spans
from ullage.operators.slicing import SliceConfig, apply_in_slices
from ullage.schema import DATE_COL, LEVEL_COL, TANK_COL, TIME_COL, VOLTAGE_COL

MAX_PLAUSIBLE_LITERS = 100


def detect_reporting_gaps(
    readings: DataFrame, max_gap_s: int = 2 * HOUR_S
) -> DataFrame:
    """Return one row per reporting gap longer than ``max_gap_s``.

    An ongoing gap has a null ``gap_end`` and is measured up to the latest reading across all tanks.
    """
    next_start_time = F.lead("start_time").over(
        Window.partitionBy(TANK_COL).orderBy("start_time")
    )
    spans = build_gapless_spans(readings, max_gap_s, {}).withColumn(
        "next_time", next_start_time
    )
    latest_time = readings.agg(F.max(TIME_COL)).scalar()
    return spans.select(
        TANK_COL,
        F.col("end_time").alias("gap_start"),
        F.col("next_time").alias("gap_end"),
        seconds_between("end_time", F.coalesce("next_time", latest_time)).alias(
            "gap_s"
        ),
    ).where(F.col("gap_s") > max_gap_s)


def detect_stuck_runs(
    readings: DataFrame, min_readings: int = 10, min_span_s: int = HOUR_S
) -> DataFrame:
    """Return one row per constant-voltage run of distinct readings that meets both minimums."""
    is_stuck = (F.col("readings") >= min_readings) & (
        F.col("end_time") >= add_seconds("start_time", min_span_s)
    )

    def find_stuck_runs(df: DataFrame, slicing: SliceConfig) -> DataFrame:
        deduplicated = slicing.collapse(df, [TIME_COL, VOLTAGE_COL]).withColumn(
            "readings", F.lit(1)
        )
        return find_runs(
            deduplicated,
            slicing,
            labels=[VOLTAGE_COL],
            merges={"readings": F.sum},
            keep=is_stuck,
        )

    runs = apply_in_slices(readings, find_stuck_runs)
    return runs.select(TANK_COL, "start_time", "end_time", VOLTAGE_COL, "readings")


def build_noise_report(
    readings: DataFrame, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Report residuals from the smoothed level and counts of clamped readings per tank-day."""
    knot_voltages = [voltage for voltage, _ in model.knots]
    residual = F.col("liters") - F.col(LEVEL_COL)
    by_tank_day = compute_level_curve(readings, model).groupBy(TANK_COL, DATE_COL)
    return by_tank_day.agg(
        row_count("readings"),
        round_for_report(F.sqrt(F.avg(residual * residual)), 4).alias("rms_residual"),
        round_for_report(F.max(F.abs(residual)), 4).alias("max_residual"),
        F.count_if(F.col(VOLTAGE_COL) >= max(knot_voltages)).alias("clamped_empty"),
        F.count_if(F.col(VOLTAGE_COL) <= min(knot_voltages)).alias("clamped_full"),
    )


def filter_plausible_checks(checks: DataFrame, *required_cols: str) -> DataFrame:
    """Keep dip checks with liters in a plausible range (to exclude typos) and non-null ``required_cols``."""
    plausible_checks = checks.where(
        F.col("measured_liters").between(0, MAX_PLAUSIBLE_LITERS)
    )
    return plausible_checks.dropna(subset=list(required_cols))


def compute_dip_check_errors(
    readings: DataFrame, checks: DataFrame, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Compute each dip check's error: the level looked up at check time minus the measured liters."""
    targets = filter_plausible_checks(checks, "checked_at").withColumn(
        TARGET, floor_time("checked_at")
    )
    error = round_for_report(F.col(LEVEL_COL) - F.col("measured_liters"), 6)
    return look_up_levels(readings, targets, model).select(
        "check_id", TANK_COL, LEVEL_COL, error.alias("error_liters")
    )
