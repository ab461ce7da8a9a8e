"""Fuel levels resampled to a regular time grid, and a compact summary for approximate lookups."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ullage.analytics.lookups import extract_request_targets
from ullage.functions.clock import (
    HOUR_S,
    QUARTER_HOUR_S,
    to_calendar_date,
    floor_time,
    from_whole_seconds,
    start_of_day,
    add_seconds,
    seconds_between,
    time_bucket_index,
)
from ullage.functions.columns import sums
from ullage.functions.level import STANDARD_MODEL, LevelModel, level_from_weights
from ullage.operators.asof import MATCHED_TIME, match_nearest
from ullage.operators.neighbours import with_neighbours
from ullage.operators.slicing import SliceConfig, apply_in_slices
from ullage.operators.smoothing import compute_level_points, aggregate_reading_points
from ullage.schema import DATE_COL, LEVEL_COL, TANK_COL, TIME_COL

SUMMARY_SCHEMA = f"{TANK_COL} bigint, quarter_start timestamp_ntz, last_time timestamp_ntz, {LEVEL_COL} double"


def build_hourly_grid(
    readings: DataFrame, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Look up the level at the start of each of the 24 hours of every tank-day with readings."""
    return compute_level_points(readings, model, _expand_to_hours)


def _expand_to_hours(points: DataFrame, _slicing: SliceConfig) -> DataFrame:
    first_per_hour = points.groupBy(
        TANK_COL, DATE_COL, F.hour(TIME_COL).alias("hour")
    ).agg(
        F.min(TIME_COL).alias(MATCHED_TIME),
        F.min_by(LEVEL_COL, TIME_COL).alias(LEVEL_COL),
    )
    # Backfill empty hours from the next point; pad the hours after the day's last point with nulls.
    day_window = Window.partitionBy(TANK_COL, DATE_COL).orderBy("hour")
    covered_hours = F.sequence(
        F.lag("hour", 1, -1).over(day_window) + 1,
        F.when(F.lead("hour").over(day_window).isNull(), 23).otherwise(F.col("hour")),
    )
    has_match = F.col("grid_hour") <= F.col("hour")
    return (
        first_per_hour.withColumn("covered", covered_hours)
        .withColumn("grid_hour", F.explode("covered"))
        .select(
            TANK_COL,
            add_seconds(start_of_day(DATE_COL), F.col("grid_hour") * HOUR_S).alias(
                "grid_time"
            ),
            *(
                F.when(has_match, F.col(name)).alias(name)
                for name in (MATCHED_TIME, LEVEL_COL)
            ),
        )
    )


def resample_linear(
    readings: DataFrame,
    step_s: int = 600,
    max_gap_s: int = HOUR_S,
    model: LevelModel = STANDARD_MODEL,
) -> DataFrame:
    """Resample liters to multiples of ``step_s``, interpolating linearly between consecutive points.

    Gaps longer than ``max_gap_s`` are not filled and nothing is extrapolated.
    """
    mean_liters = F.col("liters_sum") / F.col("readings")

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "next_time": F.lead(TIME_COL).over(window),
            "next_liters": F.lead(mean_liters).over(window),
        }

    def with_next_point(df: DataFrame, slicing: SliceConfig) -> DataFrame:
        return with_neighbours(
            aggregate_reading_points(df, slicing, model.liters()),
            slicing,
            build_lead_columns,
        )

    within_max_gap = F.col("next_time") <= add_seconds(TIME_COL, max_gap_s)
    segment_end = F.when(within_max_gap, F.col("next_time")).otherwise(F.col(TIME_COL))
    grid_time = F.col("grid_time")
    is_interpolated = (grid_time > F.col(TIME_COL)) & (grid_time < F.col("reach"))
    fraction = seconds_between(TIME_COL, grid_time) / seconds_between(TIME_COL, "reach")
    delta = F.when(
        is_interpolated, (F.col("next_liters") - mean_liters) * fraction
    ).otherwise(0.0)
    return (
        apply_in_slices(readings, with_next_point)
        .withColumn("reach", segment_end)
        .withColumn(
            "tick",
            F.explode(
                F.sequence(
                    time_bucket_index(TIME_COL, step_s),
                    time_bucket_index("reach", step_s),
                )
            ),
        )
        .withColumn("grid_time", from_whole_seconds(F.col("tick") * step_s))
        .where(is_interpolated | (grid_time == F.col(TIME_COL)))
        .withColumns({"liters": mean_liters + delta, "interpolated": is_interpolated})
        .select(TANK_COL, "grid_time", "liters", "interpolated")
    )


def build_quarter_hour_summary(
    readings: DataFrame, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Return ``last_time`` and the exact level at that time per tank and quarter-hour with readings."""
    weights = model.day_weights()
    running_day_window = Window.partitionBy(TANK_COL, DATE_COL).orderBy("quarter_start")

    def summarise(df: DataFrame, slicing: SliceConfig) -> DataFrame:
        with_date = df.withColumn(DATE_COL, to_calendar_date(TIME_COL))
        # Partial aggregation before the shuffle only pays off for tanks with dense readings.
        partitioned = with_date if slicing.splits_days else slicing.gather(with_date)
        return (
            partitioned.withColumns(weights)
            .groupBy(
                TANK_COL,
                DATE_COL,
                floor_time(TIME_COL, QUARTER_HOUR_S).alias("quarter_start"),
            )
            .agg(F.max(TIME_COL).alias("last_time"), *sums(*weights))
            .withColumns(
                {name: F.sum(name).over(running_day_window) for name in weights}
            )
            .select(
                TANK_COL,
                "quarter_start",
                "last_time",
                level_from_weights().alias(LEVEL_COL),
            )
        )

    return apply_in_slices(readings, summarise)


def answer_from_summary(summary: DataFrame, requests: DataFrame) -> DataFrame:
    """Return approximate answers using only the output of :func:`build_quarter_hour_summary`.

    ``has_answer`` is exact. The level is the last one in the quarter-hour containing the exact match.
    """
    points = summary.select(TANK_COL, F.col("last_time").alias(TIME_COL), LEVEL_COL)
    answers = match_nearest(
        extract_request_targets(requests),
        points,
        [LEVEL_COL],
        forward=True,
        same_day=True,
    )
    return answers.select(
        "request_id", F.isnotnull(LEVEL_COL).alias("has_answer"), LEVEL_COL
    ).distinct()
