"""Forecast fuel consumption and time to empty for each tank."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ullage.functions.clock import DateTimeLike, to_calendar_date, timestamp_ntz_lit
from ullage.functions.columns import clamp, round_for_report, row_count
from ullage.functions.level import STANDARD_MODEL, LevelModel
from ullage.operators.steady import (
    QUARTER,
    QUARTERS_PER_HOUR,
    consumed_liters,
    is_refill,
    build_steady_series,
)
from ullage.schema import DATE_COL, TANK_COL, TIME_COL
from ullage.sources.workspace import materialize

MIN_TREND_VALUES = 4
MIN_LITERS_PER_HOUR = 0.01

# Daily use as a percentage of the tank's mean is clamped to this range to bound the median's memory.
_PERCENT_RANGE = (5, 500)


def estimate_time_to_empty(steady_series: DataFrame) -> DataFrame:
    """Return each tank's latest liters, burn rate since the last refill, and hours until empty."""
    is_segment_start = is_refill() | F.isnull("step")
    last_segment_start = F.max(F.when(is_segment_start, F.col(QUARTER))).over(
        Window.partitionBy(TANK_COL)
    )
    burn_rate = F.when(
        F.count("*") >= MIN_TREND_VALUES, -F.regr_slope("steady", "hours")
    )
    last_liters = F.max_by("steady", QUARTER)
    return (
        steady_series.withColumn(
            "hours", (F.col(QUARTER) - last_segment_start) / QUARTERS_PER_HOUR
        )
        .where(F.col("hours") >= 0)
        .groupBy(TANK_COL)
        .agg(
            round_for_report(last_liters, 3).alias("last_liters"),
            round_for_report(burn_rate, 3).alias("liters_per_hour"),
            round_for_report(
                F.when(burn_rate > MIN_LITERS_PER_HOUR, last_liters / burn_rate), 3
            ).alias("hours_left"),
        )
    )


def compute_daily_consumption(
    readings: DataFrame, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Return the unrounded liters ``used`` for each tank-day that has readings."""
    by_tank_day = build_steady_series(readings, model).groupBy(
        TANK_COL, to_calendar_date("quarter_start").alias(DATE_COL)
    )
    return by_tank_day.agg(consumed_liters().alias("used"))


def forecast_consumption(
    readings: DataFrame,
    first_day: DateTimeLike,
    horizon_days: int = 7,
    model: LevelModel = STANDARD_MODEL,
) -> DataFrame:
    """Return ``forecast_liters`` per tank for ``horizon_days`` days starting at ``first_day``.

    Only earlier readings are used. The forecast is a tank's typical consumption times the fleet's
    day-of-week seasonality. Both are medians, since a theft or a day after a long data gap would
    skew a mean. The tank's ``mean_liters`` is included as a baseline.
    """
    start_date = to_calendar_date(timestamp_ntz_lit(first_day))
    daily_consumption = compute_daily_consumption(
        readings.where(to_calendar_date(TIME_COL) < start_date), model
    )
    history = materialize(
        daily_consumption.withColumn(
            "mean_liters", F.avg("used").over(Window.partitionBy(TANK_COL))
        ),
        "daily-use",
    )

    percent_of_mean = clamp(
        F.rint(100 * F.col("used") / F.col("mean_liters")), *_PERCENT_RANGE
    )
    by_weekday = history.where(F.col("mean_liters") > 0).groupBy(F.weekday(DATE_COL))
    weekday_medians = dict(by_weekday.agg(F.median(percent_of_mean)).collect())
    seasonality = F.lit(
        [round(weekday_medians.get(weekday, 100)) for weekday in range(7)]
    )

    seasonal_index = seasonality[F.weekday(DATE_COL)]
    base_consumption = F.greatest(
        F.percentile(F.col("used") / seasonal_index, 0.5, seasonal_index), F.lit(0.0)
    )
    forecast = round_for_report(
        F.col("typical") * seasonality[F.weekday("forecast_date")], 3
    )
    return (
        history.groupBy(TANK_COL, "mean_liters")
        .agg(base_consumption.alias("typical"))
        .withColumn(
            "forecast_date",
            F.explode(F.sequence(start_date, F.date_add(start_date, horizon_days - 1))),
        )
        .select(
            TANK_COL, "forecast_date", forecast.alias("forecast_liters"), "mean_liters"
        )
    )


def evaluate_forecast(
    forecast: DataFrame, readings: DataFrame, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Return one row with the mean absolute errors of forecast and baseline on observed days."""
    actual = compute_daily_consumption(readings, model).withColumnRenamed(
        DATE_COL, "forecast_date"
    )
    return forecast.join(actual, [TANK_COL, "forecast_date"]).agg(
        row_count("tank_days"),
        F.avg(F.abs(F.col("forecast_liters") - F.col("used"))).alias("forecast_error"),
        F.avg(F.abs(F.col("mean_liters") - F.col("used"))).alias("baseline_error"),
    )
