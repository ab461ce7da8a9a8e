"""Fuel stock per tank and depot, and low-fuel detection."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ullage.analytics.register import with_depot, with_reserve
from ullage.functions.clock import (
    DAY_S,
    to_calendar_date,
    start_of_day,
    add_seconds,
    seconds_between,
)
from ullage.functions.columns import row_count, sums
from ullage.functions.level import STANDARD_MODEL, LevelModel, level_from_weights
from ullage.operators.neighbours import with_neighbours
from ullage.operators.runs import find_runs
from ullage.operators.slicing import SliceConfig
from ullage.operators.smoothing import compute_level_points
from ullage.schema import DATE_COL, LEVEL_COL, TANK_COL, TIME_COL

DAY_TOTALS = ("readings", "weight", "weighted_liters")


def compute_day_totals(
    readings: DataFrame, model: LevelModel = STANDARD_MODEL, *extra_aggs: Column
) -> DataFrame:
    """Compute each tank-day's ``last_time`` and the sums that give its closing level without a sort.

    Any ``extra_aggs`` are computed in the same pass.
    """
    weights = model.day_weights()
    return (
        readings.withColumns(weights)
        .groupBy(TANK_COL, to_calendar_date(TIME_COL).alias(DATE_COL))
        .agg(
            F.max(TIME_COL).alias("last_time"),
            row_count("readings"),
            *sums(*weights),
            *extra_aggs,
        )
    )


def build_daily_summary(
    readings: DataFrame, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Return each tank-day's opening, closing, minimum, maximum and time-weighted mean level.

    The mean weights each level by the time until the next reading, or until midnight for the last.
    """

    def build_duration_columns(window: WindowSpec) -> dict[str, Column]:
        end_time = F.coalesce(
            F.lead(TIME_COL).over(window), add_seconds(start_of_day(DATE_COL), DAY_S)
        )
        return {"held_s": seconds_between(TIME_COL, end_time)}

    points = compute_level_points(
        readings,
        model,
        partial(with_neighbours, columns=build_duration_columns, same_day=True),
    )
    return points.groupBy(TANK_COL, DATE_COL).agg(
        *sums("readings"),
        F.min_by(LEVEL_COL, TIME_COL).alias("opening_level"),
        F.max_by(LEVEL_COL, TIME_COL).alias("closing_level"),
        F.min(LEVEL_COL).alias("min_level"),
        F.max(LEVEL_COL).alias("max_level"),
        (F.sum(F.col(LEVEL_COL) * F.col("held_s")) / F.sum("held_s")).alias(
            "mean_level"
        ),
    )


def low_fuel_episodes(
    readings: DataFrame, tanks: DataFrame, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Return one row per run of consecutive levels below the tank's reserve, across days and gaps."""

    def find_low_fuel_runs(points: DataFrame, slicing: SliceConfig) -> DataFrame:
        flagged = with_reserve(points, slicing, tanks).withColumns(
            {
                "low": F.col(LEVEL_COL) < F.col("reserve_liters"),
                "min_level": F.col(LEVEL_COL),
            }
        )
        run_aggs = {"min_level": F.min}
        return find_runs(
            flagged, slicing, labels=["low"], merges=run_aggs, keep=F.col("low")
        )

    return compute_level_points(readings, model, find_low_fuel_runs).select(
        TANK_COL,
        "start_time",
        "end_time",
        F.col("next_time").alias("recovered_at"),
        "min_level",
    )


def compute_depot_stock(
    readings: DataFrame, tanks: DataFrame, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Compute each depot's closing fuel stock for every day on which any tank reported.

    A tank that did not report carries its last level forward. To avoid a row per tank per day, each
    tank contributes only its deltas, in integer centiliters, to a running total per depot.
    """
    closing_levels = compute_day_totals(readings, model).withColumn(
        "hundredths", F.rint(level_from_weights() * 100).cast("long")
    )
    previous_level = F.lag("hundredths").over(
        Window.partitionBy(TANK_COL).orderBy(DATE_COL)
    )
    depot_deltas = (
        with_depot(closing_levels.withColumn("previous", previous_level), tanks)
        .groupBy("depot", DATE_COL)
        .agg(
            row_count("reporting"),
            F.count_if(F.isnull("previous")).alias("joined"),
            F.sum(F.col("hundredths") - F.coalesce("previous", F.lit(0))).alias(
                "change"
            ),
        )
    )

    depot_window = Window.partitionBy("depot").orderBy(DATE_COL)
    reporting_dates = (
        readings.select(to_calendar_date(TIME_COL).alias(DATE_COL))
        .distinct()
        .agg(F.collect_list(DATE_COL))
    )
    forward_fill_dates = F.filter(
        "calendar",
        lambda day: (day >= F.col(DATE_COL))
        & (F.isnull("next_day") | (day < F.col("next_day"))),
    )
    reporting_count = F.when(
        F.col("stock_date") == F.col(DATE_COL), F.col("reporting")
    ).otherwise(0)
    return (
        depot_deltas.withColumns(
            {
                "tanks": F.sum("joined").over(depot_window),
                "stock_liters": F.sum("change").over(depot_window) / 100,
                "next_day": F.lead(DATE_COL).over(depot_window),
            }
        )
        .withColumn("calendar", reporting_dates.scalar())
        .withColumn("stock_date", F.explode(forward_fill_dates))
        .withColumn("carried_tanks", F.col("tanks") - reporting_count)
        .select("depot", "stock_date", "tanks", "carried_tanks", "stock_liters")
    )
