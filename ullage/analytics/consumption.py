"""Fuel consumption, refuels and losses, derived from the steady series."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ullage.analytics.register import with_depot
from ullage.functions.clock import to_calendar_date, month_of
from ullage.functions.columns import round_for_report
from ullage.operators.steady import (
    tank_window,
    consumed_liters,
    drop_within_hour,
    is_refill,
    refilled_liters,
)
from ullage.schema import DATE_COL, MONTH_COL, TANK_COL


def compute_daily_consumption(steady_df: DataFrame) -> DataFrame:
    """Sum liters consumed and refilled per tank and day, assigning each step to its end date."""
    return steady_df.groupBy(
        TANK_COL, to_calendar_date("quarter_start").alias(DATE_COL)
    ).agg(
        round_for_report(consumed_liters(), 2).alias("consumed_liters"),
        round_for_report(refilled_liters(), 2).alias("refilled_liters"),
    )


def rank_top_consumers(
    steady_df: DataFrame, tanks: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` tanks by consumption per depot and month; lower tank IDs win ties."""
    monthly_df = steady_df.groupBy(
        TANK_COL, month_of("quarter_start").alias(MONTH_COL)
    ).agg(round_for_report(consumed_liters(), 2).alias("consumed_liters"))
    # Spark applies the top-N limit per task before the shuffle, so large depots do not cause skew.
    rank_window = Window.partitionBy("depot", MONTH_COL).orderBy(
        F.desc("consumed_liters"), TANK_COL
    )
    return (
        with_depot(monthly_df, tanks)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("depot", MONTH_COL, "place", TANK_COL, "consumed_liters")
    )


def detect_refuel_events(steady_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive refill steps.

    An event starts at the quarter-hour preceding the run and ends at the run's last quarter-hour.
    """
    lagged_df = steady_df.withColumns(
        {
            "left_at": F.lag("quarter_start").over(tank_window()),
            "left_with": F.lag("steady").over(tank_window()),
        }
    )
    liters_before = F.min("left_with")
    liters_after = F.max("steady")
    runs = _group_consecutive_runs(lagged_df, is_refill())
    return runs.agg(
        F.min("left_at").alias("start_time"),
        F.max("quarter_start").alias("end_time"),
        round_for_report(liters_before, 2).alias("liters_before"),
        round_for_report(liters_after, 2).alias("liters_after"),
        round_for_report(liters_after - liters_before, 2).alias("liters_added"),
    ).drop("run_no")


def detect_sudden_drains(
    steady_df: DataFrame, max_liters_per_hour: float = 12.0
) -> DataFrame:
    """Return one row per run of quarter-hours whose drop from the preceding hour's maximum
    exceeds ``max_liters_per_hour``, the most an engine could have burned.
    """
    drops_df = steady_df.withColumn("drop", drop_within_hour())
    runs = _group_consecutive_runs(drops_df, F.col("drop") > max_liters_per_hour)
    return runs.agg(
        F.min("quarter_start").alias("start_time"),
        F.max("quarter_start").alias("end_time"),
        round_for_report(F.max("drop"), 2).alias("liters_lost"),
    ).drop("run_no")


def _group_consecutive_runs(steady_df: DataFrame, condition: Column) -> GroupedData:
    """Group each tank's consecutive rows that match ``condition`` (gaps and islands).

    The running count of non-matching rows identifies each run.
    """
    return (
        steady_df.withColumn("inside", F.coalesce(condition, F.lit(False)))
        .withColumn("run_no", F.count_if(~F.col("inside")).over(tank_window()))
        .where("inside")
        .groupBy(TANK_COL, "run_no")
    )
