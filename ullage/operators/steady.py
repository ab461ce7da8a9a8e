"""The steady series: a tank's liters after a two-stage median filter removes slosh and spikes."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ullage.functions.clock import (
    HOUR_S,
    QUARTER_HOUR_S,
    from_whole_seconds,
    time_bucket_index,
)
from ullage.functions.level import STANDARD_MODEL, LevelModel
from ullage.operators.slicing import DensityProfile, SliceConfig, measure_density
from ullage.operators.tasks import shuffle_by
from ullage.schema import TANK_COL, TIME_COL, VOLTAGE_COL

QUARTER = "quarter"
QUARTERS_PER_HOUR = HOUR_S // QUARTER_HOUR_S
REFILL_LITERS = 6.0


def tank_window() -> WindowSpec:
    """Return an ordered window over a tank's steady series (at most 96 rows a day, even if dense)."""
    return Window.partitionBy(TANK_COL).orderBy(QUARTER)


def build_steady_series(
    readings: DataFrame, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Return one row per tank and clock-aligned quarter-hour that has readings.

    ``steady`` is a centered three-row rolling median of the quarter-hour median liters. The first
    and last rows keep their own median. ``step`` is the change from the previous row, including
    across gaps and midnight, and is null in the first row.
    """
    density = measure_density(readings)
    medians = shuffle_by(
        _compute_quarter_hour_medians(readings, model, density),
        [TANK_COL],
        density.partitions,
    )
    median = F.col("median")
    prev_median = F.lag(median).over(tank_window())
    next_median = F.lead(median).over(tank_window())
    steady = F.when(prev_median.isNull() | next_median.isNull(), median).otherwise(
        _median_of_three(prev_median, median, next_median)
    )
    return medians.select(
        TANK_COL,
        QUARTER,
        from_whole_seconds(F.col(QUARTER) * QUARTER_HOUR_S).alias("quarter_start"),
        steady.alias("steady"),
    ).withColumn("step", F.col("steady") - F.lag("steady").over(tank_window()))


def _compute_quarter_hour_medians(
    readings: DataFrame, model: LevelModel, density: DensityProfile
) -> DataFrame:
    """Compute median liters per tank and quarter-hour, pre-aggregating dense tanks by voltage."""
    keys = [TANK_COL, QUARTER, VOLTAGE_COL]

    def with_counts(df: DataFrame, slicing: SliceConfig) -> DataFrame:
        bucketed_df = df.withColumn(
            QUARTER, time_bucket_index(TIME_COL, QUARTER_HOUR_S)
        )
        if slicing.splits_days:
            return bucketed_df.groupBy(keys).count()
        return bucketed_df.select(*keys, F.lit(1).alias("count"))

    liters_window = Window.partitionBy(TANK_COL, QUARTER).orderBy("liters")
    running_count, total_count = (
        F.sum("count").over(liters_window.rowsBetween(Window.unboundedPreceding, end))
        for end in (Window.currentRow, Window.unboundedFollowing)
    )
    midpoint_offset = F.col("past_middle")
    upper_median = F.when(midpoint_offset == 0, F.col("next")).otherwise(
        F.col("liters")
    )
    return (
        shuffle_by(
            density.apply(readings, with_counts),
            [TANK_COL, QUARTER],
            density.partitions,
        )
        .withColumn("liters", model.liters())
        .withColumns(
            {
                "past_middle": running_count - total_count / 2,
                "next": F.lead("liters").over(liters_window),
            }
        )
        .where((midpoint_offset >= 0) & (midpoint_offset < F.col("count")))
        .select(
            TANK_COL, QUARTER, ((F.col("liters") + upper_median) / 2).alias("median")
        )
    )


def _median_of_three(a: Column, b: Column, c: Column) -> Column:
    return F.greatest(F.least(a, b), F.least(F.greatest(a, b), c))


def is_refill() -> Column:
    """Return whether the increase from the previous row exceeds the refill threshold."""
    return F.coalesce(F.col("step") > REFILL_LITERS, F.lit(False))


def drop_within_hour() -> Column:
    """Return the drop from the preceding hour's maximum, or null if that hour has no rows."""
    past_hour_window = tank_window().rangeBetween(-QUARTERS_PER_HOUR, -1)
    return F.max("steady").over(past_hour_window) - F.col("steady")


def consumed_liters() -> Column:
    """Sum the negated non-refill steps. Noise can make this aggregate negative."""
    return F.sum(F.when(F.col("step") <= REFILL_LITERS, -F.col("step")).otherwise(0.0))


def refilled_liters() -> Column:
    """Return an aggregate expression that sums the refill steps."""
    return F.sum(F.when(is_refill(), F.col("step")).otherwise(0.0))
