"""Per-tank calibration curves, defined by a manually entered table of knots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ullage.functions.calibration import interpolate
from ullage.functions.columns import row_count
from ullage.functions.level import STANDARD_MODEL, LevelModel
from ullage.operators.joins import attach, join_per_tank
from ullage.operators.slicing import SliceConfig, apply_in_slices
from ullage.operators.smoothing import smooth_each_row
from ullage.schema import READING_COLUMNS, TANK_COL, VOLTAGE_COL

CURVE_ID = "curve_id"

_SEGMENT_ENDS = ("from_voltage", "from_liters", "to_voltage", "to_liters")


def check_curves(knots: DataFrame, tanks: DataFrame, readings: DataFrame) -> DataFrame:
    """Report each curve's validation status and its tank, reading and out-of-range reading counts."""
    is_increasing = F.col("liters") > F.lag("liters").over(
        Window.partitionBy(CURVE_ID).orderBy(VOLTAGE_COL)
    )
    curve_stats = (
        _deduplicate_knots(knots)
        .withColumn("rises", is_increasing)
        .groupBy(CURVE_ID)
        .agg(
            row_count("voltages"),
            F.min(VOLTAGE_COL).alias("lowest"),
            F.max(VOLTAGE_COL).alias("highest"),
            F.bool_or("conflicts").alias("conflicts"),
            F.bool_or("rises").alias("rises"),
        )
    )
    tank_curves = tanks.select(TANK_COL, CURVE_ID).dropna()
    tank_counts = (
        tank_curves.unionByName(knots.select(CURVE_ID), allowMissingColumns=True)
        .groupBy(CURVE_ID)
        .agg(F.count(TANK_COL).alias("tanks"))
    )

    is_out_of_range = ~F.col(VOLTAGE_COL).between(F.col("lowest"), F.col("highest"))
    voltage_ranges = attach(
        tank_curves, curve_stats.select(CURVE_ID, "lowest", "highest"), [CURVE_ID]
    )
    reading_counts = (
        attach(
            readings,
            voltage_ranges,
            [TANK_COL],
            "inner",
            fact_count=tank_curves.count(),
        )
        .groupBy(CURVE_ID)
        .agg(row_count("readings"), F.count_if(is_out_of_range).alias("out_of_range"))
    )
    status = (
        F.when(F.col("voltages") < 2, "too_few_knots")
        .when(F.col("conflicts"), "conflicting")
        .when(F.col("rises"), "rising")
        .otherwise("ok")
    )
    return (
        tank_counts.join(curve_stats, CURVE_ID, "left")
        .join(reading_counts, CURVE_ID, "left")
        .fillna(0, ["voltages", "readings", "out_of_range"])
        .select(
            CURVE_ID,
            "voltages",
            status.alias("status"),
            "tanks",
            "readings",
            "out_of_range",
        )
    )


def compute_tank_curve_levels(
    readings: DataFrame,
    tanks: DataFrame,
    knots: DataFrame,
    model: LevelModel = STANDARD_MODEL,
) -> DataFrame:
    """Compute unrounded ``liters`` and ``smoothed_liters`` for each reading using its tank's curve."""
    columns = [*READING_COLUMNS, "own_curve", "liters"]

    def calibrate_and_smooth(df: DataFrame, slicing: SliceConfig) -> DataFrame:
        with_curve = join_per_tank(
            slicing.with_keys(df), slicing, tanks.select(TANK_COL, CURVE_ID)
        )
        calibrated = with_tank_curve_liters(with_curve, knots, model).select(columns)
        return smooth_each_row(calibrated, slicing, model.time_constant_s)

    return apply_in_slices(
        readings.select(*READING_COLUMNS), calibrate_and_smooth
    ).select(*columns, "smoothed_liters")


def with_tank_curve_liters(
    df: DataFrame, knots: DataFrame, model: LevelModel
) -> DataFrame:
    """Add ``liters`` using each row's ``curve_id``. If the curve is missing or has fewer than two
    distinct voltages, fall back to the model's knots and set the ``own_curve`` flag to false.
    """
    voltage = F.col(VOLTAGE_COL)
    within_lower_bound = F.isnull("from_voltage") | (voltage >= F.col("from_voltage"))
    within_upper_bound = F.isnull("to_voltage") | (voltage < F.col("to_voltage"))
    curve_liters = F.coalesce(
        interpolate(voltage, *map(F.col, _SEGMENT_ENDS)), "from_liters", "to_liters"
    )
    return attach(
        df,
        _build_segments(knots),
        [CURVE_ID],
        where=within_lower_bound & within_upper_bound,
    ).select(
        *df.columns,
        curve_liters.isNotNull().alias("own_curve"),
        F.coalesce(curve_liters, model.liters()).alias("liters"),
    )


def _deduplicate_knots(knots: DataFrame) -> DataFrame:
    has_conflict = F.min("liters") < F.max("liters")
    liters = F.when(has_conflict, F.avg("liters")).otherwise(F.min("liters"))
    by_voltage = knots.dropna(subset=[VOLTAGE_COL, "liters"]).groupBy(
        CURVE_ID, VOLTAGE_COL
    )
    return by_voltage.agg(liters.alias("liters"), has_conflict.alias("conflicts"))


def _build_segments(knots: DataFrame) -> DataFrame:
    """Build the segments between a curve's adjacent knots, plus an open-ended one at each end."""
    curve_window = Window.partitionBy(CURVE_ID).orderBy(VOLTAGE_COL)
    knot = F.struct(F.col(VOLTAGE_COL).cast("long"), "liters")
    neighbour_cols = {
        "below": F.lag(knot).over(curve_window),
        "knot": knot,
        "above": F.lead(knot).over(curve_window),
    }
    adjacent_knots = (
        _deduplicate_knots(knots)
        .withColumns(neighbour_cols)
        .dropna(how="all", subset=["below", "above"])
    )
    segments = adjacent_knots.select(CURVE_ID, "knot", "above")
    leading_segments = adjacent_knots.where(F.isnull("below")).select(
        CURVE_ID, "below", "knot"
    )
    return (
        segments.union(leading_segments)
        .select(CURVE_ID, "knot.*", "above.*")
        .toDF(CURVE_ID, *_SEGMENT_ENDS)
    )
