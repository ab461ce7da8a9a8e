"""Export tables derived from the full reading history. Each run overwrites its output."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ullage.analytics.curves import compute_level_curve
from ullage.analytics.grids import SUMMARY_SCHEMA, build_quarter_hour_summary
from ullage.functions.columns import row_count
from ullage.functions.level import STANDARD_MODEL, LevelModel
from ullage.operators.slicing import SliceConfig, apply_in_slices
from ullage.schema import (
    LEVEL_COL,
    MONTH_COL,
    READING_FIELDS,
    TABLE_SCHEMAS,
    TANK_COL,
    TIME_COL,
    VOLTAGE_COL,
)
from ullage.sources.staging import overwrite
from ullage.sources.tables import Table

LEVEL_TABLE_SCHEMA = f"{READING_FIELDS}, liters double, {LEVEL_COL} double"
DEDUPLICATED_SCHEMA = (
    f"{TABLE_SCHEMAS['fuel_readings']}, copies bigint, conflicting boolean"
)


def export_by_month(readings: DataFrame, path: str) -> DataFrame:
    """Write readings as Parquet partitioned by month, and read them back to build a manifest."""
    table = Table(readings.sparkSession, path, TABLE_SCHEMAS["fuel_readings"], TIME_COL)
    written = overwrite(table, readings)
    return written.groupBy(MONTH_COL).agg(
        row_count("readings"),
        F.count_distinct(TANK_COL).alias("tanks"),
        F.min(TIME_COL).alias("first_time"),
        F.max(TIME_COL).alias("last_time"),
        F.sum(VOLTAGE_COL).alias("analog_sum"),
    )


def write_levels(
    readings: DataFrame, path: str, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Write every reading with its liters and level, and return the table."""
    table = Table(readings.sparkSession, path, LEVEL_TABLE_SCHEMA, TIME_COL)
    return overwrite(table, compute_level_curve(readings, model))


def write_summary(
    readings: DataFrame, path: str, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Write the quarter-hour summary used for approximate queries, and return the table."""
    table = Table(readings.sparkSession, path, SUMMARY_SCHEMA, "quarter_start")
    return overwrite(table, build_quarter_hour_summary(readings, model))


def write_deduplicated(readings: DataFrame, path: str) -> DataFrame:
    """Write deduplicated readings, keeping the earliest ``stored_at``, and return the table.

    ``copies`` is a reading's original row count, and ``conflicting`` flags a different voltage for
    the same tank and timestamp. The result can be opened as a store, and ``path`` may be the path
    of the source store.
    """

    def deduplicate(df: DataFrame, slice_config: SliceConfig) -> DataFrame:
        deduplicated = slice_config.collapse(
            df, [TIME_COL, VOLTAGE_COL], {"stored_at": F.min, "copies": F.sum}
        )
        timestamp_window = Window.partitionBy(*slice_config.keys, TIME_COL)
        return deduplicated.withColumn(
            "conflicting", F.count("*").over(timestamp_window) > 1
        )

    readings_with_counts = readings.withColumn("copies", F.lit(1).cast("long"))
    table = Table(readings.sparkSession, path, DEDUPLICATED_SCHEMA, TIME_COL)
    return overwrite(table, apply_in_slices(readings_with_counts, deduplicate))
