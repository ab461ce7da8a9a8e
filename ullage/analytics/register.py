"""Enrich rows with attributes from the tank register, using defaults for unregistered tanks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ullage.operators.joins import join_per_tank
from ullage.operators.slicing import SliceConfig
from ullage.schema import TANK_COL

DEFAULT_RESERVE_LITERS = 10.0
UNKNOWN_DEPOT = "unknown"


def with_depot(summaries: DataFrame, tanks: DataFrame) -> DataFrame:
    """Add the manually entered ``depot``, trimmed and lowercased. Intended for a few rows per tank."""
    normalised_depot = F.nullif(F.lower(F.trim("depot")), F.lit(""))
    return summaries.join(tanks.select(TANK_COL, "depot"), TANK_COL, "left").withColumn(
        "depot", F.coalesce(normalised_depot, F.lit(UNKNOWN_DEPOT))
    )


def with_reserve(
    points: DataFrame, slicing: SliceConfig, tanks: DataFrame
) -> DataFrame:
    """Add ``reserve_liters``, the low-fuel threshold, to a sliced series."""
    joined = join_per_tank(points, slicing, tanks.select(TANK_COL, "reserve_liters"))
    return joined.fillna({"reserve_liters": DEFAULT_RESERVE_LITERS})
