"""Daily fleet-wide metrics, computed cheaply using sketches that merge before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ullage.functions.clock import to_calendar_date
from ullage.functions.columns import row_count
from ullage.functions.level import STANDARD_MODEL, LevelModel
from ullage.schema import DATE_COL, READING_COLUMNS, TANK_COL, TIME_COL

# 2^14 HyperLogLog registers give a standard error of about 0.8 percent in 8 KB.
_SKETCH_BITS = 14
_RANK_ACCURACY = 1000
_WEEK_DAYS = 7


def compute_liters_quantiles(
    readings: DataFrame, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Estimate the daily p05, p50 and p95 of liters, with a relative rank error of at most 0.1%."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = F.percentile_approx(
        model.liters(), list(quantiles.values()), _RANK_ACCURACY
    )
    return readings.groupBy(to_calendar_date(TIME_COL).alias(DATE_COL)).agg(
        row_count("readings"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )


def estimate_distinct_counts(readings: DataFrame) -> DataFrame:
    """Return daily row counts and estimates of distinct readings, active tanks and trailing 7-day
    active tanks. The 7-day estimate merges the daily sketches, so the input is scanned only once.
    """
    daily_df = readings.groupBy(to_calendar_date(TIME_COL).alias("day")).agg(
        row_count("stored_rows"),
        F.hll_sketch_agg(F.xxhash64(*READING_COLUMNS), _SKETCH_BITS).alias("readings"),
        F.hll_sketch_agg(TANK_COL, _SKETCH_BITS).alias("tanks"),
    )
    daily_metrics = {
        "stored_rows": F.col("stored_rows"),
        "distinct_readings": F.hll_sketch_estimate("readings"),
        "active_tanks": F.hll_sketch_estimate("tanks"),
    }
    is_same_day = F.col("days_later") == 0
    return (
        daily_df.withColumn("days_later", F.explode(F.lit(list(range(_WEEK_DAYS)))))
        .groupBy(F.date_add("day", "days_later").alias(DATE_COL))
        .agg(
            *(
                F.max(F.when(is_same_day, value)).alias(name)
                for name, value in daily_metrics.items()
            ),
            F.hll_sketch_estimate(F.hll_union_agg("tanks")).alias("active_tanks_7d"),
        )
        .where(F.isnotnull("stored_rows"))
    )


def find_frequent_tank_days(
    requests: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the tank-days that account for at least ``min_share`` of requests.

    Requests with a null ID, tank or target time are ignored. Deduplicating the request log is the
    only large shuffle. After that, exact counts are as cheap as a sketch.
    """
    counts_df = (
        requests.select(
            "request_id",
            TANK_COL,
            to_calendar_date("target_date_time").alias("target_date"),
        )
        .dropna()
        .distinct()
        .groupBy(TANK_COL, "target_date")
        .agg(row_count("requests"))
    )
    return counts_df.where(
        F.col("requests") >= counts_df.agg(F.sum("requests") * min_share).scalar()
    )
