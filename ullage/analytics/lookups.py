"""As-of fuel level lookups for a single timestamp or a whole request log.

A lookup returns the level of the tank's first reading at or after the target, with the target
truncated to whole seconds. The reading must be on the same day as the target, never the next day.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ullage.analytics.curves import as_single_series, filter_by_day
from ullage.functions.clock import (
    DateTimeLike,
    to_calendar_date,
    floor_time,
    seconds_between,
    to_datetime,
    timestamp_ntz_lit,
)
from ullage.functions.level import STANDARD_MODEL, LevelModel, round_level
from ullage.operators.asof import MATCHED_TIME, TARGET, match_smoothed
from ullage.operators.replay import AS_OF, levels_as_of
from ullage.operators.smoothing import Decay, with_point_totals
from ullage.schema import DATE_COL, LEVEL_COL, TANK_COL, TIME_COL

# Response message used when no reading matches.
NO_DATA_MESSAGE = "No Valid Data Available"


def level_at(
    readings: DataFrame, target: DateTimeLike, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Return each tank's ``matched_time`` and ``fuel_level`` for one target, omitting unmatched tanks.

    One level per tank needs no sort: readings before the target are aggregated during the scan.
    """
    target_time = timestamp_ntz_lit(to_datetime(target).replace(microsecond=0))

    def compute_decay(start: Column, end: Column) -> Column:
        return F.exp(-seconds_between(start, end) / model.time_constant_s)

    is_candidate = F.col(TIME_COL) >= target_time
    weight = F.when(is_candidate, 1.0).otherwise(
        compute_decay(F.col(TIME_COL), target_time)
    )
    partial_sums = (
        filter_by_day(readings, target)
        .groupBy(TANK_COL, F.when(is_candidate, F.col(TIME_COL)).alias("candidate"))
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(weight * model.liters()).alias("liters"),
        )
    )

    def sum_through_match(col_name: str) -> Column:
        sum_before_target = F.sum(
            F.when(F.isnull("candidate"), F.col(col_name)).otherwise(0.0)
        )
        return sum_before_target * compute_decay(
            target_time, F.min("candidate")
        ) + F.min_by(col_name, "candidate")

    level = round_level(sum_through_match("liters") / sum_through_match("weight"))
    return (
        partial_sums.groupBy(TANK_COL)
        .agg(F.min("candidate").alias(MATCHED_TIME), level.alias(LEVEL_COL))
        .where(F.isnotnull(MATCHED_TIME))
    )


def get_level_response(
    readings: DataFrame,
    target: DateTimeLike,
    tank_id: int | None = None,
    model: LevelModel = STANDARD_MODEL,
) -> DataFrame:
    """Return exactly one response row for a tank, or for a single-sensor store if ``tank_id`` is None."""
    series = (
        as_single_series(readings)
        if tank_id is None
        else readings.where(F.col(TANK_COL) == tank_id)
    )
    return (
        level_at(series, target, model)
        .agg(F.max(LEVEL_COL).alias(LEVEL_COL))
        .select(_response_columns())
    )


def extract_request_targets(requests: DataFrame, *columns: str) -> DataFrame:
    """Select each request's ID, tank, ``target`` truncated to whole seconds, and extra ``columns``.

    Lookups scan their targets several times, so deduplicate the results rather than the targets.
    """
    target = floor_time("target_date_time").alias(TARGET)
    return requests.select("request_id", TANK_COL, target, *columns)


def look_up_levels(
    readings: DataFrame,
    targets: DataFrame,
    model: LevelModel = STANDARD_MODEL,
    *,
    forward: bool = True,
    same_day: bool = True,
) -> DataFrame:
    """Add ``matched_time`` and ``fuel_level`` by as-of join on tank and ``target``; null if unmatched."""
    totals = with_point_totals(readings, model.liters())
    decays = {LEVEL_COL: Decay(model.time_constant_s)}
    matched = match_smoothed(
        targets, totals, decays, forward=forward, same_day=same_day
    )
    return matched.withColumn(LEVEL_COL, round_level(F.col(LEVEL_COL)))


def answer_requests(
    readings: DataFrame, requests: DataFrame, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Return one response per request: a single-precision level, or 0.0 and a ``message`` if unmatched."""
    answers = look_up_levels(readings, extract_request_targets(requests), model)
    return (
        answers.select("request_id", LEVEL_COL)
        .distinct()
        .select("request_id", *_response_columns())
    )


def get_last_known_levels(
    readings: DataFrame, requests: DataFrame, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Return the latest level at or before each request's target, on any day, and its age in seconds."""
    targets = extract_request_targets(requests)
    answers = look_up_levels(readings, targets, model, forward=False, same_day=False)
    age_s = seconds_between(MATCHED_TIME, TARGET)
    return answers.select(
        "request_id", MATCHED_TIME, LEVEL_COL, age_s.alias("age_s")
    ).distinct()


def audit_matches(
    readings: DataFrame, requests: DataFrame, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Report each request's matched reading and its offset from the target, or why none matched."""
    targets = extract_request_targets(requests).withColumn(
        DATE_COL, to_calendar_date(TARGET)
    )
    unmatched_reason = (
        F.when(F.col("reported"), "after_last")
        .when(F.bool_or("reported").over(Window.partitionBy(TANK_COL)), "empty_day")
        .otherwise("no_readings")
    )
    reasons_by_tank_day = (
        readings.select(
            TANK_COL,
            to_calendar_date(TIME_COL).alias(DATE_COL),
            F.lit(True).alias("reported"),
        )
        .unionByName(
            targets.select(TANK_COL, DATE_COL).dropna(), allowMissingColumns=True
        )
        .groupBy(TANK_COL, DATE_COL)
        .agg(F.bool_or("reported").alias("reported"))
        .select(TANK_COL, DATE_COL, unmatched_reason.alias("excuse"))
    )
    matched_label = F.when(F.isnotnull(MATCHED_TIME), "matched")
    outcome = F.coalesce(matched_label, "excuse", F.lit("incomplete"))
    return (
        look_up_levels(readings, targets, model)
        .join(reasons_by_tank_day, [TANK_COL, DATE_COL], "left")
        .withColumns(
            {"outcome": outcome, "ahead_s": seconds_between(TARGET, MATCHED_TIME)}
        )
        .select("request_id", "outcome", MATCHED_TIME, "ahead_s", LEVEL_COL)
        .distinct()
    )


def compare_point_in_time_answers(
    readings: DataFrame, requests: DataFrame, model: LevelModel = STANDARD_MODEL
) -> DataFrame:
    """Compare each request's level from the rows stored at request time with its level from all rows."""
    as_of_times = {
        "level_then": F.col("requested_at"),
        "level_now": timestamp_ntz_lit(datetime.max),
    }
    targets = extract_request_targets(requests, "requested_at").withColumn(
        AS_OF, F.explode(F.array(*as_of_times.values()))
    )
    level_aggs = [
        F.max(F.when(F.col(AS_OF) == as_of_time, F.col(LEVEL_COL))).alias(name)
        for name, as_of_time in as_of_times.items()
    ]
    return (
        levels_as_of(readings, targets, model)
        .groupBy("request_id")
        .agg(*level_aggs)
        .withColumn("changed", ~F.col("level_then").eqNullSafe(F.col("level_now")))
    )


def _response_columns() -> list[Column]:
    return [
        F.coalesce(LEVEL_COL, F.lit(0.0)).cast("float").alias(LEVEL_COL),
        F.when(F.isnull(LEVEL_COL), NO_DATA_MESSAGE).alias("message"),
    ]
