"""Point-in-time level lookups against the stored readings.

Each query sees a different subset of its tank-day, so no single window can serve them all, and
joining queries to readings would be quadratic. Instead, the readings and queries of a tank-day
are sorted together and evaluated with range sums.

A dense tank-day is split by arrival time into replay periods (``turn``). Each period holds the
rows that arrived during it, plus a summary of all earlier arrivals with at most two rows per second.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ullage.functions.clock import (
    to_calendar_date,
    floor_time,
    time_bucket_index,
    timestamp_ntz_lit,
)
from ullage.functions.columns import row_count, sums
from ullage.functions.level import LevelModel, round_level
from ullage.operators.asof import TARGET
from ullage.operators.batches import Arrays, find_group_bounds, map_groups, take_rows
from ullage.operators.ranges import find_first_at_least, locate_queries, sums_up_to
from ullage.operators.slicing import SliceConfig, get_max_group_rows, measure_density
from ullage.schema import DATE_COL, LEVEL_COL, TANK_COL, TIME_COL
from ullage.sources.workspace import materialize

AS_OF = "as_of"

_WEIGHTS = ("weight", "weighted_liters")
_ARRIVAL_BUCKET_S = 60


def levels_as_of(
    readings_df: DataFrame, queries_df: DataFrame, model: LevelModel
) -> DataFrame:
    """Add the level to each query, using only the readings stored by its ``as_of`` time.

    The result is the level of the tank's first reading at or after ``target`` (a whole second)
    on the same day, or null if there is no such reading.
    """
    lookups_df = queries_df.select(
        TANK_COL, F.col(TARGET).alias(TIME_COL), AS_OF
    ).dropna()
    stored_df = readings_df.select(
        TANK_COL, TIME_COL, F.col("stored_at").alias(AS_OF), *_weight_columns(model)
    )
    density = measure_density(
        stored_df.select(TANK_COL, TIME_COL).unionByName(
            lookups_df.select(TANK_COL, TIME_COL)
        )
    )

    def add_replay_period(df: DataFrame, slicing: SliceConfig) -> DataFrame:
        return (
            _assign_replay_periods(df)
            if slicing.splits_days
            else df.withColumn("turn", F.lit(0))
        )

    events_df = stored_df.unionByName(lookups_df.distinct(), allowMissingColumns=True)
    levels_df = map_groups(
        density.apply(
            events_df.withColumn(DATE_COL, to_calendar_date(TIME_COL)),
            add_replay_period,
        ),
        [TANK_COL, DATE_COL, "turn"],
        [TIME_COL, F.isnotnull("weight")],
        _answer_queries,
        f"{TANK_COL} bigint, {TARGET} timestamp_ntz, {AS_OF} timestamp_ntz, {LEVEL_COL} double",
        density.partitions,
    ).withColumn(LEVEL_COL, round_level(F.col(LEVEL_COL)))
    return queries_df.join(levels_df, [TANK_COL, TARGET, AS_OF], "left")


def _weight_columns(model: LevelModel) -> list[Column]:
    return [value.alias(name) for name, value in model.day_weights().items()]


def _answer_queries(columns: Arrays, bounds: np.ndarray) -> Arrays:
    """Compute each query's level. Query rows have no weight and sort before readings at the same time."""
    is_query = np.isnan(columns["weight"])
    queries = take_rows(columns, is_query)
    readings = take_rows(columns, ~is_query)
    day_start, position, day_end = locate_queries(is_query, bounds)
    stored_at = readings[AS_OF].astype(np.int64)
    as_of = queries[AS_OF].astype(np.int64)

    match_idx = find_first_at_least(-stored_at, position, day_end, -as_of)
    has_match = match_idx < day_end
    time_bounds = find_group_bounds(readings[TIME_COL])
    range_end = np.minimum(
        time_bounds[np.searchsorted(time_bounds, match_idx[has_match], "right")],
        day_end[has_match],
    )
    weights = np.column_stack([readings[name] for name in _WEIGHTS])
    total_weight, weighted_liters = sums_up_to(
        stored_at, weights, day_start[has_match], range_end, as_of[has_match]
    ).T

    level = np.full(len(match_idx), np.nan)
    level[has_match] = weighted_liters / total_weight
    return {**queries, TARGET: queries[TIME_COL], LEVEL_COL: level}


def _assign_replay_periods(events_df: DataFrame) -> DataFrame:
    """Split dense tank-days into replay periods (``turn``), each with a summary of earlier readings."""
    merged_df = materialize(_merge_simultaneous(events_df), "arrivals")
    bucketed_df = merged_df.withColumn(
        "tick", time_bucket_index(AS_OF, _ARRIVAL_BUCKET_S)
    )
    assigned_df = bucketed_df.join(
        _plan_replay_periods(bucketed_df), [TANK_COL, DATE_COL, "tick"]
    )
    current_df = assigned_df.where("is_asked").select(*events_df.columns, "turn")
    history_df = assigned_df.withColumn(
        "turn", F.col("turn") + F.col("is_asked").cast("long")
    ).where(F.isnotnull("weight") & (F.col("turn") < F.col("turns")))
    return current_df.unionByName(_summarize_history(history_df))


def _merge_simultaneous(events_df: DataFrame) -> DataFrame:
    """Aggregate rows with the same arrival time (e.g. a bulk load) to at most two per second.

    Targets are whole seconds, so only the earliest timestamp in a second can match. It keeps its
    own weights. The remaining rows are summed into one row at the last microsecond of the second.
    """
    group_keys = [TANK_COL, DATE_COL, "second", AS_OF, "is_question"]
    is_earliest = F.col(TIME_COL) == F.min(TIME_COL).over(
        Window.partitionBy(group_keys)
    )
    return (
        events_df.withColumns(
            {"second": floor_time(TIME_COL), "is_question": F.isnull("weight")}
        )
        .groupBy(*group_keys, TIME_COL)
        .agg(*sums(*_WEIGHTS))
        .withColumn(
            TIME_COL, F.when(is_earliest, F.col(TIME_COL)).otherwise(_end_of_second())
        )
        .groupBy(*group_keys, TIME_COL)
        .agg(*sums(*_WEIGHTS))
    )


def _end_of_second() -> Column:
    return F.col("second") + F.expr("interval '0.999999' second")


def _plan_replay_periods(events_df: DataFrame) -> DataFrame:
    """Group one-minute arrival buckets into periods of bounded size and number those with queries.

    A bucket whose cumulative row count crosses a multiple of the size limit gets its own period,
    so a burst is replayed row by row only for queries whose ``as_of`` is in that same minute.
    """
    max_rows = get_max_group_rows(events_df.sparkSession)
    day_window = Window.partitionBy(TANK_COL, DATE_COL)
    cumulative_count = F.sum("events").over(day_window.orderBy("tick"))
    period = F.floor((cumulative_count - F.col("events")) / max_rows) + F.floor(
        cumulative_count / max_rows
    )
    period_window = day_window.orderBy("period").rangeBetween(0, 0)
    preceding_window = day_window.orderBy("period").rangeBetween(
        Window.unboundedPreceding, -1
    )
    is_first_query_bucket = F.col("tick") == F.col("first_asked")
    return (
        events_df.groupBy(TANK_COL, DATE_COL, "tick")
        .agg(row_count("events"), F.bool_or("is_question").alias("has_question"))
        .withColumn("period", period)
        .withColumn(
            "first_asked",
            F.min(F.when(F.col("has_question"), F.col("tick"))).over(period_window),
        )
        .select(
            TANK_COL,
            DATE_COL,
            "tick",
            F.isnotnull("first_asked").alias("is_asked"),
            F.count_if(is_first_query_bucket).over(preceding_window).alias("turn"),
            F.count_if(is_first_query_bucket).over(day_window).alias("turns"),
        )
    )


def _summarize_history(history_df: DataFrame) -> DataFrame:
    """Summarize the readings stored before each replay period as two rows per second.

    One row holds the weights at the second's earliest timestamp, and the other the remainder.
    """
    second_window = Window.partitionBy(TANK_COL, DATE_COL, "second").orderBy("turn")
    timestamp_window = Window.partitionBy(
        TANK_COL, DATE_COL, "second", TIME_COL
    ).orderBy("turn")
    timestamp_sums = [
        F.sum(name).over(timestamp_window).alias(name) for name in _WEIGHTS
    ]
    per_second_df = (
        history_df.groupBy(TANK_COL, DATE_COL, "second", TIME_COL, "turn", "turns")
        .agg(*sums(*_WEIGHTS))
        .repartition(TANK_COL, DATE_COL, "second")
        .withColumn(
            "head", F.struct(TIME_COL, (-F.col("turn")).alias("age"), *timestamp_sums)
        )
        .groupBy(TANK_COL, DATE_COL, "second", "turn", "turns")
        .agg(F.min("head").alias("head"), *sums(*_WEIGHTS))
        .withColumns(
            {
                "head": F.min("head").over(second_window),
                "replaced_in": F.coalesce(F.lead("turn").over(second_window), "turns"),
                **{name: F.sum(name).over(second_window) for name in _WEIGHTS},
            }
        )
    )
    earliest = F.col("head").dropFields("age")
    remainder = F.struct(
        _end_of_second().alias(TIME_COL),
        *((F.col(name) - earliest[name]).alias(name) for name in _WEIGHTS),
    )
    min_as_of = timestamp_ntz_lit(datetime.min).alias(AS_OF)
    per_period_df = per_second_df.withColumn(
        "turn", F.explode(F.sequence("turn", F.col("replaced_in") - 1))
    )
    return per_period_df.select(
        TANK_COL, DATE_COL, "turn", min_as_of, F.inline(F.array(earliest, remainder))
    )
