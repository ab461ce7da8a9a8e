"""Match each pending request to the first arriving message that covers its target time.

An interval join would pair every request of a busy tank with every message in its wait window.
Instead, both are sorted by arrival within short time buckets, which are searched per request.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ullage.functions.clock import (
    to_calendar_date,
    add_seconds,
    time_bucket_index,
    to_whole_seconds,
)
from ullage.operators.asof import TARGET
from ullage.operators.batches import Arrays, map_groups, take_rows
from ullage.operators.joins import salted_join
from ullage.operators.ranges import find_first_at_least, locate_queries
from ullage.operators.slicing import SliceConfig, measure_density
from ullage.schema import DATE_COL, TANK_COL, TIME_COL, VOLTAGE_COL

_MESSAGE_COLUMNS = ("topic_partition", "msg_offset", VOLTAGE_COL)
_HIT_SCHEMA = (
    f"{TANK_COL} bigint, {TARGET} timestamp_ntz, requested_at timestamp_ntz, served_at timestamp_ntz, "
    f"topic_partition bigint, msg_offset bigint, {VOLTAGE_COL} int, {TIME_COL} timestamp_ntz"
)


def match_first_serving_message(
    requests: DataFrame, messages: DataFrame, wait_s: int
) -> DataFrame:
    """Add ``served_at`` and the reading of each request's first serving message (null if unmatched).

    A message serves a request for the same tank if it is appended within ``wait_s`` after the
    request and its reading is at or after the ``target`` on the same day. Ties on append time are
    broken by partition and offset.
    """
    request_df = requests.select(
        TANK_COL, F.col("requested_at").alias("arrival"), F.col(TARGET).alias(TIME_COL)
    )
    message_df = messages.select(
        TANK_COL, F.col("appended_at").alias("arrival"), TIME_COL, *_MESSAGE_COLUMNS
    )
    request_defaults = {
        "is_message": F.lit(False),
        **dict.fromkeys(_MESSAGE_COLUMNS, F.lit(0)),
    }
    request_events = request_df.dropna().withColumns(request_defaults)
    events = message_df.withColumn("is_message", F.lit(True)).unionByName(
        request_events
    )
    expires_at = add_seconds(
        "arrival", F.when(F.col("is_message"), 0).otherwise(wait_s)
    )

    def match_within_periods(df: DataFrame, slicing: SliceConfig) -> DataFrame:
        if slicing.flooded:
            df = _deduplicate_events(df)
        periods = F.sequence(
            *(
                time_bucket_index(time, slicing.width_s)
                for time in ("arrival", expires_at)
            )
        )
        bucketed_df = df.withColumn("period", F.explode(periods)).withColumn(
            DATE_COL, to_calendar_date(TIME_COL)
        )
        sort_cols = ["arrival", "is_message", "topic_partition", "msg_offset"]
        keys = [TANK_COL, DATE_COL, "period"]
        return map_groups(
            bucketed_df,
            keys,
            sort_cols,
            _find_serving_messages,
            _HIT_SCHEMA,
            slicing.partitions,
        )

    request_keys = [TANK_COL, TARGET, "requested_at"]
    first_matches = (
        measure_density(events.withColumn(TIME_COL, F.col("arrival")))
        .apply(events, match_within_periods)
        .where(F.col("served_at") <= add_seconds("requested_at", wait_s))
        .groupBy(request_keys)
        .agg(F.min(F.struct("served_at", *_MESSAGE_COLUMNS, TIME_COL)).alias("first"))
        .select(
            *request_keys,
            *(f"first.{name}" for name in ("served_at", TIME_COL, VOLTAGE_COL)),
        )
    )
    return salted_join(requests, first_matches, request_keys)


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the first event per tank, arrival, type and whole second, as the rest match identically."""
    keys = [TANK_COL, "arrival", "is_message"]
    first_event = F.min(F.struct(*_MESSAGE_COLUMNS, TIME_COL)).alias("first")
    return (
        events.groupBy(*keys, to_whole_seconds(TIME_COL))
        .agg(first_event)
        .select(*keys, "first.*")
    )


def _find_serving_messages(columns: Arrays, bounds: np.ndarray) -> Arrays:
    is_message = columns["is_message"]
    requests = take_rows(columns, ~is_message)
    messages = take_rows(columns, is_message)
    _, search_start, period_end = locate_queries(~is_message, bounds)
    match_idx = find_first_at_least(
        messages[TIME_COL], search_start, period_end, requests[TIME_COL]
    )
    is_served = match_idx < period_end
    matched_messages = take_rows(messages, match_idx[is_served])
    return {
        **matched_messages,
        "served_at": matched_messages["arrival"],
        TARGET: requests[TIME_COL][is_served],
        "requested_at": requests["arrival"][is_served],
    }
