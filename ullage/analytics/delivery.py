"""Completeness and latency metrics for ingestion from the topic into the store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ullage.functions.clock import (
    HOUR_S,
    DateTimeLike,
    to_calendar_date,
    seconds_between,
    timestamp_ntz_lit,
)
from ullage.functions.columns import row_count
from ullage.functions.payloads import decode_messages, decode_valid_messages
from ullage.operators.joins import attach
from ullage.operators.ranks import exact_percentiles
from ullage.schema import DATE_COL, READING_COLUMNS, TANK_COL, TIME_COL
from ullage.sources.workspace import materialize

# Blocks with more malformed messages than this are not stored.
MAX_MALFORMED_PER_BLOCK = 10


def compute_availability(readings: DataFrame) -> DataFrame:
    """Return the queryable time range of the readings: one row per tank plus an overall row."""
    daily_df = readings.groupBy(
        TANK_COL, to_calendar_date(TIME_COL).alias(DATE_COL)
    ).agg(
        F.min(TIME_COL).alias("first"),
        F.max(TIME_COL).alias("last"),
        row_count("readings"),
    )
    days_with_data = F.count_distinct(DATE_COL)
    agg_exprs = [
        F.min("first").alias("ready_from"),
        F.max("last").alias("ready_to"),
        F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"),
        days_with_data.alias("days_with_data"),
        (F.datediff(F.max(DATE_COL), F.min(DATE_COL)) + 1 - days_with_data).alias(
            "days_without_data"
        ),
    ]
    per_tank_df = (
        daily_df.groupBy(TANK_COL)
        .agg(*agg_exprs)
        .select(F.lit("tank").alias("row_kind"), "*")
    )
    overall_df = daily_df.agg(*agg_exprs).withColumn("row_kind", F.lit("all"))
    return per_tank_df.unionByName(overall_df, allowMissingColumns=True)


def compute_arrival_delays(readings: DataFrame) -> DataFrame:
    """Compute the exact median, p99 and maximum delay from event time to storage for each tank."""
    delay = seconds_between(TIME_COL, "stored_at")
    count_conditions = {
        "readings": F.lit(True),
        "over_one_hour": delay > HOUR_S,
        "after_midnight": to_calendar_date("stored_at") > to_calendar_date(TIME_COL),
    }
    indicator_cols = {
        name: condition.cast("long") for name, condition in count_conditions.items()
    }
    delays_df = readings.withColumns(
        {"delay_s": delay, "max_delay_s": delay, **indicator_cols}
    )
    agg_funcs = {"max_delay_s": F.max, **dict.fromkeys(count_conditions, F.sum)}
    percentiles = {"median_delay_s": 50, "p99_delay_s": 99}
    return exact_percentiles(
        delays_df, TANK_COL, "delay_s", percentiles, agg_funcs
    ).select(
        TANK_COL,
        "readings",
        *percentiles,
        "max_delay_s",
        "over_one_hour",
        "after_midnight"
    )


def reconcile(
    messages: DataFrame, readings: DataFrame, since: DateTimeLike
) -> DataFrame:
    """Return readings at or after ``since`` whose counts differ between the topic and the store."""
    topic_df = decode_valid_messages(messages).select(
        *READING_COLUMNS, F.lit(True).alias("sent")
    )
    store_df = readings.select(*READING_COLUMNS, F.lit(False).alias("sent"))
    mismatch_type = (
        F.when(F.col("in_store") == 0, "not_stored")
        .when(F.col("in_topic") == 0, "not_in_topic")
        .otherwise("count_differs")
    )
    return (
        topic_df.unionByName(store_df)
        .where(F.col(TIME_COL) >= timestamp_ntz_lit(since))
        .groupBy(*READING_COLUMNS)
        .agg(
            F.count_if("sent").alias("in_topic"),
            F.count_if(~F.col("sent")).alias("in_store"),
        )
        .where(F.col("in_topic") != F.col("in_store"))
        .withColumn("finding", mismatch_type)
    )


def find_consumer_stop_points(
    messages: DataFrame, max_malformed: int = MAX_MALFORMED_PER_BLOCK
) -> DataFrame:
    """Per topic partition, find the offset where a consumer would halt on the first failed block,
    and count the valid messages consumed and still pending at that offset.
    """
    validation_df = materialize(
        decode_messages(messages).select(
            "topic_partition",
            "msg_offset",
            "block_id",
            F.isnotnull("reason").alias("is_broken"),
        ),
        "verdicts",
    )
    malformed_counts_df = validation_df.where("is_broken").groupBy("block_id").count()
    stop_offsets_df = (
        validation_df.groupBy("topic_partition", "block_id")
        .agg(F.min("msg_offset").alias("first_offset"))
        .join(
            malformed_counts_df.where(F.col("count") > max_malformed),
            "block_id",
            "semi",
        )
        .groupBy("topic_partition")
        .agg(row_count("failed_blocks"), F.min("first_offset").alias("stop_offset"))
    )

    def count_valid_if(condition: Column) -> Column:
        return F.count_if(~F.col("is_broken") & condition)

    is_pending = F.coalesce(F.col("msg_offset") >= F.col("stop_offset"), F.lit(False))
    return (
        attach(
            validation_df, materialize(stop_offsets_df, "stops"), ["topic_partition"]
        )
        .groupBy("topic_partition")
        .agg(
            row_count("messages"),
            F.count_if("is_broken").alias("broken"),
            F.coalesce(F.max("failed_blocks"), F.lit(0)).alias("failed_blocks"),
            F.max("stop_offset").alias("stop_offset"),
            count_valid_if(~is_pending).alias("good_before"),
            count_valid_if(is_pending).alias("good_waiting"),
        )
    )
