"""Streaming data quality monitors for malformed and late messages on the topic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ullage.functions.clock import seconds_between
from ullage.functions.columns import row_count, sums
from ullage.functions.payloads import decode_messages, decode_valid_messages
from ullage.operators.joins import attach
from ullage.operators.slicing import get_max_group_rows
from ullage.schema import MONTH_COL, TANK_COL, TIME_COL
from ullage.sources.staging import Transaction
from ullage.sources.tables import Table
from ullage.streaming.base import StreamJob

_RATE_KEY = ["topic_partition", "window_start"]
_RATE_SCHEMA = (
    "topic_partition bigint, window_start timestamp_ntz, "
    "messages bigint, broken bigint, broken_share double"
)
_PARTITION_TANK_KEY = ["topic_partition", TANK_COL]
_HIGH_WATER_MARK_SCHEMA = f"topic_partition bigint, {TANK_COL} bigint, msg_offset bigint, {TIME_COL} timestamp_ntz"
_LATE_SCHEMA = (
    f"topic_partition bigint, msg_offset bigint, {TANK_COL} bigint, {TIME_COL} timestamp_ntz, "
    "newest_seen timestamp_ntz, behind_s double"
)


class MalformedRateMonitor(StreamJob):
    """Track the malformed message rate per topic partition in 1-hour windows sliding every 15 minutes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = Table(spark, self.folder / "rates", _RATE_SCHEMA, "window_start")

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode_messages(messages).select(
            "topic_partition", "appended_at", "reason"
        )

    def absorb(self, batch: DataFrame, txn: Transaction) -> None:
        batch_counts = (
            batch.groupBy(
                "topic_partition", F.window("appended_at", "1 hour", "15 minutes")
            )
            .agg(row_count("messages"), F.count("reason").alias("broken"))
            .withColumn("window_start", F.col("window.start"))
            .select(*_RATE_KEY, "messages", "broken")
        )
        existing = self.table.located().read_days_of(batch_counts, "window_start")
        existing = existing.join(batch_counts, _RATE_KEY, "semi")
        combined_counts = batch_counts.union(existing.select(batch_counts.columns))
        rates = combined_counts.groupBy(_RATE_KEY).agg(*sums("messages", "broken"))
        txn.delete(self.table, existing, _RATE_KEY)
        txn.append(
            self.table, rates.withColumn("broken_share", F.expr("broken / messages"))
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(MONTH_COL)


class LateMessageMonitor(StreamJob):
    """Detect messages whose reading time is more than ``tolerance_s`` seconds behind that of an
    earlier message from the same tank and topic partition.

    Each (partition, tank) key normally resumes from its high-water mark: the maximum offset and
    reading time seen so far. If a batch has lower offsets, the key is reprocessed from the lowest.
    """

    def __init__(self, spark: SparkSession, folder: str, tolerance_s: int = 600):
        super().__init__(spark, folder)
        self.tolerance_s = tolerance_s
        self.table = Table(spark, self.folder / "late", _LATE_SCHEMA, TIME_COL)
        self._seen = Table(spark, self.folder / "seen", _HIGH_WATER_MARK_SCHEMA)
        self._fronts = Table(spark, self.folder / "fronts", _HIGH_WATER_MARK_SCHEMA)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode_valid_messages(messages).select(
            *_PARTITION_TANK_KEY, "msg_offset", TIME_COL
        )

    def absorb(self, batch: DataFrame, txn: Transaction) -> None:
        messages = batch
        high_water_marks = self._fronts.read()
        txn.append(self._seen, batch)
        txn.overwrite(
            self._fronts, _get_high_water_marks(high_water_marks.union(batch))
        )

        is_affected = F.col("msg_offset") >= F.col("first_offset")
        min_offsets = batch.groupBy(_PARTITION_TANK_KEY).agg(
            F.min("msg_offset").alias("first_offset")
        )
        replay_keys = (
            min_offsets.join(high_water_marks, _PARTITION_TANK_KEY)
            .where(is_affected)
            .select(min_offsets.columns)
        )
        if key_count := replay_keys.count():
            join_replay_keys = partial(
                attach,
                facts=replay_keys,
                keys=_PARTITION_TANK_KEY,
                how="semi",
                fact_count=key_count,
            )
            history = self._seen.read()
            messages = batch.union(join_replay_keys(history, where=is_affected))
            pre_replay_marks = _get_high_water_marks(
                join_replay_keys(history, where=~is_affected)
            )
            high_water_marks = join_replay_keys(high_water_marks, how="anti").union(
                pre_replay_marks
            )
            stale = join_replay_keys(self.table.located().read(), where=is_affected)
            txn.delete(self.table, stale, ["topic_partition", "msg_offset"])
        txn.append(self.table, self._late_among(messages, high_water_marks))

    def read(self) -> DataFrame:
        return self.table.read().drop(MONTH_COL)

    def _late_among(
        self, messages: DataFrame, high_water_marks: DataFrame
    ) -> DataFrame:
        # Offsets are unique per topic partition, so bucketing by offset range bounds each window's size.
        offset_bucket = F.floor(F.col("msg_offset") / get_max_group_rows(self.spark))
        messages = messages.withColumn("leg", offset_bucket)
        preceding_rows = (Window.unboundedPreceding, -1)
        # High-water mark rows have a null bucket ("leg"), so they sort first.
        prior_buckets = (
            Window.partitionBy(_PARTITION_TANK_KEY)
            .orderBy("leg")
            .rowsBetween(*preceding_rows)
        )
        within_bucket = (
            Window.partitionBy(*_PARTITION_TANK_KEY, "leg")
            .orderBy("msg_offset")
            .rowsBetween(*preceding_rows)
        )
        prior_max_times = (
            messages.groupBy(*_PARTITION_TANK_KEY, "leg")
            .agg(F.max(TIME_COL).alias(TIME_COL))
            .unionByName(high_water_marks, allowMissingColumns=True)
            .select(
                *_PARTITION_TANK_KEY,
                "leg",
                F.max(TIME_COL).over(prior_buckets).alias("carried"),
            )
        )
        return (
            messages.join(prior_max_times, [*_PARTITION_TANK_KEY, "leg"])
            .withColumn(
                "newest_seen",
                F.greatest("carried", F.max(TIME_COL).over(within_bucket)),
            )
            .withColumn("behind_s", seconds_between(TIME_COL, "newest_seen"))
            .where(F.col("behind_s") > self.tolerance_s)
        )


def _get_high_water_marks(messages: DataFrame) -> DataFrame:
    return messages.groupBy(_PARTITION_TANK_KEY).agg(
        *(F.max(name).alias(name) for name in ("msg_offset", TIME_COL))
    )
