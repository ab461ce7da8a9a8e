"""Kafka and file-based implementations of the sensor topic. Both stream the same schema."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ullage.functions.clock import HOUR_S, seconds_between, utc_now, timestamp_ntz_lit
from ullage.functions.columns import row_count
from ullage.functions.payloads import encode_payload
from ullage.schema import TABLE_SCHEMAS, TANK_COL
from ullage.sources.datasets import empty_frame
from ullage.sources.files import Folder, escape_glob_path

MESSAGE_SCHEMA = TABLE_SCHEMAS["sensor_messages"]
MESSAGE_COLUMNS = [
    "topic_partition",
    "msg_offset",
    "block_id",
    "appended_at",
    TANK_COL,
    "payload",
]

# The fleet's topic name and producer configuration.
DEFAULT_TOPIC = "fuel-sensor-events"
PRODUCER_OPTIONS = {
    "kafka.acks": "1",
    "kafka.compression.type": "snappy",
    "kafka.linger.ms": "5",
}

DEFAULT_GROUP = "ullage"
MESSAGES_PER_BLOCK = 200

_EPOCH = datetime(1970, 1, 1)
_BLOCK_HOUR_BITS = 21


def to_messages(readings: DataFrame, partition: Column, offset: Column) -> DataFrame:
    """Encode readings as messages keyed by tank, with the given partition and offset."""
    return readings.select(
        partition.cast("long").alias("topic_partition"),
        offset.cast("long").alias("msg_offset"),
        utc_now().alias("appended_at"),
        TANK_COL,
        encode_payload(),
    ).transform(_with_block_id)


class FolderTopic:
    """A file-based substitute for the Kafka topic, with one subdirectory per send.

    Messages without a key are assigned to ``default_tank``, or treated as invalid if it is unset.
    """

    def __init__(self, spark: SparkSession, path: str, default_tank: int | None = None):
        self.spark = spark
        self.default_tank = default_tank
        self.folder = Folder(spark, path)

    def send(self, messages: DataFrame, label: str) -> int:
        """Publish messages under a label and return the message count. Raise if delivery fails."""
        observation = Observation()
        dir_name = f"send-{label}-{uuid.uuid4().hex[:12]}"
        with self.folder.temporary("_draft") as staging_dir:
            messages.observe(observation, row_count("messages")).write.parquet(
                f"{staging_dir}/{dir_name}"
            )
            if sent_count := observation.get["messages"]:
                self.folder.move(f"{staging_dir}/{dir_name}", self.folder / dir_name)
        return sent_count

    def sent(self, label: str = "") -> DataFrame:
        """Read the published messages whose label starts with ``label`` (all by default)."""
        paths = [
            escape_glob_path(self.folder / name)
            for name in self.folder.names(prefix=f"send-{label}")
        ]
        if not paths:
            return empty_frame(self.spark, MESSAGE_SCHEMA)
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(*paths)

    def stream(self, files_per_batch: int = 10_000) -> DataFrame:
        """Return a stream of existing and newly published messages."""
        self.folder.create()
        options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).options(**options)
        messages = reader.parquet(escape_glob_path(self.folder.path))
        return messages.withColumn(
            TANK_COL, F.coalesce(TANK_COL, F.lit(self.default_tank))
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic keyed by tank. Requires Spark's ``spark-sql-kafka`` package on the classpath.

    Records without a key are assigned to ``default_tank``, or treated as invalid if it is unset.
    ``group`` is the consumer group ID. ``client`` holds additional Kafka client properties, such as
    ``security.protocol``, and overrides the defaults.
    """

    spark: SparkSession
    brokers: str
    name: str = DEFAULT_TOPIC
    default_tank: int | None = None
    group: str | None = None
    client: Mapping[str, str] = field(default_factory=dict)
    records_per_task: int = 500_000
    tasks_per_batch: int = 10_000

    def send(self, messages: DataFrame, label: str) -> int:
        """Publish messages at least once and return the message count. Raise if delivery fails."""
        observation = Observation()
        records = to_kafka_records(messages).observe(observation, row_count("messages"))
        records.write.format("kafka").options(**self.producer_options(label)).save()
        return observation.get["messages"]

    def sent(self, label: str = "") -> DataFrame:
        """Return no rows: Kafka cannot be queried by label, so an interrupted send is repeated."""
        return empty_frame(self.spark, MESSAGE_SCHEMA)

    def stream(self) -> DataFrame:
        """Return a stream of messages starting from the earliest offset."""
        records = (
            self.spark.readStream.format("kafka")
            .options(**self.consumer_options())
            .load()
        )
        return from_kafka_records(records, self.default_tank)

    def producer_options(self, label: str) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        return {
            "topic": self.name,
            "kafka.client.id": label,
            **PRODUCER_OPTIONS,
            **self._client(),
        }

    def consumer_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source. Large partitions are split across tasks."""
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxRecordsPerPartition": str(self.records_per_task),
            "maxOffsetsPerTrigger": str(self.records_per_task * self.tasks_per_batch),
            **({"kafka.group.id": self.group} if self.group else {}),
            **self._client(),
        }

    def _client(self) -> dict[str, str]:
        client_config = {"bootstrap.servers": self.brokers, **self.client}
        return {f"kafka.{name}": value for name, value in client_config.items()}


Topic = FolderTopic | KafkaTopic


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the key/value schema expected by Spark's Kafka sink."""
    return messages.select(
        F.col(TANK_COL).cast("string").alias("key"), F.col("payload").alias("value")
    )


def from_kafka_records(
    records: DataFrame, default_tank: int | None = None
) -> DataFrame:
    """Convert Kafka records to messages. Null keys fall back to ``default_tank``, if given."""
    since_epoch = F.unix_micros("timestamp") * F.expr("interval '0.000001' second")
    tank_id = F.when(F.isnull("key"), F.lit(default_tank)).otherwise(
        F.col("key").cast("string").try_cast("long")
    )
    return records.select(
        F.col("partition").cast("long").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        (timestamp_ntz_lit(_EPOCH) + since_epoch).alias("appended_at"),
        tank_id.alias(TANK_COL),
        F.col("value").cast("string").alias("payload"),
    ).transform(_with_block_id)


def _with_block_id(messages: DataFrame) -> DataFrame:
    """Add a ``block_id`` that groups messages by partition, fixed offset range and append hour.

    IDs are deterministic across restarts. The hour is in the high bits, so IDs increase over time.
    """
    epoch_hour = F.floor(
        seconds_between(timestamp_ntz_lit(_EPOCH), "appended_at") / HOUR_S
    )
    range_hash = F.xxhash64(
        "topic_partition", F.floor(F.col("msg_offset") / MESSAGES_PER_BLOCK)
    )
    block_id = F.shiftleft(epoch_hour, 64 - _BLOCK_HOUR_BITS) + F.shiftrightunsigned(
        range_hash, _BLOCK_HOUR_BITS
    )
    return messages.withColumn("block_id", block_id).select(MESSAGE_COLUMNS)
