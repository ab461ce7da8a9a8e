"""Base class for streaming jobs, providing checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ullage.functions.payloads import decode_valid_messages
from ullage.schema import READING_COLUMNS
from ullage.sources.files import Folder
from ullage.sources.staging import Transaction, changing, compact, read_progress
from ullage.sources.tables import Table, partition_of
from ullage.sources.workspace import cached


class StreamJob(ABC):
    """A streaming job that incrementally updates the tables under one directory.

    Readings can arrive days late and none may be dropped, so no watermark could safely evict data
    from Spark's state store. These jobs keep their state in their tables instead. Each micro-batch
    commits all its writes and its batch ID in a single transaction on the main ``table``, so a
    batch that is replayed after a restart is detected and skipped.
    """

    table: Table
    compact_every = 100

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)

    def prepare(self, messages: DataFrame) -> DataFrame:
        """Build the streaming part of the plan. By default, decode valid messages into readings."""
        return decode_valid_messages(messages).select(*READING_COLUMNS)

    @abstractmethod
    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        """Stage the table changes for one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query.

        ``every`` is a trigger interval such as ``"1 minute"``. If omitted, the query processes all
        available data and then stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", self.folder / "checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result. Raise if a batch fails."""
        self.start(*streams).awaitTermination()
        return self.read()

    def compact(self, months: Collection[int] | None = None) -> None:
        """Compact the small files left by micro-batches. A running stream does this periodically."""
        tables = [table for table in vars(self).values() if isinstance(table, Table)]
        compact(
            self.table,
            *(table for table in tables if table is not self.table),
            months=months,
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        progress_key = f"stream {self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        with changing(self.table) as txn, cached(batch_df):
            if read_progress(self.table).get(progress_key) != batch_id:
                self.absorb(batch_df, txn)
                txn.record(progress_key, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(self._months_written())

    def _months_written(self) -> set[int]:
        monthly_tables = (
            t for t in vars(self).values() if isinstance(t, Table) and t.time_column
        )
        return {
            partition_of(name)
            for table in monthly_tables
            for name in table.written
            if "/" in name
        }
