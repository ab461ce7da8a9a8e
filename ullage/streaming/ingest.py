"""Streaming ingestion from the topic into the readings store."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ullage.analytics.delivery import MAX_MALFORMED_PER_BLOCK
from ullage.functions.clock import month_of
from ullage.functions.columns import row_count, sums
from ullage.functions.payloads import decode_messages, encode_payload
from ullage.jobs.maintenance import find_missing_readings
from ullage.jobs.quarantine import select_malformed_messages, open_quarantine
from ullage.operators.joins import attach
from ullage.schema import MONTH_COL, READING_COLUMNS, TANK_COL, TIME_COL
from ullage.sources.staging import SMALL_FILE_BYTES, Transaction, changing
from ullage.sources.store import to_store_rows, open_store
from ullage.sources.tables import Table, partition_of
from ullage.sources.topics import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from ullage.sources.workspace import cached
from ullage.streaming.base import StreamJob

log = logging.getLogger(__name__)

BLOCK_COL = "block_id"
_UP_TO_BLOCK_COL = "up_to_block"
_BLOCK_STATS_SCHEMA = (
    f"{BLOCK_COL} bigint, messages bigint, broken bigint, first_month int, last_month int, "
    f"{_UP_TO_BLOCK_COL} bigint"
)


class Ingest(StreamJob):
    """Append valid messages to the store and malformed messages to a quarantine table.

    A block with more than ``max_broken`` malformed messages fails: none of its readings are
    stored, and other blocks are unaffected. Counts accumulate across micro-batches, so if a
    partially stored block fails, its rows are deleted. ``max_broken=None`` disables this check.

    Block stats are partitioned by their maximum block ID. Since IDs increase over time, partition
    pruning limits reads to the last few batches. Older IDs scan more data but are still counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        store: Table | None = None,
        max_broken: int | None = MAX_MALFORMED_PER_BLOCK,
    ):
        super().__init__(spark, folder)
        self.max_broken = max_broken
        self.table = store or open_store(spark, self.folder / "store")
        self.quarantine = open_quarantine(spark, self.folder / "quarantine")
        self._tallies = Table(
            spark,
            self.folder / "blocks",
            _BLOCK_STATS_SCHEMA,
            partition_column=_UP_TO_BLOCK_COL,
        )
        self._withheld = Table(spark, self.folder / "withheld", MESSAGE_SCHEMA)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Create the store if it does not exist, then start or resume the streaming query."""
        self.table.folder.create()
        return super().start(*streams, every=every)

    def prepare(self, messages: DataFrame) -> DataFrame:
        return decode_messages(messages)

    def read(self) -> DataFrame:
        return self.table.read().select(*READING_COLUMNS, MONTH_COL)

    def failed_blocks(self) -> DataFrame:
        """Return one row per failed block with its total and malformed message counts."""
        return self._failed_among(self._tallies.read()).select(
            BLOCK_COL, "messages", "broken"
        )

    def set_aside(self) -> DataFrame:
        """Return all messages from failed blocks, valid and malformed, for inspection or replay."""
        malformed = attach(
            self.quarantine.read(), self.failed_blocks(), [BLOCK_COL], "semi"
        )
        return self._withheld.read().unionByName(malformed.select(MESSAGE_COLUMNS))

    def absorb(self, batch: DataFrame, txn: Transaction) -> None:
        txn.append(self.quarantine, select_malformed_messages(batch))
        valid = batch.where(F.isnull("reason"))
        if self.max_broken is None:
            txn.append(self.table, to_store_rows(valid, "topic"))
            return

        min_block_id, max_block_id = batch.agg(
            F.min(BLOCK_COL), F.max(BLOCK_COL)
        ).first()
        if max_block_id is None:
            return
        batch_stats = batch.groupBy(BLOCK_COL).agg(
            row_count("messages"),
            F.count("reason").alias("broken"),
            F.min(month_of(TIME_COL)).alias("first_month"),
            F.max(month_of(TIME_COL)).alias("last_month"),
        )
        batch_stats = txn.append(
            self._tallies, batch_stats.withColumn(_UP_TO_BLOCK_COL, F.lit(max_block_id))
        )
        prior_stats = self._tallies.read(range(min_block_id, 2**63)).join(
            batch_stats, BLOCK_COL, "semi"
        )
        with cached(self._failed_among(batch_stats.unionByName(prior_stats))) as failed:
            self._store_without(failed, valid, txn)

    def compact(self, months: Collection[int] | None = None) -> None:
        """Run compaction, then merge small block stats partitions under their maximum block ID."""
        super().compact(months)
        with changing(self.table) as txn:
            file_sizes = self._tallies.files()
            large_partitions = {
                partition_of(name)
                for name in file_sizes
                if file_sizes[name] >= SMALL_FILE_BYTES
            }
            small_partitions = set(self._tallies.partitions()) - large_partitions
            if len(small_partitions) > 1:
                merged = self._tallies.read(small_partitions).withColumn(
                    _UP_TO_BLOCK_COL, F.lit(max(small_partitions))
                )
                txn.overwrite(self._tallies, merged.hint("rebalance"), small_partitions)

    def _failed_among(self, block_stats: DataFrame) -> DataFrame:
        return (
            block_stats.groupBy(BLOCK_COL)
            .agg(
                *sums("messages", "broken"),
                F.when(F.count("*") > 1, F.min("first_month")).alias("stored_from"),
                F.when(F.count("*") > 1, F.max("last_month")).alias("stored_to"),
            )
            .where(F.col("broken") > F.lit(self.max_broken))
        )

    def _store_without(
        self, failed: DataFrame, valid: DataFrame, txn: Transaction
    ) -> None:
        """Store valid messages, withholding those from failed blocks even if already stored."""
        failed_count, min_block_id, first_month, last_month = failed.agg(
            F.count("*"), F.min(BLOCK_COL), F.min("stored_from"), F.max("stored_to")
        ).first()
        if failed_count:
            log.warning(
                "%d blocks hold too many broken messages and were set aside",
                failed_count,
            )
            join_failed = partial(
                attach,
                facts=failed.select(BLOCK_COL),
                keys=[BLOCK_COL],
                fact_count=failed_count,
            )
            candidates = self.table.located().read(
                () if first_month is None else range(first_month, last_month + 1)
            )
            stale = join_failed(
                candidates.where(F.col(BLOCK_COL) >= min_block_id), how="semi"
            )
            retracted = stale.select(BLOCK_COL, TANK_COL, encode_payload())
            withheld = join_failed(valid, how="semi").select(MESSAGE_COLUMNS)
            withheld = withheld.unionByName(retracted, allowMissingColumns=True)
            txn.append(self._withheld, withheld)
            txn.delete(self.table, stale, [BLOCK_COL])
            valid = join_failed(valid, how="anti")
        txn.append(self.table, to_store_rows(valid, "topic"))


class DeduplicatingIngest(StreamJob):
    """Deduplicate readings on ingestion, regardless of how far apart the duplicates arrive."""

    def __init__(self, spark: SparkSession, folder: str, store: Table | None = None):
        super().__init__(spark, folder)
        self.table = store or open_store(spark, self.folder / "store")

    def absorb(self, batch: DataFrame, txn: Transaction) -> None:
        txn.append(
            self.table, to_store_rows(find_missing_readings(self.table, batch), "topic")
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*READING_COLUMNS)
