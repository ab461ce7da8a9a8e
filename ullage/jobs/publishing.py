"""Publish readings to the topic by backfilling from workbooks or replaying the store."""

import hashlib
import logging
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ullage.functions.cells import parse_time
from ullage.functions.columns import row_count
from ullage.functions.payloads import decode_messages
from ullage.schema import TANK_COL, VOLTAGE_COL
from ullage.sources.staging import changing, read_progress
from ullage.sources.tables import Table
from ullage.sources.topics import FolderTopic, Topic, to_messages
from ullage.sources.workbooks import (
    COUNT_COLUMNS,
    WORKBOOK_COL,
    TimeParser,
    get_accepted_rows,
    build_load_report,
    parse_rows,
    read_headers,
    get_rejected_rows,
)
from ullage.sources.workspace import cached

log = logging.getLogger(__name__)

_ROW_KEY = [WORKBOOK_COL, "row_no"]
_COMPLETED_RUNS_KEY = "completed runs"
_LEDGER_SCHEMA = f"{WORKBOOK_COL} bigint, status string, " + ", ".join(
    f"{c} bigint" for c in COUNT_COLUMNS
)
_UNPARSABLE_SCHEMA = f"{WORKBOOK_COL} bigint, row_no int, reason string, time_cell string, value_cell string"


@dataclass(frozen=True)
class BackfillReport:
    """Metrics for a single backfill run.

    ``failed_sends`` counts the messages found missing from the topic, either by a repair before
    resending them or by a run after its send failed.
    """

    workbooks_loaded: int
    workbooks_failed: int
    rows_read: int
    rows_unparsable: int
    messages_sent: int = 0
    failed_sends: int = 0


class SendError(RuntimeError):
    """Raised when delivery to the topic fails. No workbook in the run is marked as loaded."""

    def __init__(self, report: BackfillReport):
        super().__init__(f"{report.failed_sends} messages did not reach the topic")
        self.report = report


class Backfill:
    """Publish readings from historical workbooks, loading each workbook once.

    ``ledger`` has one row per processed workbook; failed workbooks are retried on the next run.
    ``unparsable`` records rejected rows, excluding blank ones. Each message uses its workbook as
    the partition and its row number as the offset.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: Topic,
        parser: TimeParser = parse_time,
    ):
        self.topic = topic
        self.parser = parser
        self.ledger = Table(spark, f"{folder}/ledger", _LEDGER_SCHEMA)
        self.unparsable = Table(spark, f"{folder}/unparsable", _UNPARSABLE_SCHEMA)

    def run(self, workbook_rows: DataFrame, *, repair: bool = False) -> BackfillReport:
        """Publish pending workbooks, marking them as loaded only after the send succeeds.

        Rows already delivered by an interrupted run are not resent. With ``repair``, the ledger is
        ignored: every workbook is reconciled against the whole topic and missing rows are sent.
        """
        is_loaded = F.col("status") == "loaded"
        with changing(self.ledger) as txn:
            pending = read_headers(workbook_rows)
            if not repair:
                pending = pending.join(
                    self.ledger.read().where(is_loaded), WORKBOOK_COL, "anti"
                )
            with cached(parse_rows(workbook_rows, pending, self.parser)) as parsed:
                unparsable = get_rejected_rows(parsed).where(F.col("reason") != "blank")
                txn.upsert(self.unparsable, unparsable, _ROW_KEY)
                ledger_entries = txn.upsert(
                    self.ledger, build_load_report(pending, parsed), [WORKBOOK_COL]
                )
                totals = ledger_entries.agg(
                    F.count_if(is_loaded),
                    F.count_if(~is_loaded),
                    F.zeroifnull(F.sum("rows_read")),
                    F.zeroifnull(F.sum(F.col("bad_timestamp") + F.col("bad_value"))),
                ).first()
                completed_runs = read_progress(self.ledger).get(_COMPLETED_RUNS_KEY, 0)
                report = self._send(
                    get_accepted_rows(parsed),
                    BackfillReport(*totals),
                    completed_runs,
                    repair,
                )
            txn.record(_COMPLETED_RUNS_KEY, completed_runs + 1)

        has_failures = (
            report.workbooks_failed or report.rows_unparsable or report.failed_sends
        )
        log.log(logging.WARNING if has_failures else logging.INFO, "%s", report)
        return report

    def _send(
        self,
        readings: DataFrame,
        report: BackfillReport,
        completed_runs: int,
        repair: bool,
    ) -> BackfillReport:
        """Send undelivered readings and return the updated report.

        The label changes only when a run completes, so a retry can find the messages sent by an
        interrupted run.
        """
        ledger_id = hashlib.sha256(self.ledger.folder.uri().encode()).hexdigest()[:12]
        label = f"backfill-{ledger_id}-{completed_runs:010d}"

        def find_unsent() -> DataFrame:
            return readings.join(
                _key_by_workbook_row(self.topic.sent("" if repair else label)),
                _ROW_KEY,
                "anti",
            )

        pending = find_unsent()
        try:
            sent_count = self.topic.send(
                to_messages(pending, *map(F.col, _ROW_KEY)), label
            )
        except Exception as error:
            failed_count = find_unsent().count()
            counts = {
                "messages_sent": pending.count() - failed_count,
                "failed_sends": failed_count,
            }
            raise SendError(replace(report, **counts)) from error
        return replace(
            report, messages_sent=sent_count, failed_sends=sent_count if repair else 0
        )


def resend_missing(backfill: Backfill, workbook_rows: DataFrame) -> DataFrame:
    """Repair a partially delivered backfill and return a reconciliation report.

    The report has one row per workbook with readings. Of its ``accepted`` rows, ``delivered`` were
    already on the topic and ``failed`` were resent. ``in_topic`` and ``analog_sum`` are the message
    count and voltage sum read back after the repair.
    """
    delivered_counts = (
        _key_by_workbook_row(backfill.topic.sent())
        .groupBy(WORKBOOK_COL)
        .agg(row_count("delivered"))
    )
    backfill.run(workbook_rows, repair=True)
    totals_after_repair = (
        decode_messages(_key_by_workbook_row(backfill.topic.sent()))
        .groupBy(WORKBOOK_COL)
        .agg(row_count("in_topic"), F.sum(VOLTAGE_COL).alias("analog_sum"))
    )
    return (
        backfill.ledger.read()
        .where("accepted > 0")
        .join(delivered_counts, WORKBOOK_COL, "left")
        .join(totals_after_repair, WORKBOOK_COL, "left")
        .fillna(0)
        .withColumn("failed", F.col("in_topic") - F.col("delivered"))
        .select(
            WORKBOOK_COL, "accepted", "delivered", "failed", "in_topic", "analog_sum"
        )
    )


def backfill_into_folder(
    workbook_rows: DataFrame, folder: str, parser: TimeParser = parse_time
) -> DataFrame:
    """Backfill to a topic under ``folder``, and return its messages keyed by workbook and row."""
    spark = workbook_rows.sparkSession
    topic = FolderTopic(spark, f"{folder}/topic")
    Backfill(spark, folder, topic, parser).run(workbook_rows)
    return _key_by_workbook_row(topic.sent())


def republish(readings: DataFrame, topic: Topic) -> int:
    """Publish all readings, including duplicates, without a shuffle. Returns the number sent."""
    partition = F.xxhash64(F.lit(uuid.uuid4().hex), F.spark_partition_id())
    messages = to_messages(readings, partition, F.monotonically_increasing_id())
    sent_count = topic.send(messages, "republish")
    log.info("republished %d readings", sent_count)
    return sent_count


def _key_by_workbook_row(messages: DataFrame) -> DataFrame:
    return messages.select(
        F.col("topic_partition").alias(WORKBOOK_COL),
        F.col("msg_offset").try_cast("int").alias("row_no"),
        TANK_COL,
        "payload",
    )
