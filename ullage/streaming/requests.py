"""Stream-stream matching of pending requests to incoming readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ullage.functions.clock import to_calendar_date, floor_time, add_seconds
from ullage.functions.level import STANDARD_MODEL, LevelModel
from ullage.functions.payloads import decode_valid_messages
from ullage.operators.asof import TARGET
from ullage.operators.joins import attach
from ullage.operators.serving import match_first_serving_message
from ullage.schema import READING_FIELDS, TANK_COL, TIME_COL
from ullage.sources.staging import Transaction
from ullage.sources.tables import Table
from ullage.sources.workspace import cached
from ullage.streaming.base import StreamJob

_REQUEST_COLUMNS = ["request_id", "requested_at", TANK_COL, TARGET]
_ARRIVAL_SCHEMA = f"topic_partition bigint, msg_offset bigint, appended_at timestamp_ntz, {READING_FIELDS}"
_ANSWER_SCHEMA = (
    f"request_id bigint, requested_at timestamp_ntz, {TANK_COL} bigint, {TARGET} timestamp_ntz, "
    f"served_at timestamp_ntz, {TIME_COL} timestamp_ntz, liters double"
)


class PendingRequestMatcher(StreamJob):
    """Match each request to the first message within ``wait_s`` whose reading covers its target time.

    Either stream may run ahead of the other. Each batch matches its new requests and re-evaluates
    earlier requests whose wait window overlaps the batch's messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        wait_s: int = 1800,
        model: LevelModel = STANDARD_MODEL,
    ):
        super().__init__(spark, folder)
        self.wait_s = wait_s
        self.model = model
        self.table = Table(
            spark, self.folder / "answers", _ANSWER_SCHEMA, "requested_at"
        )
        self._arrivals = Table(
            spark, self.folder / "arrivals", _ARRIVAL_SCHEMA, "appended_at"
        )

    def prepare(self, messages: DataFrame, requests: DataFrame) -> DataFrame:
        normalized_requests = requests.withColumn(
            TARGET, floor_time("target_date_time")
        ).select(_REQUEST_COLUMNS)
        return decode_valid_messages(messages).unionByName(
            normalized_requests, allowMissingColumns=True
        )

    def absorb(self, batch: DataFrame, txn: Transaction) -> None:
        messages = batch.where(F.isnull("request_id"))
        new_arrivals = txn.append(self._arrivals, messages)

        time_bounds = messages.groupBy(TANK_COL).agg(
            add_seconds(F.min("appended_at"), -self.wait_s).alias("earliest"),
            F.max("appended_at").alias("latest"),
        )
        recent_requests = _read_days_in_window(
            self.table, messages, "appended_at", -self.wait_s
        )
        overlaps = F.col("requested_at").between(F.col("earliest"), F.col("latest"))
        affected_requests = attach(
            recent_requests, time_bounds, [TANK_COL], "semi", where=overlaps
        )
        new_requests = batch.where(F.isnotnull("request_id"))
        requests = new_requests.select(_REQUEST_COLUMNS).unionByName(
            affected_requests.select(_REQUEST_COLUMNS)
        )

        with cached(requests.distinct()) as pending:
            stored_arrivals = _read_days_in_window(
                self._arrivals, pending, "requested_at", self.wait_s
            )
            matches = match_first_serving_message(
                pending, stored_arrivals.unionByName(new_arrivals), self.wait_s
            )
            answers = matches.withColumn("liters", self.model.liters())
            txn.upsert(self.table, answers, ["request_id"])

    def read(self) -> DataFrame:
        return self.table.read().select("request_id", "served_at", TIME_COL, "liters")


def _read_days_in_window(
    table: Table, df: DataFrame, time_col: str, offset_s: int
) -> DataFrame:
    """Read ``table`` for all days between each row's ``time_col`` and that time plus signed ``offset_s``."""
    days = F.sequence(
        to_calendar_date(time_col), to_calendar_date(add_seconds(time_col, offset_s))
    )
    return table.read_days_of(df.select(F.explode(days).alias("day")), "day")
