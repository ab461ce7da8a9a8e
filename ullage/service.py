"""End-to-end service: publish workbooks to the topic, ingest into the store and serve requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ullage.analytics import curves, lookups
from ullage.functions.cells import parse_time
from ullage.functions.clock import DateTimeLike, to_datetime, timestamp_ntz_lit
from ullage.functions.columns import row_count
from ullage.functions.level import STANDARD_MODEL, LevelModel
from ullage.jobs.exports import write_levels
from ullage.jobs.publishing import Backfill, BackfillReport
from ullage.schema import LEVEL_COL, TANK_COL, TIME_COL
from ullage.sources.store import open_store
from ullage.sources.topics import DEFAULT_GROUP, FolderTopic, Topic
from ullage.sources.workbooks import TimeParser
from ullage.streaming.ingest import Ingest


class FuelLevelService:
    """Runs the pipeline with all data under ``folder``, including the topic unless one is given.

    By default there is no limit on malformed messages per block: historical data may contain any
    number of negative values, which the store skips. Progress is tracked per consumer ``group``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        topic: Topic | None = None,
        model: LevelModel = STANDARD_MODEL,
        max_broken: int | None = None,
        parser: TimeParser = parse_time,
        group: str = DEFAULT_GROUP,
    ):
        self.folder = folder
        self.model = model
        self.topic = topic or FolderTopic(spark, f"{folder}/topic")
        self.store = open_store(spark, f"{folder}/store")
        self.backfill = Backfill(spark, f"{folder}/backfill", self.topic, parser)
        self.ingest = Ingest(spark, f"{folder}/ingest/{group}", self.store, max_broken)

    def start(self, workbook_rows: DataFrame) -> BackfillReport:
        """Publish new workbooks and ingest the topic. Raises if any stage fails."""
        report = self.backfill.run(workbook_rows)
        self.ingest.drain(self.topic.stream())
        return report

    def serve(self, workbook_rows: DataFrame, requests: DataFrame) -> DataFrame:
        """Run the pipeline from a cold or warm start, then answer the requests."""
        self.start(workbook_rows)
        return self.answer(requests)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one response per request, reading only the requested days."""
        readings = self.store.read_days_of(requests, "target_date_time")
        return lookups.answer_requests(readings, requests, self.model)

    def with_ready_range(self, df: DataFrame) -> DataFrame:
        """Add the store's min and max timestamps as ``ready_from`` and ``ready_to`` (null if empty)."""
        bounds = self.store.read().agg(F.min(TIME_COL), F.max(TIME_COL)).first()
        bound_cols = (
            timestamp_ntz_lit(ts) if ts else F.lit(None).cast("timestamp_ntz")
            for ts in bounds
        )
        return df.withColumns(
            dict(zip(("ready_from", "ready_to"), bound_cols, strict=True))
        )

    def level_at(self, target: DateTimeLike) -> DataFrame:
        """Return each tank's level at the target time."""
        return lookups.level_at(self._day_of(target), target, self.model)

    def respond(self, target: DateTimeLike, tank_id: int | None = None) -> DataFrame:
        """Return the response row for a single request."""
        return lookups.get_level_response(
            self._day_of(target), target, tank_id, self.model
        )

    def day_curve(self, day: DateTimeLike) -> DataFrame:
        """Return chart data for one day."""
        return curves.day_curve(self._day_of(day), day, self.model)

    def publish_levels(self) -> DataFrame:
        """Write every reading with its liters and level, and return availability per tank."""
        levels = write_levels(self.store.read(), f"{self.folder}/levels", self.model)
        return levels.groupBy(TANK_COL).agg(
            F.min(TIME_COL).alias("ready_from"),
            F.max(TIME_COL).alias("ready_to"),
            row_count("readings"),
            F.max_by(LEVEL_COL, TIME_COL).alias("last_level"),
        )

    def _day_of(self, timestamp: DateTimeLike) -> DataFrame:
        return self.store.read_days([to_datetime(timestamp).date()])
