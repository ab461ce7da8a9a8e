"""Backfill the store directly from a directory of CSV exports, ingesting each file exactly once."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ullage.functions.cells import is_blank, parse_time
from ullage.functions.columns import row_count, strip_whitespace
from ullage.schema import MONTH_COL, READING_COLUMNS, TANK_COL, VOLTAGE_COL
from ullage.session import settings
from ullage.sources.csv_files import FILE_COL, FILE_NO_COL, read_rows, stream_paths
from ullage.sources.staging import Transaction
from ullage.sources.store import to_store_rows, open_store
from ullage.sources.tables import Table
from ullage.sources.workbooks import (
    READING_CELLS,
    TimeParser,
    find_header_positions,
    parse_cells,
    extract_cells,
)
from ullage.sources.workspace import cached
from ullage.streaming.base import StreamJob

log = logging.getLogger(__name__)

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_CELL_HEADERS = {"tank_cell": TANK_COL, **READING_CELLS}
_FILE_REPORT_SCHEMA = (
    f"{FILE_COL} string, status string, rows_read bigint, stored bigint"
)
_REJECTED_SCHEMA = (
    f"{FILE_COL} string, row_no int, reason string, "
    "tank_cell string, time_cell string, value_cell string"
)


class CsvBackfill(StreamJob):
    """Load CSV files whose headers include ``tank_id``, ``ServerDateTime`` and ``AnalogIN1``.

    The tank column is optional if ``default_tank`` is set. The job streams file paths, so its
    checkpoint tracks which files have been processed. The ``files`` table holds a load report per
    file, and ``rejected`` holds every rejected row with its rejection reason.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        store: Table | None = None,
        default_tank: int | None = None,
        parser: TimeParser = parse_time,
    ):
        super().__init__(spark, folder)
        self.default_tank = default_tank
        self.parser = parser
        self.table = store or open_store(spark, self.folder / "store")
        self.files = Table(spark, self.folder / "files", _FILE_REPORT_SCHEMA)
        self.rejected = Table(spark, self.folder / "rejected", _REJECTED_SCHEMA)

    def load(self, export_dir: str, pattern: str = "*.csv") -> DataFrame:
        """Load the unprocessed files under ``export_dir`` and return the store's readings."""
        # By default Spark runs one listing task per path, which is slower than reading small files.
        listing_conf = {
            _LISTING_TASKS_SETTING: self.spark.sparkContext.defaultParallelism
        }
        with settings(self.spark, listing_conf):
            return self.drain(stream_paths(self.spark, export_dir, pattern))

    def prepare(self, paths_df: DataFrame) -> DataFrame:
        return paths_df

    def read(self) -> DataFrame:
        return self.table.read().select(*READING_COLUMNS, MONTH_COL)

    def absorb(self, batch_df: DataFrame, txn: Transaction) -> None:
        paths = [row.path for row in batch_df.collect()]
        if not paths:
            return
        with (
            read_rows(self.spark, paths) as raw_df,
            cached(self._headers(raw_df)) as headers_df,
            cached(
                self._parse(
                    extract_cells(raw_df, headers_df, FILE_NO_COL, _CELL_HEADERS)
                )
            ) as parsed_df,
        ):
            txn.append(self.rejected, parsed_df.where(F.isnotnull("reason")))
            txn.append(
                self.table, to_store_rows(parsed_df.where(F.isnull("reason")), "csv")
            )
            report_df = txn.append(
                self.files, _build_file_report(headers_df, parsed_df)
            )
            if unusable_count := report_df.where(F.col("status") != "loaded").count():
                log.warning(
                    "%d files lack a column; see %s", unusable_count, self.files.path
                )

    def _headers(self, raw_df: DataFrame) -> DataFrame:
        has_tank = F.isnotnull("tank_cell") | F.lit(self.default_tank is not None)
        return (
            raw_df.where(F.col("row_no") == 1)
            .withColumns(find_header_positions(_CELL_HEADERS))
            .withColumn(
                "usable",
                F.isnotnull("time_cell") & F.isnotnull("value_cell") & has_tank,
            )
        )

    def _parse(self, cells_df: DataFrame) -> DataFrame:
        parsed_tank_id = strip_whitespace("tank_cell").try_cast("long")
        tank_id = F.when(is_blank(F.col("tank_cell")), self.default_tank).otherwise(
            parsed_tank_id
        )
        rejection_reason = F.when(F.col(VOLTAGE_COL) < 0, "negative_value").when(
            F.isnull(TANK_COL), "no_tank"
        )
        return (
            parse_cells(cells_df, self.parser)
            .withColumn(TANK_COL, tank_id)
            .withColumn("reason", F.coalesce("reason", rejection_reason))
        )


def _build_file_report(headers_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    counts_df = parsed_df.groupBy(FILE_NO_COL).agg(
        row_count("rows_read"), F.count_if(F.isnull("reason")).alias("stored")
    )
    status = F.when(F.col("usable"), "loaded").otherwise("missing_column")
    return (
        headers_df.join(counts_df, FILE_NO_COL, "left")
        .select(FILE_COL, status.alias("status"), "rows_read", "stored")
        .fillna(0)
    )
