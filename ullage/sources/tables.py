"""Plain Parquet tables with a declared schema, most of them partitioned by ``yyyymm``.

A table consists only of its files, so ``spark.read.parquet(path)`` or any other tool reads the same
rows as :class:`Table` does. Use :mod:`ullage.sources.staging` to modify tables.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass, field, replace
from datetime import date, datetime, time, timedelta
from functools import cached_property
from threading import Lock
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ullage.functions.clock import (
    HOUR_S,
    DateTimeLike,
    to_calendar_date,
    has_four_digit_year,
    to_year_month,
    month_of,
    time_bucket_index,
    to_datetime,
    timestamp_ntz_lit,
)
from ullage.schema import MONTH_COL, TANK_COL
from ullage.session import settings
from ullage.sources.datasets import empty_frame
from ullage.sources.files import Folder, escape_glob_path

STORED_IN_COL = "stored_in"

_PER_FILE_SCAN_CONF = {
    # Limit each task to one file, since concatenating files would break the time ordering.
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": 2**31 - 1,
    # Each task then covers one month, and a spare concurrent writer lets Spark skip the month sort.
    "spark.sql.maxConcurrentOutputFileWriters": 2,
}
# Session config is shared across threads, so one must not restore it while another relies on it.
_PER_FILE_SCAN_LOCK = Lock()


@dataclass(frozen=True)
class Table:
    """A Parquet table. With a ``time_column``, it is partitioned by month with time-sorted files.

    With ``by_tank``, files are also range-partitioned by date and tank, so single-tank queries can
    skip unrelated files. A table without a time column may specify a ``partition_column``.
    """

    spark: SparkSession
    path: str
    fields: str
    time_column: str | None = None
    by_tank: bool = False
    partition_column: str | None = None
    tells_files: bool = False
    written: set[str] = field(default_factory=set, repr=False, compare=False)

    @cached_property
    def folder(self) -> Folder:
        """The table's root directory."""
        return Folder(self.spark, self.path)

    @cached_property
    def schema(self) -> StructType:
        """The declared schema. Reads also include ``yyyymm`` if there is a time column."""
        return StructType.fromDDL(self.fields)

    @property
    def partitioned_by(self) -> str | None:
        """The name of the partition column, if any."""
        return MONTH_COL if self.time_column else self.partition_column

    def located(self) -> Self:
        """Return a view of this table that adds each row's source file as ``stored_in``."""
        return replace(self, tells_files=True)

    def partitions(self) -> list[int]:
        """List the existing partition values (months or ``partition_column`` values) in order."""
        return sorted(map(partition_of, self.entries()))

    def entries(self, partitions: Collection[int] | None = None) -> list[str]:
        """List all or the given partition directories, or the data files if unpartitioned."""
        if not self.partitioned_by:
            return self.folder.names(prefix="part-")
        names = self.folder.names(prefix=f"{self.partitioned_by}=")
        return [
            name
            for name in names
            if partitions is None or partition_of(name) in partitions
        ]

    def files(self, partitions: Collection[int] | None = None) -> dict[str, int]:
        """Map each file's relative path to its size in bytes, for all or the given partitions."""
        partition_dirs = (
            [f"{name}/" for name in self.entries(partitions)]
            if self.partitioned_by
            else [""]
        )
        return {
            partition_dir + name: size
            for partition_dir in partition_dirs
            for name, size in self.folder.sizes(partition_dir, "part-").items()
        }

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read all or the given partitions, without listing files in any other partition."""
        return self.scan(self.entries(partitions))

    def read_range(self, start: DateTimeLike, end: DateTimeLike) -> DataFrame:
        """Read the rows from ``start`` (inclusive) to ``end`` (exclusive)."""
        min_ts = to_datetime(start)
        max_ts = to_datetime(end) - timedelta(microseconds=1)
        df = self.read(range(to_year_month(min_ts), to_year_month(max_ts) + 1))
        return df.where(
            F.col(self.time_column).between(
                timestamp_ntz_lit(min_ts), timestamp_ntz_lit(max_ts)
            )
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows for the given calendar dates."""
        return filter_by_dates(
            self.read({to_year_month(day) for day in days}), self.time_column, days
        )

    def read_days_of(self, df: DataFrame, time_column: Column | str) -> DataFrame:
        """Read the rows for the dates that appear in the ``time_column`` of ``df``."""
        return self.read_days(
            collect_distinct_dates(df, time_column) if self.entries() else ()
        )

    def scan(self, names: Iterable[str]) -> DataFrame:
        """Read the given files or directories, specified relative to the table root."""
        schema = StructType(list(self.schema))
        if self.time_column:
            schema = schema.add(MONTH_COL, "integer")
        paths = [escape_glob_path(self.folder / name) for name in names]
        if not paths:
            df = empty_frame(self.spark, schema)
            source_file = F.lit("")
        else:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
            source_file = self._below("_metadata.file_path")
        return df.withColumn(STORED_IN_COL, source_file) if self.tells_files else df

    def files_behind(self, df: DataFrame) -> DataFrame:
        """Return the input files of a read of this table as ``stored_in``, without opening them."""
        paths = pa.table({"path": pa.array(df.inputFiles(), pa.string())})
        return self.spark.createDataFrame(paths).select(
            self._below("path").alias(STORED_IN_COL)
        )

    def write_copy(self, df: DataFrame, path: str) -> Self:
        """Write ``df`` to a new directory using this table's layout and return the new table."""
        df = df.select(self.schema.names).to(self.schema)
        if self.time_column:
            partitioned_df = self._in_files(df).withColumn(
                MONTH_COL, month_of(self.time_column)
            )
            df = partitioned_df.sortWithinPartitions(MONTH_COL, self.time_column)
        df.write.parquet(path, partitionBy=self.partitioned_by)
        return replace(self, path=path, written=set())

    def write_as_read(self, df: DataFrame, path: str) -> Self:
        """Like :meth:`write_copy`, for a :meth:`scan` result that was filtered but not shuffled.

        The rows already follow the table's layout, so each file is rewritten without a shuffle.
        """
        with _PER_FILE_SCAN_LOCK, settings(self.spark, _PER_FILE_SCAN_CONF):
            df.drop(STORED_IN_COL).write.parquet(path, partitionBy=self.partitioned_by)
        return replace(self, path=path, written=set())

    def _below(self, path_column: str) -> Column:
        return F.substring_index(path_column, "/", -2 if self.partitioned_by else -1)

    def _in_files(self, df: DataFrame) -> DataFrame:
        timestamp = F.col(self.time_column).cast("timestamp_ntz")
        if self.by_tank:
            # The partition ID only breaks up skew from many readings with the same tank and time.
            return df.repartitionByRange(
                to_calendar_date(timestamp), TANK_COL, timestamp, F.spark_partition_id()
            )
        # Rebalancing splits skewed hours and coalesces small ones without a sampling pass.
        rebalanced_df = df.withColumn(
            "_hour", time_bucket_index(timestamp, HOUR_S)
        ).hint("rebalance", "_hour")
        return rebalanced_df.drop("_hour")


def partition_of(name: str) -> int:
    """Parse the partition value from a file or directory path relative to the table root."""
    return int(name.partition("/")[0].partition("=")[2])


def collect_distinct_dates(df: DataFrame, time_column: Column | str) -> list[date]:
    """Collect the distinct calendar dates in ``time_column`` that have a four-digit year."""
    day = to_calendar_date(time_column)
    return [
        row[0]
        for row in df.where(has_four_digit_year(day)).select(day).distinct().collect()
    ]


def filter_by_dates(
    df: DataFrame, time_column: str, days: Collection[date]
) -> DataFrame:
    """Filter to the given dates with predicates that allow partition and row group pruning."""
    if not days:
        return df.limit(0)
    if MONTH_COL in df.columns:
        df = df.where(
            F.col(MONTH_COL).isin(sorted({to_year_month(day) for day in days}))
        )
    time_bounds = timestamp_ntz_lit(min(days)), timestamp_ntz_lit(
        datetime.combine(max(days), time.max)
    )
    matches_date = to_calendar_date(time_column).isin([str(day) for day in days])
    return df.where(F.col(time_column).between(*time_bounds) & matches_date)
