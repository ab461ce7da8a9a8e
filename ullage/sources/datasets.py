"""Readers for the input tables in a data directory, each a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ullage.schema import TABLE_SCHEMAS
from ullage.sources.files import escape_glob_path

_BATCH_BYTES = 256 * 2**30


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table from a data directory."""
    return read_table(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet from any path using the declared schema for ``table_name``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(escape_glob_path(path))


def load_stream(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int = _BATCH_BYTES
) -> DataFrame:
    """Read one table as a stream, in micro-batches of about ``batch_bytes``."""
    # The streaming file source rejects a single-file path unless it is a glob pattern.
    pattern = f"{escape_glob_path(str(data_dir))}/{{{table_name}.parquet}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(pattern)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that Catalyst can optimize out of joins and unions."""
    return spark.createDataFrame([], schema).limit(0)
