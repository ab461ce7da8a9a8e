"""The time series store: all readings, partitioned by month and sorted by time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ullage.functions.clock import utc_now
from ullage.schema import READING_COLUMNS, TABLE_SCHEMAS, TIME_COL
from ullage.sources.staging import overwrite
from ullage.sources.tables import Table

# ``origin`` identifies the job that wrote a row; ``block_id`` is set for rows ingested as messages.
STORE_SCHEMA = f"{TABLE_SCHEMAS['fuel_readings']}, origin string, block_id bigint"


def open_store(spark: SparkSession, path: str) -> Table:
    """Return the store table at ``path``. It reads as empty until the first write."""
    return Table(spark, path, STORE_SCHEMA, TIME_COL, by_tank=True)


def to_store_rows(readings: DataFrame, origin: str) -> DataFrame:
    """Convert readings to the store schema. A missing ``stored_at`` column defaults to now (UTC)."""
    defaults = {"stored_at": utc_now(), "block_id": F.lit(None).cast("long")}
    missing_cols = {
        name: value for name, value in defaults.items() if name not in readings.columns
    }
    enriched_df = readings.withColumns({**missing_cols, "origin": F.lit(origin)})
    return enriched_df.select(*READING_COLUMNS, "stored_at", "origin", "block_id")


def overwrite_store(readings: DataFrame, path: str) -> Table:
    """Overwrite the entire store at ``path`` with the given readings."""
    store = open_store(readings.sparkSession, path)
    overwrite(store, to_store_rows(readings, "copy"))
    return store
