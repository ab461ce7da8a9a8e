"""Convert between tuples, DataFrames and Parquet files. Timestamps may be given as ISO strings."""

import os
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ullage.schema import READING_FIELDS, TABLE_SCHEMAS

parse_ts = datetime.fromisoformat

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def to_arrow(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or the name of an input table."""
    fields = [field.split() for field in TABLE_SCHEMAS.get(schema, schema).split(",")]
    records = [
        {
            name: (
                parse_ts(value)
                if dtype == "timestamp_ntz" and isinstance(value, str)
                else value
            )
            for (name, dtype), value in zip(fields, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema((n, _ARROW_TYPES[t]) for n, t in fields)
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Like :func:`to_arrow`, but return a Spark DataFrame."""
    return spark.createDataFrame(
        to_arrow(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def create_readings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a readings DataFrame from (tank, timestamp, voltage) tuples."""
    return create_df(spark, READING_FIELDS, rows)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_stream_file(data_dir: Path, name: str, rows: Iterable[tuple]) -> None:
    """Append a Parquet file to a streaming source table."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(to_arrow(name, rows), path := table_dir / f"{file_index}.parquet")
    # The file stream source orders files by modification time, so each mtime must be unique.
    os.utime(path, (path.stat().st_mtime + file_index,) * 2)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    column_names = list(columns or df.columns)
    rows = [tuple(row) for row in df.select(column_names).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate_expression(
    spark: SparkSession, dtype: str, values: Iterable, column_fn
) -> dict:
    """Apply a column function to ``values`` and return a mapping from input to output."""
    values = list(values)
    result_col: Column = column_fn(F.col("value"))
    input_df = create_df(spark, f"place int, value {dtype}", enumerate(values))
    return {
        values[i]: result
        for i, result in input_df.select("place", result_col).collect()
    }


def make_sheet_rows(
    workbook_id: int, tank_id: int, *rows: list, name: str = "Result 1"
) -> list[tuple]:
    """Build workbook table rows from the cells of one sheet, with row numbers starting at 1."""
    return [
        (workbook_id, tank_id, name, row_num, cells)
        for row_num, cells in enumerate(rows, 1)
    ]


def payload(ts: datetime | str, voltage: object) -> str:
    """Build a JSON message payload in the standard format."""
    ts_str = ts if isinstance(ts, str) else ts.isoformat(" ", "milliseconds")
    return f'{{"ServerDateTime":"{ts_str}","AnalogIN1":{voltage}}}'
