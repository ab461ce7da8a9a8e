"""Helpers for comparing query results and computing expected results with DuckDB."""

from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ullage.schema import TABLE_SCHEMAS


@cache
def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        file_glob = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_glob}')"
        )
    return pa.table(connection.sql(statement))


def assert_same_rows(
    actual_df: DataFrame, expected: DataFrame | pa.Table | pd.DataFrame
) -> None:
    """Assert that schemas and rows match in any row order, comparing doubles to eight decimals."""
    actual = actual_df.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    if isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected[actual.column_names], actual.schema)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-10, atol=1e-8
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text (the final adaptive plan if ``df`` has been collected)."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return sorted_table.to_pandas(ignore_metadata=True, integer_object_nulls=True)
