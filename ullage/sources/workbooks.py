"""Parse historical workbook exports (one record per sheet row) into readings and rejected rows."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ullage.functions.cells import is_blank, parse_time, parse_value
from ullage.functions.clock import has_four_digit_year
from ullage.functions.columns import pushdown_barrier, row_count
from ullage.functions.payloads import TIME_FIELD, VALUE_FIELD
from ullage.operators.joins import attach
from ullage.schema import TANK_COL, TIME_COL, VOLTAGE_COL
from ullage.sources.workspace import materialize

READINGS_SHEET = "Result 1"
WORKBOOK_COL = "workbook_id"
REJECTION_REASONS = ("blank", "bad_timestamp", "bad_value")
COUNT_COLUMNS = ("rows_read", "accepted", *REJECTION_REASONS)

# Maps each cell required for a reading to its header name.
READING_CELLS = {"time_cell": TIME_FIELD, "value_cell": VALUE_FIELD}

TimeParser = Callable[[Column], Column]


def find_header_positions(header_names: Mapping[str, str]) -> dict[str, Column]:
    """Map each cell to the first 1-based position of its header in ``cells``, or null if absent."""
    return {
        cell_col: F.nullif(F.array_position("cells", header_name), F.lit(0)).cast("int")
        for cell_col, header_name in header_names.items()
    }


def extract_cells(
    sheets_df: DataFrame, headers_df: DataFrame, join_key: str, cell_cols: Iterable[str]
) -> DataFrame:
    """Extract ``cell_cols`` by position from rows with a ``usable`` header; null if absent."""
    cell_exprs = {
        cell_col: F.try_element_at("cells", F.col(cell_col)) for cell_col in cell_cols
    }
    positions_df = headers_df.where("usable").select(join_key, *cell_exprs)
    joined_df = attach(
        sheets_df.where(F.col("row_no") > 1), positions_df, [join_key], "inner"
    )
    return joined_df.withColumns(cell_exprs).drop("cells")


def parse_cells(cells_df: DataFrame, parser: TimeParser = parse_time) -> DataFrame:
    """Add the parsed timestamp and voltage, and the first applicable rejection ``reason``, if any."""
    time_cell, value_cell = map(F.col, READING_CELLS)
    reason = (
        F.when(is_blank(time_cell) | is_blank(value_cell), "blank")
        .when(~has_four_digit_year(F.col(TIME_COL)), "bad_timestamp")
        .when(F.isnull(VOLTAGE_COL), "bad_value")
    )
    parsed_cols = pushdown_barrier(
        **{TIME_COL: parser(time_cell), VOLTAGE_COL: parse_value(value_cell)}
    )
    return cells_df.select("*", parsed_cols).withColumn("reason", reason)


def read_headers(workbook_rows: DataFrame) -> DataFrame:
    """Return each workbook's time and value column positions, ``has_sheet`` and ``usable`` flags.

    Scans the input once. The result is materialized because it is used several times.
    """
    is_header = _is_readings_sheet() & (F.col("row_no") == 1)
    position_aggs = (
        F.max(F.when(is_header, position)).alias(cell_col)
        for cell_col, position in find_header_positions(READING_CELLS).items()
    )
    headers_df = (
        workbook_rows.groupBy(WORKBOOK_COL)
        .agg(F.bool_or(_is_readings_sheet()).alias("has_sheet"), *position_aggs)
        .withColumn("usable", F.isnotnull("time_cell") & F.isnotnull("value_cell"))
    )
    return materialize(headers_df, "headers")


def parse_rows(
    workbook_rows: DataFrame, headers_df: DataFrame, parser: TimeParser = parse_time
) -> DataFrame:
    """Deduplicate and parse the data rows of the workbooks marked usable in ``headers_df``."""
    sheets_df = workbook_rows.where(_is_readings_sheet()).select(
        WORKBOOK_COL, "row_no", TANK_COL, "cells"
    )
    return parse_cells(
        extract_cells(sheets_df, headers_df, WORKBOOK_COL, READING_CELLS).distinct(),
        parser,
    )


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid readings with their source workbook and row number."""
    return parsed_df.where(F.isnull("reason")).select(
        WORKBOOK_COL, "row_no", TANK_COL, TIME_COL, VOLTAGE_COL
    )


def get_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their rejection reason and raw time and value cells."""
    return parsed_df.where(F.isnotnull("reason")).select(
        WORKBOOK_COL, "row_no", "reason", *READING_CELLS
    )


def build_load_report(headers_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return each workbook's load status and its row counts by validation result.

    The status is ``loaded``, ``no_sheet`` or ``missing_column``.
    """
    counts_df = parsed_df.groupBy(WORKBOOK_COL).agg(
        row_count("rows_read"),
        F.count_if(F.isnull("reason")).alias("accepted"),
        *(
            F.count_if(F.col("reason") == reason).alias(reason)
            for reason in REJECTION_REASONS
        ),
    )
    status = (
        F.when(F.col("usable"), "loaded")
        .when(F.col("has_sheet"), "missing_column")
        .otherwise("no_sheet")
    )
    return (
        headers_df.join(counts_df, WORKBOOK_COL, "left")
        .select(WORKBOOK_COL, status.alias("status"), *COUNT_COLUMNS)
        .fillna(0, list(COUNT_COLUMNS))
    )


def _is_readings_sheet() -> Column:
    return F.col("sheet_name") == READINGS_SHEET
