"""Column names and helpers for passing input columns through an operator without collisions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOC_ID = "doc_id"
TEXT = "text"
PASSTHROUGH = "carried"


def valid_utf8_text() -> Column:
    """Return the text column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(TEXT).alias(TEXT)


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, even if it contains a dot."""
    return "`" + name.replace("`", "``") + "`"


def pack_passthrough(docs: DataFrame, columns: Sequence[str] | None) -> Column:
    """Pack ``columns`` (all if None) into a struct to avoid collisions with internal columns."""
    return F.struct(*map(quoted, docs.columns if columns is None else columns)).alias(
        PASSTHROUGH
    )


def unpack_passthrough(df: DataFrame, added_columns: Sequence[str]) -> DataFrame:
    """Select the passthrough columns, then ``added_columns``, which replace same-named ones."""
    names = [
        name
        for name in df.schema[PASSTHROUGH].dataType.names
        if name.lower() not in added_columns
    ]
    return df.select(
        *(F.col(PASSTHROUGH)[name].alias(name) for name in names), *added_columns
    )


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
