"""Quarantine (dead-letter) table for invalid messages and their rejection reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ullage.functions.payloads import decode_messages
from ullage.sources.staging import overwrite
from ullage.sources.tables import Table
from ullage.sources.topics import MESSAGE_COLUMNS, MESSAGE_SCHEMA


def open_quarantine(spark: SparkSession, path: str) -> Table:
    """Open the quarantine table at ``path``, partitioned by the month of the topic append time."""
    return Table(spark, path, f"{MESSAGE_SCHEMA}, reason string", "appended_at")


def select_malformed_messages(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages with their original columns and rejection reason."""
    return decoded.where(F.isnotnull("reason")).select(*MESSAGE_COLUMNS, "reason")


def quarantine(messages: DataFrame, path: str) -> DataFrame:
    """Overwrite the quarantine table at ``path`` with the invalid messages, and return them."""
    table = open_quarantine(messages.sparkSession, path)
    return overwrite(table, select_malformed_messages(decode_messages(messages)))
