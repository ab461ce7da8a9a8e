"""Encode and decode the JSON payloads of topic messages, one reading per message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ullage.functions.cells import is_blank
from ullage.functions.columns import pushdown_barrier, strip_whitespace
from ullage.schema import MAX_VOLTAGE, TANK_COL, TIME_COL, VOLTAGE_COL

# Field names used in payloads and export headers, and the payload's timestamp format.
TIME_FIELD = "ServerDateTime"
VALUE_FIELD = "AnalogIN1"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}"
_BEFORE_TIME = f'{{"{TIME_FIELD}":"'
_BEFORE_VALUE = f'","{VALUE_FIELD}":'
_CANONICAL_PAYLOAD_PATTERN = (
    rf"\A\Q{_BEFORE_TIME}\E{_TIME_PATTERN}{_BEFORE_VALUE}(?:0|[1-9]\d{{0,4}})\}}\z"
)
_CORRUPT_RECORD_COLUMN = "_unparsed"
_PAYLOAD_SCHEMA = (
    f"{TIME_FIELD} string, {VALUE_FIELD} int, {_CORRUPT_RECORD_COLUMN} string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def encode_payload() -> Column:
    """Serialize a reading as JSON. The timestamp is truncated to milliseconds, not rounded."""
    fields = F.struct(
        F.col(TIME_COL).alias(TIME_FIELD), F.col(VOLTAGE_COL).alias(VALUE_FIELD)
    )
    return F.to_json(fields, {"timestampNTZFormat": TIME_FORMAT}).alias("payload")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add each message's timestamp, voltage and rejection ``reason`` (null if it is valid).

    The reason is the first that applies of ``empty``, ``not_object``, ``bad_time``, ``bad_value``
    and ``no_tank``. Field order, extra fields and trailing text are ignored. Supports both batch
    and streaming DataFrames.
    """
    # Fast path: nearly all payloads match the canonical encoding and skip the JSON parser.
    is_canonical = F.col("_is_plain")
    fields = F.col("_members")
    parsed = F.when(
        ~is_canonical,
        F.from_json(strip_whitespace("payload"), _PAYLOAD_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    canonical_time = F.substring("payload", len(_BEFORE_TIME) + 1, len(TIME_FORMAT))
    canonical_value = F.substring_index(
        F.substring_index("payload", ":", -1), "}", 1
    ).try_cast("int")
    matches_time_format = fields[TIME_FIELD].rlike(rf"\A{_TIME_PATTERN}\z")
    time = F.when(is_canonical, canonical_time).when(
        matches_time_format, fields[TIME_FIELD]
    )
    voltage = F.when(is_canonical, canonical_value).otherwise(fields[VALUE_FIELD])

    # A type mismatch also marks a record as corrupt, so those few payloads are parsed again with
    # no data fields in the schema. That fails only if the JSON object itself is malformed.
    is_malformed = fields[_CORRUPT_RECORD_COLUMN].isNotNull() & (
        F.from_json(
            fields[_CORRUPT_RECORD_COLUMN],
            f"{_CORRUPT_RECORD_COLUMN} string",
            _STRICT_JSON_OPTIONS,
        )[_CORRUPT_RECORD_COLUMN].isNotNull()
    )
    is_empty = ~is_canonical.eqNullSafe(True) & is_blank(F.col("payload"))
    parse_error = F.when(is_empty, "empty").when(is_malformed, "not_object")
    validation_error = (
        F.when(F.isnull(TIME_COL), "bad_time")
        .when(
            F.isnull(VOLTAGE_COL) | ~F.col(VOLTAGE_COL).between(0, MAX_VOLTAGE),
            "bad_value",
        )
        .when(F.isnull(TANK_COL), "no_tank")
    )
    decoded = {
        TIME_COL: time.try_cast("timestamp_ntz"),
        VOLTAGE_COL: voltage,
        "reason": parse_error,
    }
    return (
        messages.withColumn(
            "_is_plain", F.col("payload").rlike(_CANONICAL_PAYLOAD_PATTERN)
        )
        .withColumn("_members", parsed)
        .select(*messages.columns, pushdown_barrier(**decoded))
        .withColumn("reason", F.coalesce("reason", validation_error))
    )


def decode_valid_messages(messages: DataFrame) -> DataFrame:
    """Decode messages, keep the valid ones and drop the raw payload."""
    return (
        decode_messages(messages)
        .where(F.col("reason").isNull())
        .drop("reason", "payload")
    )
