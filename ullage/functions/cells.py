"""Parse timestamps and values from the text cells of an export. Unparseable cells become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ullage.functions.clock import add_seconds
from ullage.functions.columns import strip_whitespace

_ISO_TIME_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,3})?)"
    r"(?:(?<=\.\d{3})\d{1,6})?"
    r"(?: ?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d))?\z"
)
_MONTH_FIRST_TIME_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d(?::\d\d)?)\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"


def is_blank(cell: Column) -> Column:
    """Return whether a cell is null, empty or only ASCII whitespace."""
    return cell.isNull() | (strip_whitespace(cell) == "")


def parse_time(cell: Column) -> Column:
    """Parse a cell as a UTC timestamp, truncated to milliseconds. Assume UTC if there is no offset.

    Accepts ``yyyy-MM-dd HH:mm:ss`` (space or ``T`` separator) with an optional fraction of up to
    nine digits and an optional ``Z`` or ``+HH:mm``, and ``MM/dd/yyyy HH:mm[:ss]``.
    """
    text = strip_whitespace(cell)
    local_time_text = F.when(
        text.rlike(_MONTH_FIRST_TIME_PATTERN),
        F.regexp_replace(text, _MONTH_FIRST_TIME_PATTERN, "$3-$1-$2 $4"),
    ).otherwise(F.regexp_extract(text, _ISO_TIME_PATTERN, 1))
    sign, hours, minutes = (
        F.substring(text, *pos_and_len) for pos_and_len in ((-6, 1), (-5, 2), (-2, 2))
    )
    return to_utc(local_time_text.try_cast("timestamp_ntz"), sign, hours, minutes)


def to_utc(local_time: Column, sign: Column, hours: Column, minutes: Column) -> Column:
    """Convert ``local_time`` to UTC using an offset given as text; any sign but + or - means no offset."""
    offset_s = (
        hours.try_cast("int") * 3600
        + F.coalesce(minutes.try_cast("int"), F.lit(0)) * 60
    )
    shift_s = F.when(sign == "+", -offset_s).when(sign == "-", offset_s).otherwise(0)
    return add_seconds(local_time, shift_s)


def parse_value(cell: Column) -> Column:
    """Parse a cell as a signed 16-bit integer, accepting only ASCII digits with an optional sign."""
    text = strip_whitespace(cell)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("smallint").cast("int"))
