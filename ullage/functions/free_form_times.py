"""Parse free-form timestamps from spreadsheet cells (English names, month-first dates)."""

import calendar
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ullage.functions.cells import to_utc
from ullage.functions.columns import strip_whitespace

# English names in calendar order. Three-letter abbreviations are also accepted.
_MONTHS = [month.name.lower() for month in calendar.Month]
_WEEKDAYS = [day.name.lower() for day in calendar.Day]


def _build_name_pattern(names: list[str]) -> str:
    return "|".join(f"{name}|{name[:3]}" for name in names)


_TIME_PATTERN = (
    r"(?:(?<=\d)t|(?<![\d:/.+-]))(\d{1,2})(?=:\d| ?[ap]m\b)"
    r"(?::(\d{1,2})(?::(\d{1,2})(?:[.,](\d{1,3})\d*)?)?)?(?!\d)"
    r"(?: ?([ap])m)?"
    r"(?: ?(?:z|gmt|([+-])([01]?\d)(?::?([0-5]\d))?)\b)?"
)
_HOUR, _MINUTE, _SECOND, _FRACTION, _HALF_DAY, _SIGN, _OFFSET_HOURS, _OFFSET_MINUTES = (
    range(1, 9)
)
_BARE_NUMBER_PATTERN = r"\A\d+[.,]\d+\z"
_WEEKDAY_PATTERN = rf"\b({_build_name_pattern(_WEEKDAYS)})\b"

# Supported date patterns, each with a replacement that reorders it to year, month, day. The first
# match is used. A missing day defaults to the first of the month.
_NAME = f"({_build_name_pattern(_MONTHS)})"
_YEAR = r"(\d{4})"
_ANY_YEAR = r"(\d{4}|\d\d)"
_SMALL = r"(\d\d?)"
_MONTH_PATTERN = rf"({_build_name_pattern(_MONTHS)}|\d\d?)"
_DATE_ORDERS = (
    (f"{_YEAR} {_MONTH_PATTERN} {_SMALL}", "$1 $2 $3"),
    (f"{_MONTH_PATTERN} {_SMALL} {_ANY_YEAR}", "$3 $1 $2"),
    (f"{_SMALL} {_NAME} {_ANY_YEAR}", "$3 $2 $1"),
    (f"{_YEAR} {_SMALL} {_NAME}", "$1 $3 $2"),
    (f"{_YEAR} {_MONTH_PATTERN}", "$1 $2 1"),
    (f"{_MONTH_PATTERN} {_YEAR}", "$2 $1 1"),
)
_FIRST_TWO_DIGIT_YEAR = 1950
_MAX_OFFSET_MINUTES = 14 * 60


def parse_free_form_time(cell: Column, today: date | None = None) -> Column:
    """Parse a cell as a UTC timestamp truncated to milliseconds, or return null if it is invalid.

    In addition to the strict formats, this accepts month and weekday names, any of ``-/.,`` and
    the Chinese date characters as separators, two-digit years, AM/PM, short offsets and ``GMT``,
    the time before the date, date-only values, and any of these enclosed in ``#``. A weekday must
    match its date, and an offset must not exceed 14 hours. A missing year or date is taken from
    ``today``; without ``today``, such values parse to null.
    """
    normalized = F.lower(
        F.regexp_replace(strip_whitespace(cell), r"[\s\u00a0\u202f]+", " ")
    )
    text = F.regexp_replace(normalized, r"\A#(.*)#\z", "$1")
    text = F.regexp_replace(text, r"\A(\d{4}-\d\d-\d\d)z\z", "$1")
    return _let(text, lambda cleaned: _parse(cleaned, today))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _parse(text: Column, today: date | None) -> Column:
    def extract_group(group: int) -> Column:
        return F.regexp_extract(text, _TIME_PATTERN, group)

    def extract_int(group: int) -> Column:
        return F.coalesce(extract_group(group).try_cast("int"), F.lit(0))

    hour = (
        F.when(extract_group(_HALF_DAY) == "", extract_int(_HOUR))
        .when(
            (extract_group(_HALF_DAY) == "p") & (extract_int(_HOUR) < 24),
            extract_int(_HOUR) % 12 + 12,
        )
        .when(extract_int(_HOUR) <= 12, extract_int(_HOUR) % 12)
    )
    date_text = F.trim(
        F.regexp_replace(text, rf"(?:{_TIME_PATTERN}|{_WEEKDAY_PATTERN})", " ")
    )
    iso_date = _let(
        F.trim(F.regexp_replace(date_text, "[-/., 年月日]+", " ")),
        lambda s: _to_iso_date(s, today),
    )
    if today:
        iso_date = F.when(
            (date_text == "") & (extract_group(_HOUR) != ""), str(today)
        ).otherwise(iso_date)
    timestamp_text = F.format_string(
        "%s %d:%d:%d.%s0",
        iso_date,
        hour,
        extract_int(_MINUTE),
        extract_int(_SECOND),
        extract_group(_FRACTION),
    )

    def to_utc_if_valid(local_time: Column) -> Column:
        weekday = _find_name_position(
            _WEEKDAYS, F.regexp_extract(text, _WEEKDAY_PATTERN, 1)
        )
        is_valid = (
            ((weekday == 0) | (weekday == F.weekday(local_time) + 1))
            & ~text.rlike(_BARE_NUMBER_PATTERN)
            & (F.regexp_count(text, F.lit(_TIME_PATTERN)) <= 1)
            & (
                60 * extract_int(_OFFSET_HOURS) + extract_int(_OFFSET_MINUTES)
                <= _MAX_OFFSET_MINUTES
            )
        )
        offset_parts = map(extract_group, (_SIGN, _OFFSET_HOURS, _OFFSET_MINUTES))
        return F.when(is_valid, to_utc(local_time, *offset_parts))

    return _let(timestamp_text.try_cast("timestamp_ntz"), to_utc_if_valid)


def _to_iso_date(date_text: Column, today: date | None) -> Column:
    """Convert space-separated date parts to an ISO string. Validation is left to the later cast."""
    date_formats = list(_DATE_ORDERS)
    if today:
        date_formats.append((f"{_NAME} {_SMALL}", f"{today:%Y} $1 $2"))
        date_formats.append((f"{_SMALL} {_NAME}", f"{today:%Y} $2 $1"))
    ymd_text = F.coalesce(
        *(
            F.when(
                date_text.rlike(f"^{pattern}$"),
                F.regexp_replace(date_text, f"^{pattern}$", replacement),
            )
            for pattern, replacement in date_formats
        )
    )

    def format_date(parts: Column) -> Column:
        year = parts[0].cast("int")
        full_year = F.when(F.length(parts[0]) == 4, year).otherwise(
            _FIRST_TWO_DIGIT_YEAR + F.pmod(year - _FIRST_TWO_DIGIT_YEAR, 100)
        )
        month = F.coalesce(
            parts[1].try_cast("int"), _find_name_position(_MONTHS, parts[1])
        )
        return F.format_string("%04d-%d-%s", full_year, month, parts[2])

    return _let(F.split(ymd_text, " "), format_date)


def _find_name_position(names: list[str], word: Column) -> Column:
    return F.array_position(
        F.lit([name[:3] for name in names]), F.substring(word, 1, 3)
    )
