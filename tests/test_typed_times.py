"""Check free-form time parsing of every sample workbook cell against a ``strptime`` reference."""

import re
from contextlib import suppress
from datetime import datetime, timedelta

import pandas as pd

from tests.frames import evaluate_expression
from ullage.functions.free_form_times import parse_free_form_time
from ullage.plans.backfill import EXPORT_DAY

TIME_PATTERN = re.compile(
    r"(?:^| |(?<=\d)t)(\d\d?)(?=:| ?[ap]m)(?::(\d\d)(?::(\d\d)(\.\d{1,9})?)?)? ?(?:([ap])m)?"
    r" ?(?:z|gmt|([+-])(\d\d?):?(\d\d)?)?$"
)
WEEKDAY_PATTERN = re.compile(r"(?s)(?:(mon|tue|wed|thu|fri|sat|sun)[a-z]*,? )?(.*)")
NUMERIC_DATE_FORMATS = [
    sep.join(fields)
    for sep in "-/."
    for fields in (["%Y", "%m", "%d"], ["%m", "%d", "%Y"])
]
NAMED_MONTH_FORMATS = [
    "%b %d %Y",
    "%b %d, %Y",
    "%d %b %Y",
    "%d-%b-%Y",
    "%Y %b %d",
    "%b %Y",
]
FULL_YEAR_FORMATS = [
    *NUMERIC_DATE_FORMATS,
    *NAMED_MONTH_FORMATS,
    *(fmt.replace("%b", "%B") for fmt in NAMED_MONTH_FORMATS),
]
DATE_FORMATS = FULL_YEAR_FORMATS + [
    f"{fmt[:-1]}y" for fmt in FULL_YEAR_FORMATS if re.search("%d.*%Y", fmt)
]


def test_parse_free_form_time_matches_reference_parser(spark, data_root):
    rows = pd.read_parquet(data_root / "sf0.01" / "typed_workbook_rows.parquet")
    expected = {
        cell: _parse_datetime(cell) for cells in rows.cells for cell in cells if cell
    }
    assert sum(time is not None for time in expected.values()) > 2000
    actual = evaluate_expression(
        spark, "string", expected, lambda cell: parse_free_form_time(cell, EXPORT_DAY)
    )
    assert actual == expected


def _parse_datetime(cell: str) -> datetime | None:
    text = re.sub(
        "^#(.*)#$", r"\1", re.sub(" +", " ", cell.strip(" \t\n\v\f\r").lower())
    )
    if not (time_match := TIME_PATTERN.search(text)):
        return _parse_date(re.sub(r"^(\d{4}-\d\d-\d\d)z$", r"\1", text))
    hour, minute, second, offset_h, offset_m = (
        int(time_match[group] or 0) for group in (1, 2, 3, 7, 8)
    )
    day = _parse_date(text[: time_match.start()] or str(EXPORT_DAY))
    offset_minutes = 60 * offset_h + offset_m
    if (
        not day
        or hour > (12 if time_match[5] == "a" else 23)
        or max(minute, second) > 59
        or offset_minutes > 840
    ):
        return None
    hour = hour % 12 + 12 * (time_match[5] == "p") if time_match[5] else hour
    minute -= offset_minutes if time_match[6] == "+" else -offset_minutes
    second += float((time_match[4] or "0")[:4])
    return day + timedelta(hours=hour, minutes=minute, seconds=second)


def _parse_date(text: str) -> datetime | None:
    weekday, text = WEEKDAY_PATTERN.fullmatch(text).groups()
    if re.fullmatch(r"[a-z]+ \d\d?", text):
        text += f" {EXPORT_DAY.year}"
    for fmt in DATE_FORMATS if re.search("[-/. ].*[-/. ]|[a-z]", text) else ():
        with suppress(ValueError):
            day = datetime.strptime(text, fmt)
            if "%y" in fmt and day.year >= 2050:
                day = day.replace(year=day.year - 100)
            return day if weekday in (None, f"{day:%a}".lower()) else None
    return None
