"""Tests for parsing timestamps and values from export cells. Malformed inputs are synthetic."""

from tests.frames import parse_ts, evaluate_expression
from ullage.functions.cells import is_blank, parse_time, parse_value
from ullage.functions.free_form_times import parse_free_form_time

WELL_FORMED_TIMES = {
    "2024-12-25 12:47:23": parse_ts("2024-12-25 12:47:23"),
    "2024-12-25 12:47:23.000000 +00:00": parse_ts("2024-12-25 12:47:23"),
    "2024-12-25 12:47:23.000000 +03:30": parse_ts("2024-12-25 09:17:23"),
    "2024-12-31T23:47:23.5-00:30": parse_ts("2025-01-01 00:17:23.500"),
    "2024-12-25T12:47:23.123999999Z": parse_ts("2024-12-25 12:47:23.123"),
    "\t2024-02-29 23:59:59.9999 Z\r\n": parse_ts("2024-02-29 23:59:59.999"),
    "2025-03-09 00:30:00": parse_ts("2025-03-09 00:30"),
    "12/25/2024 12:47": parse_ts("2024-12-25 12:47"),
    " 01/07/2025 13:23:23 ": parse_ts("2025-01-07 13:23:23"),
}
INVALID_TIMES = [
    *(None, "", "no fix", "45664.5", "#VALUE!", '"2024-12-25 12:47:23"', "9" * 50_000),
    *(
        "2025-02-29 00:00:00",
        "2025-01-07 24:00:00",
        "2025-01-07 23:59:60",
        "13/13/2025 10:00",
    ),
    *("2025-01-07 13:23:23 +25:00", "۲۰۲۵-01-07 13:23:23", "2025-01-07 13:23:23 soon"),
]
FREE_FORM_TIMES = {
    "Jan 7, 2025 1:23 PM": parse_ts("2025-01-07 13:23"),
    "January 7, 2025 12:05:09.25 am": parse_ts("2025-01-07 00:05:09.250"),
    "Tue, 07 Jan 2025 13:23:23 GMT": parse_ts("2025-01-07 13:23:23"),
    "7-Jan-25 13:23": parse_ts("2025-01-07 13:23"),
    "1/7/99 1 pm": parse_ts("1999-01-07 13:00"),
    "2025/1/7 13:23:23 +0330": parse_ts("2025-01-07 09:53:23"),
    "2025.01.07 13:23 -5": parse_ts("2025-01-07 18:23"),
    "13:23 7 January 2025": parse_ts("2025-01-07 13:23"),
    "2025年1月7日 13:23": parse_ts("2025-01-07 13:23"),
    "2025-01-07 13:23": parse_ts("2025-01-07 13:23"),
    "2025-01-07 13:23:23.1234567890": parse_ts("2025-01-07 13:23:23.123"),
    "2025-01-07": parse_ts("2025-01-07 00:00"),
    "#1/7/2025 1:23 PM#": parse_ts("2025-01-07 13:23"),
    "2025-01-07Z": parse_ts("2025-01-07 00:00"),
    "1/7/2025 14:00 +14": parse_ts("2025-01-07 00:00"),
    "May 2025": parse_ts("2025-05-01 00:00"),
}


def test_strict_parser_accepts_only_well_formed_timestamps(spark):
    expected = {
        **WELL_FORMED_TIMES,
        **dict.fromkeys([*INVALID_TIMES, *FREE_FORM_TIMES]),
    }
    assert evaluate_expression(spark, "string", expected, parse_time) == expected


def test_free_form_parser_also_accepts_strict_formats(spark):
    ambiguous_times = [
        "Mon, 07 Jan 2025",
        "Jan 7 13:23",
        "13:23",
        "1/7/2025 13 am",
        "1/7/25 1:00 2:00",
    ]
    expected = {
        **WELL_FORMED_TIMES,
        **FREE_FORM_TIMES,
        **dict.fromkeys([*INVALID_TIMES, *ambiguous_times]),
    }
    assert (
        evaluate_expression(spark, "string", expected, parse_free_form_time) == expected
    )


def test_reference_date_fills_missing_fields_and_offsets_over_14_hours_are_rejected(
    spark,
):
    expected = {
        "Jan 7 13:23": parse_ts("2024-01-07 13:23"),
        "Feb 29": parse_ts("2024-02-29 00:00"),
        "13:23": parse_ts("2024-06-30 13:23"),
        "1 AM +03:30": parse_ts("2024-06-29 21:30"),
        "May 2025": parse_ts("2025-05-01 00:00"),
        **dict.fromkeys(
            [*INVALID_TIMES, "2025-01-07 13:23:23 +23:00", "13:23 -14:01", "Monday"]
        ),
    }
    reference_date = parse_ts("2024-06-30").date()
    assert (
        evaluate_expression(
            spark, "string", expected, lambda c: parse_free_form_time(c, reference_date)
        )
        == expected
    )


def test_values_parse_as_signed_16_bit_integers(spark):
    valid_values = {
        "4114": 4114,
        "\t+0012 ": 12,
        "-17": -17,
        "-32768": -32768,
        "0" * 40 + "7": 7,
        "-0": 0,
    }
    invalid_values = [
        None,
        "",
        "32768",
        "812.5",
        "812.0",
        "2,310",
        "3e3",
        "۲۴۸۰",
        "1 2",
        "--",
        "\u00a05",
    ]
    expected = {**valid_values, **dict.fromkeys(invalid_values)}
    assert evaluate_expression(spark, "string", expected, parse_value) == expected


def test_only_ascii_whitespace_is_blank(spark):
    expected = {None: True, "": True, " \t\r\n": True, "\u00a0": False, "0": False}
    assert evaluate_expression(spark, "string", expected, is_blank) == expected
