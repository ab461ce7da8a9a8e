"""Wall-clock arithmetic, in a session whose zone has no 2025-03-09 00:30."""

from datetime import date

from tests.frames import parse_ts, evaluate_expression
from ullage.functions import clock

DST_GAP_TIME = "2025-03-09 00:30:10.25"


def test_floor_time_ignores_session_time_zone(spark):
    expected = {
        DST_GAP_TIME: parse_ts("2025-03-09 00:30"),
        "1969-12-31 23:59:59.5": parse_ts("1969-12-31 23:45"),
        "9999-12-31 23:59:59.999999": parse_ts("9999-12-31 23:45"),
        None: None,
    }
    actual = evaluate_expression(
        spark, "timestamp_ntz", expected, lambda ts: clock.floor_time(ts, 900)
    )
    assert actual == expected


def test_seconds_between_ignores_dst_transition(spark):
    def seconds_since_start(ts):
        return clock.seconds_between(clock.timestamp_ntz_lit("2025-03-08 23:00"), ts)

    expected = {
        DST_GAP_TIME: 5410.25,
        "2025-03-09 02:00": 10800,
        "2025-03-08 22:59:59.999": -0.001,
    }
    assert (
        evaluate_expression(spark, "timestamp_ntz", expected, seconds_since_start)
        == expected
    )


def test_month_of_handles_month_boundary(spark):
    expected = {"2024-12-31 23:59:59.999": 202412, "2025-01-01 00:00": 202501}
    assert (
        evaluate_expression(spark, "timestamp_ntz", expected, clock.month_of)
        == expected
    )


def test_to_datetime_accepts_dates_and_strings_with_utc_offset():
    assert clock.to_datetime(date(2025, 1, 7)) == parse_ts("2025-01-07 00:00")
    assert clock.to_datetime("2025-01-07T03:00+03:30") == parse_ts("2025-01-06 23:30")
