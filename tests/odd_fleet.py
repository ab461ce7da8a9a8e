"""A small fleet dataset covering data quality issues. All data, even malformed text, is synthetic."""

from datetime import datetime, timedelta
from random import Random

from tests.frames import parse_ts, payload, make_sheet_rows

# Only the hot tank exceeds this many rows per day. The numbers of registered tanks, calibration
# knots and workbooks also each exceed it.
MANY_ROWS = 40
HOT_TANK_ID = 5_000_000_001
HEADER = ["ServerDateTime", "AnalogIN1"]

_random = Random(7)


def _add_seconds(start: datetime | str, seconds: float) -> datetime:
    start_ts = parse_ts(start) if isinstance(start, str) else start
    return start_ts + timedelta(milliseconds=round(seconds * 1000))


def _simulate_tank_readings(
    tank_id: int, start: str, count: int, interval_s: int, slosh: int = 150
) -> list[tuple]:
    """Simulate fuel consumption with slosh noise, spikes, occasional drains and refills when low."""
    rows, voltage = [], _random.randint(500, 5000)
    for step in range(count):
        voltage = (
            600 if voltage > 5700 else voltage + _random.choice([37] * 30 + [1900])
        )
        measured_voltage = voltage + _random.randint(-slosh, slosh)
        if slosh and _random.random() < 0.03:
            measured_voltage = _random.choice([0, 65535])
        rows.append(
            (
                tank_id,
                _add_seconds(start, (step + _random.random() / 2) * interval_s),
                measured_voltage,
            )
        )
    return rows


def _generate_readings() -> list[tuple]:
    rows = [
        *_simulate_tank_readings(HOT_TANK_ID, "2025-01-07 00:00", 100, 420),
        *_simulate_tank_readings(HOT_TANK_ID, "2025-01-07 13:00", 150, 20),
        *_simulate_tank_readings(HOT_TANK_ID, "2025-01-07 15:00", 60, 30, slosh=0),
        *_simulate_tank_readings(HOT_TANK_ID, "2025-01-31 22:30", 200, 50),
        *[
            (HOT_TANK_ID, _add_seconds("2025-01-07 13:23:23", i / 7), 3000 + i)
            for i in range(10)
        ],
        *[
            (HOT_TANK_ID, _add_seconds("2025-01-07 23:00", i * 140), 2222)
            for i in range(45)
        ],
        *[(HOT_TANK_ID, parse_ts("2025-02-01 00:10"), 4114)] * 60,
        (-7, parse_ts("2025-01-07 13:23:23"), 4114),
        *[(0, _add_seconds("2025-01-30 08:00", i * 900), 5600) for i in range(12)],
        *[
            (0, _add_seconds("2025-01-30 10:45", gap), 477)
            for gap in (900.001, 8100.001, 15300.002)
        ],
        (8, parse_ts("1969-12-31 23:59:59.500"), 1000),
        (8, parse_ts("2024-12-31 23:59:59.999"), 5836),
        (8, parse_ts("2025-01-01 00:00"), 477),
        (8, parse_ts("2025-01-01 01:00"), 2561),
        (8, parse_ts("2025-01-31 18:00"), 4464),
        (8, parse_ts("2025-02-01 06:00"), 40000),
        *_simulate_tank_readings(8, "2024-11-03 00:10", 6, 1200),
        *_simulate_tank_readings(8, "2025-03-08 23:30", 6, 1200),
    ]
    for tank_id in (1, 2, 3):
        for start in (
            "2024-12-31 12:00",
            "2025-01-07 06:00",
            "2025-01-27",
            "2025-01-31 09:00",
        ):
            rows += _simulate_tank_readings(
                tank_id, start, 20, 700
            ) + _simulate_tank_readings(tank_id, f"{start[:10]} 20:00", 12, 2500)
    rows += _random.sample(rows, 20)
    rows += [
        (tank_id, ts, voltage // 2) for tank_id, ts, voltage in _random.sample(rows, 20)
    ]
    delays_s = [1, 2, 2, 3, 3, 3, 70, -4, 4000, 200_000]
    return [
        (*row, _add_seconds(row[1], _random.choice(delays_s) + _random.random()))
        for row in rows
    ]


def _generate_messages(readings: list[tuple]) -> list[tuple]:
    """Generate messages in arrival order. Block 0's 11th invalid message is last; block 1 has 10."""
    recent = [
        row
        for row in readings
        if row[1] >= parse_ts("2025-01-28") and _random.random() < 0.97
    ]
    sent = [
        (arrival_ts, tank_id, payload(ts, voltage))
        for tank_id, ts, voltage, arrival_ts in recent
    ]
    sent += [
        (_add_seconds(arrival_ts, 90_000), tank_id, f" {text} ok")
        for arrival_ts, tank_id, text in sent[::25]
    ]
    sent += [(arrival_ts, 77, text) for arrival_ts, _, text in sent[:5]]
    messages = [
        (arrival_ts, i % 7, tank_id, text)
        for i, (arrival_ts, tank_id, text) in enumerate(sent)
    ]

    ts = "2025-01-31 12:00:00.000"
    malformed = [
        None,
        "",
        " \t",
        "null",
        "[1]",
        "{}",
        "modem restarted",
        payload(ts, 1)[:30],
    ]
    malformed += [
        payload(ts, value) for value in (-5, 65536, 1.5, '"7"', "null", "true")
    ]
    malformed += [
        payload(text, 1) for text in ("2025-02-30 00:00:00.000", ts[:-4], "no fix")
    ]
    blocks = [0] * 10 + [1] * 10 + [2, 3]
    messages += [
        (_add_seconds(ts, i * 3000), b, 1, malformed[i % 17])
        for i, b in enumerate(blocks)
    ]
    messages.append((parse_ts("2025-04-01"), 0, None, payload(ts, 1)))

    messages.sort(key=lambda message: message[0])
    return [
        (
            offset % 2 if tank_id == HOT_TANK_ID else (tank_id or 0) % 3,
            offset,
            block,
            arrival_ts,
            tank_id,
            text,
        )
        for offset, (arrival_ts, block, tank_id, text) in enumerate(messages)
    ]


def _generate_workbook_rows(readings: list[tuple]) -> list[tuple]:
    ts_formatters = [
        lambda ts: f"{ts.isoformat(' ', 'milliseconds')}999 +00:00",
        lambda ts: f" {_add_seconds(ts, 12600).isoformat('T', 'milliseconds')}+03:30\t",
        lambda ts: f"{ts:%m/%d/%Y %H:%M}",
        lambda ts: f"{ts:%Y-%m-%dT%H:%M:%S}Z",
    ]

    def sample_export_rows(tank_id: int, count: int) -> list[list]:
        sampled = _random.sample([row for row in readings if row[0] == tank_id], count)
        return [
            [
                _random.choice(ts_formatters)(ts),
                f"{voltage + _random.choice([0, 0, 9]):+06d}",
            ]
            for _, ts, voltage, _ in sampled
        ]

    ts = "2025-01-07 13:30:00"
    dirty_rows = [
        [],
        [ts],
        [None, "1"],
        [" ", "x"],
        HEADER,
        [f'"{ts}"', "1"],
        ["45664.5", "1"],
    ]
    dirty_rows += [
        [ts, value]
        for value in ("812.5", "2,310", "3e3", "32768", "-17", "۲۴۸۰", "\n5")
    ]
    rows_with_remarks = [
        ['a,"b"\nc', *cells[::-1]] for cells in sample_export_rows(1, 30)
    ]
    rows = [
        *make_sheet_rows(
            1, HOT_TANK_ID, HEADER, *sample_export_rows(HOT_TANK_ID, 150), *dirty_rows
        ),
        *make_sheet_rows(2, 1, ["Remark", *HEADER[::-1]], *rows_with_remarks) * 2,
        *make_sheet_rows(
            3,
            2,
            [*HEADER, "AnalogIN1"],
            *([*cells, "0"] for cells in sample_export_rows(2, 30)),
        ),
        *make_sheet_rows(3, 2, HEADER, [ts, "1"], name="Result 2"),
        *make_sheet_rows(4, 2, HEADER, [ts, "1"], name="result 1"),
        *make_sheet_rows(5, 2, ["serverdatetime", "AnalogIN1 "], [ts, "1"]),
        *make_sheet_rows(6, 2, [], HEADER, [ts, "1"])[1:],
        *make_sheet_rows(7, 2, HEADER),
    ]
    for workbook_id in range(100, 100 + MANY_ROWS):
        rows += make_sheet_rows(workbook_id, 3, HEADER, *sample_export_rows(3, 2))
    return rows


def _generate_requests(readings: list[tuple]) -> list[tuple]:
    offsets_s = [0, 0, 0.4, 1, -1, -200, 200, 5000, -40_000, 400_000]
    requests = [
        (
            tank_id,
            _add_seconds(ts, _random.choice(offsets_s)),
            _add_seconds(arrival_ts, _random.choice(offsets_s)),
        )
        for tank_id, ts, _, arrival_ts in _random.sample(readings, 250)
    ]
    now = parse_ts("2025-02-01 00:05")
    requests += [
        (None, now, now),
        (1, None, now),
        (404, now, now),
        (1, parse_ts("0001-01-01"), now),
    ]
    requests += [(HOT_TANK_ID, parse_ts("2025-02-01 00:09:59.999999"), now)] * 60
    rows = [(request_id, *request) for request_id, request in enumerate(requests)]
    return rows + rows[::20]


def _generate_dip_checks(readings: list[tuple]) -> list[tuple]:
    checks = [
        (
            tank_id,
            _add_seconds(ts, _random.choice([0, 30, 9000])),
            v,
            76 - v / 80 + _random.gauss(0, 2),
        )
        for tank_id, ts, v, _ in _random.sample(readings, 200)
    ]
    ts = parse_ts("2025-01-07 12:00")
    checks += [
        (1, None, 900, 60.0),
        (1, ts, None, 60.0),
        (1, ts, 900, None),
        *checks[:5],
    ]
    checks += [(1, ts, 900, 600.0), (1, ts, 900, -1.0), (404, ts, 477, 100.0)]
    return [(check_id, *check) for check_id, check in enumerate(checks)]


READINGS = _generate_readings()
MESSAGES = _generate_messages(READINGS)
WORKBOOK_ROWS = _generate_workbook_rows(READINGS)
REQUESTS = _generate_requests(READINGS)
DIP_CHECKS = _generate_dip_checks(READINGS)

# Extreme clock skew: timestamps at the limits of the datetime range.
READINGS += [
    (9, datetime.min, 900, datetime.max),
    (9, parse_ts("9999-12-31 23:59"), 900, datetime.min),
]
REQUESTS += [(-1, 9, datetime.min, datetime.max), (-2, 9, datetime.max, datetime.min)]

TANKS = [
    (HOT_TANK_ID, " ŁÓDŹ ", 1, 25.0, "x" * 5000),
    (1, "łódź", 2, None, None),
    (2, "  ", 3, 30.0, ""),
    (8, None, 404, 0.0, None),
    (0, "North", None, 10.0, None),
    *[
        (inactive_tank_id, "north", 4, 5.0, None)
        for inactive_tank_id in range(100, 100 + MANY_ROWS)
    ],
]
KNOTS = [
    *[(1, 500 + 120 * i, 66 - 1.37 * i) for i in range(MANY_ROWS + 1)],
    *[
        (2, 900, 50.0),
        (2, 900, 53.0),
        (2, 2000, 55.5),
        (2, 3000, 20.0),
        (2, 4000, 20.0),
    ],
    *[
        (3, 1000, 10.0),
        (3, 1000, 10.0),
        (3, None, 5.0),
        (3, 2000, None),
        (5, None, None),
    ],
    *[(4, 1000, 10.0), (4, 2000, 11.0)],
]

TABLES = {
    "fuel_readings": READINGS,
    "sensor_messages": MESSAGES,
    "workbook_rows": WORKBOOK_ROWS,
    "level_requests": REQUESTS,
    "dip_checks": DIP_CHECKS,
    "tanks": TANKS,
    "calibration_knots": KNOTS,
}
