"""Tests for store maintenance jobs: rewrite scope, failure recovery and idempotency."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.frames import (
    parse_ts,
    create_df,
    payload,
    create_readings_df,
    collect_sorted_rows,
    make_sheet_rows,
)
from tests.odd_fleet import HEADER, MANY_ROWS
from tests.stopping import stops_at, stops_while_swapping
from tests.watching import results_of, rows_read_from
from ullage.jobs import maintenance
from ullage.jobs.closing_levels import ClosingLevels, correct_and_restate
from ullage.jobs.exports import write_deduplicated
from ullage.schema import (
    DATE_COL,
    MONTH_COL,
    READING_COLUMNS,
    TANK_COL,
    TIME_COL,
    VOLTAGE_COL,
)
from ullage.session import settings
from ullage.sources.staging import Transaction, append, compact
from ullage.sources.store import to_store_rows, overwrite_store, open_store

NOON = "2025-01-07 12:00:00.000"
STORED_READINGS = [
    (1, "2024-12-31 23:10:00", 477),
    (1, "2024-12-31 23:59:59.999", 2561),
    (1, NOON, 1000),
    (1, NOON, 1000),
    (1, "2025-02-01 00:00:00", 5000),
]
MANY_TIMES = [f"2025-01-07 08:{minute:02d}:00" for minute in range(MANY_ROWS + 1)]


@pytest.mark.side_by_side
def test_merge_inserts_missing_readings_once_without_rewriting_files(spark, tmp_path):
    store = _create_store(spark, tmp_path)
    message_rows = [(1, payload(NOON, voltage)) for voltage in (1000, 1001, 1001, -1)]
    messages = create_df(spark, "tank_id bigint, payload string", message_rows)
    files_before = store.files()
    with stops_at(store.folder, "publish_text"):
        maintenance.merge_topic(store, messages)
    for _ in range(2):
        maintenance.merge_topic(store, messages)
        assert _read_voltages(store) == [477, 1000, 1000, 1001, 2561, 5000]
    assert set(store.files()) > set(files_before)


@pytest.mark.side_by_side
def test_corrections_are_idempotent_and_rewrite_only_affected_months(spark, tmp_path):
    store = _create_store(spark, tmp_path)
    rows = [
        *make_sheet_rows(1, 1, HEADER, [NOON, "7"], [NOON, "8"], [NOON, "9"]),
        *make_sheet_rows(
            2, 1, HEADER, [NOON, "1500"], [NOON, "-3"], ["02/01/2025 00:00", "5000"]
        ),
    ]
    workbooks = create_df(spark, "workbook_rows", rows)
    unaffected_files = store.files([202412, 202502])
    with stops_at(store.folder, "publish_text"):
        maintenance.apply_corrections(store, workbooks)
    assert _read_voltages(store) == [477, 1000, 1000, 2561, 5000]

    report = maintenance.apply_corrections(store, workbooks)
    assert collect_sorted_rows(report, "replaced_rows", "outcome") == [
        (1, "confirmed"),
        (2, "corrected"),
    ]
    assert _read_voltages(store) == [477, 1500, 2561, 5000]
    assert store.files([202412, 202502]) == unaffected_files

    files_after_correction = set(store.files())
    maintenance.apply_corrections(store, workbooks)
    assert set(store.files()) == files_after_correction


@pytest.mark.parametrize(("session", "passes"), [("spark", 2), ("tight", 2)])
def test_corrections_locate_affected_files_during_comparison_scan(
    request, tmp_path, session, passes
):
    spark = request.getfixturevalue(session)
    readings = [(tank, time, 1000) for tank in (1, 2, 3) for time in MANY_TIMES]
    store = overwrite_store(create_readings_df(spark, readings), str(tmp_path))
    rows = make_sheet_rows(1, 1, HEADER, *([time, "7"] for time in MANY_TIMES))
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}),
        rows_read_from(store) as rows_read,
    ):
        maintenance.apply_corrections(store, create_df(spark, "workbook_rows", rows))
    assert rows_read.value == passes * len(readings)
    assert collect_sorted_rows(store.read(), *READING_COLUMNS) == [
        (tank, parse_ts(time), 7 if tank == 1 else 1000) for tank, time, _ in readings
    ]


def test_rewritten_files_keep_unchanged_rows_together_in_time_order(spark, tmp_path):
    store = open_store(spark, str(tmp_path))
    for tank in (1, 2, 3):
        duplicates = [(tank, time, None) for time in MANY_TIMES] * 2
        readings = [(tank, NOON, 1000), *duplicates, (None, NOON, tank)]
        append(store, to_store_rows(create_readings_df(spark, readings), "topic"))
    unchanged_by_file = [
        [row for row in rows if row[2] != 1000] for rows in _read_rows_by_file(store)
    ]
    rows = [
        row
        for tank in (1, 2, 3)
        for row in make_sheet_rows(tank, tank, HEADER, [NOON, "7"])
    ]
    single_partition_conf = {
        f"spark.sql.files.{bound}PartitionNum": 1 for bound in ("min", "max")
    }
    with settings(spark, single_partition_conf):
        maintenance.apply_corrections(store, create_df(spark, "workbook_rows", rows))
    corrected_rows = [(tank, parse_ts(NOON), 7) for tank in (1, 2, 3)]
    rows_by_file = _read_rows_by_file(store)
    assert all(rows in rows_by_file for rows in unchanged_by_file)
    assert [sorted(rows) for rows in rows_by_file if rows not in unchanged_by_file] == [
        corrected_rows
    ]


def test_large_correction_batch_prefilters_to_affected_tank_days(tight, tmp_path):
    readings = [(tank, time, 1000) for tank in (1, 2, 3) for time in MANY_TIMES]
    store = overwrite_store(create_readings_df(tight, readings), str(tmp_path))
    rows = make_sheet_rows(1, 1, HEADER, *([time, "1000"] for time in MANY_TIMES))
    with results_of(
        maintenance, "prefilter", lambda df, *_: set(collect_sorted_rows(df, TANK_COL))
    ) as tanks:
        maintenance.apply_corrections(store, create_df(tight, "workbook_rows", rows))
    assert tanks == [{(1,)}]


@pytest.mark.side_by_side
def test_corrections_replace_duplicates_across_files_and_preserve_null_key_rows(
    either, tmp_path
):
    rows_with_nulls = [(None, parse_ts(NOON), 5), (2, parse_ts(NOON), None)]
    readings = [*rows_with_nulls, *((1, time, None) for time in MANY_TIMES)]
    store = overwrite_store(
        create_readings_df(either, readings), str(tmp_path / "odd [name] %20")
    )
    for voltage in (7, 8, None):
        duplicates = [(1, NOON, voltage), (3, NOON, 7)] * 2
        append(store, to_store_rows(create_readings_df(either, duplicates), "topic"))
    rows = [
        *make_sheet_rows(
            1,
            1,
            HEADER,
            [],
            [None, None],
            *([time, "7"] for time in [*MANY_TIMES, NOON]),
        ),
        *make_sheet_rows(2, 3, HEADER, [NOON, "7"]),
        *make_sheet_rows(3, None, HEADER, [NOON, "4"]),
    ]
    report = maintenance.apply_corrections(
        store, create_df(either, "workbook_rows", rows * 2)
    )
    expected = [
        (None, parse_ts(NOON), 4, 0, "inserted"),
        *((1, parse_ts(time), 7, 1, "corrected") for time in MANY_TIMES),
        (1, parse_ts(NOON), 7, 6, "corrected"),
        (3, parse_ts(NOON), 7, 6, "confirmed"),
    ]
    assert collect_sorted_rows(report) == expected
    expected_readings = create_readings_df(
        either, [*rows_with_nulls, *(row[:3] for row in expected)]
    )
    assert collect_sorted_rows(store.read(), *READING_COLUMNS) == collect_sorted_rows(
        expected_readings
    )


@pytest.mark.side_by_side
def test_corrections_handle_empty_input_and_empty_store(spark, tmp_path):
    store = open_store(spark, str(tmp_path))
    assert (
        collect_sorted_rows(
            maintenance.apply_corrections(store, create_df(spark, "workbook_rows", []))
        )
        == []
    )
    report = maintenance.apply_corrections(store, _make_empty_tank_correction(spark))
    assert collect_sorted_rows(report) == [(1, parse_ts(NOON), 5836, 0, "inserted")]
    assert (
        collect_sorted_rows(
            maintenance.apply_corrections(store, create_df(spark, "workbook_rows", []))
        )
        == []
    )
    assert _read_voltages(store) == [5836]


@pytest.mark.side_by_side
def test_store_can_be_deduplicated_in_place(spark, tmp_path):
    store = _create_store(spark, tmp_path)
    write_deduplicated(store.read(), store.folder.path)
    assert _read_voltages(store) == [477, 1000, 2561, 5000]


@pytest.mark.side_by_side
def test_archiving_counts_each_reading_once_across_retries_and_late_data(
    spark, tmp_path
):
    store = _create_store(spark, tmp_path)
    archive = maintenance.open_archive(spark, str(tmp_path / "archive"))
    retained_files = store.files([202501, 202502])
    with stops_while_swapping(store, before="store/yyyymm=202412"):
        maintenance.retire_months(store, archive, 202501)
    assert (store.read().count(), archive.read().count()) == (5, 1)
    compact(open_store(spark, store.path))

    for _ in range(2):
        maintenance.retire_months(store, archive, 202501)
        assert collect_sorted_rows(archive.read()) == [
            (1, parse_ts("2024-12-31 23:00"), 2, 477, 2561, 55.0, 202412)
        ]
    assert store.files() == retained_files
    assert set(collect_sorted_rows(spark.read.parquet(store.path), MONTH_COL)) == {
        (202501,),
        (202502,),
    }

    append(
        store,
        to_store_rows(
            create_readings_df(spark, [(1, "2024-12-31 23:30", 6000)] * 2), "topic"
        ),
    )
    maintenance.retire_months(store, archive, 202501)
    assert collect_sorted_rows(
        archive.read(), "readings", "max_analog", "mean_liters"
    ) == [(4, 6000, 27.5)]


def test_closing_levels_refresh_upserts_only_days_with_new_rows(spark, tmp_path):
    rows = [
        (1, "2025-01-06 10:00", 2561, "2025-01-06 10:00"),
        (1, "2025-01-07 11:00", 477, "2025-01-07 11:00"),
        (1, "2025-01-07 10:00", 5836, "2025-01-08 00:00"),
    ]
    readings = create_df(spark, "fuel_readings", rows)
    closing = ClosingLevels(spark, str(tmp_path))
    closing.refresh(readings, until="2025-01-08")
    assert collect_sorted_rows(closing.read(), "closing_level") == [(40.0,), (70.0,)]

    with stops_at(closing.table.folder, "publish_text"):
        closing.refresh(readings)
    with results_of(
        Transaction, "upsert", lambda df, *_: collect_sorted_rows(df, DATE_COL)
    ) as upserts:
        for _ in range(2):
            ClosingLevels(spark, str(tmp_path)).refresh(readings)
    [points] = by_hand.group_by_tank_day(
        (1, parse_ts(row[1]), row[2]) for row in rows[1:]
    ).values()
    *_, level = by_hand.levels(points).values()
    assert collect_sorted_rows(closing.read(), "readings", "closing_level") == [
        (1, 40.0),
        (2, level),
    ]
    assert upserts == [[(parse_ts(NOON).date(),)]]


@pytest.mark.parametrize("until", [None, "9000-01-01"])
def test_initial_refresh_scans_store_once(either, tmp_path, until):
    store = _create_store(either, tmp_path)
    closing = ClosingLevels(either, str(tmp_path / "closing"))
    with rows_read_from(store) as rows_read:
        closing.refresh(store.read(), until)
    assert rows_read.value == len(STORED_READINGS)
    assert collect_sorted_rows(closing.read(), "readings") == [(1,), (2,), (2,)]


@pytest.mark.side_by_side
def test_rows_without_valid_tank_day_are_skipped_but_advance_watermark(spark, tmp_path):
    rows = [
        *[(1, NOON, 477, "2025-01-08")] * 2,
        (1, NOON, 5836, None),
        (2, NOON, None, "2025-01-08"),
        (3, NOON, 477, None),
        (None, NOON, 477, "2025-01-09"),
        (4, None, 477, "2025-01-10"),
    ]
    far_future_readings = create_df(
        spark, "fuel_readings", [(5, NOON, 477, "2025-01-11")]
    ).withColumn(TIME_COL, F.col(TIME_COL) + F.expr("INTERVAL 9000 YEARS"))
    closing = ClosingLevels(spark, str(tmp_path))
    closing.refresh(create_df(spark, "fuel_readings", rows).union(far_future_readings))
    assert collect_sorted_rows(closing.read()) == [
        (1, parse_ts(NOON).date(), 2, 70.0),
        (2, parse_ts(NOON).date(), 1, None),
    ]
    assert closing.read_through() == parse_ts("2025-01-11")


@pytest.mark.side_by_side
def test_refresh_without_stored_rows_advances_watermark_only_with_until(
    spark, tmp_path
):
    closing = ClosingLevels(spark, str(tmp_path))
    for rows in ([], [(1, NOON, 477, None)]):
        closing.refresh(create_df(spark, "fuel_readings", rows))
        assert closing.read_through() is None
    closing.refresh(create_df(spark, "fuel_readings", []), until="2025-01-08")
    assert closing.read_through() == parse_ts("2025-01-07 23:59:59.999999")
    assert collect_sorted_rows(closing.read()) == []


@pytest.mark.side_by_side
def test_incremental_refresh_after_correction_matches_full_recomputation(
    spark, tmp_path
):
    store = _create_store(spark, tmp_path)
    incremental, recomputed = (
        ClosingLevels(spark, str(tmp_path / name)) for name in ("kept", "afresh")
    )
    incremental.refresh(store.read())
    maintenance.apply_corrections(store, _make_empty_tank_correction(spark))
    for closing in (incremental, recomputed):
        closing.refresh(store.read())
    assert collect_sorted_rows(incremental.read()) == collect_sorted_rows(
        recomputed.read()
    )
    assert collect_sorted_rows(incremental.read())[1] == (
        1,
        parse_ts(NOON).date(),
        1,
        0.0,
    )


@pytest.mark.side_by_side
def test_correct_and_restate_recovers_from_failure_after_correction(spark, tmp_path):
    store = _create_store(spark, tmp_path)
    closing = ClosingLevels(spark, str(tmp_path / "closing"))
    closing.refresh(store.read())
    with stops_at(closing, "restate"):
        correct_and_restate(store, closing, _make_empty_tank_correction(spark))
    report = collect_sorted_rows(
        correct_and_restate(store, closing, _make_empty_tank_correction(spark))
    )
    assert report[1] == (
        1,
        parse_ts(NOON).date(),
        1,
        2,
        1,
        round(by_hand.liters(1000), 2),
        0.0,
    )
    assert [row[2] for row in report] == [0, 1, 0]


def _make_empty_tank_correction(spark):
    return create_df(
        spark, "workbook_rows", make_sheet_rows(1, 1, HEADER, [NOON, "5836"])
    )


def _read_rows_by_file(store):
    tables = (
        pq.ParquetFile(Path(store.path, name)).read(READING_COLUMNS)
        for name in store.files()
    )
    return [[tuple(row.values()) for row in table.to_pylist()] for table in tables]


def _read_voltages(store):
    return [voltage for (voltage,) in collect_sorted_rows(store.read(), VOLTAGE_COL)]


def _create_store(spark, tmp_path):
    return overwrite_store(
        create_readings_df(spark, STORED_READINGS), str(tmp_path / "store")
    )
