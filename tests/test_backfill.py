"""Tests for idempotent backfills from workbooks and CSV files, using synthetic exports."""

import csv
import io
import os
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader

from tests.frames import (
    parse_ts,
    create_df,
    payload,
    collect_sorted_rows,
    make_sheet_rows,
)
from tests.odd_fleet import HEADER, MANY_ROWS
from tests.stopping import stops_at, stops_while_swapping
from tests.watching import results_of, scratch_tables, get_shuffle_metrics
from ullage.functions.free_form_times import parse_free_form_time
from ullage.jobs.publishing import (
    Backfill,
    BackfillReport,
    SendError,
    backfill_into_folder,
    resend_missing,
)
from ullage.schema import TANK_COL, VOLTAGE_COL
from ullage.session import settings
from ullage.sources.csv_files import read_rows
from ullage.sources.topics import FolderTopic
from ullage.streaming.csv_backfill import CsvBackfill

NOON = "2025-01-07 12:00:00.000"
VALID_SHEET = make_sheet_rows(
    1, 7, HEADER, [NOON, "1"], [NOON, "1"], [NOON, ""], ["Jan 7, 2025 1 PM", "2"]
)
BAD_HEADER_SHEET = make_sheet_rows(2, 7, ["Time", "AnalogIN1"], [NOON, "3"])
REPAIRED_SHEET = make_sheet_rows(2, 7, HEADER, [NOON, "3"])


@pytest.mark.side_by_side
def test_rerun_sends_only_failed_or_new_workbooks(spark, tmp_path):
    backfill = _create_backfill(spark, tmp_path)
    first_report = backfill.run(
        create_df(spark, "workbook_rows", VALID_SHEET * 2 + BAD_HEADER_SHEET)
    )
    assert first_report == BackfillReport(
        workbooks_loaded=1,
        workbooks_failed=1,
        rows_read=4,
        rows_unparsable=1,
        messages_sent=2,
        failed_sends=0,
    )
    assert collect_sorted_rows(backfill.unparsable.read(), "row_no", "reason") == [
        (5, "bad_timestamp")
    ]

    rerun_df = create_df(spark, "workbook_rows", VALID_SHEET + REPAIRED_SHEET)
    assert [backfill.run(rerun_df).messages_sent for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(backfill.ledger.read(), "status") == [
        ("loaded",),
        ("loaded",),
    ]
    assert _get_sent_payloads(backfill) == [
        payload(NOON, voltage) for voltage in (1, 1, 3)
    ]


@pytest.mark.side_by_side
def test_failed_send_commits_nothing_and_crash_after_send_creates_no_duplicates(
    spark, tmp_path
):
    backfill = _create_backfill(spark, tmp_path)
    workbook_df = create_df(spark, "workbook_rows", VALID_SHEET)
    with (
        patch.object(backfill.topic.folder, "move", side_effect=OSError),
        pytest.raises(SendError) as exc_info,
    ):
        backfill.run(workbook_df)
    assert exc_info.value.report.failed_sends == 2
    assert (backfill.ledger.read().count(), _get_sent_payloads(backfill)) == (0, [])

    with stops_at(backfill.ledger.folder, "publish_text"):
        backfill.run(workbook_df)
    backfill.run(create_df(spark, "workbook_rows", VALID_SHEET + REPAIRED_SHEET))
    assert _get_sent_payloads(backfill) == [
        payload(NOON, voltage) for voltage in (1, 1, 3)
    ]


@pytest.mark.side_by_side
def test_partial_send_reports_and_retries_only_missing_rows(spark, tmp_path):
    backfill = _create_backfill(spark, tmp_path)
    workbook_df = create_df(spark, "workbook_rows", VALID_SHEET + REPAIRED_SHEET)
    original_send = backfill.topic.send

    def send_one_then_fail(messages_df, label):
        original_send(
            messages_df.where("topic_partition = 1 AND msg_offset = 2"), label
        )
        raise OSError

    with (
        patch.object(backfill.topic, "send", send_one_then_fail),
        pytest.raises(SendError) as exc_info,
    ):
        backfill.run(workbook_df)
    assert (
        exc_info.value.report.messages_sent,
        exc_info.value.report.failed_sends,
    ) == (1, 2)
    assert backfill.run(workbook_df).messages_sent == 2
    assert _get_sent_payloads(backfill) == [
        payload(NOON, voltage) for voltage in (1, 1, 3)
    ]


@pytest.mark.side_by_side
def test_repair_resends_silently_dropped_messages(spark, tmp_path):
    backfill = _create_backfill(spark, tmp_path)
    workbook_df = create_df(spark, "workbook_rows", VALID_SHEET + REPAIRED_SHEET)
    original_send = backfill.topic.send

    def send_subset(messages_df, label):
        return original_send(messages_df.where("msg_offset > 2"), label)

    with patch.object(backfill.topic, "send", send_subset):
        backfill.run(workbook_df)
    assert collect_sorted_rows(resend_missing(backfill, workbook_df)) == [
        (1, 2, 1, 1, 2, 2),
        (2, 1, 0, 1, 1, 3),
    ]
    assert backfill.run(workbook_df, repair=True).messages_sent == 0


@pytest.mark.side_by_side
def test_free_form_parser_accepts_additional_rows(spark, tmp_path):
    workbook_df = create_df(spark, "workbook_rows", VALID_SHEET)
    sent_df = backfill_into_folder(workbook_df, str(tmp_path), parse_free_form_time)
    assert collect_sorted_rows(sent_df)[-1] == (
        1,
        5,
        7,
        payload("2025-01-07 13:00:00.000", 2),
    )


@pytest.mark.side_by_side
def test_csv_backfill_uses_per_file_headers_and_loads_each_file_once(spark, tmp_path):
    exports_dir = tmp_path / "exports [old]"
    _write(
        exports_dir / "a %20.csv",
        f"tank_id,ServerDateTime,AnalogIN1\r\n7,{NOON},1\r\n7,{NOON}\r\n",
    )
    _write(exports_dir / "lacking.csv", f"tank_id,Time,AnalogIN1\n7,{NOON},9\n")
    job = CsvBackfill(spark, str(tmp_path / "job"))
    with stops_while_swapping(job.table, before="_progress"):
        job.load(str(exports_dir))
    assert collect_sorted_rows(job.load(str(exports_dir))) == [
        (7, parse_ts(NOON), 1, 202501)
    ]

    header = '﻿Remark,AnalogIN1,"ServerDateTime",tank_id\n'
    _write(
        exports_dir / "2019" / "b.csv",
        f'{header}"a, ""b""\nc\\",2,{NOON},8\n,-3,{NOON},8,extra\n',
    )
    os.utime(exports_dir / "2019" / "b.csv", (0, 0))
    for _ in range(2):
        assert collect_sorted_rows(
            job.load(str(exports_dir)), TANK_COL, VOLTAGE_COL
        ) == [(7, 1), (8, 2)]
    assert collect_sorted_rows(job.rejected.read(), "row_no", "reason") == [
        (3, "blank"),
        (3, "negative_value"),
    ]
    assert collect_sorted_rows(job.files.read(), "status", "rows_read", "stored") == [
        ("loaded", 2, 1),
        ("loaded", 2, 1),
        ("missing_column", 0, 0),
    ]


def test_large_csv_with_quoted_newlines_is_read_in_splits(spark, tmp_path):
    rng = Random(1)
    fragments = ["a", "", ",", '"', "\n", "\n\n", '""', "x\n" * 150]
    records = [
        ["".join(rng.choices(fragments, k=3)) for _ in range(3)] for _ in range(60)
    ]
    csv.writer(buffer := io.StringIO()).writerows(records)
    _write(tmp_path / "large.csv", f'5" pipe,b\n\n{buffer.getvalue()}')
    with (
        settings(spark, {"spark.sql.files.maxPartitionBytes": 250}),
        results_of(
            DataFrameReader, "text", lambda df, *_: df.rdd.getNumPartitions()
        ) as partition_counts,
        scratch_tables(spark) as written_tables,
        read_rows(spark, [str(tmp_path / "large.csv")]) as csv_df,
    ):
        assert collect_sorted_rows(csv_df, "row_no", "cells") == list(
            enumerate([['5" pipe', "b"], *records], 1)
        )
        assert csv_df.select("file_no").distinct().count() == 1
    assert len(partition_counts) == 1 and partition_counts[0] > 50
    assert written_tables == []


def test_preserves_all_columns_when_every_record_is_multiline(spark, tmp_path):
    _write(tmp_path / "broken-up.csv", '"a\nb","c","d\n,\ne","f"\n"1\n","2"\n')
    with read_rows(spark, [str(tmp_path / "broken-up.csv")]) as csv_df:
        assert collect_sorted_rows(csv_df, "row_no", "cells") == [
            (1, ["a\nb", "c", "d\n,\ne", "f"]),
            (2, ["1\n", "2"]),
        ]


def test_row_numbering_shuffles_only_multiline_records(spark, tmp_path):
    _write(tmp_path / "long.csv", "a,b\n" * 500 + '"c\nd",e\n')
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}),
        read_rows(spark, [str(tmp_path / "long.csv")]) as csv_df,
    ):
        assert len(csv_df.collect()) == 501
        assert [shuffled_rows for shuffled_rows, _ in get_shuffle_metrics(csv_df)] == [
            1
        ]


def test_duplicate_empty_and_malformed_files_are_numbered_independently(
    either, tmp_path
):
    malformed_csv = "a,b\n\n" + "1,2\n" * MANY_ROWS + ',\n"never\nclosed'
    file_contents = {
        "first.csv": malformed_csv,
        "copy.csv": malformed_csv,
        "empty.csv": "",
        "blank.csv": "\n\n",
    }
    for name, text in file_contents.items():
        _write(tmp_path / name, text)
    records = [["a", "b"], *[["1", "2"]] * MANY_ROWS, ["", ""], []]
    with (
        settings(either, {"spark.sql.files.maxPartitionBytes": 7}),
        read_rows(either, [str(tmp_path / name) for name in file_contents]) as csv_df,
    ):
        actual = [
            (Path(file).name, *row)
            for file, *row in collect_sorted_rows(csv_df, "file", "row_no", "cells")
        ]
    assert actual == [
        (name, *row)
        for name in ("copy.csv", "first.csv")
        for row in enumerate(records, 1)
    ]
    with read_rows(either, [str(tmp_path / "empty.csv")]) as csv_df:
        assert collect_sorted_rows(csv_df) == []


@pytest.mark.side_by_side
def test_export_without_tank_column_uses_default_tank(spark, tmp_path):
    _write(tmp_path / "in" / "fuel.csv", f"ServerDateTime,AnalogIN1\n{NOON},4114\n")
    job = CsvBackfill(spark, str(tmp_path / "job"), default_tank=1)
    assert collect_sorted_rows(job.load(str(tmp_path / "in"))) == [
        (1, parse_ts(NOON), 4114, 202501)
    ]


def _get_sent_payloads(backfill):
    return [text for (text,) in collect_sorted_rows(backfill.topic.sent(), "payload")]


def _write(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def _create_backfill(spark, tmp_path):
    return Backfill(spark, str(tmp_path), FolderTopic(spark, str(tmp_path / "topic")))
