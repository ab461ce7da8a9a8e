"""Streaming jobs produce the same tables regardless of micro-batch boundaries and failures."""

from datetime import timedelta
from random import Random
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import odd_fleet
from tests.comparing import assert_same_rows, run_sql
from tests.frames import (
    parse_ts,
    append_stream_file,
    create_df,
    payload,
    collect_sorted_rows,
)
from tests.stopping import stops_at, stops_while_swapping
from tests.watching import results_of
from ullage.plans.catalog import get_query_sql
from ullage.schema import VOLTAGE_COL
from ullage.sources.datasets import load_stream
from ullage.sources.tables import Table
from ullage.streaming.activity import HourlyRollup, ReportingSessions
from ullage.streaming.ingest import DeduplicatingIngest, Ingest
from ullage.streaming.levels import CurrentLevels, LevelCurve, LowFuelAlerts
from ullage.streaming.monitors import MalformedRateMonitor, LateMessageMonitor
from ullage.streaming.requests import PendingRequestMatcher

NOON = "2025-01-07 12:00:00.000"


def _create_alerts_job(spark, folder):
    return LowFuelAlerts(spark, folder, create_df(spark, "tanks", odd_fleet.TANKS))


JOBS = {
    "stream_low_fuel_alerts": _create_alerts_job,
    "stream_requests_meet_readings": PendingRequestMatcher,
    "ingest_to_store": Ingest,
    "stream_level_curve": LevelCurve,
    "stream_reporting_sessions": ReportingSessions,
    "stream_late_messages": LateMessageMonitor,
    "stream_broken_rate": MalformedRateMonitor,
    "stream_current_level": CurrentLevels,
    "stream_dedup_readings": DeduplicatingIngest,
    "stream_hourly_rollup": HourlyRollup,
}


@pytest.mark.side_by_side
def test_scan_size_does_not_grow_with_table_size_for_in_order_batches(spark, tmp_path):
    num_batches = 16
    start = parse_ts("2025-01-07 00:00")
    for batch_id in range(num_batches):
        time, voltage = (
            start + timedelta(minutes=90 * batch_id),
            (5836, 5836, 477)[batch_id % 3],
        )
        rows = [
            (0, 3 * batch_id + n, batch_id, NOON, n, payload(time, voltage))
            for n in range(3)
        ]
        append_stream_file(tmp_path, "sensor_messages", rows)
    ingest = Ingest(spark, str(tmp_path / "ingest"))
    alerts = LowFuelAlerts(
        spark, str(tmp_path / "alerts"), create_df(spark, "tanks", [])
    )
    ingest.compact_every = 12

    def get_scan_metrics(df, table, *_):
        if not table.path.startswith(f"{tmp_path}/"):
            return None, None
        job = ingest if table.path.startswith(ingest.folder.path) else alerts
        files = [urlparse(file).path for file in df.inputFiles()]
        batch_id = len(job.folder.names("checkpoint/commits"))
        return (
            job,
            batch_id,
            len(files),
            sum(pq.read_metadata(file).num_rows for file in files),
        )

    messages = load_stream(spark, str(tmp_path), "sensor_messages", batch_bytes=1)
    with results_of(Table, "scan", get_scan_metrics) as scans:
        for query in [job.start(messages) for job in (ingest, alerts)]:
            query.awaitTermination()

    # Voltages repeat every three batches, so both ranges raise and clear the same number of alerts.
    for job in (ingest, alerts):
        early_totals, late_totals = (
            np.sum(
                [scan[2:] for scan in scans if scan[0] is job and scan[1] in batch_ids],
                axis=0,
            )
            for batch_ids in (range(4, 7), range(num_batches - 3, num_batches))
        )
        assert (late_totals <= early_totals).all()
    assert (ingest.read().count(), len(ingest.table.files())) == (
        3 * num_batches,
        1 + num_batches - 12,
    )
    assert alerts.read().count() == 3 * 5


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_batches_with_restarts_match_sql(
    tight, odd_dir, tmp_path_factory, name
):
    folder = tmp_path_factory.mktemp(name)
    make_job = JOBS[name]
    inputs = {"sensor_messages": odd_fleet.MESSAGES}
    if make_job is PendingRequestMatcher:
        inputs["level_requests"] = odd_fleet.REQUESTS
    inputs = {
        table: Random(3).sample(rows, len(rows)) for table, rows in inputs.items()
    }

    def restart(batch_id=None):
        for table, rows in inputs.items() if batch_id is not None else ():
            append_stream_file(
                folder,
                table,
                rows[len(rows) * batch_id // 3 : len(rows) * (batch_id + 1) // 3],
            )
        return make_job(tight, str(folder / "job"))

    def drain(job):
        return job.drain(*(load_stream(tight, str(folder), table) for table in inputs))

    drain(restart(0))
    job = restart(1)
    with stops_while_swapping(job.table, before="_progress"):
        drain(job)
    drain(restart())
    job = restart(2)
    with stops_at(job, "absorb", after=True):
        drain(job)
    job.compact()
    assert_same_rows(drain(restart()), run_sql(odd_dir, get_query_sql(name)))


@pytest.mark.side_by_side
def test_exceeding_malformed_limit_removes_entire_block_from_store(spark, tmp_path):
    job = Ingest(spark, str(tmp_path / "job"))
    _send(
        job,
        tmp_path,
        [(1, payload(NOON, 100)), (2, payload(NOON, 200)), *[(1, "")] * 10],
    )
    assert collect_sorted_rows(job.read(), VOLTAGE_COL) == [(100,), (200,)]

    _send(job, tmp_path, [(1, None), (1, payload(NOON, 101))], first_offset=12)
    assert collect_sorted_rows(job.read(), VOLTAGE_COL) == [(200,)]
    assert collect_sorted_rows(job.failed_blocks()) == [(1, 13, 11)]
    assert collect_sorted_rows(job.quarantine.read(), "reason") == [("empty",)] * 11
    rejected_payloads = [
        text for (text,) in collect_sorted_rows(job.set_aside(), "payload")
    ]
    assert rejected_payloads == [
        None,
        *[""] * 10,
        payload(NOON, 100),
        payload(NOON, 101),
    ]


@pytest.mark.side_by_side
def test_running_stream_processes_new_messages(spark, tmp_path):
    job = CurrentLevels(spark, str(tmp_path / "job"))
    _send(job, tmp_path, [(1, payload(NOON, 477))])
    query = job.start(
        load_stream(spark, str(tmp_path), "sensor_messages"), every="1 second"
    )
    try:
        late_df = create_df(
            spark, "sensor_messages", [(0, 1, 1, NOON, 1, payload(NOON, 5836))]
        )
        late_df.write.parquet(str(tmp_path / "sensor_messages.parquet"), mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.read()) == [(1, parse_ts(NOON), 35.0, 2)]


@pytest.mark.side_by_side
def test_late_reading_merges_two_sessions(spark, tmp_path):
    job = ReportingSessions(spark, str(tmp_path / "job"))
    start, midpoint, end = map(
        parse_ts, ("2025-01-31 23:50", "2025-02-01 00:05", "2025-02-01 00:20")
    )
    assert (
        _send(job, tmp_path, [(1, payload(start, 5)), (1, payload(end, 6))]).count()
        == 2
    )
    merged_df = _send(job, tmp_path, [(1, payload(midpoint, 7))], first_offset=2)
    assert collect_sorted_rows(merged_df) == [(1, start, end, 3, 5, 7)]


@pytest.mark.side_by_side
def test_late_reading_retracts_alert(spark, tmp_path):
    job = LowFuelAlerts(spark, str(tmp_path / "job"), create_df(spark, "tanks", []))
    assert collect_sorted_rows(_send(job, tmp_path, [(1, payload(NOON, 5836))])) == [
        (1, parse_ts(NOON), 0.0)
    ]
    assert _send(job, tmp_path, [(1, payload(NOON, 477))], first_offset=1).isEmpty()


@pytest.mark.side_by_side
def test_lower_offsets_in_later_batch_update_late_messages(spark, tmp_path):
    job = LateMessageMonitor(spark, str(tmp_path / "job"))
    early, later, latest = (
        parse_ts(NOON) + timedelta(hours=hours) for hours in range(3)
    )
    late_df = _send(
        job, tmp_path, [(1, payload(later, 1)), (1, payload(early, 1))], first_offset=5
    )
    assert collect_sorted_rows(late_df, "msg_offset", "behind_s") == [(6, 3600)]
    late_df = _send(job, tmp_path, [(1, payload(latest, 1))], first_offset=4)
    assert collect_sorted_rows(late_df, "msg_offset", "behind_s") == [
        (5, 3600),
        (6, 7200),
    ]


def _send(job, folder, blocks_and_payloads, first_offset=0):
    messages = enumerate(blocks_and_payloads, first_offset)
    append_stream_file(
        folder,
        "sensor_messages",
        ((0, i, b, NOON, 1, text) for i, (b, text) in messages),
    )
    return job.drain(load_stream(job.spark, str(folder), "sensor_messages"))
