"""End-to-end tests from export ingestion to query responses, via the service API and the CLI."""

import pytest

from tests.frames import (
    parse_ts,
    create_df,
    payload,
    collect_sorted_rows,
    make_sheet_rows,
    write_tables,
)
from tests.odd_fleet import HEADER
from tests.stopping import stops_at
from ullage.cli import main
from ullage.schema import LEVEL_COL, VOLTAGE_COL
from ullage.service import FuelLevelService
from ullage.sources.topics import FolderTopic, KafkaTopic

EXPORT = make_sheet_rows(
    1,
    1,
    HEADER,
    ["2024-12-25 12:47:23.000000 +00:00", "4114"],
    *[["2025-01-07 13:23:23.000000 +00:00", "-1"]] * 11,
    ["2025-02-12 10:55:26.000000 +00:00", "2561"],
)
REQUESTS = [
    (1, 1, "2025-02-12 09:00", "2025-03-01"),
    (2, 1, "2025-01-07 13:23:23", "2025-03-01"),
]
EXPECTED_RESPONSES = [(1, 40.0, None), (2, 0.0, "No Valid Data Available")]


def test_dispatched_export_becomes_queryable(spark, tmp_path):
    export = create_df(spark, "workbook_rows", EXPORT)
    requests = create_df(spark, "level_requests", REQUESTS)
    service = FuelLevelService(spark, str(tmp_path))
    with stops_at(service.store.folder, "publish_text"):
        service.serve(export, requests)

    for _ in range(2):
        assert (
            collect_sorted_rows(
                FuelLevelService(spark, str(tmp_path)).serve(export, requests)
            )
            == EXPECTED_RESPONSES
        )
    assert collect_sorted_rows(service.publish_levels()) == [
        (1, parse_ts("2024-12-25 12:47:23"), parse_ts("2025-02-12 10:55:26"), 2, 40.0)
    ]


def test_cli_commands_operate_on_shared_home_directory(
    spark, tmp_path, tmp_path_factory, capsys
):
    data_dir = write_tables(
        tmp_path, {"workbook_rows": EXPORT, "level_requests": REQUESTS}
    )
    home_args = ["--home", str(tmp_path / "home")]

    def run_and_read_output(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        main([*args, *home_args, "--output", output_path])
        return spark.read.parquet(output_path)

    main(["backfill", f"{data_dir}/workbook_rows.parquet", *home_args])
    main(["ingest", *home_args])
    main(["level", "2024-12-25 12:47:23.900", "--tank", "1", *home_args])
    assert "23.68" in capsys.readouterr().out
    assert (
        collect_sorted_rows(
            run_and_read_output("answer", f"{data_dir}/level_requests.parquet")
        )
        == EXPECTED_RESPONSES
    )
    assert collect_sorted_rows(
        run_and_read_output("curve", "2025-02-12", "--knots", "0:0,5122:10"), LEVEL_COL
    ) == [(5.0,)]
    corrections = run_and_read_output("correct", f"{data_dir}/workbook_rows.parquet")
    assert collect_sorted_rows(corrections, "outcome") == [("confirmed",)] * 2

    (tmp_path / "more.csv").write_text(
        'AnalogIN1,ServerDateTime\n477,"Feb 13, 2025 1 PM"\n'
    )
    load_report = run_and_read_output(
        "load-csv", data_dir, "--default-tank", "1", "--free-form-times"
    )
    assert collect_sorted_rows(load_report, "status", "stored") == [("loaded", 1)]
    main(["compact", "202502", *home_args])
    main(["retire", "202501", *home_args])
    assert "_replaced" in capsys.readouterr().out
    assert not (tmp_path / "home" / "store" / "yyyymm=202412").exists()
    assert collect_sorted_rows(
        run_and_read_output("readings", "2024-01-01", "2026-01-01"), VOLTAGE_COL
    ) == [(477,), (2561,)]
    assert collect_sorted_rows(
        run_and_read_output("ready"), "row_kind", "days_with_data"
    ) == [("all", 2), ("tank", 2)]


def test_single_sensor_messages_with_null_keys_become_queryable(
    spark, tmp_path, capsys
):
    payloads = [
        payload("2024-12-25 12:47:23.000", 4114),
        payload("2025-02-12 10:55:26.000", 2561),
    ]
    messages = [
        (0, offset, 1, "2025-03-01", None, text) for offset, text in enumerate(payloads)
    ]
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    topic.send(create_df(spark, "sensor_messages", messages), "any")

    def run_and_capture_stdout(*args):
        main([*args, "--home", str(tmp_path)])
        return capsys.readouterr().out

    for _ in range(2):
        run_and_capture_stdout("ingest", "--default-tank", "1", "--group", "levels")
    assert "|2024-12-25 12:47:23|2025-02-12 10:55:26|2 " in run_and_capture_stdout(
        "ready"
    )
    assert "23.68" in run_and_capture_stdout(
        "level", "2024-12-25 12:00", "--single-sensor"
    )
    assert "No Valid Data Available" in run_and_capture_stdout(
        "level", "2025-01-07 13:23:23"
    )


def test_kafka_options_include_consumer_group_and_client_config(spark):
    topic = KafkaTopic(spark, "broker:9092", group="levels", client={"acks": "all"})
    assert topic.consumer_options() == {
        "subscribe": "fuel-sensor-events",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": "500000",
        "maxOffsetsPerTrigger": "5000000000",
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.group.id": "levels",
        "kafka.acks": "all",
    }
    assert topic.producer_options("label")["kafka.acks"] == "all"
    assert "kafka.group.id" not in topic.producer_options("label")


def test_missing_home_directory_raises_error_and_is_not_created(spark, tmp_path):
    with pytest.raises(SystemExit, match="no store"):
        main(["level", "2025-01-07", "--home", str(tmp_path / "typo")])
    assert not (tmp_path / "typo").exists()


def test_named_queries_can_be_listed_and_run(spark, odd_dir, capsys):
    main(["queries"])
    assert "level_at_datetime: Each tank's" in capsys.readouterr().out
    main(["query", "level_at_datetime", odd_dir])
    assert "23.68" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["level", "yesterday", "--home", odd_dir])
