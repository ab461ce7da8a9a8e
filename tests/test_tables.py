"""Tests for table storage layout and recovery from failures at any point in a write."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import odd_fleet
from tests.frames import create_df, create_readings_df, collect_sorted_rows
from tests.stopping import stops_at, stops_while_swapping
from ullage.jobs.exports import export_by_month, write_levels
from ullage.schema import MONTH_COL, READING_FIELDS, TANK_COL, TIME_COL, VOLTAGE_COL
from ullage.session import settings
from ullage.sources.files import escape_glob_path
from ullage.sources.staging import (
    REPLACED_DIR,
    append,
    changing,
    compact,
    overwrite,
    read_progress,
)
from ullage.sources.store import overwrite_store
from ullage.sources.tables import Table
from ullage.sources.workspace import SHARED_FOLDER_SETTING, new_temp_path, scratch

MULTI_MONTH_READINGS = [
    (1, "2024-12-25 12:47:23", 1),
    (1, "2025-01-31 23:59:59.999", 2),
    (1, "2025-02-01 00:00:00", 3),
]


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "odd [name] *"), READING_FIELDS, TIME_COL)
    append(table, create_readings_df(spark, MULTI_MONTH_READINGS))
    return table


def test_export_is_partitioned_by_month_and_sorted_by_time(spark, tmp_path):
    source_df = create_df(spark, "fuel_readings", odd_fleet.READINGS)
    first_run, second_run = (
        collect_sorted_rows(export_by_month(source_df, str(tmp_path))) for _ in range(2)
    )
    assert first_run == second_run
    assert sum(row[1] for row in second_run) == len(odd_fleet.READINGS)
    exported_df = spark.read.parquet(str(tmp_path))
    assert exported_df.columns == [*source_df.columns, MONTH_COL]
    assert collect_sorted_rows(exported_df.drop(MONTH_COL)) == collect_sorted_rows(
        source_df
    )
    files = list(tmp_path.glob("*/*.parquet"))
    assert files
    for file in files:
        times = pq.ParquetFile(file).read()[TIME_COL].to_pylist()
        assert times == sorted(times)
        assert {f"{MONTH_COL}={time:%Y%m}" for time in times} == {file.parent.name}


def test_adjacent_range_reads_are_disjoint_and_prune_partitions(table):
    january_df = table.read_range("2025-01-31 18:00", "2025-02-01")
    assert collect_sorted_rows(january_df, VOLTAGE_COL, MONTH_COL) == [(2, 202501)]
    assert {Path(file).parent.name for file in january_df.inputFiles()} == {
        "yyyymm=202501"
    }
    assert collect_sorted_rows(
        table.read_range("2025-02-01", "2026-01-01"), VOLTAGE_COL
    ) == [(3,)]
    assert collect_sorted_rows(
        table.read_days([date(2024, 12, 25), date(2025, 2, 1)]), VOLTAGE_COL
    ) == [(1,), (3,)]


def test_write_levels_overwrites_previous_output_for_external_readers(spark, tmp_path):
    for rows in (MULTI_MONTH_READINGS, MULTI_MONTH_READINGS[1:]):
        write_levels(create_readings_df(spark, rows), str(tmp_path))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), VOLTAGE_COL) == [
        (2,),
        (3,),
    ]


def test_store_files_are_range_partitioned_by_tank(spark, tmp_path):
    rows = [
        (tank, f"2025-01-07 {hour:02d}:00", 1)
        for hour in range(24)
        for tank in range(80)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        overwrite_store(create_readings_df(spark, rows), str(tmp_path))
    files = [
        pq.ParquetFile(file).read().to_pydict() for file in tmp_path.glob("*/*.parquet")
    ]
    assert len(files) == 8
    assert sum(min(file[TANK_COL]) <= 33 <= max(file[TANK_COL]) for file in files) <= 2
    assert all(file[TIME_COL] == sorted(file[TIME_COL]) for file in files)


def test_write_failure_before_swap_leaves_table_unchanged(spark, table):
    with stops_at(table.folder, "publish_text"):
        overwrite(table, create_readings_df(spark, [(9, "2025-05-05", 9)]))
    assert _read_voltages(table) == [1, 2, 3]
    assert len(list(Path(table.path).rglob("*.parquet"))) == 3


def test_next_writer_completes_interrupted_swap(spark, table):
    with stops_while_swapping(table, before="step-2/yyyymm=202502"), changing(
        table
    ) as txn:
        txn.overwrite(
            table, table.read().withColumn(VOLTAGE_COL, F.col(VOLTAGE_COL) * 10)
        )
        txn.record("batch", 1)
    assert read_progress(table) == {}
    append(_reopen_table(table), create_readings_df(spark, [(9, "2025-05-05", 9)]))
    assert (_read_voltages(table), read_progress(table)) == (
        [9, 10, 20, 30],
        {"batch": 1},
    )


def test_concurrent_write_aborts_first_writer_and_discards_its_changes(spark, table):
    with pytest.raises(RuntimeError, match="another job"), changing(table) as txn:
        txn.overwrite(table, create_readings_df(spark, [(8, "2025-05-05", 8)]))
        append(_reopen_table(table), create_readings_df(spark, [(9, "2025-05-05", 9)]))
    assert _read_voltages(table) == [1, 2, 3, 9]


def test_overwrite_deletes_only_replaced_files_written_by_same_run(table):
    overwrite(table, table.read().where(F.col(VOLTAGE_COL) > 1))
    assert (_read_voltages(table), table.folder.names(prefix="_")) == ([2, 3], [])
    overwrite(_reopen_table(table), table.read().where(F.col(VOLTAGE_COL) > 2))
    assert _read_voltages(table) == [3]
    assert len(list(Path(table.path, REPLACED_DIR).rglob("*.parquet"))) == 2


def test_compaction_preserves_rows_and_other_partitions(spark, table):
    append(table, create_readings_df(spark, MULTI_MONTH_READINGS))
    rows = collect_sorted_rows(table.read())
    february_files = table.files([202502])
    compact(table, months=[202501])
    assert collect_sorted_rows(table.read()) == rows
    assert (len(table.files([202501])), table.files([202502])) == (1, february_files)


def test_upsert_rewrites_only_files_with_matching_keys(spark, table):
    append(
        table, create_readings_df(spark, [(1, "2025-02-02", 4), (2, "2025-02-02", 5)])
    )
    files_before = set(table.files())
    with changing(table) as txn:
        updates_df = create_readings_df(
            spark, [(1, "2025-02-02", 40), (3, "2025-01-31", 6)]
        )
        txn.upsert(table, updates_df, [TANK_COL, TIME_COL])
    assert _read_voltages(table) == [1, 2, 3, 5, 6, 40]
    assert len(files_before - set(table.files())) == 1


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch(spark, "short-lived") as workspace:
        df, metrics = workspace.measured(spark.range(4), "numbers", total=F.sum("id"))
        assert (df.count(), metrics) == (4, {"rows": 4, "total": 6})
    assert not list(Path(spark.conf.get(SHARED_FOLDER_SETTING)).glob("short-lived*"))


def test_temp_paths_use_shared_folder_and_require_it_on_cluster(spark):
    assert new_temp_path(spark, "any").startswith(spark.conf.get(SHARED_FOLDER_SETTING))
    with (
        patch.object(type(spark.conf), "get", return_value=None),
        patch.multiple(
            spark.sparkContext, master="yarn", getCheckpointDir=lambda: None
        ),
        pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING),
    ):
        new_temp_path(spark, "any")


def _reopen_table(table):
    return Table(table.spark, table.path, READING_FIELDS, TIME_COL)


def _read_voltages(table):
    """Read the sorted voltages directly from Parquet, as an external reader would."""
    return [
        v
        for (v,) in collect_sorted_rows(
            table.spark.read.parquet(escape_glob_path(table.path)), VOLTAGE_COL
        )
    ]
