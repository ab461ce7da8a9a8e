"""Scratch directories on shared storage, accessible to all executors and safe from executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ullage.session import settings
from ullage.sources.files import Folder, escape_glob_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_ADAPTIVE_CACHE_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the session's shared directory."""
    return f"{_get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, to avoid recomputing it."""
    return _write_and_read(frame, new_temp_path(frame.sparkSession, purpose))


class ScratchSpace:
    """Storage for a job's intermediate tables, which truncate lineage and survive executor loss."""

    def __init__(self, path: str):
        self._path = path

    def table(self, frame: DataFrame, name: str) -> DataFrame:
        """Write a DataFrame to an intermediate table and read it back."""
        return _write_and_read(frame, f"{self._path}/{name}-{uuid.uuid4().hex[:12]}")

    def measured(
        self, frame: DataFrame, name: str, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`table`, but also return the ``rows`` count and metrics observed on write."""
        observation = Observation()
        metric_cols = [
            F.zeroifnull(expr).alias(metric_name)
            for metric_name, expr in metrics.items()
        ]
        observed_df = frame.observe(
            observation, F.count("*").alias("rows"), *metric_cols
        )
        return self.table(observed_df, name), observation.get


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[ScratchSpace]:
    """Yield a scratch space in the shared directory that is cleaned up when the block exits."""
    with Folder(spark, _get_shared_folder(spark)).temporary(purpose) as path:
        yield ScratchSpace(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the block exits. Lineage is kept to recover from executor loss."""
    # Without this setting, AQE cannot coalesce or split the partitions of a cached plan.
    with settings(frame.sparkSession, {_ADAPTIVE_CACHE_SETTING: True}):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _write_and_read(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(escape_glob_path(path))


def _get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="ullage-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
