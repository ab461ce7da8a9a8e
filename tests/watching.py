"""Test helpers for instrumenting a job's reads and writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from ullage.sources.tables import Table
from ullage.sources.workspace import SHARED_FOLDER_SETTING


@contextmanager
def results_of(
    owner: object, method: str, measure=lambda result, *_: result
) -> Iterator[list]:
    """Spy on a function, recording ``measure(result, *args)`` for each call within the context."""
    original, results = getattr(owner, method), []

    def spy(*args, **kwargs):
        result = original(*args, **kwargs)
        results.append(measure(result, *args))
        return result

    with patch.object(owner, method, spy):
        yield results


@contextmanager
def counting_scans(rows: DataFrame) -> Iterator[tuple[DataFrame, list[float]]]:
    """Yield an instrumented DataFrame and a list that receives rows read / total rows on exit."""
    rows_read = rows.sparkSession.sparkContext.accumulator(0)
    scan_counts = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    yield rows.mapInArrow(count_rows, rows.schema), scan_counts
    scan_counts.append(rows_read.value / rows.count())


@contextmanager
def rows_read_from(table: Table) -> Iterator[Accumulator]:
    """Yield an accumulator of rows read by scans of ``table`` planned and run in the context."""
    rows_read = table.spark.sparkContext.accumulator(0)
    original_scan = Table.scan

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def instrumented_scan(self, names):
        df = original_scan(self, names)
        return df.mapInArrow(count_rows, df.schema) if self.path == table.path else df

    with patch.object(Table, "scan", instrumented_scan):
        yield rows_read


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[list[Path]]:
    """Yield a list that is populated on exit with new directories left in the shared folder."""
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    leftover_paths = []
    existing_paths = set(shared_dir.glob("*"))
    yield leftover_paths
    leftover_paths += sorted(set(shared_dir.glob("*")) - existing_paths)


def get_shuffle_metrics(rows: DataFrame) -> list[tuple[int, int]]:
    """Return (records written, partition count) per shuffle of an already collected DataFrame."""
    metrics = []
    nodes = [rows._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            metrics.append((records_written, node.numPartitions()))
        nodes += [children.apply(i) for i in range(children.size())]
    return metrics
