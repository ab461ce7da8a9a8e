"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from ullage.sources.tables import Table

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stops_at(owner: object, method: str, *, after: bool = False) -> Iterator[None]:
    """Inject a failure before (or ``after``) a method's first call and assert the block raises."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise ConnectionError(_INJECTED_FAILURE_MESSAGE)

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        yield


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[list[int]]:
    """Simulate executor loss by dropping map outputs once per shuffle completed in the block.

    Yields a list of the affected shuffle IDs, which grows as their outputs are dropped.
    """
    context = spark.sparkContext._jsc.sc()
    lost_shuffle_ids = []
    stop_event = Event()
    tracker = context.env().mapOutputTracker()
    baseline_id = context.newShuffleId()

    def drop_shuffle_outputs() -> None:
        while not stop_event.wait(0.02):
            registered_ids = map(
                int, tracker.shuffleStatuses().keys().mkString(" ").split()
            )
            for shuffle_id in (
                i
                for i in registered_ids
                if i > baseline_id and i not in lost_shuffle_ids
            ):
                status = tracker.shuffleStatuses().get(shuffle_id)
                if (
                    status.isDefined()
                    and status.get().findMissingPartitions().isEmpty()
                ):
                    status.get().removeOutputsOnExecutor("driver")
                    tracker.incrementEpoch()
                    lost_shuffle_ids.append(shuffle_id)

    fault_thread = Thread(target=drop_shuffle_outputs)
    fault_thread.start()
    try:
        yield lost_shuffle_ids
    finally:
        stop_event.set()
        fault_thread.join()


@contextmanager
def stops_while_swapping(home: Table, before: str) -> Iterator[None]:
    """Inject a failure during a commit to table ``home`` and assert the block raises.

    The commit fails at the first move whose source path contains ``before``.
    """
    original_move = home.folder.move

    def move_or_fail(source: str, target: str) -> bool:
        if before in source:
            raise ConnectionError(_INJECTED_FAILURE_MESSAGE)
        return original_move(source, target)

    with patch.object(home.folder, "move", move_or_fail), pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        yield
