"""Shared pytest fixtures for Spark sessions and test data directories."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import odd_fleet
from tests.frames import write_tables
from ullage.operators.slicing import MAX_GROUP_ROWS_SETTING
from ullage.session import get_spark_session

# Havana's DST transitions skip or repeat the hour after midnight, which exposes any dependence on
# the session time zone.
SESSION_ZONE = "America/Havana"

_OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": SESSION_ZONE,
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.driver.memory": "6g",
        # The suite runs hundreds of tiny jobs, too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = get_spark_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tight(spark):
    """Return a session whose low limits force day splitting, salted joins and small Arrow batches."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, odd_fleet.MANY_ROWS)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    return session


@pytest.fixture(scope="session", params=["spark", "tight"])
def either(request):
    """Parametrize a test over the ``spark`` and ``tight`` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample fleet datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Create a data directory with the edge-case tables from :mod:`tests.odd_fleet`."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_fleet.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run a module's ``side_by_side`` tests concurrently, as query planning is single-threaded."""
    if not pyfuncitem.get_closest_marker("side_by_side"):
        return None
    if _OUTCOME not in pyfuncitem.stash:
        with ThreadPoolExecutor(min(os.cpu_count(), 8)) as pool:
            for item in pyfuncitem.session.items:
                if item.module is pyfuncitem.module and item.get_closest_marker(
                    "side_by_side"
                ):
                    kwargs = _resolve_test_arguments(
                        item, pyfuncitem._request.getfixturevalue
                    )
                    item.stash[_OUTCOME] = pool.submit(item.function, **kwargs)
    pyfuncitem.stash[_OUTCOME].result()
    return True


def _resolve_test_arguments(item: pytest.Function, get_fixture) -> dict:
    """Build a test's kwargs from its parameters, shared fixtures and a dedicated ``tmp_path``."""
    params = dict(item.callspec.params) if hasattr(item, "callspec") else {}
    if "either" in params:
        params["either"] = get_fixture(params["either"])
    params["tmp_path"] = get_fixture("tmp_path_factory").mktemp("case")
    arg_names = inspect.signature(item.function).parameters
    return {
        name: params[name] if name in params else get_fixture(name)
        for name in arg_names
    }
