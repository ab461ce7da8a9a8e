"""Compare named queries with their reference SQL and check their plans for unscalable operators."""

import pytest

from tests.comparing import assert_same_rows, get_physical_plan, run_sql
from ullage.plans import levels
from ullage.plans.catalog import QUERIES, get_query_sql

WITH_SQL = [name for name in QUERIES if get_query_sql(name)]
SINGLE_ROW_QUERIES = {
    "availability_range",
    "consumption_forecast_errors",
    "level_estimator_errors",
    "single_series_response",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, get_query_sql(name))
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_skewed_tank(tight, odd_dir, name):
    result = QUERIES[name](tight, odd_dir)
    assert_same_rows(result, run_sql(odd_dir, get_query_sql(name)))
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result)
    ]


@pytest.mark.parametrize("name", [name for name in WITH_SQL if hasattr(levels, name)])
def test_level_query_matches_sql_on_sliced_sample_data_without_bursts(
    tight, data_root, name
):
    data_dir = str(data_root / "sf0.001")
    assert_same_rows(
        QUERIES[name](tight, data_dir), run_sql(data_dir, get_query_sql(name))
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == (
        name in SINGLE_ROW_QUERIES
    )
