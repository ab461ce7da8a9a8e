"""Tests that corpus jobs return the same rows after shuffle data loss or an interrupted run."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from tests.frames import collect_sorted_rows
from tests.stopping import losing_shuffles, stops_at
from ullage.llm import queries
from ullage.sources.files import Folder

QUERIES = [
    corpus_pipeline.run,
    queries.quality_scores,
    queries.archived_pages,
    queries.document_languages,
    queries.benchmark_leaks,
    queries.target_likeness,
    queries.personal_data,
]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def undisturbed(spark, data_dir):
    return _run_queries(spark, data_dir)


def test_results_are_unchanged_after_losing_each_shuffle_once(
    tight, data_dir, undisturbed
):
    with losing_shuffles(tight) as lost_shuffles:
        actual = _run_queries(tight, data_dir)
    assert len(lost_shuffles) > 50
    assert [name for name in actual if actual[name] != undisturbed[name]] == []


def test_interrupted_pipeline_reruns_only_uncommitted_stage(
    spark, data_dir, undisturbed, tmp_path
):
    for failure_point in (
        (Folder, "publish_text"),
        (corpus_pipeline, "resample_sources"),
    ):
        with stops_at(*failure_point):
            corpus_pipeline.run_with_checkpoints(spark, data_dir, str(tmp_path))
    assert (
        collect_sorted_rows(
            corpus_pipeline.run_with_checkpoints(spark, data_dir, str(tmp_path))
        )
        == undisturbed["run"]
    )

    attempts = [
        len(list(tmp_path.glob(f"{name}-*"))) for name, _ in corpus_pipeline.STAGES
    ]
    assert attempts == [2, 1, 1, 1, 1]
    assert json.loads((tmp_path / "sharding.json").read_text())["rows"] == len(
        undisturbed["run"]
    )
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run_with_checkpoints(
            spark, data_dir.replace("sf0.01", "sf0.001"), str(tmp_path)
        )


def _run_queries(spark, data_dir):
    with ThreadPoolExecutor(len(QUERIES)) as pool:
        results = pool.map(
            lambda query: collect_sorted_rows(query(spark, data_dir)), QUERIES
        )
        return {query.__name__: rows for query, rows in zip(QUERIES, results)}
