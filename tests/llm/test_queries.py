"""Tests for the built-in corpus queries and the pipeline, on the sample corpus and empty tables."""

import zlib

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.frames import collect_sorted_rows, to_arrow
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_low_quality_text,
    generate_text,
    with_conflicting_columns,
)
from ullage.llm import queries
from ullage.llm.corpus import CORPUS_SCHEMAS
from ullage.sources.workspace import materialize

pytestmark = pytest.mark.side_by_side

EXPECTED_LEADING_COLUMNS = {
    corpus_pipeline.run: f"{CORPUS_SCHEMAS['documents']}, size bigint, shard int, slot bigint",
    queries.near_duplicates: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.archived_pages: "page_id bigint, payload_bytes bigint, payload_digest string",
    queries.document_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.benchmark_leaks: "doc_id bigint, contaminated boolean, item_ids array<bigint>",
    queries.source_mixture: "doc_id bigint, source string, tokens bigint, weight double, epoch int",
    queries.target_likeness: "doc_id bigint, in_target boolean, n_tokens bigint",
    queries.personal_data: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint",
    queries.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint",
}


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return _write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.mark.parametrize("query", EXPECTED_LEADING_COLUMNS)
def test_empty_tables_return_no_rows_with_expected_schema(spark, empty_corpus, query):
    result_df = query(spark, empty_corpus)
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(
        EXPECTED_LEADING_COLUMNS[query]
    )
    assert result_df.collect() == []


@pytest.mark.parametrize("name", ["archived_pages", "near_duplicates"])
def test_queries_match_duckdb_on_sample_corpus(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    connection = duckdb.connect()
    for table in CORPUS_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = pa.table(connection.sql(getattr(queries, f"{name.upper()}_SQL")))
    assert_same_rows(getattr(queries, name)(spark, str(data_dir)), expected)


def test_model_queries_are_accurate_on_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    docs, labels = (
        pd.read_parquet(data_dir / f"{n}.parquet") for n in ("documents", "labels")
    )
    scores, languages, verdicts = (
        query(spark, str(data_dir)).toArrow().to_pandas().merge(docs).merge(labels)
        for query in (
            queries.quality_scores,
            queries.document_languages,
            queries.quality_verdicts,
        )
    )
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scores.doc_id
    ]
    assert scores.query("held_out").eval("predicted == quality").mean() > 0.97
    assert languages.query("held_out").eval("lang_pred == lang").mean() > 0.97
    assert verdicts.query("not base_failed").eval("kept == quality").mean() > 0.99


def test_each_pipeline_stage_produces_expected_output_with_edge_cases(spark, tmp_path):
    sources = [None, "small", *["hot"] * 6]
    clean_rows = [(n, generate_text(n, 150), "en", sources[n % 8]) for n in range(200)]
    benchmark_text = generate_text(999, 30)
    dropped_by_stage = {
        "quality_rules": [
            *((300 + n, generate_low_quality_text(n, 200)) for n in range(60)),
            *enumerate(EDGE_CASE_TEXTS, 400),
        ],
        "jaccard_join": [
            (500, clean_rows[0][1]),
            (501, replace_random_words(clean_rows[1][1], 1, 1)),
        ],
        "decontamination": [
            (
                600,
                f"{generate_text(600, 150)} {replace_random_words(benchmark_text, 1, 2)}",
            )
        ],
    }
    labels = [(n, 1, 0) for n in range(150)]
    data_dir = _write_corpus(tmp_path, labels=labels, benchmark=[(1, benchmark_text)])
    docs = with_conflicting_columns(
        create_documents_df(spark, sum(dropped_by_stage.values(), clean_rows))
    )
    columns, expected_ids = docs.columns, {
        doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
    }
    *stages, (_, sharding_stage) = corpus_pipeline.STAGES
    for name, stage in stages:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.columns == columns
        if name in dropped_by_stage:
            expected_ids -= {row[0] for row in dropped_by_stage[name]}
            assert collect_sorted_rows(docs, "doc_id") == [
                (doc_id,) for doc_id in sorted(expected_ids)
            ]

    source_counts = dict(collect_sorted_rows(docs.groupBy("source").count()))
    assert (
        source_counts["hot"] < 110
        and min(source_counts["small"], source_counts[None]) > 45
    )
    sharded_rows = collect_sorted_rows(
        sharding_stage(spark, docs, data_dir), "doc_id", "shard", "slot"
    )
    assert [row[:1] for row in sharded_rows] == collect_sorted_rows(docs, "doc_id")
    assert len({row[1:] for row in sharded_rows}) == len(sharded_rows)
    assert {row[1] for row in sharded_rows} == set(range(queries.SHARDS))


def _write_corpus(output_dir, **tables) -> str:
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            to_arrow(schema, tables.get(name, ())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
