"""Tests for shard balance, contiguous slots, clustering and independence from input layout."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.frames import collect_sorted_rows
from tests.llm.corpora import (
    assert_columns_pass_through,
    create_documents_df,
    create_edge_case_documents_df,
)
from ullage.llm.sharding import assign_shards, write_shards

pytestmark = pytest.mark.side_by_side

# Skewed input: a third of the rows have the same text, and most others share a source.
ROWS = [
    *((n, "hot text " * 10, "en", "hot") for n in range(1000)),
    *(
        (
            n,
            f"{n} é" * (1 + n % 30),
            ("en", "de", None)[n % 3],
            ("hot", f"s{n % 9}")[n % 2],
        )
        for n in range(1000, 3000)
    ),
    *(
        (n, f"copied {n % 50}", ("en", "de")[n // 50 % 2], f"s{n % 7}")
        for n in range(3000, 3200)
    ),
]
TOTAL_BYTES = sum(len(row[1].encode()) + 16 for row in ROWS)


@pytest.fixture(scope="module")
def sharded(spark):
    return assign_shards(
        create_documents_df(spark, ROWS), target_bytes=TOTAL_BYTES // 11 + 1
    ).cache()


def test_shards_are_balanced_near_target_size_with_contiguous_slots(sharded):
    pdf = sharded.toArrow().to_pandas()
    assert sorted(pdf.doc_id) == [row[0] for row in ROWS]
    sizes = pdf.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(11))
    assert list(sizes) == pytest.approx(
        [TOTAL_BYTES / 11] * 11, abs=int(pdf["size"].max())
    )
    assert all(
        sorted(group.slot) == list(range(len(group)))
        for _, group in pdf.groupby("shard")
    )


def test_colocates_duplicates_except_hot_keys_and_clusters_by_metadata(sharded):
    pdf = sharded.toArrow().to_pandas()
    shards_per_text = pdf.groupby("text").shard.nunique()
    assert list(shards_per_text[shards_per_text > 1].index) == [ROWS[0][1]]
    assert pdf.groupby("source").shard.nunique().mean() < 7
    assert pdf[pdf.lang == "de"].shard.nunique() < 7


def test_assignment_is_independent_of_input_order_and_partitioning(tight, sharded):
    resharded_df = assign_shards(create_documents_df(tight, ROWS[::-1]).coalesce(1), 11)
    assert collect_sorted_rows(
        resharded_df, "doc_id", "shard", "slot"
    ) == collect_sorted_rows(sharded, "doc_id", "shard", "slot")


def test_writes_one_file_per_shard_in_slot_order(sharded, tmp_path):
    write_shards(sharded, str(tmp_path / "shards"))
    files = list(Path(tmp_path, "shards").glob("shard=*/*.parquet"))
    assert len(files) == 11
    for slots in (pq.ParquetFile(file).read()["slot"].to_pylist() for file in files):
        assert slots == list(range(len(slots)))


def test_assigns_unique_slot_to_every_edge_case_row(spark):
    docs = create_edge_case_documents_df(spark).withColumn(
        "rank", F.when(F.col("doc_id") > 3, float("nan"))
    )
    sharded_df = assign_shards(docs, 4, dimensions=["rank", "doc_id", "a.b"])
    assert_columns_pass_through(sharded_df, ["size", "shard", "slot"])
    rows = collect_sorted_rows(sharded_df, "shard", "slot", "size", "text")
    assert len({row[:2] for row in rows}) == len(rows) == docs.count()
    assert {row[0] for row in rows} <= set(range(4))
    assert all(size == len((text or "").encode()) + 16 for *_, size, text in rows)


def test_oversized_document_leaves_no_empty_shards(spark):
    sharded_df = assign_shards(
        create_documents_df(spark, [(0, "x" * 10**6), *ROWS[1000:1200]]), 6
    )
    assert set(collect_sorted_rows(sharded_df, "shard")) == {
        (shard,) for shard in range(6)
    }


def test_assigns_separate_shards_when_fewer_documents_than_shards(spark):
    sharded_df = assign_shards(
        create_documents_df(spark, [(1, "a"), (2, "b" * 99), (3, None)]), 6
    )
    assert collect_sorted_rows(sharded_df, "slot") == [(0,)] * 3
