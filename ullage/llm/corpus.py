"""Corpus tables, each stored in a data directory as a ``<name>.parquet`` file or directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ullage.llm.columns import DOC_ID, TEXT
from ullage.llm.text_joins import join_to_texts
from ullage.sources.files import escape_glob_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table with its declared schema."""
    path = escape_glob_path(f"{data_dir}/{table_name}.parquet")
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(path)


def assign_fold(num_folds: int) -> Column:
    """Return a zero-based fold index that depends only on the document id."""
    return F.crc32(F.col(DOC_ID).cast("string")) % num_folds


def select_trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ids and texts of documents labelled as high quality."""
    trusted_ids = labels.where("quality = 1").select(DOC_ID)
    return join_to_texts(docs.select(DOC_ID, TEXT), trusted_ids, [DOC_ID], "semi")
