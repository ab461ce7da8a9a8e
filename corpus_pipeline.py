"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns.

Every stage processes texts without truncation, returns no rows for empty input, and passes extra
columns through regardless of their names. The exception is the last stage, which overwrites any
existing ``size``, ``shard`` or ``slot`` column.
"""

import json
import uuid
from argparse import ArgumentParser

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ullage.llm.corpus import load, select_trusted_texts
from ullage.llm.decontamination import drop_contaminated
from ullage.llm.jaccard_join import drop_near_duplicates
from ullage.llm.mixing import resample_sources
from ullage.llm.quality_rules import drop_low_quality, fit_log_ratios
from ullage.llm.queries import SHARDS
from ullage.llm.sharding import assign_shards, write_shards
from ullage.session import get_spark_session
from ullage.sources.files import Folder, escape_glob_path
from ullage.sources.workspace import materialize, scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or too dissimilar to those labelled good.

    Null and empty texts count as too short. Documents exactly at a threshold are kept, including
    their duplicates.
    """
    trusted_df = select_trusted_texts(docs, load(spark, sf_dir, "labels"))
    return drop_low_quality(docs, fit_log_ratios(trusted_df, docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    The Jaccard similarity threshold of 0.8 is inclusive. Rows with no words or a null id are never
    treated as duplicates. Rows sharing the smallest id count as one document and are all kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Each row is checked independently, regardless of its id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, emitting one row per repetition.

    A null source is treated as its own source, and equally sized sources get equal weights. Rows
    with no words are dropped.
    """
    return resample_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a size, shard and slot to every row, including duplicate and all-null rows."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing to Parquet between stages."""
    docs = load(spark, sf_dir, "documents")
    *upstream_stages, (final_name, final_stage) = STAGES
    with scratch(spark, "corpus-pipeline") as workspace:
        for name, stage in upstream_stages:
            docs = workspace.table(stage(spark, docs, sf_dir), name)
        return materialize(final_stage(spark, docs, sf_dir), final_name)


def run_with_checkpoints(spark: SparkSession, sf_dir: str, stage_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage in ``stage_dir`` and skip completed stages.

    A stage is complete once its manifest, ``<stage>.json``, records its output table, row count and
    text size in bytes. Partial output from an interrupted run is never read. A checkpoint directory
    is tied to one data directory, whose tables must not change between runs.
    """
    checkpoint_dir = Folder(spark, stage_dir)
    source_uri = Folder(spark, sf_dir).uri()
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not checkpoint_dir.exists(f"{name}.json"):
            table_name = f"{name}-{uuid.uuid4().hex[:12]}"
            metrics = _write_with_metrics(
                stage(spark, docs, sf_dir), checkpoint_dir / table_name
            )
            manifest = {"source": source_uri, "table": table_name, **metrics}
            checkpoint_dir.publish_text(f"{name}.json", json.dumps(manifest))
        manifest = json.loads(checkpoint_dir.read_text(f"{name}.json"))
        if manifest["source"] != source_uri:
            raise ValueError(f"{stage_dir} holds the stages of {manifest['source']}")
        docs = spark.read.parquet(escape_glob_path(checkpoint_dir / manifest["table"]))
    return docs


def _write_with_metrics(docs: DataFrame, path: str) -> dict[str, int]:
    observation = Observation()
    text_bytes = F.zeroifnull(F.sum(F.octet_length("text")))
    observed_df = docs.observe(
        observation, F.count("*").alias("rows"), text_bytes.alias("text_bytes")
    )
    observed_df.write.parquet(path, compression="zstd")
    return observation.get


def main() -> None:
    """Run the pipeline on a data folder, and write one Parquet file per shard."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument(
        "--stages", help="keep each stage here, and go on from here after a stop"
    )
    args = parser.parse_args()
    spark = get_spark_session()
    docs = (
        run_with_checkpoints(spark, args.data_dir, args.stages)
        if args.stages
        else run(spark, args.data_dir)
    )
    write_shards(docs, args.output)


if __name__ == "__main__":
    main()
