"""Queries that run each operator with production settings on a full table in a data directory."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ullage.llm.columns import DOC_ID, TEXT
from ullage.llm.corpus import assign_fold, load, select_trusted_texts
from ullage.llm.cross_entropy import cross_entropy_difference
from ullage.llm.decontamination import flag_contaminated
from ullage.llm.jaccard_join import find_near_duplicate_groups
from ullage.llm.language_id import fit_language_identifier
from ullage.llm.mixing import mix_sources
from ullage.llm.pii import fit_pii_detector
from ullage.llm.pii_candidates import BASE_KINDS
from ullage.llm.pii_examples import generate_synthetic_examples
from ullage.llm.quality_classifier import fit_quality_classifier
from ullage.llm.quality_rules import fit_log_ratios, score_quality
from ullage.llm.sharding import assign_shards
from ullage.llm.text_joins import join_to_texts
from ullage.llm.warc import WarcArchive
from ullage.sources.workspace import new_temp_path

SHARDS = 40


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on two of three folds."""
    docs = load(spark, data_dir, "documents")
    held_out = assign_fold(3) == 1
    labels = load(spark, data_dir, "labels").where(~held_out)
    labels = labels.select(DOC_ID, F.col("quality").alias("label"))
    classifier = fit_quality_classifier(join_to_texts(docs, labels, [DOC_ID], "inner"))
    scored = classifier.score(docs, keep=[DOC_ID])
    return scored.select(DOC_ID, held_out.alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to a WARC archive, with duplicates as revisits, and read them back by index."""
    archive = WarcArchive(spark, new_temp_path(spark, "archive"))
    archive.write(load(spark, data_dir, "pages"))
    return archive.read(archive.index()).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
grouped AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM grouped
"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards of roughly equal byte size."""
    docs = load(spark, data_dir, "documents")
    docs = docs.withColumn("text_crc32", F.crc32(F.ifnull(TEXT, F.lit(""))))
    return assign_shards(docs, SHARDS, keep=[DOC_ID, "text_crc32"]).select(
        DOC_ID,
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the language labels of four of five folds."""
    docs = load(spark, data_dir, "documents")
    held_out = assign_fold(5) == 0
    predictions = fit_language_identifier(docs.where(~held_out)).predict(
        docs, keep=[DOC_ID]
    )
    return predictions.select(DOC_ID, held_out.alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    return find_near_duplicate_groups(load(spark, data_dir, "documents"))


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 80 * (x.n_shingles + y.n_shingles - shared)
),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n_shingles, min(one) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap a benchmark item and report where the overlap occurs."""
    docs, benchmark = (
        load(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark, keep=[DOC_ID])


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same total size with a more balanced source distribution."""
    return mix_sources(load(spark, data_dir, "documents"), keep=[DOC_ID, "source"])


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's loss under a target model minus its loss under a full-corpus model.

    The target model is fitted on the documents labelled good.
    """
    positive_labels = (
        load(spark, data_dir, "labels")
        .where("quality = 1")
        .select(DOC_ID, "quality")
        .distinct()
    )
    docs = join_to_texts(load(spark, data_dir, "documents"), positive_labels, [DOC_ID])
    return cross_entropy_difference(docs, F.col("quality") == 1)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document, with counts and a digest of the validated spans."""
    docs = load(spark, data_dir, "documents")
    detections = fit_pii_detector(generate_synthetic_examples(docs)).detect(
        docs, keep=[DOC_ID]
    )
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return detections.select(
        DOC_ID,
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and pass/fail flags, with documents labelled good as trusted text."""
    docs = load(spark, data_dir, "documents")
    log_ratios = fit_log_ratios(
        select_trusted_texts(docs, load(spark, data_dir, "labels")), docs
    )
    return score_quality(docs, log_ratios, keep=[DOC_ID])
