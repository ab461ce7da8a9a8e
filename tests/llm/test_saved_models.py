"""Tests that a reloaded model's streaming output matches the original model's batch output."""

import pytest
from pyspark.sql import functions as F

from tests.frames import collect_sorted_rows
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    generate_low_quality_text,
    generate_text,
)
from ullage.llm.language_id import LanguageIdentifier, fit_language_identifier
from ullage.llm.pii import PiiDetector, fit_pii_detector
from ullage.llm.pii_examples import generate_synthetic_examples
from ullage.llm.quality_classifier import QualityClassifier, fit_quality_classifier
from ullage.llm.quality_rules import fit_log_ratios, score_quality
from ullage.llm.saved_models import load_model, save_model

pytestmark = pytest.mark.side_by_side

ROWS = [
    *(
        (n, generate_text(n, 60, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ),
    *((n, generate_low_quality_text(n, 60)) for n in range(100, 110)),
    # The email address and phone number are synthetic test data.
    (200, "write to someone@example.com or call (212) 555-0147"),
    (201, None),
]

MODELS = {
    "languages": (fit_language_identifier, LanguageIdentifier.predict),
    "quality": (
        lambda docs: fit_quality_classifier(
            docs.withColumn("label", F.expr("int(doc_id < 100)"))
        ),
        QualityClassifier.score,
    ),
    "rules": (
        lambda docs: fit_log_ratios(docs.where("doc_id < 100"), docs),
        lambda log_ratios, docs: score_quality(docs, log_ratios),
    ),
    "pii": (
        lambda docs: fit_pii_detector(generate_synthetic_examples(docs, 3000)),
        PiiDetector.detect,
    ),
}


@pytest.mark.parametrize("name", MODELS)
def test_loaded_model_streaming_output_matches_batch(spark, tmp_path, name):
    (fit, transform), docs = MODELS[name], create_documents_df(spark, ROWS)
    model = fit(docs)
    save_model(spark, model, f"{tmp_path}/models", name)
    with pytest.raises(FileExistsError):
        save_model(spark, model, f"{tmp_path}/models", name)

    docs.write.parquet(f"{tmp_path}/arrived")
    stream_df = spark.readStream.schema(docs.schema).parquet(f"{tmp_path}/arrived")
    scored_df = transform(load_model(spark, f"{tmp_path}/models", name), stream_df)
    writer = scored_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/scored", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/scored")
    ) == collect_sorted_rows(transform(model, docs))
