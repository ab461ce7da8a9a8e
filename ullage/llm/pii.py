"""Detect and redact PII with high-recall regexes and boosted trees, using only Spark SQL.

Recognizers produce candidate spans, which may overlap. Base spans, those that pass a validator, are
always accepted. The rest are scored by trees on format and context features, and accepted if their
calibrated probability reaches the threshold for their kind. The trees are fitted on a bounded
sample and compiled into the query plan, so scanning the corpus needs no shuffle or Python worker.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ullage.llm.boosting import (
    BoostingParams,
    Tree,
    logistic,
    fit_platt_scaling,
    find_threshold_for_precision,
)
from ullage.llm.columns import (
    TEXT,
    pack_passthrough,
    array_literal,
    unpack_passthrough,
    valid_utf8_text,
)
from ullage.llm.pii_candidates import KINDS, find_candidate_spans, let, prefix_scan


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees with Platt scaling parameters and a probability threshold per PII kind."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def detect(self, docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Add the PII ``spans`` found in the full ``text``, and the ``redacted`` text.

        Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``base``
        flag and a ``probability``. Spans are ordered by kind and start. A model-predicted span is
        dropped if another span contains it; for equal ranges, the more probable one is kept. In
        the redacted text, overlapping spans are replaced by a single tag such as ``[EMAIL]``.

        Null and empty texts have no spans and are unchanged. Rows are processed independently, so
        duplicate rows and null ids are preserved. The columns in ``keep`` (default: all) are
        passed through unless their names collide with the two output columns.
        """
        trees_sql = ", ".join(tree.sql("each.features") for tree in self.trees)
        margins_sql = f"transform(proposed, each -> aggregate(array({trees_sql}), 0D, (a, b) -> a + b))"
        detections = (
            docs.select(pack_passthrough(docs, keep), valid_utf8_text())
            .withColumn("proposed", find_candidate_spans(F.col(TEXT)))
            .withColumn("chosen", self._chosen(F.col("proposed"), F.expr(margins_sql)))
            .withColumn("covered", prefix_scan(F.col("chosen.end"), F.greatest))
            .withColumn("spans", _reported_spans(F.col("chosen"), F.col("covered")))
            .withColumn(
                "redacted", _redact_text(F.col(TEXT), F.col("chosen"), F.col("covered"))
            )
        )
        return unpack_passthrough(detections, ["spans", "redacted"])

    def _chosen(self, candidates: Column, margins: Column) -> Column:
        """Return accepted spans sorted by start, then longest, base and most probable first."""
        thresholds = array_literal([self.thresholds[kind] for kind in KINDS], "double")

        def score_span(span: Column, margin: Column) -> Column:
            non_pii_probability = 1 / (1 + F.exp(self.slope * margin + self.intercept))
            return F.struct(
                span["start"].alias("start"),
                (-span["end"]).alias("narrowness"),
                (~span["base"]).alias("added"),
                F.when(span["base"], 0.0).otherwise(non_pii_probability).alias("doubt"),
                span["kind"].alias("kind"),
                span["end"].alias("end"),
            )

        def is_accepted(span: Column) -> Column:
            return ~span["added"] | (1 - span["doubt"] >= thresholds[span["kind"]])

        return F.sort_array(
            F.filter(F.zip_with(candidates, margins, score_span), is_accepted)
        )


def fit_pii_detector(
    examples: DataFrame,
    precision: float = 0.98,
    max_patterns: int = 200_000,
    boosting: BoostingParams = BoostingParams(),
) -> PiiDetector:
    """Fit a detector on ``text`` and labelled ``spans`` (``kind``, ``start`` and ``end``).

    A candidate is positive if it has the same kind as a labelled span and their intersection over
    union is at least 0.9. Two thirds of the texts are used to train the trees. The rest are held
    out for calibration and to set each kind's threshold so that its non-base spans reach
    ``precision``. Candidates with identical features are aggregated, and the ``max_patterns`` most
    frequent form the sample. For a kind with no examples, only base spans are detected.
    """

    def matches_label(label: Column) -> Column:
        intersection = F.least("end", label["end"]) - F.greatest(
            "start", label["start"]
        )
        union = F.greatest("end", label["end"]) - F.least("start", label["start"])
        return (label["kind"] == _kind_name(F.col("kind"))) & (
            10 * intersection >= 9 * union
        )

    patterns = (
        examples.select(valid_utf8_text(), "spans")
        .select(
            (F.crc32(TEXT) % 3 == 0).alias("held"),
            "spans",
            F.inline(find_candidate_spans(F.col(TEXT))),
        )
        .groupBy("held", "base", "kind", "features")
        .agg(
            F.count_if(F.exists("spans", matches_label)).alias("positives"),
            F.count("*").alias("rows"),
        )
        .orderBy(F.desc("rows"), "features", "held")
        .take(max_patterns)
    )
    is_holdout, is_base, kind, features, positives, totals = (
        np.array([row[column] for row in patterns], int) for column in range(6)
    )
    train_mask = is_holdout == 0
    trees = boosting.fit(
        features[train_mask], positives[train_mask], totals[train_mask]
    )
    margin = sum(tree.predict(features) for tree in trees)

    calib_mask = ~train_mask & (is_base == 0)
    slope, intercept = fit_platt_scaling(
        margin[calib_mask], positives[calib_mask], totals[calib_mask]
    )
    probability = logistic(slope * margin + intercept)
    thresholds = {}
    for kind_index, name in enumerate(KINDS):
        mask = calib_mask & (kind == kind_index)
        thresholds[name] = find_threshold_for_precision(
            precision, probability[mask], positives[mask], totals[mask]
        )
    return PiiDetector(trees, slope, intercept, thresholds)


def _kind_name(kind: Column) -> Column:
    return array_literal(KINDS, "string")[kind]


def _previous_covered_end(covered_ends: Column, index: Column) -> Column:
    return F.zeroifnull(F.get(covered_ends, index - 1))


def _reported_spans(spans: Column, covered_ends: Column) -> Column:
    """Build the output spans. ``covered_ends`` is the running maximum of the span end offsets."""
    retained = F.filter(
        spans,
        lambda s, i: ~s["added"] | (s["end"] > _previous_covered_end(covered_ends, i)),
    )
    fields = ("kind", "start", "end", "added", "doubt")
    sorted_spans = F.sort_array(
        F.transform(retained, lambda s: F.struct(*(s[f].alias(f) for f in fields)))
    )
    return F.transform(
        sorted_spans,
        lambda span: F.struct(
            _kind_name(span["kind"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            (~span["added"]).alias("base"),
            (1 - span["doubt"]).alias("probability"),
        ),
    )


def _redact_text(text: Column, spans: Column, covered_ends: Column) -> Column:
    """Replace spans with tags for their PII kind.

    UTF-32 allows slicing directly by offset; in UTF-8 each slice would need a scan from the start.
    """

    def replace_spans(encoded: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.decode(
                F.substring(encoded, 4 * start + 1, 4 * (end - start)), "UTF-32"
            )

        def redact_segment(span: Column, index: Column) -> Column:
            prev_end = _previous_covered_end(covered_ends, index)
            tag = F.upper(_kind_name(span["kind"]))
            segment = F.concat(
                slice_text(prev_end, span["start"]), F.lit("["), tag, F.lit("]")
            )
            return F.when(span["start"] >= prev_end, segment)

        suffix = slice_text(F.element_at(covered_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    return F.when(
        F.size(spans) > 0, let(F.encode(text, "UTF-32"), replace_spans)
    ).otherwise(text)
