"""Detect and redact PII by scoring regex candidates with boosted trees and applying thresholds.

The trees are compiled into the same SQL expression as the patterns, so detection and redaction are
plain projections that need no shuffle and run no Python on the executors.

Texts are processed in full, and offsets are in code points. Null or empty text has no spans. Rows
are processed independently, so ids may be null or duplicated. Empty input produces empty output.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from noonhouse.llm.expressions import array_of, bind_variables, literal, prefix_scan
from noonhouse.llm.learning.boosting import BoostedTrees, fit_boosted_trees
from noonhouse.llm.learning.calibration import (
    Calibration,
    calibrate,
    threshold_for_precision,
)
from noonhouse.llm.privacy.candidates import (
    CERTAIN_PATTERNS,
    KINDS,
    CANDIDATE_PATTERNS,
    extract_spans_sql,
    feature_array,
    bind_text,
)


@dataclass(frozen=True)
class SpanModel:
    """Span classifier: boosted trees, margin calibration and a probability threshold per kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: list[float]

    def probability(self) -> str:
        """Return SQL for the calibrated probability that ``span`` is PII."""
        margin_sql = bind_variables(
            self.trees.sql("features"), features=feature_array()
        )
        logit_sql = f"{self.calibration.slope!r}D * {margin_sql} + {self.calibration.intercept!r}D"
        return f"1 / (1 + exp(-({logit_sql})))"


def train_span_model(
    labelled_docs: DataFrame, precision: float = 0.98, max_candidates: int = 100_000
) -> SpanModel:
    """Train a span classifier on ``text`` and its ground-truth ``spans`` (kind, start, end).

    A candidate is positive if it lies within a labelled span of the same kind and covers more than
    70% of it. At most ``max_candidates`` are collected to the driver, sampled by text hash.
    Candidates from a third of the texts are held out for calibration and for choosing the per-kind
    thresholds that achieve ``precision``. With no positive candidates, the model accepts nothing.
    """
    kind_sql = f"{array_of(map(literal, KINDS))}[span.kind]"
    label_sql = (
        f"exists(spans, known -> known.kind = {kind_sql} AND known.start <= span.start"
        " AND known.end >= span.end AND span.end - span.start > 0.7 * (known.end - known.start))"
    )
    example_sql = f"struct(span.kind, coalesce({label_sql}, false), {feature_array()})"
    examples_sql = bind_text(
        f"transform({extract_spans_sql(CANDIDATE_PATTERNS)}, span -> {example_sql})"
    )
    candidates = labelled_docs.selectExpr(
        "xxhash64(text) AS rank",
        f"inline_outer({examples_sql}) AS (kind, label, features)",
    ).dropna()
    rows = candidates.orderBy(candidates.columns).limit(max_candidates).collect()
    if not any(row.label for row in rows):
        return SpanModel(BoostedTrees([0.0]), Calibration(), [1.0] * len(KINDS))
    text_hashes, kinds, labels, features = map(np.array, zip(*rows))
    held_out = text_hashes % 3 == 0
    trees = fit_boosted_trees(features[~held_out], labels[~held_out])
    margins, kinds, labels = (
        trees.margins(features[held_out]),
        kinds[held_out],
        labels[held_out],
    )
    calibration = calibrate(margins, labels)
    thresholds = [
        threshold_for_precision(
            calibration(margins[kinds == kind_id]), labels[kinds == kind_id], precision
        )
        for kind_id in range(len(KINDS))
    ]
    return SpanModel(trees, calibration, thresholds)


def detect_pii_spans(model: SpanModel) -> Column:
    """Return the PII spans in ``text``, sorted by kind and start offset.

    Each span has ``kind``, ``start``, ``end``, ``certain`` and ``probability``. Rule-based
    (``certain``) spans are always kept. A span accepted by the model is dropped only if another
    span contains it. For identical ranges, the higher probability wins, then the earlier kind.
    """
    to_sortable_struct = "span -> struct(span.kind, span.start, span.end, span.certain, span.probability)"
    to_output_struct = (
        f"span -> named_struct('kind', {array_of(map(literal, KINDS))}[span.kind],"
        " 'start', span.start, 'end', span.end,"
        " 'certain', span.certain, 'probability', span.probability)"
    )
    return expr(
        bind_text(
            f"transform(sort_array(transform({_select_spans_sql(model)}, {to_sortable_struct})), {to_output_struct})"
        )
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from ``detect_pii_spans``. Other columns are ignored."""
    return docs.select("doc_id", detect_pii_spans(model).alias("spans"))


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans share the first span's placeholder. Text
    without spans, including null, is left unchanged.
    """
    placeholders_sql = array_of(literal(f"[{kind.upper()}]") for kind in KINDS)
    prev_end_sql = "coalesce(get(reached, at - 1), 0)"
    segment_sql = f"if(span.start < {prev_end_sql}, '', {_substring_sql(prev_end_sql, 'span.start')} || {placeholders_sql}[span.kind])"
    redacted_sql = bind_variables(
        f"array_join(transform(chosen, (span, at) -> {segment_sql}), '')"
        f" || {_substring_sql('element_at(reached, -1)', 'length(content)')}",
        reached=prefix_scan("greatest", "chosen.end"),
        wide="encode(content, 'UTF-32')",
    )
    text_sql = bind_text(
        bind_variables(
            f"if(size(chosen) = 0, text, {redacted_sql})",
            chosen=_select_spans_sql(model),
        )
    )
    return docs.withColumn("text", expr(text_sql))


def _substring_sql(start: str, end: str) -> str:
    """Return SQL that slices the UTF-32 text ``wide``, whose fixed width avoids an offset scan."""
    byte_order_mark = "X'0000FEFF'"
    slice_sql = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
    return f"decode(concat({byte_order_mark}, {slice_sql}), 'UTF-32')"


def _select_spans_sql(model: SpanModel) -> str:
    """Return SQL for the rule-based and model-accepted spans, sorted by start, longest first."""

    def add_sort_keys(spans_sql: str, is_certain: bool, probability_sql: str) -> str:
        struct_sql = (
            f"named_struct('start', span.start, 'shortness', -span.end, 'learned', {not is_certain},"
            f" 'doubt', 1 - chance, 'kind', span.kind, 'end', span.end, 'certain', {is_certain},"
            " 'probability', chance)"
        )
        return f"transform({spans_sql}, span -> {bind_variables(struct_sql, chance=probability_sql)})"

    thresholds_sql = array_of(f"{threshold!r}D" for threshold in model.thresholds)
    scored_sql = add_sort_keys(
        extract_spans_sql(CANDIDATE_PATTERNS), False, model.probability()
    )
    accepted_sql = (
        f"filter({scored_sql}, span -> span.probability >= {thresholds_sql}[span.kind])"
    )
    return bind_variables(
        "filter(spans, (span, at) -> span.certain OR span.end > coalesce(get(reached, at - 1), 0))",
        spans=f"sort_array(concat({add_sort_keys(extract_spans_sql(CERTAIN_PATTERNS), True, '1D')}, {accepted_sql}))",
        reached=prefix_scan("greatest", "spans.end"),
    )
