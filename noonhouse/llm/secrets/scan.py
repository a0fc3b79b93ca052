"""Scan for secrets with fixed regex patterns and a character CNN that scores other candidates."""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce

from noonhouse.llm.arrays import sizes_to_offsets
from noonhouse.llm.batches import apply_text_udf
from noonhouse.llm.corpus import bounded_sample, sanitize_text
from noonhouse.llm.learning.calibration import (
    Calibration,
    calibrate,
    threshold_for_recall,
)
from noonhouse.llm.learning.layers import Adam, sigmoid
from noonhouse.llm.secrets.candidates import (
    KINDS,
    Span,
    find_certain_spans,
    find_candidate_spans,
)
from noonhouse.llm.secrets.network import (
    CharacterNetwork,
    encode_windows,
    extract_windows,
)

_TRAINING_STEPS = 900
_TRAINING_BATCH_SIZE = 32
_INFERENCE_BATCH_SIZE = 256


@dataclass(frozen=True)
class SecretModel:
    """A secret classifier with its score calibration and probability threshold."""

    network: CharacterNetwork
    calibration: Calibration
    threshold: float

    def scan(self, texts: list[str]) -> list[list[Span]]:
        """Return the secret spans in each text, sorted by start offset and kind."""
        candidates = [
            (row, *span)
            for row, text in enumerate(texts)
            for span in find_candidate_spans(text)
        ]
        candidate_windows = [
            extract_windows(texts[row], start, end) for row, start, end in candidates
        ]
        spans_by_row = [find_certain_spans(text) for text in texts]
        for (row, start, end), probability in zip(
            candidates, self.calibration(_scores(self.network, candidate_windows))
        ):
            if probability >= self.threshold:
                spans_by_row[row].append(
                    Span("learned", start, end, float(probability))
                )
        return [_drop_covered_spans(spans) for spans in spans_by_row]


def train_secret_model(
    labelled_df: DataFrame,
    recall: float = 0.97,
    max_texts: int = 20_000,
    max_bytes: int = 8 << 20,
    seed: int = 0,
) -> SecretModel:
    """Train on ``text`` and labelled ``spans``, capped at ``max_texts`` rows and ``max_bytes``.

    A candidate is positive if its intersection over union with a labelled span exceeds 0.6. A
    quarter of the texts is held out to calibrate scores and pick a threshold that reaches
    ``recall`` on their positive candidates. With no positives, the model rejects every candidate.
    """
    rows = labelled_df.select(sanitize_text().alias("text"), "spans")
    rows = bounded_sample(rows, "text", max_texts, max_bytes)
    rng = np.random.default_rng(seed)
    network = CharacterNetwork(rng)
    candidate_windows, labels = _build_training_examples(rows[len(rows) // 4 :])
    if not labels.any():
        return SecretModel(network, Calibration(0.0, 0.0), 1.0)
    codes = encode_windows(
        [window for candidate in candidate_windows for window in candidate]
    )
    labels = np.repeat(labels, list(map(len, candidate_windows)))
    optimiser = Adam(network.layers, 0.01, _TRAINING_STEPS)
    for batch in rng.integers(
        len(labels), size=(_TRAINING_STEPS, _TRAINING_BATCH_SIZE)
    ):
        scores, backward = network(codes[:, batch])
        backward((sigmoid(scores) - labels[batch]) / _TRAINING_BATCH_SIZE)
        optimiser.step()

    candidate_windows, labels = _build_training_examples(rows[: len(rows) // 4] or rows)
    scores = _scores(network, candidate_windows)
    calibration = calibrate(scores, labels)
    return SecretModel(
        network, calibration, threshold_for_recall(calibration(scores), labels, recall)
    )


def scan_secrets(docs_df: DataFrame, model: SecretModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (kind, start, end, probability) without a shuffle.

    Assignment spans include the key name. Fixed-pattern spans are always kept; a span accepted by
    the network is dropped only if another span contains it. Texts and candidates are never
    truncated, and null or empty texts have no spans. Ids may be null or duplicated, extra columns
    are ignored, and empty input produces empty output.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        field_types = (pa.string(), pa.int32(), pa.int32(), pa.float64())
        return pa.array(
            model.scan(texts.to_pylist()),
            pa.list_(pa.struct(zip(Span._fields, field_types))),
        )

    spans_schema = (
        "array<struct<kind: string, start: int, end: int, probability: double>>"
    )
    return docs_df.select(
        "doc_id",
        apply_text_udf(scan_batch, sanitize_text(), spans_schema).alias("spans"),
    )


def redact_secrets(
    docs_df: DataFrame, model: SecretModel, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace the spans that ``scan_secrets`` detects in ``text`` with ``placeholder``.

    All rows and columns are preserved. Overlapping spans share one placeholder. Texts without
    spans, including nulls, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        text_list = texts.to_pylist()
        texts_with_spans = zip(text_list, model.scan(text_list))
        redacted = [
            _mask_spans(text, spans, placeholder) if spans else None
            for text, spans in texts_with_spans
        ]
        return pa.array(redacted, pa.string())

    return docs_df.withColumn(
        "text",
        coalesce(apply_text_udf(redact_batch, sanitize_text(), "string"), "text"),
    )


def _mask_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], placeholder]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _build_training_examples(rows: list[Row]) -> tuple[list[list[str]], np.ndarray]:
    candidate_windows, labels = [], []
    for text, spans in rows:
        for start, end in find_candidate_spans(text):
            candidate_windows.append(extract_windows(text, start, end))
            labels.append(
                any(_overlap_ratio(start, end, span) > 0.6 for span in spans or ())
            )
    return candidate_windows, np.array(labels, bool)


def _overlap_ratio(start: int, end: int, span: Row) -> float:
    intersection = min(end, span.end) - max(start, span.start)
    return intersection / (max(end, span.end) - min(start, span.start))


def _scores(
    network: CharacterNetwork, candidate_windows: list[list[str]]
) -> np.ndarray:
    """Return the maximum window score for each candidate."""
    if not candidate_windows:
        return np.zeros(0)
    windows = [window for candidate in candidate_windows for window in candidate]
    batch_starts = range(0, len(windows), _INFERENCE_BATCH_SIZE)
    scores = [
        network(encode_windows(windows[start : start + _INFERENCE_BATCH_SIZE]))[0]
        for start in batch_starts
    ]
    return np.maximum.reduceat(
        np.concatenate(scores), sizes_to_offsets(list(map(len, candidate_windows)))[:-1]
    )


def _drop_covered_spans(spans: list[Span]) -> list[Span]:
    spans = sorted(
        spans, key=lambda span: (span.start, -span.end, KINDS.index(span.kind))
    )
    prev_max_ends = accumulate((span.end for span in spans), max, initial=0)
    filtered_spans = [
        span
        for span, end in zip(spans, prev_max_ends)
        if span.kind != "learned" or span.end > end
    ]
    return sorted(filtered_spans, key=lambda span: (span.start, KINDS.index(span.kind)))
