"""Train the toxicity network from document-level labels.

Labels do not locate the toxic span, so the network trains on each text's top-scoring window, ranked
first by lexicon evidence and then by the network's own scores. Feature counting and window
selection run on the executors; only the selected windows are collected.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length, pmod, xxhash64

from noonhouse.llm.batches import map_text_slices
from noonhouse.llm.corpus import sanitize_text
from noonhouse.llm.learning.calibration import Calibration, calibrate
from noonhouse.llm.learning.layers import Adam
from noonhouse.llm.toxicity.network import (
    CLEAN,
    TOXIC,
    Lexicon,
    WindowNetwork,
    marker_log_odds,
)
from noonhouse.llm.toxicity.reading import TokenizedBatch, read_texts
from noonhouse.llm.toxicity.scoring import ToxicityModel
from noonhouse.llm.words import plain_words
from noonhouse.sources.scratch import checkpointed

# A feature enters the lexicon if it meets either the document frequency or marker log-odds minimum.
_MIN_TEXTS = 20
_MIN_LOG_ODDS = math.log(1 / 9)
_EPOCHS = 2
_STEPS_PER_EPOCH = 120
_BATCH_WINDOWS = 32
_SKETCH_GRAMS = 16
_SAMPLE_PARTITIONS = 12


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic: int = 2000,
    max_clean: int = 4000,
    max_window_bytes: int = 4096,
    max_features: int = 500_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 1 or 0.

    Up to ``max_toxic`` toxic and ``max_clean`` clean texts are sampled by hash. Each contributes
    one training window, unless it exceeds ``max_window_bytes``. The lexicon is capped at the
    ``max_features`` most frequent features. Scores are calibrated to the class proportions across
    all labels, so they are comparable whether or not a class was downsampled.

    Null labels are ignored, and conflicting labels resolve to toxic. If either class has no
    training windows, every score is the smoothed fraction of toxic texts.
    """
    valid_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    label_counts = Counter(dict(valid_labels.groupBy("toxic").count().collect()))
    sampling_rates = [
        min(1, (limit + 1) / (label_counts[label] + 1))
        for label, limit in ((TOXIC, max_toxic), (CLEAN, max_clean))
    ]
    sample, class_counts = _limit_near_duplicates(
        _sample_labelled_docs(docs, valid_labels, max_toxic, max_clean)
    )
    toxic_fraction = (class_counts[TOXIC] + 1) / (class_counts.total() + 2)
    rng = np.random.default_rng(seed)
    network = WindowNetwork(_build_lexicon(sample, toxic_fraction, max_features), rng)
    optimizer = Adam(network.layers, 0.03, _EPOCHS * _STEPS_PER_EPOCH)
    for score_fn in [
        network.lexicon.window_evidence,
        *[network.window_scores] * (_EPOCHS - 1),
    ]:
        windows = _select_top_scoring_windows(sample, score_fn, max_window_bytes)
        if not all(map(len, windows)):
            prior = Calibration(0.0, math.log(toxic_fraction / (1 - toxic_fraction)))
            return ToxicityModel(network, prior.before_sampling(*sampling_rates))
        for _ in range(_STEPS_PER_EPOCH):
            batches = (
                texts.take(rng.integers(len(texts), size=_BATCH_WINDOWS))
                for texts in windows
            )
            network.learn(*map(read_texts, batches), rng)
            optimizer.step()
    scored = _map_by_class(
        sample, lambda *args: [network.text_scores(*args)], "score double"
    ).toArrow()
    calibration = calibrate(
        scored["score"].to_numpy(), scored["toxic"].to_numpy() == TOXIC
    )
    return ToxicityModel(network, calibration.before_sampling(*sampling_rates))


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_toxic: int, max_clean: int
) -> DataFrame:
    """Sample (``text``, ``toxic``, ``rank``) rows with deterministic partitioning and order."""
    toxic, clean = (
        labels.where(col("toxic") == label).orderBy(xxhash64("doc_id")).limit(limit)
        for label, limit in ((TOXIC, max_toxic), (CLEAN, max_clean))
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    labelled = texts.join(broadcast(toxic.union(clean)), "doc_id")
    # Deduplicate by id so the sample stays within the limits.
    deduped = labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    ranked = deduped.select("text", "toxic", xxhash64("doc_id").alias("rank"))
    partition_id = pmod("rank", _SAMPLE_PARTITIONS).cast("int")
    return checkpointed(
        ranked.repartitionById(_SAMPLE_PARTITIONS, partition_id).sortWithinPartitions(
            "rank"
        )
    )


def _limit_near_duplicates(sample: DataFrame) -> tuple[DataFrame, Counter]:
    """Keep at most two texts per near-duplicate group; return the sample and its class counts.

    Otherwise every word of a repeated text would look predictive. A text is a near-duplicate if
    most hashes in its bottom-k trigram sketch also appear in other texts' sketches.
    """

    def compute_sketches(batch: pa.RecordBatch) -> list:
        trigrams = (
            plain_words(batch["text"][i : i + 1]).grams(3) for i in range(len(batch))
        )
        return [
            batch["rank"],
            batch["toxic"],
            [np.unique(hashes)[:_SKETCH_GRAMS] for hashes in trigrams],
        ]

    sketches = map_text_slices(
        sample, compute_sketches, "rank bigint, toxic int, sketch array<bigint>"
    )
    duplicate_ranks = []
    class_counts = Counter()
    gram_counts = {CLEAN: Counter(), TOXIC: Counter()}
    for rank, label, sketch in sorted(sketches.collect()):
        if 2 * sum(gram_counts[label][gram] >= 2 for gram in sketch) > len(sketch):
            duplicate_ranks.append(rank)
        else:
            class_counts[label] += 1
        gram_counts[label].update(sketch)
    return sample.where(~col("rank").isin(duplicate_ranks)), class_counts


def _map_by_class(
    sample: DataFrame,
    map_fn: Callable[[TokenizedBatch, int], Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to the texts of each class and return its columns plus the class label."""

    def process_batch(batch: pa.RecordBatch) -> list:
        results = []
        for label in batch["toxic"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["toxic"], label))
            columns = map_fn(read_texts(texts), label)
            results.append([*columns, np.full(len(columns[0]), label)])
        return list(map(np.concatenate, zip(*results)))

    return map_text_slices(sample, process_batch, f"{schema}, toxic int")


def _build_lexicon(
    sample: DataFrame, toxic_fraction: float, max_features: int
) -> Lexicon:
    doc_freqs = (
        _map_by_class(
            sample,
            lambda batch, _: batch.texts_per_feature(),
            "feature bigint, texts int",
        )
        .groupBy("feature")
        .agg(
            expr("sum(texts * (1 - toxic)) AS clean"),
            expr("sum(texts * toxic) AS toxic"),
        )
    )
    clean, toxic = col("clean"), col("toxic")
    is_eligible = (clean + toxic >= _MIN_TEXTS) | (
        marker_log_odds(clean, toxic, toxic_fraction) >= _MIN_LOG_ODDS
    )
    vocab = (
        doc_freqs.where(is_eligible)
        .orderBy(-(clean + toxic), "feature")
        .limit(max_features)
    )
    return Lexicon(
        *(column.to_numpy() for column in vocab.toArrow().columns), toxic_fraction
    )


def _select_top_scoring_windows(
    sample: DataFrame,
    score_fn: Callable[[TokenizedBatch, int], np.ndarray],
    max_bytes: int,
) -> list[pa.Array]:
    """Collect each text's highest-scoring window into separate clean and toxic arrays."""
    top_windows = _map_by_class(
        sample,
        lambda batch, label: [batch.best_windows(score_fn(batch, label))],
        "text string",
    )
    rows = top_windows.where(octet_length("text") <= max_bytes).collect()
    return [
        pa.array(row.text for row in rows if row.toxic == label)
        for label in (CLEAN, TOXIC)
    ]
