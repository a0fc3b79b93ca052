"""Tests for the suffix-tree language model: token counts, normalisation and context pruning."""

import re
from collections import Counter
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from noonhouse.llm.language.scoring import (
    score_documents,
    tokenize_texts,
    train_language_model,
)
from noonhouse.llm.language.tail import compute_tail_scores
from tests.compare import collect_sorted_rows
from tests.costs import collect_task_metrics
from tests.llm.texts import EDGE_CASE_ROWS, documents

# "a x" is always followed by "p" and "b x" by "q"; the other words do not predict the next token.
PHRASES = ["a x p", "b x q", "c", "d", "e", "f"]


def generate_phrase_text(seed: int) -> str:
    return " ".join(Random(seed).choices(PHRASES, k=200))


def tokenize(text: str | None) -> list[str | None]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, [generate_phrase_text(seed) for seed in range(40)])
    )


def get_next_token_probabilities(model, context: str) -> dict[str, float]:
    counts = dict(collect_sorted_rows(model.vocabulary))
    probs, position = {}, len(context.split())
    for word in [*"abxpqcdef", "", "unknown"]:
        hashes, starts = tokenize_texts(pa.array([f"{context} {word}"]))
        unigram_prob = (counts.get(hashes[position], 0) + 1) / (
            model.total + model.distinct + 1
        )
        probs[word] = (
            unigram_prob * 10 ** model.tree.gain_over_root(hashes, starts)[position]
        )
    return probs


def test_longest_retained_context_gives_normalised_distribution(model):
    distributions = {
        context: get_next_token_probabilities(model, context)
        for context in ("", "x", "a x", "c b x", "new", "c", "d c")
    }
    assert [sum(probs.values()) for probs in distributions.values()] == pytest.approx(
        [1] * len(distributions)
    )
    assert distributions["a x"]["p"] > 0.95 and distributions["c b x"]["q"] > 0.95
    assert 0.4 < distributions["x"]["p"] < 0.6 and distributions["a x"]["unknown"] > 0
    assert (
        distributions["new"] == distributions[""]
        and distributions["d c"] == distributions["c"]
    )


def test_held_out_text_beats_unigram_baseline_unless_shuffled(spark, model):
    words = generate_phrase_text(99).split()
    texts = [" ".join(words), " ".join(Random(0).sample(words, len(words)))]
    (*_, base_score, score), (*_, shuffled_base_score, shuffled_score) = (
        collect_sorted_rows(score_documents(documents(spark, texts), model))
    )
    assert (
        shuffled_score < base_score < 0.6 * base_score < score < 0
        and shuffled_base_score == pytest.approx(base_score)
    )


def test_learns_phrase_seen_four_times_among_millions_of_tokens(spark):
    filler_df = spark.range(50).selectExpr("repeat('a ', 100000) AS text")
    phrases_df = documents(spark, ["lone pair"] * 4 + ["too few"] * 3).select("text")
    model = train_language_model(filler_df.union(phrases_df))
    scored_df = score_documents(documents(spark, ["lone pair", "too few"]), model)
    learned_gain, unlearned_gain = (
        score - base_score for *_, base_score, score in collect_sorted_rows(scored_df)
    )
    unigram_probs = (np.array([4, 57]) + 1) / (model.total + model.distinct + 1)
    assert learned_gain == pytest.approx(
        np.log10((4 + 20 * unigram_probs) / (4 + 20) / unigram_probs).sum()
    )
    assert unlearned_gain == 0


@pytest.mark.parametrize("head_rows", [0, 12])
def test_scores_are_independent_of_head_size(spark, model, head_rows):
    train_df = documents(spark, [generate_phrase_text(seed) for seed in range(40)])
    small_head_model = train_language_model(train_df, head_rows=head_rows)
    assert (
        len(small_head_model.tree.keys) <= head_rows
        and small_head_model.tail.count() > model.tail.count()
    )
    docs_df = documents(spark, [generate_phrase_text(99), "a x q new b x", "x", None])
    actual, expected = (
        np.array(collect_sorted_rows(score_documents(docs_df, m)))
        for m in (small_head_model, model)
    )
    assert actual == pytest.approx(expected, rel=1e-9)


def test_scoring_does_not_shuffle_one_row_per_rare_token(cluster):
    words = [f"w{i}" for i in range(2000)]
    model = train_language_model(documents(cluster, [" ".join(words)]), head_rows=0)
    docs_df = documents(
        cluster, [" ".join(Random(seed).sample(words, 1000)) for seed in range(20)]
    )
    scored_rows = []
    task_metrics = collect_task_metrics(
        cluster,
        lambda: scored_rows.extend(
            collect_sorted_rows(score_documents(docs_df, model))
        ),
    )
    assert [row[1:3] for row in scored_rows] == [(1001, 1001)] * 20
    assert 0 < sum(task.shuffled_rows for task in task_metrics) < 1000


@pytest.mark.parametrize(
    ("bucket_rows", "group_keys"), [(1000, 10_000), (7, 10_000), (7, 20)]
)
def test_tail_sums_are_exact_with_many_buckets_and_a_hot_key(
    cluster, bucket_rows, group_keys
):
    terms = {key: (float(key % 3), key / 4, 0.5) for key in range(-20, 20)}
    keys_by_row = {
        row_id: [5] * 9 + Random(row_id).choices(range(-30, 30), k=row_id)
        for row_id in range(40)
    }
    tail_df = cluster.createDataFrame(
        [(key, *values) for key, values in terms.items()],
        "key bigint, log_count double, gain double, escape double",
    )
    rows = [*keys_by_row.items(), (40, []), (41, [99])]
    rows = cluster.createDataFrame(rows, "row bigint, rare array<bigint>")

    def compute_expected_row(row_id: int) -> tuple:
        matched = np.array([terms[key] for key in keys_by_row[row_id] if key in terms])
        return (
            row_id,
            (matched[:, 0] > 0).sum(),
            matched[:, 0].sum(),
            matched[:, 1:].sum(),
        )

    assert collect_sorted_rows(
        compute_tail_scores(rows, tail_df, bucket_rows, group_keys)
    ) == list(map(compute_expected_row, keys_by_row))


def test_base_scores_match_reference_on_edge_cases(cluster):
    train_rows = EDGE_CASE_ROWS[:-1]
    rows = [*EDGE_CASE_ROWS, (10, "BA Ör unseen\x0bba")]
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    model = train_language_model(documents(cluster, train_rows), max_context=1)
    assert (model.total, model.distinct) == (counts.total(), len(counts))

    def compute_expected_row(doc_id: int | None, text: str | None) -> tuple:
        token_counts = np.array([counts[token] for token in tokenize(text)])
        base_score = np.log10(token_counts + 1).sum() - len(token_counts) * log10(
            counts.total() + len(counts) + 1
        )
        return doc_id, len(token_counts), (token_counts > 0).sum(), round(base_score, 5)

    scored_rows = collect_sorted_rows(score_documents(documents(cluster, rows), model))
    assert Counter((*row[:3], round(row[3], 5)) for row in scored_rows) == Counter(
        compute_expected_row(*row) for row in rows
    )


def test_handles_empty_input(spark, model):
    untrained_model = train_language_model(documents(spark, []))
    assert collect_sorted_rows(
        score_documents(documents(spark, ["a b"]), untrained_model)
    ) == [(0, 3, 0, 0, 0)]
    assert score_documents(documents(spark, []), model).isEmpty()
