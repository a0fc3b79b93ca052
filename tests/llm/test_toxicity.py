"""Tests for toxicity scoring on held-out documents. All text, including insults, is synthetic."""

from random import Random

import pyarrow as pa
import pytest

from noonhouse.llm.toxicity.reading import WINDOW_STRIDE, WINDOW_WORDS, read_texts
from noonhouse.llm.toxicity.scoring import THRESHOLD, drop_toxic, score_toxicity
from noonhouse.llm.toxicity.training import train_toxicity_model
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed: int, endings: list[str]) -> str:
    rng = Random(seed)
    words = generate_text(seed, rng.randint(10, 200)).split()
    for _ in range(rng.randint(1, 4)):
        words.insert(rng.randrange(len(words)), "grumb" + rng.choice(endings))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            generate_toxic_text(n, SYLLABLES[:9])
            if n % 6 == 0
            else generate_text(n, n % 200)
        )
        for n in range(360)
    ]
    labels = [(n, int(n % 6 == 0)) for n in range(360)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity_model(
        documents(spark, [*texts, None]), make_df(spark, LABEL_SCHEMA, labels)
    )


@pytest.mark.parametrize("count", [0, 1, WINDOW_WORDS, WINDOW_WORDS + 1, 500])
def test_windows_overlap_and_cover_every_word(count):
    windows = read_texts(pa.array([" ".join(map(str, range(count)))])).windows().T
    assert set(windows.ravel()) - {-1} == set(range(count)) and len(windows) >= 1
    assert (
        windows[:-1, WINDOW_STRIDE:] == windows[1:, : WINDOW_WORDS - WINDOW_STRIDE]
    ).all()


@pytest.mark.parametrize(
    "endings", [SYLLABLES[:9], SYLLABLES[9:]], ids=["seen", "unseen"]
)
def test_held_out_toxic_texts_score_above_all_clean_texts(model, endings):
    toxic_scores = model(
        pa.array([generate_toxic_text(seed, endings) for seed in range(1000, 1060)])
    ).to_numpy()
    clean_scores = model(
        pa.array([generate_text(seed, seed % 400) for seed in range(2000, 2300)])
    ).to_numpy()
    assert clean_scores.max() < min(toxic_scores.min(), THRESHOLD)
    assert (toxic_scores >= THRESHOLD).mean() >= 0.9


def test_benign_words_from_duplicated_toxic_text_are_not_flagged(spark):
    shared_text = generate_text(5000, 150)
    toxic_texts = [generate_toxic_text(seed, SYLLABLES) for seed in range(60)]
    toxic_texts += [f"{shared_text} grumbba {i}" for i in range(100)]
    docs_df = documents(
        spark, toxic_texts + [generate_text(seed, 100) for seed in range(100, 400)]
    )
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(n, int(n < len(toxic_texts))) for n in range(docs_df.count())],
    )
    model = train_toxicity_model(docs_df, labels_df)
    clean_score, toxic_score = model(
        pa.array([shared_text, f"{shared_text} grumbba"])
    ).to_pylist()
    assert clean_score < THRESHOLD <= toxic_score


def test_uninformative_text_score_matches_class_prior_before_sampling(spark):
    docs_df = documents(spark, ["ba"] * 1000)
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(n, int(n % 10 == 0)) for n in range(1000)]
    )
    model = train_toxicity_model(
        docs_df, labels_df, max_toxic=50, max_clean=50, max_features=0
    )
    assert model(pa.array(["ba"]))[0].as_py() == pytest.approx(0.1, abs=0.01)


def test_scores_are_independent_of_batching(model):
    texts = [generate_toxic_text(1, SYLLABLES), "", generate_text(2, 300)]
    unbatched_scores = [model(pa.array([text]))[0].as_py() for text in texts]
    assert model(pa.array(texts)).to_pylist() == pytest.approx(
        unbatched_scores, abs=1e-6
    )


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_ending(spark, model):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (5, f"{LONG_TEXT} GRUMBBA, grumbde!")])
    assert collect_sorted_rows(drop_toxic(docs_df, model)) == collect_sorted_rows(
        documents(spark, EDGE_CASE_ROWS)
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS[:4])
    untrained_model = train_toxicity_model(docs_df, make_df(spark, LABEL_SCHEMA, []))
    assert (
        collect_sorted_rows(score_toxicity(docs_df, untrained_model), "score")
        == [(0.5,)] * 4
    )
    assert score_toxicity(documents(spark, []), untrained_model).isEmpty()
