"""Finite-difference gradient checks and tests of the small models on synthetic data."""

import numpy as np
import pytest

from noonhouse.llm.learning.boosting import fit_boosted_trees
from noonhouse.llm.learning.calibration import (
    calibrate,
    threshold_for_precision,
    threshold_for_recall,
)
from noonhouse.llm.learning.layers import AttentionPooling, Dense, sigmoid
from noonhouse.llm.learning.recurrent import BidirectionalGRU, BidirectionalLSTM
from noonhouse.llm.secrets.network import ZONE_WIDTHS, PooledConvolution
from tests.builders import make_df

PRESENCE_MASK = np.arange(5)[:, None] < np.array([5, 3])


@pytest.mark.parametrize(
    ("kind", "sizes", "steps", "arguments"),
    [
        (Dense, (3, 2), 5, ()),
        (AttentionPooling, (3,), 5, ()),
        (BidirectionalGRU, (3, 2), 5, (True,)),
        (BidirectionalLSTM, (3, 2), 5, (PRESENCE_MASK, True)),
        (PooledConvolution, (3, 2), sum(ZONE_WIDTHS), ()),
    ],
)
def test_gradients_match_finite_differences(kind, sizes, steps, arguments):
    rng = np.random.default_rng(0)
    layer = kind(rng, *sizes)
    inputs = rng.normal(size=(steps, 3, 2))
    layer.weights = {
        name: weight.astype(float) for name, weight in layer.weights.items()
    }
    outputs, backward = layer(inputs, *arguments)
    grad_output = rng.normal(size=outputs.shape)
    checks = [(inputs, backward(grad_output))]
    checks += [
        (weight, layer.gradients[name]) for name, weight in layer.weights.items()
    ]
    for values, gradient in checks:
        perturbation = rng.normal(0, 1e-7, values.shape)
        values += perturbation
        loss_delta = ((layer(inputs, *arguments)[0] - outputs) * grad_output).sum()
        values -= perturbation
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-4)


def test_padding_does_not_affect_hidden_states():
    rng = np.random.default_rng(0)
    layer = BidirectionalLSTM(rng, 3, 2)
    inputs = rng.normal(size=(5, 3, 2))
    unpadded_states, _ = layer(inputs[:3, :, 1:], PRESENCE_MASK[:3, 1:])
    assert layer(inputs, PRESENCE_MASK)[0][:3, :, 1:] == pytest.approx(unpadded_states)


def test_boosted_trees_learn_xor_and_sql_margins_match(spark):
    features = np.random.default_rng(0).integers(0, 20, (900, 3))
    labels = (features[:, 0] > 6) ^ (features[:, 1] > 12)
    trees = fit_boosted_trees(features[:800], labels[:800])
    test_features = features[800:]
    assert ((trees.margins(test_features) > 0) == labels[800:]).all()
    features_df = make_df(
        spark, "a int, b int, c int", test_features.tolist()
    ).selectExpr("array(a, b, c) AS f")
    spark_margins = [
        margin for (margin,) in features_df.selectExpr(trees.sql("f")).collect()
    ]
    assert spark_margins == pytest.approx(trees.margins(test_features))


def test_calibration_recovers_the_true_curve():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    curve = calibrate(scores, rng.random(len(scores)) < sigmoid(3 * scores - 1))
    assert (curve.slope, curve.intercept) == pytest.approx((3, -1), abs=0.15)


def test_thresholds_adjust_minimally_to_meet_recall_or_precision():
    probs = np.array([0.1, 0.3, 0.6, 0.7, 0.9])
    labels = np.array([0, 1, 0, 1, 1], bool)
    assert [
        threshold_for_recall(probs, labels, min_recall) for min_recall in (0.4, 1)
    ] == [0.5, 0.3]
    assert [
        threshold_for_precision(probs, labels, min_precision)
        for min_precision in (0.6, 1)
    ] == [0.5, 0.7]
