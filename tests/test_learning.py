"""Tests for models against baselines on holdout data and brute-force results on small inputs."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations
from math import isfinite, log1p

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from noonhouse.plans.learning.clusters import (
    CLUSTER_MODELS,
    FEATURES,
    build_client_features,
    cluster_clients,
    fit_clusters,
)
from noonhouse.plans.learning.forecast import forecast_daily_orders
from noonhouse.plans.learning.linkage import LINK_WEIGHTS, link_clients_by_likelihood
from noonhouse.plans.learning.recommendations import (
    PRIOR_PURCHASES,
    backtest_recommendations,
    recommend_products,
)
from noonhouse.plans.learning.returns import RETURN_MODELS, predict_line_returns
from tests.builders import at, header, line, make_record, write_feeds
from tests.compare import connect_duckdb, collect_sorted_rows


@pytest.mark.parametrize(
    "query",
    [
        cluster_clients,
        forecast_daily_orders,
        link_clients_by_likelihood,
        predict_line_returns,
        recommend_products,
    ],
)
def test_empty_feeds_produce_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_clusters_are_compact_and_independent_of_partitioning(
    spark, cluster, warehouse, typical_dir
):
    clients_df = cluster_clients(spark, typical_dir, warehouse.root)
    matrix = np.array(collect_sorted_rows(clients_df, *FEATURES, "cluster_no"))
    points, labels = matrix[:, :3], matrix[:, 3].astype(int)
    points = (points - points.mean(0)) / points.std(0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(0) for label in range(5)])
    nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()

    refitted_model = fit_clusters(
        build_client_features(cluster, typical_dir).repartition(7)
    )
    saved_model = collect_sorted_rows(warehouse.read(CLUSTER_MODELS).drop("release"))
    assert saved_model == sorted(
        (*feature[:3], list(feature.centres)) for feature in refitted_model
    )


def test_near_identical_points_with_outlier_use_all_clusters(spark, feeds):
    payments = [f"100.{cents:02}" for cents in range(60)] + ["50000"]
    orders = [
        header(n, "2016-01-01", client_id=n, amount_paid=paid)
        for n, paid in enumerate(payments)
    ]
    clients_df = cluster_clients(spark, feeds(order_headers=orders))
    paid, labels = np.array(collect_sorted_rows(clients_df, "log_paid", "cluster_no")).T
    assert set(labels) == set(range(5))
    centroids = np.array([paid[labels == label].mean() for label in range(5)])
    assert (abs(paid[:, None] - centroids).argmin(1) == labels).mean() >= 0.95


def test_identical_clients_form_one_cluster(spark, feeds):
    orders = [header(n, "2016-01-01", client_id=n, amount_paid=-5) for n in range(7)]
    source = feeds(order_headers=[*orders, header(9, "2016-01-03 23:00")])
    expected = [pytest.approx((n, log1p(1), 0, log1p(2), 0)) for n in range(7)]
    assert collect_sorted_rows(cluster_clients(spark, source)) == expected


@pytest.mark.parametrize("data", ["typical_dir", "large_dir"])
def test_forecast_outperforms_weekday_mean_baseline(spark, request, data):
    forecast_df = forecast_daily_orders(spark, request.getfixturevalue(data))
    actual, baseline, predicted = np.array(
        collect_sorted_rows(forecast_df.drop("channel", "sale_date"))
    ).T
    assert ((predicted - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()


def test_forecast_follows_trend_despite_spike_without_data_leakage(spark, feeds):
    def get_base_order_count(day: int) -> int:
        return 0 if day % 7 == 0 else 60 + day // 4

    def make_orders(days: range, factor: int = 1) -> list[dict]:
        start = at("2016-06-01")
        return [
            header(day * 1000 + n, start + timedelta(day), channel=" Web")
            for day in days
            for n in range(get_base_order_count(day) * factor)
        ]

    training_orders = (
        make_orders(range(-210, -50))
        + make_orders(range(-50, -35), 3)
        + make_orders(range(-35, 0))
    )
    without_holdout = forecast_daily_orders(spark, feeds(order_headers=training_orders))
    without_holdout = [
        row[1]
        for row in collect_sorted_rows(without_holdout, "sale_date", "forecast_orders")
    ]
    assert without_holdout == pytest.approx(
        [get_base_order_count(day) for day in range(28)], rel=0.12
    )

    holdout_orders = [
        *make_orders(range(28), 2),
        header(-1, "2016-06-02", channel="new"),
    ]
    with_holdout = collect_sorted_rows(
        forecast_daily_orders(spark, feeds(order_headers=holdout_orders))
    )
    assert [(row[0], row[2]) for row in with_holdout] == [
        ("WEB", 2 * get_base_order_count(day)) for day in range(28)
    ]
    assert [row[4] for row in with_holdout] == pytest.approx(without_holdout)


def test_forecast_handles_single_day_of_history(spark, feeds):
    forecast_df = forecast_daily_orders(
        spark, feeds(order_headers=[header(1, "2016-05-31")])
    )
    expected = [(0, 0)] * 24 + [(1, 1)] * 4
    assert (
        collect_sorted_rows(forecast_df, "baseline_orders", "forecast_orders")
        == expected
    )


def test_baseline_is_weekday_mean_since_first_order(cluster, awkward_dir):
    sql = "SELECT upper(trim(channel, ' ')), ordered_at::DATE FROM order_headers"
    counts = Counter(connect_duckdb(awkward_dir).execute(sql).fetchall())
    first_day = min(day for _, day in counts)
    cutoff = at("2016-06-01").date()
    training_days = [
        first_day + timedelta(day) for day in range((cutoff - first_day).days)
    ]
    forecast = collect_sorted_rows(forecast_daily_orders(cluster, awkward_dir))
    assert len(forecast) == 28 * len(
        {channel for channel, day in counts if day < cutoff}
    )
    for channel, day, actual, baseline, predicted in forecast:
        weekday_counts = [
            counts[channel, past_day]
            for past_day in training_days
            if past_day.weekday() == day.weekday()
        ]
        assert (actual, baseline) == (
            counts[channel, day],
            pytest.approx(np.mean(weekday_counts)),
        )
        assert isfinite(predicted) and predicted >= 0


def compute_pairwise_auc(predictions: list[tuple]) -> float:
    """Compute AUC as the share of (positive, negative) pairs ranked correctly; ties count as 0.5."""
    positives = np.array(
        [score for returned, score in predictions if returned is True]
    )[:, None]
    negatives = np.array(
        [score for returned, score in predictions if returned is False]
    )
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def test_return_model_outperforms_product_type_rate_baseline(
    spark, warehouse, typical_dir
):
    baseline_sql = """
        SELECT returned, avg(returned::INT) FILTER (ordered_at < '2016-03-01')
            OVER (PARTITION BY nullif(upper(trim(product_type, ' ')), '')) AS rate
        FROM (SELECT DISTINCT * FROM order_lines) JOIN order_headers USING (order_id)
        LEFT JOIN (
            SELECT product_id, last(product_type ORDER BY changed_at, record_id) AS product_type
            FROM product_records GROUP BY product_id) USING (product_id)
        QUALIFY ordered_at >= '2016-03-01'
    """
    baseline = connect_duckdb(typical_dir).execute(baseline_sql).fetchall()
    predictions = collect_sorted_rows(
        predict_line_returns(spark, typical_dir, warehouse.root).drop("line_id")
    )
    assert Counter(row[0] for row in predictions) == Counter(row[0] for row in baseline)
    assert all(0 < probability < 1 for _, probability in predictions)
    assert compute_pairwise_auc(predictions) > compute_pairwise_auc(baseline) + 0.02

    ((model_dir, _, saved_auc),) = collect_sorted_rows(warehouse.read(RETURN_MODELS))
    assert saved_auc == pytest.approx(compute_pairwise_auc(predictions))
    assert PipelineModel.load(f"{warehouse.root}/{model_dir}").stages


def test_return_predictions_have_no_label_leakage(spark, tmp_path):
    def predict_with_label(label: bool) -> list[tuple]:
        training_lines = [
            line(n, 1, "2016-01-01", unit_price=n, returned=n % 9 > 4)
            for n in range(40)
        ]
        edge_case_fields = {
            "quantity": None,
            "unit_price": None,
            "discount_rate": -9,
            "product_id": 404,
        }
        holdout_lines = [
            line(50, 2, "2016-03-01", **edge_case_fields),
            line(51, 2, "2016-03-01", returned=label),
        ]
        orders = [
            header(1, "2016-01-01"),
            header(2, "2016-03-01", channel="unheard of"),
        ]
        source = write_feeds(
            tmp_path / str(label),
            order_headers=orders,
            order_lines=training_lines + holdout_lines,
        )
        return collect_sorted_rows(predict_line_returns(spark, source).drop("returned"))

    predictions = predict_with_label(True)
    assert [line_id for line_id, probability in predictions if 0 < probability < 1] == [
        50,
        51,
    ]
    assert predict_with_label(False) == predictions


def test_recommendations_match_brute_force_scoring(cluster, feeds):
    rng = random.Random(2)
    types = {product: rng.choice("abc") for product in range(40)}
    purchases = {
        client: set(rng.sample(range(43), rng.randint(1, 12))) for client in range(25)
    }
    purchases |= {98: {42}, 99: set(range(2, 43))}
    day = "2016-01-01"
    source = feeds(
        product_records=[
            make_record(p, day, product_id=p, product_type=t) for p, t in types.items()
        ]
        + [make_record(40, day, product_id=40, product_type="a", removed=True)],
        order_headers=[header(client, day, client_id=client) for client in purchases],
        order_lines=[
            line(c * 100 + p, c, day, product_id=p)
            for c in purchases
            for p in purchases[c]
        ],
    )
    buyer_counts = Counter(
        p for products in purchases.values() for p in products if p in types
    )
    type_counts = Counter(types[product] for product in buyer_counts.elements())

    def compute_score(client: int, product: int) -> float:
        same_type_count = sum(
            types.get(other) == types[product] for other in purchases[client]
        )
        prior = PRIOR_PURCHASES * type_counts[types[product]] / buyer_counts.total()
        type_affinity = (same_type_count + prior) / (
            len(purchases[client]) + PRIOR_PURCHASES
        )
        return type_affinity * buyer_counts[product] / type_counts[types[product]]

    recommendations = collect_sorted_rows(recommend_products(cluster, source, top=3))
    for client in purchases:
        expected_scores = sorted(
            (compute_score(client, p) for p in buyer_counts.keys() - purchases[client]),
            reverse=True,
        )
        client_rows = [row for row in recommendations if row[0] == client]
        assert [row[3] for row in client_rows] == pytest.approx(expected_scores[:3])
        assert [compute_score(client, row[2]) for row in client_rows] == pytest.approx(
            expected_scores[:3]
        )
        assert not {row[2] for row in client_rows} & purchases[client]


def test_recommendations_outperform_best_sellers_in_backtest(spark, large_dir):
    hit_rates = dict(
        collect_sorted_rows(
            backtest_recommendations(spark, large_dir), "method", "hit_rate"
        )
    )
    assert hit_rates["taste"] > 1.1 * hit_rates["best_sellers"]


def test_linkage_matches_injected_duplicates_but_not_households_or_placeholders(
    spark, warehouse, feeds
):
    # All people and contact details are synthetic.
    rng = random.Random(4)
    people = [
        {
            "client_name": "".join(rng.choices("abcdefghij", k=12)),
            "email": "none@x.example" if person % 3 == 0 else f"p{person}@x.example",
            "phone": f"+999 {person}",
            "postal_code": f"Z{person % 5}",
        }
        for person in range(600)
    ]
    for first, second in combinations(range(590, 594), 2):
        people[second]["phone"] = people[first]["phone"]
    overrides = [
        {"email": None},
        {"phone": "n/a"},
        {"postal_code": "Z9"},
        {"email": " "},
    ]
    duplicates = [
        person
        | overrides[n % 4]
        | {"client_name": person["client_name"].upper() + "x" * (n % 3)}
        for n, person in enumerate(people[:80])
    ]
    records = [
        make_record(n, "2016-01-01", client_id=n, **p)
        for n, p in enumerate(people + duplicates)
    ]
    pairs_df = link_clients_by_likelihood(
        spark, feeds(client_records=records), warehouse.root
    )

    matches = collect_sorted_rows(
        pairs_df.where("match_probability > 0.5"), "client_a", "client_b"
    )
    assert matches == [(person, 600 + person) for person in range(80)]
    assert pairs_df.count() == 80 + 6
    weights = {
        row[1:3]: row[3] for row in collect_sorted_rows(warehouse.read(LINK_WEIGHTS))
    }
    assert weights["email", "same"] > weights["postal_code", "same"] > 0
    assert weights["client_name", "different"] < 0


def test_linkage_returns_valid_probabilities_for_edge_case_records(
    cluster, awkward_dir
):
    pairs = collect_sorted_rows(link_clients_by_likelihood(cluster, awkward_dir))
    assert len({row[:2] for row in pairs}) == len(pairs) > 0
    assert all(row[0] < row[1] and 0 <= row[-1] <= 1 for row in pairs)


@pytest.mark.parametrize("accounts", [21, 1000])
def test_identical_accounts_are_linked_with_linear_pair_count(spark, feeds, accounts):
    # All people and contact details are synthetic.
    person = {
        "client_name": "Ada Vale",
        "email": "av@x.example",
        "phone": "+999 1",
        "postal_code": "Z",
    }
    people = [person] * accounts + [{"email": "none@x.example"}] * 30
    people += [
        {"client_name": f"{n}" * 9, "email": "none@x.example"} for n in range(30)
    ]
    records = [
        make_record(n, "2016-01-01", client_id=n, **fields)
        for n, fields in enumerate(people)
    ]
    pairs_df = link_clients_by_likelihood(spark, feeds(client_records=records))
    actual = collect_sorted_rows(
        pairs_df.selectExpr("client_a", "client_b", "match_probability > 0.5")
    )
    # "1212..." and "2121..." (edit distance 2, same placeholder email) are compared but not linked.
    unmatched_pair = (accounts + 30 + 12, accounts + 30 + 21, False)
    assert actual == [
        *((0, duplicate_id, True) for duplicate_id in range(1, accounts)),
        unmatched_pair,
    ]


@pytest.mark.parametrize("shared", [["email"], ["phone"], ["email", "phone"]])
def test_misspelled_name_is_compared_within_large_contact_block(spark, feeds, shared):
    # All people and contact details are synthetic.
    contacts = {
        field: {"email": "av@x.example", "phone": "+999 1"}[field] for field in shared
    }
    names = [letter * 8 for letter in "abcdefghijklmnopqrs"] + ["Ada Vale", "Ada Vail"]
    records = [
        make_record(
            n,
            "2016-01-01",
            client_id=n,
            client_name=name,
            postal_code=f"Z{n}",
            **contacts,
        )
        for n, name in enumerate(names)
    ]
    pairs_df = link_clients_by_likelihood(spark, feeds(client_records=records))
    fuzzy_matches_df = pairs_df.where("client_name_agreement = 'near'")
    assert collect_sorted_rows(fuzzy_matches_df, "client_a", "client_b") == [(19, 20)]


def test_accounts_in_large_contact_block_are_paired_with_first_account(spark, feeds):
    # The contact details are synthetic.
    contacts = {"client_name": "Ada Vale", "email": "av@x.example", "phone": "+999 1"}
    records = [
        make_record(n, "2016-01-01", client_id=n, postal_code=f"Z{n}", **contacts)
        for n in range(40)
    ]
    pairs_df = link_clients_by_likelihood(spark, feeds(client_records=records))
    assert collect_sorted_rows(pairs_df, "client_a", "client_b") == [
        (0, client_id) for client_id in range(1, 40)
    ]
