"""Check the operators that avoid all-pairs comparisons against brute-force results."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest

from noonhouse.operators.baskets import find_frequent_pairs
from noonhouse.operators.intervals import count_overlaps
from noonhouse.operators.similarity import (
    TILE_ROWS,
    find_similar_texts,
    find_similar_pairs,
)
from noonhouse.plans.members.duplicates import similar_client_pairs
from tests.builders import at, make_df
from tests.compare import connect_duckdb, collect_sorted_rows


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def all_similar(rows: list[tuple], max_edits: int = 2) -> list[tuple]:
    """Compare all (id, block, text) rows and return same-block pairs within ``max_edits``."""
    return sorted(
        (a[0], b[0], distance)
        for a, b in combinations(sorted(rows), 2)
        if a[1] == b[1] and (distance := edit_distance(a[2], b[2])) <= max_edits
    )


@pytest.mark.parametrize("max_edits, comparisons", [(2, 32), (2, 1), (1, 1), (3, 4)])
def test_similar_texts_are_complete_regardless_of_bucket_splits(
    spark, max_edits, comparisons
):
    rng = random.Random(max_edits)
    words = {"".join(rng.choices("aé😀", k=rng.randrange(7))) for _ in range(150)}
    words |= {f"CLIENT#{number:03}" for number in range(0, 200, 3)}
    words |= {f"THE OLD {word} AND SONS" for word in sorted(words)[::4]}
    texts_df = make_df(
        spark, "block string, text string", [("x", word) for word in words]
    )
    actual = collect_sorted_rows(
        find_similar_texts(texts_df, max_edits, comparisons),
        "text_a",
        "text_b",
        "distance",
    )
    expected = all_similar([(word, "x", word) for word in words], max_edits)
    assert sorted((*sorted(pair), distance) for *pair, distance in actual) == expected


def test_similar_pairs_handle_frequent_and_long_texts(cluster):
    long_text = "ab" * 150
    texts = ["SMITH"] * (TILE_ROWS + 20) + [
        "SMYTH",
        "SMIT",
        long_text,
        long_text + "yz",
        long_text + "xyz",
    ]
    rows = [(row_id, "x", text) for row_id, text in enumerate(texts)] + [
        (-1, "y", "SMITH")
    ]
    rows_with_nulls = [(-2, None, "SMITH"), (-3, None, "SMITH"), (-4, "x", None)]
    df = make_df(
        cluster, "id bigint, block string, text string", rows + rows_with_nulls
    )
    assert collect_sorted_rows(find_similar_pairs(df, 2)) == all_similar(rows)


@pytest.mark.parametrize("data", ["typical_dir", "awkward_dir", "empty_dir"])
def test_similar_client_pairs_match_brute_force(spark, request, data):
    source_dir = request.getfixturevalue(data)
    latest_clients_sql = """
        SELECT client_id, trim(postal_code, ' '), trim(client_name, ' ') FROM client_records
        WHERE client_id IS NOT NULL QUALIFY
            row_number() OVER (PARTITION BY client_id ORDER BY changed_at DESC, record_id DESC) = 1
    """
    clients = [
        (client_id, postal_code.upper(), name.upper())
        for client_id, postal_code, name in connect_duckdb(source_dir)
        .execute(latest_clients_sql)
        .fetchall()
        if postal_code and name
    ]
    assert collect_sorted_rows(similar_client_pairs(spark, source_dir)) == all_similar(
        clients
    )


@pytest.mark.parametrize(
    "min_baskets, small_basket", [(3, 512), (3, 6), (3, 1), (1, 6), (5, 6)]
)
def test_frequent_pairs_are_independent_of_basket_size_threshold(
    spark, min_baskets, small_basket
):
    rng = random.Random(7)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 30, 30, 20, 9] + [1, 4] * 40
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual_df = find_frequent_pairs(
        make_df(spark, "basket int, item int", rows), min_baskets, small_basket
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= min_baskets
    )


def test_large_baskets_are_not_expanded_into_pairs(spark):
    """Expanding two baskets of 200,000 items would produce 40 billion pairs."""
    large_df = spark.range(400_000).selectExpr("id % 2 AS basket", "id DIV 2 AS item")
    small_df = make_df(
        spark, "basket bigint, item bigint", [(2, 5), (2, 6), (3, 5), (3, -1)]
    )
    assert collect_sorted_rows(find_frequent_pairs(large_df.union(small_df), 3)) == [
        (5, 6, 3)
    ]


def test_count_overlaps_handles_zero_length_and_reversed_intervals(cluster):
    rng = random.Random(13)
    offsets = [0, 1e-6, 1, 15, 16, 17, 255, 256, 4096, 10**6, 10**9, -(10**10)]
    timestamps = [
        at("2015-03-12 12:00") + timedelta(seconds=offset) for offset in offsets
    ]
    intervals = [
        (rng.choice([1, 1, 2]), run, *rng.choices(timestamps, k=2))
        for run in range(200)
    ]
    schema = "job int, run int, started_at timestamp_ntz, ended_at timestamp_ntz"

    def count_expected_overlaps(job, run, start, end) -> int:
        return sum(
            j == job and r != run and s < end and e > start for j, r, s, e in intervals
        )

    actual_df = count_overlaps(make_df(cluster, schema, intervals), "job", "run")
    assert collect_sorted_rows(actual_df) == sorted(
        (*interval, count_expected_overlaps(*interval)) for interval in intervals
    )
