"""Sliced scans match native window functions without sending a whole group to one task."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, last, spark_partition_id

from noonhouse.operators.ordered import (
    SlicedWindow,
    lead,
    group_size,
    group_sum,
    last_non_null,
    row_number,
    lag,
    running_sum,
    scan,
    compute_value_ranks,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows


@pytest.fixture(scope="module")
def rows(cluster):
    """Skewed data: one key has two thirds of the rows, with ``rare`` set only near its start."""
    rng = random.Random(3)
    data = [
        ("hot", pos, rng.randint(-5, 5), 7 if pos == 3 else None) for pos in range(400)
    ]
    data += [
        (rng.choice([None, "a", "z", "zz"]), pos, 1, rng.choice([None, pos]))
        for pos in range(400, 600)
    ]
    rng.shuffle(data)
    return make_df(cluster, "key string, place int, amount int, rare int", data)


@pytest.mark.parametrize("group_by", [["key"], []])
def test_scan_matches_native_window_functions(rows, group_by):
    actual_df = scan(
        rows,
        group_by,
        ["place"],
        a=row_number(),
        b=running_sum("amount"),
        c=group_sum("amount"),
        d=group_size(),
        e=lag("place"),
        f=lead("place"),
        g=last_non_null("rare"),
    )
    group_window = Window.partitionBy(*group_by)
    ordered_window = group_window.orderBy("place")
    expected_df = rows.select(
        "*",
        F.row_number().over(ordered_window),
        F.sum("amount").over(ordered_window),
        F.sum("amount").over(group_window),
        count("*").over(group_window),
        F.lag("place").over(ordered_window),
        F.lead("place").over(ordered_window),
        last("rare", ignorenulls=True).over(ordered_window),
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_scan_splits_hot_key_across_tasks(rows):
    scanned_df = (
        SlicedWindow.of(rows, ["key"], ["place"]).scan(number=row_number()).rows
    )
    partition_ids_df = scanned_df.select(spark_partition_id(), "key", "number")
    hot_row_counts = Counter(
        partition_id
        for partition_id, key, _ in collect_sorted_rows(partition_ids_df)
        if key == "hot"
    )
    assert len(hot_row_counts) >= 3 and max(hot_row_counts.values()) <= 200


def test_lag_and_lead_skip_slices_emptied_by_filter(rows):
    filtered_window = SlicedWindow.of(rows, ["key"], ["place"]).where(
        "place IN (0, 399)"
    )
    actual_df = filtered_window.scan(before=lag("place"), after=lead("place")).rows
    assert collect_sorted_rows(actual_df, "place", "before", "after") == [
        (0, None, 399),
        (399, 0, None),
    ]


def test_tied_values_share_rank_range(cluster):
    values_df = make_df(
        cluster, "value int", [(value,) for value in (9, 5, 5, 5, 1, 9)]
    )
    ranks = collect_sorted_rows(
        compute_value_ranks(values_df, [], "value"), "value", "first_rank", "last_rank"
    )
    assert ranks == [(1, 1, 1), (5, 2, 4), (9, 5, 6)]
