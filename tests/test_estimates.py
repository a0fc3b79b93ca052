"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from math import ceil, floor

import pytest

from noonhouse.plans.quality.profiles import (
    approx_arrival_delay_quantiles,
    approx_hot_keys,
    estimate_hot_keys,
)
from noonhouse.plans.reports.clients import BUYER_SKETCHES, approx_distinct_buyers
from tests.compare import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def source_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_results(source_dir: str, sql: str) -> dict:
    """Run the query in DuckDB and return its rows keyed by the first two columns."""
    return {
        row[:2]: row[2:] for row in connect_duckdb(source_dir).execute(sql).fetchall()
    }


def test_distinct_buyer_estimates_are_within_five_percent(spark, warehouse, source_dir):
    exact = query_exact_results(
        source_dir,
        """SELECT store_code, date_trunc('month', ordered_at)::DATE AS month, count(*) AS orders,
            count(DISTINCT client_id)
        FROM order_headers WHERE client_id IS NOT NULL
        GROUP BY ROLLUP (store_code, month) HAVING orders > 0""",
    )
    estimates = collect_sorted_rows(
        approx_distinct_buyers(spark, source_dir, warehouse.root)
    )
    assert len(estimates) == len(exact)
    for store, month, order_count, buyer_count in estimates:
        assert order_count == exact[store, month][0]
        assert buyer_count == pytest.approx(exact[store, month][1], rel=0.05, abs=2)
    assert warehouse.read(BUYER_SKETCHES).where("length(sketch) > 17000").isEmpty()


def test_delay_quantiles_are_observed_values_within_rank_error(spark, source_dir):
    exact = query_exact_results(
        source_dir,
        """SELECT date_trunc('month', entered_at)::DATE, count(*),
            list_sort(list((epoch_us(received_at) - epoch_us(entered_at)) / 1e6))
        FROM (SELECT DISTINCT * FROM order_lines) GROUP BY ALL""",
    )
    quantiles = collect_sorted_rows(approx_arrival_delay_quantiles(spark, source_dir))
    assert [row[1] for row in quantiles] == [50, 90, 95, 99] * len(exact)
    for month, percentile, line_count, delay in quantiles:
        (delays,) = exact[month, line_count]
        min_rank = bisect_left(delays, delay) + 1
        max_rank = bisect_right(delays, delay)
        assert min_rank <= max_rank
        assert min_rank <= ceil((percentile / 100 + 0.002) * line_count)
        assert max_rank >= floor((percentile / 100 - 0.002) * line_count)


def test_approx_hot_keys_includes_frequent_keys_and_excludes_rare_keys(
    spark, source_dir
):
    exact = query_exact_results(
        source_dir,
        """SELECT feed, id, count(*), sum(count(*)) OVER (PARTITION BY feed)
        FROM (SELECT 'product' AS feed, product_id AS id FROM order_lines
            UNION ALL SELECT 'client', client_id FROM order_headers)
        WHERE id IS NOT NULL GROUP BY feed, id""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_hot_keys(spark, source_dir))
    }
    assert {
        key for key, (row_count, total) in exact.items() if row_count >= total / 1000
    } <= estimates.keys()
    for key, (estimate, reported_total) in estimates.items():
        row_count, total = exact[key]
        assert reported_total == total
        assert row_count >= total / 2000 >= abs(estimate - row_count)


def test_hot_keys_stay_accurate_when_cardinality_exceeds_sketch_capacity(spark):
    total = 3_000_000
    key_expr = (
        "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 2100 = 1 THEN -2 ELSE id END AS key"
    )
    ((hot_key, estimate, reported_total),) = collect_sorted_rows(
        estimate_hot_keys(spark.range(total).selectExpr(key_expr), "key")
    )
    assert (hot_key, reported_total) == (-1, total)
    assert estimate == pytest.approx(total / 1000, abs=total / 2000)
