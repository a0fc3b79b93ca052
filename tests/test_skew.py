"""Test queries on skewed feeds large enough to trigger hot-key handling."""

import pytest

from noonhouse.catalog import find_query, load_query_sql
from noonhouse.operators.joins import sample_hot_keys
from noonhouse.sources.feeds import ORDER_LINES
from tests.builders import header, line, make_record, write_feeds
from tests.compare import assert_matches_sql, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    """Feeds with lines in equal thirds: one hot order, duplicates of one line, and small orders."""

    def make_timestamp(index: int) -> str:
        return f"2016-01-{1 + index % 28:02} {index % 23:02}:00"

    size = 30_000
    lines = [line(n, 0, make_timestamp(n), product_id=n % 1500) for n in range(size)]
    lines += [line(-1, 1, make_timestamp(0), product_id=0)] * size
    lines += [
        line(size + n, 2 + n // 3, make_timestamp(n), product_id=n % 7 * n % 900)
        for n in range(size)
    ]
    return write_feeds(
        tmp_path_factory.mktemp("skewed"),
        order_lines=lines,
        order_headers=[
            header(n, make_timestamp(n), client_id=n % 3 * n % 50)
            for n in range(size // 3)
        ],
        client_records=[
            make_record(n, make_timestamp(n), client_id=0, segment=f"s{n % 4}")
            for n in range(500)
        ],
        product_records=[
            make_record(n, make_timestamp(n), product_id=0, retail_price=n % 20)
            for n in range(500)
        ],
    )


def test_sample_hot_keys_detects_large_order_and_duplicated_line(spark, skewed_dir):
    assert collect_sorted_rows(
        sample_hot_keys(ORDER_LINES.read(spark, skewed_dir), "order_id")
    ) == [(0,), (1,)]


@pytest.mark.parametrize(
    "name",
    [
        "list_price_variance",
        "number_repeated_lines",
        "products_bought_together",
        "sales_by_segment_at_sale_time",
    ],
)
def test_query_matches_reference_sql_on_skewed_data(cluster, skewed_dir, name):
    query = find_query(name)
    assert_matches_sql(query(cluster, skewed_dir), load_query_sql(query), skewed_dir)
