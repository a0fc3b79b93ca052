"""Check that each query with a reference SQL statement matches the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import noonhouse
from noonhouse.catalog import find_query, load_query_sql
from tests.compare import assert_matches_sql, connect_duckdb

STATEMENT_NAMES = sorted(
    path.stem for path in Path(noonhouse.__file__).parent.rglob("*.sql")
)
SESSION_FIXTURE_BY_SOURCE = {
    "typical_dir": "spark",
    "awkward_dir": "cluster",
    "empty_dir": "spark",
}


def compare(query, session, source_dir: str) -> None:
    assert_matches_sql(query(session, source_dir), load_query_sql(query), source_dir)


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.function is test_query_matches_its_statement
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, data): pool.submit(
            compare,
            find_query(name),
            *map(request.getfixturevalue, (SESSION_FIXTURE_BY_SOURCE[data], data))
        )
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SESSION_FIXTURE_BY_SOURCE)
@pytest.mark.parametrize("name", STATEMENT_NAMES)
def test_query_matches_its_statement(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize("name", STATEMENT_NAMES)
def test_statement_returns_rows_for_edge_case_data(awkward_dir, name):
    assert (
        connect_duckdb(awkward_dir).execute(load_query_sql(find_query(name))).fetchall()
    )
