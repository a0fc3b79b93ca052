"""Tests that failing data quality gates raise, report the failed checks and block the load."""

import pytest
from pyspark.sql.functions import col, count, count_if

from noonhouse.operators.gates import (
    DataQualityError,
    build_check_report,
    require_same_rows,
    require_unique,
)
from noonhouse.plans.quality.gate import CHECKED_LINES, GATE_REPORT, validate_and_load
from noonhouse.sources.feeds import ORDER_HEADERS, ORDER_LINES
from tests.builders import make_df, header, line
from tests.compare import collect_sorted_rows


def test_null_value_fails_only_null_check(spark):
    codes_df = make_df(spark, "code int", [(0,), (None,)])
    code = col("code")
    checks = {"error": count_if(code != 0), "missing": count_if(code.isNull())}
    report = collect_sorted_rows(build_check_report(codes_df, checks))
    assert report == [("error", 0, 2, True, False), ("missing", 1, 2, False, False)]


def test_require_unique_checks_each_key_independently(spark):
    df = make_df(spark, "id int, key int", [(1, 1), (2, 1), (None, 2), (None, 3)])
    assert require_unique(df, ["id"], rows_checked=count("*")) == {"rows_checked": 4}
    with pytest.raises(DataQualityError) as exc_info:
        require_unique(df, ["id", "key"])
    assert exc_info.value.failed == {"repeated_key": 1}


@pytest.mark.parametrize(
    "rewritten",
    [
        [(1, None)],
        [(1, None), (2, 3), (2, 3)],
        [(1, None), (2, 4)],
        [(None, 1), (2, 3)],
    ],
    ids=["lost", "doubled", "changed", "moved"],
)
def test_require_same_rows_rejects_rewrite_that_alters_rows(spark, rewritten):
    before_df = make_df(spark, "a int, b int", [(1, None), (2, 3)])
    require_same_rows(before_df, before_df.repartition(3), ["a", "b"])
    with pytest.raises(DataQualityError):
        require_same_rows(
            before_df, make_df(spark, "a int, b int", rewritten), ["a", "b"]
        )


def test_failed_validation_publishes_report_but_loads_no_lines(spark, warehouse, feeds):
    def run_load(source: str) -> None:
        validate_and_load(
            warehouse,
            ORDER_LINES.read(spark, source),
            ORDER_HEADERS.read(spark, source),
        )

    valid_line = line(1, 1, "2016-01-01", product_id=1)
    run_load(feeds(order_headers=[header(1, "2016-01-01")], order_lines=[valid_line]))
    assert (
        collect_sorted_rows(warehouse.read(GATE_REPORT), "gate_open") == [(True,)] * 7
    )

    with pytest.raises(DataQualityError, match="no_header") as exc_info:
        run_load(feeds(order_lines=[line(2, 404, "2016-01-01", product_id=1)] * 2))
    assert exc_info.value.failed == {"repeated_line": 1, "no_header": 2}
    assert (
        collect_sorted_rows(warehouse.read(GATE_REPORT), "gate_open") == [(False,)] * 7
    )
    assert collect_sorted_rows(warehouse.read(CHECKED_LINES), "line_id") == [(1,)]
