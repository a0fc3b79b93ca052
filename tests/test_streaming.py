"""Test streaming jobs across restarts: cross-batch duplicates, batch replay and pending rows."""

import os
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from noonhouse.sources.feeds import (
    CLIENT_RECORDS,
    ORDER_HEADERS,
    ORDER_LINES,
    STEP_OUTCOMES,
)
from noonhouse.sources.warehouse import Draft
from noonhouse.streaming.clients import (
    LIVE_CLIENT_QUARANTINE,
    LIVE_CLIENTS,
    upsert_client_files,
)
from noonhouse.streaming.closing import DELIVERY_LEDGER, close_runs, run_deliveries
from noonhouse.streaming.lines import (
    LINES_WITHOUT_HEADER,
    ROUTE_TABLES,
    STREAMED_SALES,
    load_line_files,
    route_line_files,
)
from noonhouse.streaming.matching import (
    PENDING_HEADERS,
    PENDING_LINES,
    read_match_results,
    match_order_files,
)
from noonhouse.streaming.monitors import (
    RUN_STATUS,
    WINDOW_TOTALS,
    count_order_files,
    follow_log_files,
)
from tests.builders import (
    at,
    write_feed_file,
    make_df,
    header,
    line,
    outcome,
    make_record,
    corrupt_data_pages,
)
from tests.compare import collect_sorted_rows


@pytest.fixture
def land(tmp_path):
    """Provide a function that writes one feed file and returns the landing directory."""

    def write_landing_file(feed, *rows) -> str:
        write_feed_file(tmp_path / "landing" / feed.name, feed, rows)
        return str(tmp_path / "landing")

    return write_landing_file


def test_fact_load_resumes_and_writes_each_line_exactly_once(
    spark, warehouse, feeds, land
):
    clients_df = make_df(spark, "client_id bigint, client_key bigint", [(7, 1)])
    products_df = make_df(spark, "product_id bigint, product_key bigint", [])

    def run_load(landing_dir: str, *new_headers) -> None:
        headers_df = ORDER_HEADERS.read(spark, feeds(order_headers=new_headers))
        load_line_files(warehouse, landing_dir, headers_df, clients_df, products_df)

    matched_line = line(1, 1, "2016-01-01")
    orphan_line = line(2, 2, "2016-01-01")
    run_load(
        land(ORDER_LINES, matched_line, matched_line, orphan_line),
        header(1, "2016-01-01", client_id=7),
    )
    assert collect_sorted_rows(warehouse.read(LINES_WITHOUT_HEADER), "line_id") == [
        (2,)
    ]

    landing_dir = land(ORDER_LINES, matched_line)
    run_load(landing_dir, header(2, "2016-01-01"))
    assert collect_sorted_rows(
        warehouse.read(STREAMED_SALES), "line_id", "client_key"
    ) == [(1, 1), (2, -1)]
    assert warehouse.read(LINES_WITHOUT_HEADER).isEmpty()

    release_number = warehouse.release().number
    run_load(landing_dir)
    assert warehouse.release().number == release_number


def test_routing_deduplicates_and_keeps_old_lines_regardless_of_lateness(
    warehouse, land
):
    on_time_line = line(5, 1, "2015-01-01", received_at="2015-01-02")
    late_line = line(6, 1, "2015-01-01", received_at="2015-01-02 00:00:00.000001")
    route_line_files(
        warehouse, land(ORDER_LINES, on_time_line, late_line, line(9, 2, "2016-07-01"))
    )
    route_line_files(
        warehouse, land(ORDER_LINES, on_time_line, late_line, line(1, 3, "2014-01-01"))
    )
    assert collect_sorted_rows(warehouse.read(ROUTE_TABLES["accepted"]), "line_id") == [
        (1,),
        (5,),
        (9,),
    ]
    assert collect_sorted_rows(warehouse.read(ROUTE_TABLES["late"]), "line_id") == [
        (6,)
    ]


def test_stream_reads_file_with_old_modification_time(warehouse, land, tmp_path):
    route_line_files(warehouse, land(ORDER_LINES, line(1, 1, "2016-01-01")))
    landing_dir = land(ORDER_LINES, line(2, 1, "2016-01-01"))
    for file in tmp_path.glob("landing/order_lines/*.parquet"):
        os.utime(file, (10**9, 10**9))
    route_line_files(warehouse, landing_dir)
    assert collect_sorted_rows(warehouse.read(ROUTE_TABLES["accepted"]), "line_id") == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_batch_is_applied_exactly_once_after_crash(
    warehouse, land, monkeypatch, published
):
    original_publish = Draft.publish

    def simulate_crash(draft: Draft) -> None:
        if published:
            original_publish(draft)
        raise OSError("power cut")

    landing_dir = land(ORDER_HEADERS, header(1, "2016-01-01 11:00", amount_paid=5))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Draft, "publish", simulate_crash)
        count_order_files(warehouse, landing_dir)
    land(
        ORDER_HEADERS,
        header(2, "2015-12-31 12:00", received_at="2016-06-01", amount_paid=2),
    )
    count_order_files(warehouse, landing_dir)
    totals = collect_sorted_rows(warehouse.read(WINDOW_TOTALS))
    assert totals == [(at("2016-01-01 12:00"), "S1", 2, Decimal(7), 1)]
    assert warehouse.release().number == 2


def test_stream_fails_instead_of_skipping_rolled_back_batch(warehouse, land):
    route_line_files(warehouse, land(ORDER_LINES, line(1, 1, "2016-01-01")))
    warehouse.roll_back(0)
    with pytest.raises(StreamingQueryException, match="lost batch 0"):
        route_line_files(warehouse, land(ORDER_LINES, line(2, 1, "2016-01-01")))


def test_upsert_ignores_stale_record_in_later_batch(warehouse, land):
    null_id_record = make_record(9, "2016-01-01")
    newer_record = make_record(2, "2016-01-02", client_id=5, segment="new")
    older_record = make_record(3, "2016-01-01", client_id=5, segment="old")
    upsert_client_files(warehouse, land(CLIENT_RECORDS, newer_record, null_id_record))
    other_client_record = make_record(4, "2016-01-01", client_id=1)
    upsert_client_files(
        warehouse,
        land(CLIENT_RECORDS, older_record, other_client_record, null_id_record),
    )
    clients = collect_sorted_rows(
        warehouse.read(LIVE_CLIENTS), "client_key", "client_id", "segment"
    )
    assert clients == [(1, 5, "NEW"), (2, 1, "UNKNOWN")]
    assert collect_sorted_rows(warehouse.read(LIVE_CLIENT_QUARANTINE), "record_id") == [
        (9,)
    ]


def test_unmatched_lines_and_headers_stay_pending_until_timeout(warehouse, land):
    land(ORDER_HEADERS, header(1, "2016-01-01"), header(9, "2016-01-01"))
    early_lines = (
        line(2, 2, "2016-01-01"),
        line(3, 3, "2016-01-01"),
        line(4, 4, "2016-01-01"),
    )
    match_order_files(warehouse, land(ORDER_LINES, *early_lines))
    assert warehouse.read(PENDING_LINES).count() == 3

    land(ORDER_HEADERS, header(2, "2016-01-02"), header(3, "2016-01-02 00:00:01"))
    match_order_files(warehouse, land(ORDER_LINES, line(1, 1, "2016-01-02")))
    expected = [(1, True), (2, True), (3, False), (4, False)]
    assert (
        collect_sorted_rows(
            read_match_results(warehouse.release()), "line_id", "matched"
        )
        == expected
    )

    match_order_files(
        warehouse, land(ORDER_LINES, *early_lines, line(5, 5, "2016-02-01"))
    )
    assert (
        collect_sorted_rows(
            read_match_results(warehouse.release()), "line_id", "matched"
        )
        == expected
    )
    assert collect_sorted_rows(warehouse.read(PENDING_LINES), "line_id") == [(5,)]
    assert warehouse.read(PENDING_HEADERS).isEmpty()


def test_run_stays_open_until_all_steps_are_logged(spark, warehouse, land):
    job_steps_df = make_df(
        spark, "job_id bigint, step_id int", [(1, 1), (1, 2), (1, 2)]
    )
    run_ts = "2016-06-01 12:00"
    cases = [
        (outcome(2, 1, run_ts, 2), ("open", 1)),
        (outcome(1, 1, run_ts, 1), ("succeeded", 2)),
        (outcome(3, 1, run_ts, 1, error_number=5), ("failed", 2)),
    ]
    for step_outcome, expected_status in cases:
        follow_log_files(warehouse, land(STEP_OUTCOMES, step_outcome), job_steps_df)
        assert collect_sorted_rows(
            warehouse.read(RUN_STATUS), "status", "steps_seen"
        ) == [expected_status]


def test_every_line_is_counted_in_closed_run_open_run_or_as_late(warehouse, land):
    first_run_ts = at("2016-03-13 12:00")
    second_run_ts = at("2016-03-14 12:00")
    on_time_line = line(1, 1, "2016-03-13 02:30")
    late_line = line(4, 1, "2016-03-13 11:00")

    def ingest_and_collect_deliveries(*lines: dict) -> list[tuple]:
        close_runs(warehouse, land(ORDER_LINES, *lines))
        return collect_sorted_rows(run_deliveries(warehouse.release()))

    assert ingest_and_collect_deliveries(
        on_time_line, line(2, 1, "2016-03-13 12:59")
    ) == [
        (first_run_ts, False, 1, 0, 10, 0),
        (second_run_ts, False, 1, 0, 10, 0),
    ]
    assert ingest_and_collect_deliveries(on_time_line, line(3, 1, "2016-03-13 13:00"))[
        0
    ] == (first_run_ts, True, 1, 1, 10, 0)
    assert ingest_and_collect_deliveries(
        on_time_line, late_line, late_line, line(5, 1, "1900-01-01")
    ) == [
        (at("1900-01-01 12:00"), True, 0, 0, 0, 1),
        (first_run_ts, True, 1, 1, 10, 1),
        (second_run_ts, False, 2, 0, 20, 0),
    ]
    assert collect_sorted_rows(
        warehouse.read(DELIVERY_LEDGER).where("late"), "line_id"
    ) == [(4,), (5,)]


def test_pre_epoch_line_is_counted_in_first_batch(warehouse, land):
    close_runs(
        warehouse, land(ORDER_LINES, line(1, 1, "1900-01-01"), line(2, 1, "2016-01-01"))
    )
    closed_runs_df = run_deliveries(warehouse.release()).where("closed")
    assert collect_sorted_rows(closed_runs_df, "run_ts", "line_count") == [
        (at("1900-01-01 12:00"), 1)
    ]


def test_batch_skips_header_files_that_cannot_match(spark, warehouse, land, tmp_path):
    headers_dir = tmp_path / "source/order_headers.parquet"
    write_feed_file(
        headers_dir, ORDER_HEADERS, [header(n, "2016-01-01") for n in range(100, 200)]
    )
    corrupt_data_pages(headers_dir)
    write_feed_file(headers_dir, ORDER_HEADERS, [header(300, "2016-01-01")])
    headers_df = ORDER_HEADERS.read(spark, str(headers_dir.parent))
    dimension_dfs = [
        make_df(spark, f"{dimension}_id bigint, {dimension}_key bigint", [])
        for dimension in ("client", "product")
    ]
    for order_id in (5, 300):
        landing_dir = land(ORDER_LINES, line(order_id, order_id, "2016-01-01"))
        load_line_files(warehouse, landing_dir, headers_df, *dimension_dfs)
    assert collect_sorted_rows(warehouse.read(STREAMED_SALES), "line_id") == [(300,)]
    assert collect_sorted_rows(warehouse.read(LINES_WITHOUT_HEADER), "line_id") == [
        (5,)
    ]
