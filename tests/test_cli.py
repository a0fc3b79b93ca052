"""End-to-end tests for the warehouse CLI."""

import pytest

from noonhouse.cli import get_latest_scheduled_run, main
from tests.builders import at, make_correction, header, line, make_record
from tests.compare import collect_sorted_rows


def test_default_run_is_most_recent_noon():
    assert get_latest_scheduled_run(at("2016-02-02 11:59")) == at("2016-02-01 12:00")
    assert get_latest_scheduled_run(at("2016-02-02 12:00")) == at("2016-02-02 12:00")


def test_maintenance_and_reload_fix_reconciliation_mismatches(
    spark, warehouse, feeds, capsys
):
    day = "2016-02-01"
    source = feeds(
        client_records=[make_record(1, day, client_id=7, segment="trade")],
        order_headers=[header(1, day, client_id=7)],
        order_lines=[line(1, 1, day), line(2, 1, day)],
        line_corrections=[make_correction(1, 2, day, quantity=3, unit_price=7)],
    )

    def run_cli(*args: str) -> str:
        assert main([*args, "--warehouse", warehouse.root]) == 0
        return capsys.readouterr().out

    log = run_cli("refresh", "--source", source, "--run-ts", "2016-03-01 12:00")
    assert log.count("succeeded") == run_cli("log").count("succeeded") == 3
    assert run_cli("audit").count("succeeded") == 1
    assert day in run_cli("reconcile", "--source", source)
    run_cli("upkeep", "--source", source)
    assert day not in run_cli("reconcile", "--source", source)
    report = run_cli("report")
    assert "TRADE" in report and "31.0000" in report

    feeds(order_lines=[line(3, 1, day)])
    assert day in run_cli("reconcile", "--source", source)
    run_cli("reload", "--source", source, "--days", day, day)
    report = run_cli("report")
    assert "TRADE" in report and "41.0000" in report
    assert "/fact_sales/write=" in run_cli("unused", "--keep", "1")


def test_failed_refresh_returns_exit_code_one(warehouse, tmp_path, capsys):
    assert (
        main(
            [
                "refresh",
                "--source",
                f"{tmp_path}/missing",
                "--warehouse",
                warehouse.root,
            ]
        )
        == 1
    )
    assert "step 1 (clients) failed" in capsys.readouterr().err


def test_runs_query_by_name(spark, feeds, tmp_path):
    source = feeds(
        order_headers=[header(1, "2016-02-01", payment_code=1), header(2, "2016-02-01")]
    )
    output = str(tmp_path / "output")
    assert (
        main(
            ["query", "select_web_card_orders", "--source", source, "--output", output]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output)) == [(1,)]
    with pytest.raises(SystemExit):
        main(["query", "run_refresh", "--source", source])
