"""Tests for till file staging and quarantine. All lines, valid and malformed, are synthetic."""

from decimal import Decimal
from itertools import count

from noonhouse.plans.intake.deliveries import (
    DELIVERED_LINES,
    INCOMPLETE_DELIVERIES,
    MANIFEST,
    ingest_deliveries,
)
from noonhouse.plans.intake.parsing import TILL_QUARANTINE, TILL_SALES, stage_till_lines
from noonhouse.plans.intake.tills import (
    FACT_TILL_SALES,
    MALFORMED_TILL_LINES,
    load_till_sales,
)
from noonhouse.sources.feeds import TILL_EXPORTS
from tests.builders import at, make_record
from tests.compare import collect_sorted_rows

_line_ids = count()


def make_till_export_rows(
    file_name: str, received_at: str, *raw_lines: str | None
) -> list[dict]:
    file_metadata = {"file_name": file_name, "received_at": received_at}
    return [
        file_metadata
        | {"export_line_id": next(_line_ids), "line_no": line_no, "raw_text": text}
        for line_no, text in enumerate(raw_lines, 1)
    ]


def test_malformed_lines_are_quarantined_with_location_and_first_error(
    spark, warehouse, feeds
):
    reason_by_line = {
        None: "fields",
        "1;20160229;500;;3;2;4;": "fields",
        '"1";20150229;500;;3;2;4': "id",
        "1;20150229;500;;3;x;4": "time",
        "1;20160229;500;;3;٢;4": "number",
    }
    lines = make_till_export_rows(
        "f", "2016-03-01", *reason_by_line, "#till", " 1 ;20160229;500;;3;-2;4,5\r"
    )
    export_lines_df = TILL_EXPORTS.read(spark, feeds(till_exports=lines))
    for _ in range(2):
        stage_till_lines(warehouse, export_lines_df)
    staged_df = warehouse.read(TILL_SALES).drop("export_line_id")
    assert collect_sorted_rows(staged_df) == [
        (1, at("2016-02-29 00:05"), None, 3, -2, Decimal("4.50"))
    ]
    quarantine_df = warehouse.read(TILL_QUARANTINE)
    assert collect_sorted_rows(
        quarantine_df, "file_name", "line_no", "raw_text", "reason"
    ) == [
        ("f", line_no, *error)
        for line_no, error in enumerate(reason_by_line.items(), 1)
    ]


def test_file_is_staged_once_and_only_when_complete(spark, warehouse, feeds):
    deliveries = [
        make_till_export_rows("f", "2016-03-02", "#till", "cut"),
        make_till_export_rows("f", "2016-03-03", "#till", "whole", None, "#END;2\r"),
        make_till_export_rows("f", "2016-03-01", "#till", "older", "#END;1"),
    ]
    for lines in deliveries:
        ingest_deliveries(
            warehouse, TILL_EXPORTS.read(spark, feeds(till_exports=lines))
        )
    statuses = [
        status
        for _, status in collect_sorted_rows(
            warehouse.read(MANIFEST), "received_at", "status"
        )
    ]
    assert statuses == ["repeat", "incomplete", "loaded"]
    assert collect_sorted_rows(warehouse.read(DELIVERED_LINES), "raw_text") == [
        (None,),
        ("whole",),
    ]
    assert collect_sorted_rows(warehouse.read(INCOMPLETE_DELIVERIES), "raw_text") == [
        ("#till",),
        ("cut",),
    ]


def test_till_sales_are_loaded_once_with_dimension_keys_as_of_their_run(
    spark, warehouse, feeds
):
    first_run = at("2016-03-01 12:00")
    second_run = at("2016-03-02 12:00")
    source = feeds(
        client_records=[make_record(1, "2016-03-02", client_id=7)],
        product_records=[make_record(1, "2016-03-01", product_id=3)],
        till_exports=[
            *make_till_export_rows(
                "a", "2016-03-01", "1;20160229;500;7;3;2;4,5", "garbled", "#END;2"
            ),
            *make_till_export_rows("b", "2016-03-01", "2;20160301;0;7;4;-1;3"),
            *make_till_export_rows(
                "a", "2016-03-02", "9;20160229;500;7;3;2;4", "#END;1"
            ),
            *make_till_export_rows("b", first_run, "2;20160301;0;7;4;-1;3", "#END;1"),
        ],
    )
    sales_df = load_till_sales(
        spark, source, warehouse.root, runs=(first_run, second_run, second_run)
    )
    assert collect_sorted_rows(sales_df.drop("export_line_id")) == [
        (1, None, 3, 20160229, 2, 9, first_run),
        (2, 7, None, 20160301, -1, -3, second_run),
    ]
    assert len(warehouse.release().folders_of(FACT_TILL_SALES)) == 2
    assert collect_sorted_rows(
        warehouse.read(MALFORMED_TILL_LINES), "raw_text", "reason"
    ) == [("garbled", "fields")]
    assert collect_sorted_rows(warehouse.read(INCOMPLETE_DELIVERIES), "reason") == [
        ("no trailer",)
    ]
