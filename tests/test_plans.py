"""Check the physical plan properties that queries need in order to scale."""

import re

import pytest

from noonhouse.catalog import find_query
from noonhouse.plans.quality.orders import select_web_card_orders
from noonhouse.plans.reports.geography import top_products_by_region
from noonhouse.plans.reports.segments import sales_by_segment_type_year
from tests.compare import get_final_plan


def get_scanned_columns(plan: str) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


def test_filters_and_projections_are_pushed_down(spark, awkward_dir):
    plan = get_final_plan(select_web_card_orders(spark, awkward_dir))
    assert "EqualTo(channel,web)" in plan and "EqualTo(payment_code,1)" in plan
    assert get_scanned_columns(plan) == {"order_id", "channel", "payment_code"}
    assert "Exchange" not in plan


def test_segment_report_prunes_unused_columns(spark, awkward_dir):
    assert get_scanned_columns(
        get_final_plan(sales_by_segment_type_year(spark, awkward_dir))
    ) == {
        *(
            "line_id",
            "order_id",
            "product_id",
            "quantity",
            "unit_price",
            "discount_rate",
        ),
        *(
            "client_id",
            "ordered_at",
            "record_id",
            "changed_at",
            "segment",
            "product_type",
        ),
    }


def test_top_n_limit_is_applied_before_shuffle(cluster, awkward_dir):
    plan = get_final_plan(top_products_by_region(cluster, awkward_dir))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "name",
    [
        "audit_runs",
        "late_sales",
        "load_volume_alerts",
        "missed_runs",
        "order_backlog_by_day",
        "orphan_report",
        "products_bought_together",
        "reconcile_source_and_fact",
        "sales_subtotals",
    ],
)
def test_plan_has_no_broadcast_cartesian_product_or_python_udf(
    cluster, awkward_dir, name
):
    plan = get_final_plan(find_query(name)(cluster, awkward_dir))
    assert not re.search("Broadcast|CartesianProduct|EvalPython", plan)
