"""Data quality gate that rejects the whole batch of order lines if any line fails validation."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from noonhouse.functions.measures import total
from noonhouse.operators.gates import (
    DataQualityError,
    build_check_report,
    enforce_checks,
)
from noonhouse.operators.joins import lookup
from noonhouse.sources.feeds import ORDER_HEADERS, ORDER_LINES
from noonhouse.sources.warehouse import Table, Warehouse

# Failure conditions. A comparison with null is never true, so only IS NULL checks catch nulls.
LINE_CHECKS = {
    "no_header": "has_header IS NULL",
    "null_product": "product_id IS NULL",
    "null_measure": "quantity IS NULL OR unit_price IS NULL",
    "quantity": "quantity <= 0",
    "price": "unit_price < 0",
    "discount": "discount_rate < 0 OR discount_rate > 1",
}

GATE_REPORT = Table(
    "sales_gate_report",
    {
        "check_name": "string",
        "bad_rows": "bigint",
        "checked_rows": "bigint",
        "passed": "boolean",
        "gate_open": "boolean",
    },
)
CHECKED_LINES = Table("checked_lines", ORDER_LINES.columns)


def check_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Count the rows that fail each check, including duplicates."""
    line_counts = lines.groupBy(
        "line_id", "order_id", "product_id", "quantity", "unit_price", "discount_rate"
    ).agg(count("*").alias("copies"))
    line_counts = lookup(
        line_counts, headers.selectExpr("order_id", "true AS has_header"), "order_id"
    )
    failure_exprs = {"repeated_line": "copies - 1"} | {
        name: f"if({condition}, copies, 0)" for name, condition in LINE_CHECKS.items()
    }
    checks = {
        name: total(F.expr(expr), "bigint") for name, expr in failure_exprs.items()
    }
    return build_check_report(
        line_counts, checks, checked_rows=total("copies", "bigint")
    )


def validate_and_load(
    warehouse: Warehouse, lines: DataFrame, headers: DataFrame
) -> None:
    """Publish the check report, then publish the lines or raise ``DataQualityError`` on failure."""
    with warehouse.draft() as draft:
        report = draft.replace(GATE_REPORT, check_lines(lines, headers))
    enforce_checks(dict(report.select("check_name", "bad_rows").collect()))
    with warehouse.draft() as draft:
        draft.replace(CHECKED_LINES, lines)


def sales_quality_gate(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate all order lines, load them if they pass, and return the report in either case."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines = ORDER_LINES.read(spark, source_dir)
    headers = ORDER_HEADERS.read(spark, source_dir)
    with suppress(DataQualityError):
        validate_and_load(warehouse, lines, headers)
    return warehouse.read(GATE_REPORT)
