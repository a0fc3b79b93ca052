"""Sales by client segment and product type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    expr,
    grouping_id,
    year,
)

from noonhouse.functions.measures import net_amount, total
from noonhouse.functions.text import normalize_text, empty_to_unknown
from noonhouse.operators.changes import get_versions
from noonhouse.operators.joins import as_of_join, lookup
from noonhouse.operators.sales import join_headers
from noonhouse.plans.inputs import read_clients, read_lines, read_products, with_labels
from noonhouse.plans.refresh.star import DIM_CLIENT, DIM_PRODUCT, FACT_SALES
from noonhouse.sources.feeds import CLIENT_RECORDS, ORDER_HEADERS
from noonhouse.sources.warehouse import Release

GROUP_COLUMNS = ("segment", "product_type", "sale_year")


def _read_labelled_inputs(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read source lines with their current product type, and headers with segment and year.

    The segment is looked up per order, before joining to the lines, which are several times larger.
    """
    segments = read_clients(spark, source_dir, "segment")
    types = read_products(spark, source_dir, "product_type")
    headers = ORDER_HEADERS.read(spark, source_dir)
    headers = with_labels(headers, segments, "client_id", often_null=True)
    lines = with_labels(read_lines(spark, source_dir), types, "product_id")
    return lines, headers.withColumn("sale_year", year("ordered_at"))


def read_labelled_fact(release: Release) -> DataFrame:
    """Read the fact table, adding sale year and the segment and product type from dimensions."""
    segments = release.read(DIM_CLIENT).select("client_key", "segment")
    types = release.read(DIM_PRODUCT).select("product_key", "product_type")
    sales = lookup(
        lookup(release.read(FACT_SALES), types, "product_key"), segments, "client_key"
    )
    return sales.withColumn("sale_year", expr("int(date_key DIV 10000)"))


def compute_segment_totals(sales: DataFrame) -> DataFrame:
    """Aggregate lines, orders, units and net amount of labelled sales by segment, type and year."""
    return sales.groupBy(*GROUP_COLUMNS).agg(
        count("*").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        total("quantity", "bigint").alias("units"),
        total("net_amount").alias("net_amount"),
    )


def sales_by_segment_type_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the main report: lines, orders, units and net sales by segment, type and year."""
    lines, headers = _read_labelled_inputs(spark, source_dir)
    # Pre-aggregate by order and product type to avoid join skew and a distinct count of orders.
    order_type_totals = lines.groupBy("order_id", "product_type").agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum(net_amount()).alias("net_amount"),
    )
    return (
        order_type_totals.join(headers, "order_id")
        .groupBy(*GROUP_COLUMNS)
        .agg(
            F.sum("line_count").alias("line_count"),
            count("*").alias("order_count"),
            total("units", "bigint").alias("units"),
            total("net_amount").alias("net_amount"),
        )
    )


def sales_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up sales and distinct buyers by segment, type and year to subtotals and grand total."""
    # A rollup duplicates each row once per level, so pre-aggregate the lines by buyer.
    buyer_totals = (
        join_headers(*_read_labelled_inputs(spark, source_dir))
        .groupBy(*GROUP_COLUMNS, "client_id")
        .agg(count("*").alias("line_count"), F.sum("net_amount").alias("net_amount"))
    )
    totals = buyer_totals.rollup(*GROUP_COLUMNS).agg(
        bit_count(grouping_id()).alias("total_level"),
        F.sum("line_count").alias("line_count"),
        count_distinct("client_id").alias("buyer_count"),
        total("net_amount").alias("net_amount"),
    )
    return totals.select(
        "total_level", *GROUP_COLUMNS, "line_count", "buyer_count", "net_amount"
    )


def sales_by_segment_at_sale_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales by the client's segment at order time and their current segment."""
    order_totals = (
        read_lines(spark, source_dir)
        .groupBy("order_id")
        .agg(count("*").alias("line_count"), F.sum(net_amount()).alias("net_amount"))
    )
    headers = ORDER_HEADERS.read(spark, source_dir).select(
        "order_id", "client_id", "ordered_at"
    )
    versions = get_versions(
        CLIENT_RECORDS.read(spark, source_dir), "client_id", "segment"
    )
    versions = versions.select(
        "client_id", "changed_at", normalize_text("segment").alias("segment_then")
    )
    orders = as_of_join(headers, versions, "client_id", "ordered_at", "order_id")
    orders = with_labels(
        orders, read_clients(spark, source_dir, "segment"), "client_id"
    )
    return (
        orders.join(order_totals, "order_id")
        .groupBy(
            empty_to_unknown("segment_then").alias("segment_then"),
            col("segment").alias("segment_now"),
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            total("net_amount").alias("net_amount"),
        )
    )
