"""Shared input views over the source feeds. Spark reads only the columns that a job uses."""

from pyspark.sql import DataFrame, SparkSession

from noonhouse.functions.text import normalize_text, empty_to_unknown
from noonhouse.operators.changes import get_current_state
from noonhouse.operators.joins import lookup, optional_lookup
from noonhouse.operators.sales import deduplicate_lines, join_headers
from noonhouse.sources.feeds import (
    CLIENT_RECORDS,
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCT_RECORDS,
)


def read_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read and deduplicate the order lines."""
    return deduplicate_lines(ORDER_LINES.read(spark, source_dir))


def read_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read deduplicated order lines inner-joined to their headers, with computed amounts."""
    return join_headers(
        read_lines(spark, source_dir), ORDER_HEADERS.read(spark, source_dir)
    )


def read_clients(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Read the id and requested columns from each client's latest record."""
    return get_current_state(
        CLIENT_RECORDS.read(spark, source_dir), "client_id", *columns
    )


def read_products(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Read the id and requested columns from each product's latest record."""
    return get_current_state(
        PRODUCT_RECORDS.read(spark, source_dir), "product_id", *columns
    )


def with_labels(
    rows: DataFrame, dimension: DataFrame, on: str, often_null: bool = False
) -> DataFrame:
    """Add the dimension's text columns as normalized labels, using UNKNOWN for unmatched rows."""
    label_cols = [name for name in dimension.columns if name != on]
    normalized = dimension.withColumns(
        {name: normalize_text(name) for name in label_cols}
    )
    joined = (optional_lookup if often_null else lookup)(rows, normalized, on)
    return joined.withColumns({name: empty_to_unknown(name) for name in label_cols})


def with_geography(clients: DataFrame, territories: DataFrame) -> DataFrame:
    """Add each client's nation and parent region names, using UNKNOWN where missing."""
    regions = territories.selectExpr(
        "territory_id AS parent_id", "territory_name AS region_name"
    )
    nations = territories.join(regions, "parent_id", "left").selectExpr(
        "territory_id AS nation_id", "territory_name AS nation_name", "region_name"
    )
    return lookup(clients, nations, "nation_id").withColumns(
        {name: empty_to_unknown(name) for name in ("nation_name", "region_name")}
    )
