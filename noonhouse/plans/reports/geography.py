"""Sales reports over the territory hierarchy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, year

from noonhouse.functions.measures import MONEY_TYPE, total
from noonhouse.functions.text import empty_to_unknown
from noonhouse.operators.graphs import find_ancestors
from noonhouse.operators.joins import lookup
from noonhouse.operators.sales import join_headers
from noonhouse.plans.inputs import read_clients, read_lines, with_geography
from noonhouse.sources.feeds import ORDER_HEADERS, TERRITORIES


def top_products_by_region(
    spark: SparkSession, source_dir: str, top: int = 10
) -> DataFrame:
    """Return the top products by net amount for each client region and year."""
    clients = read_clients(spark, source_dir, "nation_id")
    regions = with_geography(clients, TERRITORIES.read(spark, source_dir))
    headers = lookup(
        ORDER_HEADERS.read(spark, source_dir), regions, "client_id"
    ).withColumns(
        {
            "region_name": empty_to_unknown("region_name"),
            "sale_year": year("ordered_at"),
        }
    )
    product_totals = (
        join_headers(read_lines(spark, source_dir), headers)
        .where("product_id IS NOT NULL")
        .groupBy("region_name", "sale_year", "product_id")
        .agg(total("net_amount").alias("net_amount"))
    )
    # Spark applies the limit in every task before the shuffle, so no task ranks a whole region.
    rank_window = Window.partitionBy("region_name", "sale_year").orderBy(
        desc("net_amount"), "product_id"
    )
    ranked = product_totals.withColumn("sales_rank", row_number().over(rank_window))
    return ranked.where(f"sales_rank <= {top}").select(
        "region_name", "sale_year", "sales_rank", "product_id", "net_amount"
    )


def territory_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate orders, buyers and payments for each territory, including its descendants.

    Each client belongs to one territory, so buyer counts are additive like the other measures and
    can be pre-aggregated to one row per territory before rolling up the hierarchy.
    """
    client_totals = (
        ORDER_HEADERS.read(spark, source_dir)
        .groupBy("client_id")
        .agg(count("*").alias("orders"), F.sum("amount_paid").alias("paid"))
        .join(read_clients(spark, source_dir, "nation_id"), "client_id")
    )
    territory_totals = client_totals.groupBy(col("nation_id").alias("node")).agg(
        F.sum("orders").alias("orders"),
        count("*").alias("buyers"),
        F.sum("paid").alias("paid"),
    )
    territories = TERRITORIES.read(spark, source_dir)
    ancestors = find_ancestors(
        territories.selectExpr("territory_id AS node", "parent_id AS parent")
    )
    return (
        lookup(ancestors, territory_totals, "node")
        .groupBy(col("ancestor").alias("territory_id"))
        .agg(
            count("*").alias("territory_count"),
            total("orders", "bigint").alias("order_count"),
            total("buyers", "bigint").alias("buyer_count"),
            total("paid", MONEY_TYPE).alias("paid_amount"),
        )
    )
