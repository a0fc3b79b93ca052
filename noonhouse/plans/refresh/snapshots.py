"""Initial full load of a star schema from source snapshots rather than change feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from noonhouse.functions.calendar import date_key
from noonhouse.functions.measures import total
from noonhouse.functions.text import clean_label, clean_name
from noonhouse.operators.dimensions import (
    generate_surrogate_keys,
    with_surrogate_key,
    with_unknown_member,
)
from noonhouse.operators.joins import lookup
from noonhouse.session import run_concurrently
from noonhouse.sources.feeds import CUSTOMER, LINEITEM, NATION, ORDERS, PART, REGION
from noonhouse.sources.warehouse import Draft, Table, Warehouse

SNAPSHOT_CLIENTS = Table(
    "snapshot_dim_client",
    {
        "client_key": "bigint",
        "client_id": "bigint",
        "client_name": "string",
        "segment": "string",
        "acct_balance": "double",
        "nation_name": "string",
        "region_name": "string",
    },
)
SNAPSHOT_PRODUCTS = Table(
    "snapshot_dim_product",
    {
        "product_key": "bigint",
        "product_id": "bigint",
        "product_name": "string",
        "brand": "string",
        "product_type": "string",
        "pack_size": "int",
        "retail_price": "double",
    },
)
SNAPSHOT_SALES = Table(
    "snapshot_fact_sales",
    {
        "order_id": "bigint",
        "line_number": "int",
        "client_key": "bigint",
        "product_key": "bigint",
        "date_key": "int",
        "quantity": "double",
        "gross_amount": "double",
        "net_amount": "double",
    },
)


def _read_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    regions = REGION.read(spark, source_dir).withColumnRenamed(
        "r_regionkey", "n_regionkey"
    )
    nations = NATION.read(spark, source_dir).withColumnRenamed(
        "n_nationkey", "c_nationkey"
    )
    geography = nations.join(regions, "n_regionkey", "left")
    return lookup(CUSTOMER.read(spark, source_dir), geography, "c_nationkey").select(
        col("c_custkey").alias("client_id"),
        clean_name("c_name").alias("client_name"),
        clean_label("c_mktsegment").alias("segment"),
        col("c_acctbal").alias("acct_balance"),
        clean_name("n_name").alias("nation_name"),
        clean_name("r_name").alias("region_name"),
    )


def _read_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return PART.read(spark, source_dir).select(
        col("p_partkey").alias("product_id"),
        clean_name("p_name").alias("product_name"),
        clean_label("p_brand").alias("brand"),
        clean_label("p_type").alias("product_type"),
        col("p_size").alias("pack_size"),
        col("p_retailprice").alias("retail_price"),
    )


def _read_sales(
    spark: SparkSession, source_dir: str, clients: DataFrame, products: DataFrame
) -> DataFrame:
    orders = ORDERS.read(spark, source_dir).select(
        col("o_orderkey").alias("order_id"),
        col("o_custkey").alias("client_id"),
        date_key("o_orderdate").alias("date_key"),
    )
    lines = LINEITEM.read(spark, source_dir).selectExpr(
        "l_orderkey AS order_id",
        "l_linenumber AS line_number",
        "l_partkey AS product_id",
        "l_quantity AS quantity",
        "l_extendedprice AS gross_amount",
        "l_extendedprice * (1 - coalesce(l_discount, 0)) AS net_amount",
    )
    orders = with_surrogate_key(orders, clients, "client_id", "client_key")
    lines = with_surrogate_key(lines, products, "product_id", "product_key")
    return lookup(lines, orders, "order_id", "inner")


def _write_dimension(
    draft: Draft, table: Table, members: DataFrame, entity: str
) -> DataFrame:
    keyed_members = generate_surrogate_keys(members, f"{entity}_id", f"{entity}_key")
    return draft.replace(table, with_unknown_member(keyed_members, f"{entity}_key"))


def load_snapshots(warehouse: Warehouse, source_dir: str) -> None:
    """Overwrite all three star schema tables atomically, since surrogate keys are regenerated."""
    spark = warehouse.spark
    clients = _read_clients(spark, source_dir)
    products = _read_products(spark, source_dir)
    with warehouse.draft() as draft:
        dimensions = run_concurrently(
            spark,
            lambda: _write_dimension(draft, SNAPSHOT_CLIENTS, clients, "client"),
            lambda: _write_dimension(draft, SNAPSHOT_PRODUCTS, products, "product"),
        )
        draft.replace(SNAPSHOT_SALES, _read_sales(spark, source_dir, *dimensions))


def load_star_from_snapshots(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the star schema from snapshots and aggregate sales by segment, product type and year.

    Snapshot amounts are doubles; NaN and infinite values are excluded from the sums.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_snapshots(warehouse, source_dir)
    release = warehouse.release()
    sales = lookup(
        release.read(SNAPSHOT_SALES), release.read(SNAPSHOT_CLIENTS), "client_key"
    )
    sales = lookup(sales, release.read(SNAPSHOT_PRODUCTS), "product_key")
    finite_net = expr("if(abs(net_amount) < double('inf'), net_amount, NULL)")
    sale_year = expr("int(floor(date_key / 10000)) AS sale_year")
    return sales.groupBy("segment", "product_type", sale_year).agg(
        count("*").alias("line_count"), total(finite_net, "double").alias("net_amount")
    )
