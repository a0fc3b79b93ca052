"""Product reports: ABC classification, list price variance and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from noonhouse.functions.measures import AMOUNT_TYPE, MONEY_TYPE, total
from noonhouse.operators.baskets import find_frequent_pairs
from noonhouse.operators.changes import get_versions
from noonhouse.operators.joins import as_of_join, lookup
from noonhouse.operators.ordered import group_sum, row_number, running_sum, scan
from noonhouse.operators.sales import deduplicate_lines
from noonhouse.plans.inputs import read_sales
from noonhouse.sources.feeds import ORDER_LINES, PRODUCT_RECORDS
from noonhouse.sources.scratch import written

# A product is in class A or B if the revenue share of higher-ranked products is below this percent.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank products by net sales and classify them by cumulative share (N if net sales <= 0)."""
    sales = read_sales(spark, source_dir).select("product_id", "net_amount")
    product_ids = PRODUCT_RECORDS.read(spark, source_dir).select("product_id")
    product_totals = (
        sales.unionByName(product_ids, allowMissingColumns=True)
        .where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(total("net_amount").alias("net_amount"))
    )
    non_negative_net = expr("greatest(net_amount, 0)")
    ranked = scan(
        product_totals.withColumn("best_first", -col("net_amount")),
        [],
        ["best_first", "product_id"],
        place=row_number(),
        earned_so_far=running_sum(non_negative_net),
        earned=group_sum(non_negative_net),
    )
    return ranked.selectExpr(
        "product_id",
        "net_amount",
        "if(net_amount > 0, place, NULL) AS sales_rank",
        f"CAST(if(net_amount > 0, earned_so_far, NULL) AS {AMOUNT_TYPE}) AS running_net",
        f"""CASE
            WHEN net_amount <= 0 THEN 'N'
            WHEN (earned_so_far - net_amount) * 100 < earned * {CLASS_A_PERCENT} THEN 'A'
            WHEN (earned_so_far - net_amount) * 100 < earned * {CLASS_B_PERCENT} THEN 'B'
            ELSE 'C'
        END AS abc_class""",
    )


def list_price_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each product's charged prices with the list price as of each line's entry time."""
    lines = ORDER_LINES.read(spark, source_dir)
    lines = lines.select(
        "line_id", "product_id", "entered_at", "quantity", "unit_price"
    ).dropna()
    prices = get_versions(
        PRODUCT_RECORDS.read(spark, source_dir), "product_id", "retail_price"
    )
    priced = as_of_join(
        deduplicate_lines(lines), prices, "product_id", "entered_at", "line_id"
    )
    return priced.groupBy("product_id").agg(
        expr("count(*) AS line_count"),
        expr("count_if(retail_price IS NULL) AS unpriced_lines"),
        expr("count_if(unit_price < retail_price) AS below_list"),
        expr("count_if(unit_price > retail_price) AS above_list"),
        total(expr("quantity * (unit_price - retail_price)"), MONEY_TYPE).alias(
            "variance_amount"
        ),
    )


def products_bought_together(
    spark: SparkSession, source_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that occur in at least ``min_orders`` orders, with support and lift."""
    lines = ORDER_LINES.read(spark, source_dir)
    items = lines.selectExpr("order_id AS basket", "product_id AS item").dropna()
    # Prune products with too few lines before pairing, since they cannot be in a frequent pair.
    infrequent_items = items.groupBy("item").count().where(f"count < {min_orders}")
    basket_items = written(
        lookup(items, infrequent_items, "item", "left_anti").distinct()
    )
    pairs = find_frequent_pairs(basket_items, min_orders)
    support = basket_items.groupBy("item").count()
    for side in "ab":
        pairs = lookup(
            pairs, support.toDF(f"item_{side}", f"orders_{side}"), f"item_{side}"
        )
    total_orders = items.selectExpr("count(DISTINCT basket)").scalar()
    return pairs.withColumn("all_orders", total_orders).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "baskets AS pair_orders",
        "orders_a",
        "orders_b",
        "double(baskets) * all_orders / (double(orders_a) * orders_b) AS lift",
    )
