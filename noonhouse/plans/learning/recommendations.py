"""Next-purchase product recommendations for each client.

A purchase is modelled in two steps: the client picks a product type, then a product of that type
by popularity. Type preferences are estimated from the client's purchases and smoothed toward the
global distribution. Since the ranking within a type is the same for all clients, the exact top N
can be taken from the top of a few ranked lists without scoring every client-product pair.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from noonhouse.functions.calendar import moment
from noonhouse.functions.text import clean_label
from noonhouse.operators.changes import get_current_state
from noonhouse.operators.joins import lookup, union_all
from noonhouse.operators.ordered import group_sum, row_number, scan
from noonhouse.operators.sales import join_headers
from noonhouse.session import get_shuffle_partitions
from noonhouse.sources.feeds import ORDER_HEADERS, ORDER_LINES, PRODUCT_RECORDS
from noonhouse.sources.scratch import written

# Weight of the global prior, as an equivalent number of the client's own purchases.
PRIOR_PURCHASES = 10.0
# Labels are never empty, so this sentinel cannot collide with a product type.
_ALL_TYPES = ""
_BOTH_LISTS = f"explode(array(product_type, '{_ALL_TYPES}')) AS list"
_RANKS_PER_TASK = 10_000


def read_first_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first purchase time per client and product. Duplicate lines have no effect."""
    lines = ORDER_LINES.read(spark, source_dir).where("product_id IS NOT NULL")
    headers = ORDER_HEADERS.read(spark, source_dir).where("client_id IS NOT NULL")
    sales = join_headers(lines, headers)
    return sales.groupBy("client_id", "product_id").agg(
        F.min("ordered_at").alias("ordered_at")
    )


def get_active_products(records: DataFrame) -> DataFrame:
    """Return the id and type of each product that is still on sale."""
    products = get_current_state(
        records, "product_id", "removed", "product_type"
    ).where("NOT removed")
    return products.select(
        "product_id", clean_label("product_type").alias("product_type")
    )


def recommend(
    purchases: DataFrame,
    catalogue: DataFrame,
    top: int,
    prior_purchases: float = PRIOR_PURCHASES,
) -> DataFrame:
    """Return each client's ``top`` unpurchased products with their next-purchase probability.

    ``purchases`` must be unique by client and product, and is read more than once.
    """
    product_ranks = written(_rank_by_popularity(purchases, catalogue))
    purchase_counts = written(_count_purchases_by_type(purchases, catalogue))
    total_buyers = product_ranks.selectExpr("max(list_buyers)").scalar()
    type_affinity = f"if(list = '{_ALL_TYPES}', 0, bought / list_buyers)"
    candidates = (
        lookup(
            _generate_candidate_ranks(purchase_counts, top),
            product_ranks,
            ["list", "place"],
            "inner",
        )
        .withColumn("all_buyers", total_buyers)
        .selectExpr(
            "client_id",
            "product_id",
            f"buyers * ({type_affinity} + {prior_purchases!r}D / all_buyers) AS appeal",
        )
    )
    # Union in past purchases with a null score, so the aggregation excludes those products.
    unpurchased = (
        candidates.unionByName(
            purchases.selectExpr("client_id", "product_id", "NULL AS appeal")
        )
        .groupBy("client_id", "product_id")
        .agg(expr("if(count(appeal) = count(*), max(appeal), NULL) AS appeal"))
        .where("appeal IS NOT NULL")
    )
    score_window = Window.partitionBy("client_id").orderBy(desc("appeal"), "product_id")
    ranked = unpurchased.withColumn("choice_no", F.row_number().over(score_window))
    return (
        ranked.where(f"choice_no <= {top}")
        .join(purchase_counts.where(f"list = '{_ALL_TYPES}'"), "client_id")
        .selectExpr(
            "client_id",
            "choice_no",
            "product_id",
            f"appeal / (bought + {prior_purchases!r}D) AS probability",
        )
    )


def _rank_by_popularity(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rank sold products (``place``) by number of ``buyers``, within their type and overall."""
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    return scan(
        catalogue.join(buyer_counts, "product_id").selectExpr(
            "*", "-buyers AS best_first", _BOTH_LISTS
        ),
        ["list"],
        ["best_first", "product_id"],
        place=row_number(),
        list_buyers=group_sum("buyers"),
    )


def _count_purchases_by_type(purchases: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count the products each client has ``bought``, per product type and overall."""
    exploded = lookup(purchases, catalogue, "product_id").selectExpr(
        "client_id", _BOTH_LISTS
    )
    return exploded.groupBy("client_id", "list").agg(count("*").alias("bought"))


def _generate_candidate_ranks(purchase_counts: DataFrame, top: int) -> DataFrame:
    """Generate enough ranks per client and list to cover the ``top`` unpurchased products.

    Clients with many purchases need many ranks, so these are split across tasks to avoid skew.
    """
    chunk_size = _RANKS_PER_TASK
    chunks = purchase_counts.selectExpr(
        "*", f"explode(sequence(1, bought + {top}, {chunk_size})) AS start"
    )
    num_partitions = get_shuffle_partitions(purchase_counts.sparkSession)
    return chunks.repartition(num_partitions, "client_id", "start").selectExpr(
        *purchase_counts.columns,
        f"explode(sequence(start, least(start + {chunk_size - 1}, bought + {top}))) AS place",
    )


def recommend_products(
    spark: SparkSession, source_dir: str, top: int = 10
) -> DataFrame:
    """Recommend the ``top`` active, unpurchased products to each client with a purchase history."""
    catalogue = get_active_products(PRODUCT_RECORDS.read(spark, source_dir))
    return recommend(
        written(read_first_purchases(spark, source_dir).drop("ordered_at")),
        catalogue,
        top,
    )


def backtest_recommendations(
    spark: SparkSession,
    source_dir: str,
    cutoff: datetime = datetime(2016, 4, 1),
    top: int = 10,
) -> DataFrame:
    """Compute the hit rate of recommendations made at a cutoff against later purchases.

    Returns one row for the model and one for the best-seller baseline it should outperform.
    """
    purchases = written(read_first_purchases(spark, source_dir))
    before_cutoff = col("ordered_at") < moment(cutoff)
    records = PRODUCT_RECORDS.read(spark, source_dir)
    catalogue = get_active_products(records.where(col("received_at") < moment(cutoff)))
    # A very large prior reduces the model to global popularity.
    recommendations = union_all(
        recommend(purchases.where(before_cutoff), catalogue, top, prior).withColumn(
            "method", lit(method)
        )
        for method, prior in (("taste", PRIOR_PURCHASES), ("best_sellers", 1e30))
    )
    return (
        recommendations.join(
            purchases.where(~before_cutoff), ["client_id", "product_id"], "left"
        )
        .groupBy("method")
        .agg(count("*").alias("recommended"), count("ordered_at").alias("bought_later"))
        .withColumn("hit_rate", expr("bought_later / recommended"))
    )
