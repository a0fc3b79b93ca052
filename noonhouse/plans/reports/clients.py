"""Client reports: RFM scores, cohort retention, lapsed clients and distinct buyers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from noonhouse.functions.calendar import (
    FIRST_RUN,
    moment,
    month_start,
    months_between,
    seconds_between,
)
from noonhouse.functions.measures import MONEY_TYPE, total
from noonhouse.operators.ordered import compute_value_ranks
from noonhouse.plans.inputs import read_clients
from noonhouse.sources.feeds import ORDER_HEADERS
from noonhouse.sources.scratch import checkpointed
from noonhouse.sources.warehouse import Table, Warehouse

SCORE_LEVELS = 5

# 2 ** 14 registers: a sketch takes about 16 kB at most and has a standard error of 0.8%.
SKETCH_BITS = 14
BUYER_SKETCHES = Table(
    "buyer_sketches",
    {
        "store_code": "string",
        "sale_month": "date",
        "order_count": "bigint",
        "sketch": "binary",
    },
)


def _read_client_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return ORDER_HEADERS.read(spark, source_dir).where("client_id IS NOT NULL")


def compute_client_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the last order time, order count and amount paid for each client with orders."""
    return (
        _read_client_orders(spark, source_dir)
        .groupBy("client_id")
        .agg(
            F.max("ordered_at").alias("last_order"),
            count("*").alias("order_count"),
            total("amount_paid", MONEY_TYPE).alias("paid_amount"),
        )
    )


def client_value_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score clients from 1 to 5 on recency, frequency and amount paid, using exact quintiles.

    The ranking is only used to find each quintile's upper bound. A client's score is one plus the
    number of bounds it exceeds, which avoids joining the ranks back to the clients.
    """
    clients = checkpointed(compute_client_rfm(spark, source_dir))
    metrics = {
        "recency_score": seconds_between(moment(FIRST_RUN), "last_order"),
        "frequency_score": col("order_count"),
        "value_score": col("paid_amount"),
    }
    client_metrics = clients.withColumns(
        {name: value.cast("decimal(38,6)") for name, value in metrics.items()}
    )
    ranks = compute_value_ranks(
        client_metrics.unpivot([], list(metrics), "name", "value"), ["name"], "value"
    )

    def build_bounds_sql(name: str) -> str:
        bound_exprs = (
            f"max(value) FILTER (WHERE name = '{name}'"
            f" AND (first_rank - 1) * {SCORE_LEVELS} < group_rows * {level})"
            for level in range(1, SCORE_LEVELS)
        )
        return f"array({', '.join(bound_exprs)}) AS {name}"

    bounds = ranks.selectExpr(
        f"struct({', '.join(map(build_bounds_sql, metrics))})"
    ).scalar()
    return client_metrics.withColumn("limits", bounds).selectExpr(
        *clients.columns,
        *(
            f"1 + size(filter(limits.{name}, top -> {name} > top)) AS {name}"
            for name in metrics
        ),
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for client cohorts defined by the month of their first order."""
    client_months = _read_client_orders(spark, source_dir).select(
        "client_id", month_start("ordered_at").alias("month")
    )
    # Both windows have at most one row per month in each partition, regardless of order volume.
    cohort_month = F.min("month").over(Window.partitionBy("client_id"))
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort_month"))
    return (
        client_months.distinct()
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            months_between("cohort_month", "month").alias("month_offset"),
        )
        .agg(count("*").alias("active_clients"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", expr("active_clients / cohort_size"))
    )


def lapsed_clients(
    spark: SparkSession, source_dir: str, since: datetime = datetime(2016, 1, 1)
) -> DataFrame:
    """Return known clients who ordered before ``since`` and have not ordered from then on.

    The last order time determines both conditions, so a single semi join is enough.
    """
    former_buyers = compute_client_rfm(spark, source_dir).where(
        col("last_order") < moment(since)
    )
    clients = read_clients(spark, source_dir, "client_name")
    return clients.join(former_buyers, "client_id", "left_semi")


def approx_distinct_buyers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per store and month, per store and overall.

    One HyperLogLog sketch is stored per store and month; totals are unions of stored sketches.
    """
    sketches = (
        _read_client_orders(spark, source_dir)
        .groupBy("store_code", month_start("ordered_at").alias("sale_month"))
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("client_id", SKETCH_BITS).alias("sketch"),
        )
    )
    with Warehouse(spark, warehouse_dir).draft() as draft:
        stored_sketches = draft.replace(BUYER_SKETCHES, sketches)
    return stored_sketches.rollup("store_code", "sale_month").agg(
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )
