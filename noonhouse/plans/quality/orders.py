"""Data quality checks and filters on the raw order feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from noonhouse.functions.identifiers import binary_to_uuid, uuid_to_binary
from noonhouse.functions.measures import AMOUNT_TYPE, net_amount
from noonhouse.operators.joins import (
    sample_hot_keys,
    split_by_keys,
    union_all,
    where_not_exists,
)
from noonhouse.operators.ordered import group_size, row_number, scan, scan_small_groups
from noonhouse.operators.sales import deduplicate_lines, find_orphan_lines
from noonhouse.plans.inputs import read_lines
from noonhouse.sources.feeds import (
    CLIENT_RECORDS,
    JOB_DEFINITIONS,
    JOB_SCHEDULES,
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCT_RECORDS,
)

CARD_PAYMENT = 1
PAYMENT_TOLERANCE = "0.01"


def select_web_card_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ids of orders paid by card whose channel is exactly 'web'."""
    headers = ORDER_HEADERS.read(spark, source_dir)
    return headers.where(f"channel = 'web' AND payment_code = {CARD_PAYMENT}").select(
        "order_id"
    )


def check_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders with no lines, unpriced lines, no payment or a payment mismatch."""
    totals = (
        read_lines(spark, source_dir)
        .withColumn("net", net_amount())
        .groupBy("order_id")
        .agg(
            expr("count(*) AS lines"),
            expr("count(net) AS priced"),
            expr("sum(net) AS net"),
        )
    )
    orders = ORDER_HEADERS.read(spark, source_dir).join(totals, "order_id", "left")
    difference = "amount_paid - coalesce(net, 0)"
    return orders.selectExpr(
        "order_id",
        f"""CASE
            WHEN lines IS NULL THEN 'no_lines'
            WHEN priced < lines THEN 'unpriced'
            WHEN amount_paid IS NULL THEN 'no_payment'
            WHEN abs({difference}) > {PAYMENT_TOLERANCE} THEN 'mismatch'
        END AS problem""",
        "coalesce(lines, 0) AS line_count",
        f"CAST(coalesce(net, 0) AS {AMOUNT_TYPE}) AS net_amount",
        f"CAST({difference} AS {AMOUNT_TYPE}) AS difference",
    ).where("problem IS NOT NULL")


def number_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign sequence numbers within each (order_id, line_number), ordered by entry time.

    Except for hot keys, deduplication and numbering share a single shuffle.
    """
    key_cols = ["order_id", "line_number"]
    order_cols = ["entered_at", "line_id"]
    measures = {"line_seq": row_number(), "sharing_lines": group_size()}
    lines = ORDER_LINES.read(spark, source_dir).select(*key_cols, *order_cols)
    hot_keys = sample_hot_keys(lines, key_cols)
    numbered_dfs = []
    if not hot_keys.isEmpty():
        lines, hot_lines = split_by_keys(lines, hot_keys, key_cols)
        numbered_dfs.append(
            scan(hot_lines.distinct(), key_cols, order_cols, **measures)
        )
    numbered_dfs.append(
        scan_small_groups(
            lines.repartition(*key_cols).distinct(), key_cols, order_cols, **measures
        )
    )
    return union_all(numbered_dfs).selectExpr(
        "line_id", *key_cols, "int(line_seq) AS line_seq", "sharing_lines"
    )


def orphan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sales references to missing clients, products and headers, including null ids."""
    headers = ORDER_HEADERS.read(spark, source_dir)
    lines = ORDER_LINES.read(spark, source_dir)
    unmatched_lines = where_not_exists(
        lines, PRODUCT_RECORDS.read(spark, source_dir), "product_id"
    )
    # Headers have no duplicates, so they can be aggregated per client before the join.
    known_clients = (
        CLIENT_RECORDS.read(spark, source_dir)
        .selectExpr("client_id AS missing_id")
        .distinct()
    )
    clients = _summarise_references(headers, "client", "client_id").join(
        known_clients, "missing_id", "left_anti"
    )
    products = _summarise_references(
        deduplicate_lines(unmatched_lines), "product", "product_id"
    )
    orders = _summarise_references(
        find_orphan_lines(lines, headers), "header", "order_id"
    )
    return union_all([orders, products, clients])


def _summarise_references(df: DataFrame, kind: str, id_col: str) -> DataFrame:
    refs = df.selectExpr(
        f"'{kind}' AS missing_kind", f"{id_col} AS missing_id", "received_at"
    )
    return refs.groupBy("missing_kind", "missing_id").agg(
        count("*").alias("row_count"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def normalise_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalise order, schedule and job UUIDs to canonical string and binary formats."""
    origins = [
        ("order", ORDER_HEADERS, uuid_to_binary("order_uid")),
        ("schedule", JOB_SCHEDULES, uuid_to_binary("schedule_uid")),
        ("job", JOB_DEFINITIONS, expr("if(length(job_uid) = 16, job_uid, NULL)")),
    ]
    identifiers = union_all(
        feed.read(spark, source_dir)
        .where(f"{origin}_uid IS NOT NULL")
        .select(lit(origin), f"{origin}_id", uid_bytes)
        .toDF("origin", "owner_id", "uid_bytes")
        for origin, feed, uid_bytes in origins
    )
    return identifiers.select(
        "origin",
        "owner_id",
        expr("uid_bytes IS NOT NULL AS valid"),
        binary_to_uuid("uid_bytes").alias("uid_text"),
        "uid_bytes",
    )
