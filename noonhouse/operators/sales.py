"""Build sales from order lines and headers, and convert them to fact table rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from noonhouse.functions.calendar import date_key, next_run_timestamp
from noonhouse.functions.measures import (
    discount_amount,
    gross_amount,
    net_amount,
    total,
)
from noonhouse.operators.changes import get_latest_per_key
from noonhouse.operators.dimensions import with_surrogate_key, with_member_id
from noonhouse.operators.joins import lookup, sample_hot_keys, split_by_keys
from noonhouse.sources.scratch import written

# Sort key for a line's corrections; the highest takes precedence.
CORRECTION_ORDER = ("issued_at", "correction_id")
CORRECTED_VALUES = ("quantity", "unit_price", "discount_rate")

Join = Callable[[DataFrame, DataFrame], DataFrame]


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by ``line_id``. Rows with the same id are duplicates, so any one can be kept."""
    return lines.dropDuplicates(["line_id"])


def with_measures(lines: DataFrame) -> DataFrame:
    """Add or recompute the gross, discount and net amounts."""
    return lines.withColumns(
        {
            "gross_amount": gross_amount(),
            "discount_amount": discount_amount(),
            "net_amount": net_amount(),
        }
    )


def _join_all(lines: DataFrame, headers: DataFrame) -> DataFrame:
    return lookup(lines, headers, "order_id", "inner")


def _deduplicate_and_join(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Deduplicate and join in one shuffle and one sort. Each order is processed by one task."""
    is_duplicate = expr(
        "line_id = lag(line_id) OVER (PARTITION BY order_id ORDER BY line_id)"
    )
    deduplicated = (
        lines.withColumn("_is_copy", is_duplicate)
        .where("_is_copy IS NOT TRUE")
        .drop("_is_copy")
    )
    return deduplicated.join(headers, "order_id")


def join_headers(
    lines: DataFrame, headers: DataFrame, join_fn: Join = _join_all
) -> DataFrame:
    """Build sales by inner-joining order lines to their headers and computing the amounts.

    ``ready_at`` is the latest of the order time and the arrival times of the line and header;
    the first run after that can load the sale.
    """
    sales = join_fn(
        lines.withColumnRenamed("received_at", "line_received_at"),
        headers.withColumnRenamed("received_at", "header_received_at"),
    )
    ready_at = expr("greatest(ordered_at, line_received_at, header_received_at)")
    return with_measures(sales).withColumn("ready_at", ready_at)


def build_keyed_sales(
    lines: DataFrame,
    headers: DataFrame,
    clients: DataFrame,
    products: DataFrame,
    join_fn: Join = _join_all,
) -> DataFrame:
    """Build sales with ``client_key`` and ``product_key``, retaining the source ids.

    Surrogate keys are looked up before the join, while each side has fewer or narrower rows.
    """
    return join_headers(
        with_surrogate_key(lines, products, "product_id", "product_key"),
        with_surrogate_key(
            headers, clients, "client_id", "client_key", often_null=True
        ),
        join_fn,
    )


def build_distinct_keyed_sales(
    lines: DataFrame, headers: DataFrame, clients: DataFrame, products: DataFrame
) -> DataFrame:
    """Run ``build_keyed_sales``, deduplicating lines by ``line_id`` within each order.

    Duplicates share an ``order_id``, so deduplication reuses the join's shuffle. Only the lines of
    hot orders are shuffled twice, which distributes them across tasks.
    """
    hot_orders = sample_hot_keys(lines, "order_id")
    if hot_orders.isEmpty():
        return build_keyed_sales(
            lines, headers, clients, products, _deduplicate_and_join
        )
    regular_lines, hot_lines = split_by_keys(lines, hot_orders, "order_id")
    return build_keyed_sales(
        regular_lines, headers, clients, products, _deduplicate_and_join
    ).unionByName(
        build_keyed_sales(deduplicate_lines(hot_lines), headers, clients, products)
    )


def find_orphan_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return lines with no header, deduplicating only those few rather than the full input.

    Missing orders are identified from the ids alone and materialized. If there are few enough,
    Spark broadcasts them and only the orphan lines are shuffled. ``lines`` is read twice.
    """
    order_ids = lines.select("order_id").distinct()
    missing_ids = written(order_ids.join(headers, "order_id", "left_anti"))
    # Wrap the id in a struct to make the join null-safe.
    join_key = struct("order_id").alias("_order")
    orphans = lookup(
        lines.select("*", join_key), missing_ids.select(join_key), "_order", "left_semi"
    )
    return deduplicate_lines(orphans.drop("_order"))


def with_member_ids(
    fact: DataFrame, clients: DataFrame, products: DataFrame
) -> DataFrame:
    """Replace the source ids with the dimension ids that the surrogate keys resolve to."""
    with_client_id = with_member_id(fact, clients, "client_id", "client_key")
    return with_member_id(with_client_id, products, "product_id", "product_key")


def to_fact_rows(sales: DataFrame, load_run: Column) -> DataFrame:
    """Add the fact table's date, load and null correction columns to uncorrected sales."""
    return sales.withColumns(
        {
            "date_key": date_key("ordered_at"),
            "due_run": next_run_timestamp("ordered_at"),
            "load_run": load_run,
            "load_date": load_run.cast("date"),
            "correction_id": expr("CAST(NULL AS bigint)"),
            "issued_at": expr("CAST(NULL AS timestamp_ntz)"),
        }
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each line, with recomputed amounts."""
    value_cols = ["voided", *CORRECTED_VALUES]
    return with_measures(
        get_latest_per_key(corrections, ["line_id"], CORRECTION_ORDER, value_cols)
    )


def apply_corrections(fact: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the latest corrections to fact rows, which must include a ``voided`` flag.

    Each fact row is ranked by the correction already applied to it, so only a later one changes
    it. All corrected values are overwritten, even with nulls.
    """
    columns = ["line_id", *CORRECTION_ORDER, "voided", *CORRECTED_VALUES]
    latest = get_latest_corrections(
        corrections.select(*columns).union(fact.select(*columns))
    )
    return fact.drop(*latest.drop("line_id").columns).join(latest, "line_id")


def find_mismatched_groups(rows: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return groups where source and fact differ in row count or net amount, with both totals.

    A row and its ``source_net`` count toward the source if ``in_source``; likewise for the fact.
    """
    totals = rows.groupBy(*group_by).agg(
        expr("count_if(in_source) AS source_rows"),
        expr("count_if(in_fact) AS fact_rows"),
        total(expr("if(in_source, source_net, NULL)")).alias("source_net"),
        total(expr("if(in_fact, fact_net, NULL)")).alias("fact_net"),
    )
    return totals.where("source_rows <> fact_rows OR source_net <> fact_net")


def reconcile(source: DataFrame, fact: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return groups where source and fact sales differ. Only partial aggregates are shuffled."""
    combined = source.selectExpr(
        *group_by, "true AS in_source", "net_amount AS source_net"
    ).unionByName(
        fact.selectExpr(*group_by, "true AS in_fact", "net_amount AS fact_net"),
        allowMissingColumns=True,
    )
    return find_mismatched_groups(combined, group_by)
