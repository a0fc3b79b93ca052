"""Daily load monitoring: volumes, late-arriving data and source-to-fact reconciliation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, expr, lag, lead

from noonhouse.functions.calendar import (
    FIRST_RUN,
    moment,
    noon_of,
    next_run_timestamp,
    next_run_date,
)
from noonhouse.functions.codes import decode_date
from noonhouse.functions.measures import AMOUNT_TYPE, total
from noonhouse.operators.sales import (
    get_latest_corrections,
    find_mismatched_groups,
    join_headers,
    reconcile,
)
from noonhouse.plans.inputs import read_lines, read_sales
from noonhouse.plans.refresh.daily import get_refresh_watermark
from noonhouse.plans.refresh.star import FACT_SALES
from noonhouse.sources.feeds import LINE_CORRECTIONS, ORDER_HEADERS
from noonhouse.sources.warehouse import Release

RECONCILIATION_KEYS = ("sale_date", "store_code")

# A store's volume is compared with the same weekday over this many previous weeks. An alert is
# raised when it deviates from that baseline by more than this factor.
BASELINE_WEEKS = 4
ALERT_FACTOR = 3


def load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return lines and net amount due per run, with a running total and days since the last run."""
    run_totals = (
        read_sales(spark, source_dir)
        .groupBy(next_run_date("ordered_at").alias("run_date"))
        .agg(count("*").alias("line_count"), total("net_amount").alias("net_amount"))
    )
    # There is at most one row per day, so an unpartitioned window is safe.
    run_window = Window.orderBy("run_date")
    return run_totals.select(
        noon_of("run_date").alias("due_run"),
        "line_count",
        "net_amount",
        F.sum("net_amount").over(run_window).alias("running_net"),
        datediff("run_date", lag("run_date").over(run_window)).alias("days_since_last"),
    )


def late_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales that missed their due run, the run that loads them and which feed was late."""
    sales = read_sales(spark, source_dir).withColumns(
        {
            "due_run": next_run_timestamp("ordered_at", FIRST_RUN),
            "load_run": next_run_timestamp("ready_at"),
        }
    )
    return sales.where("ready_at >= due_run").selectExpr(
        "line_id",
        "due_run",
        "load_run",
        "datediff(load_run, due_run) AS runs_late",
        """CASE
            WHEN line_received_at < due_run THEN 'header'
            WHEN header_received_at < due_run THEN 'line'
            ELSE 'both'
        END AS late_side""",
        f"CAST(net_amount AS {AMOUNT_TYPE}) AS net_amount",
    )


def _read_corrected_source(
    spark: SparkSession, source_dir: str, run_ts: datetime
) -> DataFrame:
    """Read sales ordered before a run, with ``in_source`` and ``source_net`` after corrections."""
    corrections = get_latest_corrections(LINE_CORRECTIONS.read(spark, source_dir))
    corrections = corrections.selectExpr(
        "line_id", "voided", "net_amount AS corrected_net"
    )
    # Lines are already partitioned by line_id after deduplication.
    lines = read_lines(spark, source_dir).join(corrections, "line_id", "left")
    due_headers = ORDER_HEADERS.read(spark, source_dir).where(
        col("ordered_at") < moment(run_ts)
    )
    return join_headers(lines, due_headers).selectExpr(
        "*",
        "date(ordered_at) AS sale_date",
        "voided IS NOT TRUE AS in_source",
        "if(voided IS NULL, net_amount, corrected_net) AS source_net",
    )


def reconcile_source_and_fact(
    spark: SparkSession, source_dir: str, run_ts: datetime = datetime(2016, 7, 1, 12)
) -> DataFrame:
    """Return the dates and stores where the data a run loads differs from the corrected source.

    Differences come from sales that had not yet arrived and corrections still to be merged.
    """
    comparison = _read_corrected_source(spark, source_dir, run_ts).withColumns(
        {"in_fact": col("ready_at") < moment(run_ts), "fact_net": col("net_amount")}
    )
    return find_mismatched_groups(comparison, RECONCILIATION_KEYS)


def reconcile_stored_fact(release: Release, source_dir: str) -> DataFrame:
    """Reconcile the stored fact table with the corrected source; returns no rows if up to date."""
    run_ts = get_refresh_watermark(release)
    source = _read_corrected_source(release.spark, source_dir, run_ts).where(
        "in_source"
    )
    fact = release.read(FACT_SALES).withColumn("sale_date", decode_date("date_key"))
    return reconcile(
        source.withColumn("net_amount", col("source_net")), fact, RECONCILIATION_KEYS
    )


def load_volume_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return runs where a store's order count, including zero, is far above or below baseline."""
    arrivals = ORDER_HEADERS.read(spark, source_dir).select(
        "store_code", next_run_date("received_at").alias("run_date")
    )
    # Each store has at most one row per day, so the window partitions stay small.
    store_window = Window.partitionBy("store_code").orderBy("run_date")
    daily_counts = (
        arrivals.groupBy("store_code", "run_date")
        .count()
        .withColumn("last_date", arrivals.selectExpr("max(run_date)").scalar())
        .withColumn(
            "quiet_until",
            coalesce(lead("run_date").over(store_window) - 1, "last_date"),
        )
        .selectExpr(
            "*", "explode(sequence(0, datediff(quiet_until, run_date))) AS later"
        )
        .selectExpr(
            "store_code",
            "run_date + later AS run_date",
            "if(later = 0, count, 0) AS order_count",
        )
    )
    weeks = range(1, BASELINE_WEEKS + 1)
    baseline_total = sum(
        lag("order_count", 7 * week).over(store_window) for week in weeks
    )
    # Comparing with the sum keeps the thresholds exact; the mean is only for display.
    alert = expr(f"""CASE
            WHEN order_count * {BASELINE_WEEKS} * {ALERT_FACTOR} < earlier THEN 'low'
            WHEN order_count * {BASELINE_WEEKS} > earlier * {ALERT_FACTOR} THEN 'high'
        END""")
    return (
        daily_counts.withColumn("earlier", baseline_total)
        .where((col("earlier") >= BASELINE_WEEKS) & alert.isNotNull())
        .select(
            "store_code",
            noon_of("run_date").alias("run_ts"),
            "order_count",
            (col("earlier") / BASELINE_WEEKS).alias("baseline"),
            alert.alias("alert"),
        )
    )
