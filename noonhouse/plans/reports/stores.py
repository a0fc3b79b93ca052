"""Time series reports by store. Window inputs have at most one row per store and month or day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    sequence,
    year,
)

from noonhouse.functions.calendar import month_start, months_between
from noonhouse.functions.codes import OPEN_END_CODE, decode_date
from noonhouse.functions.measures import total
from noonhouse.plans.inputs import read_sales
from noonhouse.sources.feeds import ORDER_HEADERS
from noonhouse.sources.scratch import checkpointed


def monthly_sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gap-filled monthly net sales per store, with YTD totals and year-over-year growth."""
    sales = checkpointed(
        read_sales(spark, source_dir)
        .groupBy("store_code", month_start("ordered_at").alias("sale_month"))
        .agg(F.sum("net_amount").alias("net_amount"))
    )
    span = sales.selectExpr(
        "struct(min(sale_month) AS first, max(sale_month) AS last)"
    ).scalar()
    month_offsets = sequence(lit(0), months_between("span.first", "span.last"))
    month_spine = (
        sales.select("store_code")
        .distinct()
        .withColumn("span", span)
        .withColumn("step", explode(month_offsets))
        .selectExpr("store_code", "add_months(span.first, step) AS sale_month")
    )
    monthly_sales = (
        sales.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("store_code", "sale_month")
        .agg(total("net_amount").alias("net_amount"))
    )
    store_window = Window.partitionBy("store_code").orderBy("sale_month")
    ytd_window = Window.partitionBy("store_code", year("sale_month")).orderBy(
        "sale_month"
    )
    return (
        monthly_sales.withColumn(
            "prior_year_net", lag("net_amount", 12).over(store_window)
        )
        .withColumn("ytd_net", F.sum("net_amount").over(ytd_window))
        .selectExpr(
            *monthly_sales.columns,
            "ytd_net",
            "prior_year_net",
            "if(prior_year_net > 0, double(net_amount) / prior_year_net, NULL) AS growth_ratio",
        )
    )


def order_backlog_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the count and net amount of ordered but unshipped lines per store and day.

    Instead of being exploded into one row per open day, each line emits a positive delta when it
    opens and a negative delta when it closes. The backlog is the running sum of those deltas.
    """
    headers = ORDER_HEADERS.read(spark, source_dir)
    end_date_exclusive = headers.selectExpr("date(max(ordered_at)) + 1").scalar()
    open_sales = (
        read_sales(spark, source_dir)
        .withColumns(
            {"opened": expr("date(ordered_at)"), "shipped": decode_date("ship_date")}
        )
        .withColumn("closed", expr(f"shipped + int(ship_date = {OPEN_END_CODE})"))
        .where("opened < closed")
    )
    daily_deltas = (
        open_sales.selectExpr(
            "store_code",
            "stack(2, opened, 1, net_amount, closed, -1, -net_amount) AS (day, lines, net)",
        )
        .groupBy("store_code", "day")
        .agg(F.sum("lines").alias("lines"), total("net").alias("net"))
    )
    store_window = Window.partitionBy("store_code").orderBy("day")
    backlog = daily_deltas.withColumn("after_last_day", end_date_exclusive).withColumns(
        {
            "open_lines": F.sum("lines").over(store_window),
            "open_net": F.sum("net").over(store_window),
            "lasts": datediff(
                least(lead("day").over(store_window), "after_last_day"), "day"
            ),
        }
    )
    return (
        backlog.where("open_lines > 0 AND lasts > 0")
        .selectExpr("*", "explode(sequence(0, lasts - 1)) AS later")
        .selectExpr(
            "store_code", "day + later AS snapshot_date", "open_lines", "open_net"
        )
    )
