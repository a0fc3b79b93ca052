"""Data profiling for the feeds: column statistics, hot keys and arrival delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    when,
)

from noonhouse.functions.calendar import month_start, seconds_between
from noonhouse.operators.joins import union_all
from noonhouse.plans.inputs import read_lines
from noonhouse.session import using_min_parallelism
from noonhouse.sources.feeds import (
    CLIENT_RECORDS,
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCT_RECORDS,
)
from noonhouse.sources.scratch import written

PROFILED_FEEDS = (CLIENT_RECORDS, PRODUCT_RECORDS, ORDER_HEADERS, ORDER_LINES)
# Each task keeps its distinct values in memory, at about 150 bytes per value.
VALUES_PER_TASK = 4_000_000

# A sketch of this size has an error below 0.022% of the row count. A 0.075% threshold therefore
# reports every id with at least 0.1% of its feed's rows, and none with less than 0.05%.
TRACKED_IDS = 10_000
HOT_SHARE = 0.00075
# Pre-merge sketches across this many tasks to avoid a single-task bottleneck.
MERGE_TASKS = 256

DELAY_PERCENTILES = (50, 90, 95, 99)
# The rank error of a reported delay is at most 1 / RANK_ACCURACY of the month's line count.
RANK_ACCURACY = 2000


def _unpivot_to_cells(df: DataFrame) -> DataFrame:
    """Unpivot a table to one row per cell, with its ``column_no`` and an ``is_null`` flag.

    The output has one value field per data type, so values keep their type and a single
    aggregation covers all columns. The field for strings is named ``text``.
    """
    fields_by_type = {dtype: f"slot_{i}" for i, (_, dtype) in enumerate(df.dtypes)} | {
        "string": "text"
    }
    cells = []
    for i, (name, dtype) in enumerate(df.dtypes):
        exprs = {
            field: f"CAST(NULL AS {field_type})"
            for field_type, field in fields_by_type.items()
        }
        exprs |= {
            fields_by_type[dtype]: name,
            "column_no": i,
            "is_null": f"{name} IS NULL",
        }
        cells.append(
            f"struct({', '.join(f'{expr} AS {field}' for field, expr in exprs.items())})"
        )
    return df.selectExpr(f"inline(array({', '.join(cells)}))")


def profile_table(df: DataFrame, values_per_task: int = VALUES_PER_TASK) -> DataFrame:
    """Compute exact row, null, distinct and blank counts and max string length per column.

    Runs a count followed by a single scan. The task count scales with the table to bound task size.
    """
    num_tasks = df.count() * len(df.columns) // values_per_task + 1
    with using_min_parallelism(df.sparkSession, num_tasks):
        return written(_compute_column_stats(df))


def _compute_column_stats(df: DataFrame) -> DataFrame:
    cells = _unpivot_to_cells(df)
    value_counts = cells.groupBy(*cells.columns).agg(count("*").alias("copies"))
    # Add a zero-count row per column so that an empty table still appears in the profile.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id) AS column_no", "0L AS copies"
    )
    # Look up names after aggregating: an aggregated string would force a sort-based aggregation.
    column_name = lit(df.columns)[col("column_no")]
    is_string = lit([dtype == "string" for _, dtype in df.dtypes])[col("column_no")]
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_no")
        .agg(
            column_name.alias("column_name"),
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(if(is_null, copies, 0)) AS null_count"),
            F.expr("count_if(NOT is_null) AS distinct_count"),
            when(is_string, F.expr("sum(if(trim(text) = '', copies, 0))")).alias(
                "blank_count"
            ),
            F.expr("max(length(text)) AS max_length"),
        )
        .drop("column_no")
    )


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the four feeds loaded by the refresh."""
    return union_all(
        profile_table(feed.read(spark, source_dir)).selectExpr(
            f"'{feed.name}' AS table_name", "*"
        )
        for feed in PROFILED_FEEDS
    )


def estimate_hot_keys(df: DataFrame, column: str) -> DataFrame:
    """Estimate a column's hot keys with frequent-item sketches, without shuffling input rows."""
    sketches = (
        df.where(f"{column} IS NOT NULL")
        .withColumn("merge_task", spark_partition_id() % MERGE_TASKS)
        .groupBy("merge_task")
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {TRACKED_IDS}) AS sketch"),
            F.expr("count(*) AS total_rows"),
        )
    )
    # Group by a constant so that an empty feed yields no rows; merging zero sketches would fail.
    merged = sketches.groupBy(lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_IDS}) AS sketch"),
        F.expr("sum(total_rows) AS total_rows"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {TRACKED_IDS})) AS (member_id, estimated_rows)",
        "total_rows",
    )
    return estimates.where(f"estimated_rows >= total_rows * {HOT_SHARE}")


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate row counts for products and clients with about 0.1% or more of their feed."""
    products = estimate_hot_keys(ORDER_LINES.read(spark, source_dir), "product_id")
    clients = estimate_hot_keys(ORDER_HEADERS.read(spark, source_dir), "client_id")
    return products.selectExpr("'product' AS dimension", "*").unionByName(
        clients.selectExpr("'client' AS dimension", "*")
    )


def approx_arrival_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate monthly percentiles of the delay, in seconds, from line entry to receipt."""
    delays = read_lines(spark, source_dir).select(
        month_start("entered_at").alias("entry_month"),
        seconds_between("entered_at", "received_at").cast("double").alias("delay"),
    )
    fractions = [percentile / 100 for percentile in DELAY_PERCENTILES]
    monthly_stats = delays.groupBy("entry_month").agg(
        count("*").alias("line_count"),
        percentile_approx("delay", fractions, RANK_ACCURACY).alias("delays"),
    )
    quantiles = explode(map_from_arrays(lit(list(DELAY_PERCENTILES)), "delays"))
    return monthly_stats.select(
        "*", quantiles.alias("percentile_no", "delay_seconds")
    ).select("entry_month", "percentile_no", "line_count", "delay_seconds")
