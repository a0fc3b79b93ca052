"""Compact the small files from daily loads into a few large files per month."""

from collections import defaultdict
from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    expr,
    floor,
    input_file_name,
    pmod,
    xxhash64,
)

from noonhouse.functions.calendar import month_start
from noonhouse.functions.measures import total
from noonhouse.operators.gates import require_same_rows
from noonhouse.plans.inputs import read_sales
from noonhouse.plans.refresh.star import FACT_SALES
from noonhouse.plans.upkeep.backfill import build_unkeyed_fact, open_backfill_warehouse
from noonhouse.plans.upkeep.layout import BY_LOAD_MONTH
from noonhouse.session import get_shuffle_partitions, using_settings
from noonhouse.sources.scratch import checkpointed
from noonhouse.sources.warehouse import ROWS_PER_FILE, Warehouse, parse_partition

# Hashing does not distribute rows exactly evenly, so leave headroom below the per-file row limit.
_TARGET_FILL_RATIO = 0.99
# Without concurrent writers, a task sorts its rows by partition even if it only writes to one.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 2}


def build_file_inventory(fact: DataFrame) -> DataFrame:
    """Summarize a stored fact table's rows, load dates, net amount and files by load month."""
    file_stats = (
        fact.withColumn("file", input_file_name())
        .groupBy("load_date", "file")
        .agg(F.count("*").alias("line_count"), F.sum("net_amount").alias("net_amount"))
    )
    return file_stats.groupBy(month_start("load_date").alias("load_month")).agg(
        F.sum("line_count").alias("line_count"),
        count_distinct("load_date").alias("load_dates"),
        total("net_amount").alias("net_amount"),
        count_distinct("file").alias("files"),
    )


def compact_fact(
    warehouse: Warehouse,
    since: date = date.min,
    before: date = date.max,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact the daily partitions in ``[since, before)`` into monthly partitions.

    Each new file has at most ``rows_per_file`` rows, and no task buffers its file's rows in memory.
    The new files are validated against the old ones and then replace them in a single release.
    Returns each month's line and file counts for the daily partitions before compaction.
    """

    def is_daily_in_range(folder: str) -> bool:
        column, day = parse_partition(folder)
        return (
            column == FACT_SALES.partition and since <= date.fromisoformat(day) < before
        )

    draft = warehouse.draft()
    candidates = warehouse.scan(
        FACT_SALES, draft.folders_of(FACT_SALES, is_daily_in_range)
    )
    inventory = checkpointed(
        build_file_inventory(candidates).select("load_month", "line_count", "files")
    )
    if rows_per_day := dict(candidates.groupBy("load_date").count().collect()):
        daily = draft.take_out_folders(FACT_SALES, is_daily_in_range)
        repartitioned = _repartition_by_output_file(daily, rows_per_day, rows_per_file)
        with using_settings(warehouse.spark, _UNSORTED_WRITE_CONF):
            monthly = draft.append(
                BY_LOAD_MONTH, repartitioned, gather=False, rows_per_file=rows_per_file
            )
        require_same_rows(daily, monthly, list(FACT_SALES.columns))
        draft.publish()
    return inventory


def _repartition_by_output_file(
    df: DataFrame, rows_per_day: dict[date, int], rows_per_file: int
) -> DataFrame:
    """Split each month evenly into one Spark partition per output file, in load date order.

    Each file covers consecutive days, so queries on a few days can skip the month's other files.
    """
    counts_by_month = defaultdict(dict)
    start = min(rows_per_day)
    for day, count in sorted(rows_per_day.items()):
        counts_by_month[day.replace(day=1)][day] = count
    day_specs, num_files = {}, 0
    for day_counts in counts_by_month.values():
        month_rows, offset = sum(day_counts.values()), 0
        month_files = ceil(month_rows / (rows_per_file * _TARGET_FILL_RATIO))
        month_sql = (
            f"{num_files} AS first_file, {ceil(month_rows / month_files)}L AS file_rows"
        )
        for day, count in day_counts.items():
            day_specs[(day - start).days] = (
                f"struct({month_sql}, {offset}L AS at, {count}L AS rows)"
            )
            offset += count
        num_files += month_files
    specs_sql = ", ".join(
        day_specs.get(day_idx, "NULL") for day_idx in range(max(day_specs) + 1)
    )
    day_spec = expr(f"array({specs_sql})[datediff(load_date, DATE '{start}')]")
    row_position = day_spec["at"] + pmod(xxhash64("line_id"), day_spec["rows"])
    partition_id = day_spec["first_file"] + floor(row_position / day_spec["file_rows"])
    return df.repartitionById(num_files, partition_id.cast("int"))


def compact_fact_files(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write all sales by load date, compact them, and report monthly totals and file counts."""
    warehouse = open_backfill_warehouse(spark, warehouse_dir)
    fact = build_unkeyed_fact(read_sales(spark, source_dir))
    # Hundreds of days are written at once: each task gets a few of them, or part of a large one.
    repartitioned = fact.repartitionByRange(
        get_shuffle_partitions(spark), "load_date", "line_id"
    )
    with warehouse.draft() as draft:
        draft.replace(FACT_SALES, repartitioned, gather=False)
    before = compact_fact(warehouse).selectExpr("load_month", "files AS files_before")
    after = build_file_inventory(warehouse.read(FACT_SALES)).withColumnRenamed(
        "files", "files_after"
    )
    return after.join(before, "load_month").select(
        "load_month",
        "line_count",
        "load_dates",
        "net_amount",
        "files_before",
        "files_after",
    )
