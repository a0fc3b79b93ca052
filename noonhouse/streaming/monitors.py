"""Streaming monitors for order totals per run window and the status of each job run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count, expr, lit

from noonhouse.functions.calendar import next_run_timestamp
from noonhouse.functions.measures import MONEY_TYPE, total
from noonhouse.operators.joins import lookup
from noonhouse.plans.jobs.runs import IS_FAILED, RUN_KEY
from noonhouse.sources.feeds import JOB_STEPS, ORDER_HEADERS, STEP_OUTCOMES
from noonhouse.sources.scratch import checkpointed
from noonhouse.sources.warehouse import Draft, Table, Warehouse
from noonhouse.streaming.batches import process_available_batches
from noonhouse.streaming.replay import replay

WINDOW_TOTALS = Table(
    "run_window_totals",
    {
        "run_ts": "timestamp_ntz",
        "store_code": "string",
        "order_count": "bigint",
        "paid_amount": MONEY_TYPE,
        "late_orders": "bigint",
    },
).by_month("run_month", "run_ts")

RUN_STEPS = Table(
    "run_steps",
    {
        "job_id": "bigint",
        "run_ts": "timestamp_ntz",
        "step_id": "int",
        "failed": "boolean",
    },
    partition="run_date",
    partition_value="date(run_ts)",
)
RUN_STATUS = Table(
    "run_status",
    {
        "job_id": "bigint",
        "run_ts": "timestamp_ntz",
        "status": "string",
        "steps_seen": "bigint",
        "first_failed_step": "int",
    },
    partition="run_date",
    partition_value="date(run_ts)",
)


def count_order_files(
    warehouse: Warehouse, landing_dir: str, state_partitions: int = 8
) -> None:
    """Aggregate new header files into totals per store and noon-to-noon window.

    No watermark is set because late orders must always be counted. The state is one small row per
    store and day regardless of order volume, so a few state partitions are enough.
    """
    totals = (
        ORDER_HEADERS.stream(warehouse.spark, landing_dir)
        .withColumn("run_ts", next_run_timestamp("ordered_at"))
        .groupBy("run_ts", "store_code")
        .agg(
            count("*").alias("order_count"),
            total("amount_paid", MONEY_TYPE).alias("paid_amount"),
            expr("count_if(received_at >= run_ts) AS late_orders"),
        )
    )

    def upsert_batch(draft: Draft, batch: DataFrame) -> None:
        updates = checkpointed(batch)
        existing = draft.take_out_partitions(WINDOW_TOTALS, updates)
        unchanged = existing.join(updates, ["run_ts", "store_code"], "left_anti")
        draft.append(WINDOW_TOTALS, unchanged.unionByName(updates))

    process_available_batches(
        totals, warehouse, "run_windows", upsert_batch, "update", state_partitions
    )


def stream_run_window_counts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the order headers through the window aggregation and return the stored totals."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay(spark, source_dir, [ORDER_HEADERS], partial(count_order_files, warehouse))
    return warehouse.read(WINDOW_TOTALS)


def run_status(logged_steps: DataFrame, job_steps: DataFrame) -> DataFrame:
    """Derive the status of each run from one row per logged step.

    The status is ``failed`` if any step failed, otherwise ``succeeded`` once all defined steps are
    logged, and ``open`` until then.
    """
    defined_steps = job_steps.select("job_id", "step_id").distinct()
    runs = (
        lookup(
            logged_steps,
            defined_steps.withColumn("is_defined", lit(True)),
            ["job_id", "step_id"],
        )
        .groupBy(*RUN_KEY)
        .agg(
            expr("count(*) AS steps_seen"),
            expr("count(is_defined) AS defined_seen"),
            expr("min(step_id) FILTER (WHERE failed) AS first_failed_step"),
        )
    )
    step_counts = defined_steps.groupBy("job_id").agg(count("*").alias("defined_steps"))
    return lookup(runs, step_counts, "job_id").selectExpr(
        *RUN_KEY,
        "CASE WHEN first_failed_step IS NOT NULL THEN 'failed'"
        " WHEN defined_seen = defined_steps THEN 'succeeded' ELSE 'open' END AS status",
        "steps_seen",
        "first_failed_step",
    )


def follow_log_files(
    warehouse: Warehouse, landing_dir: str, job_steps: DataFrame
) -> None:
    """Upsert steps from new log files and recompute run status for the affected date partitions."""

    def upsert_batch(draft: Draft, batch: DataFrame) -> None:
        new_steps = batch.selectExpr(*RUN_KEY, "step_id", f"{IS_FAILED} AS failed")
        merged_steps = (
            draft.take_out_partitions(RUN_STEPS, new_steps)
            .unionByName(new_steps)
            .groupBy(*RUN_KEY, "step_id")
            .agg(bool_or("failed").alias("failed"))
        )
        draft.take_out_partitions(RUN_STATUS, new_steps)
        draft.append(
            RUN_STATUS, run_status(draft.append(RUN_STEPS, merged_steps), job_steps)
        )

    stream = STEP_OUTCOMES.stream(warehouse.spark, landing_dir)
    process_available_batches(stream, warehouse, "run_status", upsert_batch)


def stream_run_status(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the step log through the status job and return the stored status of every run."""
    warehouse = Warehouse(spark, warehouse_dir)
    job = partial(
        follow_log_files, warehouse, job_steps=JOB_STEPS.read(spark, source_dir)
    )
    replay(spark, source_dir, [STEP_OUTCOMES], job, arrival="ended_at")
    return warehouse.read(RUN_STATUS)
