"""Job run reports built from the step log. A run is keyed by ``job_id`` and ``run_ts``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, lit, struct

from noonhouse.functions.calendar import seconds_between
from noonhouse.functions.measures import MONEY_TYPE, total
from noonhouse.operators.intervals import count_overlaps
from noonhouse.operators.joins import lookup
from noonhouse.operators.ordered import lag, running_sum, scan, compute_value_ranks
from noonhouse.sources.feeds import JOB_DEFINITIONS, ORDER_HEADERS, STEP_OUTCOMES
from noonhouse.sources.scratch import checkpointed

RUN_KEY = ["job_id", "run_ts"]
# A logged step failed if either of its codes is non-null and non-zero.
IS_FAILED = "coalesce(error_number <> 0 OR return_code <> 0, false)"
# A failure ends a run, so rows logged for later steps are ignored.
IS_EXECUTED = "first_failed_step IS NULL OR step_id <= first_failed_step"
SALES_STEP = 3


def aggregate_logged_steps(
    outcomes: DataFrame, run_key: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return one row per run and step, with its start, end and whether any log row ``failed``."""
    return outcomes.groupBy(*run_key, "step_id").agg(
        expr(f"bool_or({IS_FAILED}) AS failed"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )


def mark_executed(log_rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add the run's ``first_failed_step`` and an ``executed`` flag to each log row."""
    failures = (
        outcomes.where(IS_FAILED)
        .groupBy(*RUN_KEY)
        .agg(F.min("step_id").alias("first_failed_step"))
    )
    return lookup(log_rows, failures, RUN_KEY).withColumn("executed", expr(IS_EXECUTED))


def audit(outcomes: DataFrame, run_key: Sequence[str] = RUN_KEY) -> DataFrame:
    """Return each run's status, first failed step, executed and ignored step counts, start and end.

    The log is read once. Steps logged repeatedly are aggregated to one row before the window.
    """
    first_failure = F.min(expr("if(failed, step_id, NULL)")).over(
        Window.partitionBy(*run_key)
    )
    runs = (
        aggregate_logged_steps(outcomes, run_key)
        .withColumn("first_failed_step", first_failure)
        .withColumn("executed", expr(IS_EXECUTED))
        .groupBy(*run_key)
    )
    return runs.agg(
        expr("if(bool_or(failed), 'failed', 'succeeded') AS status"),
        expr("min(first_failed_step) AS first_failed_step"),
        expr("count_if(executed) AS steps_executed"),
        expr("count_if(NOT executed) AS steps_ignored"),
        expr("min(started_at) FILTER (WHERE executed) AS started_at"),
        expr("max(ended_at) FILTER (WHERE executed) AS ended_at"),
    )


def audit_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the status and the executed and ignored step counts of every logged run."""
    return audit(STEP_OUTCOMES.read(spark, source_dir))


def failure_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each job's streaks of consecutive failed runs, with the recovery run, if any."""
    runs = STEP_OUTCOMES.read(spark, source_dir).groupBy(*RUN_KEY)
    runs = runs.agg(expr(f"bool_or({IS_FAILED}) AS failed"))
    counts = scan(
        runs, ["job_id"], ["run_ts"], successes=running_sum(expr("int(NOT failed)"))
    )
    # Gaps and islands: a streak and its recovery run share the same count of prior successes.
    streaks = counts.groupBy(
        "job_id", expr("successes - int(NOT failed) AS streak")
    ).agg(
        expr("min(run_ts) AS first_run"),
        expr("max(run_ts) FILTER (WHERE failed) AS last_run"),
        expr("count_if(failed) AS failed_runs"),
        expr("max(run_ts) FILTER (WHERE NOT failed) AS recovered_run"),
    )
    return streaks.where("failed_runs > 0").drop("streak")


def overrunning_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return runs that ended at least a day after ``run_ts`` or overlap a run of the same job."""
    runs = STEP_OUTCOMES.read(spark, source_dir).groupBy(*RUN_KEY)
    runs = runs.agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
    )
    return (
        count_overlaps(checkpointed(runs), "job_id", "run_ts")
        .selectExpr(
            *runs.columns,
            "ended_at - run_ts >= INTERVAL 24 HOURS AS past_deadline",
            "overlap_count",
        )
        .where("past_deadline OR overlap_count > 0")
    )


def step_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return execution and failure counts, last success and exact median duration per job step."""
    outcomes = STEP_OUTCOMES.read(spark, source_dir)
    step_key = ["job_id", "step_id"]
    distinct_rows = outcomes.select(
        "outcome_id",
        "run_ts",
        *step_key,
        expr(f"{IS_FAILED} AS failed"),
        seconds_between("started_at", "ended_at").alias("seconds"),
    ).distinct()
    log_rows = checkpointed(mark_executed(distinct_rows.drop("outcome_id"), outcomes))
    counts = log_rows.groupBy(*step_key).agg(
        expr("count_if(executed) AS executed_rows"),
        expr("count_if(executed AND failed) AS failed_rows"),
        expr("count_if(NOT executed) AS ignored_rows"),
        expr("max(run_ts) FILTER (WHERE executed AND NOT failed) AS last_success"),
    )
    # Use ranks because Spark's built-in median holds all of a group's values in one task's memory.
    median_rows = compute_value_ranks(
        log_rows.where("executed AND NOT failed"), step_key, "seconds"
    ).where(
        "first_rank <= group_rows DIV 2 + 1 AND last_rank >= (group_rows + 1) DIV 2"
    )
    medians = median_rows.groupBy(*step_key).agg(
        expr("double(sum(seconds)) / count(*) AS median_seconds")
    )
    return counts.join(medians, step_key, "left")


def get_complete_runs(outcomes: DataFrame) -> DataFrame:
    """Return runs that completed the sales step with no failure up to and including it."""
    return (
        outcomes.where(f"step_id <= {SALES_STEP}")
        .groupBy(*RUN_KEY)
        .agg(
            expr(
                f"max(step_id) = {SALES_STEP} AND NOT bool_or({IS_FAILED}) AS complete"
            )
        )
        .where("complete")
        .drop("complete")
    )


def _compute_cumulative_orders(
    runs: DataFrame, headers: DataFrame, floor_ts: Column
) -> DataFrame:
    """Return the store's cumulative order count and amount paid strictly before each run."""
    # Orders that predate all runs count towards every run, so collapse them to one row per store.
    orders = (
        headers.withColumn("instant", greatest("ordered_at", floor_ts))
        .groupBy("store_code", "instant", lit(True).alias("is_order"))
        .agg(count("*").alias("orders"), total("amount_paid", MONEY_TYPE).alias("paid"))
    )
    run_events = runs.selectExpr(
        "store_code",
        "run_ts AS instant",
        "false AS is_order",
        "job_id",
        "0 AS orders",
        "0 AS paid",
    )
    timeline = scan(
        run_events.unionByName(orders, allowMissingColumns=True),
        ["store_code"],
        ["instant", "is_order", "job_id"],
        orders_so_far=running_sum("orders"),
        paid_so_far=running_sum("paid"),
    )
    return timeline.where("NOT is_order").selectExpr(
        "job_id", "instant AS run_ts", "orders_so_far", "paid_so_far"
    )


def incremental_slices(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each complete run, total its store's orders since the job's previous complete run.

    Many jobs load the same store, so joining runs to orders would fan out the orders. Instead,
    running totals are computed once per store, and a slice is the delta between consecutive runs.
    """
    outcomes = STEP_OUTCOMES.read(spark, source_dir)
    jobs = JOB_DEFINITIONS.read(spark, source_dir)
    running_totals = _compute_cumulative_orders(
        lookup(get_complete_runs(outcomes), jobs, "job_id", "inner"),
        ORDER_HEADERS.read(spark, source_dir),
        outcomes.selectExpr("min(run_ts) - INTERVAL 1 SECOND").scalar(),
    )
    totals_struct = struct("run_ts", "orders_so_far", "paid_so_far")
    return scan(
        running_totals, ["job_id"], ["run_ts"], before=lag(totals_struct)
    ).selectExpr(
        *RUN_KEY,
        "before.run_ts AS after_run",
        "orders_so_far - coalesce(before.orders_so_far, 0) AS order_count",
        f"CAST(paid_so_far - coalesce(before.paid_so_far, 0) AS {MONEY_TYPE}) AS paid_amount",
    )
