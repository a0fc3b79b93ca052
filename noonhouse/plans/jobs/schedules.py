"""Decode schedules, compute scheduled run times, and detect missed or unscheduled runs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from noonhouse.functions.calendar import moment
from noonhouse.functions.codes import OPEN_END_CODE, decode_date, decode_time
from noonhouse.operators.joins import lookup
from noonhouse.session import get_shuffle_partitions
from noonhouse.sources.feeds import JOB_DEFINITIONS, JOB_SCHEDULES, STEP_OUTCOMES

# Frequency codes: the interval is measured in days, and the job runs once per scheduled day.
DAILY = 4
ONCE_A_DAY = 1


def decode_schedules(schedules: DataFrame) -> DataFrame:
    """Decode the four ``active_*`` codes; invalid ones are null and counted in ``bad_codes``."""
    decoded_cols = {
        "start_date": decode_date("active_start_date"),
        "end_date": decode_date("active_end_date"),
        "start_time": decode_time("active_start_time"),
        "end_time": decode_time("active_end_time"),
    }
    invalid_count = expr(" + ".join(f"int({name} IS NULL)" for name in decoded_cols))
    return schedules.withColumns(decoded_cols).withColumn("bad_codes", invalid_count)


def _compute_due_intervals(
    schedules: DataFrame, since: Column, until: Column
) -> DataFrame:
    """Flag whether each enabled daily schedule ``is_due`` from ``since`` through ``until``.

    ``first_step`` and ``last_step`` count the intervals from its start to its first and last run
    in that range, so old or open-ended schedules cost no more to evaluate.
    """
    daily_schedules = decode_schedules(
        schedules.where(
            f"enabled = 1 AND freq_type = {DAILY} AND freq_subday_type = {ONCE_A_DAY}"
            " AND freq_interval >= 1"
        )
    )
    return daily_schedules.withColumns({"since": since, "until": until}).selectExpr(
        "schedule_id",
        "job_id",
        "start_date",
        "start_time",
        "freq_interval",
        "datediff(date(since - start_time - INTERVAL 1 MICROSECOND), start_date) + 1 AS from_day",
        "datediff(least(end_date, date(until - start_time)), start_date) AS to_day",
        "int(greatest(ceil(try_divide(from_day, freq_interval)), 0)) AS first_step",
        "int(floor(try_divide(to_day, freq_interval))) AS last_step",
        "end_date IS NOT NULL AND from_day IS NOT NULL AND first_step <= last_step AS is_due",
    )


def _scheduled_timestamp(step_col: str) -> Column:
    return expr(
        f"CAST(start_date + {step_col} * freq_interval AS timestamp_ntz) + start_time"
    )


def get_due_runs(schedules: DataFrame, since: Column, until: Column) -> DataFrame:
    """Return the run times of enabled daily schedules from ``since`` through ``until``.

    ``run_no`` counts from the schedule's start.
    """
    intervals = _compute_due_intervals(schedules, since, until)
    # Repartition first: a schedule explodes to hundreds of rows, so file size understates the work.
    runs = intervals.repartition(
        get_shuffle_partitions(intervals.sparkSession), "schedule_id"
    ).selectExpr(
        "*", "explode(if(is_due, sequence(first_step, last_step), NULL)) AS step"
    )
    return runs.select(
        "schedule_id",
        "job_id",
        _scheduled_timestamp("step").alias("run_ts"),
        expr("step + 1 AS run_no"),
    )


def decode_schedule_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each schedule's start and end timestamps, open-ended flag and invalid code count."""
    return decode_schedules(JOB_SCHEDULES.read(spark, source_dir)).selectExpr(
        "schedule_id",
        "CAST(start_date AS timestamp_ntz) + start_time AS starts_at",
        f"if(active_end_date = {OPEN_END_CODE}, NULL, CAST(end_date AS timestamp_ntz) + end_time)"
        " AS ends_at",
        f"active_end_date <=> {OPEN_END_CODE} AS open_ended",
        "bad_codes",
    )


def run_calendar(
    spark: SparkSession, source_dir: str, horizon: datetime = datetime(2016, 7, 2)
) -> DataFrame:
    """Return all run times of enabled daily schedules strictly before ``horizon``."""
    since = moment(datetime.min)
    until = moment(horizon - datetime.resolution)
    return get_due_runs(JOB_SCHEDULES.read(spark, source_dir), since, until)


def next_due_runs(
    spark: SparkSession, source_dir: str, since: datetime = datetime(2016, 7, 2)
) -> DataFrame:
    """Return each enabled job's next run time, or null if no daily schedule will trigger it."""
    schedules = JOB_SCHEDULES.read(spark, source_dir)
    next_runs = (
        _compute_due_intervals(schedules, moment(since), moment(datetime.max))
        .groupBy("job_id")
        .agg(
            F.min(when(col("is_due"), _scheduled_timestamp("first_step"))).alias(
                "next_run"
            )
        )
    )
    jobs = JOB_DEFINITIONS.read(spark, source_dir).where("enabled = 1")
    return jobs.join(next_runs, "job_id", "left").select("job_id", "next_run")


def missed_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return missed and unscheduled runs within the time range covered by the log."""
    logged_runs = STEP_OUTCOMES.read(spark, source_dir).select("job_id", "run_ts")
    enabled_jobs = JOB_DEFINITIONS.read(spark, source_dir).where("enabled = 1")
    schedules = lookup(
        JOB_SCHEDULES.read(spark, source_dir), enabled_jobs, "job_id", "left_semi"
    )
    log_range = logged_runs.selectExpr(
        "struct(min(run_ts) AS since, max(run_ts) AS until)"
    ).scalar()
    due_runs = get_due_runs(
        schedules.withColumn("log", log_range), col("log.since"), col("log.until")
    )
    return (
        due_runs.selectExpr("job_id", "run_ts", "true AS is_due")
        .unionByName(logged_runs.selectExpr("*", "false AS is_due"))
        .groupBy("job_id", "run_ts")
        .agg(expr("bool_or(is_due) AS due"), expr("bool_or(NOT is_due) AS logged"))
        .where("due <> logged")
        .selectExpr("job_id", "run_ts", "if(due, 'missed', 'unscheduled') AS finding")
    )
