"""Audit refresh attempts using the refresh step log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from noonhouse.plans.jobs.runs import audit

# A run may be attempted several times, and each attempt is audited separately.
ATTEMPT_KEY = ["attempt", "run_ts"]


def to_step_outcomes(step_log: DataFrame) -> DataFrame:
    """Return the executed steps with error codes in the job server's log format."""
    codes = {"error_number": expr("int(status = 'failed')"), "return_code": lit(0)}
    return step_log.where("status <> 'skipped'").withColumns(codes)


def audit_attempts(step_log: DataFrame) -> DataFrame:
    """Summarise status, rows added and fact table freshness per attempt, numbered from 1.

    ``failure_streak`` counts consecutive failures ending at the attempt, and ``fact_run`` is the
    latest successful run so far. With about one attempt a day, an unpartitioned window is safe.
    """
    rows_added = step_log.groupBy("attempt").agg(
        expr("coalesce(sum(rows_added), 0) AS rows_added")
    )
    succeeded = col("status") == "succeeded"
    running_window = Window.orderBy("attempt")
    last_success = F.max(when(succeeded, col("attempt")).otherwise(0)).over(
        running_window
    )
    return (
        audit(to_step_outcomes(step_log), ATTEMPT_KEY)
        .join(rows_added, "attempt")
        .withColumn("attempt", col("attempt") + 1)
        .select(
            *ATTEMPT_KEY,
            "status",
            "first_failed_step",
            "steps_executed",
            "rows_added",
            (col("attempt") - last_success).cast("bigint").alias("failure_streak"),
            F.max(when(succeeded, col("run_ts")))
            .over(running_window)
            .alias("fact_run"),
        )
    )
