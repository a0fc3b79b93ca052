"""Upsert revised job definitions into the catalogue, applying each one atomically."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from noonhouse.operators.changes import diff_snapshots
from noonhouse.operators.joins import lookup, union_all
from noonhouse.plans.jobs.registration import JOBS, SCHEDULES, STEPS, validate_jobs
from noonhouse.session import run_concurrently
from noonhouse.sources.feeds import JOB_DEFINITIONS, JOB_STEPS, TRIAL_JOBS, TRIAL_STEPS
from noonhouse.sources.warehouse import Release, Table, Warehouse

# Jobs in the latest submission, with each job's outcome and rejection reason, if any.
JOB_SUBMISSIONS = Table(
    "job_offers", {**JOBS.columns, "outcome": "string", "reason": "string"}
)


def classify_revisions(
    release: Release, jobs: DataFrame, steps: DataFrame
) -> DataFrame:
    """Add each submitted job's ``outcome``: refused, added, unchanged or updated."""
    diffs = (
        diff_snapshots(
            lookup(release.read(table), jobs, "job_id", "left_semi"), submitted
        )
        for table, submitted in ((JOBS, jobs), (STEPS, steps))
    )
    changed = union_all(diff.selectExpr("job_id", "true AS changed") for diff in diffs)
    outcome_sql = """CASE
        WHEN reason IS NOT NULL THEN 'refused'
        WHEN stored IS NULL THEN 'added'
        WHEN changed IS NULL THEN 'unchanged'
        ELSE 'updated'
    END AS outcome"""
    return (
        validate_jobs(jobs, steps, release.read(SCHEDULES))
        .join(
            release.read(JOBS).selectExpr("job_id", "true AS stored"), "job_id", "left"
        )
        .join(changed.distinct(), "job_id", "left")
        .selectExpr(*jobs.columns, outcome_sql, "reason")
    )


def revise_jobs(warehouse: Warehouse, jobs: DataFrame, steps: DataFrame) -> None:
    """Upsert valid jobs that are new or changed in a single release.

    An updated job has its steps replaced and keeps its schedules. Other jobs are unchanged.
    """
    with warehouse.draft() as draft:
        classified = draft.replace(
            JOB_SUBMISSIONS, classify_revisions(draft, jobs, steps)
        )
        accepted = classified.where("outcome IN ('added', 'updated')")

        def merge(table: Table, submitted: DataFrame) -> None:
            unchanged = lookup(draft.read(table), accepted, "job_id", "left_anti")
            draft.replace(
                table,
                unchanged.unionByName(
                    lookup(submitted, accepted, "job_id", "left_semi")
                ),
            )

        if not accepted.isEmpty():
            run_concurrently(
                draft.spark, partial(merge, JOBS, jobs), partial(merge, STEPS, steps)
            )


def build_revision_report(release: Release) -> DataFrame:
    """Report the latest submission outcome and current state of each stored or submitted job."""
    step_counts = release.read(STEPS).groupBy("job_id").count()
    stored = release.read(JOBS).join(step_counts, "job_id", "left").fillna({"count": 0})
    submitted = release.read(JOB_SUBMISSIONS).select("job_id", "outcome")
    return stored.join(submitted, "job_id", "full").select(
        "job_id",
        expr("coalesce(outcome, 'kept') AS outcome"),
        "job_name",
        "enabled",
        "start_step_id",
        col("count").alias("step_count"),
    )


def update_registered_jobs(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Submit the trial server's jobs to the catalogue twice and report each job after each pass.

    An empty catalogue is first seeded with the live jobs, without validation.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.release().has(JOBS):
        with warehouse.draft() as draft:
            draft.append(JOBS, JOB_DEFINITIONS.read(spark, source_dir))
            live_steps = JOB_STEPS.read(spark, source_dir)
            draft.append(
                STEPS, lookup(live_steps, draft.read(JOBS), "job_id", "left_semi")
            )
    reports = []
    for pass_no in (1, 2):
        revise_jobs(
            warehouse,
            TRIAL_JOBS.read(spark, source_dir),
            TRIAL_STEPS.read(spark, source_dir),
        )
        reports.append(
            build_revision_report(warehouse.release()).selectExpr(
                f"{pass_no} AS pass_no", "*"
            )
        )
    return union_all(reports)
