"""The job catalogue. Each job is registered atomically with its category, steps and schedules."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, expr, lit

from noonhouse.operators.joins import insert_if_absent, lookup
from noonhouse.plans.jobs.schedules import decode_schedules
from noonhouse.session import run_concurrently
from noonhouse.sources.feeds import (
    JOB_CATEGORIES,
    JOB_DEFINITIONS,
    JOB_SCHEDULES,
    JOB_STEPS,
)
from noonhouse.sources.scratch import checkpointed
from noonhouse.sources.warehouse import Draft, Table, Warehouse

# Catalogue codes: the job category class, the local category type, and the actions a job can
# take after a step.
JOB_CLASS = 1
LOCAL_TYPE = 1
QUIT_WITH_SUCCESS = 1
QUIT_WITH_FAILURE = 2
GO_TO_NEXT_STEP = 3
ACTIONS = (QUIT_WITH_SUCCESS, QUIT_WITH_FAILURE, GO_TO_NEXT_STEP)

CATEGORY_KEY = ["category_name", "category_class"]

CATEGORIES = Table("categories", {**JOB_CATEGORIES.columns, "inserted": "boolean"})
JOBS = Table("jobs", JOB_DEFINITIONS.columns)
STEPS = Table("steps", JOB_STEPS.columns)
SCHEDULES = Table("schedules", JOB_SCHEDULES.columns)
REFUSED_JOBS = Table("refused_jobs", {**JOB_DEFINITIONS.columns, "reason": "string"})


def ensure_categories(draft: Draft, given: DataFrame, jobs: DataFrame) -> DataFrame:
    """Insert missing categories referenced by ``jobs``; ``given`` seeds the table on first load."""
    existing = given.withColumn("inserted", lit(False))
    if draft.has(CATEGORIES):
        existing = draft.read(CATEGORIES)
    requested = jobs.selectExpr(
        "category_name",
        f"{JOB_CLASS} AS category_class",
        f"{LOCAL_TYPE} AS category_type",
        "true AS inserted",
    )
    return draft.replace(
        CATEGORIES, insert_if_absent(existing, requested, CATEGORY_KEY)
    )


def insert_missing_categories(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert missing categories referenced by any submitted job and return the stored table."""
    with Warehouse(spark, warehouse_dir).draft() as draft:
        return ensure_categories(
            draft,
            JOB_CATEGORIES.read(spark, source_dir),
            JOB_DEFINITIONS.read(spark, source_dir),
        )


def validate_jobs(jobs: DataFrame, steps: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add ``reason``, the first failed check (name, steps, start or schedule), or null if valid."""
    valid_actions_sql = (
        f"on_success_action IN {ACTIONS} AND on_fail_action IN {ACTIONS}"
    )
    step_validity = steps.groupBy("job_id", col("step_id").alias("start_step_id")).agg(
        expr(f"count(*) = 1 AND count_if({valid_actions_sql}) = 1 AS sound")
    )
    step_checks = step_validity.groupBy("job_id").agg(
        bool_and("sound").alias("steps_sound")
    )
    schedule_checks = (
        decode_schedules(schedules)
        .groupBy("job_id")
        .agg(F.max("bad_codes").alias("bad_codes"))
    )
    reason = expr("""CASE
            WHEN job_name IS NULL OR trim(job_name) = '' THEN 'name'
            WHEN steps_sound IS NOT TRUE THEN 'steps'
            WHEN sound IS NULL THEN 'start'
            WHEN bad_codes > 0 THEN 'schedule'
        END AS reason""")
    return (
        jobs.join(step_checks, "job_id", "left")
        .join(schedule_checks, "job_id", "left")
        .join(step_validity, ["job_id", "start_step_id"], "left")
        .select(*jobs.columns, reason)
    )


def register_jobs(warehouse: Warehouse, source_dir: str) -> None:
    """Add valid submitted jobs to the catalogue and record rejected ones in a single release.

    Previously rejected jobs are revalidated. Registered jobs are skipped: use ``revise_jobs`` in
    ``plans.jobs.revisions`` to update them.
    """
    spark = warehouse.spark
    steps = JOB_STEPS.read(spark, source_dir)
    schedules = JOB_SCHEDULES.read(spark, source_dir)
    with warehouse.draft() as draft:
        jobs = JOB_DEFINITIONS.read(spark, source_dir).join(
            draft.read(JOBS), "job_id", "left_anti"
        )
        validated = checkpointed(validate_jobs(jobs, steps, schedules))
        accepted = validated.where("reason IS NULL")
        run_concurrently(
            spark,
            partial(draft.append, JOBS, accepted),
            partial(
                draft.append, STEPS, lookup(steps, accepted, "job_id", "left_semi")
            ),
            partial(
                draft.append,
                SCHEDULES,
                lookup(schedules, accepted, "job_id", "left_semi"),
            ),
            partial(
                ensure_categories,
                draft,
                JOB_CATEGORIES.read(spark, source_dir),
                accepted,
            ),
            partial(draft.replace, REFUSED_JOBS, validated.where("reason IS NOT NULL")),
        )


def register_job_definitions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Register all submitted jobs and report what the catalogue stored for each."""
    warehouse = Warehouse(spark, warehouse_dir)
    register_jobs(warehouse, source_dir)
    release = warehouse.release()
    added_categories = release.read(CATEGORIES).where("inserted")
    registered = lookup(release.read(JOBS), added_categories, "category_name")
    report = registered.select("job_id", "inserted").unionByName(
        release.read(REFUSED_JOBS).select("job_id", "reason"), allowMissingColumns=True
    )
    for table in (STEPS, SCHEDULES):
        row_counts = (
            release.read(table).groupBy("job_id").agg(count("*").alias(table.name))
        )
        report = report.join(row_counts, "job_id", "left")
    return report.selectExpr(
        "job_id",
        "reason IS NULL AS registered",
        "reason",
        "coalesce(steps, 0) AS steps_written",
        "coalesce(schedules, 0) AS schedules_written",
        "inserted IS TRUE AS new_category",
    )
