"""Validate logged runs against the execution path in their job definition.

A run begins at its job's start step. After each step, the step's on-success or on-failure action
determines whether the run continues to the next step or quits, and with which outcome.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from noonhouse.operators.joins import lookup
from noonhouse.operators.ordered import lead, row_number, scan
from noonhouse.plans.jobs.registration import (
    GO_TO_NEXT_STEP,
    QUIT_WITH_FAILURE,
    QUIT_WITH_SUCCESS,
)
from noonhouse.plans.jobs.runs import RUN_KEY, aggregate_logged_steps
from noonhouse.sources.feeds import (
    JOB_DEFINITIONS,
    JOB_STEPS,
    STEP_OUTCOMES,
    TRIAL_JOBS,
    TRIAL_OUTCOMES,
    TRIAL_STEPS,
)


def build_step_plans(jobs: DataFrame, steps: DataFrame) -> DataFrame:
    """Return each job's steps from its start step on, with ``place``, actions and ``next_step``.

    An action is null if duplicate definitions of the step have conflicting values for it.
    """
    action_aggs = (
        expr(
            f"if(min(array({action})) = max(array({action})), min({action}), NULL) AS {action}"
        )
        for action in ("on_success_action", "on_fail_action")
    )
    unique_steps = steps.groupBy("job_id", "step_id").agg(*action_aggs)
    start_steps = jobs.select("job_id", "start_step_id")
    planned = lookup(unique_steps, start_steps, "job_id", "inner").where(
        "step_id >= start_step_id"
    )
    return scan(
        planned, ["job_id"], ["step_id"], place=row_number(), next_step=lead("step_id")
    )


def trace_runs(outcomes: DataFrame, jobs: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the outcome, last step and off-path steps for each run of a known job.

    ``outcome`` is succeeded or failed if a quit action is reached; unfinished if the next step is
    not logged; undefined if the definition lacks the start step or a valid transition; not_started
    if the start step is not logged. ``off_path_steps`` holds sorted, comma-separated step IDs.
    Runs are not traversed iteratively: each path ends at its lowest-numbered terminal step.
    """
    logged_steps = lookup(
        aggregate_logged_steps(outcomes),
        jobs.select("job_id", "start_step_id"),
        "job_id",
        "inner",
    )
    successors = logged_steps.selectExpr(
        *RUN_KEY, "step_id AS next_step", "true AS next_is_logged"
    )
    planned = lookup(
        logged_steps,
        build_step_plans(jobs, steps).drop("start_step_id"),
        ["job_id", "step_id"],
    )
    planned = planned.withColumn("place", expr("if(step_id = start_step_id, 1, place)"))
    outcome_sql = f"""CASE if(failed, on_fail_action, on_success_action)
        WHEN {QUIT_WITH_SUCCESS} THEN 'succeeded'
        WHEN {QUIT_WITH_FAILURE} THEN 'failed'
        WHEN {GO_TO_NEXT_STEP} THEN CASE
            WHEN next_step IS NULL THEN 'undefined'
            WHEN next_is_logged IS NULL THEN 'unfinished'
        END
        ELSE 'undefined'
    END"""
    runs = (
        lookup(planned, successors, [*RUN_KEY, "next_step"])
        .withColumn("ending", expr(f"if(place IS NULL, NULL, {outcome_sql})"))
        .groupBy(*RUN_KEY)
        .agg(
            expr("sort_array(collect_list(struct(step_id, place))) AS steps"),
            expr("bool_or(step_id = start_step_id) AS started"),
            expr(
                "min((place, step_id, ending)) FILTER (WHERE ending IS NOT NULL) AS first_end"
            ),
        )
    )
    off_path_sql = (
        "filter(steps, step -> (step.place <= stop.place) IS NOT TRUE).step_id"
    )
    return runs.withColumn("stop", expr("if(started, first_end, NULL)")).selectExpr(
        *RUN_KEY,
        "coalesce(stop.ending, 'not_started') AS outcome",
        "stop.step_id AS last_step",
        "coalesce(stop.place, 0) AS steps_on_path",
        "size(steps) - steps_on_path AS steps_off_path",
        f"array_join(CAST({off_path_sql} AS array<string>), ',') AS off_path_steps",
    )


def trace_step_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive each run's outcome from its job's start step and step actions."""
    feeds = (STEP_OUTCOMES, JOB_DEFINITIONS, JOB_STEPS)
    return trace_runs(*(feed.read(spark, source_dir) for feed in feeds))


def trace_trial_step_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace the trial server's runs to verify that revised jobs run as defined."""
    feeds = (TRIAL_OUTCOMES, TRIAL_JOBS, TRIAL_STEPS)
    return trace_runs(*(feed.read(spark, source_dir) for feed in feeds))
