"""Tests for job definitions, calendars and run audits, using a three-step job run daily at noon."""

from noonhouse.catalog import load_query_sql
from noonhouse.plans.jobs.flow import trace_step_flow, trace_trial_step_flow
from noonhouse.plans.jobs.registration import (
    CATEGORIES,
    JOBS,
    REFUSED_JOBS,
    SCHEDULES,
    STEPS,
    insert_missing_categories,
    register_jobs,
)
from noonhouse.plans.jobs.revisions import JOB_SUBMISSIONS, update_registered_jobs
from noonhouse.plans.jobs.runs import audit_runs
from noonhouse.plans.jobs.schedules import missed_runs, run_calendar
from tests.builders import at, make_noon_schedule, job, outcome, make_three_steps
from tests.compare import assert_matches_sql, collect_sorted_rows


def test_register_jobs_excludes_rejected_jobs_and_is_idempotent(warehouse, feeds):
    source = feeds(
        job_definitions=[
            job(1, category_name="Loads"),
            job(2, category_name="Refused"),
        ],
        job_steps=make_three_steps(1) + make_three_steps(2) + make_three_steps(404),
        job_schedules=[
            make_noon_schedule(1),
            make_noon_schedule(2, active_end_time=240000),
        ],
        job_categories=[
            {"category_name": "Loads", "category_class": 2, "category_type": 3}
        ],
    )
    for _ in range(2):
        register_jobs(warehouse, source)
        for table, row_count in ((JOBS, 1), (STEPS, 3), (SCHEDULES, 1)):
            assert (
                collect_sorted_rows(warehouse.read(table), "job_id")
                == [(1,)] * row_count
            )
        categories = collect_sorted_rows(warehouse.read(CATEGORIES))
        assert categories == [("Loads", 1, 1, True), ("Loads", 2, 3, False)]
        assert collect_sorted_rows(
            warehouse.read(REFUSED_JOBS), "job_id", "reason"
        ) == [(2, "schedule")]
    assert warehouse.release().number == 2


def test_insert_missing_categories_is_idempotent(spark, warehouse, awkward_dir):
    first_result = collect_sorted_rows(
        insert_missing_categories(spark, awkward_dir, warehouse.root)
    )
    assert (
        collect_sorted_rows(
            insert_missing_categories(spark, awkward_dir, warehouse.root)
        )
        == first_result
    )


def test_open_ended_schedule_is_truncated_at_horizon(spark, feeds):
    runs_df = run_calendar(
        spark,
        feeds(job_schedules=[make_noon_schedule(1)]),
        horizon=at("2015-04-01 12:00"),
    )
    expected = [(day - 11, at(f"2015-03-{day} 12:00")) for day in range(12, 32)]
    assert collect_sorted_rows(runs_df, "run_no", "run_ts") == expected


def test_missed_runs_stay_aligned_to_old_schedule_start_date(spark, feeds):
    logged_runs = ["2016-06-01 12:00", "2016-06-05 12:00", "2016-06-06 12:00"]
    source = feeds(
        job_definitions=[job(1)],
        job_schedules=[
            make_noon_schedule(1, active_start_date=19000101, freq_interval=2)
        ],
        step_outcomes=[
            outcome(n, 1, run_ts, 1) for n, run_ts in enumerate(logged_runs)
        ],
    )
    assert collect_sorted_rows(missed_runs(spark, source), "run_ts", "finding") == [
        (at("2016-06-03 12:00"), "missed"),
        (at("2016-06-06 12:00"), "unscheduled"),
    ]


def test_step_failure_ends_run_unless_configured_to_continue(spark, feeds):
    run_ts = "2016-06-01 12:00"
    logged_steps = {1: (1, 2, 3), 2: (1, 2, 3), 3: (1, 3), 4: (3,), 5: (1, 2, 10)}
    source = feeds(
        job_definitions=[job(job_id) for job_id in logged_steps],
        job_steps=make_three_steps(1)
        + make_three_steps(2, 3)
        + make_three_steps(3)
        + make_three_steps(4),
        step_outcomes=[
            outcome(
                job_id * 10 + step, job_id, run_ts, step, return_code=int(step == 2)
            )
            for job_id, steps in logged_steps.items()
            for step in steps
        ],
    )
    audit_df = (
        audit_runs(spark, source)
        .where("job_id = 1")
        .drop("run_ts", "started_at", "ended_at")
    )
    assert collect_sorted_rows(audit_df) == [(1, "failed", 2, 2, 1)]
    assert collect_sorted_rows(trace_step_flow(spark, source).drop("run_ts")) == [
        (1, "failed", 2, 2, 1, "3"),
        (2, "succeeded", 3, 3, 0, ""),
        (3, "unfinished", 1, 1, 1, "3"),
        (4, "not_started", None, 0, 1, "3"),
        (5, "undefined", 1, 1, 2, "2,10"),
    ]


def test_trial_step_flow_matches_live_step_flow_sql(spark, typical_dir):
    sql = load_query_sql(trace_step_flow).replace("step_outcomes", "trial_outcomes")
    sql = sql.replace("job_steps", "trial_steps").replace(
        "job_definitions", "trial_jobs"
    )
    assert_matches_sql(trace_trial_step_flow(spark, typical_dir), sql, typical_dir)


def test_job_revision_is_applied_atomically(spark, warehouse, feeds):
    source = feeds(
        job_definitions=[job(n) for n in (1, 2, 3, 4, 5)],
        job_steps=[step for n in (1, 2, 3, 4, 5, 5) for step in make_three_steps(n)],
        trial_jobs=[
            job(2),
            job(3, start_step_id=2),
            job(4, job_name=" "),
            job(5),
            job(6),
            job(7),
        ],
        trial_steps=[step for n in (2, 4, 5, 6) for step in make_three_steps(n)]
        + make_three_steps(3)[1:],
    )
    report = collect_sorted_rows(
        update_registered_jobs(spark, source, warehouse.root).drop("enabled")
    )
    assert [row[1:] for row in report[:7]] == [
        (1, "kept", "refresh", 1, 3),
        (2, "unchanged", "refresh", 1, 3),
        (3, "updated", "refresh", 2, 2),
        (4, "refused", "refresh", 1, 3),
        (5, "updated", "refresh", 1, 3),
        (6, "added", "refresh", 1, 3),
        (7, "refused", None, None, None),
    ]
    assert [row[3:] for row in report[7:]] == [row[3:] for row in report[:7]]
    assert {row[2] for row in report[7:]} == {"kept", "unchanged", "refused"}
    rejected_df = warehouse.read(JOB_SUBMISSIONS).where("outcome = 'refused'")
    assert collect_sorted_rows(rejected_df, "job_id", "reason") == [
        (4, "name"),
        (7, "steps"),
    ]
