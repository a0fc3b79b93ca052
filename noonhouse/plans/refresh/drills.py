"""Recovery drills: inject failures into a load and report what is visible to readers afterwards.

Run them once against the production storage before relying on it.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from noonhouse.functions.calendar import FIRST_RUN
from noonhouse.operators.gates import DataQualityError, require_unique
from noonhouse.operators.increments import LoadWindow
from noonhouse.operators.joins import union_all
from noonhouse.operators.sales import deduplicate_lines
from noonhouse.plans.refresh.attempts import audit_attempts
from noonhouse.plans.refresh.daily import (
    CLIENTS,
    PRODUCTS,
    SALES,
    STEPS,
    RefreshFailed,
    Step,
    run_refresh,
)
from noonhouse.plans.refresh.star import DIM_CLIENT, DIM_PRODUCT, FACT_SALES, STEP_LOG
from noonhouse.sources.feeds import ORDER_HEADERS, ORDER_LINES
from noonhouse.sources.warehouse import Draft, Release, Table, Warehouse

RELEASED_HEADERS = Table("released_headers", ORDER_HEADERS.columns)
RELEASED_LINES = Table("released_lines", ORDER_LINES.columns)


class InjectedFailure(RuntimeError):
    """Raised by a recovery drill to simulate a failure."""


def with_injected_failure(step: Step) -> Step:
    """Wrap a step so that it fails after writing its files but before publishing them."""

    def run_then_fail(draft: Draft, source_dir: str, window: LoadWindow):
        step.work(draft, source_dir, window)
        raise InjectedFailure(f"{step.name} stopped by a drill")

    return step._replace(work=run_then_fail)


def _attempt_refresh(
    warehouse: Warehouse, source_dir: str, run_ts: datetime, steps: Sequence[Step]
) -> None:
    """Run the refresh, suppressing only injected failures."""
    try:
        run_refresh(warehouse.spark, source_dir, warehouse.root, run_ts, steps)
    except RefreshFailed as error:
        if not isinstance(error.__cause__, InjectedFailure):
            raise


def _row_count(release: Release, table: Table) -> Column:
    return release.read(table).selectExpr("count(*)").scalar()


def restart_refresh_after_failure(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    run_ts: datetime = datetime(2016, 7, 1, 12),
) -> DataFrame:
    """Fail a run in its product step, then in its sales step, then rerun it successfully twice.

    Returns each attempt's logged steps with the row count visible to readers of the step's table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    attempts = [
        (FIRST_RUN, STEPS),
        (run_ts, (CLIENTS, with_injected_failure(PRODUCTS), SALES)),
        (run_ts, (CLIENTS, PRODUCTS, with_injected_failure(SALES))),
        (run_ts, STEPS),
        (run_ts, STEPS),
    ]
    results = []
    for attempt_ts, steps in attempts:
        _attempt_refresh(warehouse, source_dir, attempt_ts, steps)
        release = warehouse.release()
        attempt = release.progress["attempts"] - 1
        for step, table in zip(STEPS, (DIM_CLIENT, DIM_PRODUCT, FACT_SALES)):
            result = spark.sql(
                f"SELECT {attempt} AS attempt, {step.step_id} AS step_id"
            )
            results.append(
                result.withColumn("rows_visible", _row_count(release, table))
            )
    step_log = warehouse.read(STEP_LOG).select("attempt", "step_id", "status")
    return step_log.join(union_all(results), ["attempt", "step_id"])


def audit_refresh_attempts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fail the refresh once in each step, with a restart in between, and audit the step log."""
    warehouse = Warehouse(spark, warehouse_dir)
    attempts = [
        (FIRST_RUN, STEPS),
        (datetime(2016, 6, 29, 12), (CLIENTS, with_injected_failure(PRODUCTS), SALES)),
        (datetime(2016, 6, 30, 12), (CLIENTS, PRODUCTS, with_injected_failure(SALES))),
        (datetime(2016, 6, 30, 12), STEPS),
        (datetime(2016, 7, 1, 12), (with_injected_failure(CLIENTS), PRODUCTS, SALES)),
    ]
    for run_ts, steps in attempts:
        _attempt_refresh(warehouse, source_dir, run_ts, steps)
    return audit_attempts(warehouse.read(STEP_LOG))


def publish_orders(
    warehouse: Warehouse,
    headers: DataFrame,
    lines: DataFrame,
    after_headers: Callable[[], None] | None = None,
) -> None:
    """Replace headers and lines atomically, or raise ``DataQualityError`` on duplicate line ids.

    ``after_headers`` is called between the two writes, and may raise to abort the publish.
    """
    with warehouse.draft() as draft:
        draft.replace(RELEASED_HEADERS, headers)
        if after_headers:
            after_headers()
        require_unique(draft.replace(RELEASED_LINES, lines), ["line_id"])


def _inject_writer_failure() -> None:
    raise InjectedFailure("writer stopped by a drill")


def publish_all_or_nothing(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_cutoff: datetime = datetime(2016, 1, 1, 12),
) -> DataFrame:
    """Publish orders, abort a release, try one without deduplication, republish and roll back.

    Returns each attempt's outcome with the row counts visible to a new reader of both tables.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    headers = ORDER_HEADERS.read(spark, source_dir)
    lines = ORDER_LINES.read(spark, source_dir)
    results = []

    def record_outcome(outcome: str) -> None:
        release = Warehouse(spark, warehouse.root).release()
        result = spark.sql(
            f"SELECT {len(results) + 1} AS attempt, '{outcome}' AS outcome"
        )
        counts = {
            "visible_headers": _row_count(release, RELEASED_HEADERS),
            "visible_lines": _row_count(release, RELEASED_LINES),
        }
        results.append(result.withColumns(counts))

    def try_publish(*dfs: DataFrame, **options) -> str:
        try:
            publish_orders(warehouse, *dfs, **options)
        except DataQualityError:
            return "refused"
        except InjectedFailure:
            return "aborted"
        return "published"

    initial_window = LoadWindow(None, first_cutoff)
    record_outcome(
        try_publish(
            initial_window.received(headers),
            deduplicate_lines(initial_window.received(lines)),
        )
    )
    record_outcome(
        try_publish(
            headers, deduplicate_lines(lines), after_headers=_inject_writer_failure
        )
    )
    record_outcome(try_publish(headers, lines))
    rollback_version = warehouse.release().number
    record_outcome(try_publish(headers, deduplicate_lines(lines)))
    warehouse.roll_back(rollback_version)
    record_outcome("rolled_back")
    return union_all(results)
