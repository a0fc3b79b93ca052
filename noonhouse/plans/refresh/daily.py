"""Entry point for the daily refresh: three sequential steps, each published independently.

No transaction spans the steps. If one fails, earlier steps stay published, so the dimensions may be
newer than the fact table but never older. There is no retry; the next attempt restarts from step 1,
and every step is idempotent.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from noonhouse.functions.calendar import FIRST_RUN
from noonhouse.operators.changes import RECORD_ORDER
from noonhouse.operators.increments import LoadWindow, advance_window, last_run
from noonhouse.operators.sales import with_member_ids
from noonhouse.plans.refresh.dimensions import refresh_clients, refresh_products
from noonhouse.plans.refresh.sales import refresh_sales
from noonhouse.plans.refresh.star import (
    DIM_CLIENT,
    DIM_PRODUCT,
    FACT_SALES,
    STEP_LOG,
    StepCounts,
)
from noonhouse.sources.warehouse import Draft, Release, Warehouse

# The initial load, a catch-up run after a long gap, and a regular daily run.
DEFAULT_RUNS = (FIRST_RUN, datetime(2016, 6, 30, 12), datetime(2016, 7, 1, 12))


class Step(NamedTuple):
    """A refresh step. ``work`` writes and validates its tables in a draft, or raises."""

    step_id: int
    name: str
    work: Callable[[Draft, str, LoadWindow], StepCounts]


CLIENTS = Step(1, "clients", refresh_clients)
PRODUCTS = Step(2, "products", refresh_products)
SALES = Step(3, "sales", refresh_sales)
STEPS = (CLIENTS, PRODUCTS, SALES)
BACKFILL_STEPS = (
    CLIENTS,
    PRODUCTS,
    SALES._replace(work=partial(refresh_sales, backfill=True)),
)


class RefreshFailed(RuntimeError):
    """Raised when a step fails. The failure is logged and the step's table is unchanged."""


def run_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    run_ts: datetime,
    steps: Sequence[Step] = STEPS,
    rescan: bool = False,
) -> DataFrame:
    """Load rows received strictly before ``run_ts`` and return this attempt's step log.

    ``rescan`` reads the feeds from the beginning to pick up rows added with a backdated
    ``received_at``. Raises ``RefreshFailed`` at the first step that fails.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    attempt = warehouse.release().progress.get("attempts", 0)

    def log_step(draft: Draft, step: Step, status: str, **details) -> None:
        entry = {"attempt": attempt, "run_ts": run_ts, "step_id": step.step_id}
        draft.log(
            STEP_LOG, [entry | {"step_name": step.name, "status": status} | details]
        )
        draft.progress["attempts"] = attempt + 1

    for index, step in enumerate(steps):
        started_at = datetime.now()
        try:
            with warehouse.draft() as draft:
                window = advance_window(draft.progress, step.name, run_ts, rescan)
                counts = step.work(draft, source_dir, window)._asdict()
                timestamps = {"started_at": started_at, "ended_at": datetime.now()}
                log_step(draft, step, "succeeded", **timestamps, **counts)
        except Exception as error:
            with warehouse.draft() as draft:
                timestamps = {"started_at": started_at, "ended_at": datetime.now()}
                log_step(draft, step, "failed", **timestamps, message=str(error))
                for skipped_step in steps[index + 1 :]:
                    log_step(draft, skipped_step, "skipped")
            raise RefreshFailed(
                f"step {step.step_id} ({step.name}) failed: {error}"
            ) from error
    return warehouse.read(STEP_LOG).where(f"attempt = {attempt}")


def get_refresh_watermark(release: Release) -> datetime:
    """Return the run timestamp of the latest sales load in a release."""
    run_ts = last_run(release.progress, SALES.name)
    if run_ts is None:
        raise ValueError(f"no sales have been loaded into {release.warehouse.root} yet")
    return run_ts


def _run_refreshes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    runs: Sequence[datetime],
    steps: Sequence[Step],
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    for run_ts in runs:
        run_refresh(spark, source_dir, warehouse.root, run_ts, steps)
    return warehouse


def daily_warehouse_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[datetime] = DEFAULT_RUNS,
) -> DataFrame:
    """Run all refresh steps for each timestamp and return their statuses and row counts."""
    step_log = _run_refreshes(spark, source_dir, warehouse_dir, runs, STEPS).read(
        STEP_LOG
    )
    return step_log.select(
        "run_ts", "step_id", "step_name", "status", *StepCounts._fields
    )


def refresh_client_dimension(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[datetime] = DEFAULT_RUNS,
) -> DataFrame:
    """Run only the client step for each timestamp and return the stored dimension."""
    warehouse = _run_refreshes(spark, source_dir, warehouse_dir, runs, [CLIENTS])
    return warehouse.read(DIM_CLIENT).drop("nation_id", *RECORD_ORDER)


def refresh_product_dimension(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[datetime] = DEFAULT_RUNS,
) -> DataFrame:
    """Run only the product step for each timestamp and return the stored dimension."""
    warehouse = _run_refreshes(spark, source_dir, warehouse_dir, runs, [PRODUCTS])
    return warehouse.read(DIM_PRODUCT).drop(*RECORD_ORDER)


def refresh_sales_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[datetime] = DEFAULT_RUNS,
) -> DataFrame:
    """Refresh for each timestamp and return the fact table with its dimensions' natural keys."""
    release = _run_refreshes(spark, source_dir, warehouse_dir, runs, STEPS).release()
    fact = with_member_ids(*map(release.read, (FACT_SALES, DIM_CLIENT, DIM_PRODUCT)))
    return fact.select(
        "line_id",
        "order_id",
        "client_key",
        "product_key",
        "client_id",
        "product_id",
        "date_key",
        "quantity",
        "gross_amount",
        "discount_amount",
        "net_amount",
        "due_run",
        "load_run",
    )
