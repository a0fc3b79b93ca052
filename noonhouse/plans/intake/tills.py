"""An additional refresh step that loads daily files from stand-alone tills into the star schema."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from noonhouse.functions.calendar import FIRST_RUN, date_key, moment
from noonhouse.functions.measures import AMOUNT_TYPE, gross_amount
from noonhouse.operators.dimensions import UNKNOWN_KEY, with_surrogate_key
from noonhouse.operators.increments import LoadWindow
from noonhouse.operators.sales import with_member_ids
from noonhouse.plans.intake.deliveries import DELIVERED_LINES, stage_deliveries
from noonhouse.plans.intake.parsing import TILL_QUARANTINE, TILL_SALES, parse_till_lines
from noonhouse.plans.refresh.daily import CLIENTS, PRODUCTS, Step, run_refresh
from noonhouse.plans.refresh.star import DIM_CLIENT, DIM_PRODUCT, StepCounts
from noonhouse.session import run_concurrently
from noonhouse.sources.feeds import TILL_EXPORTS
from noonhouse.sources.scratch import written
from noonhouse.sources.warehouse import Draft, Table, Warehouse

# Till sales have their own ids and no order, so they use a second fact on the same dimensions.
FACT_TILL_SALES = Table(
    "fact_till_sales",
    {
        **TILL_SALES.columns,
        "client_key": "bigint",
        "product_key": "bigint",
        "date_key": "int",
        "net_amount": AMOUNT_TYPE,
        "load_run": "timestamp_ntz",
    },
    partition="load_date",
    partition_value="date(load_run)",
)
MALFORMED_TILL_LINES = Table("malformed_till_lines", TILL_QUARANTINE.columns)
# Release progress key for the number of staging folders and sales already loaded into the fact.
_LOADED_STATE_KEY = "till_sales_loaded"


def refresh_till_sales(draft: Draft, source_dir: str, window: LoadWindow) -> StepCounts:
    """Load each file's first complete delivery, with surrogate keys from the draft's dimensions.

    The load is idempotent: the manifest is published with the sales, so reruns and duplicate
    deliveries add no rows.
    """
    stage_deliveries(draft, window.received(TILL_EXPORTS.read(draft.spark, source_dir)))
    staged_folders = draft.folders_of(DELIVERED_LINES)
    prev_folder_count, prev_row_count = draft.progress.get(_LOADED_STATE_KEY, (0, 0))
    parsed = written(
        parse_till_lines(
            draft.warehouse.scan(DELIVERED_LINES, staged_folders[prev_folder_count:])
        )
    )
    sales = parsed.where("reason IS NULL").withColumns(
        {
            "date_key": date_key("sold_at"),
            "net_amount": gross_amount(),
            "load_run": moment(window.until),
        }
    )
    sales = with_surrogate_key(
        sales, draft.read(DIM_CLIENT), "client_id", "client_key", often_null=True
    )
    sales = with_surrogate_key(
        sales, draft.read(DIM_PRODUCT), "product_id", "product_key"
    )
    count_exprs = count("*"), expr(
        f"count_if({UNKNOWN_KEY} IN (client_key, product_key))"
    )
    (rows_added, unknown_refs), rows_quarantined = run_concurrently(
        draft.spark,
        lambda: draft.append(FACT_TILL_SALES, sales, gather=False)
        .agg(*count_exprs)
        .first(),
        lambda: draft.append(
            MALFORMED_TILL_LINES, parsed.where("reason IS NOT NULL")
        ).count(),
    )
    draft.progress[_LOADED_STATE_KEY] = len(staged_folders), prev_row_count + rows_added
    return StepCounts(
        rows_added, prev_row_count + rows_added, rows_quarantined, unknown_refs
    )


TILLS = Step(4, "tills", refresh_till_sales)


def load_till_sales(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    runs: Sequence[datetime] = (
        FIRST_RUN,
        datetime(2016, 1, 1, 12),
        datetime(2016, 7, 1, 12),
    ),
) -> DataFrame:
    """Refresh both dimensions and the till sales at each run timestamp, and return the sales."""
    warehouse = Warehouse(spark, warehouse_dir)
    for run_ts in runs:
        run_refresh(
            spark, source_dir, warehouse.root, run_ts, (CLIENTS, PRODUCTS, TILLS)
        )
    star_tables = map(
        warehouse.release().read, (FACT_TILL_SALES, DIM_CLIENT, DIM_PRODUCT)
    )
    return with_member_ids(*star_tables).select(
        "export_line_id",
        "ticket",
        "client_id",
        "product_id",
        "date_key",
        "quantity",
        "net_amount",
        "load_run",
    )
