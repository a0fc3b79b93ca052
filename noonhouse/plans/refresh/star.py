"""Table schemas and per-step metrics for the refresh."""

from typing import NamedTuple

from noonhouse.functions.measures import AMOUNT_TYPE
from noonhouse.sources.feeds import (
    CLIENT_RECORDS,
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCT_RECORDS,
)
from noonhouse.sources.warehouse import Table

# Dimension rows keep their source changed_at and record_id to compare with late-arriving records.
DIM_CLIENT = Table(
    "dim_client",
    {
        "client_key": "bigint",
        "client_id": "bigint",
        "client_name": "string",
        "segment": "string",
        "acct_balance": "decimal(12,2)",
        "nation_name": "string",
        "region_name": "string",
        "load_run": "timestamp_ntz",
        "nation_id": "bigint",
        "changed_at": "timestamp_ntz",
        "record_id": "bigint",
    },
)
DIM_PRODUCT = Table(
    "dim_product",
    {
        "product_key": "bigint",
        "product_id": "bigint",
        "product_name": "string",
        "brand": "string",
        "product_type": "string",
        "pack_size": "int",
        "retail_price": "decimal(10,2)",
        "load_run": "timestamp_ntz",
        "changed_at": "timestamp_ntz",
        "record_id": "bigint",
    },
)
# One row per order line. Natural keys are stored alongside surrogate keys so that unknown keys can
# be repaired; correction_id and issued_at identify the currently applied correction, if any.
FACT_SALES = Table(
    "fact_sales",
    {
        "line_id": "bigint",
        "order_id": "bigint",
        "client_key": "bigint",
        "product_key": "bigint",
        "client_id": "bigint",
        "product_id": "bigint",
        "store_code": "string",
        "date_key": "int",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "discount_rate": "decimal(3,2)",
        "gross_amount": AMOUNT_TYPE,
        "discount_amount": AMOUNT_TYPE,
        "net_amount": AMOUNT_TYPE,
        "correction_id": "bigint",
        "issued_at": "timestamp_ntz",
        "due_run": "timestamp_ntz",
        "load_run": "timestamp_ntz",
        "load_date": "date",
    },
    partition="load_date",
)
# Cancelled sales are moved here from the fact table, because a later amendment can restore them.
VOIDED_SALES = Table("voided_sales", FACT_SALES.columns)

# Records with a null id, and lines whose header has not arrived or whose order is future-dated.
CLIENT_QUARANTINE = Table("client_quarantine", CLIENT_RECORDS.columns)
PRODUCT_QUARANTINE = Table("product_quarantine", PRODUCT_RECORDS.columns)
HELD_LINES = Table("held_lines", ORDER_LINES.columns)
# The header columns needed for a sale, and the headers received before their order was due.
SALE_HEADER = {
    name: ORDER_HEADERS.columns[name]
    for name in ("order_id", "client_id", "ordered_at", "received_at", "store_code")
}
EARLY_HEADERS = Table("early_headers", SALE_HEADER)

STEP_LOG = Table(
    "step_log",
    {
        "attempt": "int",
        "run_ts": "timestamp_ntz",
        "step_id": "int",
        "step_name": "string",
        "status": "string",
        "rows_added": "bigint",
        "rows_total": "bigint",
        "rows_held": "bigint",
        "unknown_refs": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "message": "string",
    },
    file_format="json",
)


class StepCounts(NamedTuple):
    """A step's row counts: added, total, held or quarantined, and with unknown dimension keys."""

    rows_added: int
    rows_total: int
    rows_held: int
    unknown_refs: int = 0
