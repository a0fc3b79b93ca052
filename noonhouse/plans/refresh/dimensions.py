"""Steps 1 and 2: merge the records received since the last run into the dimension tables."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from noonhouse.functions.text import clean_label, clean_name
from noonhouse.operators.changes import get_latest_records
from noonhouse.operators.dimensions import (
    has_newer_records,
    set_load_run_on_changes,
    upsert,
    with_unknown_member,
)
from noonhouse.operators.gates import require_unique
from noonhouse.operators.increments import LoadWindow
from noonhouse.operators.joins import get_rows_to_insert
from noonhouse.plans.inputs import with_geography
from noonhouse.plans.refresh.star import (
    CLIENT_QUARANTINE,
    DIM_CLIENT,
    DIM_PRODUCT,
    PRODUCT_QUARANTINE,
    StepCounts,
)
from noonhouse.session import run_concurrently
from noonhouse.sources.feeds import CLIENT_RECORDS, PRODUCT_RECORDS, TERRITORIES
from noonhouse.sources.warehouse import Draft, Table

# A change to any of these attributes updates the member's load_run.
CLIENT_ATTRIBUTES = (
    "client_name",
    "segment",
    "acct_balance",
    "nation_name",
    "region_name",
)
PRODUCT_ATTRIBUTES = (
    "product_name",
    "brand",
    "product_type",
    "pack_size",
    "retail_price",
)


def merge_clients(
    existing: DataFrame, records: DataFrame, territories: DataFrame, run_ts: datetime
) -> DataFrame:
    """Upsert change records into the client dimension and return the result.

    Geography is looked up for all members, so a renamed or moved territory also propagates to
    clients without a new record.
    """
    incoming = get_latest_records(
        records, "client_id", "client_name", "segment", "acct_balance", "nation_id"
    ).withColumns(
        {"client_name": clean_name("client_name"), "segment": clean_label("segment")}
    )
    merged = upsert(existing, incoming, "client_id", "client_key")
    members = with_unknown_member(merged, "client_key", unless_in=existing)
    return set_load_run_on_changes(
        with_geography(members, territories), CLIENT_ATTRIBUTES, run_ts
    )


def merge_products(
    existing: DataFrame, records: DataFrame, run_ts: datetime
) -> DataFrame:
    """Upsert change records into the product dimension and return the result."""
    incoming = get_latest_records(
        records, "product_id", *PRODUCT_ATTRIBUTES
    ).withColumns(
        {
            "product_name": clean_name("product_name"),
            "brand": clean_label("brand"),
            "product_type": clean_label("product_type"),
        }
    )
    merged = upsert(existing, incoming, "product_id", "product_key")
    members = with_unknown_member(merged, "product_key", unless_in=existing)
    return set_load_run_on_changes(members, PRODUCT_ATTRIBUTES, run_ts)


def refresh_clients(draft: Draft, source_dir: str, window: LoadWindow) -> StepCounts:
    """Refresh the draft's client dimension up to the end of the load window."""
    records = window.received(CLIENT_RECORDS.read(draft.spark, source_dir))
    territories = TERRITORIES.read(draft.spark, source_dir)
    return _refresh_dimension(
        draft,
        DIM_CLIENT,
        ["client_id", "client_key"],
        lambda existing: has_newer_records(existing, records, "client_id")
        or _has_geography_changed(existing, territories),
        lambda existing: merge_clients(existing, records, territories, window.until),
        lambda: quarantine_records(draft, CLIENT_QUARANTINE, records, "client_id"),
    )


def refresh_products(draft: Draft, source_dir: str, window: LoadWindow) -> StepCounts:
    """Refresh the draft's product dimension up to the end of the load window."""
    records = window.received(PRODUCT_RECORDS.read(draft.spark, source_dir))
    return _refresh_dimension(
        draft,
        DIM_PRODUCT,
        ["product_id", "product_key"],
        lambda existing: has_newer_records(existing, records, "product_id"),
        lambda existing: merge_products(existing, records, window.until),
        lambda: quarantine_records(draft, PRODUCT_QUARANTINE, records, "product_id"),
    )


def quarantine_records(
    draft: Draft, table: Table, records: DataFrame, id_col: str
) -> DataFrame:
    """Idempotently quarantine records with a null id and return the full quarantine table."""
    invalid_records = records.where(f"{id_col} IS NULL")
    draft.append(
        table, get_rows_to_insert(draft.read(table), invalid_records, "record_id")
    )
    return draft.read(table)


def _has_geography_changed(clients: DataFrame, territories: DataFrame) -> bool:
    """Return whether any client's stored nation or region name differs from ``territories``."""
    stored_geography = clients.selectExpr(
        "nation_id", "struct(nation_name, region_name) AS stored"
    ).distinct()
    current_geography = with_geography(stored_geography, territories)
    return not current_geography.where(
        "stored <> struct(nation_name, region_name)"
    ).isEmpty()


def _refresh_dimension(
    draft: Draft,
    dimension: Table,
    unique_cols: list[str],
    is_outdated: Callable[[DataFrame], bool],
    merge: Callable[[DataFrame], DataFrame],
    quarantine: Callable[[], DataFrame],
) -> StepCounts:
    """Rewrite a dimension table unless it is already up to date."""
    existing = draft.read(dimension)

    def write_and_validate() -> int | None:
        if draft.has(dimension) and not is_outdated(existing):
            return None
        members = draft.replace(dimension, merge(existing))
        return require_unique(members, unique_cols, members=count("*"))["members"]

    rows_written, rows_before, rows_quarantined = run_concurrently(
        draft.spark, write_and_validate, existing.count, lambda: quarantine().count()
    )
    rows_after = rows_before if rows_written is None else rows_written
    return StepCounts(rows_after - rows_before, rows_after, rows_quarantined)
