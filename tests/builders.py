"""Builders for small test feeds, with defaults so that tests specify only the relevant values."""

import uuid
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from noonhouse.sources import feeds
from noonhouse.sources.feeds import Feed

ALL_FEEDS = [value for value in vars(feeds).values() if isinstance(value, Feed)]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

at = datetime.fromisoformat


def _to_arrow_array(values: list, dtype: str) -> pa.Array:
    if dtype.startswith("decimal"):
        precision, scale = map(int, dtype[8:-1].split(","))
        decimals = [None if value is None else Decimal(str(value)) for value in values]
        return pa.array(decimals, pa.decimal128(precision, scale))
    if dtype == "timestamp_ntz":
        values = [at(value) if isinstance(value, str) else value for value in values]
    return pa.array(values, _ARROW_TYPES[dtype])


def _to_arrow_table(schema: dict[str, str], rows: list[dict]) -> pa.Table:
    assert all(row.keys() <= schema.keys() for row in rows)
    return pa.table(
        {
            name: _to_arrow_array([row.get(name) for row in rows], dtype)
            for name, dtype in schema.items()
        }
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. Timestamps and decimals may be given as strings."""
    schema = dict(column.split() for column in ddl.split(", "))
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(schema, row)) for row in rows]), ddl
    )


def write_feed_file(folder: Path, feed: Feed, rows: Iterable[dict]) -> None:
    """Write the rows to a new Parquet file in ``folder``."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(feed.columns, list(rows)),
        folder / f"{uuid.uuid4().hex}.parquet",
    )


def corrupt_data_pages(folder: Path) -> None:
    """Corrupt the data pages of all Parquet files under ``folder``, keeping footer statistics."""
    for file in Path(folder).rglob("*.parquet"):
        if file.is_file():
            content = file.read_bytes()
            footer_size = 8 + int.from_bytes(content[-8:-4], "little")
            file.write_bytes(
                content[:4].ljust(len(content) - footer_size, b"\xff")
                + content[-footer_size:]
            )


def write_feeds(folder: Path, **rows: Iterable[dict]) -> str:
    """Append rows to the named feeds in ``folder`` and create any other missing feeds as empty."""
    assert rows.keys() <= {feed.name for feed in ALL_FEEDS}
    for feed in ALL_FEEDS:
        feed_folder = folder / f"{feed.name}.parquet"
        if feed.name in rows or not feed_folder.exists():
            write_feed_file(feed_folder, feed, rows.get(feed.name, []))
    return str(folder)


def make_record(record_id: int, when: str, **values) -> dict:
    """Build a client or product change record, effective and received at ``when``."""
    row = {
        "record_id": record_id,
        "changed_at": when,
        "received_at": when,
        "removed": False,
    }
    return row | values


def header(order_id: int, when: str, **values) -> dict:
    """Build the header of an order placed and received at ``when``."""
    row = {"order_id": order_id, "ordered_at": when, "received_at": when}
    return row | {"store_code": "S1", "channel": "web"} | values


def line(line_id: int, order_id: int, when: str, **values) -> dict:
    """Build an order line for one unit priced at 10.00, entered and received at ``when``."""
    row = {
        "line_id": line_id,
        "order_id": order_id,
        "entered_at": when,
        "received_at": when,
    }
    return row | {"line_number": 1, "quantity": 1, "unit_price": "10.00"} | values


def make_correction(correction_id: int, line_id: int, when: str, **values) -> dict:
    """Build a line correction issued and received at ``when``."""
    row = {"correction_id": correction_id, "line_id": line_id, "voided": False}
    return row | {"issued_at": when, "received_at": when} | values


def outcome(outcome_id: int, job_id: int, run_ts: str, step_id: int, **values) -> dict:
    """Build a successful step outcome with zero duration."""
    row = {
        "outcome_id": outcome_id,
        "job_id": job_id,
        "run_ts": run_ts,
        "step_id": step_id,
    }
    return row | {"started_at": run_ts, "ended_at": run_ts} | values


def job(job_id: int, **values) -> dict:
    """Build an enabled job definition that starts at step 1."""
    row = {
        "job_id": job_id,
        "job_uid": bytes(16),
        "job_name": "refresh",
        "store_code": "S1",
    }
    return row | {"enabled": 1, "start_step_id": 1} | values


def make_three_steps(job_id: int, on_fail_action: int = 2) -> list[dict]:
    """Build three job steps: on success, the first two continue and the last ends the job."""
    common_fields = {"job_id": job_id, "on_fail_action": on_fail_action}
    return [
        common_fields | {"step_id": n, "on_success_action": 3 if n < 3 else 1}
        for n in (1, 2, 3)
    ]


def make_noon_schedule(job_id: int, **values) -> dict:
    """Build a schedule that runs daily at 12:00 with no end date."""
    frequency = {
        "enabled": 1,
        "freq_type": 4,
        "freq_interval": 1,
        "freq_subday_type": 1,
    }
    dates = {"active_start_date": 20150312, "active_end_date": 99991231}
    times = {"active_start_time": 120000, "active_end_time": 235959}
    return (
        {"schedule_id": job_id, "job_id": job_id} | frequency | dates | times | values
    )
