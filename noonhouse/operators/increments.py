"""Load windows and watermarks that determine which rows an incremental run reads."""

from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame

from noonhouse.functions import as_column
from noonhouse.functions.calendar import moment


@dataclass(frozen=True)
class LoadWindow:
    """A time range from ``since`` (inclusive; unbounded if None) to ``until`` (exclusive)."""

    since: datetime | None
    until: datetime

    @property
    def days(self) -> tuple[date, date]:
        """The start and end dates of the window."""
        return (self.since or datetime.min).date(), self.until.date()

    def covers(self, timestamp: Column | str) -> Column:
        """Return a predicate that checks whether ``timestamp`` falls within the window."""
        timestamp = as_column(timestamp)
        before_end = timestamp < moment(self.until)
        return (
            before_end & (timestamp >= moment(self.since)) if self.since else before_end
        )

    def opened(self, df: DataFrame) -> DataFrame:
        """Return the feed rows that must be scanned for this window.

        If the feed is partitioned by ``received_date``, partitions outside the window are pruned.
        """
        if "received_date" in df.columns:
            start_date, end_date = self.days
            partition_filter = (
                f"received_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
            )
            df = df.where(partition_filter).drop("received_date")
        return df

    def received(self, df: DataFrame) -> DataFrame:
        """Return the feed rows received within the window."""
        return self.opened(df).where(self.covers("received_at"))


def last_run(progress: dict[str, Any], load_name: str) -> datetime | None:
    """Return the timestamp of a load's latest published run, or None if there is none."""
    return (
        datetime.fromisoformat(progress[load_name][-1])
        if load_name in progress
        else None
    )


def advance_window(
    progress: dict[str, Any], load_name: str, run_ts: datetime, rescan: bool = False
) -> LoadWindow:
    """Return the load window for a run and record the new watermark in ``progress``.

    The window starts at the last published run before this one, so missed and failed runs are
    caught up and a rerun reads the same rows. ``rescan`` reads from the beginning instead, to pick
    up rows that were backfilled into a feed with an old ``received_at``.
    """
    if run_ts.tzinfo is not None:
        raise ValueError("run times are wall-clock times without a zone")
    runs = [datetime.fromisoformat(run) for run in progress.get(load_name, [])]
    if runs and run_ts < runs[-1]:
        raise ValueError(
            f"{load_name} is loaded up to {runs[-1]} and cannot go back to {run_ts}"
        )
    previous = [run for run in runs if run < run_ts][-1:]
    progress[load_name] = [run.isoformat() for run in [*previous, run_ts]]
    return LoadWindow(previous[0] if previous and not rescan else None, run_ts)
