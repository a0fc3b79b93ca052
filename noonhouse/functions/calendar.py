"""Date and time helpers for the noon-to-noon daily refresh schedule.

Timestamps are wall-clock values (``timestamp_ntz``). Spark's ``date_trunc``, ``date_format`` and
``timestampdiff`` convert such values using the session time zone, which shifts them around
daylight saving transitions, so these functions use date casts and intervals instead.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, expr, greatest, month, trunc, year

from noonhouse.functions import as_column

# The refresh runs daily at 12:00 starting at FIRST_RUN. OPEN_END is the "no end date" sentinel.
FIRST_RUN = datetime(2015, 3, 12, 12)
OPEN_END = datetime(9999, 12, 31)

_HALF_A_DAY = "INTERVAL 12 HOURS"


def moment(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def noon_of(day: Column | str) -> Column:
    """Return the timestamp for 12:00 on the given date."""
    return as_column(day).cast("timestamp_ntz") + expr(_HALF_A_DAY)


def next_run_date(timestamp: Column | str) -> Column:
    """Return the date of the first noon strictly after ``timestamp``."""
    return (as_column(timestamp) + expr(_HALF_A_DAY)).cast("date")


def next_run_timestamp(
    timestamp: Column | str, first_run: datetime | None = None
) -> Column:
    """Return the first noon strictly after ``timestamp``, no earlier than ``first_run`` if set."""
    noon = noon_of(next_run_date(timestamp))
    return greatest(noon, moment(first_run)) if first_run else noon


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(as_column(timestamp).cast("date"), "month")


def months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def date_key(timestamp: Column | str) -> Column:
    """Convert a timestamp to a yyyymmdd integer date key."""
    day = as_column(timestamp).cast("date")
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in seconds, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")
