"""Parse integer-encoded source dates and times. Invalid codes return null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, make_dt_interval, try_make_timestamp_ntz, when

from noonhouse.functions import as_column

# Date codes are yyyymmdd. The maximum is also the sentinel for open-ended or pending dates.
FIRST_DATE_CODE = 19000101
OPEN_END_CODE = 99991231


def _split_code(code: Column) -> tuple[Column, Column, Column]:
    """Split a yyyymmdd or HHMMSS code into its three components."""
    return (code / 10000).cast("int"), (code / 100).cast("int") % 100, code % 100


def decode_date(code: Column | str) -> Column:
    """Parse a yyyymmdd code; return null unless it is a valid date in the years 1900 to 9999."""
    code = as_column(code)
    zero = lit(0)
    midnight = try_make_timestamp_ntz(*_split_code(code), zero, zero, zero)
    return when(code.between(FIRST_DATE_CODE, OPEN_END_CODE), midnight.cast("date"))


def decode_time(code: Column | str) -> Column:
    """Parse an HHMMSS code without leading zeros (500 is 00:05) as an interval since midnight."""
    code = as_column(code)
    hours, minutes, seconds = _split_code(code)
    is_valid = code.between(0, 235959) & (minutes < 60) & (seconds < 60)
    return when(is_valid, make_dt_interval(lit(0), hours, minutes, seconds))


def decode_datetime(date_code: Column | str, time_code: Column | str) -> Column:
    """Combine date and time codes into a ``timestamp_ntz``; return null if either is invalid."""
    return decode_date(date_code).cast("timestamp_ntz") + decode_time(time_code)
