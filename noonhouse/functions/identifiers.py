"""Convert UUIDs between string and 16-byte binary formats, preserving sort order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    trim,
    unhex,
    when,
)

# Matches 32 hex digits with either all four dashes of the 8-4-4-4-12 format or none.
_UUID_PATTERN = (
    r"\A\p{XDigit}{8}(-?)\p{XDigit}{4}\1\p{XDigit}{4}\1\p{XDigit}{4}\1\p{XDigit}{12}\z"
)


def uuid_to_binary(text: Column | str) -> Column:
    """Parse a UUID to 16 bytes, ignoring case and surrounding spaces; return null if malformed."""
    trimmed = trim(text)
    return when(trimmed.rlike(_UUID_PATTERN), unhex(replace(trimmed, lit("-"))))


def binary_to_uuid(value: Column | str) -> Column:
    """Format 16 bytes as a lowercase, hyphenated UUID; return null for any other length."""
    digits = lower(F.hex(value))
    formatted = regexp_replace(
        digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    return when(length(value) == 16, formatted)
