"""Normalize text attributes. Trimming removes only ASCII spaces (U+0020)."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, trim, upper, when

from noonhouse.functions import as_column

UNKNOWN = "UNKNOWN"


def empty_to_unknown(text: Column | str) -> Column:
    """Replace null or empty strings with UNKNOWN."""
    text = as_column(text)
    return when(text != "", text).otherwise(UNKNOWN)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def normalize_text(text: Column | str) -> Column:
    """Trim and uppercase text so that comparisons ignore case and padding."""
    return upper(trim(text))


def clean_name(text: Column | str) -> Column:
    """Trim a display name, preserving case and defaulting to UNKNOWN."""
    return empty_to_unknown(trim(text))


def clean_label(text: Column | str) -> Column:
    """Trim and uppercase a grouping label, defaulting to UNKNOWN."""
    return empty_to_unknown(normalize_text(text))


def normalize_email(text: Column | str) -> Column:
    """Trim and lowercase an email address; return null if the result is empty."""
    return empty_to_null(lower(trim(text)))


def normalize_phone(text: Column | str) -> Column:
    """Extract the ASCII digits from a phone number; return null if there are none."""
    return empty_to_null(regexp_replace(text, "[^0-9]+", ""))
