"""Sales line measures. Amounts are decimals, so sums do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

AMOUNT_TYPE = "decimal(38,4)"
MONEY_TYPE = "decimal(38,2)"


def gross_amount() -> Column:
    """Return quantity times unit price, or null if either is null."""
    return expr("quantity * unit_price")


def discount_amount() -> Column:
    """Return the gross amount times the discount rate, treating a null rate as 0."""
    return expr("quantity * unit_price * coalesce(discount_rate, 0.00)")


def net_amount() -> Column:
    """Return the gross amount minus the discount."""
    return expr("quantity * unit_price * (1.00 - coalesce(discount_rate, 0.00))")


def total(column: Column | str, data_type: str = AMOUNT_TYPE) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0)).cast(data_type)
