"""Data quality checks that stop a load. They raise because only an exception can fail a step."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct


class DataQualityError(RuntimeError):
    """Raised when checks fail. ``failed`` maps each failed check's name to its bad row count."""

    def __init__(self, failed: Mapping[str, int]):
        self.failed = dict(failed)
        summary = ", ".join(f"{name} ({count} rows)" for name, count in failed.items())
        super().__init__(f"failed checks: {summary}")


def enforce_checks(bad_row_counts: Mapping[str, int]) -> None:
    """Raise ``DataQualityError`` if any check found bad rows."""
    failed = {name: count for name, count in bad_row_counts.items() if count}
    if failed:
        raise DataQualityError(failed)


def build_check_report(
    df: DataFrame, checks: Mapping[str, Column], checked_rows: Column | None = None
) -> DataFrame:
    """Evaluate all checks in a single pass and return one row per check.

    A check is an aggregate that counts bad rows, such as ``F.count_if(F.col("quantity") <= 0)``.
    Pass ``checked_rows`` when one input row represents several, as in pre-aggregated data.
    """
    check_results = [
        struct(lit(name).alias("check_name"), count.alias("bad_rows"))
        for name, count in checks.items()
    ]
    aggregated = df.agg(
        array(*check_results).alias("findings"),
        (F.count("*") if checked_rows is None else checked_rows).alias("checked_rows"),
    )
    return aggregated.selectExpr(
        "inline(findings)",
        "checked_rows",
        "array_max(findings.bad_rows) = 0 AS gate_open",
    ).selectExpr(
        "check_name", "bad_rows", "checked_rows", "bad_rows = 0 AS passed", "gate_open"
    )


def require_unique(
    df: DataFrame, keys: Sequence[str], **metrics: Column
) -> dict[str, int]:
    """Raise if any individual column in ``keys`` has duplicate non-null values.

    ``metrics`` are extra aggregates computed in the same pass; their values are returned.
    """
    duplicate_counts = {
        f"repeated_{key}": F.expr(f"count({key}) - count(DISTINCT {key})")
        for key in keys
    }
    result = df.agg(
        *(expr.alias(name) for name, expr in (duplicate_counts | metrics).items())
    ).first()
    enforce_checks({name: result[name] for name in duplicate_counts})
    return {name: result[name] for name in metrics}


def require_same_rows(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> None:
    """Raise unless a rewrite preserved every row, compared on the given columns.

    Compares row counts and checksums (sums of 64-bit row hashes), which avoids shuffling rows.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    row_hash = f"CAST(xxhash64({hash_inputs}) AS decimal(20,0)) AS row_hash"
    signed = before.selectExpr("-1 AS sign", row_hash).union(
        after.selectExpr("1", row_hash)
    )
    count_diff, checksum_diff = signed.selectExpr(
        "sum(sign)", "sum(sign * row_hash)"
    ).first()
    enforce_checks(
        {
            "rows_lost_or_gained": abs(count_diff or 0),
            "content_changed": int(bool(checksum_diff)),
        }
    )
