"""Column expressions and sampling helpers shared by the document operators."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def row_key() -> Column:
    """Build a composite key from ``doc_id`` and the text hash, as IDs may be null or duplicated."""
    return struct(col("doc_id"), xxhash64(sanitize_text()).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if CRC-32 of the ``doc_id`` string mod ``n_folds`` is ``fold``; false for null IDs."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def bounded_sample(
    df: DataFrame, text_col: str, max_rows: int, max_bytes: int
) -> list[Row]:
    """Collect distinct training rows, capped at ``max_rows`` and ``max_bytes`` of ``text_col``.

    Rows are never truncated and are selected in hash order, so partitioning does not matter.
    """
    ranked = df.select(xxhash64(*df.columns).alias("rank"), struct("*").alias("row"))
    sizes = ranked.select("rank", octet_length(col("row")[text_col])).distinct()
    selected_ranks, skipped_ranks = [], []
    for rank, size in sizes.orderBy("rank").limit(max_rows).collect():
        if size <= max_bytes:
            selected_ranks.append(rank)
            max_bytes -= size
        else:
            skipped_ranks.append(rank)
    if not selected_ranks:
        return []
    oversized = [rank for rank in skipped_ranks if rank < selected_ranks[-1]]
    sample = ranked.where(
        (col("rank") <= selected_ranks[-1]) & ~col("rank").isin(oversized)
    )
    return [row for _, row in sorted(sample.dropDuplicates(["rank"]).collect())]
