"""Running totals, row numbers and lag/lead over groups of any size.

A window function sorts each group in a single task, which fails when a group is the whole table
or a third of it. This module range-partitions rows on both the grouping and ordering columns, so
a large group is split into consecutive, evenly sized partitions ("slices"). Window functions run
within each slice. Only a group at a slice boundary can continue in another slice, so slices
exchange at most two summary rows each, regardless of data volume.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from noonhouse.functions import as_column
from noonhouse.sources.scratch import checkpointed

_FRAME_THROUGH_CURRENT = (Window.unboundedPreceding, Window.currentRow)
_FRAME_BEFORE_CURRENT = (Window.unboundedPreceding, -1)
_FRAME_UNBOUNDED = (Window.unboundedPreceding, Window.unboundedFollowing)


class WindowMeasure(NamedTuple):
    """A window function decomposed into four steps so it can be evaluated per slice.

    ``within`` evaluates it over one slice's rows. ``summary`` aggregates a slice, given the sort
    key. ``across`` uses the summaries to compute the value a slice inherits from the others.
    ``merge`` combines the local and inherited values; the latter is null if the group has no
    other slice.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[str, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> WindowMeasure:
    """Compute the cumulative sum of a non-null value per group, including the current row."""
    return WindowMeasure(
        lambda rows: F.sum(value).over(rows.rowsBetween(*_FRAME_THROUGH_CURRENT)),
        lambda _: F.sum(value),
        lambda sum_col, window: F.sum(sum_col).over(
            window.rowsBetween(*_FRAME_BEFORE_CURRENT)
        ),
        lambda local, inherited: local + coalesce(inherited, lit(0)),
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Sum a value over the whole group."""
    return WindowMeasure(
        lambda rows: F.sum(value).over(rows.rowsBetween(*_FRAME_UNBOUNDED)),
        lambda _: F.sum(value),
        lambda sum_col, window: F.sum(sum_col).over(
            window.rowsBetween(*_FRAME_UNBOUNDED)
        ),
        lambda local, inherited: coalesce(inherited, local),
    )


def row_number() -> WindowMeasure:
    """Compute the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def group_size() -> WindowMeasure:
    """Count the rows in the group."""
    return group_sum(lit(1))


def lag(value: Column | str) -> WindowMeasure:
    """Get the previous row's value, which must be non-null; wrap nullable values in a struct."""
    return WindowMeasure(
        lambda rows: F.lag(value).over(rows),
        lambda sort_key: max_by(value, sort_key),
        lambda last_col, window: F.lag(last_col).over(window),
        coalesce,
    )


def lead(value: Column | str) -> WindowMeasure:
    """Get the next row's value, which must be non-null; wrap nullable values in a struct."""
    return WindowMeasure(
        lambda rows: F.lead(value).over(rows),
        lambda sort_key: min_by(value, sort_key),
        lambda first_col, window: F.lead(first_col).over(window),
        coalesce,
    )


def last_non_null(value: Column | str) -> WindowMeasure:
    """Get the last non-null value up to and including the current row."""
    return WindowMeasure(
        lambda rows: last(value, ignorenulls=True).over(
            rows.rowsBetween(*_FRAME_THROUGH_CURRENT)
        ),
        lambda sort_key: max_by(value, when(as_column(value).isNotNull(), sort_key)),
        lambda last_col, window: last(last_col, True).over(
            window.rowsBetween(*_FRAME_BEFORE_CURRENT)
        ),
        coalesce,
    )


@dataclass(frozen=True)
class SlicedWindow:
    """Rows range-partitioned into slices, reusable across scans with the same ordering."""

    sliced_rows: DataFrame
    group_by: Sequence[str]
    order_by: Sequence[str]
    slice_count: int

    @classmethod
    def of(
        cls, rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Partition rows into slices. The sort key is ascending and should be unique in a group.

        Range boundaries come from a sample, so the slices are checkpointed: every later read and
        task retry must see the same partitioning.
        """
        partitioned = rows.repartitionByRange(*group_by, *order_by)
        sliced = checkpointed(partitioned.withColumn("_slice", spark_partition_id()))
        return cls(sliced, group_by, order_by, sliced.rdd.getNumPartitions())

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns computed so far."""
        return self.sliced_rows.drop("_slice")

    def where(self, condition: Column | str) -> Self:
        """Filter the rows, preserving their slice assignments."""
        return replace(self, sliced_rows=self.sliced_rows.where(condition))

    def scan(self, **measures: WindowMeasure) -> Self:
        """Add one column per measure."""
        # Hash partitioning could put several slices of one group back in the same task.
        rows = self.sliced_rows.repartitionById(max(self.slice_count, 1), "_slice")
        rows = scan_small_groups(
            rows, [*self.group_by, "_slice"], self.order_by, **measures
        )
        if self.slice_count > 1:
            inherited = broadcast(self._inherited(measures))
            merged_cols = {
                name: measure.merge(col(name), col(f"_inherited.{name}"))
                for name, measure in measures.items()
            }
            rows = rows.join(inherited, self._piece() == col("_piece"), "left")
            rows = rows.withColumns(merged_cols).drop("_piece", "_inherited")
        return replace(self, sliced_rows=rows)

    def _piece(self) -> Column:
        return struct(*self.group_by, "_slice")

    def _inherited(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute inherited values for each slice's first and last group (at most two rows)."""
        slice_key = self._piece()
        sort_key = struct(*self.order_by)
        rows = self.sliced_rows
        if self.group_by:
            bounds = rows.groupBy("_slice").agg(
                array(F.min(slice_key), F.max(slice_key)).alias("ends")
            )
            boundary_keys = bounds.selectExpr("explode(array_distinct(ends)) AS _piece")
            rows = rows.join(
                broadcast(boundary_keys), slice_key == col("_piece"), "left_semi"
            )
        summaries = rows.groupBy(*self.group_by, "_slice").agg(
            *(
                measure.summary(sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
        window = Window.partitionBy(*self.group_by).orderBy("_slice")
        values = [
            measure.across(name, window).alias(name)
            for name, measure in measures.items()
        ]
        return summaries.select(
            slice_key.alias("_piece"), struct(*values).alias("_inherited")
        )


def scan(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add window columns over groups of any size, or the whole table if ``group_by`` is empty."""
    return SlicedWindow.of(rows, group_by, order_by).scan(**measures).rows


def scan_small_groups(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add the same columns as ``scan`` using a plain window. Each group must fit in one task."""
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return rows.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def compute_value_ranks(
    rows: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ascending rank range of each distinct value within its group.

    Ranks are 1-based and run from ``first_rank`` to ``last_rank``, out of ``group_rows``. Filter
    the result to get exact medians and quantiles.
    """
    counts = rows.groupBy(*group_by, value_col).agg(count("*").alias("_ties"))
    ranked = scan(
        counts,
        group_by,
        [value_col],
        last_rank=running_sum("_ties"),
        group_rows=group_sum("_ties"),
    )
    return ranked.withColumn("first_rank", expr("last_rank - _ties + 1")).drop("_ties")
