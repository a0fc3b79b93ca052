"""Count overlapping intervals without a pairwise self-join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    explode,
    expr,
    floor,
    log,
    sequence,
    struct,
)

from noonhouse.functions.calendar import FIRST_RUN, moment, seconds_between
from noonhouse.operators.joins import lookup
from noonhouse.operators.ordered import running_sum, scan

# Grid cells span 16 ** level seconds; the top level covers any interval timestamps can represent.
_WIDEST_LEVEL = 10


def count_overlaps(intervals: DataFrame, key: str, id_col: str) -> DataFrame:
    """Add ``overlap_count`` to intervals with a key, an id, ``started_at`` and ``ended_at``.

    Two intervals with the same key overlap if each starts strictly before the other ends. A sweep
    line computes each interval's count as the number of other intervals started by its end minus
    the number finished by its start.
    """
    # At equal timestamps, end events sort first, then zero-length intervals, then start events.
    events = intervals.where("started_at <= ended_at").selectExpr(
        "*",
        "inline(if(started_at = ended_at, array((started_at AS instant, 1 AS kind)),"
        " array((ended_at AS instant, 0 AS kind), (started_at AS instant, 2 AS kind))))",
    )
    running_counts = scan(
        events,
        [key],
        ["instant", "kind", id_col],
        begun=running_sum(expr("int(kind > 0)")),
        finished=running_sum(expr("int(kind < 2)")),
    )
    partial_counts = running_counts.selectExpr(
        *intervals.columns,
        "CASE kind WHEN 0 THEN begun - 1 WHEN 1 THEN begun - finished ELSE -finished END AS share",
    )
    return (
        partial_counts.unionByName(_count_reversed_overlaps(intervals, key))
        .groupBy(*intervals.columns)
        .agg(F.sum("share").alias("overlap_count"))
    )


def _count_reversed_overlaps(intervals: DataFrame, key: str) -> DataFrame:
    """Return partial counts for overlaps involving an interval that ends before it starts.

    A reversed interval overlaps exactly the intervals that enclose it, which the sweep line cannot
    count. An interval spans at most two grid cells at least as wide as its duration, so enclosing
    intervals are found with an equi-join on one cell per level.
    """

    def cell_index(timestamp_col: str) -> Column:
        offset_seconds = floor(seconds_between(moment(FIRST_RUN), timestamp_col))
        return call_function(
            "shiftright", offset_seconds.cast("bigint"), col("level") * 4
        )

    reversed_intervals = intervals.where("ended_at < started_at")
    inner = reversed_intervals.selectExpr(
        key, "struct(*) AS inside", f"explode(sequence(0, {_WIDEST_LEVEL})) AS level"
    ).withColumn("cell", cell_index("inside.ended_at"))
    duration = seconds_between("started_at", "ended_at")
    cells = sequence(cell_index("around.started_at"), cell_index("around.ended_at"))
    outer = (
        intervals.where("started_at < ended_at")
        .select(
            key,
            struct("*").alias("around"),
            ceil(log(16.0, duration + 1)).cast("int").alias("level"),
        )
        .withColumn("cell", explode(cells))
    )
    pairs = lookup(outer, inner, [key, "level", "cell"], "inner").where(
        "around.started_at < inside.ended_at AND around.ended_at > inside.started_at"
    )
    partial_counts = pairs.selectExpr("inline(array(inside, around))", "1L AS share")
    return partial_counts.unionByName(reversed_intervals.selectExpr("*", "0L AS share"))
