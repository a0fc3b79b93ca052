"""Step 3: incrementally load the sales that have become complete since the last run.

A run reads only the lines received in its load window and those held back by earlier runs.
A late-arriving sale is therefore loaded like any other, under the date of the first eligible run.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit

from noonhouse.functions.calendar import moment, next_run_timestamp
from noonhouse.operators.dimensions import UNKNOWN_KEY
from noonhouse.operators.gates import enforce_checks
from noonhouse.operators.increments import LoadWindow
from noonhouse.operators.joins import (
    get_rows_to_insert,
    compute_id_ranges,
    in_id_range,
    in_ranges,
)
from noonhouse.operators.sales import (
    to_fact_rows,
    build_distinct_keyed_sales,
    build_keyed_sales,
    find_orphan_lines,
)
from noonhouse.plans.refresh.star import (
    DIM_CLIENT,
    DIM_PRODUCT,
    EARLY_HEADERS,
    FACT_SALES,
    HELD_LINES,
    SALE_HEADER,
    VOIDED_SALES,
    StepCounts,
)
from noonhouse.session import run_concurrently
from noonhouse.sources.feeds import ORDER_HEADERS, ORDER_LINES
from noonhouse.sources.scratch import written
from noonhouse.sources.warehouse import FOLDER, Draft, Table

# Release metadata key for the row count and min/max line_id of each fact table folder.
_FOLDER_STATS_KEY = "fact_census"
# Up to this fraction of the scanned lines, materialising the new ones is cheaper than rescanning.
_DUPLICATE_FRACTION_THRESHOLD = 0.25


class _AppendCounts(NamedTuple):
    """Append metrics. ``repeats`` counts in-batch duplicate ids; ``clashes``, existing ids."""

    rows: int
    rows_total: int
    unknown_refs: int
    repeats: int
    clashes: int


def read_new_lines(
    spark: SparkSession, source_dir: str, window: LoadWindow
) -> DataFrame:
    """Read the lines received in a load window, materialising small increments for reuse."""
    feed = ORDER_LINES.read(spark, source_dir)
    lines = window.received(feed)
    if not window.since:
        return lines
    count_exprs = count_if(window.covers("received_at")), F.count("*")
    new_count, scanned_count = window.opened(feed).agg(*count_exprs).first()
    return (
        written(lines)
        if new_count <= scanned_count * _DUPLICATE_FRACTION_THRESHOLD
        else lines
    )


def read_due_headers(
    draft: Draft,
    source_dir: str,
    window: LoadWindow,
    new_lines: DataFrame,
    early_headers: Table,
) -> DataFrame:
    """Read the due headers that can match new or previously held lines.

    A new line can match a header in the id ranges of the new lines. A held line can only match a
    newly received header, or one that arrived before it was due and is pending in
    ``early_headers``, which is updated here. All other headers are pruned by folder or row group.
    """
    feed = ORDER_HEADERS.read(draft.spark, source_dir)
    headers = window.received(feed).select(*SALE_HEADER)
    if window.since:
        history_window = LoadWindow(None, window.since)
        in_range = in_id_range(new_lines, "order_id")
        candidates = history_window.received(feed).where(in_range).select(*SALE_HEADER)
        pending = history_window.received(draft.read(early_headers)).where(~in_range)
        headers = written(headers.union(candidates).union(pending))
    is_due = col("ordered_at") < moment(window.until)
    draft.replace(early_headers, headers.where(~is_due))
    return headers.where(is_due)


def earliest_load_run(window: LoadWindow) -> Column:
    """Return the first daily run that could have loaded a sale, capped at the current run."""
    return least(next_run_timestamp("ready_at"), moment(window.until))


def refresh_sales(
    draft: Draft, source_dir: str, window: LoadWindow, backfill: bool = False
) -> StepCounts:
    """Append sales up to the window's end to the draft's fact table, using its dimension keys.

    With ``backfill``, each sale is partitioned by the daily run that would have loaded it. Use it
    for a long history, which would otherwise be one huge folder for every later repair to rewrite.
    """
    new_lines = read_new_lines(draft.spark, source_dir, window)
    lines = new_lines.unionByName(draft.read(HELD_LINES))
    headers, existing = run_concurrently(
        draft.spark,
        lambda: read_due_headers(draft, source_dir, window, new_lines, EARLY_HEADERS),
        lambda: _read_stored_in_id_ranges(draft, lines),
    )
    # Only a rerun replays already loaded lines; any other existing id is a key conflict.
    is_replayed = col("load_run") > moment(window.since) if window.since else lit(True)
    already_loaded = existing.where(is_replayed)
    lookup_dfs = headers, draft.read(DIM_CLIENT), draft.read(DIM_PRODUCT)
    load_run = earliest_load_run(window) if backfill else moment(window.until)
    existing_folders = set(draft.folders_of(FACT_SALES))

    def load_sales() -> _AppendCounts:
        if already_loaded.isEmpty():
            sales = build_distinct_keyed_sales(lines, *lookup_dfs)
            counts = _append(
                draft, to_fact_rows(sales, load_run), existing, gather=backfill
            )
            if not counts.repeats:
                return counts
            # A line id may appear under several orders; deduplicating needs a shuffle by line_id.
            draft.take_out_folders(
                FACT_SALES, lambda folder: folder not in existing_folders
            )
        sales = build_keyed_sales(
            get_rows_to_insert(already_loaded, lines, "line_id"), *lookup_dfs
        )
        return _append(draft, to_fact_rows(sales, load_run), existing, gather=backfill)

    counts, rows_held = run_concurrently(
        draft.spark,
        load_sales,
        lambda: draft.replace(HELD_LINES, find_orphan_lines(lines, headers)).count(),
    )
    enforce_checks({"repeated_line_id": counts.repeats + counts.clashes})
    return StepCounts(counts.rows, counts.rows_total, rows_held, counts.unknown_refs)


def _append(
    draft: Draft, df: DataFrame, existing: DataFrame, gather: bool
) -> _AppendCounts:
    """Append rows to the draft's fact table and compute counts from the new files."""
    appended = draft.append(FACT_SALES, df, gather)
    unknown_refs_expr = f"count_if({UNKNOWN_KEY} IN (client_key, product_key))"
    (rows_added, ids_added, unknown_refs), conflicts, folder_stats = run_concurrently(
        draft.spark,
        appended.selectExpr(
            "count(*)", "count(DISTINCT line_id)", unknown_refs_expr
        ).first,
        # An inner join lets Spark broadcast whichever side is small.
        existing.join(appended, "line_id").count,
        lambda: _update_folder_stats(draft),
    )
    rows_total = sum(count for count, *_ in folder_stats.values())
    return _AppendCounts(
        rows_added, rows_total, unknown_refs, rows_added - ids_added, conflicts
    )


def _update_folder_stats(draft: Draft) -> dict[str, list[int]]:
    """Update the per-folder statistics. Folders are immutable, so each is scanned only once."""
    folder_stats = draft.progress.get(_FOLDER_STATS_KEY, {})
    if new_folders := draft.folders_of(
        FACT_SALES, lambda folder: folder not in folder_stats
    ):
        by_folder = draft.warehouse.scan(FACT_SALES, new_folders).groupBy(FOLDER)
        new_stats = by_folder.agg(
            F.count("*"), F.min("line_id"), F.max("line_id")
        ).collect()
        folder_stats = folder_stats | {folder: stats for folder, *stats in new_stats}
    draft.progress[_FOLDER_STATS_KEY] = {
        folder: folder_stats[folder] for folder in draft.folders_of(FACT_SALES)
    }
    return draft.progress[_FOLDER_STATS_KEY]


def _read_stored_in_id_ranges(draft: Draft, lines: DataFrame) -> DataFrame:
    """Read stored and voided sales in the id ranges of ``lines``, pruning all other folders."""
    folder_stats = _update_folder_stats(draft)
    ranges = (
        compute_id_ranges(lines, "line_id")
        if folder_stats or draft.has(VOIDED_SALES)
        else []
    )
    folders = [
        folder
        for folder, (_, min_id, max_id) in folder_stats.items()
        if any(min_id <= upper and lower <= max_id for lower, upper in ranges)
    ]
    existing = (
        draft.warehouse.scan(FACT_SALES, folders)
        .drop(FOLDER)
        .union(draft.read(VOIDED_SALES))
    )
    return existing.where(in_ranges("line_id", ranges)).select("line_id", "load_run")
