"""An exact edit-distance self-join that avoids all-pairs comparison within a block.

If a text is split into k + 1 segments, k edits leave at least one intact and near its original
position (Li, Deng, Wang and Feng, "Pass-Join", 2011), so only texts that share a segment are
compared. When many texts share one, such as a common prefix, that segment is removed and the rule
is reapplied to the remainder until each bucket needs few comparisons relative to its size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from noonhouse.operators.joins import lookup, split_by_keys, union_all
from noonhouse.sources.scratch import checkpointed, written

# Keep splitting a bucket while it needs more than this many comparisons per text.
COMPARISONS_PER_TEXT = 32
# Rows with the same text are salted into tiles of about this size for the join.
TILE_ROWS = 256


def find_similar_pairs(rows: DataFrame, max_edits: int) -> DataFrame:
    """Return all pairs ``id_a`` < ``id_b`` of rows (``id``, ``block``, ``text``) in the same block
    whose texts differ by at most ``max_edits`` code point edits, with their ``distance``.

    Each distinct text is matched once, regardless of how many rows contain it.
    """
    rows = checkpointed(rows.dropna(subset=["block", "text"]))
    texts = checkpointed(rows.groupBy("block", "text").agg(count("*").alias("owners")))
    exact_matches = texts.where("owners > 1").selectExpr(
        "block", "text AS text_a", "text AS text_b", "0 AS distance"
    )
    matches = find_similar_texts(texts.drop("owners"), max_edits).unionByName(
        exact_matches
    )

    # A match between two frequent texts yields many pairs; salt the join to distribute them.
    tile_counts = texts.where(f"owners > {TILE_ROWS}").selectExpr(
        "block", "text AS text_b", f"ceil(owners / {TILE_ROWS}) AS tiles"
    )
    left_df = rows.selectExpr("block", "text AS text_a", "id AS first_id")
    left_df = lookup(left_df, matches, ["block", "text_a"], "inner")
    left_df = lookup(left_df, tile_counts, ["block", "text_b"]).selectExpr(
        "*", "explode(sequence(0, coalesce(tiles, 1) - 1)) AS tile"
    )
    right_df = rows.selectExpr("block", "text AS text_b", "id AS second_id")
    right_df = lookup(right_df, tile_counts, ["block", "text_b"]).selectExpr(
        "block",
        "text_b",
        "second_id",
        "pmod(xxhash64(second_id), coalesce(tiles, 1)) AS tile",
    )
    return (
        lookup(left_df, right_df, ["block", "text_b", "tile"], "inner")
        .where("distance > 0 OR first_id < second_id")
        .selectExpr(
            "least(first_id, second_id) AS id_a",
            "greatest(first_id, second_id) AS id_b",
            "distance",
        )
    )


def find_similar_texts(
    texts: DataFrame, max_edits: int, comparisons_per_text: int = COMPARISONS_PER_TEXT
) -> DataFrame:
    """Return pairs ``text_a``, ``text_b`` of distinct (``block``, ``text``) within ``max_edits``.

    ``comparisons_per_text`` trades iterations against comparisons and does not affect the result.
    """
    # Emit each text once as the longer side of a pair, and once as the shorter side for each
    # possible width (the length of the longer text).
    candidates = texts.selectExpr(
        "block", "text", f"explode(sequence(-1, {max_edits})) AS shorter_by"
    ).selectExpr(
        "block",
        "text",
        "shorter_by < 0 AS longer",
        "text AS rest",
        "length(text) + greatest(shorter_by, 0) AS width",
        "xxhash64(block, width) AS bucket",
    )
    finalized_dfs = []
    while True:
        candidates = _bucket_by_segment(candidates, max_edits)
        oversized_buckets = written(
            candidates.where(f"width > {max_edits}")
            .groupBy("bucket")
            .agg(
                expr(
                    "double(count_if(longer)) * count_if(NOT longer) / count(*) AS cost"
                )
            )
            .where(f"cost > {comparisons_per_text}")
            .select("bucket")
        )
        if oversized_buckets.isEmpty():
            return _compute_edit_distances(
                union_all([*finalized_dfs, candidates]), max_edits
            )
        finalized_df, candidates = split_by_keys(
            candidates, oversized_buckets, "bucket"
        )
        finalized_dfs.append(finalized_df)
        candidates = _strip_common_affixes(checkpointed(candidates.distinct()))


def _bucket_by_segment(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Assign each candidate to one sub-bucket per segment it could share with a matching text."""
    segments = candidates.selectExpr(
        "*", f"explode(sequence(0, {max_edits})) AS segment"
    ).selectExpr(
        "*",
        f"int(width * segment DIV {max_edits + 1}) AS start",
        f"int(width * (segment + 1) DIV {max_edits + 1}) - start AS size",
        "length(rest) - width AS gap",
        f"{max_edits} - segment AS later",
    )
    # At least one intact segment has no more edits before it than segments before it, and
    # likewise after it. This bounds how far it can shift in the shorter text.
    shifts = "sequence(greatest(-segment, gap - later), least(segment, gap + later))"
    return (
        segments.selectExpr("*", f"explode(if(longer, array(0), {shifts})) AS shift")
        .withColumn("place", expr("start + shift + 1"))
        .where("place >= 1 AND place + size <= length(rest) + 1")
        .selectExpr(
            "block",
            "text",
            "longer",
            "xxhash64(bucket, segment, substring(rest, place, size)) AS bucket",
            "left(rest, place - 1) || substring(rest, place + size) AS rest",
            "width - size AS width",
        )
    )


def _strip_common_affixes(candidates: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix, which does not affect edit distances.

    A prefix shared by the lexicographic minimum and maximum is shared by all texts between them.
    """

    def common_prefix_length(text_expr: str) -> str:
        char_arrays = f"split(min({text_expr}), ''), split(max({text_expr}), '')"
        char_matches = (
            f"array_append(zip_with({char_arrays}, (a, b) -> a <=> b), false)"
        )
        return (
            f"least(int(array_position({char_matches}, false)) - 1, min(length(rest)))"
        )

    affixes = candidates.groupBy("bucket").agg(
        expr(f"{common_prefix_length('rest')} AS head"),
        expr(f"{common_prefix_length('reverse(rest)')} AS tail"),
        expr("min(length(rest)) AS shortest"),
    )
    affixes = affixes.selectExpr(
        "bucket", "head", "least(head + tail, shortest) AS common"
    )
    stripped_cols = {
        "rest": expr("substring(rest, head + 1, length(rest) - common)"),
        "width": expr("width - common"),
    }
    return (
        lookup(candidates, affixes, "bucket")
        .withColumns(stripped_cols)
        .drop("head", "common")
    )


def _compute_edit_distances(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Compute the Levenshtein distance between the full texts of candidates in the same bucket."""
    longer = candidates.where("longer").selectExpr("bucket", "block", "text AS text_a")
    shorter = candidates.where("NOT longer").selectExpr(
        "bucket", "block", "text AS text_b"
    )
    # Size estimates ignore the fan-out from explode, so force a sort-merge join over a broadcast.
    return (
        shorter.join(longer.hint("merge"), ["bucket", "block"])
        .where("length(text_a) > length(text_b) OR text_a < text_b")
        .selectExpr(
            "block",
            "text_a",
            "text_b",
            f"levenshtein(text_a, text_b, {max_edits}) AS distance",
        )
        .where("distance > 0")
        .distinct()
    )
