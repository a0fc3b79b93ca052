"""Detect near-duplicate documents by the Hamming distance of their 64-bit SimHash fingerprints.

Distinct fingerprints are grouped into tiles by population count (Hamming weight). Two tiles are
compared exhaustively with XOR and popcount, unless their population counts differ by more than the
radius. This prunes two thirds of all pairs, but the remainder is still quadratic. Fingerprints are
therefore first hashed into cells under several blocking keys, so that any two within the radius
share a cell, and tiles are built per cell. Neither step drops a matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from noonhouse.llm.batches import map_batches, apply_text_udf
from noonhouse.llm.corpus import row_key, unique_column_name, sanitize_text
from noonhouse.operators.graphs import connected_components
from noonhouse.operators.joins import lookup
from noonhouse.session import get_shuffle_partitions
from noonhouse.sources.scratch import written

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
CELL_ROWS = 4096
TILE_ROWS = 512
_SHINGLE_BATCH_SIZE = 1 << 15


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half the shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash fingerprint of the ``text`` column, treating null as empty."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            compute_simhash(text, shingle_words) for text in texts.to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return apply_text_udf(hash_batch, sanitize_text().cast("binary"), "bigint")


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame,
    radius: int = RADIUS,
    cell_rows: int = CELL_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return all distinct ``fingerprint`` pairs ``low < high`` within Hamming distance ``radius``."""
    distinct_df = written(fingerprints_df.select("fingerprint").distinct())
    tiles_df = written(
        _build_tiles(
            distinct_df, radius, 1 + distinct_df.count() // cell_rows, tile_rows
        )
    )
    right_df = tiles_df.selectExpr(
        "cell", "weight AS reach", "part AS other_part", "tile AS other"
    )
    left_df = tiles_df.withColumn(
        "reach", expr(f"explode(sequence(weight, weight + {radius}))")
    )
    tile_pairs_df = (
        lookup(left_df, right_df, ["cell", "reach"], "inner")
        .where("weight < reach OR part <= other_part")
        .repartition(
            get_shuffle_partitions(fingerprints_df.sparkSession),
            "cell",
            "weight",
            "reach",
            "part",
            "other_part",
        )
    )
    compare = partial(_compare_tiles, radius=radius)
    pairs_df = map_batches(
        tile_pairs_df.select("tile", "other"), compare, "low bigint, high bigint"
    )
    return pairs_df.distinct()


def _build_block_masks(radius: int) -> list[int]:
    """Split the bits into ``radius + 2`` blocks and return a mask for each pair of blocks.

    Fingerprints within the radius agree on at least two blocks, so they match under some mask.
    """
    num_blocks = radius + 2
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, num_blocks))
        for first_bit in range(num_blocks)
    ]
    masks = [left | right for left, right in combinations(blocks, 2)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_tiles(
    distinct_df: DataFrame, radius: int, num_cells: int, tile_rows: int
) -> DataFrame:
    """Build tiles of up to about ``tile_rows`` fingerprints by ``cell``, ``weight`` and ``part``."""
    cell_ids = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), num_cells)
        + num_cells * mask_index
        for mask_index, mask in enumerate(_build_block_masks(radius))
    ]
    cells_df = distinct_df.select(
        "fingerprint",
        bit_count("fingerprint").alias("weight"),
        explode(array(*cell_ids)).alias("cell"),
    )
    part_counts_df = cells_df.groupBy("cell", "weight").agg(
        ceil(count("*") / tile_rows).alias("parts")
    )
    return (
        lookup(cells_df, written(part_counts_df.where("parts > 1")), ["cell", "weight"])
        .withColumn("part", expr("pmod(xxhash64(fingerprint), coalesce(parts, 1))"))
        .groupBy("cell", "weight", "part")
        .agg(collect_list("fingerprint").alias("tile"))
    )


def _compare_tiles(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[list]:
    for batch in batches:
        for left_tile, right_tile in zip(batch["tile"], batch["other"]):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            match_indices = np.flatnonzero((distances <= radius) & (distances > 0))
            if len(match_indices):
                endpoints = (
                    left[match_indices // len(right)],
                    right[match_indices % len(right)],
                )
                yield [np.minimum(*endpoints), np.maximum(*endpoints)]


def _cluster_documents(
    docs_df: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return members (``key``, ``fingerprint``, ``component``) and each component's ``leader``."""
    fingerprints_df = written(
        docs_df.select(
            row_key().alias("key"), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    edges_df = find_near_duplicate_pairs(fingerprints_df, radius).selectExpr(
        "array(low, high) AS nodes"
    )
    components_df = written(
        connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    )
    members_df = lookup(fingerprints_df, components_df, "fingerprint").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    leader_expr = expr("min(struct(key.doc_id IS NULL, key)).key AS leader")
    return members_df, members_df.groupBy("component").agg(leader_expr)


def near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs_df``.

    The component id is the smallest id in the connected component, where edges link fingerprints
    within ``radius`` bits. Texts are never truncated; null, empty and blank texts have fingerprint
    zero and are matched like any other. Duplicate rows are preserved, and a component id is null
    only if all its ids are null. Extra columns are ignored, and empty input produces empty output.
    """
    members_df, leaders_df = _cluster_documents(docs_df, shingle_words, radius)
    return lookup(members_df, leaders_df, "component").selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Deduplicate to exactly one row per group in ``near_duplicate_groups``, keeping all columns.

    The row with the smallest id is kept. Ties are broken by the text hash, then by the remaining
    columns.
    """
    _, leaders_df = _cluster_documents(docs_df, shingle_words, radius)
    key_col = unique_column_name(docs_df, "leader")
    row_number_col = unique_column_name(docs_df, "place")
    tiebreaker = to_json(struct(docs_df["*"]).dropFields("text"))
    return (
        docs_df.withColumn(key_col, row_key())
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        .where(col(row_number_col) == 1)
        .join(leaders_df.select(col("leader").alias(key_col)), key_col, "left_semi")
        .drop(key_col, row_number_col)
    )
