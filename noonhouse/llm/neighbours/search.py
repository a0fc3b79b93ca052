"""Distributed nearest neighbour search by inner product, matching query blocks to indexed shards.

Shards and blocks are hash partitioned by id, so duplicate vectors cause no skew, and a task holds
one of each. Shards are searched in rounds of increasing size. Each query carries its current k-th
best score into the next round as a threshold. Early termination thus benefits from all previous
shards, and a round emits only a few results per query in total rather than a few per shard.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import col, desc, expr, row_number

from noonhouse.llm.arrays import pad_sequences
from noonhouse.llm.neighbours.projections import ProjectedIndex, chi_square_quantile
from noonhouse.operators.joins import lookup
from noonhouse.session import using_shuffle_cleanup, get_shuffle_partitions
from noonhouse.sources.scratch import written

SHARD_ROWS = 16_384
BLOCK_ROWS = 2048
_FIRST_ROUND_SHARDS = 2
_ROUND_GROWTH_FACTOR = 4
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    count: int = 20,
    dimensions: int = 12,
    confidence: float = 0.95,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find each query's top ``count`` neighbours as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the
    inner product in double precision, ties go to the smaller id, and no query matches its own id.
    Every row is indexed using ``dimensions`` projections, and each true neighbour is found with
    probability at least ``confidence``; a confidence of 1 makes the search exact.

    Rows with a null id are dropped, as are vectors that are null, zero or contain a null or
    non-finite component. Duplicate ids keep the lexicographically smallest vector, short vectors
    are zero-padded, and the result is empty if either input is empty.
    """
    queries, vectors = _filter_valid_vectors(queries), _filter_valid_vectors(vectors)
    (num_queries, query_width), (num_vectors, width) = (
        df.selectExpr("count(*)", "coalesce(max(size(embedding)), 0)").first()
        for df in (queries, vectors)
    )
    num_shards = math.ceil(num_vectors / shard_rows) or 1
    num_blocks = math.ceil(num_queries / block_rows) or 1
    search = partial(
        _search_shard,
        count=count,
        width=max(width, query_width),
        dimensions=dimensions,
        quantile=chi_square_quantile(confidence, dimensions),
    )
    queries = queries.withColumn("block", _hash_partition_id(num_blocks))
    vectors = vectors.withColumn("shard", _hash_partition_id(num_shards))
    top_k = vectors.sparkSession.createDataFrame(
        [], f"{_RESULT_SCHEMA}, rank int"
    ).limit(0)
    with using_shuffle_cleanup(vectors.sparkSession):
        for shard_ids in _plan_search_rounds(num_shards):
            kth_results = top_k.where(col("rank") == count)
            min_scores = kth_results.selectExpr("query_id AS vec_id", "score AS floor")
            round_vectors = vectors.where(
                col("shard").between(shard_ids[0], shard_ids[-1])
            )
            candidates = (
                _replicate_to_grid(
                    lookup(queries, min_scores, "vec_id"), "shard", shard_ids
                )
                .cogroup(_replicate_to_grid(round_vectors, "block", range(num_blocks)))
                .applyInArrow(
                    lambda key, block, shard: search(block, shard, key[0].as_py()),
                    _RESULT_SCHEMA,
                )
            )
            top_k = written(
                _select_top_k(candidates.unionByName(top_k.drop("rank")), count)
            )
    return top_k


def _plan_search_rounds(num_shards: int) -> Iterator[range]:
    start, end = 0, _FIRST_ROUND_SHARDS
    while start < num_shards:
        yield range(start, min(end, num_shards))
        start, end = end, end * _ROUND_GROWTH_FACTOR


def _select_top_k(candidates: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(col("rank") <= count)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    flagged = retrieved.selectExpr("query_id", "vec_id", "1 AS found")
    joined = exact.join(flagged, ["query_id", "vec_id"], "left")
    return joined.selectExpr("coalesce(avg(coalesce(found, 0)), 1)").first()[0]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return df.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> abs(x) < double('Infinity'))"
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return expr(f"int(pmod(xxhash64(vec_id), {num_partitions}))")


def _replicate_to_grid(df: DataFrame, axis: str, partition_ids: range) -> GroupedData:
    """Replicate each row to all ``partition_ids`` along ``axis``, then group by shard and block."""
    replicated = df.withColumn(
        axis, expr(f"explode(sequence({partition_ids[0]}, {partition_ids[-1]}))")
    )
    replicated = replicated.withColumn(
        "embedding", col("embedding").cast("array<double>")
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return replicated.repartition(num_partitions, "shard", "block").groupBy(
        "shard", "block"
    )


def _deduplicate_vectors(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the lexicographically smallest vector for each."""
    ids = table["vec_id"].to_numpy()
    vectors = pad_sequences(table["embedding"].combine_chunks(), 0, width)
    unique_ids, selected_rows, counts = np.unique(
        ids, return_index=True, return_counts=True
    )
    for i in np.flatnonzero(counts > 1):
        duplicate_rows = np.flatnonzero(ids == unique_ids[i])
        selected_rows[i] = duplicate_rows[
            np.lexsort(vectors[duplicate_rows].T[::-1])[0]
        ]
    return unique_ids, vectors[selected_rows]


def _search_shard(
    block: pa.Table,
    shard: pa.Table,
    seed: int,
    count: int,
    width: int,
    dimensions: int,
    quantile: float,
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(block) and len(shard):
        ids, vectors = _deduplicate_vectors(shard, width)
        index = ProjectedIndex(vectors, dimensions, seed)
        query_ids, queries = _deduplicate_vectors(block, width)
        min_scores = dict(
            zip(
                block["vec_id"].to_numpy(), block["floor"].fill_null(-np.inf).to_numpy()
            )
        )
        for query_id, query, is_indexed in zip(
            query_ids, queries, np.isin(query_ids, ids)
        ):
            rows, scores = index.search(
                query, count + int(is_indexed), quantile, min_scores[query_id]
            )
            not_self = ids[rows] != query_id
            results.append(
                (
                    np.full(not_self.sum(), query_id),
                    ids[rows[not_self]],
                    scores[not_self],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
