"""Tests for nearest-neighbour search against brute-force inner products."""

import numpy as np
import pyarrow as pa
import pytest

from noonhouse.llm.neighbours.kdtree import IncrementalSearch, KdTree
from noonhouse.llm.neighbours.projections import ProjectedIndex, chi_square_quantile
from noonhouse.llm.neighbours.search import nearest_neighbours, recall
from noonhouse.llm.queries import embedding_neighbours
from noonhouse.llm.tables import EMBEDDINGS
from tests.compare import collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*case) for case in ((0.95, 1), (0.95, 12), (0.5, 7))]
    assert actual == pytest.approx([3.841, 21.026, 6.346], abs=1e-3)


@pytest.mark.parametrize("size", [1, 9, 333])
def test_incremental_search_returns_each_point_once_as_radius_grows(size):
    points = np.random.default_rng(size).integers(0, 6, (size, 3)).astype(float)
    sq_distances = ((points - 2) ** 2).sum(1)
    search = IncrementalSearch(KdTree(points, leaf_rows=4), np.full(3, 2.0))
    prev_sq_radius = -1
    for sq_radius in (0, 1, 5, np.inf):
        expected = np.flatnonzero(
            (sq_distances > prev_sq_radius) & (sq_distances <= sq_radius)
        )
        assert sorted(search.advance(sq_radius)) == expected.tolist()
        prev_sq_radius = sq_radius


def clustered_vectors() -> np.ndarray:
    """Generate unit vectors in 100 clusters of 40 consecutive rows."""
    rng = np.random.default_rng(0)
    centres = np.repeat(rng.normal(size=(100, 64)), 40, axis=0)
    vectors = centres + rng.normal(0, 0.2, centres.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture
def verified(monkeypatch) -> list[np.ndarray]:
    """Record the candidate rows returned by each call to `IncrementalSearch.advance`."""
    original_advance = IncrementalSearch.advance
    candidate_batches = []

    def advance_and_record(search: IncrementalSearch, distance: float) -> np.ndarray:
        candidate_batches.append(original_advance(search, distance))
        return candidate_batches[-1]

    monkeypatch.setattr(IncrementalSearch, "advance", advance_and_record)
    return candidate_batches


def test_score_bound_from_other_shards_stops_search_early(verified):
    vectors = clustered_vectors()
    quantile = chi_square_quantile(0.99, 12)
    index = ProjectedIndex(vectors[40:], 12, 0)
    min_score = np.sort(vectors[:40] @ vectors[0])[-10]
    assert len(index.search(vectors[0], 10, quantile, min_score)[0]) == 0
    assert sum(map(len, verified)) < 100
    assert len(index.search(vectors[0], 10, quantile)[0]) == 10
    assert sum(map(len, verified)) > 1000


def test_recall_holds_across_multiple_shard_batches(spark):
    vectors = clustered_vectors() * np.random.default_rng(1).uniform(
        0.8, 1.2, (4000, 1)
    )
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": range(4000), "embedding": list(vectors)})
    )
    inner_products = vectors[::20] @ vectors.T
    inner_products[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    top_k_ids = np.argsort(-inner_products)[:, :20]
    exact_pairs = {
        (20 * i, vec_id) for i, vec_ids in enumerate(top_k_ids) for vec_id in vec_ids
    }
    neighbours_df = nearest_neighbours(
        embeddings_df.where("vec_id % 20 = 0"), embeddings_df, shard_rows=400
    )
    pairs = collect_sorted_rows(neighbours_df, "query_id", "vec_id")
    assert len(pairs) == len(exact_pairs) and len(
        exact_pairs.intersection(pairs)
    ) >= 0.95 * len(exact_pairs)


def test_search_stops_early_on_clustered_vectors(verified):
    vectors = clustered_vectors()
    rows, _ = ProjectedIndex(vectors, 12, 0).search(
        vectors[0], 10, chi_square_quantile(0.99, 12)
    )
    assert rows.tolist() == np.argsort(-vectors @ vectors[0])[:10].tolist()
    assert sum(map(len, verified)) < 400


def test_exact_search_and_approximate_recall_on_sample_embeddings(spark, large_dir):
    embeddings_df = EMBEDDINGS.read(spark, large_dir)
    ids, vectors = map(np.array, zip(*collect_sorted_rows(embeddings_df)))
    inner_products = vectors[ids % 20 == 0] @ vectors.T
    inner_products[np.arange(len(inner_products)), np.flatnonzero(ids % 20 == 0)] = (
        -np.inf
    )
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    exact_df = nearest_neighbours(
        queries_df, embeddings_df, confidence=1, shard_rows=700, block_rows=60
    ).cache()
    *_, neighbour_ids, scores = zip(*collect_sorted_rows(exact_df))
    assert (
        list(neighbour_ids) == ids[np.argsort(-inner_products)[:, :20]].ravel().tolist()
    )
    assert scores == pytest.approx(-np.sort(-inner_products)[:, :20].ravel(), abs=1e-14)
    assert recall(embedding_neighbours(spark, large_dir), exact_df) >= 0.9


def test_ranks_by_inner_product_breaks_ties_by_id_and_skips_invalid_rows(cluster):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 9.0],
        [float("nan"), 9.0],
        [float("inf"), 9.0],
    ]
    rows = [(n, [1.0, 1.0]) for n in range(200)] + [
        (300, [5.0]),
        (300, [5.0]),
        (300, [6.0]),
    ]
    rows += [(None, [9.0, 9.0]), (301, [-1.0, -1.0]), *enumerate(invalid_vectors, 400)]
    embeddings_df = cluster.createDataFrame(
        [(*row, "clash") for row in rows], SCHEMA
    ).coalesce(1)
    neighbours_df = nearest_neighbours(
        embeddings_df.where("vec_id IN (1, 301) OR vec_id >= 400"),
        embeddings_df,
        3,
        shard_rows=80,
    )
    assert collect_sorted_rows(neighbours_df) == [
        *(
            (1, rank, *neighbour)
            for rank, neighbour in enumerate([(300, 5), (0, 2), (2, 2)], 1)
        ),
        *((301, rank, rank - 1, -2) for rank in (1, 2, 3)),
    ]
    small_df = embeddings_df.where("vec_id < 2")
    assert collect_sorted_rows(nearest_neighbours(small_df, small_df)) == [
        (0, 1, 1, 2),
        (1, 1, 0, 2),
    ]
    assert nearest_neighbours(small_df, embeddings_df.limit(0)).isEmpty()
    assert nearest_neighbours(embeddings_df.limit(0), embeddings_df.limit(0)).isEmpty()
