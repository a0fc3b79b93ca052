"""Tests for SimHash against a bitwise reference implementation and an all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from noonhouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_pairs,
    compute_simhash,
    near_duplicate_groups,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@given(st.text("aAbÉé \t\x0b\x1f\xa0", max_size=20))
def test_simhash_matches_reference_implementation(text):
    assert compute_simhash(text.encode()) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize(
    ("radius", "cell_rows", "tile_rows"), [(2, 50, 4), (5, 10_000, 30)]
)
def test_finds_exactly_the_pairs_within_hamming_radius(
    cluster, radius, cell_rows, tile_rows
):
    rng = Random(radius)
    fingerprints = {0, -1, 1, -(2**63)}
    for centre in (rng.getrandbits(64) for _ in range(12)):
        for _ in range(25):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, radius))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    fingerprints_df = make_df(
        cluster, "fingerprint bigint", [(value,) for value in [*fingerprints, 0, 0]]
    )
    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if distance(*pair) <= radius
    ]
    assert (
        collect_sorted_rows(
            find_near_duplicate_pairs(fingerprints_df, radius, cell_rows, tile_rows)
        )
        == expected
    )


def test_groups_are_connected_components(spark):
    words = generate_text(1, 1500).split()
    texts = [" ".join(words[offset : offset + 1200]) for offset in range(0, 240, 4)] + [
        generate_text(2, 50)
    ] * 3
    fingerprints = list(map(plain_fingerprint, texts))
    group_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if distance(fingerprints[i], fingerprints[j]) <= 2:
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    assert any(
        distance(fingerprints[doc_id], fingerprints[group_id]) > 2
        for doc_id, group_id in enumerate(group_ids)
    )
    groups_df = near_duplicate_groups(documents(spark, texts))
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == list(
        enumerate(group_ids)
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (None, LONG_TEXT)])
    groups = collect_sorted_rows(
        near_duplicate_groups(docs_df), "doc_id", "component_id"
    )
    assert groups == [
        (None, None),
        (None, 8),
        (1, 1),
        (2, 1),
        (3, 1),
        *[(5, 5)] * 3,
        (8, 8),
        (9, 9),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (5,),
        (5,),
        (8,),
        (9,),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
