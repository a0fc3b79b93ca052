"""Tests for suffix-array deduplication against brute-force window and substring counts."""

from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from noonhouse.llm.corpus import row_key
from noonhouse.llm.repeats.dedup import remove_repeats, repeat_groups
from noonhouse.llm.repeats.fragments import (
    SECTION_BYTES,
    WindowSizes,
    find_shared_fragments,
)
from noonhouse.llm.repeats.suffixes import maximal_repeats
from tests.compare import collect_sorted_rows
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text


def find_repeats_brute_force(rows: list[tuple], window_size: int) -> Counter:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(t[i : i + window_size])
        for _, t in texts
        for i in range(len(t) - window_size + 1)
    )
    results = Counter()
    for doc_id, text in texts:
        spans = []
        for i in range(len(text) - window_size + 1):
            if counts[hash(text[i : i + window_size])] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= i else i,
                        i + window_size,
                    )
                )
        boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
        deduplicated_text = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        results[doc_id, len(text), tuple(spans), deduplicated_text] += 1
    return results


def removed(spark, rows: list[tuple], *args: int) -> Counter:
    result = remove_repeats(documents(spark, rows), *args).collect()
    return Counter(
        (*row[:2], tuple(map(tuple, row.removed)), bytes(row.kept)) for row in result
    )


@settings(max_examples=60)
@given(
    st.lists(
        st.tuples(st.text("ab", max_size=8), st.text("ab", min_size=8, max_size=8)),
        min_size=1,
        unique=True,
    )
)
def test_finds_every_maximal_repeat_with_all_occurrences(contexts):
    texts = [f"{left}01234567{right}" for left, right in contexts]
    occurrences_by_substring = defaultdict(set)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + 16, len(text) + 1):
                occurrences_by_substring[text[start:end]].add(
                    (text_index, start, end - start)
                )

    def is_maximal(occurrences: set) -> bool:
        prev_chars = {
            texts[n][start - 1] if start else n for n, start, _ in occurrences
        }
        next_chars = {
            texts[n][start + length : start + length + 1] or n
            for n, start, length in occurrences
        }
        return len(prev_chars) > 1 and len(next_chars) > 1

    ones = [1] * len(texts)
    prefix_lengths = [len(left) for left, _ in contexts]
    fragments = pa.record_batch(
        {"bucket": ones, "copies": ones, "lead": prefix_lengths, "bytes": texts}
    )
    groups = defaultdict(set)
    for batch in maximal_repeats(fragments, WindowSizes(16)):
        for repeat_id, *occurrence in zip(
            batch.repeat, batch.fragment, batch.offset, batch.length
        ):
            groups[repeat_id].add(tuple(occurrence))
    expected = filter(is_maximal, occurrences_by_substring.values())
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected))


@pytest.mark.parametrize("bucket_rows", [2, 2000])
def test_removal_matches_brute_force_regardless_of_bucket_size(cluster, bucket_rows):
    rng = Random(3)
    snippets = ["".join(rng.choices("abé", k=rng.randint(1, 22))) for _ in range(8)]
    texts = [
        "".join(rng.choices([*snippets, *"wxyz"], k=rng.randint(0, 9)))
        for _ in range(150)
    ]
    rows = list(enumerate([*texts, "q" * 20, "r" * 21, "st" * 40]))
    assert removed(cluster, rows, 20, bucket_rows) == find_repeats_brute_force(rows, 20)


def test_bucket_size_stays_bounded_when_all_texts_share_a_passage(spark):
    docs_df = documents(
        spark,
        [
            f"{generate_text(n, 40)} {generate_text(0, 35)} {generate_text(-n - 9, 40)}"
            for n in range(60)
        ],
    )
    texts_df = docs_df.select(row_key().alias("key"), docs_df.text.cast("binary"))
    fragments_df, _ = find_shared_fragments(texts_df, WindowSizes(200), bucket_rows=5)
    assert max(
        collect_sorted_rows(fragments_df.groupBy("bucket").count(), "count")
    ) <= (5,)


def test_handles_edge_cases_length_threshold_and_cross_section_repeats(spark):
    boundary_text = LONG_TEXT.encode()[
        SECTION_BYTES - 110 : SECTION_BYTES + 110
    ].decode(errors="ignore")
    min_length_text, short_text = (
        Random(size).randbytes(size).hex()[:size] for size in (200, 199)
    )
    split_rows = [
        (15, min_length_text[::-1][:100]),
        (16, min_length_text[::-1][100:]),
        (17, min_length_text[::-1]),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (10, boundary_text),
        (11, min_length_text),
        (12, f"<{min_length_text}>"),
        (13, short_text),
        (14, short_text),
        *split_rows,
    ]
    actual = removed(spark, rows)
    assert actual == find_repeats_brute_force(rows, 200)
    assert {doc_id for doc_id, _, spans, _ in actual if spans} == {5, 8, 10, 11, 12}


def test_long_repeat_forms_one_group_with_all_occurrences(spark):
    long_passage = Random(1).randbytes(700).hex()
    short_passage = Random(2).randbytes(150).hex()
    texts = [
        f"A{long_passage}B",
        f"CC{long_passage}D{short_passage}",
        long_passage,
        f"{short_passage}E{short_passage}",
        "alone",
    ]
    groups = defaultdict(list)
    for group_id, *occurrence in collect_sorted_rows(
        repeat_groups(documents(spark, texts))
    ):
        groups[group_id].append(tuple(occurrence))
    assert sorted(groups.values()) == [
        [(300, 1, 1403), (300, 3, 0), (300, 3, 301)],
        [(1400, 0, 1), (1400, 1, 2), (1400, 2, 0)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert not removed(spark, [])
