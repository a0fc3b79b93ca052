"""Test decontamination on injected benchmark items, and alignment against Smith-Waterman."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from noonhouse.llm.arrays import pad_sequences
from noonhouse.llm.contamination.alignment import (
    GAP_SCORE,
    MATCH_SCORE,
    MISMATCH_SCORE,
    best_local_alignments,
)
from noonhouse.llm.contamination.leaks import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.compare import collect_sorted_rows
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text

WORDS = st.lists(st.integers(2, 5), min_size=1, max_size=12)


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item, 1):
        for j, passage_word in enumerate(passage, 1):
            diagonal = scores[i - 1, j - 1] + (
                MATCH_SCORE if item_word == passage_word else MISMATCH_SCORE
            )
            scores[i, j] = max(
                0, diagonal, scores[i - 1, j] + GAP_SCORE, scores[i, j - 1] + GAP_SCORE
            )
    return scores.max()


@given(st.lists(st.tuples(WORDS, WORDS), min_size=1, max_size=5))
def test_alignment_scores_match_smith_waterman_reference(pairs):
    items, passages = map(pa.array, zip(*pairs))
    scores, _ = best_local_alignments(
        pad_sequences(items, 0), pad_sequences(passages, 1)
    )
    assert scores.tolist() == [reference_alignment_score(*pair) for pair in pairs]


def test_flags_near_duplicates_and_ignores_incidental_overlap(cluster):
    item = generate_text(1, 40).split()
    long_item = generate_text(2, 450).split()
    leaked_passages = [
        item,
        [f"“{word.upper()}”," for word in item],
        ["changed" if i % 4 == 3 else word for i, word in enumerate(item)],
        [word for i, word in enumerate(item) if i % 5],
        [f"{word} and so" if i % 6 == 0 else word for i, word in enumerate(item)],
        item[20:] + item[:20],
        item[10:24],
        long_item[200:260],
    ]
    clean_passages = [item[5:11], item[::-1], []]
    texts = [
        f"{generate_text(10 + n, 140)} {' '.join(words)}\n{generate_text(50 + n, 300)}"
        for n, words in enumerate(leaked_passages + clean_passages)
    ]
    benchmark = documents(cluster, [" ".join(item), " ".join(long_item)], "item_id")
    report = collect_sorted_rows(
        contamination_report(documents(cluster, texts), benchmark)
    )
    assert [row[1:3] for row in report] == [(True, [0])] * 7 + [(True, [1])] + [
        (False, [])
    ] * 3
    assert [row[3] for row in report[:3]] == [1, 1, (30 - 9 / 2) / 40]


def test_detects_frequently_leaked_item_made_of_common_words(spark):
    item = "to be or not to be that is it"
    texts = [
        f"{item} {n}" if n % 3 == 0 else "it is that be to not or " * 40
        for n in range(600)
    ]
    leaks = find_leaks(documents(spark, texts), documents(spark, [item], "item_id"))
    assert collect_sorted_rows(leaks, "key.doc_id", "end_word") == [
        (n, 9) for n in range(0, 600, 3)
    ]


def test_shared_template_matches_all_items_and_exact_match_scores_highest(spark):
    template = generate_text(3, 20)
    items = [f"{template} question{n} answer{n}" for n in range(30)]
    leaks = find_leaks(
        documents(spark, [template, items[7]]), documents(spark, items, "item_id")
    )
    assert collect_sorted_rows(leaks, "key.doc_id", "item_id", "similarity") == [
        (doc_id, item_id, 1 if (doc_id, item_id) == (1, 7) else 20 / 22)
        for doc_id in (0, 1)
        for item_id in range(30)
    ]


@pytest.mark.parametrize("count", [20, 21])
def test_detects_shared_passage_regardless_of_item_count(cluster, count):
    passage = generate_text(4, 60)
    items = [f"{passage} question{n} option{n} answer{n}" for n in range(count)]
    texts = [
        passage,
        f"{passage} with other words",
        " ".join(passage.split()[:6]),
        generate_text(5, 60),
    ]
    report = contamination_report(
        documents(cluster, texts), documents(cluster, items, "item_id")
    )
    all_item_ids = list(range(count))
    assert collect_sorted_rows(report, "doc_id", "items") == [
        (0, all_item_ids),
        (1, all_item_ids),
        (2, []),
        (3, []),
    ]


def test_detects_excerpt_at_any_offset_in_long_item(spark):
    item = [f"word{n}" for n in range(400)]
    verbatim = [item[start : start + 13] for start in range(388)]
    # Replace four of every seven words, so it takes all 73 to reach the score of 13 exact matches.
    edited = [
        [
            "changed" if n % 7 > 2 else word
            for n, word in enumerate(item[start : start + 73])
        ]
        for start in range(328)
    ]
    too_short = [item[start : start + 12] for start in range(389)]
    docs = documents(
        spark, [" ".join(words) for words in [item, *verbatim, *edited, *too_short]]
    )
    report = collect_sorted_rows(
        contamination_report(docs, documents(spark, [" ".join(item)], "item_id"))
    )
    assert [row[1] for row in report] == [True] * (1 + 388 + 328) + [False] * 389
    assert report[0][3] == 1


def test_keeps_edge_case_rows_unless_contaminated(spark):
    item = generate_text(7, 20)
    benchmark = documents(
        spark, [(1, None), (2, ""), (3, "ba"), (None, item), (None, item)], "item_id"
    )
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (None, item), (5, item), (10, f"{LONG_TEXT} {item}")]
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs) == collect_sorted_rows(
        documents(spark, EDGE_CASE_ROWS)
    )


def test_reports_no_contamination_for_empty_inputs(spark):
    benchmark = documents(spark, [generate_text(1, 20)], "item_id")
    assert contamination_report(documents(spark, []), benchmark).isEmpty()
    report = contamination_report(
        documents(spark, [generate_text(1, 20)]), benchmark.limit(0)
    )
    assert collect_sorted_rows(report) == [(0, False, [], 0)]
