"""Tests for query outputs and the pipeline on injected cases. Insults and contacts are synthetic."""

import hashlib
import zlib

import pytest

import corpus_pipeline
from noonhouse.llm import queries
from noonhouse.llm.__main__ import main
from noonhouse.llm.pieces.codec import decode_documents, load_piece_model
from noonhouse.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.builders import write_feed_file
from tests.compare import collect_sorted_rows
from tests.llm.texts import generate_text

BENCHMARK_ITEM = generate_text(500, 30)
INJECTED_DOCS = {
    200: f"{generate_text(200, 60)} grumbler {generate_text(201, 9)} grumbler",
    201: generate_text(1, 60)
    .upper()
    .replace("É", "é")
    .replace("Ñ", "ñ")
    .replace("Ö", "ö"),
    202: f"{generate_text(202, 60)} {BENCHMARK_ITEM}",
    203: f"🙂 192.0.2.1 jo@example.com token={'0f' * 12} {generate_text(203, 60)}",
    204: None,
    205: "",
}


def write_corpus(
    output_dir,
    texts: dict[int, str | None],
    labels: dict[int, bool],
    benchmark_items: list[str],
) -> str:
    rows_by_table = {
        DOCUMENTS.name: [
            {"doc_id": doc_id, "text": text} for doc_id, text in texts.items()
        ],
        LABELS.name: [
            {"doc_id": doc_id, "toxic": int(label)} for doc_id, label in labels.items()
        ],
        BENCHMARK.name: [
            {"item_id": item_id, "text": item}
            for item_id, item in enumerate(benchmark_items)
        ],
    }
    for feed in (DOCUMENTS, LABELS, BENCHMARK):
        write_feed_file(
            output_dir / f"{feed.name}.parquet", feed, rows_by_table[feed.name]
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    labels = {n: n % 5 == 0 for n in range(150)}
    texts = {
        n: generate_text(n, 60) + " grumbler" * 2 * label for n, label in labels.items()
    }
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        texts | INJECTED_DOCS,
        labels,
        [BENCHMARK_ITEM],
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, corpus_dir):
    decoded_df = decode_documents(
        corpus_pipeline.run(spark, corpus_dir), load_piece_model()
    )
    redacted_text = INJECTED_DOCS[203].replace(
        "192.0.2.1 jo@example.com", "[IP] [EMAIL]"
    )
    clean_rows = [(n, generate_text(n, 60)) for n in range(150) if n % 5]
    assert collect_sorted_rows(decoded_df) == [
        *clean_rows,
        (203, redacted_text),
        (204, ""),
    ]


def test_cli_runs_query(spark, corpus_dir, tmp_path):
    main(
        [
            "benchmark_contamination",
            "--source",
            corpus_dir,
            "--output",
            f"{tmp_path}/report",
        ]
    )
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert collect_sorted_rows(report_df.where("contaminated")) == [(202, True, [0], 1)]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {}, {}, [])).isEmpty()


@pytest.mark.parametrize(
    ("query", "counts", "spans"),
    [
        (queries.personal_data_findings, (1, 1, 0, 0), "email:12:26,ip:2:11"),
        (queries.secret_findings, (1, 0, 1), "assign:27:57,hex:33:57"),
    ],
)
def test_findings_report_counts_spans_and_checksum(
    spark, corpus_dir, query, counts, spans
):
    findings_by_id = {
        row[0]: row[1:] for row in collect_sorted_rows(query(spark, corpus_dir))
    }
    assert findings_by_id.pop(203) == (*counts, sha256(spans), spans)
    assert set(findings_by_id.values()) == {(*[0] * len(counts), sha256(""), "")}


def test_hashes_of_empty_and_clean_texts(spark, corpus_dir):
    results_by_id = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            queries.repeated_passage_removal(spark, corpus_dir)
        )
    }
    assert results_by_id[204] == (0, 0, 0, sha256(""))
    assert results_by_id[2] == (
        len(generate_text(2, 60).encode()),
        0,
        0,
        sha256(generate_text(2, 60)),
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, corpus_dir))[-1] == (
        205,
        "0" * 16,
        204,
    )


def test_toxicity_f1_on_held_out_split(spark, typical_dir):
    scored_df = queries.toxicity_scores(spark, typical_dir).join(
        LABELS.read(spark, typical_dir), "doc_id"
    )
    rows = collect_sorted_rows(scored_df, "doc_id", "held_out", "predicted", "toxic")
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out, *_ in rows
    )
    outcomes = [row[2:] for row in rows if row[1]]
    num_errors = outcomes.count((0, 1)) + outcomes.count((1, 0))
    assert 2 * outcomes.count((1, 1)) / (2 * outcomes.count((1, 1)) + num_errors) >= 0.8


def test_language_model_beats_unigram_baseline_on_held_out_split(spark, typical_dir):
    rows = queries.language_model_scores(spark, typical_dir).collect()
    held_out_rows = [row for row in rows if zlib.crc32(b"%d" % row.doc_id) % 7 == 2]
    assert held_out_rows == [row for row in rows if row.held_out]
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in held_out_rows) > 0
