"""Queries that run each operator with production parameters on a corpus directory's full tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from noonhouse.llm.contamination.leaks import contamination_report
from noonhouse.llm.corpus import in_fold
from noonhouse.llm.language.scoring import score_documents, train_language_model
from noonhouse.llm.neighbours.search import nearest_neighbours
from noonhouse.llm.pages.extraction import extract_main_text, train_block_labeller
from noonhouse.llm.pieces.codec import encode_documents, load_piece_model
from noonhouse.llm.privacy.examples import generate_pii_examples
from noonhouse.llm.privacy.redaction import find_personal_data, train_span_model
from noonhouse.llm.repeats.dedup import remove_repeats
from noonhouse.llm.secrets.examples import generate_secret_examples
from noonhouse.llm.secrets.scan import scan_secrets, train_secret_model
from noonhouse.llm.simhash import near_duplicate_groups
from noonhouse.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from noonhouse.llm.toxicity.scoring import THRESHOLD, ToxicityModel, score_toxicity
from noonhouse.llm.toxicity.training import train_toxicity_model


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    return remove_repeats(DOCUMENTS.read(spark, source_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    return near_duplicate_groups(DOCUMENTS.read(spark, source_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def sentencepiece_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode_documents(DOCUMENTS.read(spark, source_dir), load_piece_model())


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the benchmark items that appear in each document, verbatim or edited."""
    return contamination_report(
        DOCUMENTS.read(spark, source_dir), BENCHMARK.read(spark, source_dir)
    )


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth id, excluding itself."""
    vectors = EMBEDDINGS.read(spark, source_dir)
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, count=20)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    docs = DOCUMENTS.read(spark, source_dir)
    held_out = in_fold(7, 2)
    model = train_language_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    pages = PAGES.read(spark, source_dir)
    return extract_main_text(pages, train_block_labeller(pages)).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def corpus_toxicity_model(spark: SparkSession, source_dir: str) -> ToxicityModel:
    """Train a toxicity model on labels for two thirds of the documents, holding out the rest."""
    labels = LABELS.read(spark, source_dir).where(~in_fold(3, 1))
    return train_toxicity_model(DOCUMENTS.read(spark, source_dir), labels)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    model = corpus_toxicity_model(spark, source_dir)
    return score_toxicity(DOCUMENTS.read(spark, source_dir), model).select(
        "doc_id",
        in_fold(3, 1).alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def personal_data_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the rule-based matches."""
    model = train_span_model(generate_pii_examples(spark))
    findings = find_personal_data(DOCUMENTS.read(spark, source_dir), model)
    return _summarize_spans(findings, ("email", "ip", "card", "phone"), "span.certain")


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all secret spans per document, with counts and a digest of the rule-based matches."""
    model = train_secret_model(generate_secret_examples(spark))
    findings = scan_secrets(DOCUMENTS.read(spark, source_dir), model)
    return _summarize_spans(
        findings, ("assign", "access", "hex"), "span.kind <> 'learned'"
    )


def _summarize_spans(
    found: DataFrame, kinds: tuple[str, ...], certain_predicate: str
) -> DataFrame:
    def format_spans(spans_sql: str) -> str:
        formatter_sql = "span -> concat_ws(':', span.kind, span.start, span.end)"
        return f"array_join(transform({spans_sql}, {formatter_sql}), ',')"

    certain_spans_sql = f"filter(spans, span -> {certain_predicate})"
    return found.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({certain_spans_sql}, span -> span.kind = '{k}'))) AS n_{k}"
            for k in kinds
        ),
        f"sha2({format_spans(certain_spans_sql)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )
