"""Five-stage pipeline that converts raw documents into token IDs for training.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, from
which it reads labels or benchmark items. All but the last preserve the input columns. Null and
empty texts, null and duplicate IDs, extra columns and empty tables are handled as documented by
each stage's operator; texts with no words form a single near-duplicate cluster.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from noonhouse.llm.contamination.leaks import drop_contaminated
from noonhouse.llm.pieces.codec import encode_documents, load_piece_model
from noonhouse.llm.privacy.examples import generate_pii_examples
from noonhouse.llm.privacy.redaction import redact_personal_data, train_span_model
from noonhouse.llm.queries import corpus_toxicity_model
from noonhouse.llm.simhash import drop_near_duplicates
from noonhouse.llm.tables import BENCHMARK, DOCUMENTS
from noonhouse.llm.toxicity.scoring import drop_toxic
from noonhouse.sources.scratch import written


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the corpus labels."""
    return drop_toxic(docs, corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash cluster (3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited copy of a benchmark item."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` (0 for null text)."""
    redacted = redact_personal_data(
        docs, train_span_model(generate_pii_examples(spark))
    )
    return redacted.withColumn("n_chars", expr("bigint(coalesce(length(text), 0))"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token IDs and verify that they decode back to the original."""
    return encode_documents(docs, load_piece_model())


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii_redaction", redact),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
