"""Synthetic text and edge-case rows that every operator must handle."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ñi ör".split()
# Names the operators use for their internal columns and variables.
CONFLICTING_COLUMN_NAMES = "key Score spans span fingerprint leader place content at words count ids row".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from synthetic words, with shorter words repeating more often."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


LONG_TEXT = generate_text(-1, 100_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (None, generate_text(-2, 80)),
    (5, generate_text(-3, 80)),
    (5, generate_text(-3, 80)),
    (5, generate_text(-4, 80)),
    (8, LONG_TEXT),
    (9, "🙂 日本語\xa0—\0"),
]


def documents(spark: SparkSession, rows: list, id_column: str = "doc_id") -> DataFrame:
    """Build a DataFrame from texts or (id, text) pairs, adding columns with conflicting names."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return (
        spark.createDataFrame(table)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("x")))
    )
