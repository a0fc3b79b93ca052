"""Tests for the exactly computed columns of the corpus queries against DuckDB on sample data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from noonhouse.llm import queries
from noonhouse.llm.statements import (
    PERSONAL_DATA_COUNTS_SQL,
    SECRET_COUNTS_SQL,
    UNIGRAM_SCORES_SQL,
)
from tests.compare import assert_matches_sql, connect_duckdb, collect_sorted_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.personal_data_findings, PERSONAL_DATA_COUNTS_SQL),
        (queries.secret_findings, SECRET_COUNTS_SQL),
    ],
    ids=["personal_data", "secrets"],
)
def test_rule_based_finding_counts_match_duckdb(spark, typical_dir, query, statement):
    counts_df = query(spark, typical_dir).drop("base_sha256", "spans")
    assert_matches_sql(counts_df, statement, typical_dir)


def test_unigram_scores_match_duckdb(spark, typical_dir):
    connection = connect_duckdb(typical_dir)
    id_rows = connection.execute("SELECT doc_id FROM documents").fetchall()
    held_out_ids = [
        doc_id for (doc_id,) in id_rows if zlib.crc32(b"%d" % doc_id) % 7 == 2
    ]
    connection.register("held_out", pa.table({"doc_id": held_out_ids}))
    actual = collect_sorted_rows(
        queries.language_model_scores(spark, typical_dir).drop("held_out", "score")
    )
    expected = sorted(connection.execute(UNIGRAM_SCORES_SQL).fetchall())
    np.testing.assert_allclose(actual, expected, rtol=1e-9)
