"""Tests for the tokenization and sampling helpers shared by all operators."""

import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from noonhouse.llm.corpus import bounded_sample
from noonhouse.llm.words import plain_words, spaced_words
from tests.llm.texts import documents

TEXTS = st.lists(st.text("aAbÉ1,—«\xa0 \t\x0c", max_size=30), min_size=2, max_size=5)


def split_texts(tokenizer, texts: list[str]) -> list[list[str]]:
    words = tokenizer(pa.array(["skipped", *texts])[1:])
    tokens = [
        bytes(words.data[start : start + length]).decode()
        for start, length in zip(words.starts, words.lengths)
    ]
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )
    return [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@given(TEXTS)
def test_tokenizers_respect_text_boundaries_and_hash_consistently(texts):
    assert split_texts(plain_words, texts) == [
        re.findall(r"\w+", text.lower()) for text in texts
    ]
    whitespace_tokens = [
        re.findall(r"[^ \t-\r]+", text.replace("A", "a")) for text in texts
    ]
    assert split_texts(spaced_words, texts) == whitespace_tokens


def test_bounded_sample_respects_limits_regardless_of_partitioning(spark):
    texts = documents(spark, [f"{n:03}" for n in range(50)] * 2 + ["x" * 999]).select(
        "text"
    )
    sample = bounded_sample(texts, "text", max_rows=60, max_bytes=90)
    assert len(set(sample)) == 30
    assert (
        bounded_sample(texts.repartition(5), "text", max_rows=10, max_bytes=90)[:9]
        == sample[:9]
    )
