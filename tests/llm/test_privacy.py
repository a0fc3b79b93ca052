"""Tests for PII detection and redaction, using reference regexes. All personal data is synthetic."""

import re
from itertools import product
from random import Random

import pytest

from noonhouse.llm.privacy.candidates import (
    CANDIDATE_PATTERNS,
    extract_spans_sql,
    bind_text,
)
from noonhouse.llm.privacy.examples import generate_pii_examples
from noonhouse.llm.privacy.redaction import (
    find_personal_data,
    redact_personal_data,
    train_span_model,
)
from tests.compare import get_final_plan, collect_sorted_rows
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, documents


def digits(text: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", text)))


def is_card(text: str) -> bool:
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(text)))
    )
    return 16 <= len(digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 8 <= len(digits(text)) <= 15),
}


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(generate_pii_examples(spark))


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = Random(0)
    parts = [
        *"a_@.-+ (1🙂\n",
        "a@b.c",
        "10.0.",
        "255",
        "256",
        "1.2.3.4",
        "+44 20 79",
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(400)]
    findings_df = find_personal_data(documents(spark, texts), model)
    for text, (_, spans) in zip(texts, sorted(findings_df.collect())):
        assert [span[:3] for span in spans if span.certain] == [
            (pii_type, *match.span())
            for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
    assert not re.search("Python|Arrow|Exchange", get_final_plan(findings_df))


def test_model_redacts_additional_formats_without_false_positives(spark, model):
    redactions = {
        "ring (415) 555-0142 today": "ring [PHONE] today",
        "🙂 jo [at] example [dot] com, 🙂 jo@example.com": "🙂 [EMAIL], 🙂 [EMAIL]",
        "mail jane dot roe at example dot com": "mail [EMAIL]",
        "SSN 219-09-9999.": "SSN [NATIONAL_ID].",
        "with 3782 822463 10005 then": "with [CARD] then",
        "to DE89 3704 0044 0532 0130 00": "to [IBAN]",
        "host 2001:db8::8a2e 192.0.2.1 4111111111111111": "host [IP] [IP] [CARD]",
        "+1 192.0.2.100 x": "[PHONE] x",
        "\N{ZERO WIDTH NO-BREAK SPACE}a@b.c": "\N{ZERO WIDTH NO-BREAK SPACE}[EMAIL]",
        "call 4155550142": "call [PHONE]",
    }
    non_pii_texts = [
        "order 4155550142",
        "on 2021-03-14 at 12:30:45, or 14.03.2021",
        "ISBN 978-3-16-148410-0",
        "about 7 345 120 people in 1990-2020",
        "version 300.1.2.3 and 4111111111111112",
        "read it at example.com",
    ]
    redacted_df = redact_personal_data(
        documents(spark, [*redactions, *non_pii_texts]), model
    )
    assert [text for _, text in collect_sorted_rows(redacted_df, "doc_id", "text")] == [
        *redactions.values(),
        *non_pii_texts,
    ]


def test_candidate_patterns_match_obfuscated_emails(spark):
    at_variants = [
        "@",
        " at ",
        " At ",
        " aT ",
        " AT ",
        " [At] ",
        "(aT)",
        "[at)",
        " (AT]",
    ]
    dot_variants = [".", " dot ", " Dot ", " (dot) ", "[dot]", "[DOT]"]
    texts = [
        f"jane{at}example{dot}com" for at, dot in product(at_variants, dot_variants)
    ]
    candidates_df = documents(spark, texts).selectExpr(
        "doc_id", f"{bind_text(extract_spans_sql(CANDIDATE_PATTERNS))} AS found"
    )
    assert collect_sorted_rows(candidates_df, "doc_id", "found.value") == [
        (n, [text]) for n, text in enumerate(texts)
    ]


def test_redacts_obfuscated_email_when_text_has_no_other_email(spark, model):
    addresses = [
        "jane at example (dot) com",
        "jane at example[dot]com",
        "jane [At] example.com",
    ]
    docs_df = documents(spark, [f"mail {address}" for address in addresses])
    assert (
        collect_sorted_rows(redact_personal_data(docs_df, model), "text")
        == [("mail [EMAIL]",)] * 3
    )


def test_preserves_edge_cases_and_long_runs_and_fully_redacts_long_texts(spark, model):
    unchanged_rows = [
        *EDGE_CASE_ROWS,
        (10, "7" * 100_000),
        (11, "a" * 100_000 + " @"),
        (12, "7 " * 50_000),
    ]
    docs_df = documents(
        spark, [*unchanged_rows, (13, f"{LONG_TEXT} a@b.c"), (14, "é a@b.c " * 3000)]
    )
    expected_df = documents(
        spark,
        [*unchanged_rows, (13, f"{LONG_TEXT} [EMAIL]"), (14, "é [EMAIL] " * 3000)],
    )
    assert collect_sorted_rows(
        redact_personal_data(docs_df, model)
    ) == collect_sorted_rows(expected_df)


def test_handles_empty_input(spark):
    untrained_model = train_span_model(generate_pii_examples(spark, 0))
    redacted_df = redact_personal_data(
        documents(spark, ["(415) 555-0142 a@b.c"]), untrained_model
    )
    assert collect_sorted_rows(redacted_df, "text") == [("(415) 555-0142 [EMAIL]",)]
    assert find_personal_data(documents(spark, []), untrained_model).isEmpty()
