"""Synthetic PII examples and hard negatives used to train the default model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from noonhouse.llm.learning.specimens import (
    ExampleTemplate,
    build_labelled_texts,
    generate_example_parts,
)
from noonhouse.llm.privacy.candidates import luhn_sum

_BARE_CONTEXTS = ("@@",)
_PHONE_CONTEXTS = (
    "call @@",
    "Phone: @@",
    "Tel. @@",
    "mobile @@",
    "fax @@",
    "reach me on @@",
    "tél : @@",
)
_REFERENCE_CONTEXTS = (
    "order @@",
    "Invoice @@",
    "serial @@",
    "ref. @@",
    "part @@",
    "ticket #@@",
    "tracking @@",
)

EXAMPLE_TEMPLATES = (
    ExampleTemplate(
        "email",
        (*_BARE_CONTEXTS, "write to @@", "E-mail: @@", "contact @@"),
        (
            "{a3,8}.{a3,8}@{a4,9}.com",
            "{w3,9}é@{a4,9}.fr",
            "{a3,8} @ {a4,9}.org",
            "{a3,8} [at] {a4,9} [dot] com",
            "{a3,8}.{d2}(at){a4,9}{d1}.{a4,8}.net",
            "{a3,8}[at]{a4,9}.de",
            "{a3,8} (at) {a4,9} (dot) org",
            "{a3,8}{d0,2} at {a4,9} dot com",
            "{a3,8} dot {a3,8} at {a4,9} dot com",
            "{a3,8}[dot]{a3,8}[at]{a4,9}[dot]org",
            "{a3,8}.{a2,8} AT {a4,9} DOT edu",
        ),
    ),
    ExampleTemplate(
        "ip",
        (*_BARE_CONTEXTS, "host @@", "from [@@]", "IP address @@"),
        (
            "2001:{h3,4}:{h1,4}:{h1,4}:{h1,4}:{h1,4}:{h1,4}:{h1,4}",
            "2{h3}:{h3,4}::{h1,4}",
            "fe80::{h4}:{h4}",
        ),
    ),
    # The Luhn check digit is appended in generate_pii_examples.
    ExampleTemplate(
        "card",
        (*_BARE_CONTEXTS, *_BARE_CONTEXTS, "card @@", "paid with @@"),
        (
            "37{d12}",
            "34{d2} {d6} {d4}",
            "36{d2}-{d6}-{d3}",
            "4{d14}",
            "5{d14}",
            "4{d3} {d4} {d4} {d3}",
            "5{d3}.{d4}.{d4}.{d3}",
            "6011-{d4}-{d4}-{d3}",
        ),
    ),
    ExampleTemplate(
        "phone",
        (*_BARE_CONTEXTS * 5, *_PHONE_CONTEXTS),
        (
            "({n1}{d2}) {n1}{d2}-{d4}",
            "{n1}{d2}-{n1}{d2}-{d4}",
            "{n1}{d2}.{n1}{d2}.{d4}",
            "1-800-{d3}-{d4}",
            "+1 ({n1}{d2}) {d3}-{d4}",
            "+{n2} {d2,3} {d3,4} {d4}",
            "0{n1} {d2} {d2} {d2} {d2}",
            "0{n2} {d4} {d4}",
            "0{n2,3}/{d7}",
            "00{n2} {d3} {d6,7}",
        ),
    ),
    ExampleTemplate(
        "phone",
        _PHONE_CONTEXTS,
        ("{n1}{d9}", "{n1}{d2}-{d4}", "{n1}{d2} {d3} {d3,4}", "0{n1}{d8,9}"),
    ),
    ExampleTemplate(
        "national_id", (*_BARE_CONTEXTS, "SSN @@", "tax id: @@"), ("{d3}-{d2}-{d4}",)
    ),
    ExampleTemplate(
        "national_id",
        ("SSN: @@", "social security number @@"),
        ("{d9}", "{d3} {d2} {d4}"),
    ),
    ExampleTemplate(
        "iban",
        (*_BARE_CONTEXTS, *_BARE_CONTEXTS, "IBAN @@", "transfer to @@"),
        (
            "DE{d20}",
            "GB{d2} {A4} {d4} {d4} {d4} {d2}",
            "NL{d2}{A4}{d10}",
            "ES{d2} {d4} {d4} {d4} {d4} {d4}",
        ),
    ),
    ExampleTemplate(
        None,
        (*_BARE_CONTEXTS, "on @@", "from @@", "(@@)", "the call of @@"),
        (
            "20{d2}-0{n1}-1{d1}",
            "1{d1}.0{n1}.19{d2}",
            "0{n1}/2{d1}/20{d2}",
            "19{d2}-20{d2}",
            "20{d2}-0{n1}-2{d1} 1{d1}:{d2}:{d2}",
            "{d1,2}:{d2}:{d2}",
            "19{d2} 19{d2} 20{d2} 20{d2}",
        ),
    ),
    ExampleTemplate(
        None,
        (*_BARE_CONTEXTS * 4, "total @@", "$@@", "@@ km", "population @@"),
        (
            "{n1}{d6,11}",
            "1{d9,17}",
            "{n1,3} {d3} {d3}",
            "{n1,3}.{d3}.{d3}",
            "{d1,3}.{d6,12}",
            "{n1}{d0,2}.{d1,3}.{d1,3}.{d2,3}",
            "{n1} {d1,2} {d1,2} {d2} {d2} {d2,3}",
            "{n1}{d0,2}.{d1,3}.{d1,3}.{d2,3} 1{d15}",
        ),
    ),
    ExampleTemplate(
        None,
        _BARE_CONTEXTS,
        ("{d13,19}", "{d4} {d4} {d4} {d4}", "{h32,40}", "{h8}-{d4}-{d4}-{h4}-{h12}"),
    ),
    ExampleTemplate(
        None,
        _REFERENCE_CONTEXTS,
        (
            "{d7,14}",
            "{d3}-{d3}-{d4}",
            "{d3}-{d2}-{d4}",
            "{d3}-{d7}-{d7}",
            "{A2}{d10,13}",
            "{A2}{d2}{U8}",
        ),
    ),
    ExampleTemplate(
        None,
        ("ISBN @@", *_BARE_CONTEXTS),
        ("978-{d1}-{d3}-{d5}-{d1}", "978{d10}", "{A2}{d10,12}"),
    ),
    ExampleTemplate(
        None,
        _BARE_CONTEXTS,
        (
            "{a3,9} at {a4,9}.com",
            "{a3,9} at www.{a4,9}.org/{a3,8}",
            "{w3,9} at {w3,9}.{A1}{w2,8}",
            "{w3,9} at {a4,6}.{d2}",
            "{d1,2} @ {d1,2}.{d2}",
            "{a3,8}@{d1}.{d1,2}.{d1,2}",
            "{a3,9} at the dot {a4,9}",
        ),
    ),
)


def generate_pii_examples(spark: SparkSession, count: int = 7000) -> DataFrame:
    """Generate ``count`` synthetic texts with labelled spans."""
    check_digit = (
        "pmod(-" + luhn_sum("regexp_replace(value, '[^0-9]', '') || '0'") + ", 10)"
    )
    value = expr(f"if(kind = 'card', value || {check_digit}, value)")
    return build_labelled_texts(
        generate_example_parts(spark, EXAMPLE_TEMPLATES, count).withColumn(
            "value", value
        )
    )
