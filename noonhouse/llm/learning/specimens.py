"""Generate synthetic labelled texts from patterns to train detectors without using real PII.

In a pattern, ``{d3}`` expands to three random digits and ``{a2,8}`` to between two and eight
letters.
"""

import re
import string
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from noonhouse.llm.expressions import array_of, literal

ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "a": string.ascii_lowercase + "aeinorst" * 2,
    "w": string.ascii_lowercase + "aeinorst" * 4 + "àäçèéêíñóößü",
    "A": string.ascii_uppercase,
    "U": string.ascii_uppercase + string.digits,
    "l": string.ascii_lowercase + string.digits,
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "m": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "u": string.ascii_letters + string.digits + "-_",
    "p": string.ascii_letters + string.digits * 2 + "!#$%*?^~" * 2,
}
PREFIX_TEMPLATES = (
    "",
    "{A1}{w1,8} {w1,4} {w2,12} ",
    "{w2,12}, {w2,9} {w1,5} ",
    "{w1,9} {w2,12} {w2,9}.\n",
)
SUFFIX_TEMPLATES = (
    "",
    " {w1,9} {w2,12} {w2,9}",
    ". {A1}{w2,9} {w2,9}",
    "\n{A1}{w2,12} {w1,9}",
    ", {w2,14}",
)

_PLACEHOLDER = re.compile(r"\{([A-Za-z])(\d+)(?:,(\d+))?\}")
# Compiled patterns contain one Unicode private-use marker for each random character to generate.
_MARKER_BASE_CODEPOINT = 0xE000


@dataclass(frozen=True)
class ExampleTemplate:
    """Patterns for values and their surrounding text (``settings``), where ``@@`` marks the value.

    A template with no ``kind`` produces hard negatives: values that only resemble a match.
    """

    kind: str | None
    settings: tuple[str, ...]
    values: tuple[str, ...]


def generate_example_parts(
    spark: SparkSession, templates: tuple[ExampleTemplate, ...], count: int
) -> DataFrame:
    """Generate ``count`` deterministic rows of ``kind``, ``before``, ``value`` and ``after``."""
    templates_sql = array_of(
        f"named_struct('kind', {literal(template.kind)},"
        f" 'settings', {_compile_patterns(template.settings)}, 'values', {_compile_patterns(template.values)})"
        for template in templates
    )
    context_sql = f"split({_random_choice_sql('specimen.settings', 'setting')}, '@@')"
    return (
        spark.range(count)
        .selectExpr("id", f"{templates_sql}[int(id % {len(templates)})] AS specimen")
        .selectExpr(
            "specimen.kind",
            _render_pattern_sql(
                f"{_random_choice_sql(_compile_patterns(PREFIX_TEMPLATES), 'opening')} || {context_sql}[0]",
                "before",
            ),
            _render_pattern_sql(
                _random_choice_sql("specimen.values", "value"), "value"
            ),
            _render_pattern_sql(
                f"{context_sql}[1] || {_random_choice_sql(_compile_patterns(SUFFIX_TEMPLATES), 'closing')}",
                "after",
            ),
        )
    )


def build_labelled_texts(parts_df: DataFrame) -> DataFrame:
    """Assemble each ``text`` and its ground-truth ``spans``: kind, start and exclusive end."""
    span_sql = "named_struct('kind', kind, 'start', length(before), 'end', length(before || value))"
    return parts_df.selectExpr(
        "before || value || after AS text",
        f"if(kind IS NULL, array(), array({span_sql})) AS spans",
    )


def _compile_patterns(patterns: tuple[str, ...]) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        alphabet_name, min_length, max_length = placeholder.groups()
        marker = _MARKER_BASE_CODEPOINT + 2 * list(ALPHABETS).index(alphabet_name)
        return chr(marker) * int(min_length) + chr(marker + 1) * (
            int(max_length or min_length) - int(min_length)
        )

    return array_of(
        literal(_PLACEHOLDER.sub(expand_placeholder, pattern)) for pattern in patterns
    )


def _random_choice_sql(options_sql: str, salt: str) -> str:
    return f"{options_sql}[pmod(hash(id, '{salt}'), size({options_sql}))]"


def _render_pattern_sql(pattern_sql: str, output_col: str) -> str:
    """Return SQL that replaces each marker with a pseudorandom character from its alphabet.

    Odd markers are optional: they index into twice the alphabet's length, so half yield nothing.
    """
    alphabets_sql = array_of(map(literal, ALPHABETS.values()))
    alphabet_sql = f"{alphabets_sql}[int((ascii(mark) - {_MARKER_BASE_CODEPOINT}) / 2)]"
    index_sql = f"pmod(hash(id, '{output_col}', at), length({alphabet_sql}) * (1 + ascii(mark) % 2))"
    char_sql = f"if(ascii(mark) < {_MARKER_BASE_CODEPOINT}, mark, substring({alphabet_sql}, {index_sql} + 1, 1))"
    return f"array_join(transform(split({pattern_sql}, ''), (mark, at) -> {char_sql}), '') AS {output_col}"
