"""Spark SQL expressions that extract candidate PII spans and compute their features.

Patterns use possessive quantifiers and match only at the start of a run, so they take linear time
and cannot overflow the stack on long runs of digits or letters.
"""

from dataclasses import dataclass

from noonhouse.llm.expressions import array_of, bind_variables, literal, prefix_scan

KINDS = ("email", "ip", "card", "phone", "national_id", "iban")
CONTEXT_CHARS = 32

# Preceding keywords that indicate each PII kind, and those that indicate a non-PII number.
CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|reach|courriel|correo",
    "ip": r"\bip|host|address|client|from",
    "card": "card|visa|amex|paid|karte|carte|tarjeta",
    "phone": r"phone|\btel|tél|call|mobile|\bcell|fax|reach|contact|handy|móvil",
    "national_id": "ssn|social security|tax id",
    "iban": "iban|account|transfer|konto|compte|cuenta",
}
NON_PII_KEYWORDS = (
    r"\b(?:order|invoice|isbn|serial|version|build|ref|sku|part|ticket|tracking|total|price"
    r"|population|timestamp|page|pages|id)\b\D{0,12}\z"
)
UNITS = r"%|€|\$|km\b|kg\b|bytes|euros|dollars|people"
_SPELLED_DOT = r" ?[\[(]dot[\])] ?| dot "
# Every email has one of these between its local part and domain, however its dots are written.
_EMAIL_MARKS = (
    "@",
    *(
        separator
        for at in ("at", "At", "aT", "AT")
        for separator in (f"{at}]", f"{at})", f" {at} ")
    ),
)


def luhn_sum(digits: str) -> str:
    """Return SQL for the Luhn checksum of a digit string; valid numbers give a multiple of ten."""
    term_sql = (
        "if(at % 2 = 0, int(digit), array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(digit)])"
    )
    terms_sql = f"transform(split(reverse({digits}), ''), (digit, at) -> {term_sql})"
    return f"aggregate({terms_sql}, 0, (total, term) -> total + term)"


def _count(char_class: str) -> str:
    return f"length(regexp_replace(span.value, {literal(f'[^{char_class}]')}, ''))"


def _matches_pattern(field: str, pattern: str) -> str:
    return f"span.{field} RLIKE {literal(pattern)}"


def _passes_luhn(min_digits: int, max_digits: int) -> str:
    checksum_sql = luhn_sum("regexp_replace(span.value, '[^0-9]', '')")
    return f"if({_count('0-9')} BETWEEN {min_digits} AND {max_digits}, {checksum_sql} % 10 = 0, false)"


@dataclass(frozen=True)
class CandidatePattern:
    """A regex whose leftmost non-overlapping matches are filtered by a ``check`` on ``span``.

    ``needs`` is a cheap prefilter on the text that must hold for the pattern to match.
    """

    kind: str
    pattern: str
    check: str = "true"
    needs: str = "has_digit"

    def spans(self) -> str:
        """Return SQL for the array of matches in ``content``, with their offsets and context."""
        pattern = literal(self.pattern)
        spans_sql = bind_variables(
            f"transform(found, (value, at) -> named_struct('kind', {KINDS.index(self.kind)},"
            " 'start', ends[at] - length(value), 'end', ends[at], 'value', value,"
            f" 'before', right(gaps[at], {CONTEXT_CHARS}),"
            f" 'after', left(gaps[at + 1], {CONTEXT_CHARS})))",
            gaps=f"split(content, {pattern})",
            ends=prefix_scan(
                "try_add", "transform(found, (value, at) -> length(gaps[at] || value))"
            ),
        )
        return bind_variables(
            f"if(size(found) = 0, array(), filter({spans_sql}, span -> {self.check}))",
            found=f"if({self.needs}, regexp_extract_all(content, {pattern}, 0), array())",
        )


# Matches of these patterns are always treated as PII, regardless of context.
CERTAIN_PATTERNS = (
    CandidatePattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(content, '@')",
    ),
    CandidatePattern(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(span.value, '[.]'), part -> double(part) <= 255)",
    ),
    CandidatePattern("card", r"[0-9](?:[ -]?[0-9])++", _passes_luhn(16, 19)),
    CandidatePattern(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", f"{_count('0-9')} BETWEEN 8 AND 15"
    ),
)
# Matches of these patterns may overlap and are scored by the model.
CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        rf"(?iU)(?<![\w.%+-])[\w.%+-]++(?:(?:{_SPELLED_DOT})[\w-]++){{0,2}}"
        rf"(?: ?(?:@|[\[(]at[\])]) ?| at )[\w-]++(?:(?:\.|{_SPELLED_DOT})[\w-]++)++",
        needs=" OR ".join(
            f"contains(content, '{separator}')" for separator in _EMAIL_MARKS
        ),
    ),
    CandidatePattern(
        "ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
    ),
    CandidatePattern(
        "card", r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4,6}){2,3})(?![0-9])"
    ),
    CandidatePattern("phone", r"\+?\(?[0-9](?:[ ()./-]{0,2}+[0-9]){6,}+"),
    CandidatePattern(
        "phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    CandidatePattern(
        "national_id", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"
    ),
    CandidatePattern(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
    ),
)

_KIND_KEYWORD_CASES = " ".join(
    f"WHEN {KINDS.index(kind)} THEN {_matches_pattern('before', f'(?i){keywords}')}"
    for kind, keywords in CONTEXT_KEYWORDS.items()
)
FEATURES = {
    **{f"is_{kind}": f"span.kind = {kind_id}" for kind_id, kind in enumerate(KINDS)},
    "length": "length(span.value)",
    "digits": _count("0-9"),
    "letters": _count("A-Za-z"),
    "spaces": _count(" "),
    "hyphens": _count("-"),
    "dots": _count("."),
    "slashes": _count("/"),
    "colons": _count(":"),
    "brackets": _count(r"()\[\]"),
    "at_signs": _count("@"),
    "first_group": "length(regexp_extract(span.value, '[0-9]+', 0))",
    "last_group": "length(regexp_extract(reverse(span.value), '[0-9]+', 0))",
    "dialling_prefix": _matches_pattern("value", r"^\(?[+0]"),
    "issuer_digit": _matches_pattern("value", "^[3-6]"),
    "area_code_shape": _matches_pattern(
        "value", r"^(?:1-)?\(?[0-9]{3}\D{1,2}[0-9]{3}\D[0-9]{4}$"
    ),
    "date_shape": _matches_pattern(
        "value", r"^(?:19|20)[0-9]{2}[./-]|^[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)"
    ),
    "domain_ending": _matches_pattern(
        "value", r"(?i)\W(?:com|org|net|edu|gov|info|[a-z]{2})$"
    ),
    "spelled_dot": _matches_pattern("value", r"(?i)\Wdot\W"),
    "double_colon": _matches_pattern("value", "::"),
    "luhn": _passes_luhn(13, 19),
    "own_cue": f"CASE span.kind {_KIND_KEYWORD_CASES} END",
    "harmless_cue": _matches_pattern("before", f"(?i){NON_PII_KEYWORDS}"),
    "joined_before": _matches_pattern("before", r"[\w#$€./-]\z"),
    "joined_after": _matches_pattern("after", r"^(?:[\w@]|[./:,-]\w)"),
    "unit_after": _matches_pattern("after", f"^ ?(?:{UNITS})"),
}


def feature_array() -> str:
    """Return SQL for the features of ``span`` as an integer array."""
    return array_of(f"int({feature})" for feature in FEATURES.values())


def extract_spans_sql(patterns: tuple[CandidatePattern, ...]) -> str:
    """Return SQL concatenating the spans of all ``patterns``; only valid inside ``bind_text``."""
    return f"concat({', '.join(pattern.spans() for pattern in patterns)})"


def bind_text(body: str) -> str:
    """Bind the ``text`` column to ``content`` in the SQL ``body``, treating null as empty."""
    return bind_variables(
        body,
        content="make_valid_utf8(coalesce(text, ''))",
        has_digit="content RLIKE '[0-9]'",
    )
