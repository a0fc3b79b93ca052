"""Regex detection of definite and candidate secrets. All patterns run in linear time."""

import re
from typing import NamedTuple

KINDS = ("assign", "access", "hex", "learned")

# Maps each kind to its pattern and the minimum length of the last capture group.
_CERTAIN_PATTERNS = {
    "assign": (
        re.compile(
            r"(password|passwd|secret|token|api_?key)"
            r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f][0-9a-f]{23,})"), 24),
}
_CANDIDATE_PATTERNS = (
    # A long token that mixes letters and digits or changes case, unlike a plain word or number.
    re.compile(
        r"[^\w+/-](?=([\w+/-]{16,}+(?:\.[\w-]{6,}+){0,2}={0,2}))"
        r"(?=[\w+/-]*?(?:[A-Za-z]\d|\d[A-Za-z]|[a-z][A-Z]))",
        re.ASCII,
    ),
    # The value of an assignment, quoted or unquoted.
    re.compile(r"""[:=]>?[ \t]*+["']?([^\s"',;:=&@<>()]{6,})"""),
    # The whole content of an XML element.
    re.compile(r">([^\s<>]{6,}+)</"),
    # The last line of a PEM block, when it is too short to match the token pattern.
    re.compile(r"\n([A-Za-z0-9+/]{1,15}+={0,2})(?=\r?\n-----END)"),
    # A value following a password keyword in prose or on a command line.
    re.compile(r"""ass(?:word|phrase|code)? (?:is |was )?["']?([^\s"',;]{6,})"""),
)


class Span(NamedTuple):
    """A detected secret. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    probability: float


def find_certain_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that meet its minimum length."""
    return [
        Span(kind, *match.span(), 1.0)
        for kind, (pattern, min_length) in _CERTAIN_PATTERNS.items()
        if kind != "assign" or ":" in text or "=" in text
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]


def find_candidate_spans(text: str) -> list[tuple[int, int]]:
    """Return the sorted ``(start, end)`` offsets of all candidates. Candidates may overlap."""
    padded = " " + text
    matches = (
        match for pattern in _CANDIDATE_PATTERNS for match in pattern.finditer(padded)
    )
    candidates = {(match.start(1) - 1, len(match[1].rstrip(".:"))) for match in matches}
    return sorted((start, start + length) for start, length in candidates if length)
