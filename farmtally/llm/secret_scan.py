"""Secret detection using regex rules and data-flow tracing from literals to the names they are assigned to."""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from farmtally.llm.assignments import Assignment, find_assignments
from farmtally.llm.spans import Span, add_uncovered_spans, with_spans

RULE_KINDS = ("assign", "access", "hex")
THRESHOLD = 0.5

_SECRET_ASSIGNMENT = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{12,}")
_HEX = re.compile("[0-9a-f]{32,}")

# Sensitivity weights, matched against each word in a name and each concatenated pair of adjacent words.
_SENSITIVE_WORDS = {
    **dict.fromkeys(
        (
            "password",
            "passwd",
            "passphrase",
            "pwd",
            "secret",
            "credential",
            "credentials",
        ),
        1.0,
    ),
    **dict.fromkeys(
        (
            "accesskey",
            "accountkey",
            "apikey",
            "encryptionkey",
            "privatekey",
            "signingkey",
        ),
        1.0,
    ),
    **dict.fromkeys(("apikeys", "authorization", "passwords", "token"), 0.95),
    **dict.fromkeys(("auth", "bearer", "pass", "pw", "salt"), 0.75),
    "key": 0.55,
}
# A name ending in one of these words refers to metadata rather than the secret itself.
_METADATA_WORDS = frozenset(
    "column count dir enabled endpoint env error expiry field file format header hint id label len length message "
    "name path pattern policy prefix prompt regex size timeout type uri url".split()
)
_PLACEHOLDER_VALUE = re.compile(
    r"(?i)true|false|null|none|nil|undefined|required|optional|string|redacted|todo|change_?me|<.*>|\[.*\]?"
    r"|pass(?:word|wd)?|(?:your|example|dummy|placeholder)(?:[ _-].*)?"
)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Cap on a value's tracked length and distinct characters. Exceeding it would not raise the score.
_LENGTH_CAP = 128


def scan_secrets(
    docs: DataFrame, threshold: float = THRESHOLD, text_column: str = "text"
) -> DataFrame:
    """Scan each whole text for secrets, adding their ``spans`` and the ``redacted`` text.

    The kinds ``assign``, ``access`` and ``hex`` come from regex rules. The kind ``literal`` is a value that the
    lexer traced to a sensitive name with a score of at least ``threshold``, where no other span covers it.

    Null or empty text has no spans and is returned unchanged. All rows, including duplicates, and all columns are
    preserved, except that existing ``spans`` and ``redacted`` columns are overwritten. No shuffle is required.
    """
    return with_spans(
        docs,
        text_column,
        lambda texts: [find_secrets(text, threshold) for text in texts],
    )


def find_secrets(text: str, threshold: float = THRESHOLD) -> list[Span]:
    assignments = find_assignments(text)
    literal_spans = (
        Span("literal", start, end, score, by_rule=False)
        for assignment, score in zip(assignments, _score_assignments(text, assignments))
        if score >= threshold
        for start, end in assignment.literals
    )
    return add_uncovered_spans(list(_find_rule_spans(text)), literal_spans)


def name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how strongly a name in snake, camel, kebab or dotted case suggests a secret value."""
    words = [word.lower() for word in _WORD.findall(name)]
    terms = [*words, *map(str.__add__, words, words[1:])]
    # Long keywords also match as suffixes, as in PGPASSWORD.
    weights = (
        weight
        for keyword, weight in _SENSITIVE_WORDS.items()
        if any(
            term == keyword or len(keyword) > 4 and term.endswith(keyword)
            for term in terms
        )
    )
    return max(weights, default=0.0) * (
        0.3 if words and words[-1] in _METADATA_WORDS else 1.0
    )


def _find_rule_spans(text: str) -> Iterator[Span]:
    if ":" in text or "=" in text:
        yield from (
            Span("assign", *match.span())
            for match in _SECRET_ASSIGNMENT.finditer(text)
            if len(match[2]) >= 8
        )
    yield from (Span("access", *match.span()) for match in _ACCESS_KEY.finditer(text))
    yield from (Span("hex", *match.span()) for match in _HEX.finditer(text))


def _score_assignments(text: str, assignments: Sequence[Assignment]) -> list[float]:
    """Score each assigned value using constant propagation, then propagate the scores back to its sources.

    Only a value's length and character set are tracked. Materializing it could exhaust memory on just a few
    lines that each double a constant.
    """
    lengths = []
    charsets = []
    is_quoted = []
    scores = []
    for assignment in assignments:
        literal_text = "".join(text[start:end] for start, end in assignment.literals)
        literal_text = (
            "" if _PLACEHOLDER_VALUE.fullmatch(literal_text) else literal_text
        )
        lengths.append(
            min(
                len(literal_text)
                + sum(lengths[source] for source in assignment.sources),
                _LENGTH_CAP,
            )
        )
        characters = set(literal_text).union(
            *(charsets[source] for source in assignment.sources)
        )
        charsets.append("".join(sorted(characters)[:_LENGTH_CAP]))
        is_quoted.append(
            assignment.is_quoted
            or any(is_quoted[source] for source in assignment.sources)
        )
        value_score = _score_value(lengths[-1], charsets[-1], is_quoted[-1])
        scores.append(value_score and value_score * name_sensitivity(assignment.name))
    for index, assignment in reversed(list(enumerate(assignments))):
        for source in assignment.sources:
            scores[source] = max(scores[source], scores[index])
    return scores


def _score_value(length: int, charset: str, is_quoted: bool) -> float:
    """Score how much a value resembles a secret. A plain unquoted word, as in prose, scores below 0.5."""
    if length < 4 or len(charset) < 3:
        return 0.0
    has_digit, has_symbol = any(map(str.isdigit, charset)), any(
        char in "#$%&*+/=@^~" for char in charset
    )
    evidence = (
        0.25 * is_quoted
        + 0.25 * has_digit
        + 0.15 * has_symbol
        + 0.1 * (length >= 8)
        + 0.15 * (length >= 24)
    )
    return min(0.3 + evidence, 1.0)
