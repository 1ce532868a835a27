"""Rule-based PII matching, candidate generation and feature extraction for the candidate classifier."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

from farmtally.llm.spans import Span

RULE_KINDS = ("email", "ip", "card", "phone")

# The lookbehinds don't affect the matches. They avoid retrying at every character of a long non-matching run.
_EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP = regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = regex.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}\.?"
_STREET = r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Ct|Way|Place|Square)"
_AT = r" ?(?:@|[\[({](?i:at)[\])}]) ?"
_DOT = r"(?:\.| ?[\[({](?i:dot)[\])}] ?| dot )"
_NAME_PREFIX = (
    r"Mr\.? |Mrs\.? |Ms\.? |Mx\.? |Dr\.? |Prof\.? |Dear |Name: |[Mm]y name is "
)
_CAPITALIZED_WORD = r"\p{Lu}[\p{L}'-]{0,30}\p{Ll}"

# Each pattern favours recall, and several may match the same or overlapping text.
CANDIDATE_PATTERNS = {
    "email": regex.compile(rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)*+"),
    "ip": regex.compile(
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}\b|\b[0-9]{1,3}(?:\[?\.\]?[0-9]{1,3}){3}\b"
    ),
    "card": regex.compile(
        r"(?<![0-9])(?:[0-9]{4}(?:[ ./_-][0-9]{4}){3}|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{5}|[0-9]{13,19})(?![0-9])"
    ),
    "phone": regex.compile(
        r"(?<![\w+])\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"
    ),
    "iban": regex.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
    ),
    "national_id": regex.compile(
        r"\b(?:[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}|[A-Z]{1,2}[0-9]{6,8}[A-Z]?)\b"
    ),
    "birth_date": regex.compile(
        rf"\b(?:[0-9]{{1,4}}[./-][0-9]{{1,2}}[./-][0-9]{{2,4}}"
        rf"|(?:[0-9]{{1,2}} {_MONTH}|{_MONTH} [0-9]{{1,2}},?) [0-9]{{4}})\b"
    ),
    "address": regex.compile(
        rf"\b[0-9]{{1,5}} (?:\p{{L}}{{2,30}} ){{1,3}}?(?i:{_STREET})\b"
    ),
    "name": regex.compile(
        rf"\b(?:{_NAME_PREFIX})\K{_CAPITALIZED_WORD}(?: {_CAPITALIZED_WORD}){{0,2}}"
    ),
}
KINDS = tuple(CANDIDATE_PATTERNS)

# Rules and candidate patterns only match within a single line, and only if it contains one of these.
_PREFILTERS = ("[0-9@]", ":[0-9A-Fa-f]*:", r"[\[({][Aa][Tt][\])}]", _NAME_PREFIX)
PREFILTER_PATTERN = "|".join(_PREFILTERS)

# Context keywords for each PII kind. The "other" group indicates numbers and names that are not PII.
CUES = {
    "email": "contact e-mail email mail mailto reach write",
    "ip": "client host ip ipv4 ipv6 login server",
    "card": "amex card carte cc credit karte mastercard tarjeta visa",
    "phone": "call cell dial fax mobile phone ring tel telefon telephone teléfono téléphone whatsapp",
    "iban": "account bank iban konto transfer",
    "national_id": "insurance licence passport security social ssn taxpayer",
    "birth_date": "birth birthday born dob geboren nacimiento naissance née",
    "address": "address adresse deliver home lives resides ship",
    "name": "dear dr mr mrs ms mx name prof",
    "other": "batch build code file invoice isbn item model order part price product published ref release released "
    "serial sku ticket timestamp total tracking updated version",
}
_CUE_GROUP_BY_WORD = {
    word: group_index
    for group_index, words in enumerate(CUES.values())
    for word in words.split()
}
# Generic salutation terms that don't identify a person.
_GENERIC_ADDRESSEES = frozenset(
    "all colleagues customer customers editor friend friends madam reader readers sir team".split()
)
_CONTEXT_CHARS = 48
_NO_CUE_DISTANCE = 9
_WORD = re.compile(r"[^\W_]+(?:-mail)?")
_DIGITS = re.compile("[0-9]+")


class Features(NamedTuple):
    """Classifier features for a candidate: its format, adjacent characters and context words."""

    kind: int
    is_valid: bool
    length: int
    digits: int
    letters: int
    digit_groups: int
    first_group: int
    last_group: int
    shortest_group: int
    longest_group: int
    first_digit: int
    spaces: int
    dots: int
    hyphens: int
    slashes: int
    has_bracket: bool
    has_plus: bool
    joined_before: int
    joined_after: int
    words_since_own_cue: int
    words_since_other_personal_cue: int
    words_since_impersonal_cue: int
    words_until_own_cue: int


def rule_spans(line: str) -> Iterator[Span]:
    """Yield each rule's leftmost matches that pass validation. Rejected matches are not rescanned."""
    if "@" in line:
        yield from (Span("email", *match.span()) for match in _EMAIL.finditer(line))
    for match in _IP.finditer(line):
        if all(
            len(octet) <= 3 and int(octet or 0) <= 255
            for octet in (octet.lstrip("0") for octet in match[0].split("."))
        ):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(line):
        if 12 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    yield from (
        Span("phone", *match.span())
        for match in _PHONE.finditer(line)
        if 9 <= len(_digits(match[0])) <= 15
    )


def propose(line: str) -> Iterator[Span]:
    """Yield the unscored candidate spans in a line."""
    for kind, pattern in CANDIDATE_PATTERNS.items():
        yield from (
            Span(kind, *match.span(), 0.0, False) for match in pattern.finditer(line)
        )


def extract_features(text: str, candidate: Span) -> Features:
    kind, start, end, *_ = candidate
    value = text[start:end]
    before = text[max(0, start - _CONTEXT_CHARS) : start]
    after = text[end : end + _CONTEXT_CHARS]
    group_lengths = [len(group) for group in _DIGITS.findall(value)] or [0]
    kind_id = KINDS.index(kind)
    *pii_distances, non_pii_distance = _cue_distances(
        _WORD.findall(before.lower())[::-1]
    )
    return Features(
        kind_id,
        _is_valid(kind, value),
        len(value),
        sum(group_lengths),
        sum(map(str.isalpha, value)),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        int(_digits(value)[:1] or -1),
        *map(value.count, " .-/"),
        "(" in value,
        "+" in value,
        _adjacency_level(before[::-1]),
        _adjacency_level(after),
        pii_distances[kind_id],
        min(pii_distances[:kind_id] + pii_distances[kind_id + 1 :]),
        non_pii_distance,
        _cue_distances(_WORD.findall(after.lower()))[kind_id],
    )


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces. A valid IBAN gives 1."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_valid(kind: str, value: str) -> bool:
    """Return whether the value passes validation for its kind, or False if the kind has no validator."""
    match kind:
        case "email":
            return (
                regex.search(rf"{_DOT}\p{{L}}{{2,}}$", regex.split(_AT, value)[-1])
                is not None
            )
        case "ip":
            return _is_ip_address(value.replace("[", "").replace("]", ""))
        case "card":
            return passes_luhn(_digits(value))
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "address":
            return value.istitle()
        case "name":
            return _GENERIC_ADDRESSEES.isdisjoint(value.lower().split())
    return False


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


def _digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _adjacency_level(context: str) -> int:
    """Return 2 if the span adjoins a letter or digit, 1 if a single symbol separates it from a digit, else 0.

    ``context`` must start with the character nearest the span.
    """
    return (
        2
        if context[:1].isalnum()
        else int(context[1:2].isdigit() and not context[0].isspace())
    )


def _cue_distances(context_words: list[str]) -> list[int]:
    """Return the number of words between the span and the nearest cue in each cue group.

    ``context_words`` must start with the word nearest the span.
    """
    distances = [_NO_CUE_DISTANCE] * len(CUES)
    for distance, word in enumerate(context_words[:_NO_CUE_DISTANCE]):
        if (group_index := _CUE_GROUP_BY_WORD.get(word)) is not None:
            distances[group_index] = min(distances[group_index], distance)
    return distances
