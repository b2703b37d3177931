"""Find strict PII matches and candidate spans in text, and extract features for scoring."""

from __future__ import annotations

import ipaddress
from collections.abc import Iterator
from typing import NamedTuple

import regex

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "iban",
    "birth_date",
    "secret",
)

# Spans of every kind require a match for this pattern, so texts without one can be skipped.
PREFILTER_PATTERN = (
    r"[0-9@]|[A-Z]{16}|[(\[](at|AT)[)\]]| (at|AT) [^ ]+(\.[a-z]|[ (\[]+(dot|DOT))"
)

# Keywords that typically precede each PII kind, and those that precede similar non-PII values.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write courriel correo",
    "ip": "ip ipv6 address host client login",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "phone": "phone tel telephone call mobile cell fax telefon téléphone teléfono",
    "national_id": "ssn social security passport taxpayer insurance",
    "iban": "iban account bank transfer konto compte cuenta",
    "birth_date": "born birth birthday dob geboren né née nacido nacida",
    "secret": "token key secret password apikey bearer credential auth",
}
NON_PII_KEYWORDS = (
    "order invoice isbn sku item part serial tracking ticket total price population version build "
    "commit sha checksum md5 digest published updated released posted time mac"
)
CONTEXT_WORDS, CONTEXT_CHARS = 4, 48

_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_NON_PII_KEYWORD_SET = frozenset(NON_PII_KEYWORDS.split())


class Span(NamedTuple):
    """A code point range ``[start, end)``. ``probability`` is None for strict matches."""

    kind: str
    start: int
    end: int
    probability: float | None = None


def extract_digits(value: str) -> str:
    return "".join(character for character in value if "0" <= character <= "9")


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used for payment cards."""
    values = (int(digit) << (index & 1) for index, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the IBAN mod-97 checksum (ISO 13616), which is 1 for a valid number."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_ipv4_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    return 14 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


# Unambiguous patterns, each with a validator that matches must pass. If a run of characters fails
# to match, so do all its suffixes, so (*SKIP) keeps the search linear without changing the results.
STRICT_RULES = {
    "email": (r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", bool),
    "ip": (r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}

# High-recall patterns, which also produce many false positives.
_AT = r"(?: ?[(\[](?:at|AT)[)\]] ?| (?:at|AT|@) )"
_DOT = r"(?: ?[(\[](?:dot|DOT)[)\]] ?| (?:dot|DOT) |\.)"
CANDIDATE_PATTERNS = {
    "email": rf"[\w.+-]++(*SKIP){_AT}[\w-]{{1,63}}(?:{_DOT}[a-z]{{2,24}}\b){{1,4}}",
    "ip": r"(?<![\w:])(?=[A-Fa-f:]{0,38}[0-9])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "birth_date": r"\b[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{1,4}\b",
    "secret": r"(?<![\w+/-])(?=[\w+/-]*?(?:[0-9]|[A-Z]{16}))[A-Za-z0-9_+/-]{16,}+={0,2}",
}

# Each short run of adjacent digit groups is a candidate for every kind with a matching digit count.
DIGIT_COUNTS = {
    "phone": range(7, 16),
    "national_id": range(9, 10),
    "card": range(13, 20),
}
MAX_DIGIT_GROUPS = 6

_COMPILED_STRICT_RULES = {
    kind: (regex.compile(pattern), validator)
    for kind, (pattern, validator) in STRICT_RULES.items()
}
_COMPILED_CANDIDATE_PATTERNS = {
    kind: regex.compile(pattern) for kind, pattern in CANDIDATE_PATTERNS.items()
}
_DIGIT_GROUP_PATTERN = regex.compile(r"\([0-9]{1,5}\)|[0-9]+")
_NUMBER_PATTERN = regex.compile(
    rf"(?:{_DIGIT_GROUP_PATTERN.pattern})(?:[ ./-]?(?:{_DIGIT_GROUP_PATTERN.pattern}))*+"
)
_WORD = regex.compile(r"\p{L}[\p{L}0-9]*")
_PART = regex.compile(r"[\p{L}0-9]+")


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield each strict rule's leftmost non-overlapping matches that pass validation."""
    for kind, (pattern, validator) in _COMPILED_STRICT_RULES.items():
        valid_matches = (
            match for match in pattern.finditer(text) if validator(match[0])
        )
        yield from (Span(kind, *match.span()) for match in valid_matches)


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield high-recall candidate spans, which may overlap. The count is linear in text length."""
    for kind, pattern in _COMPILED_CANDIDATE_PATTERNS.items():
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
    for number in _NUMBER_PATTERN.finditer(text):
        groups = list(_DIGIT_GROUP_PATTERN.finditer(text, *number.span()))
        for index, first in enumerate(groups):
            num_digits = 0
            for last in groups[index : index + MAX_DIGIT_GROUPS]:
                num_digits += len(last[0].strip("()"))
                kinds = (
                    kind
                    for kind, counts in DIGIT_COUNTS.items()
                    if num_digits in counts
                )
                yield from (Span(kind, first.start(), last.end()) for kind in kinds)


def _passes_validation(kind: str, value: str) -> bool:
    """Return whether ``value`` is valid for its kind, or False if the kind has no validator."""
    if kind == "card":
        return passes_luhn(extract_digits(value))
    if kind == "iban":
        return iban_remainder(value) == 1
    if kind == "email":
        return any(marker in value.lower() for marker in ("[", "(", "@", " dot "))
    try:
        return kind == "ip" and bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def _keyword_proximity(words: list[str], keywords: frozenset[str]) -> int:
    """Score how close the last keyword is to the end of ``words``; return 0 if there is none."""
    scores = (
        CONTEXT_WORDS - distance
        for distance, word in enumerate(reversed(words))
        if word in keywords
    )
    return next(scores, 0)


def _partial_match_score(adjacent_chars: str) -> int:
    """Score how likely a span is to be part of a longer value, from two adjacent characters."""
    if adjacent_chars[:1].isalnum():
        return 3
    return (1 if adjacent_chars[0] == " " else 2) if adjacent_chars[1:].isdigit() else 0


def features(text: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its kind, format and surrounding context."""
    kind, start, end, _ = span
    value = text[start:end]
    left_context = text[max(start - CONTEXT_CHARS, 0) : start]
    digits = extract_digits(value)
    part_lengths = [len(part) for part in _PART.findall(value)] or [0]
    words = _WORD.findall(left_context.lower())[-CONTEXT_WORDS:]
    return [
        *(kind == other for other in PII_KINDS),
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        all(character in "0123456789abcdef-" for character in value),
        int(digits[:1] or -1),
        len(part_lengths),
        part_lengths[0],
        part_lengths[-1],
        min(part_lengths),
        max(part_lengths),
        *map(value.count, " -./(_"),
        _passes_validation(kind, value),
        _partial_match_score(left_context[:-3:-1]),
        _partial_match_score(text[end : end + 2]),
        left_context.rstrip(" \"'").endswith(("=", ":")),
        _keyword_proximity(words, _CONTEXT_KEYWORD_SETS[kind]),
        _keyword_proximity(words, _NON_PII_KEYWORD_SET),
    ]
