"""PII span detection: rule-based matching, candidate generation and feature extraction.

All patterns run in time linear in the text length.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn")

MAX_DIGIT_GROUPS = 7
CONTEXT_CHARS = 32

_EMAIL_RE = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_BOUNDARY_RE = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL_RE.pattern}")
_IPV4_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGITS_RE = re.compile(r"[0-9]+")
_GROUP_SEPARATOR_RE = re.compile(r"[ ().-]{1,2}|/")
_AT_RE = re.compile(r" ?(?:@|[\[({<]at[\])}>]) ?| at ", re.I)
_DOT_PATTERN = r"(?:\.| ?[\[({<]dot[\])}>] ?| dot )"
_LOCAL_PART_RE = re.compile(r"(?<![\w%+-])\w[\w.%+-]*+\Z")
_DOMAIN_RE = re.compile(
    rf"(?:[\w-]{{1,63}}+{_DOT_PATTERN}){{1,6}}[^\W\d_]{{2,24}}\b", re.I
)
_HEX_GROUPS_PATTERN = r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"
_IPV6_RE = re.compile(rf"(?<![\w:]){_HEX_GROUPS_PATTERN}(?![\w:])")
_DATE_RE = re.compile(
    r"\b(?:(?:19|20)\d\d([-./])\d\d?\1\d\d?|\d\d?([-./])\d\d?\2(?:19|20)\d\d)\b"
)
_YEARS_RE = re.compile(r"(?:(?:1[5-9]|20)\d\d\b\D*)+")
_COMMON_TLD_RE = re.compile(r"\b(?:com|org|net|edu|gov|info|[a-z]{2})\Z", re.I)
_NUMBER_BEFORE_RE = re.compile(r"\+?[0-9][0-9().-]*[ /]?\(?\Z")
_NUMBER_AFTER_RE = re.compile(r"[ ().-]{1,2}([0-9]+)(.?)")
_CONTEXT_WORD_RE = re.compile(r"[^\W\d_]+")

# Every span and candidate contains a match for this pattern, so texts without one can be skipped.
# It targets Arrow's RE2 engine, where \w is ASCII-only, so \S is used for domain characters.
PREFILTER_PATTERN = (
    rf"(?i)[0-9@]|(?:{_AT_RE.pattern})\S+{_DOT_PATTERN}|{_HEX_GROUPS_PATTERN}"
)

# Context keywords that precede each kind of PII, and keywords that precede non-PII numbers.
PII_KEYWORDS = {
    "email": ("email", "mail", "write", "contact", "correo", "courriel"),
    "ip": ("ip", "host", "server", "address", "client", "login"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "tarjeta", "carte"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "ssn": ("ssn", "social", "security", "taxpayer"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "version",
    "total",
    "price",
    "part",
    "ref",
    "serial",
)


class Span(NamedTuple):
    """A range of code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def in_reading_order(span: Span) -> tuple[int, int, int]:
    return span.start, KINDS.index(span.kind), span.end


def find_base_spans(text: str) -> list[Span]:
    """Find well-formed email and IP addresses, card numbers and international phone numbers.

    Matches of each kind are leftmost and non-overlapping. Those that fail validation are not retried.
    """
    matches_by_kind = {
        "email": _find_emails(text) if "@" in text else (),
        "ip": (
            ip for ip in _IPV4_RE.finditer(text) if _are_valid_octets(ip[0].split("."))
        ),
        "card": (
            card
            for card in _CARD_RE.finditer(text)
            if _is_valid_card_number(_extract_digits(card[0]))
        ),
        "phone": (
            phone
            for phone in _PHONE_RE.finditer(text)
            if 9 <= len(_extract_digits(phone[0])) <= 15
        ),
    }
    return [
        Span(kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield high-recall PII candidates. They may overlap, and most are false positives."""
    yield from _find_numeric_candidates(text)
    for at_sign in _AT_RE.finditer(text):
        domain = _DOMAIN_RE.match(text, at_sign.end())
        if domain and (
            local_part := _LOCAL_PART_RE.search(
                text, max(at_sign.start() - 64, 0), at_sign.start()
            )
        ):
            yield Span("email", local_part.start(), domain.end())
    if ":" in text:
        yield from (Span("ip", *match.span()) for match in _IPV6_RE.finditer(text))


def features(text: str, span: Span) -> list[int]:
    """Encode a candidate's kind, format and surrounding context as a vector of small integers."""
    left_context = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    right_context = text[span.end : span.end + CONTEXT_CHARS]
    return [
        *(span.kind == kind for kind in KINDS),
        *_extract_format_features(text[span.start : span.end]),
        *_extract_context_features(span.kind, left_context, right_context),
    ]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield emails whose local part starts at a token boundary or right after the previous match."""
    end = 0
    while match := _EMAIL_RE.match(text, end) or _EMAIL_AT_BOUNDARY_RE.search(
        text, end
    ):
        yield match
        end = match.end()


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS_RE.findall(value))


def _is_valid_card_number(digits: str) -> bool:
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _are_valid_octets(octets: list[str]) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets)


def _find_numeric_candidates(text: str) -> Iterator[Span]:
    """Yield each sequence of adjacent digit groups as a candidate for every kind its length fits."""
    window: deque[tuple[int, int]] = deque(maxlen=MAX_DIGIT_GROUPS)
    for last_group in _DIGITS_RE.finditer(text):
        if window and not _GROUP_SEPARATOR_RE.fullmatch(
            text, window[-1][1], last_group.start()
        ):
            window.clear()
        window.append(last_group.span())
        n_digits = 0
        for n_groups, (start, group_end) in enumerate(reversed(window), 1):
            n_digits += group_end - start
            if 7 <= n_digits <= 15:
                prefix = text[start - 1 : start]
                has_prefix = prefix == "+" or (
                    prefix == "(" and n_groups > 1 and text[group_end] == ")"
                )
                yield Span("phone", start - has_prefix, last_group.end())
            if 12 <= n_digits <= 19:
                yield Span("card", start, last_group.end())
            if n_digits == 9 and n_groups in (1, 3):
                yield Span("ssn", start, last_group.end())
            if n_groups == 4 and text.count(".", start, last_group.end()) == 3:
                yield Span("ip", start, last_group.end())


def _extract_format_features(value: str) -> list[int]:
    groups = _DIGITS_RE.findall(value) or [""]
    digits = "".join(groups)
    sizes = [len(group) for group in groups]
    return [
        len(value),
        len(digits),
        len(groups),
        *(sizes[0], sizes[len(sizes) // 2], sizes[-1], min(sizes), max(sizes)),
        *(
            value.count(separator)
            for separator in (" ", "-", ".", "/", ":", "::", "+", "@", "(", " at ")
        ),
        value.count("(") != value.count(")"),
        _encode_char_class(value.lstrip("+(0123456789")[:1]),
        _encode_char_class(value.rstrip("0123456789")[-1:]),
        int(digits[:1] or 0),
        _is_valid_card_number(digits),
        _are_valid_octets(groups),
        "dot" in value.lower(),
        bool(_COMMON_TLD_RE.search(value)),
        bool(_DATE_RE.search(value) or _YEARS_RE.fullmatch(value)),
    ]


def _extract_context_features(
    kind: str, left_context: str, right_context: str
) -> list[int]:
    prev_words = set(_CONTEXT_WORD_RE.findall(left_context.lower())[-3:])
    prev_number = match[0] if (match := _NUMBER_BEFORE_RE.search(left_context)) else ""
    next_group, next_char = (
        match.groups() if (match := _NUMBER_AFTER_RE.match(right_context)) else ("", "")
    )
    return [
        *map(
            _encode_char_class,
            (
                left_context[-2:-1],
                left_context[-1:],
                right_context[:1],
                right_context[1:2],
                next_char,
            ),
        ),
        len(prev_number),
        prev_number.startswith("+"),
        len(next_group),
        not prev_words.isdisjoint(PII_KEYWORDS[kind]),
        any(
            not prev_words.isdisjoint(keywords)
            for other_kind, keywords in PII_KEYWORDS.items()
            if other_kind != kind
        ),
        not prev_words.isdisjoint(NON_PII_KEYWORDS),
    ]


def _encode_char_class(character: str) -> int:
    """Return an ordinal code: 0 for empty or whitespace, then punctuation, digits and letters."""
    punctuation = "()+.-/"
    if not character.strip():
        return 0
    if character.isalnum():
        return len(punctuation) + 2 + character.isalpha()
    return punctuation.find(character) + 2
