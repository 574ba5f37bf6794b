"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, plus signs, URL schemes and keywords that precede an
identifier. A parser for each PII kind then expands the anchor to the full value and validates it.
Parsers never rescan consumed input, so the running time is linear in the text length.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from partpulse.llm.batches import annotate

# BASE_KINDS are detected by format alone. KINDS lists all kinds, in tie-break order for spans with the same start.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "iban", "account", "secret")

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_RE = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_NUMBERS_RE = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
_GROUPED_DIGITS_RE = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL_REST_RE = re.compile(r"[^\s<>\"']*+")
_URL_HOST_RE = re.compile(
    r"(?:[^/@]*+@)?(?:[\w-]++(?:\.[\w-]++)++|\[[0-9A-Fa-f:]++\])(?::[0-9]{1,5})?(?:[/?#]|$)"
)
_KEYWORD_SUFFIX_PATTERN = r"(?: (?i:number|no\.?|id))?[ :=#\"']{1,5}+"
_IBAN_RE = re.compile(
    _KEYWORD_SUFFIX_PATTERN + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})"
)
_ACCOUNT_RE = re.compile(
    _KEYWORD_SUFFIX_PATTERN + r"([A-Z]{0,4}[0-9](?:[ -]?[0-9]){5,23}+)(?!\w)"
)
_SECRET_RE = re.compile(r"[\"']? {0,3}[:=] {0,3}[\"']?([^\s\"',;]{6,}+)")
_ACCESS_KEY_RE = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")


class Span(NamedTuple):
    """A PII match of a given ``kind``, with code point offsets ``start`` (inclusive) and ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class _Anchor(NamedTuple):
    """An anchor's position in ``text``. ``floor`` is the offset up to which its parser has consumed the text."""

    text: str
    start: int
    end: int
    floor: int

    @property
    def begins_word(self) -> bool:
        return self.start == 0 or not self.text[self.start - 1].isalnum()


# The consumed span and whether it is valid, or None if nothing matched.
_ParseResult = tuple[Span, bool] | None


def _parse_email(anchor: _Anchor) -> _ParseResult:
    start = anchor.start
    while start > anchor.floor and anchor.text[start - 1] in _MAILBOX_CHARACTERS:
        start -= 1
    domain = _DOMAIN_RE.match(anchor.text, anchor.end)
    return (
        (Span("email", start, domain.end()), True)
        if domain and start < anchor.start
        else None
    )


def _parse_ip(anchor: _Anchor) -> _ParseResult:
    match = _DOTTED_NUMBERS_RE.match(anchor.text, anchor.start)
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return Span("ip", *match.span()), len(octets) == 4 and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


def _parse_card(anchor: _Anchor) -> _ParseResult:
    match = _GROUPED_DIGITS_RE.match(anchor.text, anchor.start)
    digits = match[0].replace(" ", "").replace("-", "")
    return Span("card", *match.span()), 14 <= len(digits) <= 19 and _passes_luhn(digits)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _parse_phone(anchor: _Anchor) -> _ParseResult:
    match = _PHONE_RE.match(anchor.text, anchor.start)
    return match and (
        Span("phone", *match.span()),
        10 <= sum(map(str.isdigit, match[0])) <= 15,
    )


def _parse_url(anchor: _Anchor) -> _ParseResult:
    rest = _URL_REST_RE.match(anchor.text, anchor.end)[0].rstrip(".,;:!?)")
    return Span("url", anchor.start, anchor.end + len(rest)), bool(
        _URL_HOST_RE.match(rest)
    )


def _parse_iban(anchor: _Anchor) -> _ParseResult:
    """Parse an IBAN, dropping trailing groups until the checksum passes, since uppercase text may follow it."""
    if not (anchor.begins_word and (match := _IBAN_RE.match(anchor.text, anchor.end))):
        return None
    groups = match[1].split(" ")
    while len(iban := "".join(groups)) >= 15:
        if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1:
            return (
                Span("iban", match.start(1), match.start(1) + len(" ".join(groups))),
                True,
            )
        groups.pop()
    return None


def _parse_account(anchor: _Anchor) -> _ParseResult:
    match = _ACCOUNT_RE.match(anchor.text, anchor.end)
    return match and (Span("account", *match.span(1)), anchor.begins_word)


def _parse_secret(anchor: _Anchor) -> _ParseResult:
    """Parse a secret value. A purely alphabetic word after a colon is treated as prose and rejected."""
    match = _SECRET_RE.match(anchor.text, anchor.end)
    return match and (
        Span("secret", *match.span(1)),
        "=" in match[0] or not match[1].rstrip(".").isalpha(),
    )


def _parse_access_key(anchor: _Anchor) -> _ParseResult:
    match = _ACCESS_KEY_RE.match(anchor.text, anchor.start)
    return match and (Span("secret", *match.span()), anchor.begins_word)


# Anchor strings for each parser. Capitalised and uppercase variants also match.
_ANCHORS: dict[Callable[[_Anchor], _ParseResult], tuple[str, ...]] = {
    _parse_email: ("@",),
    _parse_ip: tuple(string.digits),
    _parse_card: tuple(string.digits),
    _parse_phone: ("+",),
    _parse_url: ("http://", "https://", "ftp://", "sftp://", "ssh://"),
    _parse_iban: ("iban",),
    _parse_account: ("account", "acct", "routing", "passport", "ssn"),
    _parse_secret: ("password", "passwd", "secret", "token", "api_key", "apikey"),
    _parse_access_key: ("AKIA",),
}


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    parsers_by_keyword = defaultdict(list)
    for parser, anchors in _ANCHORS.items():
        for keyword in {
            variant
            for anchor in anchors
            for variant in (anchor, anchor.capitalize(), anchor.upper())
        }:
            parsers_by_keyword[keyword].append(parser)
    automaton = ahocorasick.Automaton()
    for keyword, parsers in parsers_by_keyword.items():
        automaton.add_word(keyword, (len(keyword), parsers))
    automaton.make_automaton()
    return automaton


def find_pii_spans(text: str) -> list[Span]:
    """Return the PII spans in ``text``, sorted by start and then kind. Only spans of different kinds can overlap."""
    cursors = dict.fromkeys(_ANCHORS, 0)
    spans = set()
    for last, (length, parsers) in _build_anchor_automaton().iter(text):
        start = last + 1 - length
        for parser in parsers:
            if start >= cursors[parser] and (
                parsed := parser(_Anchor(text, start, last + 1, cursors[parser]))
            ):
                span, is_valid = parsed
                cursors[parser] = span.end
                if is_valid:
                    spans.add(span)
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``pii_spans`` (the ``kind``, ``start`` and ``end`` of each match) and the ``redacted`` text.

    A candidate that fails validation, such as a card number with a bad check digit, is rejected in full. Redaction
    replaces each span, together with any that overlap it, with one ``[KIND]`` placeholder. Null text is treated as
    empty and has no spans. Rows are scanned independently, without truncation.
    """

    def redact_batch(texts: list[str]) -> tuple[list, list]:
        spans = [find_pii_spans(text) for text in texts]
        return spans, list(map(_redact, texts, spans))

    return annotate(
        docs,
        redact_batch,
        "pii_spans array<struct<kind: string, start: long, end: long>>, redacted string",
    )


def _redact(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
