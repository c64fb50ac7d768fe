"""PII detection and masking by anchor expansion.

A single Aho-Corasick pass finds all candidate anchors: at-signs, URL schemes, digits, and keywords such as
"account". A parser for each PII kind then expands the anchor to the match boundaries and validates the match.
Text without anchors costs only the initial pass, no parser backtracks over long runs, and no shuffle is required.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from string import ascii_letters, ascii_lowercase, digits, hexdigits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from athlytics.llm.arrays import map_texts

EMAIL_LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
# Text allowed between a keyword and its value, as in `Account no.: 12345678`.
KEYWORD_SUFFIX_PATTERN = (
    r"(?i:\.? ?(?:number|nummer|num[eé]ro|n[or]|id))?\.?[ \t:=#]{1,4}"
)
# Card number formats: contiguous digits, or 4-4-4-4 or 4-6-5 groups starting with a valid issuer digit.
FORMATTED_CARD_PATTERN = re.compile(
    r"\b(?:\d{13,19}|[3-6]\d{3}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5}))\b"
)
LEADING_PHONE_PATTERN = re.compile(r"\+(?:\D*+\d){9,15}(?=[.)-]*+ )")

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
# The part after the check digits: match the country-specific length, falling back to complete groups.
IBAN_SUFFIX_PATTERNS = (
    *(
        rf"(?<=(?:{codes})..)(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, codes in IBAN_COUNTRIES.items()
    ),
    r"(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
)

# Street addresses with a house number, in English, French, German and Spanish formats.
STREET_KEYWORDS = (
    " street",
    " st.",
    " st,",
    " st ",
    " ave",
    " road",
    " rd",
    " boulevard",
    " blvd",
    " lane",
    " drive",
    " rue ",
    "straße",
    "strasse",
    "str. ",
    "calle ",
    "avenida ",
)
NAME_PATTERN = r"[A-ZÀ-ÖØ-Þ][^\W\d_]{1,15}(?:-[^\W\d_]{1,15})?"
HOUSE_NUMBER_PATTERN = r"[0-9]{1,5}[A-Za-z]?"
ORDINAL_PATTERN = r"[0-9]{1,3}(?:st|nd|rd|th)"
STREET_PATTERNS = (
    rf"{HOUSE_NUMBER_PATTERN}(?: {NAME_PATTERN}| {ORDINAL_PATTERN}){{1,3}} (?:Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive)",
    rf"{HOUSE_NUMBER_PATTERN},? (?i:rue|avenue|boulevard) (?:(?:de|du|des|la) ){{0,2}}(?:[dl]['’])?{NAME_PATTERN}(?: {NAME_PATTERN})?",
    rf"{NAME_PATTERN}(?:[ -]S|s)tr(?:aße|asse|\.) {HOUSE_NUMBER_PATTERN}",
    rf"(?i:calle|avenida)(?: (?:de|del|la|las|los)){{0,2}}(?: {NAME_PATTERN}){{1,3}},? {HOUSE_NUMBER_PATTERN}",
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class AnchorParser(NamedTuple):
    """Parser that expands an anchor into a candidate span.

    The span extends left over characters in `before`, and right over the match of `after` at the anchor's end.
    If `after` has a capture group, the span is that group alone, without the anchor. `is_valid` validates the result.
    """

    anchors: Sequence[str]
    before: str
    after: re.Pattern
    is_valid: Callable[[str], bool]
    needs_before: bool = False

    def expand(
        self, text: str, start: int, end: int, min_start: int
    ) -> tuple[int, int] | None:
        """Return the bounds of the match around anchor `text[start:end]`, starting at or after `min_start`."""
        if self.after.groups and start and text[start - 1].isalpha():
            return None
        suffix_match = self.after.match(text, end)
        if suffix_match is None:
            return None
        if self.after.groups:
            return suffix_match.span(1)
        span_start = start
        while span_start > min_start and text[span_start - 1] in self.before:
            span_start -= 1
        return (
            None
            if self.needs_before and span_start == start
            else (span_start, suffix_match.end())
        )


class PhraseParser(NamedTuple):
    """Parser for a phrase that may be anchored at any of its words. `whole` matches at most `reach` characters."""

    anchors: Sequence[str]
    whole: re.Pattern
    reach: int
    is_valid: Callable[[str], bool] = bool

    def expand(
        self, text: str, start: int, end: int, min_start: int
    ) -> tuple[int, int] | None:
        matches = self.whole.finditer(
            text, max(min_start, start - self.reach), end + self.reach
        )
        return next(
            (match.span() for match in matches if match.start() <= start < match.end()),
            None,
        )


def _extract_digits(item: str) -> list[int]:
    return [int(char) for char in item if char in digits]


def _digit_count_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda item: min_digits <= len(_extract_digits(item)) <= max_digits


def _is_card(item: str) -> bool:
    card_digits = _extract_digits(item)
    luhn_sum = sum(card_digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2]
    )
    return 12 <= len(card_digits) <= 19 and luhn_sum % 10 == 0


def _is_ipv4(item: str) -> bool:
    octets = [octet.lstrip("0") for octet in item.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(item: str) -> bool:
    try:
        ipaddress.IPv6Address(item)
    except ValueError:
        return False
    return sum(map(bool, item.split(":"))) >= 3


def _is_iban(item: str) -> bool:
    iban = item.replace(" ", "")
    if not re.match(r"[A-Z]{2}[0-9]{2}.{11}", iban):
        return False
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _is_social_security_number(item: str) -> bool:
    ssn = "".join(map(str, _extract_digits(item)))
    return (
        "000" < ssn[:3] < "900"
        and ssn[:3] != "666"
        and ssn[3:5] != "00"
        and ssn[5:] != "0000"
    )


def _is_secret(item: str) -> bool:
    return any(map(str.isdigit, item)) and any(map(str.isalpha, item))


# Anchors must be lowercase. Entry order breaks ties between spans with the same start offset.
PARSERS = {
    "email": AnchorParser(
        ["@"],
        EMAIL_LOCAL_PART_CHARACTERS,
        re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
        bool,
        True,
    ),
    "ip": AnchorParser(
        [f"{digit}." for digit in digits],
        digits,
        re.compile(r"[0-9]++(?:\.[0-9]++){2}"),
        _is_ipv4,
    ),
    "card": AnchorParser(digits, "", re.compile(r"(?:[ -]?[0-9])++"), _is_card),
    "phone": AnchorParser(
        [f"+{digit}" for digit in digits],
        "",
        re.compile(r"[ ().0-9-]+[0-9]"),
        _digit_count_validator(9, 15),
    ),
    "spelled_email": AnchorParser(
        ["[at]", "(at)", " [at] ", " (at) "],
        EMAIL_LOCAL_PART_CHARACTERS,
        re.compile(r"[A-Za-z0-9-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]++)++"),
        bool,
        True,
    ),
    "ipv6": AnchorParser(
        [f"{digit}:" for digit in hexdigits[:16]],
        ascii_letters + digits,
        re.compile(r"(?::{0,2}[0-9A-Za-z]++)++"),
        _is_ipv6,
    ),
    "login_url": AnchorParser(
        ["://"],
        ascii_letters + "+",
        re.compile(r"[^\s/:@]++:[^\s/@]++@[\w-]++(?:\.[\w-]++)*+"),
        bool,
        True,
    ),
    "local_phone": AnchorParser(
        ["tel", "phone", "telephone", "mobile", "fax"],
        "",
        re.compile(KEYWORD_SUFFIX_PATTERN + r"(\(?[0-9][ ()./0-9-]{5,22}[0-9])\b"),
        _digit_count_validator(7, 15),
    ),
    "iban": AnchorParser(
        [letter + digit for letter in ascii_lowercase for digit in digits],
        ascii_letters + digits,
        re.compile(rf"[0-9](?:{'|'.join(IBAN_SUFFIX_PATTERNS)})\b"),
        _is_iban,
    ),
    "ssn": AnchorParser(
        ["ssn", "social security"],
        "",
        re.compile(KEYWORD_SUFFIX_PATTERN + r"([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4})\b"),
        _is_social_security_number,
    ),
    "account": AnchorParser(
        ["account", "acct", "konto", "compte", "cuenta"],
        "",
        re.compile(KEYWORD_SUFFIX_PATTERN + r"([0-9](?:[ -]?[0-9])++)\b"),
        _digit_count_validator(6, 20),
    ),
    "secret": AnchorParser(
        ["password", "passwd", "secret", "token", "api_key", "apikey"],
        "",
        re.compile(r"""["']? ?[:=] ?["']?([^\s"',;]{8,}+)"""),
        _is_secret,
    ),
    "access_key": AnchorParser(
        ["akia"],
        ascii_letters + digits,
        re.compile(r"[A-Z0-9]{16}\b"),
        lambda key: len(key) == 20,
    ),
    "street_address": PhraseParser(
        STREET_KEYWORDS, re.compile(rf"\b(?:{'|'.join(STREET_PATTERNS)})\b"), reach=128
    ),
}
# Adjacent numbers, such as a card number and its expiry date, parse as a single candidate that fails validation.
# Map each affected kind to its subspan kind and the pattern that extracts subspans from the candidate.
SUBSPAN_PATTERNS = {
    "card": ("adjoining_card", FORMATTED_CARD_PATTERN),
    "phone": ("adjoining_phone", LEADING_PHONE_PATTERN),
}
PII_KINDS = [*PARSERS, *(kind for kind, _ in SUBSPAN_PATTERNS.values())]


def detect_pii(text: Column | str = "text") -> Column:
    """Return the PII spans (`kind`, `start`, `end`) of a text, ordered by start and kind.

    Offsets are in code points and `end` is exclusive. Candidates of the same kind are matched left to right and never
    overlap, but spans of different kinds may. Invalid candidates are dropped, except for valid subspans matching
    `SUBSPAN_PATTERNS`. Null or empty text has no spans. Each row is scanned independently and without truncation, so
    duplicate rows get the same spans and other columns have no effect.
    """
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(find_spans(texts), pa.list_(span_type))

    return map_texts(
        text, kernel, "array<struct<kind: string, start: bigint, end: bigint>>"
    )


def mask_pii(text: Column | str = "text") -> Column:
    """Replace each PII span with a tag such as `<EMAIL>`. Overlapping spans are merged under the first span's tag."""

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), find_spans(texts)), pa.string()
        )

    return map_texts(text, kernel, "string")


def find_spans(texts: pa.Array) -> list[list[Span]]:
    automaton = ahocorasick.Automaton()
    for kind, parser in PARSERS.items():
        for anchor in parser.anchors:
            automaton.add_word(anchor, (kind, len(anchor)))
    automaton.make_automaton()
    return [
        _find_text_spans(automaton, *text_pair)
        for text_pair in zip(texts.to_pylist(), pc.ascii_lower(texts).to_pylist())
    ]


def _find_text_spans(
    automaton: ahocorasick.Automaton, text: str, lowercase_text: str
) -> list[Span]:
    spans, min_starts = [], dict.fromkeys(PARSERS, 0)
    for last_index, (kind, length) in automaton.iter(lowercase_text):
        parser = PARSERS[kind]
        start = last_index + 1 - length
        if start >= min_starts[kind] and (
            bounds := parser.expand(text, start, last_index + 1, min_starts[kind])
        ):
            span = Span(kind, *bounds)
            min_starts[kind] = span.end
            if parser.is_valid(text[span.start : span.end]):
                spans.append(span)
            elif kind in SUBSPAN_PATTERNS:
                spans += _find_valid_subspans(text, span)
    return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def _find_valid_subspans(text: str, candidate: Span) -> Iterator[Span]:
    kind, pattern = SUBSPAN_PATTERNS[candidate.kind]
    for match in pattern.finditer(text, candidate.start, candidate.end):
        if PARSERS[candidate.kind].is_valid(match[0]):
            yield Span(kind, *match.span())


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
