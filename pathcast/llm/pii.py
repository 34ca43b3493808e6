"""PII detection and redaction using anchor expansion.

A single Aho-Corasick pass over each text finds the anchors: at-signs, URL schemes, the first
characters of numbers, and cue words such as "IBAN". A small parser for each PII kind expands an
anchor to the full identifier and validates it. Parsers never look back past the end of their
previous match, so the scan is linear in the text length. No shuffle is required.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.llm.texts import make_row_udf, encode_utf8

BASE_PII_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (
    *BASE_PII_KINDS,
    "masked_email",
    "ipv6",
    "local_phone",
    "address",
    "account",
    "secret",
)

# Cue words that precede an identifier, and street name suffixes.
PHONE_CUES = ("tel", "telephone", "phone", "mobile", "fax")
ACCOUNT_CUES = ("account", "acct", "passport", "ssn", "social security")
SECRET_CUES = ("password", "passwd", "secret", "token", "api_key", "apikey")
STREET_TYPES = (
    "Street",
    "St.",
    "Avenue",
    "Ave.",
    "Road",
    "Rd.",
    "Boulevard",
    "Lane",
    "Drive",
)

EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MASKED_EMAIL = re.compile(
    r"[A-Za-z0-9._%+-]+ ?[\[(]at[\])] ?[A-Za-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]+)+"
)
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
IPV6 = re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![\w:])")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HOUSE_AND_STREET = re.compile(r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w'-]{0,19}){1,3} $")
MAX_HOUSE_AND_STREET_LENGTH = 70

# These patterns match after a cue word; the capture group is the identifier.
LABEL_SUFFIX = r"(?i: number| no)?[ .:#]{1,4}"
CUED_PHONE = re.compile(LABEL_SUFFIX + r"(\(?[0-9][ ()./0-9-]{4,24}[0-9])")
CUED_ACCOUNT = re.compile(LABEL_SUFFIX + r"([A-Z]{0,2}[0-9](?:[ -]?[0-9]){5,19})\b")
CUED_IBAN = re.compile(
    LABEL_SUFFIX + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"
)
CUED_SECRET = re.compile(r"""["']? ?[=:] ?["']?([^\s"',;&]{6,})""")
ACCESS_KEY = re.compile(r"\bAKIA[A-Z0-9]{16}\b")
URL_CREDENTIALS = re.compile(r"([^\s/:@]+:[^\s/@]+)@")


class Match(NamedTuple):
    """The range consumed by a parser. An invalid match produces no span and is not retried."""

    start: int
    end: int
    valid: bool


# Parser arguments: the text, the anchor's start and end, and the lowest offset it may consume.
Parser = Callable[[str, int, int, int], Match | None]


def detect_pii(docs: DataFrame) -> DataFrame:
    """Scan each full text for PII and add ``spans`` and ``redacted_text`` columns.

    Each span has a ``kind`` from ``PII_KINDS``, and ``start`` and exclusive ``end`` offsets in code
    points. Spans are sorted by start, then kind. Spans of the same kind are leftmost matches and
    never overlap. Overlapping spans of different kinds are redacted with a single ``<kind>``
    placeholder, taken from the first span.

    Null and empty texts have no spans and are left unchanged. Duplicate rows get identical results,
    and only the ``text`` column is read. Memory usage is about ten times the size of the text.
    """
    parsers = _build_parsers()
    scan_udf = make_row_udf(
        partial(
            _scan,
            _build_anchor_automaton(parsers),
            [(kind, parse) for kind, _, parse in parsers],
        ),
        "spans array<struct<kind: string, start: int, end: int>>, redacted string",
    )
    scan_result = scan_udf(encode_utf8())
    redacted = F.coalesce(scan_result["redacted"], "text")
    return docs.withColumns({"spans": scan_result["spans"], "redacted_text": redacted})


def _build_parsers() -> list[tuple[str, Iterable[str], Parser]]:
    """Return a ``(kind, anchors, parser)`` tuple for each PII pattern."""
    digits = string.digits
    hex_digits = string.hexdigits
    masked_at_signs = (" [at]", " (at)", "[at]", "(at)")
    return [
        ("email", "@", _make_anchor_parser(EMAIL_LOCAL_PART_CHARS, EMAIL)),
        (
            "ip",
            [f".{digit}" for digit in digits],
            _make_anchor_parser(digits, IP, _is_ip),
        ),
        ("card", digits, _make_anchor_parser("", CARD, _is_card)),
        (
            "phone",
            "+",
            _make_anchor_parser("", PHONE, partial(_has_digit_count_between, 10, 15)),
        ),
        (
            "masked_email",
            masked_at_signs,
            _make_anchor_parser(EMAIL_LOCAL_PART_CHARS, MASKED_EMAIL),
        ),
        (
            "ipv6",
            [f"{digit}:" for digit in hex_digits],
            _make_anchor_parser(hex_digits, IPV6, _is_ipv6),
        ),
        (
            "local_phone",
            _expand_case_variants(PHONE_CUES),
            _make_cue_parser(CUED_PHONE, partial(_has_digit_count_between, 7, 15)),
        ),
        ("address", STREET_TYPES, _parse_street_address),
        (
            "account",
            _expand_case_variants(ACCOUNT_CUES),
            _make_cue_parser(CUED_ACCOUNT),
        ),
        (
            "account",
            _expand_case_variants(["iban"]),
            _make_cue_parser(CUED_IBAN, _is_iban),
        ),
        (
            "secret",
            _expand_case_variants(SECRET_CUES),
            _make_cue_parser(CUED_SECRET, _is_not_plain_word),
        ),
        ("secret", ["AKIA"], _make_anchor_parser("", ACCESS_KEY)),
        ("secret", ["://"], _parse_url_credentials),
    ]


def _build_anchor_automaton(
    parsers: list[tuple[str, Iterable[str], Parser]],
) -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and parser index."""
    automaton = ahocorasick.Automaton()
    for parser_index, (_, anchors, _) in enumerate(parsers):
        for anchor in anchors:
            automaton.add_word(anchor, (len(anchor), parser_index))
    automaton.make_automaton()
    return automaton


def _scan(
    anchors: ahocorasick.Automaton, parsers: list[tuple[str, Parser]], data: bytes
) -> tuple:
    text = data.decode(errors="replace")
    consumed_until: dict[str, int] = defaultdict(int)
    spans = []
    for last_index, (length, parser_index) in anchors.iter(text):
        kind, parse = parsers[parser_index]
        start = last_index + 1 - length
        if start >= consumed_until[kind] and (
            match := parse(text, start, last_index + 1, consumed_until[kind])
        ):
            consumed_until[kind] = match.end
            if match.valid:
                spans.append((kind, match.start, match.end))
    spans.sort(key=lambda span: (span[1], PII_KINDS.index(span[0])))
    return spans, _redact(text, spans) if spans else None


def _redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, offset = [], 0
    for kind, start, end in spans:
        if start >= offset:
            parts += text[offset:start], f"<{kind}>"
        offset = max(offset, end)
    return "".join(parts) + text[offset:]


def _make_anchor_parser(
    prefix_chars: str, pattern: re.Pattern, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser that scans left from the anchor over ``prefix_chars``, then matches ``pattern``."""

    def parse(text: str, start: int, _end: int, floor: int) -> Match | None:
        while start > floor and text[start - 1] in prefix_chars:
            start -= 1
        match = pattern.match(text, start)
        return match and Match(*match.span(), is_valid(match[0]))

    return parse


def _make_cue_parser(
    pattern: re.Pattern, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser that matches ``pattern`` after a cue, unless the cue is a longer word's suffix."""

    def parse(text: str, start: int, end: int, _floor: int) -> Match | None:
        match = None if text[start - 1 : start].isalpha() else pattern.match(text, end)
        return match and Match(*match.span(1), is_valid(match[1]))

    return parse


def _parse_url_credentials(
    text: str, _start: int, end: int, _floor: int
) -> Match | None:
    match = URL_CREDENTIALS.match(text, end)
    return match and Match(*match.span(1), True)


def _parse_street_address(text: str, start: int, end: int, floor: int) -> Match | None:
    match = HOUSE_AND_STREET.search(
        text, max(floor, start - MAX_HOUSE_AND_STREET_LENGTH), start
    )
    return match and Match(match.start(), end, not text[end : end + 1].isalpha())


def _expand_case_variants(cues: Iterable[str]) -> set[str]:
    return {
        convert_case(cue)
        for cue in cues
        for convert_case in (str, str.capitalize, str.title, str.upper)
    }


def _has_digit_count_between(fewest: int, most: int, text: str) -> bool:
    return fewest <= sum(map(str.isdigit, text)) <= most


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def _is_card(text: str) -> bool:
    """Return whether the text has 14 to 19 digits and passes the Luhn check."""
    if not _has_digit_count_between(14, 19, text):
        return False
    digits = [int(digit) for digit in reversed(text) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_iban(text: str) -> bool:
    iban = text.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _is_not_plain_word(text: str) -> bool:
    return not text.rstrip(".!?").isalpha()
