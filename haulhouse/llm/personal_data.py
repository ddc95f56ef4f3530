"""Personal data (PII) detection and redaction using anchor expansion.

A single Aho-Corasick pass over a text finds candidate positions, or anchors: at-signs, digits,
colons, URL schemes, country codes and context keywords. From each anchor, a small deterministic parser scans
outwards to the exact boundaries and validates the match. Text between anchors is never rescanned,
and no parser backtracks, so run time is linear in the text length for any input. No shuffle is required.
"""

import string
from collections.abc import Callable, Container, Iterator
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.llm.batches import make_text_udf

# Detected by format alone. Within a kind, matches are leftmost and do not overlap.
BASE_KINDS = ("email", "ip", "card", "phone")

# Detected by a context keyword or a strict format, or extracted from a match that includes an adjacent number.
EXTENDED_KINDS = tuple(
    "spelled_email joined_card joined_phone local_phone login iban ssn account address ipv6".split()
)

KINDS = (*BASE_KINDS, *EXTENDED_KINDS)
FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

_DIGITS = frozenset(string.digits)
_CAPITALS_AND_DIGITS = frozenset(string.ascii_uppercase) | _DIGITS
_LETTERS_AND_DIGITS = frozenset(string.ascii_letters) | _DIGITS
_HEX_AND_COLON = frozenset(string.hexdigits + ":")
_MAILBOX_CHARS = _LETTERS_AND_DIGITS | set("._%+-")
_HOST_LABEL_CHARS = _LETTERS_AND_DIGITS | {"-"}
_PHONE_CHARS = _DIGITS | set(" ().-")
_USER_INFO_CHARS = _LETTERS_AND_DIGITS | set("._~%!$&'*+,;=:-")
_CUE_SEPARATORS = frozenset(" \t:=#.")
_SPELLED_DOTS = (" [dot] ", "[dot]", " (dot) ", "(dot)", ".")
_STREET_SUFFIXES = (
    "street",
    "st.",
    "avenue",
    "ave.",
    "road",
    "rd.",
    "boulevard",
    "blvd.",
    "lane",
    "drive",
)

# Single Euro Payments Area (SEPA) country codes, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE VA",
    23: "GI",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    31: "MT",
}
_IBAN_LENGTHS = {
    country: length
    for length, countries in _IBAN_COUNTRIES.items()
    for country in countries.split()
}


class Finding(NamedTuple):
    """A personal data match of one kind, spanning code point offsets ``start`` to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class _ParseResult(NamedTuple):
    """The offset a parser has consumed up to, and its findings. Invalid matches are consumed too."""

    end: int
    findings: tuple[Finding, ...] = ()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``personal_data`` column with every finding in ``text``, ordered by :data:`KINDS` and then by position.

    Findings of different kinds may overlap. Null and empty texts have none. Rows are processed independently, so
    duplicates, null ids and empty input need no special handling. An existing ``personal_data`` column is replaced.
    """
    scanner = PersonalDataScanner()
    return docs.withColumn(
        "personal_data",
        make_text_udf(lambda texts: map(scanner.scan, texts), FINDINGS_SCHEMA)("text"),
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace every finding in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping findings are merged into one placeholder, using the kind of the one that starts first.
    Texts without findings, including nulls, are unchanged. No rows are dropped.
    """
    scanner = PersonalDataScanner()
    redact_udf = make_text_udf(
        lambda texts: [_redacted(text, scanner.scan(text)) for text in texts], "string"
    )
    return docs.withColumn("text", F.coalesce(redact_udf("text"), "text"))


class PersonalDataScanner:
    """Finds anchors with an Aho-Corasick automaton and dispatches each to its parser."""

    def __init__(self):
        self._parsers: list[Callable[[str, int, int, int], _ParseResult]] = list(
            _ANCHORS
        )
        self._automaton = ahocorasick.Automaton()
        for parser_idx, anchors in enumerate(_ANCHORS.values()):
            for anchor in anchors:
                self._automaton.add_word(anchor, (parser_idx, len(anchor)))
        self._automaton.make_automaton()

    def scan(self, text: str) -> list[Finding]:
        """Return all findings in ``text``."""
        lowercased = (
            text.encode("ascii", "replace").lower().decode()
        )  # Unlike str.lower, this preserves character offsets
        findings = []
        consumed_offsets = [0] * len(self._parsers)
        for last_idx, (parser_idx, length) in self._automaton.iter(lowercased):
            start = last_idx + 1 - length
            if start >= consumed_offsets[parser_idx]:
                consumed_offsets[parser_idx], new_findings = self._parsers[parser_idx](
                    text, start, last_idx + 1, consumed_offsets[parser_idx]
                )
                findings += new_findings
        return sorted(
            set(findings),
            key=lambda finding: (KINDS.index(finding.kind), finding.start, finding.end),
        )


def _redacted(text: str, findings: list[Finding]) -> str | None:
    parts, pos = [], 0
    for kind, start, end in sorted(
        findings, key=lambda finding: (finding.start, -finding.end)
    ):
        if start >= pos:
            parts += [text[pos:start], f"[{kind.rpartition('_')[2].upper()}]"]
        pos = max(pos, end)
    return "".join([*parts, text[pos:]]) if parts else None


def _scan_right(
    text: str, pos: int, allowed: Container[str], max_chars: int | None = None
) -> int:
    limit = len(text) if max_chars is None else min(len(text), pos + max_chars)
    while pos < limit and text[pos] in allowed:
        pos += 1
    return pos


def _scan_left(text: str, pos: int, allowed: Container[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _iter_group_spans(
    text: str, pos: int, allowed: Container[str], separators: tuple[str, ...]
) -> Iterator[tuple[int, int]]:
    """Yield the spans of consecutive runs of ``allowed`` characters joined by single separators, starting at ``pos``."""
    while (end := _scan_right(text, pos, allowed)) > pos:
        yield pos, end
        pos = end + next(
            (len(sep) for sep in separators if text.startswith(sep, end)), 0
        )


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in _DIGITS]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _find_value_start(text: str, start: int, end: int) -> int:
    """Return the offset of the value after a keyword, or ``len(text)`` if the keyword is a suffix of another word."""
    return (
        len(text)
        if text[start - 1 : start].isalnum()
        else _scan_right(text, end, _CUE_SEPARATORS, 4)
    )


def _result_if_valid(
    is_valid: bool, kind: str, start: int, end: int, fallback_end: int
) -> _ParseResult:
    return (
        _ParseResult(end, (Finding(kind, start, end),))
        if is_valid
        else _ParseResult(fallback_end)
    )


def _parse_email_address(
    text: str, start: int, end: int, floor: int, kind: str, separators: tuple[str, ...]
) -> _ParseResult:
    match_start = _scan_left(text, start, _MAILBOX_CHARS, floor)
    labels = list(_iter_group_spans(text, end, _HOST_LABEL_CHARS, separators))
    return _result_if_valid(
        match_start < start and len(labels) > 1,
        kind,
        match_start,
        labels[-1][1] if labels else end,
        floor,
    )


def _parse_email(text: str, start: int, end: int, floor: int) -> _ParseResult:
    """Parse an email address: a local part, an at-sign and two or more host labels."""
    return _parse_email_address(text, start, end, floor, "email", (".",))


def _parse_spelled_email(text: str, start: int, end: int, floor: int) -> _ParseResult:
    """Parse an email address obfuscated with ``[at]`` and ``[dot]``."""
    start = _scan_left(text, start, " ", max(floor, start - 1))
    end = _scan_right(text, end, " ", 1)
    return _parse_email_address(text, start, end, floor, "spelled_email", _SPELLED_DOTS)


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> _ParseResult:
    """Parse an IPv4 address: four dot-separated octets, each at most 255."""
    match_start = _scan_left(text, start, _DIGITS, floor)
    spans = [
        span
        for _, span in zip(
            range(4), _iter_group_spans(text, match_start, _DIGITS, (".",))
        )
    ]
    if len(spans) < 4:
        return _ParseResult(floor)
    octets = [
        text[octet_start:octet_end].lstrip("0") for octet_start, octet_end in spans
    ]
    match_end = spans[-1][1]
    return _result_if_valid(
        all((len(octet), octet) <= (3, "255") for octet in octets),
        "ip",
        match_start,
        match_end,
        match_end,
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> _ParseResult:
    """Parse eight hex groups, or three to seven with one ``::``. The first needs four digits, to exclude times and indices."""
    match_start = _scan_left(text, start, _HEX_AND_COLON, floor)
    scan_end = _scan_right(text, end, _HEX_AND_COLON)
    if (
        match_start == start or text[match_start - 1 : match_start].isalnum()
    ):  # The colon belongs to a preceding label
        match_start = end
    match_end = scan_end - (
        text.endswith(":", match_start, scan_end)
        and not text.endswith("::", match_start, scan_end)
    )
    halves = text[match_start:match_end].split("::")
    widths = [len(group) for half in halves if half for group in half.split(":")]
    is_complete = (
        len(widths) == 8
        if len(halves) == 1
        else len(halves) == 2 and 3 <= len(widths) <= 7
    )
    is_valid = (
        is_complete
        and min(widths) > 0
        and max(widths) == widths[0] == 4
        and not text[match_end : match_end + 1].isalnum()
    )
    return _result_if_valid(is_valid, "ipv6", match_start, match_end, scan_end)


def _parse_card(text: str, start: int, end: int, floor: int) -> _ParseResult:
    """Parse a Luhn-valid card number of 16 to 19 digits, optionally separated by single spaces or hyphens."""
    groups = list(_iter_group_spans(text, start, _DIGITS, (" ", "-")))
    match_end = groups[-1][1]
    if 16 <= match_end - start - len(groups) + 1 <= 19 and _passes_luhn(
        _extract_digits(text[start:match_end])
    ):
        return _ParseResult(match_end, (Finding("card", start, match_end),))
    return _ParseResult(match_end, tuple(_find_embedded_cards(text, groups)))


def _find_embedded_cards(text: str, groups: list[tuple[int, int]]) -> Iterator[Finding]:
    """Yield card numbers in standard layouts that are adjacent to other numbers, such as an expiry date."""
    lengths = [end - start for start, end in groups]
    prev_end = 0
    for group_idx, (start, _) in enumerate(groups):
        for layout in [16], [4, 4, 4, 4]:
            if (
                start >= prev_end
                and text[start] in "23456"
                and lengths[group_idx : group_idx + len(layout)] == layout
            ):
                end = groups[group_idx + len(layout) - 1][1]
                if _passes_luhn(_extract_digits(text[start:end])):
                    yield Finding("joined_card", start, prev_end := end)


def _find_phone_end(text: str, start: int, max_chars: int | None = None) -> int:
    return _scan_left(
        text,
        _scan_right(text, start, _PHONE_CHARS, max_chars),
        _PHONE_CHARS - _DIGITS,
        start,
    )


def _parse_phone(text: str, start: int, end: int, floor: int) -> _ParseResult:
    """Parse a plus sign and 8 to 15 digits. If more digits follow, report the leading groups that fit as ``joined_phone``."""
    match_end = _find_phone_end(text, start + 1)
    digit_offsets = [pos for pos in range(start, match_end) if text[pos] in _DIGITS]
    if len(digit_offsets) <= 15:
        return _result_if_valid(
            len(digit_offsets) >= 8, "phone", start, match_end, match_end
        )
    cutoff = _scan_left(text, digit_offsets[15], _DIGITS, start)
    leading_offsets = [pos for pos in digit_offsets[:15] if pos < cutoff]
    return _ParseResult(
        match_end,
        (
            (Finding("joined_phone", start, leading_offsets[-1] + 1),)
            if len(leading_offsets) >= 8
            else ()
        ),
    )


def _parse_local_phone(text: str, start: int, end: int, floor: int) -> _ParseResult:
    """Parse 7 to 15 digits following a phone keyword or URI scheme."""
    match_start = _find_value_start(text, start, end)
    match_end = _find_phone_end(text, match_start, 32)
    return _result_if_valid(
        7 <= len(_extract_digits(text[match_start:match_end])) <= 15,
        "local_phone",
        match_start,
        match_end,
        floor,
    )


def _parse_url_credentials(text: str, start: int, end: int, floor: int) -> _ParseResult:
    """Parse the username and optional password between a URL's scheme and its at-sign."""
    match_end = _scan_right(text, end, _USER_INFO_CHARS)
    return _result_if_valid(
        match_end > end and text.startswith("@", match_end),
        "login",
        end,
        match_end,
        floor,
    )


def _parse_iban(text: str, start: int, end: int, floor: int) -> _ParseResult:
    """Parse an IBAN of 15 to 34 characters, from any country, following its keyword."""
    return _parse_and_validate_iban(
        text, _find_value_start(text, start, end), range(15, 35), floor
    )


def _parse_bare_iban(text: str, start: int, end: int, floor: int) -> _ParseResult:
    """Parse an IBAN with no keyword. It must start at a word boundary and have the exact length for its country."""
    length = _IBAN_LENGTHS.get(text[start : start + 2])
    if length is None or text[start - 1 : start].isalnum():
        return _ParseResult(floor)
    return _parse_and_validate_iban(text, start, [length], floor)


def _parse_and_validate_iban(
    text: str, match_start: int, valid_lengths: Container[int], floor: int
) -> _ParseResult:
    """Parse a country code, two check digits and an account number, and validate the mod-97 checksum."""
    iban = ""
    for group_start, group_end in _iter_group_spans(
        text[match_start : match_start + 48], 0, _CAPITALS_AND_DIGITS, (" ",)
    ):
        iban += text[match_start + group_start : match_start + group_end]
        if len(iban) in valid_lengths and iban[:2].isalpha() and iban[2:4].isdigit():
            if (
                int(
                    "".join(
                        str(int(character, 36)) for character in iban[4:] + iban[:4]
                    )
                )
                % 97
                == 1
            ):
                return _ParseResult(
                    match_start + group_end,
                    (Finding("iban", match_start, match_start + group_end),),
                )
    return _ParseResult(floor)


def _parse_ssn(text: str, start: int, end: int, floor: int) -> _ParseResult:
    """Parse a nine-digit US Social Security number, rejecting ranges that are never issued."""
    match_start = _find_value_start(text, start, end)
    match_end = _scan_left(
        text, _scan_right(text, match_start, _DIGITS | {"-"}, 12), "-", match_start
    )
    ssn = text[match_start:match_end].replace("-", "")
    in_valid_range = (
        "001" <= ssn[:3] <= "899"
        and ssn[:3] != "666"
        and ssn[3:5] != "00"
        and ssn[5:] != "0000"
    )
    return _result_if_valid(
        len(ssn) == 9 and in_valid_range, "ssn", match_start, match_end, floor
    )


def _parse_account_number(text: str, start: int, end: int, floor: int) -> _ParseResult:
    """Parse an identifier with at least six digits following an account or ID keyword."""
    match_start = _find_value_start(text, start, end)
    match_end = _scan_left(
        text,
        _scan_right(text, match_start, _CAPITALS_AND_DIGITS | {"-"}, 64),
        "-",
        match_start,
    )
    return _result_if_valid(
        len(_extract_digits(text[match_start:match_end])) >= 6,
        "account",
        match_start,
        match_end,
        floor,
    )


def _parse_street_address(text: str, start: int, end: int, floor: int) -> _ParseResult:
    """Parse a house number, one to three capitalised or numbered words, and a capitalised street suffix."""
    if not text[start + 1].isupper() or text[end : end + 1].isalnum():
        return _ParseResult(floor)
    word_start = start + 1
    for word_idx, word in enumerate(
        reversed(text[max(floor, start - 80) : start].split(" ")[-4:])
    ):
        word_start -= len(word) + 1
        number_offset = len(word.rstrip(string.digits))
        if (
            word_idx
            and 0 < len(word) - number_offset <= 5
            and not word[number_offset - 1 : number_offset].isalnum()
        ):
            return _ParseResult(
                end, (Finding("address", word_start + number_offset, end),)
            )
        if not word.isalnum() or word[0].islower():
            break
    return _ParseResult(floor)


# Lowercase anchors that trigger each parser.
_ANCHORS = {
    _parse_email: ["@"],
    _parse_spelled_email: ["[at]", "(at)"],
    _parse_ipv4: [f".{digit}" for digit in string.digits],
    _parse_ipv6: [":"],
    _parse_card: list(string.digits),
    _parse_phone: [f"+{digit}" for digit in string.digits],
    _parse_local_phone: [
        "tel:",
        "tel.",
        "phone",
        "telephone",
        "phone number",
        "mobile",
        "fax",
    ],
    _parse_url_credentials: ["://"],
    _parse_iban: ["iban"],
    _parse_bare_iban: [
        country.lower() + digit for country in _IBAN_LENGTHS for digit in string.digits
    ],
    _parse_ssn: ["ssn", "social security number"],
    _parse_account_number: [
        "account number",
        "account no",
        "account #",
        "acct",
        "customer id",
        "passport number",
        "passport no",
    ],
    _parse_street_address: [f" {suffix}" for suffix in _STREET_SUFFIXES],
}
