"""Test PII detection against a Python regex reference. All names and numbers are synthetic test data."""

import hashlib
import ipaddress
import random
import re

import pytest

from haulhouse.llm.personal_data import (
    BASE_KINDS,
    PersonalDataScanner,
    redact_personal_data,
)
from haulhouse.llm.queries import personal_data_scan
from tests.llm.corpus import create_documents_df, load_sample_table
from tests.support import collect_dict, get_data_dir, records


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    weighted = [
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(match)))
    ]
    return (
        16 <= len(weighted) <= 19
        and sum(value - 9 * (value > 9) for value in weighted) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def by_pattern(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_parsers_match_regex_reference_on_fuzzed_text():
    rng = random.Random(3)
    scanner = PersonalDataScanner()
    seen_kinds = set()
    parts = [
        *"@..+- ()_aZ07İ٣\n\U0001f69a",
        "1.",
        "25.",
        "256",
        "0001",
        "4111 1111",
        "11111111",
        "x.org",
        "+31 6",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=25))
        expected = by_pattern(text)
        assert [
            finding for finding in scanner.scan(text) if finding.kind in BASE_KINDS
        ] == expected, text
        seen_kinds.update(kind for kind, *_ in expected)
    assert seen_kinds == set(BASE_KINDS)


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "mail jo.doe [at] example [dot] org now",
            [("spelled_email", "jo.doe [at] example [dot] org")],
        ),
        (
            "paid 4111 1111 1111 1111 12 2030 ok",
            [("joined_card", "4111 1111 1111 1111")],
        ),
        ("+1 (202) 555-0143 1234567", [("joined_phone", "+1 (202) 555-0143")]),
        ("Phone: (020) 555-0143.", [("local_phone", "(020) 555-0143")]),
        ("ftp://jo:hunter2@localhost/x", [("login", "jo:hunter2")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 BIC",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN: GB83 WEST 1234 5698 7654 32", []),
        (
            "pay to GB82 WEST 1234 5698 7654 32 TODAY",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("(NL91ABNA0417164300)", [("iban", "NL91ABNA0417164300")]),
        ("XNL91ABNA0417164300, NL92ABNA0417164300, NL91ABNA04171643001", []),
        ("ipv6:2001:db8::8a2e:7334: refused", [("ipv6", "2001:db8::8a2e:7334")]),
        ("https://[2001:db8:0:0:0:0:0:1]:443/", [("ipv6", "2001:db8:0:0:0:0:0:1")]),
        (
            "at 12:30:45 std::face::added x[2000::10] 2001:db8:::1 2001::db8::1 2001:db8::1x 00:1A:2B:3C:4D:5E",
            [],
        ),
        ("SSN 123-45-6789.", [("ssn", "123-45-6789")]),
        ("SSN 666-45-6789", []),
        ("Account No. AB-123456, due", [("account", "AB-123456")]),
        ("at\n12 Old Mill Road, Tarn", [("address", "12 Old Mill Road")]),
        ("12 trucks on the road, an automobile 1234567, Abbey Road", []),
    ],
)
def test_scanner_applies_context_cues_and_validation(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in PersonalDataScanner().scan(text)
    ] == expected


def test_detects_compressed_and_exploded_ipv6_addresses():
    rng = random.Random(4)
    scanner = PersonalDataScanner()
    for _ in range(2_000):
        groups = [f"{rng.getrandbits(rng.choice([0, 0, 4, 16])):x}" for _ in range(5)]
        address = ipaddress.IPv6Address(":".join(["2001", "db8", "1", *groups]))
        for formatted in address.compressed, address.exploded.upper():
            assert scanner.scan(f"from {formatted}.") == [
                ("ipv6", 5, 5 + len(formatted))
            ]


def test_scans_adversarial_input_in_linear_time():
    for fragment in (
        "a",
        "1",
        "1.",
        "@a",
        "+1",
        "ACCT-",
        "://",
        "IBAN ",
        " road",
        ":",
        "a:",
        "DE1 ",
    ):
        assert len(PersonalDataScanner().scan(fragment * 50_000 + "@")) <= 12_500


def test_redaction_merges_overlapping_spans_and_preserves_clean_text(spark):
    texts = [
        "é a@10.0.0.1 or +31 20 555 0100, 10.0.0.2 4111111111111111.",
        "version 1.2.3",
        "",
        None,
    ]
    expected = ["é [EMAIL] or [PHONE], [IP] [CARD].", *texts[1:]]
    assert collect_dict(
        redact_personal_data(create_documents_df(spark, texts)), "doc_id", "text"
    ) == dict(enumerate(expected))


def test_sample_document_digests_match_regex_reference(spark):
    rows_by_id = {
        row["doc_id"]: row
        for row in records(personal_data_scan(spark, get_data_dir("sf0.01")))
    }
    for document in load_sample_table("documents"):
        expected, row = by_pattern(document["text"]), rows_by_id[document["doc_id"]]
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["spans"].startswith(serialized_spans)
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected)
            for kind in BASE_KINDS
        )
