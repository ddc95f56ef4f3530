"""Test detection of license notices injected into synthetic text."""

import textwrap

import pytest

from haulhouse.llm.license_texts import TEMPLATES, LicenseTemplate
from haulhouse.llm.licenses import LicenseScanner
from haulhouse.llm.queries import license_scan
from tests.llm.corpus import generate_text, load_sample_table
from tests.support import collect_dict, get_data_dir

SCANNER = LicenseScanner()
MIT = TEMPLATES[0].text

# The copyright holder is fictional.
GPL_HEADER = (
    "Copyright Tarn. All rights reserved. This program is free software; you can redistribute it and/or modify it "
    "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
    "version 2 of the License, or (at your option) any later version."
)


def detect_licenses(text: str) -> list[str]:
    return [notice.license for notice in SCANNER.scan(text)]


def test_each_template_matches_only_its_own_license():
    for template in TEMPLATES:
        notice = (
            f"Released {template.text}"
            if template.text.startswith("under")
            else template.text
        )
        comment = textwrap.indent(textwrap.fill(notice, 60), " * ")
        matches = SCANNER.scan(
            f"{generate_text(200, 1)}\n{comment}\n{generate_text(200, 2)}"
        )
        assert [(match.license, match.differences) for match in matches] == [
            (template.license, [])
        ], template


def test_reports_word_level_differences():
    text = "\U0001f69a " + MIT.replace("THE AUTHORS OR", "TARN FREIGHT OR").replace(
        "merge, ", ""
    )
    (notice,) = SCANNER.scan(text)
    assert notice.differences == [("merge", ""), ("the authors", "tarn freight")]
    assert (notice.license, notice.start, notice.end) == ("MIT", 2, len(text) - 1)
    assert 0.95 < notice.similarity < 1 and notice.saved_bytes > 300


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 1.1.",
        "Released under the XYZ License.",
        "This is not licensed under the MIT License.",
        "The driving licence is under the seat, with the warranty.",
        MIT.replace("is hereby granted", "is not granted"),
        "",
    ],
)
def test_rejects_near_misses(text):
    assert detect_licenses(text) == []


def test_detects_license_grant_without_warranty_disclaimer():
    assert detect_licenses(GPL_HEADER) == ["LicenseRef-AllRightsReserved", "GPL-2.0"]
    assert detect_licenses(GPL_HEADER.replace("version 2", "version 1")) == [
        "LicenseRef-AllRightsReserved"
    ]
    assert detect_licenses(MIT.partition("THE SOFTWARE")[0]) == ["MIT"]


def test_near_misses_with_better_compression_do_not_mask_valid_notice():
    near_miss_templates = [
        LicenseTemplate("Other", GPL_HEADER.replace("version 2", f"version {version}"))
        for version in range(3, 40)
    ]
    scanner = LicenseScanner(
        [*near_miss_templates, LicenseTemplate("Reserved", "All rights reserved")]
    )
    assert [notice.license for notice in scanner.scan(GPL_HEADER)] == ["Reserved"]


def test_grant_with_extra_clause_does_not_match_shorter_license():
    grant = next(
        template.text for template in TEMPLATES if template.license == "BSD-2-Clause"
    ).partition("THIS SOFTWARE")[0]
    clause = "The name of the author may not be used to endorse products without prior written permission."
    assert (detect_licenses(grant), detect_licenses(grant + clause)) == (
        ["BSD-2-Clause"],
        [],
    )


def test_detects_each_consecutive_notice_exactly_once():
    notice_block = f"Copyright Tarn. All rights reserved. {MIT} Docs licenced under CC BY-SA 4.0.\n"
    assert (
        detect_licenses(notice_block * 12)
        == ["LicenseRef-AllRightsReserved", "MIT", "CC-BY-SA-4.0"] * 12
    )


def test_detects_licenses_in_sample_documents(spark):
    notice_by_license = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        "LicenseRef-AllRightsReserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    expected = {
        row["doc_id"]: ",".join(
            license_id
            for license_id, notice in notice_by_license.items()
            if notice in row["text"]
        )
        for row in load_sample_table("documents")
    }
    assert (
        collect_dict(license_scan(spark, get_data_dir("sf0.01")), "doc_id", "licenses")
        == expected
    )
