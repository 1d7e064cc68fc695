import re

import pytest

from linkrank.llm import queries
from linkrank.llm.license_templates import (
    BSD_CONDITIONS,
    BSD_DISCLAIMER,
    BSD_ENDORSEMENT,
    MIT_GRANT,
    TEMPLATES,
)
from linkrank.llm.licenses import LICENSE_KEYWORD_PATTERN, LicenseScanner, scan_licenses
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    read_sample_column,
)

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(TEMPLATES, LICENSE_KEYWORD_PATTERN, 0.15)


def names(scanner, text: str) -> list[str]:
    return [match.license for match in scanner.scan(text)]


def test_detects_licenses_in_sample_corpus(spark, data_dir):
    sample_dir = data_dir / "sf0.1"
    expected = {
        doc_id: sorted(name for notice, name in NOTICES.items() if notice in text)
        for doc_id, text in read_sample_column(sample_dir).items()
    }
    assert (
        collect_by_id(queries.license_scan(spark, str(sample_dir)), "licenses")
        == expected
    )


def test_detects_every_template_standalone_and_embedded(scanner):
    for name, template_text in TEMPLATES:
        assert names(scanner, template_text) == [name], template_text
        assert names(
            scanner,
            f"{generate_text(name)}\n{template_text.upper()}\n{generate_text(template_text)}",
        ) == [name], template_text


@pytest.mark.parametrize("notice", NOTICES)
def test_detects_short_notice_regardless_of_surrounding_text(scanner, data_dir, notice):
    texts = read_sample_column(data_dir / "sf0.1")
    texts_without_license = {
        doc_id: text.partition("\n")
        for doc_id, text in texts.items()
        if doc_id < 1000 and not re.search(LICENSE_KEYWORD_PATTERN, text)
    }
    actual = {
        doc_id: names(scanner, f"{first_line}\n{notice}\n{rest}")
        for doc_id, (first_line, _, rest) in texts_without_license.items()
    }
    assert texts_without_license and actual == dict.fromkeys(
        texts_without_license, [NOTICES[notice]]
    )


def test_matches_template_with_no_compression_gain():
    scanner = LicenseScanner(TEMPLATES, LICENSE_KEYWORD_PATTERN, 0.15)
    for template in scanner._templates:
        template.compressor = scanner._plain
    assert names(scanner, "\n".join(NOTICES)) == list(NOTICES.values())


def test_compression_gain_ranks_matching_template_first(scanner):
    compression_gain, template = scanner.rank(
        f"{generate_text(1)} {MIT_GRANT.lower().replace(',', '')}".split()
    )[0]
    assert template.name == "MIT" and compression_gain > 0.3


@pytest.mark.parametrize(
    "text, expected",
    [
        ("distributed under the terms of the MIT licence", ["MIT"]),
        ("under the GNU General Public License v2.0", ["GPL-2.0"]),
        ("under the GNU Lesser General Public License, version 3", ["LGPL-3.0"]),
        ("under the GNU General Public License, version 4", []),
        ("Licensed under CC BY-NC 3.0", ["CC-BY-NC-3.0"]),
        ("Licensed under CC BY-NC 7.0", []),
        (
            "under a Creative Commons Attribution-ShareAlike 4.0 International License.",
            ["CC-BY-SA-4.0"],
        ),
        ("Free software, released under the GPLv3.", ["GPL-3.0"]),
        ("This is not released under the MIT License.", []),
        ("It is not new. All rights reserved.", ["LicenseRef-All-Rights-Reserved"]),
        (
            "She lost her driving license, and all her rights were reserved for later.",
            [],
        ),
        ("\n".join(NOTICES), list(NOTICES.values())),
    ],
)
def test_disambiguates_similar_templates(scanner, text, expected):
    assert names(scanner, text) == expected


def test_reports_word_diff_and_match_offsets(scanner):
    # The company is made up for this test.
    conditions = BSD_CONDITIONS.replace(
        "\nRedistributions of", "\n1. Redistributions of"
    )
    text = (
        "Intro."
        + conditions
        + BSD_ENDORSEMENT.replace("the copyright holder", "Example Corp")
        + BSD_DISCLAIMER
    )
    (match,) = scanner.scan(text)
    assert (match.license, match.extra) == ("BSD-3-Clause", ["example", "corp"])
    assert match.missing == ["the", "copyright", "holder"]
    assert (match.start, match.stop) == (text.index("Redistribution"), text.rindex("."))


def test_handles_null_empty_and_very_long_texts(spark):
    texts = [
        None,
        "",
        f"{generate_text(1, 200_000)} {MIT_GRANT}",
        "All rights reserved. " * 2000,
    ]
    actual = collect_by_id(
        scan_licenses(documents(spark, texts)).selectExpr("*", "size(matches) AS n"),
        "licenses",
        "n",
    )
    assert actual == {
        0: ([], 0),
        1: ([], 0),
        2: (["MIT"], 1),
        3: (["LicenseRef-All-Rights-Reserved"], 2000),
    }


def test_rejects_template_without_license_keyword(spark):
    with pytest.raises(ValueError, match="Mine"):
        scan_licenses(documents(spark, []), templates=[("Mine", "do as you please")])
