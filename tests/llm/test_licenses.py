import textwrap

import pytest

from tablewarden.llm.license_texts import TEMPLATES, LicenseTemplate
from tablewarden.llm.licenses import MIN_SIMILARITY, LicenseScanner, scan_licenses
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import to_multiset

SCANNER = LicenseScanner(TEMPLATES, MIN_SIMILARITY)
LICENSE_TEXTS = {
    (template.license, template.form): template.text for template in TEMPLATES
}


def detect_licenses(text):
    return [finding.license for finding in SCANNER.scan(text)]


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda t: f"{t.license}-{t.form}")
def test_distinguishes_each_template_from_similar_licenses(template):
    comment = textwrap.indent(textwrap.fill(template.text, 60), " * ")
    for padding_words in (0, 3, 400):
        text = f"{generate_text(1, padding_words)}\n{comment}\n{generate_text(2, padding_words)}"
        (finding,) = SCANNER.scan(text)
        assert finding[:2] == template[:2] and finding[-3:] == (1.0, [], [])
        assert text[finding.start : finding.end] == comment.strip(" *./")


def test_reports_missing_and_added_words():
    # The added sentence is synthetic.
    modified_text = LICENSE_TEXTS["MIT", "text"].replace("sublicense, ", "")
    (finding,) = SCANNER.scan(
        modified_text.replace("\nTHE SOFTWARE", " Never on Sundays. THE SOFTWARE")
    )
    assert (
        finding.license == "MIT" and finding.rank == 1 and 0.9 < finding.similarity < 1
    )
    assert (finding.missing, finding.added) == (["sublicense"], ["never on sundays"])


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Released under the MIT License.", ["MIT"]),
        ("Photo licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("She studied at MIT and lost her license under the sofa.", []),
        ("All seats are reserved, and rights of way apply.", []),
    ],
)
def test_notice_matches_only_with_required_terms(text, expected):
    assert detect_licenses(text) == expected


def test_detects_each_license_occurrence_once_in_long_file():
    template_keys = [
        ("BSD-3-Clause", "text"),
        ("MIT", "text"),
        ("BSD-2-Clause", "text"),
        ("ISC", "tag"),
    ]
    template_keys *= 6
    assert detect_licenses(
        "\n\n".join(LICENSE_TEXTS[key] for key in template_keys)
    ) == [name for name, _ in template_keys]


def test_scan_returns_only_licensed_documents(spark):
    tag = "SPDX-License-Identifier: MPL-2.0"
    licensed_rows = [
        (90, f"{generate_text(1, 200_000)} {tag}"),
        (None, tag),
        (None, tag),
    ]
    findings_df = scan_licenses(
        documents(spark, [*make_edge_case_rows(), *licensed_rows])
    )
    expected = [(doc_id, "MPL-2.0", len(text)) for doc_id, text in licensed_rows]
    assert to_multiset(findings_df.select("doc_id", "license", "end")) == to_multiset(
        expected
    )


def test_detects_notices_without_legal_keywords(spark):
    # The notices are synthetic.
    notices = [
        ("Released under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        (
            "Available under the Creative Commons Attribution-ShareAlike 4.0",
            "CC-BY-SA-4.0",
        ),
        ("Shared under the\n * cc0_1.0", "CC0-1.0"),
        (
            LICENSE_TEXTS["Unlicense", "text"].replace("distribute", "share"),
            "Unlicense",
        ),
    ]
    notices += [
        (f"{generate_text(1, 400)} {text} {generate_text(2, 400)}", name)
        for text, name in notices
    ]
    texts = [
        *(text for text, _ in notices),
        "Send me a cc by noon, mit Dank.",
        "CC BY 4.0",
    ]
    findings_df = scan_licenses(documents(spark, enumerate(texts))).select(
        "doc_id", "license"
    )
    assert to_multiset(findings_df) == to_multiset(
        enumerate(name for _, name in notices)
    )


def test_rejects_template_without_prefilter_keywords(spark):
    with pytest.raises(ValueError, match="cues"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("Own", "text", "Do as you please")]
        )
