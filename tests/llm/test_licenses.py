"""Tests for license detection. The text surrounding the notices is synthetic."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, generate_words
from tests.support import assert_same_rows
from tillhouse.llm.license_templates import LICENSE_TEMPLATES
from tillhouse.llm.licenses import TemplateIndex, align, scan_licenses

MIT = LICENSE_TEMPLATES["MIT"][-1].split()
CC_NOTICE_TEMPLATE = "This work is licensed under a Creative Commons {} License."
TEMPLATE_CASES = [
    (name, template)
    for name, templates in LICENSE_TEMPLATES.items()
    for template in templates
]


def scan(*texts: str) -> list[list[dict]]:
    return TemplateIndex(LICENSE_TEMPLATES, 0.6, 12).scan(pa.array(texts)).to_pylist()


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_full_width_banded_alignment_matches_smith_waterman_score(template, words):
    scores = [[0] * (len(words) + 1) for _ in range(len(template) + 1)]
    for i, template_word in enumerate(template):
        for j, word in enumerate(words):
            diagonal_score = scores[i][j] + (2 if word == template_word else -1)
            scores[i + 1][j + 1] = max(
                0, diagonal_score, scores[i][j + 1] - 1, scores[i + 1][j] - 1
            )
    assert align(template, words, -12, 12).score == max(map(max, scores))


@pytest.mark.parametrize(
    ("name", "wording"), TEMPLATE_CASES, ids=[name for name, _ in TEMPLATE_CASES]
)
def test_detects_correct_license_and_offsets_for_each_template(name, wording):
    padding = " ".join(generate_words(Random(name), 40)) + "\n"
    for text, start in ((wording, 0), (f"{padding}{wording}\n{padding}", len(padding))):
        end = start + len(wording.rstrip("./"))
        assert scan(text) == [
            [{"license": name, "coverage": 1.0, "start": start, "end": end}]
        ]


@pytest.mark.parametrize(
    ("text", "names"),
    [
        (
            CC_NOTICE_TEMPLATE.format("Attribution-NoDerivatives 4.0 International"),
            ["CC-BY-ND-4.0"],
        ),
        (
            CC_NOTICE_TEMPLATE.format(
                "Attribution-NonCommercial-ShareAlike 4.0 International"
            ),
            ["CC-BY-NC-SA-4.0"],
        ),
        (
            CC_NOTICE_TEMPLATE.format(
                "Attribution-NonCommercial-NoDerivs 3.0 Unported"
            ),
            ["CC-BY-NC-ND-3.0"],
        ),
        (
            "This work is licensed under the GNU Lesser General Public License, version 3.",
            ["LGPL-3.0"],
        ),
        ("// SPDX-License-Identifier: GPL-2.0-only\nint main;", ["GPL-2.0"]),
        (
            "# SPDX-License-Identifier: LGPL-2.1\n# SPDX-License-Identifier: MIT",
            ["LGPL-2.1", "MIT"],
        ),
        ("# SPDX-License-Identifier: Other-1.0", []),
        ("All the rights are not reserved.", []),
        ("Released under the XYZ, not the MIT License.", []),
    ],
)
def test_does_not_misclassify_short_notices(text, names):
    assert [notice["license"] for notice in scan(text)[0]] == names


@pytest.mark.parametrize(
    ("text", "found"),
    [
        (
            CC_NOTICE_TEMPLATE.format("Attribution 4.0 International").replace(
                "work", "article"
            ),
            [("CC-BY-4.0", 12 / 13)],
        ),
        (
            CC_NOTICE_TEMPLATE.format("Attribution-ShareAlike 3.0"),
            [("CC-BY-SA-3.0", 13 / 14)],
        ),
        (
            "This project is licensed under the GNU General Public License, version 3",
            [("GPL-3.0", 11 / 12)],
        ),
        ("Licensed under the Apache License 2.0", [("Apache-2.0", 7 / 8)]),
        ("Distributed under the MIT License.", [("MIT", 4 / 5)]),
        ("Licensed under the terms of the MIT License.", [("MIT", 1)]),
        (CC_NOTICE_TEMPLATE.format("Attribution 1.0 Generic"), []),
        (CC_NOTICE_TEMPLATE.format("Attribution-NoResale 4.0 International"), []),
        (
            "This project is not licensed under the GNU General Public License, version 3",
            [],
        ),
        (
            "This work is licensed under the Lesser GNU General Public License, version 2",
            [],
        ),
        ("Doves were released under the MIT dome.", []),
    ],
)
def test_matches_reworded_short_notice_when_license_name_is_intact(text, found):
    assert [
        (notice["license"], notice["coverage"]) for notice in scan(text)[0]
    ] == found


def test_reports_coverage_for_reworded_and_truncated_notices():
    comment = "\n # ".join(
        [*MIT[:20], "some", "more", "words", *MIT[20:50], *MIT[55:]]
    ).upper()
    (reworded,), (truncated,), below_threshold = scan(
        comment, " ".join(MIT[:65]), " ".join(MIT[:30])
    )
    assert reworded["license"] == truncated["license"] == "MIT"
    assert 0.9 < reworded["coverage"] < 1 and 0.65 < truncated["coverage"] < 0.8
    assert below_threshold == []


def test_finds_all_repeated_notices_without_crossing_text_boundaries():
    incomplete_texts = [
        "Released under the",
        "MIT License.",
        "Released under the XYZ License.",
    ]
    repeated_notices, *incomplete_results = scan(
        "All rights reserved. " * 50, *incomplete_texts
    )
    assert [notice["start"] for notice in repeated_notices] == list(
        range(0, 21 * 50, 21)
    )
    assert incomplete_results == [[], [], []]


def test_scans_full_text_of_every_row(spark):
    long_text = (
        "word " * 300_000 + "Released under the MIT License. All rights reserved."
    )
    docs = documents(
        spark,
        [
            (1, long_text),
            (1, long_text),
            (2, None),
            (3, ""),
            (None, "Licensed under CC BY 4.0"),
        ],
    )
    expected = [(1, ["All-Rights-Reserved", "MIT"])] * 2 + [
        (2, []),
        (3, []),
        (None, ["CC-BY-4.0"]),
    ]
    assert_same_rows(scan_licenses(docs).select("doc_id", "licenses"), expected)
    assert scan_licenses(docs.limit(0)).collect() == []
