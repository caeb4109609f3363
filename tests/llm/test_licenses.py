"""Test license detection with notices inserted at every offset relative to the scan windows."""

import random
import re

import pytest

from leadloom.llm.licenses import TEMPLATES, compute_num_bands, find_license_notices
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    join_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def test_detects_every_template_at_any_offset_without_false_positives(spark):
    cases = [
        (name, notice, offset) for name, notice in TEMPLATES for offset in range(13)
    ]
    texts = [
        join_words(generate_words(i, pos), [notice], generate_words(-i, 9 * (i % 3)))
        for i, (_, notice, pos) in enumerate(cases)
    ]
    matches = collect_sorted_rows(
        find_license_notices(documents(spark, texts)),
        "doc_id",
        "license",
        "containment",
        "start_word",
    )
    assert matches == [
        (i, name, 1.0, offset) for i, (name, _, offset) in enumerate(cases)
    ]


def test_containment_is_exact_and_limited_to_one_passage(spark):
    terms = [f"term{i}" for i in range(32)]
    edited = [
        ["other" if pos in edit_positions else word for pos, word in enumerate(terms)]
        for edit_positions in ([9, 20], [5, 15, 25])
    ]
    texts = [
        join_words(generate_words(1, 50_000)) + "\n * " + ",\n * ".join(terms).upper(),
        *(
            join_words(generate_words(2, 7), words, generate_words(3, 30))
            for words in edited
        ),
        join_words(terms[:16], generate_words(4, 100), terms[14:]),
    ]
    assert collect_sorted_rows(
        find_license_notices(documents(spark, texts), [("own", join_words(terms))])
    ) == [
        (0, "own", 1.0, 50_000, 50_032),
        (1, "own", 24 / 30, 7, 39),
    ]


def test_selects_best_match_per_header_and_allows_multiple_licenses(spark):
    def make_header(variant, version):
        return (
            f"# you can redistribute it and/or modify it under the terms of the GNU {variant}\n# Public License as"
            f" published by the Free Software Foundation; either version {version}\n# of the License, or any later one."
        )

    texts = [
        make_header("General", 2),
        make_header("General", 3),
        make_header("Lesser General", 3),
        make_header("Affero General", 3),
        join_words(
            [make_header("General", 2)],
            generate_words(1, 40),
            [make_header("General", 3)],
        ),
        "// SPDX-License-Identifier: BSD-3-Clause\n// SPDX-License-Identifier: GPL-2.0-only",
        join_words(
            [make_header("General", 2)],
            generate_words(1, 80),
            [make_header("General", 3).replace("Software", "Sofware")],
        ),
    ]
    assert collect_sorted_rows(
        find_license_notices(documents(spark, texts)), "doc_id", "license"
    ) == [
        (0, "GPL-2.0"),
        (1, "GPL-3.0"),
        (2, "LGPL"),
        (3, "AGPL-3.0"),
        (4, "GPL-2.0"),
        (4, "GPL-3.0"),
        (5, "BSD"),
        (5, "GPL-2.0"),
        (6, "GPL-2.0"),
        (6, "GPL-3.0"),
    ]


def test_detects_common_notice_formats(spark):
    notices = {
        "      Apache License\n  Version 2.0, January 2004\n": "Apache-2.0",
        "Text is available under CC BY-SA 3.0 unless noted": "CC-BY-SA-3.0",
        "a Creative Commons Attribution-ShareAlike 3.0 Unported License": "CC-BY-SA-3.0",
        "Author: nobody\nLicense: MIT\n": "MIT",
        "Licensed under GPLv3": "GPL-3.0",
        "# SPDX-License-Identifier: EPL-2.0": "EPL-2.0",
    }
    matches_df = find_license_notices(
        documents(spark, [*notices, "they license MIT patents"])
    )
    assert collect_sorted_rows(matches_df, "doc_id", "license") == list(
        enumerate(notices.values())
    )


def get_shingles(text):
    words = re.findall(r"[^\W_]+|(?<=license):", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_edited_notices_match_brute_force(spark):
    rng, texts, expected = random.Random(2), [], []
    template_shingles = [(name, get_shingles(notice)) for name, notice in TEMPLATES]
    for doc_id in range(600):
        words = rng.choice(
            [notice for _, notice in TEMPLATES if len(notice) > 45 * (doc_id % 3 > 0)]
        ).split()
        words[rng.randrange(len(words))] = "edited"
        texts.append(
            join_words(
                generate_words(doc_id, rng.randrange(30)),
                words,
                generate_words(-doc_id, 20),
            )
        )
        doc_shingles = get_shingles(texts[-1])
        scores = [
            (len(shingles & doc_shingles) / len(shingles), name)
            for name, shingles in template_shingles
        ]
        expected += sorted(
            {
                (doc_id, name, score)
                for score, name in scores
                if score >= max(0.8, max(scores)[0])
            }
        )
    assert (
        collect_sorted_rows(
            find_license_notices(documents(spark, texts)),
            "doc_id",
            "license",
            "containment",
        )
        == expected
    )
    assert len(expected) > 100


def test_num_bands_meets_target_recall_for_one_shingle_in_twelve():
    num_bands = compute_num_bands(1, 0.8, 0.999)
    assert (11 / 12) ** num_bands <= 0.001 < (11 / 12) ** (num_bands - 1)


def test_handles_edge_case_rows(spark):
    notice = "All rights reserved. All rights reserved."
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, notice, notice, notice],
        [*range(len(EDGE_CASE_TEXTS)), 77, 77, None],
    )
    assert collect_sorted_rows(
        find_license_notices(
            with_conflicting_columns(docs_df, "words", "license", "start")
        )
    ) == [
        (None, "all-rights-reserved", 1.0, 0, 3),
        (77, "all-rights-reserved", 1.0, 0, 3),
    ]
    assert find_license_notices(documents(spark, [])).isEmpty()


def test_rejects_template_shorter_than_shingle_size(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        find_license_notices(documents(spark, []), [("short", "MIT License")])
