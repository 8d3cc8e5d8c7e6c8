"""Test license detection against a brute-force comparison of all passages and templates."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from farelake.llm import queries
from farelake.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LicenseTemplate,
    read_templates,
)
from farelake.llm.licenses import scan_licenses
from tests.compare import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    collect_sorted,
    random_text,
)


def bigrams(text):
    normalized = text.lower().replace("licence", "license").replace("https:", "http:")
    return list(pairwise(re.findall(r"[^\W_]+", normalized)))


TEMPLATE_BIGRAMS = [
    (template.license, bigrams(template.text)) for template in TEMPLATES
]

ASF_HEADER = """
Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.
See the NOTICE file distributed with this work for additional information regarding copyright
ownership. The ASF licenses this file to you under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License. You may obtain a copy of the
License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""


def get_license_text(license_id):
    return next(
        template.text for template in TEMPLATES if template.license == license_id
    )


def match(passage, license_id, template_bigrams):
    passage_set = set(passage)
    template_set = set(template_bigrams)
    return (
        -2 * len(passage_set & template_set) / (len(passage_set) + len(template_set)),
        -len(template_set),
        license_id,
    )


def score_sliding_windows(doc_bigrams, license_id, template):
    """Score a template's bigrams against the sliding window at each position."""
    return [
        match(doc_bigrams[i : i + len(template)], license_id, template)
        for i in range(len(doc_bigrams))
    ]


def select_best_windows(doc_bigrams, min_dice):
    """Return each template's locally best matches, except those mostly covered by a better match."""
    peaks = []
    for license_id, template in TEMPLATE_BIGRAMS:
        matches, radius = (
            score_sliding_windows(doc_bigrams, license_id, template),
            len(template) // 2,
        )
        for start in (i for i, (cost, _, _) in enumerate(matches) if -cost >= min_dice):
            neighbors = range(len(doc_bigrams))[
                max(start - radius, 0) : start + radius + 1
            ]
            if start == min(neighbors, key=matches.__getitem__):
                positions = range(len(doc_bigrams))[start : start + len(template)]
                peaks.append(
                    (
                        matches[start],
                        {pos for pos in positions if doc_bigrams[pos] in template},
                    )
                )
    return [
        candidate
        for candidate, hits in peaks
        if not any(
            other < candidate and 2 * len(hits & other_hits) > len(hits)
            for other, other_hits in peaks
        )
    ]


def match_licenses_unpruned(text, min_dice=0.8):
    """Return each license that is the best match for some passage, with its highest Dice score."""
    text = text or ""
    passages = map(
        bigrams, [*re.split(r"[.!?]\s", text), *re.split(r"[\r\n]", text), text]
    )
    match_groups = [
        [match(passage, *template) for template in TEMPLATE_BIGRAMS]
        for passage in passages
    ]
    match_groups += [
        [window_match] for window_match in select_best_windows(bigrams(text), min_dice)
    ]
    best_scores = {}
    for cost, _, license_id in sorted(
        min(matches) for matches in match_groups if matches
    ):
        if -cost >= min_dice:
            best_scores.setdefault(license_id, -cost)
    return [
        {"license": license_id, "dice": pytest.approx(dice)}
        for license_id, dice in best_scores.items()
    ]


@pytest.mark.parametrize("min_dice", [0.8, 0.6])
def test_size_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(4)

    def perturb(text):
        words = (
            rng.choices([word, "", f"{word} x"], [20, 1, 1])[0] for word in text.split()
        )
        return " ".join(words)

    def make_mixed_text():
        parts = [
            random_text(1, 9),
            *(perturb(template.text) for template in rng.sample(TEMPLATES, 2)),
        ]
        return rng.choice([" ", ". ", "\n"]).join(rng.sample(parts, rng.randint(1, 3)))

    texts = EDGE_CASE_TEXTS + [make_mixed_text() for _ in range(120)]
    for row in collect_sorted(
        scan_licenses(documents(spark, texts), min_dice=min_dice)
    ):
        assert row["licenses"] == match_licenses_unpruned(row["text"], min_dice), row[
            "text"
        ]


def test_detects_every_template_when_rewrapped_inside_other_text(spark):
    def embed_as_comment(text):
        wrapped = textwrap.fill(
            text.replace("License", "LICENCE"), 50, break_long_words=False
        )
        return f"{random_text(1, 300)}\n{textwrap.indent(wrapped, ' * ')}\n{random_text(2, 300)}"

    scanned_df = scan_licenses(
        documents(spark, [embed_as_comment(t.text) for t in TEMPLATES])
    )
    actual = [(row["license"], row["dice"]) for row in collect_sorted(scanned_df)]
    assert actual == [(template.license, 1) for template in TEMPLATES]


def test_detects_license_with_modified_opening_inside_long_text(spark):
    library_notice = get_license_text("GPL-2.0").replace("program", "library")
    # The program name and the modified MIT opening are synthetic.
    headers = {
        "Apache-2.0": ASF_HEADER,
        "GPL-2.0": re.sub("[Tt]his program", "Foobar", get_license_text("GPL-2.0")),
        "GPL-3.0": re.sub("[Tt]his program", "Foobar", get_license_text("GPL-3.0")),
        "LGPL-2.0": library_notice.replace("General", "Library General"),
        "LGPL-2.1": library_notice.replace("General", "Lesser General").replace(
            "2 of", "2.1 of"
        ),
        "MIT": get_license_text("MIT").replace(
            "Permission is hereby granted", "We give permission"
        ),
    }
    texts = [
        f"{random_text(1, 300)} {header} {random_text(2, 300)}"
        for header in headers.values()
    ]
    for license_id, row in zip(
        headers, collect_sorted(scan_licenses(documents(spark, texts)))
    ):
        cost, _, _ = min(
            min(score_sliding_windows(bigrams(row["text"]), *template))
            for template in TEMPLATE_BIGRAMS
        )
        assert row["licenses"] == [
            {"license": license_id, "dice": pytest.approx(-cost)}
        ]
        assert row["dice"] > 0.9


def test_detects_adjacent_licenses_without_matching_similar_variants(spark):
    notice = "distributed under the GNU General Public License, version 2"
    expected = {
        f"{get_license_text('GPL-3.0')} {notice}": ["GPL-3.0", "GPL-2.0"],
        get_license_text("BSD-3-Clause")
        + get_license_text("BSD-2-Clause"): ["BSD-3-Clause", "BSD-2-Clause"],
        get_license_text("LGPL-3.0") * 3: ["LGPL-3.0"],
    }
    texts = [f"{random_text(1, 100)} {text} {random_text(2, 100)}" for text in expected]
    rows = collect_sorted(scan_licenses(documents(spark, texts)))
    assert [[entry["license"] for entry in row["licenses"]] for row in rows] == [
        *expected.values()
    ]


def test_assigns_license_only_to_documents_with_a_notice(spark, source_dir):
    notice_query = "SELECT doc_id, text FROM documents WHERE regexp_matches(text, 'icense|rights res')"
    texts = values(run_corpus_sql(notice_query, source_dir))
    expected = {
        doc_id: match_licenses_unpruned(text)[0]["license"] for doc_id, text in texts
    }
    licensed_df = queries.document_licenses(spark, source_dir).filter(
        "license IS NOT NULL"
    )
    assert expected and dict(values(licensed_df, "doc_id", "license")) == expected


def test_detects_notice_at_end_of_long_text(spark):
    scanned_df = scan_licenses(
        documents(spark, [f"{random_text(1, 200_000)} all rights reserved"])
    )
    assert values(scanned_df, "license") == [("LicenseRef-All-Rights-Reserved",)]


def test_license_grant_takes_precedence_over_all_rights_reserved(spark):
    bsd_text = next(
        template.text for template in TEMPLATES if template.license == "BSD-3-Clause"
    )
    # The copyright holder is fictional.
    text = "(c) 2020 Acme. All rights reserved." + bsd_text.replace(
        "the copyright holder", "Acme"
    )
    (row,) = collect_sorted(scan_licenses(documents(spark, [text])))
    assert [entry["license"] for entry in row["licenses"]] == [
        ALL_RIGHTS_RESERVED,
        "BSD-3-Clause",
    ]
    assert (row["license"], row["dice"]) == ("BSD-3-Clause", row["licenses"][1]["dice"])


def test_spdx_tags_and_titles_distinguish_versions(spark):
    expected = {
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint main;": "GPL-2.0",
        "# SPDX-License-Identifier: LGPL-2.1-only": "LGPL-2.1",
        "<!-- SPDX-License-Identifier: CC-BY-NC-4.0 -->": "CC-BY-NC-4.0",
        "SPDX-License-Identifier: BSD-4-Clause": None,
        "  GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n": "LGPL-3.0",
    }
    scanned_df = scan_licenses(documents(spark, list(expected)))
    assert dict(values(scanned_df, "text", "license")) == expected


def test_full_text_templates_from_directory_match_without_titles(spark, tmp_path):
    # Two versions of a long synthetic license that share most of their wording.
    v1_text, v2_text = (
        f"{random_text(1, 2700)}\n\n{random_text(seed, 300)}" for seed in (2, 3)
    )
    (tmp_path / "Long-1.0.txt").write_text(f"Long License, version 1\n{v1_text}")
    (tmp_path / "Long-2.0").write_text(f"Long License, version 2\n{v2_text}")
    corpus_df = documents(
        spark, [v1_text, f"{v2_text} {random_text(4, 200)}", random_text(1, 1000)]
    )
    scanned_df = scan_licenses(corpus_df, TEMPLATES + read_templates(str(tmp_path)))
    assert values(scanned_df, "doc_id", "license") == [
        (0, "Long-1.0"),
        (1, "Long-2.0"),
        (2, None),
    ]


def test_breaks_ties_by_name_and_ignores_templates_without_bigrams(spark):
    corpus_df = documents(spark, ["free to use", "free"])
    templates = [
        LicenseTemplate("B", "Free to use"),
        LicenseTemplate("A", "free, to use"),
        LicenseTemplate("C", "free"),
    ]
    assert values(scan_licenses(corpus_df, templates), "doc_id", "license") == [
        (0, "A"),
        (1, None),
    ]
    assert values(scan_licenses(corpus_df, []), "license") == [(None,), (None,)]
