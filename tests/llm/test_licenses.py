import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from comptoir.llm.license_templates import LicenseTemplate, default_templates
from comptoir.llm.licenses import TemplateMatcher, scan_licenses
from tests.helpers import collect_multiset, collect_by_key, create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    normalize_rows,
    generate_text,
    read_sample_rows,
)

TEMPLATES = default_templates()
LONGEST_TEMPLATE_BY_LICENSE = {
    template.license: template.text
    for template in sorted(TEMPLATES, key=lambda template: len(template.text))
}


def match_templates(texts, templates=TEMPLATES, threshold=0.7):
    return [
        column.to_pylist()
        for column in TemplateMatcher(templates).match(pa.array(texts), threshold)
    ]


def test_sparse_cosine_similarity_matches_reference():
    templates = [
        LicenseTemplate("A", "use it freely use it well"),
        LicenseTemplate("A", "take it"),
        LicenseTemplate("B", "never use it"),
    ]

    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def compute_tfidf(text):
        licenses_by_term = {
            term: {t.license for t in templates if term in count_terms(t.text)}
            for term in count_terms(text)
        }
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(3 / (1 + len(licenses_by_term[t]))))
            for t, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(left, right):
        return sum(
            weight * compute_tfidf(right).get(term, 0)
            for term, weight in compute_tfidf(left).items()
        )

    texts = ["use it well", "never never use it today", "take it freely"]
    expected = [
        max((cosine_similarity(text, t.text), t.license) for t in templates)
        for text in texts
    ]
    assert match_templates(texts, templates, 0.1) == [
        [name for _, name in expected],
        pytest.approx([score for score, _ in expected]),
    ]


def test_detects_every_license_in_rewrapped_comment_mid_file():
    # The copyright holder is fictional.
    comments = [
        textwrap.indent(textwrap.fill(text, 60), "# ")
        for text in LONGEST_TEMPLATE_BY_LICENSE.values()
    ]
    files = [
        f"{generate_text(1, 5000)}\n# Copyright 2020 Frobnitz Ltd\n#\n{comment}\nimport sys\n"
        for comment in comments
    ]
    assert match_templates(files)[0] == list(LONGEST_TEMPLATE_BY_LICENSE)


def test_detects_license_from_two_line_title():
    files = [
        "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007",
        "Apache License\nVersion 2.0, January 2004",
    ]
    assert match_templates(files)[0] == ["LGPL-3.0", "Apache-2.0"]


def test_title_takes_precedence_over_cited_or_bundled_licenses():
    titles = {
        "MPL-2.0": "Mozilla Public License Version 2.0\n==========",
        "GPL-3.0": "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007",
        "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999",
        "Apache-2.0": "Apache License\nVersion 2.0, January 2004",
    }
    body_sections = [
        generate_text(1, 200),
        LONGEST_TEMPLATE_BY_LICENSE["GPL-2.0"],
        generate_text(2, 50),
        LONGEST_TEMPLATE_BY_LICENSE["BSD-3-Clause"],
    ]
    assert match_templates(
        ["\n".join([title, *body_sections]) for title in titles.values()]
    )[0] == list(titles)


def test_later_license_takes_precedence_over_all_rights_reserved():
    assert match_templates(
        [f"All rights reserved.\n{generate_text(1, 30)}\nMIT License"]
    )[0] == ["MIT"]


def test_distinguishes_creative_commons_conditions_and_versions():
    variants = [
        "BY 4.0",
        "BY 3.0",
        "BY-ND 4.0",
        "BY-SA 4.0",
        "BY-NC-SA 4.0",
        "BY-NC-ND 3.0",
    ]
    detected_licenses = match_templates(
        [f"Licensed under CC {variant}." for variant in variants]
    )[0]
    assert detected_licenses == [
        f"CC-{variant.replace(' ', '-')}" for variant in variants
    ]


def test_detected_licenses_match_notices_in_sample(extracts):
    notices = {
        "MIT L": "MIT",
        "Apache L": "Apache-2.0",
        "GNU G": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
    }
    notices["All rights"] = "LicenseRef-All-Rights-Reserved"
    texts = [text for _, text in read_sample_rows(extracts)]
    expected = [
        (notice_match := re.search("|".join(notices), text))
        and notices[notice_match[0]]
        for text in texts
    ]
    assert any(expected) and match_templates(texts)[0] == expected


def test_files_inherit_from_nearest_directory_with_license_file(spark):
    license_reference = "// All rights reserved.\n// Use of this source code is governed by a BSD-style\n// license that can be"
    cases = {
        "a/LICENSE": (LONGEST_TEMPLATE_BY_LICENSE["MIT"], ("MIT", "own", "a/LICENSE")),
        "a/main.py": ("pass", ("MIT", "inherited", "a/LICENSE")),
        "/a/./x//y/deep.py": (None, ("MIT", "inherited", "a/LICENSE")),
        "a/x/own.c": (
            "// SPDX-License-Identifier: GPL-2.0",
            ("GPL-2.0", "own", "a/x/own.c"),
        ),
        "a/x/license.py": ("", ("MIT", "inherited", "a/LICENSE")),
        "a/x/license-checker.js": ("", ("MIT", "inherited", "a/LICENSE")),
        "a/x/main.go": (
            f"{license_reference} found in the LICENSE file.",
            ("MIT", "inherited", "a/LICENSE"),
        ),
        "b/LICENSE.APACHE": (
            LONGEST_TEMPLATE_BY_LICENSE["Apache-2.0"],
            ("Apache-2.0", "own", "b/LICENSE.APACHE"),
        ),
        "b/main.rs": ("", ("Apache-2.0", "inherited", "b/LICENSE.APACHE")),
        "a/lib/Copying.txt": (
            LONGEST_TEMPLATE_BY_LICENSE["ISC"],
            ("ISC", "own", "a/lib/Copying.txt"),
        ),
        "a/lib/z/util.c": ("", ("ISC", "inherited", "a/lib/Copying.txt")),
        "a/closed/LICENSE.md": (
            "Ask our lawyers.",
            (None, "unrecognised", "a/closed/LICENSE.md"),
        ),
        "a/closed/secret.c": ("", (None, "unrecognised", "a/closed/LICENSE.md")),
        "ab/other.py": ("", (None, "none", None)),
        "top.py": ("", (None, "none", None)),
        None: ("", (None, "none", None)),
    }
    rows = [
        (doc_id, path, text) for doc_id, (path, (text, _)) in enumerate(cases.items())
    ]
    licenses_df = scan_licenses(
        create_df(spark, rows, "doc_id long, path string, text string")
    )
    assert collect_by_key(licenses_df, "path", "license", "origin", "license_path") == {
        path: case[1] for path, case in cases.items()
    }


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_returns_one_result_per_row(spark, rows):
    licenses_df = scan_licenses(
        documents(spark, rows).withColumn("path", lit("same/LICENSE"))
    )
    assert collect_multiset(licenses_df, "doc_id", "origin") == Counter(
        (doc_id, "unrecognised") for doc_id, _ in normalize_rows(rows)
    )
