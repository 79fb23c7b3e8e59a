import math
import random
import re
import textwrap
from collections import Counter

import pyarrow as pa
import pytest

from duewatch.llm.license_matching import LicenseMatcher
from duewatch.llm.license_texts import PROPRIETARY, TEMPLATES
from duewatch.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted_rows,
    make_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, path string, text string"
FULL_LICENSE_TEXTS = {name: max(texts, key=len) for name, texts in TEMPLATES.items()}


def match_licenses(matcher: LicenseMatcher, *texts: str) -> list[list[dict]]:
    return matcher._match(pa.array(texts, pa.string())).to_pylist()


@pytest.mark.parametrize("least", [0.1, 0.3])
def test_cosine_similarity_matches_reference_tfidf(least):
    def count_terms(text: str) -> Counter:
        words = re.findall(r"[a-z0-9]+", text.lower())
        return Counter([*words, *zip(words, words[1:], strict=False)])

    doc_freq = Counter(
        t
        for texts in TEMPLATES.values()
        for t in {t for text in texts for t in count_terms(text)}
    )

    def unit_vector(text: str) -> dict:
        idf = {
            term: 1 + math.log((1 + len(TEMPLATES)) / (1 + doc_freq[term]))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    templates = [
        (name, unit_vector(text)) for name in TEMPLATES for text in TEMPLATES[name]
    ]
    rng = random.Random(0)
    # Flatten each license text to one line and deliberately replace about 10% of its words with noise.
    texts = [
        " ".join(w if rng.random() > 0.1 else "xyz" for w in re.findall(r"\w+", text))
        for text in FULL_LICENSE_TEXTS.values()
    ]
    for text, matches in zip(
        texts, match_licenses(LicenseMatcher(TEMPLATES, least), *texts), strict=True
    ):
        query = unit_vector(text)
        cosine, name = max(
            (sum(query.get(t, 0) * w for t, w in vector.items()), name)
            for name, vector in templates
        )
        assert matches == (
            [{"license": name, "cosine": pytest.approx(cosine)}]
            if cosine >= least
            else []
        )


def test_detects_every_template_in_embedded_block_comment():
    matcher = LicenseMatcher(TEMPLATES)
    for name, templates in TEMPLATES.items():
        comments = [
            textwrap.indent(textwrap.fill(template, 60), " * ")
            for template in templates
        ]
        results = match_licenses(
            matcher,
            *(
                f"{make_text(1, 50)}\n\n/*\n{comment}\n */\n\n{make_text(2, 50)}"
                for comment in comments
            ),
        )
        assert {matches[0]["license"] for matches in results} == {name}


@pytest.mark.parametrize(
    ("expression", "names"),
    [
        ("GPL-3.0-or-later", ["GPL-3.0"]),
        ("LGPL-2.1+", ["LGPL-2.1"]),
        ("MIT OR Apache-2.0", ["MIT", "Apache-2.0"]),
        (
            "((GPL-2.0-only WITH Linux-syscall-note) or BSD-3-Clause) AND Zlib",
            ["GPL-2.0", "BSD-3-Clause", "Zlib"],
        ),
        ("LicenseRef-unheard-of", []),
        ("", []),
    ],
)
def test_extracts_all_licenses_from_spdx_expression(expression, names):
    _, matches = match_licenses(
        LicenseMatcher(TEMPLATES),
        "No tag.",
        f"/* SPDX-License-Identifier: {expression} */\nint x;",
    )
    assert [match["license"] for match in matches] == names


def test_blank_comment_line_separates_header_from_surrounding_text():
    paragraphs = [
        make_text(1, 50),
        textwrap.fill(FULL_LICENSE_TEXTS["MPL-2.0"]),
        make_text(2, 50),
    ]
    comment = textwrap.indent("\n\n".join(paragraphs), "# ", lambda line: True)
    assert match_licenses(LicenseMatcher(TEMPLATES), comment) == [
        [{"license": "MPL-2.0", "cosine": 1.0}]
    ]


def test_primary_license_ranks_before_bundled_and_shared_disclaimer_adds_no_match():
    bundled_text = f"Licensed under the Apache License, Version 2.0.\n\nIt bundles a parser:\n\n{FULL_LICENSE_TEXTS['MIT']}"
    split_disclaimer_text = FULL_LICENSE_TEXTS["BSD-3-Clause"].replace(
        "THIS SOFTWARE IS", "\n\nTHIS SOFTWARE IS"
    )
    results = match_licenses(
        LicenseMatcher(TEMPLATES), bundled_text, split_disclaimer_text
    )
    assert [[match["license"] for match in matches] for matches in results] == [
        ["Apache-2.0", "MIT"],
        ["BSD-3-Clause"],
    ]


def test_license_grant_ranks_before_proprietary_notice_and_plain_text_has_no_match():
    matcher = LicenseMatcher(TEMPLATES)
    (matches,) = match_licenses(
        matcher,
        f"Copyright 2020 Somebody. All rights reserved.\n\n{FULL_LICENSE_TEXTS['BSD-2-Clause']}",
    )
    assert [match["license"] for match in matches] == ["BSD-2-Clause", PROPRIETARY]
    plain_texts = [
        *EDGE_CASE_TEXTS[1:],
        make_text(1, 500),
        "The pilot lost the license.",
        "Er kommt mit.\nMit.",
    ]
    assert not any(match_licenses(matcher, *plain_texts)) and match_licenses(
        matcher, ""
    ) == [[]]


def test_files_inherit_from_nearest_license_file(spark, tiny_blocks):
    files = {
        "r/LICENSE": (FULL_LICENSE_TEXTS["MIT"], "MIT", "license_file", "r/LICENSE"),
        "r/COPYING": ("See the other file.", UNRECOGNISED, "license_file", "r/COPYING"),
        "r/license.py": ("import os", "MIT", "inherited", "r/LICENSE"),
        "r/a/b/c/deep.py": (None, "MIT", "inherited", "r/LICENSE"),
        "r/a/own.c": (
            "// SPDX-License-Identifier: GPL-2.0\nint x;",
            "GPL-2.0",
            "header",
            "r/a/own.c",
        ),
        "r/lib/Licence.md": (
            FULL_LICENSE_TEXTS["Apache-2.0"],
            "Apache-2.0",
            "license_file",
            "r/lib/Licence.md",
        ),
        "/r//lib/./x/y.py": ("", "Apache-2.0", "inherited", "r/lib/Licence.md"),
        "r/library/z.py": ("", "MIT", "inherited", "r/LICENSE"),
        "r/odd/LICENSE.txt": (
            "Ask first.",
            UNRECOGNISED,
            "license_file",
            "r/odd/LICENSE.txt",
        ),
        "r/odd/w.py": ("", UNRECOGNISED, "inherited", "r/odd/LICENSE.txt"),
        "s/long.txt": (
            f"{make_text(1, 200_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            "s/long.txt",
        ),
        "s/bare.py": ("", None, "none", None),
        "": ("", None, "none", None),
        None: ("Released under the MIT License.", "MIT", "header", None),
    }
    paths = [*files, "r/LICENSE", *["r/license.py"] * 40]
    scanned = scan_licenses(
        with_conflicting_columns(
            table(spark, [(None, p, files[p][0]) for p in paths], SCHEMA)
        )
    )
    expected = sorted([(path, *files[path][1:]) for path in paths], key=repr)
    assert (
        collect_sorted_rows(scanned, "path", "license", "origin", "license_path")
        == expected
    )


def test_root_license_applies_to_all_paths_with_ties_broken_by_name(spark):
    rows = [
        (1, "LICENSE-MIT", FULL_LICENSE_TEXTS["MIT"]),
        (2, "LICENSE-APACHE", FULL_LICENSE_TEXTS["Apache-2.0"]),
        (3, "a/b", ""),
        (4, None, ""),
    ]
    expected = [(1, "MIT"), (2, "Apache-2.0"), (3, "Apache-2.0"), (4, None)]
    assert (
        collect_sorted_rows(
            scan_licenses(table(spark, rows, SCHEMA)), "doc_id", "license"
        )
        == expected
    )
    assert scan_licenses(table(spark, [], SCHEMA)).isEmpty()
