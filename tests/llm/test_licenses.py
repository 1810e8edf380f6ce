"""Tests for license detection. All repositories are synthetic."""

import math
import re
from collections import Counter
from functools import cache
from itertools import pairwise
from random import Random
from textwrap import fill

import pytest
from pytest import approx

from moodmill.llm.license_templates import ALL_RIGHTS_RESERVED, common_templates
from moodmill.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from tests.llm.support import make_text, side_by_side, table, add_conflicting_columns
from tests.support import assert_rows

FILES_SCHEMA = "doc_id bigint, repo string, path string, text string"
LICENSE_TEMPLATES = dict(reversed(list(common_templates())))
MIT = f"Copyright (c) 2020 Ada Example. All rights reserved.\n\n{fill(LICENSE_TEMPLATES['MIT'])}"
GPL_HEADER = fill(
    LICENSE_TEMPLATES["GPL-2.0"], initial_indent="# ", subsequent_indent="# "
)
BOOK = f"{make_text(Random(0), 20_000)}\nLicensed under CC BY-NC 4.0."
INFORMAL_NOTICE = "Our code is licensed under the Mozilla Public License 2.0"
CLAUSES = "\n\n".join(make_text(Random(seed), 80) for seed in range(20))
# Long license files that have no template but reference licenses that do.
OLD_MPL = (
    f"MOZILLA PUBLIC LICENSE\nVersion 1.1\n\n{CLAUSES}\nunder the License.\n"
    f"Apache License, Version 2.0\nAll Rights Reserved.\n\n{CLAUSES}"
)
OLD_LGPL = (
    f"GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\n{CLAUSES}\n\n"
    f"the ordinary GNU General Public License, version 2,\n\n{CLAUSES}\n\n"
    + LICENSE_TEMPLATES["GPL-2.0"].replace("GNU General", "GNU Library General")
)
OLD_GPL = f"GNU GENERAL PUBLIC LICENSE\nVersion 1\n\n{LICENSE_TEMPLATES['GPL-3.0'].replace('3', '1')}"
FULL_LGPL = (
    f"GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n{CLAUSES}\n\n"
    f"This work is licensed under the GNU General Public License, version 3\n\n{CLAUSES}"
)
# (repo, path, text, expected license, expected path of the file declaring it)
FILE_TREE = [
    ("a", "LICENSE", MIT, "MIT", "LICENSE"),
    ("a", "src/main.py", "print(1)", "MIT", "LICENSE"),
    ("a", "src/main.py", "print(1)", "MIT", "LICENSE"),
    ("a", "src/own.py", f"{GPL_HEADER}\n\nimport os", "GPL-2.0", "src/own.py"),
    (
        "a",
        "lib/COPYING.txt",
        fill(LICENSE_TEMPLATES["BSD-3-Clause"]),
        "BSD-3-Clause",
        "lib/COPYING.txt",
    ),
    ("a", "lib/deep/er/x.c", None, "BSD-3-Clause", "lib/COPYING.txt"),
    ("a", "library/y.c", "", "MIT", "LICENSE"),
    ("a", "lib/odd/LICENCE", "Ask me first.", UNKNOWN_LICENSE, "lib/odd/LICENCE"),
    (
        "a",
        "lib/odd/z.c",
        "He lost his driving licence.",
        UNKNOWN_LICENSE,
        "lib/odd/LICENCE",
    ),
    ("a", None, "no path", "MIT", "LICENSE"),
    ("b", "src/main.py", "print(1)", None, None),
    ("b", "notes", "Notes. All rights reserved.", ALL_RIGHTS_RESERVED, "notes"),
    ("b", "book", BOOK, "CC-BY-NC-4.0", "book"),
    ("b", "loose", INFORMAL_NOTICE, "MPL-2.0", "loose"),
    ("c", "header", "# CC-BY-NC-4.0\nprint(1)", "CC-BY-NC-4.0", "header"),
    ("c", "COPYING", "GPLv3", "GPL-3.0", "COPYING"),
    ("c", "main.py", "print(1)", "GPL-3.0", "COPYING"),
    ("c", "story", "Er kam. Mit. Und ging.", "GPL-3.0", "COPYING"),
    ("d", "school", "MIT\nAll rights reserved.", ALL_RIGHTS_RESERVED, "school"),
    ("d", "CHANGES", "Version 2.0\nFaster.", None, None),
    ("d", "stricter", "Licensed under CC BY-NC-ND 4.0.", None, None),
    ("d", "mpl/LICENSE", OLD_MPL, UNKNOWN_LICENSE, "mpl/LICENSE"),
    ("d", "lgpl/LICENSE", OLD_LGPL, UNKNOWN_LICENSE, "lgpl/LICENSE"),
    ("d", "gpl/COPYING", OLD_GPL, UNKNOWN_LICENSE, "gpl/COPYING"),
    ("d", "new/COPYING", FULL_LGPL, "LGPL-3.0", "new/COPYING"),
    (None, "LICENSE-B", "ISC License", "ISC", "LICENSE-B"),
    (
        None,
        "LICENSE-A",
        "SPDX-License-Identifier: Apache-2.0",
        "Apache-2.0",
        "LICENSE-A",
    ),
    (None, "tied", "x", "ISC", "LICENSE-B"),
]


def make_garbled_template(rng: Random) -> str:
    """Return a random template excerpt with duplicate and unrelated words inserted."""
    words = re.findall(r"\w+", rng.choice(list(common_templates()))[1])
    words = words[rng.randrange(len(words)) // 2 :]
    for _ in range(rng.randrange(6)):
        noise_word = rng.choice([make_text(rng, 1), rng.choice(words)])
        words.insert(rng.randint(0, len(words)), noise_word)
    return " ".join(words)


GARBLED_TEMPLATES = [make_garbled_template(Random(seed)) for seed in range(300)]
FOLDERS = [
    "".join(Random(seed).choices(["a/", "ab/", "b/"], k=seed % 5))
    for seed in range(200)
]
DECLARED_LICENSES = {
    folder: ("MIT", "ISC")[len(folder) % 2] for folder in FOLDERS[3::14] if folder
}


@pytest.fixture(scope="module")
def scans(spark):
    rows = [(None, *row[:3]) for row in FILE_TREE]
    files_df = add_conflicting_columns(
        table(spark, rows, FILES_SCHEMA), "license", "folder"
    )
    templates = [("Mine", "Ask me for a licence"), (None, "x")]
    custom_templates_df = table(spark, templates, "license string, text string")
    custom_files_df = table(
        spark,
        [(1, "a", "x", "ASK me for a licence!"), (2, "a", "y", MIT)],
        FILES_SCHEMA,
    )
    no_keyword_templates_df = table(
        spark, [("Ours", "Share it with friends")], "license string, text string"
    )
    no_keyword_files_df = table(
        spark, [(1, "a", "x", "x = 1\n# Share it, with friends")], FILES_SCHEMA
    )
    garbled_df = table(
        spark,
        [(i, "a", "x", text) for i, text in enumerate(GARBLED_TEMPLATES)],
        FILES_SCHEMA,
    )
    nested_files = [
        (0, "a", f"{folder}LICENSE", f"{name} License")
        for folder, name in DECLARED_LICENSES.items()
    ]
    nested_files += [(1, "a", f"{folder}file", "") for folder in FOLDERS]
    return side_by_side(
        spark,
        forest=lambda: scan_licenses(table(spark, nested_files, FILES_SCHEMA)).filter(
            "doc_id = 1"
        ),
        tree=lambda: scan_licenses(files_df),
        empty=lambda: scan_licenses(files_df.limit(0)),
        own=lambda: scan_licenses(custom_files_df, custom_templates_df),
        plain=lambda: scan_licenses(no_keyword_files_df, no_keyword_templates_df),
        scraps=lambda: scan_licenses(garbled_df),
    )


def test_files_use_declared_license_or_inherit_nearest(scans):
    expected = [
        (repo, path, *license_info) for repo, path, _, *license_info in FILE_TREE
    ]
    assert_rows(scans["tree"].select(["repo", "path", "license", "found_in"]), expected)


def test_license_inheritance_uses_longest_path_prefix(scans):
    ancestors = (
        max(filter(path.startswith, DECLARED_LICENSES), key=len, default=None)
        for path in FOLDERS
    )
    expected = [
        (f"{path}file", DECLARED_LICENSES.get(ancestor))
        for path, ancestor in zip(FOLDERS, ancestors)
    ]
    assert_rows(scans["forest"].select(["path", "license"]), expected)


def test_similarity_matches_tfidf_cosine(scans):
    def count_terms(text: str) -> Counter:
        words = re.findall(r"\w+", text.lower())
        return Counter([*words, *pairwise(words)])

    templates = list(common_templates())
    doc_freq = Counter(
        term
        for _, term in {
            (name, t) for name, text in templates for t in count_terms(text)
        }
    )

    @cache
    def vectorize(text: str) -> dict:
        weights = {
            term: (1 + math.log(n))
            * (1 + math.log((len(LICENSE_TEMPLATES) + 1) / (doc_freq[term] + 1)))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def score_template(doc_vector: dict, template: str) -> float:
        template_vector = vectorize(template)
        required_phrases = re.findall(r"\[\[(.*?)\]\]", template)
        has_required_terms = all(
            term in doc_vector
            for phrase in required_phrases
            for term in count_terms(phrase)
        )
        is_covered = (
            sum(
                weight**2
                for term, weight in template_vector.items()
                if term in doc_vector
            )
            >= 0.6
        )
        return (
            has_required_terms
            * is_covered
            * sum(w * doc_vector.get(term, 0) for term, w in template_vector.items())
        )

    def get_best_score(text: str) -> float:
        return max(
            score_template(vectorize(text), template) for _, template in templates
        )

    [row] = (row for row in scans["tree"].to_pylist() if row["path"] == "loose")
    assert (
        row["similarity"] == approx(get_best_score(INFORMAL_NOTICE), abs=1e-6)
        and row["similarity"] < 0.95
    )

    expected = {
        i: score
        for i, score in enumerate(map(get_best_score, GARBLED_TEMPLATES))
        if score >= 0.6
    }
    assert len(expected) > 80
    matched = (row for row in scans["scraps"].to_pylist() if row["license"])
    assert {row["doc_id"]: row["similarity"] for row in matched} == approx(
        expected, abs=1e-6
    )


def test_matches_template_without_license_keywords(scans):
    assert_rows(scans["plain"].select(["doc_id", "license"]), [(1, "Ours")])


def test_custom_templates_replace_defaults(scans):
    assert_rows(scans["own"].select(["doc_id", "license"]), [(1, "Mine"), (2, None)])


def test_empty_input_returns_no_rows(scans):
    assert scans["empty"].num_rows == 0
