from __future__ import annotations

import math
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from kerbside.llm.license_notices import standard_notices
from kerbside.llm.licenses import scan_licenses, standard_templates
from tests.llm.corpora import documents, uses_python_workers, with_conflicting_columns

FILE_SCHEMA = "doc_id long, path string, text string"


def header(name: str) -> str:
    return max(
        (text for license_name, text in standard_notices() if license_name == name),
        key=len,
    )


def test_detects_notices_and_inherits_nearest_license_file(spark):
    gpl_comment = textwrap.indent(textwrap.fill(header("GPL-2.0"), 70), " * ")
    cases = [
        (
            "a/LICENSE",
            f"Copyright 2020 Someone\n\n{textwrap.fill(header('MIT'))}",
            "MIT",
            "license_file",
        ),
        ("a/main.py", "print(1)", "MIT", "inherited"),
        ("./a//x/y/z/deep.py", None, "MIT", "inherited"),
        (
            "a/own.c",
            f"/*\n{gpl_comment}\n */\n" + "int x;\n" * 500,
            "GPL-2.0",
            "header",
        ),
        (
            "a/late.txt",
            "words " * 100_000 + "\nLICENSED!! UNDER!! CC!! BY-NC!! 4.0.",
            "CC-BY-NC-4.0",
            "header",
        ),
        (
            "a/license.py",
            "Ask for permission before you renew a driving licence.",
            "MIT",
            "inherited",
        ),
        (
            "a/lib/COPYING.txt",
            f"All rights reserved.\n\n{header('BSD-3-Clause')}",
            "BSD-3-Clause",
            "license_file",
        ),
        ("a/lib/util.py", "", "BSD-3-Clause", "inherited"),
        ("a/library/util.py", "", "MIT", "inherited"),
        (
            "a/odd/LICENCE",
            "Do as you please on Tuesdays.",
            "NOASSERTION",
            "license_file",
        ),
        ("a/odd/x.py", "", "NOASSERTION", "inherited"),
        ("ab/x.py", "", None, None),
        (
            "b/x.rs",
            "// SPDX-License-Identifier: Apache-2.0\nfn main() {}",
            "Apache-2.0",
            "header",
        ),
        (
            "b/y.txt",
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
            "header",
        ),
        (
            None,
            "Some prose. All rights reserved. More prose.",
            "LicenseRef-All-Rights-Reserved",
            "header",
        ),
        (None, None, None, None),
    ]
    rows = [(n or None, path, text) for n, (path, text, *_) in enumerate(cases)]
    files_df = with_conflicting_columns(
        documents(spark, [*rows, rows[3]], FILE_SCHEMA),
        ["license", "directory", "file"],
    )
    result_df = scan_licenses(files_df, standard_templates(spark))
    actual = result_df.collect()
    assert len(actual) == len(rows) + 1 and not uses_python_workers(result_df)
    expected = {n: case[2:] for n, case in enumerate(cases)}
    assert {row.doc_id or 0: (row.license, row.origin) for row in actual} == expected
    assert [row.stated_in for row in actual if row.path == "a/lib/util.py"] == [6]


def test_detects_notices_regardless_of_keywords_or_line_wrapping(spark):
    code = "int total = first + second;\n" * 50
    cases = [
        (
            header("Unlicense").replace("public domain", "public\ndomain"),
            "Unlicense",
            1,
        ),
        ("CC-BY-SA-4.0", "CC-BY-SA-4.0", 0.89),
        (
            "Creative Commons Attribution-ShareAlike 4.0 International",
            "CC-BY-SA-4.0",
            0.88,
        ),
        (f"{code}\n{textwrap.fill(header('MPL-2.0'), 24)}\n\n{code}", "MPL-2.0", 1),
        (
            f"{code}{textwrap.indent(textwrap.fill(header('MPL-2.0'), 24), '// ')}\n{code}",
            "MPL-2.0",
            1,
        ),
        (
            f"{code}/* All\r\n * rights\r\n * reserved */\n{code}",
            "LicenseRef-All-Rights-Reserved",
            1,
        ),
    ]
    files_df = documents(
        spark, [(n, f"{n}.c", text) for n, (text, *_) in enumerate(cases)], FILE_SCHEMA
    )
    actual = (
        scan_licenses(files_df, standard_templates(spark)).orderBy("doc_id").collect()
    )
    expected = [(name, pytest.approx(cosine, abs=0.01)) for _, name, cosine in cases]
    assert [(row.license, row.cosine) for row in actual] == expected


def test_single_word_license_matches_in_comments_and_license_files_but_not_prose(spark):
    rows = [
        (1, "a/x.txt", "Mit oder ohne Milch?\n\nMit."),
        (2, "a/x.py", "# MIT\nprint(1)"),
        (3, "b/LICENSE", "MIT"),
    ]
    actual = (
        scan_licenses(documents(spark, rows, FILE_SCHEMA), standard_templates(spark))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.license for row in actual] == [None, "MIT", "MIT"]


def test_matches_custom_template(spark):
    templates_df = documents(
        spark, [("Beer", "Buy me a beer in return.")], "license string, text string"
    )
    files_df = documents(
        spark, [(1, "a.py", "# Buy me a\n# beer in return\nprint(1)")], FILE_SCHEMA
    )
    assert scan_licenses(files_df, templates_df).select(
        "license", "cosine"
    ).collect() == [("Beer", 1)]


def test_cosine_matches_reference_and_ties_break_by_license_name(spark):
    templates = [
        ("b", "permission to copy"),
        ("a", "permission to copy"),
        ("c", "no permission to sell"),
        ("d", None),
    ]
    notice = "permission to copy and to copy again"

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *pairwise(text.split())])

    def compute_tfidf(text: str) -> dict:
        doc_freq = Counter(
            term for _, template in templates[:3] for term in count_terms(template)
        )
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_freq[t])))
            for t, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    files_df = documents(spark, [(1, "LICENSE", notice), (2, "x/y", "")], FILE_SCHEMA)
    actual = scan_licenses(
        files_df, documents(spark, templates, "license string, text string"), 0.1
    ).collect()
    cosine = sum(
        weight * compute_tfidf(notice)[term]
        for term, weight in compute_tfidf("permission to copy").items()
    )
    assert [(row.license, row.cosine) for row in actual] == [
        ("a", pytest.approx(cosine))
    ] * 2


def test_empty_tables(spark):
    empty_templates_df = documents(spark, [], "license string, text string")
    assert (
        scan_licenses(documents(spark, [], FILE_SCHEMA), empty_templates_df).count()
        == 0
    )
