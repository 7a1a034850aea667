"""Test the salted plans for corpora too large to broadcast by forcing them on small inputs with a hot key."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from kerbside.llm.content_archive import ContentArchive
from kerbside.llm.frames import BROADCAST_ROWS_SETTING
from kerbside.llm.jaccard import JaccardJoin
from kerbside.llm.licenses import scan_licenses, standard_templates
from kerbside.llm.queries import build_default_curriculum
from kerbside.llm.warc import build_response_records
from kerbside.operators.salting import SALT_ROWS_SETTING
from tests.llm.corpora import documents, random_text


@pytest.fixture(autouse=True)
def large_plans(configure):
    configure(BROADCAST_ROWS_SETTING, 0)
    configure(SALT_ROWS_SETTING, 8)


def collect_salted_rows(result) -> list:
    assert "_salt" in result._jdf.queryExecution().optimizedPlan().toString()
    return result.collect()


def test_large_exact_and_near_duplicate_clusters_keep_all_links(spark):
    rng = random.Random(3)
    duplicate_text = random_text(rng, 100)
    base_text = random_text(rng, 100)
    texts = (
        [duplicate_text] * 30
        + [f"{base_text} end{n}" for n in range(20)]
        + [random_text(rng, 100), None]
    )
    actual = collect_salted_rows(
        JaccardJoin().groups(documents(spark, enumerate(texts)))
    )
    expected = [(0, 29)] * 30 + [(30, 19)] * 20 + [(50, 0), (51, 0)]
    assert [(row.component_id, row.n_links) for row in sorted(actual)] == expected


def test_skewed_sources_reach_their_targets(spark):
    rows = [
        (n, f"word{n}", source)
        for n, source in enumerate(["a"] * 30 + ["b"] * 2 + [None] * 40)
    ]
    curriculum = build_default_curriculum(
        documents(spark, rows, "doc_id long, text string, source string")
    )
    actual = collect_salted_rows(curriculum.usage())
    assert len(actual) == len(rows)
    assert Counter(row.source for row in actual for _ in range(row.taken)) == {
        "a": 60,
        "b": 4,
        None: 44,
    }


def test_license_scan_handles_skewed_notices_and_directories(spark):
    files = [("a/LICENSE", "SPDX-License-Identifier: MIT")]
    files += [
        (f"a/{n}.c", "// SPDX-License-Identifier: Apache-2.0" * (n % 2))
        for n in range(40)
    ] + [(None, "")] * 20
    docs = documents(
        spark,
        [(n, *file) for n, file in enumerate(files)],
        "doc_id long, path string, text string",
    )
    actual = collect_salted_rows(scan_licenses(docs, standard_templates(spark)))
    assert Counter((row.license, row.origin) for row in actual) == {
        ("MIT", "license_file"): 1,
        ("MIT", "inherited"): 20,
        ("Apache-2.0", "header"): 20,
        (None, None): 20,
    }


def test_archive_restores_all_records_with_skewed_payloads(spark, tmp_path):
    pages = [
        (n, f"https://example.com/{n}", "<p>Not found</p>" if n % 2 else f"<p>{n}</p>")
        for n in range(60)
    ]
    records = build_response_records(
        documents(spark, pages, "page_id long, url string, html string")
    )
    archive = ContentArchive(spark, tmp_path).store(records)
    expected = sorted(records.collect())
    assert sorted(collect_salted_rows(archive.originals())) == expected
    assert sorted(collect_salted_rows(archive.deduplicated(min_bytes=100))) == expected
