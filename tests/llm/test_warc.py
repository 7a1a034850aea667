from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from kerbside.llm.content_archive import ContentArchive
from kerbside.llm.queries import archived_pages
from kerbside.llm.warc import read_warc_files, build_response_records, write_warc_files
from tests.llm.corpora import documents, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_WITH_WARC_HEADER = "<p>é字</p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
ROWS = [
    (7, "https://example.com/a", HTML_WITH_WARC_HEADER),
    (3, "https://example.com/é\r\n\r\nWARC-Type: warcinfo", HTML_WITH_WARC_HEADER),
    (10, None, HTML_WITH_WARC_HEADER),
    (4, "https://example.com/null", None),
    (5, "https://example.com/empty", ""),
    (6, "https://example.com/" + "long" * 5000, "x" * 3_000_000),
]


def test_archived_pages_include_digests_and_revisits(spark, tmp_path):
    rows = [*ROWS, ROWS[0], (None, None, HTML_WITH_WARC_HEADER)]
    with_conflicting_columns(
        documents(spark, rows, PAGE_SCHEMA), ["record", "digest"]
    ).write.parquet(f"{tmp_path}/pages.parquet")
    revisit_targets = {7: 3, 10: 3, 5: 4}
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if page_id in revisit_targets else "response"
        expected.append(
            (page_id, len(payload), digest, record_type, revisit_targets.get(page_id))
        )
    assert Counter(
        map(tuple, archived_pages(spark, tmp_path, tmp_path / "out").collect())
    ) == Counter(expected)
    assert ContentArchive(spark, tmp_path / "out/pages").table("payloads").count() == 3


def test_arbitrary_bytes_round_trip(spark, tmp_path):
    # Some of these records are intentionally malformed.
    body = bytes(range(256))
    records = [
        b"WARC/1.0\r\ncontent-type:  application/http\r\nX-Odd: \xff\r\n\r\nHTTP/1.0 200 OK\r\n\r\n"
        + body,
        b"WARC/1.1\r\nWARC-Type: resource\r\n\r\n" + body,
        b"WARC/1.1\r\nContent-Type: application/http\r\n\r\nno blank line",
        b"WARC/1.1\r\n\r\nContent-Type: application/http\r\n\r\nstill payload",
        b"not a record",
        None,
    ]
    archive = ContentArchive(spark, tmp_path).store(
        documents(spark, enumerate(records), "record_id long, record binary")
    )
    assert dict(archive.originals().collect()) == {
        n: record or b"" for n, record in enumerate(records)
    }
    assert sorted(row.payload for row in archive.table("payloads").collect()) == sorted(
        [b"", body, b"no blank line", records[3][12:], b"not a record"]
    )


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_exported_warc_files_round_trip(spark, tmp_path, compression):
    archive = ContentArchive(spark, tmp_path / "archive").store(
        build_response_records(documents(spark, ROWS, PAGE_SCHEMA))
    )
    exported_df = archive.deduplicated()
    write_warc_files(exported_df, f"{tmp_path}/files", compression)
    records = sorted(row.record for row in exported_df.collect())
    assert (
        sorted(
            row.record for row in read_warc_files(spark, f"{tmp_path}/files").collect()
        )
        == records
    )

    decompress = gzip.decompress if compression == "gzip" else bytes
    content = b"".join(
        decompress(path.read_bytes()) for path in (tmp_path / "files").glob("part-*")
    )
    assert len(content) == sum(len(record) + 4 for record in records)
    assert (
        content.count(b"\r\nWARC-Type: revisit\r\n")
        == content.count(b"\r\nWARC-Type: response\r\n")
        == 3
    )
    assert (
        content.count(b"WARC-Refers-To: <urn:page:3>") == 2
        and content.count(HTML_WITH_WARC_HEADER.encode()) == 1
    )


def test_missing_or_corrupt_data_raises(spark, tmp_path):
    archive = ContentArchive(spark, tmp_path / "archive")
    with pytest.raises(FileNotFoundError):
        archive.originals()
    archive.store(build_response_records(documents(spark, ROWS[:1], PAGE_SCHEMA)))
    tampered = archive.table("payloads").withColumn("payload", lit(b"forged")).collect()
    documents(spark, tampered, "digest binary, payload binary").write.parquet(
        f"{tmp_path}/archive/payloads", "overwrite"
    )
    with pytest.raises(Exception, match="missing or altered"):
        archive.originals().collect()

    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort")
    with pytest.raises(Exception, match="damaged WARC record"):
        read_warc_files(spark, f"{tmp_path}/cut.warc").collect()


def test_empty_archive_has_no_records(spark, tmp_path):
    archive = ContentArchive(spark, tmp_path).store(
        build_response_records(documents(spark, [], PAGE_SCHEMA))
    )
    assert archive.deduplicated().count() == 0
