"""Build, parse, read and write WARC/1.1 (ISO 28500) records stored in a binary column.

A record spans from its version line to the end of its content block. It excludes the two trailing CRLFs that separate
records in a file.
"""

from __future__ import annotations

import gzip
import io
import re
import string
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    conv,
    decode,
    encode,
    explode,
    format_string,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha1,
    substr,
    transform,
    translate,
)

BLANK_LINE = "\r\n\r\n"
# Maps each byte to one character, so string functions can slice binary data losslessly.
BINARY_SAFE_ENCODING = "ISO-8859-1"
# Fallback for pages without a date. A constant keeps the output byte-identical across reruns.
DEFAULT_WARC_DATE = "1970-01-01T00:00:00Z"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
RESPONSE_HEADER_TEMPLATE = (
    "WARC/1.1\r\n"
    "WARC-Type: response\r\n"
    "WARC-Record-ID: <urn:page:%s>\r\n"
    "WARC-Date: %s\r\n"
    "WARC-Target-URI: %s\r\n"
    "WARC-Payload-Digest: sha1:%s\r\n"
    "Content-Type: application/http; msgtype=response\r\n"
    "Content-Length: %d\r\n\r\n"
)
REVISIT_FIELDS = (
    "WARC-Type: revisit\r\n"
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
    "WARC-Refers-To: %s\r\n"
    "Content-Length: %d\r\n\r\n"
)
RECORDS_PER_FILE = 10_000
RECORDS_PER_BATCH = 256


def sha1_base32(payload: Column) -> Column:
    """Return the SHA-1 digest in uppercase Base32 (RFC 4648), the format used for WARC digests."""
    digit_groups = transform(
        regexp_extract_all(sha1(payload), lit(".{10}"), 0),
        lambda chunk: lpad(conv(chunk, 16, 32), 8, "0"),
    )
    spark_alphabet = (string.digits + string.ascii_uppercase)[:32]
    return translate(
        array_join(digit_groups, ""), spark_alphabet, string.ascii_uppercase + "234567"
    )


def build_response_records(
    pages: DataFrame, date: str = DEFAULT_WARC_DATE
) -> DataFrame:
    """Convert each ``(page_id, url, html)`` row to a WARC HTTP response, returned as ``(record_id, record)``.

    The payload is the UTF-8 encoded HTML, or empty if null. A null URL becomes ``about:blank``, and spaces and control
    characters in a URL become ``%20``. Rows are not deduplicated, and other columns are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    http_header = format_string(HTTP_HEADER_TEMPLATE, length(payload))
    target_uri = regexp_replace(
        coalesce("url", lit("about:blank")), r"[\x00-\x20\x7F]", "%20"
    )
    fields = (
        col("page_id"),
        lit(date),
        target_uri,
        sha1_base32(payload),
        length(http_header) + length(payload),
    )
    headers = concat(
        format_string(RESPONSE_HEADER_TEMPLATE, *fields), http_header
    ).cast("binary")
    return pages.select(
        col("page_id").alias("record_id"), concat(headers, payload).alias("record")
    )


def split_records(records: DataFrame) -> DataFrame:
    """Losslessly split ``record`` into ``warc_head``, ``http_head`` and ``payload``, dropping the original column.

    Headers are decoded with ``BINARY_SAFE_ENCODING`` and include their trailing blank lines. A block not declared as
    HTTP is treated entirely as payload, as is a record with no blank line. Null records are treated as empty.
    """
    http_type_re = r"(?i:content-type: *+application/http)"
    is_http_re = rf"(?=(?:(?!{http_type_re})[^\r]++\r\n)*+{http_type_re})"
    header_re = r"(?s:.*?)\r\n\r\n"
    record = coalesce("record", lit(b""))
    headers = regexp_extract(
        decode(record, BINARY_SAFE_ENCODING),
        rf"\A(?:{is_http_re}(?>{header_re}){header_re}|{header_re})",
        0,
    )
    # Use a generator so the optimizer does not re-evaluate the regex for every column derived from it.
    with_headers = records.withColumn("heads", explode(array(headers)))
    warc_header = regexp_extract("heads", rf"\A{header_re}", 0)
    return with_headers.withColumns(
        {
            "warc_head": warc_header,
            "http_head": substr("heads", length(warc_header) + 1),
            "payload": substr(record, length("heads") + 1),
        }
    ).drop("record", "heads")


def concat_record(warc_header: Column, http_header: Column, payload: Column) -> Column:
    return concat(
        encode(concat(warc_header, http_header), BINARY_SAFE_ENCODING), payload
    )


def extract_header_field(warc_header: Column | str, field_name: str) -> Column:
    """Return the value of a header field, or null if it is missing or empty."""
    return nullif(
        regexp_extract(warc_header, rf"(?i)\r\n{field_name}:[ \t]*+([^\r]*)", 1),
        lit(""),
    )


def build_revisit_header(
    warc_header: Column, http_header: Column, original_id: Column
) -> Column:
    """Build the WARC header for a revisit record, which retains the HTTP header and refers to ``original_id``."""
    base_header = regexp_replace(
        warc_header,
        r"(?i)(?<=\r\n)(?:(?:WARC-Type|WARC-Block-Digest|Content-Length):[^\r]*+)?\r\n",
        "",
    )
    return concat(
        base_header, format_string(REVISIT_FIELDS, original_id, length(http_header))
    )


def write_warc_files(
    records: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Write WARC files of at most ``RECORDS_PER_FILE`` records each to ``output_dir``, which must not exist yet."""
    lines = records.filter("record IS NOT NULL").select(col("record").cast("string"))
    lines.write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        output_dir, compression=compression, lineSep=BLANK_LINE
    )


def read_warc_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``record_id`` (file path and offset) and ``record`` columns.

    Each task holds a raw file in memory and decompresses it one record at a time. A corrupt file raises an error.
    """
    files = spark.read.format("binaryFile").load(input_dir).select("path", "content")
    return files.mapInArrow(_parse_warc_files, "record_id string, record binary")


def _parse_warc_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, content in (
        file
        for batch in batches
        for file in zip(batch["path"].to_pylist(), batch["content"])
    ):
        for records in batched(
            _parse_warc_file(path, content.as_py()), RECORDS_PER_BATCH
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*records, strict=True)],
                ["record_id", "record"],
            )


def _parse_warc_file(path: str, content: bytes) -> Iterator[tuple[str, bytes]]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    while header := stream.readline():
        if header.isspace():
            continue
        record_id = f"{path}#{stream.tell() - len(header):012d}"
        while not header.endswith(BLANK_LINE.encode()) and (line := stream.readline()):
            header += line
        length_match = re.match(
            rb"WARC/.*?\r\ncontent-length:[ \t]*(\d+)",
            header,
            re.IGNORECASE | re.DOTALL,
        )
        if not length_match or len(block := stream.read(int(length_match[1]))) < int(
            length_match[1]
        ):
            raise ValueError(f"damaged WARC record at {record_id}")
        yield record_id, header + block
