"""A content-addressed archive of WARC records.

``payloads`` stores each distinct payload once, keyed by its SHA-256 digest. ``headers`` stores every record's exact
WARC and HTTP headers with its payload digest. Joining the two reconstructs the original bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    isnotnull,
    length,
    lit,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from kerbside.llm.frames import broadcast_if_small
from kerbside.llm.warc import (
    extract_header_field,
    concat_record,
    build_revisit_header,
    split_records,
)
from kerbside.operators.salting import salted_join
from kerbside.sources.storage import Folder

COMPLETION_MARKER_FILE = "archive.json"
MAX_BROADCAST_DIGESTS = 500_000
# Number of payload bytes that count as one narrow row when weighting records for the salted join.
BYTES_PER_ROW = 128


class ContentArchive:
    """A write-once archive stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)

    def store(self, records: DataFrame) -> ContentArchive:
        """Write rows of ``(record_id, record)``. Duplicate rows and null ids are kept; other columns are ignored.

        Only payloads that occur more than once are shuffled, after map-side deduplication. The archive becomes
        readable once both tables are fully written.
        """
        parsed = split_records(records.select("record_id", "record"))
        parsed = parsed.withColumn("digest", unhex(sha2("payload", 256)))
        self._write(
            "headers",
            parsed.withColumn("payload_bytes", length("payload").cast("long")).drop(
                "payload"
            ),
        )

        digest_counts = (
            self._spark.read.parquet(self._folder / "headers").groupBy("digest").count()
        )
        duplicate_digests = broadcast_if_small(
            digest_counts.filter("count > 1").select("digest"), MAX_BROADCAST_DIGESTS
        )
        payloads = parsed.select("digest", "payload")
        if not duplicate_digests.isEmpty():
            shared_payloads = payloads.join(
                duplicate_digests, "digest", "left_semi"
            ).dropDuplicates(["digest"])
            payloads = payloads.join(
                duplicate_digests, "digest", "left_anti"
            ).unionByName(shared_payloads)
        self._write("payloads", payloads)
        self._folder.write_marker(COMPLETION_MARKER_FILE, {"digest": "sha256"})
        return self

    def _write(self, table: str, df: DataFrame) -> None:
        df.write.parquet(self._folder / table, compression="zstd")

    def table(self, name: str) -> DataFrame:
        """Read the ``headers`` or ``payloads`` table."""
        if not self._folder.exists(COMPLETION_MARKER_FILE):
            raise FileNotFoundError(f"no complete archive in {self._folder.path}")
        return self._spark.read.parquet(self._folder / name)

    def originals(self) -> DataFrame:
        """``record_id`` and ``record``, byte for byte as stored. A missing or altered payload is an error."""
        return self._restore(self.table("headers"), lit(True))

    def _restore(self, headers: DataFrame, may_share_payload: Column) -> DataFrame:
        """Join ``headers`` to their payloads, salting digests that are hot keys among ``may_share_payload`` rows."""
        verified_payload = when(
            unhex(sha2("payload", 256)) == col("digest"), col("payload")
        )
        payloads = self.table("payloads").withColumn("payload", verified_payload)
        payload_error = raise_error(
            format_string("the payload of record %s is missing or altered", "record_id")
        )
        record = concat_record(
            col("warc_head"), col("http_head"), coalesce("payload", payload_error)
        )
        weight = when(may_share_payload, 1 + col("payload_bytes") / BYTES_PER_ROW)
        joined = salted_join(
            headers, payloads, ["digest"], ["record_id", "warc_head"], "left", weight
        )
        return joined.select("record_id", record.alias("record"))

    def deduplicated(self, min_bytes: int = 0) -> DataFrame:
        """Return records for WARC export, replacing responses that have duplicate payloads with revisit records.

        Among responses with identical payloads of at least ``min_bytes``, the one with the smallest id is the original.
        Records with a null id are never converted to revisits or referenced by them.
        """
        is_response = extract_header_field("warc_head", "WARC-Type") == "response"
        is_eligible = (
            is_response & (col("payload_bytes") >= min_bytes) & isnotnull("record_id")
        )
        original = F.min(
            struct(
                "record_id",
                extract_header_field("warc_head", "WARC-Record-ID").alias("warc_id"),
            )
        )
        headers = self.table("headers")
        digest_stats = (
            headers.filter(is_eligible)
            .groupBy("digest")
            .agg(original.alias("first"), count("*").alias("n"))
        )
        headers = headers.join(
            broadcast_if_small(digest_stats.filter("n > 1"), MAX_BROADCAST_DIGESTS),
            "digest",
            "left",
        )

        is_revisit = (
            is_eligible & (col("record_id") != col("first.record_id"))
        ).eqNullSafe(True)
        revisit_header = build_revisit_header(
            col("warc_head"), col("http_head"), col("first.warc_id")
        )
        revisit_record = concat_record(
            revisit_header, col("http_head"), lit(b"")
        ).alias("record")
        full_records = self._restore(
            headers.filter(~is_revisit), ~is_eligible.eqNullSafe(True)
        )
        return full_records.union(
            headers.filter(is_revisit).select("record_id", revisit_record)
        )
