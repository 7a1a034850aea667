"""Readers that load raw files from collectors and commuters into input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, timestamp_micros, xxhash64

from kerbside.session import defaults_meanwhile
from kerbside.sources.schemas import ITINERARY_FILE, SCHEMAS

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Envelope files are JSON Lines files holding many fetches each, with all the columns of the target table.
ENVELOPE_FILE_GLOB = "part-*.json"
ENVELOPE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}
# By default Spark starts one task per directory listed, and the task overhead far exceeds the cost of listing.
LISTING_TASKS_PER_CORE = 4


def _load_recursive(
    spark: SparkSession, reader: DataFrameReader, folder: str, glob: str
) -> DataFrame:
    n_tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    with defaults_meanwhile(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_tasks)},
    ):
        return reader.load(folder, recursiveFileLookup=True, pathGlobFilter=glob)


def _read_whole_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    reader = spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _load_recursive(spark, reader, folder, glob).withColumn(
        "body", col("content").cast("string")
    )


def _read_single_fetch_files(spark: SparkSession, folder: str) -> DataFrame:
    return _read_whole_files(spark, folder, "*.json").filter(
        ~col("_metadata.file_name").startswith("part-")
    )


def _read_envelopes(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    reader = (
        spark.read.format("json")
        .schema(SCHEMAS[table_name])
        .options(**ENVELOPE_OPTIONS)
    )
    return _load_recursive(
        spark, reader.options(mode="FAILFAST", lineSep="\n"), folder, ENVELOPE_FILE_GLOB
    )


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``landed_responses`` from ``COLLECTOR/POLL_TIME_IN_EPOCH_MICROS/STOP.json`` files and envelope files.

    Failed fetches write no single-fetch file, so each such file is treated as HTTP 200. Spark skips empty files.
    """
    path_pattern = r"/(\d+)/(\d+)/([^/]+)\.json$"
    collector_id, poll_micros, stop_code = (
        regexp_extract("path", path_pattern, group) for group in (1, 2, 3)
    )
    single_fetches = _read_single_fetch_files(spark, folder).select(
        xxhash64("path").alias("response_id"),
        collector_id.cast("long").alias("collector_id"),
        timestamp_micros(poll_micros.cast("long")).alias("polled_at"),
        stop_code.alias("bus_stop_code"),
        lit(200).alias("http_status"),
        "body",
        col("modificationTime").alias("landed_at"),
    )
    return single_fetches.unionByName(
        _read_envelopes(spark, folder, "landed_responses")
    )


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``reference_pages`` from ``FEED/DATASET/ROWS_SKIPPED.json`` files and envelope files."""
    path_pattern = r"/(\d+)/([^/]+)/(\d+)\.json$"
    feed_id, dataset, skip_rows = (
        regexp_extract("path", path_pattern, group) for group in (1, 2, 3)
    )
    single_fetches = _read_single_fetch_files(spark, folder).select(
        xxhash64("path").alias("page_id"),
        feed_id.cast("long").alias("feed_id"),
        dataset.alias("dataset"),
        skip_rows.cast("int").alias("skip_rows"),
        col("modificationTime").alias("fetched_at"),
        lit(200).alias("http_status"),
        "body",
    )
    return single_fetches.unionByName(_read_envelopes(spark, folder, "reference_pages"))


def read_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """``itinerary_uploads`` from CSV files under ``commuter_id=N/upload_id=N/uploaded_at=EPOCH_MICROS/``."""
    upload_id, commuter_id, upload_micros = (
        regexp_extract("path", rf"/{name}=(-?\d+)/", 1).cast("long").alias(name)
        for name in ("upload_id", "commuter_id", "uploaded_at")
    )
    return _read_whole_files(spark, folder, "*.{csv,txt}").select(
        upload_id,
        commuter_id,
        timestamp_micros(upload_micros).alias("uploaded_at"),
        col("body").alias("csv_text"),
    )


def read_stop_list(spark: SparkSession, path: str) -> DataFrame:
    """Read ``watched_stops`` from a ``.csv`` file with a header, or from Parquet for any other path."""
    reader = spark.read.schema(SCHEMAS["watched_stops"])
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    return reader.parquet(path)


def read_itineraries(spark: SparkSession, path: str, commuter_id: int) -> DataFrame:
    """Read ``itinerary_legs`` from one commuter's CSV file, failing fast on a header mismatch or malformed value."""
    options = {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "multiLine": True,
        "escape": '"',
    }
    legs = spark.read.schema(ITINERARY_FILE).options(**options).csv(path)
    return legs.select(lit(commuter_id).cast("long").alias("commuter_id"), "*")
