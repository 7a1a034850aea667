"""Refresh the stored route network from a newer download and diff the two versions."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, explode, expr, lit

from kerbside.functions.parsing import (
    STRING_MARKER,
    mark_strings,
    parse_json_strict,
    string_struct_ddl,
    unmark_strings,
)
from kerbside.models import feed, staging
from kerbside.sources.inputs import Inputs, compute_fingerprint
from kerbside.sources.schemas import SCHEMAS
from kerbside.sources.scratch import checkpoint, spool
from kerbside.sources.tables import Table

log = logging.getLogger(__name__)

PAGE_SIZE = 500
DOWNLOAD_KEY = ["feed_id", "dataset"]


def reference_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/raw_reference", SCHEMAS["raw_reference"])


def open_reference(inputs: Inputs, folder: str) -> Table:
    """Open the reference table in ``folder``, overwriting it from the input if the input's fingerprint has changed."""
    table = reference_table(inputs.spark, folder)
    if "raw_reference" in inputs:
        input_df = inputs["raw_reference"]
        if (fingerprint := compute_fingerprint(input_df)) != table.note("input"):
            table.overwrite(input_df, input=fingerprint)
    table.create_if_absent(table.read())
    return table


def _parse_page_records() -> Column:
    """Parse a page's records with their strings marked; null unless the body is an object with a ``value`` array."""
    field_name = f"{STRING_MARKER}value"
    return expr(
        parse_json_strict(mark_strings("body"), f"struct<{field_name}: array<string>>")
    )[field_name]


def deduplicate_pages(pages: DataFrame, page_rows: int = PAGE_SIZE) -> DataFrame:
    """Return one row per download and offset, with the first successful attempt as ``page_id``.

    ``is_needed`` flags pages before the first empty page; ``is_complete`` flags downloads with no missing pages.
    """
    is_aligned = f"skip_rows >= 0 AND skip_rows % {page_rows} = 0"
    valid_page_id = f"if(http_status = 200 AND n_records IS NOT NULL AND {is_aligned}, page_id, NULL)"
    download_window = Window.partitionBy(*DOWNLOAD_KEY)
    return (
        pages.filter(col("dataset").isin(*feed.DATASETS))
        .withColumn("n_records", array_size(_parse_page_records()))
        .groupBy(*DOWNLOAD_KEY, "skip_rows")
        .agg(
            expr(f"min({valid_page_id}) AS page_id"),
            expr(f"min_by(n_records, {valid_page_id}) AS n_records"),
        )
        .withColumn(
            "ends_at",
            expr("min(if(n_records = 0, skip_rows, NULL))").over(download_window),
        )
        .withColumn("is_needed", expr("page_id IS NOT NULL AND skip_rows < ends_at"))
        .withColumn(
            "is_complete",
            (count_if("is_needed").over(download_window) * page_rows).eqNullSafe(
                col("ends_at")
            ),
        )
    )


def build_refreshed_reference(pages: DataFrame, stored: DataFrame) -> DataFrame | None:
    """Return ``stored`` with each downloaded dataset fully replaced, or ``None`` if any download is missing a page.

    The three datasets describe one network, so the refresh is all-or-nothing.
    """
    deduplicated = checkpoint(deduplicate_pages(pages))
    n_incomplete = dict(
        deduplicated.groupBy("dataset")
        .agg(expr("count(DISTINCT if(is_complete, NULL, feed_id))"))
        .collect()
    )
    if any(n_incomplete.values()):
        log.warning(
            "network left as it was; downloads that lack a page: %s", n_incomplete
        )
        return None
    new_records = spool(
        pages.join(deduplicated.filter("is_needed").select("page_id"), "page_id")
        .select("dataset", explode(_parse_page_records()).alias("record"))
        .select(
            "dataset",
            pages.agg(F.max("fetched_at")).scalar().alias("loaded_at"),
            expr(unmark_strings("record")).alias("payload"),
        )
    )
    n_expected = (
        deduplicated.filter("is_needed").agg(F.sum("n_records")).first()[0] or 0
    )
    n_read = new_records.count()
    if n_read != n_expected:
        raise ValueError(
            f"the pages list {n_expected} records but {n_read} were read; the network is left as it was"
        )
    return stored.filter(~col("dataset").isin(list(n_incomplete))).unionByName(
        new_records
    )


def refresh_reference(inputs: Inputs, folder: str) -> Table:
    """Refresh the reference table in ``folder`` from ``reference_pages`` in a single commit."""
    table = open_reference(inputs, folder)
    refreshed = build_refreshed_reference(inputs["reference_pages"], table.read())
    if refreshed is not None:
        table.overwrite(
            refreshed.sortWithinPartitions("dataset"), input=table.note("input")
        )
    return table


def with_record_codes(reference: DataFrame) -> DataFrame:
    """Add the service number and stop code from each raw record's payload, regardless of its dataset."""
    record = parse_json_strict("payload", string_struct_ddl("ServiceNo", "BusStopCode"))
    return reference.selectExpr("*", f"{record} AS record").selectExpr(
        "dataset",
        "loaded_at",
        "record.ServiceNo AS service_no",
        "record.BusStopCode AS bus_stop_code",
        "payload",
    )


def diff_reference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the record keys whose typed content differs between two versions, ignoring formatting and duplicates."""
    combined = old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )
    change_type = "CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END"
    return (
        staging.build_keyed_records(combined, "is_new")
        .groupBy("dataset", "record_key", "content")
        .agg(expr("count_if(NOT is_new) AS n_old"), expr("count_if(is_new) AS n_new"))
        .filter("record_key IS NOT NULL")
        .groupBy("dataset", "record_key")
        .agg(
            expr("any(n_old = 0 OR n_new = 0) AS differs"),
            F.sum("n_old").alias("n_old"),
            F.sum("n_new").alias("n_new"),
        )
        .filter("differs")
        .selectExpr(
            "dataset", "record_key", f"{change_type} AS change_type", "n_old", "n_new"
        )
    )
