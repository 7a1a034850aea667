"""Load commuters' hand-edited CSV files. Any validation error rejects the entire file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    exists,
    expr,
    from_csv,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    struct,
    when,
)

from kerbside.sources.inputs import Inputs
from kerbside.sources.rejects import quarantine_rejects
from kerbside.sources.schemas import ITINERARY_FILE, SCHEMAS, column_types
from kerbside.sources.scratch import checkpoint
from kerbside.sources.tables import Table

COLUMNS = column_types(ITINERARY_FILE)
UPLOAD_COLUMNS = ["upload_id", "commuter_id", "uploaded_at"]
VERSION_SCHEMA = (
    "upload_id bigint, commuter_id bigint, uploaded_at timestamp, bucket int"
)

# RFC 4180: fields are quoted or unquoted. Quoted fields may contain commas, line breaks and doubled quotes.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
LINE_END_PATTERN = r"(?:\r?\n|\z)"
LINE_PATTERN = rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+(?={LINE_END_PATTERN})|[^\n]*){LINE_END_PATTERN}"
COMPLETE_LINE_PATTERN = rf"^{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(COLUMNS) - 1}}}\z"
BOM_PATTERN = r"^\x{FEFF}"
UNSIGNED_INT_PATTERN = r"^\d{1,9}\z"
CSV_OPTIONS = {"escape": '"', "lineSep": "\n"}


def _rejection_reason(line: Column, fields: Column, is_header: Column) -> Column:
    expected_header = struct(*[lit(name).alias(name) for name in COLUMNS])
    int_fields = array(
        *[fields[name] for name, dtype in COLUMNS.items() if dtype == "int"]
    )
    return (
        when(
            is_header,
            when(
                ~(
                    line.rlike(COMPLETE_LINE_PATTERN)
                    & fields.eqNullSafe(expected_header)
                ),
                "wrong_header",
            ),
        )
        .when(~line.rlike(COMPLETE_LINE_PATTERN), "not_seven_fields")
        .when(
            exists(
                int_fields,
                lambda text: (text != "") & ~text.rlike(UNSIGNED_INT_PATTERN),
            ),
            "not_a_number",
        )
    )


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse uploads into one typed row per non-empty line, with a rejection ``reason`` on invalid lines.

    The header has ``line_no`` 0. An empty file yields one row that reports its missing header.
    """
    lines = array_remove(
        regexp_extract_all(
            regexp_replace("csv_text", BOM_PATTERN, ""), lit(LINE_PATTERN)
        ),
        "",
    )
    string_schema = ", ".join(f"{name} string" for name in COLUMNS)
    return (
        uploads.select(
            *UPLOAD_COLUMNS, posexplode_outer(lines).alias("line_no", "line")
        )
        .fillna({"line_no": 0, "line": ""})
        .withColumn("fields", from_csv("line", string_schema, CSV_OPTIONS))
        .select(
            *UPLOAD_COLUMNS,
            "line_no",
            *[
                expr(f"try_cast(nullif(fields.{name}, '') AS {dtype}) AS {name}")
                for name, dtype in COLUMNS.items()
            ],
            _rejection_reason(col("line"), col("fields"), col("line_no") == 0).alias(
                "reason"
            ),
        )
    )


def validate_uploads(lines: DataFrame) -> DataFrame:
    """Return one row per file with its first invalid line number and rejection reason, both null for a valid file."""
    invalid_line_no = "if(reason IS NULL, NULL, line_no)"
    return lines.groupBy(*UPLOAD_COLUMNS).agg(
        expr(f"min({invalid_line_no}) AS line_no"),
        expr(f"min_by(reason, {invalid_line_no}) AS reason"),
    )


def legs_table(spark: SparkSession, folder: str) -> Table:
    schema = f"{SCHEMAS['itinerary_legs']}, upload_id bigint, bucket int"
    return Table.bucketed(spark, f"{folder}/itinerary_legs", schema, "commuter_id")


def load_itineraries(inputs: Inputs, folder: str) -> Table:
    """Replace each commuter's legs with their latest valid upload; quarantine invalid ones in ``rejected_uploads``.

    ``itinerary_versions`` tracks each commuter's latest upload, so a late-arriving older upload has no effect.
    """
    table = legs_table(inputs.spark, folder)
    if "itinerary_legs" in inputs:
        table.create_if_absent(
            inputs["itinerary_legs"].withColumn("upload_id", lit(None).cast("long"))
        )

    lines = checkpoint(parse_uploads(inputs["itinerary_uploads"]))
    uploads = validate_uploads(lines)
    quarantine_rejects(
        uploads.filter("reason IS NOT NULL"),
        Table(inputs.spark, f"{folder}/rejected_uploads"),
    )
    valid = uploads.filter("reason IS NULL").select(*UPLOAD_COLUMNS)
    versions = Table.bucketed(
        inputs.spark, f"{folder}/itinerary_versions", VERSION_SCHEMA, "commuter_id"
    )
    stored = (
        versions.read(versions.partitions_of(valid))
        .join(valid, "commuter_id", "left_semi")
        .select(*UPLOAD_COLUMNS)
    )
    latest_versions = checkpoint(
        valid.union(stored)
        .groupBy("commuter_id")
        .agg(F.max(struct("uploaded_at", "upload_id")).alias("newest"))
        .select("newest.upload_id", "commuter_id", "newest.uploaded_at")
    )
    versions.merge(latest_versions, latest_versions.select("commuter_id"))

    updates = checkpoint(latest_versions.join(valid, UPLOAD_COLUMNS, "left_semi"))
    legs = (
        lines.filter("line_no > 0")
        .join(updates, updates.columns)
        .select("commuter_id", *COLUMNS, "upload_id")
    )
    table.merge(legs, updates.select("commuter_id"))
    return table
