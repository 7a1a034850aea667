"""Load response, page and CSV files into the raw tables and build the warehouse from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, lit

from kerbside.ingest import itineraries, network, snapshots
from kerbside.models.catalog import Models
from kerbside.operators.joins import union_all
from kerbside.plans.warehouse import MODELS, Warehouse
from kerbside.session import BULK_WRITE_SETTINGS, defaults_meanwhile
from kerbside.sources import files
from kerbside.sources.inputs import Inputs
from kerbside.sources.scratch import spool

# Materialize these views to avoid re-parsing their JSON for every downstream model.
MATERIALIZED_MODELS = ("stg_bus_stops", "stg_bus_routes", "stg_bus_services")


def load_files(
    spark: SparkSession,
    output: str,
    watched_stops: DataFrame | None = None,
    responses: str | None = None,
    pages: str | None = None,
    uploads: str | None = None,
) -> dict[str, DataFrame]:
    """Load the given folders into the raw tables in ``output`` and return all three tables.

    Loading responses requires ``watched_stops``. Each load reports its rejects, and reruns ingest only new data.
    """
    if responses:
        if watched_stops is None:
            raise ValueError(
                "responses can only be loaded with the list of watched stops"
            )
        responses_df = spool(files.read_response_files(spark, responses))
        snapshots.ingest_snapshots(
            Inputs(spark, landed_responses=responses_df, watched_stops=watched_stops),
            output,
        )
    if pages:
        network.refresh_reference(
            Inputs(spark, reference_pages=spool(files.read_page_files(spark, pages))),
            output,
        )
    if uploads:
        uploads_df = spool(files.read_upload_files(spark, uploads))
        itineraries.load_itineraries(
            Inputs(spark, itinerary_uploads=uploads_df), output
        )

    tables = {
        "raw_arrivals": snapshots.raw_table(spark, output),
        "raw_reference": network.reference_table(spark, output),
        "itinerary_legs": itineraries.legs_table(spark, output),
    }
    for table in tables.values():
        table.create_if_absent(table.read())
    return {name: table.read() for name, table in tables.items()}


def build_from_files(
    spark: SparkSession,
    output: str,
    watched_stops: DataFrame | None = None,
    **folders: str,
) -> DataFrame:
    """Run :func:`load_files`, publish the twelve models, and return statistics for the raw tables and models."""
    with defaults_meanwhile(spark, BULK_WRITE_SETTINGS):
        raw_tables = load_files(spark, output, watched_stops, **folders)
        models = Models.over(spark, output)
        for name in MATERIALIZED_MODELS:
            models.use(name, spool(models[name]))
        Warehouse(spark, output).build(models)
    return describe_tables(
        raw_tables | {model.name: models[model.name] for model in MODELS}
    )


def describe_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Return each table's row count and, where applicable, distinct stop and service counts and raw payload bytes."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        df = network.with_record_codes(df) if name == "raw_reference" else df

        def metric_or_null(is_applicable: bool, metric: Column) -> Column:
            return metric if is_applicable else lit(None).cast("long")

        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            metric_or_null(
                "bus_stop_code" in df.columns, count_distinct("bus_stop_code")
            ).alias("n_stops"),
            metric_or_null(
                "service_no" in df.columns, count_distinct("service_no")
            ).alias("n_services"),
            metric_or_null(
                name == "raw_arrivals", expr("coalesce(sum(octet_length(payload)), 0)")
            ).alias("payload_bytes"),
        )

    return union_all(describe_table(name, df) for name, df in tables.items())
