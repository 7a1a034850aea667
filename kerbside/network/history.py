"""SCD Type 2 history of stop, route and service records, with a validity interval for each version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    sort_array,
    struct,
)

from kerbside.functions.clock import local_date
from kerbside.models import facts, feed, staging
from kerbside.operators.ordered import asof_join
from kerbside.operators.slices import TimeSlices
from kerbside.rules import LINE_KEY, SERIES_KEY
from kerbside.sources.schemas import SCHEMAS
from kerbside.sources.scratch import spool
from kerbside.sources.tables import Table

DATASET_KEY = ["feed_id", "dataset"]
RECORD_KEY = [*DATASET_KEY, "record_key"]
HISTORY_SCHEMA = (
    "feed_id bigint, dataset string, record_key string, version_no int, valid_from timestamp, valid_to timestamp, "
    "payload string, bucket int"
)


def build_record_versions(loads: DataFrame) -> DataFrame:
    """Return one row per record version and distinct payload, from full snapshots of each publisher's datasets.

    A version stays valid while consecutive loads contain the key with the same typed values, so formatting changes
    and duplicates have no effect. If loads share a timestamp, only the one with the highest ``load_id`` is used.
    """
    load_window = Window.partitionBy(*DATASET_KEY).orderBy("loaded_at")
    effective_loads = (
        loads.groupBy(*DATASET_KEY, "loaded_at")
        .agg(F.max("load_id").alias("load_id"))
        .select("load_id", lead("loaded_at").over(load_window).alias("replaced_at"))
    )
    records = loads.join(effective_loads, "load_id").selectExpr(
        *DATASET_KEY,
        "loaded_at",
        "replaced_at",
        "explode(array_distinct(records)) AS payload",
    )
    record_snapshots = (
        staging.build_keyed_records(records, "feed_id", "replaced_at", "payload")
        .filter("record_key IS NOT NULL")
        .repartition(*RECORD_KEY)
        .groupBy(*RECORD_KEY, "loaded_at", "replaced_at")
        .agg(
            sort_array(collect_set("content")).alias("contents"),
            collect_list("payload").alias("payloads"),
        )
    )
    record_window = Window.partitionBy(*RECORD_KEY).orderBy("loaded_at")
    is_unchanged = (
        lag(struct("replaced_at", "contents"))
        .over(record_window)
        .eqNullSafe(struct("loaded_at", "contents"))
    )
    return (
        record_snapshots.withColumn("is_new", ~is_unchanged)
        .withColumn("version_no", count_if("is_new").over(record_window).cast("int"))
        .groupBy(*RECORD_KEY, "version_no")
        .agg(
            F.min("loaded_at").alias("valid_from"),
            max_by("replaced_at", "loaded_at").alias("valid_to"),
            min_by("payloads", "loaded_at").alias("payloads"),
        )
        .selectExpr("* EXCEPT (payloads)", "explode(payloads) AS payload")
    )


class NetworkHistory:
    """Stores record ``versions`` and their source ``loads``, which are retained to handle late-arriving loads."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.loads = Table.bucketed(
            spark,
            f"{base_path}/filed_loads",
            f"{SCHEMAS['reference_loads']}, bucket int",
            "feed_id",
        )
        self.versions = Table.bucketed(
            spark, f"{base_path}/network_history", HISTORY_SCHEMA, "feed_id"
        )

    def merge(self, loads: DataFrame) -> None:
        """Append new loads and recompute versions only for the publisher datasets they affect."""
        existing_ids = self.loads.read().select("load_id")
        self.loads.append(
            loads.filter(col("dataset").isin(*feed.DATASETS)).join(
                existing_ids, "load_id", "left_anti"
            )
        )
        affected_datasets = spool(
            self.loads.read(after=self.versions.note("loads_version", 0))
            .select(*DATASET_KEY)
            .distinct()
        )
        if buckets := self.loads.partitions_of(affected_datasets):
            versions = build_record_versions(
                self.loads.read(buckets).join(
                    affected_datasets, DATASET_KEY, "left_semi"
                )
            )
            self.versions.merge(
                versions, affected_datasets, loads_version=self.loads.version()
            )

    def reference_at(self, as_of: Column) -> DataFrame:
        """Return the ``raw_reference`` snapshot at ``as_of``, ready to stage into typed stops, routes and services."""
        is_valid = (col("valid_from") <= as_of) & (
            isnull("valid_to") | (col("valid_to") > as_of)
        )
        return _as_reference(self.versions.read().filter(is_valid)).drop("valid_to")


def _as_reference(versions: DataFrame) -> DataFrame:
    return versions.selectExpr(
        "dataset", "valid_from AS loaded_at", "payload", "valid_to"
    )


def _aggregate_over_time(
    df: DataFrame, keys: list[str], agg_func: str, *columns: str
) -> DataFrame:
    """Apply ``agg_func`` to each column over a key's valid rows, at every timestamp where that set of rows changes."""
    change_points = df.select(
        *keys, explode(array_compact(array("loaded_at", "valid_to"))).alias("since")
    ).distinct()
    is_valid = "loaded_at <= since AND (valid_to IS NULL OR since < valid_to)"
    agg_exprs = [
        expr(f"{agg_func}(if({is_valid}, {name}, NULL)) AS {name}") for name in columns
    ]
    return change_points.join(df, keys).groupBy(*keys, "since").agg(*agg_exprs)


def timetable_change_impact(
    headways: DataFrame, versions: DataFrame, timezone: str
) -> DataFrame:
    """Count the headways exceeding the point-in-time schedule and the current one, per service, date and period."""
    reference = spool(_as_reference(versions.filter("dataset <> 'BusStops'")))
    max_headway_columns = facts.MAX_HEADWAY_COLUMNS
    routes = spool(
        staging.stg_bus_routes(reference, also=["valid_to"]).select(
            *SERIES_KEY, "direction", "loaded_at", "valid_to"
        )
    )
    services = staging.stg_bus_services(reference, also=["valid_to"])
    current_timetables = facts.build_stop_timetables(
        routes.filter("valid_to IS NULL"), services.filter("valid_to IS NULL")
    )
    enriched = spool(
        facts.with_schedule(
            headways.filter("service_no IS NOT NULL"),
            current_timetables,
            "arrived_at",
            timezone,
        ).selectExpr(
            *SERIES_KEY,
            "arrived_at",
            "period",
            "headway_minutes",
            "scheduled_max_minutes AS today",
        )
    )
    for join_keys, changes in (
        (
            SERIES_KEY,
            _aggregate_over_time(routes, list(SERIES_KEY), "min", "direction"),
        ),
        (
            LINE_KEY,
            _aggregate_over_time(
                services, list(LINE_KEY), "max", *max_headway_columns.values()
            ),
        ),
    ):
        slices = TimeSlices.measure(enriched, join_keys[0], "arrived_at")
        enriched = spool(
            asof_join(
                enriched, changes, join_keys, "arrived_at", "since", None, slices
            ).drop("since")
        )

    past_max_headway = (
        "CASE period "
        + " ".join(
            f"WHEN '{period}' THEN {name}"
            for period, name in max_headway_columns.items()
        )
        + " END"
    )
    exceeds_schedule = {
        name: expr(f"coalesce(headway_minutes > {name}, false)")
        for name in ("past", "today")
    }
    return (
        enriched.withColumn("past", expr(past_max_headway))
        .groupBy(
            "service_no",
            local_date("arrived_at", timezone).alias("local_date"),
            "period",
        )
        .agg(
            count("*").alias("n_headways"),
            count("past").alias("n_scheduled"),
            count_if(exceeds_schedule["past"]).alias("n_over"),
            count_if(exceeds_schedule["today"]).alias("n_over_current"),
            expr("count_if(NOT past <=> today) AS n_rescheduled"),
            count_if(exceeds_schedule["past"] != exceeds_schedule["today"]).alias(
                "n_misjudged"
            ),
        )
    )
