"""Flag raw rows that would fail staging or its checks, so a build can continue with the valid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, struct, unix_micros

from kerbside.models import feed, staging
from kerbside.operators.joins import union_all
from kerbside.rules import POLL_KEY
from kerbside.sources.scratch import spool


def screen_arrivals(raw: DataFrame) -> DataFrame:
    """Return ``raw_arrivals`` with a quarantine ``reason`` column, which is null for valid rows.

    Row-level checks run during the scan. Only polls whose staged keys could collide with another poll's are exploded.
    """
    slot_structs = ", ".join(
        f"struct(service.ServiceNo || '|{slot}' AS key, service.{field} AS bus)"
        for slot, field in feed.SLOTS.items()
    )
    field_checks = feed.MALFORMED_FIELD_CHECKS["arrivals"]
    services_sql = feed.services("payload", list(field_checks))
    slots_sql = f"flatten(transform({services_sql}, service -> array({slot_structs})))"
    # Timestamps are the most expensive fields to parse, so skip their check: a slot that has one but was not staged
    # must be malformed.
    malformed_conditions = [
        check(f"slot.bus.{name}")
        for name, check in field_checks.items()
        if name != "EstimatedArrival"
    ]
    reason_sql = f"""CASE
        WHEN slots IS NULL THEN if({feed.is_json_object("payload")}, NULL, 'unreadable')
        WHEN size(filter(slots, slot -> slot.bus.EstimatedArrival <> '')) > size(staged) THEN 'unreadable'
        WHEN exists(slots, slot -> {" OR ".join(malformed_conditions)}) THEN 'unreadable'
        WHEN exists(staged, slot -> slot.key IS NULL OR isnull({feed.is_monitored("slot.bus")})) THEN 'missing_value'
        WHEN size(array_distinct(staged.key)) < size(staged) THEN 'repeats_itself'
    END"""
    screened = spool(
        raw.selectExpr("*", f"{slots_sql} AS slots")
        .selectExpr(
            "*",
            f"filter(slots, slot -> {feed.estimated_arrival('slot.bus')} IS NOT NULL) AS staged",
        )
        .selectExpr(*raw.columns, f"{reason_sql} AS reason", "staged.key AS keys")
    )

    # Keys are compared as pipe-delimited strings, so stop codes with the same prefix before the first pipe can collide.
    valid_polls = screened.filter("reason IS NULL").selectExpr(
        "id", *POLL_KEY, "keys", "split_part(bus_stop_code, '|', 1) AS stem"
    )
    collision_groups = spool(
        valid_polls.groupBy("polled_at", "stem").count().filter("count > 1")
    )
    keys = spool(
        valid_polls.join(collision_groups, ["polled_at", "stem"])
        .withColumn("key", explode("keys"))
        .selectExpr("id", "polled_at", "bus_stop_code || '|' || key AS key")
    )
    min_ids = keys.groupBy("polled_at", "key").agg(F.min("id").alias("preferred"))
    duplicates = (
        keys.join(min_ids, ["polled_at", "key"])
        .filter("id > preferred")
        .selectExpr("id", "'duplicate' AS fate")
    )
    return screened.join(spool(duplicates.distinct()), "id", "left").selectExpr(
        *raw.columns, "coalesce(reason, fate) AS reason"
    )


def screen_reference(raw: DataFrame) -> DataFrame:
    """Return ``raw_reference`` with a quarantine ``reason`` column, which is null for valid rows.

    Deduplication keeps the most recently loaded record per key, breaking ties by the payload that sorts first.
    """
    reason_sql = "CASE WHEN is_unreadable THEN 'unreadable' WHEN record_key IS NULL OR lacks_stop THEN 'missing_value' END"
    screened = spool(
        staging.build_keyed_records(raw, "payload").selectExpr(
            *raw.columns,
            "record_key",
            f"{reason_sql} AS reason",
            "monotonically_increasing_id() AS row",
        )
    )
    key = ["dataset", "record_key"]
    preferred_row = F.min(struct(-unix_micros("loaded_at"), "payload", "row"))[
        "row"
    ].alias("preferred")
    duplicates = (
        screened.filter("reason IS NULL")
        .groupBy(*key)
        .agg(preferred_row, count("*").alias("n"))
        .filter("n > 1")
    )
    flagged = screened.join(spool(duplicates), key, "left").selectExpr(
        *raw.columns,
        "coalesce(reason, if(row <> preferred, 'duplicate', NULL)) AS reason",
    )
    return union_all([flagged, raw.filter(~col("dataset").isin(*feed.DATASETS))])
