"""Archive of the raw history, partitioned by UTC poll date so each day can be read or overwritten independently."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, octet_length

from kerbside.functions.clock import utc_date
from kerbside.sources.tables import Table


def archive_table(spark: SparkSession, folder: str) -> Table:
    return Table(
        spark,
        f"{folder}/raw_archive",
        None,
        "poll_date",
        utc_date("polled_at"),
        regroup=False,
    )


def archive_dates(
    raw: DataFrame, table: Table, dates: Sequence[date | str] | None = None
) -> None:
    """Overwrite the given date partitions (default: all dates in ``raw``). Payloads are written without a shuffle."""
    if dates is None:
        table.overwrite_partitions(raw, table.partitions_of(raw))
    else:
        partition_dates = [date.fromisoformat(str(day)) for day in dates]
        table.overwrite_partitions(
            raw.filter(utc_date("polled_at").isin(partition_dates)), partition_dates
        )


def build_manifest(archived: DataFrame) -> DataFrame:
    """Summarise each archived date for reconciliation with its source. Payload sizes are in UTF-8 bytes."""
    sizes = archived.withColumn("size", octet_length("payload")).drop("payload")
    return sizes.groupBy("poll_date").agg(
        count("*").alias("n_rows"),
        count_distinct("bus_stop_code").alias("n_stops"),
        count_distinct("collector_id", "polled_at").alias("n_snapshots"),
        F.sum("size").alias("payload_bytes"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
    )
