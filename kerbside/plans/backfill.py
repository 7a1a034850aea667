"""Backfill the stored fact tables for a date range from the raw archive."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from kerbside.functions.clock import utc_date
from kerbside.ingest.archive import archive_table
from kerbside.models.catalog import Models
from kerbside.operators.joins import union_all
from kerbside.operators.tasks import spread
from kerbside.plans.warehouse import DATE, PARTITION_TIME_COLUMNS, Warehouse
from kerbside.rules import SERIES_KEY, Rules
from kerbside.session import BULK_WRITE_SETTINGS, defaults_meanwhile
from kerbside.sources.inputs import Inputs
from kerbside.sources.tables import Table

FACT_TABLES = ("fct_bus_calls", "fct_predictions", "fct_headways")
# Row count estimates for each fact table, derived from fct_bus_calls. Only used to size partitions.
FACT_ROW_COUNT_EXPRS = (
    "count(*) AS fct_bus_calls",
    "sum(n_sightings) AS fct_predictions",
    "count(arrived_at) AS fct_headways",
)


class FactsBackfill:
    """Backfills date-partitioned fact tables from the archive in the same directory. ``inputs`` supplies network data.

    Each table records the dates completed for the current rules and archive version in the commit that overwrites them.
    """

    def __init__(self, inputs: Inputs, base_dir: str):
        self.inputs, spark = inputs, inputs.spark
        self.archive = archive_table(spark, base_dir)
        self.tables = {
            name: Warehouse(spark, base_dir, by_date=True).table(name)
            for name in FACT_TABLES
        }

    def run(self, start_date: date, end_date: date) -> None:
        """Overwrite pending partitions from ``start_date`` to ``end_date`` inclusive, leaving other files untouched.

        Sessions are numbered from a series' first poll and a bus call may extend past the range, so tracking runs
        over the full archive, once for all tables.
        """
        days = {
            str(start_date + timedelta(days=n))
            for n in range((end_date - start_date).days + 1)
        }
        models = None
        fingerprint = f"{Rules.of(self.inputs.spark)}, archive {self.archive.version()}"
        with ExitStack() as stack:
            for name, table in self.tables.items():
                if table.version() and table.last_commit().partition_by != DATE:
                    raise ValueError(
                        f"{name} is not split by date, so its dates cannot be replaced"
                    )
                progress = table.note("backfill", {})
                if progress.get("basis") != fingerprint:
                    progress = {
                        "basis": fingerprint,
                        "from_version": table.version(),
                        "done": [],
                    }
                if pending_days := sorted(days - set(progress["done"])):
                    models = models or stack.enter_context(self._tracked_archive())
                    df = models[name].filter(
                        utc_date(PARTITION_TIME_COLUMNS[name]).isin(
                            [date.fromisoformat(day) for day in pending_days]
                        )
                    )
                    progress = progress | {
                        "done": sorted([*progress["done"], *pending_days])
                    }
                    table.spanning(pending_days).overwrite_partitions(
                        df, pending_days, backfill=progress
                    )

    @contextmanager
    def _tracked_archive(self) -> Iterator[Models]:
        models = Models(
            self.inputs.replacing(raw_arrivals=self.archive.read().drop("poll_date"))
        )
        with defaults_meanwhile(
            self.inputs.spark, BULK_WRITE_SETTINGS
        ), models.keep_tracking():
            yield models

    def report(self) -> DataFrame:
        """Return pre-backfill and current row counts per table and date. Only overwritten partitions are diffed."""
        calls = self.tables["fct_bus_calls"]
        row_estimates = (
            _read_before_and_after(calls, _progress(calls)["done"])
            .selectExpr(*FACT_ROW_COUNT_EXPRS)
            .first()
        )
        count_dfs = [
            df.select(lit(name).alias("model"), DATE, "n_old", "n_new")
            for name, table in self.tables.items()
            for df in _iter_row_counts(
                table, PARTITION_TIME_COLUMNS[name], row_estimates[name] or 0
            )
        ]
        return (
            union_all(count_dfs)
            .groupBy("model", col(DATE).alias("fact_date"))
            .agg(
                expr("sum(n_old) AS n_before"),
                expr("sum(n_new) AS n_after"),
                expr("sum(greatest(n_old - n_new, 0)) AS n_removed"),
                expr("sum(greatest(n_new - n_old, 0)) AS n_added"),
            )
        )


def _progress(table: Table) -> dict[str, Any]:
    return table.note("backfill", {"from_version": table.version(), "done": []})


def _read_before_and_after(table: Table, days: Collection[str]) -> DataFrame:
    """Read the given date partitions at the pre-backfill version (``old`` = 1) and the current one (``old`` = 0)."""
    versions = [(_progress(table)["from_version"], 1), (table.version(), 0)]
    return union_all(
        table.read(days, as_of=version).withColumn("old", lit(is_old))
        for version, is_old in versions
        if version
    )


def _iter_row_counts(
    table: Table, time_col: str, estimated_rows: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of row groups with their date, pre-backfill count (``n_old``) and current count (``n_new``).

    Partitions with the same files in both versions are read once. Those changed by another job are counted, not diffed.
    """
    progress = _progress(table)
    count_exprs = F.sum("old").alias("n_old"), F.sum(1 - col("old")).alias("n_new")
    overwritten = _read_before_and_after(table, progress["done"])
    yield spread(overwritten, estimated_rows, *SERIES_KEY, time_col).groupBy(
        *overwritten.columns[:-1]
    ).agg(*count_exprs)

    old_partitions = table.last_commit(progress["from_version"]).live
    new_partitions = table.last_commit().live
    not_backfilled = ~col(DATE).cast("string").isin(progress["done"])
    unchanged_days = {
        day for day in new_partitions if new_partitions[day] == old_partitions.get(day)
    }
    yield table.read(unchanged_days).filter(not_backfilled).selectExpr(
        DATE, "1L AS n_old", "1L AS n_new"
    )
    if changed_days := {*old_partitions, *new_partitions} - {
        *unchanged_days,
        *progress["done"],
    }:
        yield _read_before_and_after(table, changed_days).filter(
            not_backfilled
        ).groupBy(DATE).agg(*count_exprs)
