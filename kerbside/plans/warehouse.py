"""Build and publish the twelve models, each from its published upstream dependencies."""

from __future__ import annotations

import logging
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.clock import utc_date
from kerbside.models.catalog import Models
from kerbside.quality.checks import CHECKS, quality_report
from kerbside.sources.inputs import Inputs
from kerbside.sources.storage import Folder
from kerbside.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelSpec:
    """A model's name, layer, materialization (``table`` or ``view``) and upstream dependencies."""

    name: str
    layer: str
    materialized: str
    needs: tuple[str, ...] = ()


@dataclass(frozen=True)
class BuildResult:
    """A model's build status: ``passed``, ``failed`` or ``skipped``. Skipped models have no counts."""

    model: ModelSpec
    status: str
    n_rows: int | None = None
    n_failed_checks: int | None = None


MODELS = (
    ModelSpec("stg_arrivals", "staging", "table"),
    ModelSpec("stg_bus_stops", "staging", "view"),
    ModelSpec("stg_bus_routes", "staging", "view"),
    ModelSpec("stg_bus_services", "staging", "view"),
    ModelSpec("int_bus_polls", "intermediate", "view", ("stg_arrivals",)),
    ModelSpec("int_bus_observations", "intermediate", "table", ("int_bus_polls",)),
    ModelSpec(
        "dim_stops",
        "marts",
        "table",
        ("stg_bus_stops", "stg_bus_routes", "stg_arrivals"),
    ),
    ModelSpec(
        "dim_routes",
        "marts",
        "table",
        ("stg_bus_stops", "stg_bus_routes", "stg_bus_services"),
    ),
    ModelSpec("commute_legs", "marts", "table", ("dim_routes",)),
    ModelSpec("fct_bus_calls", "marts", "table", ("int_bus_observations",)),
    ModelSpec("fct_predictions", "marts", "table", ("fct_bus_calls",)),
    ModelSpec("fct_headways", "marts", "table", ("fct_bus_calls", "dim_routes")),
)

DATE = "utc_date"
PARTITION_TIME_COLUMNS = {
    "stg_arrivals": "polled_at",
    "int_bus_observations": "polled_at",
    "fct_bus_calls": "last_seen_at",
    "fct_predictions": "polled_at",
    "fct_headways": "arrived_at",
}


class Warehouse:
    """The published models in one folder. Tables store their rows; views store only references to their sources.

    With ``by_date``, time-series tables are partitioned by an added ``utc_date`` column, so queries over a long
    history can prune partitions. This costs the build one extra shuffle per tracked table.
    """

    def __init__(self, spark: SparkSession, folder: str, by_date: bool = False):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.by_date = by_date

    def table(self, name: str) -> Table:
        if not (self.by_date and name in PARTITION_TIME_COLUMNS):
            return Table(self.spark, self.folder / name)
        needs_shuffle = name != "stg_arrivals"
        return Table(
            self.spark,
            self.folder / name,
            None,
            DATE,
            utc_date(PARTITION_TIME_COLUMNS[name]),
            regroup=needs_shuffle,
        )

    def build(
        self, models: Models, gated: bool = False, count_rows: bool = True
    ) -> list[BuildResult]:
        """Rebuild every model, running independent models concurrently.

        If ``gated``, each model's checks run after it is published, and models downstream of a failure are skipped
        and keep their previous version. Computing ``n_rows`` takes an extra scan of each table and re-evaluates each
        view; pass ``count_rows=False`` to skip it.
        """
        futures: dict[str, Future[BuildResult]] = {}

        def build_when_ready(model: ModelSpec) -> BuildResult:
            if any(futures[name].result().status != "passed" for name in model.needs):
                return BuildResult(model, "skipped")
            df = self._publish(model, models)
            n_rows = df.count() if count_rows else None
            n_failed = _count_failed_checks(model, models) if gated else 0
            return BuildResult(
                model, "failed" if n_failed else "passed", n_rows, n_failed
            )

        with ThreadPoolExecutor(len(MODELS)) as pool:
            for model in MODELS:
                futures[model.name] = pool.submit(
                    inheritable_thread_target(self.spark)(build_when_ready), model
                )
        return [future.result() for future in futures.values()]

    def attach(self) -> dict[str, DataFrame]:
        """Register the published models as temporary views in this session and return them by name."""
        published = {}
        for model in MODELS:
            if model.materialized == "table" and self.table(model.name).version():
                published[model.name] = self.table(model.name).read()
            elif view_files := self._view_records(model):
                metadata = self.folder.read_marker(f"{model.name}/{view_files[-1]}")
                models = Models(Inputs(self.spark, metadata["inputs"]))
                for name, version in metadata["tables"].items():
                    models.use(name, self.table(name).read(as_of=version))
                published[model.name] = models[model.name]
        for name, df in published.items():
            df.createOrReplaceTempView(name)
        return published

    def _view_records(self, model: ModelSpec) -> list[str]:
        return [
            name for name in self.folder.names(model.name) if name.endswith(".view")
        ]

    def _publish(self, model: ModelSpec, models: Models) -> DataFrame:
        df = models[model.name]
        if model.materialized == "table":
            table = self.table(model.name)
            table.overwrite(df)
            df = table.read()
            models.use(model.name, df.drop(DATE))
        else:
            metadata = {
                "inputs": models.inputs.folders,
                "tables": {name: self.table(name).version() for name in model.needs},
            }
            self.folder.write_marker(
                f"{model.name}/{len(self._view_records(model)) + 1:09d}.view", metadata
            )
        df.createOrReplaceTempView(model.name)
        return df


def _count_failed_checks(model: ModelSpec, models: Models) -> int:
    checks = [check for check in CHECKS if check.model == model.name]
    results = quality_report(models, checks).collect() if checks else []
    for result in results:
        if result.failures:
            log.warning(
                "%s %s: %s, %d violations",
                model.name,
                result.check_name,
                result.status,
                result.failures,
            )
    return sum(result.status == "fail" for result in results)
