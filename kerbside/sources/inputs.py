"""Lookup and fingerprinting of a job's input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from kerbside.session import apply_defaults
from kerbside.sources.schemas import SCHEMAS, column_types
from kerbside.sources.storage import Folder
from kerbside.sources.tables import Table

DataDir = str | Sequence[str]


def fingerprint_expr(*columns: str) -> Column:
    """Return an aggregate expression that hashes the given columns, independent of row order."""
    return F.hex(xxhash64(count("*"), F.sum(xxhash64(*columns).cast("decimal(38,0)"))))


def compute_fingerprint(df: DataFrame, *columns: str) -> str:
    """Compute a content hash of ``df``, used to distinguish new input from input that was already processed."""
    return df.agg(fingerprint_expr(*(columns or df.columns))).first()[0]


class Inputs:
    """Input tables accessed by name, as in ``inputs["raw_arrivals"]``.

    A name resolves to ``NAME.parquet`` or a :class:`Table` called ``NAME`` in the first folder that has either, so
    one job's output folder can be prepended to the next job's search path. DataFrames passed as keyword arguments
    take precedence.
    """

    def __init__(
        self, spark: SparkSession, data_dir: DataDir = (), **tables: DataFrame
    ):
        self.spark = apply_defaults(spark)
        self.folders = [
            str(folder)
            for folder in (
                data_dir if isinstance(data_dir, (list, tuple)) else [data_dir]
            )
        ]
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    def replacing(self, **tables: DataFrame) -> Inputs:
        return Inputs(self.spark, self.folders, **self._tables | tables)

    def __contains__(self, name: str) -> bool:
        try:
            return self[name] is not None
        except FileNotFoundError:
            return False

    def _read(self, name: str) -> DataFrame:
        schema = SCHEMAS[name]
        for path in self.folders:
            folder = Folder(self.spark, path)
            if (
                folder.exists(name)
                and (table := Table(self.spark, folder / name)).version()
            ):
                return table.read().select(*column_types(schema))
            if folder.exists(f"{name}.parquet"):
                return self.spark.read.schema(schema).parquet(
                    folder / f"{name}.parquet"
                )
        raise FileNotFoundError(f"no table {name} in {self.folders}")
