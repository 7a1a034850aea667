"""Helpers for inspecting the query plans of a job's intermediate steps."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from types import ModuleType
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


def get_physical_plan(rows: DataFrame) -> str:
    return re.sub(r"#\d+L?", "", rows._jdf.queryExecution().executedPlan().toString())


def shuffles(rows: DataFrame) -> list[tuple[str, int]]:
    """Return the keys and partition count of each hash-partitioned shuffle, last shuffle first."""
    return [
        (keys, int(n))
        for keys, n in re.findall(
            r"Exchange hashpartitioning\((.*), (\d+)\)", get_physical_plan(rows)
        )
    ]


@contextmanager
def writes() -> Iterator[dict[str, DataFrame]]:
    """Capture the DataFrames written to Parquet within the context, keyed by output path."""
    dfs_by_path = {}
    original_write = DataFrameWriter.parquet

    def capture_write(
        writer: DataFrameWriter, path: str, *args: object, **options: object
    ) -> None:
        dfs_by_path[path] = writer._df
        original_write(writer, path, *args, **options)

    with mock.patch.object(DataFrameWriter, "parquet", capture_write):
        yield dfs_by_path


def capture_step_input(
    module: ModuleType, step_name: str, job: Callable[[], object]
) -> DataFrame:
    """Interrupt the job at its first call to the named step and return that step's input DataFrame."""
    with mock.patch.object(
        module, step_name, side_effect=InterruptedError
    ) as mock_step, pytest.raises(InterruptedError):
        job()
    return mock_step.call_args.args[0]
