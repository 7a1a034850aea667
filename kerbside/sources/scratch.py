"""Materialize intermediate results under ``spark.checkpoint.dir`` so they survive executor loss."""

from __future__ import annotations

import atexit
import posixpath
import re
import shutil
import tempfile
import threading
import uuid
from functools import cache
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.storage import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. Configuring one is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_dir_lock:
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and posixpath.normpath(urlparse(configured_dir).path or "/")
            not in current_dir
        ):
            sc.setCheckpointDir(configured_dir or _create_local_dir(sc.master))
        return sc.getCheckpointDir()


def _create_local_dir(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="kerbside-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


@cache
def _create_spool_dir(spark: SparkSession) -> str:
    return Folder(spark, get_checkpoint_dir(spark)).make_temporary("spool")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so the result can be reused without recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet and read them back.

    A checkpoint inherits its plan's size estimate, which grows without bound over repeated joins. Parquet
    files give accurate size statistics and support column pruning.
    """
    spark = rows.sparkSession
    path = f"{_create_spool_dir(spark)}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this run under the checkpoint directory."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"
    )
