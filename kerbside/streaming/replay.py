"""Replay historical data through a streaming job, for backfills and trial runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, percentile_approx, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from kerbside.sources.inputs import compute_fingerprint
from kerbside.sources.storage import Folder
from kerbside.sources.tables import COMMIT_COLUMN, Table
from kerbside.streaming.batches import run_stream

BATCHES_SETTING = "spark.kerbside.replayBatches"
DEFAULT_BATCHES = 3
MIN_ROWS_PER_FILE = 2000


def _write_range_batches(
    df: DataFrame, order: str, path: str, fingerprint: str
) -> None:
    """Write similarly sized range batches, each in enough files to use every core. Equal values share a batch."""
    spark = df.sparkSession
    n_batches = int(spark.conf.get(BATCHES_SETTING, str(DEFAULT_BATCHES)))
    order_value = (
        unix_micros(order) if dict(df.dtypes)[order] == "timestamp" else col(order)
    )
    quantiles = [(n + 1) / n_batches for n in range(n_batches)]
    n_rows, upper_bounds = df.agg(
        count("*"), percentile_approx(order_value, quantiles)
    ).first()
    batch = sum(
        ((order_value > bound).cast("int") for bound in (upper_bounds or [])[:-1]),
        lit(0),
    )
    rows_per_file = max(
        n_rows // (n_batches * spark.sparkContext.defaultParallelism), MIN_ROWS_PER_FILE
    )
    Table(
        spark, path, None, "batch", batch, regroup=False, rows_per_file=rows_per_file
    ).append(df, input=fingerprint)


class Replay:
    """Splits a table into batches by ranges of ``order`` and moves them one at a time into a streaming source folder.

    The initial split needs no sort or shuffle. A replay reopened on the same folder resumes with the pending
    batches, followed by any new rows. The first column is the key used to detect new rows.
    """

    def __init__(self, df: DataFrame, order: str, folder: str):
        spark, key = df.sparkSession, df.columns[0]
        self._folder = Folder(spark, folder)
        self._folder.make("landed")
        self._waiting = Table(spark, self._folder / "waiting")
        if (fingerprint := compute_fingerprint(df, key)) != self._waiting.note("input"):
            if self._waiting.version():
                existing_paths = [
                    self._folder / name for name in ("landed", *self._ranges().values())
                ]
                existing_df = spark.read.schema(df.schema).parquet(
                    *existing_paths, recursiveFileLookup=True
                )
                df = df.join(existing_df.select(key), key, "left_anti")
            _write_range_batches(df, order, self._waiting.folder.path, fingerprint)
        self.stream = spark.readStream.schema(df.schema).parquet(
            self._folder / "landed", recursiveFileLookup=True
        )

    def _ranges(self) -> dict[str, str]:
        """Return the folders of the pending batches, oldest first, keyed by destination name."""
        live_partitions = self._waiting.last_commit().live
        batches = sorted(
            (commit, int(batch))
            for batch, commits in live_partitions.items()
            for commit in commits
        )
        folders = {
            f"{commit}-{batch}": f"waiting/{COMMIT_COLUMN}={commit}/batch={batch}"
            for commit, batch in batches
        }
        return {
            name: folder
            for name, folder in folders.items()
            if self._folder.exists(folder)
        }

    def land_next(self) -> bool:
        """Move the next pending batch into the source folder. Return whether a batch was moved."""
        for name, folder in self._ranges().items():
            self._folder.rename(folder, f"landed/{name}")
            return True
        return False


def run_replays(writer: DataStreamWriter, *replays: Replay) -> None:
    """Run a job until its replays are exhausted, landing one batch from each before every micro-batch."""
    has_run = False
    while any([replay.land_next() for replay in replays]) or not has_run:
        run_stream(writer)
        has_run = True
