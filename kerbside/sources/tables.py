"""Versioned Parquet tables with atomic commits.

Every write goes to a new ``commit=N`` directory, which readers ignore until its commit marker exists.
Each marker lists all directories in the snapshot, so readers only need the latest one. Files are never modified
or deleted, so a failed write leaves the table unchanged and readers get snapshot isolation.
Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sized
from copy import copy
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from kerbside.operators.joins import join_null_safe
from kerbside.sources.storage import Folder
from kerbside.sources.summaries import to_struct_type, create_local_dataframe

COMMIT_COLUMN = "commit"
COMMIT_MARKER = "_COMMITTED"
# Preserves each row's original commit number in compacted files.
FIRST_COMMIT_COLUMN = "first_commit"
BUCKETS_SETTING = "spark.kerbside.buckets"
DEFAULT_BUCKETS = 8
# Up to this many partitions, writing one file per task per partition is cheaper than a full shuffle.
FEW_PARTITIONS_THRESHOLD = 8


@dataclass(frozen=True)
class Commit:
    """Snapshot metadata for a committed write.

    ``live`` maps each partition value to the commits that hold its rows (the key is ``""`` for an unpartitioned
    table). ``rewritten`` is the number of the latest overwrite commit, whether full or per partition.
    """

    number: int = 0
    rewritten: int = 0
    tag: str | None = None
    schema: dict[str, Any] | None = None
    partition_by: str | None = None
    live: dict[str, list[int]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def partitions(self) -> list[str]:
        return sorted(filter(None, self.live))

    def as_marker(self) -> dict[str, Any]:
        """Serialize to a marker, encoding consecutive commits as ``[first, last]`` so repeated appends keep it small."""
        return vars(self) | {
            "live": {
                value: _encode_ranges(versions) for value, versions in self.live.items()
            }
        }

    @classmethod
    def from_marker(cls, marker: dict[str, Any]) -> Commit:
        return cls(
            **marker
            | {
                "live": {
                    value: _decode_ranges(ranges)
                    for value, ranges in marker["live"].items()
                }
            }
        )


def _encode_ranges(versions: Iterable[int]) -> list[list[int]]:
    ranges = []
    for version in versions:
        if ranges and ranges[-1][1] == version - 1:
            ranges[-1][1] = version
        else:
            ranges.append([version, version])
    return ranges


def _decode_ranges(ranges: Iterable[list[int] | int]) -> list[int]:
    """Expand inclusive ranges into commit numbers. Markers may also list individual commits."""
    return [
        version
        for entry in ranges
        for version in (
            [entry] if isinstance(entry, int) else range(entry[0], entry[1] + 1)
        )
    ]


def _parse_partition_values(dir_names: Iterable[str], column: str) -> list[str]:
    return [
        name.removeprefix(f"{column}=")
        for name in dir_names
        if name.startswith(f"{column}=")
    ]


class Table:
    """A versioned table at ``path``, optionally partitioned by one date or integer column.

    ``schema`` allows a table with no commits to be read as empty. ``partition_value`` derives the partition column
    on write. Rows are rebalanced by that column first, so that tasks do not each write a file to every partition;
    ``regroup=False`` skips that shuffle for large rows that already arrive in time order. ``rows_per_file`` caps the
    records per output file. A write that repeats the latest ``tag`` is a no-op, which makes retries idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType | None = None,
        partition_by: str | None = None,
        partition_value: Column | None = None,
        regroup: bool = True,
        rows_per_file: int | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = partition_by
        self._schema = schema
        self._partition_value = partition_value
        self._regroup = regroup
        self._options = {"compression": "zstd"} | (
            {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        )
        self._layout: dict[str, Any] = {}
        self._last_read = Commit()
        self._last_folder = max(
            map(int, _parse_partition_values(self.folder.names(), COMMIT_COLUMN)),
            default=0,
        )

    @classmethod
    def bucketed(
        cls, spark: SparkSession, path: str, schema: str | StructType, bucket_key: str
    ) -> Table:
        """Return a table hash-partitioned by ``bucket_key``. The first write fixes the number of buckets."""
        table = cls(spark, path, schema, "bucket")
        n_buckets = table.note(
            "buckets", int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        )
        table._partition_value = pmod(xxhash64(bucket_key), lit(n_buckets)).cast("int")
        table._layout = {"buckets": n_buckets}
        return table

    def spanning(self, partitions: Sized) -> Table:
        """Return a copy that skips the rebalance shuffle if the write is expected to touch only a few ``partitions``."""
        table = copy(self)
        table._regroup = self._regroup and len(partitions) > FEW_PARTITIONS_THRESHOLD
        return table

    def last_commit(self, as_of: int | None = None) -> Commit:
        """Return the latest commit at or before version ``as_of``, or an empty ``Commit`` if there is none."""
        for version in range(self._newest_folder() if as_of is None else as_of, 0, -1):
            marker_path = f"{COMMIT_COLUMN}={version}/{COMMIT_MARKER}"
            if version != self._last_read.number and self.folder.exists(marker_path):
                self._last_read = Commit.from_marker(
                    self.folder.read_marker(marker_path)
                )
            if version == self._last_read.number:
                return self._last_read
        return Commit()

    def version(self) -> int:
        """Return the latest commit number, or 0 if the table has no commits."""
        return self.last_commit().number

    def note(self, key: str, default: Any = None) -> Any:
        """Return a commit metadata value, such as an input offset. ``overwrite`` clears earlier metadata."""
        return self.last_commit().notes.get(key, default)

    def has(self, tag: str | None) -> bool:
        """Return whether ``tag`` matches the latest tagged commit."""
        return tag is not None and tag == self.last_commit().tag

    def read(
        self,
        partitions: Iterable[Any] | None = None,
        after: int = 0,
        as_of: int | None = None,
        with_commit: bool = False,
    ) -> DataFrame:
        """Read version ``as_of``, optionally limited to ``partitions`` or to rows written after version ``after``."""
        snapshot = self.last_commit(as_of)
        if snapshot.schema is None and self._schema is None:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        schema = (
            StructType.fromJson(snapshot.schema)
            if snapshot.schema
            else to_struct_type(self._schema)
        )
        paths = [
            self.folder
            / (
                f"{COMMIT_COLUMN}={version}/{snapshot.partition_by}={value}"
                if value
                else f"{COMMIT_COLUMN}={version}"
            )
            for value in (
                snapshot.live
                if partitions is None
                else sorted(set(map(str, partitions)))
            )
            for version in snapshot.live.get(value, [])
            if version > after
        ]
        read_schema = StructType(
            [
                *schema,
                StructField(FIRST_COMMIT_COLUMN, LongType()),
                StructField(COMMIT_COLUMN, LongType()),
            ]
        )
        if paths:
            df = (
                self.spark.read.schema(read_schema)
                .option("basePath", self.folder.path)
                .parquet(*paths)
            )
        else:
            df = create_local_dataframe(self.spark, [], read_schema)
        df = df.withColumn(COMMIT_COLUMN, coalesce(FIRST_COMMIT_COLUMN, COMMIT_COLUMN))
        return (df.filter(col(COMMIT_COLUMN) > after) if after else df).select(
            *schema.names, *[COMMIT_COLUMN] * with_commit
        )

    def appended_between(self, after: int, as_of: int) -> DataFrame | None:
        """Return the rows appended between two versions, or ``None`` if a full read is required."""
        is_append_only = self.last_commit(as_of).rewritten <= after
        return self.read(after=after, as_of=as_of) if after and is_append_only else None

    def overwrite(self, df: DataFrame, tag: str | None = None, **notes: Any) -> None:
        self._write(df, None, tag, notes)

    def append(self, df: DataFrame, tag: str | None = None, **notes: Any) -> None:
        self._write(df, [], tag, notes)

    def create_if_absent(self, df: DataFrame) -> None:
        if not self.version():
            self.overwrite(df)

    def overwrite_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[Any],
        tag: str | None = None,
        **notes: Any,
    ) -> None:
        """Overwrite ``partitions``, clearing any with no rows in ``df``. Files in other partitions are untouched."""
        self._write(df, sorted(map(str, partitions)), tag, notes)

    def merge(
        self,
        df: DataFrame,
        delete_keys: DataFrame,
        tag: str | None = None,
        **notes: Any,
    ) -> None:
        """Upsert by deleting the rows that match ``delete_keys`` on all of its columns and inserting ``df``.

        Only the partitions that ``delete_keys`` maps to are rewritten. ``delete_keys`` is evaluated twice.
        """
        if self.has(tag):
            return
        affected_partitions = self.partitions_of(delete_keys)
        retained_rows = join_null_safe(
            self.read(affected_partitions),
            delete_keys,
            delete_keys.columns,
            "left_anti",
        )
        self.overwrite_partitions(
            retained_rows.unionByName(self._with_partition(df)),
            affected_partitions,
            tag,
            **notes,
        )

    def compact(self, partition: str, n_files: int) -> None:
        """Compact one partition into ``n_files`` files.

        Rows keep their original commit number, so incremental readers see no duplicates. Files are written to a
        staging directory and only then assigned a version, so appends made during compaction are preserved.
        """
        base_commit = self.last_commit()
        staging_dir = f"draft-{uuid.uuid4().hex}"
        df = self.read(
            [partition], as_of=base_commit.number, with_commit=True
        ).withColumnRenamed(COMMIT_COLUMN, FIRST_COMMIT_COLUMN)
        df.repartition(n_files).write.parquet(
            self.folder / staging_dir, partitionBy=base_commit.partition_by
        )

        latest_commit = self.last_commit()
        new_version = self._newest_folder() + 1
        if latest_commit.rewritten > base_commit.number:
            raise RuntimeError(
                f"{self.folder.path} was rewritten while it was being compacted"
            )
        self.folder.rename(staging_dir, f"{COMMIT_COLUMN}={new_version}")
        appended_versions = [
            version
            for version in latest_commit.live[partition]
            if version > base_commit.number
        ]
        self._finish(
            replace(
                latest_commit,
                number=new_version,
                live=latest_commit.live
                | {partition: [*appended_versions, new_version]},
            )
        )

    def partitions_of(self, *dfs: DataFrame) -> list[str]:
        """Return the distinct non-null partition values in ``dfs``. Only one value per partition is collected."""
        values = self._with_partition(dfs[0]).select(self.partition_by)
        for df in dfs[1:]:
            values = values.union(self._with_partition(df).select(self.partition_by))
        return sorted(str(value) for (value,) in values.dropna().distinct().collect())

    def unused_folders(self) -> list[str]:
        """List unreferenced commit directories. Their data files can be deleted once readers of older versions finish."""
        live_versions = {
            str(version)
            for versions in self.last_commit().live.values()
            for version in versions
        }
        return [
            self.folder / f"{COMMIT_COLUMN}={n}"
            for n in _parse_partition_values(self.folder.names(), COMMIT_COLUMN)
            if n not in live_versions
        ]

    def _newest_folder(self) -> int:
        while self.folder.exists(f"{COMMIT_COLUMN}={self._last_folder + 1}"):
            self._last_folder += 1
        return self._last_folder

    def _with_partition(self, df: DataFrame) -> DataFrame:
        if self._partition_value is None or self.partition_by in df.columns:
            return df
        return df.withColumn(self.partition_by, self._partition_value)

    def _write(
        self,
        df: DataFrame,
        replaced_partitions: list[str] | None,
        tag: str | None,
        notes: dict[str, Any],
    ) -> None:
        if self.has(tag):
            return
        latest_commit = self.last_commit()
        new_version = self._newest_folder() + 1
        commit_dir = f"{COMMIT_COLUMN}={new_version}"
        df = self._with_partition(df)
        if self.partition_by and self._regroup:
            df = df.hint("rebalance", self.partition_by)
        df.write.options(**self._options).parquet(
            self.folder / commit_dir, "errorifexists", partitionBy=self.partition_by
        )

        live = (
            {}
            if replaced_partitions is None
            else {
                value: versions
                for value, versions in latest_commit.live.items()
                if value not in replaced_partitions
            }
        )
        for value in (
            _parse_partition_values(self.folder.names(commit_dir), self.partition_by)
            if self.partition_by
            else [""]
        ):
            live[value] = [*live.get(value, []), new_version]
        commit = Commit(
            number=new_version,
            rewritten=(
                latest_commit.rewritten if replaced_partitions == [] else new_version
            ),
            tag=tag or latest_commit.tag,
            schema=df.schema.jsonValue(),
            partition_by=self.partition_by,
            live=live,
            notes=({} if replaced_partitions is None else latest_commit.notes)
            | self._layout
            | notes,
        )
        self._finish(commit)

    def _finish(self, commit: Commit) -> None:
        self.folder.write_marker(
            f"{COMMIT_COLUMN}={commit.number}/{COMMIT_MARKER}", commit.as_marker()
        )
        self._last_read = commit
