"""Partition records into shards of roughly equal byte size, using a fixed number of virtual slots.

A record's slot is a hash of its text and never changes. A small, versioned map assigns each slot to a shard, so
rebalancing or changing the shard count updates the map and moves only the records in reassigned slots.
"""

from __future__ import annotations

import re
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from kerbside.llm.frames import with_exclusive_prefix_sum
from kerbside.sources.scratch import spool
from kerbside.sources.storage import Folder

RECORD_OVERHEAD = 8


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus the size of an id."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD


@dataclass(frozen=True)
class ShardMap:
    """Maps each virtual slot to its shard, ``owners[slot]``.

    Identical texts share a slot, except for the skewed text hashes in ``scattered``. Their duplicates would
    overflow any shard, so they are salted with ``doc_id``.
    """

    version: int
    n_shards: int
    owners: list[int]
    scattered: list[int]

    def slot(self, text_hash: Column) -> Column:
        salted_hash = when(
            text_hash.isin(self.scattered),
            xxhash64(text_hash, col("doc_id").cast("long")),
        )
        return pmod(coalesce(salted_hash, text_hash), lit(len(self.owners))).cast("int")

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add ``virtual_slot``, ``shard`` and ``map_version`` columns, overwriting any that already exist.

        There is no shuffle, so row order is preserved. Null texts are treated as equal, as are null ids.
        """
        slot = self.slot(xxhash64("text"))
        owners = from_json(lit(str(self.owners)), "array<int>")
        return docs.withColumns(
            {
                "virtual_slot": slot,
                "shard": get(owners, slot),
                "map_version": lit(self.version),
            }
        )


class ShardMapStore:
    """Stores each version of a corpus's shard map as a JSON file under ``path``. Not safe for concurrent writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def read(self, version: int | None = None) -> ShardMap | None:
        """Read the given version, defaulting to the latest. Return ``None`` if no map has been stored yet."""
        versions = [
            int(match[1])
            for name in self._folder.names()
            if (match := re.fullmatch(r"map-(\d+)\.json", name))
        ]
        version = version or max(versions, default=None)
        return (
            ShardMap(**self._folder.read_marker(f"map-{version}.json"))
            if version
            else None
        )

    def rebalance(
        self,
        docs: DataFrame,
        n_shards: int,
        n_slots: int = 4096,
        tolerance: float = 0.01,
    ) -> ShardMap:
        """Rebalance the latest map using slot sizes from ``docs``, and store a new version if it changed.

        Slots move until the largest and smallest shards differ by at most ``tolerance`` times the mean shard size,
        or no move improves the balance. ``n_slots`` applies only to the first version. Duplicate rows all count
        towards the sizes. If ``docs`` is empty, slots are assigned round-robin.
        """
        latest = self.read() or ShardMap(0, 0, [-1] * n_slots, [])
        if not 0 < n_shards <= len(latest.owners):
            raise ValueError(
                f"the number of shards must be from 1 to {len(latest.owners)}"
            )
        sizes = spool(
            docs.select(
                "doc_id",
                xxhash64("text").alias("text_hash"),
                record_size().alias("size"),
            )
        )
        updated = replace(
            latest,
            n_shards=n_shards,
            scattered=sorted(
                {*latest.scattered, *_find_oversized_hashes(sizes, n_shards)}
            ),
        )
        weights = np.zeros(len(updated.owners), np.int64)
        for slot, size in (
            sizes.groupBy(updated.slot(col("text_hash"))).agg(F.sum("size")).collect()
        ):
            weights[slot] = size
        updated = replace(
            updated,
            owners=_rebalance_slots(
                np.array(updated.owners), weights, n_shards, tolerance
            ).tolist(),
        )
        if updated != latest:
            updated = replace(updated, version=latest.version + 1)
            self._folder.write_marker(f"map-{updated.version}.json", asdict(updated))
        return updated


def add_shard_positions(assigned: DataFrame) -> DataFrame:
    """Add ``slot``, each row's consecutive 0-based position in its shard, ordered by virtual slot and ``doc_id``."""
    return with_exclusive_prefix_sum(
        spool(assigned), ["shard"], ["virtual_slot", "doc_id"], lit(1), "slot"
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write assigned rows to a new ``path`` as Parquet, partitioned by shard. Large shards span several files."""
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _find_oversized_hashes(sizes: DataFrame, n_shards: int) -> list[int]:
    """Return the text hashes whose total size exceeds the mean shard size. There are fewer than ``n_shards``."""
    mean_shard_size = (sizes.agg(F.sum("size")).first()[0] or 0) / n_shards
    size_by_hash = sizes.groupBy("text_hash").agg(F.sum("size").alias("size"))
    return [
        row.text_hash
        for row in size_by_hash.filter(col("size") > mean_shard_size).collect()
    ]


def _rebalance_slots(
    owners: np.ndarray, weights: np.ndarray, n_shards: int, tolerance: float
) -> np.ndarray:
    """Allocate unassigned slots, largest first, then move slots from the most loaded shard to the least loaded."""
    is_assigned = (owners >= 0) & (owners < n_shards)
    loads = np.bincount(owners[is_assigned], weights[is_assigned], n_shards)
    unassigned = np.flatnonzero(~is_assigned)
    for slot in unassigned[np.argsort(-weights[unassigned], kind="stable")]:
        owners[slot] = loads.argmin() if weights[slot] else slot % n_shards
        loads[owners[slot]] += weights[slot]

    while np.ptp(loads) > tolerance * loads.mean():
        least_loaded = loads.argmin()
        gains = weights * (loads[owners] - loads[least_loaded] - weights)
        candidates = np.flatnonzero(gains > 0)
        if not len(candidates):
            break
        slot = candidates[
            np.lexsort((gains[candidates], loads[owners[candidates]]))[-1]
        ]
        loads[owners[slot]] -= weights[slot]
        loads[least_loaded] += weights[slot]
        owners[slot] = least_loaded
    return owners
