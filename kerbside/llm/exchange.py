"""Exchange clustering: move each unit to the class that maximizes the likelihood of a class bigram model.

The objective follows Brown et al. (1992) and Kneser and Ney (1993). As in Uszkoreit and Brants (ACL 2008),
the bigram counts stay distributed: each task reassigns its own units sequentially while holding all others fixed, and
the updates are merged after every pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbside.llm.arrays import (
    from_list_array,
    iter_key_runs,
    segment_ids,
    segment_sums,
)
from kerbside.sources.scratch import spool

# A shard (the ``team`` column) has two adjacency lists per unit: successors and predecessors. A row stores the list
# lengths, the neighbours and their counts as packed arrays that every pass reads without deserializing.
CONTEXT_SCHEMA = "team int, lengths binary, neighbours binary, counts binary"
# Unit 0 marks the start and end of a text, and is the only member of class 0.
BOUNDARY = 0
# Units are sharded round-robin and updated sequentially within a shard. Passes alternate between even and odd shards.
MIN_SHARDS = 64
# Maximum shard size; larger vocabularies use more shards.
UNITS_PER_SHARD = 256

_LINES_PER_SHARD = 2 * UNITS_PER_SHARD


def build_context_rows(
    first: np.ndarray, second: np.ndarray, n_units: int
) -> Iterator[pa.RecordBatch]:
    """Count unit bigrams and yield the partial counts as ``CONTEXT_SCHEMA`` rows."""
    n_shards = _n_shards(n_units)
    pairs, counts = np.unique(
        first.astype(np.int64) * n_units + second, return_counts=True
    )
    first, second = np.divmod(pairs, n_units)
    for direction, (units, neighbours) in enumerate(
        [(first, second), (second, first)] if len(pairs) else []
    ):
        local_indices, shards = np.divmod(units, n_shards)
        keys = (
            shards * _LINES_PER_SHARD + direction * UNITS_PER_SHARD + local_indices
        ) * n_units + neighbours
        order = np.argsort(keys)
        yield _encode_context_rows(keys[order], counts[order], n_units)


def aggregate_contexts(partial_counts: DataFrame, n_units: int) -> DataFrame:
    """Sum partial bigram counts into one materialized row per shard, with each unit's successors and predecessors."""
    # A reader loads all of a file's rows at once, so limit each file to a few dozen shards.
    n_files = max(
        _n_shards(n_units) // 32,
        partial_counts.sparkSession.sparkContext.defaultParallelism,
    )
    by_shard = partial_counts.repartition(n_files, "team").sortWithinPartitions("team")
    return spool(
        by_shard.mapInArrow(partial(_merge_context_rows, n_units), CONTEXT_SCHEMA)
    )


def cluster_units(
    contexts: DataFrame, n_units: int, n_classes: int, passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit classes and class bigram counts of the highest-likelihood assignment across all passes.

    Units start in a single class, except for the first few, which should be the most frequent and get one class each.
    """
    classes = np.minimum(np.arange(n_units), n_classes - 1).astype(
        np.min_scalar_type(n_classes)
    )
    transitions = _compute_class_bigrams(contexts, classes, n_classes)
    best = classes, transitions
    for pass_index in range(passes):
        updates = (
            contexts.filter(col("team") % 2 == pass_index % 2)
            .mapInArrow(
                partial(_run_exchange_pass, classes, transitions), "unit int, class int"
            )
            .toArrow()
        )
        classes = classes.copy()
        classes[updates["unit"].to_numpy()] = updates["class"].to_numpy()
        transitions = _compute_class_bigrams(contexts, classes, n_classes)
        if log_likelihood(transitions) > log_likelihood(best[1]):
            best = classes, transitions
    return best


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training log-likelihood."""
    return float(
        _n_log_n(transitions).sum() - 2 * _n_log_n(transitions.sum(axis=1)).sum()
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _compute_class_bigrams(
    contexts: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    partial_counts = contexts.mapInArrow(
        partial(_count_class_transitions, classes, n_classes), "counts array<double>"
    ).toArrow()
    return (
        from_list_array(partial_counts["counts"])[0]
        .reshape(-1, n_classes, n_classes)
        .sum(axis=0)
    )


def _n_shards(n_units: int) -> int:
    return max(MIN_SHARDS, 2 * -(-n_units // (2 * UNITS_PER_SHARD)))


def _encode_context_rows(
    keys: np.ndarray, counts: np.ndarray, n_units: int
) -> pa.RecordBatch:
    """Encode bigram keys and counts as ``CONTEXT_SCHEMA`` rows.

    ``keys`` must be sorted, distinct values of ``(shard * _LINES_PER_SHARD + list_id) * n_units + neighbour``.
    """
    list_ids, neighbours = np.divmod(keys, n_units)
    shards, list_ids = np.divmod(list_ids, _LINES_PER_SHARD)
    splits = np.flatnonzero(np.diff(shards)) + 1
    return pa.record_batch(
        {
            "team": shards[np.append(0, splits)].astype(np.int32),
            "lengths": [
                np.bincount(part).astype(np.int32).tobytes()
                for part in np.split(list_ids, splits)
            ],
            "neighbours": [
                part.tobytes() for part in np.split(neighbours.astype(np.int32), splits)
            ],
            "counts": [
                part.astype(np.min_scalar_type(part.max())).tobytes()
                for part in np.split(counts, splits)
            ],
        }
    )


def _decode_context_rows(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each row's shard id and the adjacency list ids, neighbours and counts of its bigrams."""
    for shard, *packed in zip(*batch.columns):
        lengths, neighbours, counts = (value.as_buffer() for value in packed)
        list_ids = segment_ids(np.frombuffer(lengths, np.int32))
        counts = np.frombuffer(counts, f"u{len(counts) // len(list_ids)}").astype(
            np.int64
        )
        yield shard.as_py(), list_ids, np.frombuffer(neighbours, np.int32), counts


def _merge_context_rows(
    n_units: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Input is sorted by shard, so each shard's counts are accumulated one batch at a time.
    for _, runs in groupby(iter_key_runs(batches, ["team"]), itemgetter(0)):
        keys = counts = np.empty(0, np.int64)
        for _, batch in runs:
            decoded = [
                ((shard * _LINES_PER_SHARD + list_ids) * n_units + neighbours, n)
                for shard, list_ids, neighbours, n in _decode_context_rows(batch)
            ]
            keys, counts = map(np.concatenate, zip((keys, counts), *decoded))
            order = np.argsort(keys)
            starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
            keys = keys[order[starts]]
            counts = segment_sums(counts[order], np.append(starts, len(order)))
        yield _encode_context_rows(keys, counts, n_units)


def _iter_shard_counts(
    batches: Iterable[pa.RecordBatch], classes: np.ndarray, n_classes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each shard's units, counts by (direction, unit, neighbour class), and intra-shard bigram counts."""
    n_shards = _n_shards(len(classes))
    for shard, list_ids, neighbours, counts in (
        row for batch in batches for row in _decode_context_rows(batch)
    ):
        units = np.arange(shard, len(classes), n_shards)
        class_counts = np.bincount(
            list_ids * n_classes + classes[neighbours],
            counts,
            _LINES_PER_SHARD * n_classes,
        )
        intra_indices = np.flatnonzero(
            neighbours[: np.searchsorted(list_ids, UNITS_PER_SHARD)] % n_shards == shard
        )
        intra_counts = np.zeros((len(units), len(units)))
        intra_counts[list_ids[intra_indices], neighbours[intra_indices] // n_shards] = (
            counts[intra_indices]
        )
        yield units, class_counts.reshape(2, UNITS_PER_SHARD, n_classes)[
            :, : len(units)
        ], intra_counts


def _count_class_transitions(
    classes: np.ndarray, n_classes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    transitions = np.zeros((n_classes, n_classes))
    for units, (successors, _), _ in _iter_shard_counts(batches, classes, n_classes):
        np.add.at(transitions, classes[units], successors)
    if transitions.any():
        yield pa.record_batch({"counts": [transitions.ravel()]})


def _run_exchange_pass(
    classes: np.ndarray, transitions: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for units, (successors, predecessors), intra_counts in _iter_shard_counts(
        batches, classes, len(transitions)
    ):
        local_transitions = transitions.copy()
        assignments = classes[units]
        for i in np.flatnonzero((units != BOUNDARY) & successors.any(axis=1)):
            old_class = int(assignments[i])
            assignments[i] = new_class = _reassign_unit(
                local_transitions,
                old_class,
                successors[i].copy(),
                predecessors[i].copy(),
                intra_counts[i, i],
            )
            if new_class != old_class:
                for class_counts, counts in (
                    (successors, intra_counts[:, i]),
                    (predecessors, intra_counts[i]),
                ):
                    class_counts[:, old_class] -= counts
                    class_counts[:, new_class] += counts
        changed = assignments != classes[units]
        yield pa.record_batch(
            {
                "unit": units[changed].astype(np.int32),
                "class": assignments[changed].astype(np.int32),
            }
        )


def _reassign_unit(
    transitions: np.ndarray,
    old_class: int,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: float,
) -> int:
    """Move a unit from ``old_class`` to the best class and return that class, updating ``transitions`` in place.

    ``successors`` and ``predecessors`` count the unit's neighbours by class. Both include ``self_loops``, the number
    of times the unit follows itself.
    """
    total = successors.sum()
    successors[old_class] -= self_loops
    predecessors[old_class] -= self_loops

    transitions[old_class] -= successors
    transitions[:, old_class] -= predecessors
    transitions[old_class, old_class] -= self_loops

    # Column ``c`` holds the counts that moving to class ``c`` would increase. Most units neighbour only a few classes.
    next_classes = successors.nonzero()[0]
    prev_classes = predecessors.nonzero()[0]
    current = np.concatenate(
        [
            transitions.T[next_classes],
            transitions[prev_classes],
            transitions.diagonal()[None],
            transitions.sum(axis=1)[None],
        ]
    )
    updated = (
        current
        + np.concatenate(
            [successors[next_classes], predecessors[prev_classes], (self_loops, total)]
        )[:, None]
    )
    updated[-2] += successors + predecessors
    gains = _n_log_n(updated) - _n_log_n(current)
    # Avoid double-counting class self-transitions, which have their own row.
    gains[np.arange(len(gains) - 2), np.concatenate([next_classes, prev_classes])] = 0
    gains[-1] *= -2
    new_class = 1 + int(gains.sum(axis=0)[1:].argmax())

    transitions[new_class] += successors
    transitions[:, new_class] += predecessors
    transitions[new_class, new_class] += self_loops
    return new_class
