"""Find approximate matches of benchmark items in texts by word-level edit distance, using the CGK embedding.

The embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk over a string: each step emits the
current symbol, then advances or stays according to a random bit determined by the step and symbol. Walks over strings
with a small edit distance diverge and resynchronise, so their outputs are close in Hamming distance. Sampled
coordinates of the output then serve as LSH keys (Zhang and Zhang, KDD 2017). Symbols here are words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from kerbside.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges, mix64
from kerbside.llm.words import tokenize_alphanumeric

COORDINATES_PER_KEY = 4
COORDINATE_SPACING = 4
# Items are bucketed by length within this ratio, and items in a bucket share the same search windows.
LENGTH_RATIO = 1.3
WALKS_PER_ROUND = 4
CALIBRATION_SAMPLES = 500
# Maximum number of array elements allocated per chunk.
MAX_CHUNK_CELLS = 1_000_000

_PADDING = np.uint64(0)


def _slice_and_pad(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return one row per ``symbols[start:end]`` slice, truncated or right-padded to ``width``."""
    indices = starts[:, None] + np.arange(width)
    return np.where(
        indices < ends[:, None], symbols.take(indices, mode="clip"), _PADDING
    )


def _chunk_slices(n_rows: int, cells_per_row: int) -> Iterator[slice]:
    chunk_size = max(1, MAX_CHUNK_CELLS // cells_per_row)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def _hash_bigrams(symbols: np.ndarray) -> np.ndarray:
    return symbols[:-1] * GOLDEN_GAMMA + symbols[1:]


class CgkEmbeddings:
    """Independent CGK embeddings and their LSH keys for strings of ``min_length`` to ``max_length`` symbols."""

    def __init__(self, min_length: int, max_length: int, rng: np.random.Generator):
        # Walks match in contiguous runs, so each key samples nearby coordinates. The first key ends before any walk
        # reaches the padding, which guarantees a collision for an exact copy.
        spacing = min(COORDINATE_SPACING, min_length / COORDINATES_PER_KEY)
        offsets = np.arange(
            0, 2 * max_length - COORDINATES_PER_KEY * spacing, spacing * 1.5
        )
        strata = np.arange(COORDINATES_PER_KEY)[:, None, None]
        jitter = rng.random((COORDINATES_PER_KEY, WALKS_PER_ROUND, len(offsets)))
        self._coordinates = (offsets + (strata + jitter) * spacing).astype(np.int64)
        self._salts = rng.integers(
            1 << 64, size=(WALKS_PER_ROUND, len(offsets), 1), dtype=np.uint64
        )
        self._coins = rng.integers(
            1 << 64, size=(2 * max_length, WALKS_PER_ROUND, 1), dtype=np.uint64
        ) | np.uint64(1)

    def embed(self, strings: np.ndarray) -> np.ndarray:
        """Return symbols indexed by (step, walk, string). Rows of ``strings`` must end in padding to stop the walks."""
        symbols = strings.ravel()
        positions = np.tile(
            np.arange(len(strings)) * strings.shape[1], (WALKS_PER_ROUND, 1)
        )
        embedded = np.empty((len(self._coins), *positions.shape), np.uint64)
        for step_output, multipliers in zip(embedded, self._coins, strict=True):
            symbols.take(positions, out=step_output, mode="clip")
            positions += (step_output * multipliers).view(np.int64) < 0
        return embedded

    def keys(self, strings: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the hash keys and their row indices for each chunk, skipping keys that sample padding."""
        for chunk in _chunk_slices(len(strings), self._coins.size):
            embedded = self.embed(strings[chunk])
            keys = self._salts
            for coordinates in self._coordinates:
                sampled = embedded[coordinates, np.arange(WALKS_PER_ROUND)[:, None]]
                keys = keys * GOLDEN_GAMMA + sampled
            valid_indices = np.flatnonzero(sampled != _PADDING)
            yield keys.ravel()[
                valid_indices
            ], chunk.start + valid_indices % embedded.shape[2]


class LengthBucketIndex:
    """An LSH index of similar-length items. Rounds are added until randomly edited copies reach the target recall."""

    def __init__(
        self,
        item_ids: np.ndarray,
        items: np.ndarray,
        max_edit_ratio: float,
        recall: float,
        seed: int,
    ):
        self.numbers, self._items = item_ids, items
        self._lengths = (items != _PADDING).sum(axis=1)
        self._budgets = (self._lengths * max_edit_ratio + 1e-9).astype(np.int64)
        self.width = int((self._lengths + self._budgets).max())
        # Each edit changes at most two of an item's bigrams.
        self.least_pairs = int((self._lengths - 1 - 2 * self._budgets).min())

        self.rounds = self._enough_walks(
            recall, np.random.default_rng([seed, items.shape[1]])
        )
        key_batches = [
            batch for embeddings in self.rounds for batch in embeddings.keys(items)
        ]
        keys, item_indices = (
            np.concatenate(column) for column in zip(*key_batches, strict=True)
        )
        unique_keys, counts = np.unique(keys, return_counts=True)
        self._keys = pd.Index(unique_keys)
        self._bounds = lengths_to_offsets(counts).astype(np.int32)
        self._owners = item_indices[np.argsort(keys, kind="stable")].astype(np.int32)

    def _enough_walks(
        self, recall: float, rng: np.random.Generator
    ) -> list[CgkEmbeddings]:
        sample_indices = np.arange(CALIBRATION_SAMPLES) % len(self._items)
        originals = self._items[sample_indices]
        copies = np.zeros((CALIBRATION_SAMPLES, self.width + 1), np.uint64)
        for copy, idx in zip(copies, sample_indices, strict=True):
            edited = _apply_random_edits(
                self._items[idx, : self._lengths[idx]].tolist(), self._budgets[idx], rng
            )
            copy[: len(edited)] = edited

        rounds, missed = [], np.arange(CALIBRATION_SAMPLES)
        while not rounds or len(missed) > (1 - recall) * CALIBRATION_SAMPLES:
            rounds.append(
                CgkEmbeddings(int(self._lengths.min()), int(self._lengths.max()), rng)
            )
            (keys, rows), (copy_keys, _) = (
                _keys_by_row(rounds[-1], strings[missed])
                for strings in (originals, copies)
            )
            missed = np.delete(missed, rows[np.isin(keys, copy_keys)])
        return rounds

    def candidates(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (window start, item index) pairs that share a hash key."""
        encoded_pairs = [np.empty(0, np.int64)]
        for chunk in _chunk_slices(len(starts), self.width):
            chunk_starts = starts[chunk]
            windows = _slice_and_pad(
                symbols,
                chunk_starts,
                np.minimum(ends[chunk], chunk_starts + self.width),
                self.width + 1,
            )
            for keys, rows in (
                batch
                for embeddings in self.rounds
                for batch in embeddings.keys(windows)
            ):
                buckets = self._keys.get_indexer(keys)
                rows = rows[buckets >= 0]
                buckets = buckets[buckets >= 0]
                sizes = self._bounds[buckets + 1] - self._bounds[buckets]
                item_indices = self._owners[concat_ranges(self._bounds[buckets], sizes)]
                encoded_pairs.append(
                    np.unique(
                        chunk_starts[rows].repeat(sizes) * len(self._items)
                        + item_indices
                    )
                )
        return np.divmod(np.unique(np.concatenate(encoded_pairs)), len(self._items))

    def verify(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        starts: np.ndarray,
        item_indices: np.ndarray,
    ) -> np.ndarray:
        """Return (text, item, edit distance, start word, word count) rows for candidates within their edit budget."""
        margin = int(self._budgets.max()) + 1
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        # Map neighbouring windows to the same text span and deduplicate, so that each span is aligned once per item.
        span_starts = (
            offsets[text_indices]
            + np.maximum((starts - offsets[text_indices]) // margin - 1, 0) * margin
        )
        text_indices, item_indices, span_starts = np.unique(
            np.column_stack([text_indices, item_indices, span_starts]), axis=0
        ).T
        width = self.width + 3 * margin
        matches = [np.empty((0, 5), np.int64)]
        for chunk in _chunk_slices(len(item_indices), width):
            text_idx = text_indices[chunk]
            item_idx = item_indices[chunk]
            span_start = span_starts[chunk]
            spans = _slice_and_pad(symbols, span_start, offsets[text_idx + 1], width)
            distances, start, end = find_closest_passages(
                self._items[item_idx], self._lengths[item_idx], spans
            )
            n_words = np.minimum(end, offsets[text_idx + 1] - span_start) - start
            rows = np.column_stack(
                [
                    text_idx,
                    self.numbers[item_idx],
                    distances,
                    span_start + start - offsets[text_idx],
                    n_words,
                ]
            )
            matches.append(rows[distances <= self._budgets[item_idx]])
        return np.concatenate(matches)


def _keys_by_row(
    embeddings: CgkEmbeddings, strings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys, rows = (
        np.concatenate(column) for column in zip(*embeddings.keys(strings), strict=True)
    )
    return keys + mix64(rows.view(np.uint64)), rows


def _apply_random_edits(
    symbols: list[int], n_edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply ``n_edits`` random insertions, substitutions or deletions to ``symbols`` in place."""
    for op, position, symbol in rng.integers(1, 1 << 63, (n_edits, 3)).tolist():
        idx = position % len(symbols)
        symbols[idx : idx + (op % 3 > 0)] = [symbol] * (op % 3 < 2)
    return symbols


def find_closest_passages(
    items: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """For each (item, text) row, return the edit distance, start and end of the passage closest to the item."""
    # Each DP cell encodes edits * scale + start, so the minimum also gives the start of the best alignment.
    scale = texts.shape[1] + 1
    insertion_costs = np.arange(scale) * scale
    costs = np.tile(np.arange(scale), (len(items), 1))
    for i in range(lengths.max()):
        next_costs = costs + scale
        np.minimum(
            next_costs[:, 1:],
            costs[:, :-1] + (texts != items[:, i, None]) * scale,
            out=next_costs[:, 1:],
        )
        next_costs = (
            np.minimum.accumulate(next_costs - insertion_costs, axis=1)
            + insertion_costs
        )
        costs = np.where(i < lengths[:, None], next_costs, costs)
    return *np.divmod(costs.min(axis=1), scale), costs.argmin(axis=1)


class BenchmarkIndex:
    """LSH indexes for a block of benchmark items, one per length bucket."""

    def __init__(
        self, items: pa.Array, max_edit_ratio: float, recall: float, seed: int
    ):
        words = tokenize_alphanumeric(items)
        symbols = words.hashes()
        nonempty_ids = np.flatnonzero(words.counts)
        self._pairs = pd.Index(np.unique(_hash_bigrams(symbols)))
        length_buckets = (
            np.log(words.counts[nonempty_ids]) / np.log(LENGTH_RATIO)
        ).astype(np.int64)
        self.classes = []
        for item_ids in (
            nonempty_ids[length_buckets == bucket]
            for bucket in np.unique(length_buckets)
        ):
            padded = _slice_and_pad(
                symbols,
                words.bounds[item_ids],
                words.bounds[item_ids + 1],
                words.counts[item_ids].max() + 1,
            )
            self.classes.append(
                LengthBucketIndex(item_ids, padded, max_edit_ratio, recall, seed)
            )

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return the best match found per text and item as (text, item, edit distance, start word, word count) rows.

        A window starts at every word. Windows with too few benchmark bigrams to be within any item's edit budget are
        pruned before embedding. This prefilter has no false negatives.
        """
        words = tokenize_alphanumeric(texts)
        symbols = words.hashes()
        rows = [np.empty((0, 5), np.int64)]
        cumulative_hits = np.cumsum(
            np.append(False, self._pairs.get_indexer(_hash_bigrams(symbols)) >= 0),
            dtype=np.int32,
        )
        for bucket in self.classes:
            hits_at_window_end = np.pad(cumulative_hits, (0, bucket.width - 1), "edge")[
                bucket.width - 1 :
            ]
            starts = np.flatnonzero(
                (hits_at_window_end - cumulative_hits)[: len(symbols)]
                >= bucket.least_pairs
            )
            if len(starts):
                ends = words.bounds[np.searchsorted(words.bounds, starts, "right")]
                rows.append(
                    bucket.verify(
                        symbols, words.bounds, *bucket.candidates(symbols, starts, ends)
                    )
                )
        matches = np.unique(np.concatenate(rows), axis=0)
        return matches[np.unique(matches[:, :2], axis=0, return_index=True)[1]]
