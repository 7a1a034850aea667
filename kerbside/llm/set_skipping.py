"""Per-task logic for an exact Jaccard join, in which a block of sets probes a block of indexed sets.

Implements the two skipping rules of Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set
similarity join" (VLDB 2017). Thresholds are whole percentages, so all comparisons use integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from kerbside.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_ids,
    segment_sums,
)
from kerbside.llm.shingles import TokenSets

_UNKNOWN = -1


def prefix_length(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Return the length of the prefix guaranteed to contain the first token shared with any similar set."""
    return size * (100 - percent) // 100 + 1


def required_overlap(size: int, other_sizes: np.ndarray, percent: int) -> np.ndarray:
    return -(-(size + other_sizes) * percent // (100 + percent))


class SkippingIndex:
    """Inverted index of prefix tokens. Each posting list has one block per set size, sorted by token position.

    A token late in a set leaves too few remaining tokens to reach the required overlap. All entries in a block
    require the same overlap, so a probe can skip the rest of the block after the first entry that fails.
    """

    def __init__(self, sets: TokenSets, percent: int):
        self._percent, self._n_sets = percent, len(sets)
        self._span = int(sets.sizes.max()) + 2
        lengths = prefix_length(sets.sizes, percent)
        set_ids = segment_ids(lengths)
        positions = concat_ranges(0, lengths)
        keys = (
            sets.tokens[sets.bounds[set_ids] + positions] * self._span
            + sets.sizes[set_ids]
        )
        self._block_keys, blocks = np.unique(keys, return_inverse=True)
        self._block_starts = lengths_to_offsets(np.bincount(blocks))
        entries = blocks * self._span + positions
        order = np.argsort(entries)
        self._entries = entries[order]
        self._owners = set_ids[order]

    def probe(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate sets for ``tokens`` and the position in ``tokens`` of each one's first match."""
        size = len(tokens)
        percent = self._percent
        span = self._span
        positions = np.arange(prefix_length(size, percent))
        min_size = min(-(-size * percent // 100), span - 1)
        max_sizes = np.minimum(
            (size - positions) * (100 + percent) // percent - size, span - 1
        )
        base_keys = tokens[positions] * span
        first_blocks = np.searchsorted(self._block_keys, base_keys + min_size)
        n_blocks = np.maximum(
            np.searchsorted(self._block_keys, base_keys + max_sizes, "right")
            - first_blocks,
            0,
        )

        blocks = concat_ranges(first_blocks, n_blocks)
        sizes = self._block_keys[blocks] % span
        starts = self._block_starts[blocks]
        last_position = sizes - required_overlap(size, sizes, percent)
        n_read = np.maximum(
            np.searchsorted(self._entries, blocks * span + last_position, "right")
            - starts,
            0,
        )

        first_match = np.full(self._n_sets, size)
        np.minimum.at(
            first_match,
            self._owners[concat_ranges(starts, n_read)],
            positions.repeat(n_blocks).repeat(n_read),
        )
        candidates = np.flatnonzero(first_match < size)
        return candidates, first_match[candidates]


class OverlapCalculator:
    """Computes exact overlaps between probes and indexed sets, reusing a similar probe's results where possible.

    If ``r`` differs from an earlier probe ``q`` in few tokens, ``|r & s| = |q & s| + |(r - q) & s| - |(q - r) & s|``
    gives its overlap with every ``s`` cached for ``q``, using only the posting lists of the differing tokens.
    """

    def __init__(self, probes: TokenSets, indexed: TokenSets, n_tokens: int):
        self._probes, self._indexed = probes, indexed
        self._marks = np.zeros(n_tokens, bool)
        self._answers: dict[int, np.ndarray] = {}
        self._last_probe = np.full(len(indexed), _UNKNOWN)
        self._holders: TokenSets | None = None
        self.n_derived = self.n_counted = 0

    def of(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        overlaps = self._derive(probe, int(self._last_probe[candidates].max()))
        missing = candidates[overlaps[candidates] == _UNKNOWN]
        if len(missing):
            missing_sets = self._indexed.take(missing)
            overlaps[missing] = segment_sums(
                self._among(missing_sets.tokens, self._probes[probe]),
                missing_sets.bounds,
            )
        self._answers[probe], self._last_probe[candidates] = overlaps, probe
        self.n_counted += len(missing)
        self.n_derived += len(candidates) - len(missing)
        return overlaps[candidates]

    def _derive(self, probe: int, prev_probe: int) -> np.ndarray:
        if prev_probe != _UNKNOWN:
            tokens = self._probes[probe]
            prev_tokens = self._probes[prev_probe]
            cached = self._answers[prev_probe]
            added = tokens[~self._among(tokens, prev_tokens)]
            removed = prev_tokens[~self._among(prev_tokens, tokens)]
            if len(added) + len(removed) < len(tokens):
                return np.where(
                    cached == _UNKNOWN,
                    _UNKNOWN,
                    cached + self._held(added) - self._held(removed),
                )
        return np.full(len(self._indexed), _UNKNOWN)

    def _among(self, tokens: np.ndarray, members: np.ndarray) -> np.ndarray:
        self._marks[members] = True
        is_member = self._marks[tokens]
        self._marks[members] = False
        return is_member

    def _held(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each indexed set contains."""
        if self._holders is None:
            set_ids = segment_ids(self._indexed.sizes)[np.argsort(self._indexed.tokens)]
            self._holders = TokenSets(
                set_ids,
                lengths_to_offsets(
                    np.bincount(self._indexed.tokens, minlength=len(self._marks))
                ),
            )
        return np.bincount(
            self._holders.take(tokens).tokens, minlength=len(self._indexed)
        )


def find_similar_sets(
    sets: TokenSets,
    probe_ids: np.ndarray,
    indexed_ids: np.ndarray,
    owned: TokenSets,
    percent: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe in ``probe_ids`` with the ``indexed_ids`` that meet the similarity threshold.

    A pair is emitted only if its first shared token is one of the probe's ``owned`` tokens, which avoids duplicates
    when several tasks see the same pair. A set in both blocks is compared only with the sets before it.
    """
    vocabulary, token_ids = np.unique(sets.tokens, return_inverse=True)
    encoded = TokenSets(token_ids, sets.bounds)
    targets = encoded.take(indexed_ids)
    index = SkippingIndex(targets, percent)
    overlaps = OverlapCalculator(encoded, targets, len(vocabulary))
    upper_bounds = np.full(len(sets), len(indexed_ids))
    upper_bounds[indexed_ids] = np.arange(len(indexed_ids))
    for probe in probe_ids[upper_bounds[probe_ids] > 0].tolist():
        candidates, first_match = index.probe(encoded[probe])
        first_shared = sets[probe][first_match]
        owned_tokens = owned[probe]
        is_owned = (
            owned_tokens.take(np.searchsorted(owned_tokens, first_shared), mode="clip")
            == first_shared
        )
        candidates = candidates[is_owned & (candidates < upper_bounds[probe])]
        if len(candidates):
            min_overlap = required_overlap(
                len(sets[probe]), targets.sizes[candidates], percent
            )
            matches = candidates[overlaps.of(probe, candidates) >= min_overlap]
            if len(matches):
                yield probe, indexed_ids[matches]
