"""Sets of word shingles, each sorted by a global token order that puts frequent shingles last."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from kerbside.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    segment_sums,
)
from kerbside.llm.words import tokenize_whitespace

# A token packs a shingle's hash into the low bits and its frequency level into the high bits.
HASH_BITS = 58
FIRST_COMMON_TOKEN = 1 << HASH_BITS
_MAX_LEVEL = 31


@dataclass(frozen=True)
class TokenSets:
    """Sorted token sets stored as one flat array, with offsets in ``bounds``."""

    tokens: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.tokens[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return self.bounds[1:] - self.bounds[:-1]

    def take(self, indices: np.ndarray) -> TokenSets:
        sizes = self.sizes[indices]
        return TokenSets(
            self.tokens[concat_ranges(self.bounds[indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit checksums per set, independent of the global token order."""
        hashes = mix64((self.tokens % FIRST_COMMON_TOKEN).view(np.uint64))
        return segment_sums(
            np.column_stack([hashes, mix64(hashes + GOLDEN_GAMMA)]), self.bounds
        ).view(np.int64)


class Shingler:
    """Converts texts to sets of ``width``-word shingles. A shorter text yields one, or none if it has no words."""

    def __init__(self, width: int, common_shingles: pa.Table | None = None):
        self.width = width
        self._common = None
        if common_shingles:
            self._common = pd.Index(common_shingles["token"].to_numpy())
            levels = np.clip(
                np.log2(common_shingles["count"].to_numpy()).astype(np.int64),
                1,
                _MAX_LEVEL,
            )
            self._levels = np.append(levels, 0).astype(np.int8)

    def sets(self, texts: pa.Array) -> TokenSets:
        tokens, bounds = self._in_text_order(texts)
        if self._common is not None:
            tokens |= (
                self._levels[self._common.get_indexer(tokens)].astype(np.int64)
                << HASH_BITS
            )
        for start, end in pairwise(bounds.tolist()):
            tokens[start:end].sort()
        is_new = np.ones(len(tokens) + 1, bool)
        is_new[1:-1] = tokens[1:] != tokens[:-1]
        is_new[bounds] = True
        unique_indices = np.flatnonzero(is_new[:-1])
        return TokenSets(
            tokens[unique_indices], np.searchsorted(unique_indices, bounds)
        )

    def _in_text_order(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = tokenize_whitespace(texts)
        starts = lengths_to_offsets(words.counts + self.width)
        padded = np.zeros(starts[-1] + self.width, np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(self.width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[offset : offset + len(rolling_hashes)]
        counts = np.maximum(words.counts - self.width + 1, words.counts > 0)
        hashes = mix64(rolling_hashes[concat_ranges(starts[:-1], counts)]) >> np.uint64(
            64 - HASH_BITS
        )
        return hashes.view(np.int64), lengths_to_offsets(counts)
