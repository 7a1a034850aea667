"""Vectorized tokenization of Arrow text columns into 64-bit word hashes, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    segment_sums,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2 << 20

_SPACE_BYTE = 0x20
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class TokenizedTexts:
    """A batch of tokenized texts. The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray):
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        self._starts = word_boundaries[::2].copy()
        self.lengths = word_boundaries[1::2] - self._starts
        self.bounds = np.searchsorted(self._starts, offsets)
        self.counts = np.diff(self.bounds)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Hash each word over its full length."""
        hashes = mix64(
            self._read(self._starts, self.lengths)
            + self.lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_word_idx = np.flatnonzero(self.lengths > 8)
        n_blocks = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_blocks)
        offsets = 8 * concat_ranges(1, n_blocks)
        blocks = self._read(
            self._starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        tail_hashes = segment_sums(
            mix64(blocks - offsets.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(n_blocks),
        )
        hashes[long_word_idx] = mix64(hashes[long_word_idx] + tail_hashes)
        return hashes

    def beginnings(self, n_bytes: int) -> np.ndarray:
        """Hash each word's prefix of ``n_bytes`` bytes (at most 8)."""
        return mix64(~self._read(self._starts, np.minimum(self.lengths, n_bytes)))

    def endings(self, n_bytes: int) -> np.ndarray:
        """Hash each word's suffix of ``n_bytes`` bytes (at most 8)."""
        suffix_lengths = np.minimum(self.lengths, n_bytes)
        return mix64(
            self._read(self._starts + self.lengths - suffix_lengths, suffix_lengths)
        )


def _to_padded_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts into a byte buffer with spaces around each; return the buffer and the start offsets."""
    empty = pa.scalar(b"", pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    padded = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, space
    )
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    data = np.full(offsets[-1] + 9, _SPACE_BYTE, np.uint8)
    data[1:-8] = np.frombuffer(padded.buffers()[2] or b"", np.uint8, offsets[-1])
    return data, offsets + 1


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words matching ``WORD_PATTERN``, lowercasing ASCII letters. Null texts produce no words."""
    data, offsets = _to_padded_buffer(pc.ascii_lower(texts))
    return TokenizedTexts(
        data, offsets, (data != _SPACE_BYTE) & (data - np.uint8(9) > 4)
    )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric words, ignoring differences in case, whitespace and punctuation.

    Outside ASCII, Latin-1 symbols and the general and CJK punctuation blocks are treated as delimiters.
    """
    data, offsets = _to_padded_buffer(pc.utf8_lower(texts))
    is_word_byte = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    symbol_idx = np.flatnonzero(data == 0xC2)
    punct_idx = np.flatnonzero(data | 1 == 0xE3)
    punct_idx = punct_idx[data[punct_idx + 1] == 0x80]
    is_word_byte[
        np.concatenate(
            [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = False
    return TokenizedTexts(data, offsets, is_word_byte)


def compute_chunk_spans(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> list[tuple[int, int]]:
    """Return ``(offset, length)`` spans of roughly ``chunk_bytes`` each, without splitting any text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
        // chunk_bytes
    )
    split_points = np.flatnonzero(np.diff(chunk_ids)) + 1
    return [
        (start, end - start)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their ``text`` column, to bound per-chunk memory usage."""
    for batch in filter(len, batches):
        for span in compute_chunk_spans(batch["text"], chunk_bytes):
            yield batch.slice(*span)
