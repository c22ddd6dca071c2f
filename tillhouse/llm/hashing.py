"""Vectorized 64-bit hashing of words and word n-grams over batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import byte_view, positions_in_runs, run_sums

# The multipliers of the SplitMix64 finaliser, and its increment.
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB
_GOLDEN = 0x9E3779B97F4A7C15

_RANGES_PER_BATCH = 1 << 14


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with words indexed consecutively across the batch.

    Attributes:
        data, text_offsets: The concatenated bytes of all texts, and their start offsets plus the final end offset.
        starts, ends: Each word's byte range in ``data``.
        offsets, counts: The index of each text's first word, and its word count.
        owners: The index of the text that contains each word.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_offsets = byte_view(texts)
        is_word_byte = (self.data != 0x20) & (self.data - 0x09 > 0x0D - 0x09)
        is_boundary = np.ones(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        self.ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self.owners = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """Hash each word's bytes, lowercasing ASCII letters first if ``lower`` is set."""
        data = (
            self.data | (self.data - ord("A") < 26).view(np.uint8) << 5
            if lower
            else self.data
        )
        return hash_byte_ranges(data, self.starts, self.ends)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words that lies within one text."""
        end_text_indices = self.owners[window_size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def places(self, word_indices: np.ndarray) -> np.ndarray:
        """Convert batch-wide word indices to zero-based positions within their texts."""
        return word_indices - self.offsets[self.owners[word_indices]]


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each byte range ``[start, end)`` of ``data``."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(hashes), _RANGES_PER_BATCH):
        batch = slice(batch_start, batch_start + _RANGES_PER_BATCH)
        hashes[batch] = _sum_chunk_hashes(
            uint64_view, starts[batch], ends[batch] - starts[batch]
        )
    return hashes


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` hashes by repeatedly doubling the window."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix64(hashes[:-step] * _GOLDEN + hashes[step:])
        current_size += step
    return hashes


def find_repeated_hashes(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the earlier and later indices of successive occurrences of a hash within the same text."""
    keys = hashes + mix64(text_indices.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    repeat_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[repeat_indices], order[repeat_indices + 1]


def _sum_chunk_hashes(
    uint64_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Split each range into chunks of up to eight bytes, hash each with its position, and sum the hashes."""
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = positions_in_runs(chunk_counts) << 3
    chunk_lengths = np.minimum(np.repeat(lengths, chunk_counts) - chunk_offsets, 8)
    values = uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets] << (
        64 - 8 * chunk_lengths
    ).view(np.uint64)
    return run_sums(
        mix64(mix64(values) + (chunk_offsets + chunk_lengths).view(np.uint64)),
        chunk_counts,
    )
