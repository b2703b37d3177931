"""Vectorized word and shingle hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Hash texts in sub-batches of about this many bytes so the working arrays fit in the CPU cache.
SUB_BATCH_BYTES = 1 << 19


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def minhash_multipliers(count: int) -> np.ndarray:
    """Return fixed odd multipliers. Each permutes the odd 32-bit integers, defining one MinHash."""
    return to_odd_keys(splitmix64(np.arange(count, dtype=np.uint64)))


def to_odd_keys(hashes: np.ndarray) -> np.ndarray:
    """Convert 64-bit hashes to the odd 32-bit integers that ``minhash_multipliers`` permute."""
    return hashes.astype(np.uint32) | np.uint32(1)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def iter_equal_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of equal adjacent integers."""
    starts = np.flatnonzero(np.diff(values, prepend=values[:1] - 1)).tolist()
    for start, end in pairwise([*starts, len(values)]):
        yield int(values[start]), slice(start, end)


def split_batches(
    batches: Iterator[pa.RecordBatch], size: int = SUB_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` on row boundaries into sub-batches of about ``size`` bytes of ``text``."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 64
        for _, row_slice in iter_equal_runs(counts_to_offsets(row_sizes)[:-1] // size):
            yield batch[row_slice]


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` contains words ``bounds[t]`` up to ``bounds[t + 1]``. Its bytes start at
    ``offsets[t]`` and are followed by one appended space.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = b"") -> WordSpans:
        """Split on ASCII whitespace and any extra ASCII ``separators``. Null texts have no words."""
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        binary_texts = texts.cast(pa.large_binary()).fill_null(empty)
        _, offsets, data = pc.binary_join_element_wise(
            binary_texts, empty, space
        ).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
        data = np.frombuffer(data, np.uint8, offsets[-1])
        is_word_byte = np.ones(256, bool)
        is_word_byte[list(b" \t\n\v\f\r" + separators)] = False
        word_mask = np.frombuffer(
            data.tobytes().translate(is_word_byte.tobytes()), bool
        )
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        return cls(
            data, offsets, edges[::2], edges[1::2], np.searchsorted(edges[::2], offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = np.empty(len(self.starts), np.uint64)
        for _, word_slice in iter_equal_runs(self.starts // SUB_BATCH_BYTES):
            starts = self.starts[word_slice]
            lengths = self.ends[word_slice] - self.starts[word_slice]
            chunk_counts = (lengths + 7) >> 3
            chunk_offsets = concat_ranges(0, chunk_counts) * 8
            excess_bytes = np.maximum(
                chunk_offsets + 8 - np.repeat(lengths, chunk_counts), 0
            ).astype(np.uint64)
            chunks = uint64_view[np.repeat(starts, chunk_counts) + chunk_offsets] << (
                excess_bytes * 8
            )
            chunks = splitmix64(chunks ^ splitmix64(chunk_offsets.astype(np.uint64)))
            hashes[word_slice] = np.add.reduceat(
                chunks, counts_to_offsets(chunk_counts)[:-1]
            ) + lengths.astype(np.uint64)
        return splitmix64(hashes)

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of sliding windows of ``width`` words in each text."""
        return np.maximum(np.diff(self.bounds) - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the index of each window's first word, in text order. Windows never span texts."""
        return concat_ranges(self.bounds[:-1], self.window_counts(width))

    def window_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of each window, in the same order as ``window_starts``."""
        hashes = self.hashes()
        combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
        for offset in range(width):
            combined *= np.uint64(0xD1342543DE82EF95)
            combined += hashes[offset : offset + len(combined)]
        return splitmix64(combined[self.window_starts(width)])


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_hashes = np.sort(hashes)
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )
