"""Serialize contiguous array segments to and from a binary column.

A task with data for many other tasks sends each one a single packed segment, which shuffles far
less than one row per element. All operations are vectorized across segments, so they stay cheap
even when the fan-out is so high that each segment has one element. Throughout this module,
``sizes`` is the number of elements in each segment.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from footfall.llm.shingles import counts_to_offsets, concat_ranges


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the sum of ``values`` within each segment."""
    return np.diff(counts_to_offsets(values)[counts_to_offsets(sizes)])


def of(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack each segment's raw bytes into one binary value."""
    offsets = counts_to_offsets(sizes) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def unpack_arrays(
    packed: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of :func:`of` into values and segment sizes."""
    combined = packed.cast(pa.large_binary()).combine_chunks()
    _, offsets, data = combined.buffers()
    offsets = np.frombuffer(offsets, np.int64)[combined.offset :][: len(combined) + 1]
    return (
        np.frombuffer(data[offsets[0] : offsets[-1]], dtype),
        np.diff(offsets) // dtype.itemsize,
    )


def _bit_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's bit position when segments are byte-aligned."""
    return concat_ranges(8 * counts_to_offsets((sizes + 7) // 8)[:-1], sizes)


def pack_bits(flags: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack each segment of boolean flags into a bitmap."""
    byte_lengths = (sizes + 7) // 8
    bits = np.zeros(8 * byte_lengths.sum(), bool)
    bits[_bit_positions(sizes)] = flags
    return of(np.packbits(bits), byte_lengths)


def unpack_bits(packed: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    """Unpack the output of :func:`pack_bits` into boolean flags."""
    data, _ = unpack_arrays(packed, np.dtype(np.uint8))
    return np.unpackbits(data).view(bool)[_bit_positions(sizes)]


def encode_delta_varints(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Delta-encode each segment of 64-bit integers as varints; compact for ascending values."""
    deltas = np.diff(values, prepend=0)
    segment_starts = counts_to_offsets(sizes)[:-1][sizes > 0]
    deltas[segment_starts] = values[segment_starts]
    deltas = deltas.view(np.uint64)
    byte_lengths = np.maximum(np.frexp(deltas)[1] + 6, 7) // 7
    shifts = (7 * concat_ranges(0, byte_lengths)).view(np.uint64)
    data = (np.repeat(deltas, byte_lengths) >> shifts).astype(np.uint8) | 0x80
    data[counts_to_offsets(byte_lengths)[1:] - 1] &= 0x7F
    return of(data, segment_sums(byte_lengths, sizes))


def decode_delta_varints(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`encode_delta_varints` into values and segment sizes."""
    data, segment_bytes = unpack_arrays(packed, np.dtype(np.uint8))
    ends = np.flatnonzero(data < 0x80) + 1
    prefix_sums = counts_to_offsets(
        (data & 0x7F) << 7 * concat_ranges(0, np.diff(ends, prepend=0))
    )
    sizes = segment_sums(data < 0x80, segment_bytes)
    return (
        prefix_sums[ends]
        - np.repeat(prefix_sums[counts_to_offsets(segment_bytes)[:-1]], sizes),
        sizes,
    )
