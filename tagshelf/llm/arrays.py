"""NumPy helpers for variable-length data in the Arrow layout: a flat values array plus offsets."""

import numpy as np
import pyarrow as pa

from tagshelf.llm.corpus import WHITE_SPACE

# SplitMix64 constants.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIX = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_IS_WORD_BYTE = np.array([chr(byte) not in WHITE_SPACE for byte in range(256)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def split_by_weight(weights: np.ndarray, target_weight: int) -> np.ndarray:
    """Return the offsets of batches whose total weight, excluding their last element, is below ``target_weight``."""
    return find_run_offsets(lengths_to_offsets(weights)[:-1] // target_weight)


def unpack_binary(
    array: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into a flat array of ``dtype`` values and the row offsets into it."""
    array = array.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``unpack_binary``. Spark transfers binary values much faster than arrays."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def find_word_spans(data: np.ndarray) -> np.ndarray:
    """Return the start and end byte offsets of each word. ``data`` must end with whitespace."""
    return np.flatnonzero(np.diff(_IS_WORD_BYTE[data], prepend=False)).reshape(-1, 2).T


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MIX
    values ^= values >> np.uint64(27)
    values *= _SECOND_MIX
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, vectorized over all spans in 8-byte lanes."""
    lengths = ends - starts
    lane_counts = np.maximum((lengths + 7) >> 3, 1)
    lane_offsets = concat_ranges(0, lane_counts) << 3
    remaining = np.repeat(lengths, lane_counts) - lane_offsets
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    lanes = (
        uint64_windows[np.repeat(starts, lane_counts) + lane_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(lanes + (remaining + 1).view(np.uint64) * HASH_MULTIPLIER),
        lengths_to_offsets(lane_counts)[:-1],
    )
