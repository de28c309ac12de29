"""NumPy helpers for ragged arrays stored flat, where list ``i`` starts at ``offsets[i]``."""

import ctypes
import platform

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pack(values: np.ndarray, offsets: np.ndarray, width: int) -> pa.Array:
    """Pack each list into one binary value, keeping the low ``width`` bytes of each integer.

    Shuffling packed values takes a fraction of the disk space and time of one row per integer.
    """
    dtype = f"<u{1 << (width - 1).bit_length()}"
    padded = np.ascontiguousarray(values.astype(dtype, copy=False))
    data = np.ascontiguousarray(
        padded.view(np.uint8).reshape(-1, padded.itemsize)[:, :width]
    )
    byte_offsets = pa.array(offsets * width, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(data.reshape(-1))],
    )


def unpack(packed: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Unpack binary values into a flat array of signed 64-bit integers."""
    data = np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), np.uint8)
    padded = np.zeros((len(data) // width, 8), np.uint8)
    padded[:, :width] = data.reshape(-1, width)
    return padded.view("<i8").reshape(-1)


def packed_offsets(packed: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return the offsets of the packed lists within the result of ``unpack``."""
    return sizes_to_offsets(pc.binary_length(packed).to_numpy() // width)


def release_unused_memory() -> None:
    """Release freed memory that Arrow and glibc would otherwise hold for the worker's lifetime."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
