"""Helpers for ragged arrays within a task, stored as flat values plus per-row start offsets."""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

CHUNK_BYTES = 2**21


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each row's start offset, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array that has no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the raw bytes of one row."""
    bounds = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds, pa.py_buffer(data)]
    )


def as_list(strings: pa.Array) -> list:
    """Convert an Arrow array to a Python list, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    digests = map(xxhash.xxh3_64_intdigest, as_list(strings.cast(pa.large_binary())))
    return np.fromiter(digests, np.uint64, len(strings))


def iter_chunk_slices(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of a string or list column with at most ``limit`` bytes or elements each.

    A row that exceeds the limit gets its own slice.
    """
    is_list = pa.types.is_list(column.type) or pa.types.is_large_list(column.type)
    offsets = column.offsets.to_numpy() if is_list else get_string_buffers(column)[1]
    start = 0
    while start < len(column):
        stop = max(
            start + 1,
            int(offsets.searchsorted(int(offsets[start]) + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def pack_arrays(**arrays: np.ndarray) -> bytes:
    """Serialize and compress named arrays. Payloads can be concatenated to combine their arrays."""
    stream = io.BytesIO()
    for name, values in arrays.items():
        stream.write(f"{name}\n".encode())
        np.save(stream, values, allow_pickle=False)
    return pa.compress(stream.getbuffer(), "zstd", asbytes=True)


def unpack_arrays(payload: bytes) -> dict[str, np.ndarray]:
    """Deserialize a ``pack_arrays`` payload, preserving the order of the arrays."""
    stream = io.BytesIO(
        pa.CompressedInputStream(pa.BufferReader(payload), "zstd").read()
    )
    return {
        name.decode().strip(): np.load(stream) for name in iter(stream.readline, b"")
    }
