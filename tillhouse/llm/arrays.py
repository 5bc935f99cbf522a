"""Small NumPy and Arrow helpers for the work inside tasks."""

import struct
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

Item = TypeVar("Item")

_HEADER_FORMAT = "<BQB"


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the size of each. No text may be null."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def from_flat_bytes(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`, as a binary array."""
    offsets = segment_offsets(sizes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def pack_integers(*rows: np.ndarray) -> bytes:
    """Equally long arrays of integers from 0 up, compressed into one value."""
    kind = np.min_scalar_type(max(int(row.max(initial=0)) for row in rows))
    table = np.array(rows, kind)
    data = pa.compress(table.tobytes(), "zstd", asbytes=True)
    return struct.pack(_HEADER_FORMAT, *table.shape, table.itemsize) + data


def unpack_integers(packed: bytes) -> np.ndarray:
    """The inverse of `pack_integers`, as the rows of a table of the narrowest unsigned type."""
    rows, length, size = struct.unpack_from(_HEADER_FORMAT, packed)
    data = pa.decompress(
        packed[struct.calcsize(_HEADER_FORMAT) :], rows * length * size, "zstd"
    )
    return np.frombuffer(data, f"u{size}").reshape(rows, length)


def bytes_needed(limit: int) -> int:
    """How many bytes hold any integer from 0 up to below `limit`."""
    return (max(limit - 1, 1).bit_length() + 7) // 8


def to_narrow_bytes(values: np.ndarray, size: int) -> np.ndarray:
    """The lowest `size` bytes of each integer, end to end."""
    wide = np.ascontiguousarray(values, "<i8")
    return np.ndarray(len(wide), f"V{size}", wide, strides=8).copy().view(np.uint8)


def from_narrow_bytes(data: bytes | np.ndarray, size: int) -> np.ndarray:
    """The inverse of `narrowed`, for integers from 0 up."""
    padded = b"".join([data, bytes(8)])
    return (
        np.ndarray(len(data) // size, "<i8", padded, strides=size)
        & 2 ** min(8 * size, 63) - 1
    )


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Cut `values` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(segment_offsets(sizes).astype(np.int32), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Equally long arrays as one array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of the given sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces, its place within its piece."""
    return concat_ranges(np.zeros_like(sizes), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    shifts = (starts - sizes.cumsum() + sizes).repeat(sizes)
    return shifts + np.arange(len(shifts))


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the size of each run of equal values."""
    return runs_from_boundaries(values[1:] != values[:-1], len(values))


def runs_from_boundaries(
    differs: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and sizes of runs, given for each element but the first whether it opens one."""
    is_bound = np.ones(length + 1, bool)
    is_bound[1:-1] = differs
    bounds = is_bound.nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of items, each exceeding `limit` in total size by less than one item."""
    for start, count in zip(*find_runs(segment_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + count))


def batch_by_size(
    items: Iterable[Item], size: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Consecutive lists of a stream's items, each ending once its total size reaches `limit`."""
    waiting, total = [], 0
    for item in items:
        waiting.append(item)
        total += size(item)
        if total >= limit:
            yield waiting
            waiting, total = [], 0
    if waiting:
        yield waiting
