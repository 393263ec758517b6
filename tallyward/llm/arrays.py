"""NumPy and Arrow helpers for code that runs inside Spark tasks.

Ragged data is stored as one flat array and ``offsets``: item ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN
    mixed ^= mixed >> 30
    mixed *= _MIX_A
    mixed ^= mixed >> 27
    mixed *= _MIX_B
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent item index for each element of a flattened ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every item."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any column differs from its previous value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    return np.append(np.flatnonzero(change_mask(*columns)), len(columns[0]))


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return non-negative ``keys`` in ascending order, along with their stable argsort indices."""
    keys, index_bits = keys.astype(np.uint64), len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Packing each index into its key's low bits and sorting in place is several times faster than argsort.
    keys <<= index_bits
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    return keys >> index_bits, (keys & ((1 << index_bits) - 1)).view(np.int64)


def flat_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize a ragged array as one binary value per item, which Spark transfers much faster than an array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of ``pack`` into flat values and offsets."""
    data, offsets = flat_bytes(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def _chunk_slices(column: pa.Array, chunk_size: int) -> Iterator[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    starts = lengths_to_offsets(pc.fill_null(length_func(column), 0).to_numpy())[:-1]
    return starmap(slice, pairwise(runs(starts // chunk_size).tolist()))


def iter_column_chunks(
    column: pa.Array, chunk_size: int = MEGABYTE
) -> Iterator[pa.Array]:
    """Split a column into chunks of about ``chunk_size`` bytes or list elements, keeping each value intact."""
    return (column[row_slice] for row_slice in _chunk_slices(column, chunk_size))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_size: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Split batches at the ``iter_column_chunks`` boundaries of ``column`` to bound the memory of derived arrays."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _chunk_slices(batch[column], chunk_size)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int = MEGABYTE
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``target_bytes``, never splitting a key across tables."""
    buffered, buffered_bytes, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        split_index = int(runs(keys)[-2])
        if buffered_bytes + batch.nbytes >= target_bytes and (
            split_index or buffered and keys[0] != last_key
        ):
            yield pa.Table.from_batches(
                [*buffered, batch.slice(0, split_index)]
            ).combine_chunks()
            buffered = []
            buffered_bytes = 0
            batch = batch.slice(split_index)
        buffered.append(batch)
        buffered_bytes = buffered_bytes + batch.nbytes
        last_key = keys[-1]
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()
