"""Ragged array utilities, where sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``.

This matches Arrow's memory layout, so strings and lists convert to NumPy without a per-row loop.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each sequence along the last axis. Empty sequences sum to 0."""
    dtype = np.result_type(values.dtype, np.int64)
    totals = np.zeros((*values.shape[:-1], len(bounds) - 1), dtype)
    non_empty = np.diff(bounds) > 0
    totals[..., non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], axis=-1, dtype=dtype
    )
    return totals


def byte_values(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and bounds of a string array, which must not contain nulls."""
    points = np.frombuffer(
        str(byte_values(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return points, sizes_to_bounds(pc.utf8_length(texts).to_numpy())


def as_binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, data]
    )


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a list array, treating null lists as empty."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_bounds(sizes)


def as_records(row_indices: np.ndarray, n_rows: int, **fields) -> pa.Array:
    """Group records into ``n_rows`` lists of structs. Records must be sorted by ``row_indices``."""
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return as_lists(records, np.searchsorted(row_indices, np.arange(n_rows + 1)))


def distinct(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate sequences, returning their values, bounds and inverse indices."""
    encoded = as_binaries(values, bounds).dictionary_encode()
    data, byte_bounds = byte_values(encoded.dictionary)
    return (
        data.view(values.dtype),
        byte_bounds // values.itemsize,
        encoded.indices.to_numpy(),
    )


def take(
    values: np.ndarray, bounds: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of the sequences at ``indices``."""
    data, byte_bounds = byte_values(as_binaries(values, bounds).take(indices))
    return data.view(values.dtype), byte_bounds // values.itemsize


def iter_lockstep(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Iterate over short sequences in lockstep.

    Returns their sort order (longest first) and, per step, the positions in the active sequences.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, active_counts = (
        starts[order],
        len(sizes) - np.cumsum(np.bincount(sizes))[:-1],
    )
    return order, (starts[:count] + step for step, count in enumerate(active_counts))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)
