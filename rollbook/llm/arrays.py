"""Vectorized helpers for the work inside one task.

A *bounds* array has one entry more than there are groups: group ``i`` of a flat array is
``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive groups of these lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def group_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive groups of these lengths, the number of its group."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All ``range(start, start + length)``, one after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which all keys stay the same."""
    changes = np.zeros(len(keys[0]) + 1, bool)
    changes[[0, -1]] = True
    for key in keys:
        changes[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(changes)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices of at most ``limit`` in all; a larger item stands alone."""
    bounds, first = lengths_to_offsets(sizes), 0
    while first < len(sizes):
        end = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        )
        yield slice(first, end)
        first = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into well-spread unsigned 64-bit ones, without collisions."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def hash_ngrams(symbols: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit polynomial hash of every ``size`` consecutive symbols, in log(size) passes."""
    if len(symbols) < size:
        return np.zeros(0, np.uint64)
    single = symbols.astype(np.uint64) * _FIRST_MULTIPLIER
    hashes, covered = single, 1
    for bit in f"{size:b}"[1:]:
        shifted = hashes[:-covered] * np.uint64(
            pow(int(GOLDEN_RATIO_64), covered, 1 << 64)
        )
        shifted += hashes[covered:]
        hashes, covered = shifted, 2 * covered
        if bit == "1":
            hashes = hashes[:-1]
            hashes *= GOLDEN_RATIO_64
            hashes += single[covered:]
            covered += 1
    return hashes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, in log(width) passes."""
    if len(values) < width:
        return values[:0]
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def merge_spans(
    group: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite each group's spans that overlap or touch; the result is sorted by group and start."""
    by_start = np.lexsort((start, group))
    by_end = np.lexsort((end, group))
    group = group[by_start]
    start = start[by_start]
    end = end[by_end]
    apart = np.ones(len(group) + 1, bool)
    apart[1:-1] = (group[1:] != group[:-1]) | (start[1:] > end[:-1])
    return group[apart[:-1]], start[apart[:-1]], end[apart[1:]]


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the lowest node that the given edges connect it to."""
    root = np.arange(size)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        left, right = root[left], root[right]
        apart = left != right
        left, right = left[apart], right[apart]
    return root


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array, and the bounds of its values. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack_binary(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each group of numbers as one binary value, which is far cheaper to shuffle than rows."""
    offsets = pa.py_buffer(np.asarray(bounds, np.int64) * flat.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(flat))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(
    values: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and bounds that ``pack`` was given."""
    data, bounds = byte_view(values)
    return data.view(dtype), bounds // np.dtype(dtype).itemsize


def extract_byte_ranges(
    data: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Array:
    """Rising byte ranges that do not overlap, as binary values."""
    edges = np.append(np.column_stack([start, end]).ravel(), len(data))
    return pack_binary(data, edges).take(np.arange(0, len(edges) - 1, 2))


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """An array of structs with these fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(
    owner: np.ndarray, count: int, values: np.ndarray | pa.Array
) -> pa.Array:
    """``count`` lists that hold the values, which must be sorted by their ``owner``."""
    bounds = lengths_to_offsets(np.bincount(owner, minlength=count))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten(nested: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The owners and values that ``lists`` was given. A null list is empty."""
    return (
        group_indices(nested.value_lengths().fill_null(0).to_numpy()),
        nested.flatten(),
    )


def flatten_spans(nested: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The owners, starts and ends of lists of spans."""
    owner, spans = flatten(nested)
    return owner, spans.field("start").to_numpy(), spans.field("end").to_numpy()
