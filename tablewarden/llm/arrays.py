"""Array idioms for task functions: ragged rows, hashing, and parcels of records."""

import functools
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 finaliser, and its odd increment.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_INCREMENT = 0x9E3779B97F4A7C15

# Any large odd number can be the base of polynomial hashes.
_HASH_BASE = 0xD1342543DE82EF95

KEY_BYTES = 23
_KEY_MASKS = (np.tri(KEY_BYTES + 1, k=-1, dtype=np.uint8) * 0xFF).view("<u8")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """The row of each element, for rows of these lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, one after the other."""
    edges = lengths_to_offsets(lengths)
    return np.arange(edges[-1]) + np.repeat(starts - edges[:-1], lengths)


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each row, for rows of these lengths."""
    sums = np.zeros((len(lengths), *values.shape[1:]), np.result_type(values, np.int64))
    filled = np.flatnonzero(lengths)
    sums[filled] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[filled], dtype=sums.dtype
    )
    return sums


def run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins, and where the last one ends."""
    is_edge = np.ones(len(columns[0]) + 1, bool)
    is_edge[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_edge)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of a column of lists, and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists), np.int64
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column, without a copy, and the edges of its values."""
    _, offsets, data = values.buffers()
    is_large = values.type in (pa.large_string(), pa.large_binary())
    edges = np.frombuffer(offsets, np.int64 if is_large else np.int32)
    edges = edges[values.offset : values.offset + len(values) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]], edges - edges[0]


def to_binary_array(values: np.ndarray, edges: np.ndarray) -> pa.LargeBinaryArray:
    """The bytes of the values between each two edges, without a copy."""
    buffers = [
        None,
        pa.py_buffer(edges.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers)


def hash_integers(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit hash of each integer; every salt gives another."""
    bits = values.astype(np.uint64, copy=False) + np.uint64(
        _INCREMENT * (salt + 1) % 2**64
    )
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        bits ^= bits >> shift
        bits *= multiplier
    return bits ^ (bits >> 31)


def prefix_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Stretches of bytes as rows of three words: their first `KEY_BYTES`, and their length."""
    padded = np.concatenate([data, np.zeros(KEY_BYTES + 1, np.uint8)])
    windows = np.ndarray(len(data), f"V{KEY_BYTES + 1}", padded, strides=(1,))
    lengths = np.minimum(lengths, KEY_BYTES + 1)
    keys = windows[starts].view("<u8").reshape(-1, 3)
    keys &= _KEY_MASKS.take(lengths, axis=0, mode="clip")
    keys[:, 2] |= lengths.astype(np.uint64) << 56
    return keys


def hash_keys(keys: np.ndarray) -> np.ndarray:
    return hash_integers(
        hash_integers(hash_integers(keys[:, 0]) + keys[:, 1]) + keys[:, 2]
    )


class SpanHasher:
    """Polynomial hashes of any stretches of a sequence of integers, each in constant time."""

    def __init__(self, values: np.ndarray):
        powers, self._inverses = _hash_base_powers(max(19, len(values).bit_length()))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def __call__(
        self, starts: np.ndarray, ends: np.ndarray, salt: int = 0
    ) -> np.ndarray:
        return hash_integers(
            (self._sums[ends] - self._sums[starts]) * self._inverses[starts], salt
        )


@functools.lru_cache(maxsize=1)
def _hash_base_powers(bits: int) -> list[np.ndarray]:
    """The first 2 ** `bits` powers of the hashes' base, and of its inverse."""
    return [
        np.cumprod(np.full(2**bits, of, np.uint64))
        for of in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    ]


def to_structured_array(layout: np.dtype, **fields: np.ndarray) -> np.ndarray:
    result = np.empty(len(fields[layout.names[0]]), layout)
    for name in layout.names:
        result[name] = fields[name]
    return result


def serialize_by_partition(items: np.ndarray, targets: np.ndarray) -> dict[int, bytes]:
    """The records for each target as one value, so that a shuffle moves few rows.

    A parcel holds the first byte of all its records, then the second, and so on. High bytes are
    mostly equal, which lets the shuffle's compression squeeze them out.
    """
    narrow = targets.astype(np.min_scalar_type(targets.max(initial=0)))
    order = np.argsort(narrow, kind="stable")
    rows = items.view(np.uint8).reshape(len(items), items.itemsize).take(order, axis=0)
    edges = run_boundaries(narrow[order])
    return {
        int(narrow[order[a]]): rows[a:b].T.tobytes() for a, b in zip(edges, edges[1:])
    }


def deserialize_records(column: Iterable[pa.Scalar], layout: np.dtype) -> np.ndarray:
    """The records of all parcels in a column; a null holds none."""
    planes = [np.empty((layout.itemsize, 0), np.uint8)] + [
        np.frombuffer(parcel.as_buffer(), np.uint8).reshape(layout.itemsize, -1)
        for parcel in column
        if parcel.is_valid
    ]
    return np.concatenate(planes, axis=1).T.flatten().view(layout)
