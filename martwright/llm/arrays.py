"""NumPy helpers, mostly for ragged arrays: variable-length segments stored contiguously in one flat array.

``offsets`` always has one more entry than there are segments: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values using the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd 32-bit multipliers, each of which permutes the 32-bit hash space."""
    return splitmix64(np.arange(count)).astype(np.uint32) | np.uint32(1)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and its index within that segment, given the segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    non_empty = offsets[:-1] < offsets[1:]
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty], axis=0)
    sums = np.zeros((len(non_empty), *values.shape[1:]), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def row_change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. The first row is always True."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def unique_per_segment(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Truncate hashes to 32 bits and deduplicate them per segment, returning the values, counts and new offsets."""
    segment_keys = np.arange(len(offsets), dtype=np.uint64) << np.uint64(32)
    keys = np.sort(
        np.repeat(segment_keys[:-1], np.diff(offsets)) | (hashes >> np.uint64(32))
    )
    first_indices = np.flatnonzero(row_change_mask(keys))
    distinct = keys[first_indices]
    return (
        distinct.astype(np.uint32),
        np.diff(first_indices, append=len(keys)),
        np.searchsorted(distinct, segment_keys),
    )


def matrix_to_lists(matrix: np.ndarray, nulls: np.ndarray | None = None) -> pa.Array:
    """Convert matrix rows to an Arrow list column, with nulls where ``nulls`` is true."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, matrix.ravel(), mask=None if nulls is None else pa.array(nulls)
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list column with ``width`` values per row to a matrix."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return (
        combined.flatten().to_numpy(zero_copy_only=False).reshape(len(combined), width)
    )
