"""Executor-side helpers for Arrow list columns and NumPy matrices."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray
# Deserializes a binary column into a matrix with one row per value.
UnpackFunction = Callable[[ArrowColumn], np.ndarray]

_ENTRIES_PER_CHUNK = 1 << 17


def flatten(list_column: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column into its values and row offsets. Null rows are treated as empty lists."""
    values = pc.list_flatten(list_column)
    lengths = pc.list_value_length(list_column).fill_null(0).to_numpy()
    return (
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    ), counts_to_offsets(lengths)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return prefix sums with a leading zero. For a filter mask, the result maps old offsets to filtered offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_lists(
    values: pa.Array, offsets: np.ndarray, null_mask: pa.Array | None = None
) -> pa.ListArray:
    """Build a list column from values and row offsets. Inverse of ``flatten``."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def to_matrix(vectors: ArrowColumn, vector_size: int) -> np.ndarray:
    """Convert a column of equal-length numeric lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), vector_size)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column. Inverse of ``to_matrix``."""
    return to_lists(
        pa.array(matrix.ravel()), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def pack_vectors(matrix: np.ndarray) -> pa.Array:
    """Serialize each row as float32 bytes, so Spark copies it in bulk rather than element by element."""
    floats = np.ascontiguousarray(matrix, np.float32)
    row_type = pa.binary(floats.shape[1] * floats.itemsize)
    return pa.Array.from_buffers(
        row_type, len(floats), [None, pa.py_buffer(floats)]
    ).cast(pa.binary())


def unpack_vectors(packed: pa.Array, vector_size: int) -> np.ndarray:
    """Deserialize a binary column into a float32 matrix. Inverse of ``pack_vectors``."""
    return np.frombuffer(b"".join(packed.to_pylist()), np.float32).reshape(
        len(packed), vector_size
    )


def sum_segments(
    matrix: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray | None = None
) -> np.ndarray:
    """Sum ``matrix[row_indices]`` between consecutive offsets, in double precision and bounded memory.

    Each sum depends only on its own segment, so equal segments give bit-identical sums regardless of position.
    """
    row_indices = np.arange(len(matrix)) if row_indices is None else row_indices
    sums = np.zeros((len(offsets) - 1, matrix.shape[1]))
    starts, lengths = offsets[:-1], np.diff(offsets)
    rows_per_chunk = max(_ENTRIES_PER_CHUNK // matrix.shape[1], 1)
    for length in np.unique(lengths[lengths > 0]):
        segment_ids = np.flatnonzero(lengths == length)
        for segment_batch in pieces(segment_ids, max(rows_per_chunk // length, 1)):
            for positions in pieces(np.arange(length), rows_per_chunk):
                sums[segment_batch] += matrix.take(
                    row_indices[positions[:, None] + starts[segment_batch]], 0
                ).sum(0, dtype=np.float64)
    return sums


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, leaving zero rows unchanged."""
    doubles = np.asarray(matrix, np.float64)
    norms = np.linalg.norm(doubles, axis=1, keepdims=True)
    return doubles / np.where(norms > 0, norms, 1)


def pieces(values: np.ndarray, chunk_size: int) -> list[np.ndarray]:
    """Split an array into consecutive chunks of at most ``chunk_size`` elements."""
    return [
        values[start : start + chunk_size]
        for start in range(0, len(values), chunk_size)
    ]
