"""Binary vector serialization, which avoids Spark's per-element overhead for array columns."""

import numpy as np
import pyarrow as pa


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a 2D array as one binary value."""
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(matrix.tobytes())
    return pa.Array.from_buffers(binary_type, len(matrix), [None, data]).cast(
        pa.binary()
    )


def unpack_rows(values: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialize a non-empty column of equal-length binary values into a 2D array."""
    fixed_values = values.cast(pa.binary(len(values[0].as_py())))
    if isinstance(fixed_values, pa.ChunkedArray):
        fixed_values = fixed_values.combine_chunks()
    width = fixed_values.type.byte_width
    data = fixed_values.buffers()[1].slice(
        fixed_values.offset * width, len(fixed_values) * width
    )
    return np.frombuffer(data, dtype).reshape(len(fixed_values), -1)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Unpack vectors of the given dimension into a matrix, preserving their precision."""
    return unpack_rows(vectors, np.dtype(f"f{len(vectors[0].as_py()) // dimension}"))


def rescale(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Return float32 vectors, max-abs scaled globally or along `axis` so no product overflows."""
    max_abs = np.abs(vectors).max(axis=axis, keepdims=True)
    return (vectors / np.where(max_abs > 0, max_abs, 1)).astype(np.float32, copy=False)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize each vector to unit length as float32. Zero vectors remain zero."""
    vectors = rescale(vectors, axis=1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
