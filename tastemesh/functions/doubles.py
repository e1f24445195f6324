"""Lossless compression for matrices of computed doubles and their row ids."""

import struct

import numpy as np
import pyarrow as pa

from tastemesh.functions.meetings import decompress_array, compress_array

# The two high bytes hold the sign and exponent, which vary little within a column. The low bytes
# are either noise or, as in ratings, runs of zeros that Spark's own compression removes.
_BYTES = np.dtype(
    [("low", "<u4"), ("middle", "<u2"), ("second", "u1"), ("first", "u1")]
)
_HIGH = ("first", "second")
_LOW = ("middle", "low")

# The matrix shape, then the compressed sizes of the row flags and the two high byte planes.
_HEADER = struct.Struct("<5I")


def compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress a matrix of doubles. If a row matches the previous one in all but the last column,
    as observations of the same vector do, only its last value is stored.
    """
    *leading_cols, last_col = matrix.view("<u8").T
    is_run_start = np.arange(len(matrix)) == 0
    for column in leading_cols:
        is_run_start[1:] |= column[1:] != column[:-1]
    run_starts = np.flatnonzero(is_run_start)
    values = np.concatenate(
        [*(column[run_starts] for column in leading_cols), last_col]
    ).view(_BYTES)
    planes = [is_run_start.view(np.uint8), *(values[name].copy() for name in _HIGH)]
    compressed = [pa.compress(plane, "zstd", asbytes=True) for plane in planes]
    header = _HEADER.pack(*matrix.shape, *map(len, compressed))
    return b"".join([header, *compressed, *(values[name].copy() for name in _LOW)])


def decompress_matrix(compressed: bytes) -> np.ndarray:
    """Decompress the output of ``compress_matrix``, restoring the matrix bit for bit."""
    reader = pa.BufferReader(compressed)
    n_rows, n_cols, flag_size, *sizes = _HEADER.unpack(reader.read(_HEADER.size))

    def read_plane(size: int, count: int) -> np.ndarray:
        return np.frombuffer(
            pa.decompress(reader.read_buffer(size), count, "zstd"), np.uint8
        )

    run_ids = read_plane(flag_size, n_rows).cumsum(dtype=np.intp) - 1
    n_runs = int(run_ids[-1]) + 1
    values = np.empty(n_runs * (n_cols - 1) + n_rows, _BYTES)
    for name, size in zip(_HIGH, sizes):
        values[name] = read_plane(size, len(values))
    for name in _LOW:
        values[name] = np.frombuffer(
            reader.read_buffer(values[name].nbytes), _BYTES[name]
        )
    leading_cols, last_col = np.split(values.view("<f8"), [-n_rows])
    return np.column_stack(
        [leading_cols.reshape(n_cols - 1, n_runs).T.take(run_ids, axis=0), last_col]
    )


def compress_ids(ids: np.ndarray) -> bytes:
    """Compress 64-bit ids, using delta encoding if they are sorted in ascending order."""
    is_sorted = bool((ids[1:] >= ids[:-1]).all())
    return bytes([is_sorted]) + compress_array(
        np.diff(ids, prepend=0) if is_sorted else ids
    )


def decompress_ids(compressed: bytes, count: int) -> np.ndarray:
    """Decompress the output of ``compress_ids``."""
    values = decompress_array(compressed[1:], count, np.int64)
    return values.cumsum() if compressed[0] else values
