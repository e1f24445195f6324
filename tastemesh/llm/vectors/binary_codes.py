"""Binary codes learned by iterative quantization (ITQ; Gong and Lazebnik, 2011).

Each code is stored as a row of 64-bit words.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tastemesh.llm.vectors.matrices import normalize_rows

CODE_BITS = 128
CODE_WORDS = CODE_BITS // 64
ROTATION_STEPS = 30


@dataclass(frozen=True)
class BinaryQuantizer:
    """Quantizes vectors so that large inner products tend to give small Hamming distances.

    Indexed vectors are scaled into the unit ball and lifted onto the unit sphere with an extra
    coordinate, which is 0 for queries (Neyshabur and Srebro, 2015). This reduces maximum inner
    product search to nearest neighbor search. A code holds the signs of the principal components,
    after a rotation fitted to minimize quantization error on the training sample.
    """

    max_norm: float
    center: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, max_norm: float, seed: int) -> Self:
        points = _lift_to_sphere(sample / max_norm)
        center = points.sum(axis=0) / max(len(points), 1)
        points -= center
        components = np.linalg.eigh(points.T @ points).eigenvectors[:, -CODE_BITS:]
        reduced = points @ components
        shape = reduced.shape[1], CODE_BITS
        rotation = _nearest_rotation(np.random.default_rng(seed).standard_normal(shape))
        for _ in range(ROTATION_STEPS):
            rotation = _nearest_rotation(reduced.T @ np.sign(reduced @ rotation))
        return cls(max_norm, center, components @ rotation)

    @property
    def width(self) -> int:
        return len(self.center) - 1

    def vector_codes(self, vectors: np.ndarray) -> np.ndarray:
        return self._codes(_lift_to_sphere(vectors / self.max_norm))

    def query_codes(self, queries: np.ndarray) -> np.ndarray:
        return self._codes(
            np.pad(normalize_rows(queries)[:, : self.width], [(0, 0), (0, 1)])
        )

    def _codes(self, points: np.ndarray) -> np.ndarray:
        return np.packbits((points - self.center) @ self.projection > 0, axis=1).view(
            np.uint64
        )


def _lift_to_sphere(points: np.ndarray) -> np.ndarray:
    return np.column_stack([points, np.sqrt((1 - (points**2).sum(axis=1)).clip(0))])


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distance between two arrays of codes."""
    return count_set_bits(left ^ right)


def count_set_bits(codes: np.ndarray) -> np.ndarray:
    """Return the number of set bits (popcount) in each code."""
    counts = np.bitwise_count(codes)
    return sum(counts[..., word] for word in range(CODE_WORDS))


def codes_to_column(codes: np.ndarray) -> pa.ListArray:
    """Convert codes to an Arrow column of type ``array<long>``."""
    offsets = np.arange(len(codes) + 1, dtype=np.int32) * CODE_WORDS
    return pa.ListArray.from_arrays(offsets, codes.view(np.int64).ravel())


def codes_from_column(codes: pa.ListArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy array of codes. Inverse of ``codes_to_column``."""
    return codes.flatten().to_numpy().view(np.uint64).reshape(-1, CODE_WORDS)
