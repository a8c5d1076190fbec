"""Binary quantization of unit vectors, providing unbiased inner product estimates with error bounds.

Based on Gao and Long, "RaBitQ" (2024). A vector's code is its sign bits after a random rotation. The *correction
factor* is the inner product of the vector with the unit vector that its code represents. Dividing that unit vector by
the factor gives an unbiased estimate of the original, and the factor determines the magnitude of the error.

In a join, both sides are quantized. Each vector is therefore encoded under two independent rotations, and the
estimator multiplies one vector's first reconstruction by the other's second. This makes the errors independent, so the
product remains unbiased.
"""

from functools import lru_cache

import numpy as np

# Shorter vectors are rotated into this many dimensions, which tightens the error bounds.
MIN_CODE_BITS = 256
# Error bound width in standard errors. The false negative rate for a pair at the threshold is below one in a million.
CONFIDENCE = 5.0


class Quantizer:
    """Binary quantizer that applies two independent random rotations to vectors of a given dimension."""

    def __init__(self, dimensions: int, seed: int):
        self._dimensions = dimensions
        self._bits = max(MIN_CODE_BITS, -(-dimensions // 8) * 8)
        rng = np.random.default_rng([seed, dimensions])
        q, r = np.linalg.qr(rng.standard_normal((2, self._bits, dimensions)))
        self._rotations = q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None, :]

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the two bit-packed codes and their two correction factors, with one row per unit vector."""
        rotated = np.stack(
            [unit_vectors @ rotation.T for rotation in self._rotations], axis=1
        )
        factors = np.abs(rotated).sum(axis=2) / np.sqrt(self._bits)
        return np.packbits(rotated > 0, axis=2).reshape(
            len(unit_vectors), -1
        ), factors.astype(np.float32)

    def _reconstructions(
        self, codes: np.ndarray, factors: np.ndarray
    ) -> list[np.ndarray]:
        signs = (
            np.unpackbits(codes, axis=1)
            .reshape(len(codes), 2, self._bits)
            .astype(np.float32)
            * 2
            - 1
        )
        scales = 1 / (factors * np.float32(np.sqrt(self._bits)))
        return [
            signs[:, k] @ self._rotations[k].astype(np.float32) * scales[:, k, None]
            for k in range(2)
        ]

    def estimates(
        self,
        codes: np.ndarray,
        factors: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        """Estimate pairwise inner products between the vectors indexed by ``rows`` and by ``columns``."""
        first, second = self._reconstructions(codes, factors)
        return np.hstack((first, second))[rows] @ (
            np.hstack((second, first))[columns].T / 2
        )

    def margins(
        self, left_factors: np.ndarray, right_factors: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Return how far an estimate may fall below the true ``cosine``, given each vector's smaller factor."""
        left_var, right_var = (
            (1 / np.minimum(factors, 1) ** 2 - 1) / (self._bits - 1)
            for factors in (left_factors, right_factors)
        )
        variances = (left_var + right_var) * (
            1 - cosine**2
        ) + left_var * right_var * self._dimensions
        rounding_tolerance = 1e-4
        return CONFIDENCE * np.sqrt(variances) + rounding_tolerance


@lru_cache(maxsize=8)
def quantizer(dimensions: int, seed: int) -> Quantizer:
    """Return the cached quantizer for this dimension and seed.

    Every task derives the same quantizer deterministically, so nothing needs to be fitted or broadcast.
    """
    return Quantizer(dimensions, seed)
