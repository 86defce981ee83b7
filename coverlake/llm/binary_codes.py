"""Binary quantization of unit vectors (one bit per dimension) with unbiased inner product estimates.

Based on Gao and Long, "RaBitQ" (SIGMOD 2024). Each vector is randomly rotated and encoded as its
sign bits. The stored correction factor is the inner product of the vector with its own code.
Dividing by it makes the code's inner product with any query vector unbiased, and it also bounds
the error. For use as a query, each vector is also quantized to four bits per dimension with
randomized rounding.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from coverlake.llm.common.batches import to_byte_buffer

CODE_COLUMNS = "signs binary, levels binary, correction float, low float, step float"
_MAX_QUANTIZATION_LEVEL = 15


class Rotation:
    """A random rotation into a space whose dimensionality is rounded up to a multiple of 64."""

    def __init__(self, dimensions: int, seed: int):
        rng = np.random.default_rng([seed, dimensions])
        padded_dim = -(-dimensions // 64) * 64
        q, r = np.linalg.qr(rng.standard_normal((padded_dim, dimensions)))
        self._matrix = (q * np.sign(np.diag(r))).T
        self._dither = rng.random(padded_dim)

    def encode(self, unit_vectors: np.ndarray) -> dict[str, pa.Array]:
        """Quantize unit vectors and return their ``CODE_COLUMNS``."""
        rotated = unit_vectors @ self._matrix
        low = rotated.min(axis=1, keepdims=True)
        step = (
            np.maximum(np.ptp(rotated, axis=1, keepdims=True), 1e-12)
            / _MAX_QUANTIZATION_LEVEL
        )
        levels = np.minimum(
            (rotated - low) / step + self._dither, _MAX_QUANTIZATION_LEVEL
        ).astype(np.uint8)
        correction = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
        return {
            "signs": pa.array(map(bytes, np.packbits(rotated > 0, axis=1))),
            "levels": pa.array(map(bytes, levels[:, ::2] << 4 | levels[:, 1::2])),
            "correction": pa.array(correction, pa.float32()),
            "low": pa.array(low[:, 0], pa.float32()),
            "step": pa.array(step[:, 0], pa.float32()),
        }


class Codes(NamedTuple):
    """Codes of equal dimensionality, unpacked for pairwise comparison by matrix multiplication."""

    corrected_signs: np.ndarray
    rounded: np.ndarray
    correction: np.ndarray
    step: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> "Codes":
        """Decode the ``CODE_COLUMNS`` of a non-empty batch."""
        packed_cols = ("signs", "levels")
        factor_cols = ("correction", "low", "step")
        packed_signs, packed_levels = (
            to_byte_buffer(batch[name])[0].reshape(len(batch), -1)
            for name in packed_cols
        )
        correction, low, step = (
            batch[name].to_numpy()[:, None] for name in factor_cols
        )
        signs = np.unpackbits(packed_signs, axis=1).astype(np.float32) * 2 - 1
        levels = np.stack(
            [packed_levels >> 4, packed_levels & _MAX_QUANTIZATION_LEVEL], axis=2
        ).reshape(len(batch), -1)
        scale = correction * signs.shape[1] ** 0.5
        return cls(signs / scale, low + step * levels, correction, step)

    def estimates(self, queries: "Codes") -> np.ndarray:
        """Return unbiased pairwise cosine similarity estimates against ``queries``."""
        return self.corrected_signs @ queries.rounded.T

    def may_reach(
        self, queries: "Codes", threshold: float, num_stddevs: float
    ) -> np.ndarray:
        """Flag estimates no more than ``num_stddevs`` standard deviations below ``threshold``.

        A code's error comes only from the query component orthogonal to the encoded vector, so the
        bound is computed for a pair at the threshold. More similar pairs have smaller errors.
        """
        padded_dim = self.rounded.shape[1]
        sign_variance = (
            (1 - threshold**2)
            * np.maximum(1 - self.correction**2, 0)
            / (padded_dim - 1)
        )
        rounding_variance = queries.step.max() ** 2 / 4
        error_bound = (
            num_stddevs * np.sqrt(sign_variance + rounding_variance) / self.correction
        )
        return self.estimates(queries) >= threshold - error_bound
