"""Cross-polytope LSH: hash a vector to its nearest signed axis after a random rotation.

Based on Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015). Three rounds of
random sign flips and a fast Hadamard transform approximate a random rotation. Multi-probe lookup
also checks neighboring buckets, so a few hash tables reach the recall of dozens.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Each hash uses at most 64 rotated axes, so its selectivity is independent of vector dimension.
_AXES = 64
_BITS_PER_HASH = 7
_TRIAL_PAIRS = 2_000


class CrossPolytopeLSH(NamedTuple):
    """``tables`` independent hash tables of ``2**bits`` buckets, with ``probes`` probes each."""

    bits: int
    probes: int
    tables: int
    seed: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, bucket_rows: int, cosine: float, recall: float, seed: int
    ) -> CrossPolytopeLSH:
        """Size the index for ``num_vectors`` so that a pair with similarity ``cosine`` collides
        with probability ``recall``. The per-table collision rate is estimated from random pairs.
        """
        bits = max((num_vectors // bucket_rows).bit_length(), _BITS_PER_HASH)
        index = cls(bits, 2 + math.ceil(bits / _BITS_PER_HASH), 1, seed)
        first, noise = np.random.default_rng(seed).normal(size=(2, _TRIAL_PAIRS, _AXES))
        first = normalize_vectors(first)
        orthogonal = normalize_vectors(
            noise - first * (first * noise).sum(axis=1, keepdims=True)
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        misses = np.count_nonzero(
            ~is_candidate_pair(index.buckets(first, 0), index.buckets(second, 0))
        )
        miss_rate = (misses + 1) / (_TRIAL_PAIRS + 2)
        return index._replace(
            tables=math.ceil(math.log(1 - recall) / math.log(miss_rate))
        )

    def buckets(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's primary bucket, then the likeliest ones that differ in one hash."""
        primary, costs, deltas = 0, [], []
        for shift in range(0, self.bits, _BITS_PER_HASH):
            axes = min(1 << (self.bits - shift - 1), _AXES)
            rotated = rotate(
                unit_vectors, np.random.default_rng([self.seed, table, shift])
            )[:, :axes]
            signed = np.hstack([rotated, -rotated])
            ranked = np.argsort(-signed, axis=1, kind="stable")[:, : self.probes]
            projections = np.take_along_axis(signed, ranked, axis=1)
            primary = primary + (ranked[:, :1] << shift)
            costs.append(projections[:, :1] - projections[:, 1:])
            deltas.append((ranked[:, 1:] - ranked[:, :1]) << shift)
        best_idx = np.argsort(np.hstack(costs), axis=1, kind="stable")[
            :, : self.probes - 1
        ]
        return np.hstack(
            [primary, primary + np.take_along_axis(np.hstack(deltas), best_idx, axis=1)]
        )


def probes_primary_bucket(query: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Check if ``query`` probes the primary bucket of ``target``. Buckets are on the last axis."""
    return np.any(
        [probe == target[..., 0] for probe in np.moveaxis(query, -1, 0)], axis=0
    )


def is_candidate_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Check if either vector probes the other's primary bucket."""
    return probes_primary_bucket(first, second) | probes_primary_bucket(second, first)


def rotate(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Zero-pad each row to a power-of-two dimension and apply a pseudo-random rotation."""
    padded_dim = max(1 << (vectors.shape[1] - 1).bit_length(), _AXES)
    rotated = np.zeros((padded_dim, len(vectors)))
    rotated[: vectors.shape[1]] = vectors.T
    for signs in rng.choice([-1, 1], (3, padded_dim, 1)):
        rotated *= signs / math.sqrt(padded_dim)
        for level in range(padded_dim.bit_length() - 1):
            halves = rotated.reshape(1 << level, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return rotated.T


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, nonzero rows in double precision, scaling first to avoid overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
