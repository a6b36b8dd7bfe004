"""Balanced binary codes for unit vectors, learned by iterative quantisation (ITQ; Gong and Lazebnik, 2011).

A code consists of several 64-bit words, each from a rotation learned with a different random initialisation. It is
split into short substrings that each key one hash table, as in multi-index hashing (Norouzi, Punjani and Fleet, 2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Hamming distances use only a prefix of the code, to reduce the data shuffled with each table entry.
COMPARED_BYTES = 32

_WORD_BITS = 64
_MAX_WORDS = 256
_ITERATIONS = 20
_CALIBRATION_PAIRS = 4000
_RADIUS_QUANTILE = 0.9995
# Centring widens the angles between vectors near the mean, so a tightly clustered sample is only partially centred.
_MAX_CENTRE_NORM = 0.5


@dataclass(frozen=True)
class Quantiser:
    """Binary encoder whose codes for near neighbours collide in some table and differ by at most `radius` bits.

    Only the first `COMPARED_BYTES` bytes count towards the radius.
    """

    centre: np.ndarray
    projection: np.ndarray
    radius: int
    key_bytes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, threshold: float, recall: float, key_bytes: int = 2
    ) -> Quantiser:
        """Fit a quantiser, adding words until pairs at cosine similarity `threshold` collide with probability `recall`.

        Recall is estimated on a held-out half of the sample, because a rotation pushes its own training points away
        from the quantisation boundaries.
        """
        rng = np.random.default_rng(0)
        train = normalize_rows(sample[::2])
        held_out = normalize_rows(sample[1::2])
        centre = train.mean(axis=0)
        centre *= _MAX_CENTRE_NORM / max(np.linalg.norm(centre), _MAX_CENTRE_NORM)
        centred = train - centre
        pca_axes = np.linalg.svd(centred, full_matrices=len(centred) < _WORD_BITS)[2][
            :_WORD_BITS
        ].T
        queries = held_out[rng.integers(len(held_out), size=_CALIBRATION_PAIRS)]
        pairs = np.array([queries, _sample_at_cosine(queries, threshold, rng)]) - centre

        projections = []
        has_collision = np.zeros(_CALIBRATION_PAIRS, bool)
        distances = np.zeros(_CALIBRATION_PAIRS, np.int64)
        while (
            not projections
            or has_collision.mean() < recall
            and len(projections) < _MAX_WORDS
        ):
            projections.append(pca_axes @ learn_rotation(centred @ pca_axes, rng))
            diff_bits = np.packbits(
                np.not_equal(*(pairs @ projections[-1] > 0)), axis=1
            )
            has_collision |= (table_keys(diff_bits, key_bytes) == 0).any(axis=1)
            if 8 * len(projections) <= COMPARED_BYTES:
                distances += np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
        return cls(
            centre,
            np.hstack(projections),
            int(np.quantile(distances, _RADIUS_QUANTILE)) + 1,
            key_bytes,
        )

    @property
    def n_tables(self) -> int:
        return self.projection.shape[1] // (8 * self.key_bytes)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of packed code bytes."""
        return np.packbits(
            (normalize_rows(vectors) - self.centre) @ self.projection > 0, axis=1
        )


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Learn an ITQ rotation by alternating sign quantisation with an orthogonal Procrustes update."""
    rotation = _nearest_rotation(rng.standard_normal((points.shape[1], _WORD_BITS)))
    for _ in range(iterations):
        # Regularise towards the previous rotation to determine the directions that a small sample does not span.
        rotation = _nearest_rotation(
            points.T @ np.sign(points @ rotation) + 1e-6 * rotation
        )
    return rotation


def table_keys(codes: np.ndarray, key_bytes: int) -> np.ndarray:
    return codes.view(f"u{key_bytes}")


def hamming_distances(
    codes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    distances = np.zeros(len(left), np.int32)
    for word in np.ascontiguousarray(codes[:, :COMPARED_BYTES].view(np.uint64).T):
        distances += np.bitwise_count(word[left] ^ word[right])
    return distances


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, first scaling by a power of two to avoid overflow."""
    scaled = np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _sample_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a random unit vector with the given cosine similarity to each input vector."""
    if unit_vectors.shape[1] == 1:
        return unit_vectors
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal
