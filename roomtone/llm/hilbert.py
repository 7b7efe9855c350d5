"""Shifted Hilbert curves over random projections of a set of vectors."""

import numpy as np

# The number of projected coordinates interleaved in a key, and the bits per coordinate.
_AXES, _BITS = 12, 5

# The grid width in standard deviations of the highest-variance axis, and the maximum shift as a
# fraction of that width.
_GRID_WIDTH, _MAX_SHIFT = 8.0, 1 / 32


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell (a row of integer coordinates).

    Uses the transform in Skilling, "Programming the Hilbert curve" (2004), vectorized over rows.
    """
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = axis >> level & 1
            swap_bits = (axes[0] ^ axis) & low_mask * (1 - level_bit)
            axes[0] ^= low_mask * level_bit | swap_bits
            axis ^= swap_bits

    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    # The interleaved bits are the Gray code of the Hilbert index, so decode them.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys


class HilbertCurves:
    """Multiple vector orderings, each partitioned into ``blocks`` key ranges of similar size.

    Vectors are first lifted onto a sphere with one extra dimension, which reduces maximum inner
    product search to nearest neighbor search (Neyshabur and Srebro, 2015). Each curve has its own
    shift and random projection, biased towards the sample's high-variance directions. Ties between
    keys are broken by id, so any number of duplicate vectors can be split across blocks.
    """

    def __init__(
        self,
        ids: np.ndarray,
        sample: np.ndarray,
        max_norm: float,
        count: int,
        blocks: int,
    ):
        self.count = count
        self.blocks = blocks
        self._max_norm = max_norm
        points = self._lift(sample)
        self._centre = points.mean(axis=0)
        covariance = (points - self._centre).T @ (points - self._centre) / len(points)

        rng = np.random.default_rng(0)
        num_axes = min(_AXES, len(covariance))
        directions = covariance @ rng.normal(size=(count, len(covariance), num_axes))
        projections = np.linalg.qr(directions).Q
        max_variance = (projections * (covariance @ projections)).sum(axis=1).max()
        self._projections = projections / (
            _GRID_WIDTH * np.sqrt(max(max_variance, 1e-24))
        )
        self._shifts = 0.5 + rng.uniform(-_MAX_SHIFT, _MAX_SHIFT, (count, num_axes))
        self._landmarks = np.sort(self._keys(points, ids), axis=1)

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self._max_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def _keys(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Build a 16-byte sort key per curve and point, ordered by Hilbert index and then id."""
        keys = np.empty((self.count, len(points), 2), ">u8")
        keys[:, :, 1] = ids.astype(np.uint64) + np.uint64(1 << 63)
        for curve in range(self.count):
            unit_coords = (points - self._centre) @ self._projections[
                curve
            ] + self._shifts[curve]
            keys[curve, :, 0] = hilbert_keys(
                np.clip(unit_coords * 2**_BITS, 0, 2**_BITS - 1), _BITS
            )
        return keys.view("S16")[:, :, 0]

    def _places(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        pairs = zip(self._landmarks, self._keys(points, ids), strict=True)
        ranks = np.array(
            [np.searchsorted(landmarks, keys) for landmarks, keys in pairs]
        )
        return ranks * self.landmark_spacing

    @property
    def landmark_spacing(self) -> float:
        """The distance, in blocks, between consecutive sampled vectors on a curve."""
        return self.blocks / (self._landmarks.shape[1] + 1)

    def blocks_of(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's block index on each curve."""
        return self._places(self._lift(vectors), ids).astype(np.int64)

    def places_of_queries(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's position on each curve, measured in blocks.

        A query sorts before all vectors with the same Hilbert index.
        """
        directions = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        points = np.column_stack([directions, np.zeros(len(queries))])
        return self._places(points, np.full(len(queries), np.iinfo(np.int64).min))

    def windows(
        self, queries: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last block within ``radius`` blocks of each query, per curve."""
        positions = self.places_of_queries(queries)
        first, last = np.clip(
            [positions - radius, positions + radius], 0, self.blocks - 1
        )
        return first.astype(np.int64), last.astype(np.int64)
