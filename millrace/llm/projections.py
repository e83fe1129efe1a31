"""Random-projection LSH for cosine similarity search, calibrated to a target recall."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
_WINDOW_DEVIATIONS = 2.0


@dataclass(frozen=True)
class CollisionSearch:
    """Query-aware LSH: collision counting in query-centred windows (Huang et al., 2015).

    Projected onto a Gaussian direction, the difference of two unit vectors is normally distributed
    with their distance as its standard deviation. Similar vectors therefore collide on most
    projections, and dissimilar ones on few. ``miss_rate`` is the false negative rate for a pair
    exactly at the threshold. It is split evenly between the minimum collision count and the hash
    bucketing used to partition large groups.
    """

    threshold: float = 0.98
    miss_rate: float = 1e-6
    projections: int = 32
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"a cosine threshold must lie above 0 and up to 1: {self.threshold}"
            )

    @cached_property
    def half_window(self) -> float:
        """Half-width of the window centred on a vector's projection."""
        return _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * self.threshold) + 1e-6

    @cached_property
    def collisions_needed(self) -> int:
        """Highest collision cutoff whose binomial miss probability is below ``miss_rate / 2``."""
        p = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        n = self.projections
        pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)]
        return int(np.searchsorted(np.cumsum(pmf), self.miss_rate / 2))

    def collisions(self, probes: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Count window collisions for each probe-target pair. Expects unit vectors."""
        directions = self._directions(0, self.projections, probes.shape[1])
        counts = np.zeros(
            (len(probes), len(targets)), np.min_scalar_type(self.projections)
        )
        rank_dtype = np.min_scalar_type(2 * len(targets))
        for centres, values in zip(directions @ probes.T, directions @ targets.T):
            sorted_values = np.sort(values)
            ranks = np.searchsorted(sorted_values, values).astype(rank_dtype)
            bounds = [centres - self.half_window, centres + self.half_window]
            start, end = np.searchsorted(sorted_values, bounds).astype(rank_dtype)[
                :, :, None
            ]
            # Unsigned ranks before the window wrap around, so one comparison checks both bounds.
            counts += ranks - start < end - start
        return counts

    def tables_needed(self, num_bits: int) -> int:
        """Return how many hash tables of ``num_bits`` sign bits achieve the target recall."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** num_bits
        if collision_prob == 1:
            return 1
        return math.ceil(math.log(self.miss_rate / 2) / math.log1p(-collision_prob))

    def cells(self, vectors: np.ndarray, num_bits: int) -> np.ndarray:
        """Return bucket ids of shape (vectors, tables), each from ``num_bits`` projection signs."""
        num_tables = self.tables_needed(num_bits)
        signs = (
            vectors @ self._directions(1, num_tables * num_bits, vectors.shape[1]).T > 0
        )
        return signs.reshape(len(vectors), num_tables, num_bits) @ (
            1 << np.arange(num_bits, dtype=np.int64)
        )

    def _directions(self, stream_id: int, count: int, dimensions: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (count, dimensions)
        )
